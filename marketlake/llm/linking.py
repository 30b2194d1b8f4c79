"""Helpers shared by both near-duplicate searches: candidate buckets and distributed union-find."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from marketlake.llm.tables import broadcast_if_small
from marketlake.operators.joins import join_lookup
from marketlake.sources.files import Scratch


def to_exact_ratio(threshold: float) -> tuple[int, int]:
    """Convert a threshold to a numerator and denominator, so rounding cannot affect ties."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000).as_integer_ratio()


def shared_buckets(node_buckets: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop singleton buckets from (``node``, ``bucket``) rows and add the size as ``n_members``."""
    bucket_sizes = node_buckets.groupBy("bucket").agg(count("*").alias("n_members"))
    candidate_buckets = scratch.store(bucket_sizes.filter("n_members > 1"))
    return node_buckets.join(broadcast_if_small(candidate_buckets), "bucket")


def find_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to the smallest node (``root``) of its connected component by union-find.

    Roots get no row of their own. Edges point from the larger node to the smaller. Each iteration
    merges a node's parents under the smallest one and repoints every edge to its grandparent (path
    halving). Only aggregations and joins are used, so no component is collected in one place.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = scratch.store(edges.filter("node != root"))
    while True:
        parents = scratch.store(
            edges.groupBy("node").agg(
                F.min("root").alias("lowest"), F.max("root").alias("highest")
            )
        )
        min_parents = broadcast_if_small(parents.select("node", "lowest"))
        grandparents = min_parents.toDF("lowest", "above")
        not_converged = "lowest != highest OR above IS NOT NULL"
        if (
            not join_lookup(parents, grandparents, ["lowest"], "left")
            .filter(not_converged)
            .count()
        ):
            return parents.select("node", col("lowest").alias("root"))
        joined = join_lookup(
            join_lookup(edges, min_parents, ["node"]), grandparents, ["lowest"], "left"
        )
        child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
        updated_edges = joined.select(
            child.alias("node"), coalesce("above", "lowest").alias("root")
        )
        edges = scratch.store(updated_edges.distinct())


def with_roots(
    df: DataFrame, roots: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Add the component root of ``node_col`` as ``root_col``, defaulting to the node itself."""
    joined = join_lookup(
        df, broadcast_if_small(roots).toDF(node_col, root_col), [node_col], "left"
    )
    return joined.withColumn(root_col, coalesce(root_col, node_col))
