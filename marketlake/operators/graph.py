"""Iterative graph algorithms whose iteration count grows with the log of the chain length.

Each iteration is checkpointed to shared storage to truncate lineage and survive executor loss.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from marketlake.operators.joins import join_lookup
from marketlake.sources.files import Scratch


def _iterate_until(
    step: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until the stop condition is met, keeping only the latest checkpoint."""
    scratch = Scratch(df.sparkSession, "pass").remove_at_exit()
    df = scratch.store(df)
    while not until(df):
        previous_scratch = scratch
        scratch = Scratch(df.sparkSession, "pass").remove_at_exit()
        df = scratch.store(step(df))
        previous_scratch.remove()
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected ``(node, root)`` edges to its component's smallest node.

    The smallest node itself gets no row. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Neighbours are reduced by aggregation,
    so the edges of a high-degree node are never collected in a single task.
    """
    return _iterate_until(
        lambda df: _small_star(_large_star(df)),
        _canonicalize_edges(edges),
        _is_star_forest,
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.filter(col("node") != col("root")).select(*endpoints).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, min_neighbours, ["node"])
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    is_unconverged = bool_or("points") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def follow_chains(links: DataFrame) -> DataFrame:
    """Traverse ``(node, next_node, is_start)`` links from each start node to the end of its chain.

    Returns each start ``node`` with its ``last_node`` and the chain's ``length`` in nodes. The
    links must be acyclic. Uses pointer jumping, which doubles the distance covered per iteration.
    """
    jumps = links.withColumns({"last_node": col("node"), "length": lit(1).cast("long")})
    resolved = _iterate_until(_jump_twice, jumps, until=_all_chains_resolved)
    return resolved.filter("is_start").select("node", "last_node", "length")


def _jump_twice(jumps: DataFrame) -> DataFrame:
    first_hop = jumps.filter("next_node IS NOT NULL").alias("near")
    second_hop = jumps.alias("far")
    doubled = first_hop.join(
        second_hop, col("near.next_node") == col("far.node")
    ).select(
        "near.node",
        "near.is_start",
        "far.next_node",
        "far.last_node",
        (col("near.length") + col("far.length")).alias("length"),
    )
    return jumps.filter("next_node IS NULL").unionByName(doubled).hint("rebalance")


def _all_chains_resolved(jumps: DataFrame) -> bool:
    return jumps.filter("is_start AND next_node IS NOT NULL").isEmpty()
