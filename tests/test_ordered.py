"""Block-partitioned operators match pure Python references regardless of block boundaries."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, when

from marketlake import schemas
from marketlake.operators import graph, ordered
from marketlake.operators.ordered import BLOCK
from marketlake.schemas import DOUBLE, INT, LONG
from marketlake.session import create_small_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple]]:
    """``(key, block, place, value)`` rows per key, in blocks of 1 to 20. Key 0 is not split."""
    rng = random.Random(3)
    rows_by_key = {}
    for key in range(6):
        block_ids = [
            block_id
            for block_id in range(25)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 7, 20]))
        ]
        rows_by_key[key] = [
            (key, block_id if key else None, position, rng.randrange(-99, 99))
            for position, block_id in enumerate(block_ids)
        ]
    return rows_by_key


@pytest.fixture
def rows(spark, series):
    schema = schemas.struct(key=INT, block=INT, place=INT, value=LONG)
    return create_small_dataframe(
        spark, [row for key_rows in series.values() for row in key_rows], schema
    )


@pytest.mark.parametrize(
    "aggregate, combine", [(F.sum, None), (F.max, max), (F.min, min)]
)
def test_with_running_aggregates(rows, series, aggregate, combine):
    result_df = ordered.with_running_aggregates(
        rows, ["key"], ["place"], aggregate, so_far=col("value")
    )
    assert collect_sorted_rows(result_df, "key", "place", "so_far") == [
        (key, position, running_value)
        for key, key_rows in series.items()
        for position, running_value in enumerate(
            itertools.accumulate([row[3] for row in key_rows], combine)
        )
    ]


def test_forward_fill(rows, series):
    sparse_df = rows.withColumn("value", when(col("value") > 80, col("value")))
    result_df = ordered.forward_fill(sparse_df, ["key"], [col("place")], ["value"])
    assert collect_sorted_rows(result_df, "key", "place", "value") == [
        (
            key,
            position,
            next((row[3] for row in key_rows[position::-1] if row[3] > 80), None),
        )
        for key, key_rows in series.items()
        for position in range(len(key_rows))
    ]


@pytest.mark.parametrize("reach", [1, 3])
def test_with_bounded_window_columns(rows, series, reach):
    def build_window_columns(window):
        return {"nearby": collect_list("value").over(window.rowsBetween(-reach, reach))}

    result_df = ordered.with_bounded_window_columns(
        rows, ["key"], ["place"], reach, build_window_columns
    )
    assert collect_sorted_rows(result_df, "key", "place", "nearby") == [
        (
            key,
            position,
            [
                row[3]
                for row in key_rows[max(position - reach, 0) : position + reach + 1]
            ],
        )
        for key, key_rows in series.items()
        for position in range(len(key_rows))
    ]


def test_range_blocks_split_skewed_key_into_contiguous_ranges(spark):
    df = spark.range(40_000).withColumn("key", when(col("id") < 30_000, 0).otherwise(1))
    blocks_df = ordered.with_range_blocks(df, ["key", "id"])
    block_ranges = collect_sorted_rows(
        blocks_df.groupBy(BLOCK).agg(F.min("id"), F.max("id"), count("*"))
    )
    assert max(size for *_, size in block_ranges) < 10_000
    assert all(
        previous[2] + 1 == current[1]
        for previous, current in itertools.pairwise(block_ranges)
    )


@pytest.mark.parametrize(
    "step", ["1 HOUR", "2 MILLISECONDS"], ids=["three years", "one minute"]
)
def test_time_blocks_are_balanced_regardless_of_time_span(spark, step):
    timestamp_sql = f"TIMESTAMP_NTZ '2019-01-01' + id * INTERVAL {step} AS recorded_at"
    samples_df = spark.range(26_280).selectExpr("'a' AS coin_id", timestamp_sql)
    block_sizes_df = ordered.with_time_blocks(samples_df).groupBy(BLOCK).count()
    assert all(1_000 < size < 7_000 for _, size in collect_sorted_rows(block_sizes_df))


def test_exact_median_of_small_large_and_tied_groups(spark):
    rng = random.Random(5)
    groups = [
        [rng.gauss(0, 1) for _ in range(n)] for n in (1, 2, 5, 999, 1000, 1001, 60_000)
    ]
    groups.append([rng.choice([0.0, 0.0, rng.gauss(0, 1)]) for _ in range(20_001)])
    groups.append([-7.0] * 5_000 + [9.0] * 5_000)
    values = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    df = create_small_dataframe(
        spark, values, schemas.struct(key=INT, value=DOUBLE)
    ).repartition(13)
    medians = collect_sorted_rows(ordered.exact_median(df, "key", "value"))
    assert medians == [
        (key, statistics.median(group)) for key, group in enumerate(groups)
    ]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(9)
    edges = list(itertools.pairwise(rng.sample(range(60), 60)))
    edges += [(599, leaf) for leaf in range(100, 600)]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(110)]

    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]

    edges_df = create_small_dataframe(spark, edges, schemas.struct(node=INT, root=INT))
    assert collect_sorted_rows(graph.connected_components(edges_df)) == sorted(expected)


def test_follow_chains_from_each_start_node(spark):
    links_df = spark.range(100).select(
        col("id").alias("node"),
        when(col("id") < 98, col("id") + 1).alias("next_node"),
        col("id").isin(0, 96, 99).alias("is_start"),
    )
    assert collect_sorted_rows(graph.follow_chains(links_df)) == [
        (0, 98, 99),
        (96, 98, 3),
        (99, 99, 1),
    ]
