"""Check physical plan properties that matter at scale: skew handling, pushdown and shuffles."""

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, sqrt, when

from marketlake.functions.times import utc
from marketlake.operators import star
from marketlake.operators.joins import join_lookup
from marketlake.operators.price_interest import price_interest
from marketlake.queries.catalog import QUERIES
from marketlake.schemas import MEASURES
from tests.awkward import MILLISECOND
from tests.support import parse_timestamp, table


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, data_dirs, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, data_dirs["small"]))


@contextmanager
def simulate_large_tables(spark):
    """Disable auto-broadcast and lower AQE thresholds so Spark treats small tables as large."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_to_aggregated_lookup_splits_skewed_key(spark, how):
    join_key = when(col("id") % 20 > 0, -1).otherwise(col("id"))
    df = spark.range(100_000, numPartitions=10).withColumn("key", join_key)
    with simulate_large_tables(spark):
        partition_sizes = count_rows_per_task(
            join_lookup(df, df.groupBy("key").count(), ["key"], how)
        )
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 25_000


def test_price_interest_join_splits_skewed_day(spark):
    day = parse_timestamp("2022-01-01")
    metrics_df = spark.range(100_000, numPartitions=10).select(
        lit("hot").alias("coin_id"),
        (utc(day) + lit(MILLISECOND) * col("id")).alias("recorded_at"),
        lit("usd").alias("currency"),
        *[sqrt("id").alias(name) for name in MEASURES],
    )
    trends_df = table(
        spark, "lake_trends", [("hot", day, "hot token", score) for score in (1, 2)]
    )
    coins_df = star.get_coin_names(
        table(spark, "raw_coin_meta", [("hot", *[None] * 9)])
    )
    with simulate_large_tables(spark):
        partition_sizes = count_rows_per_task(
            price_interest(metrics_df, trends_df, coins_df)
        )
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 50_000


def test_price_interest_join_pushes_down_filter_and_prunes_columns(query_plan):
    plan = query_plan("price_interest_daily")
    assert "StringContains(keyword,token)" in plan
    assert "description" not in plan


def test_price_interest_join_does_not_force_broadcast(spark, query_plan):
    with simulate_large_tables(spark):
        assert "Broadcast" not in query_plan("price_interest_daily")


def test_monthly_summary_prunes_description_column(query_plan):
    assert "description" not in query_plan("sql_monthly_summary")


def test_market_index_pushes_down_top_coin_filter(query_plan):
    assert "In(coin_id, [" in query_plan("market_index")


def test_rolling_features_push_down_price_filter_and_prune_columns(query_plan):
    plan = query_plan("rolling_price_features")
    assert "GreaterThan(price,0.0)" in plan
    assert "struct<coin_id:string,recorded_at:timestamp_ntz,price:double>" in plan


@pytest.mark.parametrize(
    "name", ["hourly_price_history", "chunk_summary", "interest_to_long"]
)
def test_response_bodies_are_parsed_once_without_shuffle(query_plan, name):
    plan = query_plan(name)
    assert plan.count("from_json(StructField(document,") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name, node",
    [
        ("earliest_price_interest", "TakeOrderedAndProject"),
        ("preview_facts", "TakeOrderedAndProject"),
        ("top_movers", "10, Partial"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(query_plan, name, node):
    assert node in query_plan(name)
