"""Shuffle volume and per-task row counts of loads, measured on synthetic fact data."""

import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from marketlake import schemas, session
from marketlake.operators import merge, quality, star
from marketlake.plans.incremental import Arrival, extend_time_dimension
from marketlake.plans.refresh import refresh_lake
from marketlake.sources import tables
from marketlake.sources.files import Scratch
from marketlake.streaming.forecasts import issue_forecasts
from tests.awkward import DAY, millis
from tests.support import (
    StageMetrics,
    parse_timestamp,
    get_file_mtimes,
    collect_sorted_rows,
    table,
    capture_stage_metrics,
)

T = parse_timestamp("2022-01-01")
ROW_COUNT = 20_000
ROWS_PER_TASK = 1_000


@pytest.fixture
def facts(spark) -> DataFrame:
    """One day of data for 200 coins, with both fact tables' columns and unique timestamps."""
    return spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        "concat('coin-', id % 200) AS coin_id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2022-01-01') AS recorded_at",
        "'usd' AS currency",
        *[f"sqrt(id + {n + 1}) AS {name}" for n, name in enumerate(schemas.MEASURES)],
        "'token' AS keyword",
        "int(id % 101) AS trend_value",
    )


@pytest.fixture
def metrics(facts) -> DataFrame:
    return facts.select(schemas.COIN_METRICS.names)


@pytest.fixture
def trends(facts) -> DataFrame:
    return facts.select(schemas.TRENDS.names)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


@pytest.fixture
def no_automatic_broadcast(spark):
    with session.default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def max_avg_rows_per_task(stages: list[StageMetrics]) -> float:
    return max(stage.fetched_rows / stage.tasks for stage in stages)


def test_validation_and_quality_checks_scale_tasks_with_row_count(
    spark, lake, trends, small_tasks
):
    lake.trends.replace(trends)
    batch = Arrival(
        "trends",
        trends.withColumn("keyword", lit("coin")),
        merge.validate_incoming_trends,
    )
    with Scratch(spark, "test") as scratch, capture_stage_metrics(spark) as stages:
        assert batch.screen(lake, scratch).accepted.count() == ROW_COUNT
    assert max_avg_rows_per_task(stages) <= ROWS_PER_TASK


def test_quality_checks_compare_values_on_hash_collision(spark, trends, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: F.hash(*cols) % 2)
    existing_df = trends.union(trends)
    duplicates_df = trends.filter("coin_id = 'coin-7'")
    conflicting_df = duplicates_df.withColumn("trend_value", lit(-1))
    with Scratch(spark, "test") as scratch:
        quality.enforce_append_quality(
            "trends", existing_df, conflicting_df, scratch.store
        )
        with pytest.raises(quality.QualityError, match="conflicting_score with 100 "):
            quality.enforce_append_quality(
                "trends", existing_df, conflicting_df, scratch.store, strict=True
            )
        with pytest.raises(quality.QualityError, match="duplicate_row with 100 "):
            quality.enforce_append_quality(
                "trends", existing_df, duplicates_df, scratch.store
            )


def test_prefilter_reduces_rows_when_batch_exceeds_broadcast_limit(
    metrics, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 8)
    batch_df = metrics.filter("coin_id LIKE '%7'")
    candidates_df = tables.prefilter_by_batch_keys(batch_df, metrics)
    assert batch_df.subtract(candidates_df).isEmpty()
    assert candidates_df.count() < ROW_COUNT / 5


def test_refresh_rewrites_only_partitions_with_updates(
    spark, responses, raw, lake, metrics
):
    previous_day_df = table(
        spark, "lake_metrics", [(coin, T - DAY, "usd", 1.0, 1.0, 1.0) for coin in "ab"]
    )
    lake.coin_metrics.replace(metrics)
    original_mtimes = get_file_mtimes(lake.coin_metrics.folder.path)
    lake.coin_metrics.append(previous_day_df)
    response_rows = []
    for request_id, timestamp in enumerate([T - DAY, T]):
        chart = dict.fromkeys(
            ["prices", "market_caps", "total_volumes"], [[millis(timestamp), 5.0]]
        )
        response_rows.append(
            (request_id, "a", "usd", "window", T, T, T, 200, json.dumps(chart))
        )
    responses.land("chart", table(spark, "chart_responses", response_rows))
    responses.land("interest", table(spark, "interest_responses", []))
    with capture_stage_metrics(spark) as stages:
        refresh_lake(responses, raw, lake)

    prices_df = lake.coin_metrics.read().filter("coin_id IN ('a', 'b')")
    assert collect_sorted_rows(prices_df, "coin_id", "price") == [
        ("a", 5.0),
        ("a", 5.0),
        ("b", 1.0),
    ]
    assert (
        original_mtimes.items()
        <= get_file_mtimes(lake.coin_metrics.folder.path).items()
    )
    assert sum(stage.shuffled_bytes for stage in stages) < 20 * ROW_COUNT


def test_flag_conflicts_scales_tasks_with_row_count(spark, trends, small_tasks):
    conflicting_df = trends.filter("coin_id = 'coin-7'").withColumn(
        "trend_value", lit(-1)
    )
    incoming_df = conflicting_df.union(
        conflicting_df.withColumn("keyword", lit("coin"))
    )
    with capture_stage_metrics(spark) as stages:
        flagged = collect_sorted_rows(
            merge.flag_conflicts(incoming_df, trends.union(incoming_df)),
            "keyword",
            "conflicting",
        )
    assert flagged == [("coin", False)] * 100 + [("token", True)] * 100
    assert max_avg_rows_per_task(stages) <= ROWS_PER_TASK


def test_extend_time_dimension_does_not_shuffle_existing_rows(
    spark, lake, metrics, no_automatic_broadcast
):
    lake.time.replace(star.build_time_dimension(metrics))
    new_rows = [
        ("a", timestamp, "usd", 1.0, 1.0, 1.0)
        for timestamp in (T, parse_timestamp("2022-01-01 23:00"))
    ]
    with capture_stage_metrics(spark) as stages:
        extend_time_dimension(lake, table(spark, "lake_metrics", new_rows))
    assert lake.time.read().count() == ROW_COUNT + 1
    assert sum(stage.shuffled_rows for stage in stages) < ROW_COUNT / 10


def test_first_forecast_does_not_shuffle_history(spark, raw, folder, facts):
    hour_offset_sql = (
        "timestampdiff(SECOND, TIMESTAMP_NTZ '2022-01-01', recorded_at) div 200"
    )
    recorded_at = expr(
        f"timestampadd(HOUR, {hour_offset_sql}, TIMESTAMP_NTZ '2022-01-01')"
    )
    history_df = facts.withColumn("recorded_at", recorded_at)
    fact_dfs = [
        history_df.select(schema.names)
        for schema in (schemas.COIN_METRICS, schemas.TRENDS)
    ]
    watch_lists_df = spark.sql("SELECT 'exchange' AS list_name, 'coin-0' AS coin_id")
    raw.land_prices(table(spark, "raw_prices", []))
    raw.land_trends(table(spark, "raw_trends", []))
    issue_forecasts(raw, *fact_dfs, watch_lists_df, folder / "stream")
    late_row = ("2022-01-01 00:30:00", "2", "1", "1", "coin-0", T + 9 * DAY)
    raw.land_prices(table(spark, "raw_prices", [late_row]))
    with capture_stage_metrics(spark) as stages:
        forecasts_df = issue_forecasts(
            raw, *fact_dfs, watch_lists_df, folder / "stream"
        )
    latest_close = parse_timestamp("2022-01-05 03:00"), pytest.approx(19_801**0.5)
    assert collect_sorted_rows(forecasts_df, "hour_start", "close_price") == [
        latest_close
    ]
    assert sum(stage.shuffled_rows for stage in stages) < ROW_COUNT / 2


def test_collecting_rejected_conflicts_does_not_shuffle_unrelated_prices(
    spark, metrics, no_automatic_broadcast
):
    conflicting_df = table(spark, "lake_metrics", [("coin-0", T, "usd", 9.0, 1.0, 1.0)])
    with Scratch(spark, "test") as scratch:
        validation = merge.validate_incoming_metrics(
            metrics.union(conflicting_df), metrics.limit(0), scratch.store
        )
        with capture_stage_metrics(spark) as stages:
            assert collect_sorted_rows(validation.refused, "price") == [(1.0,), (9.0,)]
    assert sum(stage.shuffled_rows for stage in stages) < ROW_COUNT / 10
