"""Queries that plan API requests by coin, keyword and time range."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import anomalies, backfill_walk, request_plans, watch_lists
from marketlake.operators.request_plans import PRICE_HISTORY_START, SEARCH_HISTORY_START
from marketlake.schemas import DEFAULT_CURRENCY
from marketlake.sources.snapshot import read_table, read_tables

# A fixed default keeps plans reproducible. The CLI passes its own ``run_time``.
DEFAULT_RUN_TIME = datetime(2022, 1, 4, 7)


def coin_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct watch list coins with their list names and entry counts."""
    return watch_lists.coin_universe(read_table(spark, data_dir, "watch_lists"))


def search_request_plan(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    start: datetime = SEARCH_HISTORY_START,
) -> DataFrame:
    """Plan two search requests per coin, each with a time range and output file key."""
    coin_meta = read_table(spark, data_dir, "raw_coin_meta")
    return request_plans.plan_search_requests(coin_meta, run_time, start)


def backfill_ranges(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    start: datetime = PRICE_HISTORY_START,
    currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Split each watch list coin's price backfill into 80-day requests that can run in parallel."""
    watch_lists_df = read_table(spark, data_dir, "watch_lists")
    return request_plans.backfill_ranges(watch_lists_df, run_time, start, currency)


def followup_ranges(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Plan the next request for each incomplete price backfill from its latest response."""
    watch_lists_df, responses = read_tables(
        spark, data_dir, "watch_lists", "chart_responses"
    )
    return backfill_walk.followup_ranges(
        watch_lists_df, responses, run_time, currency=currency
    )


def incremental_ranges(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Plan the daily fetch for each series, from its latest stored record to ``run_time``."""
    tables = read_tables(
        spark, data_dir, "raw_coin_meta", "lake_metrics", "lake_trends"
    )
    return request_plans.incremental_ranges(*tables, run_time, currency)


def gap_refill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan batched backfill requests covering all gaps in each coin's stored prices."""
    gaps = anomalies.price_gaps(read_table(spark, data_dir, "lake_metrics"))
    return request_plans.plan_gap_backfills(gaps)


def replay_backfill_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each price backfill and report its contiguous progress and next required request."""
    return backfill_walk.replay_walk(read_table(spark, data_dir, "chart_responses"))
