"""Queries that build the star schema from the raw zone, along with its downstream tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import price_interest, profiling, star
from marketlake.operators.request_plans import PRICE_HISTORY_START
from marketlake.plans import build, warehouse
from marketlake.plans.currencies import build_quotes, plan_quotes
from marketlake.queries.collection import DEFAULT_RUN_TIME
from marketlake.queries.trial import Trial

_RAW_TABLES = ("raw_coin_meta", "raw_prices", "raw_trends")
_RESPONSE_TABLES = (
    "watch_lists",
    "meta_responses",
    "chart_responses",
    "interest_responses",
)
TRIAL_DATABASE = "marketlake_trial"


def build_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coins dimension from the metadata CSV, with one cleaned row per coin."""
    trial = Trial(spark, data_dir).land("raw_coin_meta")
    return trial.saved("coins", star.build_coins_dimension(trial.raw.read_meta()))


def build_coin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated rows from the price CSV files, before quality checks."""
    return star.build_metrics_fact(
        Trial(spark, data_dir).land("raw_prices").raw.read_prices()
    )


def build_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated rows from the search-interest CSV files, before quality checks."""
    return star.build_trends_fact(
        Trial(spark, data_dir).land("raw_trends").raw.read_trends()
    )


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension, with calendar fields for every raw price or trend timestamp."""
    trial = Trial(spark, data_dir)
    prices = star.parse_prices(trial.table("raw_prices"))
    trends = star.parse_trends(trial.table("raw_trends"))
    return trial.saved("time", star.build_time_dimension(prices, trends))


def build_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake if quality checks pass; report violations and publish status per table."""
    trial = Trial(spark, data_dir).land(*_RAW_TABLES)
    return build.build_lake(trial.raw, trial.lake).report


def build_lake_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake, quarantining invalid rows; report written and quarantined row counts."""
    trial = Trial(spark, data_dir).land(*_RAW_TABLES)
    build.build_lake_with_quarantine(trial.raw, trial.lake)
    return build.describe_build(trial.lake)


def responses_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load API responses through the raw zone into the lake; report fact row counts per coin."""
    trial = Trial(spark, data_dir).land(*_RESPONSE_TABLES)
    lake = trial.lake
    build.responses_to_lake(trial.responses, trial.raw, lake)
    return profiling.count_facts_per_coin(
        lake.coins.read(), lake.coin_metrics.read(), lake.trends.read()
    )


def multi_currency_lake(
    spark: SparkSession,
    data_dir: str,
    currencies: Sequence[str] = ("usd", "eur"),
    run_time: datetime = DEFAULT_RUN_TIME,
    start: datetime = PRICE_HISTORY_START,
) -> DataFrame:
    """Write prices in all currencies to one table, and plan the next request for each series."""
    trial = Trial(spark, data_dir)
    watch_lists = trial.table("watch_lists")
    responses = trial.table("chart_responses")
    build_quotes(responses, trial.lake)
    return plan_quotes(watch_lists, responses, trial.lake, currencies, run_time, start)


def daily_summary_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from the raw zone, then average price and 'token' interest per coin and day."""
    trial = Trial(spark, data_dir).land(*_RAW_TABLES)
    lake = trial.lake
    build.build_lake_with_quarantine(trial.raw, lake)
    metrics = lake.coin_metrics.read()
    trends = lake.trends.read()
    return price_interest.build_daily_summary(metrics, trends, lake.coins.read())


def partition_facts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fact tables partitioned by date, and profile each partition."""
    lake = Trial(spark, data_dir).store("lake_metrics", "lake_trends").lake
    facts = (lake.coin_metrics, lake.trends)
    return profiling.union_with_labels(
        {fact.name: profiling.profile_by_date(fact.read()) for fact in facts}
    )


def load_analyst_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily facts, dimensions and dashboard tables into the catalog; report control totals."""
    trial = Trial(spark, data_dir)
    coins = star.build_coins_dimension(trial.table("raw_coin_meta"))
    facts = trial.table("lake_metrics"), trial.table("lake_trends")
    return warehouse.load_warehouse(
        coins, *facts, trial.folder / "warehouse", TRIAL_DATABASE
    )
