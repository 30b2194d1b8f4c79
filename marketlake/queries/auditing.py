"""Data audits: quality checks, profiling, and detection of anomalies the checks do not catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake import schemas
from marketlake.operators import (
    anomalies,
    freshness,
    metadata,
    profiling,
    quality,
    star,
)
from marketlake.queries.trial import Trial
from marketlake.sources.snapshot import read_table, read_tables

_FACTS = ("lake_metrics", "lake_trends")


def check_coin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw prices for duplicate keys and nulls."""
    metrics = star.build_metrics_fact(read_table(spark, data_dir, "raw_prices"))
    return quality.build_rule_report(quality.audit_metrics(metrics)).drop("blocking")


def check_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw trends for duplicate rows, nulls and conflicting scores."""
    trends = star.build_trends_fact(read_table(spark, data_dir, "raw_trends"))
    return quality.build_rule_report(quality.audit_trends(trends))


def check_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lake against the data dictionary rules for scores, currencies and coin ids."""
    metrics, trends, meta = read_tables(spark, data_dir, *_FACTS, "raw_coin_meta")
    return quality.check_dictionary(metrics, trends, star.clean_coins(meta))


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw keys with conflicting values, to trace a failed quality check to its source files."""
    return quality.find_conflicting_keys(
        *read_tables(spark, data_dir, "raw_prices", "raw_trends")
    )


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with missing or unparseable values, listing the invalid columns."""
    trial = Trial(spark, data_dir)
    fields = {"raw_prices": star.price_fields(), "raw_trends": star.trend_fields()}
    invalid_by_table = {
        name: quality.unreadable_rows(trial.table(name), fields[name])
        for name in fields
    }
    quarantined = trial.saved(
        "quarantine/unreadable_rows", profiling.union_with_labels(invalid_by_table)
    )
    raw_date = col("date").alias("raw_date")
    return quarantined.select(
        "table_name", "coin_id", "keyword", raw_date, "landed_at", "bad_columns"
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and null counts of the raw and stored tables."""
    table_names = ("raw_coin_meta", "raw_prices", "raw_trends", *_FACTS)
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return profiling.union_with_labels(
        {name: profiling.profile_columns(df) for name, df in tables.items()}
    )


def preview_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of each stored fact table, ordered by key."""
    metrics, trends = read_tables(spark, data_dir, *_FACTS)
    return profiling.union_with_labels(
        {
            "lake_metrics": profiling.preview_table(metrics, schemas.METRIC_KEY),
            "lake_trends": profiling.preview_table(trends, schemas.TRENDS.names),
        }
    )


def coin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each coin is watched and has metadata, and its hours of price and trend data."""
    watch_lists, meta, *facts = read_tables(
        spark, data_dir, "watch_lists", "raw_coin_meta", *_FACTS
    )
    return profiling.coin_coverage(watch_lists, star.clean_coins(meta), *facts)


def morning_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness and late-arriving data for each watched coin as of 7 am each day."""
    tables = read_tables(
        spark, data_dir, "watch_lists", "raw_prices", "raw_trends", *_FACTS
    )
    return freshness.morning_freshness(*tables)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct coins, coin-hours and timestamps to size the time dimension cheaply."""
    facts = {name: read_table(spark, data_dir, name) for name in _FACTS}
    return profiling.approx_distinct_profile(facts)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each coin's hourly history as ranges to backfill."""
    return anomalies.price_gaps(read_table(spark, data_dir, "lake_metrics"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive samples in which a coin's price did not change."""
    return anomalies.stale_runs(read_table(spark, data_dir, "lake_metrics"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid prices and prices more than twice or less than half the rolling median."""
    return anomalies.price_outliers(read_table(spark, data_dir, "lake_metrics"))


def supply_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples where a coin's implied supply changed by more than 5%."""
    return anomalies.supply_jumps(read_table(spark, data_dir, "lake_metrics"))


def shared_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins that share a ticker, which makes their search keywords ambiguous."""
    return metadata.shared_tickers(read_table(spark, data_dir, "raw_coin_meta"))


def related_coin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins linked by shared accounts or repositories, as they are not independent samples."""
    return metadata.find_related_coin_groups(
        read_table(spark, data_dir, "raw_coin_meta")
    )
