"""Intermediate results of the larger jobs, for tracing a bad row to the stage that produced it."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import (
    charts,
    interest,
    metadata,
    price_interest,
    profiling,
    request_plans,
    star,
)
from marketlake.plans.build import publish
from marketlake.queries.trial import Trial
from marketlake.sources.snapshot import read_table, read_tables


def _build_star_schema(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    meta, *facts = read_tables(
        spark, data_dir, "raw_coin_meta", "lake_metrics", "lake_trends"
    )
    return star.build_star_schema(star.build_coins_dimension(meta), *facts)


def flatten_coin_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid metadata documents, before selecting the latest per coin."""
    responses = read_table(spark, data_dir, "meta_responses")
    return metadata.flatten_metadata(metadata.parse_metadata(responses))


def explode_pair_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each chart into timestamped values, before its three series are aligned."""
    return charts.explode_chart_points(
        charts.parse_charts(read_table(spark, data_dir, "chart_responses"))
    )


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each chart's price, market cap and volume by time, before daily charts are dropped."""
    responses = read_table(spark, data_dir, "chart_responses")
    return charts.explode_chunk_samples(charts.decode_charts(responses))


def hourly_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples from all hourly charts, before they are written to the raw zone."""
    responses = read_table(spark, data_dir, "chart_responses")
    return charts.build_hourly_history(charts.decode_charts(responses))


def expand_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search keywords for each coin, before request ranges are planned."""
    return request_plans.build_search_keywords(
        read_table(spark, data_dir, "raw_coin_meta")
    )


def interest_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful searches in long format, before deduplication by output file."""
    parsed = interest.parse_interest(read_table(spark, data_dir, "interest_responses"))
    return interest.to_long_format(
        interest.get_successful_searches(parsed), "request_id"
    )


def scan_meta_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata as strings after a CSV round trip."""
    return Trial(spark, data_dir).land("raw_coin_meta").raw.read_meta()


def scan_price_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price rows as strings, with their landing time, after a CSV round trip."""
    return Trial(spark, data_dir).land("raw_prices").raw.read_prices()


def scan_trends_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend rows as strings, with their landing time, after a CSV round trip."""
    return Trial(spark, data_dir).land("raw_trends").raw.read_trends()


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize missing metadata values to null, before deduplication by coin."""
    return star.clean_coins(read_table(spark, data_dir, "raw_coin_meta"))


def union_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct timestamps of both fact tables, which are the time dimension's keys."""
    return star.get_distinct_timestamps(
        *read_tables(spark, data_dir, "lake_metrics", "lake_trends")
    )


def scan_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four star schema tables, then read back and profile each one."""
    lake = Trial(spark, data_dir).lake
    publish(lake, _build_star_schema(spark, data_dir))
    return profiling.union_with_labels(
        {name: profiling.profile_columns(df) for name, df in lake.read().items()}
    )


def preview_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the coins and time dimensions, ordered by key."""
    tables = _build_star_schema(spark, data_dir)
    keys = {"coins": "coin_id", "time": "recorded_at"}
    return profiling.union_with_labels(
        {
            name: profiling.preview_table(tables[name], [key])
            for name, key in keys.items()
        }
    )


def filter_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trend rows whose keyword contains 'token', before the join to prices."""
    return price_interest.filter_by_keyword(read_table(spark, data_dir, "lake_trends"))


def join_metrics_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored price samples to the time dimension."""
    tables = _build_star_schema(spark, data_dir)
    return star.with_calendar(tables["coin_metrics"], tables["time"])


def join_trends_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored trend rows to the time dimension."""
    tables = _build_star_schema(spark, data_dir)
    return star.with_calendar(tables["trends"], tables["time"])


def join_coin_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the coin's ticker and name to each stored price sample, dropping unknown coins."""
    metrics, meta = read_tables(spark, data_dir, "lake_metrics", "raw_coin_meta")
    return star.with_coin_names(metrics, star.get_coin_names(meta))
