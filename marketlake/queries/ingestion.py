"""Queries that ingest landed API responses into the raw zone and report on the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake import schemas
from marketlake.functions.parsing import parse_double, parse_timestamp
from marketlake.operators import charts, failures, interest, metadata, profiling
from marketlake.plans import ingest
from marketlake.queries.trial import Trial
from marketlake.sources.snapshot import read_table, read_tables


def ingest_coin_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each watch list coin's latest metadata into the metadata CSV and read it back."""
    trial = Trial(spark, data_dir).land("watch_lists", "meta_responses")
    ingest.ingest_metadata(trial.responses, trial.raw, trial.lake.quarantine)
    block_time = parse_double(col("block_time_in_minutes"))
    return trial.raw.read_meta().withColumn("block_time_in_minutes", block_time)


def ingest_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse chart responses into one price CSV per coin and currency, and read them back."""
    trial = Trial(spark, data_dir).land("chart_responses")
    ingest.ingest_prices(trial.responses, trial.raw, trial.lake.quarantine)
    raw_prices = trial.raw.read_all_prices().fillna({"coin_id": ""})
    return raw_prices.select(
        "coin_id",
        "currency",
        parse_timestamp(col("date")).alias("date"),
        *[parse_double(col(name)).alias(name) for name in schemas.MEASURES],
    )


def ingest_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write search interest to one CSV per coin, keyword and start date, and read them back."""
    trial = Trial(spark, data_dir).land("interest_responses")
    ingest.ingest_interest(trial.responses, trial.raw, trial.lake.quarantine)
    trends = interest.cast_trend_records(trial.raw.read_trends_by_file())
    return trends.select("file_key", *schemas.TREND_FILE.names)


def chunk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chart response's status, sample count, time range and hourly or daily cadence."""
    responses = read_table(spark, data_dir, "chart_responses")
    return charts.chunk_summary(charts.decode_charts(responses))


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses with no usable data and return them with their rejection reasons."""
    failed_calls = failures.failed_calls(_responses(spark, data_dir))
    quarantined = Trial(spark, data_dir).saved("quarantine/responses", failed_calls)
    return quarantined.select(
        "source", "request_id", "coin_id", "fetched_at", "http_status", "reason"
    )


def pending_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests that have no successful retry, with their attempt counts."""
    return failures.pending_retries(_responses(spark, data_dir))


def _responses(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, f"{name}_responses")
        for name in failures.PARSERS
    }


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested rows per keyword, per coin and in total."""
    return profiling.ingest_counts(
        *read_tables(spark, data_dir, "raw_prices", "raw_trends")
    )


def running_ingest_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and running total for each search interest request."""
    responses = read_table(spark, data_dir, "interest_responses")
    return interest.running_total(interest.parse_interest(responses))


def reconcile_charts_with_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fetched prices with the lake and count new, unchanged and revised prices per coin."""
    responses = read_table(spark, data_dir, "chart_responses")
    return charts.reconcile_with_lake(
        responses, read_table(spark, data_dir, "lake_metrics")
    )


def coin_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each coin's ticker and name, with validity periods."""
    responses = read_table(spark, data_dir, "meta_responses")
    return metadata.build_name_history(metadata.parse_metadata(responses))


def stitch_interest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each keyword's weekly windows to a common scale using their overlaps."""
    return interest.stitch_windows(read_table(spark, data_dir, "interest_responses"))
