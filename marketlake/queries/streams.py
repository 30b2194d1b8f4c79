"""Replay the streaming jobs by landing files in batches and restarting the job after each batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import interest
from marketlake.queries.trial import Trial
from marketlake.schemas import METRIC_KEY
from marketlake.sources.files import Folder
from marketlake.sources.raw_zone import RawZone
from marketlake.streaming import forecasts, live_prices, loads, monitors


def _replay_stream(
    trial: Trial, job: Callable[[RawZone, Folder], DataFrame], *table_names: str
) -> DataFrame:
    results = [
        job(trial.raw, trial.folder / "stream")
        for _ in trial.land_in_waves(*table_names)
    ]
    return results[-1]


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load price files into the lake as they land, and return the newly inserted samples."""
    trial = Trial(spark, data_dir).store("lake_metrics", with_time=True)
    for _ in trial.land_in_waves("raw_prices"):
        loads.ingest_metrics(trial.raw, trial.lake, trial.folder / "checkpoint")
    return trial.lake.coin_metrics.read().join(
        trial.table("lake_metrics"), METRIC_KEY, "left_anti"
    )


def stream_ingest_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load search-interest files into the lake as they land, and return the full trends table."""
    trial = Trial(spark, data_dir).store("lake_trends", with_time=True)
    for _ in trial.land_in_waves("raw_trends"):
        loads.ingest_trends(trial.raw, trial.lake, trial.folder / "checkpoint")
    return trial.lake.trends.read()


def stream_decode_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode charts into the raw zone as they land, and return progress per coin and currency."""
    trial = Trial(spark, data_dir)
    results = [
        loads.decode_charts(trial.responses, trial.raw, trial.folder / "stream")
        for _ in trial.land_in_waves("chart_responses", by="fetched_at")
    ]
    return results[-1]


def stream_decode_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode search responses into the raw zone as they land, and return all decoded records."""
    trial = Trial(spark, data_dir)
    for _ in trial.land_in_waves("interest_responses", by="fetched_at"):
        loads.decode_interest(trial.responses, trial.raw, trial.folder / "stream")
    return interest.cast_trend_records(trial.raw.read_trends().drop("landed_at"))


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest price; late-arriving older samples never overwrite it."""
    return _replay_stream(
        Trial(spark, data_dir), live_prices.latest_prices, "raw_prices"
    )


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly OHLC bars per coin, updated whenever a late sample arrives."""
    return _replay_stream(Trial(spark, data_dir), live_prices.hourly_bars, "raw_prices")


def stream_price_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prices to 'token' trend rows by coin and hour, even if they arrive days apart."""
    trial = Trial(spark, data_dir)
    return _replay_stream(
        trial, live_prices.price_interest_pairs, "raw_prices", "raw_trends"
    )


def stream_landing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, new, duplicate and late rows in each delivery of price files."""
    return _replay_stream(
        Trial(spark, data_dir), monitors.landing_quality, "raw_prices"
    )


def stream_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's contiguous sample ranges, merged when late rows fill a gap."""
    return _replay_stream(Trial(spark, data_dir), monitors.coverage_spans, "raw_prices")


def stream_issue_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each exchange coin's next-hour close using the data available at each landing."""
    trial = Trial(spark, data_dir)
    static_tables = [
        trial.table(name) for name in ("lake_metrics", "lake_trends", "watch_lists")
    ]

    def run_forecast_job(raw: RawZone, folder: Folder) -> DataFrame:
        return forecasts.issue_forecasts(raw, *static_tables, folder)

    return _replay_stream(trial, run_forecast_job, "raw_prices", "raw_trends")
