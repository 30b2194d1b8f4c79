"""Streaming inference with the linear baseline: next-hour exchange coin prices after each landing.

A forecast needs only a coin's latest hour and the previous one, and the latest hour never
decreases. Older rows are therefore pruned from the state, regardless of history length.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    exp,
    explode,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from marketlake import schemas
from marketlake.functions.stats import log_ratio
from marketlake.functions.times import utc
from marketlake.models import linear
from marketlake.operators import hourly, merge, star
from marketlake.operators.joins import join_lookup
from marketlake.operators.profiling import union_by_name
from marketlake.operators.watch_lists import filter_exchange_coins
from marketlake.schemas import DOUBLE, METRIC_KEY, STRING, TIMESTAMP
from marketlake.session import cached
from marketlake.sources.files import Folder, Scratch
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.tables import MAX_BROADCAST_ROWS, Table
from marketlake.streaming.live_prices import SAMPLE_OR_READING
from marketlake.streaming.runner import drain, source_options
from marketlake.streaming.state import BatchLog, VersionedTable

FORECAST = schemas.struct(
    issued_at=TIMESTAMP,
    coin_id=STRING,
    hour_start=TIMESTAMP,
    close_price=DOUBLE,
    predicted_close=DOUBLE,
)

_MODEL_SCHEMA = schemas.struct(**dict.fromkeys(linear.COEFFICIENTS, DOUBLE))
_STATE_SCHEMA = schemas.with_landed_at(SAMPLE_OR_READING)
_FITTED = "_FITTED"
# Sentinel landing time that orders stored rows before any landed file.
_STORED_LANDED_AT = datetime(1900, 1, 1)


def issue_forecasts(
    raw: RawZone,
    metrics: DataFrame,
    trends: DataFrame,
    watch_lists: DataFrame,
    folder: Folder,
) -> DataFrame:
    """Issue forecasts for each landing since the last run and return the full forecast history.

    The first run fits the model on the stored ``metrics`` and ``trends`` and saves it in
    ``folder``. Forecasts use those facts plus the data available as of each landing. Rows that
    landed at or before the last issue time only contribute to later forecasts.
    """
    model = _load_or_fit_model(Table(folder, "model", _MODEL_SCHEMA), metrics, trends)
    forecast_log = BatchLog(folder, "forecasts", FORECAST)
    state_table = VersionedTable(
        folder, "recent", schemas.extend_schema(_STATE_SCHEMA, issued_until=TIMESTAMP)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def update_state(state: DataFrame) -> DataFrame:
            last_issued_at = (
                state.agg(F.max("issued_until")).first()[0] or _STORED_LANDED_AT
            )
            landings = batch.select("landed_at").distinct().collect()
            issue_times = [
                landed_at for (landed_at,) in landings if landed_at > last_issued_at
            ]
            if not batch_id:
                history = union_by_name([hourly.priced(metrics), trends]).select(
                    "*", hourly.sample_hour()
                )
                state = _prune_state(history, scratch).withColumn(
                    "landed_at", utc(_STORED_LANDED_AT)
                )
            observations = scratch.store(
                _compact_observations(union_by_name([state, batch]))
            )
            forecasts = _compute_forecasts(
                filter_exchange_coins(observations, watch_lists), issue_times, model
            )
            forecast_log.write(batch_id, forecasts)
            issued_until = utc(max([last_issued_at, *issue_times]))
            return _prune_state(observations, scratch).withColumn(
                "issued_until", issued_until
            )

        with cached(batch), Scratch(folder.spark, "batch") as scratch:
            state_table.update(batch_id, update_state)

    prices = star.parse_prices(raw.stream_prices(**source_options()), "landed_at")
    readings = star.parse_trends(raw.stream_trends(**source_options()), "landed_at")
    drain(
        union_by_name([prices, readings]).select(_STATE_SCHEMA.names),
        folder / "checkpoint",
        process_batch,
    )
    return forecast_log.read()


def _load_or_fit_model(
    table: Table, metrics: DataFrame, trends: DataFrame
) -> dict[str, Column]:
    """Load the saved coefficients, fitting them first if needed. All are 0 without a unique fit."""
    if _FITTED not in table.folder.names():
        table.replace(
            linear.fit_coefficients(linear.examples(metrics, trends.distinct()))
        )
        table.folder.mark(_FITTED)
    return {
        name: lit(value or 0.0) for name, value in table.read().first().asDict().items()
    }


def _compact_observations(observations: DataFrame) -> DataFrame:
    """Keep the close per coin, hour and landing, and the earliest landing of each reading."""
    samples = merge.drop_null_rows(
        hourly.priced(observations).select(*METRIC_KEY, "price", "landed_at")
    )
    closes = (
        samples.groupBy("coin_id", hourly.sample_hour(), "landed_at")
        .agg(F.max(struct("recorded_at", "price")).alias("close"))
        .select("coin_id", "close.*", "landed_at")
    )
    readings = merge.drop_null_rows(
        observations.select(*schemas.TRENDS.names, "landed_at")
    )
    readings = readings.groupBy(schemas.TRENDS.names).agg(
        F.min("landed_at").alias("landed_at")
    )
    return union_by_name([closes, readings]).select("*", hourly.sample_hour())


def _prune_state(observations: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop rows older than the hour before each coin's latest price. Unpriced coins keep all rows.

    The latest hours are counted up front to decide on a broadcast join. Otherwise Spark would
    shuffle every row before detecting that the lookup side is small.
    """
    latest_hours = (
        observations.filter("price IS NOT NULL")
        .groupBy("coin_id")
        .agg(F.max("hour").alias("newest"))
    )
    latest_hours = scratch.store(latest_hours)
    if latest_hours.count() <= MAX_BROADCAST_ROWS:
        latest_hours = broadcast(latest_hours)
    return join_lookup(observations, latest_hours, ["coin_id"], "left").filter(
        "newest IS NULL OR hour >= newest - 1"
    )


def _compute_forecasts(
    observations: DataFrame, issue_times: list[datetime], model: dict[str, Column]
) -> DataFrame:
    """Compute a forecast per issue time and coin from the latest two hours as of that time."""
    issued_at = explode(array(*map(utc, issue_times)).cast("array<timestamp_ntz>"))
    is_available = col("landed_at") <= col("issued_at")
    required_hours = (
        observations.filter("price IS NOT NULL")
        .groupBy("coin_id", "landed_at")
        .agg(F.max("hour").alias("hour"))
        .withColumn("issued_at", issued_at)
        .filter(is_available)
        .groupBy("coin_id", "issued_at")
        .agg(F.max("hour").alias("newest"))
        .withColumn("hour", explode(sequence(col("newest") - 1, "newest")))
    )

    def aggregate_at_lag(lag_hours: int) -> tuple[Column, Column]:
        is_target_hour = col("hour") == col("newest") - lag_hours
        sample = when(
            col("price").isNotNull(), struct("recorded_at", "landed_at", "price")
        )
        return F.max(when(is_target_hour, sample))["price"], avg(
            when(is_target_hour, col("trend_value"))
        )

    (close, score), (previous_close, previous_score) = aggregate_at_lag(
        0
    ), aggregate_at_lag(1)
    features = (
        required_hours.join(observations, ["coin_id", "hour"])
        .filter(is_available)
        .groupBy("issued_at", "coin_id", "newest")
        .agg(
            close.alias("close_price"),
            zeroifnull(log_ratio(close, previous_close)).alias("return_1h"),
            zeroifnull(score - previous_score).alias("interest_change"),
        )
    )
    predicted_close = (col("close_price") * exp(linear.predicted_return())).alias(
        "predicted_close"
    )
    model_inputs = features.withColumnRenamed("newest", "hour").withColumns(model)
    return model_inputs.select(
        "issued_at", "coin_id", hourly.hour_start(), "close_price", predicted_close
    )
