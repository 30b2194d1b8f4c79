"""Hourly time series shared by the research operators.

A coin's *close* is its latest finite, positive price in a UTC hour. Its *return* is the log ratio
of that close to the previous clock hour's, and its *interest* is its mean score in the hour.
Samples are aggregated by coin and hour before any per-coin sort. This caps each series at 8,784
rows a year regardless of sampling rate, so windows partitioned by coin are safe.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lead, max_by, when

from marketlake.functions import times
from marketlake.functions.keywords import KEYWORD_TYPES, mean_score
from marketlake.functions.stats import is_positive, log_ratio


def hourly_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by hour."""
    return Window.partitionBy("coin_id").orderBy("hour")


def sample_hour() -> Column:
    """Return a fact row's ``hour`` as hours since the Unix epoch."""
    return times.to_epoch_hours(col("recorded_at")).alias("hour")


def hour_start() -> Column:
    """Convert the ``hour`` column to the timestamp shown in reports."""
    return times.hour_start(col("hour")).alias("hour_start")


def shift_by_hours(column_name: str, hours: int) -> Column:
    """Return the coin's value exactly ``hours`` later (earlier if negative), or null if missing."""
    if abs(hours) > 1:
        return F.max(column_name).over(hourly_window().rangeBetween(hours, hours))
    is_adjacent = lead("hour", hours).over(hourly_window()) == col("hour") + hours
    return when(is_adjacent, lead(column_name, hours).over(hourly_window()))


def past_return(hours: int) -> Column:
    """Compute the trailing close-to-close log return over ``hours`` hours."""
    return log_ratio(col("close_price"), shift_by_hours("close_price", -hours))


def future_return(hours: int) -> Column:
    """Compute the forward close-to-close log return over ``hours`` hours."""
    return log_ratio(shift_by_hours("close_price", hours), col("close_price"))


def interest_change() -> Column:
    """Compute the change in interest since the previous clock hour."""
    return col("interest") - shift_by_hours("interest", -1)


def priced(metrics: DataFrame) -> DataFrame:
    """Keep samples with a usable price. Load validation allows NaN, zero and negative prices."""
    return metrics.filter(is_positive(col("price")))


def get_hourly_closes(metrics: DataFrame) -> DataFrame:
    """Return ``close_price`` per coin and hour, with the closing sample's time and market cap."""
    return (
        priced(metrics)
        .groupBy("coin_id", sample_hour())
        .agg(
            max_by("price", "recorded_at").alias("close_price"),
            max_by("market_cap", "recorded_at").alias("market_cap"),
            F.max("recorded_at").alias("source_at"),
        )
    )


def returns(metrics: DataFrame) -> DataFrame:
    """Compute ``(coin_id, hour, return_1h)``, dropping rows with a null return."""
    hourly_returns = get_hourly_closes(metrics).select(
        "coin_id", "hour", past_return(1).alias("return_1h")
    )
    return hourly_returns.filter(col("return_1h").isNotNull())


def build_hourly_panel(metrics: DataFrame, trends: DataFrame) -> DataFrame:
    """Aggregate ``close_price``, ``interest`` and interest by keyword type per coin and hour.

    The facts are unioned and aggregated together, which covers the hours of both without a join.
    """
    prices = priced(metrics).select(
        "coin_id", sample_hour(), "price", col("recorded_at").alias("priced_at")
    )
    readings = trends.select("coin_id", sample_hour(), "keyword", "trend_value")
    return (
        prices.unionByName(readings, allowMissingColumns=True)
        .groupBy("coin_id", "hour")
        .agg(
            max_by("price", "priced_at").alias("close_price"),
            avg("trend_value").alias("interest"),
            *[
                mean_score(keyword_type).alias(f"{keyword_type}_interest")
                for keyword_type in KEYWORD_TYPES
            ],
        )
    )
