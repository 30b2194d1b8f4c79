"""Detect price feed anomalies that pass validation: gaps, stale prices, spikes and supply jumps."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnan,
    lag,
    lead,
    lit,
    sort_array,
    try_divide,
    when,
)

from marketlake.functions.documents import let
from marketlake.functions.stats import is_positive, sorted_median
from marketlake.operators import hourly
from marketlake.operators.ordered import (
    with_running_aggregates,
    with_time_blocks,
    with_bounded_window_columns,
)
from marketlake.sources.files import materialize


def price_gaps(metrics: DataFrame) -> DataFrame:
    """Find pairs of consecutive samples with at least one missing clock hour between them."""
    hourly_bounds = metrics.groupBy("coin_id", hourly.sample_hour()).agg(
        F.min("recorded_at").alias("first_at"), F.max("recorded_at").alias("last_at")
    )
    missing_hours = col("hour") - lag("hour").over(hourly.hourly_window()) - 1
    return hourly_bounds.select(
        "coin_id",
        lag("last_at").over(hourly.hourly_window()).alias("gap_from"),
        col("first_at").alias("gap_to"),
        missing_hours.cast("long").alias("missing_hours"),
    ).filter(col("missing_hours") > 0)


def stale_runs(metrics: DataFrame, min_samples: int = 6) -> DataFrame:
    """Find runs of at least ``min_samples`` consecutive valid samples with an identical price.

    Samples whose price differs from both neighbors (normally nearly all of them) are filtered out
    before the rest are labeled with the start time of their run.
    """
    keys = ["coin_id"]
    recorded_at = col("recorded_at")
    price = col("price")

    def build_repeat_flags(window: WindowSpec) -> dict[str, Column]:
        return {
            "repeats": price.eqNullSafe(lag(price).over(window)),
            "is_repeated": price.eqNullSafe(lead(price).over(window)),
        }

    samples = with_time_blocks(hourly.priced(metrics).select(*keys, recorded_at, price))
    flagged_df = with_bounded_window_columns(
        samples, keys, [recorded_at], 1, build_repeat_flags
    )
    candidates = materialize(
        flagged_df.filter("repeats OR is_repeated") if min_samples > 1 else flagged_df
    )
    return (
        with_running_aggregates(
            candidates,
            keys,
            [recorded_at],
            F.max,
            run_from=when(~col("repeats"), recorded_at),
        )
        .groupBy(*keys, "run_from")
        .agg(
            F.max(recorded_at).alias("run_to"),
            count("*").alias("samples"),
            F.max(price).alias("price"),
        )
        .filter(col("samples") >= min_samples)
    )


def price_outliers(
    metrics: DataFrame, window_radius: int = 5, factor: float = 2.0
) -> DataFrame:
    """Find samples whose price is ``invalid`` or a ``spike`` relative to the rolling median.

    A spike differs by more than a factor of ``factor`` from the median of a centered window: the
    sample itself and ``window_radius`` valid samples on each side.
    """
    price = col("price")
    samples = metrics.select("coin_id", "recorded_at", price)

    def get_median_if_spike(sorted_prices: Column) -> Column:
        median = sorted_median(sorted_prices)
        return when((price > median * factor) | (price < median / factor), median)

    def build_local_median(window: WindowSpec) -> dict[str, Column]:
        window_prices = collect_list(price).over(
            window.rowsBetween(-window_radius, window_radius)
        )
        return {"local_median": let(sort_array(window_prices), get_median_if_spike)}

    valid_df = with_time_blocks(hourly.priced(samples))
    spikes = (
        with_bounded_window_columns(
            valid_df, ["coin_id"], ["recorded_at"], window_radius, build_local_median
        )
        .filter(col("local_median").isNotNull())
        .select(*samples.columns, "local_median", lit("spike").alias("reason"))
    )
    # Parquet min/max statistics exclude NaN, so a pushed-down range filter alone would skip NaNs.
    is_invalid = isnan(price) | ~is_positive(price)
    invalid_df = samples.filter(is_invalid).withColumn("reason", lit("invalid"))
    return spikes.unionByName(invalid_df, allowMissingColumns=True)


def supply_jumps(
    metrics: DataFrame, min_ratio: float = 0.95, max_ratio: float = 1.05
) -> DataFrame:
    """Find samples whose implied supply (market cap / price) jumps from the previous sample's."""
    supply_df = with_time_blocks(
        hourly.priced(metrics)
        .filter(is_positive(col("market_cap")))
        .select(
            "coin_id", "recorded_at", (col("market_cap") / col("price")).alias("supply")
        )
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_at": lag("recorded_at").over(window),
            "previous_supply": lag("supply").over(window),
        }

    return (
        with_bounded_window_columns(
            supply_df, ["coin_id"], ["recorded_at"], 1, build_lag_columns
        )
        .select("coin_id", "recorded_at", "previous_at", "supply", "previous_supply")
        .withColumn("supply_ratio", try_divide("supply", "previous_supply"))
        .filter(~col("supply_ratio").between(min_ratio, max_ratio))
    )
