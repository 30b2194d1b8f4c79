"""Data freshness and late-arriving records for each watched coin at the daily deadline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketlake.functions.times import to_utc_date
from marketlake.operators import hourly, merge, star
from marketlake.operators.profiling import union_with_labels, union_by_name
from marketlake.schemas import METRIC_KEY

# Offsets from midnight: when the data is due, and the earliest event time that counts as fresh.
DEADLINE = timedelta(hours=7)
FRESH_FROM = timedelta(hours=5)


def morning_freshness(
    watch_lists: DataFrame,
    raw_prices: DataFrame,
    raw_trends: DataFrame,
    metrics: DataFrame,
    trends: DataFrame,
) -> DataFrame:
    """Report price and trend freshness per watched coin at the deadline of each landing date.

    Each deadline is evaluated against the lake plus the data landed by then. ``late_`` columns
    count distinct event times up to the deadline that only landed after it. Facts are aggregated to
    changes per coin and day, and running aggregates over those evaluate all deadlines at once.
    """
    landed_prices = hourly.priced(star.parse_prices(raw_prices, "landed_at"))
    landed_trends = merge.drop_null_rows(star.parse_trends(raw_trends, "landed_at"))
    daily_changes = {
        "price": _compute_daily_changes(landed_prices, hourly.priced(metrics)),
        "trend": _compute_daily_changes(landed_trends, trends),
    }

    landing_dates = union_by_name(
        raw_df.select(to_utc_date(col("landed_at")))
        for raw_df in (raw_prices, raw_trends)
    )
    days = lit([day for (day,) in landing_dates.distinct().collect()]).cast(
        "array<date>"
    )
    deadlines = (
        watch_lists.select("coin_id").distinct().withColumn("day", explode(days))
    )

    running_window = Window.partitionBy("coin_id").orderBy("day")
    midnight = col("day").cast("timestamp_ntz")
    last_at_cols = {}
    status_cols = {}
    late_count_cols = {}
    for kind in daily_changes:
        matches_kind = col("kind") == kind
        last_at = F.max(when(matches_kind, col("newest"))).over(running_window)
        is_fresh = last_at >= midnight + lit(FRESH_FROM)
        last_at_cols[f"last_{kind}_at"] = last_at
        status_cols[f"{kind}_status"] = (
            when(is_fresh, "fresh").when(~is_fresh, "stale").otherwise("missing")
        )
        late_count_cols[f"late_{kind}_times"] = zeroifnull(
            F.sum(when(matches_kind, col("late"))).over(running_window)
        )
    return (
        union_by_name([union_with_labels(daily_changes, "kind"), deadlines])
        .withColumns(last_at_cols | status_cols | late_count_cols)
        .filter("kind IS NULL")
        .select(
            (midnight + lit(DEADLINE)).alias("deadline"),
            "coin_id",
            *last_at_cols,
            *status_cols,
            *late_count_cols,
        )
    )


def _next_deadline_date(timestamp_col: str) -> Column:
    """Return the date of the first deadline at or after a timestamp."""
    return date_add(
        to_utc_date(col(timestamp_col) - lit(DEADLINE + timedelta(microseconds=1))), 1
    )


def _compute_daily_changes(landed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compute the latest newly available event time and the late-count delta per coin and ``day``.

    A record is late from the deadline at which it was due until the first at which it had landed.
    """
    due_date = _next_deadline_date("recorded_at")
    arrival_date = _next_deadline_date("landed_at")
    first_arrivals = landed_df.dropna(subset=METRIC_KEY).groupBy(METRIC_KEY)
    first_arrivals = first_arrivals.agg(F.min("landed_at").alias("landed_at"))
    late_arrivals = first_arrivals.filter(arrival_date > due_date).join(
        stored_df, METRIC_KEY, "left_anti"
    )
    late_deltas = [
        struct(day.alias("day"), lit(delta).alias("late"))
        for day, delta in ((due_date, 1), (arrival_date, -1))
    ]
    events = [
        stored_df.select("coin_id", due_date.alias("day"), "recorded_at"),
        first_arrivals.select(
            "coin_id", greatest(due_date, arrival_date).alias("day"), "recorded_at"
        ),
        late_arrivals.select("coin_id", inline(array(*late_deltas))),
    ]
    events_by_day = union_by_name(events).groupBy("coin_id", "day")
    return events_by_day.agg(
        F.max("recorded_at").alias("newest"), F.sum("late").alias("late")
    )
