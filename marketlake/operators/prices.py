"""Per-coin price history: daily bars, hourly grids, rolling features and risk metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    sequence,
    stddev_samp,
    struct,
    when,
)

from marketlake.functions.stats import is_non_negative
from marketlake.functions.times import to_utc_date
from marketlake.operators import hourly
from marketlake.operators.ordered import (
    BLOCK,
    with_running_aggregates,
    with_time_blocks,
)
from marketlake.session import repartition_by_keys

EMA_SPANS = {"ema_fast": 24, "ema_slow": 168}
# Closes per EMA segment; their weights must stay well within the range of a double.
EMA_SEGMENT_SIZE = 512
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def previous_day_value(col_name: str) -> Column:
    """Return the coin's value on the previous calendar date, or null. Expects one row per coin-day."""
    window = Window.partitionBy("coin_id").orderBy("recorded_date")
    is_adjacent = lag("recorded_date").over(window) == date_sub("recorded_date", 1)
    return when(is_adjacent, lag(col_name).over(window))


def build_daily_bars(metrics: DataFrame) -> DataFrame:
    """Build OHLC bars per coin and UTC date, with the day-over-day return.

    Market cap and volume are snapshot values, so each day takes them from its closing sample.
    """

    def get_closing_value(col_name: str) -> Column:
        value = max_by(col_name, "recorded_at")
        return when(is_non_negative(value), value).alias(col_name)

    bars = (
        hourly.priced(metrics)
        .groupBy("coin_id", to_utc_date(col("recorded_at")).alias("recorded_date"))
        .agg(
            min_by("price", "recorded_at").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "recorded_at").alias("close_price"),
            get_closing_value("market_cap"),
            get_closing_value("volume"),
            count("*").alias("samples"),
        )
    )
    return bars.withColumn(
        "day_return", col("close_price") / previous_day_value("close_price") - 1
    )


def build_hourly_grid(metrics: DataFrame) -> DataFrame:
    """Build one row per hour from each coin's first close to its last, forward-filling gaps."""
    last_covered = coalesce(lead("hour").over(hourly.hourly_window()) - 1, col("hour"))
    return (
        hourly.get_hourly_closes(metrics)
        .withColumns({"own_hour": col("hour"), "last_covered": last_covered})
        .withColumn("hour", explode(sequence("own_hour", "last_covered")))
        .select(
            "coin_id",
            hourly.hour_start(),
            "close_price",
            "source_at",
            (col("hour") > col("own_hour")).alias("is_filled"),
        )
    )


def compute_rolling_features(metrics: DataFrame) -> DataFrame:
    """Compute the rolling mean, range and volatility per close. Windows span hours, not rows."""
    window_24h = hourly.hourly_window().rangeBetween(-23, 0)
    window_168h = hourly.hourly_window().rangeBetween(-167, 0)
    series = repartition_by_keys(hourly.get_hourly_closes(metrics), "coin_id")
    return series.withColumn("return_1h", hourly.past_return(1)).select(
        "coin_id",
        hourly.hour_start(),
        "close_price",
        avg("close_price").over(window_24h).alias("mean_24h"),
        avg("close_price").over(window_168h).alias("mean_168h"),
        F.min("close_price").over(window_24h).alias("low_24h"),
        F.max("close_price").over(window_24h).alias("high_24h"),
        count("return_1h").over(window_24h).alias("returns_24h"),
        stddev_samp("return_1h").over(window_24h).alias("volatility_24h"),
    )


def compute_ema_trend(metrics: DataFrame) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) over all of each coin's closes.

    Both are seeded with the first close. Missing hours are skipped and apply no decay.
    """
    step = row_number().over(hourly.hourly_window()) - 1
    series = hourly.get_hourly_closes(metrics).withColumn("step", step)
    series = series.withColumns(
        {
            "stretch": floor(col("step") / EMA_SEGMENT_SIZE),
            "offset": col("step") % EMA_SEGMENT_SIZE,
        }
    )
    decays = {name: 1 - 2 / (span + 1) for name, span in EMA_SPANS.items()}
    series = series.withColumns(
        {name: _segment_ema_contribution(decay) for name, decay in decays.items()}
    )
    series = series.withColumns(
        {name: _add_ema_carryover(name, decay) for name, decay in decays.items()}
    )
    return series.select("coin_id", hourly.hour_start(), "close_price", *EMA_SPANS)


def _segment_ema_contribution(decay: float) -> Column:
    """Compute the current segment's contribution to the EMA.

    Unrolled, the EMA is a sum of closes weighted by powers of the decay, which a running sum can
    compute. The history is segmented because the powers would otherwise underflow.
    """
    segment_window = Window.partitionBy("coin_id", "stretch").orderBy("hour")
    weight = when(col("step") == 0, 1.0).otherwise(1 - decay)
    decay_power = F.pow(lit(decay), EMA_SEGMENT_SIZE - 1 - col("offset"))
    return (
        F.sum(col("close_price") * weight * decay_power).over(segment_window)
        / decay_power
    )


def _add_ema_carryover(col_name: str, decay: float) -> Column:
    """Add the carryover from earlier segments, clamping to the closes' range to bound rounding error."""
    preceding = hourly.hourly_window().rowsBetween(Window.unboundedPreceding, -1)
    totals = collect_list(
        when(col("offset") == EMA_SEGMENT_SIZE - 1, col(col_name))
    ).over(preceding)
    carryover = aggregate(
        totals, lit(0.0), lambda acc, x: acc * decay**EMA_SEGMENT_SIZE + x
    )
    ema = col(col_name) + carryover * F.pow(lit(decay), col("offset") + 1)
    low, high = (
        agg_fn("close_price").over(hourly.hourly_window()) for agg_fn in (F.min, F.max)
    )
    return least(greatest(ema, low), high)


def max_drawdown(metrics: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown over all samples, with peak, trough and recovery times.

    Each timestamp is the earliest that qualifies, or null if the price never fell. The first pass
    finds the maximum drawdown; the second, joined by time block, finds its peak and recovery.
    """
    recorded_at = col("recorded_at")
    price = col("price")
    samples = with_time_blocks(
        hourly.priced(metrics).select("coin_id", recorded_at, price)
    )
    drawdown = struct(
        (price / col("peak") - 1).alias("fall"), recorded_at.alias("trough_at"), "peak"
    )
    max_drawdowns = (
        with_running_aggregates(samples, ["coin_id"], [recorded_at], F.max, peak=price)
        .groupBy("coin_id")
        .agg(
            F.min(drawdown).alias("worst"),
            sequence(F.min(BLOCK), F.max(BLOCK)).alias("blocks"),
        )
        .select("coin_id", "worst.*", explode("blocks").alias(BLOCK))
    )
    episodes = (
        samples.join(max_drawdowns, ["coin_id", BLOCK])
        .filter(price >= col("peak"))
        .groupBy("coin_id", "fall", "trough_at")
        .agg(
            F.min(recorded_at).alias("peak_at"),
            F.min(when(recorded_at > col("trough_at"), recorded_at)).alias(
                "recovered_at"
            ),
        )
    )
    timestamp_cols = [
        when(col("fall") < 0, col(name)).alias(name)
        for name in ("peak_at", "trough_at", "recovered_at")
    ]
    return episodes.select("coin_id", F.abs("fall").alias("drawdown"), *timestamp_cols)


def compute_return_quantiles(metrics: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantiles of each coin's hourly returns, with a rank error of ``1 / accuracy``."""
    quantiles = percentile_approx(
        "return_1h", list(RETURN_QUANTILES.values()), accuracy
    )
    return (
        hourly.returns(metrics)
        .groupBy("coin_id")
        .agg(
            count("*").alias("return_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(RETURN_QUANTILES)],
        )
    )
