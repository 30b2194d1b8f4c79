"""Walk-forward backtest of a trading strategy based on the linear baseline's forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from marketlake.functions.stats import varies
from marketlake.models import linear
from marketlake.operators import hourly
from marketlake.operators.watch_lists import filter_exchange_coins
from marketlake.sources.files import materialize

DEFAULT_FEE = 0.002
HOURS_PER_YEAR = 365 * 24


def backtest(
    metrics: DataFrame,
    trends: DataFrame,
    watch_lists: DataFrame,
    fee: float = DEFAULT_FEE,
) -> DataFrame:
    """Backtest holding each exchange coin whenever its forecast return exceeds the round-trip fee.

    Each hour's forecast comes from a model fitted on earlier dates only. ``fee`` is the log return
    lost on each buy and each sell. Returns are sums of unclipped log returns; ``hold_return`` is
    the buy-and-hold return over all tested hours, excluding fees.
    """
    is_held = col("held")
    next_return = col("next_return")
    net_return = col("net")
    equity = F.sum(net_return).over(hourly.hourly_window())
    peak_equity = greatest(F.max("equity").over(hourly.hourly_window()), lit(0.0))
    sharpe = try_divide(avg(net_return), stddev_samp(net_return)) * HOURS_PER_YEAR**0.5
    return (
        compute_positions(metrics, trends, watch_lists, fee)
        .withColumn("equity", equity)
        .withColumn("below_peak", col("equity") - peak_equity)
        .groupBy("coin_id")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("hours_tested"),
            count_if(is_held).alias("hours_held"),
            count_if("buys").alias("round_trips"),
            try_divide(count_if(is_held & (next_return > 0)), count_if(is_held)).alias(
                "hit_rate"
            ),
            F.sum("gross").alias("gross_return"),
            F.sum(net_return).alias("net_return"),
            F.sum(next_return).alias("hold_return"),
            when(varies(net_return), sharpe).alias("sharpe_ratio"),
            (1 - exp(F.min("below_peak"))).alias("max_drawdown"),
        )
    )


def compute_positions(
    metrics: DataFrame,
    trends: DataFrame,
    watch_lists: DataFrame,
    fee: float = DEFAULT_FEE,
) -> DataFrame:
    """Compute the position and its gross and net returns for each tested coin-hour.

    ``held`` means the coin is held until the next close. Positions are closed before any hour
    without a forecast, so they never span a data gap.
    """
    examples_df = materialize(linear.examples(metrics, trends))
    daily_fits = materialize(
        linear.fit_per_day(examples_df).select(
            "target_date", "intercept", "return_coef", "interest_coef"
        )
    )
    is_held = col("held")
    is_buy, is_sell = (
        is_held & ~hourly.shift_by_hours("held", offset).eqNullSafe(True)
        for offset in (-1, 1)
    )
    gross_return = when(is_held, col("next_return")).otherwise(0.0)
    return (
        filter_exchange_coins(examples_df, watch_lists)
        .join(daily_fits, "target_date")
        .withColumn("held", linear.predicted_return() > 2 * fee)
        .select(
            "coin_id",
            "hour",
            hourly.hour_start(),
            "held",
            "next_return",
            is_buy.alias("buys"),
            gross_return.alias("gross"),
            (gross_return - fee * (is_buy.cast("int") + is_sell.cast("int"))).alias(
                "net"
            ),
        )
    )
