"""Market-wide indicators, rankings, and per-coin beta and correlation against the top coins."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lit,
    max_by,
    percentile_approx,
    product,
    row_number,
    try_divide,
    var_pop,
    when,
)

from marketlake.functions.stats import correlation, is_non_negative, is_positive, varies
from marketlake.functions.times import to_utc_date
from marketlake.operators import hourly
from marketlake.operators.joins import join_lookup
from marketlake.operators.ordered import (
    with_running_aggregates,
    exact_median,
    with_range_blocks,
)
from marketlake.operators.prices import build_daily_bars, previous_day_value
from marketlake.operators.watch_lists import filter_exchange_coins, filter_top_coins
from marketlake.sources.files import materialize

INDEX_BASE = 100
MIN_SHARED_HOURS = 24
TURNOVER_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _cumulative_hourly_window() -> WindowSpec:
    """Return an unpartitioned window, safe only for market-wide series with one row per hour."""
    return Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def compute_market_returns(metrics: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Compute hourly ``market_return`` as the unweighted mean of the available top-coin returns.

    The result is materialized so that Spark knows its size and can choose a broadcast join before
    shuffling every coin's hourly rows.
    """
    top_coin_returns = hourly.returns(filter_top_coins(metrics, watch_lists))
    return materialize(
        top_coin_returns.groupBy("hour").agg(avg("return_1h").alias("market_return"))
    )


def market_index(metrics: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Compute an hourly index of the top coins, weighted by the previous hour's market cap.

    It compounds returns instead of summing caps, so listings and supply changes don't move it.
    """
    constituents = (
        hourly.get_hourly_closes(filter_top_coins(metrics, watch_lists))
        .select(
            "hour",
            (col("close_price") / hourly.shift_by_hours("close_price", -1) - 1).alias(
                "gain"
            ),
            hourly.shift_by_hours("market_cap", -1).alias("weight"),
        )
        .filter(is_positive(col("weight")))
    )
    index_returns = constituents.groupBy("hour").agg(
        count("*").alias("members"),
        (F.sum(col("gain") * col("weight")) / F.sum("weight")).alias("market_return"),
    )
    level = INDEX_BASE * product(1 + col("market_return")).over(
        _cumulative_hourly_window()
    )
    return index_returns.select(
        hourly.hour_start(), "members", "market_return", level.alias("index_level")
    )


def market_breadth(metrics: DataFrame) -> DataFrame:
    """Compute hourly advance/decline counts, exact median return and the advance-decline line."""
    returns = materialize(hourly.returns(metrics).drop("coin_id"))
    hourly_return = col("return_1h")
    counts = returns.groupBy("hour").agg(
        count_if(hourly_return > 0).alias("advancing"),
        count_if(hourly_return < 0).alias("declining"),
        count_if(hourly_return == 0).alias("unchanged"),
    )
    advance_line = F.sum(col("advancing") - col("declining")).over(
        _cumulative_hourly_window()
    )
    return counts.join(exact_median(returns, "hour", "return_1h"), "hour").select(
        hourly.hour_start(),
        "advancing",
        "declining",
        "unchanged",
        col("median").alias("median_return"),
        advance_line.alias("advance_line"),
    )


def market_cap_ranking(metrics: DataFrame) -> DataFrame:
    """Rank coins daily by closing market cap, with their market share and previous day's rank.

    Each date contains every coin, so ranks are computed in blocks to avoid a single-task sort.
    """
    caps = (
        metrics.filter(is_positive(col("market_cap")))
        .groupBy(to_utc_date(col("recorded_at")).alias("recorded_date"), "coin_id")
        .agg(max_by("market_cap", "recorded_at").alias("market_cap"))
    )
    rank_order = [desc("market_cap"), "coin_id"]
    caps = with_range_blocks(caps, ["recorded_date", *rank_order])
    totals = caps.groupBy("recorded_date").agg(F.sum("market_cap").alias("total"))
    ranked = with_running_aggregates(
        caps, ["recorded_date"], rank_order, F.sum, cap_rank=lit(1)
    )
    return join_lookup(ranked, totals, ["recorded_date"]).select(
        "recorded_date",
        "coin_id",
        "market_cap",
        col("cap_rank").cast("int"),
        (col("market_cap") / col("total")).alias("dominance"),
        previous_day_value("cap_rank").cast("int").alias("previous_rank"),
    )


def top_movers(metrics: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task shuffles only its local ``top_n``."""
    day_return = col("day_return")
    rank_window = Window.partitionBy("recorded_date", "direction").orderBy(
        F.abs(day_return).desc(), "coin_id"
    )
    return (
        build_daily_bars(metrics)
        .filter(day_return != 0)
        .withColumn("direction", when(day_return > 0, "gain").otherwise("loss"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "recorded_date",
            "direction",
            "place",
            "coin_id",
            "close_price",
            "day_return",
        )
    )


def compute_turnover_quantiles(metrics: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate daily quantiles of volume / market cap, with a rank error of ``1 / accuracy``."""
    volume = col("volume")
    market_cap = col("market_cap")
    quantiles = percentile_approx(
        volume / market_cap, list(TURNOVER_QUANTILES.values()), accuracy
    )
    return (
        metrics.filter(is_positive(market_cap) & is_non_negative(volume))
        .groupBy(to_utc_date(col("recorded_at")).alias("recorded_date"))
        .agg(
            count("*").alias("samples"),
            *[quantiles[i].alias(name) for i, name in enumerate(TURNOVER_QUANTILES)],
        )
    )


def market_beta(metrics: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Regress each coin's hourly return on the market's, giving OLS beta, alpha and R-squared."""
    coin_return = col("return_1h")
    market_return = col("market_return")
    beta = when(
        varies(market_return),
        try_divide(covar_pop(coin_return, market_return), var_pop(market_return)),
    )
    return (
        hourly.returns(metrics)
        .join(compute_market_returns(metrics, watch_lists), "hour")
        .groupBy("coin_id")
        .agg(
            count("*").alias("pairs"),
            beta.alias("beta"),
            (avg(coin_return) - beta * avg(market_return)).alias("alpha"),
            (correlation(coin_return, market_return) ** 2).alias("r_squared"),
        )
        .filter(col("pairs") >= MIN_SHARED_HOURS)
    )


def top_coin_correlations(metrics: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Correlate each exchange coin's returns with each top coin's over their shared hours.

    Joined rows are partially aggregated on the map side, so individual pairs are never shuffled.
    """
    exchange_coin_returns = filter_exchange_coins(hourly.returns(metrics), watch_lists)
    top_coin_returns = materialize(
        hourly.returns(filter_top_coins(metrics, watch_lists))
    )
    return (
        exchange_coin_returns.join(
            top_coin_returns.toDF("top_coin_id", "hour", "top_return"), "hour"
        )
        .filter(col("coin_id") != col("top_coin_id"))
        .groupBy("coin_id", "top_coin_id")
        .agg(
            count("*").alias("pairs"),
            correlation(col("return_1h"), col("top_return")).alias("correlation"),
        )
        .filter(col("pairs") >= MIN_SHARED_HOURS)
    )
