"""Search interest signals: seasonality, keyword comparison, lead-lag correlation and spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    floor,
    inline,
    struct,
    when,
)

from marketlake.functions.keywords import (
    KEYWORD_TYPES,
    has_keyword_type,
    keyword_type,
    mean_score,
)
from marketlake.functions.stats import correlation
from marketlake.functions.times import calendar_parts
from marketlake.operators import hourly
from marketlake.session import repartition_by_keys

# Prevents rounding error in the baseline from flagging an hour exactly at the threshold as a spike.
SPIKE_MARGIN = 1e-6


def compute_weekly_seasonality(trends: DataFrame) -> DataFrame:
    """Compute reading count, coin count and mean interest by keyword type, weekday and hour of day."""
    parts = calendar_parts(col("recorded_at"))
    return trends.groupBy(
        keyword_type(col("keyword")).alias("keyword_type"),
        parts["weekday"].alias("weekday"),
        parts["hour"].alias("hour"),
    ).agg(
        count("*").alias("readings"),
        count_distinct("coin_id").alias("coins"),
        avg("trend_value").alias("avg_interest"),
    )


def keyword_comparison(trends: DataFrame, min_hours: int = 3) -> DataFrame:
    """Compare keyword types per coin: hours with a score, share of zero scores and correlation."""
    keyword = col("keyword")
    hourly_scores = (
        trends.filter(
            has_keyword_type(keyword, "token") | has_keyword_type(keyword, "coin")
        )
        .groupBy("coin_id", hourly.sample_hour())
        .agg(*[mean_score(kind).alias(kind) for kind in KEYWORD_TYPES])
    )
    token_score = col("token")
    coin_score = col("coin")
    shared_hours = count(token_score + coin_score)
    return hourly_scores.groupBy("coin_id").agg(
        count(token_score).alias("token_hours"),
        count(coin_score).alias("coin_hours"),
        avg((token_score == 0).cast("double")).alias("token_zero_share"),
        avg((coin_score == 0).cast("double")).alias("coin_zero_share"),
        shared_hours.alias("shared_hours"),
        when(shared_hours >= min_hours, correlation(token_score, coin_score)).alias(
            "correlation"
        ),
    )


def compute_lead_lag_correlations(
    metrics: DataFrame, trends: DataFrame, max_lag: int = 24, min_pairs: int = 24
) -> DataFrame:
    """Correlate each coin's changes in interest with its returns up to ``max_lag`` hours apart.

    A positive ``lag_hours`` means that interest leads. Each coin's hours are grouped into buckets
    ``max_lag`` hours wide, and a bucket's changes are paired with the returns in that bucket and
    the two adjacent ones. This shuffles the series once instead of once per lag.
    """

    def collect_with_hour(col_name: str, hour_alias: str) -> Column:
        value = struct(col("hour").alias(hour_alias), col_name)
        return collect_list(when(col(col_name).isNotNull(), value))

    panel = hourly.build_hourly_panel(metrics, trends).select(
        "coin_id", "hour", "close_price", "interest"
    )
    buckets = (
        repartition_by_keys(panel, "coin_id")
        .withColumns(
            {"change": hourly.interest_change(), "return_1h": hourly.past_return(1)}
        )
        .groupBy("coin_id", floor(col("hour") / max(max_lag, 1)).alias("band"))
        .agg(
            collect_with_hour("change", "change_hour").alias("changes"),
            collect_with_hour("return_1h", "return_hour").alias("returns"),
        )
    )
    adjacent_window = Window.partitionBy("coin_id").orderBy("band").rangeBetween(-1, 1)
    return (
        buckets.withColumn(
            "returns", flatten(collect_list("returns").over(adjacent_window))
        )
        .select("coin_id", "returns", inline("changes"))
        .select("coin_id", "change_hour", "change", inline("returns"))
        .withColumn("lag_hours", col("return_hour") - col("change_hour"))
        .filter(F.abs("lag_hours") <= max_lag)
        .groupBy("coin_id", "lag_hours")
        .agg(
            count("*").alias("pairs"),
            correlation(col("change"), col("return_1h")).alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def compute_spike_returns(
    metrics: DataFrame, trends: DataFrame, factor: float = 2.0, min_hours: int = 12
) -> DataFrame:
    """Find hourly spikes in interest, with the returns before and after each.

    A spike exceeds ``factor`` times the mean interest of the preceding 24 hours, at least
    ``min_hours`` of which must have interest data.
    """
    baseline_window = hourly.hourly_window().rangeBetween(-24, -1)
    has_baseline = count("interest").over(baseline_window) >= min_hours
    panel = hourly.build_hourly_panel(metrics, trends).select(
        "coin_id",
        hourly.hour_start(),
        "interest",
        when(has_baseline, avg("interest").over(baseline_window)).alias("baseline"),
        hourly.past_return(24).alias("return_before"),
        hourly.future_return(1).alias("return_1h"),
        hourly.future_return(24).alias("return_24h"),
    )
    return panel.filter(col("interest") - factor * col("baseline") > SPIKE_MARGIN)
