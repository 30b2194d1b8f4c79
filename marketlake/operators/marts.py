"""Data marts for the analyst warehouse: lake data aggregated to a daily grain for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    trunc,
    try_divide,
    when,
)

from marketlake.functions.keywords import KEYWORD_TYPES, mean_score
from marketlake.functions.times import calendar_parts, to_utc_date
from marketlake.operators.prices import build_daily_bars


def coin_days(metrics: DataFrame, trends: DataFrame) -> DataFrame:
    """Build the main fact table: price bar and mean interest for each coin and day with either."""
    interest = trends.groupBy(
        "coin_id", to_utc_date(col("recorded_at")).alias("recorded_date")
    ).agg(
        count("*").alias("readings"),
        avg("trend_value").alias("avg_interest"),
        *[
            mean_score(keyword_type).alias(f"{keyword_type}_interest")
            for keyword_type in KEYWORD_TYPES
        ],
    )
    return (
        build_daily_bars(metrics)
        .join(interest, ["coin_id", "recorded_date"], "full")
        .fillna(0, ["samples", "readings"])
        .withColumn("month_start", trunc("recorded_date", "month"))
    )


def build_coin_dimension(coins: DataFrame, days: DataFrame) -> DataFrame:
    """Build the coin dimension, with placeholders so inner joins keep coins that lack metadata."""
    coins_with_metadata = coins.withColumn("has_metadata", lit(True))
    all_coins = coins_with_metadata.join(
        days.select("coin_id").distinct(), "coin_id", "full"
    )
    return all_coins.fillna({"has_metadata": False})


def build_date_dimension(days: DataFrame) -> DataFrame:
    """Build the date dimension, with calendar attributes for every date in the fact table."""
    calendar_columns = calendar_parts(col("recorded_date").cast("timestamp_ntz"))
    return (
        days.select("recorded_date")
        .distinct()
        .withColumns(calendar_columns)
        .drop("hour")
    )


def build_daily_market_summary(days: DataFrame) -> DataFrame:
    """Summarize market cap, volume, breadth and search interest per date for market dashboards."""
    total_score = F.sum(col("avg_interest") * col("readings"))
    return days.groupBy("recorded_date").agg(
        count("close_price").alias("coins_priced"),
        F.sum("market_cap").alias("market_cap"),
        F.sum("volume").alias("volume"),
        count_if(col("day_return") > 0).alias("advancing"),
        count_if(col("day_return") < 0).alias("declining"),
        try_divide(total_score, F.sum("readings")).alias("avg_interest"),
        F.sum("samples").alias("samples"),
        F.sum("readings").alias("readings"),
    )


def build_coin_overview(coins: DataFrame, days: DataFrame) -> DataFrame:
    """Summarize each coin with facts for lookup pages: name, date and price range, latest quote."""
    price_date = when(col("close_price").isNotNull(), col("recorded_date"))
    coin_stats = days.groupBy("coin_id").agg(
        F.min("recorded_date").alias("first_date"),
        F.max("recorded_date").alias("last_date"),
        max_by("close_price", price_date).alias("last_price"),
        max_by("market_cap", price_date).alias("last_market_cap"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("samples").alias("samples"),
        F.sum("readings").alias("readings"),
    )
    return coins.select("coin_id", "ticker", "name").join(
        coin_stats, "coin_id", "right"
    )
