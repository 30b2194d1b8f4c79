"""Hourly feature table for predicting exchange coin prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.operators import hourly
from marketlake.operators.market import compute_market_returns
from marketlake.operators.watch_lists import filter_exchange_coins


def build_hourly_features(
    metrics: DataFrame, trends: DataFrame, watch_lists: DataFrame
) -> DataFrame:
    """Build features and targets for each coin-hour with a close. Only targets use future data."""
    features_df = hourly.build_hourly_panel(metrics, trends).withColumns(
        {
            "return_1h": hourly.past_return(1),
            "return_24h": hourly.past_return(24),
            "interest_change": hourly.interest_change(),
            "next_close": hourly.shift_by_hours("close_price", 1),
            "target_1h": hourly.future_return(1),
            "target_24h": hourly.future_return(24),
        }
    )
    with_close_df = features_df.filter(col("close_price").isNotNull())
    return with_close_df.join(
        compute_market_returns(metrics, watch_lists), "hour", "left"
    )


def feature_table(
    metrics: DataFrame, trends: DataFrame, watch_lists: DataFrame
) -> DataFrame:
    """Return hourly features for exchange coins in the schema published to researchers."""
    return filter_exchange_coins(
        build_hourly_features(metrics, trends, watch_lists), watch_lists
    ).select(
        "coin_id",
        hourly.hour_start(),
        "close_price",
        "return_1h",
        "return_24h",
        "token_interest",
        "coin_interest",
        "market_return",
        "target_1h",
        "target_24h",
    )
