"""Analytical queries on the lake's prices, search interest and the relationship between them."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import (
    market,
    price_interest,
    prices,
    signals,
    sql_access,
    star,
)
from marketlake.queries.trial import Trial
from marketlake.sources.snapshot import read_table, read_tables

_FACTS = ("lake_metrics", "lake_trends")


def _load_facts_and_coin_names(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    metrics, trends, coin_meta = read_tables(spark, data_dir, *_FACTS, "raw_coin_meta")
    return [metrics, trends, star.get_coin_names(coin_meta)]


def price_interest_daily(
    spark: SparkSession, data_dir: str, keyword: str = "token"
) -> DataFrame:
    """Join each price sample to all ``keyword`` trend records for the same coin and day."""
    return price_interest.price_interest(
        *_load_facts_and_coin_names(spark, data_dir), "day", keyword
    )


def price_interest_hourly(
    spark: SparkSession, data_dir: str, keyword: str = "token"
) -> DataFrame:
    """Join each price sample to all ``keyword`` trend records for the same coin and hour."""
    return price_interest.price_interest(
        *_load_facts_and_coin_names(spark, data_dir), "hour", keyword
    )


def earliest_price_interest(
    spark: SparkSession, data_dir: str, keyword: str = "token"
) -> DataFrame:
    """Return the first 100 rows of the daily price and ``keyword`` interest join, by time."""
    tables = _load_facts_and_coin_names(spark, data_dir)
    return price_interest.earliest_price_interest(*tables, keyword=keyword)


def combined_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each price sample to the latest search interest and write one fact table."""
    combined = price_interest.combined_facts(*read_tables(spark, data_dir, *_FACTS))
    return Trial(spark, data_dir).saved("combined_facts", combined)


def sql_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star schema as SQL views and query each coin's monthly summary."""
    metrics, trends, coin_meta = read_tables(spark, data_dir, *_FACTS, "raw_coin_meta")
    # If a query uses only names, Spark eliminates this join and skips reading long descriptions.
    details = star.build_coins_dimension(coin_meta).drop("ticker", "name")
    coins = star.get_coin_names(coin_meta).join(details, "coin_id", "left")
    sql_access.register_views(star.build_star_schema(coins, metrics, trends))
    return spark.sql(sql_access.MONTHLY_SUMMARY)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC bars and returns for each coin."""
    return prices.build_daily_bars(read_table(spark, data_dir, "lake_metrics"))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin's closes to an hourly grid, forward-filling missing hours."""
    return prices.build_hourly_grid(read_table(spark, data_dir, "lake_metrics"))


def rolling_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing daily and weekly means, daily range and volatility per coin and hour."""
    return prices.compute_rolling_features(read_table(spark, data_dir, "lake_metrics"))


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day and one-week exponential moving averages of each coin's hourly closes."""
    return prices.compute_ema_trend(read_table(spark, data_dir, "lake_metrics"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown, with peak, trough and recovery timestamps."""
    return prices.max_drawdown(read_table(spark, data_dir, "lake_metrics"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each coin's hourly returns."""
    return prices.compute_return_quantiles(read_table(spark, data_dir, "lake_metrics"))


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of turnover (volume / market cap), a liquidity proxy."""
    return market.compute_turnover_quantiles(
        read_table(spark, data_dir, "lake_metrics")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.top_movers(read_table(spark, data_dir, "lake_metrics"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted hourly index of the top coins."""
    return market.market_index(
        *read_tables(spark, data_dir, "lake_metrics", "watch_lists")
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly advancer and decliner counts, median return and the advance-decline line."""
    return market.market_breadth(read_table(spark, data_dir, "lake_metrics"))


def market_cap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all coins by market cap each day, with their market share and previous day's rank."""
    return market.market_cap_ranking(read_table(spark, data_dir, "lake_metrics"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta against the mean return of the top coins."""
    return market.market_beta(
        *read_tables(spark, data_dir, "lake_metrics", "watch_lists")
    )


def top_coin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each exchange coin with each top coin to select market features for its model."""
    metrics, watch_lists_df = read_tables(
        spark, data_dir, "lake_metrics", "watch_lists"
    )
    return market.top_coin_correlations(metrics, watch_lists_df)


def interest_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly seasonality of search interest by keyword type, weekday and hour."""
    return signals.compute_weekly_seasonality(
        read_table(spark, data_dir, "lake_trends")
    )


def keyword_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare search interest in each coin's two keywords and measure their agreement."""
    return signals.keyword_comparison(read_table(spark, data_dir, "lake_trends"))


def interest_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each coin's search interest and price moves at leads and lags of up to a day."""
    return signals.compute_lead_lag_correlations(*read_tables(spark, data_dir, *_FACTS))


def interest_spike_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect search interest spikes and compute the price returns before and after each."""
    return signals.compute_spike_returns(*read_tables(spark, data_dir, *_FACTS))
