"""Queries that forecast prices from price history, search interest and market features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.models import backtest, features, forecast, linear, structure
from marketlake.queries.trial import Trial
from marketlake.sources.snapshot import read_table, read_tables

# Train/test split: models train on records before the cutoff and are evaluated on the rest.
DEFAULT_CUTOFF = datetime(2021, 12, 24)

_FACTS = ("lake_metrics", "lake_trends")


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training table of hourly features and forward returns for exchange coins."""
    features_df = features.feature_table(
        *read_tables(spark, data_dir, *_FACTS, "watch_lists")
    )
    return Trial(spark, data_dir).saved("features", features_df)


def price_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each exchange coin's predicted and actual next-hour close from the cutoff onward."""
    tables = read_tables(spark, data_dir, *_FACTS, "watch_lists")
    model_dir = Trial(spark, data_dir).folder / "price_model"
    return forecast.forecast_prices(*tables, cutoff, model_dir.path)


def direction_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the probability of a next-hour price rise and its label, from the cutoff onward."""
    model_dir = Trial(spark, data_dir).folder / "direction_model"
    return forecast.classify_direction(
        *read_tables(spark, data_dir, *_FACTS), cutoff, model_dir.path
    )


def return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next return on the last return and search interest change, pooling all coins."""
    return linear.fit_pooled(linear.examples(*read_tables(spark, data_dir, *_FACTS)))


def per_coin_interest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear baseline per coin and test whether search interest improves the fit."""
    return linear.fit_per_coin(linear.examples(*read_tables(spark, data_dir, *_FACTS)))


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expanding-window baseline's daily error with that of a zero-return forecast."""
    return linear.walk_forward(linear.examples(*read_tables(spark, data_dir, *_FACTS)))


def coin_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins by volatility and volume into at most four groups that can share models."""
    return structure.coin_clusters(read_table(spark, data_dir, "lake_metrics"))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three leading factors of the top coins' returns, with per-coin loadings."""
    return structure.market_factors(
        *read_tables(spark, data_dir, "lake_metrics", "watch_lists")
    )


def trading_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading each exchange coin on out-of-sample forecasts, net of fees."""
    return backtest.backtest(*read_tables(spark, data_dir, *_FACTS, "watch_lists"))
