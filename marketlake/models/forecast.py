"""Next-hour price and direction forecasts.

Each model is trained on the hours before a cutoff and saved to ``model_path``, which must not
exist yet. Later hours are scored with the reloaded model, so evaluation uses the saved artifact.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, lit, when

from marketlake.functions.stats import clip, is_positive, log_ratio
from marketlake.functions.times import to_epoch_hours, utc
from marketlake.models.features import build_hourly_features
from marketlake.models.linear import RETURN_LIMIT, examples
from marketlake.operators import hourly
from marketlake.operators.watch_lists import filter_exchange_coins
from marketlake.sources.files import materialize

# Absolute clipping limit for each feature.
PRICE_FEATURE_LIMITS = {
    "return_1h": RETURN_LIMIT,
    "interest_change": 100,
    "market_return": RETURN_LIMIT,
}
DIRECTION_FEATURE_LIMITS = {"return_1h": RETURN_LIMIT, "interest_change": 100}


def forecast_prices(
    metrics: DataFrame,
    trends: DataFrame,
    watch_lists: DataFrame,
    cutoff: datetime,
    model_path: str,
) -> DataFrame:
    """Return each exchange coin's predicted and actual next close from ``cutoff`` onward.

    One linear model of the next return is pooled over all coins, since most histories are too short
    for a per-coin model. Without training data, the forecast falls back to the current close.
    """
    features_df = build_hourly_features(metrics, trends, watch_lists).filter(
        col("next_close").isNotNull()
    )
    features_df = materialize(
        features_df.select(
            "coin_id", "hour", "close_price", "next_close", *PRICE_FEATURE_LIMITS
        )
    )
    label = clip(log_ratio(col("next_close"), col("close_price")), RETURN_LIMIT)
    train_df, test_df = _split_train_test(
        features_df, PRICE_FEATURE_LIMITS, label, cutoff
    )
    test_df = filter_exchange_coins(test_df, watch_lists)

    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        LinearRegression().fit(train_df).save(model_path)
        predictions = LinearRegressionModel.load(model_path).transform(test_df)

    close = col("close_price")
    predicted_close = close * exp(clip(col("prediction"), RETURN_LIMIT))
    return predictions.select(
        "coin_id",
        hourly.hour_start(),
        "close_price",
        col("next_close").alias("actual_close"),
        when(is_positive(predicted_close), predicted_close)
        .otherwise(close)
        .alias("predicted_close"),
    )


def classify_direction(
    metrics: DataFrame, trends: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Predict the probability ``p_up`` of a higher next-hour close from ``cutoff`` onward.

    ``went_up`` is the actual outcome. ``p_up`` is 0.5 unless the training data has both classes.
    """
    examples_df = materialize(examples(metrics, trends))
    went_up = col("next_return") > 0
    train_df, test_df = _split_train_test(
        examples_df, DIRECTION_FEATURE_LIMITS, went_up.cast("double"), cutoff
    )

    if train_df.select("label").distinct().count() < 2:
        predictions = test_df.withColumn("p_up", lit(0.5))
    else:
        LogisticRegression(maxIter=25).fit(train_df).save(model_path)
        predictions = LogisticRegressionModel.load(model_path).transform(test_df)
        predictions = predictions.withColumn("p_up", vector_to_array("probability")[1])

    return predictions.select(
        "coin_id", hourly.hour_start(), went_up.alias("went_up"), "p_up"
    )


def _split_train_test(
    df: DataFrame, feature_limits: dict[str, float], label: Column, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets with ``features`` and ``label``, imputing null features with 0.

    The hour just before the cutoff is excluded from both, as its label would leak test-period data.
    """
    feature_cols = [
        coalesce(clip(col(name), limit), lit(0.0))
        for name, limit in feature_limits.items()
    ]
    labeled_df = df.withColumns(
        {"features": array_to_vector(array(*feature_cols)), "label": label}
    )
    cutoff_hour = to_epoch_hours(utc(cutoff))
    return labeled_df.filter(col("hour") < cutoff_hour - 1), labeled_df.filter(
        col("hour") >= cutoff_hour
    )
