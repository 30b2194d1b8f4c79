"""Linear baseline: regress the next hour's return on the current return and change in interest.

Least squares with two features needs only ten sufficient statistics. They are additive across tasks
and days, so a single pass fits a pooled, per-coin or per-day model in closed form.
In this module, ``x`` is the return, ``z`` the change in interest and ``y`` the target.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    floor,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from marketlake.functions.stats import clip
from marketlake.operators import hourly

# Clip returns to this limit so that a few price spikes can't dominate a fit.
RETURN_LIMIT = 0.1
COEFFICIENTS = ["intercept", "return_coef", "interest_coef"]
N_PARAMETERS = len(COEFFICIENTS)
# Relative tolerance: a sum of squares below this fraction of its terms is floating-point error.
EPSILON = 1e-12

_PRODUCT_COLUMNS = ("xx", "xz", "zz", "xy", "zy", "yy")
_SUM_COLUMNS = ("n", "x", "z", "y", *_PRODUCT_COLUMNS)


def examples(metrics: DataFrame, trends: DataFrame) -> DataFrame:
    """Return the coin-hours with a non-null return, change in interest and next-hour return.

    ``target_date`` is the date of the next hour, when the label first becomes available.
    """
    hourly_df = hourly.build_hourly_panel(metrics, trends).select(
        "coin_id",
        "hour",
        hourly.past_return(1).alias("return_1h"),
        hourly.interest_change().alias("interest_change"),
        hourly.future_return(1).alias("next_return"),
    )
    target_date = date_from_unix_date(floor((col("hour") + 1) / 24).cast("int"))
    return hourly_df.dropna().withColumn("target_date", target_date)


def predicted_return() -> Column:
    """Compute the predicted return for an example joined to fitted coefficients."""
    return (
        col("intercept")
        + col("return_coef") * clip(col("return_1h"), RETURN_LIMIT)
        + col("interest_coef") * col("interest_change")
    )


def fit_coefficients(examples_df: DataFrame) -> DataFrame:
    """Fit all examples and return one row of :data:`COEFFICIENTS`, null if they are not unique."""
    return _solve_normal_equations(_aggregate_sufficient_stats(examples_df)).select(
        COEFFICIENTS
    )


def fit_pooled(examples_df: DataFrame) -> DataFrame:
    """Fit a pooled model and return the coefficient and classical standard error per ``term``.

    Both are null if there are too few examples or the design matrix is rank-deficient.
    """
    n, x, z, xx, xz, zz = map(col, ("n", "mean_x", "mean_z", "cxx", "cxz", "czz"))
    determinant = col("determinant")
    intercept_variance_factor = (
        1 / n + (x * x * zz - 2 * x * z * xz + z * z * xx) / determinant
    )
    terms = {
        "intercept": ("intercept", intercept_variance_factor),
        "return": ("return_coef", zz / determinant),
        "interest_change": ("interest_coef", xx / determinant),
    }
    is_fitted = (n > N_PARAMETERS) & determinant.isNotNull()
    residual_variance = col("residual") / (n - N_PARAMETERS)
    results = [
        struct(
            lit(term).alias("term"),
            when(is_fitted, col(coefficient)).alias("coefficient"),
            when(is_fitted, sqrt(residual_variance * variance_factor)).alias(
                "std_error"
            ),
            n.alias("examples"),
        )
        for term, (coefficient, variance_factor) in terms.items()
    ]
    return _solve_normal_equations(_aggregate_sufficient_stats(examples_df)).select(
        inline(array(*results))
    )


def fit_per_coin(examples_df: DataFrame, min_examples: int = 48) -> DataFrame:
    """Fit one model per coin, with the partial F statistic for adding the interest term."""
    rss_reduction = col("interest_coef") ** 2 * col("determinant") / col("cxx")
    f_statistic = try_divide(rss_reduction * (col("n") - N_PARAMETERS), "residual")
    fits = _solve_normal_equations(
        _aggregate_sufficient_stats(examples_df, "coin_id").filter(
            col("n") >= min_examples
        )
    )
    return fits.filter(col("determinant").isNotNull()).select(
        "coin_id",
        col("n").alias("examples"),
        "intercept",
        "return_coef",
        "interest_coef",
        f_statistic.alias("f_statistic"),
    )


def fit_per_day(examples_df: DataFrame, min_examples: int = 100) -> DataFrame:
    """Fit one model per ``target_date`` on an expanding window of all earlier dates.

    ``test`` holds that date's sufficient statistics. The window runs over one row per calendar day.
    """
    expanding_window = Window.orderBy("target_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_stats = _aggregate_sufficient_stats(examples_df, "target_date").select(
        "target_date",
        struct(*_SUM_COLUMNS).alias("test"),
        *[F.sum(name).over(expanding_window).alias(name) for name in _SUM_COLUMNS],
    )
    return _solve_normal_equations(
        cumulative_stats.filter(col("n") >= min_examples)
    ).filter("determinant IS NOT NULL")


def walk_forward(examples_df: DataFrame) -> DataFrame:
    """Compute the daily out-of-sample RMSE of :func:`fit_per_day` and of a zero-return baseline."""
    test = col("test")
    a, b, c = map(col, ("intercept", "return_coef", "interest_coef"))
    forecast_sum_squares = a * a * test["n"] + b * b * test["xx"] + c * c * test["zz"]
    forecast_sum_squares += 2 * (
        a * b * test["x"] + a * c * test["z"] + b * c * test["xz"]
    )
    cross_term = a * test["y"] + b * test["xy"] + c * test["zy"]
    squared_error = greatest(
        test["yy"] - 2 * cross_term + forecast_sum_squares, lit(0.0)
    )
    return fit_per_day(examples_df).select(
        col("target_date").alias("test_date"),
        col("n").alias("train_examples"),
        test["n"].alias("test_examples"),
        sqrt(squared_error / test["n"]).alias("model_rmse"),
        sqrt(test["yy"] / test["n"]).alias("baseline_rmse"),
    )


def _aggregate_sufficient_stats(examples_df: DataFrame, *keys: str) -> DataFrame:
    variables = {
        "x": clip(col("return_1h"), RETURN_LIMIT),
        "z": col("interest_change"),
        "y": clip(col("next_return"), RETURN_LIMIT),
    }
    return examples_df.groupBy(*keys).agg(
        count("*").alias("n"),
        *[F.sum(column).alias(name) for name, column in variables.items()],
        *[F.sum(variables[a] * variables[b]).alias(a + b) for a, b in _PRODUCT_COLUMNS],
    )


def _solve_normal_equations(stats_df: DataFrame) -> DataFrame:
    """Add the coefficients and the ``residual`` sum of squares.

    These and the ``determinant`` are null if a feature is constant or the features are collinear.
    """
    means = {f"mean_{name}": try_divide(name, "n") for name in "xzy"}
    centered_sums = {
        f"c{a}{b}": col(a + b) - col(a) * means[f"mean_{b}"]
        for a, b in _PRODUCT_COLUMNS
    }
    xx, xz, zz, xy, zy, yy = map(col, centered_sums)

    raw_determinant = xx * zz - xz * xz
    has_variance = (xx > EPSILON * col("xx")) & (zz > EPSILON * col("zz"))
    determinant = when(
        has_variance & (raw_determinant > EPSILON * xx * zz), raw_determinant
    )
    slopes = {
        "return_coef": (xy * zz - zy * xz) / col("determinant"),
        "interest_coef": (zy * xx - xy * xz) / col("determinant"),
    }

    b, c = map(col, slopes)
    rss = yy - b * xy - c * zy
    return (
        stats_df.withColumns(means | centered_sums)
        .withColumn("determinant", determinant)
        .withColumns(slopes)
        .withColumn("intercept", col("mean_y") - b * col("mean_x") - c * col("mean_z"))
        .withColumn("residual", when(rss <= EPSILON * col("yy"), 0.0).otherwise(rss))
    )
