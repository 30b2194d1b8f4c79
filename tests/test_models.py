"""Check the models against NumPy and loop-based reference implementations and on held-out data."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from marketlake import schemas
from marketlake.functions.times import utc
from marketlake.models import backtest, forecast, linear, structure
from marketlake.queries import modelling, modelling_sql
from marketlake.queries.modelling import DEFAULT_CUTOFF
from marketlake.schemas import DOUBLE, STRING
from marketlake.session import create_small_dataframe
from marketlake.sources.snapshot import read_tables
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    collect_sorted_rows,
    run_sql,
    table,
)

HOUR = timedelta(hours=1)
EXAMPLE_SCHEMA = schemas.struct(
    coin_id=STRING, return_1h=DOUBLE, interest_change=DOUBLE, next_return=DOUBLE
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


def load_examples(data_dir: str) -> pd.DataFrame:
    examples = run_sql(modelling_sql.TRAINING_EXAMPLES, data_dir).to_pandas()
    x = examples.return_1h.clip(-0.1, 0.1)
    y = examples.next_return.clip(-0.1, 0.1)
    return examples.assign(one=1.0, x=x, y=y).sort_values(["coin_id", "hour_start"])


def build_design_matrix(examples: pd.DataFrame) -> np.ndarray:
    return examples[["one", "x", "interest_change"]].to_numpy()


def fit_least_squares(
    examples: pd.DataFrame, terms: int = 3
) -> tuple[np.ndarray, float]:
    coefficients, rss, *_ = np.linalg.lstsq(
        build_design_matrix(examples)[:, :terms], examples.y.to_numpy()
    )
    return coefficients, rss[0]


def generate_daily_forecasts(examples: pd.DataFrame):
    for day, test in examples.groupby("target_date"):
        train = examples[examples.target_date < day]
        if len(train) >= 100:
            yield day, len(train), test.assign(
                forecast=build_design_matrix(test) @ fit_least_squares(train)[0]
            )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, sorted(expected)):
        assert list(actual_row) == [
            pytest.approx(v, 1e-7) if isinstance(v, float) else v for v in expected_row
        ]


def test_pooled_regression_matches_numpy(spark, data_dir):
    examples = load_examples(data_dir)
    coefficients, rss = fit_least_squares(examples)
    unscaled_variances = np.diag(
        np.linalg.inv(build_design_matrix(examples).T @ build_design_matrix(examples))
    )
    std_errors = np.sqrt(unscaled_variances * rss / (len(examples) - 3))
    terms = zip(
        ["intercept", "return", "interest_change"],
        coefficients,
        std_errors,
        [len(examples)] * 3,
    )
    assert_close(
        collect_sorted_rows(modelling.return_regression(spark, data_dir)), list(terms)
    )


def test_per_coin_regression_matches_numpy(spark, data_dir):
    expected = []
    for coin, examples in load_examples(data_dir).groupby("coin_id"):
        if (
            len(examples) >= 48
            and np.linalg.matrix_rank(build_design_matrix(examples)) == 3
        ):
            (coefficients, full_rss), (_, reduced_rss) = fit_least_squares(
                examples
            ), fit_least_squares(examples, terms=2)
            f_statistic = (reduced_rss / full_rss - 1) * (len(examples) - 3)
            expected.append((coin, len(examples), *coefficients, f_statistic))
    assert_close(
        collect_sorted_rows(modelling.per_coin_interest_model(spark, data_dir)),
        expected,
    )


def test_walk_forward_rmse_matches_numpy(spark, data_dir):
    expected = [
        (day, train_size, len(test), ((test.y - test.forecast) ** 2).mean() ** 0.5)
        + ((test.y**2).mean() ** 0.5,)
        for day, train_size, test in generate_daily_forecasts(load_examples(data_dir))
    ]
    assert_close(
        collect_sorted_rows(modelling.walk_forward_evaluation(spark, data_dir)),
        expected,
    )


def test_regression_handles_degenerate_and_perfect_fits(spark):
    xs = [math.sin(n) / 20 for n in range(60)]
    cases = {
        "constant": [(0.03, float(n), x) for n, x in enumerate(xs)],
        "collinear": [(x, 7 * x + 1, x * x) for x in xs],
        "perfect": [(x, n / 7, 0.001 + x / 3 + n / 7000) for n, x in enumerate(xs)],
        "few": [(0.01, 1.0, 0.0), (0.02, 5.0, 0.1), (0.05, 2.0, 0.0)],
    }
    rows = [(coin, *values) for coin, examples in cases.items() for values in examples]
    rows = create_small_dataframe(spark, rows, EXAMPLE_SCHEMA)
    assert_close(
        collect_sorted_rows(linear.fit_per_coin(rows)),
        [("perfect", 60, 0.001, 1 / 3, 0.001, None)],
    )
    for coin in ("constant", "collinear", "few"):
        fit_df = linear.fit_pooled(rows.where(col("coin_id") == coin))
        assert (
            collect_sorted_rows(fit_df.drop("term"))
            == [(None, None, len(cases[coin]))] * 3
        )


@pytest.mark.parametrize("name", ["small", "sample"])
def test_price_forecast_beats_naive_baseline_on_holdout(spark, data_dirs, name):
    result = modelling.price_forecast(spark, data_dirs[name]).toArrow()
    expected = run_sql(modelling_sql.FORECAST_TARGETS, data_dirs[name])
    assert_same_rows(result.drop_columns("predicted_close"), expected)
    predictions = result.to_pandas()
    model_errors, naive_errors = (
        np.log(predictions[c] / predictions.actual_close)
        for c in ("predicted_close", "close_price")
    )
    assert np.isfinite(model_errors).all()
    assert model_errors.abs().mean() < naive_errors.abs().mean()


def test_forecasts_have_no_lookahead_bias(spark, data_dirs, tmp_path):
    *fact_dfs, watch_lists_df = read_tables(
        spark, data_dirs["awkward"], "lake_metrics", "lake_trends", "watch_lists"
    )
    is_future = col("recorded_at") >= utc(DEFAULT_CUTOFF + HOUR)
    altered_dfs = [
        df.withColumn(column, when(is_future, col(column) * 3).otherwise(col(column)))
        for df, column in zip(fact_dfs, ["price", "trend_value"])
    ]

    def forecast_first_hour(run_name, tables):
        forecasts_df = forecast.forecast_prices(
            *tables, watch_lists_df, DEFAULT_CUTOFF, f"{tmp_path}/{run_name}"
        )
        first_hour_df = forecasts_df.where(col("hour_start") == utc(DEFAULT_CUTOFF))
        return collect_sorted_rows(first_hour_df, "coin_id", "predicted_close")

    assert_close(
        forecast_first_hour("altered", altered_dfs),
        forecast_first_hour("original", fact_dfs),
    )


def test_direction_classifier_auc_is_comparable_to_interest_change_baseline(
    spark, data_dir
):
    holdout = load_examples(data_dir).query("hour_start >= @DEFAULT_CUTOFF")
    result = modelling.direction_classifier(spark, data_dir).toArrow().to_pandas()
    joined = holdout.merge(result, validate="one_to_one")
    assert len(joined) == len(holdout) == len(result)
    assert (joined.went_up == (joined.next_return > 0)).all() and joined.p_up.between(
        0, 1
    ).all()
    model_auc, baseline_auc = (
        area_under_roc(joined[c], joined.went_up) for c in ("p_up", "interest_change")
    )
    assert model_auc > max(baseline_auc - 0.05, 0.5)


def test_models_predict_no_change_without_training_data(spark, data_dirs, tmp_path):
    tables = read_tables(
        spark, data_dirs["awkward"], "lake_metrics", "lake_trends", "watch_lists"
    )
    early_cutoff = parse_timestamp("2000-01-01")
    prices_df = forecast.forecast_prices(*tables, early_cutoff, f"{tmp_path}/prices")
    assert set(
        collect_sorted_rows(
            prices_df.selectExpr("predicted_close = close_price AS same")
        )
    ) == {(True,)}
    directions_df = forecast.classify_direction(
        *tables[:2], early_cutoff, f"{tmp_path}/directions"
    )
    assert set(collect_sorted_rows(directions_df, "p_up")) == {(0.5,)}


def test_clusters_are_compact_and_converged(spark, data_dir):
    result = modelling.coin_clusters(spark, data_dir).toArrow()
    expected = run_sql(modelling_sql.COIN_PROFILES, data_dir)
    assert_same_rows(result.drop_columns("cluster_id"), expected)
    features = result.to_pandas().set_index("cluster_id")[
        ["typical_move", "log_volume"]
    ]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby("cluster_id").mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled)), centroids.index.get_indexer(scaled.index)
    ]
    assert set(centroids.index) <= {0, 1, 2, 3}
    assert assigned_sq_distances.sum() <= 0.55 * (scaled.to_numpy() ** 2).sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


def test_market_factors_match_covariance_eigenvectors(spark, data_dir):
    returns = run_sql(modelling_sql.TOP_COIN_RETURNS, data_dir).to_pandas()
    matrix = returns.pivot(index="hour_start", columns="coin_id", values="r").dropna()
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.cov())
    expected = []
    for component in (1, 2, 3):
        vector, variance_ratio = (
            eigenvectors[:, -component],
            eigenvalues[-component] / eigenvalues.sum(),
        )
        loadings = zip(matrix.columns, vector * np.sign(max(vector, key=abs)))
        expected += [
            (component, coin, loading, variance_ratio, len(matrix))
            for coin, loading in loadings
        ]
    assert_close(
        collect_sorted_rows(modelling.market_factors(spark, data_dir)), expected
    )


@pytest.mark.parametrize("coins, hours", [(2_001, 30), (70, 90)])
def test_market_factors_match_svd_for_large_watch_list(spark, coins, hours):
    returns = np.random.default_rng(3).normal(0, 0.01, (coins, hours))
    prices = np.exp(np.cumsum(np.hstack([np.zeros((coins, 1)), returns]), axis=1))
    rows = [
        (
            f"{coin:04}",
            parse_timestamp("2022-01-01") + hour * HOUR,
            "usd",
            price,
            1.0,
            1.0,
        )
        for (coin, hour), price in np.ndenumerate(prices)
    ]
    watch_lists_df = table(
        spark, "watch_lists", [(f"{coin:04}", "top") for coin in range(coins)]
    )
    actual = collect_sorted_rows(
        structure.market_factors(table(spark, "lake_metrics", rows), watch_lists_df)
    )

    left_vectors, singular_values, _ = np.linalg.svd(
        returns - returns.mean(axis=1, keepdims=True), False
    )
    loadings = [vector * np.sign(max(vector, key=abs)) for vector in left_vectors.T[:3]]
    np.testing.assert_allclose(
        [row[2] for row in actual], np.concatenate(loadings), atol=1e-9
    )
    variance_ratios = singular_values**2 / sum(singular_values**2)
    np.testing.assert_allclose([row[3] for row in actual[::coins]], variance_ratios[:3])


def test_factors_and_clusters_handle_single_coin_and_constant_price(spark):
    def make_metrics(prices):
        start = parse_timestamp("2022-01-01")
        rows = [
            ("a", start + n * HOUR, "usd", p, 1.0, 1.0) for n, p in enumerate(prices)
        ]
        return table(spark, "lake_metrics", rows)

    watch_lists_df = table(spark, "watch_lists", [("a", "top")])
    varying_df = make_metrics([2 + math.sin(n) for n in range(30)])
    constant_df = make_metrics([2.0] * 30)
    assert collect_sorted_rows(
        structure.market_factors(varying_df, watch_lists_df)
    ) == [(1, "a", 1.0, 1.0, 29)]
    assert structure.market_factors(constant_df, watch_lists_df).isEmpty()
    assert collect_sorted_rows(structure.coin_clusters(constant_df)) == [
        ("a", 0.0, 0.0, 0)
    ]


def test_models_handle_price_ratio_overflow(spark, tmp_path):
    prices = enumerate([1.7e308, 5e-324, 1.0] * 20, start=-30)
    rows = [
        ("a", DEFAULT_CUTOFF + n * HOUR, "usd", price, 1.0, 1.0) for n, price in prices
    ]
    metrics_df = table(spark, "lake_metrics", rows)
    trends_df = table(spark, "lake_trends", [])
    watch_lists_df = table(spark, "watch_lists", [("a", "top"), ("a", "exchange")])
    result_df = forecast.forecast_prices(
        metrics_df, trends_df, watch_lists_df, DEFAULT_CUTOFF, f"{tmp_path}/model"
    )
    assert [0 < row.predicted_close < math.inf for row in result_df.collect()] == [
        True
    ] * 29
    assert collect_sorted_rows(
        structure.market_factors(metrics_df, watch_lists_df)
    ) == [(1, "a", 1.0, 1.0, 59)]


def test_backtest_matches_hourly_trading_simulation(spark, data_dir):
    fee = backtest.DEFAULT_FEE
    forecasts = pd.concat(
        rows for *_, rows in generate_daily_forecasts(load_examples(data_dir))
    )
    expected = []
    for coin, rows in forecasts[forecasts.on_exchange].groupby("coin_id"):
        held_returns = rows[rows.forecast > 2 * fee].set_index("hour_start").next_return
        entries = [
            hour for hour in held_returns.index if hour - HOUR not in held_returns.index
        ]
        exits = [
            hour for hour in held_returns.index if hour + HOUR not in held_returns.index
        ]
        net_returns = pd.Series(
            held_returns.get(hour, 0.0) - fee * ((hour in entries) + (hour in exits))
            for hour in rows.hour_start
        )
        equity_curve = np.exp(net_returns.cumsum())
        expected.append(
            (
                coin,
                rows.hour_start.min(),
                rows.hour_start.max(),
                len(rows),
                len(held_returns),
                len(entries),
            )
            + (
                (held_returns > 0).mean() if len(held_returns) else None,
                held_returns.sum(),
                net_returns.sum(),
            )
            + (
                rows.next_return.sum(),
                (
                    net_returns.mean() / net_returns.std() * 8760**0.5
                    if len(held_returns)
                    else None
                ),
            )
            + ((1 - equity_curve / equity_curve.cummax().clip(lower=1)).max(),)
        )
    assert any(row[4] for row in expected)
    assert_close(
        collect_sorted_rows(modelling.trading_strategy_backtest(spark, data_dir)),
        expected,
    )


@pytest.mark.parametrize(
    "query",
    [
        modelling.price_forecast,
        modelling.direction_classifier,
        modelling.per_coin_interest_model,
        modelling.walk_forward_evaluation,
        modelling.coin_clusters,
        modelling.market_factors,
        modelling.trading_strategy_backtest,
    ],
)
def test_query_returns_no_rows_for_empty_lake(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).collect() == []


def test_regression_returns_all_terms_for_empty_lake(spark, data_dirs):
    fit_df = modelling.return_regression(spark, data_dirs["empty"])
    assert collect_sorted_rows(fit_df.drop("term")) == [(None, None, 0)] * 3
