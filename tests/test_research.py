"""Edge-case tests for the research operators. Each input targets one specific failure mode."""

import math

import pytest

from marketlake.operators import anomalies, prices, watch_lists
from marketlake.queries import auditing
from tests.awkward import HOUR, MINUTE
from tests.support import parse_timestamp, collect_sorted_rows, table, write_snapshot

T = parse_timestamp("2022-01-01")


def make_price_history(values: list[float], step=HOUR) -> list[tuple]:
    return [
        ("a", T + n * step, "usd", price, 1.0, 1.0) for n, price in enumerate(values)
    ]


def test_detects_nan_price_omitted_from_file_statistics(spark, tmp_path):
    data_dir = write_snapshot(
        tmp_path, lake_metrics=make_price_history([1.0, math.nan, 1.5])
    )
    outliers_df = auditing.price_outliers(spark, data_dir)
    assert collect_sorted_rows(outliers_df, "recorded_at", "reason") == [
        (T + HOUR, "invalid")
    ]


def test_stale_run_ends_at_spike_but_not_at_invalid_price_or_hour_boundary(spark):
    values = [2.0] * 20 + [9.0] + [2.0] * 50 + [math.nan] + [2.0] * 60
    runs_df = anomalies.stale_runs(
        table(spark, "lake_metrics", make_price_history(values, MINUTE))
    )
    assert collect_sorted_rows(runs_df, "run_from", "samples") == [
        (T, 20),
        (T + 21 * MINUTE, 110),
    ]


def test_max_drawdown_uses_earliest_peak_trough_and_recovery(spark):
    metrics_df = table(
        spark,
        "lake_metrics",
        make_price_history([1.0, 4.0, 3.0, 4.0, 1.0, 1.0, 4.0, 8.0, 2.0]),
    )
    assert collect_sorted_rows(prices.max_drawdown(metrics_df)) == [
        ("a", 0.75, T + HOUR, T + 4 * HOUR, T + 6 * HOUR)
    ]


def test_ema_propagates_spike_across_segments(spark):
    values = [1e-9, 1e60] + [
        1e-9 * (2 + math.sin(n)) for n in range(6 * prices.EMA_SEGMENT_SIZE)
    ]
    ema_df = prices.compute_ema_trend(
        table(spark, "lake_metrics", make_price_history(values))
    )
    rows = collect_sorted_rows(ema_df, "hour_start", *prices.EMA_SPANS)
    expected = [values[0]] * 2
    for (_, *actual), close in zip(rows, values, strict=True):
        ema_span_pairs = zip(expected, prices.EMA_SPANS.values())
        expected = [
            ema + 2 / (span + 1) * (close - ema) for ema, span in ema_span_pairs
        ]
        assert actual == pytest.approx(expected, rel=1e-10, abs=0)


@pytest.mark.parametrize("listable", [2, 1])
def test_filter_top_coins_gives_same_result_with_in_list_or_join(
    spark, monkeypatch, listable
):
    monkeypatch.setattr(watch_lists, "MAX_LISTED_TOP_COINS", listable)
    watch_lists_df = table(
        spark, "watch_lists", [("a", "top"), ("a", "top"), ("b", "top"), ("c", "other")]
    )
    top_coins_df = watch_lists.filter_top_coins(
        watch_lists_df.select("coin_id").distinct(), watch_lists_df
    )
    assert collect_sorted_rows(top_coins_df) == [("a",), ("b",)]
