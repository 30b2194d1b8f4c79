"""Tests for the scheduled lake refresh, using synthetic API responses."""

import json

import pytest

from marketlake.operators.quality import QualityError
from marketlake.plans.refresh import refresh_lake
from marketlake.sources.ledger import ProcessedFileLedger
from marketlake.sources.tables import DatePartitionedTable
from tests.awkward import DAY, HOUR, millis
from tests.support import (
    parse_timestamp,
    get_file_mtimes,
    collect_sorted_rows,
    corrupt_files,
    table,
)

T = parse_timestamp("2022-01-01")
STORED_METRICS = [("a", T + n * DAY, "usd", 1.0, 1.0, 1.0) for n in range(2)]


@pytest.fixture
def lake(spark, lake):
    lake.coin_metrics.replace(table(spark, "lake_metrics", STORED_METRICS))
    return lake


@pytest.fixture
def land(spark, responses):
    def land_responses(request_id: int, prices: list, scores: list) -> None:
        price_points = [[millis(T + n * HOUR), price] for n, price in enumerate(prices)]
        chart_body = json.dumps(
            dict.fromkeys(["prices", "market_caps", "total_volumes"], price_points)
        )
        chart_rows = [(request_id, "a", "USD", "window", T, T, T, 200, chart_body)]
        interest_body = json.dumps([{"date": str(T), "k": score} for score in scores])
        interest_rows = [(request_id, "a", "k", T, T, T, 200, interest_body)]
        responses.land("chart", table(spark, "chart_responses", chart_rows))
        responses.land("interest", table(spark, "interest_responses", interest_rows))

    return land_responses


def test_late_arriving_response_does_not_overwrite_newer_data(
    responses, raw, lake, land
):
    land(7, [5.0], [40, "41.9", "<1"])
    refresh_lake(responses, raw, lake)
    original_mtimes = get_file_mtimes(raw.prices.path)
    corrupt_files(responses.root.path)
    corrupt_files(lake.coin_metrics.folder.path, "recorded_date=2022-01-02")
    land(3, [9.0, 8.0, None], [])
    refresh_lake(responses, raw, lake)

    prices_df = lake.coin_metrics.read_dates([T.date()])
    assert collect_sorted_rows(prices_df, "recorded_at", "price") == [
        (T, 5.0),
        (T + HOUR, 8.0),
    ]
    assert collect_sorted_rows(lake.trends.read(), "trend_value") == [(40,), (41,)]
    assert collect_sorted_rows(lake.time.read(), "recorded_at") == [(T,), (T + HOUR,)]
    assert original_mtimes.items() < get_file_mtimes(raw.prices.path).items()
    quarantine_tables = ["coin_metrics", "trends", "interest_responses"]
    reasons = [
        collect_sorted_rows(lake.quarantine.read(name), "reason")
        for name in quarantine_tables
    ]
    assert reasons == [[("incomplete",)], [("incomplete",)], [("no_keyword",)]]


@pytest.mark.parametrize(
    "step", [(DatePartitionedTable, "replace_dates"), (ProcessedFileLedger, "finish")]
)
def test_rerun_completes_interrupted_refresh(
    responses, raw, lake, land, monkeypatch, step
):
    def simulate_failure(*_args):
        raise ConnectionError("stopped")

    land(1, [5.0, 6.0], [40])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(*step, simulate_failure)
        refresh_lake(responses, raw, lake)
    refresh_lake(responses, raw, lake)
    assert collect_sorted_rows(lake.coin_metrics.read(), "price") == [
        (1.0,),
        (5.0,),
        (6.0,),
    ]
    assert (lake.trends.read().count(), lake.time.read().count()) == (1, 2)
    assert (raw.read_prices().count(), raw.read_trends().count()) == (2, 1)


def test_failed_quality_check_leaves_fact_tables_unchanged(
    spark, responses, raw, lake, land
):
    conflicting_rows = [("b", T, "usd", price, 1.0, 1.0) for price in (1.0, 2.0)]
    lake.coin_metrics.append(table(spark, "lake_metrics", conflicting_rows))
    land(1, [5.0], [40])
    with pytest.raises(QualityError, match="duplicate_key"):
        refresh_lake(responses, raw, lake)
    assert (
        collect_sorted_rows(lake.coin_metrics.read())
        == STORED_METRICS + conflicting_rows
    )
    assert lake.trends.read().isEmpty()
