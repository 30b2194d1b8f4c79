"""Tests for ingestion into the lake, using synthetic responses that include malformed bodies."""

import json

import pytest

from marketlake.operators import star
from marketlake.plans import build, ingest
from marketlake.sources.raw_zone import RawZone
from tests.awkward import DAY, HOUR, millis
from tests.support import parse_timestamp, collect_sorted_rows, table

T = parse_timestamp("2022-01-01")


def make_chart_call(request_id: int, currency: str, body: str | None) -> tuple:
    return (request_id, "alpha", currency, "window", T, T + DAY, T, 200, body)


def make_search_call(request_id: int, keyword: str, scores: list) -> tuple:
    records = [
        {"date": str(T + n * HOUR), "alp token": score}
        for n, score in enumerate(scores)
    ]
    return (request_id, "alpha", keyword, T, T + DAY, T, 200, json.dumps(records))


@pytest.fixture
def responses(spark, responses):
    pairs = [[millis(T) + 123, 1.5], [millis(T + HOUR), 2.5]]
    chart = json.dumps(
        {"prices": pairs, "market_caps": pairs, "total_volumes": pairs[:1]}
    )
    rows_by_source = {
        "meta": [
            (1, "alpha", T, 200, json.dumps({"id": "alpha", "symbol": "old"})),
            (2, "alpha", T, 500, json.dumps({"id": "alpha", "symbol": "alp"})),
            (3, "alpha", T, 200, '{"id": "alpha", "sym'),
            (4, "unwatched", T, 200, json.dumps({"id": "unwatched"})),
        ],
        "chart": [
            make_chart_call(1, "USD", None),
            make_chart_call(2, "USD", chart),
            make_chart_call(3, "eur", chart),
        ],
        "interest": [
            make_search_call(1, "alp token", [1, 2, 3]),
            make_search_call(2, "alp coin", [4]),
        ],
    }
    responses.land("watch_lists", table(spark, "watch_lists", [("alpha", "top")] * 2))
    for source, rows in rows_by_source.items():
        responses.land(source, table(spark, f"{source}_responses", rows))
    return responses


def test_restart_between_stages_populates_lake_and_quarantine(
    responses, raw, lake, monkeypatch
):
    def failing_write(*_args):
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RawZone, "write_trends", failing_write)
        build.responses_to_lake(responses, raw, lake)
    build.responses_to_lake(responses, raw, lake)

    assert collect_sorted_rows(lake.coins.read(), "coin_id", "ticker") == [
        ("alpha", "alp")
    ]
    assert collect_sorted_rows(lake.coin_metrics.read()) == [
        ("alpha", parse_timestamp("2022-01-01 00:00:00.123"), "usd", 1.5, 1.5, 1.5)
    ]
    assert collect_sorted_rows(lake.trends.read(), "trend_value") == [(1,), (2,), (3,)]

    read_quarantine = lake.quarantine.read
    assert collect_sorted_rows(read_quarantine("coin_metrics"), "price", "reason") == [
        (2.5, "incomplete")
    ]
    assert collect_sorted_rows(
        read_quarantine("meta_responses"), "request_id", "reason"
    ) == [(3, "not_json")]
    assert collect_sorted_rows(read_quarantine("chart_responses")) == [
        (*make_chart_call(1, "usd", None), "no_body")
    ]
    assert collect_sorted_rows(read_quarantine("interest_responses")) == [
        (*make_search_call(2, "alp coin", [4]), "no_keyword")
    ]


def test_repeated_search_overwrites_file_only_on_success(spark, responses, raw, lake):
    ingest.ingest_all(responses, raw, lake.quarantine)
    repeated_searches = [
        make_search_call(3, "alp token", [7, "<1"]),
        make_search_call(4, "alp token", []),
    ]
    responses.land("interest", table(spark, "interest_responses", repeated_searches))
    ingest.ingest_all(responses, raw, lake.quarantine)
    assert collect_sorted_rows(
        raw.read_trends_by_file(), "file_key", "row_index", "keyword_interest"
    ) == [
        ("alpha-alptoken-2022-1-1", "0", "7"),
        ("alpha-alptoken-2022-1-1", "1", "<1"),
    ]
    assert raw.read_all_prices().count() == 4


def test_keeps_extreme_timestamps_and_quarantines_out_of_range_ones(
    spark, responses, raw, lake
):
    bodies = ['{"prices":[[1640995200000000,7]]}', '{"prices":[[-1e14,8],[1e18,9]]}']
    charts = [
        make_chart_call(request_id, "usd", body)
        for request_id, body in enumerate(bodies, start=4)
    ]
    responses.land("chart", table(spark, "chart_responses", charts))
    ingest.ingest_prices(responses, raw, lake.quarantine)
    prices = star.parse_prices(raw.read_prices()).filter("price > 5")
    assert collect_sorted_rows(
        prices.selectExpr("price", "CAST(recorded_at AS STRING)")
    ) == [
        (7.0, "+53971-01-26 00:00:00"),
        (8.0, "-1199-02-15 14:13:20"),
    ]
    rejects = collect_sorted_rows(
        lake.quarantine.read("chart_responses"), "reason", "body"
    )
    assert rejects == [("no_body", None), ("time_out_of_range", bodies[1])]
