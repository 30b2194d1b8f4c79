"""Tests for chart decoding and request planning, with hand-computed expected results."""

import itertools
import json

from hypothesis import example, given, settings
from hypothesis import strategies as st

from marketlake.operators import backfill_walk, charts, interest, request_plans
from marketlake.operators.request_plans import PRICE_HISTORY_START as START
from marketlake.operators.request_plans import WINDOW_LENGTH
from tests.awkward import DAY, HOUR, MILLISECOND, MINUTE, millis
from tests.support import parse_timestamp, collect_sorted_rows, table

T = parse_timestamp("2022-01-01")
RUN_TIME = parse_timestamp("2022-01-04 07:00")
ERROR_BODY = '{"error": "slow down"}'


def chart(*timestamps) -> str:
    pairs = [[millis(timestamp), 1.0] for timestamp in timestamps]
    return json.dumps({"prices": pairs, "market_caps": pairs, "total_volumes": pairs})


def calls(spark, rows):
    """Build chart responses with sequential IDs from ``(coin, stage, range_from, body)`` tuples."""
    responses = [
        (request_id, coin, "USD", stage, start, start + DAY, T, 200, body)
        for request_id, (coin, stage, start, body) in enumerate(rows)
    ]
    return table(spark, "chart_responses", responses)


def test_cadence_depends_only_on_interval_between_two_earliest_samples(spark):
    cases = {
        "hourly": (chart(T, T + HOUR, T + 2 * HOUR), ("ok", 3, "hourly")),
        "exactly a day": (chart(T, T + DAY, T + DAY + HOUR), ("ok", 3, "daily")),
        "just under": (
            chart(T, T + DAY - MILLISECOND, T + 9 * DAY),
            ("ok", 3, "hourly"),
        ),
        "out of order": (chart(T + 5 * DAY, T, T + HOUR), ("ok", 3, "hourly")),
        "repeated": (chart(T, T, T + 5 * DAY), ("ok", 3, "hourly")),
        "one": (chart(T), ("ok", 1, "single")),
        "untimed": ('{"prices": [[null, 1]]}', ("ok", 0, "daily")),
        "empty": (chart(), ("empty", 0, None)),
        "failed": (ERROR_BODY, ("error", 0, None)),
    }
    responses = calls(
        spark, [(name, "window", T, body) for name, (body, _) in cases.items()]
    )
    summary = charts.chunk_summary(charts.decode_charts(responses))
    assert collect_sorted_rows(
        summary, "coin_id", "status", "samples", "cadence"
    ) == sorted((name, *expected) for name, (_, expected) in cases.items())


def test_arrays_align_by_timestamp_and_occurrence_not_position(spark):
    first_ms, second_ms = millis(T), millis(T + HOUR)
    body = {
        "prices": [
            [first_ms, 9.0],
            [second_ms, 2.0],
            [first_ms, 1.0],
            [None, 5.0],
            [1e300, 5.0],
        ],
        "market_caps": [[second_ms, 20.0], [first_ms, 90.0]],
    }
    chunks = charts.decode_charts(calls(spark, [("a", "window", T, json.dumps(body))]))
    assert collect_sorted_rows(charts.build_hourly_history(chunks)) == [
        ("a", "usd", T, 1.0, None, None),
        ("a", "usd", T, 9.0, 90.0, None),
        ("a", "usd", T + HOUR, 2.0, 20.0, None),
    ]


def test_latest_response_determines_next_request(spark):
    daily = chart(T, T + DAY)
    resume_at = T + DAY + MINUTE
    cases = [
        ("window", chart(), ("probe", START, RUN_TIME)),
        ("probe", chart(), None),
        ("refine", chart(), None),
        ("probe", daily, ("refine", T, T + 90 * DAY)),
        ("refine", daily, ("window", resume_at, resume_at + 80 * DAY)),
        ("window", chart(T + DAY), ("window", resume_at, resume_at + 80 * DAY)),
        ("window", chart(RUN_TIME - MINUTE), None),
        ("refine", ERROR_BODY, ("refine", START, START + DAY)),
    ]
    latest = [(str(n), stage, START, body) for n, (stage, body, _) in enumerate(cases)]
    responses = calls(spark, [("1", "window", START, ERROR_BODY), *latest])
    watch_lists = table(
        spark, "watch_lists", [("new", "top"), ("new", "exchange"), ("1", "top")]
    )
    assert collect_sorted_rows(
        backfill_walk.followup_ranges(watch_lists, responses, RUN_TIME)
    ) == [
        *[
            (str(n), "usd", *request)
            for n, (*_, request) in enumerate(cases)
            if request
        ],
        ("new", "usd", "window", START, START + 80 * DAY),
    ]


def test_backfill_replay_counts_retries_and_stops_at_first_missing_request(spark):
    request_log = [
        ("a", "refine", T, chart(T, T + HOUR)),
        *[("a", "window", START, ERROR_BODY)] * 40,
        ("a", "window", START, chart()),
        ("a", "probe", START, chart(T, T + DAY)),
        ("a", "window", T + HOUR + MINUTE, chart(T + DAY)),
        ("b", "window", START, chart()),
        ("b", "probe", START, chart()),
        ("c", "probe", START, chart()),
    ]
    assert collect_sorted_rows(
        backfill_walk.replay_walk(calls(spark, request_log))
    ) == [
        ("a", "usd", 42, 2, "refine", T),
        ("b", "usd", 2, 0, None, None),
        ("c", "usd", 0, 1, "window", START),
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(span=st.timedeltas(-DAY, 900 * DAY))
@example(span=2 * WINDOW_LENGTH)
@example(span=-DAY)
def test_backfill_ranges_cover_span_without_gaps_or_overlaps(spark, span):
    watch_lists = table(spark, "watch_lists", [("a", "top"), ("a", "top")])
    ranges = collect_sorted_rows(
        request_plans.backfill_ranges(watch_lists, T + span, T),
        "range_from",
        "range_to",
    )
    bounds = [T + n * WINDOW_LENGTH for n in range(20) if n * WINDOW_LENGTH < span]
    assert ranges == list(itertools.pairwise([*bounds, T + span]))


def test_search_request_ranges_are_truncated_to_hour(spark):
    meta = table(
        spark, "raw_coin_meta", [("a", "x y", *[None] * 8), ("b", *[None] * 9)]
    )
    plan = request_plans.plan_search_requests(
        meta,
        parse_timestamp("2022-01-04 07:12:30"),
        parse_timestamp("2021-02-03 04:59"),
    )
    expected_range = parse_timestamp("2021-02-03 04:00"), parse_timestamp(
        "2022-01-04 07:00"
    )
    assert collect_sorted_rows(plan) == [
        ("a", "x y coin", *expected_range, "a-xycoin-2021-2-3"),
        ("a", "x y token", *expected_range, "a-xytoken-2021-2-3"),
    ]


def test_overlapping_search_windows_are_rescaled_unless_overlap_score_is_zero(spark):
    def make_response(first_hour: int, scores: list) -> tuple:
        start = T + first_hour * HOUR
        records = [
            {"date": str(start + n * HOUR), "k": score}
            for n, score in enumerate(scores)
        ]
        return (first_hour, "a", "k", start, start, T, 200, json.dumps(records))

    responses = [
        make_response(0, [50, 100]),
        make_response(1, [25, 100, 0]),
        make_response(3, [0, 100]),
    ]
    non_numeric = make_response(9, ["40", True, None])
    stitched = interest.stitch_windows(
        table(spark, "interest_responses", [*responses, non_numeric])
    )
    stitched = collect_sorted_rows(stitched, "recorded_at", "segment", "interest")
    assert [row[1:] for row in stitched] == [
        (1, 50),
        (1, 100),
        (1, 400),
        (1, 0),
        (2, 100),
    ]


def test_requests_are_planned_in_given_currency(spark):
    watch_lists = table(spark, "watch_lists", [("a", "top")])
    backfill = request_plans.backfill_ranges(watch_lists, RUN_TIME, T, currency="EUR")
    assert collect_sorted_rows(backfill, "currency") == [("eur",)]
    followup = backfill_walk.followup_ranges(
        watch_lists, calls(spark, []), RUN_TIME, currency="eur"
    )
    assert collect_sorted_rows(followup, "currency") == [("eur",)]
    meta = table(spark, "raw_coin_meta", [("a", *[None] * 9)])
    metrics = table(spark, "lake_metrics", [("a", T, "eur", 1.0, 1.0, 1.0)])
    tables = meta, metrics, table(spark, "lake_trends", [])
    incremental = request_plans.incremental_ranges(*tables, RUN_TIME, currency="eur")
    assert collect_sorted_rows(incremental) == [("a", "prices", "eur", T, T, RUN_TIME)]
