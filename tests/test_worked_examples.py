"""Tests for queries on small synthetic inputs with hand-computed expected results.

Where a query should be invariant to duplicates, row order or scale, the input exercises that.
"""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from marketlake.queries.catalog import QUERIES
from tests.awkward import DAY, HOUR, MINUTE, millis
from tests.support import (
    parse_timestamp,
    approx_rows,
    collect_sorted_rows,
    write_snapshot,
)

T = parse_timestamp("2022-01-01")
DATE, NEXT_DATE = T.date(), (T + DAY).date()
LANDING_TIMES = FIRST, SECOND, THIRD = [T + n * DAY + HOUR for n in (1, 2, 3)]
LN2, NAN = math.log(2), math.nan


class Example(NamedTuple):
    tables: dict[str, list[tuple]]
    rows: list[tuple]
    where: str = "true"


def h(hours: float):
    return T + hours * HOUR


def sample(coin, hours, price, market_cap=1.0, currency="usd") -> tuple:
    return (coin, h(hours), currency, price, market_cap, 1.0)


def make_hourly_closes(coin, prices) -> list[tuple]:
    return [sample(coin, hours, float(price)) for hours, price in enumerate(prices)]


def scores(coin, keyword, values, first=0) -> list[tuple]:
    return [
        (coin, h(hours), keyword, value) for hours, value in enumerate(values, first)
    ]


def meta(coin, ticker=None, name=None) -> tuple:
    return (coin, ticker, name, *[None] * 7)


def make_raw_price(coin, hours, price, landed_at=FIRST) -> tuple:
    return (str(h(hours)), price, "1", "1", coin, landed_at)


def make_raw_score(coin, hours, keyword, score, landed_at=FIRST) -> tuple:
    return ("0", str(h(hours)), score, keyword, coin, landed_at)


def make_chart_call(
    request_id, prices: dict | None, currency="usd", fetched_at=FIRST
) -> tuple:
    data_points = [[millis(h(hours)), price] for hours, price in (prices or {}).items()]
    body = prices and json.dumps(
        dict.fromkeys(["prices", "market_caps", "total_volumes"], data_points)
    )
    return (request_id, "a", currency, "window", T, h(24), fetched_at, 200, body)


def make_search_call(request_id, values, fetched_at=FIRST) -> tuple:
    body = json.dumps(
        [{"date": str(h(hours)), "k": value} for hours, value in enumerate(values)]
    )
    return (request_id, "a", "k", T, T, fetched_at, 200, body)


def make_meta_call(request_id, **payload) -> tuple:
    return (request_id, "a", h(request_id), 200, json.dumps(payload))


TOP_WATCH_LIST = [("a", "top"), ("a", "top"), ("b", "top")]
# 25 closing prices whose log returns alternate between ln 2 and -ln 2.
ALTERNATING_PRICES = [1, 2] * 12 + [1]

RESEARCH_EXAMPLES = {
    "market_index": Example(
        {
            "watch_lists": TOP_WATCH_LIST,
            "lake_metrics": [
                *[
                    sample("a", 0, 10.0, 300.0),
                    sample("a", 1, 12.0, 9.0),
                    sample("a", 2, 6.0),
                ],
                *[
                    sample("b", 0, 5.0, 100.0),
                    sample("b", 1, 4.0, 0.0),
                    sample("b", 2, 40.0),
                ],
                *make_hourly_closes("unlisted", [1, 9]),
            ],
        },
        [(h(1), 2, 0.1, 110.0), (h(2), 1, -0.5, 55.0)],
    ),
    "market_breadth": Example(
        {
            "lake_metrics": [
                *[*make_hourly_closes("a", [1, 9, 1]), sample("a", 1.5, 2.0)],
                *[
                    *make_hourly_closes("b", [1, 4, 4]),
                    *make_hourly_closes("c", [2, 1]),
                ],
            ]
        },
        [(h(1), 2, 1, 0, LN2, 1), (h(2), 0, 1, 1, -LN2 / 2, 0)],
    ),
    "market_cap_ranking": Example(
        {
            "lake_metrics": [
                *[
                    sample("b", 0, 1.0, 99.0),
                    sample("b", 1, NAN, 30.0),
                    sample("b", 2, 1.0, 0.0),
                ],
                *[
                    sample("a", 0, 1.0, 10.0),
                    sample("a", 24, 1.0, 5.0),
                    sample("c", 24, 1.0, 5.0),
                ],
            ]
        },
        [
            *[(DATE, "b", 30.0, 1, 0.75, None), (DATE, "a", 10.0, 2, 0.25, None)],
            *[(NEXT_DATE, "a", 5.0, 1, 0.5, 2), (NEXT_DATE, "c", 5.0, 2, 0.5, None)],
        ],
    ),
    "market_beta": Example(
        {
            "watch_lists": TOP_WATCH_LIST,
            "lake_metrics": [
                *[
                    *make_hourly_closes("a", ALTERNATING_PRICES),
                    *make_hourly_closes("flat", [3] * 25),
                    *make_hourly_closes("short", ALTERNATING_PRICES[1:]),
                ],
                *make_hourly_closes(
                    "rising",
                    [price**3 * 2**n for n, price in enumerate(ALTERNATING_PRICES)],
                ),
            ],
        },
        [
            ("a", 24, 1.0, 0.0, 1.0),
            ("flat", 24, 0.0, 0.0, None),
            ("rising", 24, 3.0, LN2, 1.0),
        ],
    ),
    "top_movers": Example(
        {
            "lake_metrics": [
                sample(coin, hours, price)
                for coin, close in zip("abcdefghijxyz", [6.0] * 10 + [8.0, 4.0, 1.0])
                for hours, price in ((23, 4.0), (24, 99.0), (47, close))
            ]
        },
        [
            (NEXT_DATE, "gain", 1, "x", 8.0, 1.0),
            *[
                (NEXT_DATE, "gain", rank, coin, 6.0, 0.5)
                for rank, coin in enumerate("abcdefghi", 2)
            ],
            (NEXT_DATE, "loss", 1, "z", 1.0, -0.75),
        ],
    ),
    "top_coin_correlations": Example(
        {
            "watch_lists": [
                *TOP_WATCH_LIST,
                ("a", "exchange"),
                ("c", "exchange"),
                ("c", "exchange"),
            ],
            "lake_metrics": [
                *[
                    *make_hourly_closes("a", ALTERNATING_PRICES),
                    *make_hourly_closes("b", [3] * 25),
                ],
                *make_hourly_closes(
                    "c", [1000 / price for price in ALTERNATING_PRICES]
                ),
            ],
        },
        [("a", "b", 24, None), ("c", "a", 24, -1.0), ("c", "b", 24, None)],
    ),
    "rolling_price_features": Example(
        {"lake_metrics": [*make_hourly_closes("a", [2, 4, 2]), sample("a", 25, 8.0)]},
        [
            ("a", h(0), 2.0, 2.0, 2.0, 2.0, 2.0, 0, None),
            ("a", h(1), 4.0, 3.0, 3.0, 2.0, 4.0, 1, None),
            ("a", h(2), 2.0, 8 / 3, 8 / 3, 2.0, 4.0, 2, LN2 * 2**0.5),
            ("a", h(25), 8.0, 5.0, 4.0, 2.0, 8.0, 1, None),
        ],
    ),
    "hourly_price_grid": Example(
        {
            "lake_metrics": [
                sample("a", 0.5, 2.0),
                sample("a", 1, NAN),
                sample("a", 2.5, 3.0),
            ]
        },
        [
            ("a", h(0), 2.0, h(0.5), False),
            ("a", h(1), 2.0, h(0.5), True),
            ("a", h(2), 3.0, h(2.5), False),
        ],
    ),
    "combined_fact_table": Example(
        {
            "lake_metrics": [sample("a", hours, 2.0) for hours in (-1, 0, 99)],
            "lake_trends": [
                *[*scores("a", "x token", [10]), *scores("a", "y token", [21])],
                *[
                    *scores("a", "x coin", [5, 6], first=1),
                    *scores("a", "x TOKEN", [1, 1]),
                ],
            ],
        },
        [
            (*sample("a", -1, 2.0), None, None, None, None),
            (*sample("a", 0, 2.0), T, 15.5, None, None),
            (*sample("a", 99, 2.0), T, 15.5, h(2), 6.0),
        ],
    ),
    "earliest_price_interest": Example(
        {
            "raw_coin_meta": [meta("a", "z", "A"), meta("a", "y")],
            "lake_metrics": [
                sample(coin, n / 3, 60.0 - n) for coin in ("a", "0") for n in range(60)
            ],
            "lake_trends": [
                *scores("a", "a token", [1, 2, 3, 4], first=-1),
                *[*scores("a", "a coin", [9]), *scores("0", "unknown token", [9])],
            ],
        },
        [
            ("a", "y", None, "a token", h(hours), score, "usd", float(price), 1.0, 1.0)
            for hours, score, count in ((0, 2, 60), (1, 3, 40))
            for price in range(1, count + 1)
        ],
    ),
    "sql_monthly_summary": Example(
        {
            "raw_coin_meta": [meta("a", "x", "A")] * 2,
            "lake_metrics": [
                sample("a", -1, 7.0),
                *make_hourly_closes("a", [1, 5, 0]),
                *make_hourly_closes("b", [1]),
            ],
            "lake_trends": scores("a", "k", [1, 2, 6]),
        },
        [
            ("a", "x", "A", 2021, 12, 1, 7.0, 7.0, 7.0, 0, None),
            ("a", "x", "A", 2022, 1, 2, 1.0, 3.0, 5.0, 3, 3.0),
        ],
    ),
    "model_feature_table": Example(
        {
            "watch_lists": [*TOP_WATCH_LIST, ("a", "exchange"), ("a", "exchange")],
            "lake_metrics": [
                *make_hourly_closes("a", [1, 2]),
                sample("a", 24, 8.0),
                *make_hourly_closes("b", [1, 8]),
            ],
            "lake_trends": scores("a", "a token", [7]) + scores("a", "a coin", [3, 4]),
        },
        [
            ("a", h(0), 1.0, None, None, 7.0, 3.0, None, LN2, 3 * LN2),
            ("a", h(1), 2.0, LN2, None, None, 4.0, 2 * LN2, None, None),
            ("a", h(24), 8.0, None, 3 * LN2, None, None, None, None, None),
        ],
    ),
    "interest_by_weekday_hour": Example(
        {
            "lake_trends": [
                *[
                    ("a", T, "a token", 101),
                    ("a", T, "a token", 1),
                    ("b", h(168), "b token", 0),
                ],
                *[("a", h(47), "a coin", 4), ("a", T, "a Token", 5)],
            ]
        },
        [
            ("token", 7, 0, 3, 2, 34.0),
            ("coin", 1, 23, 1, 1, 4.0),
            ("other", 7, 0, 1, 1, 5.0),
        ],
    ),
    "keyword_comparison": Example(
        {
            "lake_trends": [
                *[
                    *scores("a", "a token", [0, 1, 2, 9]),
                    *scores("a", "a coin", [5, 7, 6]),
                ],
                *[*scores("b", "b coin", [0]), *scores("c", "other", [1])],
            ]
        },
        [("a", 4, 3, 0.25, 0.0, 3, 0.5), ("b", 0, 1, None, 1.0, 0, None)],
    ),
    "interest_lead_lag": Example(
        {
            "lake_metrics": make_hourly_closes("a", [*ALTERNATING_PRICES, 2]),
            "lake_trends": scores("a", "k", ALTERNATING_PRICES),
        },
        [("a", 0, 24, 1.0), ("a", 1, 24, -1.0)],
    ),
    "interest_spike_returns": Example(
        {
            "lake_metrics": [
                sample("a", -12, 1.0),
                sample("a", 12, 4.0),
                sample("a", 13, 2.0),
            ],
            "lake_trends": [
                *scores("a", "k", [10] * 12 + [21]),
                *scores("only twice", "k", [10] * 12 + [20]),
                *scores("too few", "k", [10] * 11 + [99]),
            ],
        },
        [("a", h(12), 21.0, 10.0, 2 * LN2, -LN2, None)],
    ),
}

TABLES_WITH_GAPS = {
    "lake_metrics": [sample("a", hours, NAN) for hours in (0.1, 1.9, 3, 7.5)]
}
AUDIT_EXAMPLES = {
    "price_gaps": Example(
        TABLES_WITH_GAPS, [("a", h(1.9), h(3), 1), ("a", h(3), h(7.5), 3)]
    ),
    "gap_refill_ranges": Example(TABLES_WITH_GAPS, [("a", h(2), h(7), 2, 4)]),
    "supply_jumps": Example(
        {
            "lake_metrics": [
                sample("a", hours, 2.0, market_cap)
                for hours, market_cap in enumerate([200, 208, 0, 104])
            ]
        },
        [("a", h(3), h(1), 52.0, 104.0, 0.5)],
    ),
    "check_dictionary": Example(
        {
            "raw_coin_meta": [meta("a"), meta("a"), meta("b"), meta(""), meta(None)],
            "lake_metrics": [
                sample("a", 0, 1.0, currency="USD"),
                sample("A", 0, 1.0, 1.0, "sats"),
            ],
            "lake_trends": scores("a", "k", [-1, 0, 100, 101]),
        },
        [
            *[("score_range", 4, 2, False), ("currency_code", 2, 1, False)],
            *[
                ("metrics_unknown_coin", 2, 1, False),
                ("trends_unknown_coin", 4, 0, True),
            ],
            ("duplicate_coin", 2, 1, False),
        ],
    ),
    "duplicate_fact_keys": Example(
        {
            "raw_prices": [
                *[
                    make_raw_price("a", 0, "15"),
                    make_raw_price("a", 0, "15.0"),
                    make_raw_price("a", 0, "", THIRD),
                ],
                *[make_raw_price("a", 1, "NaN")] * 2,
                *[make_raw_price(None, 0, "1"), make_raw_price(None, 0, "2")],
            ],
            "raw_trends": [
                make_raw_score("a", 0, "k", score) for score in ("57", "57.9", "58")
            ],
        },
        [
            ("coin_metrics", "a", "usd", T, 2, 3, FIRST, THIRD),
            ("trends", "a", "k", T, 2, 3, FIRST, FIRST),
        ],
    ),
    "rows_with_nulls": Example(
        {
            "raw_prices": [
                make_raw_price("a", 0, "NaN"),
                *[make_raw_price("", 0, "1,204.5")] * 2,
            ],
            "raw_trends": [
                (None, "NaT", "<1", "k", "a", FIRST),
                (None, str(T), "1", "k", "a", FIRST),
            ],
        },
        [
            *[("raw_prices", "", None, str(T), FIRST, "price_usd,coin_id")] * 2,
            ("raw_trends", "a", "k", "NaT", FIRST, "date,keyword_interest"),
        ],
    ),
    "profile_tables": Example(
        {"raw_prices": [make_raw_price(coin, 0, "1") for coin in (None, "", "N/A")]},
        [
            ("raw_prices", "coin_id", 5, "string", 3, 6, 1),
            ("raw_trends", "coin_id", 5, "string", 0, 6, 0),
            ("lake_metrics", "coin_id", 1, "string", 0, 6, 0),
            ("lake_trends", "coin_id", 1, "string", 0, 4, 0),
        ],
        where="column_name = 'coin_id'",
    ),
    "preview_facts": Example(
        {
            "lake_metrics": [
                sample("a", 0, 1.0),
                *reversed(make_hourly_closes("Z", [2] * 21)),
            ],
            "lake_trends": [("a", T, "k", 9), ("a", T, "k", 8)],
        },
        [
            *[
                ("lake_metrics", n + 1, *sample("Z", n, 2.0), None, None)
                for n in range(20)
            ],
            *[
                ("lake_trends", n, "a", T, None, None, None, None, "k", 7 + n)
                for n in (1, 2)
            ],
        ],
    ),
    "coin_coverage": Example(
        {
            "watch_lists": TOP_WATCH_LIST,
            "raw_coin_meta": [meta("a"), meta("a"), meta("")],
            "lake_metrics": [sample("a", hours, NAN) for hours in (0, 0.5, 1)],
            "lake_trends": scores("a", "k", [1, 1, 1], first=1) + scores("c", "k", [1]),
        },
        [
            ("a", True, True, 2, 3, 1, T, h(1)),
            ("b", True, False, 0, 0, 0, None, None),
            ("c", False, False, 0, 1, 0, None, None),
        ],
    ),
    "morning_freshness": Example(
        {
            "watch_lists": TOP_WATCH_LIST,
            "lake_metrics": [sample("a", 0, 1.0), sample("a", 1, NAN)],
            "raw_prices": [
                make_raw_price("a", hours, "1", h(55)) for hours in (0, 31, 31, 53, 56)
            ],
            "raw_trends": [make_raw_score("a", 29, "k", "1", h(31) + MINUTE)],
        },
        [
            (h(31), "a", T, None, "stale", "missing", 1, 1),
            (h(55), "a", h(53), h(29), "fresh", "stale", 0, 0),
            *[
                (h(hours), "b", None, None, "missing", "missing", 0, 0)
                for hours in (31, 55)
            ],
        ],
    ),
    "shared_tickers": Example(
        {"raw_coin_meta": list(map(meta, "abccd", "ÉéxXe"))},
        [("é", "a", 2), ("é", "b", 2)],
    ),
}

RUN_TIME = parse_timestamp("2022-01-04 07:00")
COLLECTION_EXAMPLES = {
    "coin_universe": Example(
        {"watch_lists": [*TOP_WATCH_LIST, ("a", "exchange")]},
        [("a", "exchange,top", 2, 3), ("b", "top", 1, 1)],
    ),
    "ingest_counts": Example(
        {
            "raw_trends": [
                make_raw_score("a", 0, keyword, "<1") for keyword in ("k", "k", None)
            ]
        },
        [
            *[("prices", "total", None, None, 0), ("trends", "total", None, None, 3)],
            *[("trends", "keyword", "a", "k", 2), ("trends", "keyword", "a", None, 1)],
            ("trends", "coin", "a", None, 3),
        ],
    ),
    "running_ingest_total": Example(
        {
            "interest_responses": [
                make_search_call(9, [1]),
                make_search_call(2, [1, ""]),
                make_search_call(5, []),
            ]
        },
        [(2, "a", "k", 2, 2), (5, "a", "k", 0, 2), (9, "a", "k", 1, 3)],
    ),
    "incremental_ranges": Example(
        {
            "raw_coin_meta": [meta("a", "x"), meta("a", "x"), meta("b")],
            "lake_metrics": make_hourly_closes("a", [1, 1]),
            "lake_trends": [("a", RUN_TIME, "x token", 1), ("a", T, "old token", 1)],
        },
        [
            ("a", "prices", "usd", h(1), h(1), RUN_TIME),
            ("a", "trends", "x coin", None, parse_timestamp("2021-06-01"), RUN_TIME),
            ("b", "prices", "usd", None, parse_timestamp("1999-12-31 16:00"), RUN_TIME),
        ],
    ),
    "pending_retries": Example(
        {
            "meta_responses": [make_meta_call(1), make_meta_call(2, id="a")],
            "chart_responses": [
                make_chart_call(1, {0: 1}),
                make_chart_call(2, None),
                make_chart_call(3, None, "USD"),
            ],
        },
        [("chart", "a", "usd", None, "window", T, h(24), FIRST, "no_body", 3, 2)],
    ),
    "reconcile_charts_with_lake": Example(
        {
            "lake_metrics": make_hourly_closes("a", [1, 2, NAN]),
            "chart_responses": [
                *[
                    make_chart_call(1, {0: 1, 1: 2, 2: 3, 3: 4}),
                    make_chart_call(2, {1: 5}, "USD"),
                ],
                *[make_chart_call(3, {0: 9}, "eur"), make_chart_call(4, {0: 9, 24: 9})],
            ],
        },
        [("a", 4, 1, 1, 2)],
    ),
    "coin_metadata_history": Example(
        {
            "meta_responses": [
                *[
                    make_meta_call(request_id, id="a", symbol=ticker)
                    for request_id, ticker in enumerate("xxX")
                ],
                *[
                    make_meta_call(3, error="slow down"),
                    make_meta_call(4, id="a", symbol="x", name=""),
                ],
            ]
        },
        [
            ("a", 1, "x", None, h(0), h(2)),
            ("a", 2, "X", None, h(2), h(4)),
            ("a", 3, "x", None, h(4), None),
        ],
    ),
    "daily_summary_from_raw": Example(
        {
            "raw_coin_meta": [meta("a")],
            "raw_prices": [
                make_raw_price("a", hours, price)
                for hours, price in [
                    (0, "2"),
                    (0, "2.0"),
                    (1, "4"),
                    (2, "7"),
                    (2, "8"),
                    (3, "0"),
                ]
            ],
            "raw_trends": [
                *[
                    make_raw_score("a", 0, "a token", score)
                    for score in ("10", "10.5", "21")
                ],
                *[
                    make_raw_score("a", 0, "a coin", "99"),
                    make_raw_score("a", 24, "a token", "99"),
                ],
            ],
        },
        [("a", DATE, 2, 3.0, 2, 15.5)],
    ),
    "multi_currency_lake": Example(
        {
            "watch_lists": TOP_WATCH_LIST[:2],
            "chart_responses": [
                *[
                    make_chart_call(1, {0: 1, 1: 2, 2: None}),
                    make_chart_call(2, {0: 1, 1: 3}, "USD"),
                ],
                make_chart_call(3, {0: 5, 1: 6, 99: 7}, "btc"),
            ],
        },
        [
            ("a", "usd", 1, 3, T, 1.0, T, RUN_TIME),
            ("a", "btc", 3, 0, h(99), 7.0, None, None),
            (
                "a",
                "eur",
                0,
                0,
                None,
                None,
                parse_timestamp("1999-12-31 16:00"),
                RUN_TIME,
            ),
        ],
    ),
}

LANDED_TABLES = {
    "raw_prices": [
        *[
            make_raw_price("a", 0.5, "3"),
            make_raw_price("a", 3, "4"),
            make_raw_price("a", 9, "n/a"),
        ],
        *[make_raw_price("a", 0.5, "3.0", SECOND), make_raw_price("a", 3, "2", SECOND)],
        *[make_raw_price("a", 0.25, "5", THIRD), make_raw_price("a", 2, "0", THIRD)],
    ],
    "raw_trends": [
        *[
            make_raw_score("a", 0, "a token", "7"),
            make_raw_score("a", 0, "a coin", "<1"),
        ],
        *[
            make_raw_score("a", 0, "a token", "7.0", THIRD),
            make_raw_score("a", 3, "a token", "8", THIRD),
        ],
    ],
    "lake_metrics": [sample("a", 0.5, 1.0)],
    "lake_trends": scores("a", "a token", [7]) * 2,
}
STREAMING_EXAMPLES = {
    "stream_ingest_metrics": Example(
        LANDED_TABLES,
        [sample("a", 0.25, 5.0), sample("a", 2, 0.0), sample("a", 3, 4.0)],
    ),
    "stream_ingest_trends": Example(
        LANDED_TABLES, [*LANDED_TABLES["lake_trends"], ("a", h(3), "a token", 8)]
    ),
    "stream_latest_price": Example(LANDED_TABLES, [("a", h(3), 2.0, SECOND)]),
    "stream_hourly_bars": Example(
        LANDED_TABLES,
        [("a", h(0), 5.0, 5.0, 3.0, 3.0, 2), ("a", h(3), 2.0, 4.0, 2.0, 4.0, 2)],
    ),
    "stream_price_interest": Example(
        LANDED_TABLES,
        [
            *[
                ("a", h(0.5), 3.0, "a token", T, 7),
                ("a", h(0.25), 5.0, "a token", T, 7),
            ],
            *[("a", h(3), price, "a token", h(3), 8) for price in (2.0, 4.0)],
        ],
    ),
    "stream_landing_quality": Example(
        LANDED_TABLES,
        [(FIRST, 3, 1, 2, 0, 1), (SECOND, 2, 0, 1, 1, 1), (THIRD, 2, 0, 2, 0, 2)],
    ),
    "stream_coverage_spans": Example(
        LANDED_TABLES, [("a", h(0.25), h(3), 4), ("a", h(9), h(9), 1)]
    ),
    "stream_decode_charts": Example(
        {
            "chart_responses": [
                *[
                    make_chart_call(1, {5: 1, 6: None}),
                    make_chart_call(2, {0: 1, 24: 1}, "USD", SECOND),
                ],
                *[
                    make_chart_call(3, {5: 1}, "usd", THIRD),
                    make_chart_call(4, None, "eur", THIRD),
                ],
            ]
        },
        [("a", "usd", 3, 2, 3, h(5), h(6)), ("a", "eur", 1, 0, 0, None, None)],
    ),
    "stream_decode_interest": Example(
        {
            "interest_responses": [
                make_search_call(1, [40, ""]),
                make_search_call(2, [40], THIRD),
            ]
        },
        [(0, T, "40", "k", "a"), (0, T, "40", "k", "a"), (1, h(1), None, "k", "a")],
    ),
    # In the lake data, the next hour's log return is 0.01 per point of change in search interest.
    "stream_issue_forecasts": Example(
        {
            "watch_lists": [("a", "exchange")] * 2,
            "lake_metrics": make_hourly_closes(
                "b", [math.exp(points / 100) for points in (0, 0, 1, 3, 2, 7)]
            ),
            "lake_trends": scores("b", "k", [0, 1, 3, 2, 7]) + scores("a", "k", [10]),
            "raw_prices": [
                make_raw_price("a", 1, "2"),
                make_raw_price("a", 1, "1", THIRD),
            ],
            "raw_trends": [make_raw_score("a", 1, "k", "15", SECOND)],
        },
        [
            (FIRST, "a", h(1), 2.0, 2.0),
            (SECOND, "a", h(1), 2.0, 2 * math.exp(0.05)),
            (THIRD, "a", h(1), 1.0, math.exp(0.05)),
        ],
    ),
}

EXAMPLES = RESEARCH_EXAMPLES | AUDIT_EXAMPLES | COLLECTION_EXAMPLES | STREAMING_EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by query name."""

    def run_example(name: str, folder) -> list[tuple]:
        tables, _, predicate = EXAMPLES[name]
        return collect_sorted_rows(
            QUERIES[name](spark, write_snapshot(folder, **tables)).filter(predicate)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == approx_rows(EXAMPLES[name].rows)
