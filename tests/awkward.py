"""Small test tables covering edge cases. All coins, accounts and malformed bodies are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WALK_START = datetime(1999, 12, 31, 16)
START = datetime(2021, 12, 20)
# In New York time, these precede the skipped hour and the repeated hour, respectively.
DST_TRANSITIONS = (datetime(2021, 3, 13, 22), datetime(2021, 11, 6, 22))
LANDING_TIMES = [datetime(2021, 12, 24, 1) + n * 9 * HOUR for n in range(6)]

PLAIN_COINS = [f"coin-{n}" for n in range(12)]
EDGE_CASE_COINS = [
    "Hot",
    " spaced ",
    'a,"b"\\',
    "é/星=%",
    "007",
    "two\nlines",
    "nan",
    "～",
    "\U0001f600",
]
COINS = ["hot", "flat", *PLAIN_COINS, *EDGE_CASE_COINS]
TICKERS = ["hot", "HOT", "nan", "xtoken", "a b", "É", "é", "a.b", "", None]
TEXTS = [
    "plain",
    " padded ",
    'q"uo,te\\',
    "line\nbreak",
    "cr\r\nlf\r",
    "#hash",
    "N/A",
    "",
    None,
]
BAD_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -1.0]
BAD_BODIES = [
    None,
    "",
    " \n\t",
    "Come back later",
    "<html>",
    '{"error": "slow down"}',
    '{"prices": [[1640000000000, 1.5]], "id": "hot", "market_c',
    '{"prices": [[1640000000000, 1.5]], "id": "hot"} and more',
    '{"prices": [[1640000000000, 1.5]], "id": "hot"}}',
    "{'prices': [], 'id': 'hot'}",
    '[{"prices": [], "id": "hot"}]',
    '{"prices": {"a": 1}, "id": ""}',
    '{"prices": null, "id": null}',
    "[]",
    "null",
    "12",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = random.Random(seed)
    metrics, trends = _generate_stored_facts(rng)
    return {
        "watch_lists": _generate_watch_lists(),
        "meta_responses": _assign_ids_and_times(rng, _generate_meta_calls(rng)),
        "chart_responses": _assign_ids_and_times(
            rng, _generate_chart_calls(rng, metrics)
        ),
        "interest_responses": _assign_ids_and_times(rng, _generate_interest_calls(rng)),
        "raw_coin_meta": _generate_raw_meta(rng),
        "raw_prices": _generate_raw_prices(rng, metrics),
        "raw_trends": _generate_raw_trends(rng, trends),
        "lake_metrics": metrics,
        "lake_trends": trends,
    }


def millis(timestamp: datetime) -> int:
    """Convert a timestamp to milliseconds since the Unix epoch."""
    return (timestamp - datetime(1970, 1, 1)) // MILLISECOND


def _maybe_edge_case(rng: random.Random, probability: float, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_watch_lists() -> list[tuple]:
    exchange = [
        (coin, "exchange") for coin in [*COINS[:9], *EDGE_CASE_COINS, "hot", "unknown"]
    ]
    top = [
        (coin, "top")
        for coin in ("hot", "coin-0", "coin-1", "coin-1", "coin-9", "unknown")
    ]
    return [*exchange, *top, ("coin-2", "Other")]


def _generate_stored_facts(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate correlated prices and trends with gaps, flatlines, spikes, supply jumps and invalid values."""
    metrics, trends = {}, set()
    for coin in COINS:
        hours = [START + n * HOUR for n in range(150 if coin in COINS[:14] else 30)]
        if coin in ("hot", "coin-3"):
            hours = [
                start + n * HOUR for start in DST_TRANSITIONS for n in range(9)
            ] + hours
        price = 8.0
        supply = 1024.0
        score = 30
        stale_samples_left = 0
        for hour in hours:
            n_samples = (
                rng.choice([0, 1, 2, 7, 31, 80])
                if coin == "hot"
                else int(rng.random() > 0.04)
            )
            for _ in range(n_samples):
                timestamp = hour + timedelta(
                    milliseconds=rng.choice([0, rng.randrange(3_600_000)])
                )
                stale_samples_left = (
                    stale_samples_left - 1
                    if stale_samples_left
                    else _maybe_edge_case(rng, 0.02, 0, [6, 40])
                )
                price *= (
                    1
                    if stale_samples_left or coin == "flat"
                    else math.exp(rng.gauss(0, 0.004))
                )
                supply *= _maybe_edge_case(
                    rng, 0.03 * (coin not in EDGE_CASE_COINS), 1, [0.5, 2]
                )
                quoted_price = _maybe_edge_case(
                    rng, 0.02 * (coin != "flat"), price, [price * 5, price / 5]
                )
                market_cap = 64.0 if coin in EDGE_CASE_COINS else quoted_price * supply
                values = [quoted_price, market_cap, rng.uniform(1, 99)]
                values = [
                    _maybe_edge_case(rng, 0.02, value, BAD_NUMBERS) for value in values
                ]
                currency = _maybe_edge_case(rng, 0.01, "usd", ["USD", "sats", "usd\n"])
                metrics[coin, timestamp] = (coin, timestamp, currency, *values)
            previous_score = score
            score = _maybe_edge_case(
                rng, 0.08, rng.randrange(20, 40), [0, 100, 101, -1]
            )
            price *= (
                1
                if stale_samples_left or coin == "flat"
                else math.exp((score - previous_score) / 1500)
            )
            for keyword in (f"{coin} token", "xtoken coin", "TOKEN"):
                for score_offset in range(rng.choice([0, 1, 1, 1, 1, 2])):
                    timestamp = hour + _maybe_edge_case(rng, 0.02, 0 * HOUR, [HOUR / 2])
                    trends.add(
                        (
                            coin,
                            timestamp,
                            keyword,
                            7 if coin == "coin-4" else score + score_offset,
                        )
                    )
    readings = sorted(trends)
    return list(metrics.values()), readings + readings[::17]


def _assign_ids_and_times(rng: random.Random, calls: list[tuple]) -> list[tuple]:
    """Assign increasing sparse IDs and timestamps to ``(*arguments, body)`` calls, then shuffle."""
    rows = [
        (
            2**60 + 3 * n,
            *call[:-1],
            LANDING_TIMES[0] + n * HOUR / 7,
            rng.choice([200, None]),
            call[-1],
        )
        for n, call in enumerate(calls)
    ]
    return rng.sample(rows, len(rows))


def _generate_meta_calls(rng: random.Random) -> list[tuple]:
    calls = [("hot", body) for body in BAD_BODIES]
    for coin in ["hot"] * 150 + COINS * 3 + ["fresh"]:
        repos = rng.choice(
            [[], [""], ["https://example.org/a", "https://example.org/b"], None]
        )
        links = {
            "twitter_screen_name": rng.choice(TEXTS),
            "repos_url": {"github": repos},
        }
        document = {
            "id": _maybe_edge_case(rng, 0.1, coin, ["coin-0", "", None]),
            "symbol": rng.choice(["hot", "hot", "hot", "HOT", "", None]),
            "name": _maybe_edge_case(rng, 0.2, "Name", TEXTS),
            "block_time_in_minutes": rng.choice([0, 2.5, 1e-7, None, "soon"]),
            "description": _maybe_edge_case(
                rng, 0.2, {"en": rng.choice(TEXTS)}, [{"de": "x"}, "text"]
            ),
            "links": _maybe_edge_case(rng, 0.2, links, [None, [], {}]),
        }
        calls.append((coin, json.dumps(document, ensure_ascii=rng.random() < 0.5)))
    return rng.sample(calls, len(calls))


def _generate_chart_body(rng: random.Random, timestamps: list[datetime]) -> str:
    """Generate chart JSON for the timestamps, often with missing, duplicate or unsorted entries."""
    body = {}
    is_dirty = rng.random() < 0.5
    for field in ("prices", "market_caps", "total_volumes"):
        pairs = [
            [millis(t), _maybe_edge_case(rng, 0.05, rng.random(), [None, 3, "n/a"])]
            for t in timestamps
        ]
        if is_dirty and len(pairs) > 3:
            del pairs[rng.randrange(2, len(pairs) - 1)]
            pairs += [[pairs[-1][0], rng.random()] for _ in range(rng.randrange(3))]
            pairs = rng.sample([*pairs, [None, 1.0], [], None], len(pairs) + 3)
        if field == "prices" or rng.random() < 0.9:
            body[field] = pairs
    return json.dumps(body)


def _generate_chart_calls(rng: random.Random, metrics: list[tuple]) -> list[tuple]:
    """Generate paginated price history calls, including failed, out-of-sequence and skipped ones."""
    calls = []
    for coin, currency in [(coin, "usd") for coin in COINS] + [
        ("hot", "eur"),
        ("flat", "x/y"),
    ]:
        stage, cursor = "window", WALK_START
        for _ in range(70 if coin == "hot" else rng.randrange(1, 7)):
            request = (
                coin,
                rng.choice([currency, currency.upper()]),
                stage,
                cursor,
                cursor + 9 * DAY,
            )
            response_type = rng.choice(
                ["error", "empty", "daily", "single", "hourly", "hourly", "hourly"]
            )
            if response_type == "error" or (
                response_type == "empty" and coin == "hot" and stage != "window"
            ):
                body = rng.choice(BAD_BODIES)
            elif response_type == "empty":
                body, stage = (
                    '{"prices": [], "market_caps": [[1640000000000, 2]]}',
                    "probe",
                )
            else:
                step = (
                    DAY
                    if response_type == "daily"
                    else rng.choice([HOUR, HOUR, DAY - MILLISECOND])
                )
                start = max(
                    cursor, DST_TRANSITIONS[0] if coin == "hot" else START + 9 * DAY
                )
                timestamps = [
                    start + n * step
                    for n in range(1 if response_type == "single" else 6)
                ]
                body = _generate_chart_body(rng, timestamps)
                is_coarse = response_type == "daily" and stage != "refine"
                stage, cursor = (
                    ("refine", start)
                    if is_coarse
                    else ("window", timestamps[-1] + MINUTE)
                )
            calls += [(*request, body)] * _maybe_edge_case(
                rng, 0.1, 1, [2] if coin == "hot" else [0, 2]
            )
    for coin in PLAIN_COINS[:3]:
        stored_rows = [row for row in metrics if row[0] == coin][:60]
        pairs = [
            [millis(row[1]), row[3] if math.isfinite(row[3]) else 1.0]
            for row in stored_rows
        ]
        pairs += [[timestamp, 2.0] for timestamp, _price in rng.sample(pairs, 4)]
        calls.append(
            (coin, "usd", "refine", START, START + DAY, json.dumps({"prices": pairs}))
        )
    calls.append(("", "", "window", START, START, _generate_chart_body(rng, [START])))
    return calls + [
        ("broken", "usd", "window", WALK_START, START, body) for body in BAD_BODIES
    ]


def _generate_interest_calls(rng: random.Random) -> list[tuple]:
    series = [("hot", "hot token")] * 30 + [
        ("hot", "h ot token"),
        ("flat", "a.b coin"),
    ] * 4
    calls = [("hot", "hot token", START, START, body) for body in BAD_BODIES]
    for coin, keyword in (
        series + [("", "")] + [(coin, f"{coin} token") for coin in EDGE_CASE_COINS]
    ):
        start = DST_TRANSITIONS[0] + rng.randrange(24) * 5 * HOUR
        records = [
            {
                "date": _maybe_edge_case(
                    rng, 0.06, str(start + n * HOUR), [None, "NaT", str(start)]
                ),
                _maybe_edge_case(
                    rng, 0.05, keyword, [keyword.upper()]
                ): _maybe_edge_case(
                    rng, 0.3, rng.randrange(101), [0, 0, 0, 0, None, "<1", 2.5]
                ),
            }
            for n in range(rng.choice([1, 6, 12, 12]))
        ]
        body = json.dumps(records + _maybe_edge_case(rng, 0.2, [], [[None], [3]]))
        calls.append((coin, keyword, start, start + 11 * HOUR, body))
    return rng.sample(calls, len(calls))


def _generate_raw_meta(rng: random.Random) -> list[tuple]:
    def generate_link() -> str | None:
        return _maybe_edge_case(
            rng, 0.7, f"https://example.org/{rng.randrange(25)}", ["None", "", None]
        )

    rows = [
        (coin, rng.choice(TICKERS), rng.choice(TEXTS), "10", None, "")
        + (generate_link(), generate_link(), rng.choice(TEXTS), generate_link())
        for coin in [
            *COINS[:12],
            *EDGE_CASE_COINS,
            *COINS[:8],
            "hot",
            "hot",
            "factless",
            "",
            None,
        ]
    ]
    chain = rng.sample(range(20), 20)
    rows += [
        (
            f"chain-{node_id}",
            *[None] * 5,
            f"t{position // 2}",
            None,
            None,
            f"g{(position + 1) // 2}",
        )
        for position, node_id in enumerate(chain)
    ]
    return [*rows, *rows[:3], (None,) * 10]


def _format_raw_timestamp(rng: random.Random, timestamp: datetime) -> str | None:
    variants = [
        f" {timestamp} ",
        timestamp.isoformat(),
        str(timestamp.date()),
        "NaT",
        "2021-02-30",
        "",
        None,
    ]
    return _maybe_edge_case(rng, 0.12, str(timestamp), variants)


def _generate_raw_prices(rng: random.Random, metrics: list[tuple]) -> list[tuple]:
    """Generate duplicates and revisions of lake rows plus new rows, each landed up to three times."""
    rows = []
    for coin, timestamp, _currency, *values in metrics[:120] + rng.sample(metrics, 400):
        timestamp += rng.choice([0 * HOUR, MILLISECOND / 1000, 2 * HOUR, 4 * DAY])
        for _ in range(rng.choice([1, 1, 2, 3])):
            raw_values = [
                _maybe_edge_case(
                    rng,
                    0.06,
                    repr(v),
                    [f" {v} ", "2e0", "2", "NaN", "1,204.5", "", None],
                )
                for v in values
            ]
            raw_coin = _maybe_edge_case(rng, 0.02, coin, ["", None, "newcomer"])
            rows.append(
                (
                    _format_raw_timestamp(rng, timestamp),
                    *raw_values,
                    raw_coin,
                    rng.choice(LANDING_TIMES),
                )
            )
    return [*rows, (None, None, None, None, None, LANDING_TIMES[0])]


def _generate_raw_trends(rng: random.Random, trends: list[tuple]) -> list[tuple]:
    rows = []
    for coin, timestamp, keyword, score in rng.sample(trends, 900):
        timestamp += rng.choice([0 * HOUR, 0 * HOUR, 4 * DAY])
        for _ in range(rng.choice([1, 1, 2])):
            score_variants = [
                f"{score}.0",
                f" {score}.9",
                "-0.5",
                "<1",
                "NaN",
                "3e9",
                "",
                None,
            ]
            rows.append(
                (
                    _maybe_edge_case(rng, 0.05, str(len(rows)), [None]),
                    _format_raw_timestamp(rng, timestamp),
                    _maybe_edge_case(rng, 0.2, str(score), score_variants),
                    _maybe_edge_case(rng, 0.02, keyword, ["", None]),
                    _maybe_edge_case(rng, 0.02, coin, ["", None]),
                    rng.choice(LANDING_TIMES),
                )
            )
    return rows
