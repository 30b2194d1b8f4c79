"""Direct writes from tasks match the output of Spark's writer. All test data is synthetic."""

import json
from pathlib import Path

from marketlake import schemas
from marketlake.plans import ingest
from marketlake.session import create_small_dataframe
from marketlake.sources import raw_zone
from marketlake.sources.raw_zone import RawZone
from tests.support import parse_timestamp, get_file_mtimes, collect_sorted_rows, table

T = parse_timestamp("2022-01-01")
TEXTS = [
    None,
    "",
    " a ",
    'say "x", y',
    "two\r\nlines",
    "#%'*/:=?\\{[]^}",
    "é星\U0001f600",
    "..",
]
KEYED_SCHEMA = schemas.string_schema(*schemas.TREND_FILE.names, "file_key")


def read_file_contents(directory: str) -> list[tuple]:
    files = Path(directory).rglob("part-*")
    return sorted((path.parent.name, path.read_bytes()) for path in files)


def test_direct_and_spark_writers_produce_identical_output(spark, folder):
    df = create_small_dataframe(
        spark, [(text,) * 6 for text in TEXTS], KEYED_SCHEMA
    ).filter("file_key IS NOT NULL")
    df = df.union(
        create_small_dataframe(
            spark, [(None, "d", None, "k", None, "nulls")], KEYED_SCHEMA
        )
    )
    direct = RawZone.under(folder / "direct")
    committed = RawZone.under(folder / "committed")
    direct.write_trends(df, many_keys=True)
    committed.write_trends(df, many_keys=False)
    assert read_file_contents(direct.trends.path) == read_file_contents(
        committed.trends.path
    )
    assert collect_sorted_rows(direct.read_trends_by_file()) == collect_sorted_rows(
        committed.read_trends_by_file()
    )


def test_large_file_is_split_and_rerun_overwrites_all_parts(spark, raw, monkeypatch):
    def write_keys(*keys: str) -> None:
        rows = [(str(n), "d", "1", "k", "c", key) for n, key in enumerate(keys)]
        raw.write_trends(
            create_small_dataframe(spark, rows, KEYED_SCHEMA), many_keys=True
        )

    monkeypatch.setitem(raw_zone._WRITE_OPTIONS, "maxRecordsPerFile", "2")
    write_keys(*"aaaaab")
    assert (len(get_file_mtimes(raw.trends.path)), raw.read_trends().count()) == (4, 6)
    write_keys("a")
    assert collect_sorted_rows(raw.read_trends_by_file(), "file_key", "row_index") == [
        ("a", "0"),
        ("b", "5"),
    ]


def test_initial_interest_ingest_writes_one_file_per_key(spark, responses, raw, lake):
    body = json.dumps([{"date": str(T), "k": 40}])
    response_rows = [(n, coin, "k", T, T, T, 200, body) for n, coin in enumerate("abc")]
    responses.land("interest", table(spark, "interest_responses", response_rows))
    ingest.ingest_interest(responses, raw, lake.quarantine)
    assert collect_sorted_rows(raw.read_trends(), "coin_id") == [("a",), ("b",), ("c",)]
    assert sum(path.is_file() for path in Path(raw.trends.path).rglob("*")) == 3


def test_initial_price_ingest_writes_one_file_per_coin(spark, responses, raw, lake):
    body = json.dumps(
        dict.fromkeys(["prices", "market_caps", "total_volumes"], [[0, 5.0]])
    )
    response_rows = [
        (n, coin, "usd", "window", T, T, T, 200, body) for n, coin in enumerate("abc")
    ]
    responses.land("chart", table(spark, "chart_responses", response_rows))
    ingest.ingest_prices(responses, raw, lake.quarantine)
    assert collect_sorted_rows(raw.read_prices(), "coin_id") == [("a",), ("b",), ("c",)]
    assert sum(path.is_file() for path in Path(raw.prices.path).rglob("*")) == 3
