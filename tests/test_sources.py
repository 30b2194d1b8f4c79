"""Tests for file and table I/O: lossless round trips and no data loss on interrupted writes."""

import csv
import os
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marketlake import schemas
from marketlake.operators import star
from marketlake.schemas import MEASURES
from marketlake.sources.files import Folder, Scratch, materialize, get_checkpoint_folder
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.snapshot import read_table
from tests.support import parse_timestamp, get_file_mtimes, collect_sorted_rows, table

PRICE_HEADER = "date,price_usd,mcap_usd,volume_usd,coin_id"
SAMPLES = [
    (
        coin,
        parse_timestamp(f"2022-01-0{day} 23:59:59.999999"),
        "usd",
        float(day),
        2.0,
        3.0,
    )
    for coin in ("a", "b")
    for day in (1, 2, 3)
]


def write_file(folder: Folder, name: str, text: str) -> Path:
    path = Path(folder.path, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def read_csv_files(folder: Folder) -> dict[str, list[list[str]]]:
    return {
        str(path.parent.relative_to(folder.path)): list(
            csv.reader(path.read_text().splitlines())
        )
        for path in Path(folder.path).rglob("part-*")
    }


_TEXT_STRATEGY = st.none() | st.text(
    " \t,\"'\\\r\n#aé星\U0001f600", min_size=1, max_size=6
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[_TEXT_STRATEGY] * len(schemas.META_FILE)), min_size=5, max_size=15
    )
)
def test_metadata_file_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    raw = RawZone.under(Folder(spark, str(tmp_path_factory.mktemp("raw"))))
    meta_df = table(spark, "raw_coin_meta", rows)
    raw.write_meta(meta_df)
    assert collect_sorted_rows(raw.read_meta()) == collect_sorted_rows(meta_df)


def test_prices_are_partitioned_by_currency_and_rerun_overwrites_one_coin(spark, raw):
    def write_prices(rows):
        samples_df = table(spark, "lake_metrics", rows).withColumnRenamed(
            "recorded_at", "date"
        )
        raw.write_prices(samples_df, col("coin_id"))

    timestamp = parse_timestamp("2022-01-01 00:03:12.345")
    write_prices(
        [
            (coin, timestamp, currency, 9.0, 9.0, 9.0)
            for coin, currency in [("a", "usd"), ("b", "eur")]
        ]
    )
    write_prices([("a", timestamp, "usd", 0.1 + 0.2, None, 3.0)])
    assert read_csv_files(raw.prices) == {
        "currency=usd/file_key=a": [
            PRICE_HEADER.split(","),
            ["2022-01-01 00:03:12.345", "0.30000000000000004", "", "3.0", "a"],
        ],
        "currency=eur/file_key=b": [
            ["date", "price_eur", "mcap_eur", "volume_eur", "coin_id"],
            ["2022-01-01 00:03:12.345", "9.0", "9.0", "9.0", "b"],
        ],
    }
    eur_df = star.build_metrics_fact(replace(raw, currency="eur").read_prices())
    assert collect_sorted_rows(eur_df) == [("b", timestamp, "eur", 9.0, 9.0, 9.0)]
    with pytest.raises(FileNotFoundError, match="no jpy prices"):
        replace(raw, currency="jpy").read_prices()


def test_trend_files_start_with_unnamed_index_column(spark, raw):
    row = (
        "0",
        "2022-01-01 00:00:00",
        "40",
        "alp token",
        "alpha",
        parse_timestamp("1970-01-01 00:00:01"),
    )
    raw.land_trends(table(spark, "raw_trends", [row]))
    (path,) = Path(raw.trends.path).glob("landed_us=1000000/part-*")
    assert path.read_text().startswith(",date,keyword_interest,keyword,coin_id\n0,")
    assert collect_sorted_rows(raw.read_trends()) == [row]


@pytest.mark.parametrize("multiline", [True, False])
def test_unpartitioned_external_files_use_mtime_as_landing_time(raw, multiline):
    path = write_file(
        raw.prices, "alpha.csv", f"{PRICE_HEADER}\r\n2022-01-01,1,2,3,alpha\r\n"
    )
    os.utime(path, (1_641_000_000, 1_641_000_000))
    assert collect_sorted_rows(replace(raw, multiline=multiline).read_prices()) == [
        ("2022-01-01", "1", "2", "3", "alpha", parse_timestamp("2022-01-01 01:20"))
    ]


def test_mismatched_csv_headers_raise(raw):
    write_file(
        raw.prices, "a.csv", "date,mcap_usd,price_usd,volume_usd,coin_id\nx,1,2,3,a\n"
    )
    write_file(
        raw.trends, "a.csv", "date,keyword_interest,keyword,coin_id\nx,1,a token,a\n"
    )
    for read in (raw.read_prices, raw.read_trends):
        with pytest.raises(Exception, match="CSV header"):
            read().select("coin_id").collect()


def test_missing_inputs_raise_instead_of_returning_empty_tables(spark, folder, raw):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        raw.read_prices()
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder.path, "lake_metrics")


def test_responses_preserve_microseconds_and_truncated_file_raises(spark, responses):
    row = (
        2**60 + 1,
        "é",
        parse_timestamp("2021-03-14 02:00:00.000001"),
        None,
        '{"a": "\\n"}\r\n',
    )
    responses.land("meta", table(spark, "meta_responses", [row]))
    assert collect_sorted_rows(responses.read("meta")) == [row]
    # Simulate a truncated record left by a collector that was killed mid-write.
    write_file(
        responses.root, "meta/torn.json", '{"request_id": 2, "coin_id": "b", "bo'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        responses.read("meta").collect()


def test_read_and_overwrite_by_date_touch_only_matching_partition(spark, lake):
    metrics_table = lake.coin_metrics
    for _ in range(2):
        metrics_table.replace(table(spark, "lake_metrics", SAMPLES))
    assert collect_sorted_rows(metrics_table.read()) == SAMPLES
    partition_df = metrics_table.read_dates(["2022-01-02", "2030-01-01"])
    assert [Path(name).parent.name for name in partition_df.inputFiles()] == [
        "recorded_date=2022-01-02"
    ]

    mtimes_before = get_file_mtimes(metrics_table.folder.path)
    metrics_table.replace_dates(table(spark, "lake_metrics", [SAMPLES[1]]))
    unchanged_files = (
        mtimes_before.items() & get_file_mtimes(metrics_table.folder.path).items()
    )
    assert sorted(name[:24] for name, _ in unchanged_files) == [
        "recorded_date=2022-01-01",
        "recorded_date=2022-01-03",
    ]
    assert collect_sorted_rows(metrics_table.read()) == [
        row for row in SAMPLES if row != SAMPLES[4]
    ]


def test_append_does_not_commit_temporary_files_from_killed_job(spark, lake):
    df = table(spark, "lake_metrics", SAMPLES[:1])
    orphaned_path = (
        "_temporary/0/task_202201010000_0001_m_000000/recorded_date=2022-01-01"
    )
    df.write.parquet((lake.coin_metrics.folder / orphaned_path).path)
    lake.coin_metrics.append(df)
    assert collect_sorted_rows(lake.coin_metrics.read()) == SAMPLES[:1]


def test_quarantine_deduplicates_rows(spark, lake):
    timestamp = parse_timestamp("2022-01-01")
    first_batch = [
        ("a", timestamp, None),
        ("a", timestamp, None),
        (None, None, float("nan")),
    ]
    second_batch = [
        ("a", timestamp, None),
        (None, None, float("nan")),
        ("b", timestamp, None),
    ]
    for reason, rows in (("x", first_batch), ("y", second_batch)):
        rows = table(
            spark,
            "lake_metrics",
            [(*key, "usd", price, 1.0, 1.0) for *key, price in rows],
        )
        lake.quarantine.add("coin_metrics", rows.withColumn("reason", lit(reason)))
    quarantined_rows = collect_sorted_rows(
        lake.quarantine.read("coin_metrics"), "coin_id", "reason"
    )
    assert quarantined_rows == [(None, "x"), ("a", "x"), ("b", "y")]


def test_ledger_lists_unprocessed_and_modified_files_as_pending(raw, lake):
    def read_pending_coin_ids() -> list[tuple]:
        return collect_sorted_rows(
            raw.read_prices(lake.ledger.pending(raw.prices).paths), "coin_id"
        )

    for name in ("a", "b [1] {x,y} %41*"):
        write_file(
            raw.prices, f"{name}.csv", f"{PRICE_HEADER}\n2022-01-01,1,2,3,{name[0]}\n"
        )
    assert read_pending_coin_ids() == [("a",), ("b",)]
    lake.ledger.finish(lake.ledger.pending(raw.prices))
    assert read_pending_coin_ids() == []
    write_file(raw.prices, "a.csv", f"{PRICE_HEADER}\n2022-01-01,1,2,3,again\n")
    assert read_pending_coin_ids() == [("again",)]


def test_price_sink_evaluates_input_once_for_all_currencies(spark, raw, stored_plans):
    key_exprs = "'a' AS coin_id", "concat('c', id) AS currency", "'2022-01-01' AS date"
    samples_df = spark.range(5).selectExpr(
        *key_exprs, *[f"id AS {name}" for name in MEASURES]
    )
    raw.write_prices(samples_df, col("coin_id"))
    assert sum("Range (0, 5" in plan for plan in stored_plans) == 1
    assert raw.read_all_prices().count() == 5


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with Scratch(spark, "test") as scratch:
        assert scratch.folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert scratch.store(spark.range(2)).count() == 2
    assert not scratch.folder.exists()
    assert materialized_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
