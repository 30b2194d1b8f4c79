"""Tests that appends and upserts are idempotent and recover from failures without data loss."""

import json
import math

import pytest

from marketlake.operators import star
from marketlake.operators.quality import QualityError
from marketlake.plans import incremental
from marketlake.plans.build import publish
from marketlake.plans.incremental import Arrival
from marketlake.queries import loading
from marketlake.session import create_small_dataframe
from marketlake.sources import tables
from marketlake.sources.tables import DatePartitionedTable, Table
from tests.support import (
    parse_timestamp,
    get_file_mtimes,
    collect_sorted_rows,
    corrupt_files,
    table,
    write_snapshot,
)

EARLY = parse_timestamp("2022-01-05 01:00")
LATE = parse_timestamp("2022-01-05 04:00")
STORED_METRICS = [
    ("a", parse_timestamp(f"2022-01-0{day}"), "usd", 1.0, 1.0, 1.0) for day in (1, 2, 3)
]
STORED_READING = ("a", parse_timestamp("2022-01-01"), "a token", 5)


def price(date: str, value: str, landed_at=EARLY, coin: str = "a") -> tuple:
    return (date, value, "1", "1", coin, landed_at)


@pytest.fixture
def lake(spark, lake):
    metrics = table(spark, "lake_metrics", STORED_METRICS)
    trends = table(spark, "lake_trends", [STORED_READING])
    meta = table(spark, "raw_coin_meta", [(coin, coin, *[None] * 8) for coin in "abc"])
    publish(
        lake, star.build_star_schema(star.build_coins_dimension(meta), metrics, trends)
    )
    return lake


@pytest.mark.parametrize("stop_at", ["time", "trends"])
def test_incremental_load_recovers_from_failure_and_is_idempotent(
    spark, raw, lake, monkeypatch, stop_at
):
    prices = [
        price("2022-01-01", "1.0"),
        price("2022-01-02", "7"),
        price("2022-01-04", "2"),
        price("2022-01-04", "3"),
        price("2022-01-05", "n/a"),
        price("2015-06-01", "4", coin="old"),
    ]
    trends = [
        ("0", "2022-01-01", score, "a token", "a", EARLY) for score in ("5", "6", "<1")
    ]
    raw.land_prices(table(spark, "raw_prices", prices))
    raw.land_trends(table(spark, "raw_trends", trends))
    stored_files = get_file_mtimes(lake.coin_metrics.folder.path)
    original_append = DatePartitionedTable.append

    def failing_append(self, df):
        if self.name == stop_at:
            raise ConnectionError("stopped")
        original_append(self, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DatePartitionedTable, "append", failing_append)
        incremental.load_new_files(raw, lake)
    for _ in range(2):
        incremental.load_new_files(raw, lake)

    backfilled_row = ("old", parse_timestamp("2015-06-01"), "usd", 4.0, 1.0, 1.0)
    assert collect_sorted_rows(lake.coin_metrics.read()) == [
        *STORED_METRICS,
        backfilled_row,
    ]
    assert collect_sorted_rows(lake.trends.read(), "trend_value") == [(5,), (6,)]
    assert collect_sorted_rows(lake.time.read(), "recorded_at") == [
        row[1:2] for row in [backfilled_row, *STORED_METRICS]
    ]
    assert (
        stored_files.items() <= get_file_mtimes(lake.coin_metrics.folder.path).items()
    )
    assert collect_sorted_rows(
        lake.quarantine.read("coin_metrics"), "price", "reason"
    ) == [
        (None, "incomplete"),
        (2.0, "contradicts_incoming_row"),
        (3.0, "contradicts_incoming_row"),
        (7.0, "contradicts_stored_row"),
    ]
    assert lake.quarantine.read("trends").count() == 1


def make_first_day_arrivals(spark) -> list[Arrival]:
    prices = table(spark, "raw_prices", [price("2022-01-01 05:00:00", "2")])
    trends = table(
        spark, "raw_trends", [("0", "2022-01-01 05:00:00", "9", "a token", "a", EARLY)]
    )
    return [Arrival.of_prices(prices), Arrival.of_trends(trends)]


@pytest.mark.parametrize(
    "name, row, rule",
    [
        ("coin_metrics", (*STORED_METRICS[0][:3], 8.0, 1.0, 1.0), "duplicate_key"),
        ("trends", (*STORED_READING[:3], None), "null_value"),
    ],
)
def test_quality_violation_in_stored_rows_blocks_all_appends(
    spark, lake, tmp_path, name, row, rule
):
    lake.tables[name].append(
        create_small_dataframe(spark, [row], lake.tables[name].schema)
    )
    before = get_file_mtimes(tmp_path / "lake")
    with pytest.raises(QualityError, match=f"{name} fails rule {rule}"):
        incremental.append_new_rows(lake, *make_first_day_arrivals(spark))
    assert get_file_mtimes(tmp_path / "lake") == before


@pytest.mark.parametrize(
    "broadcast_rows", [0, 1000], ids=["large batch", "small batch"]
)
def test_quality_check_covers_all_coins_in_affected_partitions_only(
    spark, lake, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)
    conflicting_rows = [
        ("b", parse_timestamp("2022-01-01"), "usd", value, 1.0, 1.0)
        for value in (1.0, 2.0)
    ]
    lake.coin_metrics.append(table(spark, "lake_metrics", conflicting_rows))
    with pytest.raises(QualityError, match="duplicate_key"):
        incremental.append_new_rows(lake, *make_first_day_arrivals(spark))
    other_date_prices = table(spark, "raw_prices", [price("2022-01-02 05:00:00", "2")])
    incremental.append_new_rows(lake, Arrival.of_prices(other_date_prices))
    assert lake.coin_metrics.read().count() == 6


def test_second_load_skips_processed_files_and_unaffected_partitions(spark, raw, lake):
    raw.land_prices(
        table(spark, "raw_prices", [price("2022-01-02", "7"), price("NaT", "1")])
    )
    raw.land_trends(
        table(spark, "raw_trends", [("0", "2022-01-01", "6", "a token", "a", EARLY)])
    )
    incremental.load_new_files(raw, lake)
    corrupt_files(raw.prices.path)
    corrupt_files(raw.trends.path)
    for date in ("2022-01-0[12]", "__HIVE_DEFAULT_PARTITION__"):
        corrupt_files(lake.coins.root.path, f"recorded_date={date}")

    late_prices = [
        price("2015-06-01", "4", LATE, "old"),
        price("2022-01-03", "8", LATE),
    ]
    raw.land_prices(table(spark, "raw_prices", late_prices))
    incremental.load_new_files(raw, lake)
    loaded = lake.coin_metrics.read_dates(["2015-06-01", "2022-01-03"])
    assert collect_sorted_rows(loaded, "coin_id", "price") == [("a", 1.0), ("old", 4.0)]


def test_stored_exact_duplicates_are_preserved_and_do_not_block_appends(spark, lake):
    lake.trends.append(table(spark, "lake_trends", [STORED_READING]))
    incremental.append_new_rows(lake, *make_first_day_arrivals(spark))
    assert collect_sorted_rows(lake.trends.read(), "trend_value") == [(5,), (5,), (9,)]


def test_upsert_applies_latest_revision_and_rewrites_only_changed_partitions(
    spark, lake
):
    revisions = [
        price("2022-01-01", "1"),
        price("2022-01-02", "9"),
        price("2022-01-02", "2", LATE),
        price("2022-01-02", "3", LATE),
        price("2022-01-02 12:00:00", "4"),
        price("2022-01-03", "", LATE),
    ]
    revisions = table(spark, "raw_prices", revisions)
    before = get_file_mtimes(lake.coin_metrics.folder.path)
    changed = incremental.upsert_metrics(revisions, lake)
    after = get_file_mtimes(lake.coin_metrics.folder.path)

    assert collect_sorted_rows(changed, "price", "outcome") == [
        (3.0, "updated"),
        (4.0, "inserted"),
    ]
    assert collect_sorted_rows(lake.coin_metrics.read(), "price") == [
        (1.0,),
        (1.0,),
        (3.0,),
        (4.0,),
    ]
    assert lake.time.read().count() == 4
    assert len(before.items() & after.items()) == 2
    assert incremental.upsert_metrics(revisions, lake).isEmpty()
    assert get_file_mtimes(lake.coin_metrics.folder.path) == after


def test_failure_during_partition_overwrite_causes_no_data_loss(
    spark, lake, monkeypatch
):
    revisions = table(spark, "raw_prices", [price("2022-01-02 12:00:00", "4")])

    def drop_partition_and_fail(self, _df):
        self.replace(
            table(spark, "lake_metrics", [STORED_METRICS[0], STORED_METRICS[2]])
        )
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DatePartitionedTable, "replace_dates", drop_partition_and_fail)
        incremental.upsert_metrics(revisions, lake)
    incremental.upsert_metrics(revisions, lake)
    assert collect_sorted_rows(lake.coin_metrics.read(), "price") == [
        (1.0,),
        (1.0,),
        (1.0,),
        (4.0,),
    ]

    incremental.upsert_metrics(
        table(spark, "raw_prices", [price("2022-01-02", "5")]), lake
    )
    lake.recover()
    assert collect_sorted_rows(lake.coin_metrics.read(), "price") == [
        (1.0,),
        (1.0,),
        (4.0,),
        (5.0,),
    ]


def test_upsert_coins_ignores_failed_responses_and_is_idempotent(spark, lake):
    bodies = {
        "a": json.dumps({"id": "a", "name": "A"}),
        "b": json.dumps({"error": "slow down"}),
        "d": json.dumps({"id": "d", "symbol": "nan"}),
    }
    responses = [
        (n, coin, EARLY, 200, body) for n, (coin, body) in enumerate(bodies.items())
    ]
    responses = table(spark, "meta_responses", responses)
    changed = incremental.upsert_coins(responses, lake)
    assert collect_sorted_rows(changed, "coin_id", "outcome") == [
        ("a", "updated"),
        ("d", "inserted"),
    ]
    assert incremental.upsert_coins(responses, lake).isEmpty()
    assert collect_sorted_rows(lake.coins.read(), "coin_id", "ticker", "name") == [
        ("a", None, "A"),
        ("b", "b", None),
        ("c", "c", None),
        ("d", "nan", None),
    ]


def test_compaction_merges_partition_files_and_preserves_rows(spark, lake):
    incremental.append_new_rows(lake, *make_first_day_arrivals(spark))
    before = {name: collect_sorted_rows(df) for name, df in lake.read().items()}
    assert len(get_file_mtimes(lake.coin_metrics.folder.path)) == 4
    incremental.compact(
        lake,
        [parse_timestamp("2022-01-01").date(), parse_timestamp("2030-01-01").date()],
    )
    assert len(get_file_mtimes(lake.coin_metrics.folder.path)) == 3
    assert {name: collect_sorted_rows(df) for name, df in lake.read().items()} == before


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(spark, lake):
    for second in range(6):
        timestamp = parse_timestamp(f"2022-01-01 00:00:0{second}")
        rows = [
            (str(n), timestamp, "usd", math.sin(6 * n + second), 1.0, 1.0)
            for n in range(900)
        ]
        lake.coin_metrics.append(table(spark, "lake_metrics", rows))
    before = get_file_mtimes(lake.coin_metrics.folder.path)
    incremental.compact(lake, target_bytes=100)
    assert get_file_mtimes(lake.coin_metrics.folder.path) == before

    incremental.compact(lake, target_bytes=30_000)
    after = get_file_mtimes(lake.coin_metrics.folder.path)
    assert len(before.items() & after.items()) == 2
    _, file_count, total_bytes = collect_sorted_rows(lake.coin_metrics.files_by_date())[
        0
    ]
    assert 1 < file_count <= math.ceil(total_bytes / 30_000)
    incremental.compact(lake, target_bytes=30_000)
    assert get_file_mtimes(lake.coin_metrics.folder.path) == after


def test_compaction_aborts_if_staged_rows_differ(spark, lake, monkeypatch):
    lake.trends.append(table(spark, "lake_trends", [STORED_READING]))
    before = get_file_mtimes(lake.trends.folder.path)
    original_stage = Table._stage
    monkeypatch.setattr(
        Table, "_stage", lambda self, df: original_stage(self, df.distinct())
    )
    with pytest.raises(OSError, match="differ"):
        incremental.compact(lake)
    lake.recover()
    assert get_file_mtimes(lake.trends.folder.path) == before


def test_compaction_report(spark, tmp_path):
    timestamps = [
        "2022-01-01 00:59",
        "2022-01-01 01:00",
        "2022-01-01 03:59",
        "2022-01-01 06:00",
    ]
    metrics = [
        ("ab"[n % 2], parse_timestamp(t), "usd", float("nan"), 1.0, 1.0)
        for n, t in enumerate(timestamps)
    ]
    data_dir = write_snapshot(
        tmp_path, lake_metrics=metrics, lake_trends=[STORED_READING] * 2
    )
    assert collect_sorted_rows(
        loading.compact_lake(spark, data_dir).drop("bytes_before")
    ) == [
        ("coin_metrics", parse_timestamp("2022-01-01").date(), 4, 2, 3, 1),
        ("trends", parse_timestamp("2022-01-01").date(), 2, 1, 1, 1),
    ]
