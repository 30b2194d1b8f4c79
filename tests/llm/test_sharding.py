"""Tests that shard boundaries match a cumulative sum over the same row order."""

from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq

from marketlake.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def test_boundaries_match_cumulative_sum_and_hot_key_is_split(spark, rng, stored_plans):
    texts = [generate_text(rng, rng.randint(1, 60), "bb") for _ in range(2000)]
    texts += [f"copy {n}" for n in range(300)] * 4 + ["hot " * 50] * 1500
    docs = documents(spark, enumerate(texts))
    sharded = assign_shards(docs.repartition(5), 16)
    sorted_rows = collect_sorted_rows(
        sharded, "shard", "slot", "doc_id", "text", "size"
    )

    assert sorted((doc_id, text) for _, _, doc_id, text, _ in sorted_rows) == list(
        enumerate(texts)
    )
    total_size = sum(row[4] for row in sorted_rows)
    max_doc_size = max(row[4] for row in sorted_rows)
    start = 0
    shard_sizes = Counter()
    row_counts = Counter()
    shards_by_text = defaultdict(set)
    for _, group in groupby(
        sorted_rows, lambda row: row[2] if row[3].startswith("hot") else row[3]
    ):
        group = list(group)
        end = start + sum(len(text.encode()) + 1 for *_, text, _ in group)
        for shard, slot, _, text, size in group:
            assert (shard, slot) == (
                (start + end) * 16 // (2 * total_size),
                row_counts[shard],
            )
            row_counts[shard] += 1
            shard_sizes[shard] += size
            shards_by_text[text].add(shard)
        start = end
    assert all(
        abs(shard_sizes[shard] - total_size / 16) <= max_doc_size for shard in range(16)
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 50
    ]
    assert collect_sorted_rows(
        assign_shards(docs.coalesce(1), 16)
    ) == collect_sorted_rows(sharded)
    assert "Python" not in "".join([*stored_plans, get_physical_plan(sharded)])


def test_edge_case_rows(spark):
    rows = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "x" * 3_000_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sharded = assign_shards(docs, 4)
    assert sharded.columns == docs.columns
    expected_sizes = [(None, 3), (1, 1), (2, 1), (3, 6), (3, 6), (4, 3_000_001)]
    assert collect_sorted_rows(sharded, "doc_id", "size") == expected_sizes
    for _, shard_rows in groupby(
        collect_sorted_rows(sharded, "shard", "slot"), lambda row: row[0]
    ):
        assert all(slot == position for position, (_, slot) in enumerate(shard_rows))
    assert sharded.first().count("extra") == len(CONFLICTING_COLUMNS) - 3


def test_written_files_preserve_slot_order(spark, rng, tmp_path):
    sharded = assign_shards(
        documents(spark, [(n, generate_text(rng, 9)) for n in range(500)]), 3
    )
    write_shards(sharded, f"{tmp_path}/shards")
    files = sorted(Path(tmp_path, "shards").glob("shard=*/part-*"))
    written_ids = [
        doc_id for path in files for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert written_ids == [
        doc_id for *_, doc_id in collect_sorted_rows(sharded, "shard", "slot", "doc_id")
    ]


def test_empty_input(spark):
    assert collect_sorted_rows(assign_shards(documents(spark, []))) == []
