"""Tests that line deduplication keeps the same lines as an all-pairs comparison."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketlake.llm import line_dedup, tables
from marketlake.llm.line_dedup import LineDedupConfig, dedupe_lines
from marketlake.llm.linking import shared_buckets
from marketlake.llm.queries import deduplicated_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    find_connected_components,
    documents,
    replace_random_words,
    generate_text,
    find_similar_pairs,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

LETTERS = "abcdefghijklmnopqrstuvwxyzäé語"


@pytest.fixture(params=[False, True], ids=["sql", "arrow"])
def search(request) -> LineDedupConfig:
    return LineDedupConfig(use_arrow=request.param)


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def get_shingles(line: str) -> set[str]:
        line = line.strip().lower()
        return {line[n : n + 7] for n in range(max(len(line) - 6, 1))}

    shingle_sets = {
        line: get_shingles(line) for _, text in rows for line in text.split("\n")
    }
    clusters = find_connected_components(shingle_sets, find_similar_pairs(shingle_sets))
    seen = set()
    result = []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if line not in seen or not line.strip():
                retained_lines.append(line)
                seen |= clusters[line]
        result.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return result


def get_line_buckets(
    spark, lines: list[str], config: LineDedupConfig = LineDedupConfig()
) -> list[set[int]]:
    occurrences = line_dedup._explode_lines(documents(spark, enumerate(lines)))
    line_buckets = config.shingler.signed(occurrences).select(
        "place.document.doc_id", "buckets"
    )
    return [set(buckets) for _, buckets in sorted(line_buckets.collect())]


@pytest.mark.parametrize("max_strays", [1024, 0], ids=["salted", "rare shingles"])
def test_retained_lines_match_brute_force(
    spark, rng, stored_plans, monkeypatch, search, max_strays
):
    """Single-value LSH bands bucket whole clusters together, so most edges join lines that don't match the hub."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", max_strays)
    lines = ["", "  ", "ok", "OK ", "語語"] * 5
    for size in (6, 12, 25, 60):
        template = generate_text(rng, size)
        variants = [
            replace_random_words(rng, template, rng.randint(0, 1 + size // 6))
            for _ in range(30)
        ]
        lines += (
            variants
            + [f"{variant}!" for variant in variants[:12]]
            + [generate_text(rng, size)]
        )
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    search = replace(search, n_bands=8, band_values=1, max_strays=max_strays)

    result = dedupe_lines(documents(spark, rows).repartition(3), search)
    assert collect_sorted_rows(result) == brute_force_line_dedup(rows)
    plans = "".join([*stored_plans, get_physical_plan(result)])
    assert not [
        node for node in ("InArrow", "Cartesian", "NestedLoop") if node in plans
    ]
    assert ("Python" in plans) == search.use_arrow


def test_lsh_removes_duplicates_at_threshold_and_none_below(spark, rng, search):
    rows = []
    for doc_id in range(800):
        line = "".join(rng.choices(LETTERS, k=106))
        rows.append((doc_id, f"{line}\n{line[: 86 - doc_id % 2]}"))
    result = dedupe_lines(documents(spark, rows), search)
    removed_counts = dict(
        result.groupBy(col("doc_id") % 2).agg(F.sum("removed_lines")).collect()
    )
    assert 390 <= removed_counts[0] <= 400
    assert removed_counts[1] == 0


def test_each_shingle_affects_at_most_one_signature_value(spark, rng):
    """Adding a shingle changes at most one bucket of a long line. One value per shingle keeps hashing cheap."""
    lines = ["".join(rng.choices(LETTERS, k=800)) for _ in range(3000)]
    buckets = get_line_buckets(
        spark, [line + suffix for line in lines for suffix in ("", "!")]
    )
    assert {len(old - new) for old, new in zip(buckets[::2], buckets[1::2])} == {0, 1}


@pytest.mark.parametrize("n_shingles", [5, 15, 40])
def test_lsh_finds_short_line_pairs_at_threshold(spark, rng, n_shingles):
    lines = ["".join(rng.choices(LETTERS, k=n_shingles + 6)) for _ in range(1000)]
    buckets = get_line_buckets(
        spark, [line[start:] for line in lines for start in (0, n_shingles // 5)]
    )
    assert (
        sum(
            bool(full & truncated)
            for full, truncated in zip(buckets[::2], buckets[1::2])
        )
        >= 970
    )
    assert len(set().union(*buckets[::2])) == 12 * len(lines)


@pytest.mark.parametrize(("n_bands", "band_values"), [(1, 1), (12, 5), (25, 4)])
def test_signatures_of_any_length_depend_only_on_shingle_set(
    spark, n_bands, band_values
):
    lines = ["abcdefghi" * 3, "\tDEFGHIabc" + "defghiabc" * 40 + " \r", "ok", "no"]
    config = LineDedupConfig(n_bands=n_bands, band_values=band_values)
    short_buckets, long_buckets, ok_buckets, no_buckets = get_line_buckets(
        spark, lines, config
    )
    assert short_buckets == long_buckets
    assert len(short_buckets | ok_buckets | no_buckets) == 3 * n_bands


@pytest.mark.parametrize("max_strays", [1024, 0], ids=["salted", "rare shingles"])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, rng, monkeypatch, max_strays
):
    """Force two synthetic clusters into one bucket, so one of them cannot match the bucket's hub."""
    prefix = "".join(rng.choices(LETTERS, k=200))
    size = 400
    verify = line_dedup._verified
    pair_counts = []
    templates = [prefix + "".join(rng.choices(LETTERS, k=40)) for _ in range(2)]
    rows = [(n, f"{templates[n % 2]}{chr(0x4E00 + n)}") for n in range(2 * size)]

    def spy_verify(candidates, *args):
        pair_counts.append(candidates.count())
        return verify(candidates, *args)

    def force_single_bucket(banded, scratch):
        return shared_buckets(banded.withColumn("bucket", lit(0)).distinct(), scratch)

    monkeypatch.setattr(line_dedup, "_verified", spy_verify)
    monkeypatch.setattr(line_dedup, "shared_buckets", force_single_bucket)
    config = LineDedupConfig(max_strays=max_strays)
    unchanged_docs = dedupe_lines(documents(spark, rows), config).filter(
        "removed_lines = 0"
    )
    assert collect_sorted_rows(unchanged_docs, "doc_id") == [(0,), (1,)]
    assert sum(pair_counts) < 60 * size


def test_edge_case_rows(spark, rng, search):
    long_text = generate_text(rng, 30_000)
    rows = [
        (None, "same\nmine"),
        (1, None),
        (2, ""),
        (3, "same\n\nsame\n"),
        (4, "SAME"),
    ]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (6, f"{long_text}\n{long_text}?"),
        (7, "x\n" * 50_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = dedupe_lines(docs, search)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text", "removed_lines") == [
        *[(None, "mine", 1), (1, None, 0), (2, "", 0), (3, "same\n\n", 1), (4, "", 1)],
        *[(5, "twice", 0), (5, "twice", 0), (6, long_text, 1), (7, "x\n", 49_999)],
    ]
    assert result.first().count("extra") == len(CONFLICTING_COLUMNS) - 1


def test_empty_input(spark, search):
    assert collect_sorted_rows(dedupe_lines(documents(spark, []), search)) == []


def test_query_runs_without_python_on_executors(spark, tmp_path, stored_plans):
    docs = documents(spark, [(1, "one and the same"), (2, "ONE and the same\nanother")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stored_plans.clear()
    result = deduplicated_lines(spark, str(tmp_path))
    assert collect_sorted_rows(result) == [
        (1, "one and the same", 0),
        (2, "another", 1),
    ]
    assert "Python" not in "".join([*stored_plans, get_physical_plan(result)])
