"""Tests that spaced-seed overlap detection matches a brute-force search of all alignments."""

from itertools import combinations

import pytest

from marketlake.llm.decontamination import (
    SEED_MASKS,
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    overlaps = []
    for doc_id, text in docs:
        doc_words = text.split()
        for item_id, item in items:
            item_words = item.split()
            window, max_mismatches = (
                (13, 2) if len(item_words) >= 13 else (max(len(item_words), 8), 0)
            )
            for shift in range(-len(item_words), len(doc_words)):
                doc_offset, item_offset = max(shift, 0), max(-shift, 0)
                mismatches = [
                    x != y
                    for x, y in zip(doc_words[doc_offset:], item_words[item_offset:])
                ]
                starts = range(len(mismatches) - window + 1)
                if hits := [
                    s
                    for s in starts
                    if sum(mismatches[s : s + window]) <= max_mismatches
                ]:
                    span = mismatches[hits[0] : hits[-1] + window]
                    overlaps.append(
                        (
                            doc_id,
                            item_id,
                            doc_offset + hits[0],
                            item_offset + hits[0],
                            len(span),
                            sum(span),
                        )
                    )
    return sorted(overlaps)


def test_seed_masks_tolerate_any_two_substitutions_per_window():
    seed_positions = [
        {shift + position for position, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for shift in range(OverlapRule.window - len(mask) + 1)
    ]
    for substituted in combinations(
        range(OverlapRule.window), OverlapRule.max_substitutions
    ):
        assert any(positions.isdisjoint(substituted) for positions in seed_positions)


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(max_filter_bytes=16)])
def test_overlaps_match_brute_force_regardless_of_filter_saturation(spark, rng, rule):
    items = list(
        enumerate(generate_text(rng, size) for size in (5, 8, 12, 13, 14, 30, 50))
    )
    docs = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 3]) :]
        passage = replace_random_words(
            rng, " ".join(words), rng.randint(0, len(words) // 3)
        )
        prefix = generate_text(rng, rng.choice([0, 20]))
        suffix = generate_text(rng, doc_id % 9)
        docs.append((doc_id, f"{prefix} {passage} {suffix}"))
    overlaps = find_overlaps(
        documents(spark, docs), benchmark(spark, items), rule
    ).drop("document")
    expected = brute_force_contamination(docs, items)
    assert collect_sorted_rows(overlaps) == expected
    assert 30 < len(expected) < 140


def test_detects_passage_with_every_fifth_word_substituted(spark, rng):
    item = generate_text(rng, 30)
    edited_words = [
        "other" if position % 5 == 4 else word
        for position, word in enumerate(item.split())
    ]
    docs = documents(spark, [(1, " ".join(edited_words)), (2, generate_text(rng, 30))])
    report = contamination_report(docs, benchmark(spark, [(7, item)]))
    assert collect_sorted_rows(report) == [(1, True, 1, 24, 7), (2, False, 0, 0, None)]


def test_edge_case_rows(spark, rng):
    item = generate_text(rng, 20)
    clean_text = generate_text(rng, 20)
    reformatted = item.upper().replace(" ", ",\n")
    long_text = f"{clean_text} " * 20_000 + item
    rows = [
        (None, item),
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, reformatted),
        (3, reformatted),
        (3, clean_text),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (4, long_text)]))
    items = [(9, item), (9, item), (8, item), (None, None), (5, "")]
    items = with_conflicting_columns(benchmark(spark, items).toDF("id", "text")).drop(
        "item_id"
    )
    items = items.withColumnRenamed("id", "item_id")

    hit, miss = (True, 2, 20, 8), (False, 0, 0, None)
    outcomes = [
        (None, miss),
        (None, hit),
        (1, miss),
        (2, miss),
        (3, miss),
        (3, hit),
        (3, hit),
    ]
    expected = [(doc_id, *outcome) for doc_id, outcome in [*outcomes, (4, hit)]]
    assert collect_sorted_rows(contamination_report(docs, items)) == expected
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, clean_text),
    ]


def test_empty_inputs(spark, rng):
    rows = [(1, generate_text(rng, 20))]
    assert (
        collect_sorted_rows(
            contamination_report(documents(spark, []), benchmark(spark, rows))
        )
        == []
    )
    assert (
        collect_sorted_rows(
            drop_contaminated(documents(spark, rows), benchmark(spark, []))
        )
        == rows
    )
