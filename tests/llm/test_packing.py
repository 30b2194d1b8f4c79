"""Tests that every document's tokens can be reconstructed exactly from packed sequences."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from marketlake.llm.packing import (
    PackingConfig,
    Piece,
    pack_harmonic_bins,
    pack_sequences,
    piece_manifest,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "packing", [PackingConfig(), PackingConfig(capacity=64, n_classes=8, max_waste=1)]
)
def test_round_trip(spark, rng, word_tokenizer, packing):
    texts = [
        generate_text(rng, int(rng.lognormvariate(4, 1.3)), "bb") for _ in range(600)
    ]
    texts += [
        None,
        "",
        " \n",
        "It's <|endoftext|> ΟΔΟΣ 12, é!",
        generate_text(rng, 30_000),
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts))).repartition(2)
    sequences = pack_sequences(docs, word_tokenizer, packing)

    pieces_by_doc = defaultdict(list)
    manifest = []
    rows = sequences.collect()
    for sequence_id, size_class, n_tokens, token_ids, sequence_pieces in rows:
        ids = np.frombuffer(token_ids, "<u4")
        expected_offset = 0
        for doc_id, start, length, doc_tokens, offset in sequence_pieces:
            piece_tokens = ids[offset : offset + length]
            assert offset == expected_offset and length > 0
            assert size_class in (0, packing.capacity // length)
            pieces_by_doc[doc_id].append((start, piece_tokens.tolist(), doc_tokens))
            sequence_fields = sequence_id, offset, piece_tokens.tobytes()
            manifest.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(piece_tokens),
                    doc_tokens,
                    *sequence_fields,
                )
            )
            expected_offset += length
        assert expected_offset == n_tokens == len(ids) <= packing.capacity
        assert size_class in (0, len(sequence_pieces))
    for doc_id, text in enumerate(texts):
        expected = word_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        ids = []
        for start, piece_tokens, doc_tokens in sorted(pieces_by_doc[doc_id]):
            assert (start, doc_tokens) == (len(ids), len(expected))
            ids += piece_tokens
        assert ids == expected
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert collect_sorted_rows(piece_manifest(sequences)) == sorted(manifest)
    assert (
        sum(
            row.n_tokens < (0.99 - packing.max_waste) * packing.capacity for row in rows
        )
        <= 2
    )


@pytest.mark.parametrize(
    "max_waste, expected",
    [
        (1, [(1, [7]), (2, [5, 6]), (3, [4, 4, 4]), (1, [12]), (0, [1, 5])]),
        (0.2, [(2, [6, 5]), (3, [4, 4, 4]), (1, [12]), (2, [6, 5]), (0, [1, 1])]),
    ],
)
def test_size_class_determines_piece_count_per_bin(max_waste, expected):
    docs = [
        Piece(n, 0, size, bytes(4 * size))
        for n, size in enumerate([7, 5, 4, 6, 4, 4, 13, 5])
    ]
    bins = pack_harmonic_bins(
        docs, PackingConfig(capacity=12, n_classes=3, max_waste=max_waste)
    )
    assert [
        (size_class, [piece.length for piece in pieces]) for size_class, pieces in bins
    ] == expected


def test_packs_null_and_duplicate_ids_without_shuffle(spark, word_tokenizer):
    docs = documents(spark, [(None, "a"), (1, "a b"), (1, "a b"), (2, None)])
    manifest = piece_manifest(pack_sequences(docs, word_tokenizer))
    assert collect_sorted_rows(manifest, "doc_id", "length") == [
        (None, 2),
        (1, 3),
        (1, 3),
        (2, 1),
    ]
    assert "Exchange" not in get_physical_plan(manifest)


def test_empty_input(spark, word_tokenizer):
    assert (
        collect_sorted_rows(
            piece_manifest(pack_sequences(documents(spark, []), word_tokenizer))
        )
        == []
    )
