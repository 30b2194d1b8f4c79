"""Test that the executor-side array helpers match plain Python behavior."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import ragged
from marketlake.llm.batches import rebatch_by_group
from marketlake.llm.words import Words, extract_spelling_features

TEXTS = st.lists(
    st.text("aB é語\n\t\x0b\x1c\xa0.\U0001f600", max_size=12), min_size=1, max_size=6
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_words_and_spans_match_regex_tokenization(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    word_indices = np.arange(len(words.codes))
    spans = words.spans(word_indices, word_indices)
    actual = zip(
        words.owners, words.vocabulary.take(words.codes).to_pylist(), *spans.values()
    )
    assert list(actual) == [
        (text_index, match[0], *match.span())
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"[^\x20\x09-\x0d]+", text)
    ]


def test_normalization_lowercases_and_drops_punctuation_and_empty_words():
    words = Words.split(pa.array(["Été, - ÉTÉ", "***", "it’s 4"])).folded()
    assert words.vocabulary.take(words.codes).to_pylist() == ["été", "été", "its", "4"]
    assert words.offsets.tolist() == [0, 2, 2, 4]


def test_spelling_features_distinguish_prefixes_from_suffixes():
    word_indices, features = extract_spelling_features(
        pa.array(["abcx", "abcy", "zabc", ""]), [3], [], 30
    )
    feature_sets = [set(features[word_indices == index]) for index in range(4)]
    assert [len(feature_sets[0] & other) for other in feature_sets] == [3, 1, 0, 0]


def test_chunk_slices_respect_size_limit_without_splitting_items():
    chunks = ragged.iter_chunk_slices(np.array([2, 3, 9, 0, 0, 5, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_segment_sums_are_zero_for_empty_segments():
    offsets = np.array([0, 0, 2, 2, 3, 3])
    assert ragged.segment_sums(np.array([1, 2, 3]), offsets).tolist() == [0, 3, 0, 3, 0]


def test_rebatch_merges_groups_that_span_batches():
    keys = [[1, 1], [], [1, 2], [2], [3, 4]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched_keys == [[1, 1, 1], [2, 2, 3], [4]]
