"""Tests that vectorized BPE merging produces the same token counts as the tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from marketlake.llm.token_counts import Merges, count_tokens, count_symbols_after_merges
from marketlake.llm.tokenizing import Snippets, can_split_at_words
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"aaab1É語Σ  \n\n\t\r.,;!$)'<|\0\x1c\x85\xa0́ 　😀",
    "'s",
    "the",
    "<|endoftext|>",
]


def test_counts_match_tokenizer_on_edge_case_rows(spark, rng, byte_tokenizer):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for _ in range(3000)
    ]
    texts += [None, "a" * 5001, "=" * 999, "".join(rng.choices("abcdefgh", k=20_000))]
    texts += [" the" * 1024, " the" * 1025, f"{generate_text(rng, 1000, 'bb')}\n" * 280]
    rows = [(None, "x"), (0, texts[0]), *enumerate(texts)]
    encodings = byte_tokenizer.encode_batch_fast([text or "" for _, text in rows])
    assert collect_sorted_rows(
        count_tokens(with_conflicting_columns(documents(spark, rows)), byte_tokenizer)
    ) == [
        (doc_id, len((text or "").encode()), len(encoding), len(encoding) > 1024)
        for (doc_id, text), encoding in zip(rows, encodings)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)
def test_snippet_tokens_match_full_text_tokens(byte_tokenizer, word_tokenizer, text):
    snippets = Snippets.cut(pa.array([text]))
    for tokenizer in (byte_tokenizer, word_tokenizer):
        snippet_tokens = [
            tokenizer.encode(snippets.distinct[code].as_py()).ids
            for code in snippets.codes
        ]
        assert sum(snippet_tokens, []) == tokenizer.encode(text).ids


def test_falls_back_to_full_text_when_splitting_changes_tokens(spark, byte_tokenizer):
    prefix_tokenizer = Tokenizer.from_str(byte_tokenizer.to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert can_split_at_words(byte_tokenizer) and not can_split_at_words(
        prefix_tokenizer
    )
    counts = count_tokens(documents(spark, [(1, "a,\nb.")]), prefix_tokenizer)
    assert counts.first().n_tokens == len(prefix_tokenizer.encode("a,\nb."))


def test_each_sequence_merges_lowest_rank_pair_first():
    a, b, c, bc, ab, aa, abc = range(7)
    merges = Merges.of([(b, c, bc), (a, b, ab), (a, a, aa), (ab, c, abc)])
    sequences = [[a, b, c], [a, b], [c], [a, a, a], [a, a, a, a], [b], [c, a]]
    lengths = np.array([len(sequence) for sequence in sequences])
    counts = count_symbols_after_merges(np.concatenate(sequences), lengths, merges)
    assert counts.tolist() == [2, 1, 1, 2, 2, 1, 2]


def test_empty_input_and_unsupported_tokenizer(spark, byte_tokenizer, word_tokenizer):
    assert collect_sorted_rows(count_tokens(documents(spark, []), byte_tokenizer)) == []
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), word_tokenizer)
