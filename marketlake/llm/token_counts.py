"""Exact byte-level BPE token counts using vectorized merges.

All uncached pre-tokens in a batch are concatenated into one array of symbols. Each iteration merges
the lowest-ranked pair of every pre-token at once, and the symbols left at the end are its tokens.
"""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length
from tokenizers import Tokenizer

from marketlake.llm.batches import make_text_udf
from marketlake.llm.ragged import lengths_to_offsets, segment_sums
from marketlake.llm.tokenizing import Snippets, can_split_at_words

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class Merges(NamedTuple):
    """BPE merge rules: sorted symbol ``pairs``, their ``ranks``, and ``results`` indexed by rank.

    The last and largest pair is a sentinel for "no rule", with rank ``len(results)``.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the lookup arrays from ``(left, right, result)`` symbols in rank order."""
        left, right, results = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        order = np.argsort(pairs, kind="stable")
        return cls(pairs[order], order, results)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of symbols."""
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.ranks[indices], len(self.results)
        )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, limit: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    Texts are not truncated, and null text is treated as empty. No BOS or EOS token is added; a
    special token inside a text counts as one token. Ids are passed through, so they may be null or
    duplicated. Other columns are ignored.
    """
    counts_df = docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, tokenizer, col("text")).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def token_count(spark: SparkSession, tokenizer: Tokenizer, text: Column) -> Column:
    """Return the number of tokens in ``text``. Requires a plain byte-level BPE tokenizer."""
    model, special_tokens = _parse_tokenizer_config(tokenizer)
    vocabulary = model["vocab"]
    rules = [
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    ]
    merges = Merges.of(
        [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in rules]
    )
    char_symbols = {
        ord(token): symbol for token, symbol in vocabulary.items() if len(token) == 1
    }
    alphabet = np.zeros(max(char_symbols) + 1, np.int64)
    alphabet[list(char_symbols)] = list(char_symbols.values())
    split_at_words = can_split_at_words(tokenizer)
    broadcast_state = spark.sparkContext.broadcast(
        (tokenizer.pre_tokenizer, tuple(merges), {})
    )

    def count_snippet_tokens(snippets: list[str]) -> pa.Array:
        pre_tokenizer, rules, _ = broadcast_state.value
        pre_tokens, offsets, n_special = [], [0], []
        for snippet in snippets:
            parts = [snippet]
            for special_token in special_tokens:
                if special_token in snippet:
                    parts = [
                        piece for part in parts for piece in part.split(special_token)
                    ]
            pre_tokens += [
                token
                for part in parts
                for token, _ in pre_tokenizer.pre_tokenize_str(part)
            ]
            offsets.append(len(pre_tokens))
            n_special.append(len(parts) - 1)
        symbols = alphabet[
            np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        ]
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        counts = count_symbols_after_merges(symbols, lengths, Merges(*rules))
        return pa.array(
            segment_sums(counts, np.array(offsets)) + np.array(n_special, np.int64)
        )

    def count_text_tokens(texts: pa.Array) -> pa.Array:
        *_, worker_cache = broadcast_state.value
        snippets = Snippets.cut(texts, split_at_words)
        counts = snippets.look_up(worker_cache, count_snippet_tokens)
        return pa.array(segment_sums(counts.to_numpy(), snippets.offsets))

    return make_text_udf(count_text_tokens, "long")(text)


def count_symbols_after_merges(
    symbols: np.ndarray, lengths: np.ndarray, merges: Merges
) -> np.ndarray:
    """Return each sequence's length after all merges are applied. Sequences must be non-empty.

    ``ranks`` holds the rank of each symbol paired with its right neighbour; only ranks next to a
    merge are recomputed. A sequence is removed from the arrays as soon as no rule applies to it.
    """
    no_rule_rank = len(merges.results)
    symbol_counts = lengths.copy()
    active = np.arange(len(lengths))
    symbols, ranks = symbols.copy(), merges.rank(symbols, np.roll(symbols, -1))
    while len(active):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = no_rule_rank
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        can_merge = min_ranks < no_rule_rank
        keep_mask = np.repeat(can_merge, lengths)
        merge_idx = _drop_overlapping_merges(
            np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        )
        symbols[merge_idx] = merges.results[ranks[merge_idx]]
        ranks[merge_idx] = ranks[merge_idx - 1] = -1
        keep_mask[merge_idx + 1] = False

        symbol_counts[active] = lengths - np.diff(np.searchsorted(merge_idx, offsets))
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        active = active[can_merge]
        lengths = symbol_counts[active]
        stale_idx = np.flatnonzero(ranks[:-1] < 0)
        ranks[stale_idx] = merges.rank(symbols[stale_idx], symbols[stale_idx + 1])
    return symbol_counts


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run: ``aaa`` merges its first two symbols."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]


def _parse_tokenizer_config(tokenizer: Tokenizer) -> tuple[dict, list[str]]:
    """Return the tokenizer's model and special tokens, or raise if it uses unsupported features."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_supported = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and (config["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
    if not is_supported:
        raise ValueError(
            "token counts need a plain byte-level BPE tokenizer without a normalizer"
        )
    return model, sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
