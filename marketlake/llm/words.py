"""Vectorized word splitting for batches of texts, and hashing of words, subwords and n-grams.

Anything that depends on a word's spelling is computed once per distinct word in the batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketlake.llm.batches import to_byte_buffer, from_byte_buffer
from marketlake.llm.ragged import lengths_to_offsets, lengths_to_parent_indices

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded.

    ``codes`` holds each word's index in ``vocabulary``, and ``starts`` and ``ends`` hold its byte
    offsets in ``data``. ``text_starts`` holds the byte offset at which each text begins.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace: space, and tab through carriage return."""
        data, text_starts = to_byte_buffer(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = from_byte_buffer(
            data[in_word], lengths_to_offsets(ends - starts), pa.string()
        )
        words = words.dictionary_encode()
        return cls(
            words.dictionary, words.indices.to_numpy(), starts, ends, data, text_starts
        )

    def folded(self, strip_pattern: str = r"[^\pL\pM\pN]+") -> "Words":
        """Lowercase the words, remove ``strip_pattern`` matches and drop any words left empty."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), strip_pattern, ""
        )
        is_nonempty = pc.binary_length(normalized).to_numpy()[self.codes] > 0
        normalized = normalized.dictionary_encode()
        codes = normalized.indices.to_numpy()[self.codes[is_nonempty]]
        spans = self.starts[is_nonempty], self.ends[is_nonempty]
        return Words(normalized.dictionary, codes, *spans, self.data, self.text_starts)

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_parent_indices(np.diff(self.offsets))

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        offsets = self.offsets
        return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(self.codes))

    def spans(self, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
        """Convert word ranges to ``start`` and exclusive ``end`` code point offsets in each text."""
        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_idx = np.searchsorted(self.text_starts, self.starts[first], "right") - 1
        text_start, start, end = (
            byte_offset - np.searchsorted(continuation_idx, byte_offset)
            for byte_offset in (
                self.text_starts[text_idx],
                self.starts[first],
                self.ends[last],
            )
        )
        return {"start": start - text_start, "end": end - text_start}


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def to_code_points(strings: pa.Array) -> np.ndarray:
    """Return the code points of all strings as one flat array."""
    text = to_byte_buffer(strings)[0].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the elements at the given ``offsets`` from each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined += padded[offset : offset + len(hashes)]
        combined *= _GOLDEN_GAMMA
    return combined


def extract_spelling_features(
    vocabulary: pa.Array,
    affix_lengths: Sequence[int],
    ngram_lengths: Sequence[int],
    n_bits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hashed features as ``(word_ids, feature_ids)`` arrays, sorted by word id.

    The features are the word itself, its prefixes and suffixes of each of ``affix_lengths``, and
    its character n-grams of each of ``ngram_lengths``. Feature ids are below ``2 ** n_bits``.
    """
    lengths = pc.utf8_length(vocabulary).to_numpy()
    char_hashes = mix64(to_code_points(vocabulary) + _GOLDEN_GAMMA)
    offsets = lengths_to_offsets(lengths)
    char_to_word = lengths_to_parent_indices(lengths).astype(np.int32)
    remaining = offsets[1:][char_to_word] - np.arange(len(char_hashes))

    def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - n_bits)).astype(np.int32)

    parts = [
        (
            np.arange(len(vocabulary), dtype=np.int32),
            to_feature_ids(hash_strings(vocabulary)),
        )
    ]
    for size in sorted({*affix_lengths, *ngram_lengths}):
        ngrams = hash_windows(char_hashes, range(size))
        if size in ngram_lengths:
            in_bounds = remaining >= size
            parts.append((char_to_word[in_bounds], to_feature_ids(ngrams[in_bounds])))
        if size in affix_lengths:
            eligible = np.flatnonzero(lengths >= size).astype(np.int32)
            parts.append(
                (
                    eligible,
                    to_feature_ids(ngrams[offsets[eligible]] * _MIX_MULTIPLIERS[0]),
                )
            )
            parts.append(
                (
                    eligible,
                    to_feature_ids(
                        ngrams[offsets[eligible + 1] - size] * _MIX_MULTIPLIERS[1]
                    ),
                )
            )
    word_ids, feature_ids = map(np.concatenate, zip(*parts))
    order = np.argsort(word_ids, kind="stable")
    return word_ids[order], feature_ids[order]
