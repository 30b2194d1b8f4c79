"""Load tokenizers and split texts into snippets that can be tokenized independently.

Most snippets are frequently repeated single words, so each worker tokenizes them only once.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketlake.llm.batches import to_byte_buffer, from_byte_buffer

MAX_CACHE_ENTRIES = 1_000_000
MAX_CACHE_KEY_BYTES = 32

_BLANK, _ALPHANUMERIC, _WIDE, _STOP = 1, 2, 4, 8
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = (
    "It's 12345.6, they said:\n\nCafé  au\tlait!\r\nÉté 9 x;y?\nΟΔΟΣ a. \n b,c 語 é."
)


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load a tokenizer from a ``.json`` file, with truncation and padding disabled.

    A relative ``name`` is resolved against ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR``
    environment variable. The file is read on the driver; executors receive it by broadcast.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", "."), name)
    tokenizer = Tokenizer.from_str(path.read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class Snippets:
    """Dictionary-encoded snippets: ``codes`` index ``distinct``, and ``offsets`` delimit texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, split_at_words: bool = True) -> "Snippets":
        """Split before the whitespace character preceding a word, and before punctuation after one.

        If ``split_at_words`` is false, each text is a single snippet.
        """
        data, text_starts = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if split_at_words:
            byte_classes = np.frombuffer(
                data.tobytes().translate(_build_byte_class_table()), np.uint8
            )
            is_boundary[:-2] = (byte_classes[:-1] == _BLANK) & (
                byte_classes[1:] & (_ALPHANUMERIC | _WIDE) > 0
            )
            is_boundary[text_starts[1:] - 1] = False
            is_boundary[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
                byte_classes[1:] == _STOP
            )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        snippets = from_byte_buffer(data, boundaries, pa.string()).dictionary_encode()
        offsets = np.searchsorted(boundaries, text_starts)
        return cls(snippets.dictionary, snippets.indices.to_numpy(), offsets)

    def look_up(
        self, cache: dict, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return a value for each snippet, computing only those missing from ``cache``.

        Short snippets are cached until the cache is full; frequent ones tend to arrive first. The
        cache holds two Arrow arrays, which use a quarter of the memory of equivalent Python objects.
        """
        cached_keys = cache.get("snippets", self.distinct[:0])
        # Look up the cached keys in the batch, so the hash table is built on the smaller side.
        matches = pc.index_in(cached_keys, self.distinct)
        indices = np.full(len(self.distinct), -1)
        indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        misses = self.distinct.filter(indices < 0)
        indices[indices < 0] = len(cached_keys) + np.arange(len(misses))
        computed = compute(misses.to_pylist())
        cached_values = cache.get("values", computed[:0])
        is_cacheable = pc.less_equal(pc.binary_length(misses), MAX_CACHE_KEY_BYTES)
        free_slots = MAX_CACHE_ENTRIES - len(cached_keys)
        cache.update(
            snippets=pa.concat_arrays(
                [cached_keys, misses.filter(is_cacheable)[:free_slots]]
            ),
            values=pa.concat_arrays(
                [cached_values, computed.filter(is_cacheable)[:free_slots]]
            ),
        )
        return (
            pa.concat_arrays([cached_values, computed]).take(indices).take(self.codes)
        )


def can_split_at_words(tokenizer: Tokenizer) -> bool:
    """Check whether splitting at words preserves token ids for edge cases and all added tokens."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    text = _PROBE_TEXT + "".join(f" a\n\n{token} b  {token}." for token in added_tokens)
    snippets = Snippets.cut(pa.array([text]))
    parts = snippets.distinct.take(snippets.codes).to_pylist()
    split_encoding = tokenizer.encode(
        parts, is_pretokenized=True, add_special_tokens=False
    )
    return split_encoding.ids == tokenizer.encode(text, add_special_tokens=False).ids


def _build_byte_class_table() -> bytes:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(b" \t\n\r")] = _BLANK
    byte_classes[[byte for byte in range(128) if chr(byte).isalnum()]] = _ALPHANUMERIC
    byte_classes[
        [byte for byte in range(0xC2, 0xF5) if byte not in _WHITESPACE_LEAD_BYTES]
    ] = _WIDE
    byte_classes[list(b'.,;:!?")#$%&*')] = _STOP
    return byte_classes.tobytes()
