"""Compression-based quality rules: prose of similar length has a similar compression ratio.

Text that compresses far better is repetitive, and text that compresses far worse is noise such as
encoded data. Fixed-size chunks are also checked, since the two can average out over a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, try_divide, when

from marketlake.llm.batches import make_text_udf
from marketlake.llm.ragged import segment_sums, to_structs
from marketlake.llm.words import Words, mix64, hash_windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class CompressionBand(NamedTuple):
    """The accepted compressed-to-raw ratios for texts from ``min_bytes`` up to the next band."""

    min_bytes: int
    lowest: float
    highest: float


# For prose in alphabetic scripts at zstandard level 3. Short texts hardly compress at all.
PROSE_BANDS = (
    CompressionBand(0, 0.45, float("inf")),
    CompressionBand(128, 0.38, float("inf")),
    CompressionBand(256, 0.33, 0.88),
    CompressionBand(512, 0.29, 0.79),
    CompressionBand(1024, 0.24, 0.74),
    CompressionBand(4096, 0.20, 0.70),
    CompressionBand(16384, 0.16, 0.68),
    CompressionBand(65536, 0.12, 0.66),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``max_bad_chunks`` is the fraction of chunks allowed outside their band."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Sequence[CompressionBand] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunks: float = 0.3


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed``, ``kept`` and diagnostics.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the :data:`SYMBOLS`, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in 5-grams that occur more than once. ``base_failed`` means too few
    words or too many repeated ones. The diagnostics are the text's ``compression_ratio``, its
    fraction of ``bad_chunks`` and the first rejection ``reason``, which is null if it is kept.
    Ratio bounds are inclusive.

    Texts are not truncated. A null text is treated as empty: its counts are 0, its ratio is null
    and it fails. Ids are passed through, so they may be null or duplicated. Other columns are
    ignored.
    """
    fields_ddl = ", ".join(
        f"{name}: long" for name in (*COUNT_COLUMNS, "n_bytes", "packed_bytes")
    )
    metrics_udf = make_text_udf(
        lambda texts: to_structs(
            **_compute_text_counts(texts), **_compute_compressed_sizes(texts, rules)
        ),
        f"struct<{fields_ddl}, packed_chunks: array<int>>",
    )
    metrics = docs.select("doc_id", metrics_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )

    def is_outside_band(compressed_size: Column) -> Column:
        band = _select_band(lit(rules.chunk_bytes), rules.bands)
        return ~(compressed_size / rules.chunk_bytes).between(
            band["lowest"], band["highest"]
        )

    ratio = try_divide("packed_bytes", "n_bytes")
    band = _select_band(col("n_bytes"), rules.bands)
    n_bad_chunks = F.size(F.filter("packed_chunks", is_outside_band))
    bad_chunk_fraction = n_bad_chunks / greatest(F.size("packed_chunks"), lit(1))
    is_short = col("n_words") < rules.min_words
    exceeds_repeat_limit = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    reason = (
        when(is_short, "few_words")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(ratio < band["lowest"], "repetitive")
        .when(ratio > band["highest"], "incompressible")
        .when(bad_chunk_fraction > rules.max_bad_chunks, "bad_chunks")
    )
    return metrics.select(
        "doc_id",
        *COUNT_COLUMNS,
        (is_short | exceeds_repeat_limit).alias("base_failed"),
        reason.isNull().alias("kept"),
        ratio.alias("compression_ratio"),
        bad_chunk_fraction.alias("bad_chunks"),
        reason.alias("reason"),
    )


def _select_band(n_bytes: Column, bands: Sequence[CompressionBand]) -> Column:
    """Return the ratio bounds for a text of this length; unbounded below the first band."""

    def make_bounds(min_ratio: float, max_ratio: float) -> Column:
        return struct(lit(min_ratio).alias("lowest"), lit(max_ratio).alias("highest"))

    bounds = make_bounds(0.0, float("inf"))
    for min_bytes, min_ratio, max_ratio in sorted(bands):
        bounds = when(
            n_bytes >= min_bytes, make_bounds(min_ratio, max_ratio)
        ).otherwise(bounds)
    return bounds


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.split(texts)
    offsets = words.offsets
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    symbol_positions = np.flatnonzero(is_symbol[words.data])
    raw_texts = texts.cast(pa.binary()).to_pylist()
    lines_per_text = (
        [line for line in raw.split(b"\n") if line.strip()] for raw in raw_texts
    )
    return {
        "n_words": np.diff(offsets),
        "word_chars": segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], offsets
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_starts)),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": segment_sums(_in_repeated_window(words), offsets),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    word_hashes = mix64((words.owners << 32 | words.codes).astype(np.uint64))
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    window_hashes = hash_windows(word_hashes, range(REPEAT_WINDOW))[starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _compute_compressed_sizes(
    texts: pa.Array, rules: QualityRules
) -> dict[str, pa.Array]:
    """Return compressed text and chunk sizes. The last chunk may overlap to keep lengths equal."""
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    size = rules.chunk_bytes

    def compute_chunk_sizes(raw: bytes) -> list[int]:
        starts = (
            [*range(0, len(raw) - size, size), len(raw) - size]
            if len(raw) > size
            else []
        )
        return [len(compress(raw[start : start + size])) for start in starts]

    raw_texts = texts.cast(pa.binary()).to_pylist()
    return {
        "n_bytes": pc.binary_length(texts),
        "packed_bytes": pa.array([len(compress(raw)) for raw in raw_texts]),
        "packed_chunks": pa.array(
            map(compute_chunk_sizes, raw_texts), pa.list_(pa.int32())
        ),
    }
