"""Character shingling for line deduplication, in two implementations that agree on matches.

:class:`SqlShingler` uses DataFrame functions only, so executors need no Python.
:class:`ArrowShingler` runs the same three steps in NumPy, for a fraction of the CPU time.
Both ignore case and leading or trailing :data:`WHITESPACE_CHARS`. A line shorter than the shingle
size is treated as a single shingle.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_union,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    lit,
    lower,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from marketlake import schemas
from marketlake.functions.documents import let
from marketlake.llm.batches import make_text_udf
from marketlake.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_structs,
)
from marketlake.llm.words import to_code_points, mix64, hash_windows
from marketlake.schemas import LONG

WHITESPACE_CHARS = " \t\r\x0b\x0c"
PARITY_COLUMNS = [f"bits_{i}" for i in range(16)]

_CHAR_BYTES = 4
_SHINGLES_PER_ROW = 16
_SHINGLE_GROUPS = [range(start, start + 4) for start in range(0, _SHINGLES_PER_ROW, 4)]
_RANK_BITS = 32
# Odd, and small enough that its product with a checksum cannot overflow.
_HASH_MULTIPLIER = 0x5BD1E995
_COMPILED_TRIES = 4
# Chunks of this size keep their shingles in the CPU cache, and have few enough lines that a line
# index and _HASH_BITS bits of a hash can be packed into one integer.
_CHUNK_BYTES = 1 << 16
_HASH_BITS = 47


@dataclass(frozen=True)
class SqlShingler:
    """MinHash LSH over ``size``-character shingles, with ``n_bands`` bands of ``band_values``."""

    size: int
    n_bands: int
    band_values: int

    @property
    def n_values(self) -> int:
        """The length of a MinHash signature."""
        return self.n_bands * self.band_values

    def shingles(self, line: Column | str) -> Column:
        """Return the distinct hashes of a line's shingles."""
        return array_distinct(self._hashes(line))

    def signed(self, occurrences: DataFrame) -> DataFrame:
        """Return ``copies``, the first ``place`` and the LSH ``buckets`` for each ``node``.

        This is MinHash with one permutation (Li et al., "One Permutation Hashing", 2012): each
        shingle is hashed to a single bin of the signature instead of contributing to all of them.

        Shingles are exploded and re-aggregated within the partition the line was grouped in, so
        the loop runs as generated code and no shingles are shuffled. Each row holds several
        shingles, which avoids most lookups of the line's running minima.
        """
        key_cols = ["lacks_id", "doc_id", "text_hash"]
        lines = _aggregate_distinct_lines(occurrences, "line")
        lines = lines.select(
            "node", "copies", "place.document.*", "place.number", "line"
        )
        return (
            self._with_bids(lines)
            .groupBy("node")
            .agg(
                *[first(name).alias(name) for name in ["copies", *key_cols, "number"]],
                *[_min_rank(n).alias(f"value_{n}") for n in range(self.n_values)],
            )
            .select(
                "node",
                "copies",
                struct(struct(*key_cols).alias("document"), "number").alias("place"),
                self._band_hashes().alias("buckets"),
            )
        )

    def overlap(self, left: str, right: str) -> Column:
        """Count the shingles in two lines' intersection (``common``) and union (``either``).

        ``array_union`` preserves order, so the position of a sentinel after the left line's
        shingles gives their distinct count. The sets are built outside any lambda, so Spark does
        not have to box their elements.
        """
        left_hashes = self._hashes(left)
        right_hashes = self._hashes(right)
        sentinel = lit(0).cast("long")
        union = array_union(concat(left_hashes, array(sentinel)), right_hashes)
        n_left = array_position(union, sentinel) - 1
        n_union = F.size(union).cast("long") - 1
        n_common = n_left + F.size(array_distinct(right_hashes)) - n_union
        return struct(n_common.alias("common"), n_union.alias("either"))

    def parities(self, texts: DataFrame) -> DataFrame:
        """Return ``n_shingles`` and a parity bitmap for each ``node``.

        Each distinct shingle flips one bit in :data:`PARITY_COLUMNS`.
        """
        shingle_sets = texts.select("node", self.shingles("line").alias("shingles"))
        bit_flips = shingle_sets.select(
            "node", explode_outer("shingles").alias("shingle")
        ).selectExpr(
            "node",
            f"pmod(shingle >> 6, {len(PARITY_COLUMNS)}) AS word",
            "shiftleft(1L, int(shingle & 63)) AS bit",
        )
        parity_aggs = [
            expr(f"bit_xor(if(word = {i}, bit, 0L))").alias(name)
            for i, name in enumerate(PARITY_COLUMNS)
        ]
        return bit_flips.groupBy("node").agg(
            count("*").alias("n_shingles"), *parity_aggs
        )

    def _with_bids(self, lines: DataFrame) -> DataFrame:
        """Explode lines into rows of packed shingle hashes.

        Each ``bid_*`` column holds a signature bin in its high bits and a rank in its low bits.
        Each group of these columns has a ``wants_*`` bitmask of the bins that its hashes fall into.
        CRC-32 is a good enough hash here, since candidates are verified.
        """
        step = _SHINGLES_PER_ROW * _CHAR_BYTES

        def hash_shingle(index: int) -> Column:
            start = f"least(start + {index * _CHAR_BYTES}, last_start)"
            checksum = (
                f"crc32(substring(characters, {start}, {self.size * _CHAR_BYTES}))"
            )
            return expr(
                f"(({checksum} * {_HASH_MULTIPLIER}) & {2**_RANK_BITS - 1}) * {self.n_values}"
            )

        def build_bin_mask(group: range) -> Column:
            return expr(
                " | ".join(
                    f"shiftleft(1L, int(bid_{n} >> {_RANK_BITS}))" for n in group
                )
            )

        return (
            lines.withColumn(
                "characters", coalesce(_normalize_to_fixed_width("line"), lit(b""))
            )
            .withColumn("last_start", self._last_start(col("characters")))
            .withColumn("start", explode(sequence(lit(1), "last_start", lit(step))))
            .withColumns(
                {f"bid_{i}": hash_shingle(i) for i in range(_SHINGLES_PER_ROW)}
            )
            .withColumns(
                {
                    f"wants_{group.start}": build_bin_mask(group)
                    for group in _SHINGLE_GROUPS
                }
            )
        )

    def _band_hashes(self) -> Column:
        """Hash each band of the signature to an LSH bucket.

        An empty bin probes the others at fixed random offsets and copies the first non-empty one,
        so the collision probability matches the similarity even for short lines (Shrivastava,
        "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). A lambda keeps all
        but the first few probes out of the generated code, which would be too large to compile.
        """
        n_values = self.n_values
        sample = random.Random(0).sample
        probe_offsets = [0, *sample(range(1, n_values), n_values - 1)]
        shuffled_bins = sample(range(n_values), n_values)

        def densify(bin_index: int) -> str:
            probe_cols = [
                f"value_{(bin_index + offset) % n_values}" for offset in probe_offsets
            ]
            first_probes = ", ".join(probe_cols[:_COMPILED_TRIES])
            all_probes = ", ".join(probe_cols)
            return f"coalesce({first_probes}, transform(array(0), unused -> coalesce({all_probes}))[0])"

        def hash_band(band: int) -> Column:
            values = ", ".join(map(densify, shuffled_bins[band :: self.n_bands]))
            return expr(f"xxhash64({band}, {values})").alias(f"band_{band}")

        return struct(*map(hash_band, range(self.n_bands)))

    def _hashes(self, line: Column | str) -> Column:
        width = lit(self.size * _CHAR_BYTES)

        def hash_shingles(characters: Column) -> Column:
            starts = sequence(lit(1), self._last_start(characters), lit(_CHAR_BYTES))
            return transform(
                starts, lambda pos: xxhash64(substring(characters, pos, width))
            )

        return let(_normalize_to_fixed_width(line), hash_shingles)

    def _last_start(self, characters: Column) -> Column:
        return greatest(
            octet_length(characters) - (self.size * _CHAR_BYTES - 1), lit(1)
        )


class ArrowShingler(SqlShingler):
    """NumPy implementation. Computes signatures before grouping, so line text is not shuffled."""

    def signed(self, occurrences: DataFrame) -> DataFrame:
        """Return ``copies``, the first ``place`` and the LSH ``buckets`` for each ``node``."""
        bands = [f"band_{band}" for band in range(self.n_bands)]
        buckets_udf = self._function(
            _compute_lsh_buckets, bands, self.n_bands, self.band_values
        )
        return _aggregate_distinct_lines(
            occurrences.withColumn("buckets", buckets_udf("line")), "buckets"
        )

    def overlap(self, left: str, right: str) -> Column:
        """Count the shingles in two lines' intersection (``common``) and union (``either``)."""
        return self._function(_count_shingle_overlaps, ["common", "either"])(
            concat_ws("\n", left, right)
        )

    def parities(self, texts: DataFrame) -> DataFrame:
        """Return ``n_shingles`` and a parity bitmap for each ``node``.

        Each distinct shingle flips one bit in :data:`PARITY_COLUMNS`.
        """
        parity_udf = self._function(
            _compute_parity_bits, ["n_shingles", *PARITY_COLUMNS]
        )
        return texts.select("node", parity_udf("line").alias("parity")).select(
            "node", "parity.*"
        )

    def _function(self, compute: Callable, fields: list[str], *args: int) -> Callable:
        size = self.size
        return_type = schemas.struct(**dict.fromkeys(fields, LONG)).simpleString()
        return make_text_udf(
            lambda lines: compute(lines, size, *args), return_type, _CHUNK_BYTES
        )


def _normalize_to_fixed_width(line: Column | str) -> Column:
    """Trim and lowercase a line, then encode it as UTF-32 so that slicing needs no scan.

    Trimming scans the whole line, so it only runs on lines that may start or end with whitespace.
    """
    line = col(line) if isinstance(line, str) else line
    is_padded = reduce(or_, map(line.endswith, WHITESPACE_CHARS), line < "!")
    trimmed = when(is_padded, btrim(line, lit(WHITESPACE_CHARS))).otherwise(line)
    return encode(lower(trimmed), "UTF-32")


def _min_rank(bin_index: int) -> Column:
    """Return an aggregate for the minimum rank in a signature bin, or null if the bin is empty.

    The XOR clears the high bits of hashes in this bin, leaving only their rank, while all other
    hashes stay above any rank. Most groups have no hash in the bin and are skipped by one bit test.
    """
    sentinel = f"{2**_RANK_BITS}L"

    def build_group_min(group: range) -> str:
        ranks = ", ".join(f"bid_{n} ^ {bin_index << _RANK_BITS}L" for n in group)
        return f"if((wants_{group.start} & shiftleft(1L, {bin_index})) = 0, {sentinel}, least({ranks}))"

    group_mins = ", ".join(map(build_group_min, _SHINGLE_GROUPS))
    rank = F.min(expr(f"least({group_mins})"))
    return when(rank < expr(sentinel), rank)


def _aggregate_distinct_lines(occurrences: DataFrame, value_col: str) -> DataFrame:
    return occurrences.groupBy("node").agg(
        count("*").alias("copies"),
        F.min("place").alias("place"),
        first(value_col).alias(value_col),
    )


def _hash_shingles(lines: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes, and the shingle count of each line."""
    lines = pc.utf8_rpad(
        pc.utf8_lower(pc.ascii_trim(lines, WHITESPACE_CHARS)), size, "\n"
    )
    lengths = pc.utf8_length(lines).to_numpy()
    hashes = hash_windows(to_code_points(lines), range(size))
    in_bounds = np.ones(len(hashes), bool)
    in_bounds[lengths_to_offsets(lengths)[1:, None] - np.arange(1, size)] = False
    return hashes[in_bounds], lengths - (size - 1)


def _build_shingle_sets(lines: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each line as sorted ``(line index, hash)`` arrays."""
    hashes, counts = _hash_shingles(lines, size)
    keys = np.sort(
        lengths_to_parent_indices(counts) << _HASH_BITS
        | (hashes >> 64 - _HASH_BITS).view(np.int64)
    )
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys >> _HASH_BITS, keys & (1 << _HASH_BITS) - 1


def _compute_lsh_buckets(
    lines: pa.Array, size: int, n_bands: int, band_values: int
) -> pa.Array:
    """Compute MinHash signatures in one pass and hash each band to an LSH bucket.

    Each shingle is hashed to one bin of the signature (Dahlgaard et al., "Fast Similarity
    Sketching", 2017). If a short line leaves a bin empty, it is filled with the minimum of all the
    line's shingles under a permutation specific to that bin.
    """
    hashes, counts = _hash_shingles(lines, size)
    n_values = n_bands * band_values
    empty = np.iinfo(np.uint32).max
    ranks, bin_hashes = mix64(hashes).view(np.uint32).reshape(-1, 2).T.copy()
    flat_idx = np.repeat(np.arange(len(lines)) * n_values, counts) + bin_hashes // (
        empty // n_values + 1
    )
    signatures = np.full((len(lines), n_values), empty, np.uint32)
    np.minimum.at(signatures.ravel(), flat_idx, ranks)

    has_empty_bin = (signatures == empty).any(axis=1)
    ranks, starts = (
        ranks[np.repeat(has_empty_bin, counts)],
        lengths_to_offsets(counts[has_empty_bin])[:-1],
    )
    multipliers = mix64(np.arange(1, n_values + 1, dtype=np.uint64)) | 1
    fallbacks = [
        np.minimum.reduceat(ranks * factor, starts)
        for factor in multipliers.astype(np.uint32)
    ]
    incomplete = signatures[has_empty_bin]
    signatures[has_empty_bin] = np.where(
        incomplete == empty, np.transpose(fallbacks), incomplete
    )

    buckets = (
        (signatures * multipliers)
        .reshape(len(lines), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
    return to_structs(**{f"band_{band}": buckets[:, band] for band in range(n_bands)})


def _count_shingle_overlaps(pairs: pa.Array, size: int) -> pa.Array:
    line_idx, hashes = _build_shingle_sets(
        pc.split_pattern(pairs, "\n").flatten(), size
    )
    keys = np.sort(line_idx // 2 << _HASH_BITS | hashes)
    n_common = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> _HASH_BITS, minlength=len(pairs)
    )
    return to_structs(common=n_common, either=np.bincount(line_idx // 2) - n_common)


def _compute_parity_bits(lines: pa.Array, size: int) -> pa.Array:
    line_idx, hashes = _build_shingle_sets(lines, size)
    word_idx, bit_idx = np.divmod(hashes * 64 * len(PARITY_COLUMNS) >> _HASH_BITS, 64)
    parities = np.zeros((len(PARITY_COLUMNS), len(lines)), np.int64)
    np.bitwise_xor.at(parities.ravel(), word_idx * len(lines) + line_idx, 1 << bit_idx)
    return to_structs(
        n_shingles=np.bincount(line_idx), **dict(zip(PARITY_COLUMNS, parities))
    )
