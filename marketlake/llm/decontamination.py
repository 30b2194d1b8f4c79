"""Benchmark decontamination using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words selected by a fixed mask. Corpus seeds are joined with benchmark
seeds, and each match gives a candidate alignment between a document and a benchmark item, which
is then verified word by word. Case and punctuation are ignored throughout.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from marketlake.llm.batches import make_text_udf
from marketlake.llm.ragged import to_lists, to_structs
from marketlake.llm.tables import broadcast_if_small, document_key, scratch_storage
from marketlake.llm.words import Words, hash_strings, hash_windows
from marketlake.operators.joins import join_lookup
from marketlake.sources.files import materialize

# Each mask selects 8 words. For any 2 substitutions in a 13-word window, some mask avoids both.
SEED_MASKS = ("11111111", "1110110111", "1111001111", "1101111011", "110101010111")

_SEEDS_SCHEMA = (
    "struct<words: array<long>, seeds: array<struct<seed: long, position: int>>>"
)
_BLOOM_PROBE_SHIFTS = range(0, 36, 6)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``max_substitutions`` mismatches.

    The default masks find every such overlap. Items shorter than ``window`` must match exactly, and
    items shorter than every mask are ignored. ``max_filter_bytes`` caps the Bloom filter that drops
    most seeds before the join; a saturated filter slows the job but does not affect the results.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = SEED_MASKS
    max_filter_bytes: int = 32 << 20


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The output has the ``document`` key,
    ``doc_id``, ``item_id``, the zero-based word positions ``doc_start`` and ``item_start``,
    ``n_words`` (the span from the first matching window through the last) and ``n_substituted``
    (the mismatches in that span). Texts are not truncated, and null or empty texts never match.
    Ids may be null; both inputs are deduplicated on id and text.
    """
    spark = docs.sparkSession
    with scratch_storage(spark, "overlaps") as scratch:
        items = benchmark.select("item_id", "text").distinct()
        seeds_udf = make_text_udf(
            lambda texts: _extract_seeds(texts, rule.masks), _SEEDS_SCHEMA
        )
        item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
        items = scratch.store(items.select(item_key, inline(array(seeds_udf("text")))))
        item_seeds = items.select("item", inline("seeds")).toDF(
            "item", "seed", "item_position"
        )
        n_seeds = item_seeds.count()

        bloom_bc = spark.sparkContext.broadcast(
            _build_bloom_filter(item_seeds, n_seeds, rule)
        )
        filtered_seeds_udf = make_text_udf(
            lambda texts: _extract_seeds(texts, rule.masks, bloom_bc.value),
            _SEEDS_SCHEMA,
        )
        seeded = F.filter(
            array(filtered_seeds_udf("text")), lambda x: size(x["seeds"]) > 0
        )
        candidates = docs.select(document_key(docs).alias("document"), inline(seeded))
        candidates = scratch.store(candidates)
        bloom_bc.unpersist()

        alignments = (
            candidates.select("document", inline("seeds"))
            .join(broadcast_if_small(item_seeds, n_seeds), "seed")
            .select(
                "document",
                "item",
                (col("position") - col("item_position")).alias("shift"),
            )
            .distinct()
        )
        return materialize(
            _verify_alignments(alignments, candidates, items, rule).distinct()
        )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and overlapping item count ``n_items``.

    ``matched_words`` is the number of matching words in the best overlap, and ``item_id`` is that
    overlap's item (ties go to the lowest id). Clean, null and empty texts get 0, 0 and null. Every
    input row is reported, including those with null or duplicate ids. Other columns are ignored.
    """
    n_matched = col("n_words") - col("n_substituted")
    by_item = find_overlaps(docs, benchmark, rule).groupBy("document", "item_id")
    overlap_stats = (
        by_item.agg(F.max(n_matched).cast("long").alias("matched"))
        .groupBy("document")
        .agg(
            count("*").alias("n_items"),
            F.max("matched").alias("matched_words"),
            min_by("item_id", struct(-col("matched"), "item_id")).alias("item_id"),
        )
    )
    doc_keys = docs.select("doc_id", document_key(docs).alias("document"))
    return join_lookup(doc_keys, overlap_stats, ["document"], "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("matched_words", lit(0)).alias("matched_words"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Null and empty texts are kept."""
    contaminated = broadcast_if_small(
        find_overlaps(docs, benchmark, rule).select("document")
    )
    return docs.join(
        contaminated, document_key(docs) == contaminated["document"], "left_anti"
    )


def _extract_seeds(
    texts: pa.Array, masks: tuple[str, ...], bloom: np.ndarray | None = None
) -> pa.Array:
    """Return each text's seeds, optionally Bloom-filtered, and its word hashes if it has seeds."""
    words = Words.split(texts).folded()
    hashes = hash_strings(words.vocabulary)[words.codes]
    text_indices = words.owners
    remaining = words.remaining
    seeds_by_mask = []
    for mask, salt in zip(masks, hash_strings(pa.array(masks))):
        seeds = hash_windows(
            hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
        )
        seeds ^= salt
        starts = (
            np.arange(len(seeds))
            if bloom is None
            else _probe_bloom_filter(seeds, bloom)
        )
        starts = starts[remaining[starts] >= len(mask)]
        seeds_by_mask.append((starts, seeds[starts].view(np.int64)))
    starts, seeds = map(np.concatenate, zip(*seeds_by_mask))
    order = np.argsort(starts, kind="stable")
    starts, seeds = starts[order], seeds[order]
    seed_structs = to_structs(
        seed=seeds, position=starts - words.offsets[text_indices[starts]]
    )
    has_seeds = (np.bincount(text_indices[starts], minlength=len(texts)) > 0)[
        text_indices
    ]
    return to_structs(
        words=to_lists(
            hashes[has_seeds].view(np.int64), text_indices[has_seeds], len(texts)
        ),
        seeds=to_lists(seed_structs, text_indices[starts], len(texts)),
    )


def _build_bloom_filter(
    seeds: DataFrame, n_seeds: int, rule: OverlapRule
) -> np.ndarray:
    """Build a blocked Bloom filter: high seed bits pick a block, low bits set six bits in it."""
    index_bits = max(
        min((8 * n_seeds).bit_length(), (rule.max_filter_bytes // 8).bit_length() - 1),
        1,
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _BLOOM_PROBE_SHIFTS
    )
    by_block = seeds.groupBy(shiftrightunsigned("seed", 64 - index_bits).alias("cell"))
    blocks = by_block.agg(bit_or(expr(bitmask_sql)).alias("flags")).toArrow()
    bloom = np.zeros(1 << index_bits, np.int64)
    bloom[blocks["cell"].to_numpy()] = blocks["flags"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    blocks = bloom.take(
        (seeds >> np.uint64(65 - len(bloom).bit_length())).view(np.int64)
    )
    hit_indices = np.flatnonzero(blocks)
    for shift in _BLOOM_PROBE_SHIFTS:
        bit_positions = (seeds[hit_indices] >> np.uint64(shift)) & np.uint64(63)
        hit_indices = hit_indices[
            (blocks[hit_indices] >> bit_positions) & np.uint64(1) == 1
        ]
    return hit_indices


def _verify_alignments(
    alignments: DataFrame, candidates: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Compare each alignment word by word and keep those that contain a matching window."""
    doc_start = greatest("shift", lit(0))
    item_start = greatest(-col("shift"), lit(0))
    n_aligned = least(size("words") - doc_start, size("item_words") - item_start)
    mismatches = zip_with(
        F.slice("words", doc_start + 1, n_aligned),
        F.slice("item_words", item_start + 1, n_aligned),
        lambda doc_word, item_word: doc_word != item_word,
    )
    is_short = size("item_words") < rule.window
    compared = (
        join_lookup(
            alignments, items.select("item", col("words").alias("item_words")), ["item"]
        )
        .join(candidates.select("document", "words"), "document")
        .select(
            "document",
            "item.item_id",
            doc_start.alias("doc_start"),
            item_start.alias("item_start"),
            least(size("item_words"), lit(rule.window)).alias("window"),
            when(is_short, 0).otherwise(rule.max_substitutions).alias("allowed"),
            explode(array(mismatches)).alias("differs"),
        )
    )

    def count_mismatches(start: Column, length: Column) -> Column:
        return size(array_remove(F.slice("differs", start + 1, length), False))

    def is_matching_window(start: Column) -> Column:
        in_bounds = start + col("window") <= size("differs")
        return in_bounds & (count_mismatches(start, col("window")) <= col("allowed"))

    starts = F.filter(sequence(lit(0), size("differs")), is_matching_window)
    first_start = array_min("starts")
    n_words = array_max("starts") + col("window") - first_start
    verified = compared.withColumn("starts", starts).filter(size("starts") > 0)
    return verified.select(
        "document",
        "document.doc_id",
        "item_id",
        (col("doc_start") + first_start).alias("doc_start"),
        (col("item_start") + first_start).alias("item_start"),
        n_words.alias("n_words"),
        count_mismatches(first_start, n_words).alias("n_substituted"),
    )
