"""A self-join on the Jaccard similarity of word n-grams, with Bayesian candidate pruning.

Based on Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012). MinHash values are compared in stages, and a pair is pruned once its posterior
probability of reaching the threshold is negligible. Remaining pairs are verified on their n-grams.

1. Identical texts are deduplicated into one node with one signature.
2. Nodes that share an LSH bucket are compared, and the unpruned pairs form candidate clusters.
3. Each cluster's pairs are verified. The edges are counted and merged into connected components.

Pairs are only materialized within a task. Large buckets and clusters are split into blocks, and
each pair of blocks forms a tile of bounded size, which emits a count and at most one edge per node.
A text is shuffled only to tiles where it has a candidate match, so the cost of a long chain of
similar texts scales with its number of edges.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from marketlake.llm.batches import (
    CHUNK_BYTES,
    to_byte_buffer,
    from_byte_buffer,
    group_offsets,
    make_text_udf,
    rebatch_by_group,
)
from marketlake.llm.linking import (
    to_exact_ratio,
    find_roots,
    shared_buckets,
    with_roots,
)
from marketlake.llm.ragged import (
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    to_structs,
)
from marketlake.llm.tables import broadcast_if_small, scratch_storage
from marketlake.llm.words import Words, mix64, hash_strings, hash_windows
from marketlake.operators.joins import join_lookup
from marketlake.session import repartition_by_keys
from marketlake.sources.files import Scratch, materialize

_TILE = ["group", "low_block", "high_block"]
_VALUE_BYTES = 2
_NGRAMS_PER_NODE = 512
_PAIRS_AT_ONCE = 1 << 16
_BITS_AT_ONCE = 1 << 12

PruningStages = list[tuple[slice, int]]


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for matching texts whose word n-gram sets have a similarity >= ``threshold``.

    There are no false positives. With the defaults, the false negative rate from LSH banding and
    pruning at ``tolerance`` is about 1 in 10,000 at the threshold and about 1 in a million at a
    similarity of 0.85. A block holds about ``block_nodes`` texts, or fewer if they are long.
    """

    ngram: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_values: int = 6
    values_per_look: int = 32
    tolerance: float = 1e-5
    block_nodes: int = 1024

    @property
    def n_values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.n_bands * self.band_values

    def looks(self) -> PruningStages:
        """Return each pruning stage's signature slice and minimum cumulative match count."""
        starts = range(0, self.n_values, self.values_per_look)
        stops = [*starts[1:], self.n_values]
        return [(slice(a, b), self._matches_needed(b)) for a, b in zip(starts, stops)]

    def _matches_needed(self, n_compared: int) -> int:
        """Return the minimum match count that avoids pruning. Under a uniform prior and given ``m``
        matches in ``n`` values, P(similarity >= threshold) = P(Binomial(n + 1, threshold) <= m).
        """
        n, p = n_compared + 1, self.threshold
        cdf = accumulate(math.comb(n, m) * p**m * (1 - p) ** (n - m) for m in range(n))
        return next(
            (m for m, prob in enumerate(cdf) if prob >= self.tolerance), n_compared
        )


def jaccard_join(docs: DataFrame, search: JaccardConfig = JaccardConfig()) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and number of other similar rows, ``n_links``.

    ``class_id`` is the lowest ``doc_id`` in the row's connected component of the similarity graph.
    Texts are split on ASCII whitespace, lowercased and never truncated; a text with fewer than
    ``ngram`` words is a single n-gram. Null and blank texts form singleton components. Duplicate
    rows match like any others. ``class_id`` is null only if every id in the component is null.
    Other columns are ignored.
    """
    duplicates = broadcast_if_small(
        _find_duplicate_texts(docs, search).select("digest", "class_id", "n_links")
    )
    doc_digests = docs.select("doc_id", _text_digest(docs).alias("digest"))
    return join_lookup(doc_digests, duplicates, ["digest"], "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, search: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep only the row with the lowest ``doc_id`` in each :func:`jaccard_join` component.

    Ties are broken by text digest, then arbitrarily. Rows with null or blank text are always
    kept.
    """
    duplicates = _find_duplicate_texts(docs, search).select(
        "digest", "first_id", "leads"
    )
    duplicates = broadcast_if_small(duplicates)
    is_duplicate = _text_digest(docs) == duplicates["digest"]
    is_canonical = (
        is_duplicate
        & docs["doc_id"].eqNullSafe(duplicates["first_id"])
        & duplicates["leads"]
    )
    canonical_docs = docs.join(duplicates, is_canonical, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.join(duplicates, is_duplicate, "left_anti").union(canonical_docs)


def _text_digest(docs: DataFrame) -> Column:
    return unhex(md5(docs["text"]))


def _find_duplicate_texts(docs: DataFrame, search: JaccardConfig) -> DataFrame:
    """Return distinct texts with exact or near duplicates; ``leads`` marks the canonical ones."""
    to_exact_ratio(search.threshold)
    with scratch_storage(docs.sparkSession, "jaccard") as scratch:
        nodes = scratch.store(_build_nodes(docs, search))
        buckets = scratch.store(_build_lsh_buckets(nodes, search, scratch))
        members = scratch.store(
            _build_candidate_clusters(nodes, buckets, search, scratch)
        )
        edges = scratch.store(_find_verified_edges(docs, members, buckets, search))
        roots = find_roots(edges.select("node", "root"), scratch)

        link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = coalesce("n_links", lit(0)) + col("copies") - 1
        duplicates = (
            nodes.join(link_counts, "node", "left")
            .select("node", "digest", "first_id", n_links.alias("n_links"))
            .filter("n_links > 0")
        )
        duplicates = scratch.store(with_roots(duplicates, roots))
        sort_key = struct(col("first_id").isNull(), "first_id", "digest")
        canonical_keys = duplicates.groupBy("root").agg(F.min(sort_key).alias("leader"))
        return materialize(
            join_lookup(duplicates, canonical_keys, ["root"]).select(
                "digest",
                "first_id",
                "n_links",
                col("leader.first_id").alias("class_id"),
                (col("leader.digest") == col("digest")).alias("leads"),
            )
        )


def _build_nodes(docs: DataFrame, search: JaccardConfig) -> DataFrame:
    """Build one node per distinct non-blank text. Node ids are nondeterministic until stored."""
    minhash_udf = make_text_udf(
        lambda texts: _compute_minhash_signatures(texts, search),
        "struct<n_ngrams: long, signature: binary>",
    )
    return (
        docs.select(
            "doc_id",
            _text_digest(docs).alias("digest"),
            inline(array(minhash_udf("text"))),
        )
        .filter("n_ngrams > 0")
        .groupBy("digest", "n_ngrams", "signature")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _build_lsh_buckets(
    nodes: DataFrame, search: JaccardConfig, scratch: Scratch
) -> DataFrame:
    """Return a row per ``node`` and shared LSH bucket (``group``), with its ``n_blocks``."""
    band_bytes = search.band_values * _VALUE_BYTES
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(search.n_bands)
    ]
    node_buckets = nodes.select("node", explode(array(*band_hashes)).alias("bucket"))
    n_blocks = ceil(col("n_members") / search.block_nodes).alias("n_blocks")
    return shared_buckets(node_buckets, scratch).select(
        "node", col("bucket").alias("group"), n_blocks
    )


def _build_bucket_tiles(buckets: DataFrame, signatures: DataFrame) -> DataFrame:
    """Replicate each node once per block (``other``) of its buckets, including its own block."""
    other_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    node_blocks = buckets.join(signatures, "node").withColumn(
        "block", pmod(xxhash64("node"), "n_blocks")
    )
    return node_blocks.withColumn("other", other_blocks).drop("n_blocks")


def _build_candidate_clusters(
    nodes: DataFrame, buckets: DataFrame, search: JaccardConfig, scratch: Scratch
) -> DataFrame:
    """Assign each node in an unpruned pair to a cluster (``group``) and a block within it."""
    stages = search.looks()
    tiled = _build_bucket_tiles(buckets, nodes.select("node", "signature"))
    edges = _map_tiles(
        tiled,
        lambda tiles: _build_spanning_forest(tiles, stages),
        "node long, root long",
    )
    roots = find_roots(edges, scratch)
    node_clusters = roots.union(roots.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    members = nodes.join(node_clusters, "node")
    weight = F.sum(_NGRAMS_PER_NODE + col("n_ngrams")) / _NGRAMS_PER_NODE
    block_counts = members.groupBy("group").agg(
        ceil(weight / search.block_nodes).alias("n_blocks")
    )
    block = pmod(xxhash64("digest"), "n_blocks")
    return join_lookup(members, block_counts, ["group"]).withColumn("block", block)


def _find_verified_edges(
    docs: DataFrame, members: DataFrame, buckets: DataFrame, search: JaccardConfig
) -> DataFrame:
    """Return each matched node's per-tile ``root`` and ``n_links``, excluding exact duplicates."""
    stages = search.looks()
    target_blocks = members.select("node", col("block").alias("other"))
    multi_block_members = members.filter("n_blocks > 1").select(
        "node", "signature", col("block").alias("home")
    )
    if multi_block_members.count():
        tiled = _build_bucket_tiles(buckets, multi_block_members)
        partner_blocks = _map_tiles(
            tiled,
            lambda tiles: _find_partner_blocks(tiles, stages),
            "node long, home long",
        )
        target_blocks = target_blocks.union(partner_blocks.distinct())

    member_keys = broadcast_if_small(members.select("digest", "first_id", "node"))
    join_condition = (_text_digest(docs) == member_keys["digest"]) & docs[
        "doc_id"
    ].eqNullSafe(member_keys["first_id"])
    texts = (
        docs.join(member_keys, join_condition)
        .select(member_keys["node"], docs["text"])
        .distinct()
    )
    tiled = members.select("node", "group", "block", "signature", "copies").join(
        texts, "node"
    )

    def verify_batch(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = group_offsets(tiles, _TILE).tolist()
        results = [
            _verify_tile(tiles[a:b], stages, search)
            for a, b in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch(
            list(map(np.concatenate, zip(*results))), ["node", "root", "n_links"]
        )

    return _map_tiles(
        tiled.join(target_blocks, "node"),
        verify_batch,
        "node long, root long, n_links long",
    )


def _map_tiles(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    result: str,
) -> DataFrame:
    """Apply ``work`` to batches of complete tiles, keyed by ``group`` and unordered block pair."""
    block_pair = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    tiled = repartition_by_keys(rows.withColumns(block_pair).drop("other"), *_TILE)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, _TILE):
            yield from work(tiles)

    return tiled.sortWithinPartitions(*_TILE, "block").mapInArrow(
        process_partition, result
    )


def _hash_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all n-gram hashes and the n-gram count of each text."""
    words = Words.split(texts)
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes[words.codes]
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    return (
        hash_windows(padded, range(size))[concat_ranges(padded_offsets[:-1], counts)],
        counts,
    )


def _compute_minhash_signatures(texts: pa.Array, search: JaccardConfig) -> pa.Array:
    """Compute MinHash signatures, keeping the low 16 bits of each permutation's minimum hash."""
    ngrams, counts = _hash_ngrams(texts, search.ngram)
    keys = (ngrams >> np.uint64(32)).astype(np.uint32)
    has_ngrams = counts > 0
    starts = lengths_to_offsets(counts)[:-1][has_ngrams]
    multipliers = (
        mix64(np.arange(1, search.n_values + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(texts), search.n_values), "<u2")
    permuted = np.empty_like(keys)
    for i, multiplier in enumerate(multipliers):
        np.multiply(keys, multiplier, out=permuted)
        signatures[has_ngrams, i] = np.minimum.reduceat(permuted, starts)
    offsets = np.arange(len(texts) + 1) * search.n_values * _VALUE_BYTES
    return to_structs(
        n_ngrams=counts,
        signature=from_byte_buffer(
            signatures.ravel().view(np.uint8), offsets, pa.binary()
        ),
    )


def _decode_signatures(rows: pa.RecordBatch) -> np.ndarray:
    return to_byte_buffer(rows["signature"])[0].view("<u2").reshape(len(rows), -1)


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's candidate pairs in chunks.

    A diagonal (single-block) tile pairs each row with every later row. A two-block tile pairs each
    row of the low block with every row of the high block.
    """
    tile_ends, block_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (
            group_offsets(tiles, _TILE),
            group_offsets(tiles, [*_TILE, "block"]),
        )
    )
    rows = np.arange(len(tiles))
    is_diagonal = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    starts = np.where(is_diagonal, rows + 1, block_ends)
    counts = tile_ends - starts
    for chunk in iter_chunk_slices(counts, _PAIRS_AT_ONCE):
        yield np.repeat(rows[chunk], counts[chunk]), concat_ranges(
            starts[chunk], counts[chunk]
        )


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, stages: PruningStages
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs with enough matches at every stage. Pruned pairs skip later stages."""
    matches = np.zeros(len(left), np.int64)
    for columns, min_matches in stages:
        matches += (signatures[left, columns] == signatures[right, columns]).sum(axis=1)
        keep = matches >= min_matches
        left = left[keep]
        right = right[keep]
        matches = matches[keep]
    return left, right


def _build_spanning_forest(
    tiles: pa.RecordBatch, stages: PruningStages
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the unpruned pairs, skipping pairs that are already connected."""
    nodes, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    signatures = _decode_signatures(tiles)
    roots = np.arange(len(nodes))
    for left, right in _iter_candidate_pairs(tiles):
        disjoint = roots[node_indices[left]] != roots[node_indices[right]]
        left, right = prune_candidate_pairs(
            signatures, left[disjoint], right[disjoint], stages
        )
        _union_sets(roots, node_indices[left], node_indices[right])
    is_child = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _find_partner_blocks(
    tiles: pa.RecordBatch, stages: PruningStages
) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` with the other blocks (``home``) that contain its unpruned candidates."""
    signatures = _decode_signatures(tiles)
    blocks = tiles["home"].to_numpy()
    packed_pairs = []
    for left, right in _iter_candidate_pairs(tiles):
        cross_block = blocks[left] != blocks[right]
        left, right = prune_candidate_pairs(
            signatures, left[cross_block], right[cross_block], stages
        )
        packed_pairs.append(
            np.union1d(left << 32 | blocks[right], right << 32 | blocks[left])
        )
    rows, partner_blocks = np.divmod(np.unique(np.concatenate(packed_pairs)), 1 << 32)
    yield pa.record_batch({"node": tiles["node"].take(rows), "home": partner_blocks})


def _verify_tile(
    tile: pa.RecordBatch, stages: PruningStages, search: JaccardConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes with a verified match, their tile-local roots and matching row counts."""
    signatures = _decode_signatures(tile)
    candidates = [
        prune_candidate_pairs(signatures, *pairs, stages)
        for pairs in _iter_candidate_pairs(tile)
    ]
    left, right = map(np.concatenate, zip(*candidates))
    sizes, n_common = _count_ngram_overlaps(tile["text"], left, right, search.ngram)
    numerator, denominator = to_exact_ratio(search.threshold)
    is_match = (
        n_common * denominator >= (sizes[left] + sizes[right] - n_common) * numerator
    )
    left, right = left[is_match], right[is_match]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    _union_sets(roots, left, right)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, roots, nodes)
    has_match = n_links > 0
    return nodes[has_match], min_node_ids[roots[has_match]], n_links[has_match]


def _count_ngram_overlaps(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram count of each text and the intersection size of each pair.

    Each n-gram in two or more texts is assigned a bit, so intersections reduce to AND and popcount.
    """
    chunks = iter_chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
    ngrams, counts = map(
        np.concatenate, zip(*(_hash_ngrams(texts[chunk], size) for chunk in chunks))
    )
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_indices = np.repeat(np.arange(len(texts)), counts)[order]
    is_first = np.append(True, ngrams[1:] != ngrams[:-1])
    is_distinct = is_first | np.append(True, text_indices[1:] != text_indices[:-1])
    text_indices = text_indices[is_distinct]
    is_first = is_first[is_distinct]
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = text_indices[is_shared]
    bits = np.cumsum(is_first[is_shared]) - 1

    n_common = np.zeros(len(left), np.int64)
    for first_bit in range(0, int(bits.max(initial=-1)) + 1, _BITS_AT_ONCE):
        span = slice(*np.searchsorted(bits, [first_bit, first_bit + _BITS_AT_ONCE]))
        membership = np.zeros(
            (len(texts), (bits[span][-1] - first_bit) // 64 * 64 + 64), bool
        )
        membership[rows[span], bits[span] - first_bit] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        for start in range(0, len(left), _PAIRS_AT_ONCE // 8):
            chunk = slice(start, start + _PAIRS_AT_ONCE // 8)
            intersection = bitsets[left[chunk]] & bitsets[right[chunk]]
            n_common[chunk] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return np.bincount(text_indices, minlength=len(texts)), n_common


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place, compressing paths so every element points at its root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
