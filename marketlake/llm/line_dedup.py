"""Exact and near-duplicate line removal across a corpus.

Each distinct line gets a MinHash signature of its character shingles, and lines that share an LSH
band become candidates. Candidates are verified by exact Jaccard similarity and grouped into
connected components with union-find. The first occurrence in each component is kept.

Only the components are needed, so the pairs in a bucket are never fully enumerated. Members are
first verified against one representative, the hub, which resolves most buckets. Only unmatched
nodes ("strays"), those still outside their hub's component, are compared with the hub's other
members, in batches of increasing size. One edge to the hub's component resolves an unmatched node,
so its remaining matches are skipped.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    ltrim,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlake.functions.documents import let
from marketlake.llm.linking import (
    to_exact_ratio,
    find_roots,
    shared_buckets,
    with_roots,
)
from marketlake.llm.shingling import (
    WHITESPACE_CHARS,
    PARITY_COLUMNS,
    ArrowShingler,
    SqlShingler,
)
from marketlake.llm.tables import broadcast_if_small, document_key, scratch_storage
from marketlake.operators.joins import join_lookup
from marketlake.session import default_setting
from marketlake.sources.files import Scratch, materialize

# Number of hub members that unmatched nodes are compared with first, and its growth factor per pass.
_FIRST_MET = 32
_GROWTH = 8

# Signatures rarely repeat, so Parquet would build a dictionary for each band only to discard it.
_DICTIONARIES = "parquet.enable.dictionary"


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line deduplication.

    Lines match if their ``shingle``-character shingles have a Jaccard similarity of at least
    ``threshold``. The default bands give 99% candidate recall at the threshold, and 99.9% at 0.85.
    If a hub has at most ``max_strays`` unmatched nodes, they are compared with all its members;
    otherwise, only with members that share a rare shingle. Both strategies find every match, so
    this setting only affects performance.

    Only DataFrame functions are used, unless ``use_arrow`` delegates shingling to NumPy.
    """

    shingle: int = 7
    threshold: float = 0.8
    n_bands: int = 12
    band_values: int = 5
    max_strays: int = 1024
    use_arrow: bool = False

    @property
    def shingler(self) -> SqlShingler:
        """The shingling implementation selected by ``use_arrow``."""
        shingler_cls = ArrowShingler if self.use_arrow else SqlShingler
        return shingler_cls(self.shingle, self.n_bands, self.band_values)


def dedupe_lines(
    docs: DataFrame, search: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and add a ``removed_lines`` count.

    Lines end at ``\\n`` and are compared whole, ignoring case and surrounding whitespace. A line
    shorter than a shingle counts as one shingle. Each component keeps its first line in the lowest
    ``doc_id``; null ids sort last, and a hash of the text breaks ties. Blank lines are always kept,
    and null and empty texts are unchanged. A text that loses every line becomes empty.

    Rows with the same id and text are treated as one document and get the same result. Other
    columns are preserved, except an existing ``removed_lines``. Lines and shingles are identified
    by hash, so collisions affect about one line in 10^8 in a corpus of 10^11 lines.
    """
    to_exact_ratio(search.threshold)
    with scratch_storage(docs.sparkSession, "lines") as scratch:
        with default_setting(docs.sparkSession, _DICTIONARIES, "false"):
            lines = scratch.store(search.shingler.signed(_explode_lines(docs)))
        roots = _find_components(docs, lines, search, scratch)
        first_occurrences = scratch.store(_find_first_occurrences(lines, roots))
        duplicates = (
            _explode_lines(docs)
            .drop("line")
            .join(broadcast_if_small(first_occurrences), "node")
        )
        duplicates = materialize(duplicates.filter("place != keeper").select("place.*"))
    removals = duplicates.groupBy("document").agg(
        collect_set("number").alias("numbers")
    )
    removals = broadcast_if_small(removals, duplicates.count())

    keyed_docs = docs.select(
        struct("*").alias("row"), document_key(docs).alias("document")
    )
    line_numbers = col("numbers")
    text = col("row.text")
    row = (
        col("row")
        .withField(
            "text",
            when(line_numbers.isNull(), text).otherwise(
                _remove_lines(text, line_numbers)
            ),
        )
        .withField(
            "removed_lines", coalesce(array_size(line_numbers), lit(0)).cast("long")
        )
    )
    return (
        join_lookup(keyed_docs, removals, ["document"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def concat_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
        return concat_ws("\n", transform(remaining, lambda index: lines[index]))

    return let(split(text, "\n"), concat_remaining)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its hash (``node``) and position (``place``)."""
    keyed_docs = docs.select(document_key(docs).alias("document"), "text")
    lines = keyed_docs.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    starts_with_text = col("line") >= "!"
    return lines.filter(
        starts_with_text | (ltrim("line", lit(WHITESPACE_CHARS)) != "")
    ).select(
        xxhash64("line").alias("node"),
        "line",
        struct("document", "number").alias("place"),
    )


def _find_components(
    docs: DataFrame, lines: DataFrame, search: LineDedupConfig, scratch: Scratch
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that matches a different line."""
    node_buckets = lines.select("node", explode(array("buckets.*")).alias("bucket"))
    members = scratch.store(shared_buckets(node_buckets, scratch))
    hub_pairs = scratch.store(_assign_hubs(members))
    texts = scratch.store(_get_candidate_texts(docs, lines, members, scratch))
    roots = find_roots(_verified(hub_pairs, texts, search), scratch)
    return _link_unmatched_nodes(hub_pairs, roots, texts, search, scratch)


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``hub`` of each of its buckets: the highest-degree member."""
    degree = F.sum("n_members").over(Window.partitionBy("node"))
    hubs = (
        members.withColumn("mates", degree)
        .groupBy("bucket")
        .agg(max_by("node", struct("mates", "node")).alias("hub"))
    )
    return (
        join_lookup(members, hubs, ["bucket"])
        .filter("node != hub")
        .select("node", "hub")
        .distinct()
    )


def _get_candidate_texts(
    docs: DataFrame, lines: DataFrame, members: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``line`` of each ``node`` that shares a bucket, read from its first occurrence."""
    nodes = broadcast_if_small(members.select("node"))
    positions = scratch.store(
        lines.join(nodes, "node", "left_semi").select("node", "place.*")
    )
    positions = broadcast_if_small(positions)
    candidate_docs = docs.join(
        positions, document_key(docs) == positions["document"], "left_semi"
    )
    doc_lines = _explode_lines(candidate_docs).select("node", "line", "place.*")
    return (
        doc_lines.join(positions, positions.columns, "left_semi")
        .select("node", "line")
        .distinct()
    )


def _verified(pairs: DataFrame, texts: DataFrame, search: LineDedupConfig) -> DataFrame:
    """Return the node pairs whose lines meet the Jaccard similarity threshold."""
    numerator, denominator = to_exact_ratio(search.threshold)
    counts = search.shingler.overlap("left_line", "right_line")
    return (
        pairs.toDF("left", "right")
        .join(texts.toDF("right", "right_line"), "right")
        .join(texts.toDF("left", "left_line"), "left")
        .filter(counts["common"] * denominator >= counts["either"] * numerator)
        .select("left", "right")
    )


def _link_unmatched_nodes(
    hub_pairs: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    search: LineDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Compare unmatched nodes with their hub's other members and return the updated ``roots``.

    Each member is assigned to one pass. A node drops out once it joins its hub's component, which
    happens early if it has many matches, so the pair count scales with the unmatched nodes rather
    than their cross product with the members. No edge between components is missed: if two lines
    end up in different components, one of them was unmatched in every pass.
    """
    unresolved_hubs = (
        _with_component_status(hub_pairs, roots)
        .groupBy("hub")
        .agg(count("*").alias("n_spokes"), count_if("is_stray").alias("n_strays"))
        .filter("n_strays > 0 AND n_spokes > 1")
    )
    members = scratch.store(join_lookup(hub_pairs, unresolved_hubs, ["hub"]))
    texts = scratch.store(_join_texts(members, texts))
    members = scratch.store(members.join(search.shingler.parities(texts), "node"))

    is_skewed = col("n_strays") > search.max_strays
    max_hub_sizes = dict(members.groupBy(is_skewed).agg(F.max("n_spokes")).collect())
    strategies = [
        (_pair_by_salted_join, members.filter(~is_skewed), max_hub_sizes.get(False, 0))
    ]
    if True in max_hub_sizes:
        skewed_members = scratch.store(
            _with_ranked_shingles(members.filter(is_skewed), texts, search)
        )
        strategies.append((_pair_by_prefix_filter, skewed_members, max_hub_sizes[True]))

    hash_slot = pmod(xxhash64("node", "hub"), "n_spokes")
    start, stop = 0, _FIRST_MET
    while strategies := [
        (pair_fn, df, size) for pair_fn, df, size in strategies if size > start
    ]:
        pairs = []
        for pair_fn, df, _ in strategies:
            pending = scratch.store(
                _with_component_status(df.filter(col("n_spokes") > start), roots)
            )
            pairs.append(
                pair_fn(
                    pending.withColumn("is_due", hash_slot.between(start, stop - 1)),
                    search,
                )
            )
        edges = scratch.store(
            _verified(reduce(DataFrame.union, pairs).distinct(), texts, search)
        )
        if edges.count():
            roots = find_roots(roots.union(edges), scratch)
        start, stop = stop, stop * _GROWTH
    return roots


def _with_component_status(hub_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's ``root``, and ``is_stray``, which is true if its hub has a different root."""
    labeled = with_roots(with_roots(hub_pairs, roots), roots, "hub", "hub_root")
    return labeled.withColumn("is_stray", col("root") != col("hub_root"))


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter ``texts`` to ``members``, forcing a shuffle to spread costly later work across tasks."""
    return texts.join(members.select("node").hint("merge"), "node", "left_semi")


def _pair_by_salted_join(members: DataFrame, search: LineDedupConfig) -> DataFrame:
    """Salt each hub's members and replicate its few unmatched nodes to every salt to form pairs."""
    n_salts = ceil(col("n_spokes") / max(search.max_strays, 1))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return _join_candidate_pairs(members, all_salts, pmod("node", n_salts), search)


def _with_ranked_shingles(
    members: DataFrame, texts: DataFrame, search: LineDedupConfig
) -> DataFrame:
    """Add ``ranked``: the shingles a line shares with other lines, by ascending frequency."""
    shingle = explode(search.shingler.shingles("line")).alias("shingle")
    shingles = _join_texts(members, texts).select("node", shingle)
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    ranked = (
        join_lookup(shingles, shared_shingles, ["shingle"])
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "ranked"
            )
        )
    )
    return members.join(ranked, "node")


def _pair_by_prefix_filter(members: DataFrame, search: LineDedupConfig) -> DataFrame:
    """Many strays, as a template with random fillings makes: meet at rare shingles.

    With shingles in order of rarity, lines that reach a threshold ``t`` share one among the first
    ``1 - t`` of the larger line and the first ``(1 - t) / (1 + t)`` of the smaller (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Either may be the stray.
    Shingles that only one line has use up that allowance, but are no place to meet.
    """
    numerator, denominator = to_exact_ratio(search.threshold)

    def build_prefix_keys(divisor: int, larger_side: str) -> Column:
        prefix_length = (
            floor(col("n_shingles") * (denominator - numerator) / divisor) + 1
        )
        n_shared = greatest(
            prefix_length - (col("n_shingles") - F.size("ranked")), lit(0)
        )
        prefix = F.slice("ranked", 1, n_shared.cast("int"))
        return transform(prefix, lambda shingle: xxhash64(shingle, lit(larger_side)))

    larger_divisor = denominator
    smaller_divisor = denominator + numerator
    return _join_candidate_pairs(
        members,
        as_stray=explode(
            concat(
                build_prefix_keys(larger_divisor, "stray"),
                build_prefix_keys(smaller_divisor, "member"),
            )
        ),
        as_member=explode(
            concat(
                build_prefix_keys(smaller_divisor, "stray"),
                build_prefix_keys(larger_divisor, "member"),
            )
        ),
        search=search,
    )


def _join_candidate_pairs(
    members: DataFrame, as_stray: Column, as_member: Column, search: LineDedupConfig
) -> DataFrame:
    """Pair unmatched nodes with this pass's members of other components, by hub and join key.

    ``as_stray`` and ``as_member`` are the join key expressions for the two sides.

    Each shingle flips one of its line's parity bits, so their Hamming distance is a lower bound on
    the number of differing shingles. This bound prunes nearly all pairs with no false negatives.
    """
    unmatched = members.filter("is_stray").withColumn("point", as_stray).alias("stray")
    pass_members = (
        members.filter("is_due").withColumn("point", as_member).alias("other")
    )
    bit_diffs = (
        expr(f"bit_count(stray.{col_name} ^ other.{col_name})")
        for col_name in PARITY_COLUMNS
    )
    left_size = col("stray.n_shingles")
    right_size = col("other.n_shingles")
    min_distance = greatest(
        reduce(add, bit_diffs).cast("long"), F.abs(left_size - right_size)
    )
    numerator, denominator = to_exact_ratio(search.threshold)
    return (
        unmatched.join(pass_members, ["hub", "point"])
        .filter("stray.root != other.root")
        .filter(
            min_distance * (denominator + numerator)
            <= (left_size + right_size) * (denominator - numerator)
        )
        .select(least("stray.node", "other.node"), greatest("stray.node", "other.node"))
    )


def _find_first_occurrences(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each exact or near-duplicate ``node`` to its component's first position (``keeper``)."""
    components = roots.union(roots.select("root", "root").distinct())
    duplicates = (
        lines.join(broadcast_if_small(components, 2 * roots.count()), "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("node", "place", coalesce("root", "node").alias("root"))
    )
    first_occurrences = duplicates.groupBy("root").agg(F.min("place").alias("keeper"))
    return join_lookup(duplicates, first_occurrences, ["root"]).select("node", "keeper")
