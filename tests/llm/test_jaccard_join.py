"""Tests that the pruned Jaccard join matches an all-pairs comparison on clusters and edge counts."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from marketlake.llm import jaccard_join as join
from marketlake.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    jaccard_join,
    prune_candidate_pairs,
)
from marketlake.llm.linking import find_roots
from marketlake.llm.tables import scratch_storage
from tests.llm.support import (
    find_connected_components,
    documents,
    replace_random_words,
    create_df,
    generate_text,
    find_similar_pairs,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_jaccard_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingle_sets[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        }
    edges = find_similar_pairs(shingle_sets)
    clusters = find_connected_components(shingle_sets, edges)
    return [
        (n, min(clusters[n]), sum(n in edge for edge in edges))
        for n in sorted(shingle_sets)
    ]


@pytest.mark.parametrize("block_nodes", [1024, 8], ids=["whole", "tiled"])
def test_clusters_and_edge_counts_match_brute_force(spark, rng, block_nodes):
    hot_text = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(15):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        replace_random_words(rng, hot_text, rng.randint(0, 4)) for _ in range(80)
    ] + edit_chain
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(40)]
    for size in (1, 4, 5, 9, 50, 6000):
        text = generate_text(rng, size)
        texts += [
            text,
            text,
            text.upper(),
            replace_random_words(rng, text, 1 + size // 100),
            generate_text(rng, size),
        ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    config = JaccardConfig(block_nodes=block_nodes)
    assert collect_sorted_rows(
        jaccard_join(documents(spark, rows).repartition(5), config)
    ) == brute_force_jaccard_clusters(rows)


def test_tile_size_is_bounded_and_chain_cost_is_linear(spark, rng, monkeypatch):
    words = generate_text(rng, 2100).split()
    hot_text = generate_text(rng, 200)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 2000, 10)]
    texts = chain + [f"{hot_text} {n}" for n in range(60)] + [hot_text] * 500
    max_tile_sizes = []
    row_counts = []
    map_tiles = join._map_tiles

    def spy_map_tiles(df, *args):
        tiles = df.groupBy("group", least("block", "other"), greatest("block", "other"))
        max_rows, total_rows = tiles.count().agg(F.max("count"), F.sum("count")).first()
        max_tile_sizes.append(max_rows)
        row_counts.append(total_rows)
        return map_tiles(df, *args)

    monkeypatch.setattr(join, "_map_tiles", spy_map_tiles)
    joined = jaccard_join(
        documents(spark, enumerate(texts)), JaccardConfig(block_nodes=8)
    )
    cluster_counts = joined.groupBy("class_id", "n_links").count()
    assert collect_sorted_rows(cluster_counts) == [
        (0, 1, 2),
        (0, 2, 198),
        (200, 559, 560),
    ]
    assert max(max_tile_sizes) < 40
    assert row_counts[-1] < 6 * len(chain) + 12 * 61


def test_pruning_drops_dissimilar_pairs_early_and_keeps_true_matches():
    random = np.random.default_rng(0)
    pruning_rounds = JaccardConfig().looks()

    def compute_pass_rate(similarity: float, n_rounds: int) -> float:
        signatures = (random.random((20_001, 192)) >= similarity).astype(np.uint16)
        signatures[0] = 0
        pairs = np.zeros(20_000, int), np.arange(1, 20_001)
        return (
            len(prune_candidate_pairs(signatures, *pairs, pruning_rounds[:n_rounds])[0])
            / 20_000
        )

    assert compute_pass_rate(0.2, 1) < 0.01
    assert compute_pass_rate(0.55, len(pruning_rounds)) < 0.01
    assert compute_pass_rate(0.8, len(pruning_rounds)) > 0.9995


def test_edge_case_rows_and_inclusive_threshold(spark, rng):
    words = generate_text(rng, 15).split()
    long_text = generate_text(rng, 1000) * 400
    eight_ngrams, ten_ngrams, eleven_ngrams = (
        " ".join(words[: 4 + n_ngrams]) for n_ngrams in (8, 10, 11)
    )
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, eight_ngrams),
        (6, ten_ngrams),
        (7, eleven_ngrams),
    ]
    rows += [
        (None, "solo"),
        (None, "twin"),
        (8, "twin"),
        (9, "again"),
        (9, "again"),
        (9, "else"),
    ]
    rows += [(10, long_text), (11, f"{long_text} end")]
    docs = with_conflicting_columns(documents(spark, rows))

    singletons = [(n, n, 0) for n in (1, 2, 3, 4)]
    assert collect_sorted_rows(jaccard_join(docs)) == [
        *[
            (None, None, 0),
            (None, 8, 1),
            *singletons,
            (5, 5, 1),
            (6, 5, 2),
            (7, 5, 1),
            (8, 8, 1),
        ],
        *[(9, 9, 0), (9, 9, 1), (9, 9, 1), (10, 10, 1), (11, 10, 1)],
    ]
    deduplicated = drop_near_duplicates(docs)
    representatives = [(8, "twin"), (9, "again"), (9, "else"), (10, long_text)]
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "solo"),
        *rows[:5],
        *representatives,
    ]


def test_empty_input(spark):
    assert collect_sorted_rows(jaccard_join(documents(spark, []))) == []


def test_union_find_on_chain_star_and_random_graphs(spark, rng):
    edges = [*pairwise(rng.sample(range(40), 40)), *pairwise(range(40, 80)), (5, 5)]
    edges += [(599, leaf) for leaf in range(100, 600)]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(110)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_storage(spark, "test") as scratch:
        roots = collect_sorted_rows(
            find_roots(create_df(spark, edges, "a long, b long"), scratch)
        )
    assert roots == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
