"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marketlake.session import create_small_dataframe

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "ru", "ne", "so", "pi"],
    "bb": ["sch", "ör", "ung", "ich", "ei", "tz", "au", "ge"],
    "cc": ["жи", "ко", "ва", "ст", "ни", "ро", "ла", "ть"],
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document node group found score size shard slot rank first digest leads first_id numbers "
    "removed_lines label ticket lane segment position tokens n_turns block item_id words a.b"
).split()


def generate_word(rng: random.Random, lang: str = "aa") -> str:
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(generate_word(rng, lang) for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_word(rng)
    return " ".join(words)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_small_dataframe(spark, list(rows), StructType.fromDDL(schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def find_similar_pairs(sets: dict[Hashable, set]) -> list[tuple]:
    """Return the pairs of keys whose sets have a Jaccard similarity of at least 0.8."""
    pairs = combinations(sets.items(), 2)
    return [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
