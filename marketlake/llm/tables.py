"""Helpers for reading corpus tables and managing a job's intermediate tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct, xxhash64

from marketlake.session import default_setting
from marketlake.sources.files import Scratch

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

MAX_BROADCAST_ROWS = 1_000_000

_DROP_SPENT_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` from ``<name>.parquet`` in ``data_dir``."""
    return spark.read.schema(TABLES[name]).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def document_key(docs: DataFrame) -> Column:
    """Build a composite key from the id and text hash, since ids may be null or duplicated.

    Keys sort by id, nulls last. Rows with the same id and text share a key.
    """
    return struct(
        docs["doc_id"].isNull().alias("lacks_id"),
        docs["doc_id"].alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


@contextmanager
def scratch_storage(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Provide shared storage for a job's intermediate results, and delete it on exit.

    Results stored here survive executor loss, so their shuffle files are cleaned up immediately.
    """
    with default_setting(spark, _DROP_SPENT_SHUFFLES, "true"), Scratch(
        spark, label
    ) as scratch:
        yield scratch


def broadcast_if_small(table: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if its row count is small.

    Larger tables fall back to a shuffle join. For rows that contain arrays, pass the total number
    of elements as ``n_rows``.
    """
    n_rows = table.count() if n_rows is None else n_rows
    return broadcast(table) if n_rows <= MAX_BROADCAST_ROWS else table
