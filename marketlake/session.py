"""SparkSession creation and utilities for working with a caller-managed session."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = 500_000

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resource sizing are left to ``spark-submit``.

    Adaptive query execution is enabled explicitly to split skewed join keys and oversized date
    partitions across tasks, even at the cost of an extra shuffle. DataFrame debugging (call-site
    capture for column expressions) is disabled because it doubles the time to build a plan.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return builder.getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it.

    Contexts may overlap across threads; the last one to exit unsets the value.
    """
    ref_key = spark, key
    with _defaults_lock:
        is_managed = ref_key in _default_ref_counts or spark.conf.get(key, None) is None
        if is_managed:
            _default_ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_managed:
            with _defaults_lock:
                _default_ref_counts[ref_key] -= 1
                if not _default_ref_counts[ref_key]:
                    del _default_ref_counts[ref_key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    config_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with default_setting(rows.sparkSession, config_key, "true"):
        rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that is compute-heavy relative to its input size.

    An explicit partition count prevents Spark from coalescing the small partitions.
    """
    return rows.repartition(int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)


def estimate_partition_count(rows: DataFrame) -> int:
    """Return the partition count for about :data:`ROWS_PER_TASK` rows per task. Triggers a count.

    Spark sizes tasks by compressed bytes, but a record that takes two bytes on disk takes a
    hundred in a hash table. Repartitioning before grouping keeps per-task memory constant as the
    data grows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(rows.count() / ROWS_PER_TASK))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
