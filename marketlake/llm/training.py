"""Shared classifier training utilities: bounded sampling, fold assignment and an optimizer."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    octet_length,
    row_number,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from marketlake.operators.joins import join_lookup


@dataclass(frozen=True)
class SampleLimit:
    """The maximum size of a training sample, regardless of corpus size."""

    documents: int
    text_bytes: int


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. False for a null id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit
) -> DataFrame:
    """Randomly sample whole texts, with their ``label`` and its class size (``population``).

    ``place`` gives the sampling order, which depends only on the ids. ``labels`` has columns
    ``doc_id`` and ``label``. Rows where either is null are skipped, and an id with several labels
    takes the maximum. Each class is sampled in proportion to the square root of its size, so that
    rare classes are represented. Null texts, duplicate rows and texts larger than a quarter of the
    byte limit are excluded.
    """
    valid_labels = labels.dropna(subset=["doc_id", "label"])
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    class_counts = valid_labels.groupBy("label").agg(count("*").alias("population"))
    sort_key = shiftrightunsigned(xxhash64("doc_id"), 12) * sqrt("population")
    sampled_labels = (
        join_lookup(valid_labels, class_counts, ["label"])
        .withColumn("ticket", sort_key)
        .orderBy("ticket", "doc_id")
        .limit(sample_limit.documents)
    )
    sampled_labels = docs.sparkSession.createDataFrame(
        sampled_labels.toArrow(), sampled_labels.schema
    )
    n_bytes = octet_length("text")
    window = Window.orderBy("ticket", "doc_id", "text")
    return (
        docs.select("doc_id", "text")
        .filter(n_bytes <= sample_limit.text_bytes // 4)
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .withColumns(
            {"filled": F.sum(n_bytes).over(window), "place": row_number().over(window)}
        )
        .filter(col("filled") <= sample_limit.text_bytes)
        .select("place", "text", "label", "population")
    )


def minimize(
    compute_gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping parameters to at least ``lowest``."""
    params = initial_params.copy()
    avg_grad = np.zeros_like(initial_params)
    avg_sq_grad = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = compute_gradient(params)
        avg_grad += 0.1 * (grad - avg_grad)
        avg_sq_grad += 0.01 * (grad * grad - avg_sq_grad)
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        params -= step_size * avg_grad / (np.sqrt(avg_sq_grad) + 1e-8)
        np.maximum(params, lowest, out=params)
    return params
