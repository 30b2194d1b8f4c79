"""Market structure: k-means clustering of coins and PCA of the top coins' returns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    lit,
    log,
    median,
    stddev_pop,
    struct,
    when,
)

from marketlake import schemas
from marketlake.functions.stats import is_positive, varies
from marketlake.operators import hourly
from marketlake.operators.watch_lists import filter_top_coins
from marketlake.schemas import DOUBLE, INT, LONG, STRING
from marketlake.session import create_small_dataframe
from marketlake.sources.files import materialize

MIN_HOURS = 24
SEED = 7
# Eigensolver settings: block size, maximum retained basis size and convergence tolerance.
DIRECTIONS_PER_PASS = 32
MAX_DIRECTIONS = 256
TOLERANCE = 1e-11

_FACTOR_SCHEMA = schemas.struct(
    component=INT, coin_id=STRING, loading=DOUBLE, variance_share=DOUBLE, hours=LONG
)


def coin_profiles(metrics: DataFrame) -> DataFrame:
    """Compute median absolute hourly return and mean log volume per coin with enough history."""
    volatility = (
        hourly.returns(metrics)
        .groupBy("coin_id")
        .agg(
            median(F.abs("return_1h")).alias("typical_move"), count("*").alias("hours")
        )
        .filter(F.col("hours") >= MIN_HOURS)
    )
    positive_volume_df = metrics.filter(is_positive(F.col("volume")))
    volumes = positive_volume_df.groupBy("coin_id").agg(
        avg(log("volume")).alias("log_volume")
    )
    return volatility.join(volumes, "coin_id").drop("hours")


def coin_clusters(metrics: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` to :func:`coin_profiles` using k-means on standardized features."""
    profiles = materialize(coin_profiles(metrics))
    feature_cols = [F.col("typical_move"), F.col("log_volume")]
    moments = [
        when(varies(col), struct(avg(col), stddev_pop(col))) for col in feature_cols
    ]
    feature_stats = zip(feature_cols, profiles.agg(*moments).first())
    standardized = [
        (col - stats[0]) / stats[1] for col, stats in feature_stats if stats
    ]
    if not standardized:
        return profiles.withColumn("cluster_id", lit(0))

    features_df = profiles.withColumn("features", array_to_vector(array(*standardized)))
    kmeans = KMeans(
        k=num_clusters, seed=SEED, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def market_factors(
    metrics: DataFrame, watch_lists: DataFrame, num_components: int = 3
) -> DataFrame:
    """Compute the leading principal components of top coin returns, one row per component and coin.

    Only hours in which every top coin has a return are used. The result is empty if there are too
    few such hours or no variance. Each component is signed so that its largest loading is positive.

    The covariance matrix is never materialized. Spark computes its product with a block of vectors
    directly from the returns, so memory grows only linearly with the number of coins.
    """
    spark = metrics.sparkSession
    returns = materialize(hourly.returns(filter_top_coins(metrics, watch_lists)))
    num_coins = returns.select("coin_id").distinct().count()
    complete_hours = returns.groupBy("hour").count().filter(F.col("count") == num_coins)
    return_1h = F.col("return_1h")
    coin_window = Window.partitionBy("coin_id")
    has_variance = F.min(return_1h).over(coin_window) < F.max(return_1h).over(
        coin_window
    )
    deviation = (
        when(has_variance, return_1h - avg(return_1h).over(coin_window))
        .otherwise(0.0)
        .alias("deviation")
    )
    centered_df = materialize(
        returns.join(complete_hours, "hour").select("coin_id", "hour", deviation)
    )

    sum_squares = F.sum(F.col("deviation") ** 2).alias("squares")
    coin_stats = (
        centered_df.groupBy("coin_id")
        .agg(count("*").alias("hours"), sum_squares)
        .toArrow()
    )
    coin_stats = coin_stats.sort_by("coin_id")
    num_hours = max(coin_stats["hours"].to_pylist(), default=0)
    total_sum_squares = coin_stats["squares"].to_numpy().sum()
    if num_hours < MIN_HOURS or not total_sum_squares:
        return create_small_dataframe(spark, [], _FACTOR_SCHEMA)

    def apply_normalized_scatter(vectors: np.ndarray) -> np.ndarray:
        return (
            _apply_scatter_matrix(centered_df, coin_stats["coin_id"], vectors)
            / total_sum_squares
        )

    variance_shares, eigenvectors = _compute_leading_eigenpairs(
        apply_normalized_scatter, num_coins, min(num_components, num_coins)
    )
    variance_shares = variance_shares.clip(0, 1)
    if len(variance_shares) == num_coins:
        variance_shares /= variance_shares.sum()
    rows = [
        (component, coin_id, float(loading), float(share), num_hours)
        for component, (share, vector) in enumerate(
            zip(variance_shares, eigenvectors.T), start=1
        )
        for coin_id, loading in zip(
            coin_stats["coin_id"].to_pylist(), vector * np.sign(max(vector, key=abs))
        )
    ]
    return create_small_dataframe(spark, rows, _FACTOR_SCHEMA)


def _apply_scatter_matrix(
    centered_df: DataFrame, coin_ids: pa.ChunkedArray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply ``X'X`` by ``vectors`` using two grouped sums: first by hour, then by coin."""
    column_names = [f"direction_{i}" for i in range(vectors.shape[1])]
    weights = pa.table(
        [coin_ids, *np.ascontiguousarray(vectors.T)], ["coin_id", *column_names]
    )
    dot_products = [
        F.sum(F.col("deviation") * F.col(name)).alias(name) for name in column_names
    ]
    weighted_df = centered_df.join(
        centered_df.sparkSession.createDataFrame(weights), "coin_id"
    )
    scores = weighted_df.groupBy("hour").agg(*dot_products)
    result = (
        centered_df.join(scores, "hour").groupBy("coin_id").agg(*dot_products).toArrow()
    )
    return np.column_stack(result.sort_by("coin_id").select(column_names).columns)


def _compute_leading_eigenpairs(
    apply_matrix: Callable[[np.ndarray], np.ndarray], dim: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``k`` eigenpairs of a symmetric matrix given as a linear operator.

    Uses a restarted block Krylov method: each iteration keeps the leading Ritz vectors of the
    current subspace, then expands the subspace with their residuals.
    """
    block_size = max(DIRECTIONS_PER_PASS, k)
    basis, products = np.empty((2, dim, 0))
    residuals = np.random.default_rng(SEED).standard_normal((dim, block_size))
    while True:
        new_vectors = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, apply_matrix(new_vectors)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top_indices = np.argsort(-eigenvalues)[: max(MAX_DIRECTIONS, block_size)]
        eigenvalues = eigenvalues[top_indices]
        basis = basis @ rotation[:, top_indices]
        products = products @ rotation[:, top_indices]
        residuals = (products - basis * eigenvalues)[:, :block_size]
        if (
            len(rotation) == dim
            or np.linalg.norm(residuals[:, :k]) <= TOLERANCE * eigenvalues[0]
        ):
            return eigenvalues[:k], basis[:, :k]
