"""Order-dependent computations over skewed groups that may be too large for one task.

A standard window sends all rows of a key to one task, and one coin can make up a third of a table.
These functions take rows with a :data:`BLOCK` column: an id that is non-decreasing in each key's
sort order and splits its rows into ranges of bounded size. Blocks are processed independently, and
only a few rows per block are shuffled by key alone.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    percentile_approx,
    spark_partition_id,
    when,
)

from marketlake.functions.stats import midpoint
from marketlake.operators.joins import join_lookup
from marketlake.session import cached
from marketlake.sources.files import materialize

BLOCK = "block"
SKETCH_ACCURACY = 1_000

Order = Sequence[Column | str]


def with_time_blocks(facts: DataFrame) -> DataFrame:
    """Add a :data:`BLOCK` column by range-partitioning scanned facts on coin and time.

    Blocks are balanced by row count, so one may hold many sparse coins or part of a single burst.
    """
    return _assign_range_blocks(facts, ["coin_id", "recorded_at"])


def with_range_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a :data:`BLOCK` column by range-partitioning on ``order_by``, evaluating ``df`` once."""
    with cached(df) as cached_df:
        return _assign_range_blocks(cached_df, order_by)


def _assign_range_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    """Assign block ids, materialized to keep the randomly sampled range boundaries stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregate: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add a running aggregate of each of ``values`` per key, up to and including the current row.

    ``aggregate`` is ``F.sum``, ``F.product``, ``F.min`` or ``F.max``.
    """
    return _scan(
        df.withColumns(values), keys, order_by, list(values), aggregate, aggregate
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Order, column_names: list[str]
) -> DataFrame:
    """Fill nulls in the given columns with the last non-null value for the same key.

    Rows with a non-null value must differ in the first column of ``order_by``.
    """

    def get_last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), order_by[0]))

    return _scan(
        df,
        keys,
        order_by,
        column_names,
        get_last_non_null,
        lambda name: last(name, ignorenulls=True),
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    column_names: list[str],
    block_aggregate: Callable[[str], Column],
    running_aggregate: Callable[[str], Column],
) -> DataFrame:
    """Run a prefix scan per key, seeding each block with a row that aggregates earlier blocks."""
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        df.groupBy(*keys, BLOCK)
        .agg(*[block_aggregate(name).alias(name) for name in column_names])
        .withColumns(
            {
                name: running_aggregate(name).over(preceding_blocks_window)
                for name in column_names
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(asc_nulls_first("is_own"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("is_own", lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: running_aggregate(name).over(running_window)
                for name in column_names
            }
        )
        .filter("is_own")
        .drop("is_own")
    )


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    max_offset: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look at most ``max_offset`` rows back or ahead within a key.

    Rows whose frame fits inside their block are computed per block. Boundary rows are computed
    per key, using the first and last ``2 * max_offset`` rows of every block.
    """
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)

    def is_near_boundary(offset: int) -> Column:
        lag_marker = lag(lit(0), offset)
        lead_marker = lead(lit(0), offset)
        return (
            lag_marker.over(block_window).isNull()
            | lead_marker.over(block_window).isNull()
        )

    block_results = df.withColumns(
        {"at_edge": is_near_boundary(max_offset), **build_columns(block_window)}
    )
    boundary_results = (
        df.withColumns(
            {
                "at_edge": is_near_boundary(max_offset),
                "needed": is_near_boundary(2 * max_offset),
            }
        )
        .filter("needed")
        .drop("needed")
        .withColumns(build_columns(key_window))
    )
    return (
        block_results.filter(~col("at_edge"))
        .unionByName(boundary_results.filter("at_edge"))
        .drop("at_edge")
    )


def exact_median(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Compute the exact ``median`` of ``value_column`` per key, for groups of any size.

    Spark's built-in ``median`` holds a group's values in one task's memory. Here a quantile sketch
    first bounds the median. Values are then clamped to those bounds, which preserves the median
    and leaves few distinct values to count and sort. ``df`` is read twice.
    """
    margin = 4 / SKETCH_ACCURACY
    approx_bounds = percentile_approx(
        value_column, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY
    )
    is_large = count(value_column) >= SKETCH_ACCURACY
    bounds = materialize(
        df.groupBy(key).agg(when(is_large, approx_bounds).alias("bracket"))
    )
    lower_bound = col("bracket")[0]
    upper_bound = col("bracket")[1]
    value_counts = (
        join_lookup(df.filter(col(value_column).isNotNull()), bounds, [key])
        .groupBy(
            key,
            least(greatest(col(value_column), lower_bound), upper_bound).alias(
                value_column
            ),
        )
        .count()
    )
    running_window = Window.partitionBy(key).orderBy(value_column)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_offset = 2 * F.sum("count").over(running_window) - F.sum("count").over(
        full_window
    )
    lower_median = F.min(when(col("past_half") >= 0, col(value_column)))
    upper_median = F.min(when(col("past_half") > 0, col(value_column)))
    with_offsets = value_counts.withColumn("past_half", median_offset)
    return with_offsets.groupBy(key).agg(
        midpoint(lower_median, upper_median).alias("median")
    )
