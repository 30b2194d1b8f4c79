"""Table profiling: column statistics, previews, row counts and coverage."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    when,
    xxhash64,
)

from marketlake import schemas
from marketlake.functions.times import to_utc_date, to_epoch_hours
from marketlake.session import create_small_dataframe

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_labels(
    tables: dict[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the tables, prepending a column with each row's source table name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null count, using a single scan."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(field.dataType.simpleString().removesuffix("_ntz")).alias("data_type"),
            count("*").alias("row_count"),
            lit(len(df.schema)).alias("column_count"),
            (count("*") - count(df[position - 1])).alias("null_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def preview_table(df: DataFrame, sort_cols: list[str], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows, numbered and ordered by ``sort_cols`` for a stable preview."""
    row_no = row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(limit).select(row_no.alias("row_no"), "*")


def count_rows_by_date(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each UTC date."""
    recorded_date = to_utc_date(col("recorded_at")).alias("recorded_date")
    return df.groupBy(recorded_date).agg(count("*").alias("row_count"))


def profile_by_date(fact: DataFrame) -> DataFrame:
    """Return the row count, distinct coin count and first and last timestamps per UTC date."""
    return fact.groupBy(to_utc_date(col("recorded_at")).alias("recorded_date")).agg(
        count("*").alias("row_count"),
        count_distinct("coin_id").alias("coin_count"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
    )


def ingest_counts(raw_prices: DataFrame, raw_trends: DataFrame) -> DataFrame:
    """Count ingested rows per keyword, per coin and in total, including duplicate and malformed rows."""
    counts_by_source = {
        "prices": raw_prices.groupBy("coin_id").count(),
        "trends": raw_trends.groupBy("coin_id", "keyword").count(),
    }
    count_level = (
        when(grouping("coin_id") == 1, "total")
        .when(grouping("keyword") == 1, "coin")
        .otherwise("keyword")
    )
    # Add a zero count per source so that an empty source still gets a total row.
    zero_counts = create_small_dataframe(
        raw_prices.sparkSession,
        [(source, 0) for source in counts_by_source],
        schemas.struct(source=schemas.STRING, count=schemas.LONG),
    )
    keys = ["source", "coin_id", "keyword"]
    counts = (
        union_by_name([union_with_labels(counts_by_source, "source"), zero_counts])
        .groupingSets([keys[:1], keys[:2], keys], *keys)
        .agg(count_level.alias("count_level"), F.sum("count").alias("row_count"))
    )
    return (
        counts.filter("count_level = 'total' OR row_count > 0")
        .filter("count_level != 'keyword' OR source = 'trends'")
        .select("source", "count_level", "coin_id", "keyword", "row_count")
    )


def coin_coverage(
    watch_lists: DataFrame, coins: DataFrame, metrics: DataFrame, trends: DataFrame
) -> DataFrame:
    """Report watch list membership, metadata presence and hours of data for every coin in any table."""
    hour = to_epoch_hours(col("recorded_at")).alias("hour")
    facts = union_by_name(
        [
            metrics.select("coin_id", hour, col("recorded_at").alias("price_at")),
            trends.select("coin_id", hour, lit(True).alias("searched")),
        ]
    )
    hourly_coverage = facts.groupBy("coin_id", "hour").agg(
        F.min("price_at").alias("first_at"),
        F.max("price_at").alias("last_at"),
        F.max("searched").alias("searched"),
    )
    watched_coins = watch_lists.select("coin_id", lit(True).alias("listed"))
    coins_with_metadata = coins.select("coin_id", lit(True).alias("described"))
    return (
        union_by_name([hourly_coverage, watched_coins, coins_with_metadata])
        .filter(col("coin_id") != "")
        .groupBy("coin_id")
        .agg(
            (count("listed") > 0).alias("watched"),
            (count("described") > 0).alias("has_metadata"),
            count("first_at").alias("price_hours"),
            count("searched").alias("trend_hours"),
            count_if(col("searched") & col("first_at").isNotNull()).alias(
                "shared_hours"
            ),
            F.min("first_at").alias("first_price_at"),
            F.max("last_at").alias("last_price_at"),
        )
    )


def count_facts_per_coin(
    coins: DataFrame, metrics: DataFrame, trends: DataFrame
) -> DataFrame:
    """Count price and trend rows per coin in the dimension, with its first and last price times."""
    prices = metrics.groupBy("coin_id").agg(
        count("*").alias("price_rows"),
        F.min("recorded_at").alias("first_price_at"),
        F.max("recorded_at").alias("last_price_at"),
    )
    readings = trends.groupBy("coin_id").agg(count("*").alias("trend_rows"))
    return (
        coins.select("coin_id")
        .join(prices, "coin_id", "left")
        .join(readings, "coin_id", "left")
        .fillna(0, ["price_rows", "trend_rows"])
    )


def approx_distinct_profile(facts: dict[str, DataFrame]) -> DataFrame:
    """Estimate monthly distinct coins, coin-hours and timestamps for each fact and for ``both``.

    Each fact is scanned once. Only HyperLogLog sketches are shuffled, and ``both`` merges them.
    """
    recorded_at = col("recorded_at")
    hashes = {
        "coins": xxhash64("coin_id"),
        "coin_hours": xxhash64("coin_id", to_epoch_hours(recorded_at)),
        "timestamps": xxhash64(recorded_at),
    }
    sketches = (
        union_with_labels(facts)
        .groupBy(
            "table_name", trunc(to_utc_date(recorded_at), "month").alias("month_start")
        )
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(h, SKETCH_LOG_SIZE).alias(name)
                for name, h in hashes.items()
            ],
        )
    )
    return (
        sketches.withColumn("table_name", explode(array("table_name", lit("both"))))
        .groupBy("table_name", "month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashes],
        )
    )
