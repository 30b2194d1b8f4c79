"""Queries that incrementally load newly landed data into a copy of the lake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit, to_date, zeroifnull

from marketlake.operators import merge, profiling, star
from marketlake.plans import incremental, refresh
from marketlake.plans.incremental import Arrival
from marketlake.queries.trial import Trial
from marketlake.schemas import MEASURES, METRIC_KEY
from marketlake.session import run_concurrently, estimate_partition_count
from marketlake.sources.files import materialize
from marketlake.sources.lake import Lake
from marketlake.sources.tables import DATE, DatePartitionedTable

# Inclusive hour-of-day ranges covered by the four daily loads.
_LOAD_HOURS = ((0, 0), (1, 3), (4, 5), (6, 23))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load of the fact and time tables; count rows per date before and after."""
    trial = Trial(spark, data_dir).store("lake_metrics", "lake_trends", with_time=True)
    trial.land("raw_prices", "raw_trends")
    counts_before = materialize(_count_rows_by_date(trial.lake))
    incremental.load_new_files(trial.raw, trial.lake)
    counts_after = _count_rows_by_date(trial.lake).withColumnRenamed(
        "row_count", "rows_after"
    )
    rows_before = zeroifnull("row_count")
    return counts_after.join(
        counts_before, ["table_name", "recorded_date"], "left"
    ).select(
        "table_name",
        "recorded_date",
        rows_before.alias("rows_before"),
        (col("rows_after") - rows_before).alias("rows_added"),
        "rows_after",
    )


def _count_rows_by_date(lake: Lake) -> DataFrame:
    tables = (lake.coin_metrics, lake.trends, lake.time)
    return profiling.union_with_labels(
        {table.name: profiling.count_rows_by_date(table.read()) for table in tables}
    )


def append_new_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new, non-conflicting price samples to the lake and read back the appended rows."""
    trial = Trial(spark, data_dir).store("lake_metrics")
    batch = Arrival.of_prices(trial.table("raw_prices"))
    incremental.append_new_rows(trial.lake, batch, extend_time=False)
    return trial.lake.coin_metrics.read().join(
        trial.table("lake_metrics"), METRIC_KEY, "left_anti"
    )


def append_new_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new trend records and return them, flagging hours with conflicting scores."""
    trial = Trial(spark, data_dir).store("lake_trends")
    batch = Arrival.of_trends(trial.table("raw_trends"))
    incremental.append_new_rows(trial.lake, batch, extend_time=False)
    trends = trial.lake.trends.read()
    num_partitions = estimate_partition_count(trends)
    columns = trends.columns
    existing = (
        trial.table("lake_trends").repartition(num_partitions, *columns).hint("merge")
    )
    appended = trends.repartition(num_partitions, *columns).join(
        existing, columns, "left_anti"
    )
    return merge.flag_conflicts(appended, trends)


def upsert_revised_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each price sample's latest revision; return all rows with their merge outcomes."""
    trial = Trial(spark, data_dir).store("lake_metrics")
    changed = incremental.upsert_metrics(
        trial.table("raw_prices"), trial.lake, extend_time=False
    )
    return merge.with_merge_outcome(trial.lake.coin_metrics.read(), changed, METRIC_KEY)


def upsert_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new metadata into the coins dimension; return every coin with its merge outcome."""
    trial = Trial(spark, data_dir)
    trial.lake.coins.replace(star.build_coins_dimension(trial.table("raw_coin_meta")))
    changed = incremental.upsert_coins(trial.table("meta_responses"), trial.lake)
    return merge.with_merge_outcome(trial.lake.coins.read(), changed, ["coin_id"])


def refresh_lake_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge responses into the lake in batches and return the inserted and updated rows."""
    trial = Trial(spark, data_dir).store("lake_metrics", "lake_trends", with_time=True)
    lake = trial.lake
    for _ in trial.land_in_waves(
        "chart_responses", "interest_responses", by="fetched_at"
    ):
        refresh.refresh_lake(trial.responses, trial.raw, lake)
    existing = trial.table("lake_metrics")
    existing = existing.repartition(
        estimate_partition_count(existing), *METRIC_KEY
    ).distinct()
    changed_prices = merge.changes(
        existing, lake.coin_metrics.read(), METRIC_KEY, MEASURES
    )
    new_trends = merge.find_new_rows(lake.trends.read(), trial.table("lake_trends"))
    tables = {
        "coin_metrics": changed_prices,
        "trends": new_trends.withColumn("outcome", lit("inserted")),
    }
    columns = [
        "table_name",
        *METRIC_KEY,
        *MEASURES,
        "keyword",
        "trend_value",
        "outcome",
    ]
    return profiling.union_with_labels(tables).select(columns)


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts in four batches per day, compact them, and count files and rows per date."""
    trial = Trial(spark, data_dir)
    facts = {"lake_metrics": trial.lake.coin_metrics, "lake_trends": trial.lake.trends}

    def load_in_batches(name: str, table: DatePartitionedTable) -> None:
        for hour_range in _LOAD_HOURS:
            table.append(
                trial.table(name).filter(hour("recorded_at").between(*hour_range))
            )

    def get_file_stats(suffix: str) -> DataFrame:
        stats = profiling.union_with_labels(
            {fact.name: fact.files_by_date() for fact in facts.values()}
        )
        renames = {name: f"{name}_{suffix}" for name in ("files", "bytes")}
        return materialize(
            stats.withColumn(DATE, to_date(DATE)).withColumnsRenamed(renames)
        )

    run_concurrently(
        spark, *[partial(load_in_batches, *fact) for fact in facts.items()]
    )
    stats_before = get_file_stats("before")
    incremental.compact(trial.lake)
    profiles = {
        fact.name: profiling.profile_by_date(fact.read()) for fact in facts.values()
    }
    join_keys = ["table_name", DATE]
    report = (
        profiling.union_with_labels(profiles)
        .join(stats_before, join_keys)
        .join(get_file_stats("after"), join_keys)
    )
    return report.drop("first_at", "last_at", "bytes_after")
