"""Load the lake into warehouse catalog tables for analysts and dashboards."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from marketlake.operators import hourly, marts
from marketlake.operators.profiling import union_with_labels
from marketlake.operators.quality import QualityError
from marketlake.session import cached, run_concurrently
from marketlake.sources.files import Folder

FACT_TABLE = "fact_coin_day"
_CONTROL_TOTALS = ("samples", "readings")


def load_warehouse(
    coins: DataFrame,
    metrics: DataFrame,
    trends: DataFrame,
    folder: Folder,
    database: str,
) -> DataFrame:
    """Overwrite the five warehouse tables and return their row counts and control totals.

    The tables are written as Parquet under ``folder`` and registered in ``database`` in the session
    catalog, so they are visible to any SQL client sharing it. Nothing is overwritten unless the
    daily fact table reconciles with the lake's counts of valid price samples and trend readings.
    """
    spark = folder.spark

    def write_table(name: str, df: DataFrame) -> None:
        partition_columns = ["month_start"] if name == FACT_TABLE else []
        writer = df.hint("rebalance", *partition_columns).write.partitionBy(
            *partition_columns
        )
        writer.saveAsTable(
            f"{database}.{name}", "parquet", "overwrite", path=(folder / name).path
        )

    with cached(marts.coin_days(metrics, trends)) as daily_fact:
        _reconcile(daily_fact, samples=hourly.priced(metrics), readings=trends)
        tables = {
            "dim_coin": marts.build_coin_dimension(coins, daily_fact),
            "dim_date": marts.build_date_dimension(daily_fact),
            FACT_TABLE: daily_fact,
            "mart_market_day": marts.build_daily_market_summary(daily_fact),
            "mart_coin_overview": marts.build_coin_overview(coins, daily_fact),
        }
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {path}",
            {"name": database},
            path=folder.path,
        )
        run_concurrently(
            spark, *[partial(write_table, name, df) for name, df in tables.items()]
        )
    return union_with_labels(
        {
            name: _compute_control_totals(spark.table(f"{database}.{name}"))
            for name in tables
        }
    )


def _compute_control_totals(df: DataFrame) -> DataFrame:
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in _CONTROL_TOTALS
        if name in df.columns
    ]
    return df.agg(count("*").alias("row_count"), *sums)


def _reconcile(daily_fact: DataFrame, **sources: DataFrame) -> None:
    tasks = [source.count for source in sources.values()]
    totals, *expected = run_concurrently(
        daily_fact.sparkSession, _compute_control_totals(daily_fact).first, *tasks
    )
    for name, expected_count in zip(sources, expected):
        if totals[name] != expected_count:
            raise QualityError(
                FACT_TABLE, f"all_{name}_loaded", abs(totals[name] - expected_count)
            )
