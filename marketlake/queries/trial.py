"""A sandbox for running jobs on a scratch copy of a data directory, leaving the original intact."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from marketlake.functions.times import from_epoch_micros, to_epoch_micros
from marketlake.operators import star
from marketlake.operators.profiling import union_by_name
from marketlake.plans.build import publish
from marketlake.session import run_concurrently
from marketlake.sources.files import Scratch
from marketlake.sources.lake import Lake
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.responses import ResponseZone
from marketlake.sources.snapshot import read_table
from marketlake.sources.tables import Table

NUM_BATCHES = 3
_LAKE_TABLE_NAMES = {"lake_metrics": "coin_metrics", "lake_trends": "trends"}


class Trial:
    """An empty response zone, raw zone and lake in shared scratch space, populated on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = Scratch(spark, "trial").remove_at_exit().folder
        self.responses = ResponseZone(self.folder / "responses")
        self.raw = RawZone.under(self.folder / "raw")
        self.lake = Lake(self.folder / "lake")

    def table(self, name: str) -> DataFrame:
        """Read a table from the source data directory."""
        return read_table(self.spark, self.data_dir, name)

    def land(self, *table_names: str) -> "Trial":
        """Write the named response or raw tables in the file layout that a collector produces."""
        self._deliver({name: self.table(name) for name in table_names})
        return self

    def land_in_waves(self, *table_names: str, by: str = "landed_at") -> Iterator[int]:
        """Land the tables in batches covering equal arrival-time intervals, yielding after each.

        Running a stream after each batch restarts it from its checkpoint, like a scheduled run.
        """
        tables = {name: self.table(name) for name in table_names}
        arrival_times = union_by_name(df.select(by) for df in tables.values())
        bounds = [
            zeroifnull(to_epoch_micros(agg_func(by))) for agg_func in (F.min, F.max)
        ]
        min_ts, max_ts = arrival_times.agg(*bounds).first()
        cutoffs = [
            min_ts + (max_ts + 1 - min_ts) * batch // NUM_BATCHES
            for batch in range(NUM_BATCHES + 1)
        ]
        for batch in range(NUM_BATCHES):
            start, end = (
                from_epoch_micros(lit(cutoff)) for cutoff in cutoffs[batch : batch + 2]
            )
            in_batch = (col(by) >= start) & (col(by) < end)
            self._deliver({name: df.filter(in_batch) for name, df in tables.items()})
            yield batch

    def store(self, *table_names: str, with_time: bool = False) -> "Trial":
        """Copy the named fact tables to the sandbox lake, optionally adding a time dimension."""
        tables = {_LAKE_TABLE_NAMES[name]: self.table(name) for name in table_names}
        if with_time:
            tables["time"] = star.build_time_dimension(*tables.values())
        publish(self.lake, tables)
        return self

    def saved(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a Parquet table in the sandbox and read it back."""
        table = self.lake.tables.get(name) or Table(self.folder, name, df.schema)
        table.replace(df)
        return table.read()

    def _deliver(self, tables: dict[str, DataFrame]) -> None:
        writers = {
            "watch_lists": partial(self.responses.land, "watch_lists"),
            "meta_responses": partial(self.responses.land, "meta"),
            "chart_responses": partial(self.responses.land, "chart"),
            "interest_responses": partial(self.responses.land, "interest"),
            "raw_coin_meta": self.raw.write_meta,
            "raw_prices": self.raw.land_prices,
            "raw_trends": self.raw.land_trends,
        }
        run_concurrently(
            self.spark, *[partial(writers[name], df) for name, df in tables.items()]
        )
