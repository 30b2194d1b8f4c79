"""Read tables by name from a data folder's snapshots or live storage layers.

A table is read from its ``<name>.parquet`` snapshot if one exists. Otherwise it is read from the
live layers that the jobs maintain: ``responses/``, ``raw/`` and ``lake/``. In that case, raw prices
are read in the lake's currency.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.sources.files import Folder
from marketlake.sources.lake import Lake
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.responses import ResponseZone

TABLES = {
    "watch_lists": schemas.WATCH_LISTS,
    "meta_responses": schemas.META_RESPONSES,
    "chart_responses": schemas.CHART_RESPONSES,
    "interest_responses": schemas.INTEREST_RESPONSES,
    "raw_coin_meta": schemas.META_FILE,
    "raw_prices": schemas.with_landed_at(schemas.price_file_schema()),
    "raw_trends": schemas.with_landed_at(schemas.TREND_FILE),
    "lake_metrics": schemas.COIN_METRICS,
    "lake_trends": schemas.TRENDS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from :data:`TABLES` with its declared schema."""
    root = Folder(spark, str(data_dir))
    snapshot = root / f"{name}.parquet"
    if snapshot.exists():
        return spark.read.schema(TABLES[name]).parquet(snapshot.path)
    return _read_live_table(root, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from :data:`TABLES` in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def _read_live_table(root: Folder, name: str) -> DataFrame:
    raw = RawZone.under(root / "raw")
    lake = Lake(root / "lake")
    raw_readers = {
        "raw_coin_meta": raw.read_meta,
        "raw_prices": lambda: replace(raw, currency=lake.currency()).read_prices(),
        "raw_trends": raw.read_trends,
    }
    fact_tables = {"lake_metrics": lake.coin_metrics, "lake_trends": lake.trends}
    if name in raw_readers:
        return raw_readers[name]()
    if name not in fact_tables:
        return ResponseZone(root / "responses").read(name.removesuffix("_responses"))
    if not fact_tables[name].folder.exists():
        raise FileNotFoundError(
            f"{root.path} has neither {name}.parquet nor a built lake"
        )
    return fact_tables[name].read()
