"""The data lake: a star schema of four Parquet tables, plus a quarantine for rejected rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from marketlake import schemas
from marketlake.sources.files import Folder
from marketlake.sources.ledger import ProcessedFileLedger
from marketlake.sources.tables import DatePartitionedTable, Table

# Quarantine table name -> (source schema, timestamp column used for date partitioning).
_QUARANTINE_TABLE_SPECS = {
    "coin_metrics": (schemas.COIN_METRICS, "recorded_at"),
    "trends": (schemas.TRENDS, "recorded_at"),
    "meta_responses": (schemas.META_RESPONSES, "fetched_at"),
    "chart_responses": (schemas.CHART_RESPONSES, "fetched_at"),
    "interest_responses": (schemas.INTEREST_RESPONSES, "fetched_at"),
}


@dataclass(frozen=True)
class Quarantine:
    """Date-partitioned tables of rejected fact and response rows, each with a ``reason``."""

    root: Folder

    def read(self, name: str) -> DataFrame:
        """Read all quarantined rows for the named table."""
        return self._table(name).read()

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the named quarantine table, as in a full refresh."""
        self._table(name).replace(rows)

    def add(self, name: str, rows: DataFrame) -> None:
        """Append rows not already quarantined under any ``reason``, so reruns are idempotent.

        Only the date partitions of the incoming rows are read.
        """
        table = self._table(name)
        dedup_key = struct(*table.schema.names[:-1])
        existing_df = table.read_touched(rows).select(dedup_key.alias("known"))
        incoming_df = rows.select(table.schema.names).distinct()
        table.append(
            incoming_df.join(existing_df, dedup_key == col("known"), "left_anti")
        )

    def _table(self, name: str) -> DatePartitionedTable:
        schema, time_col = _QUARANTINE_TABLE_SPECS[name]
        return DatePartitionedTable(
            self.root,
            name,
            schemas.extend_schema(schema, reason=schemas.STRING),
            time_col,
        )


class Lake:
    """The lake tables under a root folder. Only one job may write to a lake at a time.

    The ``ledger`` tracks processed files, and ``revisions`` records the source API call of each
    price loaded directly from a response.
    """

    def __init__(self, root: Folder):
        self.spark = root.spark
        self.coins = Table(root, "coins", schemas.COINS)
        self.coin_metrics = DatePartitionedTable(
            root, "coin_metrics", schemas.COIN_METRICS
        )
        self.trends = DatePartitionedTable(root, "trends", schemas.TRENDS)
        self.time = DatePartitionedTable(root, "time", schemas.TIME)
        self.quarantine = Quarantine(root / "quarantine")
        self.ledger = ProcessedFileLedger(root, "ledger")
        self.revisions = DatePartitionedTable(root, "revisions", schemas.REVISIONS)

    @property
    def tables(self) -> dict[str, Table]:
        """The four star schema tables, keyed by name."""
        return {
            t.name: t for t in (self.coins, self.coin_metrics, self.trends, self.time)
        }

    def read(self) -> dict[str, DataFrame]:
        """Read the four tables, keyed by name. Raises ``FileNotFoundError`` if none exist."""
        if not any(table.folder.exists() for table in self.tables.values()):
            raise FileNotFoundError(f"there is no lake in {self.coins.root.path}")
        return {name: table.read() for name, table in self.tables.items()}

    def currency(self) -> str:
        """Return the currency of a single-currency lake, or the default if it has no prices."""
        sample = self.coin_metrics.read().select("currency").first()
        return sample.currency if sample else schemas.DEFAULT_CURRENCY

    def recover(self) -> None:
        """Complete any table rewrites that were interrupted in an earlier job."""
        for table in (*self.tables.values(), self.revisions):
            table.recover()
