"""Streaming state and output tables with idempotent micro-batch updates."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from marketlake import schemas
from marketlake.operators.merge import find_new_rows
from marketlake.session import cached
from marketlake.sources.files import Folder, Scratch
from marketlake.sources.tables import (
    DatePartitionedTable,
    Table,
    prefilter_by_batch_keys,
)

BATCH_ID_COLUMN = "batch_id"
_VERSION_MARKER_PREFIX = "_BATCH_"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its partition."""

    root: Folder
    name: str
    schema: StructType

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch's rows to its partition."""
        Table(
            self.root / self.name, f"{BATCH_ID_COLUMN}={batch_id}", self.schema
        ).replace(rows)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return Table(self.root, self.name, self.schema).read()


class SeenRowStore:
    """Deduplication state: the fact rows a stream has seen, partitioned by date, then batch ID.

    Each batch lists and reads only the date partitions that its own rows belong to.
    """

    def __init__(self, root: Folder, name: str, schema: StructType):
        self._names = schema.names
        table_schema = schemas.extend_schema(schema, **{BATCH_ID_COLUMN: schemas.LONG})
        self._table = DatePartitionedTable(
            root, name, table_schema, within=(BATCH_ID_COLUMN,)
        )

    def record(self, batch_id: int, rows: DataFrame) -> None:
        """Record a batch's rows as seen."""
        self._table.replace_dates(rows.withColumn(BATCH_ID_COLUMN, lit(batch_id)))

    @contextmanager
    def recording_new(self, batch_id: int, rows: DataFrame) -> Iterator[DataFrame]:
        """Record the distinct rows not seen in any earlier batch.

        Yields them with ``is_new`` true, unioned with the existing rows from :meth:`around`.
        """
        with cached(rows), Scratch(rows.sparkSession, "batch") as scratch:
            existing_rows = self.around(rows, before=batch_id)
            new_rows = scratch.store(
                find_new_rows(rows.select(self._names), existing_rows)
            )
            self.record(batch_id, new_rows)
            flagged_existing_rows = existing_rows.withColumn("is_new", lit(False))
            yield new_rows.withColumn("is_new", lit(True)).union(flagged_existing_rows)

    def around(self, rows: DataFrame, before: int) -> DataFrame:
        """Return a superset of the earlier batches' rows that match ``rows`` on coin and date."""
        if not before:
            return self._table.read_dates([]).select(self._names)
        existing_rows = self._table.read_touched(rows).filter(
            col(BATCH_ID_COLUMN) < before
        )
        return prefilter_by_batch_keys(rows, existing_rows.select(self._names))


@dataclass(frozen=True)
class VersionedTable:
    """A summary table that each batch replaces with a version derived from the previous one.

    Versions alternate between two folders and are committed with a batch marker file. A write
    therefore never overwrites the version being read or the one needed to replay a batch.
    """

    root: Folder
    name: str
    schema: StructType

    def read(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        return self._slot(max(self._versions(), default=None)).read()

    def update(
        self, batch_id: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write this batch's version, unless a previous attempt already committed it."""
        if batch_id not in self._versions():
            slot = self._slot(batch_id)
            slot.replace(transform(self.read()))
            slot.folder.mark(f"{_VERSION_MARKER_PREFIX}{batch_id}")

    def _slot(self, batch_id: int | None) -> Table:
        name = "none" if batch_id is None else ("even", "odd")[batch_id % 2]
        return Table(self.root / self.name, name, self.schema)

    def _versions(self) -> list[int]:
        names = self._slot(0).folder.names() + self._slot(1).folder.names()
        return [
            int(name.removeprefix(_VERSION_MARKER_PREFIX))
            for name in names
            if name.startswith(_VERSION_MARKER_PREFIX)
        ]
