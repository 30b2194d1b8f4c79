"""Processed-file tracking for incremental loads, so each run reads only new files."""

from dataclasses import dataclass

from pyspark.sql import Row
from pyspark.sql.functions import unix_micros

from marketlake import schemas
from marketlake.schemas import LONG, STRING
from marketlake.session import create_small_dataframe
from marketlake.sources.files import Folder
from marketlake.sources.tables import Table, unique_attempt_options

_ENTRY_SCHEMA = schemas.struct(path=STRING, length=LONG, modified_us=LONG)


@dataclass(frozen=True)
class FileBatch:
    """The unprocessed files in a source folder at the start of a run."""

    entries: list[Row]

    @property
    def paths(self) -> list[str]:
        """The paths of the files in the batch."""
        return [entry.path for entry in self.entries]


class ProcessedFileLedger:
    """A table of processed files. A file overwritten at the same path is treated as new."""

    def __init__(self, root: Folder, name: str):
        self._table = Table(root, name, _ENTRY_SCHEMA)

    def pending(self, source: Folder) -> FileBatch:
        """List the unprocessed files under ``source`` without opening them."""
        files_df = source.files().select(
            "path", "length", unix_micros("modificationTime")
        )
        new_df = files_df.toDF(*_ENTRY_SCHEMA.names).join(
            self._table.read(), _ENTRY_SCHEMA.names, "left_anti"
        )
        return FileBatch(sorted(new_df.collect()))

    def finish(self, *batches: FileBatch) -> None:
        """Mark the files as processed. Call this last so an interrupted job reprocesses them."""
        entries = [entry for batch in batches for entry in batch.entries]
        writer = (
            create_small_dataframe(self._table.root.spark, entries, _ENTRY_SCHEMA)
            .coalesce(1)
            .write
        )
        writer.options(**unique_attempt_options()).parquet(
            self._table.folder.path, mode="append"
        )

    def forget(self) -> None:
        """Clear the ledger so every file is treated as unprocessed."""
        if self._table.folder.exists():
            self._table.replace(
                create_small_dataframe(self._table.root.spark, [], _ENTRY_SCHEMA)
            )
