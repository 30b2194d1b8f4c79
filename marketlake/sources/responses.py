"""The response zone: JSON Lines files written by the collectors, with one API call per line.

::

    watch_lists/   the coins to collect
    meta/          one metadata document per call
    chart/         one chunk of market history per call
    interest/      up to a week of search interest per call
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake import schemas
from marketlake.sources.files import Folder

SCHEMAS = {
    "watch_lists": schemas.WATCH_LISTS,
    "meta": schemas.META_RESPONSES,
    "chart": schemas.CHART_RESPONSES,
    "interest": schemas.INTEREST_RESPONSES,
}

# Invalid bodies are read as data, but a malformed envelope means a corrupt file and fails the job.
_READ_OPTIONS = {"mode": "FAILFAST", "recursiveFileLookup": "true"}
_MICROSECOND_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class ResponseZone:
    """The landing zone for API responses. Each ``source`` is a key of :data:`SCHEMAS`."""

    root: Folder

    def read(self, source: str, file_paths: Sequence[str] | None = None) -> DataFrame:
        """Read all records for the source, or only those in ``file_paths``."""
        reader = self.root.spark.read.schema(SCHEMAS[source]).options(**_READ_OPTIONS)
        return reader.json((self.root / source).paths(file_paths))

    def stream(self, source: str, **options: str) -> DataFrame:
        """Read the source as a stream, passing ``options`` to Spark's file source."""
        reader = self.root.spark.readStream.schema(SCHEMAS[source])
        return reader.options(**_READ_OPTIONS, **options).json(
            (self.root / source).path
        )

    def land(self, source: str, df: DataFrame) -> None:
        """Append rows to the source as new files."""
        writer = df.select(SCHEMAS[source].names).write.options(**_MICROSECOND_TIMES)
        writer.json((self.root / source).path, mode="append")
