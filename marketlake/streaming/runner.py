"""Helpers for running a file stream until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlake.session import SHUFFLE_PARTITIONS, default_setting
from marketlake.sources.files import Folder

# Spark skips files over a week older than the newest it has seen, and copies often preserve mtime.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def source_options(max_files: int | None = None) -> dict[str, str]:
    """Return file source options. ``max_files`` limits the number of files per micro-batch."""
    return _MAX_FILE_AGE_OPTIONS | (
        {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    )


def drain(
    stream: DataFrame,
    checkpoint: Folder,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on every pending micro-batch, then stop.

    After a failure Spark replays the last batch with the same ID and rows, so ``process_batch``
    must be idempotent.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    # The shuffle partition count is fixed on the first run, and each one adds per-batch overhead.
    with default_setting(
        spark, SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint.path
        )
    query.awaitTermination()
