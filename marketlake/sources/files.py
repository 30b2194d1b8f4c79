"""Utilities for Hadoop-compatible file systems and scratch space on shared storage."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import default_setting


@dataclass(frozen=True)
class Folder:
    """A path and the SparkSession whose Hadoop configuration resolves it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = _resolve_hadoop_path(self)
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        file_system, path = _resolve_hadoop_path(self)
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def files(self) -> DataFrame:
        """Recursively list data files with their ``path``, ``length`` and ``modificationTime``.

        The files are not opened.
        """
        with batched_listing(self.spark):
            files_df = self.spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            )
        return files_df.select("path", "length", "modificationTime")

    def paths(self, file_paths: Sequence[str] | None) -> str | list[str]:
        """Return reader input paths: glob-escaped ``file_paths`` if given, else the folder path."""
        if file_paths is None:
            return self.path
        return [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in file_paths]

    def mounted_path(self) -> str | None:
        """Return the OS path if the folder is locally mounted with UTF-8 file names, else None."""
        file_system, path = _resolve_hadoop_path(self)
        uri = file_system.makeQualified(path).toUri()
        encoding = self.spark._jvm.System.getProperty("sun.jnu.encoding")
        return (
            uri.getPath() if (uri.getScheme(), encoding) == ("file", "UTF-8") else None
        )

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        file_system, path = _resolve_hadoop_path(self)
        file_system.mkdirs(path)

    def mark(self, name: str) -> None:
        """Create an empty marker file. Readers skip it if its name starts with ``_``."""
        file_system, path = _resolve_hadoop_path(self / name)
        file_system.create(path).close()


def _resolve_hadoop_path(folder: Folder):
    path = getattr(folder.spark._jvm, "org.apache.hadoop.fs.Path")(folder.path)
    hadoop_conf = folder.spark._jsparkSession.sessionState().newHadoopConf()
    return path.getFileSystem(hadoop_conf), path


class Scratch:
    """A temporary folder for a job's intermediate files; the only kind the library deletes.

    It is created under the cluster's shared checkpoint folder unless ``parent`` is given. When
    used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, label: str, parent: Folder | None = None):
        self.folder = (
            parent or get_checkpoint_folder(spark)
        ) / f"marketlake-{label}-{uuid.uuid4().hex}"
        self.folder.create()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = _resolve_hadoop_path(self.folder)
        file_system.delete(path, True)

    def remove_at_exit(self) -> "Scratch":
        """Schedule deletion for application exit, so lazily read results remain available."""
        file_system, path = _resolve_hadoop_path(self.folder)
        file_system.deleteOnExit(path)
        return self

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back, truncating its lineage."""
        table_folder = self.folder / uuid.uuid4().hex
        df.write.parquet(table_folder.path)
        return table_folder.spark.read.schema(df.schema).parquet(table_folder.path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so the result survives executor loss."""
    return Scratch(df.sparkSession, "table").remove_at_exit().store(df)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; the machine's temporary folder is used then.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if context.master.startswith("local"):
        return Folder(spark, f"file://{tempfile.gettempdir()}")
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit partition discovery to one listing task per core.

    Spark defaults to one task per subfolder, where scheduling overhead far exceeds the work.
    """
    num_tasks = spark.sparkContext.defaultParallelism
    return default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_tasks
    )


def parallel_partition_writes(spark: SparkSession) -> AbstractContextManager:
    """Use all cores when writing a small DataFrame to many output partitions.

    File creation dominates such writes, but size-based coalescing would leave a single task.
    """
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
    )
