"""Direct writer for many small CSV files, partitioned by key, on a mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every folder, file and checksum on
a mounted disk, and the driver then commits the folders sequentially. This overhead dominates for
files of a few kilobytes, so tasks here bypass the committer and write directly to the destination.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, struct, to_csv

from marketlake.sources.tables import NULL_FOLDER

# Characters that Spark escapes in ``column=value`` partition folder names.
_ESCAPES = {code: f"%{code:02X}" for code in [*range(32), *b"\"#%'*/:=?\\\x7f{[]^"]}


def has_partitions(root: str, partition_col: str) -> bool:
    """Return whether the mounted folder contains any ``partition_col`` partitions."""
    with os.scandir(root.encode()) as entries:
        return any(
            entry.name.startswith(f"{partition_col}=".encode()) for entry in entries
        )


def write_keyed_files(
    df: DataFrame, root: str, partition_col: str, options: dict[str, str]
) -> None:
    """Append CSV files with headers, in the layout of ``partitionBy(partition_col).csv(root)``.

    Files stay hidden until complete, and task retries reuse the same final names, which prevents
    partial or duplicate rows. An interrupted job leaves some partitions written, which its rerun
    must overwrite.
    """

    def to_csv_line(values: list[Column]) -> Column:
        return concat(to_csv(struct(*values), options), lit("\n")).cast("binary")

    data_cols = [name for name in df.columns if name != partition_col]
    (header,) = (
        df.sparkSession.range(1)
        .select(to_csv_line([lit(name) for name in data_cols]))
        .first()
    )
    job_id = uuid.uuid4()
    rows_per_file = int(options["maxRecordsPerFile"])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        arrays = (
            [col.to_numpy(zero_copy_only=False) for col in b.columns] for b in batches
        )
        for value, group in groupby(
            (row for pair in arrays for row in zip(*pair)), itemgetter(0)
        ):
            folder = (
                f"{root}/{partition_col}={(value or NULL_FOLDER).translate(_ESCAPES)}"
            )
            os.makedirs(folder.encode(), exist_ok=True)
            lines = map(itemgetter(1), group)
            for file_index, first_line in enumerate(lines):
                name = f"part-{task.partitionId():05d}-{job_id}.c{file_index:03d}.csv"
                temp_path = f"{folder}/.{name}.{task.taskAttemptId()}".encode()
                with open(temp_path, "wb") as file:
                    file.write(header + first_line)
                    file.writelines(islice(lines, rows_per_file - 1))
                os.replace(temp_path, f"{folder}/{name}".encode())
        yield from ()

    lines_df = df.select(
        F.col(partition_col).cast("string"),
        to_csv_line([df[name] for name in data_cols]),
    )
    lines_df.toDF("key", "line").sortWithinPartitions("key").mapInArrow(
        write_partition, "key string"
    ).collect()
