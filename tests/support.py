"""Test helpers for building small tables and comparing results regardless of row order."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketlake.session import create_small_dataframe
from marketlake.sources.snapshot import TABLES


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO string into a naive datetime."""
    return datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named snapshot table."""
    return create_small_dataframe(spark, rows, TABLES[name])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    return sort_rows(
        [tuple(row) for row in df.select(*columns or df.columns).collect()]
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Return the rows in sorted order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_rows(rows: list[tuple]) -> list[tuple]:
    """Sort the expected rows and wrap floats in ``pytest.approx`` to tolerate rounding."""

    def approx_if_float(value):
        return (
            pytest.approx(value, abs=1e-9, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    return [tuple(map(approx_if_float, row)) for row in sort_rows(rows)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_write_plans(watch: Callable[[str], None]) -> Iterator[None]:
    """Call ``watch`` with the physical plan before each Parquet, CSV or JSON write."""

    def wrap_write(write: Callable) -> Callable:
        def wrapper(writer, *args, **kwargs):
            watch(get_physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "json"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield


@dataclass(frozen=True)
class StageMetrics:
    """Task count and shuffle read and write metrics for a completed stage."""

    tasks: int
    fetched_rows: int
    shuffled_rows: int
    shuffled_bytes: int


@contextmanager
def capture_stage_metrics(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield stages
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    for stage_id in sorted(
        {stage_id for job in jobs if job for stage_id in job.stageIds}
    ):
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            stage = context.statusStore().lastStageAttempt(stage_id)
            shuffle_write = stage.shuffleWriteRecords(), stage.shuffleWriteBytes()
            stages.append(
                StageMetrics(
                    stage.numTasks(), stage.shuffleReadRecords(), *shuffle_write
                )
            )


def corrupt_files(folder: str, pattern: str = "*") -> None:
    """Overwrite matching data files with invalid bytes, so that a job fails if it reads one.

    File sizes and timestamps are preserved.
    """
    files = [
        path for path in Path(folder).rglob("part-*") if path.parent.match(pattern)
    ]
    assert files
    for path in files:
        file_stat = path.stat()
        path.write_bytes(b"?" * file_stat.st_size)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def get_file_mtimes(path: str) -> dict[str, int]:
    """Map the relative path of each data file under ``path`` to its modification time."""
    return {
        str(f.relative_to(path)): f.stat().st_mtime_ns
        for f in Path(path).rglob("part-*")
    }


def write_snapshot(folder: Path, **tables: list[tuple]) -> str:
    """Write a Parquet snapshot with the given rows. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against a snapshot and return the result as an Arrow table."""
    with _load_database(data_dir).cursor() as cursor:
        return cursor.sql(statement).to_arrow_table()


@cache
def _load_database(data_dir: str):
    """Load the tables into memory, so that pruning on Parquet statistics can't skip NaN rows."""
    database = duckdb.connect()
    for name in TABLES:
        database.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(name)
    return database


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), _describe_first_difference(
            actual, expected, name
        )
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-12, err_msg=name
        )


def _describe_first_difference(actual: pa.Table, expected: pa.Table, name: str) -> str:
    pairs = zip(actual.to_pylist(), expected.to_pylist())
    return next(
        f"{name}: {got} != {want}" for got, want in pairs if got[name] != want[name]
    )
