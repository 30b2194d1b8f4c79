"""Unpartitioned and date-partitioned Parquet tables whose interrupted writes are safe to retry."""

import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketlake.functions.times import to_utc_date
from marketlake.session import create_small_dataframe
from marketlake.sources.files import (
    Folder,
    Scratch,
    batched_listing,
    parallel_partition_writes,
)

DATE = "recorded_date"
MAX_BROADCAST_ROWS = 500_000
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_FILE = "file_no"
_READY = "_READY"
_APPLIED = "_APPLIED"


@dataclass(frozen=True)
class Table:
    """A Parquet table that is always fully overwritten. Reads as empty until first written."""

    root: Folder
    name: str
    schema: StructType

    @property
    def folder(self) -> Folder:
        """The folder containing the table's data files."""
        return self.root / self.name

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._scan([self.folder] if self.folder.exists() else [])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the full table. ``rows`` must not be derived from this table."""
        rows.select(self.schema.names).write.parquet(self.folder.path, mode="overwrite")

    def rewrite(self, rows: DataFrame) -> None:
        """Safely overwrite the table with rows derived from it.

        The rows are written to a staging folder first. If the job is interrupted during the
        overwrite, :meth:`recover` completes it from the staged data.
        """
        self._commit(self._stage(rows.select(self.schema.names)))

    def recover(self) -> None:
        """Complete an interrupted :meth:`rewrite`. Jobs call this before reading the table."""
        for name in self._pending.names():
            markers = (self._pending / name).names()
            if _READY in markers and _APPLIED not in markers:
                self._apply(self._pending / name)

    @property
    def _pending(self) -> Folder:
        return self.root / "pending" / self.name

    def _stage(self, rows: DataFrame) -> Scratch:
        staging = Scratch(self.root.spark, "rewrite", parent=self._pending)
        rows.write.parquet((staging.folder / "rows").path)
        return staging

    def _commit(self, staging: Scratch) -> None:
        staging.folder.mark(_READY)
        self._apply(staging.folder)
        staging.remove()

    def _apply(self, staging: Folder) -> None:
        self._overwrite(self.root.spark.read.parquet((staging / "rows").path))
        staging.mark(_APPLIED)

    def _overwrite(self, rows: DataFrame) -> None:
        self.replace(rows)

    def _scan(self, folders: list[Folder]) -> DataFrame:
        spark = self.root.spark
        if not folders:
            return create_small_dataframe(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        with batched_listing(spark):
            df = reader.parquet(*[folder.path for folder in folders])
        return df.select(self.schema.names)


@dataclass(frozen=True)
class DatePartitionedTable(Table):
    """A table with a ``recorded_date=`` folder per UTC date, so that a load touches only its dates.

    The date is that of the ``time`` column; rows without one have a folder of their own. Columns
    named in ``within`` divide each date further. :meth:`rewrite` replaces just the folders that its
    rows fall in.
    """

    time: str = "recorded_at"
    within: tuple[str, ...] = ()

    def dates_of(self, rows: DataFrame) -> list[str | None]:
        """Collect the distinct partition dates in ``rows``; at most one value per calendar day."""
        return [
            day
            for (day,) in rows.select(self._date.cast("string")).distinct().collect()
        ]

    def read_dates(self, dates: Iterable[date | str | None]) -> DataFrame:
        """Read the given date partitions without listing or opening any others."""
        partitions = {f"{DATE}={day or NULL_FOLDER}" for day in dates}
        return self._scan(
            [self.folder / name for name in self.folder.names() if name in partitions]
        )

    def read_touched(self, batch: DataFrame) -> DataFrame:
        """Read all existing rows in the date partitions affected by ``batch``."""
        return self.read_dates(self.dates_of(batch) if self.folder.exists() else [])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the full table. ``rows`` must not be derived from this table."""
        self._save(rows, "overwrite", partitionOverwriteMode="static")

    def replace_dates(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._save(rows, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, rows: DataFrame) -> None:
        """Append the rows as new files."""
        self._save(rows, "append", **unique_attempt_options())

    def files_by_date(self) -> DataFrame:
        """Return the file count (``files``) and total size (``bytes``) of each date partition."""
        partition_date = substring_index(
            substring_index("path", f"/{DATE}=", -1), "/", 1
        )
        by_date = self.folder.files().groupBy(partition_date.alias(DATE))
        return by_date.agg(count("*").alias("files"), F.sum("length").alias("bytes"))

    def compact(self, target_bytes: int, dates: Iterable[date] = ()) -> None:
        """Compact date partitions that have more files than needed at ``target_bytes`` per file.

        ``dates`` limits the partitions considered. Staged rows are validated against the originals
        before any file is replaced. Compaction repeats because merged files may compress better
        and fit into even fewer files.
        """
        selected_dates = [str(day) for day in dates]
        target_files = ceil(col("bytes") / target_bytes)
        needs_compaction = (col("files") > target_files) & (
            col(DATE).isin(selected_dates) if selected_dates else lit(True)
        )
        while self.folder.exists():
            targets_by_date = dict(
                self.files_by_date()
                .filter(needs_compaction)
                .select(DATE, target_files)
                .collect()
            )
            if not targets_by_date:
                return
            existing_df = self.read_dates(targets_by_date)
            n_files = map_from_arrays(
                lit(list(targets_by_date)), lit(list(targets_by_date.values()))
            )
            file_no = pmod(
                xxhash64(*existing_df.columns), n_files[self._date.cast("string")]
            )
            staging = self._stage(existing_df.withColumn(_FILE, file_no))
            staged_df = self.root.spark.read.parquet((staging.folder / "rows").path)
            if self._fingerprints(staged_df) != self._fingerprints(existing_df):
                raise OSError(
                    f"the compacted rows of {self.name} differ from the stored ones"
                )
            self._commit(staging)

    @property
    def _date(self) -> Column:
        return to_utc_date(col(self.time))

    def _fingerprints(self, rows: DataFrame) -> set[tuple]:
        """Return the row count and checksum (sum of row hashes) for each date."""
        checksum = F.sum(xxhash64(*self.schema.names).cast("decimal(38, 0)"))
        return set(
            rows.groupBy(self._date.cast("string")).agg(count("*"), checksum).collect()
        )

    def _overwrite(self, rows: DataFrame) -> None:
        self.replace_dates(rows)

    def _save(self, rows: DataFrame, mode: str, **options: str) -> None:
        """Write rows partitioned by date. Unless file numbers are preassigned, rebalancing yields
        one file per small partition and splits large ones. Sorting enables data skipping by coin.
        """
        dated_df = rows.withColumn(DATE, self._date)
        partition_cols = [DATE, *self.within]
        has_file_no = _FILE in rows.columns
        shuffled_df = (
            dated_df.repartition(DATE, _FILE)
            if has_file_no
            else dated_df.hint("rebalance", DATE)
        )
        sort_cols = [
            name for name in ("coin_id", self.time) if name in self.schema.names
        ]
        writer = (
            shuffled_df.select(*self.schema.names, DATE)
            .sortWithinPartitions(*partition_cols, *sort_cols)
            .write
        )
        with parallel_partition_writes(rows.sparkSession):
            writer.options(**options).parquet(
                self.folder.path, mode, partitionBy=partition_cols
            )


def prefilter_by_batch_keys(
    batch: DataFrame, stored: DataFrame, key: str = "coin_id"
) -> DataFrame:
    """Return a superset of the stored rows that match the batch on ``key`` and date.

    Other rows are dropped during the scan, so downstream shuffles scale with the batch size. False
    positives are possible, so use this only to compare rows by key, never to validate stored rows.
    """
    return split_by_batch_keys(batch, stored, key)[0]


def split_by_batch_keys(
    batch: DataFrame, stored: DataFrame, key: str = "coin_id"
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible batch matches on ``key`` and date, and definite non-matches.

    The batch is broadcast as a Bloom filter of at most :data:`MAX_BROADCAST_ROWS` words, where each
    (key, date) pair sets three bits in one word. This bounds the broadcast for any batch size and
    avoids shuffling the stored rows.
    """
    key_hash = xxhash64(key, to_utc_date(col("recorded_at")))
    word_index = pmod(shiftright(key_hash, 18), lit(max(MAX_BROADCAST_ROWS, 1))).alias(
        "filter_word"
    )
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    one = lit(1).cast("long")
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = batch.groupBy(word_index).agg(bit_or(bitmask).alias("filter_bits"))
    joined_df = stored.select("*", word_index).join(
        broadcast(bloom_df), "filter_word", "left"
    )
    is_candidate = col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates_df, unmatched_df = (
        joined_df.filter(condition).select(stored.columns)
        for condition in (is_candidate, ~is_candidate)
    )
    return candidates_df, unmatched_df


def unique_attempt_options() -> dict[str, str]:
    """Return writer options that prevent an append from committing a killed job's partial output.

    Hadoop's output committer publishes every task folder under the current application attempt ID,
    which is always 0 unless set.
    """
    return {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 1))
    }
