"""The raw zone: CSV files with headers, with every column read as a string.

::

    coin_meta/
    prices/currency=<code>/file_key=<coin>/
    prices/currency=<code>/superseded/file_key=<coin>/
    trends/file_key=<coin>-<keyword>-<start date>/

Readers look up files recursively, so a flat folder from another tool also works. Scheduled
collectors write to ``landed_us=<epoch microseconds>/`` partitions instead of ``file_key=``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import col, lit, substring_index, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from marketlake import schemas
from marketlake.functions.times import from_epoch_micros, from_instant, to_epoch_micros
from marketlake.schemas import DEFAULT_CURRENCY
from marketlake.session import run_concurrently
from marketlake.sources.files import (
    Folder,
    Scratch,
    batched_listing,
    parallel_partition_writes,
)
from marketlake.sources.keyed_files import has_partitions, write_keyed_files
from marketlake.sources.tables import NULL_FOLDER

MAX_ROWS_PER_FILE = 2_000_000

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim surrounding whitespace.
_CSV_OPTIONS = {"header": "true", "escape": '"'}
# Use a small buffer: the parser allocates a new one for each file, 2 MB by default.
_READ_OPTIONS = _CSV_OPTIONS | {"inputBufferSize": "32768"}
_WRITE_OPTIONS = _CSV_OPTIONS | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
}

# The row index column is unnamed in trend files.
_TREND_HEADER = schemas.string_schema("", *schemas.TREND_FILE.names[1:])
_PRICE_ROW = ["date", *schemas.MEASURES, "coin_id"]
_DELIVERY_COLUMN = "landed_us"
_SUPERSEDED = "superseded"

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class RawZone:
    """Raw metadata, price and trend files. Reads fail if a header doesn't match the schema.

    Prices are read in the lake's ``currency``. Quoted values may span lines, so files are not
    splittable and the writers here keep them small. For very large fact files known to have no
    multiline values, ``multiline=False`` lets Spark split them across tasks.
    """

    meta: Folder
    prices: Folder
    trends: Folder
    currency: str = DEFAULT_CURRENCY
    multiline: bool = True

    @classmethod
    def under(cls, root: Folder) -> "RawZone":
        """Return a raw zone with the standard layout under ``root``."""
        return cls(root / "coin_meta", root / "prices", root / "trends")

    def read_meta(self) -> DataFrame:
        """Read the coin metadata files."""
        return _read_csv(
            self.meta.spark.read, self.meta, schemas.META_FILE, multiline=True
        )

    @property
    def own_prices(self) -> Folder:
        """The price folder for the configured currency."""
        return self._prices_in(self.currency)

    def read_prices(self, file_paths: Sequence[str] | None = None) -> DataFrame:
        """Read all price files, or only ``file_paths``, and add a ``landed_at`` column."""
        return self._landed_prices(self.prices.spark.read, self.currency, file_paths)

    def read_current_prices(self) -> DataFrame:
        """Read prices, excluding samples superseded by a later API call in the same ingest."""
        path = col("_metadata.file_path")
        return self.read_prices().filter(~path.contains(f"/{_SUPERSEDED}/file_key="))

    def read_all_prices(self) -> DataFrame:
        """Read :meth:`write_prices` output for every ``currency``, with generic measure names."""

        def read_currency_prices(currency: str) -> DataFrame:
            df = self._landed_prices(self.prices.spark.read, currency).drop("landed_at")
            return df.toDF(*_PRICE_ROW).withColumn("currency", lit(currency))

        return reduce(
            DataFrame.union, map(read_currency_prices, self._currency_folders())
        )

    def read_trends(self, file_paths: Sequence[str] | None = None) -> DataFrame:
        """Read trend files, adding ``landed_at`` and naming the unnamed column ``row_index``."""
        return self._landed_trends(self.trends.spark.read, file_paths)

    def read_trends_by_file(self) -> DataFrame:
        """Read :meth:`write_trends` output, including the ``file_key`` partition column."""
        schema = schemas.string_schema(*_TREND_HEADER.names, "file_key")
        df = _read_csv(
            self.trends.spark.read, self.trends, schema, self.multiline, any_depth=False
        )
        return df.withColumnRenamed("", "row_index")

    def stream_prices(self, **options: str) -> DataFrame:
        """Stream prices like :meth:`read_prices`, passing ``options`` to Spark's file source."""
        return self._landed_prices(
            self.prices.spark.readStream.options(**options), self.currency
        )

    def stream_trends(self, **options: str) -> DataFrame:
        """Stream trends like :meth:`read_trends`, passing ``options`` to Spark's file source."""
        return self._landed_trends(self.trends.spark.readStream.options(**options))

    def write_meta(self, rows: DataFrame) -> None:
        """Overwrite the coin metadata."""
        _save(rows.select(schemas.META_FILE.names), self.meta)

    def write_prices(
        self, samples: DataFrame, file_key: Column, many_keys: bool = False
    ) -> None:
        """Write typed price samples in any currency, overwriting matching ``file_key`` partitions.

        Samples flagged ``is_superseded`` go to a separate folder because all rows in a file share
        its landing time. Headers include the currency, so each currency is written separately.
        The input is read once and staged by destination, and each write reads only its partition.
        ``many_keys`` hints that the file count grows with the row count; it only affects speed.
        """
        spark = self.prices.spark
        staging_schema = schemas.string_schema(*_PRICE_ROW, "file_key")
        is_superseded = (
            samples["is_superseded"] if "is_superseded" in samples.columns else False
        )
        df = samples.withColumn("file_key", file_key).select(
            *[col(name).cast("string") for name in staging_schema.names],
            "currency",
            lit(is_superseded).alias(_SUPERSEDED),
        )

        def write_partition(
            staging: Folder, currency_dir: str, superseded_dir: str
        ) -> None:
            header = schemas.price_file_schema(
                _unescape_partition_value(currency_dir)
            ).names
            prices_df = spark.read.schema(staging_schema).parquet(
                (staging / currency_dir / superseded_dir).path
            )
            folder = self.prices / currency_dir
            folder = (
                folder / _SUPERSEDED
                if _unescape_partition_value(superseded_dir) == "true"
                else folder
            )
            _save(
                prices_df.toDF(*header, "file_key"),
                folder,
                "file_key",
                many_keys=many_keys,
            )

        (self.prices / f"currency={self.currency}").create()
        with Scratch(spark, "prices") as scratch:
            staging = scratch.folder / "rows"
            df.write.parquet(staging.path, partitionBy=["currency", _SUPERSEDED])
            currency_dirs = [
                name for name in staging.names() if name.startswith("currency=")
            ]
            partitions = [
                (name, subdir)
                for name in currency_dirs
                for subdir in (staging / name).names()
            ]
            run_concurrently(
                spark,
                *[
                    partial(write_partition, staging, *partition)
                    for partition in partitions
                ],
            )

    def write_trends(self, rows: DataFrame, many_keys: bool = True) -> None:
        """Write search-interest rows, overwriting matching ``file_key`` partitions.

        ``many_keys`` hints that the file count grows with the row count; it only affects speed.
        """
        string_cols = [col(name).cast("string") for name in schemas.TREND_FILE.names]
        output_df = rows.select(*string_cols, "file_key").withColumnRenamed(
            "row_index", ""
        )
        _save(output_df, self.trends, "file_key", many_keys=many_keys)

    def land_prices(self, rows: DataFrame) -> None:
        """Write raw price rows, with one partition per ``landed_at`` value."""
        output_df = rows.select(
            *schemas.price_file_schema(self.currency).names,
            _delivery_partition_column(),
        )
        _save(output_df, self.prices / f"currency={self.currency}", _DELIVERY_COLUMN)

    def land_trends(self, rows: DataFrame) -> None:
        """Write raw search-interest rows, with one partition per ``landed_at`` value."""
        output_df = rows.select(*schemas.TREND_FILE.names, _delivery_partition_column())
        _save(
            output_df.withColumnRenamed("row_index", ""), self.trends, _DELIVERY_COLUMN
        )

    def _landed_prices(
        self, reader: Reader, currency: str, file_paths: Sequence[str] | None = None
    ) -> DataFrame:
        folder = self._prices_in(currency)
        schema = schemas.price_file_schema(currency)
        return _with_landing_time(
            _read_csv(reader, folder, schema, self.multiline, file_paths)
        )

    def _landed_trends(
        self, reader: Reader, file_paths: Sequence[str] | None = None
    ) -> DataFrame:
        df = _with_landing_time(
            _read_csv(reader, self.trends, _TREND_HEADER, self.multiline, file_paths)
        )
        return df.withColumnRenamed("", "row_index")

    def _prices_in(self, currency: str) -> Folder:
        folders = self._currency_folders() or {currency: self.prices}
        if currency not in folders:
            raise FileNotFoundError(f"{self.prices.path} holds no {currency} prices")
        return folders[currency]

    def _currency_folders(self) -> dict[str, Folder]:
        names = [name for name in self.prices.names() if name.startswith("currency=")]
        return {_unescape_partition_value(name): self.prices / name for name in names}


def _unescape_partition_value(name: str) -> str:
    """Return the unescaped value from a ``column=value`` partition folder name."""
    value = name.partition("=")[2]
    return "" if value == NULL_FOLDER else unquote(value)


def _with_landing_time(df: DataFrame) -> DataFrame:
    """Add ``landed_at`` from the partition path, falling back to the file modification time."""
    path = col("_metadata.file_path")
    prefix = f"/{_DELIVERY_COLUMN}="
    micros = substring_index(substring_index(path, prefix, -1), "/", 1).cast("long")
    modified_at = from_instant(col("_metadata.file_modification_time"))
    landed_at = when(path.contains(prefix), from_epoch_micros(micros)).otherwise(
        modified_at
    )
    return df.withColumn("landed_at", landed_at)


def _delivery_partition_column() -> Column:
    return to_epoch_micros(col("landed_at")).alias(_DELIVERY_COLUMN)


def _read_csv(
    reader: Reader,
    folder: Folder,
    schema: StructType,
    multiline: bool,
    file_paths: Sequence[str] | None = None,
    any_depth: bool = True,
) -> DataFrame:
    reader = reader.schema(schema).options(
        **_READ_OPTIONS,
        enforceSchema=False,
        multiLine=multiline,
        recursiveFileLookup=any_depth,
    )
    with batched_listing(folder.spark):
        return reader.csv(folder.paths(file_paths))


def _save(
    rows: DataFrame, folder: Folder, *partition_cols: str, many_keys: bool = False
) -> None:
    """Overwrite the partitions present in ``rows``, or the whole folder if unpartitioned.

    Rebalancing writes one file per small partition and splits large ones across tasks. With
    ``many_keys``, tasks write directly to the folder if it is mounted and has no partitions yet.
    """
    folder.create()
    if partition_cols:
        rows = rows.hint("rebalance", *partition_cols)
    writer = rows.write.options(**_WRITE_OPTIONS, partitionOverwriteMode="dynamic")
    local_path = folder.mounted_path() if many_keys else None
    with parallel_partition_writes(rows.sparkSession):
        if local_path and not has_partitions(local_path, *partition_cols):
            write_keyed_files(rows, local_path, *partition_cols, _WRITE_OPTIONS)
        else:
            writer.partitionBy(*partition_cols).csv(folder.path, mode="overwrite")
