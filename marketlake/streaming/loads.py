"""Streaming jobs that load data from one layer to the next with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, when

from marketlake import schemas
from marketlake.operators import charts, interest
from marketlake.plans import ingest
from marketlake.plans.incremental import Arrival, append_new_rows
from marketlake.schemas import LONG, STRING, TIMESTAMP
from marketlake.sources.files import Folder
from marketlake.sources.lake import Lake, Quarantine
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.responses import ResponseZone
from marketlake.streaming.runner import drain, source_options
from marketlake.streaming.state import VersionedTable

PROGRESS = schemas.struct(
    coin_id=STRING,
    currency=STRING,
    responses=LONG,
    kept_chunks=LONG,
    rows_written=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
)


def ingest_metrics(raw: RawZone, lake: Lake, checkpoint: Folder) -> None:
    """Append newly landed price files to the lake, keeping each sample's first landed version.

    All new files are processed in a single batch, because splitting a delivery across batches
    could change which version comes first.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        append_new_rows(lake, Arrival.of_landed_prices(batch))

    drain(raw.stream_prices(**source_options()), checkpoint, process_batch)


def ingest_trends(
    raw: RawZone, lake: Lake, checkpoint: Folder, max_files: int | None = None
) -> None:
    """Append newly landed search-interest files to the lake."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        append_new_rows(lake, Arrival.of_trends(batch))

    drain(raw.stream_trends(**source_options(max_files)), checkpoint, process_batch)


def decode_charts(
    responses: ResponseZone, raw: RawZone, folder: Folder, max_files: int | None = None
) -> DataFrame:
    """Append newly landed charts to the raw price zone, and return each series' progress.

    ``folder`` holds the checkpoint, the progress table and the ``rejects``.
    """
    progress = VersionedTable(folder, "progress", PROGRESS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with ingest.cache_decoded(batch) as chunks:
            ingest.append_charts(chunks, raw, Quarantine(folder / "rejects"))
            progress.update(
                batch_id, lambda previous: _update_progress(previous, chunks)
            )

    stream = charts.decode_charts(
        responses.stream("chart", **source_options(max_files))
    )
    drain(stream, folder / "checkpoint", process_batch)
    return progress.read()


def decode_interest(
    responses: ResponseZone, raw: RawZone, folder: Folder, max_files: int | None = None
) -> None:
    """Append newly landed search-interest records to the raw zone. No response supersedes another.

    ``folder`` holds the checkpoint and the ``rejects``.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with ingest.cache_decoded(batch) as searches:
            ingest.append_searches(searches, raw, Quarantine(folder / "rejects"))

    raw.trends.create()
    stream = interest.parse_interest(
        responses.stream("interest", **source_options(max_files))
    )
    drain(stream, folder / "checkpoint", process_batch)


def _update_progress(progress: DataFrame, chunks: DataFrame) -> DataFrame:
    is_history = charts.is_history_chunk()
    batch_progress = chunks.select(
        *charts.SERIES_KEYS,
        lit(1).alias("responses"),
        when(is_history, 1).otherwise(0).alias("kept_chunks"),
        when(is_history, array_size("samples")).otherwise(0).alias("rows_written"),
        when(is_history, col("first_at")).alias("first_at"),
        when(is_history, col("last_at")).alias("last_at"),
    )
    return (
        progress.unionByName(batch_progress)
        .groupBy(charts.SERIES_KEYS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("responses", "kept_chunks", "rows_written")
            ],
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
