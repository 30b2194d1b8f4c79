"""Ingestion of landed metadata, price and search-interest API responses into the raw CSV zone.

A failed request never aborts ingestion: it is quarantined with its reason so it can be retried. The
``ingest_`` jobs decode all landed responses; the ``append_`` steps process one batch of new ones.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marketlake.functions.documents import get_rejected_responses
from marketlake.operators import charts, interest, metadata
from marketlake.operators.watch_lists import filter_watched_coins
from marketlake.session import cached, run_concurrently
from marketlake.sources.lake import Quarantine
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.responses import ResponseZone


def ingest_metadata(responses: ResponseZone, raw: RawZone, rejects: Quarantine) -> None:
    """Overwrite the metadata file with the latest document for each watched coin."""
    watched_responses = filter_watched_coins(
        responses.read("meta"), responses.read("watch_lists")
    )
    with _cache_and_quarantine(
        "meta", metadata.parse_metadata(watched_responses), rejects
    ) as parsed:
        raw.write_meta(metadata.get_latest_metadata(parsed))


def ingest_prices(responses: ResponseZone, raw: RawZone, rejects: Quarantine) -> None:
    """Overwrite the price files for each coin and currency with its hourly history."""
    with _cache_and_quarantine(
        "chart", charts.decode_charts(responses.read("chart")), rejects
    ) as chunks:
        raw.write_prices(
            charts.build_revised_history(chunks),
            file_key=col("coin_id"),
            many_keys=True,
        )


def ingest_interest(responses: ResponseZone, raw: RawZone, rejects: Quarantine) -> None:
    """Overwrite the file for each coin, keyword and start date with its latest successful search."""
    searches = interest.parse_interest(responses.read("interest"))
    with _cache_and_quarantine("interest", searches, rejects) as parsed:
        raw.write_trends(interest.build_trend_file_rows(parsed))


def ingest_all(responses: ResponseZone, raw: RawZone, rejects: Quarantine) -> None:
    """Ingest metadata, then ingest prices and search interest concurrently."""
    ingest_metadata(responses, raw, rejects)
    jobs = [
        partial(job, responses, raw, rejects)
        for job in (ingest_prices, ingest_interest)
    ]
    run_concurrently(responses.root.spark, *jobs)


def cache_decoded(decoded: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache decoded responses for reuse across outputs, keeping ``body`` only for rejected rows."""
    return cached(
        decoded.withColumn("body", when(col("reason").isNotNull(), col("body")))
    )


def append_charts(chunks: DataFrame, raw: RawZone, rejects: Quarantine) -> None:
    """Write a batch of decoded charts as new price files, leaving earlier files unchanged."""
    run_concurrently(
        chunks.sparkSession,
        partial(rejects.add, "chart_responses", get_rejected_responses(chunks)),
        partial(
            raw.write_prices, charts.build_revised_history(chunks), _batch_key(chunks)
        ),
    )


def append_searches(parsed: DataFrame, raw: RawZone, rejects: Quarantine) -> None:
    """Write a batch of parsed searches as new interest files, leaving earlier files unchanged."""
    records = interest.to_long_format(
        interest.get_successful_searches(parsed), "request_id"
    )
    records = records.withColumn("file_key", _batch_key(parsed))
    run_concurrently(
        parsed.sparkSession,
        partial(rejects.add, "interest_responses", get_rejected_responses(parsed)),
        partial(raw.write_trends, records, many_keys=False),
    )


def _batch_key(responses: DataFrame) -> Column:
    """Build a file key from the batch's lowest request id, so only a rerun overwrites its files."""
    return lit(f"requests-{responses.agg(F.min('request_id')).first()[0]}")


@contextmanager
def _cache_and_quarantine(
    source: str, decoded: DataFrame, rejects: Quarantine
) -> Iterator[DataFrame]:
    with cache_decoded(decoded) as cached_responses:
        rejects.replace(f"{source}_responses", get_rejected_responses(cached_responses))
        yield cached_responses
