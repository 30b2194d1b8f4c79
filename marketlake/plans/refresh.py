"""Scheduled end-to-end refresh: load new responses through the raw zone into the lake.

Each price comes from the latest request that returned it, regardless of arrival order. Every step is
idempotent and responses are marked as processed only at the end, so an interrupted run can be retried.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.functions.parsing import empty_to_null
from marketlake.operators import charts, interest, merge, quality
from marketlake.plans import ingest
from marketlake.plans.incremental import (
    Arrival,
    extend_time_dimension,
    write_changed_metrics,
)
from marketlake.schemas import MEASURES, METRIC_KEY
from marketlake.session import run_concurrently
from marketlake.sources.files import Scratch
from marketlake.sources.lake import Lake
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.responses import ResponseZone
from marketlake.sources.tables import prefilter_by_batch_keys, split_by_batch_keys


def refresh_lake(responses: ResponseZone, raw: RawZone, lake: Lake) -> None:
    """Decode unprocessed chart and search responses and merge them into the lake.

    All currencies are written to the raw zone, but only ``raw.currency`` is loaded into the lake.
    Quality checks on both fact tables run before the lake is updated, and date partitions without
    changes are not rewritten.
    """
    lake.recover()
    folders = responses.root / "chart", responses.root / "interest"
    listing_tasks = [partial(lake.ledger.pending, folder) for folder in folders]
    chart_files, search_files = run_concurrently(lake.spark, *listing_tasks)
    if not chart_files.paths and not search_files.paths:
        return
    chart_responses = responses.read("chart", chart_files.paths)
    search_responses = responses.read("interest", search_files.paths)
    with (
        Scratch(lake.spark, "refresh") as scratch,
        ingest.cache_decoded(charts.decode_charts(chart_responses)) as chunks,
        ingest.cache_decoded(interest.parse_interest(search_responses)) as searches,
    ):
        samples = _extract_price_samples(chunks, raw.currency)
        (latest_samples, changed), trends_result, *_ = run_concurrently(
            lake.spark,
            partial(_prepare_metric_upsert, samples, lake, scratch),
            partial(_extract_readings(searches).screen, lake, scratch),
            partial(ingest.append_charts, chunks, raw, lake.quarantine),
            partial(ingest.append_searches, searches, raw, lake.quarantine),
        )
        run_concurrently(
            lake.spark,
            partial(lake.quarantine.add, "coin_metrics", merge.incomplete(samples)),
            partial(lake.quarantine.add, "trends", trends_result.refused),
            partial(lake.revisions.append, latest_samples),
            partial(extend_time_dimension, lake, changed, trends_result.accepted),
        )
        run_concurrently(
            lake.spark,
            partial(write_changed_metrics, lake, changed),
            partial(lake.trends.append, trends_result.accepted),
        )
    lake.ledger.finish(chart_files, search_files)


def _extract_price_samples(chunks: DataFrame, currency: str) -> DataFrame:
    """Return the hourly samples for ``currency`` as price fact rows, with their ``request_id``."""
    samples = charts.explode_chunk_samples(
        chunks.filter(charts.is_history_chunk() & (col("currency") == currency))
    )
    normalized = samples.withColumn("coin_id", empty_to_null(col("coin_id")))
    return normalized.withColumnRenamed("date", "recorded_at")


def _extract_readings(searches: DataFrame) -> Arrival:
    records = interest.to_long_format(
        interest.get_successful_searches(searches), "request_id"
    )
    return Arrival.of_trends(records.withColumn("date", col("date").cast("string")))


def _prepare_metric_upsert(
    samples: DataFrame, lake: Lake, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the latest samples by key and the resulting inserts and updates, after quality checks."""
    dates = lake.coin_metrics.dates_of(samples)
    latest_samples = scratch.store(
        merge.get_latest_samples(samples, lake.revisions.read_dates(dates))
    )
    stored = lake.coin_metrics.read_dates(dates)
    match_candidates = prefilter_by_batch_keys(latest_samples, stored).distinct()
    changed = scratch.store(
        merge.changes(match_candidates, latest_samples, METRIC_KEY, MEASURES)
    )
    updates = merge.filter_updates(changed)
    update_candidates, unaffected = split_by_batch_keys(updates, stored)
    unchanged = update_candidates.join(updates, METRIC_KEY, "left_anti").unionByName(
        unaffected
    )
    quality.enforce_append_quality(
        "coin_metrics", unchanged, changed.drop("outcome"), scratch.store
    )
    return latest_samples, changed
