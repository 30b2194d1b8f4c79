"""Incremental loads into an existing lake.

New rows are detected by comparison with stored rows rather than by a high-water mark, because a new
coin arrives with its full history and gaps are backfilled late. This also makes every job idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake import schemas
from marketlake.functions.times import to_utc_date
from marketlake.operators import merge, metadata, quality, star
from marketlake.operators.profiling import union_by_name
from marketlake.schemas import MEASURES, METRIC_KEY
from marketlake.session import cached, run_concurrently, estimate_partition_count
from marketlake.sources.files import Scratch, materialize
from marketlake.sources.lake import Lake
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.tables import (
    DatePartitionedTable,
    prefilter_by_batch_keys,
    split_by_batch_keys,
)

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class Arrival:
    """A batch of parsed ``rows`` for a fact ``table``, with a rule to validate them against stored rows."""

    table: str
    rows: DataFrame
    rule: Callable[[DataFrame, DataFrame, merge.Materializer], merge.ValidationResult]

    @classmethod
    def of_prices(cls, raw_prices: DataFrame) -> "Arrival":
        """Create a price batch whose rule rejects all conflicting rows."""
        return cls(
            "coin_metrics",
            star.parse_prices(raw_prices),
            merge.validate_incoming_metrics,
        )

    @classmethod
    def of_landed_prices(cls, raw_prices: DataFrame) -> "Arrival":
        """Create a price batch whose rule keeps each sample's earliest version by ``landed_at``."""
        prices = star.parse_prices(raw_prices, "landed_at")
        return cls(
            "coin_metrics",
            prices,
            partial(merge.validate_incoming_metrics, first_wins=True),
        )

    @classmethod
    def of_trends(cls, raw_trends: DataFrame) -> "Arrival":
        """Create a batch from raw search-interest readings."""
        return cls(
            "trends", star.parse_trends(raw_trends), merge.validate_incoming_trends
        )

    def screen(
        self, lake: Lake | None, scratch: Scratch, strict: bool = False
    ) -> merge.ValidationResult:
        """Split the batch into accepted and rejected rows, comparing with ``lake`` if given.

        Quality checks cover the accepted rows plus all stored rows on the batch's dates. Exact
        duplicates among stored rows count once: they do not conflict, and would otherwise block
        an append-only load permanently.
        """
        with cached(self.rows) as parsed:
            # Small files produce many tiny partitions, each with a shuffle block for every task.
            incoming = parsed.coalesce(estimate_partition_count(parsed))
            stored = (
                lake.tables[self.table].read_touched(incoming)
                if lake
                else incoming.limit(0)
            )
            candidates = prefilter_by_batch_keys(incoming, stored) if lake else stored
            validation = self.rule(incoming, candidates, scratch.store)
            stored_and_accepted = stored, validation.accepted
            rejected, _ = run_concurrently(
                incoming.sparkSession,
                partial(scratch.store, validation.refused),
                partial(
                    quality.enforce_append_quality,
                    self.table,
                    *stored_and_accepted,
                    scratch.store,
                    strict
                ),
            )
        return merge.ValidationResult(validation.accepted, rejected)


def load_new_files(raw: RawZone, lake: Lake) -> None:
    """Run the daily load, appending new raw rows to both fact tables and the time dimension.

    Only unprocessed files are read, regardless of their rows' timestamps. Prices that conflict
    within a load are rejected; a later batch may resolve them.
    """
    folders = raw.own_prices, raw.trends
    price_files, trend_files = run_concurrently(
        lake.spark, *[partial(lake.ledger.pending, f) for f in folders]
    )
    batches = []
    if price_files.paths:
        batches.append(Arrival.of_prices(raw.read_prices(price_files.paths)))
    if trend_files.paths:
        batches.append(Arrival.of_trends(raw.read_trends(trend_files.paths)))
    if batches:
        append_new_rows(lake, *batches)
        lake.ledger.finish(price_files, trend_files)


def append_new_rows(lake: Lake, *batches: Arrival, extend_time: bool = True) -> None:
    """Append valid rows that are not yet in the lake, and quarantine rejected rows.

    Stored rows are never modified. All quality checks run before any write, on the new rows plus
    the stored rows for the same dates. The time dimension is written first, so an interrupted run
    never leaves orphaned fact rows.
    """
    lake.recover()
    with Scratch(lake.spark, "append") as scratch:
        results = run_concurrently(
            lake.spark, *[partial(batch.screen, lake, scratch) for batch in batches]
        )
        pre_append_tasks, append_tasks = [], []
        for batch, result in zip(batches, results):
            pre_append_tasks.append(
                partial(lake.quarantine.add, batch.table, result.refused)
            )
            append_tasks.append(
                partial(lake.tables[batch.table].append, result.accepted)
            )
        if extend_time:
            pre_append_tasks.append(
                partial(
                    extend_time_dimension,
                    lake,
                    *[result.accepted for result in results]
                )
            )
        run_concurrently(lake.spark, *pre_append_tasks)
        run_concurrently(lake.spark, *append_tasks)


def extend_time_dimension(lake: Lake, *new_facts: DataFrame) -> None:
    """Append fact timestamps that are missing from the time dimension."""
    timestamps = union_by_name(fact.select("recorded_at") for fact in new_facts)
    stored = prefilter_by_batch_keys(
        timestamps, lake.time.read_touched(timestamps), key="recorded_at"
    )
    lake.time.append(
        star.build_time_dimension(timestamps).join(stored, "recorded_at", "left_anti")
    )


def upsert_metrics(
    raw_prices: DataFrame, lake: Lake, extend_time: bool = True
) -> DataFrame:
    """Upsert the latest revision of each landed price sample.

    Only date partitions with changes are rewritten. Returns the changed rows with their ``outcome``.
    """
    lake.recover()
    table = lake.coin_metrics
    with cached(star.parse_prices(raw_prices, "landed_at")) as prices:
        stored = prefilter_by_batch_keys(prices, table.read_touched(prices))
        revisions = merge.get_latest_revisions(prices)
        changed = materialize(merge.changes(stored, revisions, METRIC_KEY, MEASURES))
        lake.quarantine.add(table.name, merge.incomplete(prices))
    dates = table.dates_of(changed)
    if dates:
        if extend_time:
            extend_time_dimension(lake, changed)
        _rewrite_date_partitions(table, dates, changed)
    return changed


def write_changed_metrics(lake: Lake, changed: DataFrame) -> None:
    """Rewrite date partitions that have updates, and append to those that have only inserts."""
    table = lake.coin_metrics
    dates = table.dates_of(merge.filter_updates(changed))
    if dates:
        is_rewritten = to_utc_date(col("recorded_at")).cast("string").isin(dates)
        _rewrite_date_partitions(table, dates, changed.filter(is_rewritten))
        changed = changed.filter(~is_rewritten)
    table.append(changed)


def _rewrite_date_partitions(
    table: DatePartitionedTable, dates: list[str], changed: DataFrame
) -> None:
    candidates, unaffected = split_by_batch_keys(
        merge.filter_updates(changed), table.read_dates(dates)
    )
    table.rewrite(
        merge.apply_changes(candidates, changed, METRIC_KEY).unionByName(unaffected)
    )


def upsert_coins(meta_responses: DataFrame, lake: Lake) -> DataFrame:
    """Upsert coins from their latest metadata. Coins without a valid document are left unchanged.

    Returns the changed rows with their ``outcome``.
    """
    lake.recover()
    key_column, *value_columns = schemas.COINS.names
    stored = lake.coins.read()
    incoming = star.clean_coins(
        metadata.get_latest_metadata(metadata.parse_metadata(meta_responses))
    )
    changed = materialize(merge.changes(stored, incoming, [key_column], value_columns))
    if not changed.isEmpty():
        lake.coins.rewrite(merge.apply_changes(stored, changed, [key_column]))
    return changed


def compact(
    lake: Lake, dates: Sequence[date] = (), target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact date partitions that have more files than their size requires.

    Limited to ``dates`` if given. Rows are unchanged, and a second compaction is a no-op.
    """
    lake.recover()
    tables = lake.coin_metrics, lake.trends, lake.time, lake.revisions
    run_concurrently(
        lake.spark, *[partial(table.compact, target_bytes, dates) for table in tables]
    )
