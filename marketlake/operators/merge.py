"""Validate, deduplicate and upsert incoming rows against the rows already stored.

Versions of a key are compared with aggregates instead of windows. Duplicates and revisions are
reduced incrementally, so they never have to fit in a single task's memory.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from marketlake import schemas
from marketlake.functions.parsing import any_null
from marketlake.functions.stats import varies
from marketlake.schemas import MEASURES, METRIC_KEY, TREND_KEY
from marketlake.session import estimate_partition_count
from marketlake.sources.tables import prefilter_by_batch_keys

INCOMPLETE = "incomplete"
CONTRADICTS_STORED = "contradicts_stored_row"
CONTRADICTS_INCOMING = "contradicts_incoming_row"

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ValidationResult:
    """Distinct incoming rows not yet in the lake, split into ``accepted`` and ``refused``.

    Each ``refused`` row has a ``reason``. Both DataFrames read from results that the validation
    function materialized with its ``store`` argument, so appending one doesn't change the other.
    """

    accepted: DataFrame
    refused: DataFrame


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows containing a null. Unlike ``dropna``, this keeps NaN, which is valid here."""
    return df.filter(~any_null(df.columns))


def incomplete(df: DataFrame) -> DataFrame:
    """Return rows containing a null, with ``reason`` set to :data:`INCOMPLETE`."""
    return df.filter(any_null(df.columns)).withColumn("reason", lit(INCOMPLETE))


def validate_incoming_metrics(
    prices: DataFrame,
    stored: DataFrame,
    store: Materializer,
    first_wins: bool = False,
    key: list[str] = METRIC_KEY,
) -> ValidationResult:
    """Validate parsed price rows against the stored rows. ``prices`` should be cached.

    By default, incoming rows that conflict with each other are all rejected. A stream can't wait
    for later conflicts, so ``first_wins`` accepts the earliest ``landed_at``, breaking ties by the
    lowest values. That result doesn't depend on how the input is split into batches.
    """
    classified = store(_classify_keys(drop_null_rows(prices), stored, first_wins, key))
    accepted = classified.filter("winner IS NOT NULL").select(
        *METRIC_KEY, "currency", "winner.*"
    )
    reason = when(isnull("known"), CONTRADICTS_INCOMING).otherwise(CONTRADICTS_STORED)
    conflicts = classified.filter("is_disputed").select(
        *key, coalesce("known", "winner").alias("standing"), reason.alias("reason")
    )
    incoming = prices.select(schemas.COIN_METRICS.names)
    rejected = (
        prefilter_by_batch_keys(conflicts, drop_null_rows(incoming))
        .join(conflicts, key)
        .filter(~struct(*MEASURES).eqNullSafe(col("standing")))
        .drop("standing")
    )
    return ValidationResult(
        accepted, rejected.unionByName(incomplete(incoming)).distinct()
    )


def _classify_keys(
    prices: DataFrame, stored: DataFrame, first_wins: bool, key: list[str]
) -> DataFrame:
    """Return new or conflicting keys with stored (``known``) or accepted (``winner``) values."""
    measures = struct(*MEASURES)
    incoming_values = col("offered")
    stored_values = F.max("known")
    if first_wins:
        selected_values = min_by(incoming_values, struct("landed_at", incoming_values))
    else:
        selected_values = when(~varies(incoming_values), F.min(incoming_values))
    return (
        prices.withColumn("offered", measures)
        .unionByName(
            stored.select(*key, measures.alias("known")), allowMissingColumns=True
        )
        .groupBy(key)
        .agg(
            *([] if "currency" in key else [F.max("currency").alias("currency")]),
            stored_values.alias("known"),
            when(stored_values.isNull(), selected_values).alias("winner"),
            (varies(incoming_values) | (F.min(incoming_values) != stored_values)).alias(
                "is_disputed"
            ),
        )
        .filter("winner IS NOT NULL OR is_disputed")
    )


def validate_incoming_trends(
    readings: DataFrame, stored: DataFrame, store: Materializer
) -> ValidationResult:
    """Validate parsed readings. Different scores for the same hour are kept as separate rows."""
    new_rows = store(find_new_rows(readings, stored))
    return ValidationResult(drop_null_rows(new_rows), incomplete(new_rows))


def find_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return distinct rows not in ``stored`` (null-safe), like ``subtract`` but in one shuffle."""
    combined = incoming.unionByName(
        stored.withColumn("is_stored", lit(True)), allowMissingColumns=True
    )
    return (
        combined.repartition(estimate_partition_count(combined), *incoming.columns)
        .groupBy(incoming.columns)
        .agg(count("is_stored").alias("stored_copies"))
        .filter("stored_copies = 0")
        .drop("stored_copies")
    )


def flag_conflicts(readings: DataFrame, trends: DataFrame) -> DataFrame:
    """Add a ``conflicting`` flag, true if ``trends`` has multiple scores for the reading's key."""
    num_partitions = estimate_partition_count(trends)
    readings, trends = (
        df.repartition(num_partitions, *TREND_KEY) for df in (readings, trends)
    )
    conflict_flags = trends.groupBy(TREND_KEY).agg(
        varies(col("trend_value")).alias("conflicting")
    )
    flagged = readings.join(
        conflict_flags.filter("conflicting").hint("merge"), TREND_KEY, "left"
    )
    return flagged.fillna({"conflicting": False})


def get_latest_revisions(prices: DataFrame) -> DataFrame:
    """Return the last-landed complete row per coin and time, breaking ties by highest values."""
    latest = F.max(struct("landed_at", *MEASURES, "currency")).alias("latest")
    revisions = drop_null_rows(prices).groupBy(METRIC_KEY).agg(latest)
    return revisions.select(*METRIC_KEY, "latest.*").select(schemas.COIN_METRICS.names)


def get_latest_samples(samples: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one complete sample per coin and time, by highest ``request_id``, then highest values.

    Samples superseded by a later request in ``revisions`` are dropped, so arrival order is irrelevant.
    """
    latest = F.max(struct("request_id", *MEASURES, "currency")).alias("latest")
    latest_incoming = drop_null_rows(samples).groupBy(METRIC_KEY).agg(latest)
    latest_stored = revisions.groupBy(METRIC_KEY).agg(
        F.max("request_id").alias("known")
    )
    return (
        latest_incoming.join(latest_stored, METRIC_KEY, "left")
        .filter("known IS NULL OR latest.request_id >= known")
        .select(*METRIC_KEY, "latest.*")
    )


def changes(
    stored: DataFrame, incoming: DataFrame, key: list[str], update_columns: list[str]
) -> DataFrame:
    """Return the incoming rows that would change the table, with ``outcome`` inserted or updated.

    An update overwrites ``update_columns``, even with nulls, and keeps the other stored columns.
    """
    preserved_columns = [
        name for name in stored.columns if name not in key + update_columns
    ]
    existing = stored.select(
        *key, struct(*update_columns, *preserved_columns).alias("known")
    )
    stored_values = struct(*[col("known")[name].alias(name) for name in update_columns])
    is_new = col("known").isNull()
    return (
        incoming.join(existing, key, "left")
        .filter(is_new | (struct(*update_columns) != stored_values))
        .withColumns(
            {name: coalesce(col("known")[name], name) for name in preserved_columns}
        )
        .select(
            *stored.columns,
            when(is_new, "inserted").otherwise("updated").alias("outcome"),
        )
    )


def filter_updates(changed: DataFrame) -> DataFrame:
    """Filter the output of :func:`changes` to updates of stored rows."""
    return changed.filter(col("outcome") == "updated")


def apply_changes(stored: DataFrame, changed: DataFrame, key: list[str]) -> DataFrame:
    """Upsert the changed rows into the stored rows by ``key``."""
    return stored.join(changed, key, "left_anti").unionByName(
        changed.select(stored.columns)
    )


def with_merge_outcome(
    merged: DataFrame, changed: DataFrame, key: list[str]
) -> DataFrame:
    """Add an ``outcome`` to every row of a merged table: inserted, updated or unchanged."""
    outcomes = changed.select(*key, "outcome")
    return merged.join(outcomes, key, "left").fillna({"outcome": "unchanged"})
