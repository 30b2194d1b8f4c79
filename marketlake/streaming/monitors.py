"""Streaming jobs that monitor the data quality and time coverage of price deliveries.

Each job stores its checkpoint and tables under ``folder`` and returns its current output table.
Results are independent of file arrival order and micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, zeroifnull

from marketlake import schemas
from marketlake.functions.parsing import any_null
from marketlake.operators import hourly, merge, star
from marketlake.operators.profiling import union_by_name
from marketlake.schemas import LONG, METRIC_KEY, STRING, TIMESTAMP
from marketlake.session import cached
from marketlake.sources.files import Folder, Scratch
from marketlake.sources.raw_zone import RawZone
from marketlake.streaming.runner import drain, source_options
from marketlake.streaming.state import VersionedTable, SeenRowStore

LATENESS_THRESHOLD = timedelta(hours=24)
SPAN_GAP_THRESHOLD = timedelta(hours=2)

DELIVERY = schemas.struct(
    landed_at=TIMESTAMP,
    row_count=LONG,
    incomplete_rows=LONG,
    new_rows=LONG,
    repeated_rows=LONG,
    late_rows=LONG,
)
SPAN = schemas.struct(
    coin_id=STRING, span_from=TIMESTAMP, span_to=TIMESTAMP, samples=LONG
)


def landing_quality(
    raw: RawZone, folder: Folder, max_files: int | None = None
) -> DataFrame:
    """Maintain a report of incomplete, new, duplicate and late row counts per delivery.

    A row counts as new in the earliest delivery that contains it. If that delivery is processed
    after a later one, the row is reattributed to it.
    """
    first_seen_schema = schemas.with_landed_at(schemas.COIN_METRICS).add(
        "credited_before", TIMESTAMP
    )
    seen_store = SeenRowStore(folder, "first_landings", first_seen_schema)
    report = VersionedTable(folder, "deliveries", DELIVERY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as batch_rows, Scratch(folder.spark, "batch") as scratch:
            first_seen = scratch.store(
                _find_first_seen_rows(
                    batch_rows, seen_store.around(batch_rows, batch_id)
                )
            )
            seen_store.record(batch_id, first_seen)
            report.update(
                batch_id,
                lambda previous: _update_delivery_report(
                    previous, batch_rows, first_seen
                ),
            )

    prices = star.parse_prices(
        raw.stream_prices(**source_options(max_files)), "landed_at"
    )
    drain(prices, folder / "checkpoint", process_batch)
    return report.read()


def _find_first_seen_rows(batch_rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return complete rows absent from earlier deliveries, with any previous attribution."""

    def get_first_landing(prices: DataFrame, output_column: str) -> DataFrame:
        return prices.groupBy(schemas.COIN_METRICS.names).agg(
            F.min("landed_at").alias(output_column)
        )

    previous_attributions = get_first_landing(existing_rows, "credited_before")
    return (
        get_first_landing(merge.drop_null_rows(batch_rows), "landed_at")
        .join(previous_attributions, schemas.COIN_METRICS.names, "left")
        .filter("credited_before IS NULL OR landed_at < credited_before")
    )


def _update_delivery_report(
    report: DataFrame, batch_rows: DataFrame, first_seen: DataFrame
) -> DataFrame:
    def build_deltas(delivery_column: str, delta: int) -> DataFrame:
        is_late = col("recorded_at") < col(delivery_column) - lit(LATENESS_THRESHOLD)
        return first_seen.filter(col(delivery_column).isNotNull()).select(
            col(delivery_column).alias("landed_at"),
            lit(delta).alias("new_rows"),
            when(is_late, delta).alias("late_rows"),
        )

    batch_counts = batch_rows.select(
        "landed_at",
        lit(1).alias("row_count"),
        any_null(schemas.COIN_METRICS.names).cast("int").alias("incomplete_rows"),
    )
    return (
        union_by_name(
            [
                report,
                batch_counts,
                build_deltas("landed_at", 1),
                build_deltas("credited_before", -1),
            ]
        )
        .groupBy("landed_at")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in DELIVERY.names[1:]])
        .withColumn("repeated_rows", expr("row_count - incomplete_rows - new_rows"))
    )


def coverage_spans(
    raw: RawZone, folder: Folder, max_files: int | None = None
) -> DataFrame:
    """Maintain each coin's contiguous spans of sample times. A late row can merge two spans."""
    seen_store = SeenRowStore(
        folder, "times", schemas.struct(coin_id=STRING, recorded_at=TIMESTAMP)
    )
    spans = VersionedTable(folder, "spans", SPAN)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with seen_store.recording_new(batch_id, batch) as sample_times:
            spans.update(
                batch_id,
                lambda previous: _extend_spans(previous, sample_times.filter("is_new")),
            )

    prices = star.parse_prices(raw.stream_prices(**source_options(max_files)))
    drain(
        merge.drop_null_rows(prices.select(METRIC_KEY)),
        folder / "checkpoint",
        process_batch,
    )
    return spans.read()


def _extend_spans(spans: DataFrame, new_times: DataFrame) -> DataFrame:
    """Merge new timestamps into their coins' spans, leaving other coins' spans unchanged.

    Timestamps in the same clock hour always share a span, so they are pre-aggregated by hour.
    """
    affected_coins = new_times.select("coin_id").distinct()
    hourly_spans = new_times.groupBy("coin_id", hourly.sample_hour()).agg(
        F.min("recorded_at").alias("span_from"),
        F.max("recorded_at").alias("span_to"),
        count("*").alias("samples"),
    )
    coin_window = Window.partitionBy("coin_id").orderBy("span_from")
    max_previous_end = F.max("span_to").over(
        coin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.join(affected_coins, "coin_id", "left_semi")
        .unionByName(hourly_spans.drop("hour"))
        .withColumn(
            "is_break", col("span_from") >= max_previous_end + lit(SPAN_GAP_THRESHOLD)
        )
        .withColumn("span_no", count_if("is_break").over(coin_window))
        .groupBy("coin_id", "span_no")
        .agg(
            F.min("span_from").alias("span_from"),
            F.max("span_to").alias("span_to"),
            F.sum("samples").alias("samples"),
        )
    )
    return spans.join(affected_coins, "coin_id", "left_anti").unionByName(
        merged.drop("span_no")
    )
