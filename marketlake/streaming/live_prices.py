"""Price tables updated incrementally from landing files.

Each job stores its checkpoint and tables under ``folder`` and returns its current output table.
Results are independent of file arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct

from marketlake import schemas
from marketlake.operators import hourly, merge, star
from marketlake.operators.joins import join_lookup
from marketlake.operators.price_interest import filter_by_keyword
from marketlake.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP
from marketlake.session import cached
from marketlake.sources.files import Folder
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.tables import DatePartitionedTable
from marketlake.streaming.runner import drain, source_options
from marketlake.streaming.state import BatchLog, VersionedTable, SeenRowStore

SAMPLE = schemas.struct(coin_id=STRING, recorded_at=TIMESTAMP, price=DOUBLE)
SAMPLE_OR_READING = schemas.struct(
    coin_id=STRING, recorded_at=TIMESTAMP, price=DOUBLE, keyword=STRING, trend_value=INT
)
BAR = schemas.struct(
    coin_id=STRING,
    hour_start=TIMESTAMP,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    samples=LONG,
)
PAIR = schemas.struct(
    coin_id=STRING,
    price_at=TIMESTAMP,
    price=DOUBLE,
    keyword=STRING,
    trend_at=TIMESTAMP,
    trend_value=INT,
)


def _read_sample_stream(
    raw: RawZone, max_files: int | None, *extra_columns: str
) -> DataFrame:
    """Stream the landed rows that have a coin ID, a timestamp and a valid price."""
    prices = star.parse_prices(
        raw.stream_prices(**source_options(max_files)), *extra_columns
    )
    return merge.drop_null_rows(
        hourly.priced(prices).select(*SAMPLE.names, *extra_columns)
    )


def latest_prices(
    raw: RawZone, folder: Folder, max_files: int | None = None
) -> DataFrame:
    """Upsert each coin's latest sample, breaking ties by latest landing time, then highest price.

    The state is one row per coin, so this uses Spark's built-in streaming aggregation.
    """
    table = VersionedTable(folder, "latest_prices", schemas.with_landed_at(SAMPLE))
    latest_sample = F.max(struct("recorded_at", "landed_at", "price")).alias("newest")
    updates = (
        _read_sample_stream(raw, max_files, "landed_at")
        .groupBy("coin_id")
        .agg(latest_sample)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as changes:
            # Spark only commits state for partitions that are fully consumed.
            changes.count()
            table.update(
                batch_id,
                lambda previous: merge.apply_changes(previous, changes, ["coin_id"]),
            )

    drain(
        updates.select("coin_id", "newest.*"),
        folder / "checkpoint",
        process_batch,
        "update",
    )
    return table.read()


def hourly_bars(
    raw: RawZone, folder: Folder, max_files: int | None = None
) -> DataFrame:
    """Maintain an OHLC bar per coin and hour, partitioned by date.

    Each batch recomputes only the affected bars and rewrites only their date partitions.
    """
    seen_store = SeenRowStore(folder, "samples", SAMPLE)
    bars = DatePartitionedTable(folder, "bars", BAR, time="hour_start")
    bars.recover()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with seen_store.recording_new(batch_id, batch) as samples, cached(
            _recompute_updated_bars(samples)
        ) as updates:
            existing_bars = bars.read_touched(updates)
            bars.rewrite(
                merge.apply_changes(existing_bars, updates, ["coin_id", "hour_start"])
            )

    drain(_read_sample_stream(raw, max_files), folder / "checkpoint", process_batch)
    return bars.read()


def _recompute_updated_bars(samples: DataFrame) -> DataFrame:
    """Compute OHLC bars for the coin-hours that contain a new sample."""
    tick = struct("recorded_at", "price")
    return (
        samples.groupBy("coin_id", hourly.sample_hour())
        .agg(
            F.min(tick)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(tick)["price"].alias("close_price"),
            count("*").alias("samples"),
            bool_or("is_new").alias("has_changed"),
        )
        .filter("has_changed")
        .withColumn("hour_start", hourly.hour_start())
    )


def price_interest_pairs(
    raw: RawZone, folder: Folder, max_files: int | None = None
) -> DataFrame:
    """Join prices to 'token' readings on coin and hour, regardless of arrival order.

    Each pair is written exactly once, by the batch in which its second row arrives.
    """
    seen_store = SeenRowStore(folder, "samples_and_readings", SAMPLE_OR_READING)
    pair_log = BatchLog(folder, "pairs", PAIR)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with seen_store.recording_new(batch_id, batch) as observations:
            pair_log.write(batch_id, _join_new_pairs(observations))

    trends = star.parse_trends(raw.stream_trends(**source_options(max_files)))
    readings = merge.drop_null_rows(filter_by_keyword(trends))
    combined_stream = _read_sample_stream(raw, max_files).unionByName(
        readings, allowMissingColumns=True
    )
    drain(combined_stream, folder / "checkpoint", process_batch)
    return pair_log.read()


def _join_new_pairs(observations: DataFrame) -> DataFrame:
    """Join samples to readings incrementally, computing only pairs with at least one new row.

    Existing rows are prefiltered to the coin-hours that contain a new row.
    """
    join_keys = ["coin_id", "hour"]
    is_new = col("is_new")
    observations = observations.select("*", hourly.sample_hour())
    new_rows = observations.filter(is_new)
    existing_rows = join_lookup(
        observations.filter(~is_new),
        new_rows.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )

    def join_pairs(samples: DataFrame, readings: DataFrame) -> DataFrame:
        recorded_at = col("recorded_at")
        prices = samples.select(*join_keys, recorded_at.alias("price_at"), "price")
        scores = readings.select(
            *join_keys, recorded_at.alias("trend_at"), "keyword", "trend_value"
        )
        return merge.drop_null_rows(prices).join(
            merge.drop_null_rows(scores), join_keys
        )

    return join_pairs(new_rows, new_rows.unionByName(existing_rows)).union(
        join_pairs(existing_rows, new_rows)
    )
