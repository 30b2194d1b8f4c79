"""Parse market charts. Each response is a chunk of history: three lists of ``[time, value]`` pairs.

Each chunk is decoded and aligned within its row, so converting bodies to samples needs no shuffle.
"""

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    get,
    inline,
    isnan,
    isnull,
    lit,
    lower,
    map_from_arrays,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    transform,
    when,
)

from marketlake import schemas
from marketlake.functions.documents import let, with_parsed_document, with_struct_fields
from marketlake.functions.parsing import any_null
from marketlake.functions.stats import varies
from marketlake.functions.times import from_epoch_millis
from marketlake.operators.joins import join_lookup
from marketlake.schemas import MEASURES, METRIC_KEY

SERIES_KEYS = ["coin_id", "currency"]
TIME_OUT_OF_RANGE = "time_out_of_range"

_DAY_MILLIS = timedelta(days=1) // timedelta(milliseconds=1)
# Maximum timestamp offset from the epoch, minus a year of headroom for planning the next request.
_MAX_MILLIS = 2**63 // 1000 - 366 * _DAY_MILLIS
_SAMPLES_SCHEMA = (
    "array<struct<millis: bigint, price: double, market_cap: double, volume: double>>"
)


def parse_charts(responses: DataFrame) -> DataFrame:
    """Parse each response into ``document``, and set ``reason`` if it has no price list."""
    has_prices = col("document.prices").isNotNull()
    return with_parsed_document(responses, schemas.CHART_BODY, has_prices, "no_prices")


def chart_status() -> Column:
    """Return ``error`` if a parsed chart's price list is null, ``empty`` if empty, else ``ok``."""
    num_prices = array_size("document.prices")
    return when(num_prices > 0, "ok").when(num_prices == 0, "empty").otherwise("error")


def _extract_points(name: str) -> Column:
    """Convert a chart list to ``(millis, value)`` structs, dropping null or out-of-range times."""

    def to_point(pair: Column) -> Column:
        millis = get(pair, 0).try_cast("long")
        return struct(millis.alias("millis"), get(pair, 1).alias("value"))

    pairs = coalesce(col("document")[name], array())
    return F.filter(
        transform(pairs, to_point), lambda p: _is_in_timestamp_range(p["millis"])
    )


def _is_in_timestamp_range(millis: Column) -> Column:
    return millis.between(-_MAX_MILLIS, _MAX_MILLIS)


def explode_chart_points(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed charts to one row per unaligned point: its ``measure``, time and value."""
    measure_structs = [
        struct(lit(measure).alias("measure"), _extract_points(name).alias("points"))
        for measure, name in zip(MEASURES, schemas.CHART_BODY.names)
    ]
    measures_df = parsed_df.select(
        "request_id", *SERIES_KEYS, inline(array(*measure_structs))
    )
    return measures_df.select("*", inline("points")).select(
        "request_id",
        "coin_id",
        lower("currency").alias("currency"),
        "measure",
        from_epoch_millis(col("millis")).alias("date"),
        "value",
    )


def align_charts(parsed_df: DataFrame) -> DataFrame:
    """Convert parsed charts to chunks: ``status``, aligned ``samples``, time range and ``cadence``.

    The provider silently downsamples long ranges to daily data, so the cadence is inferred from the
    gap between the two earliest samples: ``hourly`` under 24 hours, else ``daily``, or ``single``
    for one sample. Chunks that aren't ``ok`` have no samples. The currency is lowercased.

    Points that would overflow a timestamp (about 292,000 years from 1970) are dropped. The chunk
    keeps its other samples and gets :data:`TIME_OUT_OF_RANGE` as ``reason`` for ingests to report.
    """
    lists = array(*[col("document")[name] for name in schemas.CHART_BODY.names])
    has_overflow = exists(
        lists, lambda pairs: exists(pairs, lambda p: ~_is_in_timestamp_range(get(p, 0)))
    )
    chunks = parsed_df.withColumns(
        {
            "currency": lower("currency"),
            "status": chart_status(),
            "reason": coalesce("reason", when(has_overflow, TIME_OUT_OF_RANGE)),
        }
    )
    return with_struct_fields(chunks, _build_chunk_fields()).drop("document")


def decode_charts(responses: DataFrame) -> DataFrame:
    """Decode responses into chunks with :func:`parse_charts` and :func:`align_charts`."""
    return align_charts(parse_charts(responses))


@cache
def _build_chunk_fields() -> Column:
    """Build the struct of chunk fields. Cached because building it takes thousands of JVM calls."""
    lists = struct(
        *[_extract_points(name).alias(name) for name in schemas.CHART_BODY.names]
    )
    aligned_samples = when(col("status") == "ok", let(lists, _align_by_timestamp))
    return let(
        coalesce(aligned_samples, array().cast(_SAMPLES_SCHEMA)), _summarize_samples
    )


def _align_by_timestamp(lists: Column) -> Column:
    """Align the three lists by timestamp, zipping them in the common case of identical times."""
    prices, caps, volumes = (lists[name] for name in schemas.CHART_BODY.names)
    is_aligned = (prices["millis"] == caps["millis"]) & (
        prices["millis"] == volumes["millis"]
    )
    zipped = arrays_zip(
        prices["millis"], prices["value"], caps["value"], volumes["value"]
    )

    def build_sample(_key: Column, pair: Column, volume: Column) -> Column:
        points = pair["price"], pair["cap"], volume
        millis = coalesce(*[point["millis"] for point in points])
        return struct(
            millis, *[p["value"].alias(name) for p, name in zip(points, MEASURES)]
        )

    pairs = map_zip_with(
        _key_by_occurrence(prices),
        _key_by_occurrence(caps),
        lambda _key, price, cap: struct(price.alias("price"), cap.alias("cap")),
    )
    joined = map_values(map_zip_with(pairs, _key_by_occurrence(volumes), build_sample))
    return when(is_aligned, zipped.cast(_SAMPLES_SCHEMA)).otherwise(
        joined.cast(_SAMPLES_SCHEMA)
    )


def _key_by_occurrence(points: Column) -> Column:
    """Build a map of points keyed by timestamp and occurrence index within that timestamp.

    Conflicting values for one timestamp remain separate samples, so they reach the quality checks.
    """

    def add_index(point: Column, index: Column) -> Column:
        return struct(
            point["millis"].alias("millis"), index, point["value"].alias("value")
        )

    def build_keys(timestamps: Column) -> Column:
        def build_key(millis: Column, index: Column) -> Column:
            occurrence = index + 1 - array_position(timestamps, millis)
            return concat_ws(
                ":", millis, when(get(timestamps, index - 1) == millis, occurrence)
            )

        return transform(timestamps, build_key)

    sorted_points = sort_array(transform(points, add_index))
    return let(
        sorted_points,
        lambda entries: map_from_arrays(let(entries["millis"], build_keys), entries),
    )


def _summarize_samples(samples: Column) -> Column:
    def infer_cadence(timestamps: Column) -> Column:
        first_gap = get(timestamps, 1) - get(timestamps, 0)
        return (
            when(first_gap < _DAY_MILLIS, "hourly")
            .when(first_gap >= _DAY_MILLIS, "daily")
            .when(array_size(timestamps) == 1, "single")
        )

    return struct(
        samples.alias("samples"),
        from_epoch_millis(array_min(samples["millis"])).alias("first_at"),
        from_epoch_millis(array_max(samples["millis"])).alias("last_at"),
        let(sort_array(samples["millis"]), infer_cadence).alias("cadence"),
    )


def is_history_chunk() -> Column:
    """Return whether a chunk belongs in the hourly history."""
    return col("cadence").isin("hourly", "single")


def explode_chunk_samples(chunks: DataFrame) -> DataFrame:
    """Explode chunks to one row per aligned sample, with its timestamp in ``date``."""
    return chunks.select("request_id", *SERIES_KEYS, inline("samples")).select(
        "request_id",
        *SERIES_KEYS,
        from_epoch_millis(col("millis")).alias("date"),
        *MEASURES,
    )


def build_hourly_history(chunks: DataFrame) -> DataFrame:
    """Return the samples of non-daily chunks. Overlaps are deduplicated when the lake is built."""
    return explode_chunk_samples(chunks.filter(is_history_chunk())).drop("request_id")


def build_revised_history(chunks: DataFrame) -> DataFrame:
    """Return the :func:`build_hourly_history` samples with an ``is_superseded`` flag.

    A sample is superseded if a later request returned different values. Only complete samples are
    compared. ``chunks`` is read twice and should be cached.
    """
    samples = explode_chunk_samples(chunks.filter(is_history_chunk()))
    keys = [*SERIES_KEYS, "date"]
    values = struct(*MEASURES)
    is_complete = ~any_null(MEASURES)
    latest = F.max(struct("request_id", values.alias("values")))
    revisions = (
        samples.filter(is_complete)
        .groupBy(keys)
        .agg(when(varies(values), latest).alias("latest"))
        .filter("latest IS NOT NULL")
    )
    is_older = col("request_id") < col("latest.request_id")
    is_superseded = (
        is_complete & is_older & (values != col("latest.values"))
    ).eqNullSafe(True)
    joined_df = join_lookup(samples, revisions, keys, "left")
    return joined_df.select(*keys, *MEASURES, is_superseded.alias("is_superseded"))


def chunk_summary(chunks: DataFrame) -> DataFrame:
    """Summarize each chunk's status, time range, cadence and total and incomplete sample counts."""
    incomplete_samples = F.filter(
        "samples",
        lambda sample: isnull(
            sample["price"] + sample["market_cap"] + sample["volume"]
        ),
    )
    return chunks.select(
        "request_id",
        *SERIES_KEYS,
        "status",
        array_size("samples").cast("long").alias("samples"),
        array_size(incomplete_samples).cast("long").alias("incomplete_samples"),
        "first_at",
        "last_at",
        coalesce("cadence", when(col("status") == "ok", "daily")).alias("cadence"),
    )


def reconcile_with_lake(
    responses: DataFrame, metrics: DataFrame, currency: str = schemas.DEFAULT_CURRENCY
) -> DataFrame:
    """Count each coin's fetched timestamps whose price is new, unchanged or changed in a reload."""
    chunks = decode_charts(responses.filter(lower("currency") == currency))
    fetched_df = (
        build_hourly_history(chunks)
        .filter(col("price").isNotNull())
        .groupBy("coin_id", col("date").alias("recorded_at"))
        .agg(F.min("price").alias("lowest"), F.max("price").alias("highest"))
    )
    stored_price = col("price")
    is_unchanged = (
        (col("lowest") == stored_price)
        & (col("highest") == stored_price)
        & ~isnan(stored_price)
    )
    return (
        fetched_df.join(metrics, METRIC_KEY, "left")
        .groupBy("coin_id")
        .agg(
            count("*").alias("fetched_times"),
            count_if(stored_price.isNull()).alias("new_times"),
            count_if(is_unchanged).alias("equal_times"),
            count_if(~is_unchanged).alias("changed_times"),
        )
    )
