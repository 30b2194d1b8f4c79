"""Parse search-interest responses: arrays of records with a score field named after the keyword."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    exists,
    inline,
    lag,
    lit,
    map_contains_key,
    max_by,
    posexplode,
    product,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from marketlake import schemas
from marketlake.functions.documents import (
    decode_json,
    with_parsed_document,
    with_struct_fields,
)
from marketlake.functions.keywords import file_key
from marketlake.functions.parsing import parse_double, parse_int, parse_timestamp
from marketlake.functions.stats import is_finite
from marketlake.operators.ordered import (
    BLOCK,
    with_running_aggregates,
    with_range_blocks,
    with_bounded_window_columns,
)
from marketlake.sources.files import materialize

SERIES_KEYS = ["coin_id", "keyword"]
_WINDOW_KEYS = [*SERIES_KEYS, "range_from"]


def parse_interest(responses: DataFrame) -> DataFrame:
    """Add the parsed ``document``, and a rejection ``reason`` if no record has date and keyword."""

    def has_required_fields(record: Column) -> Column:
        return map_contains_key(record, "date") & map_contains_key(
            record, col("keyword")
        )

    is_valid = exists("document", has_required_fields)
    return with_parsed_document(
        responses, schemas.INTEREST_BODY, is_valid, "no_keyword"
    )


def get_successful_searches(parsed: DataFrame) -> DataFrame:
    """Return the valid responses with their ``file_key`` and ``(date, score)`` ``records``."""

    def extract_date_and_score(record: Column) -> Column:
        score = try_element_at(record, col("keyword"))
        return struct(record["date"].alias("date"), score.alias("score"))

    return parsed.filter(col("reason").isNull()).select(
        "request_id",
        *SERIES_KEYS,
        "range_from",
        file_key(col("coin_id"), col("keyword"), col("range_from")).alias("file_key"),
        transform("document", extract_date_and_score).alias("records"),
    )


def to_long_format(searches: DataFrame, key: str) -> DataFrame:
    """Explode searches into one row per record, with ``key`` followed by the trend file columns."""
    return searches.select(
        key, *SERIES_KEYS, posexplode("records").alias("row_index", "r")
    ).select(
        key,
        "row_index",
        parse_timestamp(col("r.date")).alias("date"),
        col("r.score").alias("keyword_interest"),
        "keyword",
        "coin_id",
    )


def cast_trend_records(raw_records: DataFrame) -> DataFrame:
    """Cast trend file rows to match :func:`to_long_format`. CSV reads an empty id as null."""
    typed_columns = {
        "row_index": parse_int(col("row_index")),
        "date": parse_timestamp(col("date")),
    }
    return raw_records.withColumns(typed_columns).fillna("", SERIES_KEYS)


def build_trend_file_rows(parsed: DataFrame) -> DataFrame:
    """Build the rows for each ``file_key``, keeping only the latest of any repeated searches."""
    latest = max_by(struct(*SERIES_KEYS, "records"), "request_id").alias("latest")
    searches = get_successful_searches(parsed).groupBy("file_key").agg(latest)
    return to_long_format(searches.select("file_key", "latest.*"), "file_key")


def running_total(parsed: DataFrame) -> DataFrame:
    """Return each request's collected row count and the running total in request order."""
    row_count = when(col("reason").isNull(), array_size("document")).otherwise(0)
    requests = parsed.select(
        "request_id", *SERIES_KEYS, row_count.cast("long").alias("rows_collected")
    )
    requests = with_range_blocks(requests, ["request_id"])
    totals = with_running_aggregates(
        requests, [], ["request_id"], F.sum, running_total=col("rows_collected")
    )
    return totals.drop(BLOCK)


def stitch_windows(responses: DataFrame) -> DataFrame:
    """Rescale each keyword's independently normalized responses into one comparable series.

    Each response is normalized to its own peak of 100. If it overlaps the previous response, it is
    rescaled by the ratio of their score sums over the overlap. If there is no overlap, or a sum
    isn't positive, a new ``segment`` starts; values are comparable only within a segment. Duplicate
    hours are taken from the earliest response. Scores must be JSON numbers, not quoted strings.
    """
    overlap_window = Window.partitionBy(*SERIES_KEYS, "recorded_at").orderBy(
        "range_from"
    )
    previous_overlap_start = lag("range_from").over(overlap_window)
    overlaps_previous = previous_overlap_start == col("previous_from")
    readings = (
        _get_latest_windows(responses)
        .select(*_WINDOW_KEYS, BLOCK, "previous_from", inline("readings"))
        .repartition(*SERIES_KEYS, "recorded_at")
        .groupBy(*_WINDOW_KEYS, BLOCK, "previous_from", "recorded_at")
        .agg(avg("score").alias("score"))
        .withColumn("is_first", previous_overlap_start.isNull())
        .withColumn(
            "score_before", when(overlaps_previous, lag("score").over(overlap_window))
        )
    )
    readings = materialize(readings.drop("previous_from"))
    interest = (col("score") * col("factor")).alias("interest")
    with_factors = readings.filter("is_first").join(
        _compute_scale_factors(readings), _WINDOW_KEYS
    )
    return with_factors.select(*SERIES_KEYS, "recorded_at", "segment", interest)


def _get_latest_windows(responses: DataFrame) -> DataFrame:
    """Return the latest numeric ``readings`` per series and range start, with the prior start."""

    def parse_reading(record: Column) -> Column:
        recorded_at = parse_timestamp(record["date"].try_cast("string"))
        score = parse_double(to_json(try_element_at(record, col("keyword"))))
        return struct(recorded_at.alias("recorded_at"), score.alias("score"))

    records = decode_json(col("body"), schemas.TYPED_INTEREST_BODY)["document"]
    readings = F.filter(
        transform(records, parse_reading),
        lambda r: r["recorded_at"].isNotNull() & is_finite(r["score"]),
    )
    windows = (
        with_struct_fields(responses, struct(readings.alias("readings")))
        .filter(array_size("readings") > 0)
        .groupBy(_WINDOW_KEYS)
        .agg(max_by("readings", "request_id").alias("readings"))
    )

    def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {"previous_from": lag("range_from").over(window_spec)}

    return with_bounded_window_columns(
        with_range_blocks(windows, _WINDOW_KEYS),
        SERIES_KEYS,
        ["range_from"],
        1,
        build_lag_columns,
    )


def _compute_scale_factors(readings: DataFrame) -> DataFrame:
    """Compute each window's ``segment`` and scale ``factor`` relative to the segment's start."""
    previous_sum = F.sum("score_before")
    current_sum = F.sum(when(col("score_before").isNotNull(), col("score")))
    ratios = readings.groupBy(*_WINDOW_KEYS, BLOCK).agg(
        when((previous_sum > 0) & (current_sum > 0), previous_sum / current_sum).alias(
            "ratio"
        )
    )
    ratio, order_by = col("ratio"), ["range_from"]
    segments = with_running_aggregates(
        ratios, SERIES_KEYS, order_by, F.sum, segment=ratio.isNull().cast("int")
    )
    factors = with_running_aggregates(
        segments,
        [*SERIES_KEYS, "segment"],
        order_by,
        product,
        factor=coalesce(ratio, lit(1.0)),
    )
    return factors.select(*_WINDOW_KEYS, col("segment").cast("int"), "factor")
