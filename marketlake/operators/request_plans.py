"""Request plans for the collectors. Each row of a plan is one independent API call."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    max_by,
    sequence,
    when,
    zeroifnull,
)

from marketlake.functions.keywords import file_key, build_keywords
from marketlake.functions.times import (
    to_epoch_hours,
    hour_start,
    naive_utc,
    to_epoch_seconds,
    utc,
)
from marketlake.operators.metadata import get_coin_tickers
from marketlake.operators.star import clean_coins
from marketlake.schemas import DEFAULT_CURRENCY

# The start of each history, and a request window short enough for the provider to return hourly data.
PRICE_HISTORY_START = datetime(1999, 12, 31, 16)
SEARCH_HISTORY_START = datetime(2021, 6, 1)
WINDOW_LENGTH = timedelta(days=80)


def build_search_keywords(metadata: DataFrame) -> DataFrame:
    """Build the two search keywords for each ticker of each coin."""
    keyword = explode(build_keywords(col("ticker"))).alias("keyword")
    return get_coin_tickers(metadata).select("coin_id", keyword)


def plan_search_requests(
    metadata: DataFrame, run_time: datetime, start: datetime = SEARCH_HISTORY_START
) -> DataFrame:
    """Plan one request per keyword, with its file key, in whole hours from ``start`` to ``run_time``."""
    range_from, range_to = (
        hour_start(to_epoch_hours(utc(bound))) for bound in (start, run_time)
    )
    return build_search_keywords(metadata).withColumns(
        {
            "range_from": range_from,
            "range_to": range_to,
            "file_key": file_key(col("coin_id"), col("keyword"), range_from),
        }
    )


def backfill_ranges(
    watch_lists: DataFrame,
    run_time: datetime,
    start: datetime = PRICE_HISTORY_START,
    currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Split each watched coin's history from ``start`` to ``run_time`` into half-open ranges."""
    num_ranges = math.ceil((naive_utc(run_time) - naive_utc(start)) / WINDOW_LENGTH)
    indices = (
        sequence(lit(0), lit(num_ranges - 1))
        if num_ranges > 0
        else array().cast("array<int>")
    )
    range_from = utc(start) + lit(WINDOW_LENGTH) * col("range_no")
    range_to = least(range_from + lit(WINDOW_LENGTH), utc(run_time))
    coins = watch_lists.select("coin_id").distinct()
    return coins.select("coin_id", explode(indices).alias("range_no")).select(
        "coin_id",
        lit(currency.lower()).alias("currency"),
        "range_no",
        range_from.alias("range_from"),
        range_to.alias("range_to"),
        to_epoch_seconds(range_from).alias("from_unix"),
        to_epoch_seconds(range_to).alias("to_unix"),
    )


def plan_gap_backfills(gaps: DataFrame) -> DataFrame:
    """Batch the gaps in each coin's history into one request per backfill range.

    The provider limits the number of calls, and one call can backfill every gap within 80 days. A
    request runs from the first missing hour in its range to the end of the last.
    """
    window_hours = WINDOW_LENGTH // timedelta(hours=1)
    origin = to_epoch_hours(utc(PRICE_HISTORY_START))
    first_hour = to_epoch_hours(col("gap_from")) + 1
    last_hour = to_epoch_hours(col("gap_to")) - 1
    indices = sequence(
        *[floor((hour - origin) / window_hours) for hour in (first_hour, last_hour)]
    )
    window_start = origin + col("range_no") * window_hours
    start = greatest(first_hour, window_start)
    end = least(last_hour + 1, window_start + window_hours)
    return (
        gaps.withColumn("range_no", explode(indices))
        .groupBy("coin_id", "range_no")
        .agg(
            hour_start(F.min(start)).alias("range_from"),
            hour_start(F.max(end)).alias("range_to"),
            count("*").alias("gaps"),
            F.sum(end - start).alias("missing_hours"),
        )
        .drop("range_no")
    )


def incremental_ranges(
    metadata: DataFrame,
    metrics: DataFrame,
    trends: DataFrame,
    run_time: datetime,
    currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Plan a range from the last stored record to ``run_time`` for each series derived from metadata.

    A series with no stored records starts at the beginning of its history. Prices are planned in
    ``currency``, which should match the lake's currency.
    """

    def plan_ranges(
        source: str, expected_series: DataFrame, fact: DataFrame, start: datetime
    ) -> DataFrame:
        key_cols = expected_series.columns
        watermarks = fact.groupBy(key_cols).agg(
            F.max("recorded_at").alias("last_recorded_at")
        )
        return expected_series.join(watermarks, key_cols, "left").select(
            "coin_id",
            lit(source).alias("source"),
            col(key_cols[-1]).alias("series"),
            "last_recorded_at",
            coalesce("last_recorded_at", utc(start)).alias("range_from"),
            utc(run_time).alias("range_to"),
        )

    quote_series = clean_coins(metadata).select(
        "coin_id", lit(currency.lower()).alias("currency")
    )
    price_ranges = plan_ranges(
        "prices", quote_series.distinct(), metrics, PRICE_HISTORY_START
    )
    search_ranges = plan_ranges(
        "trends", build_search_keywords(metadata), trends, SEARCH_HISTORY_START
    )
    return price_ranges.unionByName(search_ranges).filter(
        col("range_from") < col("range_to")
    )


def get_quote_series(
    watch_lists: DataFrame, responses: DataFrame, currencies: Sequence[str]
) -> DataFrame:
    """Return every watched coin in each currency, plus any other previously requested series."""
    currency = explode(lit(list(currencies)).cast("array<string>")).alias("currency")
    series = watch_lists.select("coin_id", currency).union(
        responses.select("coin_id", "currency")
    )
    return series.withColumn("currency", lower("currency")).distinct()


def plan_series_ranges(
    series: DataFrame,
    metrics: DataFrame,
    run_time: datetime,
    start: datetime = PRICE_HISTORY_START,
) -> DataFrame:
    """Summarize stored data per coin and currency, with the range to fetch (null if up to date)."""
    stored_stats = metrics.groupBy(series.columns).agg(
        count("*").alias("rows_stored"),
        F.max("recorded_at").alias("last_recorded_at"),
        max_by("price", "recorded_at").alias("last_price"),
    )
    range_from = coalesce("last_recorded_at", utc(start))
    is_stale = range_from < utc(run_time)
    return series.join(stored_stats, series.columns, "left").withColumns(
        {
            "rows_stored": zeroifnull("rows_stored"),
            "range_from": when(is_stale, range_from),
            "range_to": when(is_stale, utc(run_time)),
        }
    )
