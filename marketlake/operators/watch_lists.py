"""Watch list operators. ``exchange`` lists the coins to predict and ``top`` the market leaders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    count,
    sort_array,
)

from marketlake.operators.joins import join_lookup

EXCHANGE = "exchange"
TOP = "top"
MAX_LISTED_TOP_COINS = 1_000


def coin_universe(watch_lists: DataFrame) -> DataFrame:
    """Return one row per coin to collect. ``entries`` above 1 means it would be fetched repeatedly."""
    list_names = sort_array(collect_set("list_name"))
    return watch_lists.groupBy("coin_id").agg(
        array_join(list_names, ",").alias("list_names"),
        array_size(list_names).cast("long").alias("list_count"),
        count("*").alias("entries"),
    )


def members(watch_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct ``coin_id`` values on the given list."""
    return (
        watch_lists.filter(col("list_name") == list_name).select("coin_id").distinct()
    )


def filter_watched_coins(rows: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Filter rows to coins on any watch list."""
    return join_lookup(
        rows, watch_lists.select("coin_id").distinct(), ["coin_id"], "left_semi"
    )


def filter_exchange_coins(hours: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Filter hourly rows to exchange-list coins. The list grows, so Spark picks the join strategy."""
    return hours.join(members(watch_lists, EXCHANGE), "coin_id", "left_semi")


def filter_top_coins(rows: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Filter rows to coins on the top list.

    A short list is pushed down as a predicate, so the scan skips most of a table sorted by coin.
    """
    top_coins = members(watch_lists, TOP)
    coin_ids = [row.coin_id for row in top_coins.take(MAX_LISTED_TOP_COINS + 1)]
    if len(coin_ids) > MAX_LISTED_TOP_COINS:
        return join_lookup(rows, top_coins, ["coin_id"], "left_semi")
    return rows.filter(col("coin_id").isin(coin_ids))
