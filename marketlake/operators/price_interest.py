"""Join the price and trend facts. Prices rarely fall on the hour, so exact timestamps don't match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, avg, broadcast, col, count, lit, when

from marketlake import schemas
from marketlake.functions.keywords import KEYWORD_TYPES, mean_score
from marketlake.functions.stats import is_positive
from marketlake.functions.times import to_utc_date, to_epoch_hours
from marketlake.operators.joins import join_lookup
from marketlake.operators.ordered import forward_fill, with_time_blocks
from marketlake.operators.star import with_coin_names
from marketlake.schemas import MEASURES

GRAINS = {"day": to_utc_date, "hour": to_epoch_hours}

_JOIN_KEYS = ["coin_id", "period"]
_READING_ORDER = ["recorded_at", "coin_id", "keyword", "trend_value"]
_QUOTE_COLUMNS = ["currency", *MEASURES]
_PAIR_COLUMNS = [
    "coin_id",
    "ticker",
    "name",
    "keyword",
    "recorded_at",
    "trend_value",
    *_QUOTE_COLUMNS,
]


def filter_by_keyword(trends: DataFrame, substring: str = "token") -> DataFrame:
    """Return the readings whose keyword contains ``substring`` (case-sensitive)."""
    return trends.filter(col("keyword").contains(substring))


def _prepare_join_inputs(
    metrics: DataFrame, trends: DataFrame, coins: DataFrame, grain: str, keyword: str
) -> tuple[DataFrame, DataFrame]:
    """Return the prices and readings, each with the ``period`` join key.

    Deriving the period from the timestamp avoids two joins to the time dimension. Coin names are
    added to the readings, which are few per coin, before the join fans them out.
    """
    period = GRAINS[grain](col("recorded_at")).alias("period")
    readings = with_coin_names(
        filter_by_keyword(trends, keyword).select("*", period), coins
    )
    return metrics.select("coin_id", period, *_QUOTE_COLUMNS), readings


def price_interest(
    metrics: DataFrame,
    trends: DataFrame,
    coins: DataFrame,
    grain: str = "day",
    keyword: str = "token",
) -> DataFrame:
    """Join each price sample to every matching reading for the same coin and day (or hour).

    ``recorded_at`` is the reading's timestamp. Coins missing from the dimension are dropped. The
    period in the join key reduces skew by spreading a coin's days or hours across tasks.

    Neither fact is broadcast. Readings compress so well that Spark would treat millions of them as
    a small table, and the whole fan-out would then run in the few tasks of a single scan.
    """
    prices, readings = _prepare_join_inputs(metrics, trends, coins, grain, keyword)
    return prices.join(readings.hint("merge"), _JOIN_KEYS).select(_PAIR_COLUMNS)


def earliest_price_interest(
    metrics: DataFrame,
    trends: DataFrame,
    coins: DataFrame,
    limit: int = 100,
    keyword: str = "token",
) -> DataFrame:
    """Return the earliest ``limit`` rows of the daily :func:`price_interest`.

    Ties are broken by the other columns. Only the first ``limit`` readings with a same-day price
    can contribute, so just those are broadcast and joined, which avoids computing the full join.
    """
    prices, readings = _prepare_join_inputs(metrics, trends, coins, "day", keyword)
    matched = join_lookup(readings, prices.select(_JOIN_KEYS).distinct(), _JOIN_KEYS)
    first_readings = broadcast(matched.orderBy(_READING_ORDER).limit(limit))
    pairs = prices.join(first_readings, _JOIN_KEYS).select(_PAIR_COLUMNS)
    return pairs.orderBy(*_READING_ORDER, *_QUOTE_COLUMNS).limit(limit)


def combined_facts(metrics: DataFrame, trends: DataFrame) -> DataFrame:
    """As-of join each price sample to the latest reading of each keyword type.

    Unions both facts and forward-fills the readings in time order. Scores with the same timestamp
    are averaged.
    """
    recorded_at = col("recorded_at")
    aggs = {}
    for kind in KEYWORD_TYPES:
        aggs[f"{kind}_at"] = when(mean_score(kind).isNotNull(), recorded_at)
        aggs[f"{kind}_interest"] = mean_score(kind)
    readings = trends.groupBy("coin_id", recorded_at).agg(
        *[c.alias(name) for name, c in aggs.items()]
    )
    prices = metrics.withColumn("is_price", lit(True))
    events = with_time_blocks(prices.unionByName(readings, allowMissingColumns=True))
    readings_first_order = [recorded_at, asc_nulls_first("is_price")]
    filled = forward_fill(events, ["coin_id"], readings_first_order, list(aggs))
    return filled.filter("is_price").select(*schemas.COIN_METRICS.names, *aggs)


def build_daily_summary(
    metrics: DataFrame, trends: DataFrame, coins: DataFrame, keyword: str = "token"
) -> DataFrame:
    """Compute the mean price and mean interest for each known coin and day that has both."""
    recorded_date = to_utc_date(col("recorded_at")).alias("recorded_date")
    prices = (
        metrics.filter(is_positive(col("price")))
        .groupBy("coin_id", recorded_date)
        .agg(count("*").alias("samples"), avg("price").alias("avg_price"))
    )
    readings = (
        filter_by_keyword(trends, keyword)
        .groupBy("coin_id", recorded_date)
        .agg(count("*").alias("readings"), avg("trend_value").alias("avg_interest"))
    )
    summary = prices.join(readings, ["coin_id", "recorded_date"])
    return summary.join(coins.select("coin_id"), "coin_id")
