"""Transform raw text rows into the four tables of the star schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from marketlake import schemas
from marketlake.functions.parsing import (
    empty_to_null,
    marker_to_null,
    parse_double,
    parse_int,
    parse_timestamp,
)
from marketlake.functions.stats import min_row
from marketlake.functions.times import calendar_parts
from marketlake.operators.joins import join_lookup


def price_fields(currency: str = schemas.DEFAULT_CURRENCY) -> dict[str, Column]:
    """Map each required header of a price file to the expression that parses its column."""
    measure_headers = schemas.measure_headers(currency).values()
    return {
        "date": parse_timestamp(col("date")),
        **{header: parse_double(col(header)) for header in measure_headers},
        "coin_id": empty_to_null(col("coin_id")),
    }


def trend_fields() -> dict[str, Column]:
    """Map each required header of a search-interest file to the expression that parses its column."""
    return {
        "date": parse_timestamp(col("date")),
        "keyword_interest": parse_int(col("keyword_interest")),
        "keyword": empty_to_null(col("keyword")),
        "coin_id": empty_to_null(col("coin_id")),
    }


def parse_prices(raw_prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse raw price rows into the metrics fact schema, passing through ``extra_cols``."""
    currency = schemas.parse_header_currency(raw_prices.columns)
    fields = price_fields(currency)
    headers = schemas.measure_headers(currency)
    return raw_prices.select(
        fields["coin_id"].alias("coin_id"),
        fields["date"].alias("recorded_at"),
        lit(currency).alias("currency"),
        *[fields[header].alias(measure) for measure, header in headers.items()],
        *extra_cols,
    )


def parse_trends(raw_trends: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse raw readings into the trends fact schema, passing through ``extra_cols``."""
    fields = trend_fields()
    return raw_trends.select(
        fields["coin_id"].alias("coin_id"),
        fields["date"].alias("recorded_at"),
        fields["keyword"].alias("keyword"),
        fields["keyword_interest"].alias("trend_value"),
        *extra_cols,
    )


def build_metrics_fact(raw_prices: DataFrame) -> DataFrame:
    """Build the unvalidated metrics fact, deduplicating after parsing so ``1.5`` equals ``1.50``."""
    return parse_prices(raw_prices).distinct()


def build_trends_fact(raw_trends: DataFrame) -> DataFrame:
    """Build the unvalidated trends fact, deduplicating after parsing so ``57`` equals ``57.0``."""
    return parse_trends(raw_trends).distinct()


def clean_coins(metadata: DataFrame) -> DataFrame:
    """Map metadata rows to the coins dimension schema, dropping rows without an id.

    Missing-value markers become null only in the optional fields, since ``nan`` is a valid ticker.
    """
    return metadata.filter(col("id") != "").select(
        col("id").alias("coin_id"),
        empty_to_null(col("symbol")).alias("ticker"),
        empty_to_null(col("name")).alias("name"),
        marker_to_null(col("description")).alias("description"),
        marker_to_null(col("twitter_screen_name")).alias("twitter_account"),
        marker_to_null(col("subreddit_url")).alias("subreddit_url"),
        marker_to_null(col("github_url")).alias("github_url"),
    )


def build_coins_dimension(metadata: DataFrame) -> DataFrame:
    """Build the coins dimension with one row per coin, so joins never duplicate fact rows."""
    return _deduplicate_coins(clean_coins(metadata))


def get_coin_names(metadata: DataFrame) -> DataFrame:
    """Return the tickers and names :func:`build_coins_dimension` picks, without reading descriptions."""
    return _deduplicate_coins(clean_coins(metadata).select("coin_id", "ticker", "name"))


def _deduplicate_coins(coins: DataFrame) -> DataFrame:
    selected_row = min_row(coins.drop("coin_id").columns)
    return (
        coins.groupBy("coin_id")
        .agg(selected_row.alias("chosen"))
        .select("coin_id", "chosen.*")
    )


def get_distinct_timestamps(*facts: DataFrame) -> DataFrame:
    """Return the distinct non-null ``recorded_at`` values in the given facts."""
    timestamps = reduce(DataFrame.union, [fact.select("recorded_at") for fact in facts])
    return timestamps.distinct().filter(col("recorded_at").isNotNull())


def build_time_dimension(*facts: DataFrame) -> DataFrame:
    """Build the time dimension. It grows with the facts, so it must never be broadcast."""
    return get_distinct_timestamps(*facts).withColumns(
        calendar_parts(col("recorded_at"))
    )


def build_star_schema(
    coins: DataFrame, metrics: DataFrame, trends: DataFrame
) -> dict[str, DataFrame]:
    """Return the four tables keyed by name, deriving the time dimension from the two facts."""
    time_dim = build_time_dimension(metrics, trends)
    return {"coins": coins, "coin_metrics": metrics, "trends": trends, "time": time_dim}


def with_calendar(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add the calendar fields from the time dimension to each fact row."""
    return join_lookup(fact, time_dim.hint("merge"), ["recorded_at"])


def with_coin_names(fact: DataFrame, coins: DataFrame) -> DataFrame:
    """Add the coin's ticker and name to each fact row, dropping rows for unknown coins."""
    return join_lookup(fact, coins.select("coin_id", "ticker", "name"), ["coin_id"])
