"""Column expressions for coin search keywords and search-interest file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    dayofmonth,
    lit,
    month,
    replace,
    when,
    year,
)

# Every coin is searched as "<ticker> token" and "<ticker> coin".
KEYWORD_TYPES = ("token", "coin")


def build_keywords(ticker: Column) -> Column:
    """Return the ticker's keywords as an array. A null ticker yields nulls, not bare suffixes."""
    return array(*[concat(ticker, lit(f" {suffix}")) for suffix in KEYWORD_TYPES])


def has_keyword_type(keyword: Column, suffix: str) -> Column:
    """Check whether the keyword ends with a space and ``suffix``, one of :data:`KEYWORD_TYPES`."""
    return keyword.endswith(f" {suffix}")


def keyword_type(keyword: Column) -> Column:
    """Classify the keyword as one of :data:`KEYWORD_TYPES`, or ``other``."""
    matches = [
        when(has_keyword_type(keyword, suffix), suffix) for suffix in KEYWORD_TYPES
    ]
    return coalesce(*matches, lit("other"))


def mean_score(suffix: str) -> Column:
    """Aggregate function: return the mean ``trend_value`` for keywords of the given type."""
    return avg(when(has_keyword_type(col("keyword"), suffix), col("trend_value")))


def file_key(coin_id: Column, keyword: Column, start: Column) -> Column:
    """Build the file name for a search request, such as ``alpha-alptoken-2021-6-1``."""
    keyword_no_spaces = replace(keyword, lit(" "), lit(""))
    return concat_ws(
        "-", coin_id, keyword_no_spaces, year(start), month(start), dayofmonth(start)
    )
