"""Parsers for raw string columns. Unparseable values become null instead of raising an error."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, instr, octet_length, trim, when

from marketlake.functions.times import from_instant

# Placeholder strings that spreadsheet and dataframe tools write for missing values.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are kept."""
    return when(text != "", text)


def marker_to_null(text: Column) -> Column:
    """Replace empty strings and exact matches of :data:`MISSING_MARKERS` with null."""
    return when(~text.isin("", *MISSING_MARKERS), text)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-style date with an optional time, assuming UTC unless it has an offset.

    Spark's cast alone would read ``1500`` as a year and ignore an offset. The two guards avoid
    regular expressions, which cost several times as much as the cast. Years outside 0 to 9999
    must be signed, matching Spark's output format.
    """
    text = trim(text)
    has_date = (instr(text, "-") == len("2022-")) & (
        octet_length(text) >= len("2022-1-1")
    )
    has_signed_year = text.rlike(r"^[+-]\d{4,6}-\d\d-\d\d([ T][\d:.]+)?$")
    has_offset = text.contains("+") | text.substr(len("2022-01-01 "), 99).contains("-")
    utc_ts = from_instant(text.try_cast("timestamp_ltz"))
    naive_ts = text.try_cast("timestamp_ntz")
    return when(has_date, when(has_offset, utc_ts).otherwise(naive_ts)).when(
        has_signed_year, naive_ts
    )


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation. ``NaN`` is valid; thousands separators yield null."""
    return text.try_cast("double")


def parse_int(text: Column) -> Column:
    """Parse a number and truncate toward zero (``57.9`` to 57). NaN and int32 overflow are null."""
    return parse_double(text).try_cast("int")


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return reduce(or_, [col(name).isNull() for name in columns])
