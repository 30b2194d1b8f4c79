"""Explicit schemas for all tables and documents. The library never uses schema inference.

Timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a new schema with the given fields appended."""
    return StructType([*schema, *struct(**fields)])


def string_schema(*names: str) -> StructType:
    """Build a schema in which every field is a string."""
    return struct(**dict.fromkeys(names, STRING))


def _response_schema(**request_fields: DataType) -> StructType:
    """Build the envelope schema for an API call: request parameters, fetch time and response."""
    return struct(
        request_id=LONG,
        coin_id=STRING,
        **request_fields,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    )


WATCH_LISTS = string_schema("coin_id", "list_name")

# Landed API responses.
META_RESPONSES = _response_schema()
CHART_RESPONSES = _response_schema(
    currency=STRING, stage=STRING, range_from=TIMESTAMP, range_to=TIMESTAMP
)
INTEREST_RESPONSES = _response_schema(
    keyword=STRING, range_from=TIMESTAMP, range_to=TIMESTAMP
)

# JSON response bodies, limited to the fields that the lake uses.
META_BODY = struct(
    id=STRING,
    symbol=STRING,
    name=STRING,
    block_time_in_minutes=DOUBLE,
    hashing_algorithm=STRING,
    genesis_date=STRING,
    description=string_schema("en"),
    links=struct(
        twitter_screen_name=STRING,
        subreddit_url=STRING,
        repos_url=struct(github=ArrayType(STRING)),
    ),
)
_PAIRS = ArrayType(ArrayType(DOUBLE))
CHART_BODY = struct(prices=_PAIRS, market_caps=_PAIRS, total_volumes=_PAIRS)
INTEREST_BODY = ArrayType(MapType(STRING, STRING))
TYPED_INTEREST_BODY = ArrayType(MapType(STRING, VariantType()))

# Raw CSV schemas, with columns in file order.
DEFAULT_CURRENCY = "usd"
META_FILE = string_schema(
    "id",
    "symbol",
    "name",
    "block_time_in_minutes",
    "hashing_algorithm",
    "genesis_date",
    "twitter_screen_name",
    "subreddit_url",
    "description",
    "github_url",
)
TREND_FILE = string_schema(
    "row_index", "date", "keyword_interest", "keyword", "coin_id"
)


def measure_headers(currency: str = DEFAULT_CURRENCY) -> dict[str, str]:
    """Map each measure to its column name in a price file for the given currency."""
    return {
        "price": f"price_{currency}",
        "market_cap": f"mcap_{currency}",
        "volume": f"volume_{currency}",
    }


def price_file_schema(currency: str = DEFAULT_CURRENCY) -> StructType:
    """Return the schema of a price file, whose measure columns are suffixed with the currency."""
    return string_schema("date", *measure_headers(currency).values(), "coin_id")


def parse_header_currency(header: list[str]) -> str:
    """Extract the currency from a price file's header."""
    return next(name for name in header if name.startswith("price_")).removeprefix(
        "price_"
    )


def with_landed_at(schema: StructType) -> StructType:
    """Append ``landed_at``, the row's arrival timestamp, to a file schema."""
    return extend_schema(schema, landed_at=TIMESTAMP)


# Star schema tables.
COINS = string_schema(
    "coin_id",
    "ticker",
    "name",
    "description",
    "twitter_account",
    "subreddit_url",
    "github_url",
)
COIN_METRICS = struct(
    coin_id=STRING,
    recorded_at=TIMESTAMP,
    currency=STRING,
    price=DOUBLE,
    market_cap=DOUBLE,
    volume=DOUBLE,
)
TRENDS = struct(coin_id=STRING, recorded_at=TIMESTAMP, keyword=STRING, trend_value=INT)
TIME = struct(
    recorded_at=TIMESTAMP, hour=INT, day=INT, week=INT, month=INT, year=INT, weekday=INT
)
REVISIONS = struct(coin_id=STRING, recorded_at=TIMESTAMP, request_id=LONG)

METRIC_KEY = ["coin_id", "recorded_at"]
# Composite key for multi-currency price tables.
QUOTE_KEY = [*METRIC_KEY, "currency"]
MEASURES = ["price", "market_cap", "volume"]
TREND_KEY = ["coin_id", "recorded_at", "keyword"]
