"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.stages`."""

from marketlake import schemas
from marketlake.queries.collection_sql import KEYWORDS
from marketlake.queries.shared_sql import (
    CALENDAR_FIELDS,
    CHUNKS,
    COINS,
    DOCUMENTS,
    SEARCHES,
)


def _as_csv_text(columns: list[str]) -> str:
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


FLATTEN_COIN_META = f"WITH {DOCUMENTS} SELECT * FROM documents"

EXPLODE_PAIR_SERIES = f"""
WITH {CHUNKS}
SELECT request_id, coin_id, currency, measure, date, value
FROM points JOIN chart_calls USING (request_id)
"""

ALIGN_SERIES = f"WITH {CHUNKS} SELECT * FROM aligned"

HOURLY_PRICE_HISTORY = f"WITH {CHUNKS} SELECT * FROM history"

EXPAND_KEYWORDS = KEYWORDS

INTEREST_TO_LONG = f"""
WITH {SEARCHES}
SELECT request_id, row_index, date, keyword_interest, keyword, coin_id FROM searched
"""

SCAN_META_CSV = f"SELECT {_as_csv_text(schemas.META_FILE.names)} FROM raw_coin_meta"

SCAN_PRICE_CSV = f"SELECT {_as_csv_text(schemas.price_file_schema().names)}, landed_at FROM raw_prices"

SCAN_TRENDS_CSV = (
    f"SELECT {_as_csv_text(schemas.TREND_FILE.names)}, landed_at FROM raw_trends"
)

NORMALIZE_MISSING = f"WITH {COINS} SELECT * FROM coin_rows"

UNION_TIMESTAMPS = (
    "SELECT recorded_at FROM lake_metrics UNION SELECT recorded_at FROM lake_trends"
)

_LAKE_TABLES = {
    "coins": schemas.COINS,
    "coin_metrics": schemas.COIN_METRICS,
    "trends": schemas.TRENDS,
    "time": schemas.TIME,
}
_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS column_position,
           '{field.dataType.simpleString().removesuffix("_ntz")}' AS data_type,
           count(*) AS row_count, {len(schema)} AS column_count,
           count(*) - count({field.name}) AS null_count
    FROM {table}
    """
    for table, schema in _LAKE_TABLES.items()
    for position, field in enumerate(schema, start=1)
)

SCAN_LAKE = f"""
WITH {COINS}, coin_metrics AS (FROM lake_metrics), trends AS (FROM lake_trends),
time AS (SELECT recorded_at, {CALENDAR_FIELDS} FROM ({UNION_TIMESTAMPS}))
{_COLUMN_PROFILES}
"""

PREVIEW_DIMENSIONS = f"""
WITH {COINS}
SELECT 'coins' AS table_name, (row_number() OVER (ORDER BY coin_id))::INTEGER AS row_no, *
FROM coins QUALIFY row_no <= 20
UNION ALL BY NAME
SELECT 'time' AS table_name, (row_number() OVER (ORDER BY recorded_at))::INTEGER AS row_no,
       recorded_at, {CALENDAR_FIELDS}
FROM ({UNION_TIMESTAMPS}) QUALIFY row_no <= 20
"""

FILTER_KEYWORD = "SELECT * FROM lake_trends WHERE contains(keyword, 'token')"

JOIN_METRICS_TIME = f"""
SELECT recorded_at, * EXCLUDE (recorded_at), {CALENDAR_FIELDS} FROM lake_metrics
"""

JOIN_TRENDS_TIME = f"""
SELECT recorded_at, * EXCLUDE (recorded_at), {CALENDAR_FIELDS} FROM lake_trends
"""

JOIN_COIN_DIM = f"""
WITH {COINS} SELECT m.*, ticker, name FROM lake_metrics m JOIN coins USING (coin_id)
"""
