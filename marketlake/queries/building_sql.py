"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.building`."""

from marketlake.queries.ingestion_sql import INGEST_COIN_METADATA
from marketlake.queries.shared_sql import (
    CALENDAR_FIELDS,
    CHUNKS,
    COINS,
    PRICES,
    READINGS,
    SEARCHES,
)

BUILD_COINS = f"WITH {COINS} SELECT * FROM coins"

BUILD_COIN_METRICS = f"WITH {PRICES} SELECT * FROM prices"

BUILD_TRENDS = f"WITH {READINGS} SELECT * FROM readings"

BUILD_TIME = f"""
WITH {PRICES}, {READINGS}
SELECT recorded_at, {CALENDAR_FIELDS}
FROM (SELECT recorded_at FROM prices UNION SELECT recorded_at FROM readings)
WHERE recorded_at IS NOT NULL
"""

BUILD_LAKE = f"""
WITH {COINS}, {PRICES}, {READINGS},
report AS (
    SELECT 'coins' AS table_name, count(*) AS row_count, 0 AS duplicate_groups, 0 AS null_rows
    FROM coins
    UNION ALL
    SELECT 'coin_metrics', count(*),
           (SELECT count(*)
            FROM (SELECT 1 FROM prices GROUP BY coin_id, recorded_at HAVING count(*) > 1)),
           count(*) - (SELECT count(*) FROM complete_prices)
    FROM prices
    UNION ALL
    SELECT 'trends', count(*), 0, count(*) - (SELECT count(*) FROM complete_readings) FROM readings
    UNION ALL
    SELECT 'time', count(recorded_at), 0, 0
    FROM (SELECT recorded_at FROM prices UNION SELECT recorded_at FROM readings)
)
SELECT *, sum(duplicate_groups + null_rows) OVER () = 0 AS published FROM report
"""

BUILD_LAKE_WITH_QUARANTINE = f"""
WITH {COINS}, {PRICES}, {READINGS}
SELECT 'coin_metrics' AS table_name, count(*) AS rows_written,
       (SELECT count(*) FROM prices) - count(*) AS rows_quarantined,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM undisputed_prices
UNION ALL
SELECT 'trends', count(*), (SELECT count(*) FROM readings) - count(*), min(recorded_at),
       max(recorded_at)
FROM complete_readings
UNION ALL
SELECT 'time', count(*), 0, min(recorded_at), max(recorded_at)
FROM (SELECT recorded_at FROM undisputed_prices UNION SELECT recorded_at FROM complete_readings)
UNION ALL
SELECT 'coins', count(*), 0, NULL, NULL FROM coins
"""

RESPONSES_TO_LAKE = f"""
WITH {CHUNKS}, {SEARCHES},
price_times AS (
    SELECT coin_id, date
    FROM (SELECT DISTINCT * FROM history WHERE COLUMNS(*) IS NOT NULL)
    WHERE currency = 'usd' GROUP BY coin_id, date HAVING count(*) = 1
),
scored AS (
    SELECT DISTINCT coin_id, date, keyword,
           try_cast(trunc(try_cast(keyword_interest AS DOUBLE)) AS INTEGER) AS score
    FROM search_files WHERE date IS NOT NULL AND score IS NOT NULL
)
SELECT id AS coin_id, count(date) AS price_rows, min(date) AS first_price_at,
       max(date) AS last_price_at,
       (SELECT count(*) FROM scored WHERE scored.coin_id = id) AS trend_rows
FROM ({INGEST_COIN_METADATA}) LEFT JOIN price_times p ON p.coin_id = id
GROUP BY id
"""

DAILY_SUMMARY_FROM_RAW = f"""
WITH {PRICES}, {READINGS}
SELECT *
FROM (SELECT coin_id, recorded_at::DATE AS recorded_date, count(*) AS samples,
             avg(price) AS avg_price
      FROM undisputed_prices WHERE price > 0 AND isfinite(price) GROUP BY ALL)
JOIN (SELECT coin_id, recorded_at::DATE AS recorded_date, count(*) AS readings,
             avg(trend_value) AS avg_interest
      FROM complete_readings WHERE contains(keyword, 'token') GROUP BY ALL)
USING (coin_id, recorded_date)
WHERE coin_id IN (SELECT id FROM raw_coin_meta)
"""

PARTITION_FACTS_BY_DATE = """
SELECT table_name, recorded_at::DATE AS recorded_date, count(*) AS row_count,
       count(DISTINCT coin_id) AS coin_count, min(recorded_at) AS first_at,
       max(recorded_at) AS last_at
FROM (SELECT 'coin_metrics' AS table_name, coin_id, recorded_at FROM lake_metrics
      UNION ALL SELECT 'trends', coin_id, recorded_at FROM lake_trends)
GROUP BY ALL
"""

LOAD_ANALYST_WAREHOUSE = """
WITH facts AS (
    SELECT coin_id, recorded_at::DATE AS day, true AS is_price
    FROM lake_metrics WHERE price > 0 AND isfinite(price)
    UNION ALL SELECT coin_id, recorded_at::DATE, false FROM lake_trends
),
totals AS (
    SELECT count(DISTINCT (coin_id, day)) AS coin_days, count(DISTINCT day) AS days,
           count(DISTINCT coin_id) AS coins, count(*) FILTER (is_price) AS samples,
           count(*) FILTER (NOT is_price) AS readings
    FROM facts
)
SELECT 'fact_coin_day' AS table_name, coin_days AS row_count, samples, readings FROM totals
UNION ALL SELECT 'mart_market_day', days, samples, readings FROM totals
UNION ALL SELECT 'mart_coin_overview', coins, samples, readings FROM totals
UNION ALL SELECT 'dim_date', days, NULL, NULL FROM totals
UNION ALL SELECT 'dim_coin', count(*), NULL, NULL
FROM (SELECT coin_id FROM facts UNION SELECT id FROM raw_coin_meta WHERE id <> '')
"""

MULTI_CURRENCY_LAKE = f"""
WITH {CHUNKS},
judged AS (
    SELECT *, price + market_cap + volume IS NOT NULL AS is_complete,
           is_complete AND count(*) FILTER (is_complete)
                           OVER (PARTITION BY coin_id, currency, date) = 1 AS is_stored
    FROM (SELECT DISTINCT * FROM history)
),
series AS (
    SELECT coin_id, currency FROM chunks
    UNION SELECT coin_id, unnest(['usd', 'eur']) FROM watch_lists
),
counted AS (
    SELECT coin_id, currency, count(*) FILTER (is_stored) AS rows_stored,
           count(*) FILTER (NOT is_stored) AS rows_quarantined,
           max(date) FILTER (is_stored) AS last_recorded_at,
           arg_max(price, date) FILTER (is_stored) AS last_price
    FROM series LEFT JOIN judged USING (coin_id, currency) GROUP BY ALL
)
SELECT * EXCLUDE (since, until), if(since < until, since, NULL) AS range_from,
       if(since < until, until, NULL) AS range_to
FROM (SELECT *, coalesce(last_recorded_at, TIMESTAMP '1999-12-31 16:00:00') AS since,
             TIMESTAMP '2022-01-04 07:00:00' AS until
      FROM counted)
"""
