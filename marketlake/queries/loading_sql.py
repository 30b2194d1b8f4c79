"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.loading`."""

from marketlake.queries.shared_sql import (
    CHUNKS,
    COINS,
    DOCUMENTS,
    PRICES,
    READINGS,
    SEARCHES,
    cleaned_coins,
)

APPEND_NEW_METRICS = f"""
WITH {PRICES}
SELECT * FROM undisputed_prices ANTI JOIN lake_metrics USING (coin_id, recorded_at)
"""

APPEND_NEW_TRENDS = f"""
WITH {READINGS},
afterwards AS (
    SELECT *, count(*) OVER (PARTITION BY coin_id, recorded_at, keyword) > 1 AS conflicting
    FROM (SELECT * FROM complete_readings UNION SELECT * FROM lake_trends)
)
SELECT * FROM afterwards ANTI JOIN lake_trends USING (coin_id, recorded_at, keyword, trend_value)
"""

INCREMENTAL_LOAD = f"""
WITH facts AS (
    SELECT 'coin_metrics' AS table_name, recorded_at, false AS is_new FROM lake_metrics
    UNION ALL SELECT 'trends', recorded_at, false FROM lake_trends
    UNION ALL SELECT 'coin_metrics', recorded_at, true FROM ({APPEND_NEW_METRICS})
    UNION ALL SELECT 'trends', recorded_at, true FROM ({APPEND_NEW_TRENDS})
)
SELECT table_name, recorded_at::DATE AS recorded_date, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after
FROM (SELECT * FROM facts
      UNION ALL SELECT 'time', recorded_at, bool_and(is_new) FROM facts GROUP BY recorded_at)
GROUP BY ALL
"""

UPSERT_REVISED_METRICS = f"""
WITH {PRICES},
winners AS (
    SELECT * FROM complete_price_rows
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, recorded_at
        ORDER BY landed_at DESC, price DESC, market_cap DESC, volume DESC) = 1
)
SELECT coin_id, recorded_at, coalesce(m.currency, w.currency) AS currency,
       coalesce(w.price, m.price) AS price, coalesce(w.market_cap, m.market_cap) AS market_cap,
       coalesce(w.volume, m.volume) AS volume,
       CASE WHEN m.price IS NULL THEN 'inserted'
            WHEN w.price <> m.price OR w.market_cap <> m.market_cap OR w.volume <> m.volume
                THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM lake_metrics m FULL JOIN winners w USING (coin_id, recorded_at)
"""

UPSERT_COINS = f"""
WITH {COINS}, {DOCUMENTS},
latest AS (SELECT * FROM documents QUALIFY request_id = max(request_id) OVER (PARTITION BY id)),
changed AS ({cleaned_coins("latest")} EXCEPT SELECT * FROM coins)
SELECT *, if(coin_id IN (SELECT coin_id FROM coins), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM coins ANTI JOIN changed USING (coin_id)
"""

REFRESH_LAKE_FROM_RESPONSES = f"""
WITH {CHUNKS}, {SEARCHES},
winners AS (
    SELECT coin_id, date AS recorded_at, price, market_cap, volume FROM aligned
    WHERE request_id IN (SELECT request_id FROM chunks WHERE cadence <> 'daily')
      AND currency = 'usd' AND coin_id <> '' AND price + market_cap + volume IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, date
        ORDER BY request_id DESC, price DESC, market_cap DESC, volume DESC) = 1
),
prices AS (FROM winners EXCEPT SELECT * EXCLUDE (currency) FROM lake_metrics),
readings AS (
    SELECT nullif(coin_id, '') AS coin_id, date AS recorded_at, nullif(keyword, '') AS keyword,
           try_cast(trunc(try_cast(keyword_interest AS DOUBLE)) AS INTEGER) AS trend_value
    FROM searched EXCEPT FROM lake_trends
)
SELECT 'coin_metrics' AS table_name, p.*, NULL::VARCHAR AS keyword, NULL::INTEGER AS trend_value,
       if(EXISTS (FROM lake_metrics m
                  WHERE m.coin_id = p.coin_id AND m.recorded_at = p.recorded_at),
          'updated', 'inserted') AS outcome
FROM prices p
UNION ALL
SELECT 'trends', coin_id, recorded_at, NULL, NULL, NULL, keyword, trend_value, 'inserted'
FROM readings WHERE COLUMNS(*) IS NOT NULL
"""
