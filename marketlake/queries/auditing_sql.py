"""DuckDB SQL reference queries for :mod:`marketlake.queries.auditing`."""

from marketlake.queries.shared_sql import COINS, HOURLY, PRICES, READINGS

CHECK_COIN_METRICS = f"""
WITH {PRICES}
SELECT *, violations = 0 AS passed FROM (
    SELECT 'duplicate_key' AS rule_name, count(*) AS violations
    FROM (SELECT 1 FROM prices GROUP BY coin_id, recorded_at HAVING count(*) > 1)
    UNION ALL
    SELECT 'null_value', count(*) - (SELECT count(*) FROM complete_prices) FROM prices)
"""

CHECK_TRENDS = f"""
WITH {READINGS}
SELECT *, violations = 0 AS passed, rule_name <> 'conflicting_score' AS blocking FROM (
    SELECT 'conflicting_score' AS rule_name, count(*) AS violations
    FROM (SELECT 1 FROM readings GROUP BY coin_id, recorded_at, keyword HAVING count(*) > 1)
    UNION ALL
    SELECT 'null_value', count(*) - (SELECT count(*) FROM complete_readings) FROM readings
    UNION ALL
    SELECT 'duplicate_row', 0)
"""

CHECK_DICTIONARY = """
WITH ids AS (SELECT id, count(*) AS entries FROM raw_coin_meta WHERE id <> '' GROUP BY id)
SELECT *, violations = 0 AS passed FROM (
    SELECT 'score_range' AS rule_name, count(*) AS checked,
           count(*) FILTER (trend_value NOT BETWEEN 0 AND 100) AS violations
    FROM lake_trends
    UNION ALL
    SELECT 'currency_code', count(*), count(*) FILTER (currency NOT SIMILAR TO '[A-Za-z]{3}')
    FROM lake_metrics
    UNION ALL
    SELECT 'metrics_unknown_coin', count(*), count(*) - count(id)
    FROM lake_metrics LEFT JOIN ids ON id = coin_id
    UNION ALL
    SELECT 'trends_unknown_coin', count(*), count(*) - count(id)
    FROM lake_trends LEFT JOIN ids ON id = coin_id
    UNION ALL
    SELECT 'duplicate_coin', count(*), count(*) FILTER (entries > 1) FROM ids)
"""

DUPLICATE_FACT_KEYS = f"""
WITH {PRICES}, {READINGS}
SELECT table_name, coin_id, series, recorded_at, count(DISTINCT version) AS versions,
       count(*) AS raw_rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (SELECT 'coin_metrics' AS table_name, coin_id, currency AS series, recorded_at, landed_at,
             [price, market_cap, volume] AS version
      FROM price_rows
      UNION ALL
      SELECT 'trends', coin_id, keyword, recorded_at, landed_at, [trend_value] FROM reading_rows)
WHERE coin_id IS NOT NULL AND series IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY ALL HAVING versions > 1
"""

ROWS_WITH_NULLS = """
SELECT 'raw_prices' AS table_name, coin_id, NULL AS keyword, date AS raw_date, landed_at,
       concat_ws(',',
           if(try_cast(trim(date) AS TIMESTAMP) IS NULL, 'date', NULL),
           if(try_cast(trim(price_usd) AS DOUBLE) IS NULL, 'price_usd', NULL),
           if(try_cast(trim(mcap_usd) AS DOUBLE) IS NULL, 'mcap_usd', NULL),
           if(try_cast(trim(volume_usd) AS DOUBLE) IS NULL, 'volume_usd', NULL),
           if(coin_id <> '', NULL, 'coin_id')) AS bad_columns
FROM raw_prices WHERE bad_columns <> ''
UNION ALL
SELECT 'raw_trends', coin_id, keyword, date, landed_at,
       concat_ws(',',
           if(try_cast(trim(date) AS TIMESTAMP) IS NULL, 'date', NULL),
           if(try_cast(trunc(try_cast(trim(keyword_interest) AS DOUBLE)) AS INTEGER) IS NULL,
              'keyword_interest', NULL),
           if(keyword <> '', NULL, 'keyword'),
           if(coin_id <> '', NULL, 'coin_id')) AS bad_columns
FROM raw_trends WHERE bad_columns <> ''
"""

PROFILE_TABLES = " UNION ALL ".join(
    f"""
    SELECT table_name, column_name, ordinal_position::INTEGER AS column_position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                          ELSE lower(data_type) END AS data_type,
           (SELECT count(*) FROM {table}) AS row_count,
           (count(*) OVER ())::INTEGER AS column_count, null_count
    FROM information_schema.columns
    JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE null_count) USING (column_name)
    WHERE table_name = '{table}'
    """
    for table in (
        "raw_coin_meta",
        "raw_prices",
        "raw_trends",
        "lake_metrics",
        "lake_trends",
    )
)

PREVIEW_FACTS = """
SELECT 'lake_metrics' AS table_name,
       (row_number() OVER (ORDER BY coin_id, recorded_at))::INTEGER AS row_no, *
FROM lake_metrics QUALIFY row_no <= 20
UNION ALL BY NAME
SELECT 'lake_trends' AS table_name,
       (row_number() OVER (ORDER BY coin_id, recorded_at, keyword, trend_value))::INTEGER AS row_no,
       *
FROM lake_trends QUALIFY row_no <= 20
"""

COIN_COVERAGE = """
WITH priced AS (SELECT DISTINCT coin_id, date_trunc('hour', recorded_at) FROM lake_metrics),
searched AS (SELECT DISTINCT coin_id, date_trunc('hour', recorded_at) FROM lake_trends),
shared AS (FROM priced INTERSECT FROM searched)
SELECT coin_id, coin_id IN (SELECT coin_id FROM watch_lists) AS watched,
       EXISTS (FROM raw_coin_meta WHERE id = c.coin_id) AS has_metadata,
       (SELECT count(*) FROM priced WHERE coin_id = c.coin_id) AS price_hours,
       (SELECT count(*) FROM searched WHERE coin_id = c.coin_id) AS trend_hours,
       (SELECT count(*) FROM shared WHERE coin_id = c.coin_id) AS shared_hours,
       (SELECT min(recorded_at) FROM lake_metrics WHERE coin_id = c.coin_id) AS first_price_at,
       (SELECT max(recorded_at) FROM lake_metrics WHERE coin_id = c.coin_id) AS last_price_at
FROM (SELECT coin_id FROM watch_lists UNION SELECT id FROM raw_coin_meta
      UNION SELECT coin_id FROM priced UNION SELECT coin_id FROM searched) c
WHERE coin_id <> ''
"""

EXACT_DISTINCT_PROFILE = """
SELECT table_name, date_trunc('month', recorded_at)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT coin_id) AS coins,
       count(DISTINCT (coin_id, date_trunc('hour', recorded_at))) AS coin_hours,
       count(DISTINCT recorded_at) AS timestamps
FROM (SELECT unnest(['lake_metrics', 'both']) AS table_name, coin_id, recorded_at FROM lake_metrics
      UNION ALL SELECT unnest(['lake_trends', 'both']), coin_id, recorded_at FROM lake_trends)
GROUP BY ALL
"""

PRICE_GAPS = """
SELECT *, date_diff('hour', gap_from, gap_to) - 1 AS missing_hours
FROM (SELECT coin_id, recorded_at AS gap_from,
             lead(recorded_at) OVER (PARTITION BY coin_id ORDER BY recorded_at) AS gap_to
      FROM lake_metrics)
WHERE missing_hours > 0
"""

STALE_PRICE_RUNS = f"""
WITH {HOURLY}
SELECT coin_id, min(recorded_at) AS run_from, max(recorded_at) AS run_to, count(*) AS samples, price
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY recorded_at)
                - row_number() OVER (PARTITION BY coin_id, price ORDER BY recorded_at) AS island
      FROM priced)
GROUP BY coin_id, price, island HAVING samples >= 6
"""

PRICE_OUTLIERS = f"""
WITH {HOURLY}
SELECT coin_id, recorded_at, price,
       median(price) OVER (PARTITION BY coin_id ORDER BY recorded_at
                           ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median,
       'spike' AS reason
FROM priced QUALIFY price > 2 * local_median OR price < local_median / 2
UNION ALL
SELECT coin_id, recorded_at, price, NULL, 'invalid'
FROM lake_metrics WHERE price <= 0 OR NOT isfinite(price)
"""

SUPPLY_JUMPS = f"""
WITH {HOURLY}
SELECT *, supply / previous_supply AS supply_ratio
FROM (SELECT coin_id, recorded_at, lag(recorded_at) OVER w AS previous_at,
             market_cap / price AS supply, lag(market_cap / price) OVER w AS previous_supply
      FROM priced WHERE market_cap > 0 AND isfinite(market_cap)
      WINDOW w AS (PARTITION BY coin_id ORDER BY recorded_at))
WHERE supply_ratio > 1.05 OR supply_ratio < 0.95
"""

SHARED_TICKERS = """
SELECT *, count(*) OVER (PARTITION BY ticker) AS coin_count
FROM (SELECT DISTINCT lower(symbol) AS ticker, id AS coin_id
      FROM raw_coin_meta WHERE id <> '' AND symbol <> '')
QUALIFY coin_count > 1
"""

RELATED_COIN_GROUPS = f"""
WITH RECURSIVE {COINS},
links AS (
    SELECT DISTINCT coin_id,
           unnest(['t' || twitter_account, 's' || subreddit_url, 'g' || github_url]) AS link
    FROM coin_rows
),
reached AS (
    SELECT coin_id, coin_id AS other FROM coins
    UNION
    SELECT r.coin_id, b.coin_id
    FROM reached r JOIN links a ON a.coin_id = r.other JOIN links b ON b.link = a.link
)
SELECT coin_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY coin_id
"""

MORNING_FRESHNESS = f"""
WITH {PRICES}, {READINGS},
times AS (
    SELECT kind, coin_id, recorded_at, min(landed_at) AS landed_at
    FROM (SELECT 'price' AS kind, coin_id, recorded_at, landed_at
          FROM (FROM price_rows UNION ALL SELECT *, '-infinity'::TIMESTAMP FROM lake_metrics)
          WHERE price > 0 AND isfinite(price)
          UNION ALL
          SELECT 'trend', coin_id, recorded_at, landed_at
          FROM (FROM reading_rows UNION ALL SELECT *, '-infinity'::TIMESTAMP FROM lake_trends)
          WHERE COLUMNS(*) IS NOT NULL)
    GROUP BY ALL
),
deadlines AS (
    SELECT DISTINCT landed_at::DATE + INTERVAL 7 HOURS AS deadline, coin_id
    FROM (SELECT landed_at FROM raw_prices UNION SELECT landed_at FROM raw_trends), watch_lists
),
known AS (
    SELECT deadline, d.coin_id,
           max(recorded_at) FILTER (kind = 'price' AND landed_at <= deadline) AS last_price_at,
           max(recorded_at) FILTER (kind = 'trend' AND landed_at <= deadline) AS last_trend_at,
           count(*) FILTER (kind = 'price' AND landed_at > deadline) AS late_price_times,
           count(*) FILTER (kind = 'trend' AND landed_at > deadline) AS late_trend_times
    FROM deadlines d LEFT JOIN times t ON t.coin_id = d.coin_id AND recorded_at <= deadline
    GROUP BY ALL
)
SELECT deadline, coin_id, last_price_at, last_trend_at,
       CASE WHEN last_price_at IS NULL THEN 'missing'
            WHEN last_price_at >= deadline - INTERVAL 2 HOURS THEN 'fresh'
            ELSE 'stale' END AS price_status,
       CASE WHEN last_trend_at IS NULL THEN 'missing'
            WHEN last_trend_at >= deadline - INTERVAL 2 HOURS THEN 'fresh'
            ELSE 'stale' END AS trend_status,
       late_price_times, late_trend_times
FROM known
"""
