"""Common table expressions shared by the DuckDB reference queries.

The queries favour clarity over performance so that they serve as an independent check of the Spark
plans. They expect each table in the data directory to be registered as a view of the same name.
"""

from marketlake.functions.parsing import MISSING_MARKERS

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))


def cleaned_coins(source: str) -> str:
    """Return a query that cleans a metadata table and maps it to the coins dimension schema."""
    return f"""
    SELECT id AS coin_id, nullif(symbol, '') AS ticker, nullif(name, '') AS name,
           if(description IN ({_MISSING_MARKERS_SQL}), NULL, description) AS description,
           if(twitter_screen_name IN ({_MISSING_MARKERS_SQL}), NULL, twitter_screen_name) AS twitter_account,
           if(subreddit_url IN ({_MISSING_MARKERS_SQL}), NULL, subreddit_url) AS subreddit_url,
           if(github_url IN ({_MISSING_MARKERS_SQL}), NULL, github_url) AS github_url
    FROM {source} WHERE id <> ''"""


COINS = f"""
coin_rows AS ({cleaned_coins("raw_coin_meta")}),
coins AS (
    SELECT * FROM coin_rows
    QUALIFY row_number() OVER (
        PARTITION BY coin_id
        ORDER BY ticker, name, description, twitter_account, subreddit_url, github_url) = 1
)"""

PRICES = """
price_rows AS (
    SELECT nullif(coin_id, '') AS coin_id, try_cast(trim(date) AS TIMESTAMP) AS recorded_at,
           'usd' AS currency, try_cast(trim(price_usd) AS DOUBLE) AS price,
           try_cast(trim(mcap_usd) AS DOUBLE) AS market_cap,
           try_cast(trim(volume_usd) AS DOUBLE) AS volume, landed_at
    FROM raw_prices
),
complete_price_rows AS (SELECT * FROM price_rows WHERE COLUMNS(*) IS NOT NULL),
prices AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM price_rows),
complete_prices AS (SELECT * FROM prices WHERE COLUMNS(*) IS NOT NULL),
undisputed_prices AS (
    SELECT * FROM complete_prices QUALIFY count(*) OVER (PARTITION BY coin_id, recorded_at) = 1
)"""

READINGS = """
reading_rows AS (
    SELECT nullif(coin_id, '') AS coin_id, try_cast(trim(date) AS TIMESTAMP) AS recorded_at,
           nullif(keyword, '') AS keyword,
           try_cast(trunc(try_cast(trim(keyword_interest) AS DOUBLE)) AS INTEGER) AS trend_value,
           landed_at
    FROM raw_trends
),
readings AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM reading_rows),
complete_readings AS (SELECT * FROM readings WHERE COLUMNS(*) IS NOT NULL)"""

CALENDAR_FIELDS = """
    hour(recorded_at)::INTEGER AS hour, day(recorded_at)::INTEGER AS day,
    weekofyear(recorded_at)::INTEGER AS week, month(recorded_at)::INTEGER AS month,
    year(recorded_at)::INTEGER AS year, (dayofweek(recorded_at) + 1)::INTEGER AS weekday"""

DOCUMENTS = """
meta_calls AS (SELECT *, if(json_valid(body), body, NULL) AS doc FROM meta_responses),
documents AS (
    SELECT request_id, fetched_at, doc ->> '$.id' AS id,
           nullif(doc ->> '$.symbol', '') AS symbol, nullif(doc ->> '$.name', '') AS name,
           try_cast(doc ->> '$.block_time_in_minutes' AS DOUBLE) AS block_time_in_minutes,
           nullif(doc ->> '$.hashing_algorithm', '') AS hashing_algorithm,
           nullif(doc ->> '$.genesis_date', '') AS genesis_date,
           nullif(doc ->> '$.links.twitter_screen_name', '') AS twitter_screen_name,
           nullif(doc ->> '$.links.subreddit_url', '') AS subreddit_url,
           nullif(doc ->> '$.description.en', '') AS description,
           nullif(doc ->> '$.links.repos_url.github[0]', '') AS github_url
    FROM meta_calls WHERE (doc ->> '$.id') <> ''
)"""

CHUNKS = """
chart_docs AS (
    SELECT * REPLACE (lower(currency) AS currency), if(json_valid(body), body, NULL) AS doc
    FROM chart_responses
),
chart_calls AS (
    SELECT *, CASE WHEN json_type(doc, '$.prices') IS DISTINCT FROM 'ARRAY' THEN 'error'
                   WHEN json_array_length(doc, '$.prices') = 0 THEN 'empty'
                   ELSE 'ok' END AS status
    FROM chart_docs
),
chart_lists AS (
    SELECT request_id, 'price' AS measure, doc -> '$.prices[*]' AS pairs FROM chart_calls
    UNION ALL SELECT request_id, 'market_cap', doc -> '$.market_caps[*]' FROM chart_calls
    UNION ALL SELECT request_id, 'volume', doc -> '$.total_volumes[*]' FROM chart_calls
),
points AS (
    SELECT request_id, measure, epoch_ms(try_cast(pair ->> '$[0]' AS BIGINT)) AS date,
           try_cast(pair ->> '$[1]' AS DOUBLE) AS value,
           row_number() OVER (PARTITION BY request_id, measure, date ORDER BY place) AS occurrence
    FROM (SELECT request_id, measure, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
          FROM chart_lists)
    WHERE date IS NOT NULL
),
aligned AS (
    SELECT request_id, coin_id, currency, date,
           max(value) FILTER (measure = 'price') AS price,
           max(value) FILTER (measure = 'market_cap') AS market_cap,
           max(value) FILTER (measure = 'volume') AS volume
    FROM points JOIN chart_calls USING (request_id)
    WHERE status = 'ok'
    GROUP BY request_id, coin_id, currency, date, occurrence
),
chunks AS (
    SELECT * FROM chart_calls LEFT JOIN (
        SELECT request_id, count(*) AS samples, min(date) AS first_at, max(date) AS last_at,
               count(*) FILTER (price IS NULL OR market_cap IS NULL OR volume IS NULL) AS lacking,
               CASE WHEN count(*) = 1 THEN 'single'
                    WHEN list(date ORDER BY date)[2] < min(date) + INTERVAL 24 HOURS THEN 'hourly'
                    ELSE 'daily' END AS cadence
        FROM aligned GROUP BY request_id) USING (request_id)
),
history AS (
    SELECT * EXCLUDE (request_id) FROM aligned
    WHERE request_id IN (SELECT request_id FROM chunks WHERE cadence <> 'daily')
)"""

SEARCHES = """
search_calls AS (SELECT *, if(json_valid(body), body, NULL) AS doc FROM interest_responses),
search_records AS (
    SELECT request_id, coin_id, keyword, range_from, (place - 1)::INTEGER AS row_index,
           try_cast(record ->> '$.date' AS TIMESTAMP) AS date,
           '/' || replace(replace(keyword, '~', '~0'), '/', '~1') AS pointer,
           record ->> pointer AS keyword_interest,
           json_type(record, pointer) = 'VARCHAR' AS is_quoted,
           list_has_all(json_keys(record), ['date', keyword]) AS is_reading
    FROM (SELECT * EXCLUDE (records), unnest(records) AS record,
                 generate_subscripts(records, 1) AS place
          FROM (SELECT * EXCLUDE (doc, body), doc -> '$[*]' AS records FROM search_calls))
),
searched AS (
    SELECT *, concat_ws('-', coin_id, replace(keyword, ' ', ''), year(range_from),
                        month(range_from), day(range_from)) AS file_key
    FROM search_records QUALIFY bool_or(is_reading) OVER (PARTITION BY request_id)
),
search_files AS (
    SELECT * FROM searched QUALIFY request_id = max(request_id) OVER (PARTITION BY file_key)
)"""

HOURLY = """
priced AS (SELECT * FROM lake_metrics WHERE price > 0 AND isfinite(price)),
closes AS (
    SELECT coin_id, date_trunc('hour', recorded_at) AS hour_start, max(recorded_at) AS source_at,
           arg_max(price, recorded_at) AS close_price, arg_max(market_cap, recorded_at) AS cap
    FROM priced GROUP BY ALL
),
returns AS (
    SELECT c.coin_id, c.hour_start, ln(c.close_price / p.close_price) AS r,
           c.close_price / p.close_price - 1 AS gain, p.cap AS previous_cap
    FROM closes c
    JOIN closes p ON p.coin_id = c.coin_id AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
),
interest AS (
    SELECT coin_id, date_trunc('hour', recorded_at) AS hour_start, avg(trend_value) AS interest,
           avg(trend_value) FILTER (ends_with(keyword, ' token')) AS token_interest,
           avg(trend_value) FILTER (ends_with(keyword, ' coin')) AS coin_interest
    FROM lake_trends GROUP BY ALL
),
changes AS (
    SELECT c.coin_id, c.hour_start, c.interest - p.interest AS change
    FROM interest c
    JOIN interest p ON p.coin_id = c.coin_id AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
),
top_coins AS (SELECT DISTINCT coin_id FROM watch_lists WHERE list_name = 'top'),
exchange_coins AS (SELECT DISTINCT coin_id FROM watch_lists WHERE list_name = 'exchange'),
market AS (
    SELECT hour_start, avg(r) AS market_return
    FROM returns JOIN top_coins USING (coin_id) GROUP BY ALL
)"""


def close_at(alias: str, hours: int) -> str:
    """Return a correlated subquery for the coin's close at ``alias.hour_start`` plus ``hours``."""
    return f"""(SELECT o.close_price FROM closes o
        WHERE o.coin_id = {alias}.coin_id AND o.hour_start = {alias}.hour_start + to_hours({hours}))"""


def pearson(x: str, y: str) -> str:
    """Return SQL for the correlation of two non-null columns; NULL if either is constant."""
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL)"
