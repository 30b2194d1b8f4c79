"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.ingestion`."""

from marketlake.queries.shared_sql import CHUNKS, DOCUMENTS, SEARCHES

INGEST_COIN_METADATA = f"""
WITH {DOCUMENTS}
SELECT * EXCLUDE (request_id, fetched_at) FROM documents
WHERE request_id IN (SELECT request_id FROM meta_responses JOIN watch_lists USING (coin_id))
QUALIFY request_id = max(request_id) OVER (PARTITION BY id)
"""

INGEST_PRICE_HISTORY = f"WITH {CHUNKS} SELECT * FROM history"

INGEST_SEARCH_INTEREST = f"""
WITH {SEARCHES}
SELECT file_key, row_index, date, keyword_interest, keyword, coin_id FROM search_files
"""

CHUNK_SUMMARY = f"""
WITH {CHUNKS}
SELECT request_id, coin_id, currency, status, coalesce(samples, 0) AS samples,
       coalesce(lacking, 0) AS incomplete_samples, first_at, last_at,
       coalesce(cadence, if(status = 'ok', 'daily', NULL)) AS cadence
FROM chunks
"""

REJECTED_RESPONSES = rf"""
WITH {DOCUMENTS}, {CHUNKS}, {SEARCHES},
failed AS (
    SELECT 'meta' AS source, 'no_id' AS complaint, * FROM meta_calls
    WHERE request_id NOT IN (SELECT request_id FROM documents)
    UNION ALL BY NAME
    SELECT 'chart' AS source, 'no_prices' AS complaint, * FROM chart_calls WHERE status = 'error'
    UNION ALL BY NAME
    SELECT 'interest' AS source, 'no_keyword' AS complaint, * FROM search_calls
    WHERE request_id NOT IN (SELECT request_id FROM searched)
)
SELECT source, request_id, coin_id, fetched_at, http_status,
       CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'no_body'
            WHEN doc IS NULL THEN 'not_json'
            ELSE complaint END AS reason
FROM failed
"""

PENDING_RETRIES = f"""
WITH calls AS (
    SELECT 'meta' AS source, * FROM meta_responses
    UNION ALL BY NAME SELECT 'chart' AS source, * FROM chart_responses
    UNION ALL BY NAME SELECT 'interest' AS source, * FROM interest_responses
)
SELECT source, calls.coin_id, lower(currency) AS currency, keyword, stage, range_from, range_to,
       calls.fetched_at, reason, count(*) OVER w AS calls, count(reason) OVER w AS failed_calls
FROM calls LEFT JOIN ({REJECTED_RESPONSES}) USING (source, request_id)
WINDOW w AS (PARTITION BY source, calls.coin_id, lower(currency), keyword, stage, range_from)
QUALIFY request_id = max(request_id) OVER w AND reason IS NOT NULL
"""

INGEST_COUNTS = """
SELECT 'trends' AS source, 'keyword' AS count_level, coin_id, keyword, count(*) AS row_count
FROM raw_trends GROUP BY coin_id, keyword
UNION ALL SELECT 'trends', 'coin', coin_id, NULL, count(*) FROM raw_trends GROUP BY coin_id
UNION ALL SELECT 'prices', 'coin', coin_id, NULL, count(*) FROM raw_prices GROUP BY coin_id
UNION ALL SELECT 'trends', 'total', NULL, NULL, count(*) FROM raw_trends
UNION ALL SELECT 'prices', 'total', NULL, NULL, count(*) FROM raw_prices
"""

RUNNING_INGEST_TOTAL = f"""
WITH {SEARCHES}
SELECT request_id, coin_id, keyword, coalesce(records, 0) AS rows_collected,
       (sum(coalesce(records, 0)) OVER (ORDER BY request_id))::BIGINT AS running_total
FROM interest_responses
LEFT JOIN (SELECT request_id, count(*) AS records FROM searched GROUP BY ALL) USING (request_id)
"""

RECONCILE_CHARTS_WITH_LAKE = f"""
WITH {CHUNKS},
times AS (
    SELECT h.coin_id, h.date, bool_and(h.price = m.price AND NOT isnan(m.price)) AS is_equal
    FROM history h LEFT JOIN lake_metrics m ON m.coin_id = h.coin_id AND m.recorded_at = h.date
    WHERE h.currency = 'usd' AND h.price IS NOT NULL
    GROUP BY ALL
)
SELECT coin_id, count(*) AS fetched_times, count(*) FILTER (is_equal IS NULL) AS new_times,
       count(*) FILTER (is_equal) AS equal_times, count(*) FILTER (NOT is_equal) AS changed_times
FROM times GROUP BY coin_id
"""

COIN_METADATA_HISTORY = f"""
WITH {DOCUMENTS},
starts AS (
    SELECT * FROM documents
    WINDOW w AS (PARTITION BY id ORDER BY request_id)
    QUALIFY row_number() OVER w = 1 OR symbol IS DISTINCT FROM lag(symbol) OVER w
         OR name IS DISTINCT FROM lag(name) OVER w
)
SELECT id AS coin_id, (row_number() OVER v)::INTEGER AS version_no, symbol AS ticker, name,
       fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY id ORDER BY request_id)
"""

STITCH_INTEREST_WINDOWS = f"""
WITH RECURSIVE {SEARCHES},
scores AS (
    SELECT coin_id, keyword, range_from, request_id, date,
           avg(try_cast(keyword_interest AS DOUBLE)) AS score
    FROM searched
    WHERE date IS NOT NULL AND NOT is_quoted AND isfinite(try_cast(keyword_interest AS DOUBLE))
    GROUP BY coin_id, keyword, range_from, request_id, date
    QUALIFY request_id = max(request_id) OVER (PARTITION BY coin_id, keyword, range_from)
),
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY coin_id, keyword ORDER BY range_from) AS n FROM scores
),
shared AS MATERIALIZED (
    SELECT c.coin_id, c.keyword, c.n, sum(p.score) AS theirs,
           sum(c.score) FILTER (p.score IS NOT NULL) AS own
    FROM numbered c LEFT JOIN numbered p
      ON p.coin_id = c.coin_id AND p.keyword = c.keyword AND p.date = c.date AND p.n = c.n - 1
    GROUP BY ALL
),
factors AS (
    SELECT coin_id, keyword, n, 1 AS segment, 1::DOUBLE AS factor FROM shared WHERE n = 1
    UNION ALL
    SELECT s.coin_id, s.keyword, s.n, if(theirs > 0 AND own > 0, segment, segment + 1),
           if(theirs > 0 AND own > 0, factor * theirs / own, 1)
    FROM factors f
    JOIN shared s ON s.coin_id = f.coin_id AND s.keyword = f.keyword AND s.n = f.n + 1
)
SELECT coin_id, keyword, date AS recorded_at, segment, score * factor AS interest
FROM numbered JOIN factors USING (coin_id, keyword, n)
QUALIFY n = min(n) OVER (PARTITION BY coin_id, keyword, date)
"""
