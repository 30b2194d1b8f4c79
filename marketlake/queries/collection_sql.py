"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.collection`."""

from marketlake.queries.auditing_sql import PRICE_GAPS
from marketlake.queries.shared_sql import CHUNKS

_RUN_TIME = "TIMESTAMP '2022-01-04 07:00:00'"
_PRICE_START = "TIMESTAMP '1999-12-31 16:00:00'"
_SEARCH_START = "TIMESTAMP '2021-06-01 00:00:00'"

KEYWORDS = """
SELECT DISTINCT id AS coin_id, symbol || unnest([' token', ' coin']) AS keyword
FROM raw_coin_meta WHERE id <> '' AND symbol <> ''
"""

COIN_UNIVERSE = """
SELECT coin_id, string_agg(DISTINCT list_name, ',' ORDER BY list_name) AS list_names,
       count(DISTINCT list_name) AS list_count, count(*) AS entries
FROM watch_lists GROUP BY coin_id
"""

SEARCH_REQUEST_PLAN = f"""
SELECT *, {_SEARCH_START} AS range_from, {_RUN_TIME} AS range_to,
       coin_id || '-' || replace(keyword, ' ', '') || '-2021-6-1' AS file_key
FROM ({KEYWORDS})
"""

BACKFILL_RANGES = f"""
WITH starts AS (
    SELECT coin_id, unnest(range({_PRICE_START}, {_RUN_TIME}, INTERVAL 80 DAYS)) AS range_from
    FROM (SELECT DISTINCT coin_id FROM watch_lists)
)
SELECT coin_id, 'usd' AS currency,
       (row_number() OVER (PARTITION BY coin_id ORDER BY range_from) - 1)::INTEGER AS range_no,
       range_from, least(range_from + INTERVAL 80 DAYS, {_RUN_TIME}) AS range_to,
       epoch(range_from)::BIGINT AS from_unix, epoch(range_to)::BIGINT AS to_unix
FROM starts
"""

FOLLOWUP_RANGES = f"""
WITH {CHUNKS},
latest AS (
    SELECT *, cadence = 'daily' AND stage <> 'refine' AS coarse,
           last_at + INTERVAL 1 MINUTE AS resume_at
    FROM chunks QUALIFY request_id = max(request_id) OVER (PARTITION BY coin_id, currency)
)
SELECT coin_id, currency, stage, range_from, range_to FROM latest WHERE status = 'error'
UNION ALL
SELECT coin_id, currency, 'probe', range_from, {_RUN_TIME}
FROM latest WHERE status = 'empty' AND stage = 'window'
UNION ALL
SELECT coin_id, currency, 'refine', first_at, first_at + INTERVAL 90 DAYS FROM latest WHERE coarse
UNION ALL
SELECT coin_id, currency, 'window', resume_at, resume_at + INTERVAL 80 DAYS
FROM latest WHERE NOT coarse AND resume_at < {_RUN_TIME}
UNION ALL
SELECT DISTINCT coin_id, 'usd', 'window', {_PRICE_START}, {_PRICE_START} + INTERVAL 80 DAYS
FROM watch_lists WHERE coin_id NOT IN (SELECT coin_id FROM latest WHERE currency = 'usd')
"""

INCREMENTAL_RANGES = f"""
WITH wanted AS (
    SELECT DISTINCT id AS coin_id, 'prices' AS source, 'usd' AS series,
           (SELECT max(recorded_at) FROM lake_metrics m WHERE m.coin_id = id AND currency = 'usd')
               AS last_recorded_at
    FROM raw_coin_meta WHERE id <> ''
    UNION ALL
    SELECT coin_id, 'trends', keyword,
           (SELECT max(recorded_at) FROM lake_trends t
            WHERE t.coin_id = k.coin_id AND t.keyword = k.keyword)
    FROM ({KEYWORDS}) k
)
SELECT *, coalesce(last_recorded_at, if(source = 'prices', {_PRICE_START}, {_SEARCH_START}))
              AS range_from,
       {_RUN_TIME} AS range_to
FROM wanted WHERE range_from < range_to
"""

GAP_REFILL_RANGES = f"""
SELECT coin_id, min(missing) AS range_from, max(missing) + INTERVAL 1 HOUR AS range_to,
       count(DISTINCT gap_from) AS gaps, count(*) AS missing_hours
FROM (SELECT *, date_trunc('hour', gap_from) + to_hours(unnest(range(missing_hours)) + 1) AS missing
      FROM ({PRICE_GAPS}))
GROUP BY coin_id, floor(date_diff('hour', {_PRICE_START}, missing) / (80 * 24))
"""

REPLAY_BACKFILL_WALK = f"""
WITH RECURSIVE {CHUNKS},
steps AS MATERIALIZED (
    SELECT coin_id, currency, request_id, stage, range_from,
           CASE WHEN status = 'error' THEN stage
                WHEN status = 'empty' THEN if(stage = 'window', 'probe', NULL)
                WHEN cadence = 'daily' AND stage <> 'refine' THEN 'refine'
                WHEN last_at IS NOT NULL THEN 'window' END AS next_stage,
           CASE WHEN next_stage IS NULL THEN NULL
                WHEN status <> 'ok' THEN range_from
                WHEN next_stage = 'refine' THEN first_at
                ELSE last_at + INTERVAL 1 MINUTE END AS next_from
    FROM chunks
),
walk AS (
    SELECT coin_id, currency, min(request_id) - 1 AS request_id, 0::BIGINT AS calls,
           count(*) AS stray_calls, 'window' AS next_stage, {_PRICE_START} AS next_from
    FROM steps GROUP BY coin_id, currency
    UNION ALL
    SELECT s.coin_id, s.currency, s.request_id, calls + 1, stray_calls - 1, s.next_stage,
           s.next_from
    FROM walk w JOIN steps s
      ON s.coin_id = w.coin_id AND s.currency = w.currency AND s.request_id > w.request_id
     AND s.stage = w.next_stage AND s.range_from = w.next_from
    QUALIFY s.request_id = min(s.request_id) OVER (PARTITION BY s.coin_id, s.currency)
)
SELECT * EXCLUDE (request_id) FROM walk
QUALIFY calls = max(calls) OVER (PARTITION BY coin_id, currency)
"""
