"""DuckDB SQL for the expected final results of :mod:`marketlake.queries.streams`."""

from marketlake.queries.shared_sql import CHUNKS, HOURLY, PRICES, READINGS, SEARCHES

_TICKS = f"""{PRICES},
usable AS (
    SELECT coin_id, recorded_at, price, landed_at FROM price_rows
    WHERE coin_id IS NOT NULL AND recorded_at IS NOT NULL AND price > 0 AND isfinite(price)
),
ticks AS (SELECT DISTINCT coin_id, recorded_at, price FROM usable)"""

STREAM_INGEST_METRICS = f"""
WITH {PRICES}
SELECT * EXCLUDE (landed_at)
FROM complete_price_rows ANTI JOIN lake_metrics USING (coin_id, recorded_at)
QUALIFY row_number() OVER (
    PARTITION BY coin_id, recorded_at ORDER BY landed_at, price, market_cap, volume) = 1
"""

STREAM_INGEST_TRENDS = f"""
WITH {READINGS}
SELECT * FROM lake_trends UNION ALL (FROM complete_readings EXCEPT FROM lake_trends)
"""

STREAM_DECODE_CHARTS = f"""
WITH {CHUNKS}
SELECT coin_id, currency, count(*) AS responses, count(*) FILTER (kept) AS kept_chunks,
       coalesce(sum(samples) FILTER (kept), 0)::BIGINT AS rows_written,
       min(first_at) FILTER (kept) AS first_at, max(last_at) FILTER (kept) AS last_at
FROM (SELECT *, cadence <> 'daily' AS kept FROM chunks) GROUP BY coin_id, currency
"""

STREAM_DECODE_INTEREST = f"""
WITH {SEARCHES}
SELECT row_index, date, nullif(keyword_interest, '') AS keyword_interest, keyword, coin_id
FROM searched
"""

STREAM_LATEST_PRICE = f"""
WITH {_TICKS}
SELECT * FROM usable
QUALIFY row_number() OVER (
    PARTITION BY coin_id ORDER BY recorded_at DESC, landed_at DESC, price DESC) = 1
"""

STREAM_HOURLY_BARS = f"""
WITH {_TICKS}
SELECT coin_id, date_trunc('hour', recorded_at) AS hour_start,
       first(price ORDER BY recorded_at, price) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY recorded_at, price) AS close_price,
       count(*) AS samples
FROM ticks GROUP BY ALL
"""

STREAM_PRICE_INTEREST = f"""
WITH {_TICKS}, {READINGS}
SELECT coin_id, p.recorded_at AS price_at, price, keyword, t.recorded_at AS trend_at, trend_value
FROM ticks p JOIN complete_readings t USING (coin_id)
WHERE date_trunc('hour', p.recorded_at) = date_trunc('hour', t.recorded_at)
  AND contains(keyword, 'token')
"""

STREAM_LANDING_QUALITY = f"""
WITH {PRICES},
judged AS (
    SELECT *, coin_id IS NULL OR recorded_at IS NULL OR price IS NULL OR market_cap IS NULL
                  OR volume IS NULL AS is_incomplete,
           row_number() OVER (PARTITION BY coin_id, recorded_at, price, market_cap, volume
                              ORDER BY landed_at) = 1 AND NOT is_incomplete AS is_new
    FROM price_rows
)
SELECT landed_at, count(*) AS row_count, count(*) FILTER (is_incomplete) AS incomplete_rows,
       count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (NOT is_new AND NOT is_incomplete) AS repeated_rows,
       count(*) FILTER (is_new AND recorded_at < landed_at - INTERVAL 24 HOURS) AS late_rows
FROM judged GROUP BY landed_at
"""

STREAM_COVERAGE_SPANS = f"""
WITH {PRICES},
steps AS (
    SELECT *, recorded_at - lag(recorded_at) OVER (PARTITION BY coin_id ORDER BY recorded_at) AS gap
    FROM (SELECT DISTINCT coin_id, recorded_at FROM prices) WHERE COLUMNS(*) IS NOT NULL
)
SELECT coin_id, min(recorded_at) AS span_from, max(recorded_at) AS span_to, count(*) AS samples
FROM (SELECT *, sum(if(gap >= INTERVAL 2 HOURS, 1, 0))
                    OVER (PARTITION BY coin_id ORDER BY recorded_at) AS span_no
      FROM steps)
GROUP BY coin_id, span_no
"""

STREAM_ISSUE_FORECASTS = f"""
WITH {_TICKS}, {READINGS}, {HOURLY},
stored_scores AS (
    SELECT coin_id, date_trunc('hour', recorded_at) AS hour_start, avg(trend_value) AS score
    FROM (SELECT DISTINCT * FROM lake_trends) GROUP BY ALL
),
clipped AS (SELECT coin_id, hour_start, least(greatest(r, -0.1), 0.1) AS r FROM returns),
moments AS (
    SELECT avg(x) AS mx, avg(z) AS mz, avg(y) AS my, var_pop(x) AS xx, var_pop(z) AS zz,
           covar_pop(x, z) AS xz, covar_pop(x, y) AS xy, covar_pop(z, y) AS zy
    FROM (SELECT c.r AS x, s.score - p.score AS z, n.r AS y
          FROM clipped c JOIN stored_scores s USING (coin_id, hour_start)
          JOIN stored_scores p
            ON p.coin_id = c.coin_id AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
          JOIN clipped n
            ON n.coin_id = c.coin_id AND n.hour_start = c.hour_start + INTERVAL 1 HOUR)
),
model AS (
    SELECT (xy * zz - zy * xz) / nullif(xx * zz - xz * xz, 0) AS b,
           (zy * xx - xy * xz) / nullif(xx * zz - xz * xz, 0) AS c, my - b * mx - c * mz AS a
    FROM moments
),
runs AS (SELECT landed_at AS issued_at FROM raw_prices UNION SELECT landed_at FROM raw_trends),
known_closes AS (
    SELECT issued_at, coin_id, date_trunc('hour', recorded_at) AS hour_start,
           last(price ORDER BY recorded_at, landed_at, price) AS close_price
    FROM runs JOIN (FROM usable UNION ALL
                    SELECT coin_id, recorded_at, price, '-infinity'::TIMESTAMP FROM priced)
      ON landed_at <= issued_at
    GROUP BY ALL
),
known_scores AS (
    SELECT issued_at, coin_id, date_trunc('hour', recorded_at) AS hour_start,
           avg(trend_value) AS score
    FROM (SELECT DISTINCT * EXCLUDE (landed_at)
          FROM runs JOIN (FROM reading_rows UNION ALL
                          SELECT *, '-infinity'::TIMESTAMP FROM lake_trends)
            ON landed_at <= issued_at
          WHERE COLUMNS(*) IS NOT NULL)
    GROUP BY ALL
),
hours AS (FROM known_closes FULL JOIN known_scores USING (issued_at, coin_id, hour_start)),
inputs AS (
    SELECT h.issued_at, h.coin_id, h.hour_start, h.close_price,
           least(greatest(coalesce(ln(h.close_price / p.close_price), 0), -0.1), 0.1) AS x,
           coalesce(h.score - p.score, 0) AS z
    FROM hours h JOIN exchange_coins USING (coin_id)
    LEFT JOIN hours p ON p.issued_at = h.issued_at AND p.coin_id = h.coin_id
                     AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
    WHERE h.close_price IS NOT NULL
    QUALIFY h.hour_start = max(h.hour_start) OVER (PARTITION BY h.issued_at, h.coin_id)
)
SELECT issued_at, coin_id, hour_start, close_price,
       close_price * exp(coalesce(a + b * x + c * z, 0)) AS predicted_close
FROM inputs, model
"""
