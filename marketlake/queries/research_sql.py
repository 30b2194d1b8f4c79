"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.research`."""

from marketlake.queries.shared_sql import COINS, HOURLY, close_at, pearson


def _price_interest_sql(grain: str) -> str:
    return f"""
    WITH {COINS}
    SELECT coin_id, ticker, name, keyword, t.recorded_at, trend_value, currency, price, market_cap,
           volume
    FROM lake_metrics m JOIN lake_trends t USING (coin_id) JOIN coins USING (coin_id)
    WHERE date_trunc('{grain}', m.recorded_at) = date_trunc('{grain}', t.recorded_at)
      AND contains(keyword, 'token')
    """


PRICE_INTEREST_DAILY = _price_interest_sql("day")

PRICE_INTEREST_HOURLY = _price_interest_sql("hour")

EARLIEST_PRICE_INTEREST = f"""
SELECT * FROM ({PRICE_INTEREST_DAILY})
ORDER BY recorded_at, coin_id, keyword, trend_value, currency, price, market_cap, volume LIMIT 100
"""

COMBINED_FACT_TABLE = """
SELECT m.*, token_at, token_interest, coin_at, coin_interest
FROM lake_metrics m
ASOF LEFT JOIN (SELECT coin_id, recorded_at AS token_at, avg(trend_value) AS token_interest
                FROM lake_trends WHERE ends_with(keyword, ' token') GROUP BY ALL) t
  ON t.coin_id = m.coin_id AND m.recorded_at >= token_at
ASOF LEFT JOIN (SELECT coin_id, recorded_at AS coin_at, avg(trend_value) AS coin_interest
                FROM lake_trends WHERE ends_with(keyword, ' coin') GROUP BY ALL) c
  ON c.coin_id = m.coin_id AND m.recorded_at >= coin_at
"""

SQL_MONTHLY_SUMMARY = f"""
WITH {COINS}, {HOURLY}
SELECT coin_id, ticker, name, year(period)::INTEGER AS year, month(period)::INTEGER AS month,
       samples, min_price, avg_price, max_price, coalesce(readings, 0) AS readings, avg_interest
FROM (SELECT coin_id, date_trunc('month', recorded_at) AS period, count(*) AS samples,
             min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
      FROM priced GROUP BY ALL)
LEFT JOIN (SELECT coin_id, date_trunc('month', recorded_at) AS period, count(*) AS readings,
                  avg(trend_value) AS avg_interest
           FROM lake_trends GROUP BY ALL) USING (coin_id, period)
JOIN coins USING (coin_id)
"""

DAILY_BARS = f"""
WITH {HOURLY},
bars AS (
    SELECT coin_id, recorded_at::DATE AS recorded_date, arg_min(price, recorded_at) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           arg_max(price, recorded_at) AS close_price,
           last(if(market_cap >= 0 AND isfinite(market_cap), market_cap, NULL) ORDER BY recorded_at)
               AS market_cap,
           last(if(volume >= 0 AND isfinite(volume), volume, NULL) ORDER BY recorded_at) AS volume,
           count(*) AS samples
    FROM priced GROUP BY ALL
)
SELECT b.*, b.close_price / p.close_price - 1 AS day_return
FROM bars b LEFT JOIN bars p ON p.coin_id = b.coin_id AND p.recorded_date = b.recorded_date - 1
"""

HOURLY_PRICE_GRID = f"""
WITH {HOURLY},
grid AS (
    SELECT coin_id,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM closes GROUP BY coin_id
)
SELECT g.*, close_price, source_at, c.hour_start < g.hour_start AS is_filled
FROM grid g ASOF JOIN closes c ON c.coin_id = g.coin_id AND g.hour_start >= c.hour_start
"""

ROLLING_PRICE_FEATURES = f"""
WITH {HOURLY}
SELECT coin_id, hour_start, close_price, avg(close_price) OVER one_day AS mean_24h,
       avg(close_price) OVER one_week AS mean_168h, min(close_price) OVER one_day AS low_24h,
       max(close_price) OVER one_day AS high_24h, count(r) OVER one_day AS returns_24h,
       stddev_samp(r) OVER one_day AS volatility_24h
FROM closes LEFT JOIN returns USING (coin_id, hour_start)
WINDOW one_day AS (PARTITION BY coin_id ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING),
       one_week AS (PARTITION BY coin_id ORDER BY hour_start RANGE INTERVAL 167 HOURS PRECEDING)
"""

SMOOTHED_PRICE_TREND = f"""
WITH RECURSIVE {HOURLY},
numbered AS MATERIALIZED (
    SELECT coin_id, hour_start, close_price,
           row_number() OVER (PARTITION BY coin_id ORDER BY hour_start) AS n
    FROM closes
),
smoothed AS (
    SELECT *, close_price AS ema_fast, close_price AS ema_slow FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.*, ema_fast + 2 / 25 * (c.close_price - ema_fast),
           ema_slow + 2 / 169 * (c.close_price - ema_slow)
    FROM smoothed s JOIN numbered c ON c.coin_id = s.coin_id AND c.n = s.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed
"""

MAX_DRAWDOWN = f"""
WITH {HOURLY},
falls AS (
    SELECT *, 1 - price / peak AS drawdown
    FROM (SELECT *, max(price) OVER (PARTITION BY coin_id ORDER BY recorded_at) AS peak FROM priced)
),
worst AS (
    SELECT coin_id, drawdown, peak, if(drawdown > 0, recorded_at, NULL) AS trough_at FROM falls
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY drawdown DESC, recorded_at) = 1
)
SELECT coin_id, drawdown,
       min(recorded_at) FILTER (price = peak AND recorded_at <= trough_at) AS peak_at, trough_at,
       min(recorded_at) FILTER (price >= peak AND recorded_at > trough_at) AS recovered_at
FROM worst JOIN priced USING (coin_id) GROUP BY coin_id, drawdown, trough_at
"""

SORTED_RETURNS = (
    f"WITH {HOURLY} SELECT coin_id, list(r ORDER BY r) FROM returns GROUP BY coin_id"
)

SORTED_TURNOVERS = """
SELECT recorded_at::DATE, list_sort(list(volume / market_cap)) FROM lake_metrics
WHERE market_cap > 0 AND isfinite(market_cap) AND volume >= 0 AND isfinite(volume) GROUP BY 1
"""

TOP_MOVERS = f"""
SELECT recorded_date, if(day_return > 0, 'gain', 'loss') AS direction,
       (row_number() OVER (PARTITION BY recorded_date, day_return > 0
                           ORDER BY abs(day_return) DESC, coin_id))::INTEGER AS place,
       coin_id, close_price, day_return
FROM ({DAILY_BARS}) WHERE day_return <> 0 QUALIFY place <= 10
"""

MARKET_INDEX = f"""
WITH {HOURLY}
SELECT *, 100 * product(1 + market_return) OVER (ORDER BY hour_start) AS index_level
FROM (SELECT hour_start, count(*) AS members,
             sum(gain * previous_cap) / sum(previous_cap) AS market_return
      FROM returns JOIN top_coins USING (coin_id)
      WHERE previous_cap > 0 AND isfinite(previous_cap) GROUP BY hour_start)
"""

MARKET_BREADTH = f"""
WITH {HOURLY}
SELECT *, (sum(advancing - declining) OVER (ORDER BY hour_start))::BIGINT AS advance_line
FROM (SELECT hour_start, count(*) FILTER (r > 0) AS advancing, count(*) FILTER (r < 0) AS declining,
             count(*) FILTER (r = 0) AS unchanged, median(r) AS median_return
      FROM returns GROUP BY hour_start)
"""

MARKET_CAP_RANKING = """
WITH caps AS (
    SELECT recorded_at::DATE AS recorded_date, coin_id,
           arg_max(market_cap, recorded_at) AS market_cap
    FROM lake_metrics WHERE market_cap > 0 AND isfinite(market_cap) GROUP BY ALL
),
ranks AS (
    SELECT *, (row_number() OVER (PARTITION BY recorded_date
                                  ORDER BY market_cap DESC, coin_id))::INTEGER AS cap_rank,
           market_cap / sum(market_cap) OVER (PARTITION BY recorded_date) AS dominance
    FROM caps
)
SELECT r.*, p.cap_rank AS previous_rank
FROM ranks r LEFT JOIN ranks p ON p.coin_id = r.coin_id AND p.recorded_date = r.recorded_date - 1
"""

MARKET_BETA = f"""
WITH {HOURLY}
SELECT coin_id, count(*) AS pairs,
       if(count(DISTINCT market_return) > 1, regr_slope(r, market_return), NULL) AS beta,
       if(count(DISTINCT market_return) > 1, regr_intercept(r, market_return), NULL) AS alpha,
       pow({pearson("r", "market_return")}, 2) AS r_squared
FROM returns JOIN market USING (hour_start) GROUP BY coin_id HAVING pairs >= 24
"""

TOP_COIN_CORRELATIONS = f"""
WITH {HOURLY}
SELECT e.coin_id, t.coin_id AS top_coin_id, count(*) AS pairs,
       {pearson("e.r", "t.r")} AS correlation
FROM returns e JOIN returns t ON t.hour_start = e.hour_start AND t.coin_id <> e.coin_id
WHERE e.coin_id IN (FROM exchange_coins) AND t.coin_id IN (FROM top_coins)
GROUP BY e.coin_id, t.coin_id HAVING pairs >= 24
"""

INTEREST_BY_WEEKDAY_HOUR = """
SELECT CASE WHEN keyword LIKE '% token' THEN 'token' WHEN keyword LIKE '% coin' THEN 'coin'
            ELSE 'other' END AS keyword_type,
       (dayofweek(recorded_at) + 1)::INTEGER AS weekday, hour(recorded_at)::INTEGER AS hour,
       count(*) AS readings, count(DISTINCT coin_id) AS coins, avg(trend_value) AS avg_interest
FROM lake_trends GROUP BY ALL
"""

KEYWORD_COMPARISON = f"""
WITH {HOURLY}
SELECT * REPLACE (coalesce(shared_hours, 0) AS shared_hours)
FROM (SELECT coin_id, count(token_interest) AS token_hours, count(coin_interest) AS coin_hours,
             avg((token_interest = 0)::INTEGER) AS token_zero_share,
             avg((coin_interest = 0)::INTEGER) AS coin_zero_share
      FROM interest GROUP BY coin_id HAVING token_hours + coin_hours > 0)
LEFT JOIN (SELECT coin_id, count(*) AS shared_hours,
                  if(count(*) >= 3, {pearson("token_interest", "coin_interest")}, NULL)
                      AS correlation
           FROM interest WHERE token_interest IS NOT NULL AND coin_interest IS NOT NULL
           GROUP BY coin_id) USING (coin_id)
"""

INTEREST_LEAD_LAG = f"""
WITH {HOURLY}
SELECT c.coin_id, lag_hours::INTEGER AS lag_hours, count(*) AS pairs,
       {pearson("change", "r")} AS correlation
FROM (SELECT *, unnest(range(-24, 25)) AS lag_hours FROM changes) c
JOIN returns p ON p.coin_id = c.coin_id AND p.hour_start = c.hour_start + to_hours(lag_hours)
GROUP BY c.coin_id, lag_hours HAVING pairs >= 24
"""

INTEREST_SPIKE_RETURNS = f"""
WITH {HOURLY},
spikes AS (
    SELECT coin_id, hour_start, interest, avg(interest) OVER w AS baseline FROM interest
    WINDOW w AS (PARTITION BY coin_id ORDER BY hour_start
                 RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
    QUALIFY count(*) OVER w >= 12 AND interest > 2 * baseline + 0.000001
)
SELECT *, ln({close_at("s", 0)} / {close_at("s", -24)}) AS return_before,
       ln({close_at("s", 1)} / {close_at("s", 0)}) AS return_1h,
       ln({close_at("s", 24)} / {close_at("s", 0)}) AS return_24h
FROM spikes s
"""
