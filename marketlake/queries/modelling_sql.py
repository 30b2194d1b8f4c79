"""DuckDB SQL equivalents of the exact queries in :mod:`marketlake.queries.modelling`.

Fitted models have no SQL equivalent. Their tests refit them with NumPy on the inputs defined here.
"""

from marketlake.queries.shared_sql import HOURLY, close_at

MODEL_FEATURE_TABLE = f"""
WITH {HOURLY}
SELECT coin_id, hour_start, close_price, ln(close_price / {close_at("c", -1)}) AS return_1h,
       ln(close_price / {close_at("c", -24)}) AS return_24h, token_interest, coin_interest,
       market_return, ln({close_at("c", 1)} / close_price) AS target_1h,
       ln({close_at("c", 24)} / close_price) AS target_24h
FROM closes c JOIN exchange_coins USING (coin_id)
LEFT JOIN interest USING (coin_id, hour_start) LEFT JOIN market USING (hour_start)
"""

TRAINING_EXAMPLES = f"""
WITH {HOURLY}
SELECT c.coin_id, c.hour_start, c.r AS return_1h, change AS interest_change, n.r AS next_return,
       n.hour_start::DATE AS target_date, c.coin_id IN (FROM exchange_coins) AS on_exchange
FROM returns c JOIN changes USING (coin_id, hour_start)
JOIN returns n ON n.coin_id = c.coin_id AND n.hour_start = c.hour_start + INTERVAL 1 HOUR
"""

FORECAST_TARGETS = f"""
WITH {HOURLY}
SELECT * FROM (SELECT coin_id, hour_start, close_price, {close_at("c", 1)} AS actual_close
               FROM closes c JOIN exchange_coins USING (coin_id))
WHERE actual_close IS NOT NULL AND hour_start >= TIMESTAMP '2021-12-24 00:00:00'
"""

COIN_PROFILES = f"""
WITH {HOURLY}
SELECT *
FROM (SELECT coin_id, median(abs(r)) AS typical_move
      FROM returns GROUP BY coin_id HAVING count(*) >= 24)
JOIN (SELECT coin_id, avg(ln(volume)) AS log_volume
      FROM lake_metrics WHERE volume > 0 AND isfinite(volume) GROUP BY coin_id) USING (coin_id)
"""

TOP_COIN_RETURNS = f"""
WITH {HOURLY} SELECT coin_id, hour_start, r FROM returns JOIN top_coins USING (coin_id)
"""
