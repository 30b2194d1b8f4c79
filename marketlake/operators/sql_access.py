"""SQL access to the star schema for analysts."""

from pyspark.sql import DataFrame

# Each fact is aggregated before the join to avoid fan-out. Year and month are derived from the
# timestamp: joining the time dimension would give the same result but cost two more shuffles.
MONTHLY_SUMMARY = """
WITH monthly_prices AS (
    SELECT coin_id, year(recorded_at) AS year, month(recorded_at) AS month, count(*) AS samples,
           min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
    FROM coin_metrics
    WHERE price > 0 AND price < double('inf')
    GROUP BY ALL
), monthly_interest AS (
    SELECT coin_id, year(recorded_at) AS year, month(recorded_at) AS month, count(*) AS readings,
           avg(trend_value) AS avg_interest
    FROM trends
    GROUP BY ALL
)
SELECT coin_id, ticker, name, year, month, samples, min_price, avg_price, max_price,
       coalesce(readings, 0) AS readings, avg_interest
FROM monthly_prices
LEFT JOIN monthly_interest USING (coin_id, year, month)
JOIN coins USING (coin_id)
"""


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each table under its name as a session-scoped temporary view for ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
