"""Multi-currency price table. Prices are stored as collected, with no currency conversion.

The table key includes the currency. The research jobs expect one price per coin and timestamp, so
this table belongs in a separate lake.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from marketlake import schemas
from marketlake.operators import charts, merge, quality, request_plans
from marketlake.session import cached, run_concurrently
from marketlake.sources.files import Scratch
from marketlake.sources.lake import Lake


def build_quotes(chart_responses: DataFrame, lake: Lake) -> None:
    """Overwrite the lake's prices with the hourly samples from all charts and currencies.

    Incomplete samples and samples that conflict within a currency are quarantined.
    """
    history = charts.build_hourly_history(charts.decode_charts(chart_responses))
    samples = history.withColumnRenamed("date", "recorded_at").select(
        schemas.COIN_METRICS.names
    )
    with Scratch(lake.spark, "quotes") as scratch, cached(samples):
        validation = merge.validate_incoming_metrics(
            samples, stored=samples.limit(0), store=scratch.store, key=schemas.QUOTE_KEY
        )
        quality.enforce_quote_quality(validation.accepted)
        lake.recover()
        run_concurrently(
            lake.spark,
            partial(lake.quarantine.replace, "coin_metrics", validation.refused),
            partial(lake.coin_metrics.replace, validation.accepted),
        )


def plan_quotes(
    watch_lists: DataFrame,
    chart_responses: DataFrame,
    lake: Lake,
    currencies: Sequence[str],
    run_time: datetime,
    start: datetime = request_plans.PRICE_HISTORY_START,
) -> DataFrame:
    """Return stored and quarantined row counts and the next request range per coin and currency."""
    series = request_plans.get_quote_series(watch_lists, chart_responses, currencies)
    request_ranges = request_plans.plan_series_ranges(
        series, lake.coin_metrics.read(), run_time, start
    )
    quarantine_counts = (
        lake.quarantine.read("coin_metrics").groupBy(charts.SERIES_KEYS).count()
    )
    return request_ranges.join(quarantine_counts, charts.SERIES_KEYS, "left").select(
        *charts.SERIES_KEYS,
        "rows_stored",
        zeroifnull("count").alias("rows_quarantined"),
        "last_recorded_at",
        "last_price",
        "range_from",
        "range_to",
    )
