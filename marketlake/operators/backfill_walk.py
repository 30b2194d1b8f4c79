"""Derive the state of each coin's price history backfill from the landed responses.

A backfill requests one ``window`` at a time. An empty window triggers a ``probe`` of the remaining
time range, which skips the years before the coin was listed. A response with daily granularity
triggers a ``refine`` of its first months, a range short enough to return hourly data. Failed
requests are retried.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    lit,
    lower,
    max_by,
    struct,
    when,
    zeroifnull,
)

from marketlake.functions.times import utc
from marketlake.operators.charts import SERIES_KEYS, decode_charts
from marketlake.operators.graph import follow_chains
from marketlake.operators.ordered import (
    BLOCK,
    with_running_aggregates,
    with_range_blocks,
)
from marketlake.operators.request_plans import PRICE_HISTORY_START, WINDOW_LENGTH
from marketlake.schemas import DEFAULT_CURRENCY

# Range of a refine request, and the offset from a chunk's last sample to the next window's start.
REFINE_LENGTH = timedelta(days=90)
CURSOR_STEP = timedelta(minutes=1)


def _build_request(stage: Column | str, range_from: Column) -> Column:
    return struct(lit(stage).alias("stage"), range_from.alias("range_from"))


def _build_next_request() -> Column:
    """Return the stage and start time of the request after a chunk, or null if there is none."""
    status = col("status")
    stage = col("stage")
    range_from = col("range_from")
    needs_refine = (col("cadence") == "daily") & (stage != "refine")
    resume_at = col("last_at") + lit(CURSOR_STEP)
    return (
        when(status == "error", _build_request(stage, range_from))
        .when(
            (status == "empty") & (stage == "window"),
            _build_request("probe", range_from),
        )
        .when(needs_refine, _build_request("refine", col("first_at")))
        .when(resume_at.isNotNull(), _build_request("window", resume_at))
    )


def followup_ranges(
    watch_lists: DataFrame,
    responses: DataFrame,
    run_time: datetime,
    start: datetime = PRICE_HISTORY_START,
    currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Plan the next request for each incomplete series, so an interrupted backfill can resume.

    Only the latest response body per series is decoded. Watched coins without a response in
    ``currency`` begin at ``start``.
    """
    normalized_df = responses.withColumn("currency", lower("currency"))
    latest = max_by(struct("stage", "range_from", "range_to", "body"), "request_id")
    chunks = decode_charts(
        normalized_df.groupBy(SERIES_KEYS)
        .agg(latest.alias("r"))
        .select(*SERIES_KEYS, "r.*")
    )

    stage = col("next.stage")
    range_from = col("next.range_from")
    range_to = (
        when(col("status") == "error", col("range_to"))
        .when(stage == "probe", utc(run_time))
        .when(stage == "refine", range_from + lit(REFINE_LENGTH))
        .when(range_from < utc(run_time), range_from + lit(WINDOW_LENGTH))
    )
    next_requests = (
        chunks.withColumn("next", _build_next_request())
        .select(*SERIES_KEYS, stage, range_from, range_to.alias("range_to"))
        .filter(col("range_to").isNotNull())
    )
    watched_series = watch_lists.select(
        "coin_id", lit(currency.lower()).alias("currency")
    ).distinct()
    initial_requests = watched_series.join(
        normalized_df.select(SERIES_KEYS).distinct(), SERIES_KEYS, "left_anti"
    ).withColumns(
        {
            "stage": lit("window"),
            "range_from": utc(start),
            "range_to": utc(start + WINDOW_LENGTH),
        }
    )
    return next_requests.unionByName(initial_requests)


def replay_walk(
    responses: DataFrame, start: datetime = PRICE_HISTORY_START
) -> DataFrame:
    """Replay each series' request chain from its first window until an expected request is missing.

    Returns the number of ``calls`` in the chain, the ``stray_calls`` outside it, and the next
    pending request, which is null once the backfill is complete. To avoid looping over each series,
    every response is linked to its successor and the links are traversed by pointer doubling.
    """
    initial_request = _build_request("window", utc(start))
    steps = decode_charts(responses).select(
        *SERIES_KEYS,
        col("request_id").alias("node"),
        _build_request(col("stage"), col("range_from")).alias("call"),
        _build_next_request().alias("wanted"),
    )
    steps = with_range_blocks(steps, [*SERIES_KEYS, desc("node")])
    series = steps.groupBy(SERIES_KEYS).agg(
        count("*").alias("responses"),
        F.min(when(col("call") == initial_request, col("node"))).alias("node"),
    )
    start_nodes = series.select("node", lit(True).alias("is_start"))
    chains = follow_chains(_link_next_requests(steps).join(start_nodes, "node", "left"))
    end_nodes = chains.select(col("last_node").alias("node"), "length").join(
        steps, "node"
    )

    num_calls = zeroifnull("length")
    next_request = when(num_calls == 0, initial_request).otherwise(col("wanted"))
    return series.join(
        end_nodes.select(*SERIES_KEYS, "length", "wanted"), SERIES_KEYS, "left"
    ).select(
        *SERIES_KEYS,
        num_calls.alias("calls"),
        (col("responses") - num_calls).alias("stray_calls"),
        next_request["stage"].alias("next_stage"),
        next_request["range_from"].alias("next_from"),
    )


def _link_next_requests(steps: DataFrame) -> DataFrame:
    """Find each step's ``next_node``: the first later request in its series matching ``wanted``."""
    actual_requests = steps.select(
        *SERIES_KEYS, BLOCK, "node", "call", col("node").alias("answer")
    )
    expected_requests = steps.select(
        *SERIES_KEYS, BLOCK, "node", col("wanted").alias("call")
    )
    events = actual_requests.unionByName(expected_requests, allowMissingColumns=True)
    reverse_order = [desc("node"), asc_nulls_first("answer")]
    linked_df = with_running_aggregates(
        events, [*SERIES_KEYS, "call"], reverse_order, F.min, next_node=col("answer")
    )
    return linked_df.filter(col("answer").isNull()).select("node", "next_node")
