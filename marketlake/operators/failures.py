"""Report failed API calls across the three sources. Responses are keyed by source name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lower, max_by, struct

from marketlake.functions.documents import get_rejected_responses
from marketlake.operators.charts import parse_charts
from marketlake.operators.interest import parse_interest
from marketlake.operators.metadata import parse_metadata
from marketlake.operators.profiling import union_with_labels

PARSERS = {"meta": parse_metadata, "chart": parse_charts, "interest": parse_interest}


def _classify_responses(responses: dict[str, DataFrame]) -> DataFrame:
    """Parse and union all responses, adding their ``source`` and a failure ``reason``, if any."""
    parsed_by_source = {
        source: parse(responses[source]) for source, parse in PARSERS.items()
    }
    return union_with_labels(
        {source: df.drop("document") for source, df in parsed_by_source.items()},
        "source",
    )


def failed_calls(responses: dict[str, DataFrame]) -> DataFrame:
    """Return the calls that produced no usable data, with their arguments, body and ``reason``."""
    return get_rejected_responses(_classify_responses(responses))


def pending_retries(responses: dict[str, DataFrame]) -> DataFrame:
    """Return requests whose latest attempt failed, with failure counts for applying a retry limit.

    The request key excludes ``range_to``, which changes with the run time and so can differ between
    attempts of the same request.
    """
    request_keys = ["source", "coin_id", "currency", "keyword", "stage", "range_from"]
    latest_attempt = max_by(struct("range_to", "fetched_at", "reason"), "request_id")
    return (
        _classify_responses(responses)
        .withColumn("currency", lower("currency"))
        .groupBy(request_keys)
        .agg(
            latest_attempt.alias("latest"),
            count("*").alias("calls"),
            count("reason").alias("failed_calls"),
        )
        .select(*request_keys, "latest.*", "calls", "failed_calls")
        .filter(col("reason").isNotNull())
    )
