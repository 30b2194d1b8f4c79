"""Tests that approximate aggregates stay within their stated error bounds."""

import bisect

import pytest

from marketlake.operators.market import TURNOVER_QUANTILES
from marketlake.operators.prices import RETURN_QUANTILES
from marketlake.queries import auditing, auditing_sql, research
from marketlake.queries.research_sql import SORTED_RETURNS, SORTED_TURNOVERS
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


def query_exact_rows(statement: str, data_dir: str) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()
    )


@pytest.mark.parametrize(
    "query, statement, quantiles, error",
    [
        (research.approx_return_quantiles, SORTED_RETURNS, RETURN_QUANTILES, 0.002),
        (
            research.approx_turnover_quantiles,
            SORTED_TURNOVERS,
            TURNOVER_QUANTILES,
            0.005,
        ),
    ],
    ids=["returns", "turnover"],
)
def test_approx_quantiles_are_input_values_within_rank_error(
    spark, data_dir, query, statement, quantiles, error
):
    groups = zip(
        collect_sorted_rows(query(spark, data_dir)),
        query_exact_rows(statement, data_dir),
        strict=True,
    )
    for (key, count, *estimates), (exact_key, values) in groups:
        assert (key, count) == (exact_key, len(values))
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles.values(), estimates, strict=True):
            min_rank = bisect.bisect_left(values, estimate - abs(estimate) * 1e-12) + 1
            max_rank = bisect.bisect_right(values, estimate + abs(estimate) * 1e-12)
            tolerance = error * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimated = collect_sorted_rows(auditing.approx_distinct_profile(spark, data_dir))
    exact = query_exact_rows(auditing_sql.EXACT_DISTINCT_PROFILE, data_dir)
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
