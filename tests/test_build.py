"""Tests for building the lake from a small raw zone, with hand-computed expected results."""

from pathlib import Path

import pytest

from marketlake.operators import quality, star
from marketlake.operators.price_interest import price_interest, filter_by_keyword
from marketlake.operators.quality import QualityError
from marketlake.plans import build
from marketlake.sources.tables import DatePartitionedTable
from tests.support import parse_timestamp, get_file_mtimes, collect_sorted_rows, table

# Both coins and their accounts are fictional.
META_CSV = """\
id,symbol,name,block_time_in_minutes,hashing_algorithm,genesis_date,twitter_screen_name,\
subreddit_url,description,github_url
alpha,alp,Alpha,10,SHA-256,2015-03-01,alpha_hq,https://example.org/r/alpha,"Fast, ""cheap""
and open",https://example.org/alpha
beta,btoken,Beta,0,,,,,N/A,
beta,btoken,Beta,0,,,,,N/A,
"""
PRICES_CSV = """\
date,price_usd,mcap_usd,volume_usd,coin_id
2022-01-01 00:03:12.345,1.5,1500.0,10.0,alpha
2022-01-01 00:03:12.345,1.50,1500,10,alpha
2022-01-01 01:00:00.000,1.75,1750.0,12.0,alpha
2022-01-02 00:01:00.000,2.0,2000.0,8.0,alpha
2022-01-01 00:04:00.000,1.2e-05,0.0,3.0,beta
"""
TRENDS_CSV = """\
,date,keyword_interest,keyword,coin_id
0,2022-01-01 00:00:00,40,alp token,alpha
1,2022-01-01 01:00:00,57.0,alp token,alpha
2,2022-01-01 01:00:00,57,alp token,alpha
0,2022-01-01 00:00:00,100,alp coin,alpha
0,2022-01-01 00:00:00,0,btoken coin,beta
"""
CONFLICTING_PRICES_CSV = (
    "2022-01-02 00:01:00,3,1,1,alpha\n2022-01-02 00:01:00,4,1,1,alpha\n"
)
CONFLICTING_SCORE_CSV = "3,2022-01-01 01:00:00,58,alp token,alpha\n"


def land(raw, prices: str = "", trends: str = "") -> None:
    files = {
        raw.meta: META_CSV,
        raw.prices: PRICES_CSV + prices,
        raw.trends: TRENDS_CSV + trends,
    }
    for folder, text in files.items():
        folder.create()
        Path(folder.path, "rows.csv").write_text(text)


def count_table_rows(lake) -> dict[str, int]:
    return {name: df.count() for name, df in lake.read().items()}


def test_valid_files_build_star_schema_and_support_example_join(raw, lake):
    land(raw)
    result = build.build_lake(raw, lake)
    assert result.failure is None
    assert collect_sorted_rows(result.report, "published") == [(True,)] * 4
    assert count_table_rows(lake) == {
        "coins": 2,
        "coin_metrics": 4,
        "trends": 4,
        "time": 5,
    }

    coins, metrics, trends, time_dim = lake.read().values()
    assert collect_sorted_rows(coins, "description") == [
        (None,),
        ('Fast, "cheap"\nand open',),
    ]
    columns = "keyword", "trend_value", "price"
    expected_hourly = [
        ("alp token", 40, 1.5),
        ("alp token", 57, 1.75),
        ("btoken coin", 0, 1.2e-5),
    ]
    expected_daily = sorted(
        [*expected_hourly, ("alp token", 40, 1.75), ("alp token", 57, 1.5)]
    )
    assert (
        collect_sorted_rows(price_interest(metrics, trends, coins, "hour"), *columns)
        == expected_hourly
    )
    assert (
        collect_sorted_rows(price_interest(metrics, trends, coins, "day"), *columns)
        == expected_daily
    )

    trends_with_calendar = star.with_calendar(filter_by_keyword(trends), time_dim)
    joined = star.with_calendar(metrics, time_dim).join(
        trends_with_calendar, ["coin_id", "year", "month", "day"]
    )
    assert (
        collect_sorted_rows(star.with_coin_names(joined, coins), *columns)
        == expected_daily
    )


def test_failed_quality_check_leaves_existing_lake_unchanged(raw, lake, tmp_path):
    land(raw)
    build.build_lake(raw, lake)
    before = get_file_mtimes(tmp_path / "lake")
    land(raw, trends="3,2022-01-05 00:00:00,<1,alp token,alpha\n")
    result = build.build_lake(raw, lake)
    assert ("trends", 5, 0, 1, False) in collect_sorted_rows(result.report)
    with pytest.raises(QualityError, match="table trends fails rule null_value"):
        result.raise_on_failure()
    assert get_file_mtimes(tmp_path / "lake") == before


@pytest.mark.parametrize(
    "prices, broken",
    [
        (CONFLICTING_PRICES_CSV, ("duplicate_key", 1)),
        (CONFLICTING_PRICES_CSV + "x,1,1,1,alpha\n", ("duplicate_key", 1)),
        ("2022-01-03,abc,1,1,alpha\n2022-01-03,1,1,,\n", ("null_value", 2)),
        ("2022-01-03,NaN,-1,0,alpha\n2022-01-03,NaN,-1,0,alpha\n", None),
    ],
)
def test_price_quality_check_reports_first_failed_rule(raw, prices, broken):
    land(raw, prices)
    audit = quality.audit_metrics(star.build_metrics_fact(raw.read_prices())).first()
    failure = quality.find_first_failure("coin_metrics", audit)
    assert (failure and (failure.rule, failure.violations)) == broken


def test_trends_quality_check_rejects_conflicting_scores_only_in_strict_mode(spark):
    key = ("a", parse_timestamp("2022-01-01"), "a token")
    conflicting = table(spark, "lake_trends", [(*key, 101), (*key, 5)])
    quality.enforce_quality("trends", conflicting)
    with pytest.raises(QualityError, match="conflicting_score"):
        quality.enforce_quality("trends", conflicting, strict=True)
    with pytest.raises(QualityError, match="duplicate_row with 2"):
        quality.enforce_quality("trends", conflicting.union(conflicting))


def test_rerun_completes_build_after_failure_between_writes(raw, lake, monkeypatch):
    land(
        raw,
        CONFLICTING_PRICES_CSV + "2022-01-01 01:00:00,,1,1,alpha\n",
        CONFLICTING_SCORE_CSV + "4,NaT,1,k,alpha\n",
    )
    original_replace = DatePartitionedTable.replace

    def fail_on_time_table(self, df):
        if self.name == "time":
            raise ConnectionError("stopped")
        original_replace(self, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DatePartitionedTable, "replace", fail_on_time_table)
        build.build_lake_with_quarantine(raw, lake)
    build.build_lake_with_quarantine(raw, lake)

    assert count_table_rows(lake) == {
        "coins": 2,
        "coin_metrics": 3,
        "trends": 5,
        "time": 4,
    }
    assert collect_sorted_rows(
        lake.quarantine.read("coin_metrics"), "price", "reason"
    ) == [
        (None, "incomplete"),
        *[(price, "contradicts_incoming_row") for price in (2.0, 3.0, 4.0)],
    ]
    assert collect_sorted_rows(lake.quarantine.read("trends")) == [
        ("alpha", None, "k", 1, "incomplete")
    ]
