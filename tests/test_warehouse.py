"""Tests for the analytics warehouse load, using small inputs with hand-computed expected values."""

import math
from datetime import date

import pytest

from marketlake.operators import marts, star
from marketlake.operators.quality import QualityError
from marketlake.plans.warehouse import load_warehouse
from tests.support import parse_timestamp, get_file_mtimes, collect_sorted_rows, table

EVE = date(2021, 12, 31)
NEW_YEAR = date(2022, 1, 1)


@pytest.fixture
def tables(spark):
    metric_rows = [
        ("a", parse_timestamp("2021-12-31 10:00"), "usd", 4.0, 40.0, 1.0),
        ("a", parse_timestamp("2021-12-31 23:00"), "usd", 2.0, 20.0, 2.0),
        ("a", parse_timestamp("2022-01-01 09:00"), "usd", 3.0, 30.0, 3.0),
        ("a", parse_timestamp("2022-01-01 10:00"), "usd", math.nan, 9.0, 9.0),
    ]
    trend_rows = [
        ("a", parse_timestamp("2022-01-01"), "a token", 10),
        ("a", parse_timestamp("2022-01-01"), "a coin", 20),
        ("nameless", parse_timestamp("2022-01-01"), "n token", 60),
    ]
    meta_df = table(spark, "raw_coin_meta", [("a", "alp", "Alpha", *[None] * 7)])
    fact_dfs = table(spark, "lake_metrics", metric_rows), table(
        spark, "lake_trends", trend_rows
    )
    return star.build_coins_dimension(meta_df), *fact_dfs


def test_load_is_idempotent_and_registers_catalog_tables(spark, tables, folder):
    for _ in range(2):
        load_warehouse(*tables, folder, "by_hand")
    assert collect_sorted_rows(spark.table("by_hand.mart_market_day")) == [
        (EVE, 1, 20.0, 2.0, 0, 0, None, 2, 0),
        (NEW_YEAR, 1, 30.0, 3.0, 1, 0, 30.0, 1, 3),
    ]
    assert collect_sorted_rows(spark.table("by_hand.mart_coin_overview")) == [
        ("a", "alp", "Alpha", EVE, NEW_YEAR, 3.0, 30.0, 2.0, 4.0, 3, 2),
        ("nameless", None, None, NEW_YEAR, NEW_YEAR, None, None, None, None, 0, 1),
    ]
    star_join_df = spark.sql(
        """SELECT coin_id, has_metadata, weekday, token_interest FROM by_hand.fact_coin_day
           JOIN by_hand.dim_coin USING (coin_id) JOIN by_hand.dim_date USING (recorded_date)"""
    )
    assert collect_sorted_rows(star_join_df) == [
        ("a", True, 6, None),
        ("a", True, 7, 10.0),
        ("nameless", False, 7, 60.0),
    ]


def test_load_publishes_nothing_when_daily_fact_drops_rows(tables, folder, monkeypatch):
    original_coin_days = marts.coin_days
    monkeypatch.setattr(
        marts,
        "coin_days",
        lambda *fact_dfs: original_coin_days(*fact_dfs).filter("samples > 0"),
    )
    with pytest.raises(QualityError, match="all_readings_loaded with 1"):
        load_warehouse(*tables, folder, "never_made")
    assert not get_file_mtimes(folder.path)
