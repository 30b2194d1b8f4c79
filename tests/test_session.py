"""Tests for helpers that operate on a caller-owned SparkSession."""

import time

import pytest

from marketlake.session import cached, default_setting, run_concurrently

CONFIG_KEY = "spark.sql.pivotMaxValues"


def test_default_setting_persists_until_last_context_exits(spark):
    with default_setting(spark, CONFIG_KEY, 7):
        with pytest.raises(ConnectionError), default_setting(spark, CONFIG_KEY, 7):
            raise ConnectionError("stopped")
        assert spark.conf.get(CONFIG_KEY) == "7"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_default_setting_does_not_override_explicit_config(spark):
    session = spark.newSession()
    session.conf.set(CONFIG_KEY, 3)
    with default_setting(session, CONFIG_KEY, 7):
        assert session.conf.get(CONFIG_KEY) == "3"
    assert session.conf.get(CONFIG_KEY) == "3"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def run_slow_action():
        time.sleep(0.3)
        completed.append(True)

    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert completed


def test_cached_unpersists_on_error(spark):
    df = spark.range(5)
    with pytest.raises(ConnectionError), cached(df):
        assert df.storageLevel.useDisk
        raise ConnectionError("stopped")
    assert not df.storageLevel.useDisk
