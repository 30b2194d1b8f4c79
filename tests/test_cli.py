"""End-to-end CLI tests covering the lifecycle of a lake."""

import json
from pathlib import Path

import pytest

from marketlake.cli import main
from marketlake.queries import building_sql
from marketlake.queries.catalog import QUERIES
from marketlake.queries.ingestion_sql import INGEST_PRICE_HISTORY
from marketlake.queries.trial import Trial
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    collect_sorted_rows,
    run_sql,
    table,
)


def test_batch_pipeline_from_responses_to_reports(spark, data_dirs, capsys):
    trial = Trial(spark, data_dirs["small"])
    trial.land("watch_lists", "meta_responses", "chart_responses", "interest_responses")
    root = trial.folder.path
    responses, raw, lake = (
        [f"--{n}", f"{root}/{n}"] for n in ("responses", "raw", "lake")
    )

    assert main(["run-all", *responses, *raw, *lake]) == 0
    count_sql = "SELECT coin_id, count(*) n FROM coin_metrics JOIN coins USING (coin_id) GROUP BY 1"
    assert main(["sql", count_sql, *lake, "--output", f"{root}/counts"]) == 0
    expected = run_sql(building_sql.RESPONSES_TO_LAKE, trial.data_dir).to_pylist()
    assert collect_sorted_rows(spark.read.parquet(f"{root}/counts")) == sorted(
        (coin["coin_id"], coin["price_rows"]) for coin in expected if coin["price_rows"]
    )

    row_count = trial.lake.coin_metrics.read().count()
    assert main(["load", *raw, *lake]) == 0
    assert main(["upsert-coins", *responses, *lake]) == 0
    assert trial.lake.coin_metrics.read().count() == row_count

    assert (
        main(
            ["warehouse", *lake, "--warehouse", f"{root}/marts", "--database", "by_cli"]
        )
        == 0
    )
    assert spark.table("by_cli.mart_coin_overview").count() > 0

    capsys.readouterr()
    assert (
        main(
            ["query", "incremental_ranges", "--data", root, "--run-time", "2030-01-02"]
        )
        == 0
    )
    assert "2030-01-02 00:00:00" in capsys.readouterr().out
    assert (
        main(["stream-table", "latest-prices", *raw, "--state", f"{root}/state"]) == 0
    )
    assert "landed_at" in capsys.readouterr().out


def test_streaming_pipeline_from_responses_to_lake(spark, data_dirs):
    trial = Trial(spark, data_dirs["small"]).land(
        "chart_responses", "interest_responses"
    )
    root = trial.folder.path
    responses, raw, lake = (
        [f"--{n}", f"{root}/{n}"] for n in ("responses", "raw", "lake")
    )

    assert (
        main(["stream-interest", *responses, *raw, "--state", f"{root}/searches"]) == 0
    )
    assert main(["stream-charts", *responses, *raw, "--state", f"{root}/charts"]) == 0
    assert (
        main(["stream-load", "metrics", *raw, *lake, "--state", f"{root}/metrics"]) == 0
    )
    assert main(["upsert-metrics", *raw, *lake]) == 0
    assert main(["compact", "2022-01-01", *lake]) == 0

    non_null_sql = f"FROM ({INGEST_PRICE_HISTORY}) WHERE COLUMNS(*) IS NOT NULL"
    keys_sql = f"SELECT DISTINCT coin_id, date AS recorded_at FROM ({non_null_sql}) WHERE currency = 'usd'"
    stored_keys = trial.lake.coin_metrics.read().select("coin_id", "recorded_at")
    assert_same_rows(stored_keys.toArrow(), run_sql(keys_sql, trial.data_dir))
    assert not trial.raw.read_trends().isEmpty()

    coins = trial.lake.coin_metrics.read().selectExpr(
        "coin_id", "'exchange' AS list_name"
    )
    trial.responses.land("watch_lists", coins)
    state = ["--state", f"{root}/forecasts"]
    output = ["--output", f"{root}/issued"]
    assert main(["stream-forecasts", *responses, *raw, *lake, *state, *output]) == 0
    assert not spark.read.parquet(f"{root}/issued").isEmpty()
    assert (
        main(["quotes", *responses, "--lake", f"{root}/quotes", "--currencies", "eur"])
        == 0
    )


@pytest.mark.parametrize("route", ["upsert", "refresh"])
def test_later_response_updates_price_to_lower_value(
    spark, folder, responses, lake, route
):
    inputs, raw, output = (
        [f"--{n}", f"{folder.path}/{n}"] for n in ("responses", "raw", "lake")
    )
    commands = {
        "upsert": [
            ["ingest", "prices", *inputs, *raw],
            ["upsert-metrics", *raw, *output],
        ],
        "refresh": [["refresh", *inputs, *raw, *output]],
    }
    timestamp = parse_timestamp("2022-01-01")
    responses.land("interest", table(spark, "interest_responses", []))
    for request_id, price in enumerate([10.0, 5.0]):
        body = json.dumps(
            dict.fromkeys(["prices", "market_caps", "total_volumes"], [[0, price]])
        )
        response = (
            request_id,
            "a",
            "usd",
            "window",
            timestamp,
            timestamp,
            timestamp,
            200,
            body,
        )
        responses.land("chart", table(spark, "chart_responses", [response]))
        assert all(main(command) == 0 for command in commands[route])
        assert collect_sorted_rows(lake.coin_metrics.read(), "price") == [(price,)]


def test_query_accepts_keyword_and_currency_options(spark, data_dirs, tmp_path):
    def collect_last_words(column: str, *args: str) -> set[str]:
        output = f"{tmp_path}/{column}"
        assert (
            main(["query", *args, "--data", data_dirs["small"], "--output", output])
            == 0
        )
        return {
            value.split()[-1]
            for (value,) in collect_sorted_rows(spark.read.parquet(output), column)
        }

    assert collect_last_words(
        "keyword", "price_interest_daily", "--keyword", " coin"
    ) == {"coin"}
    assert collect_last_words("currency", "backfill_ranges", "--currency", "EUR") == {
        "eur"
    }


def test_failed_quality_check_exits_with_error_naming_table_and_rule(
    spark, data_dirs, capsys
):
    trial = Trial(spark, data_dirs["awkward"]).land(
        "raw_coin_meta", "raw_prices", "raw_trends"
    )
    root = trial.folder.path
    assert main(["build", "--raw", f"{root}/raw", "--lake", f"{root}/lake"]) == 1
    assert "table coin_metrics fails rule duplicate_key" in capsys.readouterr().err
    assert not (trial.folder / "lake").exists()


def test_reports_missing_lake_and_unsupported_option(spark, tmp_path, capsys):
    assert main(["sql", "SELECT 1", "--lake", f"{tmp_path}/nowhere"]) == 1
    assert "there is no lake in" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(
            ["query", "market_index", "--data", str(tmp_path), "--cutoff", "2022-01-01"]
        )
    assert "market_index takes no --cutoff" in capsys.readouterr().err


def test_help_and_docs_list_every_query_with_description(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    docs_path = Path(__file__).parents[1] / "docs" / "queries.md"
    for text in (capsys.readouterr().out, docs_path.read_text()):
        assert all(
            name in text and query.__doc__ in text for name, query in QUERIES.items()
        )
