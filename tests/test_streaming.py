"""Tests that streaming output is unaffected by arrival order and micro-batch replays."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error

from marketlake.operators import interest, star
from marketlake.queries import ingestion_sql, streams_sql
from marketlake.queries.trial import Trial
from marketlake.schemas import METRIC_KEY
from marketlake.streaming import forecasts, live_prices, loads, monitors, runner
from marketlake.streaming.state import VersionedTable
from tests.awkward import LANDING_TIMES
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    corrupt_files,
    table,
)


@pytest.fixture
def trial(spark, data_dirs) -> Trial:
    return Trial(spark, data_dirs["awkward"])


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Return a runner that crashes a job between a batch's writes and commit, then restarts it."""

    def drain_with_failure(stream_df, checkpoint, process_batch, *mode):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise ConnectionError("died before the commit")

        runner.drain(stream_df, checkpoint, process_then_fail, *mode)

    def run(job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(f"{job.__module__}.drain", drain_with_failure)
            with pytest.raises(StreamingQueryException, match="died before the commit"):
                job(*args)
        return job(*args)

    return run


def land(trial: Trial, landing_times: list) -> None:
    landing_filter = (
        col("landed_at")
        .cast("string")
        .isin([str(timestamp) for timestamp in landing_times])
    )
    trial.raw.land_prices(trial.table("raw_prices").filter(landing_filter))
    trial.raw.land_trends(trial.table("raw_trends").filter(landing_filter))


@pytest.mark.parametrize(
    "job, statement",
    [
        (live_prices.latest_prices, streams_sql.STREAM_LATEST_PRICE),
        (live_prices.hourly_bars, streams_sql.STREAM_HOURLY_BARS),
        (live_prices.price_interest_pairs, streams_sql.STREAM_PRICE_INTEREST),
        (monitors.landing_quality, streams_sql.STREAM_LANDING_QUALITY),
        (monitors.coverage_spans, streams_sql.STREAM_COVERAGE_SPANS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_streaming_tables_handle_out_of_order_arrivals(
    trial, run_with_a_crash, job, statement
):
    state_folder = trial.folder / "state"
    land(trial, LANDING_TIMES[3:])
    job(trial.raw, state_folder)
    land(trial, LANDING_TIMES[:3])
    result_df = run_with_a_crash(job, trial.raw, state_folder, 2)
    assert (
        len(
            [
                name
                for name in (state_folder / "checkpoint/commits").names()
                if name.isdigit()
            ]
        )
        >= 3
    )
    assert_same_rows(result_df.toArrow(), run_sql(statement, trial.data_dir))


def test_both_fact_tables_load_exactly_once(trial, run_with_a_crash):
    lake = trial.store("lake_metrics", "lake_trends", with_time=True).lake
    land(trial, LANDING_TIMES)
    run_with_a_crash(loads.ingest_metrics, trial.raw, lake, trial.folder / "metrics")
    run_with_a_crash(loads.ingest_trends, trial.raw, lake, trial.folder / "trends")

    metrics_df = lake.coin_metrics.read()
    trends_df = lake.trends.read()
    inserted_df = metrics_df.join(trial.table("lake_metrics"), METRIC_KEY, "left_anti")
    assert_same_rows(
        inserted_df.toArrow(),
        run_sql(streams_sql.STREAM_INGEST_METRICS, trial.data_dir),
    )
    new_trends_sql = (
        f"FROM ({streams_sql.STREAM_INGEST_TRENDS}) EXCEPT FROM lake_trends"
    )
    expected_trends_sql = f"FROM lake_trends UNION ALL ({new_trends_sql})"
    assert_same_rows(trends_df.toArrow(), run_sql(expected_trends_sql, trial.data_dir))
    assert collect_sorted_rows(lake.time.read()) == collect_sorted_rows(
        star.build_time_dimension(metrics_df, trends_df)
    )
    quarantined_df = lake.quarantine.read("coin_metrics")
    assert quarantined_df.count() == quarantined_df.drop("reason").distinct().count()
    assert quarantined_df.select("reason").distinct().count() == 3


def test_decoded_charts_are_written_to_raw_zone_exactly_once(trial, run_with_a_crash):
    responses_df = trial.table("chart_responses")
    job_args = trial.responses, trial.raw, trial.folder / "state"
    trial.responses.land("chart", responses_df.filter("stage != 'window'"))
    loads.decode_charts(*job_args)
    trial.responses.land("chart", responses_df.filter("stage = 'window'"))
    progress_df = run_with_a_crash(loads.decode_charts, *job_args)

    assert_same_rows(
        progress_df.toArrow(), run_sql(streams_sql.STREAM_DECODE_CHARTS, trial.data_dir)
    )
    expected_history = run_sql(ingestion_sql.INGEST_PRICE_HISTORY, trial.data_dir)
    assert trial.raw.read_all_prices().count() == expected_history.num_rows


def test_decoded_interest_is_written_to_raw_zone_exactly_once(trial, run_with_a_crash):
    responses_df = trial.table("interest_responses")
    job_args = trial.responses, trial.raw, trial.folder / "state"
    trial.responses.land("interest", responses_df.filter("request_id % 2 = 0"))
    loads.decode_interest(*job_args)
    mtimes_before = get_file_mtimes(trial.raw.trends.path)
    corrupt_files(trial.responses.root.path)
    trial.responses.land("interest", responses_df.filter("request_id % 2 = 1"))
    run_with_a_crash(loads.decode_interest, *job_args)

    records_df = interest.cast_trend_records(trial.raw.read_trends().drop("landed_at"))
    assert_same_rows(
        records_df.toArrow(),
        run_sql(streams_sql.STREAM_DECODE_INTEREST, trial.data_dir),
    )
    assert mtimes_before.items() < get_file_mtimes(trial.raw.trends.path).items()
    expected_rejects_sql = (
        f"FROM ({ingestion_sql.REJECTED_RESPONSES}) WHERE source = 'interest'"
    )
    rejects_df = trial.spark.read.parquet(
        (trial.folder / "state/rejects/interest_responses").path
    )
    assert rejects_df.count() == run_sql(expected_rejects_sql, trial.data_dir).num_rows


def test_forecasts_are_issued_exactly_once(trial, run_with_a_crash):
    static_dfs = [
        trial.table(name) for name in ("lake_metrics", "lake_trends", "watch_lists")
    ]
    for landing_times in (LANDING_TIMES[:1], LANDING_TIMES[1:]):
        land(trial, landing_times)
        forecasts_df = run_with_a_crash(
            forecasts.issue_forecasts, trial.raw, *static_dfs, trial.folder / "s"
        )
    assert_same_rows(
        forecasts_df.toArrow(),
        run_sql(streams_sql.STREAM_ISSUE_FORECASTS, trial.data_dir),
    )


def test_batch_updates_stored_bars_and_reads_only_affected_partitions(
    spark, raw, folder
):
    def run_batch(landing_index: int, *samples: tuple[str, str]) -> None:
        rows = [
            (*sample, "1", "1", "a", LANDING_TIMES[landing_index]) for sample in samples
        ]
        raw.land_prices(table(spark, "raw_prices", rows))
        live_prices.hourly_bars(raw, folder / "state")

    run_batch(0, ("2022-01-01 00:10:00", "1"), ("2022-01-02 00:10:00", "2"))
    corrupt_files(f"{folder.path}/state/bars", "recorded_date=2022-01-01")
    corrupt_files(f"{folder.path}/state/samples", "recorded_date=2022-01-01/*")
    run_batch(1, ("2022-01-02 00:05:00", "3"))
    bars_df = spark.read.parquet(f"{folder.path}/state/bars/recorded_date=2022-01-02")
    assert collect_sorted_rows(bars_df) == [
        ("a", parse_timestamp("2022-01-02"), 3.0, 3.0, 2.0, 2.0, 2)
    ]


def test_failed_update_leaves_current_version_readable(spark, folder):
    counter = VersionedTable(folder, "counter", spark.range(1).schema)
    counter.update(0, lambda previous_df: previous_df.union(spark.range(1)))
    counter.update(1, lambda previous_df: previous_df.union(spark.range(1)))
    with pytest.raises(Exception, match="half written"):
        counter.update(
            2,
            lambda previous_df: previous_df.filter(
                raise_error("half written").isNull()
            ),
        )
    assert counter.read().count() == 2
    for _ in range(2):
        counter.update(2, lambda previous_df: previous_df.union(spark.range(1)))
    assert counter.read().count() == 3
