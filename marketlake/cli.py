"""Run the lake's jobs and reports. Folders may be on any file system that Spark can access."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.quality import QualityError
from marketlake.operators.request_plans import PRICE_HISTORY_START
from marketlake.operators.sql_access import register_views
from marketlake.plans import build, currencies, incremental, ingest, refresh, warehouse
from marketlake.queries.catalog import QUERIES
from marketlake.queries.modelling import DEFAULT_CUTOFF
from marketlake.schemas import DEFAULT_CURRENCY
from marketlake.session import build_session
from marketlake.sources.files import Folder
from marketlake.sources.lake import Lake, Quarantine
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.responses import ResponseZone
from marketlake.streaming import forecasts, live_prices, loads, monitors

INGESTS = {
    "metadata": ingest.ingest_metadata,
    "prices": ingest.ingest_prices,
    "interest": ingest.ingest_interest,
    "all": ingest.ingest_all,
}
STREAM_LOADS = {"metrics": loads.ingest_metrics, "trends": loads.ingest_trends}
STREAM_TABLES = {
    "latest-prices": live_prices.latest_prices,
    "hourly-bars": live_prices.hourly_bars,
    "price-interest": live_prices.price_interest_pairs,
    "landing-quality": monitors.landing_quality,
    "coverage-spans": monitors.coverage_spans,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 after printing a data quality or input error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "query":
        args.options = _get_query_options(parser, args)
    spark = SparkSession.getActiveSession() or build_session(
        f"marketlake {args.command}"
    )
    try:
        args.run(spark, args)
    except (QualityError, FileNotFoundError, AnalysisException) as error:
        print(f"marketlake: {error}", file=sys.stderr)
        return 1
    return 0


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode landed API responses into raw CSV files; failed calls go to RAW/rejects."""
    rejects = Quarantine(Folder(spark, args.raw) / "rejects")
    INGESTS[args.source](*_get_ingest_zones(spark, args), rejects)


def _run_build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the lake from the raw zone. The existing lake is kept if a quality check fails."""
    inputs = _get_raw_zone(spark, args), _get_lake(spark, args), args.strict
    if args.quarantine:
        build.build_lake_with_quarantine(*inputs)
        build.describe_build(_get_lake(spark, args)).show(truncate=False)
    else:
        result = build.build_lake(*inputs)
        result.report.show()
        result.raise_on_failure()


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run all three ingestion jobs, then rebuild the lake, quarantining invalid rows."""
    build.responses_to_lake(*_get_ingest_zones(spark, args), _get_lake(spark, args))
    build.describe_build(_get_lake(spark, args)).show(truncate=False)


def _run_incremental_load(spark: SparkSession, args: Namespace) -> None:
    """Load new raw files into both fact tables and the time dimension, skipping existing rows."""
    incremental.load_new_files(_get_raw_zone(spark, args), _get_lake(spark, args))


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Decode only new responses and upsert them into the lake, keeping the latest call's price."""
    responses, raw_zone = _get_ingest_zones(spark, args)
    refresh.refresh_lake(
        responses, replace(raw_zone, currency=args.currency), _get_lake(spark, args)
    )


def _build_quotes(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a lake of prices in all collected currencies, and plan each series' next request."""
    watch_lists, chart_responses = map(
        _responses(spark, args).read, ("watch_lists", "chart")
    )
    currencies.build_quotes(chart_responses, lake := _get_lake(spark, args))
    time_bounds = (
        args.run_time or datetime.now(timezone.utc),
        args.start or PRICE_HISTORY_START,
    )
    _write_or_show(
        currencies.plan_quotes(
            watch_lists, chart_responses, lake, args.currencies, *time_bounds
        ),
        args,
    )


def _upsert_metrics(spark: SparkSession, args: Namespace) -> None:
    """Upsert raw prices into the lake, keeping the latest revision of each sample."""
    prices = _get_raw_zone(spark, args).read_current_prices()
    incremental.upsert_metrics(prices, _get_lake(spark, args)).groupBy(
        "outcome"
    ).count().show()


def _upsert_coins(spark: SparkSession, args: Namespace) -> None:
    """Refresh the coins dimension from landed metadata responses."""
    changes = incremental.upsert_coins(
        _responses(spark, args).read("meta"), _get_lake(spark, args)
    )
    changes.groupBy("outcome").count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files left by repeated loads in the given date partitions (default: all)."""
    incremental.compact(_get_lake(spark, args), args.dates, args.target_mib << 20)


def _stream_load(spark: SparkSession, args: Namespace) -> None:
    """Append the raw files that landed since the last run to one fact table, then stop."""
    STREAM_LOADS[args.fact](
        _get_raw_zone(spark, args), _get_lake(spark, args), Folder(spark, args.state)
    )


def _stream_charts(spark: SparkSession, args: Namespace) -> None:
    """Decode chart responses landed since the last run into the raw zone, then stop."""
    _write_or_show(
        loads.decode_charts(*_get_ingest_zones(spark, args), Folder(spark, args.state)),
        args,
    )


def _stream_interest(spark: SparkSession, args: Namespace) -> None:
    """Decode search-interest responses landed since the last run into the raw zone, then stop."""
    loads.decode_interest(*_get_ingest_zones(spark, args), Folder(spark, args.state))


def _stream_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Generate next-hour forecasts for each batch of raw files since the last run, then stop."""
    lake_tables = _get_lake(spark, args).read()
    watch_lists = _responses(spark, args).read("watch_lists")
    raw_zone = replace(RawZone.under(Folder(spark, args.raw)), currency=args.currency)
    inputs = raw_zone, lake_tables["coin_metrics"], lake_tables["trends"], watch_lists
    _write_or_show(forecasts.issue_forecasts(*inputs, Folder(spark, args.state)), args)


def _stream_table(spark: SparkSession, args: Namespace) -> None:
    """Update a live table from the raw files that landed since the last run, then stop."""
    job = STREAM_TABLES[args.table]
    _write_or_show(
        job(_get_raw_zone(spark, args), Folder(spark, args.state), args.max_files), args
    )


def _load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the lake into daily catalog tables for analysts and dashboards."""
    lake_tables = _get_lake(spark, args).read()
    inputs = lake_tables["coins"], lake_tables["coin_metrics"], lake_tables["trends"]
    warehouse.load_warehouse(
        *inputs, Folder(spark, args.warehouse), args.database
    ).show()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the coins, coin_metrics, trends and time views."""
    register_views(_get_lake(spark, args).read())
    _write_or_show(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report, or a dry run of a job, on a data folder without modifying it."""
    _write_or_show(QUERIES[args.name](spark, args.data, **args.options), args)


def _get_query_options(parser: argparse.ArgumentParser, args: Namespace) -> dict:
    """Return the keyword arguments for the named query. Unsupported options are usage errors."""
    query_params = inspect.signature(QUERIES[args.name]).parameters
    options = (
        {"run_time": datetime.now(timezone.utc)} if "run_time" in query_params else {}
    )
    for name in ("run_time", "start", "cutoff", "currency", "currencies", "keyword"):
        if value := getattr(args, name):
            if name not in query_params:
                parser.error(f"{args.name} takes no --{name.replace('_', '-')}")
            options[name] = value
    return options


def _responses(spark: SparkSession, args: Namespace) -> ResponseZone:
    return ResponseZone(Folder(spark, args.responses))


def _get_ingest_zones(
    spark: SparkSession, args: Namespace
) -> tuple[ResponseZone, RawZone]:
    return _responses(spark, args), RawZone.under(Folder(spark, args.raw))


def _get_raw_zone(spark: SparkSession, args: Namespace) -> RawZone:
    """Return the raw zone with path overrides applied, for commands that only read from it."""
    paths = {source: getattr(args, source) for source in ("meta", "prices", "trends")}
    overrides = {source: Folder(spark, path) for source, path in paths.items() if path}
    raw_zone = RawZone.under(Folder(spark, args.raw))
    return replace(
        raw_zone, currency=args.currency, multiline=not args.split_files, **overrides
    )


def _get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(Folder(spark, args.lake))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


_FOLDER_HELP = {
    "responses": "folder of landed API responses",
    "raw": "folder of the raw CSV zone",
    "lake": "folder of the lake",
    "state": "folder for this stream's checkpoint and tables",
    "warehouse": "folder for the warehouse's files",
    "data": "folder with responses/, raw/ and lake/, or with Parquet snapshots of their tables",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, help=_FOLDER_HELP[folder])
        if "raw" in folders and "responses" not in folders:
            _add_raw_options(sub)
        return sub

    add_command("ingest", _run_ingest, "responses", "raw").add_argument(
        "source", choices=INGESTS
    )

    sub = add_command("build", _run_build, "raw", "lake")
    sub.add_argument(
        "--quarantine", action="store_true", help="set bad rows aside and go on"
    )
    sub.add_argument(
        "--strict", action="store_true", help="also fail on competing scores"
    )

    add_command("run-all", _run_all, "responses", "raw", "lake")
    add_command("load", _run_incremental_load, "raw", "lake")
    add_command("upsert-metrics", _upsert_metrics, "raw", "lake")
    add_command("upsert-coins", _upsert_coins, "responses", "lake")
    _add_currency(add_command("refresh", _run_refresh, "responses", "raw", "lake"))

    sub = add_command("quotes", _build_quotes, "responses", "lake")
    _add_plan_options(sub)
    sub.set_defaults(currencies=[DEFAULT_CURRENCY])
    _add_result_options(sub)

    sub = add_command("compact", _compact, "lake")
    sub.add_argument("dates", nargs="*", type=date.fromisoformat)
    target_mib = incremental.TARGET_FILE_BYTES >> 20
    sub.add_argument(
        "--target-mib", type=int, default=target_mib, help="the size of a full file"
    )

    sub = add_command("stream-load", _stream_load, "raw", "lake", "state")
    sub.add_argument("fact", choices=STREAM_LOADS)

    _add_result_options(
        add_command("stream-charts", _stream_charts, "responses", "raw", "state")
    )
    add_command("stream-interest", _stream_interest, "responses", "raw", "state")

    sub = add_command(
        "stream-forecasts", _stream_forecasts, "responses", "raw", "lake", "state"
    )
    _add_currency(sub)
    _add_result_options(sub)

    sub = add_command("stream-table", _stream_table, "raw", "state")
    sub.add_argument("table", choices=STREAM_TABLES)
    sub.add_argument(
        "--max-files", type=int, help="cut a backlog into batches of this many files"
    )
    _add_result_options(sub)

    sub = add_command("warehouse", _load_warehouse, "lake", "warehouse")
    sub.add_argument(
        "--database", default="marketlake", help="where in the catalog to register"
    )

    sub = add_command("sql", _sql, "lake")
    sub.add_argument("statement")
    _add_result_options(sub)

    _add_query_options(add_command("query", _run_query, "data"))
    return parser


def _add_currency(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--currency", type=str.lower, default=DEFAULT_CURRENCY, help="of the lake"
    )


def _add_plan_options(parser: argparse.ArgumentParser) -> None:
    parse_time = datetime.fromisoformat
    parser.add_argument(
        "--run-time", type=parse_time, help="end of a plan; default: now"
    )
    parser.add_argument("--start", type=parse_time, help="start of a plan")
    parser.add_argument(
        "--currencies", nargs="+", help="in which to plan every watched coin"
    )


def _add_raw_options(parser: argparse.ArgumentParser) -> None:
    _add_currency(parser)
    group = parser.add_argument_group("raw files in another layout")
    group.add_argument(
        "--meta", help="metadata file or folder, in place of RAW/coin_meta"
    )
    group.add_argument("--prices", help="folder of price files, in place of RAW/prices")
    group.add_argument(
        "--trends", help="folder of search-interest files, in place of RAW/trends"
    )
    group.add_argument(
        "--split-files",
        action="store_true",
        help="read large fact files in parallel; no value in them may contain a line break",
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to print otherwise"
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parse_time = datetime.fromisoformat
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    _add_plan_options(parser)
    parser.add_argument("--currency", help=f"of a plan; default: {DEFAULT_CURRENCY}")
    parser.add_argument(
        "--keyword", help="text that joined keywords contain; default: token"
    )
    parser.add_argument(
        "--cutoff", type=parse_time, help=f"end of training; default: {DEFAULT_CUTOFF}"
    )
    _add_result_options(parser)
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
