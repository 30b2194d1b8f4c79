"""Full rebuild of the lake from the raw zone.

Quality checks on both fact tables run before any write, so a failure leaves the existing lake
unchanged. The four tables are then overwritten independently; if interrupted, rerun the build.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from marketlake import schemas
from marketlake.operators import quality, star
from marketlake.operators.profiling import union_with_labels, union_by_name
from marketlake.plans.incremental import Arrival
from marketlake.plans.ingest import ingest_all
from marketlake.schemas import LONG, STRING
from marketlake.session import cached, run_concurrently, create_small_dataframe
from marketlake.sources.files import Scratch
from marketlake.sources.lake import Lake
from marketlake.sources.raw_zone import RawZone
from marketlake.sources.responses import ResponseZone

_COUNTS_SCHEMA = schemas.struct(
    table_name=STRING, row_count=LONG, duplicate_groups=LONG, null_rows=LONG
)


@dataclass(frozen=True)
class BuildResult:
    """Build outcome: a ``report`` with one row per table, and the quality ``failure``, if any."""

    report: DataFrame
    failure: quality.QualityError | None

    def raise_on_failure(self) -> None:
        """Raise an error identifying the table and rule if a quality check failed."""
        if self.failure:
            raise self.failure


def build_lake(raw: RawZone, lake: Lake, strict: bool = False) -> BuildResult:
    """Overwrite the lake if both fact tables pass their quality checks.

    With ``strict``, conflicting trend scores also fail the build.
    """
    with (
        cached(star.build_metrics_fact(raw.read_prices())) as metrics,
        cached(star.build_trends_fact(raw.read_trends())) as trends,
    ):
        tables = star.build_star_schema(
            star.build_coins_dimension(raw.read_meta()), metrics, trends
        )
        coin_count, metrics_audit, trends_audit = run_concurrently(
            lake.spark,
            tables["coins"].count,
            quality.audit_metrics(metrics).first,
            quality.audit_trends(trends).first,
        )
        counts = [
            ("coins", coin_count, 0, 0),
            (
                "coin_metrics",
                metrics_audit.row_count,
                metrics_audit.duplicate_key,
                metrics_audit.null_value,
            ),
            (
                "trends",
                trends_audit.row_count,
                trends_audit.duplicate_row,
                trends_audit.null_value,
            ),
            ("time", tables["time"].count(), 0, 0),
        ]
        failure = quality.find_first_failure("coin_metrics", metrics_audit)
        failure = failure or quality.find_first_failure("trends", trends_audit, strict)
        if not failure:
            publish(lake, tables)
    report = create_small_dataframe(lake.spark, counts, _COUNTS_SCHEMA).withColumn(
        "published", lit(not failure)
    )
    return BuildResult(report, failure)


def build_lake_with_quarantine(raw: RawZone, lake: Lake, strict: bool = False) -> None:
    """Overwrite the lake, quarantining incomplete rows and conflicting prices.

    The validated facts are staged in shared storage, so the CSV files are parsed only once.
    """
    price_batch = Arrival.of_prices(raw.read_prices())
    trend_batch = Arrival.of_trends(raw.read_trends())
    with Scratch(lake.spark, "build") as scratch:
        coins, metrics_result, trends_result = run_concurrently(
            lake.spark,
            partial(scratch.store, star.build_coins_dimension(raw.read_meta())),
            partial(price_batch.screen, None, scratch),
            partial(trend_batch.screen, None, scratch, strict),
        )
        run_concurrently(
            lake.spark,
            partial(lake.quarantine.replace, price_batch.table, metrics_result.refused),
            partial(lake.quarantine.replace, trend_batch.table, trends_result.refused),
            partial(
                publish,
                lake,
                star.build_star_schema(
                    coins, metrics_result.accepted, trends_result.accepted
                ),
            ),
        )


def responses_to_lake(responses: ResponseZone, raw: RawZone, lake: Lake) -> None:
    """Run the full pipeline: the three ingestion jobs, then the build with quarantine.

    Each stage overwrites its own output, so an interrupted job can be rerun from the start.
    """
    ingest_all(responses, raw, lake.quarantine)
    build_lake_with_quarantine(raw, lake)


def publish(lake: Lake, tables: dict[str, DataFrame]) -> None:
    """Overwrite the given tables and reset the ledger so the next load reprocesses every file."""
    lake.recover()
    lake.ledger.forget()
    write_tasks = [
        partial(lake.tables[name].replace, df) for name, df in tables.items()
    ]
    run_concurrently(lake.spark, *write_tasks)


def describe_build(lake: Lake) -> DataFrame:
    """Report rows written, rows quarantined and time range per table after a build with quarantine."""
    stored = union_with_labels(lake.read()).withColumn("is_stored", lit(True))
    quarantined = union_with_labels(
        {name: lake.quarantine.read(name) for name in quality.AUDITS}
    )
    table_names = create_small_dataframe(
        lake.spark, [(name,) for name in lake.tables], _COUNTS_SCHEMA[:1]
    )
    return (
        union_by_name([table_names, stored, quarantined.select("table_name", "reason")])
        .groupBy("table_name")
        .agg(
            count("is_stored").alias("rows_written"),
            count("reason").alias("rows_quarantined"),
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_at"),
        )
    )
