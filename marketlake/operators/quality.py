"""Data quality checks for the fact tables, and reports that trace failures to their source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from marketlake import schemas
from marketlake.functions.parsing import any_null
from marketlake.operators import star
from marketlake.schemas import MEASURES, METRIC_KEY, TREND_KEY
from marketlake.session import estimate_partition_count

# The load fails on the first of these rules that is violated.
BLOCKING_RULES = ("duplicate_key", "duplicate_row", "null_value")
# Adjacent search ranges are scaled separately and disagree at their boundary, so this only warns.
WARNING_RULES = ("conflicting_score",)

SCORE_RANGE = (0, 100)
CURRENCY_CODE_PATTERN = r"\A[A-Za-z]{3}\z"


class QualityError(Exception):
    """Raised when a fact table violates a data quality rule."""

    def __init__(self, table: str, rule: str, violations: int):
        super().__init__(
            f"table {table} fails rule {rule} with {violations} violation(s)"
        )
        self.table = table
        self.rule = rule
        self.violations = violations


def audit_metrics(metrics: DataFrame, key: list[str] = METRIC_KEY) -> DataFrame:
    """Return a single row counting total rows, duplicate keys and rows with nulls."""
    key_stats = metrics.groupBy(key).agg(
        F.count("*").alias("rows"), count_if(any_null(key + MEASURES)).alias("nulls")
    )
    return key_stats.agg(
        _sum_or_zero("rows").alias("row_count"),
        count_if(col("rows") > 1).alias("duplicate_key"),
        _sum_or_zero("nulls").alias("null_value"),
    )


def audit_trends(trends: DataFrame) -> DataFrame:
    """Return a single row counting total rows, duplicate rows, rows with nulls and conflicting keys."""
    occurrences = col("count")
    key_stats = (
        trends.groupBy(schemas.TRENDS.names)
        .count()
        .groupBy(TREND_KEY)
        .agg(
            F.sum(occurrences).alias("rows"),
            count_if(occurrences > 1).alias("repeated"),
            F.sum(when(any_null(schemas.TRENDS.names), occurrences)).alias("nulls"),
            F.count("*").alias("scores"),
        )
    )
    return key_stats.agg(
        _sum_or_zero("rows").alias("row_count"),
        _sum_or_zero("repeated").alias("duplicate_row"),
        _sum_or_zero("nulls").alias("null_value"),
        count_if(col("scores") > 1).alias("conflicting_score"),
    )


AUDITS = {"coin_metrics": audit_metrics, "trends": audit_trends}


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def build_rule_report(audit: DataFrame) -> DataFrame:
    """Unpivot an audit into one row per rule, with ``passed`` and ``blocking`` flags."""
    rules = audit.drop("row_count").unpivot([], None, "rule_name", "violations")
    return rules.withColumns(
        {
            "passed": col("violations") == 0,
            "blocking": col("rule_name").isin(*BLOCKING_RULES),
        }
    )


def find_first_failure(
    table: str, audit: Row, strict: bool = False
) -> QualityError | None:
    """Return the error for an audit's first violated rule, if any. ``strict`` includes warning rules."""
    counts = audit.asDict()
    for rule in BLOCKING_RULES + (WARNING_RULES if strict else ()):
        if counts.get(rule):
            return QualityError(table, rule, counts[rule])
    return None


def enforce_quality(table: str, df: DataFrame, strict: bool = False) -> None:
    """Raise :class:`QualityError` if ``df`` fails the quality checks for the named fact table."""
    failure = find_first_failure(table, AUDITS[table](df).first(), strict)
    if failure:
        raise failure


def enforce_append_quality(
    table: str,
    stored: DataFrame,
    added: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    strict: bool = False,
) -> None:
    """Run :func:`enforce_quality` on the deduplicated stored rows together with the added rows.

    A row can violate a rule only if it has a null or a duplicate key. Rows are screened by key
    hash to avoid shuffling them in full. Those with a suspect hash are then audited by value, so
    a hash collision affects neither the result nor the violation count.
    """
    keys_by_table = {
        "coin_metrics": METRIC_KEY,
        "trends": TREND_KEY if strict else schemas.TRENDS.names,
    }
    key_hash = xxhash64(*keys_by_table[table])
    combined = stored.unionByName(added)
    suspect_hashes = store(
        combined.select(
            key_hash.alias("key_hash"), any_null(combined.columns).alias("has_null")
        )
        .repartition(estimate_partition_count(combined), "key_hash")
        .groupBy("key_hash")
        .agg(((F.count("*") > 1) | bool_or("has_null")).alias("is_doubtful"))
        .filter("is_doubtful")
    )

    def filter_suspect(df: DataFrame) -> DataFrame:
        return df.join(suspect_hashes, key_hash == col("key_hash"), "left_semi")

    if suspect_hashes.count():
        enforce_quality(
            table,
            filter_suspect(stored).distinct().unionByName(filter_suspect(added)),
            strict,
        )


def enforce_quote_quality(metrics: DataFrame) -> None:
    """Apply the price checks of :func:`enforce_quality` to a table whose key includes the currency."""
    failure = find_first_failure(
        "coin_metrics", audit_metrics(metrics, schemas.QUOTE_KEY).first()
    )
    if failure:
        raise failure


def check_dictionary(
    metrics: DataFrame, trends: DataFrame, coins: DataFrame
) -> DataFrame:
    """Count the rows or ids that violate each data dictionary rule not enforced on load.

    All three tables are aggregated per coin before the join, so no fact rows are shuffled.
    """

    def agg_by_coin(df: DataFrame, **counts: Column) -> DataFrame:
        return df.groupBy("coin_id").agg(
            *[count.alias(name) for name, count in counts.items()]
        )

    is_invalid_currency = ~col("currency").rlike(CURRENCY_CODE_PATTERN)
    is_invalid_score = ~col("trend_value").between(*SCORE_RANGE)
    metric_counts = agg_by_coin(
        metrics, samples=F.count("*"), bad_currencies=count_if(is_invalid_currency)
    )
    trend_counts = agg_by_coin(
        trends, readings=F.count("*"), bad_scores=count_if(is_invalid_score)
    )
    coin_counts = agg_by_coin(coins, entries=F.count("*"))
    joined = metric_counts.join(trend_counts, "coin_id", "full").join(
        coin_counts, "coin_id", "full"
    )

    is_orphan = col("entries").isNull()
    rules = {
        "score_range": (_sum_or_zero("readings"), _sum_or_zero("bad_scores")),
        "currency_code": (_sum_or_zero("samples"), _sum_or_zero("bad_currencies")),
        "metrics_unknown_coin": (
            _sum_or_zero("samples"),
            _sum_or_zero(when(is_orphan, col("samples"))),
        ),
        "trends_unknown_coin": (
            _sum_or_zero("readings"),
            _sum_or_zero(when(is_orphan, col("readings"))),
        ),
        "duplicate_coin": (F.count("entries"), count_if(col("entries") > 1)),
    }
    results = [
        struct(
            lit(rule).alias("rule_name"),
            checked.alias("checked"),
            violations.alias("violations"),
        )
        for rule, (checked, violations) in rules.items()
    ]
    report = joined.agg(array(*results).alias("results")).select(inline("results"))
    return report.withColumn("passed", col("violations") == 0)


def find_conflicting_keys(raw_prices: DataFrame, raw_trends: DataFrame) -> DataFrame:
    """Find fact keys with conflicting values in the raw zone, with their first and last landing times."""
    key_cols = ["coin_id", "series", "recorded_at"]

    def find_conflicts(
        table: str, df: DataFrame, series_col: str, value_cols: list[str]
    ) -> DataFrame:
        versions = (
            df.withColumnRenamed(series_col, "series")
            .groupBy(*key_cols, *value_cols)
            .agg(
                F.count("*").alias("copies"),
                F.min("landed_at").alias("first"),
                F.max("landed_at").alias("last"),
            )
        )
        key_stats = versions.groupBy(key_cols).agg(
            count_if(~any_null(key_cols)).alias("versions"),
            F.sum("copies").alias("raw_rows"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
        return key_stats.filter(col("versions") > 1).select(
            lit(table).alias("table_name"), "*"
        )

    prices = star.parse_prices(raw_prices, "landed_at")
    trends = star.parse_trends(raw_trends, "landed_at")
    return find_conflicts("coin_metrics", prices, "currency", MEASURES).unionByName(
        find_conflicts("trends", trends, "keyword", ["trend_value"])
    )


def unreadable_rows(raw: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Return raw rows where a required field parses to null, listing those fields in ``bad_columns``."""
    invalid_headers = [when(value.isNull(), header) for header, value in fields.items()]
    return raw.withColumn("bad_columns", concat_ws(",", *invalid_headers)).filter(
        "bad_columns != ''"
    )
