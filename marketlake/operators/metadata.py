"""Parse the provider's coin metadata and derive relationships between coins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lag,
    lead,
    lit,
    lower,
    max_by,
    struct,
    zeroifnull,
)

from marketlake import schemas
from marketlake.functions.documents import with_parsed_document
from marketlake.functions.parsing import empty_to_null
from marketlake.operators.graph import connected_components
from marketlake.operators.joins import join_lookup
from marketlake.operators.ordered import (
    with_running_aggregates,
    with_range_blocks,
    with_bounded_window_columns,
)
from marketlake.operators.star import clean_coins
from marketlake.sources.files import materialize

LINK_COLUMNS = ["twitter_account", "subreddit_url", "github_url"]


def parse_metadata(responses: DataFrame) -> DataFrame:
    """Add the parsed ``document``, and a rejection ``reason`` unless it is an object with an id."""
    return with_parsed_document(
        responses, schemas.META_BODY, col("document.id") != "", "no_id"
    )


def flatten_metadata(parsed: DataFrame) -> DataFrame:
    """Flatten valid documents into the metadata file columns, plus request id and fetch time."""

    def get_string_field(path: str) -> Column:
        return empty_to_null(col(f"document.{path}"))

    return parsed.filter(col("reason").isNull()).select(
        "request_id",
        "fetched_at",
        "document.id",
        get_string_field("symbol").alias("symbol"),
        get_string_field("name").alias("name"),
        "document.block_time_in_minutes",
        get_string_field("hashing_algorithm").alias("hashing_algorithm"),
        get_string_field("genesis_date").alias("genesis_date"),
        get_string_field("links.twitter_screen_name").alias("twitter_screen_name"),
        get_string_field("links.subreddit_url").alias("subreddit_url"),
        get_string_field("description.en").alias("description"),
        empty_to_null(get("document.links.repos_url.github", 0)).alias("github_url"),
    )


def get_latest_metadata(parsed: DataFrame) -> DataFrame:
    """Return the most recently requested valid document for each id, flattened."""
    latest = max_by(struct(*schemas.META_FILE.names), "request_id")
    return (
        flatten_metadata(parsed)
        .groupBy("id")
        .agg(latest.alias("latest"))
        .select("latest.*")
    )


def build_name_history(parsed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of coin tickers and names; current rows have a null ``valid_to``.

    Search keywords derive from the ticker, so past readings must use the ticker valid at the time.
    Reverting to earlier values starts a new version, and failed requests are ignored.
    """
    keys, order_by = ["coin_id"], ["request_id"]
    snapshots = flatten_metadata(parsed).select(
        col("id").alias("coin_id"),
        "request_id",
        struct(col("symbol").alias("ticker"), "name").alias("names"),
        col("fetched_at").alias("valid_from"),
    )
    snapshots = with_range_blocks(snapshots, keys + order_by)
    with_previous = with_bounded_window_columns(
        snapshots,
        keys,
        order_by,
        1,
        lambda window: {"before": lag("names").over(window)},
    )
    changes = with_previous.filter(~col("names").eqNullSafe(col("before"))).drop(
        "before"
    )
    numbered = materialize(
        with_running_aggregates(changes, keys, order_by, F.sum, version_no=lit(1))
    )
    versions = with_bounded_window_columns(
        numbered,
        keys,
        order_by,
        1,
        lambda window: {"valid_to": lead("valid_from").over(window)},
    )
    version_no = col("version_no").cast("int")
    return versions.select("coin_id", version_no, "names.*", "valid_from", "valid_to")


def get_coin_tickers(metadata: DataFrame) -> DataFrame:
    """Return distinct ``(coin_id, ticker)`` pairs. A coin with conflicting rows has several."""
    return clean_coins(metadata).select("coin_id", "ticker").dropna().distinct()


def shared_tickers(metadata: DataFrame) -> DataFrame:
    """Find coins that share a ticker. The comparison is case-insensitive, as searches are."""
    ticker = lower("ticker").alias("ticker")
    coin_tickers = clean_coins(metadata).select(ticker, "coin_id").dropna().distinct()
    counts = coin_tickers.groupBy("ticker").agg(count("coin_id").alias("coin_count"))
    return join_lookup(coin_tickers, counts.filter(col("coin_count") > 1), ["ticker"])


def find_related_coin_groups(metadata: DataFrame) -> DataFrame:
    """Group coins connected, directly or transitively, by a shared account or repository.

    ``group_id`` is the group's smallest coin id; an unrelated coin forms its own group. Coins that
    share a link each get an edge to the smallest id among them, which avoids pairwise edges.
    """
    coins = clean_coins(metadata)
    links = coins.unpivot("coin_id", LINK_COLUMNS, "kind", "link").dropna()
    link_roots = links.groupBy("kind", "link").agg(F.min("coin_id").alias("root"))
    edges = join_lookup(links, link_roots, ["kind", "link"]).withColumnRenamed(
        "coin_id", "node"
    )
    components = connected_components(edges).withColumnRenamed("node", "coin_id")
    grouped = (
        coins.select("coin_id")
        .distinct()
        .join(components, "coin_id", "left")
        .select("coin_id", coalesce("root", "coin_id").alias("group_id"))
    )
    non_root_counts = components.groupBy(col("root").alias("group_id")).count()
    group_size = (zeroifnull("count") + 1).alias("group_size")
    return join_lookup(grouped, non_root_counts, ["group_id"], "left").select(
        "coin_id", "group_id", group_size
    )
