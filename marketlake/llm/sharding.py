"""Size-balanced sharding: order the documents and split them at evenly spaced byte offsets.

Documents are ordered by text hash, which shuffles the corpus deterministically and keeps identical
texts adjacent. The ordered corpus is divided into blocks; a document's offset is the total size of
all earlier blocks plus a running sum within its own. Only DataFrame functions are used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from marketlake.llm.tables import scratch_storage
from marketlake.sources.files import materialize

BLOCK_BYTES = 64 << 20
MIN_BLOCKS_PER_SHARD = 512
MAX_BLOCK_BITS = 20

_BLOCK_KEYS = ["hash_range", "large_group", "salt"]


def assign_shards(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and dense zero-based ``slot`` in that shard.

    The size is the text's UTF-8 byte length plus one, so 1 for a null or empty text. Identical
    texts stay in one shard, unless their total size exceeds both the largest document and a block
    (at most 1/512 of a shard, up to 2048 shards). Such a group is salted across dedicated blocks
    and may be split. No shard deviates from the mean by more than the larger of those two sizes;
    with few documents some shards are empty.

    Every row gets a slot, even if its id is null or duplicated. Other columns are preserved, except
    that the three new ones replace any of the same name. The texts are shuffled once. Broadcast
    tables have at most three rows for each of at most ``2 ** MAX_BLOCK_BITS`` hash ranges.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sized_docs = docs.select(
        struct("*").alias("row"),
        "doc_id",
        shiftrightunsigned(xxhash64("text"), 1).alias("group"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
    )
    with scratch_storage(docs.sparkSession, "shards") as scratch:
        sizes = scratch.store(sized_docs.drop("row"))
        total_bytes, max_doc_bytes = (
            n or 1 for n in sizes.agg(F.sum("size"), F.max("size")).first()
        )
        target_blocks = max(total_bytes // BLOCK_BYTES, MIN_BLOCKS_PER_SHARD * n_shards)
        block_bits = min((target_blocks - 1).bit_length(), MAX_BLOCK_BITS)
        large_groups = materialize(
            _find_large_groups(
                sizes, max(max_doc_bytes, (total_bytes >> block_bits) + 1)
            )
        )
        blocks = materialize(
            _compute_block_offsets(_assign_blocks(sizes, large_groups, block_bits))
        )

        def assign_positions(df: DataFrame) -> DataFrame:
            return _with_rank_and_shard(
                _assign_blocks(df, large_groups, block_bits),
                blocks,
                total_bytes,
                n_shards,
            )

        shard_starts = materialize(
            assign_positions(sizes).groupBy("shard").agg(F.min("rank").alias("first"))
        )
    row = (
        col("row")
        .withField("size", col("size"))
        .withField("shard", col("shard"))
        .withField("slot", col("rank") - col("first"))
    )
    return (
        assign_positions(sized_docs)
        .join(broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with file names that sort in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _find_large_groups(sizes: DataFrame, limit: int) -> DataFrame:
    groups = (
        sizes.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > limit)
    )
    return groups.select("group", ceil(col("size") / limit).alias("n_salts"))


def _assign_blocks(
    df: DataFrame, large_groups: DataFrame, block_bits: int
) -> DataFrame:
    """Add the block keys. In each hash range, the salted blocks of large groups sort last."""
    is_large = col("n_salts").isNotNull()
    return df.join(broadcast(large_groups), "group", "left").withColumns(
        {
            "hash_range": shiftright("group", 63 - block_bits),
            "large_group": when(is_large, col("group")).otherwise(-1),
            "salt": when(is_large, pmod(xxhash64("doc_id"), "n_salts")).otherwise(0),
        }
    )


def _compute_block_offsets(df: DataFrame) -> DataFrame:
    running_window = Window.orderBy(*_BLOCK_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = df.groupBy(*_BLOCK_KEYS).agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    return totals.select(
        *_BLOCK_KEYS,
        (F.sum("bytes").over(running_window) - col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(running_window) - col("rows")).alias("rows_before"),
    )


def _with_rank_and_shard(
    df: DataFrame, blocks: DataFrame, total_bytes: int, n_shards: int
) -> DataFrame:
    """Add each row's global ``rank`` and the ``shard`` that contains its group's byte midpoint."""
    block_window = Window.partitionBy(*_BLOCK_KEYS)
    row_window = block_window.orderBy("group", "doc_id")
    group_window = block_window.orderBy("group")
    size_sum = F.sum("size")
    frame_start = Window.unboundedPreceding
    row_end = size_sum.over(row_window.rowsBetween(frame_start, 0))
    group_start = coalesce(
        size_sum.over(group_window.rangeBetween(frame_start, -1)), lit(0)
    )
    group_end = size_sum.over(group_window.rangeBetween(frame_start, 0))
    start_plus_end = when(col("large_group") < 0, group_start + group_end).otherwise(
        2 * row_end - col("size")
    )
    doubled_midpoint = (2 * col("bytes_before") + start_plus_end).cast("decimal(20, 0)")
    shard = call_function("div", doubled_midpoint * n_shards, lit(2 * total_bytes))
    return df.join(broadcast(blocks), _BLOCK_KEYS).withColumns(
        {
            "rank": col("rows_before") + row_number().over(row_window) - 1,
            "shard": shard.cast("int"),
        }
    )
