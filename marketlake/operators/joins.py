"""Join helpers for data with skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH_COLUMN = "key_hash"


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to split skewed partitions.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions, but only if both sides come directly from a shuffle, which a table
    just grouped by the join keys doesn't. Adding a hash of the keys to the join forces a separate
    shuffle, which also gives Spark the table's actual size.
    """
    left, right = (
        side.withColumn(_KEY_HASH_COLUMN, F.hash(*keys)) for side in (df, lookup)
    )
    return left.join(right, [*keys, _KEY_HASH_COLUMN], how).drop(_KEY_HASH_COLUMN)
