"""Skew-resistant joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SHARD = 32
# Cap on shards per key, regardless of its right-side row count; more would only replicate left rows.
MAX_SHARDS = 4096
MAX_CROWDED_KEYS = 100_000
BROADCAST_ROWS = 500_000
BITMAP_WORDS = 2**20
# Approximate row count at which a key is hot, and the number of salt buckets it is spread over.
HOT_KEY_MIN_ROWS = 10_000
NUM_SALT_BUCKETS = 64


def broadcast_if_few(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and hint a broadcast if it has at most `max_rows`."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Mark the side with few rows per key as the build side of a shuffle hash join.

    The other side is streamed. A sort-merge join would sort all rows of a hot key in one task, and
    they compress so well that adaptive query execution (AQE) splits that task only when it is huge.
    """
    return rows.hint("shuffle_hash")


def skew_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split skewed partitions.

    Spark skips skew handling when an aggregate before or after the join shares its partitioning.
    Null-safe equality partitions by a derived key that no aggregate shares, so the hot key is
    split across many tasks and a downstream aggregate still combines on the map side. Inner joins
    split both sides; left joins split only the left. Null keys match each other.
    """
    right_df = other.withColumnRenamed(key, "_other_key")
    return rows.join(right_df, F.col(key).eqNullSafe(F.col("_other_key")), how).drop(
        "_other_key"
    )


def without_match(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not occur in `other`.

    Uses a left outer join because Spark would push an anti join below an aggregate on the key,
    where the data is still skewed. The outer join is not pushed down.
    """
    key_counts = other.groupBy(key).agg(F.count("*").alias("_matches"))
    return (
        rows.join(key_counts, key, "left")
        .filter(F.col("_matches").isNull())
        .drop("_matches")
    )


def split_by_key_bitmap(
    rows: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `other` and definite non-matches, without a shuffle.

    The keys are broadcast as a bitmap of bounded size. The false positive rate grows with the
    number of keys, so the possible matches still need an exact join.
    """
    bit_index = F.pmod(F.xxhash64(key), 64 * BITMAP_WORDS)
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return tuple(
        joined_df.filter(condition).drop("_word", "_bits")
        for condition in (is_set, ~is_set)
    )


def find_hot_keys(
    rows: DataFrame, key: Column, sample_fraction: float = 0.01, max_keys: int = 1000
) -> list:
    """Return the `max_keys` most frequent keys with roughly `HOT_KEY_MIN_ROWS` rows or more.

    Counts are estimated from a sample. That is sufficient because the keys only affect how
    `skew_left_join` distributes rows across tasks.
    """
    counts = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(key.alias("key"))
        .agg(F.count("*").alias("rows"))
    )
    hot_keys = counts.filter(
        F.col("key").isNotNull() & (F.col("rows") >= HOT_KEY_MIN_ROWS * sample_fraction)
    )
    return [row.key for row in hot_keys.orderBy(F.desc("rows"), "key").take(max_keys)]


def skew_left_join(
    rows: DataFrame,
    right_df: DataFrame,
    key: str,
    right_id_col: str,
    shard_rows: int = ROWS_PER_SHARD,
    busy: Sequence = (),
    spread_by: str = "*",
) -> DataFrame:
    """Left join on a key that may be skewed on either side. `right_id_col` is dropped.

    Spark cannot split the right side of a left join, so the right rows of a high-fanout key are
    sharded by a hash of their id, and the key's left rows are replicated to every shard. This
    limits a task's fanout to about `shard_rows`, and AQE, which sees only a task's input size, can
    split the remaining skew. Only the `MAX_CROWDED_KEYS` largest such keys are broadcast; any
    other key holds too small a share to need splitting.

    Left rows of the hot keys in `busy` are salted by a hash of `spread_by`, and their right rows
    are replicated to every salt bucket. Otherwise they stay in one task until it is huge, and a
    downstream aggregate or shuffle holds them in that task's memory.
    """
    num_shards = F.col("_shards")
    shard_counts = F.broadcast(
        right_df.groupBy(key)
        .agg(F.ceil(F.count("*") / shard_rows).alias("_shards"))
        .filter(num_shards > 1)
        .orderBy(num_shards.desc(), key)
        .limit(MAX_CROWDED_KEYS)
        .withColumn("_shards", F.least(num_shards, F.lit(MAX_SHARDS)))
    )
    sharded_df = (
        right_df.join(shard_counts, key, "left")
        .withColumn(
            "_other_shard",
            F.pmod(F.xxhash64(right_id_col), F.coalesce(num_shards, F.lit(1))),
        )
        .withColumnRenamed(key, "_other_key")
        .drop("_shards", right_id_col)
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.coalesce(num_shards, F.lit(1)) - 1))
    same_shard = F.col("_shard") == F.col("_other_shard")
    join_condition = F.col(key).eqNullSafe(F.col("_other_key")) & same_shard
    if busy:
        salt = F.when(
            F.col(key).isin(*busy), F.pmod(F.xxhash64(spread_by), NUM_SALT_BUCKETS)
        ).otherwise(0)
        max_salt = F.when(
            F.col("_other_key").isin(*busy), NUM_SALT_BUCKETS - 1
        ).otherwise(0)
        rows = rows.withColumn("_lane", salt)
        sharded_df = sharded_df.withColumn(
            "_other_lane", F.explode(F.sequence(F.lit(0), max_salt))
        )
        join_condition &= F.col("_lane") == F.col("_other_lane")
    return (
        skew_join(rows, shard_counts, key, "left")
        .withColumn("_shard", shard_ids)
        .join(hint_shuffle_hash(sharded_df), join_condition, "left")
        .filter(num_shards.isNull() | same_shard)
        .drop("_shards", "_shard", "_other_shard", "_lane", "_other_lane", "_other_key")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
