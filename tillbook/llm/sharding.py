"""Assign documents to weighted shards by rendezvous hashing, using only Spark expressions.

Each (key, shard) pair gets a hash-based score, and the key goes to the lowest-scoring shard
(Thaler and Ravishankar, 1998; weighting from Schindelhauer and Schomaker, SPAA 2005). Scores are
independent of the other shards, so adding or removing a shard only moves rows to or from it.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import unique_column_name
from tillbook.scaling.windows import apply_window_functions, running_sum, slice_groups

_HASH_BITS = 52


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `num_shards - 1`."""
    return dict.fromkeys(range(num_shards), 1.0)


def compute_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key, distributing keys in proportion to the shard weights.

    Null is a valid key. Keys are hashed as strings, so widening an integer column moves no rows.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "Sharding needs at least one shard, and positive, finite weights"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - _HASH_BITS
        )
        score = -F.log((hash_bits + 0.5) / 2**_HASH_BITS) / weight
        return F.struct(score.alias("wait"), shard.alias("shard"))

    shard_ids = F.lit(list(weights))
    shard_weights = F.lit([float(weight) for weight in weights.values()])
    return F.array_min(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, the zero-based row number within the shard, ordered by key.

    Rows with equal or null keys share a shard and get distinct slots. Row numbers are computed in
    slices, so a shard does not have to fit in one task. All columns are shuffled once.
    """
    sharded_df = df.select(
        compute_shard(F.col(key), weights).alias("shard"), F.struct("*").alias("record")
    )
    # The content hash breaks ties within a key and lets a hot key span multiple slices.
    sort_keys = [F.col("record")[key], F.xxhash64(F.col("record").cast("string"))]
    sliced_df = slice_groups(sharded_df, ["shard"], sort_keys)
    numbered_df = apply_window_functions(
        sliced_df, ["shard"], through=running_sum(F.lit(1))
    )
    temp_col = unique_column_name(df)
    return (
        numbered_df.select("record.*", F.struct("shard", "through").alias(temp_col))
        .withColumns(
            {"shard": F.col(temp_col)["shard"], "slot": F.col(temp_col)["through"] - 1}
        )
        .drop(temp_col)
    )


def find_reassigned_rows(
    df: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows whose shard differs between two layouts, with `shard` and `new_shard`."""
    shard_cols = {
        "shard": compute_shard(F.col(key), old_weights),
        "new_shard": compute_shard(F.col(key), new_weights),
    }
    return df.withColumns(shard_cols).filter(F.col("shard") != F.col("new_shard"))


def write_shards(
    df: DataFrame, output_dir: str, weights: Mapping[int, float], key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by `shard` to a new directory. A shard can span multiple tasks."""
    sharded_df = df.withColumn("shard", compute_shard(F.col(key), weights))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
