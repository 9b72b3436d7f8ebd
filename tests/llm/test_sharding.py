import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    with_colliding_columns,
    write_corpus,
)
from tillbook.llm import queries, sharding


def reference_shard(key, num_shards):
    def rendezvous_score(shard):
        hash_value = xxhash.xxh64_intdigest(
            struct.pack("<i", shard), xxhash.xxh64_intdigest(key, 42)
        )
        return -math.log(((hash_value >> 12) + 0.5) / 2**52)

    return min(range(num_shards), key=rendezvous_score)


def test_shard_assignment_matches_brute_force(spark, tmp_path, many_partitions):
    rows = list(enumerate(EDGE_CASE_TEXTS * 40, -20))
    shard_sizes = Counter()
    expected = []
    for doc_id, text in rows:
        payload = (text or "").encode()
        shard, new_shard = (
            reference_shard(str(doc_id).encode(), num_shards) for num_shards in (24, 25)
        )
        assert new_shard in (shard, 24)
        record = doc_id, len(payload) + 8, zlib.crc32(payload)
        expected.append((*record, "key", shard, shard_sizes[shard], new_shard))
        shard_sizes[shard] += 1
    assert_rows_equal(
        queries.rendezvous_shards(spark, write_corpus(tmp_path, documents=rows)),
        expected,
    )


def test_shard_sizes_follow_weights_and_resharding_moves_few_rows(spark):
    docs = spark.range(40_000).toDF("doc_id")
    weights = {0: 1, 3: 2, 7: 5}
    shard_sizes = dict(
        rows_of(docs.groupBy(sharding.compute_shard(F.col("doc_id"), weights)).count())
    )
    assert shard_sizes == pytest.approx({0: 5_000, 3: 10_000, 7: 25_000}, rel=0.05)

    moved_on_add = rows_of(
        sharding.find_reassigned_rows(docs, weights, {**weights, 8: 2})
    )
    assert {new_shard for *_, new_shard in moved_on_add} == {8} and len(
        moved_on_add
    ) == pytest.approx(8_000, rel=0.05)
    moved_on_remove = rows_of(
        sharding.find_reassigned_rows(docs, weights, {0: 1, 7: 5})
    )
    assert Counter(old_shard for _, old_shard, _ in moved_on_remove) == {
        3: shard_sizes[3]
    }


def test_duplicate_and_null_keys_are_colocated_with_contiguous_slots(
    spark, many_partitions
):
    rows = [(key, f"text {n % 50}") for n in range(100) for key in (n, 7, None)]
    docs = with_colliding_columns(make_df(spark, rows)).withColumn(
        "slot", F.lit("replaced")
    )
    sharded_df = sharding.assign_shards(docs, sharding.uniform_shard_weights(3))
    assert_colliding_columns_preserved(sharded_df)
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for key, shard, slot in rows_of(sharded_df.select("doc_id", "shard", "slot")):
        slots_by_shard[shard].append(slot)
        shards_by_key[key].add(shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_key.values())


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    output_dir = str(tmp_path / "shards")
    sharding.write_shards(
        make_df(spark, rows), output_dir, sharding.uniform_shard_weights(4)
    )
    expected = [
        (doc_id, text, reference_shard(str(doc_id).encode(), 4))
        for doc_id, text in rows
    ]
    assert_rows_equal(spark.read.parquet(output_dir), expected)


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: math.nan}, {0: math.inf}])
def test_invalid_weights_raise_value_error(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        sharding.compute_shard(F.col("doc_id"), weights)
