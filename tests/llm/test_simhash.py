import random
from itertools import combinations

import pytest
import xxhash

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    reference_components,
    generate_text,
    with_colliding_columns,
    write_corpus,
)
from tillbook.llm import queries, simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_and_clusters_match_brute_force(spark, tmp_path):
    near_duplicates = [
        f"{generate_text(seed, 400)} {generate_text(edit_size, edit_size)}"
        for seed in range(5)
        for edit_size in range(12)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        "TWO words",
        near_duplicates[3].replace(" ", "\t"),
        generate_text(9, 20_000),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = reference_components(fingerprints, similar_pairs)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_id]) > 3
        for doc_id, component_id in components.items()
    )
    result = queries.simhash_dedup(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert_rows_equal(
        result, [(i, f"{fingerprints[i]:016x}", components[i]) for i in fingerprints]
    )


@pytest.mark.parametrize(
    ("max_distance", "shard_rows", "slice_rows"),
    [
        (3, 64, 512),
        (3, 1, 20),
        (3, 1e-4, 512),
        (3, 1e-12, 20),
        (6, 1, 40),
        (0, 64, 512),
    ],
)
def test_sharding_and_tiling_preserve_connected_components(
    spark, max_distance, shard_rows, slice_rows
):
    rng = random.Random(3)
    # A third of the fingerprints share their lower 32 bits, which skews the shard sizes.
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    fingerprints += [n << 32 for n in range(0, 2**32, 2**25 + 9)]
    for _ in range(270):
        bits_to_flip = (
            8 * byte + rng.randrange(8)
            for byte in rng.sample(range(8), rng.randint(2, 4))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    edges = rows_of(
        simhash.build_spanning_edges(
            fingerprints_df, max_distance, shard_rows, slice_rows
        )
    )
    similar_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = range(1024)
    edges = rows_of(
        simhash.build_spanning_edges(
            make_df(spark, zip(fingerprints), "fingerprint long")
        )
    )
    assert set(reference_components(fingerprints, edges).values()) == {0} and len(
        edges
    ) < 10 * len(fingerprints)


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a),
        (5, text_b),
        (None, text_c),
        (7, None),
        (8, " "),
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_colliding_columns(make_df(spark, rows))
    )
    assert deduped_df.columns == with_colliding_columns(make_df(spark, rows)).columns
    assert_colliding_columns_preserved(deduped_df)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(5, text_a), (5, text_b), (None, text_c), (7, None)],
    )
