import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_colliding_columns,
    write_corpus,
)
from tillbook.llm import packing, queries
from tillbook.llm.hilbert import hilbert_keys
from tillbook.llm.tokenizing import TOKEN_ID_DTYPE, Encoder

FRAGMENTS = (
    *"aIJZ09.,!*'<|> \t\n\x1c\x85\u00a0\u2000\u3000\u0301\u0307\u030c\u0338ΣÉİ中🙂",
    *("'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"),
)


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(spark, name):
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(spark, path)
    assert encoder.by_word == (name == queries.TOKENIZER_FILE)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def check_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check_token_ids_match()


def test_chunks_cover_each_token_once_and_fill_sequences(
    spark, tmp_path, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 30, 40 * (n % 30)) for n in range(45)),
        generate_text(0, 20_000),
    ]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    chunks = (
        queries.hilbert_packing(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    global_offsets = accumulate((chunk.length for chunk in chunks), initial=0)
    assert all(
        (chunk.sequence_id, chunk.offset) == divmod(offset, 4096)
        for chunk, offset in zip(chunks, global_offsets)
    )
    assert all(0 < chunk.length <= 4096 - chunk.offset for chunk in chunks)
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(chunks))

    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokens_seen = defaultdict(int)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 2], TOKEN_ID_DTYPE) for encoding in encodings]
    for chunk in chunks:
        doc_token_ids = token_ids[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            tokens_seen[chunk.doc_id],
            len(doc_token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            doc_token_ids[chunk.start :][: chunk.length]
        )
        tokens_seen[chunk.doc_id] += chunk.length
    assert tokens_seen == dict(enumerate(map(len, token_ids)))


def test_packing_groups_by_topic_regardless_of_input_partitioning(spark):
    rng = random.Random(2)
    topics = (
        "cat dog cow hen",
        "red blue green pink",
        "one two six ten",
        "oak elm fir ash",
    )
    rows = [(n, " ".join(rng.choices(topics[n % 4].split(), k=80))) for n in range(200)]
    chunks = packing.pack(make_df(spark, rows), tokenizer_path(), 2, sequence_tokens=81)
    topic_order = [
        chunk.doc_id % 4 for chunk in chunks.orderBy("sequence_id").collect()
    ]
    assert sum(a != b for a, b in pairwise(topic_order)) < 20
    assert_rows_equal(
        packing.pack(make_df(spark, rows).repartition(5), tokenizer_path(), 2, 81),
        chunks,
    )


@pytest.mark.parametrize(("copies", "last"), [(3, [0, 2, 9, 9, 9]), (2, [])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, copies, last):
    rows = [(1, "!")] * copies + [(None, "!")] * 2
    chunks = packing.pack(
        with_colliding_columns(make_df(spark, rows)),
        tokenizer_path(),
        2,
        sequence_tokens=7,
    )
    sequences = (
        packing.assemble_sequences(chunks, 9, 7).orderBy("sequence_id").collect()
    )
    text_token_id = Tokenizer.from_file(tokenizer_path()).encode("!").ids[0]
    actual = [
        [0 if n == text_token_id else n for n in np.frombuffer(row.ids, TOKEN_ID_DTYPE)]
        for row in sequences
    ]
    assert actual == [[0, 2, 0, 2, 0, 2, 0], [2, *last, *last[-1:]]]
    assert (sequences[0].doc_ids, sequences[0].offsets) == (
        [None, None, 1, 1],
        [0, 2, 4, 6],
    )
