"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.batches import Words, counts_to_offsets, from_raw_bytes, to_raw_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
# Maximum number of words cached per Python worker, at about 40 bytes each.
WORD_CACHE_SIZE = 1_000_000

_IS_LETTER = np.array([code < 128 and chr(code).isalpha() for code in range(256)])
_IS_PUNCTUATION = np.array([chr(code) in ".,;:!?#$%&*" for code in range(256)])
_PROBE_TEXT = " It's A test,\tof  WORDS.\nStops; signs: x! y? a# b$ c% d& e* (été, 42nd 中文)...\r\n"


class Encoder:
    """Serializable tokenizer wrapper that loads the tokenizer once per Python worker.

    Many tokenizers discard whitespace, lowercase the text and split on punctuation. For these, a
    text's token ids are the concatenation of its words' ids, so each distinct word is encoded only
    once, which is several times faster. A probe text checks this property; if the check fails,
    the encoder falls back to encoding whole texts.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = [token.lower().encode() for token in added_tokens]
        probes = [_PROBE_TEXT, " ".join(added_tokens)]
        words = (_normalize_texts(pa.array(probes[:1]))[0].as_py() + probes[1]).split()
        text_ids, word_ids = (
            to_raw_bytes(_encode_to_binary(tokenizer, texts))[0]
            for texts in (probes, words)
        )
        self.by_word = np.array_equal(text_ids, word_ids)
        # Workers cache broadcast values, so state added to this dict persists across tasks.
        self._per_worker = spark.sparkContext.broadcast(
            {"definition": tokenizer.to_str()}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be non-null."""
        state = self._per_worker.value
        if "tokenizer" not in state:
            # Spark allocates one core per task, but the library defaults to a thread on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["memory"] = _Memory(state["tokenizer"])
        if self.by_word:
            data, offsets = self._encode_words(texts, state["memory"])
        else:
            data, offsets = to_raw_bytes(
                _encode_to_binary(state["tokenizer"], texts.to_pylist())
            )
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _encode_words(
        self, texts: pa.Array, cache: "_Memory"
    ) -> tuple[np.ndarray, np.ndarray]:
        # Added tokens are matched before lowercasing, so skip normalization if any are present.
        lowercased = to_raw_bytes(texts)[0].tobytes().lower()
        has_added_tokens = any(token in lowercased for token in self._added)
        words = Words.of(texts if has_added_tokens else _normalize_texts(texts))
        encoded = words.values.dictionary_encode()
        data, offsets = to_raw_bytes(
            cache.ids_of(encoded.dictionary).take(encoded.indices)
        )
        return data, offsets[words.bounds]


class _Memory:
    """Per-worker cache mapping words to their token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, encoding and caching any cache misses."""
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        new_words = distinct_words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [self._ids, _encode_to_binary(self._tokenizer, new_words.to_pylist())]
        )
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        cache_size = len(ids) if len(ids) <= WORD_CACHE_SIZE else WORD_CACHE_SIZE // 2
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words])[:cache_size],
            ids[:cache_size],
        )
        return ids.take(cache_indices)


def _encode_to_binary(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.Array:
    """Encode each text and pack its token ids into a single binary value."""
    ids = [
        encoding.ids
        for batch in batched(texts, 256)
        for encoding in tokenizer.encode_batch_fast(
            list(batch), add_special_tokens=False
        )
    ]
    offsets = counts_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE, offsets[-1])
    return from_raw_bytes(flat_ids, offsets * TOKEN_ID_DTYPE.itemsize, pa.binary())


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space between a letter and any punctuation that follows it.

    This reduces the number of distinct words without changing the token ids. An uppercase letter
    is preserved if a combining mark might follow it, since Unicode composition depends on case.
    """
    data, offsets = to_raw_bytes(texts)
    data = data.copy()
    current_bytes, next_bytes = data[:-1], data[1:]
    current_bytes[
        (current_bytes - np.uint8(ord("A")) < 26) & (next_bytes < 128)
    ] += ord("a") - ord("A")
    punctuation_indices = np.flatnonzero(_IS_PUNCTUATION.take(next_bytes))
    insert_positions = (
        punctuation_indices[_IS_LETTER[current_bytes[punctuation_indices]]] + 1
    )
    normalized = np.insert(data, insert_positions, ord(" "))
    return from_raw_bytes(
        normalized, offsets + insert_positions.searchsorted(offsets), pa.string()
    )
