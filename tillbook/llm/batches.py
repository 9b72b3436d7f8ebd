"""Arrow and NumPy helpers for UDFs: size-bounded chunking, tokenization and ragged arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
# Added to each row's text size, so that chunks of very short texts also have a bounded row count.
_ROW_OVERHEAD_BYTES = 1024


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about `CHUNK_BYTES` over non-null texts, without splitting any text."""
    row_sizes = (
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    chunk_starts = find_run_starts(
        (np.cumsum(row_sizes) - row_sizes) // CHUNK_BYTES
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)]))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of a text column and any extra columns.

    Null texts are passed as empty strings. Chunking bounds task memory regardless of batch size.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        columns = (columns[0].fill_null(""), *columns[1:])
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0])
        ]
        # Arrow's pool retains freed memory, which an idle worker would hold through later stages.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Spark does not inline the UDF into a filter and evaluate it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


@dataclass(frozen=True)
class Words:
    """A ragged array of words, where text i's words are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        return cls.of_pieces(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_pieces(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one token list per text, dropping empty strings."""
        values = token_lists.flatten()
        offsets = counts_to_offsets(token_lists.value_lengths().to_numpy())
        is_empty = pc.binary_length(values).to_numpy() == 0
        if is_empty.any():
            return cls(
                values.filter(~is_empty),
                offsets - np.flatnonzero(is_empty).searchsorted(offsets),
            )
        return cls(values, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def to_raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets; the inverse of `to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)
