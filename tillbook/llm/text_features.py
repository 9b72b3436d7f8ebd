"""Document-level features for detecting low-quality text in any whitespace-delimited language."""

from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.batches import Words, counts_to_offsets, to_raw_bytes, find_run_starts

# Order matters: each byte is assigned to the first class that contains it.
_BYTE_CLASSES = {
    "lower": ascii_lowercase.encode(),
    "upper": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "space": whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": range(128),
    "non_ascii": range(128, 256),
}
_BYTE_TO_CLASS = np.argmax(
    [[code in codes for code in range(256)] for codes in _BYTE_CLASSES.values()], axis=0
).astype(np.uint8)
_SENTENCE_ENDS = np.frombuffer(b'.!?"', np.uint8)
_SHORT_WORD, _LONG_WORD = 3, 20

FEATURES = (
    *(f"{byte_class}_byte_share" for byte_class in _BYTE_CLASSES),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "sentence_line_share",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a row of `FEATURES` per text. Texts must be non-null; ratios of 0/0 are set to 0."""
    words = Words.of(texts)
    features = (
        _byte_features(texts)
        | _word_features(words)
        | _line_features(texts, words.counts)
    )
    return np.column_stack([features[name] for name in FEATURES])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _mean_per_text(segments: Words, values: np.ndarray) -> np.ndarray:
    """Return the mean of `values` for each text, given one value per segment (word or line)."""
    return _safe_ratio(
        np.diff(counts_to_offsets(values)[segments.bounds]), segments.counts
    )


def _repetition_ratios(
    rows: np.ndarray, codes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio and most-frequent-code ratio. Codes must fit 40 bits."""
    keys = np.sort(rows << 40 | codes)
    run_starts = find_run_starts(keys)
    run_rows = keys[run_starts] >> 40
    totals = np.bincount(rows, minlength=num_texts)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_rows, np.diff(run_starts, append=len(keys)))
    return _safe_ratio(
        totals - np.bincount(run_rows, minlength=num_texts), totals
    ), _safe_ratio(max_counts, totals)


def _dictionary_encode(segments: Words) -> np.ndarray:
    return segments.values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_raw_bytes(texts)
    text_lengths = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES)
    bin_indices = np.repeat(
        np.arange(len(texts)) * num_classes, text_lengths
    ) + _BYTE_TO_CLASS.take(data)
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return {
        f"{byte_class}_byte_share": _safe_ratio(n, text_lengths)
        for byte_class, n in zip(_BYTE_CLASSES, counts.T)
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    word_lengths = pc.binary_length(words.values).to_numpy()
    num_texts = len(words.counts)
    rows = words.rows
    codes = _dictionary_encode(words)
    starts = words.window_starts(3)
    trigram_hashes = (
        codes[starts] * 1_000_003 + codes[starts + 1]
    ) * 998_244_353 + codes[starts + 2]
    duplicate_ratio, top_word_ratio = _repetition_ratios(rows, codes, num_texts)
    return {
        "words": words.counts,
        "mean_word_bytes": _mean_per_text(words, word_lengths),
        "short_word_share": _mean_per_text(words, word_lengths <= _SHORT_WORD),
        "long_word_share": _mean_per_text(words, word_lengths > _LONG_WORD),
        "top_word_share": top_word_ratio,
        "repeated_word_share": duplicate_ratio,
        "repeated_trigram_share": _repetition_ratios(
            rows[starts], trigram_hashes & 2**40 - 1, num_texts
        )[0],
    }


def _line_features(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed_lines = pa.ListArray.from_arrays(
        raw_lines.offsets, pc.ascii_trim_whitespace(raw_lines.values)
    )
    lines = Words.of_pieces(trimmed_lines)
    data, offsets = to_raw_bytes(lines.values)
    return {
        "words_per_line": _safe_ratio(word_counts, lines.counts),
        "repeated_line_share": _repetition_ratios(
            lines.rows, _dictionary_encode(lines), len(texts)
        )[0],
        "sentence_line_share": _mean_per_text(
            lines, np.isin(data[offsets[1:] - 1], _SENTENCE_ENDS)
        ),
    }
