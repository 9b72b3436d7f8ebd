"""Toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression model over a text's terms and the probabilities of the
preceding categories. Training uses out-of-fold probabilities, so later models learn how reliable
earlier ones are on unseen texts. The last category determines the final prediction.

Terms are words and their stems. Each term has two features, presence and frequency, so the model
learns from the labels whether a single abusive word makes a long text toxic.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Words,
    from_raw_bytes,
    make_text_udf,
    to_raw_bytes,
    find_run_starts,
)
from tillbook.llm.logistic import Sparse, fit_logistic, sigmoid
from tillbook.llm.tables import sample_labelled_docs, store, with_struct_fields
from tillbook.scaling.forests import label_components

CATEGORIES = ("insult", "contempt", "threat", "toxic")
# Common abusive English words by category, used to assign toxic examples to unlabelled categories.
# Which words make a text toxic is learned from the labels alone.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot", "stab", "strangle"),
}
THRESHOLD = 0.5

# Added to the word count to smooth term rates, so one word cannot dominate a very short text.
_PRIOR_WORDS = 50
_STEM_LENGTH = 5
# Minimum chi-squared statistic for selecting a term (p = 0.0001).
_MIN_CHI_SQUARED = 15.1
# Near-duplicate threshold on the MinHash estimate of the Jaccard similarity of word bigrams.
_MIN_SIMILARITY = 0.8
_MINHASH_MULTIPLIERS = np.array(
    [xxhash.xxh64_intdigest(b"", seed) | 1 for seed in range(64)], np.uint64
)
_BLOCK_ROWS = 2048
_COUNTS_SCHEMA = "words long, terms array<struct<term: int, count: int>>"
_SEPARATOR_TO_SPACE = np.array(
    [c if c >= 128 or chr(c).isalnum() else ord(" ") for c in range(256)], np.uint8
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: maximum in-memory sample size, number of folds and L2 penalty."""

    max_examples: int = 50_000
    folds: int = 3
    penalty: float = 0.05


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category's weights cover `_build_features`, then earlier categories."""

    vocabulary: tuple[str, ...]
    weights: dict[str, np.ndarray]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return a struct of category probabilities per text. `texts` must not contain nulls."""
        features = _build_features(
            _count_vocabulary_terms(texts, self.vocabulary), len(self.vocabulary)
        )
        probs = []
        for weights in self.weights.values():
            probs.append(sigmoid(features @ weights))
            features = features.with_column(probs[-1])
        return pa.StructArray.from_arrays(probs, list(self.weights))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    seed_words: Mapping[str, Collection[str]] = SEED_WORDS,
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one model per category, in order, from `labels`, which has `doc_id` and 0/1 columns.

    The last category must have a label column. Any other category without one is labelled positive
    where the last category is positive and the text contains one of its `seed_words`. Spark selects
    the vocabulary and counts its terms in a bounded sample (see `sample_labelled_docs`), and the
    models are fitted to those counts in memory. Exact and near-duplicate texts with the same labels
    count as one example. The vocabulary size is unbounded. With no examples, every probability
    is 0.5.
    """
    label_cols = [name for name in categories[:-1] if name in labels.columns] + [
        categories[-1]
    ]
    seeds = {name: seed_words[name] for name in categories if name not in label_cols}
    sample = sample_labelled_docs(
        docs, labels.select("doc_id", *label_cols), config.max_examples
    )
    sample = _deduplicate_sample(sample, label_cols, config)
    vocabulary = np.array(
        sorted(_select_informative_terms(sample, label_cols).union(*seeds.values())),
        object,
    )
    features, targets = _collect_training_data(sample, label_cols, vocabulary)
    for name, words in seeds.items():
        is_seed = np.append(np.isin(vocabulary, list(words)).repeat(2), False)
        targets[name] = targets[categories[-1]] * (features @ is_seed > 0)
    models = fit_category_models(
        features, {name: targets[name] for name in categories}, config
    )
    return ClassifierChain(tuple(vocabulary), models)


def fit_category_models(
    features: Sparse, targets: Mapping[str, np.ndarray], config: TrainingConfig
) -> dict[str, np.ndarray]:
    """Fit one model per category, using earlier models' out-of-fold probabilities as features."""
    fold_ids = np.arange(features.shape[0]) % config.folds
    models = {}
    for name, labels in targets.items():
        models[name] = fit_logistic(features, labels, config.penalty)
        if len(models) < len(targets):
            oof_probs = np.empty(len(labels))
            for held_out in (fold_ids == fold for fold in range(config.folds)):
                weights = fit_logistic(
                    features, labels, config.penalty, ~held_out, models[name]
                )
                oof_probs[held_out] = sigmoid(features @ weights)[held_out]
            features = features.with_column(oof_probs)
    return models


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a probability column named after each category, scoring full texts without a shuffle.

    Null and empty texts get the same scores as any text with no vocabulary terms.
    """
    return with_struct_fields(docs, _predict_probabilities(chain))


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to documents whose probability for the last category is at most `threshold`."""
    return docs.filter(
        _predict_probabilities(chain)[list(chain.weights)[-1]] <= threshold
    )


def _predict_probabilities(chain: ClassifierChain) -> Column:
    result_type = ", ".join(f"`{name}` double" for name in chain.weights)
    return make_text_udf(chain.probabilities, result_type)(F.make_valid_utf8("text"))


def _deduplicate_sample(
    sample: DataFrame, categories: Sequence[str], config: TrainingConfig
) -> DataFrame:
    """Keep one row, with a unique `draw` hash, per group of near-duplicates with the same labels.

    Otherwise, duplicates of a toxic text would make all of its ordinary words look predictive.
    Near-duplicates with different labels are kept separate because their differences carry signal.
    """
    texts = sample.select(
        F.make_valid_utf8("text").alias("text"), *categories
    ).distinct()
    texts = store(
        texts.withColumn("draw", F.xxhash64("text", *categories)), "toxicity-sample"
    )
    signature = make_text_udf(_compute_minhashes, "binary")("text").alias("sketch")
    signatures = texts.select(
        "draw", F.xxhash64(*categories).alias("labels"), signature
    )
    signatures = store(signatures, "toxicity-sketches").orderBy("draw")
    table = signatures.limit(config.max_examples).toArrow()
    if not len(table):
        return texts
    keep_indices = _find_group_representatives(
        table["sketch"].combine_chunks(), table["labels"].to_numpy()
    )
    representatives = sample.sparkSession.createDataFrame(
        table.select(["draw"]).take(keep_indices)
    )
    return texts.join(F.broadcast(representatives), "draw", "left_semi")


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature (Broder, 1997) over word bigrams, 16 bits per hash."""
    words, codes, terms = _extract_terms(texts)
    term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, term_bytes), np.uint64, len(terms)
    )[codes[0]]
    has_words = words.counts > 0
    starts = words.bounds[:-1][has_words]
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[starts] = 0
    bigram_hashes = prev_hashes * _MINHASH_MULTIPLIERS[0] ^ hashes
    signatures = np.zeros((len(texts), len(_MINHASH_MULTIPLIERS)), np.uint16)
    for i, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        signatures[has_words, i] = np.minimum.reduceat(
            bigram_hashes * multiplier, starts
        )
    return pa.array([signature.tobytes() for signature in signatures], pa.binary())


def _find_group_representatives(signatures: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the first row index of each connected component of near-duplicates with equal labels.

    Uses LSH with four MinHashes per band, comparing each row with the first row in its bucket.
    """
    hashes = to_raw_bytes(signatures)[0].view(np.uint16).reshape(len(labels), -1)
    edges = []
    for band in hashes.view(np.int64).T:
        _, first_indices, bucket_ids = np.unique(
            band ^ labels, return_index=True, return_inverse=True
        )
        candidates = first_indices[bucket_ids]
        similarity = (hashes == hashes[candidates]).mean(axis=1)
        duplicates = np.flatnonzero(
            (similarity >= _MIN_SIMILARITY) & (labels == labels[candidates])
        )
        edges.append([duplicates, candidates[duplicates]])
    return np.unique(label_components(*np.hstack(edges), len(labels)))


def _collect_training_data(
    sample: DataFrame, categories: Sequence[str], vocabulary: Sequence[str]
) -> tuple[Sparse, dict[str, np.ndarray]]:
    """Collect the sample's features and labels to the driver, ordered by `draw`."""
    count_udf = make_text_udf(
        partial(_count_vocabulary_terms, vocabulary=vocabulary), _COUNTS_SCHEMA
    )
    vocabulary_size = len(vocabulary)
    examples = sample.select("draw", *categories, count_udf("text").alias("counts"))
    table = store(examples, "toxicity-examples").toArrow().sort_by("draw")
    pa.default_memory_pool().release_unused()
    feature_blocks = (
        _build_features(batch["counts"], vocabulary_size)
        for batch in table.to_batches(_BLOCK_ROWS)
    )
    targets = {name: table[name].to_numpy() for name in categories}
    return Sparse.stacked(feature_blocks, 2 * vocabulary_size + 1), targets


def _select_informative_terms(sample: DataFrame, categories: Sequence[str]) -> set[str]:
    """Select the terms significantly overrepresented in any category, by a chi-squared test."""
    count_aggs = [
        F.count("*").alias("_texts"),
        *(F.sum(name).alias(name) for name in categories),
    ]
    totals = sample.agg(*count_aggs).first()
    terms = F.explode(make_text_udf(_distinct_terms, "array<string>")("text")).alias(
        "_term"
    )
    counts = sample.select(terms, *categories).groupBy("_term").agg(*count_aggs)

    def chi_squared(category: str) -> Column:
        doc_freq = F.col("_texts")
        num_docs = max(totals["_texts"], 1)
        base_rate = (totals[category] or 0) / num_docs
        # Subtract 0.5 as Yates's continuity correction for small counts.
        excess = F.greatest(F.col(category) - doc_freq * base_rate - 0.5, F.lit(0))
        variance = doc_freq * base_rate * (1 - base_rate) * (1 - doc_freq / num_docs)
        return F.try_divide(excess * excess, variance)

    max_score = F.array_max(F.array(*map(chi_squared, categories)))
    is_stem = F.col("_term").endswith("-")
    ranked = counts.filter(max_score >= _MIN_CHI_SQUARED).orderBy(
        max_score.desc(), is_stem, "_term"
    )
    return set(_drop_redundant_stems(row["_term"] for row in ranked.collect()))


def _drop_redundant_stems(ranked_terms: Iterable[str]) -> Iterator[str]:
    """Drop stems that are no more informative than a longer word with the same stem.

    Such a stem would share that word's weight, giving "worth" half the weight of "worthless".
    """
    redundant_stems = set()
    for term in ranked_terms:
        if term not in redundant_stems:
            yield term
        if len(term) > _STEM_LENGTH:
            redundant_stems.add(f"{term[:_STEM_LENGTH]}-")


def _extract_terms(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Tokenize texts, returning the words, their dictionary codes and the term dictionary.

    The codes have one row for words and one for stems. Words are lowercased runs of letters and
    digits in any script. Stems end in a hyphen.
    """
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = to_raw_bytes(texts)
    words = Words.of(
        from_raw_bytes(_SEPARATOR_TO_SPACE.take(data), offsets, pa.string())
    )
    encoded = words.values.dictionary_encode()
    prefixes = pc.utf8_slice_codeunits(encoded.dictionary, 0, _STEM_LENGTH)
    stems = pc.binary_join_element_wise(prefixes, "", "-").dictionary_encode()
    codes = encoded.indices.to_numpy()
    codes = np.stack([codes, len(encoded.dictionary) + stems.indices.to_numpy()[codes]])
    return words, codes, pa.concat_arrays([encoded.dictionary, stems.dictionary])


def _count_text_term_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, term code) pairs and their counts."""
    keys = np.sort(rows << 32 | codes)
    run_starts = find_run_starts(keys)
    return *np.divmod(keys[run_starts], 1 << 32), np.diff(run_starts, append=len(keys))


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words, codes, terms = _extract_terms(texts)
    rows, codes, _ = _count_text_term_pairs(np.tile(words.rows, 2), codes.ravel())
    return pa.ListArray.from_arrays(
        rows.searchsorted(np.arange(len(texts) + 1)), terms.take(codes)
    )


def _count_vocabulary_terms(texts: pa.Array, vocabulary: Sequence[str]) -> pa.Array:
    """Return each text's word count and the counts of the vocabulary terms it contains."""
    words, codes, terms = _extract_terms(texts)
    codes = (
        pc.index_in(terms, pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()[codes]
    )
    in_vocabulary = codes >= 0
    text_indices = words.bounds.searchsorted(np.nonzero(in_vocabulary)[1], "right") - 1
    rows, *fields = _count_text_term_pairs(text_indices, codes[in_vocabulary])
    term_counts = pa.ListArray.from_arrays(
        rows.searchsorted(np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in fields], ["term", "count"]
        ),
    )
    return pa.StructArray.from_arrays([words.counts, term_counts], ["words", "terms"])


def _build_features(counts: pa.StructArray, vocabulary_size: int) -> Sparse:
    """Build each term's presence flag and rate per 100 words (saturating at 1), then an intercept."""
    word_counts = counts.field("words").to_numpy()
    term_counts = counts.field("terms")
    rows = np.repeat(
        np.arange(len(word_counts)), term_counts.value_lengths().to_numpy()
    )
    terms, occurrences = (field.to_numpy() for field in term_counts.flatten().flatten())
    rates = np.tanh(100 * occurrences / (word_counts[rows] + _PRIOR_WORDS))
    columns = np.append(2 * terms, 2 * terms + 1)
    values = np.append(np.ones(len(rows)), rates)
    features = Sparse(
        np.tile(rows, 2), columns, values, (len(word_counts), 2 * vocabulary_size)
    )
    return features.with_column(np.ones(len(word_counts)))
