"""A positional inverted index with phrase and proximity search, using only Spark SQL.

A word is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. The
index is a table of postings (term, doc_key, position), stored in segments. Each segment covers the
documents of one task and is sorted by term, so building the index requires no shuffle and frequent
words cause no skew.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import doc_key, store, text_or_empty
from tillbook.scaling.joins import broadcast_if_few, skew_join

# Number of posting lists to intersect per phrase, starting with the rarest term.
NUM_POSTING_LISTS = 3

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def word_count(text: Column) -> Column:
    """Return the number of words in a text."""
    return F.array_size(tokenize_words(text))


def tokenize_words(text: Column) -> Column:
    """Split a text into the normalized words used by the index.

    A single pass lowercases the text and replaces every separator with a space. Splitting on one
    character avoids regex matching, which would cost several times as much per word.
    """
    normalized = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.array_remove(F.split(normalized, " "), "")


def build_index(docs: DataFrame) -> DataFrame:
    """Build and store the postings for all documents. The index can be reused across searches.

    A term is the 64-bit hash of a word, and positions are zero-based.
    """
    words = docs.select(doc_key().alias("doc_key"), "text").select(
        "doc_key", F.posexplode(tokenize_words(F.col("text"))).alias("position", "word")
    )
    postings = words.select(F.xxhash64("word").alias("term"), "doc_key", "position")
    return store(postings.sortWithinPartitions("term"), "postings")


def find_phrases(
    index: DataFrame,
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    num_lists: int = NUM_POSTING_LISTS,
) -> DataFrame:
    """Return (doc_id, doc_key, words, start) for every phrase match in the indexed `docs`.

    `phrases` has a `words` column as produced by `tokenize_words`; null and empty phrases never
    match. A phrase matches at `start` if its first word is at that position and each subsequent
    word is within `slop` positions of where it would be in an exact match.

    Candidates come from intersecting the posting lists of a phrase's rarest terms, each shifted by
    the term's offset. The remaining terms are frequent and have long posting lists, so the few
    candidates are verified against the document text instead. This also rules out hash collisions.
    """
    if slop < 0 or num_lists < 1:
        raise ValueError("A search needs a slop of 0 or more and at least one list")
    phrases = phrases.select("words").filter(F.size("words") > 0).distinct()
    phrases = store(
        phrases.withColumn("phrase", F.monotonically_increasing_id()), "phrases"
    )
    candidate_starts = _intersect_postings(
        index,
        store(_select_rarest_terms(index, phrases, num_lists), "probes"),
        slop,
        num_lists,
    )
    candidates = (
        skew_join(candidate_starts, phrases, "phrase")
        .groupBy("doc_key")
        .agg(F.collect_set(F.struct("words", "start")).alias("candidates"))
    )
    texts = docs.select("doc_id", doc_key().alias("doc_key"), "text")

    def verify_candidates(words: Column) -> Column:
        return F.filter(
            "candidates", lambda candidate: _matches_phrase(candidate, words, slop)
        )

    # A single-element array binds the words to a variable, so each text is tokenized only once.
    matches = F.transform(F.array(tokenize_words(text_or_empty())), verify_candidates)[
        0
    ]
    candidate_docs = skew_join(texts, store(candidates, "phrase-candidates"), "doc_key")
    return candidate_docs.select("doc_id", "doc_key", F.inline(matches))


def _filter_postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    return index.join(
        broadcast_if_few(terms.select("term").distinct()), "term", "left_semi"
    )


def _select_rarest_terms(
    index: DataFrame, phrases: DataFrame, num_lists: int
) -> DataFrame:
    """Return each phrase's rarest (term, offset) pairs as `probe_0`, `probe_1`, etc., rarest first.

    Phrases with fewer than `num_lists` terms repeat their last probe.
    """
    terms = phrases.select("phrase", F.posexplode("words").alias("offset", "word"))
    terms = terms.select("phrase", F.xxhash64("word").alias("term"), "offset")
    term_counts = (
        _filter_postings(index, terms).groupBy("term").agg(F.count("*").alias("length"))
    )
    probe = F.struct(
        F.coalesce("length", F.lit(0)), F.struct("term", "offset").alias("probe")
    )
    ranked = (
        skew_join(terms, term_counts, "term", "left")
        .groupBy("phrase")
        .agg(F.sort_array(F.collect_list(probe))["probe"].alias("probes"))
    )
    last_index = F.size("probes") - 1
    probes = (
        F.get("probes", F.least(F.lit(rank), last_index)) for rank in range(num_lists)
    )
    return ranked.select(
        "phrase", *(p.alias(f"probe_{rank}") for rank, p in enumerate(probes))
    )


def _intersect_postings(
    index: DataFrame, probes: DataFrame, slop: int, num_lists: int
) -> DataFrame:
    """Return each (phrase, doc_key, start) where all of the phrase's probes match a posting."""
    terms = F.array(*(f"probe_{rank}.term" for rank in range(num_lists)))
    index = store(
        _filter_postings(index, probes.select(F.explode(terms).alias("term"))), "lists"
    )
    if slop:
        slop_positions = F.sequence(F.col("position") - slop, F.col("position") + slop)
        index = index.select(
            "term", "doc_key", F.explode(slop_positions).alias("position")
        )
    candidate_starts = (
        index.join(broadcast_if_few(probes), F.col("term") == F.col("probe_0.term"))
        .withColumn("start", F.col("position") - F.col("probe_0.offset"))
        .filter(F.col("start") >= 0)
        .drop("term", "position")
    )
    for rank in range(1, num_lists):
        probe = F.col(f"probe_{rank}")
        postings = _filter_postings(index, probes.select(probe["term"].alias("term")))
        join_condition = (
            (F.col("doc_key") == F.col("posted_in"))
            & (F.col("start") + probe["offset"] == F.col("position"))
            & (probe["term"] == F.col("term"))
        )
        candidate_starts = candidate_starts.join(
            postings.withColumnRenamed("doc_key", "posted_in"), join_condition, "semi"
        )
    return candidate_starts.select("phrase", "doc_key", "start")


def _matches_phrase(candidate: Column, words: Column, slop: int) -> Column:
    phrase = candidate["words"]
    start = candidate["start"]
    if not slop:
        return F.slice(words, start + 1, F.size(phrase)) == phrase

    def is_within_slop(word: Column, offset: Column) -> Column:
        window_start = F.greatest(start + offset - slop, F.lit(0))
        return F.array_contains(
            F.slice(words, window_start + 1, start + offset + slop + 1 - window_start),
            word,
        )

    return (F.get(words, start) == phrase[0]) & F.array_min(
        F.transform(phrase, is_within_slop)
    )
