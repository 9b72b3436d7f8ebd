"""License detection by hashing canonicalized text, using only built-in Spark expressions.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation,
list numbers, copyright lines and spelling variants. Any other change affects the digest, so a
license with an added or modified condition never matches the original.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.license_catalog import iter_license_texts
from tillbook.llm.tables import store, text_or_empty
from tillbook.scaling.joins import broadcast_if_few

# Maps spelling variants (lowercase, without punctuation) to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "no derivatives": "noderivatives",
    "noderivs": "noderivatives",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognised": "recognized",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

_NON_ALNUM_PATTERN = r"[^\p{L}\p{N}\n]"
# Matches a line starting with a copyright notice. The word "copyright" alone is not enough,
# because a wrapped clause can also start with it.
_COPYRIGHT_LINE_PATTERN = (
    _NON_ALNUM_PATTERN
    + r"*(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4})[^\n]*"
)
_LIST_NUMBER_PATTERN = _NON_ALNUM_PATTERN + r"*+\d{1,2}[.)](?=[ \t]+\S)"
_IGNORED_PATTERN = rf"\n(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
# Matches any delimiter between words on a line, except a single space.
_WORD_DELIMITER_PATTERN = f"{_NON_ALNUM_PATTERN}(?:{_NON_ALNUM_PATTERN}+|(?<! ))"
_SEPARATOR = "\0"


def default_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog as rows of (license_id, text)."""
    ids, texts = (
        F.split(F.lit(_SEPARATOR.join(values)), _SEPARATOR)
        for values in zip(*iter_license_texts())
    )
    rows = F.inline(F.arrays_zip(ids, texts)).alias("license_id", "text")
    return spark.range(1, numPartitions=1).select(rows)


def canonicalize_text(text: Column) -> Column:
    """Return the words used for matching, with normalized spelling and joined by spaces."""
    return _normalize_spelling(_join_lines(_canonicalize_lines(text)))


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Return (doc_id, canonical_sha256, license_id, licenses) for each input row.

    `license_id` is the license matching the full text, if any. To detect licenses embedded in
    longer documents, each complete paragraph and line is also looked up, and the `licenses` column
    lists all matches in sorted order. Null and empty texts, and texts without words, never match.

    The `licenses` argument has rows of (license_id, text) and defaults to `default_licenses`. Rows
    with no id or no words are ignored. If several ids share a canonical text, the smallest is used.
    """
    license_digests = _build_license_digests(
        default_licenses(docs.sparkSession) if licenses is None else licenses
    )
    # Explode a single-element array to bind the lines to a column, so they are computed only once.
    canonical_docs = docs.select(
        "doc_id",
        F.explode(F.array(_canonicalize_lines(text_or_empty()))).alias("lines"),
    )
    canonical_docs = canonical_docs.withColumn(
        "canonical_sha256", _digest(_join_lines(F.col("lines")))
    )
    # A null segment is a sentinel for the full text.
    segment = F.explode(
        F.array_prepend(_extract_segments(F.col("lines")), F.lit(None))
    ).alias("part")
    is_full_text = F.col("part").isNull()
    digest = F.when(is_full_text, F.col("canonical_sha256")).otherwise(
        _digest(F.col("part"))
    )
    segment_digests = canonical_docs.select(
        "doc_id", "canonical_sha256", segment
    ).select(
        "doc_id",
        "canonical_sha256",
        is_full_text.alias("is_whole"),
        digest.alias("digest"),
    )
    matches = (
        segment_digests.join(broadcast_if_few(license_digests), "digest", "left")
        .filter(F.col("is_whole") | F.col("license_id").isNotNull())
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.min(F.when(F.col("is_whole"), F.col("license_id"))).alias("license_id"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
            F.count_if("is_whole").alias("copies"),
        )
    )
    return matches.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def _build_license_digests(licenses: DataFrame) -> DataFrame:
    canonical_text = canonicalize_text(F.col("text"))
    valid_licenses = licenses.filter(
        F.col("license_id").isNotNull() & (canonical_text != "")
    )
    by_digest = valid_licenses.groupBy(F.sha2(canonical_text, 256).alias("digest"))
    return store(
        by_digest.agg(F.min("license_id").alias("license_id")), "license-digests"
    )


def _canonicalize_lines(text: Column) -> Column:
    """Split text into lines of lowercase, single-spaced words. Lines with no words are empty."""
    lowercased = F.concat(F.lit("\n"), F.lower(F.make_valid_utf8(text)))
    cleaned = F.replace(
        F.regexp_replace(lowercased, _IGNORED_PATTERN, "\n"), F.lit("&"), F.lit(" and ")
    )
    lines = F.split(F.regexp_replace(cleaned, _WORD_DELIMITER_PATTERN, " "), "\n")
    return F.transform(lines, lambda line: F.trim(line))


def _join_lines(lines: Column) -> Column:
    return F.array_join(F.array_remove(lines, ""), " ")


def _extract_segments(lines: Column) -> Column:
    """Return the non-empty lines, plus the paragraphs if the text contains blank lines."""
    blocks = F.split(F.array_join(lines, "\n"), "\n\n+")
    paragraphs = F.transform(
        blocks, lambda text: F.trim(F.replace(text, F.lit("\n"), F.lit(" ")))
    )
    segments = F.when(
        F.array_contains(lines, ""), F.array_union(lines, paragraphs)
    ).otherwise(lines)
    return F.array_remove(segments, "")


def _digest(text: Column) -> Column:
    return F.sha2(_normalize_spelling(text), 256)


def _normalize_spelling(text: Column) -> Column:
    """Replace spelling variants. A single regex pre-check skips the replacements for most texts."""
    normalized = text
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = F.regexp_replace(
            normalized, rf"(?<![^ ]){variant}(?![^ ])", canonical
        )
    has_variant = F.concat(F.lit(" "), text).rlike(
        f" (?:{'|'.join(SPELLING_VARIANTS)})"
    )
    return F.when(has_variant, normalized).otherwise(text)
