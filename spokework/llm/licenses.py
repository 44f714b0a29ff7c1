"""Licence detection by hashing normalised text.

Documents and known licences go through the same normalisation, so copies that differ only in case,
punctuation, layout, copyright lines or spelling get the same SHA-256, which is used as the join key.
A match always covers a complete unit: the full text, one or more consecutive paragraphs, or a single
line. A licence with one word changed, or a sentence that only mentions a licence, does not match.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from spokework.llm.license_texts import iter_known_texts
from spokework.operators.lookup import Lookup
from spokework.storage.scratch import materialize

# Granularities at which a licence can match, widest first.
SCOPES = ("text", "paragraph", "line")

# Spelling variants (or their stems) treated as equivalent, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

_LINE_PREFIX_PATTERN = r"(?md)^[^\p{L}\p{N}\n©(]*+"
# Require a year or a copyright sign to avoid matching a clause that wraps just before "copyright".
_COPYRIGHT_PATTERN = r"(?:copyright:? *+(?:©|\(c\)|\d{4}|[<\[{]y)|©|\(c\) *+\d{4}).*?(?=all rights reserved|$)"
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}[.)]|[a-z]\))(?=[ \t]++\p{L})"


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the `license_id` and `text` of common licences, file headers and one-line notices."""
    return spark.createDataFrame(
        pa.table(list(zip(*iter_known_texts())), ["license_id", "text"])
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory with one file per licence, named `<id>` or `<id>.txt`."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return (
        spark.read.text(path, wholetext=True)
        .select(license_id, "value")
        .toDF("license_id", "text")
    )


def normalize_lines(text: Column | str) -> Column:
    """Reduce text to lower-case letters, digits and line feeds, and standardise its spelling.

    Copyright notices and list item numbers are stripped. Null becomes an empty string.
    """
    lines = replace(lower(coalesce(text, lit(""))), lit("\r\n"), lit("\n"))
    lines = regexp_replace(
        lines,
        f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "",
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        lines = replace(lines, lit(variant), lit(canonical))
    lines = regexp_replace(lines, r"[^\p{L}\p{N}\n]+", "")
    return regexp_replace(lines, r"copyright(\n?)owner", "copyright$1holder")


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find the licences from `catalogue` (`license_id`, `text`) that each document contains.

    Returns `doc_id`, the `digest` of the full normalised text, a sorted list of matched `licenses`,
    and the `license_id` and `scope` of the widest match, with ties broken by the smallest id. If
    nothing matches, the list is empty and the last two are null. Only digests are shuffled, not
    texts. A licence embedded in a longer text, such as a source file, is detected if it is either
    a single paragraph or has the same paragraph breaks as the catalogue entry.

    Null and empty texts never match, even against a blank catalogue entry. Long texts are not
    truncated. Rows with the same `doc_id` (including null) and normalised text are deduplicated.
    Empty input returns no rows. Other columns are ignored.
    """
    catalogue_lookup = Lookup.of(_hash_catalogue_parts(catalogue))
    doc_parts = _hash_document_parts(docs)
    if not catalogue_lookup.is_small:
        # A shuffle join first scans for skewed keys, so materialize to avoid normalising twice.
        doc_parts = materialize(doc_parts, "digests")
    is_paragraph = col("scope") == SCOPES.index("paragraph")
    candidates = catalogue_lookup.attach_to(
        doc_parts, ["part"], where=is_paragraph | (col("parts") == 1)
    )
    # Paragraphs from the same occurrence of a licence share a start offset in the document.
    start_offset = (col("position") - col("place")).alias("begin")
    all_parts_matched = size(collect_set("place")) == col("parts")
    occurrences = (
        candidates.filter("license_id IS NOT NULL OR scope = 0")
        .groupBy(
            "doc_id", "digest", "scope", "license_id", "wording", "parts", start_offset
        )
        .agg(when(all_parts_matched, struct("scope", "license_id")).alias("match"))
    )
    doc_matches = occurrences.groupBy("doc_id", "digest").agg(
        sort_array(collect_set("match.license_id")).alias("licenses"),
        F.min("match").alias("widest"),
    )
    digest = lower(F.hex("digest")).alias("digest")
    scope = get(lit(list(SCOPES)), col("widest.scope")).alias("scope")
    return doc_matches.select("doc_id", digest, "licenses", "widest.license_id", scope)


def _hash_catalogue_parts(catalogue: DataFrame) -> DataFrame:
    """Hash each licence both as a full text and by paragraph.

    Returns one row per `part` of each `wording`, with its index (`place`) and the count (`parts`).
    """
    normalized = catalogue.select("license_id", normalize_lines("text").alias("lines"))
    segmentations = array(
        _part_digests(array("lines")), _part_digests(_split_parts("\n\n"))
    )
    return (
        normalized.filter(col("license_id").isNotNull())
        .select("license_id", explode(segmentations).alias("division"))
        .distinct()
        .select(
            "license_id",
            xxhash64("division").alias("wording"),
            size("division").alias("parts"),
            posexplode("division").alias("place", "part"),
        )
    )


def _hash_document_parts(docs: DataFrame) -> DataFrame:
    """Return each document's `digest`, plus the hash and `position` of every `part` per `scope`."""
    digests = docs.select("doc_id", normalize_lines("text").alias("lines")).select(
        "doc_id",
        _digest(col("lines")).alias("digest"),
        _part_digests(_split_parts("\n\n")).alias("paragraphs"),
        _part_digests(array_distinct(_split_parts("\n"))).alias("lines"),
    )
    by_scope = posexplode(array(array("digest"), "paragraphs", "lines"))
    return digests.select("doc_id", "digest", by_scope.alias("scope", "own")).select(
        "doc_id", "digest", "scope", posexplode("own").alias("position", "part")
    )


def _split_parts(separator: str) -> Column:
    """Split `lines` on `separator`, or return null if the separator does not occur."""
    return when(col("lines").contains(separator), split("lines", separator))


def _digest(lines: Column) -> Column:
    return unhex(sha2(replace(lines, lit("\n")), 256))


def _part_digests(parts: Column) -> Column:
    """Return the digests of the non-blank `parts`, preserving order."""
    return array_remove(transform(parts, _digest), _digest(lit("")))
