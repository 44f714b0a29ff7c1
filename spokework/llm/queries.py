"""Predefined corpus queries. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    xxhash64,
)

from spokework.llm.class_model import ClassModel
from spokework.llm.licenses import load_builtin_catalogue, scan_licenses
from spokework.llm.mixing import MixConfig, count_copies, cyclic_weights
from spokework.llm.passages import find_repeats
from spokework.llm.pieces import encode_documents, load_vocabulary
from spokework.llm.quality import evaluate_repetition
from spokework.llm.sharding import assign_shards
from spokework.llm.simhash import find_near_duplicate_groups
from spokework.llm.tables import read_documents
from spokework.llm.words import word_count
from spokework.sources.tables import ensure_min_partitions
from spokework.storage.scratch import materialize

TRAINING_MIX = MixConfig(cyclic_weights([3, 1, 2]), volume=1.5, max_copies=2)
SHARDS = 24
# Size of the length prefix on each stored record.
RECORD_HEADER_BYTES = 8

REPETITION_MEASURES_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def class_bigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained on 6/7 of the corpus."""
    docs = _read_texts(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = ClassModel.train(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return evaluate_repetition(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_maximal_repeats",
        "n_covered_words",
        "longest_repeat",
    )


def dropout_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids with BPE-dropout and flag whether it round-trips."""
    encoded = encode_documents(_read_texts(spark, data_dir), load_vocabulary())
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, across all its copies."""
    docs = read_documents(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "words"
    )
    copy_counts = count_copies(sizes, TRAINING_MIX, col("size"))
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "inclusion",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes."""
    text = coalesce("text", lit(""))
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assigned = assign_shards(
        materialize(records, "records"), SHARDS, col("size"), "text_hash"
    )
    law = "'bytes' AS law"
    grown_shard = "int(NULL) AS grown_shard"
    return assigned.selectExpr(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates an earlier one, and hash the remaining text."""
    return find_repeats(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return scan_licenses(_read_texts(spark, data_dir), load_builtin_catalogue(spark))
