"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve the document schema. `run` keeps each intermediate result in shared storage until
the next is written, so losing an executor only requires recomputing the current stage.

Every stage can also run independently. All stages process long texts without truncation, return
empty output for empty input, and pass extra columns through regardless of their names or nulls.
Only the three columns added by the last stage overwrite existing columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spokework.llm.frames import eager_shuffle_cleanup
from spokework.llm.mixing import mix_sources
from spokework.llm.passages import remove_repeats
from spokework.llm.pieces import encode_documents, load_vocabulary
from spokework.llm.quality import drop_repetitive
from spokework.llm.queries import TRAINING_MIX
from spokework.llm.simhash import drop_near_duplicates
from spokework.llm.tables import read_documents, scan_texts
from spokework.llm.words import word_count
from spokework.sources.tables import ensure_min_partitions
from spokework.storage import files
from spokework.storage.scratch import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts. Duplicate rows are all kept or all dropped."""
    return drop_repetitive(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each group of near-duplicates.

    Duplicate rows are kept once, null ids sort last, and all texts without words form one group.
    """
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and recompute `n_chars`.

    Documents whose entire text is removed are dropped. Null and empty texts are kept, as are rows
    with a null id. Rows that share an id are not deduplicated against each other.
    """
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source, including the null source, has its target share of words.

    Null and empty texts are replicated only by the integer part of their source's sampling rate.
    Duplicate rows are sampled individually.
    """
    return mix_sources(docs, TRAINING_MIX, word_count("text"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each text with its token ids, and check that they decode to the original text.

    Null text yields null ids and empty text yields an empty array. Duplicate rows get the same ids.
    """
    return encode_documents(docs, load_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("source_mixing", source_mixing),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the encoded training mix for `sf_dir`; empty if all documents are filtered out."""
    docs = ensure_min_partitions(read_documents(spark, sf_dir))
    *intermediate_stages, (_, final_stage) = STAGES
    previous_path = None
    for name, stage in intermediate_stages:
        stage_df = stage(spark, docs, sf_dir)
        output_path = new_scratch_path(spark, name)
        with eager_shuffle_cleanup(spark):
            stage_df.write.parquet(output_path)
        if previous_path:
            files.delete_path(spark, previous_path)
        docs = scan_texts(spark, output_path)
        previous_path = output_path
    return final_stage(spark, docs, sf_dir)
