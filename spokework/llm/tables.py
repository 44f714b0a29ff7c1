"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokework.session import scan_wide_rows
from spokework.sources.tables import table_path

# Small enough for book-length texts to fit in task memory, without slowing reads of short texts.
TEXTS_PER_BATCH = 64


def scan_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table in small batches, since its rows may contain long texts."""
    return scan_wide_rows(
        spark, lambda session: session.read.parquet(path), TEXTS_PER_BATCH
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `text`, `lang`, `source`, `n_chars` and any extras."""
    return scan_texts(spark, table_path(data_dir, "documents"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per message: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(table_path(data_dir, "conversations"))
