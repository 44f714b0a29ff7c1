"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words ",
    "no break and\x1cother\x85spaces are not blanks",
    "İSTANBUL ÄÖÜ ß 日本語 🙂🙂 é \x00 nul",
    "same line\nsame line\n\n\nsame line\r\nsame line",
    "# * $ % & | < > ▁ <s> </s> <0x41>",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_random_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    """Generate random text. The default vocabulary is large enough to avoid repeated passages."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, texts, num_partitions: int = 3):
    """Build a DataFrame of `texts` with sequential document IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)), num_partitions)


def make_documents_df(spark, rows, num_partitions: int = 3):
    doc_ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": texts})
    ).repartition(num_partitions)


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def with_conflicting_columns(df, *column_names: str):
    """Add columns that collide with an operator's own column names, plus some edge-case names."""
    extra_cols = [*column_names, "row", "a.b"]
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in extra_cols], "map(1, 2) AS tags"
    )
