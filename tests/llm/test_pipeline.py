"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from spokework.llm.pieces import decode, load_vocabulary
from spokework.llm.tables import TEXTS_PER_BATCH, read_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SHARED_PASSAGE = make_random_text(100, 60)
CLEAN_DOCS = {n: make_random_text(n, 150) for n in range(40)} | {
    40: make_random_text(40, 40_000),
    41: f"{make_random_text(41, 90)}<{SHARED_PASSAGE}>",
}
DIRTY_DOCS = {
    50: "buy it now and save " * 40,
    51: CLEAN_DOCS[3],
    52: f"{CLEAN_DOCS[40]} postscript",
    53: f"{make_random_text(53, 80)}[{SHARED_PASSAGE}]",
}


def make_corpus(spark):
    texts = CLEAN_DOCS | DIRTY_DOCS | dict(enumerate(EDGE_CASE_TEXTS, 60))
    rows = [
        (n, text, None, ["web", "books", None][n % 3], None)
        for n, text in texts.items()
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows + rows[:2], SCHEMA), "kept", "size", "n_tokens"
    )


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    docs, stage_outputs = make_corpus(spark), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_corpus(spark).dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        text_col = (
            "text" if "text" in docs.columns else decode("token_ids", load_vocabulary())
        )
        stage_outputs.append(sorted(docs.select("doc_id", text_col).collect()))
    filtered, deduplicated, cleaned, mixed, decoded = stage_outputs

    assert [n for n, _ in filtered] == sorted([0, 1, *CLEAN_DOCS, 51, 52, 53])
    assert deduplicated == [*CLEAN_DOCS.items(), (53, DIRTY_DOCS[53])]
    assert cleaned == [*CLEAN_DOCS.items(), (53, f"{make_random_text(53, 80)}[]")]
    assert set(mixed) == set(cleaned) and set(Counter(mixed).values()) == {1, 2}
    assert decoded == mixed
    assert set(docs.select("doc_id", "n_chars").collect()) == {
        (n, len(text)) for n, text in cleaned
    }


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.quality_rules, {3: 2, None: 1}),
        (corpus_pipeline.simhash_near_dedup, {1: 1, 3: 1}),
        (corpus_pipeline.suffix_array_dedup, {1: 1, 2: 1, 3: 2, None: 1}),
        (corpus_pipeline.sentencepiece_encoding, {1: 1, 2: 1, 3: 2, None: 1}),
    ],
)
def test_standalone_stage_handles_nulls_and_duplicate_rows(spark, stage, expected):
    rows = [
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[3]),
        (3, CLEAN_DOCS[3]),
        (None, CLEAN_DOCS[3]),
    ]
    docs = spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)
    assert Counter(row.doc_id for row in stage(spark, docs, "").collect()) == expected


@pytest.mark.parametrize("texts", [[], [CLEAN_DOCS[0], CLEAN_DOCS[0], None]])
def test_run_reads_documents_from_directory(spark, tmp_path, texts):
    rows = [(n, text, "en", "web", 0) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {(row.doc_id, row.lossless) for row in actual} == (
        {(0, True)} if texts else set()
    )


def test_documents_are_read_in_small_batches(spark, data_dir):
    docs = read_documents(spark, data_dir)
    row_count = len(docs.collect())
    columnar_to_row = docs._jdf.queryExecution().executedPlan().children().head()
    assert (
        row_count / columnar_to_row.metrics().apply("numInputBatches").value()
        <= TEXTS_PER_BATCH
    )
