"""Tests for scaled MinHash sketches, checked against exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from spokework.llm.sketches import (
    Sketcher,
    containment,
    from_hex,
    jaccard_similarity,
    to_hex,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
    words,
)

SKETCHER, EXACT = Sketcher(), Sketcher(fraction=1)


def shingles(text):
    tokens = words((text or "").lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def compute_sketches(spark, sketcher, **texts):
    df = spark.createDataFrame(
        [tuple(texts.values())], ", ".join(f"{name} string" for name in texts)
    )
    return df.select(*[sketcher.sketch(name).alias(name) for name in texts])


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e " * 9, make_random_text(1, 150_000)]
    df = documents(spark, texts).select(
        "doc_id",
        EXACT.sketch("text").alias("all"),
        SKETCHER.sketch("text").alias("kept"),
    )
    df = df.withColumns(
        {"rescaled": SKETCHER.rescale("all"), "reread": from_hex(to_hex("kept"))}
    )
    assert "Python" not in get_physical_plan(df)
    for doc_id, row in collect_by_id(df).items():
        assert len(row.all) == len(shingles(texts[doc_id]))
        below_threshold = sorted(n for n in row.all if n < 2**60)
        assert (
            row.kept
            == row.rescaled
            == row.reread
            == (below_threshold or sorted(row.all)[:1])
        )


def test_short_texts_share_a_fingerprint_only_with_duplicates(spark):
    df = documents(
        spark, [make_random_text(n // 2, 1 + n // 2 % 8) for n in range(200)]
    )
    rows_by_id = collect_by_id(
        df.select("doc_id", to_hex(SKETCHER.sketch("text")).alias("fingerprint"))
    )
    assert all(
        rows_by_id[n].fingerprint == rows_by_id[n + 1].fingerprint
        for n in range(0, 200, 2)
    )
    assert len({row.fingerprint for row in rows_by_id.values()}) == 100


def test_containment_detects_short_passage_in_long_text(spark):
    passage = make_random_text(1, 600)
    unrelated_text = make_random_text(2, 600)
    texts = {
        "part": passage.upper(),
        "half": f"{passage}\n{unrelated_text}",
        "book": f"{make_random_text(3, 60_000)} {passage}",
    }
    metrics = [
        containment("part", "book"),
        containment("half", "book"),
        jaccard_similarity("part", "book"),
    ]
    part, half, book = map(shingles, texts.values())
    expected = (1, len(half & book) / len(half), len(part) / len(book))
    assert compute_sketches(spark, EXACT, **texts).select(
        metrics
    ).first() == pytest.approx(expected)
    estimated = compute_sketches(spark, SKETCHER, **texts).select(metrics).first()
    assert estimated[0] == 1 and estimated == pytest.approx(expected, rel=0.25)


@pytest.mark.parametrize(("length", "cut"), [(2000, 700), (2000, 1), (7, 1), (6, 1)])
def test_merged_sketches_equal_full_text_sketch(spark, length, cut):
    tokens = make_random_text(4, length).split()
    parts = {"head": tokens[: cut + 4], "tail": tokens[cut:], "whole": tokens}
    df = compute_sketches(
        spark,
        SKETCHER,
        **{name: " ".join(part_tokens) for name, part_tokens in parts.items()},
    )
    assert df.select(SKETCHER.merge("head", "tail") == col("whole")).first()[0]


def test_empty_sketches(spark):
    df = compute_sketches(spark, EXACT, none=None, blank=" ", some="a b")
    metrics = [
        jaccard_similarity("none", "blank"),
        jaccard_similarity("none", "some"),
        containment("none", "some"),
    ]
    assert df.select(metrics).first() == (1, 0, 0)
    with pytest.raises(ValueError, match="fraction"):
        Sketcher(fraction=0)


def test_containment_in_merged_corpus_sketch(spark):
    text_a = make_random_text(1, 104)
    text_b = make_random_text(2, 104)
    corpus_sketch = EXACT.merge_all(documents(spark, [text_a, text_a, text_b, None]))
    docs_df = make_documents_df(
        spark,
        [
            (1, text_b),
            (1, text_b),
            (2, f"{text_a} {make_random_text(3, 100)}"),
            (3, ""),
            (None, text_a),
        ],
    )
    assert dict(EXACT.containment_in(docs_df, corpus_sketch).collect()) == {
        1: 1,
        2: 0.5,
        3: 0,
        None: 1,
    }


def test_fingerprinting_handles_edge_case_rows_and_empty_table(spark):
    rows = [
        (1, make_random_text(1, 4004)),
        (1, make_random_text(1, 4004)),
        (None, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "sketch", "hash")
    actual = sorted(
        SKETCHER.fingerprint_documents(docs_df).collect(), key=lambda row: row.sketch
    )
    assert (
        actual[0].sketch == [] and actual[1] == actual[2] and actual[1].hash == "mine"
    )
    assert actual[1].estimated_shingles == pytest.approx(4000, rel=0.15)
    assert SKETCHER.fingerprint_documents(make_documents_df(spark, [])).collect() == []
