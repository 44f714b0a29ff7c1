"""Tests for passage deduplication, using a brute-force index of all byte windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokework.llm import passages, queries
from spokework.llm.passages import find_repeats, remove_repeats
from spokework.llm.radix import group_equal_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
)


def brute_force_remove_passages(rows, window):
    """Yield the ID, byte length, removed spans and remaining bytes of each row."""
    rows, min_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for pos in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[pos : pos + window], doc_id)
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for pos in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_id_by_window[data[pos : pos + window]] < doc_id:
                mask[pos : pos + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def assert_matches_brute_force(spark, rows, window):
    results = find_repeats(make_documents_df(spark, rows), window).collect()
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in results)
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    ]
    assert Counter(actual) == Counter(brute_force_remove_passages(rows, window))


def make_overlapping_texts(seed, count):
    """Build texts by concatenating random slices of a few shared passages."""
    rng = random.Random(seed)
    shared = [make_random_text(n, 40) + " ünï🙂cödé " * n for n in range(6)] + [
        "ab" * 90,
        "-" * 200,
    ]

    def make_fragment():
        passage = rng.choice(shared)
        return passage[rng.randrange(60) :][
            : rng.randrange(30, 200)
        ] + make_random_text(rng.random(), 2)

    return [
        "".join(make_fragment() for _ in range(rng.randrange(6))) for _ in range(count)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"\0\xff" * 6]), max_size=30),
    st.integers(1, 20),
)
def test_radix_sort_returns_exactly_the_repeated_windows_in_order(parts, window):
    data = b"".join(parts)
    windows = [data[pos : pos + window] for pos in range(len(data) - window + 1)]
    suffixes, groups = group_equal_windows(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), window
    )
    actual = [windows[pos] for pos in suffixes]
    assert actual == sorted(value for value in windows if windows.count(value) > 1)
    assert len(set(zip(actual, groups))) == len(set(actual)) == len(set(groups))


@pytest.mark.parametrize("window", [1, 7, 50])
def test_spans_match_brute_force(spark, window):
    texts = [*make_overlapping_texts(window, 80), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    ids = random.Random(0).sample(range(-(2**61), 2**61), len(texts))
    assert_matches_brute_force(spark, list(zip(ids, texts)), window)


def test_oversized_buckets_are_repartitioned_until_they_fit(spark, monkeypatch):
    pass_dirs = []
    original_one_pass = passages._one_pass
    monkeypatch.setattr(
        passages,
        "_one_pass",
        lambda *args: pass_dirs.append(args[-1]) or original_one_pass(*args),
    )
    for name, value in {
        "BUCKET_SUFFIXES": 400,
        "MAX_BUCKET_SUFFIXES": 900,
        "MAX_FAN": 16,
    }.items():
        monkeypatch.setattr(passages, name, value)
    texts = [
        "=" * 5000,
        *make_overlapping_texts(1, 100),
        *[make_random_text(9, 30)] * 50,
        "=" * 3000,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 50)
    assert len(pass_dirs) > 6 and not any(
        Path(pass_dir, "kind=block").exists() for pass_dir in pass_dirs
    )


def test_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a = make_random_text(1, 30)
    text_b = make_random_text(2, 30)
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, f"{text_a} tail"),
        (2, f"head {text_b}"),
        (2, f"head {text_b}"),
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (None, text_a),
            (None, make_random_text(3, 30)),
            (9, make_random_text(3, 30)),
        ],
        50,
    )


def test_matches_cross_chunk_boundaries_in_long_text(spark):
    long_text = make_random_text(5, 60_000)
    boundary_text = long_text[passages._PIECE_BYTES - 25 : passages._PIECE_BYTES + 25]
    assert_matches_brute_force(
        spark,
        list(enumerate([boundary_text, long_text, f"new {long_text[1000:]}"])),
        50,
    )


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    shared = make_random_text(1, 20)
    # The surrounding characters share one UTF-8 byte: the last for é and ĩ, the first for ä and ö.
    texts = [f"é{shared}ä", f"one ĩ{shared}ö two", shared, None, "", "short"]
    docs = with_conflicting_columns(
        documents(spark, texts), "spans", "data", "variant", "kept"
    )
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    actual = {
        doc_id: row.text
        for doc_id, row in collect_by_id(cleaned_df).items()
        if row.spans == "mine"
    }
    assert actual == {0: texts[0], 1: "one  two", 3: None, 4: "", 5: "short"}


def test_empty_table(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_passages(rows, 50)
    ]
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == sorted(
        expected
    )
