"""Tests for the repetition rules, using a brute-force search of all substrings."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spokework.llm import queries
from spokework.llm.quality import RepetitionRules, drop_repetitive, evaluate_repetition
from spokework.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.compare import assert_matches_sql, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
    words,
)


def all_maximal_repeats(tokens, min_length):
    starts = defaultdict(list)
    for start in range(len(tokens)):
        for end in range(start + min_length, len(tokens) + 1):
            starts[tuple(tokens[start:end])].append(start)
    padded = ["start of text", *tokens, "end of text"]
    return {
        repeat: positions
        for repeat, positions in starts.items()
        if len({padded[pos] for pos in positions}) > 1
        and len({padded[pos + len(repeat) + 1] for pos in positions}) > 1
    }


def covered(repeats):
    return {
        pos + n
        for repeat, starts in repeats.items()
        for pos in starts
        for n in range(len(repeat))
    }


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 4))
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(sequence, min_length):
    tokens = [*sequence, 9]
    suffixes = build_suffix_array(np.array(tokens))
    assert suffixes.tolist() == sorted(range(len(tokens)), key=lambda pos: tokens[pos:])

    def get_lcp_length(left, right):
        return next(
            n for n in range(len(tokens)) if tokens[left + n] != tokens[right + n]
        )

    assert build_lcp_array(np.array(tokens), suffixes).tolist() == [
        0,
        *map(get_lcp_length, suffixes, suffixes[1:]),
    ]
    actual = find_maximal_repeats(np.array(tokens), min_length)
    expected = all_maximal_repeats(sequence, min_length)
    repeats = {
        (repeat_id, tuple(tokens[pos : pos + length]))
        for pos, length, repeat_id in zip(*actual)
    }
    assert sorted(repeat for _, repeat in repeats) == sorted(expected)
    assert {
        pos + n for pos, length, _ in zip(*actual) for n in range(length)
    } == covered(expected)


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            make_random_text(n, rng.randrange(90), rng.randrange(1, 6))
            for n in range(60)
        ),
    ]
    actual = collect_by_id(evaluate_repetition(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        repeats = all_maximal_repeats(words(text), 5)
        assert (row.n_words, row.word_chars) == (
            len(words(text)),
            len("".join(words(text))),
        )
        assert row.n_repeat_words == len(covered(all_maximal_repeats(words(text), 3)))
        assert (row.n_maximal_repeats, row.n_covered_words) == (
            len(repeats),
            len(covered(repeats)),
        )
        assert row.longest_repeat == max(map(len, repeats), default=0)
    assert all(
        actual[n].base_failed and not actual[n].kept
        for n in range(len(EDGE_CASE_TEXTS))
    )
    assert (actual[7].n_dup_lines, actual[8].n_symbols) == (2, 14)


def test_each_rule_rejects_just_past_its_threshold(spark):
    def make_repetitive_text(length, repetitions, total_words=100):
        parts = [f"{make_random_text(0, length)} gap{n}" for n in range(repetitions)]
        return " ".join(
            [*parts, make_random_text(1, total_words - repetitions * (length + 1))]
        )

    texts = [
        make_random_text(2, 50),
        make_random_text(2, 49),
        make_repetitive_text(5, 6),
        make_repetitive_text(5, 7),
    ]
    texts += [
        make_repetitive_text(4, 12, 96),
        make_repetitive_text(4, 12, 95),
        make_repetitive_text(10, 2),
        make_repetitive_text(11, 2),
    ]
    rules = RepetitionRules(max_longest_share=0.1)
    actual = collect_by_id(evaluate_repetition(documents(spark, texts), rules))
    assert [actual[n].kept for n in range(8)] == [True, False] * 4
    assert [n for n in range(8) if actual[n].base_failed] == [1, 5]


def test_very_long_texts_are_evaluated_without_truncation(spark):
    passage = make_random_text(1, 70)
    actual = collect_by_id(
        evaluate_repetition(
            documents(
                spark,
                ["a " * 300_000, f"{passage} {make_random_text(2, 300_000)} {passage}"],
            )
        )
    )
    assert (actual[0].longest_repeat, actual[0].n_covered_words) == (299_999, 300_000)
    assert (actual[1].longest_repeat, actual[1].n_covered_words, actual[1].kept) == (
        70,
        140,
        True,
    )


def test_filter_keeps_rows_unchanged_without_a_shuffle(spark):
    valid_text = make_random_text(3, 80)
    df = spark.createDataFrame(
        [(1, valid_text), (1, valid_text), (None, valid_text), (2, None)],
        "doc_id long, text string",
    )
    docs = with_conflicting_columns(df, "kept", "measures", "N_WORDS")
    filtered_df = drop_repetitive(docs)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.kept) for row in filtered_df.collect()] == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    )
    evaluated_df = evaluate_repetition(docs).select("kept", "n_words", "measures")
    assert evaluated_df.first() == (True, 80, "mine")


def test_empty_table(spark):
    assert evaluate_repetition(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.repetition_quality(spark, data_dir)
    metrics_df = result_df.select(result_df.columns[:7])
    assert_matches_sql(metrics_df, queries.REPETITION_MEASURES_SQL, data_dir)
