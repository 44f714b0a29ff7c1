"""Tests for the class bigram model, using reference counts and held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from spokework.llm import queries, word_filter
from spokework.llm.class_model import ClassModel, ModelConfig
from spokework.llm.exchange import (
    Clustering,
    Contexts,
    compute_batch_move_gains,
    compute_move_gains,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
    words,
)

END = " "
# Synthetic grammar: every sentence takes one word from each list, in order.
GRAMMAR = [
    ["the", "a", "some", "no"],
    ["cat", "dog", "bird", "fox", "hen"],
    ["runs", "sleeps", "eats", "waits"],
    ["today", "here", "often"],
]


def make_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(choices) for _ in range(count) for choices in GRAMMAR)


def tokens(text):
    return [*words(ascii_lower(text)), END]


TRAINING_TEXTS = [
    *(make_sentences(n, 6) for n in range(150)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    make_random_text(1, 40, 15),
]


@pytest.fixture(scope="module")
def model(spark):
    config = ModelConfig(
        7, ending_groups=8, sweeps=14, smoothing=0.5, resident_words=20
    )
    return ClassModel.train(documents(spark, TRAINING_TEXTS), config)


def assert_base_scores(actual, rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts, row = [counts[token] for token in tokens(text)], actual[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == denominator - len(counts) - 1
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / denominator) for n in token_counts)
        )


def test_move_gain_equals_likelihood_change():
    rng = np.random.default_rng(0)
    sequence = rng.integers(0, 9, 400)
    class_of = rng.integers(0, 4, 9)
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)

    def build_clustering(classes):
        membership = np.eye(4)[classes]
        return Clustering(classes, membership.T @ bigrams @ membership)

    for unit in range(9):
        counts = np.concatenate([bigrams[unit], bigrams[:, unit]])
        candidates = [
            build_clustering(np.where(np.arange(9) == unit, target, class_of))
            for target in range(4)
        ]
        expected = [
            candidate.likelihood() - build_clustering(class_of).likelihood()
            for candidate in candidates
        ]
        assert compute_move_gains(
            build_clustering(class_of), unit, np.arange(18), counts
        ) == pytest.approx(expected)
        context_counts = np.hstack([bigrams, bigrams.T]).ravel()
        contexts = Contexts(
            np.arange(9), np.full(9, 18), np.tile(np.arange(18), 9), context_counts
        )
        assert compute_batch_move_gains(build_clustering(class_of), contexts)[
            unit
        ] == pytest.approx(expected)


def test_exchange_clustering_separates_parts_of_speech(model):
    class_of = dict(model.word_classes().select("word", "word_class").collect())
    classes = [{class_of[word] for word in choices} for choices in GRAMMAR]
    assert sum(map(len, classes)) == len(set.union(*classes))


def test_every_word_meeting_min_count_gets_its_own_unit(spark):
    config = ModelConfig(sweeps=1)
    text = " ".join(f"w{n}" for n in range(13_000))
    texts = [*[text] * config.min_count, "rare " * (config.min_count - 1)]
    model = ClassModel.train(documents(spark, texts), config)
    assert model.lexicon.units == 1 + 13_000 + config.ending_groups
    class_of = dict(model.word_classes().select("word", "word_class").collect()) | {
        END: 0
    }
    transitions = Counter(
        pair
        for text in texts
        for pair in pairwise(map(class_of.get, [END, *tokens(text)]))
    )
    assert {
        pair: n for pair, n in np.ndenumerate(model.clustering.transitions) if n
    } == transitions


def test_joined_words_are_clustered_like_resident_words(spark, tmp_path):
    # A synthetic noun and verb that share a suffix and are too long to be broadcast.
    noun, verb = "hen" + "x" * 70, "eats" + "x" * 70
    texts = [
        make_sentences(n, 6).replace("hen", noun).replace("eats", verb)
        for n in range(150)
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    small_model, large_model = (
        ClassModel.train(
            docs, ModelConfig(7, ending_groups=8, sweeps=6, resident_words=limit)
        )
        for limit in (5, 1000)
    )
    assert small_model.lexicon.joined > large_model.lexicon.joined >= 2
    class_of = dict(small_model.word_classes().select("word", "word_class").collect())
    assert class_of[noun] != class_of[verb]
    assert class_of == dict(
        large_model.word_classes().select("word", "word_class").collect()
    )
    small_model.save(str(tmp_path))
    actual = collect_by_id(ClassModel.load(spark, str(tmp_path)).score(docs))
    assert actual == {
        n: pytest.approx(row)
        for n, row in collect_by_id(large_model.score(docs)).items()
    }


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_joined_word_lookup_does_not_shuffle_texts(spark, without_broadcast, tmp_path):
    # Random words that do not compress, plus one that is too long to be broadcast.
    rng = random.Random(5)
    shared_text = " ".join(rng.randbytes(30).hex() for _ in range(1200))
    texts = [f"{shared_text} {'x' * 70} w{n}" for n in range(100)]
    documents(spark, texts).coalesce(1).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    bytes_before = get_shuffle_write_bytes(spark)
    model = ClassModel.train(docs, ModelConfig(sweeps=0))
    assert model.lexicon.joined == 1
    assert [row.n_known for row in model.score(docs).collect()] == [1203] * 100
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < sum(map(len, texts)) / 5


def test_saturated_filter_and_empty_lexicon_do_not_change_results(spark, monkeypatch):
    texts = [
        *[" ".join(f"w{n}" for n in range(200))] * 10,
        "rare w1 w2 seldom scarce",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts)
    monkeypatch.setattr(word_filter, "_MAX_CELLS", 1)
    joined_model, resident_model = (
        ClassModel.train(
            docs, ModelConfig(7, ending_groups=8, sweeps=1, resident_words=limit)
        )
        for limit in (0, 1000)
    )
    assert len(joined_model.lexicon.words) == 0
    assert np.array_equal(
        joined_model.clustering.transitions, resident_model.clustering.transitions
    )
    actual = collect_by_id(joined_model.score(docs))
    assert actual == {
        n: pytest.approx(row)
        for n, row in collect_by_id(resident_model.score(docs)).items()
    }


def test_scores_match_reference_implementation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        make_sentences(999, 3).upper(),
        make_random_text(2, 50, 30),
        make_sentences(998, 60_000),
    ]
    vocabulary = sorted(
        {word for text in TRAINING_TEXTS + texts for word in tokens(text)} - {END}
    )
    units = model.lexicon.look_up(pa.array(vocabulary))[0]
    class_of = dict(zip(vocabulary, model.clustering.class_of[units].tolist())) | {
        END: 0
    }
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    class_totals = Counter(map(class_of.get, counts.elements()))
    vocab_sizes = Counter(map(class_of.get, counts))
    transitions = Counter(
        pair
        for text in TRAINING_TEXTS
        for pair in pairwise(map(class_of.get, [END, *tokens(text)]))
    )

    def probability(prev_token, token):
        prev_class = class_of[prev_token]
        curr_class = class_of[token]
        emission = (
            (counts[token] + 0.5)
            / (class_totals[curr_class] + 0.5 * (vocab_sizes[curr_class] + 1))
            if curr_class
            else 1
        )
        return (
            (transitions[prev_class, curr_class] + 0.5)
            / (class_totals[prev_class] + 0.5 * 7)
            * emission
        )

    actual = collect_by_id(
        model.score(
            with_conflicting_columns(
                documents(spark, texts), "score", "word", "checksum"
            )
        )
    )
    assert_base_scores(actual, enumerate(texts), TRAINING_TEXTS)
    for doc_id, text in enumerate(texts):
        expected = sum(
            math.log10(probability(*pair)) for pair in pairwise([END, *tokens(text)])
        )
        assert actual[doc_id].score == pytest.approx(expected)
        assert actual[doc_id].perplexity == pytest.approx(
            10 ** (-expected / len(tokens(text)))
        )
    assert 0.95 < sum(probability("cat", token) for token in counts) <= 1


def test_word_order_matters_and_every_row_is_scored(spark, model):
    text = make_sentences(500, 10) + " w3"
    reversed_text = " ".join(reversed(text.split()))
    actual = model.score(
        make_documents_df(
            spark, [(1, text), (1, text), (1, reversed_text), (None, text)]
        )
    ).collect()
    scores = sorted(row.score for row in actual)
    assert scores[1:] == pytest.approx([scores[1]] * 3)
    assert scores[0] < actual[0].base_score < scores[1]
    assert {(row.n_tokens, row.n_known) for row in actual} == {(42, 42)}


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(str(tmp_path))
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, make_sentences(7, 3), make_random_text(2, 50, 30)]
    )
    actual = collect_by_id(ClassModel.load(spark, str(tmp_path)).score(docs))
    assert actual == {
        n: pytest.approx(row) for n, row in collect_by_id(model.score(docs)).items()
    }


def test_empty_tables(spark, model, tmp_path):
    assert model.score(make_documents_df(spark, [])).collect() == []
    ClassModel.train(make_documents_df(spark, [])).save(str(tmp_path))
    row = (
        ClassModel.load(spark, str(tmp_path))
        .score(documents(spark, ["new words"]))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.perplexity == pytest.approx(ModelConfig().classes)


def test_query_outperforms_unigram_model_on_held_out_texts(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    actual = collect_by_id(queries.class_bigram_scores(spark, data_dir))
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == held_out
    assert_base_scores(
        actual, rows, [text for doc_id, text in rows if doc_id not in held_out]
    )
    gain = sum(actual[n].score - actual[n].base_score for n in held_out)
    assert gain / sum(actual[n].n_tokens for n in held_out) > 0.1
