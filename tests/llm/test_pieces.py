"""Tests for BPE-dropout, using the SentencePiece encoder, a naive reference and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from spokework.llm import queries
from spokework.llm.arrays import mix64
from spokework.llm.pieces import (
    DEFAULT_MODEL,
    decode,
    encode_documents,
    load_vocabulary,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
    make_documents_df,
)

SYLLABLES = [
    "the",
    "re",
    "in",
    "tion",
    "a",
    " ",
    "  ",
    "é",
    "ß",
    "=",
    "1",
    "\n",
    "日",
    "🙂",
    "𐍈",
]
LONG_RUNS = ["=" * 300, " " * 280, "thereintion" * 30]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def make_syllable_text(seed, num_syllables):
    return "".join(random.Random(seed).choices(SYLLABLES, k=num_syllables))


def naive_bpe_merge(model, text, key, dropout):
    """Encode text with BPE-dropout, rescanning all adjacent pairs for every merge."""
    pieces = []
    for character in f" {text}".replace(" ", "▁") if text else "":
        char_id = model.piece_to_id(character)
        pieces += (
            [character]
            if char_id
            else [f"<0x{byte:02X}>" for byte in character.encode()]
        )
    symbols = list(enumerate(pieces))
    while True:
        candidates = [
            (-model.get_score(piece_id), n)
            for n, ((pos, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if (piece_id := model.piece_to_id(left + right))
            and mix64((key + (pos << 24)) % 2**64 ^ piece_id) >= int(dropout * 2**64)
        ]
        if not candidates:
            return [model.piece_to_id(piece) for _, piece in symbols]
        _, n = min(candidates)
        symbols[n : n + 2] = [(symbols[n][0], symbols[n][1] + symbols[n + 1][1])]


def test_zero_dropout_matches_sentencepiece_encoding(spark, vocabulary, model):
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        *LONG_RUNS,
        *(make_syllable_text(n, 80) for n in range(200)),
    ]
    texts += [make_syllable_text(0, 300_000), "therein" * 20_000]
    actual = collect_by_id(
        encode_documents(documents(spark, texts), vocabulary, dropout=0)
    )
    assert [actual[n].token_ids for n in range(len(texts))] == model.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_dropout_matches_naive_bpe(vocabulary, model, dropout):
    texts = [*LONG_RUNS, "", *(make_syllable_text(n, 25) for n in range(40))]
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, len(texts))
    expected = [
        naive_bpe_merge(model, text, int(key), dropout)
        for text, key in zip(texts, keys)
    ]
    assert vocabulary.encode(pa.array(texts), keys, dropout).to_pylist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text(" ▁the\n"), min_size=1), st.floats(0, 1)
)
def test_any_text_decodes_losslessly(vocabulary, model, texts, dropout):
    ids = vocabulary.encode(
        pa.array(texts, pa.string()), np.arange(len(texts)), dropout
    )
    assert vocabulary.decode(ids).cast(pa.string()).to_pylist() == texts
    assert [
        None if token_ids is None else model.decode(token_ids)
        for token_ids in ids.to_pylist()
    ] == texts


def test_seed_and_key_determine_segmentation(spark, vocabulary):
    def get_segmentations(seed, num_partitions):
        docs = documents(spark, [make_syllable_text(1, 300)] * 4, num_partitions)
        results = collect_by_id(encode_documents(docs, vocabulary, seed=seed))
        return [tuple(results[n].token_ids) for n in range(4)]

    assert get_segmentations(0, 1) == get_segmentations(0, 3)
    assert len({*get_segmentations(0, 1), *get_segmentations(1, 1)}) == 8


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]
    encoded_df = encode_documents(
        with_conflicting_columns(
            make_documents_df(spark, rows), "encoded", "token_ids"
        ),
        vocabulary,
    )
    assert get_physical_plan(encoded_df).count(") ArrowEvalPython") == 1
    actual = encoded_df.withColumn("decoded", decode("token_ids", vocabulary)).collect()
    assert (
        len(actual) == len(rows)
        and len({str(row.token_ids) for row in actual}) == len(rows) - 1
    )
    for row in actual:
        assert (row.decoded, row.lossless, row.encoded) == (row.text, True, "mine")
        assert row.n_tokens == len(row.token_ids or [])
    assert encode_documents(make_documents_df(spark, []), vocabulary).collect() == []


def test_malformed_input_is_flagged_without_failing(spark, vocabulary):
    # The byte 0xFF and the token IDs are deliberately invalid.
    docs = spark.sql(
        "SELECT 1 AS doc_id, string(X'61FF') AS text, array(1, 258, -5, NULL, 2) AS ids"
    )
    encoded_df = encode_documents(docs, vocabulary)
    decoded_df = encoded_df.select(
        "lossless", decode("token_ids", vocabulary), decode("ids", vocabulary)
    )
    assert decoded_df.first() == (False, "a�", "� ⁇  ⁇ ")
    with pytest.raises(ValueError, match="between 0 and 1"):
        encode_documents(docs, vocabulary, dropout=2)


def test_query_output_decodes_to_original_texts(spark, data_dir, model):
    docs_by_id = collect_by_id(spark.read.parquet(f"{data_dir}/documents.parquet"))
    actual = collect_by_id(queries.dropout_encoding(spark, data_dir))
    assert {n: model.decode(row.token_ids) for n, row in actual.items()} == {
        n: row.text for n, row in docs_by_id.items()
    }
    assert sum(row.n_tokens for row in actual.values()) > sum(
        len(model.encode(row.text)) for row in docs_by_id.values()
    )
