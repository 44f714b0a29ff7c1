"""SentencePiece encoding with seeded BPE-dropout, and decoding back to text.

Each text is encoded within its input partition, so no shuffle is needed.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from spokework.llm.arrays import byte_lengths, slice_by_size
from spokework.llm.frames import nest_rows, unnest_rows
from spokework.llm.merge_dropout import Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1

_CHUNK_BYTES = 1 << 19
_SPACE_MARK = "▁"


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    Lossless encoding requires a BPE model with byte fallback and no input normalisation.
    Any other model raises `ValueError`.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    ids = list(range(model.vocab_size()))
    pieces, surfaces, byte_ids = {}, [], {}
    for piece_id, piece in enumerate(model.id_to_piece(ids)):
        if model.is_byte(piece_id):
            byte_ids[int(piece[1:-1], 16)] = piece_id
            surfaces.append(bytes.fromhex(piece[3:-1]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            pieces[piece.replace(_SPACE_MARK, " ")] = piece_id
            surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte fallback")

    ordered_byte_ids = [byte_ids[value] for value in range(256)]
    vocabulary = Vocabulary(
        pieces, model.get_score(ids), surfaces, ordered_byte_ids, model.unk_id()
    )
    probe = " ﬁ  Ａ\t" + "".join(pieces)
    encoded = vocabulary.encode(pa.array([probe]), np.zeros(1, np.int64), dropout=0)
    if encoded.to_pylist() != [model.encode(probe)]:
        raise ValueError(
            f"{path} is not a plain merge-type model without normalisation"
        )
    return vocabulary


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
    key_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text, adding `token_ids`, `n_tokens` and a `lossless` round-trip flag.

    Each candidate merge is skipped with probability `dropout`, based on `seed`, the row's `key_cols`
    and the position in the text. Changing the seed changes the segmentation, task retries reproduce
    it, and a dropout of 0 matches the model's standard output. U+2581, the model's space marker, is
    encoded as bytes so that it round-trips.

    Null texts get null ids and empty texts an empty list; both have 0 tokens and are lossless. The
    only lossy case is invalid UTF-8, which is encoded as U+FFFD. Long texts are not truncated. Rows
    with the same key (including null) and text get the same ids. Empty input returns no rows. Other
    columns pass through unless an added column has the same name.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")

    def encode_chunk(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, keys.to_numpy(), dropout)
        round_trips = pc.equal(
            vocabulary.decode(ids), texts.cast(pa.binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays([ids, round_trips], ["token_ids", "restored"])

    @arrow_udf("token_ids array<int>, restored boolean")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        chunks = slice_by_size(byte_lengths(texts), _CHUNK_BYTES)
        return pa.concat_arrays(
            [encode_chunk(texts[chunk], keys[chunk]) for chunk in chunks]
        )

    encoded = encode(make_valid_utf8("text"), xxhash64(lit(seed), *key_cols))
    rows = nest_rows(docs, encoded=encoded, valid=is_valid_utf8("text")).selectExpr(
        "row",
        "encoded.token_ids",
        "bigint(greatest(size(encoded.token_ids), 0)) AS n_tokens",
        "encoded.restored AND valid IS NOT false AS lossless",
    )
    return unnest_rows(rows, "token_ids", "n_tokens", "lossless")


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a sequence of token ids to text, preserving nulls.

    Control ids are skipped, out-of-vocabulary ids decode to the model's unknown token, and invalid
    UTF-8 bytes become U+FFFD.
    """

    @arrow_udf("binary")
    def decode_batch(sequences: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            sequences.value_lengths().fill_null(0).to_numpy(), _CHUNK_BYTES
        )
        return pa.concat_arrays(
            [vocabulary.decode(sequences[chunk]) for chunk in chunks]
        )

    return make_valid_utf8(decode_batch(token_ids).cast("string"))
