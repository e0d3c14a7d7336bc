"""Tests for the Viterbi encoder, using the SentencePiece library as the reference."""

from __future__ import annotations

import os
import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reviewloom.llm.piece_model import PieceModel
from reviewloom.llm.queries import PIECE_MODEL, standard_pieces
from reviewloom.llm.sentence_pieces import (
    decode_ids,
    decode_pieces,
    encode_pieces,
    encode_texts,
)
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    edge_case_texts,
    with_colliding_columns,
)

FRAGMENTS = [
    "the",
    "ing",
    "tion",
    "a",
    "e",
    "s",
    "ü",
    " ",
    " ",
    "     ",
    "\n",
    "=",
    "-",
    "====",
    "0",
    "梦",
    "😀",
    "<s>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
    max_size=6,
)


@cache
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def build_unigram_model(scores):
    """Serialize a unigram model protobuf with the given piece scores and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + encode_field(3, encode_field(1, b"identity"))


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_bpe_ids_match_sentencepiece_and_round_trip(texts):
    ids = encode_texts(standard_pieces(), pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library().encode(text) for text in texts]
    assert decode_ids(standard_pieces(), ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_encoding_of_random_piece_sequences_matches_sentencepiece():
    rng = random.Random(4)
    pieces = [
        library().id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    texts = ["".join(rng.choices(pieces, k=40)) for _ in range(1500)] + pieces
    assert encode_texts(
        standard_pieces(), pa.array(texts)
    ).to_pylist() == library().encode(texts, num_threads=1)


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(6)
    pieces = {
        *"▁abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.sample("abc", rng.randint(1, 3)))
            for _ in range(25)
        ),
    }
    serialized = build_unigram_model(
        {piece: -rng.randrange(1000, 9000) / 1024 for piece in sorted(pieces)}
    )
    texts = [
        "".join(rng.choices("abcabcabc ?", k=rng.randrange(40))) for _ in range(400)
    ]
    expected = SentencePieceProcessor(model_proto=serialized).encode(
        texts, num_threads=1
    )
    assert encode_texts(PieceModel(serialized), pa.array(texts)).to_pylist() == expected


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="across words"):
        PieceModel(build_unigram_model({"a": -1, "▁": -1, "a▁a": -1}))


def test_decode_handles_null_control_and_invalid_ids():
    id_lists = pa.array(
        [None, [], [1, *library().encode("hi"), 2], [None, 99_999], [3 + 0xC3]],
        pa.list_(pa.int32()),
    )
    assert decode_ids(standard_pieces(), id_lists).to_pylist() == [
        None,
        "",
        "hi",
        "⁇  ⁇ ",
        "�",
    ]


def test_edge_case_rows_round_trip(spark):
    model = standard_pieces()
    encoded_df = encode_pieces(
        with_colliding_columns(make_corpus(spark, edge_case_texts())), model
    )
    rows = decode_pieces(encoded_df, model, into="decoded").collect()
    assert [row.decoded for row in rows] == [text for _, text in edge_case_texts()]
    assert [row.piece_ids for row in rows] == [
        None if text is None else library().encode(text)
        for _, text in edge_case_texts()
    ]
    assert_colliding_columns_preserved(rows)
    assert (
        decode_pieces(encode_pieces(make_corpus(spark, []), model), model).collect()
        == []
    )
