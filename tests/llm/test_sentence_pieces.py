"""Test the Viterbi encoder and the decoder against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerloom.llm.corpus import read_vocabulary
from ledgerloom.llm.queries import PIECE_MODEL, encode_documents
from ledgerloom.llm.sentence_pieces import (
    Lattice,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.comparison import rows
from tests.llm.corpus import documents, make_df, read_table_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.parse(read_vocabulary(PIECE_MODEL))


@pytest.fixture(scope="module")
def lattice(model):
    return Lattice(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


def test_corpus_encoding_matches_sentencepiece_and_round_trips(
    spark, small_dir, library
):
    expected = {
        r["doc_id"]: library.encode(r["text"])
        for r in read_table_rows(small_dir, "documents")
    }
    actual = encode_documents(spark, small_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in actual} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in actual
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aeinrst-=. ") | st.text(max_size=8), max_size=6))
def test_shared_prefixes_do_not_affect_segmentation(lattice, library, stems):
    words = [
        stem + suffix for stem in stems for suffix in ("e", "", "er", "est") if stem
    ]
    assert lattice.segment([f" {word}" for word in words]) == [
        library.encode(w) for w in words
    ]


def test_edge_case_texts_encode_and_decode_like_sentencepiece(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "a\n\tb",
        "😀\0𓀀",
        "a▁b",
        "<s>",
        "x" * 50_000,
        "",
    ]
    ids = encode_pieces(model, F.col("text"))
    actual = rows(
        documents(spark, enumerate(texts)).select(
            "doc_id", ids, decode_pieces(model, ids)
        )
    )
    expected = [library.encode(text or "") for text in texts]
    assert [row[1] for row in actual] == expected
    assert [row[2] for row in actual] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert rows(documents(spark, []).select(ids)) == []


def test_decodes_control_null_and_out_of_vocabulary_ids(spark, model, library):
    id_lists = [
        None,
        [1, *library.encode("Hi there"), 2],
        [None, 99_999],
        [library["<0xC3>"]],
    ]
    input_df = make_df(
        spark, {"n": pa.int64(), "ids": pa.list_(pa.int64())}, enumerate(id_lists)
    )
    actual = rows(input_df.select("n", decode_pieces(model, F.col("ids"))))
    assert [text for _, text in actual] == [
        "",
        "Hi there",
        " ⁇  ⁇ ",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_unigram_model_selects_highest_scoring_path():
    rng = random.Random(5)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.pieces.add(piece="<unk>", type=proto.SentencePiece.UNKNOWN)
    for (
        piece
    ) in "▁ a b c ab bc ca ▁a ▁ab abc bca cab bb xa".split():  # Synthetic vocabulary
        proto.pieces.add(piece=piece, score=-rng.randint(32, 255) / 32)
    model_bytes = proto.SerializeToString()

    words = ["".join(rng.choices("aabbccx", k=rng.randint(1, 9))) for _ in range(500)]
    actual = Lattice(PieceModel.parse(model_bytes)).segment(
        [f" {word}" for word in words]
    )
    assert actual == SentencePieceProcessor(model_proto=model_bytes).encode(words)

    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="rewrites its input"):
        PieceModel.parse(proto.SerializeToString())
