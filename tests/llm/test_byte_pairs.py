"""Test byte-level BPE encoding against ``tiktoken``, and round-trip decoding."""

import base64
import hashlib
import sys
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerloom.llm import byte_pairs
from ledgerloom.llm.byte_pairs import SPLIT_PATTERN, ByteVocabulary, encode_texts
from ledgerloom.llm.corpus import read_vocabulary
from ledgerloom.llm.queries import BYTE_RANKS, round_trip_byte_pairs
from tests.comparison import rows
from tests.llm.corpus import documents, make_df, generate_text, read_table_rows

TEXT_FRAGMENTS = [*" \t\n\r\v\x1c\x85\xa0 ᠎  　\0'1.é語“😀", "  ", "'s", "'ll", "word"]


@pytest.fixture(scope="module")
def vocabulary() -> ByteVocabulary:
    return ByteVocabulary.from_ranks(read_vocabulary(BYTE_RANKS))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, read_vocabulary(BYTE_RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_documents_match_tiktoken_ids_and_round_trip(spark, small_dir, library):
    def build_expected_row(doc: dict) -> tuple:
        ids = np.array(library.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        return doc["doc_id"], len(ids), *digests

    expected = sorted(map(build_expected_row, read_table_rows(small_dir, "documents")))
    assert rows(round_trip_byte_pairs(spark, small_dir)) == expected


def test_edge_case_texts_match_reference_ids_and_offsets_and_round_trip(
    spark, vocabulary, library
):
    rng = np.random.default_rng(2)
    texts = [
        None,
        "",
        "",
        "<|endoftext|>",
        "a" * 20_000,
        " " * 3000 + "x",
        generate_text(1, 100_000),
    ]
    texts += [
        "".join(TEXT_FRAGMENTS[n] for n in rng.integers(len(TEXT_FRAGMENTS), size=12))
        for _ in range(3000)
    ]
    encoded_df = encode_texts(documents(spark, enumerate(texts)), vocabulary)
    decoders = byte_pairs.decode_text, byte_pairs.decode_pieces
    result_df = encoded_df.select(
        "*", *(decode(vocabulary, F.col("ids")) for decode in decoders)
    )
    tokenizer = vocabulary.tokenizer()
    for text, (_, ids, starts, ends, decoded, pieces) in zip(
        texts, rows(result_df), strict=True
    ):
        assert ids == library.encode_ordinary(text or "")
        assert list(zip(starts, ends)) == tokenizer.encode(text or "").offsets
        assert decoded == "".join(pieces) == (text or "") and len(pieces) == len(ids)


def test_pretokenization_matches_tiktoken_across_unicode(spark, vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    characters = map(chr, [*code_points, sys.maxunicode])
    # A contraction is a token only after a letter, digit or whitespace, not punctuation or a symbol.
    texts = [
        "".join(f"a{c}'s  {c}1" for c in batch) for batch in batched(characters, 500)
    ]
    encoded_df = encode_texts(documents(spark, enumerate(texts)), vocabulary).select(
        "doc_id", "ids"
    )
    actual = encoded_df.toArrow().sort_by("doc_id")["ids"].to_pylist()
    assert [
        t[1] for t, ids in zip(texts, actual) if ids != library.encode_ordinary(t)
    ] == []


def test_decodes_split_multibyte_characters_and_unknown_ids(spark, vocabulary, library):
    lead_id, continuation_id, ascii_id = (
        library.encode_single_token(bytes([byte])) for byte in "éa".encode()
    )
    cases = [
        ([lead_id, continuation_id, ascii_id], "éa".encode(), "éa", ["é", "", "a"]),
        ([ascii_id, lead_id], b"a\xc3", "a�", ["a", "�"]),
        ([continuation_id, ascii_id], b"\xa9a", "�a", ["�", "a"]),
        ([-1, None, 10**6], "�".encode() * 3, "�" * 3, ["�"] * 3),
        (None, b"", "", []),
    ]
    input_df = make_df(spark, {"ids": pa.list_(pa.int32())}, cases)
    decoders = byte_pairs.decode_bytes, byte_pairs.decode_text, byte_pairs.decode_pieces
    result_df = input_df.select(
        "ids", *(decode(vocabulary, F.col("ids")) for decode in decoders)
    )
    assert list(map(tuple, result_df.collect())) == cases


def test_handles_duplicate_rows_invalid_utf8_and_empty_input(
    spark, vocabulary, library
):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, "a")])
    invalid_utf8_df = docs_df.withColumn(
        "text", F.concat("text", F.unhex(F.lit("FF")).cast("string"))
    )
    ids = library.encode_ordinary("a�")
    actual = rows(encode_texts(invalid_utf8_df, vocabulary), "doc_id", "ids")
    assert actual == [(None, ids), (1, ids), (1, ids)]
    assert rows(encode_texts(documents(spark, []), vocabulary)) == []


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        ByteVocabulary.from_ranks(b"YQ== 0\n")
