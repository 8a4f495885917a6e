"""Test tokenizer parity, optimality of the bin packing reduction, and sequence assembly."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.bin_plan import best_fit_decreasing, fix_dominant_bins, plan_bins
from ledgerloom.llm.corpus import read_vocabulary
from ledgerloom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from ledgerloom.llm.queries import PACKING_TOKENIZER, pack_documents
from ledgerloom.llm.token_encoder import TokenEncoder
from tests.comparison import rows
from tests.llm.corpus import documents, read_table_rows

CAPACITY = 20
SIZES = st.lists(st.integers(1, CAPACITY) | st.integers(4, 9), max_size=9)
FRAGMENTS = [
    "Word",
    "J",
    "\u030c",
    "É",
    "'S",
    "'",
    "1",
    " ",
    "\n",
    "\xa0",
    ".",
    "!!",
    "<|endoftext|>",
]


@cache
def tokenizers(name: str = PACKING_TOKENIZER) -> tuple[TokenEncoder, Tokenizer]:
    tokenizer_json = read_vocabulary(name).decode()
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@cache
def fewest_bins(sizes: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(rooms)
    placements = [
        (*rooms[:index], free_space - sizes[0], *rooms[index + 1 :])
        for index, free_space in enumerate((*rooms, CAPACITY))
        if free_space >= sizes[0]
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(placement))) for placement in placements
    )


def get_bin_loads(plan) -> list[int]:
    return sorted(
        sum(s * n for s, n in bins.contents) for bins in plan for _ in range(bins.count)
    )


@settings(deadline=None, max_examples=500)
@given(SIZES)
def test_reduction_preserves_optimal_bin_count(sizes):
    histogram = np.bincount(np.array(sizes, np.int64), minlength=CAPACITY + 1)
    fixed_loads = get_bin_loads(fix_dominant_bins(histogram))
    remaining = tuple(np.repeat(np.arange(CAPACITY + 1), histogram).tolist())
    assert all(load <= CAPACITY for load in fixed_loads) and sum(fixed_loads) + sum(
        remaining
    ) == sum(sizes)
    assert len(fixed_loads) + fewest_bins(remaining) == fewest_bins(
        tuple(sorted(sizes))
    )


@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        if best_load := max(
            (load for load in loads if load + size <= CAPACITY), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + size)
    histogram = np.bincount(np.array(sizes, np.int64), minlength=CAPACITY + 1)
    assert get_bin_loads(best_fit_decreasing(histogram)) == sorted(loads)


def test_plan_bins_scales_to_trillions_of_items_and_rejects_oversized_items():
    plan = plan_bins({60: 10**12, 40: 10**12, 33: 3 * 10**12}, 100)
    assert plan == [(10**12, ((60, 1), (40, 1))), (10**12, ((33, 3),))]
    with pytest.raises(ValueError, match="from 1 to 100"):
        plan_bins({101: 1}, 100)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none())
)
def test_cached_word_encoding_matches_reference_tokenizer(name, texts):
    encoder, reference = tokenizers(name)
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_corpus_packing_is_lossless_contiguous_and_near_optimal(spark, small_dir):
    docs = read_table_rows(small_dir, "documents")
    expected = []
    encodings = tokenizers()[1].encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    for doc, encoding in zip(docs, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            expected.append(
                (doc["doc_id"], piece, start, len(piece_ids), zlib.crc32(piece_ids))
            )
    actual = rows(pack_documents(spark, small_dir))
    assert [row[:5] for row in actual] == sorted(expected)

    seq_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert (
        max(seq_lengths.values()) <= 4096
        and len(seq_lengths) <= sum(seq_lengths.values()) / 4096 + 2
    )


def test_sequences_keep_all_tokens_of_edge_case_and_duplicate_documents(spark):
    tokenizer_json = read_vocabulary(PACKING_TOKENIZER).decode()
    input_rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a " * 7),
        (4, "b " * 16),
        *[(5, "c d")] * 3,
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, input_rows), tokenizer_json, 1, capacity=8
        ),
        8,
    )
    sequences = assemble_sequences(packed_df).collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    expected = [[*tokenizers()[1].encode(text or "").ids, 1] for _, text in input_rows]
    assert sorted(map(len, ids)) == [7, 8, 8, 8, 8]
    assert Counter(sum(ids, [])) == Counter(sum(expected, []))
    assert (
        rows(pack_pieces(tokenize_into_pieces(documents(spark, []), tokenizer_json, 1)))
        == []
    )
