"""Test the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import arrays
from ledgerloom.llm.word_cache import WordCache


@given(
    st.lists(st.none() | st.text("ab é\0", max_size=30), max_size=6), st.integers(0, 2)
)
def test_word_hashes_in_sliced_array_match_iff_words_are_equal(texts, slice_start):
    data, offsets = arrays.flatten_bytes(pa.array(texts, pa.string())[slice_start:])
    starts, ends = arrays.find_true_runs(data != ord(" "), offsets)
    words = [data[start:end].tobytes().decode() for start, end in zip(starts, ends)]
    assert words == [
        word for text in texts[slice_start:] for word in (text or "").split()
    ]
    hashes = arrays.hash_slices(data, starts, ends).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(st.lists(st.integers(0, 30), max_size=20))
def test_blocks_cover_all_rows_and_respect_size_limit(weights):
    blocks = [
        weights[row_slice]
        for row_slice in arrays.blocks(np.array(weights, np.int64), 10)
    ]
    assert sum(blocks, []) == weights
    assert all(sum(block[:-1]) < 10 for block in blocks)


def test_word_cache_encodes_each_word_once_until_full():
    for max_bytes, expected in (
        (10_000, ["a", "bb", "ccc"]),
        (1, ["a", "bb", "bb", "ccc"]),
    ):
        cache_misses = []
        cache = WordCache(
            lambda new_words, log=cache_misses: log.extend(new_words)
            or [[len(w)] for w in new_words],
            max_bytes,
        )
        for words in (["a", "bb", "a"], ["bb", "ccc", "ccc"]):
            ids = cache.encode(pa.array(words, pa.large_binary()), np.array([0, 0, 3]))
            assert ids.to_pylist() == [[], [len(word) for word in words]]
        assert cache_misses == expected
