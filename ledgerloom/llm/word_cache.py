"""Tokenize blocks of texts using cached token ids for each distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ledgerloom.llm.arrays import flatten_lists

TOKEN_IDS_TYPE = pa.list_(pa.int32())
BLOCK_BYTES = 1 << 22


def worker_singleton[T](factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for a value created lazily once per Python worker and reused across tasks."""
    holder = SparkSession.active().sparkContext.broadcast([])

    def get_or_create():
        if not holder.value:
            holder.value.append(factory())
        return holder.value[0]

    return get_or_create


class WordCache:
    """Caches token ids per word. The whole cache is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], max_bytes: int = 1 << 26
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the token ids of each text, where the words of text i start at ``offsets[i]``."""
        words = words.dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return pa.ListArray.from_arrays(id_offsets[offsets], ids)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = self._words[:0], self._ids[:0]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = self._encode(
            [word.decode(errors="replace") for word in misses.to_numpy(False)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, TOKEN_IDS_TYPE)])
        return self._ids.take(cache_indices)
