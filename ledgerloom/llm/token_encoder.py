"""A ``tokenizers`` wrapper that caches token ids per word when doing so leaves the ids unchanged."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerloom.llm import arrays
from ledgerloom.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# If word-level encoding gives the same ids for this text, the tokenizer ignores whitespace and case.
_PROBE_TEXT = "One word,  TWO's\t3\nFour!!\r\n5 (six)\x0bé\x0c. The end; why? a# b$ c% d& e* f: g."
_IS_PUNCTUATION_BYTE = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))


class TokenEncoder:
    """Encodes blocks of texts without special tokens, truncation or padding.

    Uses the word cache if the tokenizer ignores whitespace and case and splits between letters and
    punctuation. Otherwise, falls back to encoding whole texts. Nulls are treated as empty strings.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_each)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            _PROBE_TEXT,
            *added_tokens,
            *map(str.upper, added_tokens),
            *map(str.capitalize, added_tokens),
        ]
        word_level_ids = self._encode_words(pa.array(probes)).to_pylist()
        self._by_words = word_level_ids == self._encode_each(probes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        if self._by_words:
            return self._encode_words(texts)
        return pa.array(
            self._encode_each(arrays.to_python_strings(texts)), TOKEN_IDS_TYPE
        )

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        """Encode word by word, normalizing ASCII so ``Word,`` and ``word`` share a cache entry."""
        data, offsets = arrays.flatten_bytes(texts)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        is_letter = np.append((data | 32) - np.uint8(ord("a")) < 26, False)
        after_letters = np.flatnonzero(is_letter[:-2] & ~is_letter[1:-1]) + 1
        boundaries = np.append(
            offsets, after_letters[_IS_PUNCTUATION_BYTE[data[after_letters]]]
        )
        starts, ends = arrays.find_true_runs(in_word, boundaries)

        words = data[in_word]
        word_offsets = arrays.lengths_to_offsets(ends - starts)
        words[word_offsets[:-1][is_letter[starts] & is_letter[starts + 1]]] |= 32
        text_offsets = np.searchsorted(starts, offsets)
        return self._cache.encode(
            arrays.to_binary_array(words, word_offsets), text_offsets
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
