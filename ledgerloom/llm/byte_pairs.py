"""Byte-level BPE: encode texts to token ids with offsets, and decode ids to bytes and text.

The ``tokenizers`` library merges characters, so each byte is mapped to one printable character. A
rank file is converted to such a model, which produces the same ids as ``tiktoken``. Decoding
inverts the byte mapping. A token may contain only part of a character, so bytes are concatenated
before they are decoded as UTF-8.

Each block of texts is split into chunks at guaranteed boundaries of the split pattern, and each
distinct chunk is tokenized only once. No shuffle is needed.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ledgerloom.llm import arrays
from ledgerloom.llm.word_cache import (
    BLOCK_BYTES,
    TOKEN_IDS_TYPE,
    WordCache,
    worker_singleton,
)

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Printable bytes map to their Latin-1 characters, the rest to consecutive code points from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CHARACTER = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_START_SPACE = _IS_ASCII_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_ENCODED_FIELDS = dict.fromkeys(("ids", "starts", "ends"), TOKEN_IDS_TYPE)
_ROUND_TRIP_FIELDS = dict.fromkeys(("packed_ids", "decoded"), pa.binary())


@dataclass(frozen=True)
class ByteVocabulary:
    """A mapping from each token's printable Unicode form to its id."""

    ids: dict[str, int]

    @classmethod
    def from_ranks(cls, rank_file: bytes) -> "ByteVocabulary":
        """Parse a rank file. Each line has a base64 token and its rank, which is also its id."""
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ids = {
            _token_to_unicode(base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        if not ids.keys() >= set(_token_to_unicode(bytes(range(256)))):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        return cls(ids)

    def tokenizer(self) -> Tokenizer:
        """Build a BPE tokenizer, deriving the merge rules that rank files omit.

        Any two tokens that concatenate to a third form a merge, ordered by the third token's rank.
        Merging is skipped for a pattern match that is already in the vocabulary.
        """
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(self.ids, key=self.ids.get)
            for split_index in range(1, len(token))
            if token[:split_index] in self.ids and token[split_index:] in self.ids
        ]
        tokenizer = Tokenizer(models.BPE(self.ids, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return tokenizer

    def token_bytes(self) -> pa.Array:
        """Return token bytes indexed by id. Unused ids and a trailing sentinel map to U+FFFD."""
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(self.ids.values()) + 2)
        for token, token_id in self.ids.items():
            tokens[token_id] = token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
        return pa.array(tokens, pa.large_binary())


def encode_texts(
    docs_df: DataFrame,
    vocabulary: ByteVocabulary,
    keep_cols: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's ``text`` without truncation, returning ``keep_cols`` and token ``ids``.

    Token i spans the code points from ``starts[i]`` to ``ends[i]``, exclusive. A character split
    across tokens is included in each of their spans. No special tokens are added. Null or empty
    text produces empty lists, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are each
    encoded, other columns are ignored, and empty input produces no rows.

    ``round_trip`` adds ``packed_ids`` (little-endian uint32, as in training files) and ``decoded``
    (the result of ``decode_bytes``). Computing them here avoids a second Python worker.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        vocabulary.tokenizer().to_str()
    )
    tokens = vocabulary.token_bytes()
    token_lengths = np.diff(arrays.flatten_bytes(tokens)[1])
    arrow_schema = pa.schema(
        _ENCODED_FIELDS | _ROUND_TRIP_FIELDS if round_trip else _ENCODED_FIELDS
    )
    get_cache = worker_singleton(
        lambda: _build_chunk_cache(Tokenizer.from_str(tokenizer_broadcast.value))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_block_slices(batch["text"], BLOCK_BYTES):
                data, offsets = arrays.flatten_bytes(batch["text"][row_slice])
                split_offsets = _find_safe_split_offsets(data, offsets)
                chunks = arrays.to_binary_array(data, split_offsets)
                ids = get_cache().encode(
                    chunks, np.searchsorted(split_offsets, offsets)
                )
                columns = [
                    ids,
                    *_compute_character_spans(ids, token_lengths, data, offsets),
                ]
                if round_trip:
                    columns += [_pack_ids(ids), _decode_ids(tokens, ids)]
                encoded = pa.record_batch(columns, arrow_schema.names).cast(
                    arrow_schema
                )
                yield encoded.add_column(0, "kept", batch["kept"][row_slice])

    text = F.make_valid_utf8(F.col("text").cast("string"))
    texts_df = docs_df.select(F.struct(*keep_cols).alias("kept"), text.alias("text"))
    output_schema = StructType(
        [texts_df.schema["kept"], *from_arrow_schema(arrow_schema)]
    )
    return texts_df.mapInArrow(encode, output_schema).select(
        "kept.*", *arrow_schema.names
    )


def decode_bytes(vocabulary: ByteVocabulary, ids: Column) -> Column:
    """Decode token ids to bytes. A null list counts as empty; null or unknown ids become U+FFFD."""
    return arrays.block_udf(
        partial(_decode_ids, vocabulary.token_bytes()), pa.binary()
    )(ids)


def decode_text(vocabulary: ByteVocabulary, ids: Column) -> Column:
    """Return ``decode_bytes`` as a string. Incomplete UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(decode_bytes(vocabulary, ids).cast("string"))


def decode_pieces(vocabulary: ByteVocabulary, ids: Column) -> Column:
    """Decode each token to text. A character split across tokens is assigned to the first one."""
    tokens = vocabulary.token_bytes()

    def decode(lists: pa.Array) -> pa.Array:
        data, token_offsets, list_offsets = _concat_token_bytes(tokens, lists)
        is_boundary = np.append(_is_utf8_start_byte(data), True)
        is_boundary[token_offsets[list_offsets]] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = arrays.to_binary_array(
            data, boundaries[np.searchsorted(boundaries, token_offsets)]
        )
        return pa.ListArray.from_arrays(list_offsets, pieces)

    pieces = arrays.block_udf(decode, pa.list_(pa.binary()))(ids)
    return F.transform(pieces, lambda piece: F.make_valid_utf8(piece.cast("string")))


def _pack_ids(lists: pa.Array) -> pa.Array:
    ids, offsets = arrays.flatten_lists(lists)
    return arrays.to_binary_array(
        ids.to_numpy().astype("<u4").view(np.uint8), 4 * offsets
    )


def _decode_ids(tokens: pa.Array, lists: pa.Array) -> pa.Array:
    data, token_offsets, list_offsets = _concat_token_bytes(tokens, lists)
    return arrays.to_binary_array(data, token_offsets[list_offsets])


def _token_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _build_chunk_cache(tokenizer: Tokenizer) -> WordCache:
    return WordCache(lambda chunks: [tokenizer.encode(chunk).ids for chunk in chunks])


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus positions where a pattern match ends regardless of what follows.

    The last whitespace character before non-whitespace always starts a match. A plain space
    attaches to the following text; any other whitespace character is a complete match by itself.
    """
    last_spaces = np.flatnonzero(data[:-1] <= ord(" "))
    last_spaces = last_spaces[
        _IS_ASCII_SPACE[data[last_spaces]] & ~_MAY_START_SPACE[data[last_spaces + 1]]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[last_spaces] = True
    is_boundary[last_spaces[data[last_spaces] != ord(" ")] + 1] = True
    return np.flatnonzero(is_boundary)


def _compute_character_spans(
    ids: pa.Array, token_lengths: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> list[pa.Array]:
    """Return each token's start and exclusive end character offsets, relative to its text."""
    flat_ids, list_offsets = arrays.flatten_lists(ids)
    token_offsets = arrays.lengths_to_offsets(token_lengths[flat_ids.to_numpy()])
    cumulative_chars = np.zeros(len(data) + 1, np.int32)
    np.cumsum(_is_utf8_start_byte(data), out=cumulative_chars[1:])
    text_char_starts = np.repeat(cumulative_chars[offsets[:-1]], np.diff(list_offsets))
    spans = (
        cumulative_chars[token_offsets[:-1] + 1] - 1,
        cumulative_chars[token_offsets[1:]],
    )
    return [
        pa.ListArray.from_arrays(list_offsets, char_offsets - text_char_starts)
        for char_offsets in spans
    ]


def _concat_token_bytes(
    tokens: pa.Array, lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, each token's byte offset and each list's token offset."""
    ids, list_offsets = arrays.flatten_lists(lists)
    ids = ids.fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    return *arrays.flatten_bytes(tokens.take(lookup_ids)), list_offsets


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
