"""SentencePiece encoding, using a shared-prefix Viterbi search, and decoding.

Text is pre-tokenized into words, each a run of word boundary markers (representing spaces) and the
characters that follow. Punctuation and digits are also split off wherever no piece could span the
split. The distinct words in a block are sorted, which amounts to a depth-first traversal of their
trie. A lattice column depends only on its prefix, so each word reuses the columns it shares with
the previous word and computes only the rest.

For a unigram model, the best path has the highest total score. In a BPE model the scores are merge
ranks instead, and the correct segmentation is the only one in which every adjacent pair would also
be tokenized into the same two pieces in isolation (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The search disallows all other transitions, so it reproduces the model's ids.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ledgerloom.llm import arrays
from ledgerloom.llm.word_cache import (
    BLOCK_BYTES,
    TOKEN_IDS_TYPE,
    WordCache,
    worker_singleton,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 400_000
_ROUND_TRIP_TYPE = pa.struct({"ids": TOKEN_IDS_TYPE, "round_trip": pa.bool_()})
# Best segmentation of a prefix: (score, last piece, backpointer to the preceding path).
_Path = tuple[float, str, "_Path | None"]


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings of a SentencePiece model needed for encoding and decoding."""

    ids: dict[str, int]
    scores: dict[str, float]
    by_merges: bool
    unknown_id: int
    byte_ids: list[int] | None
    surfaces: list[bytes]

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model that splits on spaces and does not normalize its input."""
        proto = sentencepiece_model_pb2.ModelProto.FromString(content)
        piece_types = proto.SentencePiece
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        vocab = {
            entry.piece: i
            for i, entry in enumerate(proto.pieces)
            if entry.type == piece_types.NORMAL
        }
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not normalizer.add_dummy_prefix
            or any(
                entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for entry in proto.pieces
            )
            or any(
                WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
                for piece in vocab
            )
        ):
            raise ValueError(
                "The model rewrites its input, or has pieces that span words."
            )

        surfaces, byte_ids, unknown_id = [], {}, 0
        for piece_id, entry in enumerate(proto.pieces):
            surface = b"" if entry.type == piece_types.CONTROL else entry.piece.encode()
            if entry.type == piece_types.BYTE:
                surface = bytes.fromhex(entry.piece[3:5])
                byte_ids[surface[0]] = piece_id
            elif entry.type == piece_types.UNKNOWN:
                surface = trainer.unk_surface.encode()
                unknown_id = piece_id
            surfaces.append(surface)
        return cls(
            ids=vocab,
            scores={
                piece: proto.pieces[piece_id].score for piece, piece_id in vocab.items()
            },
            by_merges=trainer.model_type == trainer.BPE,
            unknown_id=unknown_id,
            byte_ids=(
                [byte_ids[byte] for byte in range(256)]
                if trainer.byte_fallback
                else None
            ),
            surfaces=surfaces,
        )


def encode_pieces(model: PieceModel, text: Column) -> Column:
    """Encode text as token ids, without BOS or EOS. Null and empty texts give an empty list.

    Out-of-vocabulary characters use byte fallback, or the unknown id if the model lacks it.
    Rows are encoded independently and never truncated. Empty input returns no rows.
    """
    return arrays.block_udf(_make_encoder(model), TOKEN_IDS_TYPE, BLOCK_BYTES)(
        _to_valid_utf8(text)
    )


def decode_pieces(model: PieceModel, ids: Column) -> Column:
    """Decode token ids. A null list gives empty text; null and out-of-range ids decode as unknown.

    This inverts encoding, except that a literal word boundary marker (U+2581) becomes a space.
    """
    return F.arrow_udf(_make_decoder(model), "string")(ids.cast("array<int>"))


def encode_and_verify(model: PieceModel, text: Column) -> Column:
    """Return a struct of the token ``ids`` and ``round_trip``, true if they decode to the input."""
    encode = _make_encoder(model)
    decode = _make_decoder(model)

    def check_round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        matches_input = pc.equal(decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, matches_input], _ROUND_TRIP_TYPE.names)

    return arrays.block_udf(check_round_trip, _ROUND_TRIP_TYPE, BLOCK_BYTES)(
        _to_valid_utf8(text)
    )


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(text.cast("string"))


def _make_encoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    get_cache = worker_singleton(lambda: WordCache(Lattice(model).segment))
    can_split = _build_safe_split_table(model)
    return lambda texts: get_cache().encode(*_split_words(texts, can_split))


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    marker = WORD_BOUNDARY_MARKER.encode()
    surfaces = pa.array(
        [piece.replace(marker, b" ") for piece in model.surfaces], pa.large_binary()
    )
    has_marker = np.array([piece.startswith(marker) for piece in model.surfaces])
    is_empty = np.array([not piece for piece in model.surfaces])
    unknown_id = model.unknown_id

    def decode_block(id_lists: pa.Array) -> pa.Array:
        values, offsets = arrays.flatten_lists(id_lists)
        ids = values.fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
        non_empty_indices = np.flatnonzero(~is_empty[ids])
        ids = ids[non_empty_indices]
        offsets = np.searchsorted(non_empty_indices, offsets)
        data, byte_offsets = arrays.flatten_bytes(surfaces.take(ids))
        # Skip the leading marker: it is the encoder's dummy prefix, not a space in the input.
        starts = (
            byte_offsets[offsets[:-1]]
            + has_marker[np.append(ids, unknown_id)[offsets[:-1]]]
        )
        bounds = zip(starts, byte_offsets[offsets[1:]])
        return pa.array(
            [str(data[start:end], "utf-8", "replace") for start, end in bounds]
        )

    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = [
            decode_block(id_lists[rows])
            for rows in arrays.blocks(sizes, arrays.BLOCK_BYTES)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return decode


class Lattice:
    """Viterbi word segmenter for a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in model.scores for start in range(len(piece))
        }
        self._allowed: dict[tuple[str, str], bool] = {}

    def segment(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word, treating spaces as word boundary markers."""
        token_ids: list[list[int]] = [[]] * len(words)
        columns, previous_word = [(0.0, "", None)], ""
        find_best_path = (
            self._only_allowed_path if self._model.by_merges else self._highest_path
        )
        for index in sorted(range(len(words)), key=words.__getitem__):
            word = words[index].replace(" ", WORD_BOUNDARY_MARKER)
            del columns[len(commonprefix((previous_word, word))) + 1 :]
            for end in range(len(columns), len(word) + 1):
                columns.append(find_best_path(word, end, columns))
            token_ids[index], previous_word = self._ids(columns[-1]), word
        return token_ids

    def _highest_path(self, word: str, end: int, columns: list[_Path]) -> _Path:
        scores, char = self._model.scores, word[end - 1]
        best = columns[-1][0] + scores.get(char, self._unknown_score), char, columns[-1]
        for start in range(end - 2, -1, -1):
            if (piece := word[start:end]) not in self._endings:
                break
            if (
                piece in scores
                and (score := columns[start][0] + scores[piece]) >= best[0]
            ):
                best = score, piece, columns[start]
        return best

    def _only_allowed_path(self, word: str, end: int, columns: list[_Path]) -> _Path:
        """Return the unique valid BPE path, which ends in one character if no longer piece fits."""
        scores = self._model.scores
        for start in range(end - 2, -1, -1):
            if (piece := word[start:end]) not in self._endings:
                break
            if piece in scores and self._may_follow(columns[start][1], piece):
                return 0.0, piece, columns[start]
        return 0.0, word[end - 1], columns[-1]

    def _may_follow(self, left: str, right: str) -> bool:
        allowed = self._allowed.get((left, right))
        if allowed is None:
            if len(self._allowed) >= _MAX_CACHED_PAIRS:
                self._allowed.clear()
            allowed = self._allowed[left, right] = self._stay_apart(left, right)
        return allowed

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right`` yields exactly these two pieces."""
        scores = self._model.scores
        symbols = [*left, *right]
        boundary = len(left)
        while ranks := [
            scores.get(first + second, -math.inf) for first, second in pairwise(symbols)
        ]:
            index = ranks.index(max(ranks))
            if ranks[index] == -math.inf:
                break
            if index == boundary - 1:
                return False
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            boundary -= index < boundary
        return symbols[boundary:] == [right]

    def _ids(self, path: _Path) -> list[int]:
        model, reversed_ids = self._model, []
        while path[2]:
            _, piece, path = path
            if piece in model.ids:
                reversed_ids.append(model.ids[piece])
            elif model.byte_ids:
                reversed_ids.extend(
                    model.byte_ids[byte] for byte in reversed(piece.encode())
                )
            elif reversed_ids[-1:] != [model.unknown_id]:
                reversed_ids.append(model.unknown_id)
        return reversed_ids[::-1]


def _build_safe_split_table(model: PieceModel) -> np.ndarray:
    """Flag byte pairs that occur in no piece and whose second byte is a non-letter piece."""
    can_split = np.zeros((256, 256), bool)
    pieces = [piece.replace(WORD_BOUNDARY_MARKER, " ").encode() for piece in model.ids]
    can_split[
        :, [piece[0] for piece in pieces if len(piece) == 1 and not piece.isalpha()]
    ] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece)}:
        can_split[pair] = False
    return can_split


def _split_words(texts: pa.Array, can_split: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and split it into words, keeping leading spaces."""
    data, offsets = arrays.flatten_bytes(
        pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
    )
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + arrays.lengths_to_offsets(is_non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )
