"""Language identification with hyperdimensional profiles.

Every letter has a fixed random bipolar (+1/-1) vector. A trigram's vector binds those of its
letters: each is rotated by its position, and the three are multiplied elementwise. A profile
bundles (sums) the trigram vectors of a text or of a whole language, and a text is assigned the
language whose profile has the highest cosine similarity to its own (Joshi, Halseth and Kanerva,
"Language Geometry Using Random Indexing", 2016). Each trigram is weighted by the square root of its
count, so a few frequent short words cannot dominate the profile.

Case is ignored, and any non-letter character is treated as a word separator.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    block_udf,
    mix64,
    flag_run_starts,
    to_python_strings,
    iter_block_slices,
)

UNDETERMINED = "und"

_BLOCK_BYTES = 1 << 19
_TRIGRAM_BATCH_SIZE = 256
_CODE_POINT_BITS = 21
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """The languages in ascending order, and a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_model(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguageModel:
    """Fit one prototype per ``lang`` by bundling the trigrams of its ``text`` values.

    Rows with a null in either column, or with no letters, are ignored; duplicate rows count each
    time. Trigram counts are pre-aggregated before the shuffle, whose key includes the trigram, so a
    dominant language causes no skew. Only ``dimensions`` values per language are collected to the
    driver. More than ``max_languages`` labels raises ``ValueError``, since that suggests the wrong
    column was used.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and 256 or more.")
    sums = (
        docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .dropna()
        .mapInArrow(
            _count_trigrams_per_language, "lang string, trigram long, count long"
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_bundle_per_language, dimensions), "lang string, part array<double>"
        )
        .select("lang", F.posexplode("part").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(sums) > max_languages * dimensions:
        raise ValueError(f"The documents have more than {max_languages} languages.")
    prototypes = sums["value"].to_numpy().reshape(-1, dimensions)
    return LanguageModel(
        tuple(sums["lang"].to_pylist()[::dimensions]), _normalize_rows(prototypes)
    )


def identify_language(model: LanguageModel, text: Column) -> Column:
    """Return a struct of the nearest ``lang`` and its cosine similarity ``score``, clipped at 0.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first.
    """
    return block_udf(
        partial(_predict_nearest_language, model), _PREDICTION_TYPE, _BLOCK_BYTES
    )(text.cast("string"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.2,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows whose ``text`` is in one of ``languages``, by default any in the model.

    Unrelated profiles have a cosine similarity of about ``dimensions ** -0.5``. The default
    ``min_score`` is well above that, and rejects unknown scripts and texts too short to classify.
    The schema is unchanged.
    """
    allowed_languages = set(model.languages if languages is None else languages)

    def is_allowed_language(texts: pa.Array) -> pa.Array:
        predictions = _predict_nearest_language(model, texts).to_pylist()
        return pa.array(
            [
                pred["lang"] in allowed_languages and pred["score"] >= min_score
                for pred in predictions
            ]
        )

    return docs.filter(
        block_udf(is_allowed_language, pa.bool_(), _BLOCK_BYTES)(
            F.col("text").cast("string")
        )
    )


def _count_trigrams_per_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for rows in iter_block_slices(batch["text"], 2 * _BLOCK_BYTES):
            groups = languages.indices[rows].to_numpy()
            group, trigram, count = _count_trigrams(batch["text"][rows], groups)
            lang = languages.dictionary.take(group)
            yield pa.record_batch({"lang": lang, "trigram": trigram, "count": count})


def _bundle_per_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, trigram, count = batch.sort_by("trigram").columns
        lang = lang.dictionary_encode()
        counts = lang.indices.to_numpy(), trigram.to_numpy(), count.to_numpy()
        partial_sums = _bundle_trigrams(
            *counts, np.zeros((len(lang.dictionary), dimensions))
        )
        yield pa.record_batch(
            {"lang": lang.dictionary, "part": pa.array(list(partial_sums))}
        )


def _predict_nearest_language(model: LanguageModel, texts: pa.Array) -> pa.Array:
    if not model.languages:
        return pa.array([(UNDETERMINED, 0.0)] * len(texts), _PREDICTION_TYPE)
    zero_profiles = np.zeros((len(texts), model.prototypes.shape[1]), np.float32)
    profiles = _bundle_trigrams(
        *_count_trigrams(texts, np.arange(len(texts))), zero_profiles
    )
    cosines = _normalize_rows(profiles.astype(np.float64)) @ model.prototypes.T
    nearest = np.array(model.languages, object)[cosines.argmax(axis=1)]
    lang = pa.array(np.where(profiles.any(axis=1), nearest, UNDETERMINED), pa.string())
    return pa.StructArray.from_arrays(
        [lang, cosines.max(axis=1).clip(0, 1)], ["lang", "score"]
    )


def _count_trigrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return group, trigram and count arrays, sorted by trigram.

    There is one trigram centred on each letter. It is encoded as three code points packed into one
    integer, with 0 marking a word boundary.
    """
    strings = to_python_strings(texts)
    code_points = np.frombuffer(
        f" {' '.join(strings)}  ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, distinct_points)
    ]
    symbol_lookup = np.zeros(distinct_points[-1] + 1, np.int64)
    alphabet, symbol_lookup[distinct_points] = np.unique(letters, return_inverse=True)

    symbols = symbol_lookup[code_points]
    shape = (*[len(alphabet)] * 3, int(groups.max()) + 1)
    flat_idx = (
        (symbols[:-2] * shape[1] + symbols[1:-1]) * shape[2] + symbols[2:]
    ) * shape[3]
    flat_idx += np.repeat(groups, [len(text) + 1 for text in strings])
    flat_idx, count = np.unique(flat_idx[symbols[1:-1] > 0], return_counts=True)
    first, middle, last, group = np.unravel_index(flat_idx, shape)
    prefix = alphabet[first] << _CODE_POINT_BITS | alphabet[middle]
    return group, prefix << _CODE_POINT_BITS | alphabet[last], count


def _bundle_trigrams(
    group: np.ndarray, trigram: np.ndarray, count: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Add the weighted trigram vectors to their groups' ``profiles`` in place.

    ``trigram`` must be sorted in ascending order. Weights are rounded to integers, so that sums are
    exact and do not depend on how rows are batched.
    """
    weight = np.rint(8 * np.sqrt(count))
    is_run_start = flag_run_starts(trigram)
    trigram_idx = np.cumsum(is_run_start) - 1
    vectors = _bind_trigrams(trigram[is_run_start], profiles.shape[1])
    for start in range(0, len(vectors), _TRIGRAM_BATCH_SIZE):
        bits = np.unpackbits(
            vectors[start : start + _TRIGRAM_BATCH_SIZE].view(np.uint8), axis=1
        )
        rows = slice(*np.searchsorted(trigram_idx, [start, start + len(bits)]))
        weights = np.zeros((len(profiles), len(bits)), profiles.dtype)
        weights[group[rows], trigram_idx[rows] - start] = -2 * weight[rows]
        profiles += weights @ bits.astype(profiles.dtype)
    profiles += np.bincount(group, weight, len(profiles))[:, None]
    return profiles


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return bit-packed trigram vectors. A set bit encodes -1, so XOR acts as multiplication."""
    word_idx = np.arange(dimensions // 64)
    vectors = np.zeros((len(trigrams), len(word_idx)), np.uint64)
    for position in range(3):
        code_points = (trigrams >> position * _CODE_POINT_BITS) % (
            1 << _CODE_POINT_BITS
        )
        letters, letter_idx = np.unique(code_points, return_inverse=True)
        vectors ^= np.roll(mix64(letters[:, None] << 32 | word_idx), position, axis=1)[
            letter_idx
        ]
    return vectors


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
