"""Hash words and stems to 64-bit terms, and select the terms that predict a binary target."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import arrays

STEM_BYTES = range(4, 9)  # Stem length varies by word, so emit a prefix of each length

# UTF-8 lead byte and sequence length for the Unicode blocks with symbols, quotes and emoji.
_SYMBOL_BLOCKS = {0xC2: 2, 0xE2: 3, 0xF0: 4}
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_Z_SCORE = 1.96


class TermOccurrences(NamedTuple):
    """All term occurrences in a block of texts. Whole words come first, in document order."""

    row: np.ndarray
    term: np.ndarray
    n_words: np.ndarray


def extract_terms(texts: pa.Array) -> TermOccurrences:
    """Tokenize texts into lowercase alphanumeric words, and hash each word and its prefix stems."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    for lead_byte, width in _SYMBOL_BLOCKS.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    starts, ends = arrays.find_true_runs(in_word, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    row = arrays.owners(word_offsets)
    prefixes = arrays.sliding_uint64(data)[starts]

    rows = [row]
    terms = [arrays.hash_slices(data, starts, ends)]
    for size in STEM_BYTES:
        long_enough = np.flatnonzero(ends - starts >= size)
        rows.append(row[long_enough])
        terms.append(arrays.mix64(prefixes[long_enough] & arrays.LOW_BYTE_MASKS[size]))
    return TermOccurrences(
        np.concatenate(rows),
        np.concatenate(terms).view(np.int64),
        np.diff(word_offsets),
    )


def get_word_terms(words: str) -> np.ndarray:
    """Return the term hashes of the whole words in a string, excluding stems."""
    occurrences = extract_terms(pa.array([words]))
    return occurrences.term[: occurrences.n_words[0]]


def match_terms(
    occurrences: TermOccurrences, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and vocabulary index of each occurrence of a term in ``vocabulary``."""
    index = pc.index_in(occurrences.term, pa.array(vocabulary)).fill_null(-1).to_numpy()
    hits = np.flatnonzero(index >= 0)
    return occurrences.row[hits], index[hits]


def select_predictive_terms(examples: DataFrame, min_precision: float) -> np.ndarray:
    """Return terms in ``text`` that predict ``target`` = 1 with at least ``min_precision``.

    Terms are sorted by descending precision: the lower bound of the 95% Wilson interval for the
    mean target, weighted by ``weight``, of the texts containing the term. A rare term therefore
    needs a higher observed precision than a common one.
    """
    n, mean = F.col("n"), F.col("mass") / F.col("n")
    margin = _Z_SCORE * F.sqrt(
        F.abs(mean * (1 - mean)) / n + _Z_SCORE**2 / (4.0 * n * n)
    )
    precision = F.round(
        (mean + _Z_SCORE**2 / (2 * n) - margin) / (1 + _Z_SCORE**2 / n), 9
    )
    predictive_terms = (
        examples.select("text", "target", "weight")
        .mapInArrow(_count_terms, "term long, n double, mass double")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("mass").alias("mass"))
        .select("term", precision.alias("precision"))
        .filter(F.col("precision") >= min_precision)
    )
    sorted_terms = predictive_terms.toArrow().sort_by(
        [("precision", "descending"), ("term", "ascending")]
    )
    return sorted_terms["term"].to_numpy()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.iter_block_slices(batch["text"], 8 * arrays.BLOCK_BYTES):
            occurrences = extract_terms(batch["text"][rows])
            terms = pa.array(occurrences.term).dictionary_encode()
            row_term_keys = arrays.distinct(
                occurrences.row << 32 | terms.indices.to_numpy()
            )
            row, index = row_term_keys >> 32, row_term_keys & 0xFFFFFFFF
            weight, target = (
                batch[name][rows].to_numpy()[row] for name in ("weight", "target")
            )
            n, target_sum = (
                np.bincount(index, w).astype(np.float64)
                for w in (weight, weight * target)
            )
            yield pa.record_batch(
                {"term": terms.dictionary, "n": n, "mass": target_sum}
            )
