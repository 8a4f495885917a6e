"""Test Order MinHash against a reference implementation and check its sensitivity to edits."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm import arrays, fingerprints
from ledgerloom.llm.fingerprints import compute_fingerprint, fingerprint_similarity
from tests.comparison import rows
from tests.llm.corpus import documents, generate_text


def compute_similarities(spark, original: str | None, texts: list) -> list[float]:
    similarity = fingerprint_similarity(
        compute_fingerprint(F.lit(original)), compute_fingerprint(F.col("text"))
    )
    return [
        row[1]
        for row in rows(documents(spark, enumerate(texts)).select("doc_id", similarity))
    ]


@given(st.text("ab", min_size=8, max_size=60), st.text("ab", min_size=8, max_size=60))
def test_kmer_hash_identifies_bytes_and_occurrence_number(text_a, text_b):
    pairs = set()
    for text in (text_a, text_b):
        kmers = [text[start : start + 8] for start in range(len(text) - 7)]
        occurrences = [
            (kmer, kmers[:pos].count(kmer)) for pos, kmer in enumerate(kmers)
        ]
        pairs |= set(
            zip(
                occurrences,
                fingerprints.hash_kmer_occurrences(np.frombuffer(text.encode(), "B")),
            )
        )
    assert len(pairs) == len(dict(pairs)) == len({kmer_hash for _, kmer_hash in pairs})


def test_each_hash_function_selects_min_hash_kmers_in_text_order():
    kmers = fingerprints.hash_kmer_occurrences(
        np.frombuffer(generate_text(1, 50).encode(), "B")
    )
    for tuple_index, positions in enumerate(
        fingerprints.select_ordered_minhash_positions(kmers, 3).tolist()
    ):
        rotation = tuple_index * 2**32 // fingerprints.N_TUPLES
        hashes = [((kmer >> 32) - rotation) % 2**32 for kmer in kmers.tolist()]
        assert positions == sorted(np.argsort(hashes)[:3])


def test_fingerprints_match_reference_implementation(spark):
    def mix(value: int) -> int:
        return int(arrays.mix64(np.array([value % 2**64], np.uint64))[0])

    def compute_reference_fingerprint(text: str) -> str:
        data = text.encode()
        kmers = [
            mix(int.from_bytes(data[n : n + 8], "little")) for n in range(len(data) - 7)
        ]
        prior_counts = (kmers[:pos].count(kmer) for pos, kmer in enumerate(kmers))
        occurrence_hashes = [
            mix(kmer + n) if n else kmer for kmer, n in zip(kmers, prior_counts)
        ]
        hex_digest = ""
        for rotation in range(0, 2**32, 2**32 // fingerprints.N_TUPLES):
            ranked = sorted(
                (((k >> 32) - rotation) % 2**32, n)
                for n, k in enumerate(occurrence_hashes)
            )
            tuple_hash = 0
            for pos in sorted(pos for _, pos in ranked[:2]):
                tuple_hash = (
                    (tuple_hash ^ occurrence_hashes[pos])
                    * int(arrays.ODD_MULTIPLIER)
                    % 2**64
                )
            hex_digest += f"{tuple_hash >> 48:04x}"
        return hex_digest

    texts = [
        "12345678",
        "ab" * 40,
        "é😀語" * 9,
        generate_text(1, 200),
        generate_text(2, 30) * 3,
    ]
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", compute_fingerprint(F.col("text"))
    )
    assert rows(result_df) == list(enumerate(map(compute_reference_fingerprint, texts)))


def test_similarity_decreases_with_edit_distance(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 30_000) for seed in range(4))
    variants = [
        text_a + text_b,
        text_a + text_b + "!",
        text_b + text_a,
        text_a + text_c,
        text_c + text_d,
        (text_a + text_b) * 2,
    ]
    identical, minor_edit, swapped, half_shared, unrelated, doubled = (
        compute_similarities(spark, text_a + text_b, variants)
    )
    assert identical == 1 and minor_edit > 0.95 and unrelated == 0
    assert 0.35 < swapped < 0.65 and 0.03 < half_shared < 0.2 and 0.12 < doubled < 0.4


def test_handles_null_empty_and_short_texts(spark):
    assert compute_similarities(spark, None, [None, "", "\0", "a", "12345678"]) == [
        1,
        1,
        0,
        0,
        0,
    ]
    assert compute_similarities(spark, "é", ["é", "é", "è"]) == [1, 1, 0]
    assert compute_similarities(spark, "a", []) == []
