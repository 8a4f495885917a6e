"""Test the Hamming join against a brute-force pairwise comparison of shingle sets."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import pair_checks
from ledgerloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ledgerloom.llm.queries import group_near_duplicates
from ledgerloom.llm.signatures import SketchScheme
from tests.comparison import rows
from tests.llm.corpus import documents, generate_text, read_table_rows, words


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(bool(tokens), len(tokens) - shingle_size + 1))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts}
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    for (left, right), count in overlap_counts.items():
        if 100 * count >= 80 * (len(shingles[left]) + len(shingles[right]) - count):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in texts
    )


def test_corpus_groups_match_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    assert rows(group_near_duplicates(spark, small_dir)) == brute_force_clusters(
        texts, 4
    )


def test_handles_threshold_boundaries_chains_skew_and_edge_cases(spark):
    chain = words(1, 400)
    base = words(2, 60)
    long_doc = words(3, 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one\xa0two",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    texts += [
        " ".join(words(4, 104)[:length]) for length in (104, 84)
    ]  # Exactly 80% Jaccard similarity
    texts += [" ".join(words(5, 104)[:length]) for length in (104, 83)]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 10)]
    texts += [
        " ".join([*base[: n % 60], f"w{n}", *base[n % 60 + 1 :]]) for n in range(150)
    ]
    texts += [
        f"{generate_text(6, 40)} {generate_text(100 + n, 3 + n % 5)}" for n in range(60)
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[2000:]),
        " ".join(long_doc[:20_000]),
        *[generate_text(7, 20)] * 120,
    ]
    texts_by_id = dict(
        zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts)
    )
    result_df = find_near_duplicate_groups(
        documents(spark, texts_by_id.items()), tile_rows=4
    )
    assert rows(result_df) == brute_force_clusters(texts_by_id, 5)


@pytest.fixture
def texts_sent(monkeypatch) -> list[int]:
    """Record the number of texts shuffled by each candidate pair verification pass."""
    counts, tile_texts = [], pair_checks.tile_texts

    def spy_tile_texts(*args):
        counts.append((tiled_df := tile_texts(*args)).count())
        return tiled_df

    monkeypatch.setattr(pair_checks, "tile_texts", spy_tile_texts)
    return counts


def test_separates_groups_sharing_a_template_without_pairwise_comparison(
    spark, texts_sent
):
    pages = [
        f"{generate_text(0, 2500)} {generate_text(seed, 500)}" for seed in range(1, 151)
    ]
    docs_df = documents(
        spark, enumerate(text for page in pages for text in (page, f"{page} again"))
    )
    actual = rows(
        find_near_duplicate_groups(docs_df, tile_rows=8), "doc_id", "component_id"
    )
    assert actual == [(n, n - n % 2) for n in range(300)]
    n_star_texts, n_cross_group_texts = texts_sent
    assert n_star_texts < 4 * 300 and n_cross_group_texts < 300


def test_pairs_not_pruned_by_counts_shuffle_each_text_once_per_tile(spark, texts_sent):
    # Every passage appears in several pages, so no page has unique shingles.
    passages = [generate_text(seed, 300) for seed in range(1, 12)]
    pages = [
        " ".join([generate_text(0, 1200), *pair]) for pair in combinations(passages, 2)
    ]
    texts_by_id = dict(enumerate([*pages, f"{pages[3]} {passages[1]}"]))
    result_df = find_near_duplicate_groups(documents(spark, texts_by_id.items()))
    assert rows(result_df) == brute_force_clusters(texts_by_id, 5)
    assert 0 < texts_sent[1] < 4 * len(texts_by_id)


def test_signatures_within_hamming_radius_share_an_index_key():
    scheme = SketchScheme(5, Fraction(4, 5))
    rng = np.random.default_rng(3)
    round_robin = np.argsort(
        np.arange(scheme.n_hashes) % scheme.chunk_size, kind="stable"
    )
    sketches = np.zeros(501, scheme.layout)
    for sketch, order in zip(
        sketches[1:], [round_robin, *map(rng.permutation, [round_robin] * 499)]
    ):
        sketch["signature"][order[: scheme.radius]] = rng.integers(
            1, 1 << 16, scheme.radius
        )
    original_keys, *mutated_keys = scheme.index_keys(
        pa.array([s.tobytes() for s in sketches])
    ).to_pylist()
    assert all(set(original_keys) & set(keys) for keys in mutated_keys)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(1, 60)
    input_rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs_df = documents(spark, input_rows)
    assert rows(drop_near_duplicates(docs_df)) == rows(
        documents(spark, [input_rows[0], *input_rows[3:]])
    )


def test_empty_table_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []
