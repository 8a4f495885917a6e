"""Test suffix sorting against ``sorted`` and passage removal against a brute-force sliding window."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import suffix_sort
from ledgerloom.llm.queries import measure_repeats
from ledgerloom.llm.repeated_passages import find_repeats, remove_repeats
from tests.comparison import rows
from tests.llm.corpus import documents, generate_text, read_table_rows


def brute_force_passages(texts: dict[int, str | None], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, kept_bytes))
    return results


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"a", b"\0", b"ab" * 9, b"\0" * 9, b"\xff"])),
    st.integers(1, 70),
)
def test_sorts_suffixes_to_given_depth(parts, depth):
    text = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "_SUFFIXES_PER_UPDATE", 4)
        suffix_array = suffix_sort.sort_suffixes(
            np.frombuffer(text, np.uint8), depth
        ).tolist()
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )


def test_corpus_repeat_removal_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    assert rows(measure_repeats(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_passages(texts, 100)
    ]


@pytest.mark.parametrize(("length", "bucket_rows"), [(100, 24), (9, 400)])
def test_handles_skewed_passages_periodic_texts_and_boundaries(
    spark, length, bucket_rows
):
    rng = random.Random(8)
    passage = generate_text(1, 60)
    line = generate_text(2, 9)
    unique = generate_text(3, 80)
    texts = [
        None,
        "",
        unique[:length],
        unique[: length - 1],
        f"#{unique[:length]}#",
        unique[200:260],
    ]
    texts += [
        unique[260:330],
        unique[200:330],
        "a" * length,
        "a" * 5000,
        "ab" * 51,
        "é€" * 400,
    ]
    texts += [
        f"{generate_text(seed, 9)}{passage}{generate_text(-seed, 5)}"
        for seed in range(10, 110)
    ]
    texts += [
        f"{generate_text(seed % 170, 12)}{line}{generate_text(seed % 7, 12)}"
        for seed in range(200, 400)
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(10)]
    texts += [
        generate_text(4, 34_900) + generate_text(4, 300),
        *[generate_text(5, 30)] * 150,
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    result_df = find_repeats(documents(spark, texts_by_id.items()), length, bucket_rows)
    assert rows(result_df) == brute_force_passages(texts_by_id, length)


def test_removal_preserves_valid_utf8_and_all_rows(spark):
    passage = generate_text(1, 30)
    input_rows = [
        (1, f"é{passage}é"),
        (1, f"é{passage}é"),
        (2, f"x©{passage}èy"),
        (3, None),
        (None, passage),
    ]
    expected = [*input_rows[:2], (2, "xy"), (3, None), (None, "")]
    assert rows(remove_repeats(documents(spark, input_rows))) == rows(
        documents(spark, expected)
    )
    assert rows(find_repeats(documents(spark, []))) == []
