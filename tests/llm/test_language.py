"""Test language identification: held-out accuracy, hypervector encoding and edge cases."""

from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import mix64
from ledgerloom.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from ledgerloom.llm.queries import predict_languages
from tests.comparison import rows
from tests.llm.corpus import documents, read_table_rows

ENGLISH = "the quick brown fox jumps over the lazy dog, and then the other one"
RUSSIAN = "съешь же ещё этих мягких французских булок да выпей чаю"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (1, ENGLISH, "en"),
        (None, RUSSIAN, "ru"),
        (2, "qqq", None),
        (3, None, "x"),
        (4, "1", "y"),
    ]
    return fit_language_model(documents(spark, training_rows))


def guesses(spark, model, texts: list) -> list[tuple]:
    prediction = identify_language(model, F.col("text"))
    return [
        tuple(row[1])
        for row in rows(documents(spark, enumerate(texts)).select("doc_id", prediction))
    ]


def test_held_out_accuracy_is_at_least_99_percent(spark, small_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_dir, "documents")
    }
    predictions = predict_languages(spark, small_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert len(is_correct) > len(labels) / 5 and np.mean(is_correct) >= 0.99


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("en", "ru")
    assert guesses(spark, model, [None, "", "12 + 3 = 😀"]) == [("und", 0.0)] * 3


def test_score_approximates_cosine_similarity_of_trigram_weights(spark, model):
    def get_weights(text: str) -> dict:
        padded = [f" {word.strip(',')} " for word in text.split()]
        counts = Counter(
            word[n : n + 3] for word in padded for n in range(len(word) - 2)
        )
        return {
            trigram: (count / counts.total()) ** 0.5
            for trigram, count in counts.items()
        }

    texts = [ENGLISH, "the lazy brown cat", ENGLISH.replace(",", "")[::-1] + " the fox"]
    expected = [
        sum(w * get_weights(ENGLISH).get(t, 0) for t, w in get_weights(text).items())
        for text in texts
    ]
    actual = guesses(spark, model, [text.upper() for text in texts])
    assert actual == [("en", pytest.approx(cosine, abs=0.07)) for cosine in expected]


def test_predictions_match_reference_hypervector_encoding(spark, small_dir):
    @cache
    def encode_char(character: str, position: int) -> np.ndarray:
        bits = np.unpackbits(mix64(ord(character) << 32 | np.arange(4)).view(np.uint8))
        return np.roll(1 - 2 * bits.astype(int), 64 * (2 - position))

    def build_profile(texts: list[str]) -> np.ndarray:
        cleaned = "".join(
            c.lower()[0] if c.isalpha() else "\0" for c in f" {' '.join(texts)} "
        )
        counts = Counter(
            cleaned[n : n + 3]
            for n in range(len(cleaned) - 2)
            if cleaned[n + 1] != "\0"
        )
        trigram_vectors = {
            t: encode_char(t[0], 0) * encode_char(t[1], 1) * encode_char(t[2], 2)
            for t in counts
        }
        bundle = sum(
            round(8 * count**0.5) * trigram_vectors[trigram]
            for trigram, count in counts.items()
        )
        return bundle / np.linalg.norm(bundle)

    input_rows = [
        (d["doc_id"], d["text"], d["lang"])
        for d in read_table_rows(small_dir, "documents")[:150]
    ]
    languages = sorted({lang for *_, lang in input_rows})
    prototypes = np.array(
        [
            build_profile([t for _, t, label in input_rows if label == lang])
            for lang in languages
        ]
    )
    cosines = [prototypes @ build_profile([text]) for _, text, _ in input_rows]
    fitted_model = fit_language_model(documents(spark, input_rows), dimensions=256)
    actual = guesses(spark, fitted_model, [text for _, text, _ in input_rows])
    assert actual == [
        (languages[c.argmax()], pytest.approx(max(c.max(), 0))) for c in cosines
    ]


def test_rejects_too_many_languages_before_collecting(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            documents(spark, [(1, ENGLISH, lang) for lang in "abc"]), max_languages=2
        )


def test_long_text_is_not_truncated(spark, model):
    text = f"{ENGLISH} " * 10_000 + f"{RUSSIAN} " * 30_000
    assert [lang for lang, _ in guesses(spark, model, [text, ENGLISH])] == ["ru", "en"]


def test_ties_break_by_language_code(spark):
    tied_model = fit_language_model(
        documents(spark, [(1, ENGLISH, "b"), (1, ENGLISH, "a")])
    )
    assert guesses(spark, tied_model, [ENGLISH]) == [("a", pytest.approx(1))]


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, model):
    docs_df = documents(
        spark, [(1, ENGLISH), (1, ENGLISH), (2, RUSSIAN), (3, "γειά σου"), (4, None)]
    )
    assert rows(filter_by_language(docs_df, model)) == rows(
        docs_df.filter("doc_id <= 2")
    )
    assert rows(filter_by_language(docs_df, model, languages=["ru"]), "doc_id") == [
        (2,)
    ]


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    assert guesses(spark, fit_language_model(documents(spark, [])), [ENGLISH]) == [
        ("und", 0.0)
    ]
