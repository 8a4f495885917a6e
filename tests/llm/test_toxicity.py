"""Tests for weak supervision: the label model on simulated votes, the classifier on held-out rows.

The insults and threats in this module are synthetic test data.
"""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.families import compute_sketches
from ledgerloom.llm.label_model import LabelModel, fit_label_model, pack_votes
from ledgerloom.llm.queries import score_toxicity
from ledgerloom.llm.terms import extract_terms, get_word_terms
from ledgerloom.llm.toxicity import (
    compute_votes,
    drop_toxic,
    fit_toxicity_model,
    toxicity_score,
)
from ledgerloom.llm.toxicity_voters import (
    WORDS_PER_MATCH,
    Voters,
    default_labeling_functions,
)
from tests.comparison import rows
from tests.llm.corpus import documents, make_df, generate_text, read_table_rows, words

LABEL_COLUMNS = {"doc_id": pa.int64(), "toxic": pa.int32()}


def fit_without_labels(spark, votes: np.ndarray) -> LabelModel:
    columns = {
        "ballot": pack_votes(votes).cast(pa.binary()),
        "weight": np.ones(len(votes)),
    }
    unlabeled_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "double(NULL) AS target"
    )
    return fit_label_model(unlabeled_df, votes.shape[1])


def get_triggered_voters(voters: Voters, texts: list[str | None]) -> list[list[str]]:
    votes = voters.vote(pa.array(texts), extract_terms(pa.array(texts)))
    return [[name for name, vote in zip(voters.names, row) if vote] for row in votes]


def test_label_model_estimates_accuracies_and_correlations_without_labels(spark):
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.15
    rates = np.where(
        y_true[:, None], [0.8, 0.6, 0.5, 0.7, 0.6], [0.01, 0.02, 0.01, 0.03, 0.2]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)[:, [0, 1, 2, 3, 4, 4]]

    model = fit_without_labels(spark, votes)
    assert model.prior == pytest.approx(0.15, abs=0.01)
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05

    def joint_prob(y: int, pattern: tuple) -> float:
        prob = [1 - model.prior, model.prior][y] * model.joint[
            y, pattern[0], :, 0, 0
        ].sum()
        for voter, parent in list(enumerate(model.parents))[1:]:
            given_parent = model.joint[y, :, pattern[parent], voter, parent]
            prob *= given_parent[pattern[voter]] / given_parent.sum()
        return prob

    vote_patterns = list(product([0, 1], repeat=6))
    expected = [
        joint_prob(1, v) / (joint_prob(0, v) + joint_prob(1, v)) for v in vote_patterns
    ]
    assert model.posterior(np.array(vote_patterns)) == pytest.approx(expected)


def test_label_model_is_accurate_with_many_weak_voters(spark):
    rng = np.random.default_rng(2)
    y_true = rng.random(20_000) < 0.2
    rates = np.where(y_true[:, None], rng.uniform(0.1, 0.4, 70), 0.02)
    votes = (rng.random(rates.shape) < rates).astype(int)
    model = fit_without_labels(spark, votes)
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.02
    )
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.995


def test_voters_match_whole_words_ignoring_case_and_quotes():
    texts = ["What a “MORON”.", "an oxymoron", "I will hurt you", "f**k", None]
    triggered = get_triggered_voters(default_labeling_functions(), texts)
    assert triggered == [
        ["folly", "dense_folly"],
        [],
        ["threat"],
        ["masked_swearing"],
        [],
    ]


def test_only_density_voter_abstains_on_single_match_in_long_text():
    filler = "word " * (WORDS_PER_MATCH - 1)
    texts = [f"{filler} trash", f"{filler} more trash", f"{filler} trash, trash", ""]
    both = ["disgust", "dense_disgust"]
    assert get_triggered_voters(default_labeling_functions(), texts) == [
        both,
        ["disgust"],
        both,
        [],
    ]


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = ["a", generate_text(1, 200), "a", None, "b c", generate_text(1, 200), ""]
    unbatched = [
        compute_sketches(extract_terms(pa.array([text], pa.string())))[0].as_py()
        for text in texts
    ]
    assert compute_sketches(extract_terms(pa.array(texts))).to_pylist() == unbatched


def test_compute_votes_keeps_all_documents_and_downweights_only_near_duplicates(spark):
    shared_prefix_texts = [
        f"{generate_text(0, 6)} {generate_text(seed, 40)}" for seed in range(1, 201)
    ]
    near_duplicates = [generate_text(300, 400)] * 5 + [
        f"{generate_text(300, 400)} {word}" for word in words(301, 5)
    ]
    docs_df = documents(spark, enumerate(shared_prefix_texts + near_duplicates))
    weights = rows(
        compute_votes(docs_df, default_labeling_functions()), "doc_id", "weight"
    )
    assert weights == list(enumerate([1.0] * 200 + [0.1] * 10))


def test_model_supports_many_lexicons_and_keeps_all_predictive_terms(spark):
    insults = [f"z{word}z" for word in sorted(set(words(1, 1500)))]
    texts = [
        " ".join([generate_text(n, 3000), *insults[n:], *insults[:n]])
        for n in range(2, 8)
    ]
    texts += [generate_text(seed, 3000) for seed in range(10, 30)]
    labels_df = make_df(
        spark, LABEL_COLUMNS, [(n, int(n < 6)) for n in range(len(texts))]
    )
    voters = Voters({word: get_word_terms(word) for word in insults[:40]}, {})
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels_df, voters)
    learned = [
        terms
        for name, terms in model.voters.lexicons.items()
        if name.startswith("learned")
    ]
    assert len(model.voters.names) > 80 and len(insults) > 1000
    assert set(get_word_terms(" ".join(insults))) <= set(np.concatenate(learned))


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    scored = score_toxicity(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    y_true, y_pred = np.array(held_out).T
    assert y_true[y_pred == 1].mean() >= 0.95 and y_pred[y_true == 1].mean() >= 0.9


def test_learns_new_toxic_terms_from_cooccurrence_but_not_from_duplicates(spark):
    clean = [generate_text(seed, 40) for seed in range(300)]
    abusive = [
        f"{generate_text(seed, 40)} stupid idiot zorblat scum"
        for seed in range(300, 340)
    ]
    duplicates = [f"{generate_text(999, 40)} harmless stupid idiot"] * 100
    edge_cases = [(None, "idiot"), (0, clean[0]), (900, None), (901, "")]
    labels_df = make_df(
        spark, LABEL_COLUMNS, [(None, 1), (1, None), (2, 0), (2, 0), (5000, 1)]
    )
    model = fit_toxicity_model(
        documents(spark, [*enumerate(clean + abusive + duplicates), *edge_cases]),
        labels_df,
    )

    texts = [
        None,
        "",
        "harmless",
        "zorblat",
        "STUPID idiot, zorblat scum",
        generate_text(1, 100_000),
    ]
    docs_df = documents(spark, enumerate(texts))
    scores = [
        row[1]
        for row in rows(docs_df.select("doc_id", toxicity_score(model, F.col("text"))))
    ]
    assert (
        scores[0] == scores[1] == scores[2] < 0.05 and scores[2] < scores[3] < scores[4]
    )
    assert rows(drop_toxic(docs_df, model)) == rows(docs_df.filter("doc_id != 4"))

    weights = dict(zip(model.terms.tolist(), model.weights))
    for text, score in zip(texts[:5], scores):
        tokens = re.findall(r"[^\W_]+", text or "")
        counts = Counter(
            t for word in tokens for t in extract_terms(pa.array([word])).term.tolist()
        )
        term_freqs = {term: n / (len(tokens) + 50) for term, n in counts.items()}
        weighted_sum = sum(
            weights.get(term, 0) * math.sqrt(tf) for term, tf in term_freqs.items()
        )
        assert score == pytest.approx(1 / (1 + math.exp(-model.bias - weighted_sum)))


def test_detects_unseen_variants_of_short_toxic_stem(spark):
    clean = [generate_text(seed, 40) for seed in range(200)]
    suffixes = "abcdefghijklmnopqrstuvwx"
    abusive = [
        f"{generate_text(200 + seed, 40)} zrux{suffix}"
        for seed, suffix in enumerate(suffixes)
    ]
    labels_df = make_df(
        spark, LABEL_COLUMNS, enumerate([0] * len(clean) + [1] * len(abusive))
    )
    model = fit_toxicity_model(documents(spark, enumerate(clean + abusive)), labels_df)

    docs_df = documents(
        spark, enumerate([generate_text(500, 40), f"{generate_text(500, 40)} zruxy"])
    )
    assert rows(drop_toxic(docs_df, model), "doc_id") == [(0,)]


def test_model_fitted_on_empty_tables_drops_nothing(spark):
    model = fit_toxicity_model(documents(spark, []), make_df(spark, LABEL_COLUMNS, []))
    assert drop_toxic(documents(spark, [(1, "anything")]), model).count() == 1
