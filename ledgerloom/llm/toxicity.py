"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. Labeling functions (lexicons and regex patterns) vote on every document. Some lexicons are
   learned from hand labels, since no fixed list covers abusive terms in every language.
2. A generative label model estimates the labeling functions' accuracies and correlations from the
   votes on the whole corpus, and converts each document's votes into a posterior label.
3. A sparse logistic regression on words and stems is trained on those labels. It generalizes to
   terms that no labeling function covers, and is the only model needed for scoring.

Exact and verified near-duplicates share one sample weight in each step; otherwise every word of a
heavily duplicated toxic document would look toxic. Text is shuffled only for the two bounded samples
of labelled rows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import arrays
from ledgerloom.llm.families import (
    SKETCH_TYPE,
    compute_sketches,
    with_family_ids,
    with_family_weights,
)
from ledgerloom.llm.label_model import (
    LabelModel,
    fit_label_model,
    pack_votes,
    unpack_votes,
)
from ledgerloom.llm.terms import extract_terms, match_terms, select_predictive_terms
from ledgerloom.llm.toxicity_voters import Voters, default_labeling_functions
from ledgerloom.scratch import checkpoint

TOXICITY_THRESHOLD = 0.7

_N_LEARNED_LEXICONS = 8
_MIN_LEXICON_PRECISION = 0.5
_MIN_FEATURE_PRECISION = 0.3
_PRIOR_WORDS = (
    50  # Smoothing added to the word count so one word cannot dominate a short text
)
_L1_PENALTY = 0.02
_GRADIENT_STEPS = 400
_FEATURES_TYPE = pa.list_(pa.struct({"index": pa.int32(), "value": pa.float32()}))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with its labeling functions and label model kept for inspection."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    voters: Voters
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters | None = None,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and hand ``labels`` (doc_id, toxic); either may be empty.

    The label model is fitted on votes over the full text of every document. Lexicons are learned
    from at most ``max_examples`` hand-labelled documents, and the classifier from at most as many
    with hand or posterior labels. Both samples are hash-based, and all predictive terms are used.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to
    toxic. Rows with a null id contribute votes but are not training examples. Other columns are
    ignored. If there are no toxic examples, all scores are low.
    """
    texts = docs.select("doc_id", _to_valid_utf8(F.col("text")).alias("text"))
    hand_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("double")).alias("target")
    )
    hand_labels = hand_labels.dropna()

    sketch_udf = arrays.block_udf(
        lambda block: compute_sketches(extract_terms(block)), SKETCH_TYPE
    )
    labelled = texts.join(
        F.broadcast(_weighted_sample(hand_labels, max_examples, F.lit(1.0))), "doc_id"
    )
    labelled = checkpoint(
        labelled.select("doc_id", "target", sketch_udf("text").alias("sketch"))
    )
    examples = _sample_training_examples(
        texts, with_family_weights(with_family_ids(labelled)), max_examples
    )
    lexicon = select_predictive_terms(examples, _MIN_LEXICON_PRECISION)
    voters = (voters or default_labeling_functions()).with_lexicons(
        lexicon, _N_LEARNED_LEXICONS
    )

    votes = checkpoint(compute_votes(texts, voters).join(hand_labels, "doc_id", "left"))
    label_model = fit_label_model(votes, len(voters.names))

    @F.arrow_udf("double")
    def posterior(packed_votes: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(unpack_votes(packed_votes, len(voters.names)))
        )

    soft_labels = votes.withColumn(
        "target", F.coalesce("target", posterior("ballot"))
    ).drop("ballot")
    examples = checkpoint(_sample_training_examples(texts, soft_labels, max_examples))
    terms = select_predictive_terms(examples, _MIN_FEATURE_PRECISION)
    features_udf = arrays.block_udf(
        partial(_build_feature_lists, terms), _FEATURES_TYPE
    )
    training = (
        examples.withColumn("features", features_udf("text")).drop("text").toArrow()
    )
    weights, bias = _fit_logistic(training.sort_by("doc_id"), len(terms))
    return ToxicityModel(
        terms[weights > 0], weights[weights > 0], bias, voters, label_model
    )


def compute_votes(docs: DataFrame, voters: Voters) -> DataFrame:
    """Return the label model's input per row: ``doc_id``, ``ballot``, ``family`` and ``weight``."""

    def vote_and_sketch(block: pa.Array) -> pa.Array:
        occurrences = extract_terms(block)
        columns = {
            "ballot": pack_votes(voters.vote(block, occurrences)),
            "sketch": compute_sketches(occurrences),
        }
        return pa.record_batch(columns).to_struct_array()

    vote_udf = arrays.block_udf(
        vote_and_sketch, pa.struct({"ballot": pa.binary(), "sketch": SKETCH_TYPE})
    )
    votes = checkpoint(
        docs.select("doc_id", vote_udf("text").alias("vote")).select("doc_id", "vote.*")
    )
    return with_family_weights(checkpoint(with_family_ids(votes)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return the probability that the full text is toxic. Null and empty texts score the minimum."""
    return arrays.block_udf(partial(_score, model), pa.float64())(_to_valid_utf8(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving duplicates and all columns."""
    return docs.filter(toxicity_score(model, F.col("text")) < threshold)


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(text.cast("string"))


def _weighted_sample(df: DataFrame, max_rows: int, weight: Column) -> DataFrame:
    """Sample rows deterministically by ``doc_id`` hash, in proportion to ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) + 1) / 2.0**53
    return df.orderBy(-F.log(uniform) / weight, "doc_id", "target").limit(max_rows)


def _sample_training_examples(
    texts: DataFrame, targets: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` texts, with their ``target`` and within-sample ``weight``."""
    sample = checkpoint(
        _weighted_sample(targets.dropna(subset="doc_id"), max_rows, F.col("weight"))
    )
    doc_targets = (
        with_family_weights(sample)
        .groupBy("doc_id")
        .agg(F.max("target").alias("target"), F.sum("weight").alias("weight"))
    )
    examples = texts.join(F.broadcast(doc_targets), "doc_id")
    return examples.groupBy(*doc_targets.columns).agg(F.max("text").alias("text"))


def _extract_features(
    terms: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, term index, value) features, where value is sqrt(term frequency)."""
    occurrences = extract_terms(texts)
    row, index = match_terms(occurrences, terms)
    row_term_keys, count = np.unique(row << 32 | index, return_counts=True)
    row = row_term_keys >> 32
    index = row_term_keys & 0xFFFFFFFF
    return row, index, np.sqrt(count / (occurrences.n_words[row] + _PRIOR_WORDS))


def _build_feature_lists(terms: np.ndarray, texts: pa.Array) -> pa.Array:
    row, index, value = _extract_features(terms, texts)
    entries = pa.StructArray.from_arrays([index, value], ["index", "value"])
    return pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(len(texts) + 1)), entries
    )


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    row, index, value = _extract_features(model.terms, texts)
    weighted_sum = np.bincount(row, value * model.weights[index], len(texts))
    return pa.array(_sigmoid(model.bias + weighted_sum))


def _fit_logistic(training: pa.Table, n_terms: int) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by accelerated gradient descent with an L1 penalty.

    One non-toxic pseudo-example with no terms keeps the bias finite and low on small samples.
    """
    entries, offsets = arrays.flatten_lists(training["features"].combine_chunks())
    row = arrays.owners(offsets)
    index = entries.field("index").to_numpy()
    value = entries.field("value").to_numpy().astype(np.float64)
    target = np.append(training["target"].to_numpy(), 0.01)
    weight = np.append(training["weight"].to_numpy(), 1)
    n_rows = len(target)

    # A diagonal curvature bound gives per-term step sizes, so rare terms do not converge slowly.
    curvature = np.bincount(
        index, value * (weight * np.bincount(row, value, n_rows))[row], n_terms
    )
    step_sizes = 2 / np.append(curvature + 1e-9, weight.sum())
    params = lookahead = np.zeros(n_terms + 1)
    for step in range(_GRADIENT_STEPS):
        logits = lookahead[-1] + np.bincount(row, value * lookahead[index], n_rows)
        errors = weight * (_sigmoid(logits) - target)
        gradient = np.bincount(index, value * errors[row], n_terms) + _L1_PENALTY
        prev_params = params
        params = lookahead - step_sizes * np.append(gradient, errors.sum())
        params[:-1] = params[:-1].clip(0)
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
