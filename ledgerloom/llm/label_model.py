"""A generative label model for noisy, correlated voters and a latent binary class.

A voter (labelling function) either fires or abstains. Given the class, the voters form a dependency
tree: each depends on the class and on one other voter, so correlated voters are not counted as
independent evidence. Expectation-maximisation (EM) learns the class prior, the tree (Chow and Liu,
1968) and the firing rates.

Each EM step needs only the per-class co-occurrence counts of each pair of voters. Spark aggregates
these over all ballots, so there is no limit on the number of voters or distinct vote patterns.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import arrays
from ledgerloom.scratch import checkpoint

_PSEUDO_COUNT = 0.25
_MAX_STEPS = 200
_TOLERANCE = 5e-4
_PATTERNS_PER_TASK = 200_000


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. ``joint[y, a, b, i, j]`` is P(voter i = a, voter j = b | class = y)."""

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """The probability of firing, per class and voter."""
        return np.diagonal(self.joint[:, 1].sum(axis=1), axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each voter: the probability of class 1 given that it fires."""
        false_pos, true_pos = self.firing_rates * [[1 - self.prior], [self.prior]]
        return true_pos / (false_pos + true_pos)

    @property
    def correlations(self) -> np.ndarray:
        """The correlation between each pair of voters, controlling for the class."""
        rates = self.firing_rates
        class_covariance = self.joint[:, 1, 1] - rates[:, :, None] * rates[:, None, :]
        covariance = np.tensordot([1 - self.prior, self.prior], class_covariance, 1)
        std_devs = np.sqrt(
            np.tensordot([1 - self.prior, self.prior], rates * (1 - rates), 1)
        )
        return covariance / np.outer(std_devs, std_devs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of a binary vote matrix."""
        voters = np.arange(1, votes.shape[1])
        parents = self.parents[voters]
        log_conditionals = np.log(self.joint / self.joint.sum(axis=1, keepdims=True))
        edge_log_probs = log_conditionals[
            :, votes[:, voters], votes[:, parents], voters, parents
        ]
        root_probs = self.joint.sum(axis=2)[:, votes[:, 0], 0, 0] * [
            [1 - self.prior],
            [self.prior],
        ]
        log_neg, log_pos = np.log(root_probs) + edge_log_probs.sum(axis=2)
        return np.exp(log_pos - np.logaddexp(log_neg, log_pos))


def pack_votes(votes: np.ndarray) -> pa.Array:
    """Pack each row of a binary vote matrix into a ballot, a bitmap with one bit per voter."""
    packed = np.ascontiguousarray(np.packbits(votes, axis=1))
    return arrays.to_binary_array(
        packed.ravel(), packed.shape[1] * np.arange(len(votes) + 1)
    )


def unpack_votes(ballots: pa.Array, n_voters: int) -> np.ndarray:
    """Unpack ballots into a binary vote matrix."""
    packed = arrays.flatten_bytes(ballots)[0].reshape(len(ballots), -(-n_voters // 8))
    return np.unpackbits(packed, axis=1, count=n_voters)


def fit_label_model(ballots: DataFrame, n_voters: int) -> LabelModel:
    """Fit the model to rows of ``ballot``, ``weight`` and ``target`` (0, 1, or null if unknown).

    No labelled rows are required: EM is initialised on the assumption that rows on which several
    voters fire belong to class 1.
    """
    patterns = checkpoint(
        ballots.groupBy("ballot", "target").agg(F.sum("weight").alias("weight"))
    )
    patterns = patterns.coalesce(1 + patterns.count() // _PATTERNS_PER_TASK)
    model = _estimate_model(
        _compute_cooccurrence(patterns, n_voters, _initial_posterior)
    )
    for _ in range(_MAX_STEPS):
        previous = model
        model = _estimate_model(
            _compute_cooccurrence(patterns, n_voters, model.posterior)
        )
        if np.abs(model.firing_rates - previous.firing_rates).max() < _TOLERANCE:
            break
    return model


def _initial_posterior(votes: np.ndarray) -> np.ndarray:
    return np.minimum(votes.sum(axis=1) / 2, 1)


def _compute_cooccurrence(
    patterns: DataFrame, n_voters: int, posterior: Callable
) -> np.ndarray:
    """Return, per class, the total weight of the rows on which voters i and j both fire.

    An extra voter that always fires is appended, so the last row and column hold the marginals.
    """
    sums = (
        patterns.mapInArrow(
            partial(_sum_pair_weights, n_voters, posterior), "cell long, mass double"
        )
        .groupBy("cell")
        .agg(F.sum("mass").alias("mass"))
        .toArrow()
    )
    counts = np.zeros((2, n_voters + 1, n_voters + 1))
    counts.flat[sums["cell"].to_numpy()] = sums["mass"].to_numpy()
    return counts


def _sum_pair_weights(
    n_voters: int, posterior: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, n_voters + 1, n_voters + 1))
    for batch in batches:
        votes = unpack_votes(batch["ballot"], n_voters)
        targets = batch["target"].to_numpy(False)
        probs = np.where(np.isnan(targets), posterior(votes), targets)
        augmented = np.hstack([votes, np.ones((len(votes), 1))])
        counts += [
            (augmented.T * y * batch["weight"].to_numpy()) @ augmented
            for y in (1 - probs, probs)
        ]
    yield pa.record_batch({"cell": np.arange(counts.size), "mass": counts.ravel()})


def _estimate_model(cooccurrence: np.ndarray) -> LabelModel:
    both = cooccurrence[:, :-1, :-1]
    total = cooccurrence[:, -1:, -1:]
    only_i = cooccurrence[:, :-1, -1:] - both
    only_j = cooccurrence[:, -1:, :-1] - both
    counts = np.array([[total - only_i - only_j - both, only_j], [only_i, both]])
    totals = total.ravel() + 4 * _PSEUDO_COUNT
    joint = (np.moveaxis(counts, 2, 0) + _PSEUDO_COUNT) / totals[
        :, None, None, None, None
    ]
    independent = joint.sum(axis=1, keepdims=True) * joint.sum(axis=2, keepdims=True)
    mutual_info = np.tensordot(
        totals, (joint * np.log(joint / independent)).sum(axis=(1, 2)), 1
    )
    return LabelModel(
        totals[1] / totals.sum(), joint, _maximum_spanning_tree(mutual_info.round(9))
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0 (Prim's method)."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
