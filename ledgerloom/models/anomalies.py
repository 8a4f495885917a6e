"""Multivariate anomaly detection for wide financial statements.

Each statement is encoded as a feature vector: every line item as a share of the statement's size,
plus that size relative to the company's median. The covariance of these vectors is used to predict
each feature from all the others, which captures accounting identities and typical proportions
without explicit rules. Outliers would distort the estimate, so the model is refitted without them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.literals import string_array_literal
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordering import with_row_number
from ledgerloom.operators.projection import with_columns_evaluated_once
from ledgerloom.schemas import AMOUNT_COLUMNS, WIDE_DATES
from ledgerloom.scratch import checkpoint

FEATURES = (*AMOUNT_COLUMNS, "statement_size")

_ID_COLUMNS = ("row_id", "company_id", *WIDE_DATES)

# Statements that score above this many standard deviations are excluded from the next fit.
_INLIER_THRESHOLD = 5.0
_FIT_ITERATIONS = 3

# Minimum standard deviation per feature; exact identities would otherwise have zero variance.
_NOISE_FLOOR = np.array([*[1e-4] * len(AMOUNT_COLUMNS), 0.05])

# Growth or a missing statement type can change the size by up to this factor without being an error.
_MAX_INLIER_SIZE_FACTOR = 5.0

ResidualFn = Callable[[np.ndarray], np.ndarray]


def score_statement_anomalies(wide: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each wide statement's ``score``, ``review_rank`` and most anomalous line item.

    The score is the absolute standardized residual of that line item, as predicted from the rest of
    the statement; ``direction`` gives its sign. Rank 1 is the most anomalous. A statement without
    any non-zero amount has a null score and ranks last.
    """
    statements = checkpoint(_build_feature_vectors(wide))
    residual_fn = None
    for _ in range(_FIT_ITERATIONS):
        residual_fn = (
            _fit(statements.filter("has_amounts").select("vector"), residual_fn)
            or residual_fn
        )

    n_features = len(FEATURES)

    @F.arrow_udf("place int, deviation double")
    def find_largest_residual(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(-1, n_features)
        residuals = residual_fn(matrix) if residual_fn else np.zeros_like(matrix)
        feature_index = np.abs(residuals).argmax(axis=1).astype("int32")
        deviation = residuals[np.arange(len(residuals)), feature_index]
        return pa.StructArray.from_arrays(
            [feature_index, deviation], ["place", "deviation"]
        )

    deviation = F.col("worst.deviation")
    largest_residual = F.when(F.col("has_amounts"), find_largest_residual("vector"))
    scored = statements.withColumn("worst", largest_residual).select(
        *_ID_COLUMNS,
        F.abs(deviation).alias("score"),
        F.get(string_array_literal(FEATURES), F.col("worst.place")).alias("line"),
        F.when(deviation > 0, "high").when(deviation < 0, "low").alias("direction"),
    )
    with_sort_key = scored.withColumn("_order", F.coalesce(-F.col("score"), F.lit(1.0)))
    ranked = with_row_number(with_sort_key, [], ["_order", "row_id"], "review_rank")
    return ranked.join(companies, "company_id", "left").select(
        "review_rank", *scored.columns, "stock_symbol", "name"
    )


def _build_feature_vectors(wide: DataFrame) -> DataFrame:
    """Build a feature vector for each statement, treating unreported line items as zero."""
    amounts = F.expr(
        f"array({', '.join(f'coalesce({name}, 0D)' for name in AMOUNT_COLUMNS)})"
    )
    size = F.aggregate("amounts", F.lit(0.0), lambda acc, amount: acc + F.abs(amount))
    is_quarter = F.col("quarter_ending").isNotNull().alias("is_quarter")
    with_size = with_columns_evaluated_once(
        wide.select(*_ID_COLUMNS, is_quarter, amounts.alias("amounts")), size=size
    )
    group_key = ["company_id", "is_quarter"]
    medians = with_size.groupBy(*group_key).agg(
        F.percentile_approx(F.log("size"), 0.5, 100).alias("usual")
    )
    shares = F.transform("amounts", lambda amount: F.try_divide(amount, F.col("size")))
    log_ratio = F.log("size") - F.col("usual")
    excess = F.greatest(
        F.abs(log_ratio) - F.log(F.lit(_MAX_INLIER_SIZE_FACTOR)), F.lit(0.0)
    )
    has_amounts = F.col("size") > 0
    vector = F.when(
        has_amounts, F.array_append(shares, F.signum(log_ratio) * excess)
    ).otherwise(F.array_repeat(F.lit(0.0), len(FEATURES)))
    return lookup(with_size, medians, group_key).select(
        *_ID_COLUMNS, has_amounts.alias("has_amounts"), vector.alias("vector")
    )


def _fit(vectors: DataFrame, previous_model: ResidualFn | None) -> ResidualFn | None:
    """Fit a residual function on the inliers of ``previous_model``; return None if there are none.

    Each task computes the Gram matrix of its partition, and Spark sums these small matrices.
    """
    n_features = len(FEATURES)
    threshold = _INLIER_THRESHOLD

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_features + 1, n_features + 1))
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, n_features)
            if previous_model:
                matrix = matrix[np.abs(previous_model(matrix)).max(axis=1) < threshold]
            with_intercept = np.column_stack([np.ones(len(matrix)), matrix])
            gram += with_intercept.T @ with_intercept
        yield pa.record_batch({"cell": np.arange(gram.size), "total": gram.ravel()})

    cells = (
        vectors.mapInArrow(compute_gram_matrix, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = np.array([total for _, total in sorted(cells.collect())]).reshape(
        -1, n_features + 1
    )
    if not totals.any():
        return None
    moments = totals / totals[0, 0]
    mean = moments[0, 1:]
    precision = np.linalg.inv(
        moments[1:, 1:] - np.outer(mean, mean) + np.diag(_NOISE_FLOOR**2)
    )
    weights = precision / np.sqrt(np.diag(precision))
    return lambda matrix: (matrix - mean) @ weights
