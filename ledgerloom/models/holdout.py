"""Deterministic split of rows into training, test and unlabelled sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_SPLIT_MODULUS = 5


def assign_split(has_label: Column, row_id: Column) -> Column:
    """Return ``train``, ``test`` or ``unlabelled``. Splitting by id is stable across runs."""
    is_held_out = row_id % TEST_SPLIT_MODULUS == 0
    return F.when(has_label, F.when(is_held_out, "test").otherwise("train")).otherwise(
        "unlabelled"
    )
