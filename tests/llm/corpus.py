"""Builders for small test corpora. All texts, insults and addresses in these tests are synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id key row size count score target family start end data slot digest component kept "
    "hits host path value offset sequence_id _slice"
).split()


def make_df(
    spark: SparkSession, columns: Mapping[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame of at most two partitions, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_COLUMNS if name not in columns
    }
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang``."""
    return make_df(
        spark, {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}, rows
    )


def words(seed: int, count: int) -> list[str]:
    """Generate random words; each seed produces a different, reproducible sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
