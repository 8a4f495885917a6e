"""Read and write bucketed, sorted Parquet so that joins on the bucket key avoid a shuffle.

Spark only gets bucketing metadata from a catalog, so each directory is registered as an external
table just long enough to write it or plan a scan. Dropping the table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_buckets(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write ``df`` to a new directory, bucketed and sorted by ``key``, with one file per bucket."""
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temporary_catalog_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, n_buckets: int
) -> DataFrame:
    """Read ``write_buckets`` output from any session. The key and bucket count must match."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledgerloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
