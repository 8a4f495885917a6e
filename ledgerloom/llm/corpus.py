"""Readers for corpus tables (``<folder>/<name>.parquet``) and tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_vocabulary(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a file from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()
