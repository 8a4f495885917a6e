"""Checkpoint and materialize intermediate results in shared storage to survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import temporarily_enable
from ledgerloom.sources.filesystem import own_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_ESTIMATE_BITS = 128


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then uses its own working folder, which Spark
    removes when the session ends.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = SparkFiles.getRootDirectory()
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Intended for narrow rows and iterative jobs.

    Upstream shuffle files are no longer needed, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    with temporarily_enable(spark, _SHUFFLE_CLEANUP_CONF):
        cleanup_enabled_df = rows.select(
            "*"
        )  # A DataFrame captures this setting at creation
    return _with_bounded_size_estimate(cleanup_enabled_df.checkpoint())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and reload them, for multiple consumers that each read a subset."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "scratch"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block and delete the files on exit."""
    with loop_steps(rows.sparkSession) as materialize_step:
        yield materialize_step(rows)


@contextmanager
def loop_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes each iteration of a long loop. Files are deleted on exit.

    Unlike a checkpoint, a written table has accurate size statistics, so small results are planned
    as broadcasts from the start.
    """
    with own_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        yield lambda rows: _write_and_reload(rows, temp_dir.path(uuid.uuid4().hex))


def _with_bounded_size_estimate(df: DataFrame) -> DataFrame:
    """Reset a checkpointed DataFrame's size estimate to unknown if it exceeds the limit.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the
    number of digits would double on every iteration until query planning takes hours.
    """
    spark = df.sparkSession
    execution = df._jdf.queryExecution()
    if execution.analyzed().stats().sizeInBytes().bit_length() <= _MAX_ESTIMATE_BITS:
        return df
    rdd, schema = execution.toRdd(), df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
