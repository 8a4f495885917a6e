"""SparkSession setup with the library's recommended settings, and temporary config overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small merge writes many files, which a single coalesced task would write serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Data is only cached for one transaction, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Wide tables generate a lot of code: cache more of it and avoid methods too large to JIT.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # No session adds its own JARs, and per-session class loaders slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing one table's partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Published buckets are sorted, so joins on them can skip the sort as well as the shuffle.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming state grows with the number of keys, so keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

PYTHON_BATCH_BYTES = 2 * 1024 * 1024

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SETTING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgerloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def temporarily_enable(
    spark: SparkSession, setting: str
) -> AbstractContextManager[None]:
    """Enable a boolean setting for a short block and restore its previous value on exit."""
    return set_to(spark, setting, "true")


@contextmanager
def set_to(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a setting for a short block and restore its previous value on exit."""
    with _SETTING_LOCK:
        previous_value = spark.conf.get(setting)
        spark.conf.set(setting, value)
        try:
            yield
        finally:
            spark.conf.set(setting, previous_value)


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python workers to about ``PYTHON_BATCH_BYTES`` within the block.

    The limit is a thread-local job property, so a long-running block does not stall other users of
    the session. A batch size set on the session itself takes precedence.
    """
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(_ARROW_BATCH_BYTES_CONF)
    sc.setLocalProperty(_ARROW_BATCH_BYTES_CONF, str(PYTHON_BATCH_BYTES))
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES_CONF, previous_value)
