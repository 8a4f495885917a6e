"""Read file streams and commit each micro-batch to the warehouse exactly once."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.schemas import INPUT_SCHEMAS
from ledgerloom.sources.warehouse import Transaction, Warehouse


def read_inbox(
    spark: SparkSession, path: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the schema of input ``table``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # By default, Spark ignores files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(str(path))


def read_inboxes(
    spark: SparkSession,
    path: str,
    tables: Sequence[str],
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Union the ``<path>/<table>`` streams, wrapping each row in a struct named after its table.

    A directory does not need to exist until its first file arrives.
    """
    streams = (
        read_inbox(spark, f"{path}/{{{table}}}", table, max_files_per_batch).select(
            F.struct("*").alias(table)
        )
        for table in tables
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)


def build_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, int, Transaction], None],
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch in one transaction. Start it with ``run``.

    The batch ID is committed with the tables, which makes writes idempotent. If the job stops
    before Spark checkpoints the batch, the replay on restart is detected and changes nothing.

    Spark rereads the whole batch on every use, so cache a reused batch with ``Transaction.keep``.
    """
    progress_key = f"streams/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.snapshot().progress.get(progress_key, -1):
            # Force evaluation: stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.transaction() as transaction:
            apply_batch(batch_df, batch_id, transaction)
            transaction.progress[progress_key] = batch_id

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", warehouse.root.path(progress_key))


def run(writer: DataStreamWriter, trigger_interval: str | None = None) -> None:
    """Process available files and stop, or keep running at an interval such as ``"1 minute"``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
