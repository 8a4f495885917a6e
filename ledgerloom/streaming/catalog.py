"""Registry of streaming jobs by name, with the source tables each one consumes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import tables
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Table, Warehouse
from ledgerloom.streaming import boards, changes, ingest, runner


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that consumes files with the schema of input table ``source``.

    A job with multiple sources expects one inbox subdirectory per source, named after its table.
    """

    source: str | tuple[str, ...]
    writer: Callable[[DataFrame, Inputs, Warehouse], DataStreamWriter]

    def run(
        self,
        inbox: str,
        inputs: Inputs,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> None:
        """Resume from the checkpoint. Without ``trigger_interval``, drain ``inbox`` and stop."""
        read_stream = (
            runner.read_inbox if isinstance(self.source, str) else runner.read_inboxes
        )
        stream_df = read_stream(
            warehouse.spark, inbox, self.source, max_files_per_batch
        )
        runner.run(self.writer(stream_df, inputs, warehouse), trigger_interval)

    def follow_input(self, inputs: Inputs, warehouse: Warehouse) -> None:
        """Process new files directly from the job's single input table, then stop."""
        # Use a glob: file streams need a directory or pattern, and the table may be a single file.
        self.run(inputs.path(f"{{{self.source}}}"), inputs, warehouse)


def _make_aggregation_job(
    source: str, aggregate: Callable[[DataFrame], DataFrame], table: Table
) -> StreamJob:
    def build_writer(
        stream_df: DataFrame, _: Inputs, warehouse: Warehouse
    ) -> DataStreamWriter:
        return boards.publish(aggregate(stream_df), warehouse, table)

    return StreamJob(source, build_writer)


STREAMS = {
    "feed": StreamJob("feed_records", ingest.ingest_feed),
    "feed_prices": StreamJob("feed_records", ingest.ingest_feed_prices),
    "feed_statements": StreamJob("feed_records", ingest.ingest_feed_statements),
    "price_lines": StreamJob("price_lines", ingest.ingest_price_lines),
    "statements": StreamJob("period_statements", ingest.ingest_statements),
    "waiting_statements": StreamJob(
        ("period_statements", "feed_records"), ingest.ingest_statements_and_companies
    ),
    "change_log": StreamJob("feed_records", changes.log_changes),
    "latest_eps": _make_aggregation_job(
        "landed_pages", boards.latest_eps, tables.LATEST_EPS
    ),
    "statement_completeness": _make_aggregation_job(
        "raw_statements", boards.statement_completeness, tables.STATEMENT_COMPLETENESS
    ),
    "feed_activity": StreamJob("feed_records", ingest.count_feed_activity),
    "latest_quotes": _make_aggregation_job(
        "feed_records", boards.latest_quotes, tables.LATEST_QUOTES
    ),
}
