"""Partitioned Parquet tables with atomic commits.

Writes are copy-on-write: changed partitions go to new folders and existing files are never
modified. A transaction commits by writing a versioned manifest that lists each table's folders and
each job's progress. A read is a plain scan of the folders in the latest manifest, so a failed run
leaves the previous tables readable.

A warehouse supports one writer at a time. If two overlap, the later commit is rejected.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.literals import empty_table
from ledgerloom.operators.merge import SERIAL, MergeRule
from ledgerloom.operators.rekey import with_serials
from ledgerloom.scratch import new_scratch_path
from ledgerloom.session import small_python_batches, temporarily_enable
from ledgerloom.sources.buckets import read_buckets, write_buckets
from ledgerloom.sources.filesystem import Folder

DEFAULT_BUCKETS = 16

_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_MAX_CONCURRENT_WRITES = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CommitConflictError(RuntimeError):
    """Raised when another writer commits first. No changes are visible; retry the transaction."""


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition. A merge ``rule`` enables upserts and keeps one row per key.

    ``lineage`` columns record each row's origin. They are optional on write and returned only on
    request. ``partitions`` maps partition column names to SQL expressions over the key, which must
    yield low-cardinality, path-safe values; ``{buckets}`` expands to the warehouse's bucket count.

    If ``id_column`` is set, rows not imported with an id are assigned a stable ``serial`` on first
    write. A table with ``bucketed_by`` set supports only full overwrites.
    """

    name: str
    schema: StructType
    rule: MergeRule | None = None
    lineage: StructType = StructType()
    partitions: Mapping[str, str] = field(default_factory=dict)
    id_column: str | None = None
    bucketed_by: str | None = None

    @property
    def stored_schema(self) -> StructType:
        """The full storage schema, including lineage columns."""
        return StructType([*self.schema, *self.lineage])


class Snapshot:
    """A view of the tables and job progress as of a single commit."""

    def __init__(self, spark: SparkSession, root: Folder, state: dict) -> None:
        self.spark = spark
        self.progress: dict[str, int | None] = dict(state["progress"])
        self._folders: dict[str, list[str]] = state["folders"]
        self._buckets: int = state["buckets"]
        self._root = root

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, even if it is empty."""
        return table.name in self._folders

    def folders(self, table: Table) -> list[str]:
        """Return the table's folders, each formatted as ``write=<id>/<partition>``."""
        return self._folders.get(table.name, [])

    def read(
        self,
        table: Table,
        with_lineage: bool = False,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally pruned to the given ``partitions``."""
        folders = self.folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _get_partition_path(folder) in partitions
            ]
        df = self._scan(table, folders)
        return df if with_lineage else df.drop(*table.lineage.names)

    def partitions_of(self, table: Table, df: DataFrame) -> set[str]:
        """Return the paths of the table partitions that the rows of ``df`` belong to."""
        segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name, value in self._partition_columns(table).items()
        )
        return {
            path
            for (path,) in df.select(F.concat_ws("/", *segments)).distinct().collect()
        }

    def partitions_changed(self, table: Table, since: "Snapshot") -> set[str]:
        """Return the table partitions whose folders differ between this snapshot and ``since``."""
        return set(
            map(
                _get_partition_path,
                set(self.folders(table)) ^ set(since.folders(table)),
            )
        )

    def _partition_columns(self, table: Table) -> dict[str, Column]:
        return {
            name: F.expr(sql.format(buckets=self._buckets))
            for name, sql in table.partitions.items()
        }

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        schema = table.stored_schema
        base_path = self._root.path(f"tables/{table.name}")
        if not folders:
            return empty_table(self.spark, schema)
        if table.bucketed_by:
            (path,) = (f"{base_path}/{folder}" for folder in folders)
            return read_buckets(
                self.spark, path, schema, table.bucketed_by, self._buckets
            )
        reader = self.spark.read.schema(schema)
        paths = [f"{base_path}/{folder}" for folder in folders]
        if table.partitions.keys().isdisjoint(schema.names):
            return reader.parquet(
                *paths, recursiveFileLookup=True
            )  # Skip partition discovery
        return reader.option("basePath", base_path).parquet(*paths).select(schema.names)


class Transaction(Snapshot):
    """Writes that commit atomically. They run concurrently; a read waits for its table's writes.

    ``start`` is the snapshot taken when the transaction began.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, state: dict, exit_stack: ExitStack
    ) -> None:
        super().__init__(spark, root, state)
        self.start = Snapshot(spark, root, state)
        self._kept = exit_stack.enter_context(ExitStack())
        self._filler = exit_stack.enter_context(ThreadPoolExecutor(1))
        self._pool = exit_stack.enter_context(
            ThreadPoolExecutor(_MAX_CONCURRENT_WRITES)
        )
        self._writes: dict[str, Future] = {}
        self._notes: dict[str, Future] = {}
        self._fills: list[Future] = []
        self._gathered: dict[str, list[DataFrame]] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the transaction ends."""
        self._kept.callback(df.unpersist)
        with temporarily_enable(df.sparkSession, _COALESCE_CACHED_CONF):
            return df.persist()

    def share(self, df: DataFrame) -> DataFrame:
        """Cache an expensive DataFrame read by several writes and materialize it in the background.

        Writes wait for materialization to finish. If they started concurrently on a cold cache,
        each would recompute the DataFrame on whichever executors were free.
        """
        cached_df = self.keep(df)
        self._fills.append(
            self._filler.submit(inheritable_thread_target(self.spark)(cached_df.count))
        )
        return cached_df

    def note(self, step: str, compute_progress: Callable[[], int]) -> None:
        """Record a progress value computed by a background query. It reads as None until commit."""
        self.progress[step] = None
        self._notes[step] = self._pool.submit(
            inheritable_thread_target(self.spark)(compute_progress)
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``. For a keyed table, ``df`` must have one row per key."""
        self._change(table, lambda _: self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` without rewriting existing rows."""
        self._change(table, lambda folders: folders + self._write(table, df))

    def upsert(self, table: Table, updates_df: DataFrame) -> None:
        """Merge ``updates_df`` using the table's rule. It is read twice; ``keep`` it if costly."""
        if table.name in self._gathered:
            self._gathered[table.name].append(updates_df)
        else:
            self._merge(table, updates_df)

    @contextmanager
    def gathering(self, table: Table) -> Iterator[None]:
        """Buffer the block's upserts to the table into one merge, so it is rewritten only once.

        Any other operation on the table flushes the buffered upserts first.
        """
        if table.name in self._gathered:
            yield
            return
        self._gathered[table.name] = []
        try:
            yield
            self._merge_gathered(table)
        finally:
            del self._gathered[table.name]

    def rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ):
        """Apply ``transform`` to only those partitions that rows of ``affected_df`` belong to."""
        exists = self.has(table)

        def rewrite_partitions(folders: list[str]) -> list[str]:
            affected_partitions = (
                self.partitions_of(table, affected_df) if exists else set()
            )
            if exists and not affected_partitions:
                return folders
            existing_df = self._scan(
                table,
                [
                    folder
                    for folder in folders
                    if _get_partition_path(folder) in affected_partitions
                ],
            )
            unchanged_folders = [
                folder
                for folder in folders
                if _get_partition_path(folder) not in affected_partitions
            ]
            return unchanged_folders + self._write(table, transform(existing_df))

        self._change(table, rewrite_partitions)

    def has(self, table: Table) -> bool:
        self._merge_gathered(table)
        return table.name in self._writes or super().has(table)

    def folders(self, table: Table) -> list[str]:
        self._merge_gathered(table)
        write = self._writes.get(table.name)
        return write.result() if write else super().folders(table)

    def partitions_of(self, table: Table, df: DataFrame) -> set[str]:
        self._await_shared()
        return super().partitions_of(table, df)

    def final_state(self) -> dict:
        """Wait for all writes and return the state to commit, re-raising the first failure."""
        folders = self._folders | {
            name: write.result() for name, write in self._writes.items()
        }
        progress = self.progress | {
            step: future.result() for step, future in self._notes.items()
        }
        return {"buckets": self._buckets, "folders": folders, "progress": progress}

    def _merge(self, table: Table, updates_df: DataFrame) -> None:
        self.rewrite(
            table,
            updates_df,
            lambda existing_df: table.rule.apply(existing_df, updates_df),
        )

    def _merge_gathered(self, table: Table) -> None:
        if buffered_dfs := self._gathered.get(table.name):
            self._gathered[table.name] = []
            union = partial(DataFrame.unionByName, allowMissingColumns=True)
            self._merge(table, reduce(union, buffered_dfs))

    def _await_shared(self) -> None:
        for future in tuple(self._fills):
            future.result()

    def _change(
        self, table: Table, update_folders: Callable[[list[str]], list[str]]
    ) -> None:
        self._merge_gathered(table)
        previous_write = self._writes.get(table.name)

        @inheritable_thread_target(self.spark)
        def run() -> list[str]:
            return update_folders(
                previous_write.result() if previous_write else self.start.folders(table)
            )

        self._writes[table.name] = self._pool.submit(run)

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        input_columns = set(df.columns)
        if missing := [
            name for name in table.schema.names if name not in input_columns
        ]:
            raise ValueError(f"Rows for table {table.name} lack {', '.join(missing)}.")
        df = df.to(table.stored_schema).withColumns(self._partition_columns(table))
        if table.rule and table.partitions:
            # Merged rows are shuffled by key; rebalance so tasks don't each write every partition.
            df = df.hint("rebalance", *table.partitions)
        base_path = f"tables/{table.name}"
        folder = f"write=w{uuid.uuid4().hex}"
        path = self._root.path(f"{base_path}/{folder}")
        self._await_shared()
        if table.bucketed_by:
            write_buckets(df, path, table.bucketed_by, self._buckets)
        elif table.id_column:
            self._write_numbered(table, df, path)
        else:
            df.write.partitionBy(*table.partitions).parquet(path)
        pattern = "/".join(
            [base_path, folder, *(f"{name}=*" for name in table.partitions)]
        )
        return [
            match.removeprefix(f"{base_path}/") for match in self._root.matches(pattern)
        ]

    def _write_numbered(self, table: Table, df: DataFrame, path: str) -> None:
        counter_key = f"serials/{table.name}"
        observation = Observation()
        last_serial = self.progress.get(counter_key, 0)
        sorted_df = df.sortWithinPartitions(*table.partitions, *table.rule.key)
        numbered_df = with_serials(sorted_df, table.id_column, last_serial)
        observed_df = numbered_df.observe(observation, F.max(SERIAL).alias("last"))
        observed_df.write.partitionBy(*table.partitions).parquet(path)
        self.progress[counter_key] = max(last_serial, observation.get["last"] or 0)


class Warehouse:
    """The tables under ``path``. Defaults to a new warehouse in the shared checkpoint directory.

    Large tables are bucketed by company, so updating a few companies rewrites little data and
    published tables join without a shuffle. The number of ``buckets`` is fixed by the first commit.
    Use about one bucket per gigabyte of expected price data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, str(path or new_scratch_path(spark, "warehouse")))
        self._buckets = buckets

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.spark, self.root, self._last_commit()[1])

    def read(self, table: Table, with_lineage: bool = False) -> DataFrame:
        """Read the table as of the latest commit. The result is empty if it was never written."""
        return self.snapshot().read(table, with_lineage)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the block's writes and progress, or nothing if any part fails.

        Uses small Python batches because loads parse whole pages, and a default-sized Spark batch
        would hold thousands of them.
        """
        version, state = self._last_commit()
        with small_python_batches(self.spark), ExitStack() as exit_stack:
            transaction = Transaction(self.spark, self.root, state, exit_stack)
            yield transaction
            new_state = transaction.final_state()
        if new_state == state:
            return
        try:
            self.root.create_text(
                f"commits/{version + 1:010d}", json.dumps(new_state, indent=1)
            )
        except FileExistsError as error:
            raise CommitConflictError(
                "Another writer changed the warehouse meanwhile."
            ) from error

    def _last_commit(self) -> tuple[int, dict]:
        """Find the latest version and its state by exponential search, as versions have no gaps."""
        version, step = 0, 1
        while step:
            if self.root.exists(f"commits/{version + step:010d}"):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version == 0:
            return version, {"buckets": self._buckets, "folders": {}, "progress": {}}
        return version, json.loads(self.root.read_text(f"commits/{version:010d}"))


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]
