"""A Spark data source for WARC crawl archives, using the ``landed_pages`` schema.

Large files are read in splits, and each split must start at a record boundary. A page body can
embed complete records, so searching alone cannot identify a boundary. Instead, each split picks a
candidate offset, scans from there to its end, and reports the offset of the next record. A
candidate is valid if the previous split is valid and reports that same offset. Misaligned splits
are rescanned from the reported offset until all boundaries agree.

Executors open files through PyArrow, which supports mounted directories, HDFS, S3, GCS and Azure.
"""

import gzip
import io
import json
import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.schemas import INPUT_SCHEMAS
from ledgerloom.scratch import checkpoint
from ledgerloom.sources import warc_records
from ledgerloom.sources.filesystem import Folder

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(warc_records)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_SPLIT_BYTES = 128 << 20

_PAGE_SCHEMA = INPUT_SCHEMAS["landed_pages"]
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_SPLIT_SCAN_TYPE = pa.struct({"first": pa.int64(), "next": pa.int64()})


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format. Spark looks it up in the calling thread's active session."""
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def append_pages(pages: DataFrame, path: str, compress: bool = False) -> None:
    """Append ``pages`` to a directory, one file per partition, visible only after all are written.

    ``compress`` writes ``.warc.gz`` files with one gzip member per record, keeping them splittable.
    """
    register(pages.sparkSession)
    binary_df = pages.select(*_PAGE_SCHEMA.names).withColumn(
        "html", F.col("html").cast("binary")
    )
    writer = (
        binary_df.write.format(WarcSource.name())
        .mode("append")
        .option("compress", compress)
    )
    writer.save(Folder(pages.sparkSession, str(path)).uri)


def read_pages(
    spark: SparkSession,
    path: str,
    split_bytes: int = DEFAULT_SPLIT_BYTES,
    kinds: Sequence[str] | None = None,
) -> DataFrame:
    """Read all HTTP responses from a file, or the ``.warc`` and ``.warc.gz`` files in a directory.

    Directories are searched recursively, and each task reads about ``split_bytes`` of a file.
    Compressed files can only be split between gzip members, and finding those takes an extra
    decompression pass, so increase ``split_bytes`` if there are enough files to keep all cores
    busy. Other record types are skipped, and a corrupt file fails the read.

    If ``kinds`` is given, other pages are filtered out before their bodies are decoded. Filter
    pushdown is not supported, because Spark 4.1 would apply one scan's filters to every scan of
    the DataFrame.
    """
    register(spark)
    path = Folder(spark, str(path)).uri
    options = {
        "parts": _compute_aligned_splits(spark, path, split_bytes),
        "kinds": kinds,
    }
    reader = spark.read.format(WarcSource.name()).schema(_PAGE_SCHEMA)
    return reader.load(
        path, **{name: json.dumps(value) for name, value in options.items()}
    )


class WarcSource(ds.DataSource):
    """The ``warc`` data source. Reads one file per task unless ``read_pages`` sets ``parts``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return _PAGE_SCHEMA

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        path = self.options["path"]
        splits_json = self.options.get("parts")
        splits = (
            json.loads(splits_json)
            if splits_json
            else [(name, 0, None) for name in _list_archive_sizes(path)]
        )
        kinds = json.loads(self.options.get("kinds", "null"))
        return _WarcReader(path, splits, to_arrow_schema(schema), kinds)

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceArrowWriter:
        if overwrite:
            raise ValueError("Archives are only ever added to; write in append mode.")
        return _WarcWriter(self.options["path"], self.options.get("compress") == "true")


@dataclass
class _WarcReader(ds.DataSourceReader):
    path: str
    parts: Sequence[Sequence]
    layout: pa.Schema
    kinds: Sequence[str] | None

    def partitions(self) -> list[ds.InputPartition]:
        return [ds.InputPartition(split) for split in self.parts]

    def read(self, partition: ds.InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        name, start, stop = partition.value
        pages, n_bytes = [], 0
        with _open_archive(self.path, name) as file:
            file.seek(start)
            stream = (
                warc_records.DecompressedStream(file, start)
                if name.endswith(".gz")
                else file
            )
            for record in filter(
                warc_records.is_page, warc_records.read_records(stream, stop)
            ):
                page = warc_records.parse_request_metadata(record)
                if self.kinds is None or page["kind"] in self.kinds:
                    pages.append(page | {"html": warc_records.decode_body(record)})
                    n_bytes += len(record.block)
                if n_bytes >= _BATCH_BYTES:
                    yield self._batch(pages)
                    pages, n_bytes = [], 0
        if pages:
            yield self._batch(pages)

    def _batch(self, pages: list[dict]) -> pa.RecordBatch:
        def build_column(field: pa.Field) -> pa.Array:
            values = [page[field.name] for page in pages]
            if field.name == "html":
                return pa.array(values, pa.binary()).view(field.type)
            return pa.array(values, field.type)

        return pa.record_batch(
            [build_column(field) for field in self.layout], schema=self.layout
        )


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    name: str


@dataclass
class _WarcWriter(ds.DataSourceArrowWriter):
    """Write to staging files that readers ignore, so task retries do not duplicate pages."""

    path: str
    compress: bool

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = fs.FileSystem.from_uri(self.path)
        suffix, encode = (".gz", gzip.compress) if self.compress else ("", bytes)
        name = f"pages-{uuid.uuid4().hex}.warc{suffix}"
        filesystem.create_dir(output_dir)
        with filesystem.open_output_stream(
            f"{output_dir}/{name}.open", buffer_size=_BUFFER_BYTES
        ) as stream:
            stream.write(encode(warc_records.build_info_record(name)))
            for batch in batches:
                for page in batch.to_struct_array():
                    stream.write(
                        encode(warc_records.build_response_record(page.as_py()))
                    )
        return _WarcCommitMessage(f"{output_dir}/{name}")

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self.path)
        filesystem.create_dir(output_dir)
        for message in messages:
            filesystem.move(f"{message.name}.open", message.name)


def _compute_aligned_splits(
    spark: SparkSession, path: str, split_bytes: int
) -> list[tuple]:
    """Return a record-aligned ``(file, start, stop)`` split per task, like Spark's input splits."""
    whole_file_splits, ranges = [], []
    for name, size in _list_archive_sizes(path).items():
        if size <= split_bytes:
            whole_file_splits.append((name, 0, None))
        else:
            ranges += [
                (name, offset, min(offset + split_bytes, size))
                for offset in range(0, size, split_bytes)
            ]
    if not ranges:
        return whole_file_splits

    @F.arrow_udf(from_arrow_type(_SPLIT_SCAN_TYPE))
    def scan_udf(splits: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_split(path, *split.values()) for split in splits.to_pylist()],
            _SPLIT_SCAN_TYPE,
        )

    def scan_splits(splits_df: DataFrame, n_splits: int) -> DataFrame:
        scan_result = scan_udf(F.struct("name", "start", "stop", "led_to")).alias(
            "found"
        )
        return splits_df.repartition(n_splits).select(
            "name", "start", "stop", scan_result
        )

    # A record can span several splits, so carry its end offset forward to the split where it ends.
    preceding_window = (
        Window.partitionBy("name")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_end = F.zeroifnull(
        F.last("found.next", ignorenulls=True).over(preceding_window)
    )
    expected_start = F.when(previous_end >= F.col("start"), previous_end)
    is_misaligned = F.col("led_to").isNotNull() & ~F.col("found.first").eqNullSafe(
        F.col("led_to")
    )
    ranges_df = spark.createDataFrame(
        pa.table(list(zip(*ranges)), ["name", "start", "stop"])
    )
    splits_df = scan_splits(
        ranges_df.withColumn("led_to", F.when(F.col("start") == 0, 0)), len(ranges)
    )
    while True:
        splits_df = checkpoint(splits_df.withColumn("led_to", expected_start))
        n_misaligned = splits_df.where(is_misaligned).count()
        if not n_misaligned:
            break
        splits_df = (
            splits_df.where(~is_misaligned)
            .drop("led_to")
            .union(scan_splits(splits_df.where(is_misaligned), n_misaligned))
        )

    if (
        corrupt_split := splits_df.where(F.col("found.next").isNull())
        .orderBy("name", "start")
        .first()
    ):
        raise warc_records.CorruptArchiveError(
            f"{corrupt_split.name} is damaged after byte {corrupt_split.start}."
        )
    non_empty_df = splits_df.where(F.col("led_to") < F.col("stop")).select(
        "name", "led_to", "stop"
    )
    return whole_file_splits + sorted(map(tuple, non_empty_df.collect()))


def _scan_split(
    path: str, name: str, start: int, stop: int, first_offset: int | None
) -> dict:
    """Return the offsets of a split's ``first`` record and the ``next`` record after the split.

    Scans from ``first_offset``, or from a candidate boundary if that is None. ``next`` is null if
    no boundary is found or the scan hits data that is not a valid record.
    """
    is_compressed = name.endswith(".gz")
    skip_fn = (
        warc_records.skip_compressed if is_compressed else warc_records.skip_records
    )
    with _open_archive(path, name) as stream, suppress(
        warc_records.CorruptArchiveError
    ):
        if first_offset is None:
            first_offset = warc_records.find_record_boundary(
                stream, start, stop, is_compressed
            )
        if first_offset is not None:
            return {"first": first_offset, "next": skip_fn(stream, first_offset, stop)}
    return {"first": first_offset, "next": None}


def _list_archive_sizes(path: str) -> dict[str, int]:
    """Map the path of each archive file to its size in bytes."""
    filesystem, root = fs.FileSystem.from_uri(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return {root_info.path: root_info.size}
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    return {
        f.path: f.size
        for f in entries
        if f.is_file and f.path.endswith((".warc", ".warc.gz"))
    }


@contextmanager
def _open_archive(path: str, name: str) -> Iterator[BinaryIO]:
    filesystem, _ = fs.FileSystem.from_uri(path)
    with io.BufferedReader(filesystem.open_input_file(name), _BUFFER_BYTES) as stream:
        try:
            yield stream
        except warc_records.CorruptArchiveError as error:
            error.add_note(f"The file is {name}.")
            raise
