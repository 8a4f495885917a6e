"""Readers and writers for raw downloaded files: page archives, document dumps and price CSVs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.prices import strip_byte_order_marks
from ledgerloom.schemas import (
    BIGINT,
    INPUT_SCHEMAS,
    PRICE_FILE_SCHEMA,
    STRING,
    make_schema,
)
from ledgerloom.session import set_to
from ledgerloom.sources.filesystem import Folder

# Spark's default JSON timestamp format would truncate to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_PRICE_LINE_SCHEMA = make_schema(value=STRING, stock_symbol=STRING, seq=BIGINT)

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


def append_documents(
    documents: DataFrame, path: str, file_format: str = "json"
) -> None:
    """Append pages or documents to an archive without deduplicating. JSON omits null fields."""
    writer = documents.write.format(file_format).mode("append")
    writer.options(timestampNTZFormat=_TIMESTAMP_FORMAT, ignoreNullFields=True).save(
        path
    )


def read_pages(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read archived pages and their request metadata from JSON Lines or Parquet."""
    return _read_archive(spark, path, file_format, INPUT_SCHEMAS["landed_pages"])


def read_raw_statements(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read a mixed collection of statement and EPS documents. Missing fields are null."""
    return _read_archive(spark, path, file_format, INPUT_SCHEMAS["raw_statements"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``line`` of a possibly corrupt dump, along with its source ``file`` path."""
    lines = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file")
    )


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read price CSVs partitioned as ``stock_symbol=<symbol>/seq=<download>/*``.

    Only lines with exactly six fields are kept. Fields are untrimmed strings, empty fields are
    null, and quoting is disabled. Partition values use Spark's percent-encoding, as in
    ``stock_symbol=XCHG%3AACME``.
    """
    folder = Folder(spark, path)
    if folder.exists("") and not folder.has_match("[^_.]*"):
        # With no partitions, Spark would treat stock_symbol as a data column and fail.
        lines = spark.createDataFrame([], _PRICE_LINE_SCHEMA)
    else:
        # Cap listing parallelism: launching a task per symbol costs far more than the listing.
        n_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        with set_to(
            spark,
            _LISTING_PARALLELISM_CONF,
            str(min(n_tasks, int(spark.conf.get(_LISTING_PARALLELISM_CONF)))),
        ):
            lines = spark.read.schema(_PRICE_LINE_SCHEMA).text(path)
    # Count commas before parsing: Spark's CSV source only validates the field count when all
    # columns are selected, and it fails the job on a line with too many commas.
    line = strip_byte_order_marks(F.col("value"))
    n_commas = F.octet_length("value") - F.octet_length(
        F.replace(F.col("value"), F.lit(","))
    )
    fields = F.from_csv(line, PRICE_FILE_SCHEMA.simpleString(), {"quote": ""})
    valid_lines = lines.filter(n_commas == len(PRICE_FILE_SCHEMA) - 1)
    return valid_lines.select("stock_symbol", "seq", F.inline(F.array(fields)))


def _read_archive(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an archive in FAILFAST mode. By default, a malformed line would become an all-null row."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("mode", "FAILFAST")
        .load(path)
    )
