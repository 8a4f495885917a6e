"""Load document dumps that may contain malformed lines and fields missing from the schema."""

from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs.common import quarantine
from ledgerloom.operators import dumps
from ledgerloom.sources.archives import read_lines
from ledgerloom.sources.warehouse import Transaction


def load_dump(path: str, transaction: Transaction) -> None:
    """Append a dump's valid documents, quarantine its invalid lines, and count its unknown fields.

    The documents are added to the collection that ``process_documents`` reads. Previously loaded
    files are skipped, so new files can be added to a dump folder between runs.
    """
    lines = read_lines(transaction.spark, path)
    if transaction.has(tables.DUMP_FILES):
        lines = lines.join(transaction.read(tables.DUMP_FILES), "file", "left_anti")
    invalid_line_text = F.when(F.col("status") != "ok", F.col("line"))
    validated = transaction.share(
        dumps.validate_lines(lines).withColumn("line", invalid_line_text)
    )
    if validated.isEmpty():
        return
    transaction.append(
        tables.DUMPED_DOCUMENTS, validated.filter(F.col("status") == "ok")
    )
    transaction.append(tables.DUMP_FILES, dumps.count_lines(validated))
    transaction.upsert(tables.UNKNOWN_FIELDS, dumps.unknown_fields(validated))
    quarantine(transaction, dumps.dump_rejects(validated))
