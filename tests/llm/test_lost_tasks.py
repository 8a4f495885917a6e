"""Test that operators that number or slice rows are deterministic under task retries."""

from pyspark import TaskContext

from ledgerloom.llm.packing import pack_pieces
from ledgerloom.llm.repeated_passages import find_repeats
from tests.comparison import rows


def test_task_failure_after_last_row_does_not_change_results(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    source_df = spark.range(60, numPartitions=2).selectExpr(
        "id AS doc_id",
        "sha2(string(id % 20), 512) AS text",
        "0 AS piece",
        "1 + id % 7 AS length",
    )
    flaky_df = source_df.mapInArrow(fail_on_first_attempt, source_df.schema)
    assert rows(pack_pieces(flaky_df, 16)) == rows(pack_pieces(source_df, 16))
    result_df = find_repeats(flaky_df).selectExpr("doc_id", "length(kept)")
    assert rows(result_df) == [(doc_id, 128 * (doc_id < 20)) for doc_id in range(60)]
