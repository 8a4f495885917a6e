"""Align raw documents to the crawls that fetched them.

A crawl requests a symbol's six statements in ``SLOTS`` order, but a request can fail and a crawl
can restart. Labelling by document count then mislabels every later document. Instead, the slots of
successive crawls form one unbounded sequence, and each document is greedily assigned the first slot
after its predecessor's that matches its duration and content. This minimizes skipped slots.

The rule is sequential, but a document's offset depends only on which of the six slots its
predecessor holds. These six-entry transition tables compose, so a symbol's documents are processed
in blocks with a parallel prefix scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import with_row_number
from ledgerloom.operators.statements import SLOTS, document_shape
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, DURATIONS, INCOME
from ledgerloom.scratch import checkpoint

# A row label that is unique to each statement type.
MARKER_LABELS = {
    INCOME: "Total Revenue",
    BALANCE_SHEET: "Total Current Assets",
    CASH_FLOW: "Net Cash Flow-Operating",
}

_BEFORE_FIRST_SLOT = -1
_BLOCK_KEY = ["stock_symbol", "number"]


def align_crawls(raw: DataFrame, block_size: int = 128) -> DataFrame:
    """Return the crawl number and aligned duration and type of each non-EPS document with a symbol.

    ``crawl_no`` starts at 1, and ``n_skipped`` is the number of empty slots immediately before the
    document. The stored ``doc_type`` is not used for alignment; ``agrees`` says whether it matches
    the aligned type. No task holds more than ``block_size`` documents of a symbol at once.
    """
    if block_size < 2:
        raise ValueError("A block must hold at least two documents.")
    documents = raw.filter(
        F.col("stock_symbol").isNotNull() & (document_shape() != "eps")
    ).select(
        "seq",
        "stock_symbol",
        "doc_type",
        F.when(F.col("duration").isin(*DURATIONS), F.col("duration")).alias("duration"),
        _infer_doc_type().alias("told_type"),
    )
    steps = with_row_number(documents, ["stock_symbol"], ["seq"], "number").select(
        "stock_symbol",
        (F.col("number") - 1).alias("number"),
        _slot_transitions().alias("moves"),
        "seq",
        "doc_type",
    )
    slot = (F.col("place") % len(SLOTS)).cast("int")
    duration, doc_type = (F.get(F.lit(list(values)), slot) for values in zip(*SLOTS))
    return _with_slot_positions(steps, block_size).select(
        "seq",
        "stock_symbol",
        F.expr(f"place div {len(SLOTS)} + 1").alias("crawl_no"),
        duration.alias("aligned_duration"),
        doc_type.alias("aligned_type"),
        (F.col("place") - F.col("before") - 1).cast("int").alias("n_skipped"),
        (F.col("doc_type") == doc_type).alias("agrees"),
    )


def with_aligned_types(documents: DataFrame, all_documents: DataFrame) -> DataFrame:
    """Return the ``documents`` with a marker label as statements of the aligned duration and type.

    ``all_documents`` must contain every document for their symbols.
    """
    slots = align_crawls(all_documents).select(
        "seq", "aligned_duration", "aligned_type"
    )
    with_marker = documents.filter(_infer_doc_type().isNotNull()).drop(
        "duration", "doc_type"
    )
    aligned = with_marker.join(slots.toDF("seq", "duration", "doc_type"), "seq")
    return aligned.withColumn("role", F.lit("statement"))


def _infer_doc_type() -> Column:
    """Infer the document type from its marker label; null if it has none or several."""
    matches = (
        F.when(F.map_contains_key("data", label), doc_type)
        for doc_type, label in MARKER_LABELS.items()
    )
    types = F.array_compact(F.array(*matches))
    return F.when(F.size(types) == 1, F.get(types, 0))


def _slot_transitions() -> Column:
    """Return the offset to the next matching slot for each possible predecessor slot."""
    matches = [
        F.expr(f"(duration != {duration} OR told_type != {doc_type}) IS NOT TRUE")
        for duration, doc_type in SLOTS
    ]
    rotations = (
        F.array(*matches[slot + 1 :], *matches[: slot + 1])
        for slot in range(len(SLOTS))
    )
    return F.array(*(F.array_position(rotation, True) for rotation in rotations))


def _with_slot_positions(steps: DataFrame, block_size: int) -> DataFrame:
    """Add each step's position in the slot sequence (``place``) and the previous one (``before``).

    A symbol's steps have a zero-based ``number`` and a transition table, ``moves``. Each full block
    is composed into one step of a recursive subproblem, which is ``block_size`` times smaller and
    gives the start position of the next block.
    """
    step_columns = [name for name in steps.columns if name != "stock_symbol"]
    blocks = checkpoint(
        steps.groupBy("stock_symbol", F.expr(f"number div {block_size}").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(*step_columns))).alias("steps"))
        .withColumnRenamed("block", "number")
    )
    start = F.lit(_BEFORE_FIRST_SLOT).cast("long")
    full_blocks = blocks.filter(F.size("steps") == block_size)
    if not full_blocks.isEmpty():
        slots = F.sequence(F.lit(0).cast("long"), F.lit(len(SLOTS) - 1))
        transitions = F.transform(
            slots, lambda slot: F.aggregate("steps", slot, _advance_position) - slot
        )
        block_ends = _with_slot_positions(
            full_blocks.select(*_BLOCK_KEY, transitions.alias("moves")), block_size
        )
        block_starts = block_ends.select(
            "stock_symbol", (F.col("number") + 1).alias("number"), "place"
        )
        blocks = blocks.join(block_starts, _BLOCK_KEY, "left")
        start = F.coalesce("place", start)

    def append_position(positions: Column, step: Column) -> Column:
        return F.array_append(
            positions, _advance_position(F.element_at(positions, -1), step)
        )

    def attach_positions(positions: Column) -> Column:
        def with_position_fields(step: Column, index: Column) -> Column:
            return step.withField("before", positions[index]).withField(
                "place", positions[index + 1]
            )

        return F.transform("steps", with_position_fields)

    positioned_steps = F.aggregate(
        "steps", F.array(start), append_position, attach_positions
    )
    return blocks.select("stock_symbol", F.inline_outer(positioned_steps))


def _advance_position(place: Column, step: Column) -> Column:
    return place + F.get(step["moves"], F.pmod(place, F.lit(len(SLOTS))).cast("int"))
