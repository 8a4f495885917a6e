"""Exact substring deduplication: remove passages that occur earlier in the corpus.

A global suffix array is too large to build or shuffle, so the search is partitioned instead:

1. Each window of ``min_bytes`` is bucketed by its minimizer (smallest q-gram hash). Equal windows
   share a bucket, and adjacent windows usually do, so they are shuffled together as one segment.
2. Bucket sizes are counted using only the keys. A bucket with a single segment that contains its
   minimizer once has no repeats and is pruned, so most text is never shuffled as segments.
3. Each task sorts the suffixes of many buckets at once (``suffix_sort``) and flags every window
   that duplicates an earlier one.
4. Oversized buckets are salted into parts. The first occurrences in each part are reprocessed with
   a longer q-gram, which spreads them over more buckets, until no bucket needs to be split.

Hashes are used only for partitioning. Equality is always checked on the actual bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import arrays
from ledgerloom.llm.suffix_sort import assign_window_ids
from ledgerloom.operators.joins import lookup
from ledgerloom.scratch import checkpoint

_WINDOWS_PER_CHUNK = 1 << 18
_SCAN_BYTES = 1 << 16
_SORT_BYTES = 1 << 18
_MAX_SEGMENT_WINDOWS = 256
_DOCUMENT_KEY = ["doc", "variant"]
_SEGMENT_SCHEMA = "bucket long, part long, is_split boolean, doc long, variant int, start long, data binary"
_MATCH_SCHEMA = "doc long, variant int, start long, end long, data binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_rows: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A UTF-8 byte is removed if it is part of a substring of ``min_bytes`` that also starts earlier,
    either in a document with a smaller id or in the same document. Substrings may overlap, never
    cross documents, and are matched against the original input. ``spans`` lists the maximal removed
    ranges in order, each with a ``start`` and an exclusive ``end``. A task sorts at most roughly
    ``bucket_rows`` segments per bucket.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    result_type = pa.struct({"spans": _SPANS_TYPE, "kept": pa.binary()})
    result = arrays.block_udf(_remove_byte_spans, result_type)(
        _to_utf8_bytes("row.text"), "hits"
    )
    return (
        _with_repeat_ranges(docs.select("doc_id", "text"), min_bytes, bucket_rows)
        .select(
            "row.doc_id",
            F.length(_to_utf8_bytes("row.text")).cast("long").alias("n"),
            result.alias("cut"),
        )
        .select("doc_id", F.col("n").alias("n_bytes"), "cut.spans", "cut.kept")
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_rows: int = 4096
) -> DataFrame:
    """Return all rows and columns of ``docs`` with the ``find_repeats`` spans removed from ``text``.

    Partially covered characters are dropped to keep the text valid UTF-8. Nulls are preserved.
    """
    deduplicated = arrays.block_udf(_remove_text_spans, pa.string())(
        _to_utf8_bytes("row.text"), "hits"
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("shortened"))
    return (
        _with_repeat_ranges(docs, min_bytes, bucket_rows)
        .select("row", deduplicated.alias("shortened"))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _to_utf8_bytes(column_name: str) -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).cast("binary")


def _with_repeat_ranges(docs: DataFrame, min_bytes: int, bucket_rows: int) -> DataFrame:
    """Return each input ``row`` with ``hits``, the unsorted, overlapping byte ranges to remove."""
    if min_bytes < 1 or bucket_rows < 4:
        raise ValueError("min_bytes must be 1 or more, and bucket_rows 4 or more.")
    nulls_last_id = F.lit(2**63 - 2**31) + F.hash("text")
    keyed_docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), nulls_last_id).alias("doc"),
        F.hash("text").alias("variant"),
        F.struct("*").alias("row"),
    )
    chunks = _split_into_chunks(
        keyed_docs.select(*_DOCUMENT_KEY, _to_utf8_bytes("row.text").alias("data")),
        min_bytes,
    )
    gram_bytes = max(1, min_bytes * 8 // 25)
    match_dfs = []
    while not match_dfs or not chunks.isEmpty():
        refined = checkpoint(_refine_chunks(chunks, min_bytes, gram_bytes, bucket_rows))
        match_dfs.append(refined.filter(F.col("data").isNull()))
        chunks = refined.filter(F.col("data").isNotNull()).drop("end")
        gram_bytes = min(2 * gram_bytes, min_bytes)
    hits = F.collect_list(F.struct("start", "end")).alias("hits")
    hits_by_doc = reduce(DataFrame.union, match_dfs).groupBy(*_DOCUMENT_KEY).agg(hits)
    return keyed_docs.join(hits_by_doc, _DOCUMENT_KEY, "left")


def _split_into_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping chunks to bound task memory. Each window is in one chunk."""
    last_start = F.greatest(F.length("data") - min_bytes, F.lit(0)).cast("long")
    starts = F.sequence(F.lit(0), last_start, F.lit(_WINDOWS_PER_CHUNK))
    chunk = F.substring(
        "data", (F.col("start") + 1).cast("int"), _WINDOWS_PER_CHUNK + min_bytes - 1
    )
    return texts.withColumn("start", F.explode_outer(starts)).withColumn("data", chunk)


def _refine_chunks(
    chunks: DataFrame, min_bytes: int, gram_bytes: int, bucket_rows: int
) -> DataFrame:
    """Run one pass, returning the ranges to remove (null ``data``) and the unresolved chunks."""
    lengths = min_bytes, gram_bytes
    bucket_keys = chunks.select("doc", "start", "data").mapInArrow(
        partial(_list_buckets, *lengths),
        "bucket long, doc long, start long, weight int",
    )
    candidate_buckets = (
        bucket_keys.groupBy("bucket")
        .agg(F.sum("weight").alias("size"))
        .filter(F.col("size") > 1)
        .select("bucket", F.ceil(F.col("size") / bucket_rows).alias("n_parts"))
    )
    buckets_by_chunk = checkpoint(
        lookup(bucket_keys.drop("weight"), candidate_buckets, ["bucket"], "inner")
        .groupBy("doc", "start")
        .agg(F.collect_list(F.struct("bucket", "n_parts")).alias("wanted"))
    )
    return (
        chunks.join(buckets_by_chunk, ["doc", "start"])
        .mapInArrow(partial(_emit_segments, *lengths), _SEGMENT_SCHEMA)
        .repartition("bucket", "part")
        .sortWithinPartitions("bucket", "part")
        .mapInArrow(partial(_find_segment_repeats, min_bytes), _MATCH_SCHEMA)
    )


def _find_minimizer_segments(
    chunks: pa.Array, min_bytes: int, gram_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find the runs of consecutive windows that share a minimizer.

    Returns each segment's row index, byte offset within that row, window count and bucket, and
    whether it may contain two equal windows, which requires its minimizer to occur twice.
    """
    data, offsets = arrays.flatten_bytes(chunks)
    prefix_hashes = arrays.mix64(
        arrays.sliding_uint64(data) & arrays.LOW_BYTE_MASKS[min(8, gram_bytes)]
    )
    gram_hashes = _sliding_reduce(
        prefix_hashes,
        8,
        gram_bytes,
        lambda left, right: left * arrays.ODD_MULTIPLIER ^ right,
    )
    n_grams = min_bytes - gram_bytes + 1
    minimizers = _sliding_reduce(gram_hashes, 1, n_grams, np.minimum)

    is_run_start = arrays.flag_run_starts(minimizers)
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.concatenate([offsets, window_ends])
    is_run_start[boundaries[boundaries < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    sizes = np.diff(starts, append=len(is_run_start))
    row = np.searchsorted(offsets, starts, "right") - 1
    n_segments = -(-sizes // _MAX_SEGMENT_WINDOWS) * (starts < window_ends[row])

    # Equal windows have the same q-grams, so a run with two of them contains its minimizer twice.
    occurrences = np.flatnonzero(gram_hashes[: len(minimizers)] == minimizers)
    n_occurrences = np.diff(
        np.searchsorted(occurrences, np.append(starts, len(minimizers)))
    )
    tail_positions = np.minimum(
        (starts + sizes)[:, None] + np.arange(n_grams - 1), len(gram_hashes) - 1
    )
    may_repeat = (
        n_occurrences
        + (gram_hashes[tail_positions] == minimizers[starts, None]).sum(axis=1)
        > 1
    )

    run = np.repeat(np.arange(len(starts)), n_segments)
    run_offset = arrays.concat_ranges(0, n_segments)
    run_offset *= _MAX_SEGMENT_WINDOWS
    segment_start = starts[run] + run_offset
    n_windows = np.minimum(sizes[run] - run_offset, _MAX_SEGMENT_WINDOWS)
    bucket = arrays.mix64(minimizers[segment_start]).view(np.int64)
    return (
        row[run],
        segment_start - offsets[row[run]],
        n_windows,
        bucket,
        may_repeat[run],
    )


def _sliding_reduce(
    values: np.ndarray, span: int, width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``span`` to ``width`` positions by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _list_buckets(
    min_bytes: int, gram_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_bucket_keys(block: pa.RecordBatch) -> pa.RecordBatch:
        row, _, _, bucket, may_repeat = _find_minimizer_segments(
            block["data"], min_bytes, gram_bytes
        )
        doc, start = (block[name].to_numpy()[row] for name in ("doc", "start"))
        weight = may_repeat.astype(np.int32) + 1
        return pa.record_batch(
            {"bucket": bucket, "doc": doc, "start": start, "weight": weight}
        )

    return _scan(extract_bucket_keys, batches)


def _emit_segments(
    min_bytes: int, gram_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_segments(block: pa.RecordBatch) -> pa.RecordBatch:
        candidates = block["wanted"].flatten()
        buckets, first_indices = np.unique(
            candidates.field("bucket").to_numpy(), return_index=True
        )
        *segments, _ = _find_minimizer_segments(block["data"], min_bytes, gram_bytes)
        bucket_index = np.searchsorted(buckets, segments[-1]) % len(buckets)
        is_candidate = buckets[bucket_index] == segments[-1]
        row, segment_start, n_windows, bucket = (
            column[is_candidate] for column in segments
        )
        n_parts = candidates.field("n_parts").to_numpy()[
            first_indices[bucket_index[is_candidate]]
        ]

        data, offsets = arrays.flatten_bytes(block["data"])
        doc = block["doc"].to_numpy()[row]
        start = block["start"].to_numpy()[row] + segment_start
        salt = arrays.mix64(arrays.mix64(doc ^ n_parts) + start.view(np.uint64)).view(
            np.int64
        )
        return pa.record_batch(
            {
                "bucket": bucket,
                "part": salt % n_parts,
                "is_split": n_parts > 1,
                "doc": doc,
                "variant": block["variant"].to_numpy()[row],
                "start": start,
                "data": _slice_bytes(
                    data, offsets[row] + segment_start, n_windows + min_bytes - 1
                ),
            }
        )

    return _scan(extract_segments, batches)


def _scan(
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``transform`` to cache-sized blocks and yield the results in larger batches."""
    for batch in batches:
        for rows in arrays.iter_block_slices(batch["data"], 16 * _SCAN_BYTES):
            sub_batch = batch[rows]
            blocks = arrays.iter_block_slices(sub_batch["data"], _SCAN_BYTES)
            yield pa.concat_batches([transform(sub_batch[block]) for block in blocks])


def _find_segment_repeats(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_bucket_part(batches):
        block = block.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
        )
        sort_keys = [block[name].to_numpy() for name in (*_DOCUMENT_KEY, "start")]
        block = block.filter(arrays.flag_run_starts(*sort_keys))

        # Dictionary-encode so that identical segments are suffix-sorted only once.
        segments = block["data"].dictionary_encode()
        text, offsets = arrays.flatten_bytes(segments.dictionary)
        segment_starts = offsets[segments.indices.to_numpy()]
        n_windows = np.diff(offsets)[segments.indices.to_numpy()] - min_bytes + 1
        windows = arrays.concat_ranges(segment_starts, n_windows)
        window_offsets = arrays.lengths_to_offsets(n_windows)
        is_window = np.zeros(len(text), bool)
        is_window[windows] = True
        window_ids = assign_window_ids(text, is_window, min_bytes)[windows]

        positions = np.arange(len(windows), dtype=np.int32)
        first_seen = np.full(len(windows), len(windows), np.int32)
        np.minimum.at(first_seen, window_ids, positions)
        is_repeat = first_seen[window_ids] < positions
        is_unresolved = ~is_repeat & np.repeat(
            block["is_split"].to_numpy(False), n_windows
        )
        for mask in (is_repeat, is_unresolved):
            starts, ends = arrays.find_true_runs(mask, window_offsets)
            row = np.searchsorted(window_offsets, starts, "right") - 1
            start = block["start"].to_numpy()[row] + starts - window_offsets[row]
            size = ends - starts + min_bytes - 1
            data = pa.nulls(len(row), pa.binary())
            if mask is is_unresolved:
                data = _slice_bytes(text, windows[starts], size)
            doc_key = {name: block[name].take(row) for name in _DOCUMENT_KEY}
            yield pa.record_batch(
                {**doc_key, "start": start, "end": start + size, "data": data}
            )


def _rebatch_by_bucket_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted segments to about ``_SORT_BYTES`` without splitting a (bucket, part) group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_group_start = arrays.flag_run_starts(
            rows["bucket"].to_numpy(), rows["part"].to_numpy()
        )
        bounds = np.append(np.flatnonzero(is_group_start), len(rows))
        sizes = np.diff(arrays.flatten_bytes(rows["data"])[1][bounds])
        blocks = [
            rows[bounds[b.start] : bounds[b.stop]]
            for b in arrays.blocks(sizes, _SORT_BYTES)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    content = data.tobytes()
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array([content[start:end] for start, end in bounds], pa.binary())


def _merge_overlapping_spans(
    offsets: np.ndarray, hits: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge hits into maximal spans and return their rows, starts and ends in the flat buffer."""
    flat_hits, hit_offsets = arrays.flatten_lists(hits)
    row = arrays.owners(hit_offsets)
    starts, ends = (
        flat_hits.field(name).to_numpy() + offsets[row] for name in ("start", "end")
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = arrays.flag_run_starts(row)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        row[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )


def _split_around_spans(
    texts: pa.Array, hits: pa.Array
) -> tuple[pa.Array, list[list[memoryview]]]:
    """Return each text's merged spans and the fragments outside them."""
    data, offsets = arrays.flatten_bytes(texts)
    row, starts, ends = _merge_overlapping_spans(offsets, hits)
    span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row], ends - offsets[row]], ["start", "end"]
    )
    fragments = []
    for i in range(len(texts)):
        row_spans = slice(span_offsets[i], span_offsets[i + 1])
        bounds = zip(
            [offsets[i], *ends[row_spans]], [*starts[row_spans], offsets[i + 1]]
        )
        fragments.append([data.data[start:end] for start, end in bounds])
    return pa.ListArray.from_arrays(span_offsets, spans), fragments


def _remove_byte_spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
    spans, fragments = _split_around_spans(texts, hits)
    return pa.StructArray.from_arrays(
        [spans, [b"".join(row) for row in fragments]], ["spans", "kept"]
    )


def _remove_text_spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
    _, fragments = _split_around_spans(texts, hits)
    return pa.array(
        [
            "".join(str(fragment, "utf-8", "ignore") for fragment in row)
            for row in fragments
        ]
    )
