"""Build a trie of conversation prefixes and measure the savings from prefix caching.

Turns are reduced to digests as they are read. A prefix is identified by the XOR of one 128-bit
hash per turn, each salted with the turn's depth (Zobrist hashing). Unlike a chained hash, this can
be computed in blocks, so even a single very long conversation is distributed across many tasks.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tree_contraction import subtree_totals
from ledgerloom.operators.joins import lookup, salted_lookup
from ledgerloom.operators.ordering import with_row_number
from ledgerloom.scratch import checkpoint, loop_steps, materialized

_TURNS_PER_BLOCK = 65_536
_IDS_PER_RUN_BITS = 14
_HASH_HALVES = ("high", "low")
_DIGEST_SCHEMA = pa.schema({"prefix": pa.binary(), "ends_sha256": pa.string()})


class PrefixTrie(NamedTuple):
    """Trie ``nodes``, plus ``ends``, which maps each ``conv_id`` to its last node's ``prefix``."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(conversations_df: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, role-and-text ``digest`` and ``n_bytes``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and texts are never truncated.
    Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turns_df = conversations_df.select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")
    ).dropna(subset="conv_id")
    key_cols = ["conv_id", "turn"]
    content = F.concat_ws(":", F.octet_length("role"), "role", "text")
    with materialized(
        turns_df.groupBy(*key_cols).count().filter(F.col("count") > 1)
    ) as duplicate_keys_df:
        hashed_df = checkpoint(
            lookup(turns_df, duplicate_keys_df, key_cols).select(
                *key_cols,
                F.when(F.col("count") > 1, F.struct("role", "text")).alias("tie"),
                F.unhex(F.sha2(content, 256)).alias("digest"),
                F.octet_length("text").cast("long").alias("n_bytes"),
                F.monotonically_increasing_id().alias("copy"),
            )
        )
    numbered_df = with_row_number(
        hashed_df, ["conv_id"], ["turn", "tie", "copy"], "depth"
    )
    return checkpoint(numbered_df.select("conv_id", "depth", "digest", "n_bytes"))


def build_trie(turns_df: DataFrame, conv_ids_df: DataFrame | None = None) -> PrefixTrie:
    """Build the trie from ``number_turns`` output. ``conv_ids_df`` can add empty conversations.

    Each distinct prefix of d turns is a ``node`` of ``depth`` d, whose members are the
    conversations that start with it. The root has depth 0, no text and a null ``parent``. Each node
    has these columns:

    - ``prefix``: a 16-byte hash of its turns. Unlike the node id, it is stable across runs.
    - ``conv_id`` and ``parent_conv_id``: the minimum member id of the node and of its parent. The
      node's text is that member's turn at this depth.
    - ``n_convs``, ``n_children`` and ``n_leaves``: the number of members, children, and leaves in
      its subtree, including the node itself.
    - ``saved_bytes``: each node's UTF-8 byte length times ``n_convs - 1``, summed over the subtree.

    With no conversations, the trie is empty and has no root.
    """
    with loop_steps(turns_df.sparkSession) as checkpoint_step:
        prefix_hashes_df = _compute_prefix_hashes(turns_df, checkpoint_step)
        end_candidates_df = (
            prefix_hashes_df
            if conv_ids_df is None
            else prefix_hashes_df.unionByName(_build_root_rows(conv_ids_df))
        )
        last_prefix = _concat_hash_halves(
            *(F.max_by(half, "depth") for half in _HASH_HALVES)
        )
        ends_df = checkpoint(
            end_candidates_df.groupBy("conv_id").agg(last_prefix.alias("prefix"))
        )

        prefixes_df = checkpoint_step(
            _get_distinct_prefixes(
                prefix_hashes_df.unionByName(_build_root_rows(ends_df))
            )
        )
        parents_df = prefixes_df.selectExpr(
            "prefix AS parent_prefix", "node AS parent", "conv_id AS parent_conv_id"
        )
        child_counts_df = (
            prefixes_df.groupBy("parent_prefix").count().toDF("prefix", "n_children")
        )
        with_parents_df = salted_lookup(
            prefixes_df, parents_df, ["parent_prefix"], ["node"]
        ).drop("parent_prefix")
        nodes_df = checkpoint(
            with_parents_df.join(child_counts_df, "prefix", "left").fillna(
                {"n_children": 0}
            )
        )
    node_metrics = {
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_bytes": (F.col("n_convs") - 1) * F.col("n_bytes"),
    }
    totals_df = subtree_totals(nodes_df.withColumns(node_metrics), list(node_metrics))
    return PrefixTrie(nodes_df.join(totals_df, "node"), ends_df)


def add_node_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256``, a digest of the conversations that end at each node.

    The hash input is their decimal ids, sorted ascending and comma-separated, or the empty string
    if there are none. SHA-256 is sequential, so runs of at most 16,384 ids are concatenated in
    parallel and then streamed through the hash in order. No task holds a node's full id list in
    memory.
    """
    sorted_ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    digests_df = (
        trie.ends.groupBy(
            "prefix", F.shiftright("conv_id", _IDS_PER_RUN_BITS).alias("run")
        )
        .agg(F.array_join(sorted_ids, ",").cast("binary").alias("ids"))
        .repartition("prefix")
        .sortWithinPartitions("prefix", "run")
        .mapInArrow(_compute_run_digests, "prefix binary, ends_sha256 string")
    )
    return trie.nodes.join(digests_df, "prefix", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _compute_prefix_hashes(
    turns_df: DataFrame, checkpoint_step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute each turn's hash (``step_high``, ``step_low``) and prefix hash (``high``, ``low``).

    A cumulative XOR is computed within each block of a conversation. The last turn of a full block
    then holds the hash of that whole block, so only those rows are needed to compute the carry into
    later blocks.
    """
    depth = F.col("depth").cast("long")
    turn_hashes_df = turns_df.select(
        "conv_id",
        depth,
        "n_bytes",
        F.expr(f"(depth - 1) div {_TURNS_PER_BLOCK}").alias("block"),
        *(
            F.xxhash64(F.lit(half), depth, "digest").alias(f"step_{half}")
            for half in _HASH_HALVES
        ),
    )

    def cumulative_xor(column: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("depth")
        return F.bit_xor(column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    block_hashes_df = checkpoint_step(
        turn_hashes_df.withColumns(
            {h: cumulative_xor(f"step_{h}", "conv_id", "block") for h in _HASH_HALVES}
        )
    )
    block_ends_df = block_hashes_df.filter(
        (depth >= _TURNS_PER_BLOCK) & (depth % _TURNS_PER_BLOCK == 0)
    )
    carries_df = block_ends_df.select(
        "conv_id",
        (F.col("block") + 1).alias("block"),
        F.struct(
            *(cumulative_xor(half, "conv_id").alias(half) for half in _HASH_HALVES)
        ).alias("carry"),
    )
    prefix_hash_exprs = {
        half: F.col(half).bitwiseXOR(F.zeroifnull(f"carry.{half}"))
        for half in _HASH_HALVES
    }
    with_carry_df = block_hashes_df.join(
        checkpoint_step(carries_df), ["conv_id", "block"], "left"
    )
    return with_carry_df.withColumns(prefix_hash_exprs).drop("block", "carry")


def _build_root_rows(conversations_df: DataFrame) -> DataFrame:
    """Build a depth-0 row in the ``_compute_prefix_hashes`` schema per non-null ``conv_id`` row."""
    zero_cols = (
        "depth",
        "n_bytes",
        *_HASH_HALVES,
        *(f"step_{half}" for half in _HASH_HALVES),
    )
    conv_ids_df = conversations_df.select(F.col("conv_id").cast("long")).dropna()
    return conv_ids_df.withColumns(dict.fromkeys(zero_cols, F.lit(0)))


def _get_distinct_prefixes(prefix_hashes_df: DataFrame) -> DataFrame:
    """Return one row per distinct prefix. ``node`` ids are stable only once materialized."""
    parent_prefix = _concat_hash_halves(
        *(F.col(half).bitwiseXOR(F.col(f"step_{half}")) for half in _HASH_HALVES)
    )
    prefix_counts_df = prefix_hashes_df.groupBy(
        *(name for name in prefix_hashes_df.columns if name != "conv_id")
    ).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    return prefix_counts_df.select(
        F.monotonically_increasing_id().alias("node"),
        _concat_hash_halves(*map(F.col, _HASH_HALVES)).alias("prefix"),
        F.when(F.col("depth") > 0, parent_prefix).alias("parent_prefix"),
        "depth",
        "n_bytes",
        "conv_id",
        "n_convs",
    )


def _concat_hash_halves(*halves: Column) -> Column:
    return F.concat(*(F.unhex(F.lpad(F.hex(half), 16, "0")) for half in halves))


def _compute_run_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_runs(runs: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(runs)[1])
        for _, ids in runs:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    runs = (
        run
        for b in batches
        for run in zip(b["prefix"].to_pylist(), b["ids"].to_pylist())
    )
    digests = (
        (prefix, hash_runs(prefix_runs))
        for prefix, prefix_runs in groupby(runs, itemgetter(0))
    )
    for output_rows in batched(digests, 10_000):
        yield pa.record_batch(list(zip(*output_rows)), schema=_DIGEST_SCHEMA)
