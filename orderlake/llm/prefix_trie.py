"""The prefix trie of conversations: which turns are shared, and what sharing them would save.

Conversations are dealt out in shards.  A shard has one bitmap per position
and turn, with a bit for each conversation that has this turn there.  Starting
from all conversations, the bitmap of a prefix is intersected with those of the next
position, depth first; what remains is the prefix's children.  The shards'
nodes are then merged by a hash of their prefix.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

BLOCK = 1024  # positions that one task looks at together, so that a very long conversation is split as well
SHARD_ROWS = 1 << 14


def positions(turns: DataFrame) -> DataFrame:
    """``conv_id, position, turn_a, turn_b, size``: turns numbered from 1, their text as 128 bits of hash.

    Rows are numbered inside ranges of a global sort, so no task needs a whole conversation.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    slim = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
                        F.octet_length(text).cast("long").alias("size"))
    ranged = stored(slim.repartitionByRange("conv_id", "turn", "a").withColumn("part", F.spark_partition_id()), "trie-turns")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one conversation goes on from one range into the next, so this has fewer rows than there are ranges.
    carried = (ranged.groupBy("part", "conv_id").count().withColumn("earlier", F.sum("count").over(before))
               .where("earlier > 0").select("part", "conv_id", "earlier"))
    place = F.row_number().over(Window.partitionBy("part", "conv_id").orderBy("turn", "a", "b"))
    return (ranged.withColumn("place", place).join(F.broadcast(carried), ["part", "conv_id"], "left")
            .withColumn("position", F.col("place") + F.coalesce("earlier", F.lit(0)))
            .select("conv_id", "position", F.xxhash64("position", "a").alias("turn_a"), F.xxhash64("b", "position").alias("turn_b"), "size"))


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by block and conversation, in tables of about ``SHARD_ROWS`` that cut no conversation's block."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        for start in range(0, batch.num_rows, SHARD_ROWS):
            held.append(batch.slice(start, SHARD_ROWS))
            rows += held[-1].num_rows
            if rows >= SHARD_ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                cut = begins(table)[-1]
                if cut:
                    yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                rows -= cut
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def begins(shard: pa.Table) -> np.ndarray:
    """The first row of each conversation's block."""
    block, conv = shard["block"].to_numpy(), shard["conv_id"].to_numpy()
    return np.flatnonzero(np.concatenate([[True], (np.diff(block) != 0) | (np.diff(conv) != 0)]))


def bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def wide(shard: pa.Table, high: str, low: str) -> list[int]:
    """Two 64-bit columns as one 128-bit number a row."""
    a, b = (shard[c].to_numpy().view(np.uint64).tolist() for c in (high, low))
    return [x << 64 | y for x, y in zip(a, b)]


def walk(shard: pa.Table) -> tuple[list[tuple[int, int, int, int, int]], np.ndarray]:
    """The shard's nodes as ``(parent's number, parent's key, key, row, bitmap)``, parents first, and each bit's first row.

    A parent in an earlier block has the number -1.  ``row`` is that of the smallest conversation.
    """
    first = begins(shard)
    bit_of = np.repeat(np.arange(len(first)), np.diff(np.append(first, shard.num_rows))).tolist()
    position, turn = shard["position"].to_numpy(), wide(shard, "turn_a", "turn_b")
    postings: dict[int, int] = defaultdict(int)
    for key, bit in zip(turn, bit_of):
        postings[key] |= 1 << bit
    present: dict[int, int] = defaultdict(int)
    for key, at in dict(zip(turn, position.tolist())).items():
        present[at] |= postings[key]

    began: dict[tuple[int, int], int] = defaultdict(int)
    for bit, start in enumerate(zip(position[first].tolist(), wide(shard.take(pa.array(first)), "start_a", "start_b"))):
        began[start] |= 1 << bit
    offset = (first - position[first]).tolist()
    nodes: list[tuple[int, int, int, int, int]] = []
    stack = [(-1, key, at, members) for (at, key), members in began.items()]
    while stack:
        parent, key, at, members = stack.pop()
        left = members & present[at] if at in present else 0
        while left:
            row = offset[(left & -left).bit_length() - 1] + at
            child = left & postings[turn[row]]
            left ^= child
            stack.append((len(nodes), key ^ turn[row], at + 1, child))
            nodes.append((parent, key, key ^ turn[row], row, child))
    return nodes, first


def key_bytes(keys: list[int]) -> pa.Array:
    return pa.array([k.to_bytes(16, "big") for k in keys], pa.binary())


def count_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of each shard its members, the smallest one, and those that end there."""
    for shard in shards(batches):
        nodes, first = walk(shard)
        conv, goes_on = shard["conv_id"].to_numpy(), shard["goes_on"].to_numpy()
        last = np.append(first[1:], shard.num_rows) - 1
        ending: dict[int, int] = defaultdict(int)
        position = shard["position"].to_numpy()
        for bit in np.flatnonzero(~goes_on[last]).tolist():
            ending[int(position[last[bit]])] |= 1 << bit
        rows = np.array([n[3] for n in nodes])
        depths = position[rows]
        ends = [[int(conv[first[b]]) for b in bits(n[4] & ending.get(at, 0))] for n, at in zip(nodes, depths.tolist())]
        yield pa.RecordBatch.from_arrays(
            [key_bytes([n[2] for n in nodes]), key_bytes([n[1] for n in nodes]), pa.array(depths, pa.int64()), pa.array(conv[rows]),
             pa.array([n[4].bit_count() for n in nodes], pa.int64()), shard["size"].combine_chunks().take(pa.array(rows)),
             pa.array(ends, pa.list_(pa.int64()))], names=["node", "parent", "depth", "conv_id", "n_convs", "size", "ends"])


def sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of each shard the sums of ``leaf`` and ``saved`` over its members' rows from there on."""
    for shard in shards(batches):
        nodes, first = walk(shard)
        values = np.stack([shard["leaf"].to_numpy(), shard["saved"].to_numpy()], axis=1)
        position = shard["position"].to_numpy()
        bit_of = np.repeat(np.arange(len(first)), np.diff(np.append(first, shard.num_rows)))
        valued: dict[int, int] = defaultdict(int)
        for row in np.flatnonzero(values.any(axis=1)).tolist():
            valued[int(position[row])] |= 1 << int(bit_of[row])
        sums = np.zeros((len(nodes), 2), np.int64)
        for i in range(len(nodes) - 1, -1, -1):
            parent, _, _, row, members = nodes[i]
            at = int(position[row])
            for b in bits(members & valued.get(at, 0)):
                sums[i] += values[first[b] + at - position[first[b]]]
            if parent >= 0:
                sums[parent] += sums[i]
        yield pa.RecordBatch.from_arrays([key_bytes([n[2] for n in nodes]), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                                         names=["node", "n_leaves", "saved_tokens"])


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's comma-joined ``ends``; rows come sorted by node and first end."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for key, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ends)).encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())],
                                         names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def in_shards(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("block", "conv_id").sortWithinPartitions("block", "conv_id", "position")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id, turn, role, text``), the empty one included.

    * ``conv_id``: the smallest conversation with this prefix, which together with ``depth`` names the node;
    * ``parent_conv_id``: the same of the prefix without its last turn (null for the empty prefix);
    * ``n_convs, n_children, n_leaves``: conversations that start with it, distinct next turns, and prefixes from here on that nothing follows;
    * ``saved_tokens``: bytes of text that need not be processed again if every prefix from here on is processed once;
    * ``ends_sha256``: a digest of the ids, ascending, of the conversations that end here.

    Turns are ordered by ``turn``, nulls first, equal ones by a hash of role and
    text; null roles and texts are empty.  Repeated rows are turns of their own.
    ``conversations`` may name further ids (``conv_id``), which have no turns.
    Ids are whole numbers; rows without one are left out.  Empty tables give an
    empty result.  The ids that end at one node pass through one task as a stream.
    """
    turns = turns.where("conv_id is not null")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    root = ids.distinct().select("conv_id", F.lit(0).alias("position"), F.xxhash64(F.lit(0)).alias("turn_a"),
                                 F.xxhash64(F.lit(1)).alias("turn_b"), F.lit(0).cast("long").alias("size"))
    rows = stored(positions(turns).unionByName(root).withColumn("block", F.floor(F.col("position") / BLOCK)), "trie-rows")

    # Conversations of several blocks: the key that each block starts from, and whether another follows.
    long = rows.where(F.col("position") == BLOCK).select("conv_id")
    order = Window.partitionBy("conv_id").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    joints = stored(rows.join(long, "conv_id", "left_semi").groupBy("conv_id", "block")
                    .agg(F.bit_xor("turn_a").alias("a"), F.bit_xor("turn_b").alias("b"))
                    .select("conv_id", "block", F.bit_xor("a").over(earlier).alias("start_a"), F.bit_xor("b").over(earlier).alias("start_b"),
                            F.lead("block").over(order).isNotNull().alias("goes_on")), "trie-joints")
    rows = (rows.join(joints, ["conv_id", "block"], "left")
            .withColumns({"start_a": F.coalesce("start_a", F.lit(0)), "start_b": F.coalesce("start_b", F.lit(0)),
                          "goes_on": F.coalesce("goes_on", F.lit(False))}))

    found = stored(in_shards(rows).mapInArrow(
        count_members, "node binary, parent binary, depth long, conv_id long, n_convs long, size long, ends array<long>"), "trie-shards")
    merged = stored(found.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                              F.sum("n_convs").alias("n_convs"), F.min("size").alias("size")), "trie-merged")
    children = merged.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(merged.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")

    # A node's own values stand in the row of its smallest member; what later blocks add stands in a block's last row.
    values = nodes.select("conv_id", F.col("depth").alias("position"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                          ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    own = rows.join(values, ["conv_id", "position"], "left").fillna(0, ["leaf", "saved"])
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    added = stored(own.join(long, "conv_id", "left_semi").groupBy("conv_id", "block")
                   .agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"), F.max("position").alias("position"))
                   .select("conv_id", "position", F.sum("leaf").over(later).alias("more_leaf"), F.sum("saved").over(later).alias("more_saved")),
                   "trie-later")
    own = own.join(added, ["conv_id", "position"], "left").withColumns(
        {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaf", "saved")})
    sums = (in_shards(own).mapInArrow(sum_subtrees, "node binary, n_leaves long, saved_tokens long")
            .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    ends = (found.where(F.size("ends") > 0).select("node", "ends", F.col("ends")[0].alias("first")).repartition("node")
            .sortWithinPartitions("node", "first").drop("first").mapInArrow(hash_ends, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
