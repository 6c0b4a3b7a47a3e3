"""Share what conversations begin with: a trie of their first turns.

A node stands for one sequence of first turns, its members are the
conversations that begin with it.  Conversations are split by id into shards of
at most ``WIDTH``.  In a shard each (position, turn) has a bitmap of the
conversations that hold it there.  A depth-first walk meets a node's bitmap with
those of the next position: each result is a child, its number of bits the
child's members, and members without a next turn end there.  A shard's turns are
read by position in blocks, so that a huge conversation fits in memory too.
Nodes of all shards are then joined by a digest of their turns.

Null roles and texts count as empty.  Turns of equal number (or of none, which
come first) are taken by their digests; repeated rows are turns of their own.
Other columns are ignored, whatever their names.  Without any conversation
there is no node; with one there is at least the root.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import stored

#: Conversation ids per shard, and so bits per bitmap.
WIDTH = 1024
#: Turns of a shard held at once.
BLOCK_TURNS = 200_000
BATCH_ROWS = 10_000

NODES = pa.schema([("shard", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                   ("members", pa.int64()), ("first", pa.int64()), ("chars", pa.int64()), ("ends", pa.string())])
NODES_DDL = ("shard bigint, depth bigint, node binary, parent binary, members bigint, first bigint, "
             "chars bigint, ends string")
SUMS = pa.schema([("node", pa.binary()), ("leaves", pa.int64()), ("saved", pa.int64())])
ENDS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
ROOT = b"\0" * 16


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


class _Shard:
    """Bitmaps of one shard's turns, and the nodes reached so far."""

    def __init__(self, number: int) -> None:
        self.number, self.everyone = number, 0
        self.open: list[tuple[int, bytes, bytes, int, int]] | None = None
        self.clear()

    def clear(self) -> None:
        self.held = 0
        self.members: dict[int, dict[bytes, int]] = defaultdict(dict)
        self.turn_of: dict[int, dict[int, bytes]] = defaultdict(dict)
        self.chars: dict[bytes, int] = {}

    def add(self, position: int, bit: int, digest: bytes | None, chars: int) -> None:
        if position == 0:
            self.everyone |= 1 << bit
            return
        at = self.members[position]
        at[digest] = at.get(digest, 0) | 1 << bit
        self.turn_of[position][bit] = digest
        self.chars[digest] = chars
        self.held += 1

    def walk(self, upto: int | None) -> Iterator[tuple]:
        """Nodes whose next position is at hand, depth first; those at ``upto``
        wait for the next block, and with None all is at hand."""
        todo = [(0, ROOT, b"", self.everyone, 0)] if self.open is None else self.open
        self.open = []
        while todo:
            depth, node, parent, members, chars = todo.pop()
            if depth == upto:
                self.open.append((depth, node, parent, members, chars))
                continue
            left, turns, postings = members, self.turn_of.get(depth + 1, {}), self.members.get(depth + 1, {})
            ends = []
            while left:
                bit = (left & -left).bit_length() - 1
                digest = turns.get(bit)
                if digest is None:
                    ends.append(str(self.number * WIDTH + bit))
                    left &= left - 1
                    continue
                child = members & postings[digest]
                left &= ~child
                todo.append((depth + 1, hashlib.blake2b(node + digest, digest_size=16).digest(), node, child,
                             self.chars[digest]))
            first = self.number * WIDTH + (members & -members).bit_length() - 1
            yield self.number, depth, node, parent, members.bit_count(), first, chars, ",".join(ends) or None


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Nodes of whole shards, from turns by shard and position."""
    shard, last = None, 0
    for number, position, bit, digest, chars in _rows(batches):
        if shard is None or shard.number != number:
            if shard is not None:
                yield from shard.walk(None)
            shard = _Shard(number)
        elif position != last and shard.held >= BLOCK_TURNS:
            yield from shard.walk(last)
            shard.clear()
        last = position
        shard.add(position, bit, digest, chars)
    if shard is not None:
        yield from shard.walk(None)


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Sums over each node's subtree in its shard, from nodes by shard, the
    deepest first.  At most a shard's conversations are open at a time."""
    shard, sums = None, {}
    for number, node, parent, leaves, saved in _rows(batches):
        if number != shard:
            shard, sums = number, {}
        below = sums.pop(node, (0, 0))
        leaves, saved = leaves + below[0], saved + below[1]
        yield node, leaves, saved
        beside = sums.get(parent, (0, 0))
        sums[parent] = leaves + beside[0], saved + beside[1]


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """SHA-256 of each node's comma-joined list, from its parts in order."""
    last, digest = None, None
    for node, ends in _rows(batches):
        if node != last:
            if last is not None:
                yield last, digest.hexdigest()
            last, digest = node, hashlib.sha256(ends.encode())
        else:
            digest.update(b"," + ends.encode())
    if last is not None:
        yield last, digest.hexdigest()


def _shards(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns as (shard, position from 1, bit, digest, chars), and position 0
    once or more for each conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    narrow = turns.select(
        "conv_id", "turn", F.length(text).cast("long").alias("chars"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    placed = narrow.withColumn("position", F.row_number().over(order).cast("long"))
    # The first turn of a conversation also stands for its start.
    placed = placed.select("conv_id", "chars", "digest", F.explode(
        F.when(F.col("position") == 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array("position"))).alias("position"))
    if conversations is not None:
        placed = placed.unionByName(conversations.select(
            "conv_id", F.lit(0).alias("chars"), F.lit(None).cast("binary").alias("digest"), F.lit(0).alias("position")))
    shard = F.floor(F.col("conv_id") / WIDTH)
    return (placed.select(shard.alias("shard"), F.col("position").cast("long"),
                          (F.col("conv_id") - shard * WIDTH).alias("bit"), "digest", F.col("chars").cast("long"))
            .repartition("shard").sortWithinPartitions("shard", "position"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` may name conversations that have no turn.  A node
    is told by ``conv_id``, its smallest member, and ``depth``, its number of
    turns.  ``n_leaves`` and ``saved_tokens`` (code points that need not be read
    again if each node is read once) count its whole subtree."""
    nodes = stored(_shards(turns, conversations).mapInArrow(
        lambda batches: _batches(_shard_nodes(batches), NODES), NODES_DDL), "prefix_trie")
    whole = nodes.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.sum("members").alias("n_convs"),
        F.min("first").alias("conv_id"), F.first("chars").alias("chars"))
    children = whole.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    whole = stored(whole.join(children, "node", "left").fillna(0, ["n_children"]), "prefix_trie")

    # A node's own figures count once: in the shard of its smallest member.
    own = F.col("first") == F.col("conv_id")
    figures = nodes.select("shard", "depth", "node", "parent", "first").join(
        whole.select("node", "conv_id", "n_convs", "n_children", "chars"), "node")
    sums = (figures.select("shard", "depth", "node", "parent",
                           F.when(own & (F.col("n_children") == 0), 1).otherwise(0).cast("long").alias("leaves"),
                           F.when(own, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0).alias("saved"))
            .repartition("shard").sortWithinPartitions("shard", F.desc("depth"))
            .select("shard", "node", "parent", "leaves", "saved")
            .mapInArrow(lambda batches: _batches(_subtree_sums(batches), SUMS), "node binary, leaves bigint, saved bigint")
            .groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    ends = (nodes.where("ends is not null").repartition("node").sortWithinPartitions("node", "shard")
            .select("node", "ends")
            .mapInArrow(lambda batches: _batches(_hashed_ends(batches), ENDS), "node binary, ends_sha256 string"))
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (whole.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
