"""Cut a corpus into contiguous shards whose largest is as small as possible.

Documents are ordered by a hash of their text, so equal texts stand together
and form one group that is never split.  The smallest shard capacity is found
by binary search: a capacity will do if filling shard after shard with whole
groups needs no more shards than there are.

The corpus enters this search as a fixed number of bins of the hash range.
Bins that can be cut anywhere give the least capacity that is possible, whole
bins one that is sure.  Only the bins in which the cuts for these two fall are
split, by further bits of the hash, until both agree.  So the search is exact,
and the rows that a round gathers depend on the number of shards alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import documents, stored
from storelens.operators.ranking import global_row_index

#: Bits of the hash that number the first bins, and bits by which a bin is split.
BIN_BITS, SPLIT_BITS = 16, 8


def _fill(ends: np.ndarray, capacity: int, shards: int, start: int = 0) -> list[int]:
    """Item index after each of ``shards`` greedily filled shards."""
    cuts = []
    for _ in range(shards):
        before = ends[start - 1] if start else 0
        start = int(np.searchsorted(ends, before + capacity, side="right"))
        cuts.append(start)
    return cuts


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity that lets ``shards`` shards hold all items in order."""
    if not len(sizes):
        return 0
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def _loose_fill(ends: np.ndarray, whole: np.ndarray, capacity: int, shards: int, at: int = 0) -> tuple[bool, set[int]]:
    """Fill ``shards`` shards from byte ``at`` on, as if items that are not
    ``whole`` could be cut anywhere: whether all fits, and the items cut."""
    cut = set()
    for _ in range(shards):
        at += capacity
        item = int(np.searchsorted(ends, at, side="right"))
        if item == len(ends):
            return True, cut
        begin = int(ends[item - 1]) if item else 0
        if whole[item]:
            at = begin
        elif begin < at:
            cut.add(item)
    return False, cut


def _least_possible(ends: np.ndarray, whole: np.ndarray, largest: int, shards: int, high: int) -> int:
    """The least capacity, up to ``high``, that any cuts inside items could allow."""
    low = max(largest, -(-int(ends[-1]) // shards))
    while low < high:
        middle = (low + high) // 2
        if _loose_fill(ends, whole, middle, shards)[0]:
            high = middle
        else:
            low = middle + 1
    return low


def _cuts(sizes: np.ndarray, whole: np.ndarray, shards: int, capacity: int) -> tuple[list[int], set[int]]:
    """:func:`cut_positions`, and the items that must be split to be sure of them."""
    ends, start, cuts, unsure = np.cumsum(sizes), 0, [], set()
    for rest in range(shards - 1, -1, -1):
        full = _fill(ends, capacity, 1, start)[0]
        before = int(ends[start - 1]) if start else 0
        fair = before + (int(ends[-1]) - before) / (rest + 1) if len(ends) else 0
        fair_item = int(np.searchsorted(ends, fair))
        even = min(full, fair_item + 1)
        fits = not rest or _fill(ends, capacity, rest, even)[-1] == len(sizes)
        if rest and start < len(ends):
            unsure |= _loose_fill(ends, whole, capacity, 1, before)[1]
            if fair_item < len(ends) and fair < ends[fair_item] and not whole[fair_item]:
                unsure.add(fair_item)
            if not fits:
                possible, cut = _loose_fill(ends, whole, capacity, rest, int(ends[even - 1]) if even else 0)
                unsure |= cut if possible else set()
        start = even if fits and rest else full
        cuts.append(start)
    return cuts, unsure


def cut_positions(sizes: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Item index after each shard.  No shard exceeds ``capacity``; within
    that, each takes its part of what is left, so none stays empty for
    another's sake."""
    return _cuts(sizes, np.ones(len(sizes), bool), shards, capacity)[0]


def _bins(groups: DataFrame, bits: int, numbers: list[int] | None = None) -> list[tuple]:
    """``(last group, bytes, rows, is one group, largest group, bits, number)``
    of each bin that the first ``bits`` of the hash number; of those only that
    lie in the bins ``numbers`` of ``SPLIT_BITS`` fewer bits, if given."""
    if numbers is not None:
        groups = groups.where(F.shiftright("group", 64 - bits + SPLIT_BITS).isin(numbers))
    found = (groups.groupBy(F.shiftright("group", 64 - bits).alias("bin"))
             .agg(F.max("group").alias("last"), F.sum("size").alias("size"), F.sum("n").alias("n"),
                  F.count(F.lit(1)).alias("groups"), F.max("size").alias("largest")).collect())
    return [(b["last"], b["size"], b["n"], b["groups"] == 1, b["largest"], bits, b["bin"]) for b in found]


def _search(groups: DataFrame, shards: int) -> tuple[list[tuple], list[int]]:
    """Bins, split where needed, and the bin index after each shard."""
    items = sorted(_bins(groups, BIN_BITS))
    while items:
        sizes, whole = np.array([i[1] for i in items], np.int64), np.array([i[3] for i in items])
        ends, sure = np.cumsum(sizes), smallest_capacity(sizes, shards)
        least = _least_possible(ends, whole, max(i[4] for i in items), shards, sure)
        if least < sure:
            cuts, split = [], _loose_fill(ends, whole, least, shards)[1] | _loose_fill(ends, whole, sure, shards)[1]
        else:
            cuts, split = _cuts(sizes, whole, shards, sure)
        if not split:
            return items, cuts
        numbers: dict[int, list[int]] = {}
        for i in split:
            numbers.setdefault(items[i][5], []).append(items[i][6])
        items = sorted([item for i, item in enumerate(items) if i not in split]
                       + [b for bits, mine in numbers.items() for b in _bins(groups, bits + SPLIT_BITS, mine)])
    return [], [0] * shards


def shard_by_size(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal ``docs(doc_id, text)`` into shards of nearly equal bytes.

    A document counts its UTF-8 bytes and one for its end; null texts count as
    empty.  Returns ``doc_id, size, text_crc32, shard`` and ``slot``, the
    place in the shard, from 0 without gaps.  Equal texts share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")), "sharding")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    items, cuts = _search(groups, shards)
    rows_before = np.concatenate(([0], np.cumsum([i[2] for i in items]))).astype(int).tolist()
    starts = [0, *(rows_before[c] for c in cuts[:-1])]
    limits = [items[c - 1][0] if c else -2**63 for c in cuts[:-1]]
    shard = sum((F.when(F.col("group") > limit, 1).otherwise(0) for limit in limits), F.lit(0))
    return (global_row_index(rows, [F.col("group"), F.col("doc_id")], "row", "rows")
            .withColumn("shard", shard.cast("int"))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("row") - F.element_at(F.array(*map(F.lit, starts)), F.col("shard") + 1))
                    .cast("long").alias("slot")))


def run_even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_by_size(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
