"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Two fingerprints of 64 bits that differ in at most three have a half in which
they differ in at most one.  So every fingerprint is entered in a table under
each of its halves, and looked up under each half and all its neighbours at
one bit; what is found there is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.components import components
from storelens.llm.tables import documents, join_small, stored

SHINGLE, MOST_BITS, SEED = 3, 3, 42
#: Shingles whose bits are counted at a time.
STEP = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's word
    shingles.  Words are parted by ASCII white space, A-Z lower-cased; a text
    of fewer words is one shingle, one without words has fingerprint 0."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(shingle, len(words)) - 1:] - 1
    first = (ends - np.diff(ends, prepend=0))[:len(last)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), STEP):
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in
                           zip(first[at:at + STEP].tolist(), last[at:at + STEP].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(last), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, print`` (a signed long) for each of ``docs(doc_id, text)``."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(take, "doc_id long, print long")


def link_run(prints: np.ndarray, member: np.ndarray, most_bits: int = MOST_BITS) -> Iterator[tuple[int, int]]:
    """Links that join whatever belongs together in one table entry: a spanning
    tree for each component, never all pairs."""
    waiting = np.arange(len(prints))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        for node in reached:  # grows as it is walked
            near = np.bitwise_count(prints[waiting] ^ prints[node]) <= most_bits
            # Two look-ups of the same entry were not compared by this table.
            near &= member[waiting] | member[node]
            for other in waiting[near]:
                yield int(prints[node]), int(prints[other])
            reached.extend(waiting[near])
            waiting = waiting[~near]
            if not len(waiting):
                break


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``print`` that differ in at
    most ``most_bits`` (up to 3) bits, enough to connect all that are
    connected."""
    low = F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("print", 32)
    # Of two neighbours, the one with the bit set looks the other up.
    looks = lambda half: F.filter(F.transform(
        F.sequence(F.lit(0), F.lit(31)), lambda i: F.when(
            F.call_function("getbit", half, i) == 1,
            half.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))), lambda x: x.isNotNull())
    entries = [prints.select(F.lit(side).alias("side"), half.alias("key"), "print", F.lit(True).alias("member"))
               .union(prints.select(F.lit(side), F.explode(looks(half)), "print", F.lit(False)))
               for side, half in enumerate((low, high))]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries arrive sorted; one that spans batches is carried over."""
        rest = [np.empty(0, t) for t in (np.int64, np.int64, np.uint64, bool)]

        def found(columns: list[np.ndarray], last: bool) -> pa.RecordBatch:
            side, key, prints, member = columns
            ends = np.flatnonzero((side[1:] != side[:-1]) | (key[1:] != key[:-1])) + 1
            starts = np.concatenate(([0], ends))
            stops = np.append(ends, len(key))
            if not last:
                rest[:] = [c[starts[-1]:] for c in columns]
                starts, stops = starts[:-1], stops[:-1]
            several = stops - starts > 1
            pairs = [p for a, b in zip(starts[several], stops[several]) if member[a:b].any()
                     for p in link_run(prints[a:b], member[a:b], most_bits)]
            links = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
                new[2] = new[2].view(np.uint64)
                yield found([np.concatenate(pair) for pair in zip(rest, new)], False)
        if len(rest[0]):
            yield found(list(rest), True)

    return (entries[0].union(entries[1]).repartition("side", "key").sortWithinPartitions("side", "key")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each of ``docs(doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits; a component has the smallest doc_id that such links reach.  Texts
    without words have fingerprint 0 and are linked like any other.  Equal
    fingerprints are one node, so copies cost nothing.
    """
    prints = stored(fingerprints(docs, shingle), "simhash")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash")
    links = near_links(nodes.select("print"), most_bits)
    first = lambda side: nodes.select(F.col("print").alias(side), F.col("first").alias(f"{side}_first"))
    linked = (links.join(first("a"), "a").join(first("b"), "b")
              .select(F.col("a_first").alias("a"), F.col("b_first").alias("b")))
    roots = components(linked).select(F.col("node").alias("first"), "root")
    classes = join_small(nodes, roots, ["first"], "left").select(
        "print", F.coalesce("root", "first").alias("component_id"))
    return join_small(prints, classes, ["print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(documents(spark, folder))
