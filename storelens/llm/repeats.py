"""Remove passages that an earlier document already has, byte for byte.

A passage is repeated if ``LENGTH`` bytes of it also start in a document with
a smaller id.  To find all of them without comparing documents pair by pair,
every string of that length has an anchor: the least hash among the 20-byte
strings in it.  Equal strings have equal anchors, so only stretches of text
whose anchor occurs in several documents are looked at again.  Equal stretches
are counted once with their first document; the different stretches of one
anchor, if they have more than it in common, go into a run-length index, which
knows each string's first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.run_index import RunIndex
from storelens.llm.tables import documents, join_small, stored
from storelens.llm.words import slices, text_bytes

LENGTH, ANCHOR, STEP = 50, 20, 6
#: Anchors that one task compares; stretches in one index, and those of one
#: anchor in it: the stretches of a very common anchor are spread over several.
BUCKET_ANCHORS, INDEX_STRETCHES, CROWD = 1_000_000, 10_000, 2000
CHUNK_BYTES = 1 << 20
#: Where rows without a doc_id stand: after all others.
LAST = 2**63 - 1

_BYTES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)

CHUNK_SCHEMA = "chunk long, doc_ids array<bigint>, bounds array<bigint>, raw binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of each ``ANCHOR``-byte string of ``raw``."""
    power, hashes, span = _BASE, _BYTES[raw], 1
    four = None
    while span < 16:
        hashes = hashes[:-span] * power + hashes[span:]
        span, power = 2 * span, power ** 2
        if span == 4:
            four, four_power = hashes, power
    hashes = hashes[:-4] * four_power + four[16:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _BASE
    hashes ^= hashes >> np.uint64(29)
    return hashes


def window_anchors(raw: np.ndarray) -> np.ndarray:
    """The anchor of each ``LENGTH``-byte string of ``raw``."""
    if len(raw) < LENGTH:
        return np.empty(0, np.uint64)
    hashes = _hashes(raw)
    span, reach = 1, LENGTH - ANCHOR + 1
    while span < reach:
        step = min(span, reach - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def anchor_runs(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(anchor, text, first, last)`` for each run of strings with one anchor
    in one text; ``last`` is the end of the last string."""
    anchors = window_anchors(raw)
    change = np.ones(len(anchors), bool)
    change[1:] = anchors[1:] != anchors[:-1]
    # A text's last string starts ``LENGTH`` before its end.
    for edge in (bounds[:-1], (bounds[1:] - LENGTH + 1)[np.diff(bounds) >= LENGTH]):
        change[edge[edge < len(anchors)]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(anchors)) + LENGTH - 1
    text = np.searchsorted(bounds, first, side="right") - 1
    whole = last <= bounds[text + 1]
    first, last, text = first[whole], last[whole], text[whole]
    # Least hashes are small numbers; a product spreads them over all buckets.
    return anchors[first] * _BASE, text, first, last


def may_share(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(late, met)``: which stretches can have a string that a smaller document
    has too, and which can share one with another document at all.

    Most stretches share little more than their anchor.  A string of ``LENGTH``
    holds the anchor and, whatever its place in it, one of a few strings that are
    ``STEP`` bytes shorter and begin a multiple of ``STEP`` before the anchor.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    late, met = np.zeros((2, len(texts)), bool)
    if not len(texts):
        return late, met
    hashes = _hashes(np.frombuffer(b"".join(texts), np.uint8))
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(hashes)]
    hashes_inside = np.where(np.arange(len(hashes)) + ANCHOR <= ends[owner], hashes, np.uint64(2**64 - 1))
    anchors = np.flatnonzero(hashes_inside == np.minimum.reduceat(hashes_inside, starts)[owner])

    before = np.arange(0, LENGTH - ANCHOR, STEP)
    text, at, size = np.tile(owner[anchors], len(before)), (anchors - before[:, None]).ravel(), LENGTH - STEP
    whole = (at >= starts[text]) & (at + size <= ends[text])
    text, at = text[whole], at[whole]
    # Three hashes cover such a string.
    keys = (hashes[at] * _BASE + hashes[at + (size - ANCHOR) // 2]) * _BASE + hashes[at + size - ANCHOR]
    order = np.argsort(keys)
    keys, text = keys[order], text[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if len(heads):
        places, counts = docs[text], np.diff(heads, append=len(keys))
        least, most = (np.repeat(f.reduceat(places, heads), counts) for f in (np.minimum, np.maximum))
        late[text[places > least]] = True
        met[text[most > least]] = True
    return late, met


def _place() -> Column:
    return F.coalesce(F.col("doc_id"), F.lit(LAST))


def _with_types(schema: str, docs: DataFrame, carry: tuple[str, ...], kind: str) -> str:
    """``schema`` and the columns ``carry`` of ``docs``."""
    types = dict(docs.dtypes)
    return ", ".join([schema, *(f"`{c}` {kind % types[c]}" for c in carry)])


def _chunks(docs: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Texts of about 1 MB on end per row, with lists of their other columns;
    ``raw`` is zstd-compressed, as it is shuffled several times."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch, "text", CHUNK_BYTES):
                raw, bounds = text_bytes(rows.column("text"))
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([number], pa.int64()),
                    "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "bounds": pa.array([bounds], pa.list_(pa.int64())), "raw": pa.array([zstandard.compress(raw.tobytes())])}
                    | {c: pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(c)) for c in carry})
                number += 1

    return stored(docs.select("doc_id", "text", *carry).mapInArrow(
        gather, _with_types(CHUNK_SCHEMA, docs, carry, "array<%s>")), "repeats")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """One row at a time: together they can be large."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(zstandard.decompress(row["raw"]), np.uint8), np.array(row["bounds"], np.int64)


def _shared_anchors(chunks: DataFrame) -> DataFrame:
    """``chunk, anchors``: the anchors of each chunk that several documents have.

    The upper half of an anchor says which bucket it is in, so only the lower
    half is sent.  A few anchors pass that only seem shared, which later steps
    find to have no partner.
    """
    size = chunks.agg(F.sum(F.element_at("bounds", -1))).first()[0] or 0
    buckets = 1 + size // (BUCKET_ANCHORS * 16)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                anchors, text, _, _ = anchor_runs(*_of(row))
                order = np.lexsort((text, anchors))
                anchors, text = anchors[order], text[order]
                same = anchors[1:] == anchors[:-1]
                fresh = np.flatnonzero(np.concatenate(([True], ~same))[:len(anchors)])
                several = np.zeros(len(anchors), bool)
                several[1:] = same & (text[1:] != text[:-1])
                keys = anchors[fresh]
                many = np.logical_or.reduceat(several, fresh) if len(fresh) else several
                held, cuts = np.unique((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)
                cuts = [*cuts, len(keys)]
                yield pa.RecordBatch.from_pydict({
                    "bucket": held.astype(np.int64), "chunk": np.full(len(held), row["chunk"], np.int64),
                    "anchors": pa.array([keys[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    "many": pa.array([many[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(a.as_py(), np.uint32) for a in table["anchors"]]
        keys, many = np.concatenate(parts), np.frombuffer(b"".join(table["many"].to_pylist()), bool)
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        shared = many.copy()
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        ends = np.cumsum([0, *map(len, parts)])
        return pa.table({"chunk": table["chunk"], "anchors": pa.array(
            [p[shared[a:b]].tobytes() for p, a, b in zip(parts, ends, ends[1:])], pa.binary())})

    return (chunks.mapInArrow(deal, "bucket long, chunk long, anchors binary, many binary")
            .groupBy("bucket").applyInArrow(compare, "chunk long, anchors binary"))


def _stretches(chunks: DataFrame) -> DataFrame:
    """``chunk, anchor, name, doc_id, span``: every stretch of text whose anchor
    several documents have.

    There can be one for every few bytes of text, so the rows are narrow: the
    text stays in its chunk, ``name`` is its hash, and ``span`` holds its start
    in the chunk (upper half) and its size.
    """
    def cut(key: tuple, texts: pa.Table, shared: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        known = np.sort(np.frombuffer(b"".join(shared["anchors"].to_pylist()), np.uint32))
        raw, bounds = _of(row)
        anchors, text, first, last = anchor_runs(raw, bounds)
        raw = raw.tobytes()
        if len(known):
            halves = anchors.astype(np.uint32)
            at = np.minimum(np.searchsorted(known, halves), len(known) - 1)
            mine = np.flatnonzero(known[at] == halves)
        else:
            mine = np.empty(0, np.int64)
        return pa.table({
            "chunk": pa.array(np.full(len(mine), row["chunk"], np.int64)), "anchor": anchors[mine].view(np.int64),
            "doc_id": np.array([LAST if i is None else i for i in row["doc_ids"]], np.int64)[text[mine]],
            "span": first[mine].astype(np.int64) << 32 | (last - first)[mine],
            "stretch": pa.array([raw[a:b] for a, b in zip(first[mine].tolist(), last[mine].tolist())], pa.binary())})

    cuts = chunks.groupBy("chunk").cogroup(_shared_anchors(chunks).groupBy("chunk")).applyInArrow(
        cut, "chunk long, anchor long, doc_id long, span long, stretch binary")
    return stored(cuts.select("chunk", "anchor", F.xxhash64("stretch").alias("name"), "doc_id", "span"), "repeats")


def _strings(packed: bytes) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(LENGTH), len(packed) // LENGTH, [None, pa.py_buffer(packed)])


def _least(strings: pa.Array, docs: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``(distinct strings, each one's smallest document, each row's string)``."""
    encoded = strings.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    least = np.full(len(encoded.dictionary), LAST)
    np.minimum.at(least, codes, docs)
    return encoded.dictionary, least, codes


def _elsewhere(spread: DataFrame) -> DataFrame:
    """``block, strings, firsts``: strings of each block of ``spread`` of which
    another block has an earlier document, on end, and that document.

    Blocks send each of their strings once, many to a row.
    """
    parts = 1 + spread.count() // 50_000

    def deal(table: pa.Table) -> pa.Table:
        raw = np.frombuffer(b"".join(table["stretch"].to_pylist()), np.uint8)
        sizes = pc.binary_length(table["stretch"]).to_numpy()
        counts = sizes - LENGTH + 1
        at = np.arange(counts.sum()) + np.repeat((np.cumsum(sizes) - sizes) - (np.cumsum(counts) - counts), counts)
        windows = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)[at]
        strings, least, _ = _least(_strings(windows.tobytes()), np.repeat(table["first"].to_numpy(), counts))
        rows = np.frombuffer(b"".join(strings.to_pylist()), np.uint8).reshape(-1, LENGTH)
        part = (rows.view("<u2").astype(np.uint64) @ _BYTES[:LENGTH // 2] >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        held, starts = np.unique(part[order], return_index=True)
        cuts = np.split(order, starts[1:])
        return pa.table({"part": held.astype(np.int64), "block": np.full(len(held), table["block"][0].as_py()),
                         "strings": pa.array([zstandard.compress(rows[c].tobytes()) for c in cuts], pa.binary()),
                         "firsts": pa.array([least[c].tobytes() for c in cuts], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        packed = [zstandard.decompress(s.as_py()) for s in table["strings"]]
        firsts = np.frombuffer(b"".join(table["firsts"].to_pylist()), np.int64)
        strings, least, codes = _least(_strings(b"".join(packed)), firsts)
        ends = np.cumsum([len(p) // LENGTH for p in packed])[:-1]
        late = [np.flatnonzero(x) for x in np.split(least[codes] < firsts, ends)]
        return pa.table({
            "block": table["block"],
            "strings": pa.array([np.frombuffer(p, np.uint8).reshape(-1, LENGTH)[i].tobytes() for p, i in zip(packed, late)], pa.binary()),
            "firsts": pa.array([least[c[i]].tobytes() for c, i in zip(np.split(codes, ends), late)], pa.binary())})

    schema = "block long, strings binary, firsts binary"
    return (spread.groupBy("block").applyInArrow(deal, f"part long, {schema}")
            .groupBy("part").applyInArrow(compare, schema).where("length(strings) > 0"))


def _repeated_in_first(chunks: DataFrame, classes: DataFrame) -> DataFrame:
    """``anchor, name, parts``: where a stretch has strings that an earlier
    document has in another stretch."""
    counts = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    wanted = classes.join(counts, "anchor").select("anchor", "name", "first", "n", "span", "chunk")

    def read(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        raw = _of(texts.to_pylist()[0])[0].tobytes()
        spans = wanted["span"].to_numpy()
        at = (spans >> 32).tolist()
        return wanted.select(["anchor", "name", "first", "n"]).append_column("stretch", pa.array(
            [raw[a:a + n] for a, n in zip(at, (spans & 0xFFFFFFFF).tolist())], pa.binary()))

    # The text of one copy of each.
    several = stored(chunks.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(
        read, "anchor long, name long, first long, n long, stretch binary"), "repeats")
    blocks = 1 + several.count() // INDEX_STRETCHES
    share = F.pmod("name", F.ceil(F.col("n") / CROWD))
    several = several.withColumn("block", F.pmod(F.xxhash64("anchor", share), F.lit(blocks)))

    def search(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        others = b"".join(elsewhere["strings"].to_pylist())
        texts = table["stretch"].to_pylist() + [others[i:i + LENGTH] for i in range(0, len(others), LENGTH)]
        docs = np.concatenate([table["first"].to_numpy(), np.frombuffer(b"".join(elsewhere["firsts"].to_pylist()), np.int64)])
        late, met = may_share(texts, docs)
        late[table.num_rows:] = False
        asked = np.flatnonzero(late)
        held = np.append(asked, np.flatnonzero(met & ~late))
        text, start = RunIndex([texts[i] for i in held], docs[held], LENGTH).repeated(len(asked))
        # Strings that start side by side make one part.
        fresh = np.append(True, (np.diff(text) != 0) | (np.diff(start) != 1))[:len(text)]
        last = np.append(fresh[1:], True)[:len(text)]
        owner, heads = np.unique(text[fresh], return_index=True)
        parts = pa.StructArray.from_arrays([pa.array(start[fresh]), pa.array(start[last] + LENGTH)], ["a", "b"])
        return table.select(["anchor", "name"]).take(pa.array(asked[owner])).append_column(
            "parts", pa.ListArray.from_arrays(pa.array(np.append(heads, len(parts)), pa.int32()), parts))

    elsewhere = _elsewhere(several.where(F.col("n") > CROWD))
    return several.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(
        search, "anchor long, name long, parts array<struct<a: bigint, b: bigint>>")


def remove_repeats(docs: DataFrame, whole_characters: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for ``docs(doc_id, text)``.

    ``kept`` holds the bytes that no earlier document has in a string of
    ``LENGTH``.  That can split a character of several bytes, unless
    ``whole_characters`` keeps those that are not repeated whole.  Overlapping
    strings form one span.  Null texts are empty.  Every row gives one row, with
    its columns ``carry``.  Of rows with equal doc_id none is earlier than
    another; rows without one come after all others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *carry)
    # Copies of a whole text are settled by its first document.
    names = stored(docs.select("doc_id", F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"),
                               *carry), "repeats")
    firsts = names.groupBy("digest").agg(F.min(_place()).alias("first"))
    copies = stored(join_small(names, firsts, ["digest"]).where((_place() > F.col("first")) & (F.col("n_bytes") >= LENGTH))
                    .drop("first"), "repeats")
    # Rows can share a doc_id and differ in text, so both tell a copy.
    chunks = _chunks(join_small(docs.withColumns({"place": _place(), "digest": F.md5("text")}),
                                copies.select(_place().alias("place"), "digest").distinct(),
                                ["place", "digest"], "left_anti"), carry)
    stretches = _stretches(chunks.drop(*carry))
    classes = stored(stretches.groupBy("anchor", "name").agg(F.min(F.struct("doc_id", "chunk", "span")).alias("least"))
                     .select("anchor", "name", F.col("least.doc_id").alias("first"), "least.chunk", "least.span"), "repeats")
    inner = _repeated_in_first(chunks.drop(*carry), classes)
    spans = (join_small(stretches, classes.select("anchor", "name", "first"), ["anchor", "name"])
             .join(inner, ["anchor", "name"], "left"))
    at, size = F.shiftright("span", 32), F.col("span").bitwiseAND(F.lit(0xFFFFFFFF))
    found = F.when(F.col("doc_id") > F.col("first"), F.array(F.struct(at.alias("a"), (at + size).alias("b")))) \
        .otherwise(F.transform("parts", lambda part: F.struct((at + part.a).alias("a"), (at + part.b).alias("b"))))
    # Fewer spans than a chunk has bytes.
    by_chunk = (spans.select("chunk", F.explode(found).alias("span")).groupBy("chunk")
                .agg(F.collect_list("span.a").alias("a"), F.collect_list("span.b").alias("b")))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                raw, bounds = _of(row)
                depth = np.zeros(len(raw) + 1, np.int64)
                np.add.at(depth, np.array(row["a"] or [], np.int64), 1)
                np.add.at(depth, np.array(row["b"] or [], np.int64), -1)
                gone = np.cumsum(depth)[:-1] > 0
                if whole_characters and len(raw):
                    letters = np.flatnonzero((raw & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, letters), np.diff(np.append(letters, len(raw))))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[bounds[:-1][bounds[:-1] < len(raw)]] = gone[bounds[:-1][bounds[:-1] < len(raw)]]
                sums = [np.concatenate(([0], np.cumsum(x)))[bounds] for x in (gone, begins)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_bytes": np.diff(bounds),
                    "n_removed": np.diff(sums[0]), "n_spans": np.diff(sums[1]),
                    "kept": pa.array([raw[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())}
                    | {c: pa.array(row[c], batch.schema.field(c).type.value_type) for c in carry})

    cut = chunks.join(by_chunk, "chunk", "left").mapInArrow(assemble, _with_types(RESULT_SCHEMA, docs, carry, "%s"))
    return cut.unionByName(copies.select("doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"),
                                         F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"), *carry))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one has, and a digest of the rest."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
