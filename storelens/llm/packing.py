"""Pack documents into training sequences of a fixed length, source by source.

Every source (web site, book collection, ...) is a queue of tokens.  A window
of ``length`` tokens is filled by deficit round-robin: each source earns
credit by its target share, the source with the most credit is served next,
and what it is owed or has overdrawn carries over to the next window.  The
same deal, on a coarse scale, first gives each group of windows its tokens of
every source, so the credit also carries from group to group and all groups
can then be filled independently.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import documents, join_small, stored
from storelens.llm.token_files import default_tokenizer, with_end
from storelens.llm.words import slices, token_map

LENGTH = 2048
#: Least tokens that a source gets when it is served, so that few documents are cut.
QUANTUM = 512
#: Windows per group, and the most groups: beyond it, groups grow.
GROUP_WINDOWS, MOST_GROUPS = 4096, 65536

TOKEN_SCHEMA = "part int, source string, doc_id long, queue_at long, n_tokens long, ids binary"
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long, source string")


def deal(supply: list[int], window: int, quantum: int,
         targets: list[float] | None = None) -> Iterator[list[tuple[int, int]]]:
    """Fill windows from queues that hold ``supply`` tokens each until all are
    empty; yields each window's (source, tokens) in order.

    ``targets`` are the sources' shares of a window (by default those of the
    supply).  When a queue runs dry, the others take over its room.
    """
    share = [t / (sum(targets) or 1) for t in targets] if targets else \
        [s / max(1, sum(supply)) for s in supply]
    left, credit = list(supply), [0.0] * len(supply)
    active = [s for s, n in enumerate(left) if n]
    while active:
        served: dict[int, int] = {}
        room = min(window, sum(left[s] for s in active))
        for s in active:
            credit[s] += share[s] * room
        while room:
            s = max(active, key=credit.__getitem__)
            n = min(room, left[s], max(int(credit[s]), quantum))
            served[s] = served.get(s, 0) + n
            credit[s] -= n
            left[s] -= n
            room -= n
            if not left[s]:
                active.remove(s)
        yield list(served.items())


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's ids (``end_id`` last) and its place in the queue that
    its source has in this task."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = token_map(tokenizer_path), TaskContext.get().partitionId()
        queued: dict[str, int] = {}
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, bounds = with_end(*tokens(rows.column("text")), end_id)
                sources, at = rows.column("source").to_pylist(), []
                for source, n in zip(sources, np.diff(bounds).tolist()):
                    at.append(queued.get(source, 0))
                    queued[source] = at[-1] + n
                kind = "<u2" if not len(ids) or ids.max() < 65536 else "<u4"
                raw, size = ids.astype(kind).tobytes(), np.dtype(kind).itemsize
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * rows.num_rows, pa.int32()),
                    "source": pa.array(sources, pa.string()), "doc_id": rows.column("doc_id"),
                    "queue_at": pa.array(at, pa.int64()), "n_tokens": np.diff(bounds),
                    "ids": pa.array([raw[a * size:b * size] for a, b in zip(bounds, bounds[1:])], pa.binary())})

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")).mapInArrow(encode, TOKEN_SCHEMA)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = LENGTH,
         quantum: int = QUANTUM, mixture: dict[str, float] | None = None) -> DataFrame:
    """Pack all of ``docs(doc_id, text, source)`` into sequences of ``length``.

    ``mixture`` maps sources to target shares; by default each source keeps
    its share of the corpus, so that all queues last to the end.  Returns one
    row per piece of a document: where it starts in the document, its length
    and the checksum of its ids, its sequence and its place there.  Only the
    last sequence can have padding.  Null and empty texts still hold their end
    id; rows with equal doc_id are packed one by one; null sources are one
    source.  The sources of a mixture are few: one number per source and task
    is gathered, and one per source and group is sent to the tasks.
    """
    tokens = stored(tokenize(docs, tokenizer_path, end_id), "packing")
    per_part = tokens.groupBy("part", "source").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("part", "source", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("queue_start"))
    supply = {r.source: r.size for r in
              per_part.groupBy("source").agg(F.sum("size").alias("size")).orderBy("source").collect()}
    names, total = list(supply), sum(supply.values())
    windows = max(GROUP_WINDOWS, -(-total // (length * MOST_GROUPS)))
    targets = [mixture.get(s, 0.0) for s in names] if mixture else None
    groups = np.zeros((1 + -(-total // (length * windows)), len(names)), np.int64)
    for g, served in enumerate(deal(list(supply.values()), length * windows, 1, targets)):
        for s, n in served:
            groups[g + 1, s] = n
    ends = np.cumsum(groups, axis=0)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {s: i for i, s in enumerate(names)}

        @lru_cache(maxsize=8)
        def layout(group: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            """Per source: where its turns start in the queue, their sequence and place there."""
            turns: list[list] = [[] for _ in names]
            at = ends[group].tolist()
            for w, served in enumerate(deal(groups[group + 1].tolist(), length, quantum)):
                place = 0
                for s, n in served:
                    turns[s].append((at[s], group * windows + w, place))
                    at[s] += n
                    place += n
            return [tuple(np.array(t, np.int64).reshape(-1, 3).T) for t in turns]

        for batch in batches:
            out: list[tuple] = []
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "source", "n_tokens", "ids")]
            firsts = (batch.column("queue_at").to_numpy() + batch.column("queue_start").to_numpy()).tolist()
            for doc_id, source, n, ids, first in zip(*columns, firsts):
                s, at = number[source], first
                wide = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes()
                while at < first + n:
                    group = int(np.searchsorted(ends[:, s], at, side="right")) - 1
                    begins, sequences, places = layout(group)[s]
                    stop = min(first + n, int(ends[group + 1, s]))
                    turn = int(np.searchsorted(begins, at, side="right")) - 1
                    while at < stop:
                        to = min(stop, int(begins[turn + 1])) if turn + 1 < len(begins) else stop
                        out.append((doc_id, at - first, to - at, zlib.crc32(wide[4 * (at - first):4 * (to - first)]),
                                    n, int(sequences[turn]), int(places[turn]) + at - int(begins[turn]), source))
                        at, turn = to, turn + 1
            names_out = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
            columns = zip(*out) if out else [[] for _ in names_out]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if name == "source" else pa.int64())
                 for name, c in zip(names_out, columns)], names_out)

    return join_small(tokens, starts, ["part", "source"]).mapInArrow(cut, PIECE_SCHEMA)


def run_packed_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack(documents(spark, folder), tokenizer_path or default_tokenizer("word_bpe_49k.json"))
