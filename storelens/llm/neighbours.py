"""Approximate nearest neighbours with a robustly pruned graph per shard.

Vectors are dealt into shards at random.  In each shard a directed graph is
grown: a greedy search from the entry proposes neighbours for a new vector,
and pruning keeps a near one only if no kept neighbour is much nearer to it
than the new vector is, so that edges lead in all directions.  A query walks
every shard's graph with a beam, and the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import stored
from storelens.sources.tables import read_table

#: Edges per vector, beam width, and how much nearer a kept neighbour must be
#: to a candidate to make its edge needless.
DEGREE, BEAM, RELAX = 32, 64, 1.2
#: Walks start from this many vectors drawn at random, since one start can lie
#: in a dense crowd that a walk does not leave.  Queries use a wider beam.
STARTS, QUERY_BEAM = 32, 160
#: Distinct vectors per shard, queries per search task, vectors added at a time.
SHARD_ROWS, QUERY_ROWS, BATCH = 5000, 2000, 256


def _distances(vectors: np.ndarray, squares: np.ndarray, to: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Squared distances of ``vectors[to[i, j]]`` from ``of[i]``, up to rounding."""
    return squares[to] - 2 * np.einsum("ijd,id->ij", vectors[to], of) + (of ** 2).sum(1)[:, None]


def beam_search(vectors: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that greedy walks from ``starts`` find for
    each query, nearest first, and all vectors walked over on the way; -1
    where there are fewer."""
    squares, rows = (vectors ** 2).sum(1), np.arange(len(queries))
    ids = np.full((len(queries), beam), -1)
    ids[:, :len(starts)] = starts
    far = np.full(ids.shape, np.inf, np.float32)
    far[:, :len(starts)] = _distances(vectors, squares, ids[:, :len(starts)], queries)
    order = np.argsort(far, axis=1)
    far, ids = np.take_along_axis(far, order, 1), np.take_along_axis(ids, order, 1)
    walked, seen = np.zeros(ids.shape, bool), np.zeros((len(queries), len(vectors)), bool)
    seen[:, starts] = True
    way = []
    while True:
        open_ = ~walked & (ids >= 0)
        going = rows[open_.any(1)]
        if not len(going):
            return ids, np.stack(way, axis=1)
        nearest = open_[going].argmax(1)
        walked[going, nearest] = True
        way.append(np.full(len(queries), -1))
        way[-1][going] = ids[going, nearest]
        to = graph[ids[going, nearest]]
        new = (to >= 0) & ~seen[going[:, None], to]
        seen[going[:, None], np.where(to >= 0, to, starts[0])] = True
        off = np.where(new, _distances(vectors, squares, to, queries[going]), np.inf)
        every = [np.hstack(p) for p in ((far[going], off), (ids[going], np.where(new, to, -1)),
                                        (walked[going], np.zeros(to.shape, bool)))]
        order = np.argsort(every[0], axis=1, kind="stable")[:, :beam]
        far[going], ids[going], walked[going] = (np.take_along_axis(e, order, 1) for e in every)


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each of ``points`` among its
    row of ``candidates`` (-1: none)."""
    squares = (vectors ** 2).sum(1)
    ordered = np.sort(candidates, axis=1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    off = np.where((ordered >= 0) & (ordered != points[:, None]),
                   _distances(vectors, squares, ordered, vectors[points]), np.inf)
    order = np.argsort(off, axis=1)
    ordered, off = np.take_along_axis(ordered, order, 1), np.take_along_axis(off, order, 1)
    near = vectors[ordered]
    between = squares[ordered][:, :, None] + squares[ordered][:, None] - 2 * near @ near.transpose(0, 2, 1)
    left, kept = np.isfinite(off), np.full((len(points), DEGREE), -1)
    for place in range(DEGREE):
        rows = np.flatnonzero(left.any(1))
        if not len(rows):
            break
        pick = left[rows].argmax(1)
        kept[rows, place] = ordered[rows, pick]
        left[rows] &= RELAX ** 2 * between[rows, pick] > off[rows]
        left[rows, pick] = False
    return kept


def _add_edges(vectors: np.ndarray, graph: np.ndarray, points: np.ndarray) -> None:
    """Enter the edges of ``points`` the other way round, pruning where a
    vector then has too many."""
    ends, starts = graph[points].ravel(), np.repeat(points, DEGREE)
    ends, starts = ends[ends >= 0], starts[ends >= 0]
    by_end = np.argsort(ends, kind="stable")
    nodes, first, counts = np.unique(ends[by_end], return_index=True, return_counts=True)
    back = np.full((len(nodes), counts.max(initial=0)), -1)
    back[np.repeat(np.arange(len(nodes)), counts), np.arange(len(ends)) - np.repeat(first, counts)] = starts[by_end]
    full = (graph[nodes] >= 0).sum(1) + counts > DEGREE
    for i in np.flatnonzero(~full):
        free = int((graph[nodes[i]] >= 0).sum())
        graph[nodes[i], free:free + counts[i]] = back[i, :counts[i]]
    if full.any():
        graph[nodes[full]] = robust_prune(vectors, nodes[full], np.hstack([graph[nodes[full]], back[full]]))


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(graph, starts)`` over distinct float32 vectors: each row's neighbours
    (-1: none), and where walks start."""
    graph = np.full((len(vectors), DEGREE), -1)
    order = np.random.default_rng(0).permutation(len(vectors))
    starts, at = order[:STARTS], min(STARTS, len(order))
    graph[starts] = robust_prune(vectors, starts, np.tile(starts, (len(starts), 1)))
    while at < len(order):
        # At first few at a time: vectors of one batch do not see each other.
        points = order[at:at + min(BATCH, at)]
        found = beam_search(vectors, graph, starts, vectors[points])
        # The way there leads through other regions; some of its edges stay.
        graph[points] = robust_prune(vectors, points, np.hstack(found))
        _add_edges(vectors, graph, points)
        at += len(points)
    return graph, starts


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    graph, starts = build_graph(_matrix(table["vector"]).astype(np.float32))
    size, shard = (pa.array([k.as_py()], pa.int32()) for k in key)
    return pa.table({"size": size, "shard": shard, "starts": pa.array([starts], pa.list_(pa.int64())),
                     "graph": [graph.astype("<i4").tobytes()],
                     "vectors": [_matrix(table["vector"]).astype("<f8").tobytes()],
                     "members": pa.array([table["members"].to_pylist()], pa.list_(pa.list_(pa.int64())))})


def build_index(vectors: DataFrame, most: int) -> DataFrame:
    """The stored graphs of ``vectors(vec_id, vector)``, one row per shard and
    vector length.  Equal vectors are one node that knows its ``most + 1``
    smallest ids, which is all that a search for ``most`` can return."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = stored(vectors.withColumn("place", place).where(F.col("place") <= most + 1)
                   .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members")), "neighbours")
    shards = max(1, -(-nodes.count() // SHARD_ROWS))
    return stored(
        nodes.withColumn("size", F.size("vector"))
        .withColumn("shard", F.pmod(F.xxhash64(F.col("members")[0]), F.lit(shards)).cast("int"))
        .groupBy("size", "shard").applyInArrow(
            _build_shard, "size int, shard int, starts array<bigint>, graph binary, vectors binary, members array<array<bigint>>"),
        "neighbours")


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` nearest rows found for
    each query, by Euclidean distance in double precision, ties by vec_id.

    Both tables have ``vec_id`` and ``embedding``.  A query does not find its
    own id.  Null and zero vectors and those with null or non-finite parts take
    no part; vectors of different length are never compared; a row given twice
    counts once.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return (df.select("vec_id", vector.alias("vector"))
                .where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).distinct())

    index, asked = build_index(usable(vectors), most), usable(queries)
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    shards = index.select(F.col("size").alias("size"), F.col("shard").alias("shard"))
    # Every block of queries meets every shard of its vector length.
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = asked.withColumn("size", F.size("vector")).withColumn("block", block).join(shards, "size")
    parts = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if shard.num_rows and block.num_rows:
            row = shard.slice(0, 1).to_pylist()[0]
            exact = np.frombuffer(row["vectors"], "<f8").reshape(-1, row["size"])
            graph = np.frombuffer(row["graph"], "<i4").reshape(-1, DEGREE).astype(np.int64)
            ids, wanted = block["vec_id"].to_pylist(), _matrix(block["vector"])
            for at in range(0, len(ids), BATCH):
                found = beam_search(exact.astype(np.float32), graph, np.array(row["starts"]),
                                    wanted[at:at + BATCH].astype(np.float32), max(QUERY_BEAM, 4 * most))[0]
                for query, vector, nodes in zip(ids[at:at + BATCH], wanted[at:at + BATCH], found):
                    nodes = nodes[nodes >= 0]
                    off = np.sqrt(((exact[nodes] - vector) ** 2).sum(1)).tolist()
                    near = sorted((d, i) for d, n in zip(off, nodes) for i in row["members"][n] if i != query)
                    out += [(query, i, d) for d, i in near[:most]]
        columns = list(zip(*out)) if out else [()] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["size", "shard", "block"]
    found = parts.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
