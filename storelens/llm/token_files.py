"""Token files: documents' token ids, bit-packed in 64-bit words.

A word holds a 4-bit selector and 60 bits of ids.  The selector says how many
ids share the 60 bits: sixty of one bit each, down to three of twenty or two
of thirty.  An id that fits none of these escapes to a word of its own.  Every
``BLOCK`` ids start a new word, and the word offsets of these blocks are
stored beside the words, so a reader decodes all blocks at once or jumps to
one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import documents, join_small, stored
from storelens.llm.words import slices, token_map

BLOCK = 1024
#: Ids per word and bits per id, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

FILE_SCHEMA = ("part int, tokens_before long, doc_ids array<bigint>, n_tokens array<bigint>, "
               "block_words binary, words binary")


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For every position, the selector that packs the most ids from there to
    the end of the block.  ``ids`` has a row per block, with 60 zeros after it."""
    size = ids.shape[1] - 60
    choice = np.full((len(ids), size), len(COUNTS) - 1, np.int8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        fit, span, count = ids < 1 << int(WIDTHS[selector]), 1, COUNTS[selector]
        while span < count:  # fit: the next ``span`` ids are narrow enough
            step = min(span, count - span)
            fit = fit[:, :-step] & fit[:, step:]
            span += step
        choice[fit[:, :size]] = selector
    return choice


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words, block_words)``: the packed ids, and each block's first word."""
    n = len(ids)
    padded = np.zeros((-(-n // BLOCK), BLOCK + 60), np.uint32)
    full = n // BLOCK
    padded[:full, :BLOCK] = ids[:full * BLOCK].reshape(full, BLOCK)
    padded[full:, :n % BLOCK] = ids[full * BLOCK:]
    steps = COUNTS.astype(np.int16)[_selectors(padded)]
    # One cursor per block; all blocks advance by a word at a time.
    is_first = np.zeros((len(padded), BLOCK), bool)
    block, cursor = np.arange(len(padded)), np.zeros(len(padded), np.int64)
    stop = np.minimum(n - block * BLOCK, BLOCK)
    while len(block):
        is_first[block, cursor] = True
        cursor = cursor + steps[block, cursor]
        going = cursor < stop
        block, cursor, stop = block[going], cursor[going], stop[going]
    block, cursor = np.nonzero(is_first)
    counts, flat = steps[block, cursor], padded.reshape(-1)
    first = block * (BLOCK + 60) + cursor
    words = np.zeros(len(first), np.uint64)
    for selector in range(len(COUNTS)):
        mine = np.flatnonzero(counts == COUNTS[selector])
        if len(mine):
            packed = np.full(len(mine), selector, np.uint64)
            for j in range(COUNTS[selector]):
                # Past the end of its block a row has zeros.
                packed |= flat[first[mine] + j].astype(np.uint64) << np.uint64(4 + j * WIDTHS[selector])
            words[mine] = packed
    return words, np.searchsorted(block, np.arange(len(padded)))


def unpack_ids(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack_ids` packed."""
    selectors = (words & np.uint64(15)).astype(np.int64)
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    sizes = np.diff(np.append(block_words, len(words)))
    base = np.repeat(before[block_words] - np.arange(len(block_words)) * BLOCK, sizes)
    first = before - base
    limit = np.repeat(np.minimum(np.arange(1, len(block_words) + 1) * BLOCK, n), sizes)
    ids = np.empty(n, np.uint32)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for j in range(COUNTS[selector]):
            at = first[mine] + j
            inside = at < limit[mine]
            ids[at[inside]] = (words[mine[inside]] >> np.uint64(4 + j * WIDTHS[selector])) & mask
    return ids


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents' ids with ``end_id`` after each, and their new bounds."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` whole and write them in doc_id order.

    Returns the written table, one row for about 8 MB of text: the documents
    in it, how many ids each has (``end_id`` closes every document), and the
    packed ids.  Null texts count as empty; rows with equal doc_id all stay.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, before = token_map(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, bounds = with_end(*tokens(rows.column("text")), end_id)
                words, block_words = pack_ids(ids)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()),
                    "tokens_before": pa.array([before], pa.int64()),
                    "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "n_tokens": pa.array([np.diff(bounds)], pa.list_(pa.int64())),
                    "block_words": pa.array([block_words.astype("<u4").tobytes()]),
                    "words": pa.array([words.astype("<u8").tobytes()])})
                before += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(encode, FILE_SCHEMA), "token_files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Decode written token files: per document its id, the number of ids in
    all documents before it, its own number, and its ids (little-endian
    unsigned 32-bit)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row]
                sizes = np.array(get("n_tokens").as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = unpack_ids(np.frombuffer(get("words").as_py(), "<u8"),
                                 np.frombuffer(get("block_words").as_py(), "<u4").astype(np.int64),
                                 int(sizes.sum())).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(get("doc_ids").as_py(), pa.int64()),
                    "start": ends - sizes + get("tokens_before").as_py() + get("part_start").as_py(),
                    "n_tokens": sizes,
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())})

    # One row per file: where its first id stands in the whole corpus.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    starts = (files.groupBy("part").agg(F.sum(size).alias("size"))
              .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start")))
    return join_small(files, starts, ["part"]).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return each
    document's place, length and the checksum of its ids."""
    files = write_token_files(documents(spark, folder), tokenizer_path or default_tokenizer())
    return read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())
