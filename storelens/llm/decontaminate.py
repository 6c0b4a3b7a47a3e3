"""Find benchmark items that leaked into documents.

The items form an inverted index with BM25 weights.  Every passage of every
document is a query against it.  Postings are kept in blocks with the largest
weight of each, so that whole blocks, and nearly all passages, are passed over
once their bounds show that no item can reach the threshold.  What is found is
then verified: the passage must repeat the item's question and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import documents, stored
from storelens.llm.words import WordMap, gather, slices
from storelens.sources.tables import read_table

K1, B = 1.2, 0.75
#: Postings per block, and the most blocks of items in the first pass over passages.
BLOCK, ITEM_BLOCKS = 64, 500
#: Least BM25 score, as a share of what the item scores against itself.
THRESHOLD = 0.6
#: Least share of the question's and of the answer's word pairs in the passage.
OVERLAP = 0.7
#: Items in one index; more items form several, each queried by all passages.
MOST_ITEMS = 10_000
#: What a task holds at once: bytes of text, words with their terms, and bounds of
#: passages (one per block of items).
TEXT_BYTES, KNOWN_WORDS, MOST_BOUNDS = 1 << 20, 200_000, 1_000_000

#: Letters and digits are words of their own, as in :mod:`storelens.llm.words`.
WORD = re.compile(r"[^\W\d_]+|\d+")


def item_parts(text: str) -> tuple[list[str], list[str]]:
    """An item's words as question and answer: the last sentence or line is the
    answer; an item of one sentence is all question."""
    parts = [WORD.findall(p.lower()) for p in re.split(r"(?<=[.?!])\s+|\n+", text)]
    parts = [p for p in parts if p]
    question = [w for p in parts[:-1] for w in p] if len(parts) > 1 else parts[0] if parts else []
    return question, parts[-1] if len(parts) > 1 else []


class Wording(NamedTuple):
    """How many items there are with words, their mean length, and how many of
    them have each word."""
    items: int
    mean: float
    spread: dict[str, int]


class ItemIndex:
    """Inverted index of items.  Weights are shares of the item's score against
    itself, so that one threshold suits short and long items.  ``wording`` covers
    all items, of which the index may hold a part."""

    def __init__(self, items: list[tuple[int, str]], wording: Wording, threshold: float = THRESHOLD):
        parts = [(i, *item_parts(text or "")) for i, text in items]
        parts = [p for p in parts if p[1]]
        self.ids = [p[0] for p in parts]
        words = [p[1] + p[2] for p in parts]
        self.terms = {w: n + 1 for n, w in enumerate(sorted({w for ws in words for w in ws}))}
        self.parts = [tuple([self.terms[w] for w in p] for p in (q, a)) for _, q, a in parts]
        self.longest = max(map(len, words), default=1)
        rare = {w: log(1 + (wording.items - n + 0.5) / (n + 0.5)) for w, n in wording.spread.items()}
        postings = defaultdict(list)
        for number, ws in enumerate(words):
            weights = {w: rare[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(ws) / wording.mean))
                       for w, n in Counter(ws).items()}
            own = sum(weights.values())
            for w, weight in weights.items():
                postings[self.terms[w]].append((number, weight / own))
        self.items = {t: [n for n, _ in p] for t, p in postings.items()}
        self.weights = {t: [w for _, w in p] for t, p in postings.items()}
        self.block_most = {t: [max(w[i:i + BLOCK]) for i in range(0, len(w), BLOCK)] for t, w in self.weights.items()}
        #: The largest weight of every term; 0 for unknown words.
        self.most = np.zeros(len(self.terms) + 1)
        for t, blocks in self.block_most.items():
            self.most[t] = max(blocks)
        # Common terms give no item more than half the threshold, so a passage
        # that holds an item has at least the other half from rare terms.
        self.rare_least, common, rare = threshold, np.zeros(len(words)), dict(self.items)
        for t in sorted(self.items, key=lambda t: -len(self.items[t])):
            more = common[self.items[t]] + self.weights[t]
            if more.max() > threshold / 2:
                break
            common[self.items[t]] = more
            del rare[t]
            self.rare_least = threshold - common.max()
        # Rare terms' largest weights per block of items, term after term.
        size = max(1, -(-len(words) // ITEM_BLOCKS))
        self.item_blocks = -(-len(words) // size)
        blocks, weights, sizes = [], [], np.zeros(len(self.terms) + 2, np.int64)
        for t in sorted(rare):
            most: dict[int, float] = {}
            for item, weight in zip(self.items[t], self.weights[t]):
                most[item // size] = max(weight, most.get(item // size, 0.0))
            blocks += most
            weights += most.values()
            sizes[t + 1] = len(most)
        self.rare_blocks, self.rare_weights = np.array(blocks, np.int64), np.array(weights)
        self.rare_ends = np.cumsum(sizes)

    def bounds(self, numbers: np.ndarray, stretches: np.ndarray, count: int) -> np.ndarray:
        """For each stretch of text, how much rare terms can give an item of each block."""
        known = np.flatnonzero(self.rare_ends[numbers + 1] > self.rare_ends[numbers])
        blocks, at = gather(numbers[known], self.rare_blocks, self.rare_ends)
        weights, _ = gather(numbers[known], self.rare_weights, self.rare_ends)
        cells = np.repeat(stretches[known], np.diff(at)) * self.item_blocks + blocks
        return np.bincount(cells, weights, count * self.item_blocks).reshape(count, self.item_blocks)

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Block-max WAND: all (item, score) that reach ``threshold``."""
        at = {t: 0 for t in terms}
        found = []
        while at:
            order = sorted(at, key=lambda t: self.items[t][at[t]])
            bound, pivot = 0.0, None
            for place, t in enumerate(order):
                bound += self.most[t]
                if bound >= threshold:
                    pivot = place
                    break
            if pivot is None:
                return found
            item = self.items[order[pivot]][at[order[pivot]]]
            while pivot + 1 < len(order) and self.items[order[pivot + 1]][at[order[pivot + 1]]] == item:
                pivot += 1
            front = order[:pivot + 1]
            places = {t: bisect_left(self.items[t], item, at[t]) for t in front}
            blocks = sum(self.block_most[t][p // BLOCK] for t, p in places.items() if p < len(self.items[t]))
            if blocks >= threshold:
                score = sum(self.weights[t][p] for t, p in places.items()
                            if p < len(self.items[t]) and self.items[t][p] == item)
                if score >= threshold:
                    found.append((item, score))
                following = item + 1
            else:
                # No item can reach it before one of these blocks ends.
                following = min([self.items[t][min((p // BLOCK + 1) * BLOCK, len(self.items[t])) - 1] + 1
                                 for t, p in places.items() if p < len(self.items[t])]
                                + [self.items[t][at[t]] for t in order[pivot + 1:pivot + 2]])
                following = max(following, item + 1)
            for t in front:
                at[t] = bisect_left(self.items[t], following, at[t])
                if at[t] == len(self.items[t]):
                    del at[t]
        return found


def _repeated(part: list[int], passage: set[tuple[int, ...]], words: set[int]) -> float:
    """Share of a part's word pairs that the passage has; of its words, if it has one."""
    if len(part) < 2:
        return float(all(w in words for w in part))
    pairs = list(zip(part, part[1:]))
    return sum(p in passage for p in pairs) / len(pairs)


def _word_numbers(index: ItemIndex) -> WordMap:
    def compute(words: list[str]) -> Iterator[list[int]]:
        for word in words:
            yield [index.terms.get(w, 0) for w in WORD.findall(word.lower())]

    return WordMap(compute, KNOWN_WORDS)


def _promising(numbers: np.ndarray, of_word: np.ndarray, text: np.ndarray, index: ItemIndex) -> Iterator[int]:
    """Passages in which rare terms can give some item enough, in order.

    ``of_word`` is the stretch of text that each word is in, and ``text`` the text
    of each stretch; a passage is a stretch and the next one of its text.  Long
    texts have many, so they are looked at a range at a time.
    """
    size = max(1, MOST_BOUNDS // index.item_blocks)
    for at in range(0, len(text), size):
        # One more stretch, which the last passage of the range reaches into.
        to = min(at + size + 1, len(text))
        a, b = np.searchsorted(of_word, (at, to))
        reach = index.bounds(numbers[a:b], of_word[a:b] - at, to - at)
        reach[:-1] += reach[1:] * (text[at + 1:to] == text[at:to - 1])[:, None]
        yield from (at + np.flatnonzero(reach[:size].max(axis=1) >= index.rare_least - 1e-9)).tolist()


def leaks_in(numbers: np.ndarray, bounds: np.ndarray, index: ItemIndex, threshold: float, overlap: float
             ) -> Iterator[tuple[int, int, float, float, float]]:
    """``(text, item, score, question, answer)`` for texts given as term numbers.

    Passages are twice as long as the longest item and start every such
    length, so each item-long stretch lies whole in one of them.
    """
    step, lengths = index.longest, np.diff(bounds)
    if not index.ids or not len(numbers):
        return
    numbers = numbers.astype(np.int64)
    counts = np.maximum(1, -(-lengths // step))
    begins = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - begins[text]
    first = bounds[:-1][text] + step * place
    last = np.minimum(first + 2 * step, bounds[1:][text])
    of_word = np.repeat(begins, lengths) + (np.arange(len(numbers)) - np.repeat(bounds[:-1], lengths)) // step
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for p in _promising(numbers, of_word, text, index):
        passage = numbers[first[p]:last[p]].tolist()
        words = set(passage) - {0}
        found = index.search(sorted(words), threshold)
        pairs = set(zip(passage, passage[1:])) if found else set()
        for item, score in found:
            question, answer = (_repeated(part, pairs, words) for part in index.parts[item])
            if question >= overlap and answer >= overlap:
                key = (int(text[p]), item)
                best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
    for (row, item), scores in best.items():
        yield row, index.ids[item], *scores


def _item_words(items: DataFrame) -> DataFrame:
    """``size, words``: the number of words and the distinct words of each of
    ``items(text)`` that has any; its other columns stay."""
    @F.pandas_udf("size long, words array<string>")
    def split(texts: pd.Series) -> pd.DataFrame:
        words = [sum(item_parts(text or ""), []) for text in texts]
        return pd.DataFrame({"size": list(map(len, words)), "words": [sorted(set(w)) for w in words]})

    return items.withColumn("found", split("text")).select(*items.columns, "found.*").where("size > 0")


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for every
    item of ``items(item_id, text)`` that ``docs(doc_id, text)`` repeat.

    Null or wordless texts and items match nothing, so without items or
    documents there is no row.  Items with equal text or id each match by
    themselves; an item matches a document once per row.  Long texts are searched
    whole.  Word weights come from all items, however many indexes hold them.
    """
    parts = max(1, -(-items.count() // MOST_ITEMS))
    items = stored(_item_words(items.select("item_id", "text", F.pmod(
        F.xxhash64("item_id", "text"), F.lit(parts)).alias("part"))), "leaks")
    total, mean = items.agg(F.count(F.lit(1)), F.avg("size")).first()
    spread = stored(items.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")), "leaks")
    found = None
    for part in range(parts):
        # At most about MOST_ITEMS rows, and their words.
        mine = items.where(F.col("part") == part)
        rows = sorted(((r.item_id, r.text) for r in mine.select("item_id", "text").collect()), key=str)
        words = spread.join(mine.select(F.explode("words").alias("word")).distinct(), "word").collect()
        index = ItemIndex(rows, Wording(total, mean or 1.0, {r.word: r.n for r in words}), threshold)
        leaks = _search_documents(docs, index, threshold, overlap)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search_documents(docs: DataFrame, index: ItemIndex, threshold: float, overlap: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _word_numbers(index)
        for batch in batches:
            for rows in slices(batch, "text", TEXT_BYTES):
                ids = rows.column("doc_id").to_pylist()
                found, bounds = numbers(rows.column("text"))
                leaks = [(ids[row], *rest) for row, *rest in leaks_in(found, bounds, index, threshold, overlap)]
                columns = list(zip(*leaks)) if leaks else [()] * 5
                kinds = [pa.int64()] * 2 + [pa.float64()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
