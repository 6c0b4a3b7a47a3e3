"""Score texts for toxicity with a small convolutional network.

Words are hashed into a table of embeddings.  Filters one, two and three words
wide slide over the whole text, the strongest answer of each is kept, and a
logistic layer joins them.  The network is trained here, in numpy, on a
bounded sample of labelled texts; scores are then shifted for each language
(as told from the text itself) so that 0.5 is the best threshold for all
labelled texts.

A filter's answer is a sum of one product per word in its reach, so for
scoring the products of all known words are tabulated once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.language import guess_language, held_out, learn_languages
from storelens.llm.tables import documents, join_small
from storelens.llm.words import WordMap, slices
from storelens.sources.tables import read_table

#: Most labelled texts of each label that the network is trained on.
SAMPLE_TEXTS = 2500
BUCKETS = 1 << 20
#: A word bucket gets an embedding if this many sampled texts have it.
LEAST_TEXTS = 7
#: Texts of average toxicity that a word's odds are mixed with.
PRIOR_TEXTS = 10
DIMENSIONS, FILTERS, REACHES = 8, 8, (1, 2, 3)
EPOCHS, BATCH, RATE = 12, 64, 0.01
#: Logits are counted in steps of 1 / ``STEPS`` to find the thresholds.
STEPS = 64


@dataclass
class Network:
    buckets: np.ndarray   # sorted buckets that have an embedding
    products: np.ndarray  # [1 + buckets, sum(REACHES), FILTERS]; row 0 is for unknown words
    bias: np.ndarray      # of each filter
    weights: np.ndarray   # of the logistic layer
    level: float
    shift: dict[str, float]

    def rows(self, hashed: np.ndarray) -> np.ndarray:
        if not len(self.buckets):
            return np.zeros(len(hashed), np.int64)
        at = np.minimum(np.searchsorted(self.buckets, hashed), len(self.buckets) - 1)
        return np.where(self.buckets[at] == hashed, at + 1, 0)

    def logits(self, hashed: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        rows, bounds = _padded(self.rows(hashed), bounds)
        best = [_strongest(sum(self.products[:, first + j][rows[j:len(rows) - reach + 1 + j]]
                               for j in range(reach)), bounds)[0]
                for reach, first in zip(REACHES, np.cumsum((0, *REACHES)))]
        return np.maximum(np.hstack(best) + self.bias, 0) @ self.weights + self.level


@lru_cache(maxsize=1)
def _hashes() -> WordMap:
    """Each word's bucket; numbers and marks have none."""
    def compute(words: list[str]) -> Iterator[list[int]]:
        for word in words:
            word = word.strip().lower()
            yield [zlib.crc32(word.encode()) % BUCKETS] if word[:1].isalpha() else []

    return WordMap(compute)


def _padded(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put unknown words after each text, so that no filter reaches into the next."""
    gap = max(REACHES)
    return np.insert(rows, np.repeat(bounds[1:], gap), 0), bounds + gap * np.arange(len(bounds))


def _strongest(answers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum.reduceat(answers, bounds[:-1], axis=0), answers


def _train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Network:
    """Fit the network to texts given as arrays of word buckets."""
    rng = np.random.default_rng(seed)
    seen, counts = np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True)
    buckets = seen[counts >= LEAST_TEXTS]
    net = Network(buckets, np.empty(0), np.empty(0), np.empty(0), 0.0, {})
    rows = [net.rows(t) for t in texts]
    # A word starts from how much more often toxic texts have it; words in few
    # texts of either kind start near zero.
    sizes = np.bincount(labels, minlength=2)
    with_label = PRIOR_TEXTS * np.outer(sizes / len(labels), np.ones(len(buckets) + 1))
    for row, label in zip(rows, labels):
        with_label[label, np.unique(row)] += 1
    odds = np.log(with_label[1] / sizes[1]) - np.log(with_label[0] / sizes[0])
    embedding = rng.normal(0, 0.1, (len(buckets) + 1, DIMENSIONS))
    embedding[:, 0] = odds
    embedding[0] = 0
    taps = rng.normal(0, 0.2, (sum(REACHES), DIMENSIONS, FILTERS))
    taps[:, 0] = np.abs(taps[:, 0]) + 0.2
    bias, weights, level = np.zeros(len(REACHES) * FILTERS), np.full(len(REACHES) * FILTERS, 0.1), np.zeros(1)
    parameters = [embedding, taps, bias, weights, level]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            bounds = np.cumsum([0, *(len(rows[i]) for i in chosen)])
            flat, bounds = _padded(np.concatenate([rows[i] for i in chosen]), bounds)
            words = embedding[flat]
            pooled, places = [], []
            for reach, first in zip(REACHES, np.cumsum((0, *REACHES))):
                answers = sum(words[j:len(flat) - reach + 1 + j] @ taps[first + j] for j in range(reach))
                best, _ = _strongest(answers, bounds)
                pooled.append(best)
                places.append(np.array([a + answers[a:b].argmax(axis=0) for a, b in
                                        zip(bounds, np.minimum(bounds[1:], len(answers)))]))
            joined = np.hstack(pooled) + bias
            active = np.maximum(joined, 0)
            chance = 1 / (1 + np.exp(-(active @ weights + level)))
            error = (chance - labels[chosen]) / len(chosen)
            back = np.outer(error, weights) * (joined > 0)
            slopes = [np.zeros_like(p) for p in parameters]
            for k, (reach, first) in enumerate(zip(REACHES, np.cumsum((0, *REACHES)))):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(reach):
                    hit = flat[places[k] + j]  # [texts, filters]
                    slopes[1][first + j] = np.einsum("tf,tfd->df", part, embedding[hit])
                    np.add.at(slopes[0], hit, part[:, :, None] * taps[first + j].T[None])
            slopes[0][0] = 0  # unknown words stay neutral
            slopes[2], slopes[3], slopes[4] = back.sum(0), active.T @ error, np.array([error.sum()])
            step += 1
            for p, slope, (mean, square) in zip(parameters, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                p -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    net.products = np.stack([embedding @ t for t in taps], axis=1).astype(np.float32)
    net.bias, net.weights, net.level = bias, weights, float(level[0])
    return net


def _best_threshold(steps: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that parts the labels with the best F1, from the number of
    clean and toxic texts at each of ``steps`` (whole numbers of 1 / ``STEPS``)."""
    order = np.argsort(-steps)
    hits, taken = np.cumsum(toxic[order]), np.cumsum((clean + toxic)[order])
    at = int((2 * hits / (taken + toxic.sum())).argmax())
    above = int(steps[order[at]])
    below = int(steps[order[at + 1]]) + 1 if at + 1 < len(order) else above
    return (above + below) / 2 / STEPS


def _logits_and_languages(texts: pa.Array, net: Network, samples: tuple[tuple[str, bytes], ...]
                          ) -> tuple[np.ndarray, list[str]]:
    return net.logits(*_hashes()(texts)), [guess_language(t.as_py(), samples)[0] for t in texts]


def count_logits(labelled: DataFrame, net: Network, languages: dict[str, bytes]) -> DataFrame:
    """``lang, step, clean, toxic``: how many texts of each label have their
    logit in a step.  The network bounds the logits, and so the rows."""
    samples = tuple(languages.items())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                logits, langs = _logits_and_languages(rows.column("text"), net, samples)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs, pa.string()), pa.array(np.floor(logits * STEPS).astype(np.int64)),
                     rows.column("toxic")], ["lang", "step", "toxic"])

    return (labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(score, "lang string, step long, toxic int").groupBy("lang", "step")
            .agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")))


def learn_toxicity(labelled: DataFrame, languages: dict[str, bytes], sample: int = SAMPLE_TEXTS) -> Network:
    """Train on at most ``sample`` texts of each label of ``labelled(doc_id,
    text, toxic)``, chosen by a hash of their ids.  All labelled texts then set
    the thresholds: one per language that has at least ten toxic ones, else the
    common one."""
    rows = []
    for label in (0, 1):
        # Ids are chosen first, at most ``sample``, so that no other text moves.
        of_label = labelled.where(F.col("toxic") == label)
        chosen = of_label.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        rows += of_label.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").limit(sample).collect()
    labels = np.array([r.toxic for r in rows], np.int64)
    if len(set(labels.tolist())) < 2:
        return Network(np.empty(0, np.int64), np.zeros((1, sum(REACHES), FILTERS), np.float32),
                       np.zeros(len(REACHES) * FILTERS), np.zeros(len(REACHES) * FILTERS), -1.0, {})
    flat, bounds = _hashes()(pa.array([r.text for r in rows], pa.large_string()))
    net = _train([flat[a:b].astype(np.int64) for a, b in zip(bounds, bounds[1:])], labels)
    counts = count_logits(labelled, net, languages).collect()
    langs = np.array([r.lang for r in counts])
    steps, clean, toxic = np.array([(r.step, r.clean, r.toxic) for r in counts], np.int64).T
    every, at = np.unique(steps, return_inverse=True)
    net.shift = {"": _best_threshold(every, np.bincount(at, clean), np.bincount(at, toxic))}
    for lang in set(langs.tolist()):
        mine = langs == lang
        if toxic[mine].sum() >= 10:
            net.shift[lang] = _best_threshold(steps[mine], clean[mine], toxic[mine])
    return net


def score_toxicity(docs: DataFrame, net: Network, languages: dict[str, bytes]) -> DataFrame:
    """``doc_id, score, predicted`` for each of ``docs(doc_id, text)``.

    The score lies between 0 and 1; from 0.5 on a text is predicted toxic.
    Null and empty texts are scored like a text of unknown words.
    """
    samples = tuple(languages.items())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                logits, langs = _logits_and_languages(rows.column("text"), net, samples)
                logits -= [net.shift.get(lang, net.shift.get("", 0.0)) for lang in langs]
                scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int")


def run_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, held = documents(spark, folder), held_out(5, 0)
    labels = read_table(spark, folder, "labels").where(~held & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    languages = learn_languages(docs.where(~held))
    net = learn_toxicity(join_small(docs.select("doc_id", "text"), labels, ["doc_id"]), languages)
    return score_toxicity(docs, net, languages).select("doc_id", held.alias("held_out"), "score", "predicted")
