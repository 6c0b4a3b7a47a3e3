"""Tell a text's language by how well each language's sample helps to compress it.

Every language has a zstandard dictionary of raw text.  A text is encoded with
each of them; the smallest result names the language.  Long texts are encoded
in pieces, so that all of a text counts and none becomes its own dictionary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import documents

#: Labelled documents per language that a dictionary is made of, and its bytes.
SAMPLE_DOCUMENTS, DICTIONARY_BYTES = 300, 32 << 10
#: A text is encoded in pieces of this many bytes.
PIECE_BYTES = 4096
#: Least saving over the second best language, as a share of its size.
NARROW = 0.004
UNDETERMINED = "und"

LETTER = regex.compile(r"\p{L}")
#: ASCII letters in lower case, a space for other ASCII characters.
PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def plain_words(text: str) -> bytes:
    """Lower-case words with one space between: marks, digits and capitals
    say little about a language."""
    return b" ".join(text.lower().encode().translate(PLAIN).split())


def learn_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """A dictionary of raw text per value of ``lang`` in ``docs(doc_id, text,
    lang)``, from at most ``sample`` documents each, chosen by a hash."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where("lang is not null and text is not null")
    chosen = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample).drop("lang", "place"))
    texts: dict[str, list[bytes]] = {}
    # At most ``sample`` rows per language.
    for row in labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi") \
            .orderBy(F.xxhash64("doc_id"), "doc_id").toLocalIterator():
        texts.setdefault(row.lang, []).append(plain_words(row.text))
    # Long documents give a share each, so that a dictionary has many of them.
    share = DICTIONARY_BYTES // 32
    return {lang: b" ".join(text[:share] for text in found)[:DICTIONARY_BYTES]
            for lang, found in sorted(texts.items())}


@lru_cache(maxsize=4)
def _encoders(samples: tuple[tuple[str, bytes], ...]) -> list:
    import zstandard

    # Matches of four bytes: about a syllable and a half.
    how = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=15, min_match=4, search_log=1, target_length=16,
        strategy=zstandard.STRATEGY_FAST, write_content_size=0)
    found = []
    for lang, sample in samples:
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=how)
        found.append((lang, zstandard.ZstdCompressor(dict_data=words, compression_params=how)))
    return found


def guess_language(text: str | None, samples: tuple[tuple[str, bytes], ...]) -> tuple[str, float, float]:
    """The language whose dictionary saves the most, and the margin: how much
    smaller its result is than the second best, from 0 to 1.  Results have whole
    bytes, so the margin may be a byte wider; that widest margin comes last."""
    if not text or not samples or not LETTER.search(text):
        return UNDETERMINED, 0.0, 0.0
    raw = plain_words(text) or text.encode()
    # Even pieces, so that none is a short rest.
    size = math.ceil(len(raw) / math.ceil(len(raw) / PIECE_BYTES))
    pieces = [raw[i:i + size] for i in range(0, len(raw), size)]
    sizes = sorted((sum(len(encoder.compress(p)) for p in pieces), lang) for lang, encoder in _encoders(samples))
    second = sizes[1][0] if len(sizes) > 1 else 2 * sizes[0][0]
    return sizes[0][1], (second - sizes[0][0]) / second, (second - sizes[0][0] + 1) / second


def identify_languages(docs: DataFrame, samples: dict[str, bytes], narrow: float = NARROW) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for each of ``docs(doc_id, text)``.

    ``score`` is the margin over the second best language.  A text is rejected
    if it has no letter (then ``lang_pred`` is ``und`` and the score 0) or if
    the margin is narrower than ``narrow`` by over a byte: it may be in a language
    that has no dictionary, or in none.  Rows given twice come out twice; no rows
    give none.
    """
    languages = tuple(samples.items())

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [guess_language(text.as_py(), languages) for text in batch.column("text")]
            langs, scores, widest = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([width < narrow for width in widest], pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        guess, "doc_id long, lang_pred string, score double, rejected boolean")


def held_out(every: int, rest: int):
    """Rows kept from learning, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == rest, F.lit(False))


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, folder)
    samples = learn_languages(docs.where(~held_out(4, 2)))
    return identify_languages(docs, samples).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected")
