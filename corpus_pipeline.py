"""Prepare a corpus for training: keep texts in known languages, one of each
group of near-duplicates, without passages that earlier texts have and without
benchmark items, and pack them into sequences.

Each stage takes all that the one before it kept, written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontaminate import find_leaks
from storelens.llm.language import identify_languages, learn_languages
from storelens.llm.packing import pack
from storelens.llm.repeats import remove_repeats
from storelens.llm.simhash import near_duplicates
from storelens.llm.tables import documents, join_small, stored
from storelens.llm.token_files import default_tokenizer
from storelens.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped(doc_id)``."""
    return join_small(docs, stored(dropped.select("doc_id").distinct(), "pipeline"), ["doc_id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no language that the labels name."""
    return _without(docs, identify_languages(docs, learn_languages(docs)).where("rejected"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; drop a document if nothing is left."""
    kept = remove_repeats(docs, whole_characters=True, carry=("lang", "source")).where("n_removed = 0 or length(kept) > 0")
    return kept.select("doc_id", F.col("kept").cast("string").alias("text"), "lang", "source").withColumn(
        "n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return _without(docs, find_leaks(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, by source."""
    return pack(docs, default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
