"""Judge page addresses by rules and by a list of unwanted hosts.

The list is held as a cascade of Bloom filters.  The first filter holds the
listed hosts of the corpus; the second holds the other hosts that the first
lets through by mistake; the third the listed hosts that the second lets
through, and so on until none is left.  Since every host of the corpus went
through it, the cascade answers exactly, with a few bits per listed host and
no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import stored
from storelens.sources.tables import read_table

#: (host, start of the path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Names within a host that mark unwanted sites.
UNWANTED_NAMES = ("casino-win", "cheap-pills", "spam-farm")
#: One cascade is at most this large; more listed hosts are split over several.
MOST_FILTER_BITS = 1 << 26

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*(/[^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits (null if none does), and its verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        name = F.when(fits, site + start).otherwise(name)
        verdict = F.when(fits, says).otherwise(verdict)
    return name, verdict


class BloomFilter:
    """A bit array of ``bits`` bits as a scalar subquery, tested by ``hashes``
    positions per key.  ``seed`` makes the filters of a cascade independent."""

    def __init__(self, keys: DataFrame, count: int, chance: float, seed: int):
        per_key = -math.log2(chance)
        self.bits = 64 * math.ceil(max(1, count) * per_key / math.log(2) / 64)
        self.hashes, self.seed = max(1, round(per_key)), seed
        placed = keys.select(F.explode(F.array(*self._positions(F.col("key")))).alias("at"))
        words = (placed.select((F.col("at").bitwiseAND(F.lit(63))).cast("int").alias("bit"),
                               F.floor(F.col("at") / 64).alias("word"))
                 .select("word", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")).alias("set"))
                 .unionByName(keys.sparkSession.range(self.bits // 64)
                              .select(F.col("id").alias("word"), F.lit(0).cast("long").alias("set"))))
        self.words = stored(words.groupBy("word").agg(F.bit_or("set").alias("set")), "url_filter")

    def _positions(self, key: Column) -> list[Column]:
        first, step = (F.xxhash64(F.lit(2 * self.seed + i), key) for i in range(2))
        return [F.pmod(F.pmod(first, F.lit(self.bits)) + i * F.pmod(step, F.lit(self.bits)), F.lit(self.bits))
                for i in range(self.hashes)]

    def may_hold(self, key: Column) -> Column:
        table = (self.words.agg(F.array_sort(F.collect_list(F.struct("word", "set"))).alias("all"))
                 .select(F.col("all.set")).scalar())
        tests = [F.call_function("getbit", F.element_at(table, (F.floor(at / 64) + 1).cast("int")),
                                 at.bitwiseAND(F.lit(63)).cast("int")) == 1 for at in self._positions(key)]
        result = tests[0]
        for test in tests[1:]:
            result = result & test
        return result


def build_cascade(keys: DataFrame) -> list[BloomFilter]:
    """Filters that tell the listed keys of ``keys(key, listed)`` from the rest."""
    inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
    held, others = inside.count(), outside.count()
    chance = min(0.5, held / (math.sqrt(2) * others)) if others and held else 0.5
    levels: list[BloomFilter] = []
    while held:
        level = BloomFilter(inside, held, chance, len(levels))
        levels.append(level)
        mistaken = stored(outside.where(level.may_hold(F.col("key"))), "url_filter")
        inside, outside = mistaken, inside
        held, chance = mistaken.count(), 0.5
    return levels


def is_listed(levels: list[BloomFilter], key: Column) -> Column:
    """Exact for every key that the cascade was built over."""
    result = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels) - 1, -1, -1):
        result = F.when(levels[depth].may_hold(key), result).otherwise(F.lit(depth % 2 == 1))
    return result


def judge_pages(pages: DataFrame, unwanted: tuple[str, ...] = UNWANTED_NAMES, rules=RULES,
                most_bits: int = MOST_FILTER_BITS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each of ``pages(page_id, url)``.

    The longest fitting rule decides; without one, a page is blocked if its
    host is listed, that is if one of its dot-separated names is unwanted.  A
    null address or one without ``://`` has an empty host and is allowed.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    names = F.array(*map(F.lit, unwanted)) if unwanted else F.array().cast("array<string>")
    hosts = stored(parsed.select(F.col("host").alias("key")).distinct()
                   .withColumn("listed", F.arrays_overlap(F.split("key", r"\."), names)), "url_filter")
    # About twenty bits per listed host cover all levels.
    parts = 1 + hosts.where("listed").count() * 20 // most_bits
    listed = F.lit(False)
    part = lambda key: F.pmod(F.xxhash64(F.lit(-1), key), F.lit(parts))
    for i in range(parts):
        levels = build_cascade(hosts.where(part(F.col("key")) == i))
        listed = F.when(part(F.col("host")) == i, is_listed(levels, F.col("host"))).otherwise(listed)
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    return parsed.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(
        verdict, F.when(listed, "block").otherwise("allow")).alias("verdict"))


def run_page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by rule or by the list of unwanted hosts."""
    return judge_pages(read_table(spark, folder, "pages"))


PAGE_VERDICTS_SQL = r"""
WITH parsed AS (
  SELECT page_id,
         coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*(/[^?#]*)', 1, 's'), '') AS path
  FROM pages),
ruled AS (
  SELECT *, CASE
    WHEN (host = 'example.net' OR ends_with(host, '.example.net')) AND starts_with(path, '/en/') THEN 'example.net/en/'
    WHEN (host = 'example.com' OR ends_with(host, '.example.com')) AND starts_with(path, '/de/') THEN 'example.com/de/'
    WHEN (host = 'org' OR ends_with(host, '.org')) AND starts_with(path, '/fr/') THEN 'org/fr/'
    WHEN (host = 'net' OR ends_with(host, '.net')) AND starts_with(path, '/') THEN 'net/' END AS rule
  FROM parsed)
SELECT page_id, host, path, rule, CASE
    WHEN rule IN ('net/', 'example.com/de/') THEN 'block'
    WHEN rule IS NOT NULL THEN 'allow'
    WHEN list_has_any(string_split(host, '.'), ['casino-win', 'cheap-pills', 'spam-farm']) THEN 'block'
    ELSE 'allow' END AS verdict
FROM ruled
"""
