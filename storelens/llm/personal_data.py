"""Find personal data (e-mail and IP addresses, card and phone numbers) in texts.

Patterns give the certain spans.  What looks alike but fails a pattern's test,
such as a number with a wrong check digit or an address written with "(at)",
is judged by weak supervision: several labelers vote on every candidate
(format, lists of known prefixes, words before it, the characters around it,
variety of its digits), expectation-maximisation estimates from all votes how
far each labeler can be trusted, and a span classifier learns from the labels
so weighted.  All of it is DataFrame functions.

Null text counts as empty; a document without spans keeps its row, and so does
each copy of a repeated row.  An empty table gives an empty result.  Patterns
run in time proportional to the text, also on very long runs of digits or
letters.  Only ``doc_id`` and ``text`` are read, whatever other columns are
called.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import documents, stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "A-Za-z0-9._%+-"
#: Where a run of address characters starts, or where the last match ended:
#: a match can start nowhere else, and long runs are read only once.
_RUN_START = rf"(?:(?<![{_LOCAL}])|\G)"


@dataclass(frozen=True)
class Pattern:
    """What to look for; ``certain`` patterns give spans that need no judging
    once they pass their kind's test."""
    kind: str
    regex: str
    certain: bool = True


PATTERNS = (
    Pattern("email", rf"{_RUN_START}[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++"),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    Pattern("email", rf"{_RUN_START}[{_LOCAL}]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++"
                     r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++", certain=False),
    Pattern("phone", r"(?<![0-9+().-])\(?0[1-9][\x20().0-9-]+[0-9]", certain=False),
)

#: Known endings of mail addresses, first digits of card issuers and country calling codes.
MAIL_ENDINGS = "com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|be|nl|ca|us"
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|3[0568]|6011|65|62"
CALLING_CODES = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
#: Networks that address no person's machine: this host, loopback, multicast and beyond.
IDLE_NETWORKS = r"(?:0|127|22[4-9]|23[0-9]|24[0-9]|25[0-5])\."

#: Words before a span that speak for personal data, and against it.
CUES = (r"(?i)\b(?:e-?mail|mail|contact|reach|write|phone|tel|mobile|call|fax|card|visa|account|"
        r"ip|address|from|host)\W{0,3}$")
COUNTER_CUES = r"(?i)\b(?:version|isbn|issn|section|page|chapter|build|order|item|ref|id|no|nr)\W{0,3}$"

LABELERS = ("format", "known", "cue", "alone", "varied")
BUCKETS = 256
FEATURES = 5
EM_ROUNDS = 30


def _candidates(docs: DataFrame) -> DataFrame:
    """One row per match of each pattern, with the characters around it, and
    one row without a match for documents that have none.  ``row`` numbers the
    documents; the table is written once, so that the numbers stay."""
    base = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    found = base.select("*", *[F.regexp_extract_all("text", F.lit(p.regex), 0).alias(f"found{i}")
                               for i, p in enumerate(PATTERNS)])
    # The text between the matches tells where each match lies.
    split = found.select("row", "doc_id", *[f"found{i}" for i in range(len(PATTERNS))], *[
        F.when(F.size(f"found{i}") > 0, F.split("text", p.regex, -1)).alias(f"between{i}")
        for i, p in enumerate(PATTERNS)])

    def spans(i: int) -> Column:
        between = F.col(f"between{i}")
        return F.transform(f"found{i}", lambda m, n: F.struct(
            F.lit(i).alias("pattern"), n.alias("n"), F.length(F.get(between, n)).alias("gap"), m.alias("match"),
            F.right(F.get(between, n), F.lit(24)).alias("before"),
            F.left(F.get(between, n + 1), F.lit(12)).alias("after")))

    return stored(split.select("row", "doc_id", F.explode_outer(F.concat(*map(spans, range(len(PATTERNS))))).alias("c"))
                  .select("row", "doc_id", "c.*"), "personal_data")


def _luhn(digits: Column) -> Column:
    """Whether up to 19 digits end in their check digit."""
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for i in range(1, 21):
        d = F.substring(padded, i, 1).cast("int")
        total = total + (d * 2 - F.when(d > 4, 9).otherwise(0) if i % 2 else d)
    return total % 10 == 0


def _placed(candidates: DataFrame) -> DataFrame:
    """Candidates with kind, place in code points and whether they are certain
    (``base``); matches that fail their kind's test and cannot be judged go."""
    order = Window.partitionBy("row", "pattern").orderBy("n")
    kind = F.get(F.array(*[F.lit(p.kind) for p in PATTERNS]), F.col("pattern"))
    certain = F.get(F.array(*[F.lit(p.certain) for p in PATTERNS]), F.col("pattern"))
    digits = F.regexp_replace("match", "[^0-9]", "")
    n = F.length("digits")
    passes = (F.when(F.col("kind") == "email", True)
              .when(F.col("kind") == "ip", F.col("match").rlike(
                  r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"))
              .when(F.col("kind") == "card", F.when(n.between(13, 19), _luhn(F.col("digits"))).otherwise(False))
              .otherwise(n.between(9, 15)))
    return (candidates.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(order))
            .withColumn("start", F.col("end") - F.length("match"))
            .withColumn("kind", kind).withColumn("certain", certain).withColumn("digits", digits)
            .withColumn("passes", passes)
            .withColumn("base", F.coalesce(F.col("certain") & F.col("passes"), F.lit(False)))
            .withColumn("judged", F.coalesce(F.col("base") | (~F.col("certain") & F.col("passes"))
                                             | ((F.col("kind") == "card") & n.between(13, 19)), F.lit(False))))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(no, -1).when(yes, 1).otherwise(0)


def _votes(placed: DataFrame) -> DataFrame:
    """Each labeler's vote: 1 for personal data, -1 against, 0 for none."""
    kind, match, before, after = (F.col(c) for c in ("kind", "match", "before", "after"))
    known = (F.when(kind == "email", _vote(match.rlike(rf"(?i)[.\])]\x20?(?:{MAIL_ENDINGS})$"), F.lit(False)))
             .when(kind == "ip", _vote(F.lit(True), match.rlike(f"^{IDLE_NETWORKS}")))
             .when(kind == "card", _vote(F.lit(True), ~F.col("digits").rlike(f"^(?:{CARD_ISSUERS})")))
             .otherwise(_vote(match.rlike(f"^{CALLING_CODES}"), F.lit(False))))
    variety = F.size(F.array_distinct(F.split("digits", "")))
    return placed.select(
        "*", _vote(F.col("base"), F.col("certain") & ~F.col("passes")).alias("format"), known.alias("known"),
        _vote(before.rlike(CUES), before.rlike(COUNTER_CUES)).alias("cue"),
        _vote(F.lit(True), before.rlike(r"[\p{L}0-9_=/#]$") | after.rlike(r"^[\p{L}0-9_=/]")).alias("alone"),
        F.when(kind == "email", 0).otherwise(_vote(variety > 4, variety < 3)).alias("varied"))


def estimate_reliabilities(counts: dict[tuple, int], rounds: int = EM_ROUNDS) -> dict[tuple, float]:
    """Probability that a candidate is personal data, for each combination of
    kind and votes, by expectation-maximisation over how often each occurs.

    A labeler's reliability is its share of each vote among true and among
    false candidates of the kind.  There are at most four kinds times three
    votes to the power of the labelers, whatever the size of the corpus."""
    belief = {key: 1 / (1 + math.exp(-sum(key[1:]))) for key in counts}
    for _ in range(rounds):
        seen: dict[tuple, float] = {}
        for key, n in counts.items():
            for truth, p in ((1, belief[key]), (0, 1 - belief[key])):
                for place in [(key[0], truth), *((key[0], truth, i, v) for i, v in enumerate(key[1:]))]:
                    seen[place] = seen.get(place, 0.0) + n * p
        for key in counts:
            odds = math.log((seen[key[0], 1] + 1) / (seen[key[0], 0] + 1))
            for i, v in enumerate(key[1:]):
                share = [(seen.get((key[0], t, i, v), 0.0) + 1) / (seen[key[0], t] + 3) for t in (0, 1)]
                odds += math.log(share[1] / share[0])
            belief[key] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def _features(voted: DataFrame) -> DataFrame:
    """A span's features, each hashed to one of ``BUCKETS``: its shape, its
    length, the word before it, the characters after it, and its first digits."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("match", "[0-9]", "9"), r"\p{L}+", "a"), "(.)\\1+", "$1")
    parts = [shape, F.length("match").cast("string"), F.lower(F.regexp_extract("before", r"(\p{L}*)\W*$", 1)),
             F.regexp_replace(F.left("after", F.lit(2)), r"\p{L}", "a"), F.left("digits", F.lit(1))]
    return voted.withColumn("features", F.array(*[
        F.pmod(F.xxhash64("kind", part), F.lit(BUCKETS)).cast("int") for part in parts]))


def _learn(featured: DataFrame) -> tuple[float, list[list[float]]]:
    """Naive Bayes weights from every judged candidate, by the labelers'
    estimated truth: a start value and ``FEATURES`` x ``BUCKETS`` log odds."""
    judged = featured.where("judged")
    counts = {tuple(r)[:-1]: r["n"] for r in
              judged.groupBy("kind", *LABELERS).agg(F.count(F.lit(1)).alias("n")).collect()}
    belief = estimate_reliabilities(counts)
    if not belief:
        return 0.0, [[0.0] * BUCKETS] * FEATURES
    schema = "kind string, " + ", ".join(f"{name} int" for name in LABELERS) + ", p double"
    truth = featured.sparkSession.createDataFrame([(*key, p) for key, p in belief.items()], schema)
    sums = (judged.join(F.broadcast(truth), ["kind", *LABELERS])
            .select("p", F.posexplode("features").alias("f", "bucket"))
            .groupBy("f", "bucket").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect())
    yes = sum(r["yes"] for r in sums) / FEATURES
    no = sum(r["no"] for r in sums) / FEATURES
    weights = [[0.0] * BUCKETS for _ in range(FEATURES)]
    for r in sums:
        weights[r["f"]][r["bucket"]] = math.log((r["yes"] + 1) / (yes + BUCKETS)) - math.log((r["no"] + 1) / (no + BUCKETS))
    return math.log((yes + 1) / (no + 1)), weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    (``rank``, ``start``, ``end``, ``kind``, ``base``) by kind, then start.

    Places count code points, the end is exclusive.  ``base`` marks spans that
    the patterns give for certain; the others are those that the classifier
    takes for personal data and that overlap no base span."""
    featured = stored(_features(_votes(_placed(_candidates(docs)))).drop("before", "after", "match", "digits"),
                      "personal_data")
    start, weights = _learn(featured)
    score = F.lit(start)
    for f, of_feature in enumerate(weights):
        score = score + F.get(F.array(*map(F.lit, of_feature)), F.get("features", F.lit(f)))
    kept = (featured.withColumn("taken", F.col("base") | (F.col("judged") & (score > 0)))
            .withColumn("base_start", F.when(F.col("base"), F.col("start")))
            .withColumn("base_end", F.when(F.col("base"), F.col("end"))))
    by_start = "OVER (PARTITION BY row ORDER BY start, base DESC, `end`"
    reached = F.expr(f"max(base_end) {by_start} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    following = F.expr(f"lead(base_start) IGNORE NULLS {by_start})")
    overlaps = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    span = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank"),
                    "start", "end", "kind", "base")
    return (kept.withColumn("overlaps", overlaps)
            .withColumn("span", F.when(F.col("base") | (F.col("taken") & ~F.col("overlaps")), span))
            .groupBy("row", "doc_id").agg(F.array_sort(F.collect_list("span")).alias("spans")).drop("row"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def run_personal_data(spark, folder):
    """Personal data in each document: certain spans by kind, their digest, and all spans."""
    certain = F.filter("spans", lambda s: s["base"])
    return find_personal_data(documents(spark, folder)).select(
        "doc_id",
        *[_count(certain, k).alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
