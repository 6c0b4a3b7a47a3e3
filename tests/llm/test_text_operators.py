"""The text operators against plain Python versions, on rows made up here:
nulls, empty texts, copies, ties and columns with clashing names included."""

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.llm import (
    components, decontaminate, language, neighbours, packing, repeats, sharding, simhash, token_files,
    toxicity, url_filter)
from storelens.llm.run_index import RunIndex
from storelens.llm.words import token_map

random.seed(11)
PASSAGES = ["".join(random.choice("abcd é") for _ in range(random.randint(40, 90))) for _ in range(12)]


def made_up_text() -> str:
    return "".join(random.choice(PASSAGES)[random.randint(0, 9):] if random.random() < 0.6 else
                   " ".join(random.choice(["one", "Two,", "three.\n", "für", "x1"]) for _ in range(6))
                   for _ in range(random.randint(0, 5)))


TEXTS = {i * 7 % 1009: made_up_text() for i in range(300)} | {2000: None, 2001: "", 2002: " \n", 2003: PASSAGES[0] * 40}
TEXTS |= {3000 + i: "the same short text" for i in range(40)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x", 1, 0) for i, t in TEXTS.items()]
    # Columns that the operators use for themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, part int, shard int").cache()


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name: str, text, end: int) -> np.ndarray:
    from tokenizers import Tokenizer
    return np.array([*Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids, end])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_plain_ones(name):
    from tokenizers import Tokenizer
    signs = [*"aB'st re.,!12 \n\n  \t\réßñ×÷ŁЖ中… \u3000\u00a0\u0301 'llVE|<>x\x00\x1c\u0085²Ⅷ", "'s", " re", "\r\n"]
    texts = ["".join(random.choices(signs, k=random.randint(0, 25))) for _ in range(5000)]
    ids, bounds = token_map(tokenizer(name))(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer(name)).encode_batch(texts, add_special_tokens=False)
    assert all(ids[a:b].tolist() == p.ids for a, b, p in zip(bounds, bounds[1:], plain))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_latin_letter_keeps_its_ids_beside_marks(name):
    """All letters of two bytes that words are cut by, in random company."""
    from tokenizers import Tokenizer
    letters = [chr(c) for c in range(0xC0, 0x280)]
    texts = ["DENİZLİ.", "DENİZLİ'DE 5İ", *("".join(random.choices([*letters, "İ", *"aB'.- 1\n"], k=12)) for _ in range(30_000))]
    ids, bounds = token_map(tokenizer(name))(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer(name)).encode_batch(texts, add_special_tokens=False)
    assert all(ids[a:b].tolist() == p.ids for a, b, p in zip(bounds, bounds[1:], plain))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_added_tokens_in_texts_get_their_id(name):
    from tokenizers import Tokenizer
    texts = ["one two", "a <|endoftext|> b", "<|startoftext|>", None, "<|endoftext|><|endoftext|>\n", "<|EndOfText|>", "", "end"]
    ids, bounds = token_map(tokenizer(name))(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [p.ids for p in plain]


@pytest.mark.parametrize("n", [0, 1, 5, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("most", [2, 300, 50_000, 2**32])
def test_packed_ids_round_trip(n, most):
    ids = np.random.default_rng(n).integers(0, most, n).astype(np.uint32)
    ids[:n // 3] %= 3
    assert (token_files.unpack_ids(*token_files.pack_ids(ids), n) == ids).all()


def test_token_files(docs):
    found = token_files.read_token_files(token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json")))
    start = 0
    for row in found.orderBy("doc_id").collect():
        ids = plain_ids("byte_bpe_50k.json", TEXTS[row.doc_id], 0)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert (np.frombuffer(row.ids, "<u4") == ids).all()
        start += len(ids)


def test_packing_keeps_every_token_and_the_mixture(docs):
    pieces = packing.pack(docs, tokenizer("word_bpe_49k.json"), length=256, quantum=32).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == set(TEXTS)
    for doc_id, parts in by_doc.items():
        ids, at = plain_ids("word_bpe_49k.json", TEXTS[doc_id], 1).astype("<u4"), 0
        for p in sorted(parts, key=lambda p: p.start):
            assert (p.start, p.ids_crc32) == (at, zlib.crc32(ids[at:at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    lengths = []
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        lengths.append(at)
    assert sum(n < 256 for n in lengths) <= 1
    total = sum(p.length for p in pieces)
    half = max(by_sequence) // 2
    for source in {p.source for p in pieces}:
        share = sum(p.length for p in pieces if p.source == source) / total
        early = sum(p.length for p in pieces if p.source == source and p.sequence_id < half)
        assert abs(early - share * half * 256) < 256


def test_smallest_capacity_is_least():
    from itertools import combinations_with_replacement
    for _ in range(100):
        sizes, shards = np.array(random.choices([1, 2, 3, 9, 30], k=random.randint(1, 8))), random.randint(1, 5)
        cuts = combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(int(sizes[a:b].sum()) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)
        capacity = sharding.smallest_capacity(sizes, shards)
        ends = [0, *sharding.cut_positions(sizes, shards, capacity)]
        assert capacity == best and ends[-1] == len(sizes)
        assert max(sizes[a:b].sum() for a, b in zip(ends, ends[1:])) <= capacity


def test_shards(docs):
    rows = sharding.shard_by_size(docs).toPandas()
    assert sorted(rows.doc_id) == sorted(TEXTS)
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))


def test_shards_around_a_very_common_text(spark, monkeypatch):
    """The search gathers few rows, and cuts as if it had seen all groups."""
    from pyspark.sql.classic.dataframe import DataFrame
    monkeypatch.setattr(sharding, "BIN_BITS", 4)
    monkeypatch.setattr(sharding, "SPLIT_BITS", 4, raising=False)
    texts = [f"{i} " * (1 + i % 7) for i in range(4000)]
    texts += ["common"] * (sum(len(t) + 1 for t in texts) // 14)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").cache()
    groups = table.groupBy(F.xxhash64("text").alias("g")).agg(F.sum(F.length("text") + 1).alias("size")).orderBy("g").collect()
    gathered, collect = [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda self: gathered.append(collect(self)) or gathered[-1])
    for shards in (3, 8):
        gathered.clear()
        found = sharding.shard_by_size(table, shards)
        assert max(map(len, gathered)) <= 16 * 4 * shards
        sizes = np.array([g["size"] for g in groups])
        cuts = sharding.cut_positions(sizes, shards, sharding.smallest_capacity(sizes, shards))
        want = [int(sizes[a:b].sum()) for a, b in zip([0, *cuts], cuts)]
        got = {r.shard: r.size for r in found.groupBy("shard").agg(F.sum("size").alias("size")).toLocalIterator()}
        assert [got.get(i, 0) for i in range(shards)] == want


def test_page_verdicts(spark):
    urls = {1: "http://a.example.net/en/1", 2: "HTTP://x.NET/", 3: "https://www.spam-farm.example.org/de/1?q",
            4: "https://b.example.org/fr/#t", 5: None, 6: "no address", 7: "http://example.com", 8: "a://evilnet/x"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages).collect()}
    assert got == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("x.net", "/", "net/", "block"),
        3: ("www.spam-farm.example.org", "/de/1", None, "block"), 4: ("b.example.org", "/fr/", "org/fr/", "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.com", "", None, "allow"),
        8: ("evilnet", "/x", None, "allow")}


def test_cascade_is_exact(spark):
    keys = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed")).cache()
    levels = url_filter.build_cascade(keys)
    assert len(levels) > 1
    assert keys.where(url_filter.is_listed(levels, F.col("key")) != F.col("listed")).count() == 0


def test_near_duplicates(docs):
    from xxhash import xxh64_intdigest

    def plain(text) -> int:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))

    prints, root = {i: plain(t) for i, t in TEXTS.items()}, {i: i for i in TEXTS}
    for _ in TEXTS:
        least = {i: min(root[j] for j in TEXTS if (prints[i] ^ prints[j]).bit_count() <= 3) for i in TEXTS}
        if least == root:
            break
        root = least
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in TEXTS}


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in components.components(chain).collect()} == {(i, 0) for i in range(1, 61)}


def test_run_index_finds_all_earlier_strings():
    draw = random.Random(3)
    for length in (8, 12, 50) * 20:
        base = bytes(draw.choice(b"ab\xff\0") for _ in range(120))
        texts = [bytearray(base[a:a + length + draw.randint(0, 40)]) for a in draw.choices(range(60), k=draw.randint(1, 25))]
        for text in texts[::2]:
            text[draw.randrange(len(text))] ^= 1
        texts, docs = list(map(bytes, texts)), [draw.randint(0, 9) for _ in texts]
        first: dict[bytes, int] = {}
        strings = [(i, j, text[j:j + length]) for i, text in enumerate(texts) for j in range(len(text) - length + 1)]
        for i, _, string in strings:
            first[string] = min(first.get(string, 9), docs[i])
        found = RunIndex(texts, np.array(docs), length).repeated(len(texts))
        assert list(zip(*map(np.ndarray.tolist, found))) == [(i, j) for i, j, s in strings if first[s] < docs[i]]


def test_only_stretches_that_can_share_a_string_are_indexed():
    draw = random.Random(4)

    def letters(size):
        return bytes(draw.choices(range(97, 123), k=size))

    # Stretches around one anchor: any 50 bytes of them have it as their least hash.
    text = letters(3000)
    _, _, first, last = repeats.anchor_runs(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    a, b = max(zip(first, last), key=lambda run: run[1] - run[0])
    stretch = text[a:b]
    least = repeats.window_anchors(np.frombuffer(stretch, np.uint8))[0]
    texts, strings = [], []
    while len(texts) < 300:
        cut, to = sorted(draw.choices(range(len(stretch) + 1), k=2))
        other = letters(cut) + stretch[cut:to] + letters(len(stretch) - to)
        if set(repeats.window_anchors(np.frombuffer(other, np.uint8))) == {least}:
            texts.append(other)
            strings.append({other[i:i + 50] for i in range(len(other) - 49)})
    docs = np.array([draw.randint(0, 200) for _ in texts])
    late, met = repeats.may_share(texts, docs)
    for i, mine in enumerate(strings):
        sharing = [docs[j] for j, others in enumerate(strings) if docs[j] != docs[i] and mine & others]
        assert met[i] or not sharing
        assert late[i] or not any(doc < docs[i] for doc in sharing)
    assert met.sum() < len(texts)


@pytest.mark.parametrize("crowd, size", [(2, 3), (2, 10_000), (2000, 10_000)])
def test_repeated_passages(docs, monkeypatch, crowd, size):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "INDEX_STRETCHES", size)
    raw, first, want = {i: (t or "").encode() for i, t in TEXTS.items()}, {}, {}
    for i in sorted(raw):
        for j in range(len(raw[i]) - 49):
            first.setdefault(raw[i][j:j + 50], i)
    for i, text in raw.items():
        gone = bytearray(len(text))
        for j in range(len(text) - 49):
            if first[text[j:j + 50]] < i:
                gone[j:j + 50] = b"\1" * 50
        want[i] = (len(text), sum(gone), sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone)),
                   hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest())
    got = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got} == want


def test_repeated_passages_keep_rows_with_missing_or_shared_ids(spark):
    from corpus_pipeline import cut_repeated_passages
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(20)) for name in ("one", "two", "three", "four"))
    rows = [(1, one, "en", "a"), (2, one, "en", "b"), (2, two, "de", "c"), (None, three, "fr", "d"),
            (None, one, "en", "e"), (3, four, None, "f"), (3, four, None, "f")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = [tuple(r)[:4] for r in cut_repeated_passages(spark, table, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], *rows[2:4], *rows[5:]], key=str)
    assert repeats.remove_repeats(table).count() == len(rows)


def test_leaks(spark):
    items = [(i, " ".join(f"w{random.randint(0, 99)}" for _ in range(12)) + ". Answer " + f"a{i} b{i}.") for i in range(30)]
    texts = [(1, "filler words here " * 9 + items[3][1].upper() + " more filler"), (2, "filler " * 50), (3, None),
             (4, items[5][1].split(". ")[0]), (5, "")]
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame([*items, (99, None)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 3)]


def test_splitting_the_items_changes_no_score(spark, monkeypatch):
    items = [(i, " ".join(f"w{random.randint(0, 99)}" for _ in range(9 + i % 5)) + f". Answer a{i} b{i}.") for i in range(40)]
    items += [items[7], (7, "other words. Under the same id."), (None, "no id here. None at all.")]
    # Half-copied items stand near the threshold; long texts and clashing columns are odd rows.
    texts = [(i, " ".join(t.split()[: 5 + i % 9]) + " " + t.split(". ")[1], 0) for i, t in items if i is not None]
    texts += [texts[3], (100, "filler " * 200_000 + items[3][1], 1), (None, items[4][1], 2)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, item_id int")
    table = spark.createDataFrame(items, "item_id long, text string")
    scores = lambda: sorted(map(tuple, decontaminate.find_leaks(docs, table).collect()), key=str)
    whole = scores()
    assert {(100, 3), (None, 4)} <= {s[:2] for s in whole}
    monkeypatch.setattr(decontaminate, "MOST_ITEMS", 9)
    split = scores()
    assert [s[:2] for s in split] == [s[:2] for s in whole]
    assert np.allclose([s[2:] for s in split], [s[2:] for s in whole])


def test_one_rejection_rule_for_all_lengths(spark):
    samples = {"a": b"one two three four five six seven " * 20, "b": b"uno due tre quattro cinque sei sette " * 20}
    texts = [(1, "one two three"), (2, "uno due tre quattro " * 5000), (3, "zq xj " * 3), (3, "zq xj " * 3), (4, "12 34"), (5, None), (6, "")]
    found = language.identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), samples).collect()
    assert [(r.doc_id, r.rejected) for r in found] == [(1, False), (2, False), (3, False), (3, False), (4, True), (5, True), (6, True)]
    assert [r.lang_pred for r in found[:2]] == ["a", "b"]


def test_search_finds_all_above_the_threshold():
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(random.choices(words, k=9)) + ". " + " ".join(random.choices(words, k=3))) for i in range(300)]
    spread = Counter(w for _, text in items for w in set(sum(decontaminate.item_parts(text), [])))
    index = decontaminate.ItemIndex(items, decontaminate.Wording(300, 24.0, spread))
    for _ in range(100):
        terms = [index.terms[w] for w in random.sample(words, random.randint(1, 30)) if w in index.terms]
        scores = np.zeros(300)
        for t in terms:
            scores[index.items[t]] += index.weights[t]
        found = {i for i, _ in index.search(terms, 0.4)}
        assert set(np.flatnonzero(scores >= 0.4 + 1e-9)) <= found <= set(np.flatnonzero(scores >= 0.4 - 1e-9))


def test_long_texts_are_searched_in_little_memory(monkeypatch):
    items = [(i, f"made up question {i} q{i} r{i} s{i}. Answer a{i} b{i}.") for i in range(500)]
    spread = Counter(w for _, text in items for w in set(sum(decontaminate.item_parts(text), [])))
    index = decontaminate.ItemIndex(items, decontaminate.Wording(500, 12.0, spread))
    filler = ["filler " * n for n in (1, 50_000, 33, 150_000, 0, 7)]
    numbers, bounds = decontaminate._word_numbers(index)(pa.array([f + items[i][1] + " " + f for i, f in enumerate(filler)]))

    def search() -> list:
        return list(decontaminate.leaks_in(numbers, bounds, index, 0.6, 0.7))

    tracemalloc.start()
    found = search()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [leak[:2] for leak in found] == [(i, i) for i in range(6)]
    assert peak < 60e6
    # Passages that reach from one range into the next are found too.
    for most in (1, 1500, 3500):
        monkeypatch.setattr(decontaminate, "MOST_BOUNDS", most)
        assert search() == found


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 12)).round(3)
    vectors[300:400] = vectors[300]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for query, mine in found.groupby("query_id"):
        off = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(600), off)) if i != query][:10]
        hits += len(set(best) & set(mine.vec_id))
        assert (mine.sort_values("rank").score.to_numpy() == off[mine.sort_values("rank").vec_id]).all()
    assert found.query_id.nunique() == 6 and hits >= 54


def test_languages_and_toxicity_on_held_out_texts(spark):
    """Two made-up languages and a made-up insult."""
    sounds = {"aa": ["bal", "do", "mir", "ta"], "bb": ["shu", "wek", "zzi", "och"]}
    rows = []
    for i in range(600):
        lang, toxic = random.choice(["aa", "bb"]), int(random.random() < 0.3)
        words = ["".join(random.choices(sounds[lang], k=random.randint(1, 3))) for _ in range(60)]
        if toxic:
            words[random.randint(0, 59)] = "Grobnik!"
        rows.append((i, " ".join(words), lang, toxic))
    rows += [(1000, None, "aa", 0), (1001, "", None, None), (1002, "12 34 !", "bb", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()
    known, new = table.where("doc_id % 4 != 0"), table.where("doc_id % 4 = 0 or doc_id >= 1000")
    samples = language.learn_languages(known)
    truth = {r[0]: r for r in rows}
    langs = {r.doc_id: r for r in language.identify_languages(new, samples).collect()}
    assert all(r.lang_pred == truth[i][2] for i, r in langs.items() if i < 1000)
    assert all(langs[i].lang_pred == "und" and langs[i].rejected for i in (1000, 1001, 1002))
    scores = toxicity.score_toxicity(new, toxicity.learn_toxicity(known, samples), samples).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert np.mean([r.predicted == truth[r.doc_id][3] for r in scores if r.doc_id < 1000]) > 0.95


def test_thresholds_cover_all_labelled_texts(spark):
    """More labelled texts than the network is trained on; words and insult are made up."""
    words = {"aa": ["balmi", "dorta", "mirdo", "tabal"], "bb": ["shuwek", "zzioch", "wekzzi", "ochshu"]}
    rows = [(i, " ".join([*random.choices(words[lang], k=20), *["grobnik"] * (i % 10 == 0)]), lang, int(i % 10 == 0))
            for i in range(800) for lang in [("aa", "bb")[i // 10 % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()
    samples = language.learn_languages(table)
    net = toxicity.learn_toxicity(table, samples, sample=40)
    assert set(net.shift) == {"", "aa", "bb"}
    counts = toxicity.count_logits(table, net, samples).groupBy("lang").agg(F.sum("clean"), F.sum("toxic")).collect()
    assert {tuple(r) for r in counts} == {("aa", 360, 40), ("bb", 360, 40)}


def test_empty_tables(docs, spark):
    none = docs.where("false").withColumn("lang", F.lit("x")).withColumn("toxic", F.lit(1))
    assert token_files.read_token_files(token_files.write_token_files(none, tokenizer("byte_bpe_50k.json"))).count() == 0
    assert packing.pack(none, tokenizer("word_bpe_49k.json")).count() == 0
    assert sharding.shard_by_size(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    samples = language.learn_languages(none)
    assert language.identify_languages(docs, samples).where("not rejected").count() == 0
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(none, samples), samples).where("predicted = 1").count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(docs, items).count() == 0
    assert url_filter.judge_pages(spark.createDataFrame([], "page_id long, url string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0
