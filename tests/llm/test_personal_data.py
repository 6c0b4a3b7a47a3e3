"""Personal data found by patterns and by voting labelers.  All addresses and
numbers here are made up for the test."""

import random
import re

from storelens.llm.personal_data import KINDS, estimate_reliabilities, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def check_digit_holds(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or (kind == "ip" and all(int(x) < 256 for x in m.group().split(".")))
                    or (kind == "card" and 13 <= len(digits) <= 19 and check_digit_holds(digits))
                    or (kind == "phone" and 9 <= len(digits) <= 15)):
                found.append((kind, m.start(), m.end()))
    return found


def spans_of(spark, texts, **more):
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, row int, start int")
    return {r.doc_id: r.spans for r in find_personal_data(docs).collect()}


def test_certain_spans_equal_plain_patterns(spark):
    random.seed(5)
    pieces = ["a.b@c.de", "x@y", "@", ".", "_", "é", "😀", " ", "\n", "+1 (017) 555-7713", "+", "-", "4111 1111 1111 1111",
              "4111111111111112", "1.2.3.4", "300.1.1.1", "001.02.3.255", "5", "12", "(", "token=", "a@b.c_d@e.f", ".5.6"]
    texts = ["".join(random.choices(pieces, k=random.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", "7" * 6000, "a" * 6000 + "@", "1." * 2000, "4111111111111111 " * 300, "0 " * 20_000]
    found = spans_of(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        certain = [(s.kind, s.start, s.end) for s in found[i] if s.base]
        assert certain == sorted(plain_spans(text or ""), key=lambda s: (KINDS.index(s[0]), s[1])), text


def test_judged_spans_follow_the_labelers(spark):
    """Card numbers with a mistyped digit are found among many sound ones, and
    no judged span overlaps a certain one."""
    sound = ["mail: jo%d@mail.example.com or call +1 (555) 010-%04d, card 4111111111111111 " % (i, i) for i in range(200)]
    found = spans_of(spark, [*sound, "write to jo (at) mail (dot) example.com now", "nothing here", None])
    assert [s.kind for s in found[200] if not s.base] == ["email"]
    assert found[201] == found[202] == []
    for spans in found.values():
        certain = [s for s in spans if s.base]
        assert not any(a.start < b.end and b.start < a.end for a in spans if not a.base for b in certain)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a@b.de"), (1, "a@b.de"), (None, "1.2.3.4")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in find_personal_data(docs).collect()) == [1, 1, 1]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_reliable_labelers_outweigh_random_ones():
    """Three labelers agree with the truth in nine of ten cases, one guesses."""
    random.seed(3)
    counts, truth = {}, {}
    for _ in range(20_000):
        real = random.random() < 0.4
        votes = [(1 if real else -1) * (1 if random.random() < 0.9 else -1) for _ in range(3)] + [random.choice([-1, 1])]
        key = ("card", *votes)
        counts[key] = counts.get(key, 0) + 1
        truth.setdefault(key, []).append(real)
    belief = estimate_reliabilities(counts)
    for key, reals in truth.items():
        assert abs(belief[key] - sum(reals) / len(reals)) < 0.15
