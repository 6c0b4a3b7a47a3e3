"""Repair of conversations and their prefix trie.  All turns are made up for
the test."""

import hashlib
import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from storelens.llm import dialogues, prefix_trie
from storelens.llm.dialogues import repair_conversations, repair_reports

TURNS = "conv_id long, turn long, role string, text string, step int, shard int, fault string"


def turns_of(spark, conversations: dict):
    return spark.createDataFrame([(c, n, role, text, 1, 2, "x") for c, turns in conversations.items()
                                  for n, role, text in turns], TURNS)


def roles_fit(initials: str) -> bool:
    pairs = initials[1:] if initials[:1] == "s" else initials
    return not initials or (len(pairs) > 0 and pairs == "ua" * (len(pairs) // 2))


def cheapest(turns: list[tuple]) -> tuple[int, str]:
    """Cost and letters of the best repair, by trying every one that inserts
    at most two turns in a place."""
    gaps = ["", "u", "a", "ua", "au"]
    best = None
    options = [[("D", "")] if fault in ("blank", "duplicate") else
               [("D", ""), ("K", role[:1]), ("R", "u"), ("R", "a")] for role, fault in turns]
    for own in itertools.product(*options):
        cost = sum({"D": 2, "K": 0, "R": 1}[e] + 5 * (e != "D" and fault == "truncated")
                   for (e, _), (_, fault) in zip(own, turns))
        if best and cost > best[0]:
            continue
        for before in itertools.product(gaps, repeat=len(turns) + 1):
            total = cost + 5 * sum(map(len, before))
            if best and total > best[0]:
                continue
            initials = "".join(b + i for b, (_, i) in zip(before, own)) + before[-1]
            if roles_fit(initials):
                letters = "".join("I" * len(b) + e for b, (e, _) in zip(before, own)) + "I" * len(before[-1])
                best = min(best or (total, letters), (total, letters))
    return best


def first_faults(turns: list[tuple]) -> list:
    faults, seen = [], set()
    for _, role, text in turns:
        key, body = (role, text), (text if text is not None else " ").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if key in seen else None if body[-1] in ".!?" else "truncated")
        seen.add(key)
    return faults


def test_repairs_are_the_cheapest(spark):
    random.seed(8)
    made = {c: [(n, random.choice(["system", "user", "assistant", "user", "assistant", "tool"]),
                 random.choice(["One.", "Two!", "Three", "Four?", "  ", f"{n} five."])) for n in range(random.randint(1, 4))]
            for c in range(120)}
    reports = {r.conv_id: r for r in repair_reports(turns_of(spark, made)).collect()}
    edits = defaultdict(list)
    for r in repair_conversations(turns_of(spark, made)).collect():
        edits[r.conv_id].append(r)
    for c, turns in made.items():
        faults = first_faults(turns)
        report = reports[c]
        assert (report.cost, report.audit) == cheapest([(role, f) for (_, role, _), f in zip(turns, faults)]), turns
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        left = [r for r in sorted(edits[c], key=lambda r: r.step) if r.edit != "Delete"]
        assert roles_fit("".join(r.role[0] for r in left))
        assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in left).encode()).hexdigest()


def test_odd_turns(spark):
    made = {1: [(None, None, None), (3, "user", "Hi."), (3, "user", "Hi."), (7, "assistant", "Yes." + " " * 50_000 + "\n")],
            2: [(None, "user", "A."), (None, "assistant", "B.")]}
    report = {r.conv_id: r for r in repair_reports(turns_of(spark, made)).collect()}
    assert (report[1].gaps, report[1].blank, report[1].duplicate, report[1].audit) == (3, 1, 1, "DKDK")
    # Turns without a number are taken by role: the assistant's comes first.
    assert (report[2].gaps, report[2].illegal, report[2].cost, report[2].audit) == (0, 0, 2, "RR")
    assert repair_reports(turns_of(spark, made).limit(0)).collect() == []


def test_huge_conversation_is_kept_in_files(monkeypatch):
    """The same edits whether turns and the way back stay in memory or not."""
    turns = [(n, random.choice(["user", "assistant", "tool"]), f"{n}.", None) for n in range(5000)]
    columns = list(zip(*turns))
    batches = [pa.RecordBatch.from_arrays([pa.array([9] * 500), *[pa.array(c[i:i + 500]) for c in columns[:3]],
                                           pa.array(columns[3][i:i + 500], pa.string())],
                                          names=["conv_id", "turn", "role", "text", "fault"]) for i in range(0, 5000, 500)]
    in_memory = list(dialogues._edits(iter(batches)))
    monkeypatch.setattr(dialogues, "HELD_BYTES", 600)
    assert list(dialogues._edits(iter(batches))) == in_memory


# ---------------------------------------------------------------------------

def plain_trie(made: dict) -> set:
    members, length = defaultdict(list), {}
    for c, turns in sorted(made.items()):
        said = [(role or "", text or "") for _, role, text in turns]
        length[c] = len(said)
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for key in members:
        if key:
            children[key[:-1]] += 1
    for key, of_key in members.items():
        for d in range(len(key) + 1):
            leaves[key[:d]] += key not in children
            saved[key[:d]] += (len(of_key) - 1) * len(key[-1][1]) if key else 0
    return {(m[0], len(k), members[k[:-1]][0] if k else None, len(m), children.get(k, 0), leaves[k], saved[k],
             hashlib.sha256(",".join(str(c) for c in m if length[c] == len(k)).encode()).hexdigest())
            for k, m in members.items()}


@pytest.fixture(scope="module")
def shared_starts():
    random.seed(2)
    lines = ["", "Hello.", "Tell me more, é.", "😀", None]
    made = {c: [(n, random.choice(["user", None]), random.choice(lines)) for n in range(random.choice([1, 2, 3, 6]))]
            for c in random.sample(range(-3000, 9000), 300)}
    return made | {c: [(0, "user", "Hello."), (1, "assistant", "Bye.")] for c in range(20_000, 23_000, 7)}


def test_trie_equals_a_plain_one(spark, shared_starts):
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns_of(spark, shared_starts)).collect()} == plain_trie(shared_starts)


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(5,), (6,), (6,)], "conv_id long")
    turns = turns_of(spark, {6: [(None, "user", "Hi.")]})
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()} == plain_trie({5: [], 6: [(0, "user", "Hi.")]})
    assert prefix_trie.prefix_trie(turns.limit(0), ids.limit(0)).collect() == []
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []


def test_blocks_of_positions_give_the_same_nodes(monkeypatch):
    """A conversation of many turns is walked in several blocks."""
    random.seed(4)
    rows = [(0, p, bit, None if p == 0 else random.choice([b"a", b"b"]), 1)
            for p in range(60) for bit in range(8) if p < 10 * (bit + 1)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["shard", "position", "bit", "digest", "chars"])
    at_once = list(prefix_trie._shard_nodes(iter([batch])))
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 20)
    assert sorted(prefix_trie._shard_nodes(iter([batch]))) == sorted(at_once)
