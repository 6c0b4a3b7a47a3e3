"""Find faults in conversations and repair them with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn.  Each turn is kept, given another role or
deleted, and empty turns can be inserted; blank turns and repeated ones must
go, and a turn that breaks off costs extra unless deleted.

The turns of a conversation are brought together and sorted once, and read as
a stream over Arrow batches.  Dynamic programming carries four states (what the
repaired turns so far end with) from turn to turn.  What it decides is known
only at the end of a conversation, so each turn leaves one small number to go
back by; those numbers, and the turns themselves, are held in memory while they
are few and in a temporary file beyond that, so that one huge conversation
needs no more memory than many small ones.

Null roles and texts count as one space.  Turns of equal number (or of none,
which come first) are taken by role, then text; repeated rows stay and are
found as duplicates.  Other columns are ignored, whatever their names, and an
empty table gives an empty result.
"""

from __future__ import annotations

import array
import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: For a turn that breaks off and is not deleted.
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}

#: What the repaired turns so far end with, and what may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: Inserted turns that complete a conversation, by its last state.
CLOSING = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
#: No state that costs more than the best by this can lead to the cheapest
#: repair: any end open to it is open to the best one for at most 12 more.
HOPELESS = 12

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Bytes of one conversation's turns, and of its way back, held in memory.
HELD_BYTES = 16 << 20
BATCH_ROWS = 4096

EDITS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string()),
                   ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
EDITS_DDL = ("conv_id bigint, step bigint, edit string, fault string, turn bigint, old_role string, "
             "role string, text string")
REPORT = pa.schema([*[(name, pa.int64()) for name in (
    "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("repaired_sha256", pa.string())])
REPORT_DDL = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
              "cost bigint, audit string, repaired_sha256 string")


def in_order(turns: DataFrame) -> DataFrame:
    """Turns by conversation, in order, each with its first fault (blank,
    duplicate or truncated; null for none).  One shuffle serves the search for
    repeated turns and the order."""
    rows = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
            .repartition("conv_id")
            .withColumn("same", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    earlier = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy(*order)) > 1
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("earlier"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("earlier", earlier).withColumn("fault", fault)
            .select("conv_id", "turn", "role", "text", "fault")
            .sortWithinPartitions("conv_id", *order))


# ---------------------------------------------------------------------------
# The cheapest repair.

@dataclass(frozen=True)
class Move:
    """What one turn leads to: perhaps an inserted turn, then its own edit."""
    state: int
    inserted: str
    edit: str
    role: str
    cost: int

    @property
    def letters(self) -> str:
        return (INSERT[0] if self.inserted else "") + self.edit[0]


def moves(state: int, initial: str, fault: str | None) -> list[Move]:
    """All that can be done with a turn in ``state``."""
    found = [Move(state, "", DELETE, "", COSTS[DELETE])]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED_COST if fault else 0
    befores = [("", state, 0)] + [(i, s, COSTS[INSERT]) for i, s in NEXT[state].items() if i in ROLES]
    for inserted, at, cost in befores:
        for i, after in NEXT[at].items():
            if i == initial:
                found.append(Move(after, inserted, KEEP, i, cost + COSTS[KEEP] + extra))
            elif i in ROLES:
                found.append(Move(after, inserted, REROLE, i, cost + COSTS[REROLE] + extra))
    return found


class Repairs:
    """Steps of the dynamic programme.  What can be reached after a turn is,
    per state, a cost above the cheapest and a place among the edit strings by
    letters.  There are few such situations, so each step is worked out once
    and then looked up.  Of equally cheap ways the one with the least edit
    string counts; no such string begins with another, because equal edits of
    equal turns cost the same."""

    def __init__(self) -> None:
        self.situations: list[tuple] = [((START, 0),)]
        self.numbers = {self.situations[0]: 0}
        self.steps: list[tuple[int, dict]] = []
        self.known: dict[tuple, tuple[int, int]] = {}

    def step(self, situation: int, initial: str, fault: str | None) -> tuple[int, int]:
        """The situation after a turn, and the number of this step."""
        key = (situation, initial, fault)
        if key not in self.known:
            best: dict[int, tuple] = {}
            for place, (state, cost) in enumerate(self.situations[situation]):
                for move in moves(state, initial, fault):
                    way = (cost + move.cost, place, move.letters, state, move)
                    if move.state not in best or way[:3] < best[move.state][:3]:
                        best[move.state] = way
            least = min(way[0] for way in best.values())
            kept = {s: way for s, way in best.items() if way[0] <= least + HOPELESS}
            after = tuple((s, kept[s][0] - least) for s in sorted(kept, key=lambda s: kept[s][1:3]))
            if after not in self.numbers:
                self.numbers[after] = len(self.situations)
                self.situations.append(after)
            self.steps.append({s: (way[3], way[4]) for s, way in kept.items()})
            self.known[key] = self.numbers[after], len(self.steps) - 1
        return self.known[key]

    def last_state(self, situation: int) -> int:
        ways = [(cost + COSTS[INSERT] * len(CLOSING[state]), place, state)
                for place, (state, cost) in enumerate(self.situations[situation])]
        return min(ways)[2]


@dataclass
class Conversation:
    """The turns read so far and, per turn, the number of its step."""
    conv_id: int
    situation: int = 0
    size: int = 0
    turns: tempfile.SpooledTemporaryFile = field(default_factory=lambda: tempfile.SpooledTemporaryFile(HELD_BYTES))
    back: tempfile.SpooledTemporaryFile = field(default_factory=lambda: tempfile.SpooledTemporaryFile(HELD_BYTES))

    def add(self, repairs: Repairs, rows: list[tuple]) -> None:
        numbers = array.array("H")
        for _, role, _, fault in rows:
            self.situation, number = repairs.step(self.situation, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
            numbers.append(number)
        self.size += len(rows)
        self.back.write(numbers.tobytes())
        pickle.dump(rows, self.turns)

    def decisions(self, repairs: Repairs) -> tuple[int, Iterator[Move]]:
        """The last state, and the chosen moves from first to last.  They are
        found from the last turn back, block by block, each over its numbers."""
        last = state = repairs.last_state(self.situation)
        chosen: dict[tuple[int, int], int] = {}
        listed: list[Move] = []
        block = HELD_BYTES // 2
        for start in range((self.size - 1) // block * block, -1, -block):
            self.back.seek(2 * start)
            numbers = array.array("H", self.back.read(2 * min(block, self.size - start)))
            for i in range(len(numbers) - 1, -1, -1):
                before, move = repairs.steps[numbers[i]][state]
                key = (numbers[i], state)
                if key not in chosen:
                    chosen[key] = len(listed)
                    listed.append(move)
                numbers[i] = chosen[key]
                state = before
            self.back.seek(2 * start)
            self.back.write(numbers.tobytes())

        def forward() -> Iterator[Move]:
            for start in range(0, self.size, block):
                self.back.seek(2 * start)
                for i in array.array("H", self.back.read(2 * min(block, self.size - start))):
                    yield listed[i]
        return last, forward()

    def edits(self, repairs: Repairs) -> Iterator[tuple]:
        last, decided = self.decisions(repairs)
        step = 0
        self.turns.seek(0)
        left = self.size
        while left:
            rows = pickle.load(self.turns)
            left -= len(rows)
            for turn, role, text, fault in rows:
                move = next(decided)
                if move.inserted:
                    yield self.conv_id, step, INSERT, None, None, None, ROLES[move.inserted], ""
                    step += 1
                new = ROLES[move.role] if move.edit == REROLE else role
                yield self.conv_id, step, move.edit, fault, turn, role, new, text
                step += 1
        for initial in CLOSING[last]:
            yield self.conv_id, step, INSERT, None, None, None, ROLES[initial], ""
            step += 1
        self.turns.close()
        self.back.close()


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits of whole conversations, from turns in order."""
    repairs, current = Repairs(), None
    for batch in batches:
        ids, *columns = (column.to_pylist() for column in batch.columns)
        rows = list(zip(*columns))
        start = 0
        while start < len(ids):
            end = start + 1
            while end < len(ids) and ids[end] == ids[start]:
                end += 1
            if current is None or current.conv_id != ids[start]:
                if current is not None:
                    yield from current.edits(repairs)
                current = Conversation(ids[start])
            current.add(repairs, rows[start:end])
            start = end
    if current is not None:
        yield from current.edits(repairs)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded number and text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) >= BATCH_ROWS or size > HELD_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of ``turns(conv_id, turn, role, text)``, numbered by
    ``step``: ``edit`` is Keep, Rerole, Delete or Insert.  The repaired
    conversation is what is left without Delete, with the new ``role``."""
    return in_order(turns).mapInArrow(lambda batches: _batches(_edits(batches), EDITS), EDITS_DDL)


# ---------------------------------------------------------------------------
# A report per conversation.

class _Report:
    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.faults = conv_id, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.before = None
        self.distinct = self.illegal = self.cost = 0
        self.audit, self.digest, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, edit, fault, turn, old_role, role, text) -> None:
        self.audit += edit[:1].encode()
        self.cost += COSTS[edit]
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.distinct += 1
            if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = old_role[:1]
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost,
                self.audit.decode(), self.digest.hexdigest())


def _reports(edits: Iterator[tuple]) -> Iterator[tuple]:
    report = None
    for conv_id, _, *edit in edits:
        if report is None or report.conv_id != conv_id:
            if report is not None:
                yield report.row()
            report = _Report(conv_id)
        report.add(*edit)
    if report is not None:
        yield report.row()


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation with turns: missing turn numbers (``gaps``),
    turns by first fault, neighbours whose roles cannot follow each other
    (``illegal``), the edits' ``cost``, their initials (``audit``), and the
    SHA-256 of the repaired turns, ``role:text`` joined by newlines."""
    return in_order(turns).mapInArrow(lambda batches: _batches(_reports(_edits(batches)), REPORT), REPORT_DDL)
