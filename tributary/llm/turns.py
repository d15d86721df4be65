"""Repair the order of turns in conversations at the least cost.

After an optional system turn, user and assistant should alternate: the initials of the
roles spell ``ua``, ``uaua`` or ``suaua``.  Turns are aligned to such a target by a
Wagner-Fischer table.  All targets of one kind end alike, so the table is filled from the
last turn to the first, with a column for each number of letters still to come: one table
then holds the alignments to every feasible length.  Of the columns that can be continued
alike, the cheapest so far is the incumbent, and dearer ones leave the band (Ukkonen);
where costs are equal, the audits read back from the table decide.

Two turns in order before a point and two after it leave only one cheapest way through
that point.  Conversations are cut there, so a task holds a few turns at a time, however
long the conversation.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs; the last for a truncated turn that stays
SPACE = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}
_CERTAIN = re.compile("(?<=ua)(?=ua)")
_MUST_GO = "x"


def _step(later: dict, code: str | None) -> dict:
    """Best (cost, audit, letters to come) by kind: no letter, odd or even; before the turn ``code``."""
    cells: dict[int, tuple[int, str, int]] = {}

    def offer(cost: int, audit: str, letters: int) -> None:
        kind = letters and 2 - letters % 2
        cells[kind] = min(cells.get(kind, (cost, audit, letters)), (cost, audit, letters))

    if code is None:
        offer(0, "", 0)
    for cost, audit, letters in later.values():
        offer(cost + DELETE, "D" + audit, letters)
        if code != _MUST_GO:
            cost += TRUNCATED * code.isupper()
            fits = code.lower() == "au"[letters % 2]
            offer(cost + (KEEP if fits else REROLE), ("K" if fits else "R") + audit, letters + 1)
    for _ in range(2):
        for cost, audit, letters in list(cells.values()):
            offer(cost + INSERT, "I" + audit, letters + 1)
    return cells


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, opening: bool = True) -> tuple[int, str]:
    """Cost and audit of the cheapest edits, the audit least in the alphabet of equally cheap ones.

    ``codes`` has one letter a turn: the role's initial, or ``o`` for other roles, in upper
    case if the turn is truncated, or ``x`` if it must go.  Only an ``opening`` may begin with a system turn.
    """
    cells, found = _step({}, None), []
    for place in range(len(codes) - 1, -1, -1):
        code = codes[place]
        if opening and code in "sS" and 2 in cells:  # all turns before the system turn go
            cost, audit, _ = cells[2]
            found.append((place * DELETE + TRUNCATED * (code == "S") + cost, "D" * place + "K" + audit))
        cells = _step(cells, code)
    return min([*found, *(cells[kind][:2] for kind in (0, 2) if kind in cells)])


@dataclass
class Conversation:
    """What is known of a conversation while its turns are read in order."""
    conv_id: object
    first_turn: int | None = None
    last_turn: int | None = None
    turns: int = 0
    faults: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    before: tuple | None = None
    repeats: set = field(default_factory=set)
    codes: str = ""
    waiting: list = field(default_factory=list)
    opening: bool = True
    cost: int = 0
    audit: list = field(default_factory=list)
    digest: object = field(default_factory=hashlib.sha256)
    empty: bool = True

    def read(self, turn: int | None, role: str, text: str, mark: int, is_repeat: bool) -> None:
        if self.before is None or turn != self.before[0]:
            self.repeats = set()
        if is_repeat:  # comes before the turns themselves
            self.before = (turn, *(self.before or (None, None, None))[1:])
            self.repeats.add(mark)
            return
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        said, initial = text.rstrip(SPACE), role[:1]
        _, last_role, last_text = self.before or (None, None, None)
        if last_role is not None and last_role[:1] + initial not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        code = initial if initial in ("s", "u", "a") else "o"
        if not said:
            self.faults["blank"] += 1
            code = _MUST_GO
        elif mark in self.repeats or (role, text) == (last_role, last_text):
            self.faults["duplicate"] += 1
            code = _MUST_GO
        elif said[-1] not in ".!?":
            self.faults["truncated"] += 1
            code = code.upper()
        self.before = (turn, role, text)
        self.codes += code
        self.waiting.append(None if code == _MUST_GO else (role, text))

    def settle(self, whole: bool) -> list[tuple[str, str, str]]:
        """(edit, role, text) of the turns that can be decided, deleted ones left out; all of them if ``whole``."""
        cuts = [m.start() for m in _CERTAIN.finditer(self.codes)]
        cuts += [len(self.codes)] * whole
        edits, start = [], 0
        for end in cuts:
            cost, audit = cheapest_edits(self.codes[start:end], self.opening)
            rows = iter(self.waiting[start:end])
            kept = len(audit) - audit.count("D")
            letters = iter("s" * (kept % 2) + "ua" * (kept // 2))
            for edit in audit:
                row = next(rows) if edit != "I" else None
                if edit != "D":
                    letter = next(letters)
                    role, text = row or ("", "")
                    edits.append((edit, role if edit == "K" else _ROLES[letter], text))
            self.cost, self.opening, start = self.cost + cost, False, end
            self.audit.append(audit)
        self.codes, self.waiting = self.codes[start:], self.waiting[start:]
        for _, role, text in edits:
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False
        return edits

    def summary(self) -> tuple:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return self.conv_id, gaps, *self.faults.values(), self.cost, "".join(self.audit), self.digest.hexdigest()


def _read(batches, at_once: int = 1000):
    """(conversation, edits decided since, whether it is whole) over rows in order."""
    now = None
    for batch in batches:
        for conv_id, *row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "mark", "is_repeat"))):
            if now is None or conv_id != now.conv_id:
                if now:
                    yield now, now.settle(True), True
                now = Conversation(conv_id)
            now.read(*row)
            if len(now.codes) >= at_once and len(now.codes) % at_once == 0:
                yield now, now.settle(False), False
    if now:
        yield now, now.settle(True), True


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together and in order, each after a mark for what it repeats from earlier turns.

    Marks are found by grouping on the content, so no task has to remember a whole conversation.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))).withColumn("mark", F.xxhash64("role", "text"))
    content = ["conv_id", "mark"]
    said = rows.groupBy(*content, "turn").agg(F.lit(1).alias("once"))
    first = said.groupBy(*content).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"), F.count("*").alias("held")).where("held > 1")
    marks = said.alias("s").join(first.alias("f"), F.expr("s.conv_id <=> f.conv_id and s.mark = f.mark")).where(
        ~F.col("s.turn").eqNullSafe(F.col("f.first.turn"))).select(
            "s.conv_id", "s.turn", F.lit("").alias("role"), F.lit("").alias("text"), "s.mark", F.lit(True).alias("is_repeat"))
    every = rows.withColumn("is_repeat", F.lit(False)).union(marks)
    return every.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), F.desc("is_repeat"), "role", "text")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired turns.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A null role
    or text is one space.  Turns without a number come first; turns with equal numbers
    are taken by role, then text.  Rows with a null ``conv_id`` are one conversation, and an
    empty table gives no rows.  ``gaps`` counts the missing turn numbers, ``illegal`` the
    neighbours out of order; each turn counts once as blank, a repeat, or truncated.
    ``audit`` spells the edits: Keep, Rerole, Delete, Insert.  A conversation is read by one
    task, which holds only the turns between two points where the repair is certain.
    """
    kind = turns.schema["conv_id"].dataType

    def audit(batches):
        done = []
        for conversation, _, whole in _read(batches):
            if whole:
                done.append(conversation.summary())
            if len(done) == 1000:
                yield _batch(done)
                done = []
        if done:
            yield _batch(done)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [to_arrow_type(kind), *[pa.int64()] * 6, pa.string(), pa.string()]

    def _batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = (f"conv_id {kind.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
    return ordered_turns(turns).mapInArrow(audit, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn (numbered from 0), role, text and edit of every turn of the repaired conversations.

    Takes the same tables as :func:`audit_conversations`; inserted turns have an empty text.
    """
    def repair(batches):
        place = 0
        for conversation, edits, whole in _read(batches):
            if edits:
                letters, roles, texts = zip(*edits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conversation.conv_id] * len(edits), to_arrow_type(kind)), pa.array(range(place, place + len(edits)), pa.int64()),
                     pa.array(roles, pa.string()), pa.array(texts, pa.string()), pa.array(letters, pa.string())],
                    ["conv_id", "turn", "role", "text", "edit"])
            place = 0 if whole else place + len(edits)

    kind = turns.schema["conv_id"].dataType
    return ordered_turns(turns).mapInArrow(repair, f"conv_id {kind.simpleString()}, turn long, role string, text string, edit string")
