"""Repairs of made-up conversations against a search of every target and every edit."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from tributary.llm.turns import Conversation, audit_conversations, repaired_turns

TURNS = "conv_id long, turn int, role string, text string, mark int"


def cheapest(codes):
    """Least (cost, audit) over targets of every length, by the full table of each."""
    found = []
    for size in range(2 * len(codes) + 4):
        target = "s" * (size % 2) + "ua" * (size // 2)
        if target == "s":
            continue
        best = {(len(codes), size): (0, "")}
        for i, j in itertools.product(range(len(codes), -1, -1), range(size, -1, -1)):
            steps = [best[i, j]] if (i, j) in best else []
            after = lambda a, b, cost, edit: [(best[a, b][0] + cost, edit + best[a, b][1])] if (a, b) in best else []
            if i < len(codes):
                steps += after(i + 1, j, 4, "D")
                if j < size and codes[i] != "x":
                    stay = 3 * codes[i].isupper()
                    steps += after(i + 1, j + 1, stay, "K") if codes[i].lower() == target[j] else []
                    steps += after(i + 1, j + 1, stay + 3, "R") if target[j] != "s" else []
            if j < size and target[j] != "s":
                steps += after(i, j + 1, 3, "I")
            if steps:
                best[i, j] = min(steps)
        found += [best[0, 0]] if (0, 0) in best else []
    return min(found)


def repaired(codes):
    conversation = Conversation(0)
    conversation.codes, conversation.waiting = codes, [None if c == "x" else (c, "text") for c in codes]
    conversation.settle(True)
    return conversation.cost, "".join(conversation.audit)


def test_every_short_and_many_longer_patterns():
    rng = random.Random(2)
    patterns = ["".join(p) for n in range(4) for p in itertools.product("suaoSUAx", repeat=n)]
    patterns += ["".join(rng.choice(["ua", "uaua", "u", "a", "x", "U", "A", "s", "o"]) for _ in range(rng.randint(2, 6))) for _ in range(1000)]
    assert [p for p in patterns if repaired(p) != cheapest(p)] == []


@pytest.fixture(scope="module")
def turns(spark):
    # made-up chats: repeated, blank, truncated and unnumbered turns, and other columns of the same names
    rows = [(1, 0, "system", "Be kind.", 7), (1, 1, "user", "Hi?", 7), (1, 3, "assistant", "Hello", 7), (1, 4, "user", "Hi?", 7),
            (2, None, None, "Who?", 7), (2, 5, "assistant", None, 7), (2, 5, "assistant", "Me.", 7), (2, 5, "assistant", "Me.", 7),
            (None, 1, "user", "A.", 7)]
    return spark.createDataFrame(rows, TURNS)


def test_faults_edits_and_digest(turns):
    found = {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns).collect()}
    digest = lambda *rows: hashlib.sha256("\n".join(rows).encode()).hexdigest()
    assert found == {
        1: (1, 0, 1, 1, 0, 7, "KKKD", digest("system:Be kind.", "user:Hi?", "assistant:Hello")),
        2: (0, 1, 1, 0, 3, 11, "RDKD", digest("user:Who?", "assistant:Me.")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:A.", "assistant:"))}
    rows = repaired_turns(turns).where("conv_id = 2").orderBy("turn").collect()
    assert [tuple(r) for r in rows] == [(2, 0, "user", "Who?", "R"), (2, 1, "assistant", "Me.", "K")]


def test_long_conversations_are_settled_on_the_way(spark):
    # made-up chat of 6,000 turns, in which one turn in fifty is missing and one text returns
    rows = [(1, i, "ua"[i % 2] + "x", "Again." if i % 1000 == 7 else f"Turn {i}.", 0) for i in range(6000) if i % 50]
    [row] = audit_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert (row.gaps, row.duplicate) == (119, 5) and row.audit.count("I") + row.audit.count("D") + row.audit.count("R") <= 130


def test_no_turns(turns):
    assert audit_conversations(turns.limit(0)).count() == 0 and repaired_turns(turns.limit(0)).count() == 0
