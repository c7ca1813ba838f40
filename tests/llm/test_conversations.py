"""Repairs agree with a search through all edits; all conversations here are made up for the tests."""

import hashlib
import random
import re

from rosterspark.llm import conversations
from rosterspark.llm.conversations import conversation_digests, judge_conversations, lightest_repair, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns, most):
    """All edits that give a sound conversation, with at most ``most`` inserted turns."""
    if most:
        for role in "ua":
            yield from ((5 + cost, "I" + audit, role + roles) for cost, audit, roles in every_repair(turns, most - 1))
    if not turns:
        yield 0, "", ""
        return
    (initial, fault), *rest = turns
    for cost, audit, roles in every_repair(rest, most):
        yield 2 + cost, "D" + audit, roles
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            yield extra + cost, "K" + audit, initial + roles
            yield from ((1 + extra + cost, "R" + audit, role + roles) for role in "ua")


def drawn(draw, n):
    return [(draw.choice("suaux"), draw.choice(["", "", "", "", "truncated", "blank", "duplicate"])) for _ in range(n)]


def test_cheapest_of_all_repairs():
    draw = random.Random(5)
    for _ in range(150):
        turns = drawn(draw, draw.randint(0, 5))
        best = min((cost, audit) for cost, audit, roles in every_repair(turns, 2) if SOUND.fullmatch(roles))
        assert lightest_repair(turns) == best


def test_pieces_give_the_same(monkeypatch):
    draw = random.Random(6)
    for n in (3, 9, 30, 60):
        for _ in range(20):
            turns = drawn(draw, n)
            monkeypatch.setattr(conversations, "PIECE", 64)
            whole = lightest_repair(turns)
            monkeypatch.setattr(conversations, "PIECE", 2)
            assert lightest_repair(turns) == whole


def repaired(spark, rows, conv="long"):
    df = spark.createDataFrame(rows, f"conv_id {conv}, turn long, role string, text string, audit int, place string")
    judged = judge_conversations(df)
    turns = repaired_turns(df, judged)
    return ({r.conv_id: r for r in judged.collect()}, turns.orderBy("conv_id", "place").collect(),
            dict(map(tuple, conversation_digests(turns).collect())))


def test_faults_and_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "assistant", " \n"), (2, 6, "assistant", "and then"),
        (3, None, None, None), (3, None, "user", "A question?"),
        (4, 5, "assistant", ""),
    ]
    judged, turns, digests = repaired(spark, [(*r, 1, "x") for r in rows])
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [judged[1][c] for c in counts] == [0, 0, 0, 0, 0, 0, "KKK"]
    # Deleting what is left costs less than the end that is missing, or than a new turn.
    assert [judged[2][c] for c in counts] == [4, 1, 1, 1, 2, 8, "DDDD"]
    assert [judged[3][c] for c in counts] == [0, 1, 0, 0, 1, 4, "DD"]
    assert [judged[4][c] for c in counts] == [0, 1, 0, 0, 0, 2, "D"]
    assert [(r.place, r.role, r.text, r.edit) for r in turns] == [
        (1, "system", "Be kind.", "K"), (2, "user", "Hello?", "K"), (3, "assistant", "Hi!", "K")]
    assert digests == {1: hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi!").hexdigest()}


def test_new_roles_and_turns(spark):
    rows = [("a", i, "user", f"Line {i}.") for i in range(1001)]
    judged, turns, _ = repaired(spark, [(*r, 1, "x") for r in rows], "string")
    assert judged["a"].cost == 502 and len(judged["a"].audit) == 1001  # one turn goes, every second one changes its role
    assert [r.role for r in turns] == ["user", "assistant"] * 500
    short = [("b", 0, "user", "Why?"), ("b", 1, "user", "Why not?"), ("b", 2, "user", "When?"), ("c", 0, "user", "So?")]
    judged, turns, _ = repaired(spark, [(*r, 1, "x") for r in short], "string")
    assert (judged["b"].cost, judged["b"].audit) == (3, "DKR") and (judged["c"].cost, judged["c"].audit) == (2, "D")
    assert [(r.conv_id, r.role, r.text) for r in turns] == [("b", "user", "Why not?"), ("b", "assistant", "When?")]


def test_no_rows(spark):
    judged, turns, digests = repaired(spark, [])
    assert not judged and not turns and not digests
