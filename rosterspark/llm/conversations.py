"""Repair the structure of conversations at the least cost.

A sound conversation has an optional system turn, then pairs of a user's and an
assistant's turn. A broken one is repaired by keeping, deleting, or giving a new
role to each turn and by inserting empty ones. Which edits cost least is a
lightest derivation: an item says how many turns have been read and which role
came last, each edit derives a new item from it, and an agenda pops items in the
order of cost and then of the edits' initials. No edit makes either smaller, so
the first goal popped is the best repair.

Long conversations are cut into pieces. For each role before and after a piece
its best edits are derived alone, and neighbouring pieces are joined two by two.
Turns are read as a stream: of each, a task keeps a few bytes and no text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROLES = {"u": "user", "a": "assistant"}
#: What may follow the start, a system turn, a user's turn and an assistant's turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Where a conversation may end. At the start means that nothing is left of it.
ENDS = ("", "a")

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\v\f\r"
#: Turns whose edits one agenda derives.
PIECE = 64

BLANK, DUPLICATE, CUT_OFF = "blank", "duplicate", "truncated"

Way = tuple[int, str]  # cost and initials of the edits


def _derive(turns: list[tuple[str, str]], before: str, goals: tuple[str, ...] | None = None) -> dict[str, Way]:
    """Cheapest edits of a few turns for each role that may come last, or only for the first of ``goals``.

    A turn is its role's initial and its fault.
    """
    agenda, done, found = [(0, "", 0, before)], set(), {}
    while agenda:
        cost, audit, read, last = heappop(agenda)
        if (read, last) in done:
            continue
        done.add((read, last))
        if read == len(turns):
            if goals is None or last in goals:
                found[last] = cost, audit
                if goals or len(found) == len(NEXT):
                    break
        else:
            initial, fault = turns[read]
            heappush(agenda, (cost + DELETE, audit + "D", read + 1, last))
            if fault not in (BLANK, DUPLICATE):
                kept = cost + TRUNCATED * (fault == CUT_OFF)
                if initial and initial in NEXT[last]:
                    heappush(agenda, (kept, audit + "K", read + 1, initial))
                for role in ROLES:
                    if role in NEXT[last] and role != initial:
                        heappush(agenda, (kept + REROLE, audit + "R", read + 1, role))
        for role in ROLES:
            if role in NEXT[last]:
                heappush(agenda, (cost + INSERT, audit + "I", read, role))
    return found


def _ways(turns: list[tuple[str, str]]) -> dict[tuple[str, str], Way]:
    """Cheapest edits for each role before and after a run of turns."""
    if len(turns) <= PIECE:
        return {(before, last): way for before in NEXT for last, way in _derive(turns, before).items()}
    half = len(turns) // 2
    left, right, best = _ways(turns[:half]), _ways(turns[half:]), {}
    for (before, between), (cost, audit) in left.items():
        for (then, last), (more, rest) in right.items():
            if then == between:
                # Equal costs never let one audit begin another of the same turns, so the least parts give the least whole.
                way = cost + more, audit + rest
                best[before, last] = min(best.get((before, last), way), way)
    return best


def lightest_repair(turns: list[tuple[str, str]]) -> Way:
    """Cost and initials of the cheapest edits: Keep, Rerole, Delete, Insert; the least initials among equals."""
    if len(turns) <= PIECE:
        return next(iter(_derive(turns, "", ENDS).values()))
    ways = _ways(turns)
    return min(ways["", last] for last in ENDS if ("", last) in ways)


class _Conversation:
    """What is known of a conversation while its turns go by."""

    def __init__(self, key: object):
        self.key, self.turns, self.seen = key, [], set()
        self.first = self.last = None
        self.numbers = self.illegal = 0

    def add(self, turn: int | None, initial: str, blank: bool, whole: bool, content: bytes) -> None:
        fault = BLANK if blank else DUPLICATE if content in self.seen else "" if whole else CUT_OFF
        self.seen.add(content)
        if self.turns:
            self.illegal += self.turns[-1][0] + initial not in ("su", "ua", "au")
        self.turns.append((initial, fault))
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.numbers += turn != self.last
            self.last = turn

    def report(self) -> tuple:
        faults = [fault for _, fault in self.turns]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.key, gaps, *map(faults.count, (BLANK, DUPLICATE, CUT_OFF)), self.illegal, *lightest_repair(self.turns))


def _in_order(df: DataFrame, *first: Column) -> DataFrame:
    """All turns of a conversation one after another: by number, missing ones first, then by role and text."""
    return df.repartition("conv").sortWithinPartitions("conv", *first, F.asc_nulls_first("turn"), "role", "text")


def _turns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return df.select(
        F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], results: str) -> DataFrame:
    """What ``function`` makes of each partition's rows, as ``conv`` and the columns that ``results`` names."""
    schema = StructType([df.schema["conv"], *StructType.fromDDL(results).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = function(_rows(batches))
        while some := list(islice(rows, 1000)):
            columns = [pa.array(c, t) for c, t in zip(zip(*some, strict=True), arrow.types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return df.mapInArrow(run, schema)


def _judge(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, turns in groupby(rows, itemgetter(0)):
        found = _Conversation(key)
        for _, *turn in turns:
            found.add(*turn)
        yield found.report()


def judge_conversations(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """Per conversation its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` turns have no text, repeat an earlier one, or end without a
    full stop, question or exclamation mark; ``illegal`` counts neighbouring
    roles that may not follow each other. ``cost`` and ``audit`` are those of the
    repair, with an initial for each edit.

    Turns without a number come first; those with equal numbers follow in the
    order of role and text. A missing role or text is a space. Rows without a
    conversation make up one. Other columns play no part and an empty table
    gives an empty result.
    """
    ended = F.rtrim("text", F.lit(SPACE))
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    rows = _in_order(_turns(df, conversation, turn, role, text)).select(
        "conv", "turn", F.substring("role", 1, 1).alias("initial"), (ended == "").alias("blank"),
        F.substring(ended, -1, 1).isin(*".!?").alias("whole"), F.unhex(F.sha2(content.cast("binary"), 256)).alias("content"))
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _map_rows(rows, _judge, counts).withColumnRenamed("conv", conversation)


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each conversation's audit, which comes before its turns."""
    for key, turns in groupby(rows, itemgetter(0)):
        edits, place, last = iter(next(turns)[-1]), 0, ""
        for edit in edits:
            kept, content = None, ""
            if edit != "I":
                _, _, kept, content, _ = next(turns)
            if edit == "D":
                continue
            if edit != "K":
                kept = ROLES["a" if last == "u" else "u"]
            last, place = kept[0], place + 1
            yield key, place, kept, content, edit


def repaired_turns(
    df: DataFrame, judged: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """Turns of the repaired conversations: ``place`` from 1, role, text and the initial of the edit.

    ``judged`` is what ``judge_conversations`` says of the same rows. A
    conversation's turns follow each other in one partition. One of which
    nothing is left has no row.
    """
    turns = _turns(df, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    audits = judged.select(F.col(conversation).alias("conv"), "audit")
    rows = _in_order(turns.unionByName(audits, allowMissingColumns=True), F.col("audit").isNull())
    return _map_rows(rows, _repair, "place long, role string, text string, edit string").withColumnRenamed("conv", conversation)


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, turns in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for _, place, role, text in turns:
            digest.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
        yield key, digest.hexdigest()


def conversation_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation, written as a line ``role:text`` for each turn.

    Takes the rows of ``repaired_turns`` as they come, one conversation after another.
    """
    rows = repaired.select(F.col(conversation).alias("conv"), "place", "role", "text")
    return _map_rows(rows, _digest, "repaired_sha256 string").withColumnRenamed("conv", conversation)
