"""Repairs the structure of conversations and says what it took.

A sound conversation is an optional system turn, then one or more pairs of a user
and an assistant turn. Turns are faulty if blank, a repetition of an earlier turn,
or truncated, that is, without a closing mark. The repair is the cheapest list of
edits that makes the roles sound: keep a turn, give it another role, delete it, or
insert an empty one. Of equally cheap lists, the first in alphabetical order counts.

The edits are found by Hirschberg's method. While a repair reads the turns, its
state is the last role so far: none, system, user or assistant. Costs run forward
from the start and backward from the end, four numbers each, and meet in the
middle; the cheapest state there splits the work in two, and each half is solved
likewise. Where states tie, the one on the alphabetically first list is taken.

Every conversation is one sorted stream: first one short code per turn, from which
the edits follow, then the texts, which are repaired as they pass. So a task holds
a few bytes per turn of one conversation, and never its texts.

Defined cases: a null role or text counts as one space; turns are ordered by
number, nulls first, then by role and text; repeated rows are repeated turns; a
conversation of which no turn is sound becomes empty; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
CLOSING = (".", "!", "?")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping a turn is free, leaving a truncated one costs extra
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# What may follow the last turn until the roles are sound.
ENDS = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
NEVER = 1 << 60

SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
TURNS = "conv_id long, place long, edit string, role string, text string"


@functools.cache
def steps(code: str) -> list[list[tuple[int, str]]]:
    """Cheapest edits, by the state before and after, that end with the turn of this code.

    A code is the turn's fault, or a space, and its role's initial.
    """
    fault, initial = code[0], INITIALS.get(code[1:])
    table = [[(NEVER, "")] * 4 for _ in range(4)]
    for before in range(4):
        state, cost, inserts = before, 0, ""
        for _ in range(4):
            edits = [(DELETE, "D", state)]
            if fault not in "bd":
                extra = TRUNCATED if fault == "t" else 0
                edits.append((REROLE + extra, "R", NEXT[state]))
                if initial == NEXT[state] or (initial, state) == (SYSTEM, START):
                    edits.append((extra, "K", initial))
            for price, letter, after in edits:
                table[before][after] = min(table[before][after], (cost + price, inserts + letter))
            state, cost, inserts = NEXT[state], cost + INSERT, inserts + "I"
    return table


def _forward(codes: list[str], start: list[int]) -> list[int]:
    """Least cost to reach every state behind the turns."""
    for code in codes:
        table = steps(code)
        start = [min(start[s] + table[s][t][0] for s in range(4)) for t in range(4)]
    return start


def _backward(codes: list[str], end: list[int]) -> tuple[list[int], list[int]]:
    """Least cost from every state before the turns to the end, and the state behind them on the first such list."""
    reached = list(range(4))
    for code in reversed(codes):
        table = steps(code)
        best = [min((table[s][t][0] + end[t], table[s][t][1], t) for t in range(4)) for s in range(4)]
        end, reached = [b[0] for b in best], [reached[b[2]] for b in best]
    return end, reached


def _solve(codes: list[str], state: int, end: list[int], out: list[str]) -> int:
    """Append the edits from ``state`` over all turns, where ``end`` prices the states behind them; gives the last state."""
    if len(codes) == 1:
        _, edits, state = min((cost + end[t], edits, t) for t, (cost, edits) in enumerate(steps(codes[0])[state]))
        out.append(edits)
        return state
    left, right = codes[:len(codes) // 2], codes[len(codes) // 2:]
    there = _forward(left, [0 if s == state else NEVER for s in range(4)])
    back, _ = _backward(right, end)
    total = [a + b for a, b in zip(there, back)]
    middle = total.index(min(total))
    if total.count(min(total)) > 1:
        middle = _backward(left, back)[1][state]
    _solve(left, state, [0 if s == middle else NEVER for s in range(4)], out)
    return _solve(right, middle, end, out)


def repair(codes: tuple[str, ...]) -> str:
    """Initials of the cheapest edits: Keep, Rerole, Delete, Insert."""
    return _repair_again(codes) if len(codes) <= 32 else _repair(codes)


def _repair(codes: tuple[str, ...]) -> str:
    out: list[str] = []
    last = _solve(list(codes), START, [ENDS[s][0] for s in range(4)], out) if codes else START
    return "".join(out) + ENDS[last][1]


_repair_again = functools.lru_cache(maxsize=100_000)(_repair)  # most short conversations are alike


def price(codes: tuple[str, ...], audit: str) -> int:
    """What the edits cost."""
    own = audit.replace("I", "")
    late = sum(TRUNCATED for code, letter in zip(codes, own) if code[0] == "t" and letter != "D")
    return INSERT * audit.count("I") + REROLE * own.count("R") + DELETE * own.count("D") + late


class Plan(NamedTuple):
    """What is wrong with a conversation, and the edits that mend it."""

    codes: tuple[str, ...]
    gaps: int
    audit: str

    def summary(self) -> tuple[int, ...]:
        faults = "".join(code[0] for code in self.codes)
        roles = [code[1:] for code in self.codes]
        illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
        return self.gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, price(self.codes, self.audit)


def _plan(rows: Iterator[tuple]) -> Plan:
    codes, first, last, distinct = [], None, None, 0
    for _, _, turn, code, _, _ in rows:
        codes.append(code)
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    codes = tuple(codes)
    return Plan(codes, last - first + 1 - distinct if distinct else 0, repair(codes))


def _mend(plan: Plan, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """The repaired turns as (edit, role, text), while the given ones pass."""
    state = START
    for letter in plan.audit:
        role, text = ("", "") if letter == "I" else next(rows)[4:]
        if letter == "D":
            continue
        state = INITIALS[role[0]] if letter == "K" else NEXT[state]
        yield letter, role if letter == "K" else ROLES[state], text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Plan, Iterator[tuple[str, str, str]]]]:
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    plan = None
    for (conversation, texts), group in groupby(rows, key=lambda row: row[:2]):
        if texts:
            yield conversation, plan, _mend(plan, group)
        else:
            plan = _plan(group)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SUMMARY.split(", ")]
    rows = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])

    for conversation, plan, turns in _conversations(batches):
        digest = hashlib.sha256()
        for place, (_, role, text) in enumerate(turns):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        rows.append((conversation, *plan.summary(), plan.audit, digest.hexdigest()))
        if len(rows) >= 10_000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for conversation, _, turns in _conversations(batches):
        for place, (edit, role, text) in enumerate(turns):
            rows.append({"conv_id": conversation, "place": place, "edit": edit, "role": role, "text": text})
            held += len(text)
            if len(rows) >= 10_000 or held > 4_000_000:
                yield pa.RecordBatch.from_pylist(rows)
                rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _streams(turns: DataFrame) -> DataFrame:
    """Every conversation in one partition: the codes of its turns in order, then their roles and texts in order."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (F.when(end == "", "b").when(F.row_number().over(same) > 1, "d")
             .when(~F.right(end, F.lit(1)).isin(*CLOSING), "t").otherwise(" "))
    coded = rows.withColumn("place", F.row_number().over(order)).withColumn("code", F.concat(fault, F.substring("role", 1, 1)))
    texts = F.col("texts")
    twice = coded.withColumn("texts", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "conv_id", "texts", "turn", "code", F.when(texts, F.col("role")).alias("role"), F.when(texts, F.col("text")).alias("text"), "place")
    return twice.sortWithinPartitions("conv_id", "texts", "place").drop("place")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations, a row per turn: its place, the edit that made it, role and text."""
    return _streams(turns).mapInArrow(_repaired, TURNS)


def audit_conversations(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits, and a checksum of the repaired turns.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles don't follow each other.
    ``known`` lists the ids of all conversations; those without a turn get zeros and an empty repair.
    """
    found = _streams(turns).mapInArrow(_summaries, SUMMARY)
    if known is None:
        return found
    every = known.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(found, "conv_id", "left")
    return every.na.fill(0).na.fill({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
