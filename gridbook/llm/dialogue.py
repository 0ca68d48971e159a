"""Repair the turn structure of conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of user and
assistant turns.  Repairs are found as lightest derivations: an item says that the first
``n`` rows are dealt with and which role came last, an edit deduces the next item from it, and an
agenda pops items by (cost, edits) until the goal item is final.  Adding an edit never
lowers that weight and keeps the order of two weights, so the first goal popped is the best.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT_ROLE = {"": "u", "s": "u", "a": "u", "u": "a"}
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\f\r"
PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _deductions(last: str, sign: str, insert: bool) -> Iterator[tuple[int, str, str, int]]:
    """(cost, edit, last role, rows taken) of every edit; ``sign`` is the row's initial, upper-case if truncated, ``-`` if it must go."""
    follower = NEXT_ROLE[last]
    if insert:
        yield 2, "I", follower, 0
    if sign:
        yield 3, "D", last, 1
    if sign not in ("", "-"):
        truncated, role = int(sign.isupper()), sign.lower()
        if role == follower or (role == "s" and not last):
            yield truncated, "K", role, 1
        yield 2 + truncated, "R", follower, 1


def cheapest_edits(signs: str, piece: int = 512) -> tuple[int, str]:
    """Cost and edits (K keep, R change the role, D delete, I insert) of the best repair; of equal costs the least text.

    Long conversations are derived in pieces, so that the agenda stays small.  A piece ends with the edit of
    a row; edits that reach its end then have equally many letters other than I, none is the beginning of
    another, and their order alone (one character) decides later ties.
    """
    begun = [(0, "", "", None)]  # cost, edits of the last piece, last role, what led there; in order of all edits
    for at in range(0, max(len(signs), 1), piece):
        rows = signs[at:at + piece]
        final = at + piece >= len(signs)
        agenda = [(cost, chr(i), 0, last) for i, (cost, _, last, _) in enumerate(begun)]
        done, ended = set(), []
        while agenda:
            cost, edits, n, last = heapq.heappop(agenda)
            if (n, last) in done:
                continue
            done.add((n, last))
            if n == len(rows) and (not final or last in ("", "a")):
                ended.append((cost, edits[1:], last, begun[ord(edits[0])], edits))
                if final:
                    break
                continue
            sign = rows[n] if n < len(rows) else ""
            for more, edit, role, taken in _deductions(last, sign, final or n < len(rows)):
                heapq.heappush(agenda, (cost + more, edits + edit, n + taken, role))
        begun = [e[:4] for e in sorted(ended, key=lambda e: e[4])]
    cost, edits, _, before = begun[0]
    parts = [edits]
    while before:
        _, edits, _, before = before
        parts.append(edits)
    return cost, "".join(reversed(parts))


_usual_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


def _digest(role: Column, text: Column) -> Column:
    return F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)


def _prepared(rows: DataFrame) -> DataFrame:
    """The four known columns, NULL role and text as one space, and a digest of both."""
    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    return rows.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), space("role"), space("text")).withColumn("mark", _digest(F.col("role"), F.col("text")))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation in ``rows`` (conv_id, turn, role, text).

    Rows are taken by turn (NULL first), within a turn by a digest of role and text.  A row's first fault counts:
    blank, duplicate (role and text came before), truncated (the text does not end with one of ``.!?``).  ``gaps`` counts
    turn numbers that are missing, ``illegal`` neighbouring roles that may not follow each other.  ``audit`` names
    the edits in order.  NULL role or text counts as one space, rows with a NULL conv_id as one conversation;
    an empty table gives no rows.  Other columns are ignored.

    Only marks of the rows are sorted per conversation, not their texts, and read as a stream.
    """
    d = _prepared(rows)
    bare = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(bare == "", F.lit("blank")).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), F.lit("truncated"))
    light = d.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "mark", fault.alias("fault"))
    repeated = (light.groupBy("conv_id", "mark").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1")
                .select(F.col("conv_id").alias("_conv"), F.col("mark").alias("_mark"), F.col("first.turn").alias("first_turn")))
    known = (light.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("mark") == F.col("_mark")), "left")
             .select("conv_id", "turn", "mark", "initial", "fault", F.col("_mark").isNotNull().alias("repeated"), "first_turn"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = None
        for batch in batches:
            done = []
            for conv_id, turn, mark, initial, fault, repeated, first_turn in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if conversation is None or conversation.conv_id != conv_id:
                    done += [conversation.plan()] if conversation else []
                    conversation = _Conversation(conv_id)
                conversation.add(turn, mark, initial, fault, repeated, first_turn)
            yield _plans(done)
        if conversation:
            yield _plans([conversation.plan()])

    return (known.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "mark")
            .mapInArrow(plan, f"conv_id bigint, {PLAN}"))


class _Conversation:
    """What has been read of one conversation: one sign per row and a few counts."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.signs = conv_id, bytearray()
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.turn = self.mark = self.initial = None
        self.turns = self.illegal = 0

    def add(self, turn: int | None, mark: str, initial: str, fault: str | None, repeated: bool, first_turn: int | None) -> None:
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        again = repeated and (turn != first_turn or (turn, mark) == (self.turn, self.mark))
        if again and fault != "blank":
            fault = "duplicate"
        if turn is not None and turn != self.turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
        if fault:
            self.counts[fault] += 1
        sign = initial if initial in ("s", "u", "a") else "x"
        self.signs += (b"-" if fault in ("blank", "duplicate") else (sign.upper() if fault else sign).encode())
        self.turn, self.mark, self.initial = turn, mark, initial

    def plan(self) -> tuple:
        signs = self.signs.decode()
        cost, audit = _usual_edits(signs) if len(signs) <= 64 else cheapest_edits(signs)
        gaps = self.turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.counts.values(), self.illegal, cost, audit


def _plans(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", *[c.split()[0] for c in PLAN.split(", ")]]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    types = [pa.int64()] * (len(names) - 1) + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations of ``rows`` after the edits in ``plans`` (from the same rows): conv_id, place from 0, turn, role and text.

    Inserted turns have no turn number and an empty text.  Each conversation comes as one ordered stream, whatever its length.
    """
    columns = ["conv_id", "turn", "role", "text"]
    edits = plans.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                         F.lit("").alias("mark"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last = "", 0, 0, ""
        for batch in batches:
            out = []
            for conv_id, turn, role, text, mark in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if mark:
                    edit, at = audit[at], at + 1
                else:
                    audit, at, place, last, edit = text, 0, 0, "", "D"
                if edit != "D":
                    last = role[0] if edit == "K" else NEXT_ROLE[last]
                    out.append((conv_id, place, turn, role if edit == "K" else ROLES[last], text))
                    place += 1
                while audit[at:at + 1] == "I":
                    last, at = NEXT_ROLE[last], at + 1
                    out.append((conv_id, place, None, ROLES[last], ""))
                    place += 1
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 5, types, strict=True)],
                                             ["conv_id", "place", "turn", "role", "text"])

    # The row with the edits has no mark and so comes first.
    return (_prepared(rows).select(*columns, "mark").unionByName(edits).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("mark") != "", "turn", "mark")
            .mapInArrow(apply, "conv_id bigint, place bigint, turn bigint, role string, text string"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as ``role:text`` lines, from the ordered streams of ``repaired_turns``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if place == 0:
                    done += [current] if current else []
                    current = (conv_id, hashlib.sha256())
                current[1].update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield hashed(done)
        if current:
            yield hashed([current])

    def hashed(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([h.hexdigest() for _, h in done], pa.string())],
                                          ["conv_id", "repaired_sha256"])

    return turns.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id bigint, repaired_sha256 string")
