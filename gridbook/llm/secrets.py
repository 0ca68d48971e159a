"""Find secrets with one automaton for all rules.

The rules' screens are parsed to a nondeterministic automaton over bytes, made
deterministic by subset construction and minimised.  The transition array then
scans the UTF-8 bytes of a batch in one pass, many blocks side by side.  Texts that
reach an accepting state hold a secret; only there the exact patterns give the spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.llm.tables import read


@dataclass(frozen=True)
class Rule:
    """``pattern`` gives the spans, of which those with at least ``min_chars`` characters in ``group`` count.

    ``screen`` must match somewhere in every text that has such a span.  It need not be as
    strict as the pattern: long counted repeats that can overlap themselves cost many states.
    """

    kind: str
    pattern: str
    group: int
    min_chars: int
    screen: str


_KEYWORD = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
         _KEYWORD + r"[A-Za-z0-9+/_.=-]{6}"),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{4}"),
    Rule("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
BLOCK = 2048  # bytes that one lane scans
CHECKPOINT = 64  # bytes between remembered states
SLICE_BYTES = 16 << 20


class _Nfa:
    """States with byte transitions and empty moves, built from a parsed pattern (ASCII only)."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, parsed, at: int, any_case: bool) -> int:
        """Append the items of ``parsed`` after state ``at``; returns the state behind them."""
        for kind, value in parsed:
            if kind in (op.LITERAL, op.IN):
                chars = {value} if kind is op.LITERAL else self._members(value)
                if any_case:
                    chars |= {ord(c) for x in chars for c in (chr(x).lower(), chr(x).upper())}
                if max(chars) > 127:
                    raise ValueError("screens may only hold ASCII characters")
                end = self.state()
                self.moves[at].append((frozenset(chars), end))
                at = end
            elif kind is op.SUBPATTERN:
                at = self.add(value[3], at, any_case or bool(value[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.empty[self.add(branch, at, any_case)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                least, most, item = value
                for _ in range(least):
                    at = self.add(item, at, any_case)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.empty[at].append(loop)
                    self.empty[self.add(item, loop, any_case)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.empty[at].append(end)
                        at = self.add(item, at, any_case)
                    self.empty[at].append(end)
                    at = end
            else:
                raise ValueError(f"screens may not use {kind}")
        return at

    @staticmethod
    def _members(items) -> set[int]:
        chars: set[int] = set()
        for kind, value in items:
            if kind is op.LITERAL:
                chars.add(value)
            elif kind is op.RANGE:
                chars.update(range(value[0], value[1] + 1))
            else:
                raise ValueError(f"screens may not use {kind} in a set")
        return chars

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``next[state + column[byte]]`` is the next state; states are multiples of the number of columns.

    Accepting states are those from ``accepting`` on; the scan starts in ``start``.
    """

    next: np.ndarray
    column: np.ndarray
    start: int
    accepting: int


def compile_screens(screens: Sequence[str]) -> Automaton:
    """The minimal automaton that accepts wherever one of the ``screens`` has just ended."""
    nfa = _Nfa()
    begin = nfa.state()
    ends = {nfa.add(parser.parse(s), begin, False) for s in screens}
    # Bytes that no transition tells apart share a column.
    sets = sorted({chars for moves in nfa.moves for chars, _ in moves}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    column = np.asarray([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], dtype=np.int32)
    sample = [int(np.flatnonzero(column == k)[0]) for k in range(len(kinds))]
    # Subset construction; every set holds the beginning, so a match may start at any byte.
    start = nfa.closure({begin})
    number, todo, table = {start: 0}, [start], []
    for states in todo:
        row = []
        for byte in sample:
            after = nfa.closure({begin} | {t for s in states for chars, t in nfa.moves[s] if byte in chars})
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        table.append(row)
    table = np.asarray(table)
    accepts = np.asarray([bool(states & ends) for states in todo])
    # Minimisation: split classes of states until all members of a class go to the same classes.
    classes = accepts.astype(np.int64)
    while True:
        _, finer = np.unique(np.column_stack([classes, classes[table]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == classes.max():
            break
        classes = finer
    member = np.unique(classes, return_index=True)[1]
    order = np.argsort(accepts[member], kind="stable")  # accepting classes last
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    width = len(kinds)
    after = place[classes[table[member[order]]]] * width
    return Automaton(after.astype(np.int32).reshape(-1), column, int(place[classes[0]]) * width, int((~accepts[member]).sum()) * width)


def accepted_blocks(automaton: Automaton, data: np.ndarray) -> np.ndarray:
    """Start offsets of the ``CHECKPOINT``-byte stretches of ``data`` in which the automaton accepts.

    All blocks are scanned side by side from the start state.  A block whose
    predecessor ended in another state is scanned again from that one, until its states are
    the same as before, which is soon the case.
    """
    n_blocks = -(-len(data) // BLOCK)
    columns = np.full(n_blocks * BLOCK, automaton.column[10], dtype=np.int32)
    np.take(automaton.column, data, out=columns[: len(data)])
    by_step = np.ascontiguousarray(columns.reshape(n_blocks, BLOCK).T)
    marks = BLOCK // CHECKPOINT
    after = np.empty((marks, n_blocks), dtype=np.int32)
    accepted = np.zeros((marks, n_blocks), dtype=bool)

    def stretch(mark: int, lanes, state: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(state), dtype=bool)
        for step in range(mark * CHECKPOINT, (mark + 1) * CHECKPOINT):
            state = automaton.next[state + by_step[step, lanes]]
            hit |= state >= automaton.accepting
        accepted[mark, lanes] |= hit
        return state

    state = np.full(n_blocks, automaton.start, dtype=np.int32)
    for mark in range(marks):
        after[mark] = state = stretch(mark, slice(None), state)
    entry = np.full(n_blocks, automaton.start, dtype=np.int32)
    while True:
        true_entry = np.r_[np.int32(automaton.start), after[-1, :-1]]
        lanes = np.flatnonzero(true_entry != entry)
        if not len(lanes):
            break
        entry = true_entry
        state = entry[lanes]
        for mark in range(marks):
            state = stretch(mark, lanes, state)
            differs = state != after[mark, lanes]
            after[mark, lanes] = state
            lanes, state = lanes[differs], state[differs]
            if not len(lanes):
                break
    marks_hit, blocks = np.nonzero(accepted)
    return np.sort(blocks * BLOCK + marks_hit * CHECKPOINT)


def screened(automaton: Automaton, texts: pa.Array) -> np.ndarray:
    """Which texts may hold a secret."""
    binary = texts.cast(pa.large_binary())
    flags = np.zeros(len(texts), dtype=bool)
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset: binary.offset + len(texts) + 1]
    if binary.buffers()[2] is None:
        return flags
    data = np.frombuffer(binary.buffers()[2], dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        begin, end = int(offsets[first]), int(offsets[last])
        if end > begin:
            hits = accepted_blocks(automaton, data[begin:end]) + begin
            # A stretch may reach into several short texts.
            low = np.searchsorted(offsets, hits, side="right") - 1
            high = np.searchsorted(offsets, np.minimum(hits + CHECKPOINT - 1, end - 1), side="right") - 1
            for a, b in zip(low.tolist(), high.tolist(), strict=True):
                flags[max(a, first): b + 1] = True
        first = last
    return flags


def spans_in(text: str, rules: Sequence[Rule]) -> list[tuple[str, int, int]]:
    """The (kind, start, end) of every rule's spans in code points, by start and then in the order of the rules."""
    found = []
    for at, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if m.end(rule.group) - m.start(rule.group) >= rule.min_chars:
                found.append((m.start(), at, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id and ``secrets`` (array of kind, start and end) of each row of ``docs`` (doc_id, text).

    A NULL or empty text has none.  Repeated rows are scanned each for itself.
    """
    automaton = compile_screens([r.screen for r in rules])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = batch.column(1)
            found: list[list] = [[] for _ in range(len(texts))]
            for row in np.flatnonzero(screened(automaton, texts)).tolist():
                found[row] = [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans_in(texts[row].as_py() or "", rules)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def scan_documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, all spans, and a digest of the spans of the three basic kinds."""
    found = find_secrets(read(spark, snapshot_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
