"""Secrets in documents, found by one automaton for all rules.

The rules' signal expressions are compiled together: each becomes a small
non-deterministic automaton, subset construction turns all of them into one
deterministic automaton, and minimisation merges states that behave alike.  Its
transition array reads every byte once, whatever the number of rules.  Texts are
cut after bytes that always lead back to the start state, so many pieces are read
side by side with numpy.  Only pieces in which a rule signals are then read with
that rule's full expression, which gives the exact spans.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.batches import map_batches, text_bytes, text_slices, worker_cache

#: Bytes read side by side, and the length of a piece.
SCAN_BYTES, PIECE = 8_000_000, 1024


@dataclass(frozen=True)
class Rule:
    """``signal`` must match inside every kept match of ``pattern``; a match is kept when
    its group ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    signal: str
    group: int = 0
    least: int = 0


_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", _ASSIGN + r"([A-Za-z0-9+/_.=-]+)", _ASSIGN + r"[A-Za-z0-9+/_.=-]", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA", 0, 20),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{24}", 0, 24),
)
#: Well-known token formats beyond the base rules.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", r"gh[pousr]_[A-Za-z0-9]", 0, 40),
    Rule("chat_host", r"xox[abprs]-[A-Za-z0-9-]+", r"xox[abprs]-[A-Za-z0-9-]", 0, 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"\.eyJ[A-Za-z0-9_-]"),
)


class _Fragments:
    """Thompson construction: states with byte sets to a next state, and free moves."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset, int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, node, start: int, fold: bool) -> int:
        """Append a parsed expression after ``start``; the state behind it."""
        for op, value in node:
            start = self._add_one(op, value, start, fold)
        return start

    def _add_one(self, op, value, start, fold):
        if op is sre.SUBPATTERN:
            _, on, off, inner = value
            return self.add(inner, start, (fold or bool(on & re.I)) and not off & re.I)
        if op is sre.BRANCH:
            end = self.state()
            for way in value[1]:
                self.free[self.add(way, start, fold)].append(end)
            return end
        if op in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            least, most, inner = value
            for _ in range(least):
                start = self.add(inner, start, fold)
            if most is sre.MAXREPEAT:
                loop = self.state()
                self.free[start].append(loop)
                self.free[self.add(inner, loop, fold)].append(loop)
                return loop
            end = self.state()
            self.free[start].append(end)
            for _ in range(most - least):
                start = self.add(inner, start, fold)
                self.free[start].append(end)
            return end
        chars = _byte_set(op, value)
        if fold:
            chars = frozenset(bytes(chars).lower() + bytes(chars).upper())
        end = self.state()
        self.moves[start].append((chars, end))
        return end


def _byte_set(op, value) -> frozenset:
    if op is sre.LITERAL:
        return frozenset([value])
    if op is sre.NOT_LITERAL:
        return frozenset(range(256)) - {value}
    if op is sre.ANY:
        return frozenset(range(256)) - {10}
    if op is sre.RANGE:
        return frozenset(range(value[0], value[1] + 1))
    if op is sre.IN:
        negate = value[0][0] is sre.NEGATE
        found = frozenset().union(*(_byte_set(o, v) for o, v in value[negate:]))
        return frozenset(range(256)) - found if negate else found
    raise ValueError(f"the automaton does not support {op} in a signal expression")


@dataclass(frozen=True)
class Automaton:
    """``step[state * classes + byte_class[byte]]`` is the next state; state 0 is the start.

    ``signals[state]`` has bit r set when rule r's signal ends there; ``resets[byte]``
    tells that the byte leads to the start from every state.
    """
    step: np.ndarray
    byte_class: np.ndarray
    classes: int
    signals: np.ndarray
    resets: np.ndarray


def compile_automaton(expressions) -> Automaton:
    """One minimal automaton that finds every expression at any place of a text."""
    parts = _Fragments()
    start = parts.state()
    ends = {}
    for r, text in enumerate(expressions):
        first = parts.state()
        parts.free[start].append(first)
        ends[parts.add(sre_parser.parse(text.encode()), first, False)] = 1 << r

    def closure(states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for s in parts.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)

    sets = sorted({chars for moves in parts.moves for chars, _ in moves}, key=sorted)
    kinds: dict[tuple, int] = {}
    byte_class = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.uint8)
    samples = [int(np.flatnonzero(byte_class == c)[0]) for c in range(len(kinds))]

    begin = closure([start])
    numbers, todo, rows = {begin: 0}, [begin], []
    while len(rows) < len(todo):
        here, row = todo[len(rows)], []
        for b in samples:
            there = closure([start, *(t for s in here for chars, t in parts.moves[s] if b in chars)])
            if there not in numbers:
                numbers[there] = len(todo)
                todo.append(there)
            row.append(numbers[there])
        rows.append(row)
    table = np.array(rows)
    signals = np.array([sum({ends[s] for s in states if s in ends}) for states in todo])

    _, group = np.unique(signals, return_inverse=True)
    while True:  # split groups until all members of each move to the same groups
        _, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
        if finer.max() == group.max():
            break
        group = finer
    names: dict[int, int] = {}
    order = np.array([names.setdefault(g, len(names)) for g in group.tolist()])
    _, chosen = np.unique(order, return_index=True)
    table, signals = order[table[chosen]], signals[chosen]
    return Automaton(table.astype(np.int32).ravel(), byte_class, len(samples), signals.astype(np.int64),
                     (table == 0).all(axis=0)[byte_class])


def _pieces(data: np.ndarray, offsets: np.ndarray, resets: np.ndarray) -> np.ndarray:
    """Where to cut: at every text's start, and after a resetting byte about every ``PIECE`` bytes."""
    rest = np.flatnonzero(resets[data]) + 1
    wanted = np.searchsorted(rest, np.arange(PIECE, len(data), PIECE))
    cuts = rest[wanted[wanted < len(rest)]]
    return np.unique(np.concatenate([offsets, cuts]))


def signalling_pieces(data: np.ndarray, offsets: np.ndarray, automaton: Automaton):
    """Start, end and signalled rules (as bits) of every piece of the texts in which a rule signals."""
    cuts = _pieces(data, offsets, automaton.resets)
    order = np.argsort(cuts[:-1] - cuts[1:], kind="stable")
    starts, lengths = cuts[:-1][order], np.diff(cuts)[order]
    kinds = automaton.byte_class[data]
    state = np.zeros(len(starts), np.int32)
    seen = np.zeros(len(starts), np.int64)
    running = len(starts) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), "right")
    for t, n in enumerate(running):
        now = automaton.step[state[:n] * automaton.classes + kinds[starts[:n] + t]]
        state[:n] = now
        seen[:n] |= automaton.signals[now]
    hit = np.flatnonzero(seen)
    hit = hit[np.argsort(starts[hit])]
    return starts[hit], starts[hit] + lengths[hit], seen[hit]


def find_spans(data: np.ndarray, offsets: np.ndarray, rules, automaton: Automaton) -> dict[int, list]:
    """Per text with secrets, its spans (start, rule number, end) in code points, sorted."""
    patterns = [re.compile(r.pattern.encode()) for r in rules]
    raw = data.tobytes()
    found: dict[int, list] = {}
    for start, end, bits in zip(*(x.tolist() for x in signalling_pieces(data, offsets, automaton))):
        for k, rule in enumerate(rules):
            if bits >> k & 1:
                spans = [(m.start(), k, m.end()) for m in patterns[k].finditer(raw, start, end)
                         if m.end(rule.group) - m.start(rule.group) >= rule.least]
                if spans:
                    text = int(np.searchsorted(offsets, start, "right")) - 1
                    found.setdefault(text, []).extend(spans)
    for text, spans in found.items():
        begin = offsets[text]
        chars = np.concatenate([[0], np.cumsum(data[begin:offsets[text + 1]] & 0xC0 != 0x80)])
        found[text] = sorted((int(chars[a - begin]), k, int(chars[b - begin])) for a, k, b in spans)
    return found


def find_secrets(docs: DataFrame, rules=BASE_RULES + MORE_RULES, base: int = len(BASE_RULES)) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text); a null text counts as empty.

    Returns doc_id, the number of spans of each base rule as ``n_<kind>``, ``base_sha256``
    (digest of the base rules' span list) and ``spans`` (all rules): ``kind:start:end`` by
    start, then by rule order, joined by commas, in code points with the end exclusive.
    """
    rules = tuple(rules)

    def run(batches):
        automaton = worker_cache(("secrets", rules), lambda: compile_automaton([r.signal for r in rules]))
        for part in text_slices(batches, limit=SCAN_BYTES):
            found = find_spans(*text_bytes(part.column("text")), rules, automaton)
            counts = np.zeros((base, part.num_rows), np.int64)
            digests = [hashlib.sha256(b"").hexdigest()] * part.num_rows
            lists = [""] * part.num_rows
            for i, spans in found.items():
                named = [(k, f"{rules[k].kind}:{a}:{b}") for a, k, b in spans]
                lists[i] = ",".join(x for _, x in named)
                digests[i] = hashlib.sha256(",".join(x for k, x in named if k < base).encode()).hexdigest()
                for k, _ in named:
                    if k < base:
                        counts[k, i] += 1
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, counts), pa.array(digests, pa.string()),
                 pa.array(lists, pa.string())],
                names=["doc_id", *(f"n_{r.kind}" for r in rules[:base]), "base_sha256", "spans"])

    counted = "".join(f", n_{r.kind} long" for r in rules[:base])
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}{counted}, base_sha256 string, spans string"
    return map_batches(docs.select("doc_id", "text"), run, schema)
