"""One minimal deterministic automaton for many regular expressions over bytes.

The expressions are parsed into one nondeterministic automaton, made
deterministic by subset construction and minimised by partition refinement.
The result is a table of transitions that scans bytes for all expressions at
once.

Expressions may hold literals, ``\\`` escapes, ``[...]`` classes with ranges and
``^``, groups, ``|``, ``?``, ``*``, ``+``, ``{m}``, ``{m,}`` and ``{m,n}``.
"""

from __future__ import annotations

import numpy as np

BREAK = 0xFF  # never part of UTF-8, so it separates texts
BLOCK = 2048


class _Nfa:
    """States with steps on byte sets and free steps, built while an expression is parsed."""

    def __init__(self) -> None:
        self.steps: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append(None)
        self.free.append([])
        return len(self.steps) - 1

    def add(self, expression: str) -> tuple[int, int]:
        """First and last state of an expression."""
        self.text, self.at = expression, 0
        tree = self._choice()
        if self.at < len(self.text):
            raise ValueError(f"unexpected {self.text[self.at]!r} at {self.at} in {expression}")
        return self._build(tree)

    def _peek(self) -> str:
        return self.text[self.at] if self.at < len(self.text) else ""

    def _next(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _choice(self) -> tuple:
        options = [self._sequence()]
        while self._peek() == "|":
            self._next()
            options.append(self._sequence())
        return ("choice", options)

    def _sequence(self) -> tuple:
        parts = []
        while self._peek() not in ("", "|", ")"):
            part = self._atom()
            while self._peek() and self._peek() in "?*+{":
                low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(mark := self._next(), (0, 0))
                if mark == "{":
                    low, _, top = (inside := self.text[self.at : (end := self.text.index("}", self.at))]).partition(",")
                    self.at, low, high = end + 1, int(low), int(top) if top else None if "," in inside else int(low)
                part = ("repeat", part, low, high)
            parts.append(part)
        return ("sequence", parts)

    def _atom(self) -> tuple:
        c = self._next()
        if c == "(":
            tree = self._choice()
            self._next()
            return tree
        if c == "[":
            negated = self._peek() == "^" and bool(self._next())
            found: set[int] = set()
            while (c := self._next()) != "]":
                low = ord(self._next() if c == "\\" else c)
                if self._peek() == "-" and self.text[self.at + 1] != "]":
                    self._next()
                    found.update(range(low, ord(self._next()) + 1))
                found.add(low)
            return ("bytes", frozenset(set(range(BREAK)) - found if negated else found))
        return ("bytes", frozenset([ord(self._next() if c == "\\" else c)]))

    def _build(self, tree: tuple) -> tuple[int, int]:
        first, last = self.state(), self.state()
        if tree[0] == "bytes":
            self.steps[first] = (tree[1], last)
        elif tree[0] == "choice":
            for a, z in map(self._build, tree[1]):
                self.free[first].append(a)
                self.free[z].append(last)
        elif tree[0] == "sequence":
            end = first
            for a, z in map(self._build, tree[1]):
                self.free[end].append(a)
                end = z
            self.free[end].append(last)
        else:
            _, part, low, high = tree
            end = first
            for k in range(low if high is None else high):
                if k >= low:
                    self.free[end].append(last)
                a, z = self._build(part)
                self.free[end].append(a)
                end = z
            if high is None:
                a, z = self._build(part)
                self.free[end].append(a)
                self.free[z].append(end)
            self.free[end].append(last)
        return first, last

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


class Automaton:
    """Transition table of all expressions together.

    ``table[state, byte]`` is the next state and ``accepts[state]`` has bit k set
    where expression k can end. ``search`` is the state to start from to find
    matches that begin anywhere, ``match`` that for matches that begin here.
    """

    def __init__(self, expressions: list[str]) -> None:
        nfa = _Nfa()
        ends: dict[int, int] = {}
        begin = nfa.state()
        for k, expression in enumerate(expressions):
            first, last = nfa.add(expression)
            nfa.free[begin].append(first)
            ends[last] = k
        loop = nfa.state()
        nfa.steps[loop] = (frozenset(range(256)), loop)
        nfa.free[loop].append(begin)

        # bytes that no expression tells apart share one column until the end
        sets = {step[0] for step in nfa.steps if step}
        alike: dict[tuple, list[int]] = {}
        for byte in range(256):
            alike.setdefault(tuple(byte in s for s in sets), []).append(byte)
        columns = list(alike.values())

        start = [nfa.closure({loop}), nfa.closure({begin})]
        place, todo, rows = {s: i for i, s in enumerate(start)}, list(start), []
        for states in todo:
            steps, row = [nfa.steps[s] for s in states if nfa.steps[s]], []
            for first, *_ in columns:
                target = nfa.closure({to for on, to in steps if first in on})
                if target not in place:
                    place[target] = len(place)
                    todo.append(target)
                row.append(place[target])
            rows.append(row)
        table = np.array(rows)
        accepts = np.array([sum({1 << ends[s] for s in states if s in ends}) for states in place])

        # states stay in one class while they accept alike and lead to the same classes
        classes = np.unique(accepts, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([classes, classes[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == classes.max():
                break
            classes = finer
        one = np.unique(classes, return_index=True)[1]
        self.table = np.empty((len(one), 256), np.uint16)
        for column, own in zip(classes[table[one]].T, columns):
            self.table[:, own] = column[:, None]
        self.accepts = accepts[one]
        self.search, self.match = int(classes[0]), int(classes[1])

    def scan(self, data: np.ndarray) -> np.ndarray:
        """The state after each byte of ``data``, searched from its start.

        Blocks of bytes advance side by side, each as if the text before it left
        the start state. Blocks for which that was wrong are
        scanned again until their states are the same as before.
        """
        blocks = -(-len(data) // BLOCK)
        padded = np.full(blocks * BLOCK, BREAK, np.uint8)
        padded[: len(data)] = data
        across = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T).astype(np.int32)
        out = np.empty((BLOCK, blocks), np.int32)
        flat = self.table.ravel().astype(np.int32) << 8
        entry = np.full(blocks, self.search << 8, np.int32)  # states are kept as places in the flat table
        state = entry
        for k in range(BLOCK):
            state = out[k] = flat[state + across[k]]
        while True:
            before = np.concatenate((entry[:1], out[-1, :-1])) if blocks else entry
            wrong = np.flatnonzero(before != entry)
            if not len(wrong):
                return (out.T.ravel()[: len(data)] >> 8).astype(np.uint16)
            entry, state = before, before[wrong]
            for k in range(BLOCK):
                state = flat[state + across[k, wrong]]
                differs = state != out[k, wrong]
                out[k, wrong] = state
                wrong, state = wrong[differs], state[differs]
                if not len(wrong):
                    break

    def longest(self, data: bytes, start: int, kind: int) -> int:
        """Where the longest match of expression ``kind`` that begins at ``start`` ends, or -1."""
        state, end = self.match, -1
        for at in range(start, len(data)):
            state = self.table[state, data[at]]
            if self.accepts[state] >> kind & 1:
                end = at + 1
            elif state == self.dead:
                break
        return end

    @property
    def dead(self) -> int:
        """The state that no match leaves."""
        return int(self.table[self.match, BREAK])
