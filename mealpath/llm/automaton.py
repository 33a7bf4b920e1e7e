"""Regular expressions over bytes, compiled to one minimal deterministic automaton.

The syntax covers what secret rules need: literals, ``\\xHH`` and other escapes, classes
in brackets, groups, ``|``, and the repeats ``?``, ``*``, ``+``, ``{m}``, ``{m,}`` and ``{m,n}``.
"""

from __future__ import annotations

import re
from collections import deque

import numpy as np

ITEM = re.compile(r"\\x([0-9a-fA-F]{2})|\\(.)|(.)", re.DOTALL)
REPEAT = re.compile(r"\?|\*|\+|\{(\d+)(,?)(\d*)\}")


class Parser:
    """Turns a pattern into a tree of ('set', bytes), ('cat', parts), ('alt', parts), ('rep', part, least, most)."""

    def __init__(self, pattern: str, any_case: bool = False):
        self.pattern, self.at, self.any_case = pattern, 0, any_case

    def parse(self) -> tuple:
        tree = self.choice()
        if self.at != len(self.pattern):
            raise ValueError(f"unexpected {self.pattern[self.at:]!r} in {self.pattern!r}")
        return tree

    def peek(self) -> str:
        return self.pattern[self.at:self.at + 1]

    def choice(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.at += 1
            parts.append(self.sequence())
        return ("alt", parts)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.atom()
            if m := REPEAT.match(self.pattern, self.at):
                self.at = m.end()
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(m[0]) or (
                    int(m[1]), int(m[3]) if m[3] else None if m[2] else int(m[1]))
                part = ("rep", part, least, most)
            parts.append(part)
        return ("cat", parts)

    def byte(self) -> int:
        m = ITEM.match(self.pattern, self.at)
        self.at = m.end()
        return int(m[1], 16) if m[1] else ord(m[2] or m[3])

    def atom(self) -> tuple:
        if self.peek() == "(":
            self.at += 1
            tree = self.choice()
            self.at += 1
            return tree
        if self.peek() != "[":
            return self.letters({self.byte()})
        self.at += 1
        found: set[int] = set()
        while self.peek() != "]":
            low = high = self.byte()
            if self.peek() == "-" and self.pattern[self.at + 1] != "]":
                self.at += 1
                high = self.byte()
            found.update(range(low, high + 1))
        self.at += 1
        return self.letters(found)

    def letters(self, found: set[int]) -> tuple:
        if self.any_case:
            found = found | {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
        return ("set", frozenset(found))


class Graph:
    """A nondeterministic automaton; ``backwards`` builds it for the mirrored texts."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.free: list[list[int]] = []
        self.step: list[tuple[frozenset, int] | None] = []

    def node(self) -> int:
        self.free.append([])
        self.step.append(None)
        return len(self.free) - 1

    def add(self, tree: tuple, start: int) -> int:
        """Attach ``tree`` at ``start``; the node that a match ends in."""
        kind = tree[0]
        if kind == "set":
            inner, end = self.node(), self.node()
            self.free[start].append(inner)
            self.step[inner] = (tree[1], end)
            return end
        if kind == "cat":
            for part in reversed(tree[1]) if self.backwards else tree[1]:
                start = self.add(part, start)
            return start
        if kind == "alt":
            end = self.node()
            for part in tree[1]:
                branch = self.node()
                self.free[start].append(branch)
                self.free[self.add(part, branch)].append(end)
            return end
        _, part, least, most = tree
        for _ in range(least):
            start = self.add(part, start)
        end = self.node()
        if most is None:
            loop = self.node()
            self.free[start].append(loop)
            self.free[self.add(part, loop)].append(loop)
            self.free[loop].append(end)
            return end
        for _ in range(most - least):
            self.free[start].append(end)
            start = self.add(part, start)
        self.free[start].append(end)
        return end

    def reach(self, nodes) -> frozenset:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for n in self.free[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(seen)


def compile_rules(trees: list[tuple], anywhere: bool = False, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Subset construction and minimisation over all rules at once.

    Returns the next state by state and byte, and for each state a bit mask of
    the rules that match there. State 0 is the start. With ``anywhere`` a
    match may begin at any byte, else only at the first.
    """
    graph = Graph(backwards)
    start = graph.node()
    ends = [graph.add(tree, start) for tree in trees]
    sets = {s[0] for s in graph.step if s}
    kinds: dict[tuple, int] = {}
    kind_of = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    example = [int(np.argmax(kind_of == k)) for k in range(len(kinds))]

    first = graph.reach([start])
    numbers, todo, rows = {first: 0}, deque([first]), []
    while todo:
        state, row = todo.popleft(), []
        moves = [graph.step[n] for n in state if graph.step[n]]
        for b in example:
            after = graph.reach({end for letters, end in moves if b in letters})
            after = after | first if anywhere else after
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    table = np.array(rows)
    accept = np.array([sum(1 << i for i, end in enumerate(ends) if end in state) for state in numbers])
    return minimise(table, accept, kind_of)


def minimise(table: np.ndarray, accept: np.ndarray, kind_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text can tell apart, by refining classes until they settle."""
    _, group = np.unique(accept, return_inverse=True)
    while True:
        _, chosen, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
        if len(chosen) == group.max() + 1:
            break
        group = finer.ravel()
    _, chosen = np.unique(group, return_index=True)
    order = np.argsort(chosen)  # the start state stays number 0
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.arange(len(order))
    chosen = chosen[order]
    return number[group[table[chosen]]][:, kind_of].astype(np.int32), accept[chosen].astype(np.uint8)


def linked(table: np.ndarray, accept: np.ndarray) -> list[list]:
    """The automaton as rows that hold their next rows by byte, and at 256 the mask of matching rules."""
    rows = table.tolist()
    numbers = [list(row) for row in rows]
    for row, after, mask in zip(rows, numbers, accept.tolist()):
        row[:] = [rows[n] for n in after] + [mask]
    return rows
