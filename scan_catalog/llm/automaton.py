"""Several regular expressions compiled into one minimal deterministic automaton over bytes.

Supported: literals, ``\\`` escapes, ``.``, character classes with ranges, groups,
``|`` and the greedy repeats ``? * + {m} {m,} {m,n}``. There are no anchors, lazy
repeats or references. Expressions describe bytes; text is scanned as UTF-8.
"""

from __future__ import annotations

import re
from collections import defaultdict

Node = tuple


def parse(pattern: str, ignore_case: bool = False) -> Node:
    """The syntax tree of a pattern: ("set", bytes), ("cat", ...), ("or", ...) or ("rep", node, least, most)."""
    at = 0

    def letters(codes: set[int]) -> Node:
        if ignore_case:
            codes = codes | {ord(c.swapcase()) for c in map(chr, codes) if c.isascii() and c.isalpha()}
        return ("set", frozenset(codes))

    def escaped() -> int:
        nonlocal at
        at += 1
        if pattern[at] == "x":
            at += 2
            return int(pattern[at - 1 : at + 1], 16)
        return ord({"n": "\n", "t": "\t", "r": "\r"}.get(pattern[at], pattern[at]))

    def one_of() -> Node:
        nonlocal at
        at += 1
        negated = pattern[at] == "^"
        at += negated
        codes: set[int] = set()
        while pattern[at] != "]":
            low = escaped() if pattern[at] == "\\" else ord(pattern[at])
            high = low
            if pattern[at + 1] == "-" and pattern[at + 2] != "]":
                at += 2
                high = escaped() if pattern[at] == "\\" else ord(pattern[at])
            codes |= set(range(low, high + 1))
            at += 1
        return letters(set(range(256)) - codes if negated else codes)

    def sequence() -> Node:
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            c = pattern[at]
            if c == "(":
                at += 1
                part = choice()
            elif c == "[":
                part = one_of()
            elif c == ".":
                part = ("set", frozenset(range(256)) - {10})
            else:
                part = letters({escaped() if c == "\\" else ord(c)})
            at += 1
            if found := re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}").match(pattern, at):
                least, comma, most = found.groups()
                if least is None:
                    bounds = {"?": (0, 1), "*": (0, None), "+": (1, None)}[found[0]]
                else:
                    bounds = (int(least), int(most) if most else None if comma else int(least))
                part, at = ("rep", part, *bounds), found.end()
            parts.append(part)
        return ("cat", *parts)

    def choice() -> Node:
        nonlocal at
        options = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            options.append(sequence())
        return ("or", *options)

    tree = choice()
    if at < len(pattern):
        raise ValueError(f"unmatched ) in {pattern!r}")
    return tree


def turned(node: Node) -> Node:
    """The tree of the same strings read backwards."""
    kind = node[0]
    if kind == "set":
        return node
    if kind == "rep":
        return ("rep", turned(node[1]), *node[2:])
    parts = [turned(part) for part in node[1:]]
    return (kind, *(parts[::-1] if kind == "cat" else parts))


class Nfa:
    """Thompson automaton: byte moves and empty moves between numbered states."""

    def __init__(self):
        self.moves: list[tuple[frozenset, int] | None] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append(None)
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, node: Node, start: int) -> int:
        """Add the states of ``node`` behind ``start``; returns the state where it ends."""
        kind = node[0]
        if kind == "set":
            inner, end = self.state(), self.state()
            self.empty[start].append(inner)
            self.moves[inner] = (node[1], end)
            return end
        if kind == "cat":
            for part in node[1:]:
                start = self.add(part, start)
            return start
        if kind == "or":
            end = self.state()
            for part in node[1:]:
                self.empty[self.add(part, start)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            loop = self.state()
            self.empty[start].append(loop)
            self.empty[self.add(part, loop)].append(loop)
            return loop
        end = self.state()
        for _ in range(most - least):
            self.empty[start].append(end)
            start = self.add(part, start)
        self.empty[start].append(end)
        return end


def compile_rules(trees: list[Node], anywhere: bool, most_states: int = 20_000) -> list[list]:
    """Transition rows of the minimal automaton of all trees, the first row being the start.

    Entries 0 to 255 of a row are the next rows, entry 256 the tuple of the rules
    that accept there. With ``anywhere`` a match may start at every byte; without it
    a match starts at the first byte, and the row that nothing leaves is None.
    """
    nfa = Nfa()
    root = nfa.state()
    accepts = {nfa.add(tree, root): rule for rule, tree in enumerate(trees)}

    def closure(states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for other in nfa.empty[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(s for s in seen if nfa.moves[s] or s in accepts)

    classes = defaultdict(list)  # bytes that no rule tells apart
    sets = list({m[0] for m in nfa.moves if m})
    for byte in range(256):
        classes[tuple(byte in s for s in sets)].append(byte)
    groups = list(classes.values())
    start = closure([root])
    numbers, order, table = {start: 0}, [start], []
    for states in order:
        row = []
        for group in groups:
            ends = {nfa.moves[s][1] for s in states if nfa.moves[s] and group[0] in nfa.moves[s][0]}
            target = closure(ends) | (start if anywhere else frozenset())
            if target not in numbers:
                numbers[target] = len(order)
                order.append(target)
                if len(order) > most_states:
                    raise ValueError("the rules need too many states; ask for long runs outside the pattern")
            row.append(numbers[target])
        table.append(row)
    marks = [tuple(sorted({accepts[s] for s in states if s in accepts})) for states in order]
    names = {m: i for i, m in enumerate(dict.fromkeys(marks))}
    block = [names[m] for m in marks]
    while True:  # states stay together while they accept alike and lead to the same blocks
        keys = [(block[i], *[block[t] for t in row]) for i, row in enumerate(table)]
        fresh = {k: i for i, k in enumerate(dict.fromkeys(keys))}
        if len(fresh) == len(set(block)):
            break
        block = [fresh[k] for k in keys]
    rows: dict[int, list] = {b: [None] * 257 for b in dict.fromkeys(block)}
    dead = None if anywhere else block[numbers[frozenset()]] if frozenset() in numbers else None
    for i, row in enumerate(table):
        own = rows[block[i]]
        own[256] = marks[i]
        for group, target in zip(groups, row, strict=True):
            for byte in group:
                own[byte] = None if block[target] == dead and not anywhere else rows[block[target]]
    return list(rows.values())
