"""Compile regular expressions to minimal byte-level DFAs and run them over long inputs.

Patterns use the regular subset of Python's syntax: character classes, groups, alternation, greedy quantifiers and the
flags `i` and `s`. Anchors, lookaround, lazy quantifiers and backreferences are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and is never matched, so it is a safe delimiter between texts.
SEPARATOR = 0xFF
MAX_STATES = 50_000
_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A deterministic finite automaton (DFA) over bytes, with start state 0.

    In state `s`, byte `b` leads to `transitions[s, classes[b]]`, and pattern `p` matches if `accepts[s, p]`.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into vectorised lanes, each run speculatively from the start state. A mispredicted lane is
        rerun from its actual initial state until it converges with its previous run.
        """
        num_lanes = len(data) // _LANE_BYTES + 1
        padded = np.pad(self.classes[data], (0, num_lanes * _LANE_BYTES - len(data)))
        symbols = padded.reshape(num_lanes, _LANE_BYTES).T.copy()
        num_classes = self.transitions.shape[1]
        table = self.transitions.ravel() * num_classes
        history = np.empty(symbols.shape, table.dtype)
        state = np.zeros(num_lanes, table.dtype)
        for pos in range(_LANE_BYTES):
            state = history[pos] = table.take(state + symbols[pos])

        stale_lanes = np.flatnonzero(history[-1, :-1]) + 1
        while len(stale_lanes):
            state = history[-1, stale_lanes - 1]
            for pos in range(_LANE_BYTES):
                state = table.take(state + symbols[pos, stale_lanes])
                differs = state != history[pos, stale_lanes]
                stale_lanes = stale_lanes[differs]
                state = state[differs]
                if not len(stale_lanes):
                    break
                history[pos, stale_lanes] = state
            stale_lanes = stale_lanes[stale_lanes < num_lanes - 1] + 1
        return history.T.ravel()[: len(data)] // num_classes

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offset of each match that begins at `start`, shortest first."""
        rows, accepting = self._for_walking
        state = 0
        if accepting[state]:
            yield start
        for pos in range(start, len(data)):
            if (row := rows[state]) is None:
                return
            state = row[data[pos]]
            if accepting[state]:
                yield pos + 1

    @cached_property
    def _for_walking(self) -> tuple[list[list[int] | None], list[bool]]:
        """The byte-indexed transition table, with None for the dead state, and each state's accepting flag."""
        rows = enumerate(self.transitions[:, self.classes].tolist())
        return [
            None if set(row) == {state} else row for state, row in rows
        ], self.accepts.any(axis=1).tolist()


def matcher(pattern: str) -> Automaton:
    """Build a DFA that accepts only full matches of the pattern."""
    nfa = _NFA(backwards=False)
    return _minimise(_determinise(nfa, [nfa.add(pattern)]))


def build_reverse_dfa(patterns: Sequence[str]) -> Automaton:
    """Build a DFA that scans a text in reverse and accepts a pattern at each byte where one of its matches starts."""
    nfa = _NFA(backwards=True)
    nfa.moves[0].append((frozenset(range(256)), 0))
    return _minimise(_determinise(nfa, [nfa.add(pattern) for pattern in patterns]))


class _NFA:
    """An NFA built by Thompson's construction. `moves` are byte transitions and `skips` are epsilon transitions."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.skips: list[list[int]] = [[]]

    def add(self, pattern: str) -> int:
        """Add a pattern from the start node, and return its accepting node."""
        parsed = _parser.parse(pattern.encode())
        return self._sequence(parsed, parsed.state.flags, self._node_after(0))

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited = set(nodes)
        stack = list(visited)
        while stack:
            unvisited = set(self.skips[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)

    def _node_after(self, *predecessors: int) -> int:
        self.moves.append([])
        self.skips.append([])
        for node in predecessors:
            self.skips[node].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def _sequence(self, items: Iterable[tuple], flags: int, node: int) -> int:
        for item in reversed(list(items)) if self.backwards else items:
            node = self._item(item, flags, node)
        return node

    def _item(self, item: tuple, flags: int, node: int) -> int:
        match item[0].name, item[1]:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY", _:
                self.moves[node].append(
                    (_bytes_matching(item, flags), end := self._node_after())
                )
                return end
            case "SUBPATTERN", (_, flags_on, flags_off, subpattern):
                return self._sequence(subpattern, (flags | flags_on) & ~flags_off, node)
            case "BRANCH", (_, branches):
                return self._node_after(
                    *[
                        self._sequence(branch, flags, self._node_after(node))
                        for branch in branches
                    ]
                )
            case "MAX_REPEAT", (min_repeats, max_repeats, subpattern):
                for _ in range(min_repeats):
                    node = self._sequence(subpattern, flags, node)
                if max_repeats == _parser.MAXREPEAT:
                    loop = self._node_after(node)
                    self.skips[self._sequence(subpattern, flags, loop)].append(loop)
                    return self._node_after(loop)
                exit_nodes = [node]
                for _ in range(max_repeats - min_repeats):
                    exit_nodes.append(self._sequence(subpattern, flags, exit_nodes[-1]))
                return self._node_after(*exit_nodes)
            case name, _:
                raise ValueError(f"an automaton cannot express {name}")


def _bytes_matching(item: tuple, flags: int) -> frozenset[int]:
    byte_regex = _compiler.compile(
        _parser.SubPattern(_parser.State(), [item]), flags | re.ASCII
    )
    return frozenset(b"".join(byte_regex.findall(bytes(range(SEPARATOR)))))


def _determinise(nfa: _NFA, accepting: Sequence[int]) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = list({members for moves in nfa.moves for members, _ in moves}) or [
        frozenset()
    ]
    memberships = [[byte in members for members in byte_sets] for byte in range(256)]
    _, representatives, classes = np.unique(
        memberships, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure([0])]
    closure = cache(nfa.closure)
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [move for node in subset for move in nfa.moves[node]]
        targets = [
            closure(frozenset([end for members, end in moves if byte in members]))
            for byte in representatives.tolist()
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; use fewer counted repeats"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = np.array(
        [[node in subset for node in accepting] for subset in subsets], bool
    )
    return Automaton(
        classes.ravel().astype(np.uint8), np.array(transitions, np.int32), accepts
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm, refining the state partition until it is stable."""

    def factorise_rows(rows: np.ndarray) -> np.ndarray:
        row_ids: dict[bytes, int] = {}
        return np.array(
            [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
        )

    blocks = factorise_rows(automaton.accepts)
    while (
        refined := factorise_rows(
            np.column_stack([blocks, blocks[automaton.transitions]])
        )
    ).max() > blocks.max():
        blocks = refined
    _, representatives = np.unique(blocks, return_index=True)
    return Automaton(
        automaton.classes,
        blocks[automaton.transitions[representatives]],
        automaton.accepts[representatives],
    )
