"""Compile regular expressions to minimal deterministic finite automata (DFAs) over UTF-8 bytes.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and
`(?i:...)`. Character classes match single bytes, and case folding applies to A-Z only.
"""

import dataclasses
import functools
import re
from collections.abc import Iterator, Sequence
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

from pqrmill.llm.text_blocks import TERMINATOR

LANE_BYTES = 128

_MAX_CORRECTION_PASSES = 4
_SEQUENTIAL_SCAN_BYTES = 1 << 12
_WINDOW_BYTES = 1 << 20


class _Fragment(NamedTuple):
    """A subpattern's possible first and last positions, as bitsets, and whether it is nullable."""

    first: int
    last: int
    may_be_empty: bool


_EMPTY_FRAGMENT = _Fragment(0, 0, True)


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _byte_set(items: list, fold_case: bool) -> set[int]:
    byte_values: set[int] = set()
    for opcode, value in items:
        if opcode is syntax.LITERAL:
            byte_values.add(value)
        elif opcode is syntax.RANGE:
            byte_values.update(range(value[0], value[1] + 1))
        elif opcode is not syntax.NEGATE:
            raise ValueError(f"spell out the characters of {value}")
    if fold_case:
        byte_values.update(bytes(byte_values).swapcase())
    is_negated = items[0][0] is syntax.NEGATE
    return (set(range(256)) - byte_values if is_negated else byte_values) - {TERMINATOR}


class _GlushkovNFA:
    """Glushkov NFA, with one state (position) for each byte set in the patterns."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.byte_sets: list[set[int]] = [set()]
        self.follow = [0]

    def add_pattern(self, pattern: str) -> _Fragment:
        """Add a pattern and connect it to the start state, position 0."""
        tree = syntax.parse(pattern.encode())
        fragment = self._sequence(tree, bool(tree.state.flags & re.IGNORECASE))
        return self._concatenate(_Fragment(1, 1, False), fragment)

    def _concatenate(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.follow[position] |= right.first
        return _Fragment(
            left.first | (right.first if left.may_be_empty else 0),
            right.last | (left.last if right.may_be_empty else 0),
            left.may_be_empty and right.may_be_empty,
        )

    def _sequence(self, nodes: Sequence, fold_case: bool) -> _Fragment:
        fragment = _EMPTY_FRAGMENT
        for opcode, value in reversed(nodes) if self.backwards else nodes:
            fragment = self._concatenate(fragment, self._node(opcode, value, fold_case))
        return fragment

    def _node(self, opcode, value, fold_case: bool) -> _Fragment:
        match opcode:
            case syntax.LITERAL:
                return self._position([(opcode, value)], fold_case)
            case syntax.NOT_LITERAL:
                return self._position(
                    [(syntax.NEGATE, None), (syntax.LITERAL, value)], fold_case
                )
            case syntax.IN:
                return self._position(value, fold_case)
            case syntax.SUBPATTERN:
                _, flags_on, flags_off, nodes = value
                flags = (re.IGNORECASE * fold_case | flags_on) & ~flags_off
                return self._sequence(nodes, bool(flags & re.IGNORECASE))
            case syntax.BRANCH:
                first, last, nullable = zip(
                    *(self._sequence(nodes, fold_case) for nodes in value[1])
                )
                return _Fragment(sum(first), sum(last), any(nullable))
            case syntax.MAX_REPEAT:
                return self._repeat(*value, fold_case)
        raise ValueError(f"{opcode} is not supported in a rule")

    def _position(self, items: list, fold_case: bool) -> _Fragment:
        bit = 1 << len(self.follow)
        self.byte_sets.append(_byte_set(items, fold_case))
        self.follow.append(0)
        return _Fragment(bit, bit, False)

    def _repeat(
        self, min_count: int, max_count: int, nodes: Sequence, fold_case: bool
    ) -> _Fragment:
        tail = _EMPTY_FRAGMENT
        if max_count == syntax.MAXREPEAT:
            loop = self._sequence(nodes, fold_case)._replace(may_be_empty=True)
            tail = self._concatenate(loop, loop)
        else:
            for _ in range(max_count - min_count):
                extended = self._concatenate(self._sequence(nodes, fold_case), tail)
                tail = extended._replace(may_be_empty=True)
        for _ in range(min_count):
            tail = self._concatenate(self._sequence(nodes, fold_case), tail)
        return tail


@dataclasses.dataclass(frozen=True)
class Automaton:
    """A table-driven DFA over bytes.

    `transitions[state, byte]` is the next state. Bit `p` of `accepts[state]` is set if the state
    accepts pattern `p`.
    """

    transitions: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def walk(self, content: bytes, positions: range) -> Iterator[tuple[int, int]]:
        """Yield (position, state) for the bytes at `positions`, stopping at the dead state."""
        state = self.start
        for position in positions:
            state = self.transitions.item(state, content[position])
            if state == self.dead:
                return
            yield position, state

    def match_end(self, content: bytes, start: int, limit: int) -> int:
        """Return the end of the longest match at `start`, up to `limit`, or `start` if none."""
        end, position, state = start, start, self.start
        for index, state in self.walk(
            content, range(start, min(start + _SEQUENTIAL_SCAN_BYTES, limit))
        ):
            position = index + 1
            end = position if self.accepts[state] else end
        # If a longer match is still possible, switch to vectorised scans of doubling size.
        while start + _SEQUENTIAL_SCAN_BYTES <= position < limit and state != self.dead:
            size = min(position - start, limit - position)
            states = self.states(
                np.frombuffer(content, np.uint8, size, position), state
            )
            accepting = (self.accepts != 0)[states]
            end = (
                position + size - int(accepting[::-1].argmax())
                if accepting.any()
                else end
            )
            position, state = position + size, states[-1]
        return end

    def states(self, data: np.ndarray, state: int | None = None) -> np.ndarray:
        """Return the state after each byte, beginning in `state` (default: the start state)."""
        states = np.empty(len(data), np.int32)
        state = self.start if state is None else state
        for offset in range(0, len(data), _WINDOW_BYTES):
            window = slice(offset, offset + _WINDOW_BYTES)
            states[window] = self._states_by_lanes(data[window], state)
            state = states[window][-1]
        return states

    def _states_by_lanes(self, data: np.ndarray, initial_state: int) -> np.ndarray:
        """Split the bytes into lanes and scan them in lockstep, speculatively from `initial_state`.

        If the previous lane ends in a different state, a lane is rescanned until it converges with
        its earlier trace, which usually takes a few bytes for a search automaton. If a state
        carries across many lanes instead, their entry-to-exit state mappings are composed.
        """
        padded = np.pad(data, (0, -len(data) % LANE_BYTES))
        lanes = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        table = self.transitions.ravel() << 8

        def scan_lanes(state: np.ndarray | int) -> np.ndarray:
            trace = np.empty(lanes.shape, table.dtype)
            for step, column in enumerate(lanes):
                trace[step] = state = table.take(
                    np.add(state, column, dtype=table.dtype)
                )
            return trace

        entry_states = np.full(lanes.shape[1], initial_state << 8, table.dtype)
        trace = scan_lanes(entry_states)
        for _ in range(_MAX_CORRECTION_PASSES):
            stale_lanes = np.flatnonzero(entry_states[1:] != trace[-1, :-1]) + 1
            entry_states[stale_lanes] = state = trace[-1, stale_lanes - 1]
            for step, column in enumerate(lanes):
                state = table.take(state + column[stale_lanes])
                differs = state != trace[step, stale_lanes]
                stale_lanes, state = stale_lanes[differs], state[differs]
                if not len(stale_lanes):
                    break
                trace[step, stale_lanes] = state
        if (entry_states[1:] != trace[-1, :-1]).any():
            get_exit_states = functools.cache(
                lambda entry_state: scan_lanes(entry_state)[-1].copy()
            )
            for lane in range(1, len(entry_states)):
                entry_states[lane] = get_exit_states(entry_states.item(lane - 1))[
                    lane - 1
                ]
            trace = scan_lanes(entry_states)
        return trace.T.ravel()[: len(data)] >> 8


def compile_patterns(
    patterns: Sequence[str],
    search: bool = False,
    backwards: bool = False,
    every_end: bool = False,
) -> Automaton:
    """Compile up to 63 patterns into one minimal DFA by subset construction.

    With `search`, matching is unanchored. Each match then stops at its earliest end unless
    `every_end` is set, so states do not need to track which patterns are still matching. With
    `backwards`, patterns are matched from right to left.
    """
    if len(patterns) > 63:
        raise ValueError("an automaton holds at most 63 patterns")
    nfa = _GlushkovNFA(backwards)
    final_masks = [nfa.add_pattern(pattern).last for pattern in patterns]
    byte_masks = [
        sum(
            1 << position
            for position, byte_set in enumerate(nfa.byte_sets)
            if byte in byte_set
        )
        for byte in range(256)
    ]
    byte_classes = list(dict.fromkeys(byte_masks))
    stop_mask = (
        sum(last & ~1 for last in final_masks) if search and not every_end else 0
    )
    subsets = [0, 1]
    state_ids = {0: 0, 1: 1}
    rows = []
    while len(rows) < len(subsets):
        reachable = 0
        for position in _iter_set_bits(subsets[len(rows)] & ~stop_mask):
            reachable |= nfa.follow[position]
        targets = [reachable & byte_class | search for byte_class in byte_classes]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        rows.append([state_ids[target] for target in targets])
    accepts = np.array(
        [
            sum(1 << bit for bit, last in enumerate(final_masks) if subset & last)
            for subset in subsets
        ]
    )
    transitions = np.array(rows)
    state_classes, representatives = _find_equivalent_states(transitions, accepts)
    byte_transitions = transitions[representatives][
        :, [byte_classes.index(mask) for mask in byte_masks]
    ]
    table = np.ascontiguousarray(state_classes[byte_transitions], np.int32)
    return Automaton(
        table,
        accepts[representatives],
        start=int(state_classes[1]),
        dead=int(state_classes[0]),
    )


def _find_equivalent_states(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's equivalence class and one representative per class (Moore's algorithm)."""
    classes, n_classes = accepts, 0
    while True:
        signatures = np.column_stack([classes, classes[transitions]])
        _, representatives, classes = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == n_classes:
            return classes, representatives
        n_classes = len(representatives)
