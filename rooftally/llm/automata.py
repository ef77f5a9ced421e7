"""Compile regular expressions to minimal deterministic finite automata (DFAs) over bytes.

Patterns are parsed by Python's regex parser. Glushkov's construction turns each byte-matching element into a *position*
with a follow set. Subset construction creates a state for each reachable set of positions, and Moore's algorithm
merges equivalent states. The result is a transition table, so matching costs one lookup per byte regardless of the
number of patterns, and no input can cause backtracking.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so texts joined with it can be scanned in a single pass.
SEPARATOR = b"\xff"
START_STATE = 0
MAX_STATES = 100_000

_LANE_BYTES = 256
_WINDOW_BYTES = 1 << 20


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA whose initial state is ``START_STATE``.

    Attributes:
        classes: the equivalence class of each of the 256 byte values; no pattern distinguishes bytes in a class.
        table: the next state, indexed by state and byte class.
        accepts: whether the input consumed so far ends in a match, indexed by state and pattern.
    """

    classes: bytes
    table: np.ndarray
    accepts: np.ndarray

    @cached_property
    def steps(self) -> list[list[int]]:
        """The transition table indexed by state and raw byte, for short scans."""
        return self.table[:, list(self.classes)].tolist()

    @cached_property
    def dead_state(self) -> int | None:
        """The state from which no match can be reached, if there is one."""
        is_dead = (self.table == np.arange(len(self.table))[:, None]).all(
            axis=1
        ) & ~self.accepts.any(axis=1)
        return int(is_dead.argmax()) if is_dead.any() else None

    def match_ends(self, data: bytes) -> list[np.ndarray]:
        """Return the end offsets of all matches for each pattern, using a single pass over the data."""
        is_accepting = self.accepts.any(axis=1)
        state = START_STATE
        ends, states = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        for start in range(0, len(data), _WINDOW_BYTES):
            window_states = self._states_after(
                data[start : start + _WINDOW_BYTES], state
            )
            match_indices = np.flatnonzero(is_accepting.take(window_states))
            state = int(window_states[-1])
            ends.append(start + match_indices + 1)
            states.append(window_states[match_indices])
        ends, states = np.concatenate(ends), np.concatenate(states)
        return [ends[accept_mask[states]] for accept_mask in self.accepts.T]

    def _states_after(self, data: bytes, state: int) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes that run in lockstep, speculatively starting from ``START_STATE``. If the previous
        lane ends in another state, states are recomputed until they converge with the speculative run, usually at once.
        """
        classes, (_, n_classes) = data.translate(self.classes), self.table.shape
        lanes = np.frombuffer(
            classes + bytes(-len(data) % _LANE_BYTES), np.uint8
        ).reshape(-1, _LANE_BYTES)
        speculative_states = np.empty(lanes.shape[::-1], np.int32)
        lane_states = np.full(len(lanes), START_STATE, np.int32)
        lane_states[0] = state
        for column, next_states in zip(
            np.ascontiguousarray(lanes.T), speculative_states
        ):
            lane_states = self.table.take(
                lane_states * n_classes + column, out=next_states, mode="clip"
            )

        states = speculative_states.T.flatten()[: len(data)]
        states_view = memoryview(states)
        table = memoryview(self.table)
        offset = 0
        for lane_start in (
            (np.flatnonzero(lane_states[:-1] != START_STATE) + 1) * _LANE_BYTES
        ).tolist():
            offset = max(offset, lane_start)
            while (
                offset < len(data)
                and (state := table[states_view[offset - 1], classes[offset]])
                != states_view[offset]
            ):
                states_view[offset] = state
                offset += 1
        return states


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile the patterns into one minimal DFA that matches UTF-8 bytes using ASCII character classes.

    Matches are anchored at the start of the scan unless ``anywhere`` is set. With ``backwards``, the DFA matches in
    reverse, from the last byte to the first. Anchors, lookarounds, backreferences and lazy or possessive
    quantifiers are rejected.
    """
    positions = _Positions(backwards)
    trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    fragments = [positions.sequence(tree, tree.state.flags) for tree in trees]
    byte_masks = [
        sum(1 << n for n, allowed in enumerate(positions.bytes) if byte in allowed)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    first_set = _union_bitsets(fragment.first for fragment in fragments)

    # Position sets are stored as integer bitsets. None represents the start state, before any input is consumed.
    state_ids = {None: START_STATE}
    subsets = [None]
    table = []
    for subset in subsets:
        follow_set = _union_bitsets(
            positions.follow[n] for n in _iter_set_bits(subset or 0)
        )
        follow_set |= first_set if anywhere or subset is None else 0
        successors = [follow_set & class_mask for class_mask in class_masks]
        for successor in successors:
            if successor not in state_ids:
                state_ids[successor] = len(subsets)
                subsets.append(successor)
        table.append([state_ids[successor] for successor in successors])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; replace long counted repeats by +"
            )
    accepts = [
        [
            fragment.may_be_empty if s is None else s & fragment.last > 0
            for fragment in fragments
        ]
        for s in subsets
    ]
    return _minimise_dfa(
        bytes(map(class_masks.index, byte_masks)),
        np.array(table),
        np.array(accepts, bool),
    )


def _minimise_dfa(classes: bytes, table: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Minimise a DFA with Moore's algorithm: group states by accepted patterns, then refine by transitions until stable."""
    groups = _factorize_rows(accepts)
    n_prev_groups = 0
    while n_prev_groups <= groups.max():
        groups, n_prev_groups = (
            _factorize_rows(np.column_stack([groups, groups[table]])),
            groups.max() + 1,
        )
    representatives = np.unique(groups, return_index=True)[1]
    return Automaton(classes, groups[table[representatives]], accepts[representatives])


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct row, in order of first appearance."""
    codes = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in rows], np.int32
    )


class _Fragment(NamedTuple):
    """A subexpression, represented by the bitsets of its first and last positions."""

    first: int = 0
    last: int = 0
    may_be_empty: bool = True


class _Positions:
    """The Glushkov positions of a set of patterns, each with the ``bytes`` it matches and its ``follow`` set."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self.bytes: list[frozenset[int]] = []
        self.follow: list[int] = []

    def sequence(self, nodes: Iterable[tuple], flags: int) -> _Fragment:
        """Add positions for a sequence of parse tree nodes and return their concatenated fragment."""
        fragments = [self._node(opcode, value, flags) for opcode, value in nodes]
        return reduce(
            self._joined,
            reversed(fragments) if self._backwards else fragments,
            _Fragment(),
        )

    def _node(self, opcode: int, value, flags: int) -> _Fragment:
        match opcode:
            case _parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY:
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, value)]),
                    flags | re.ASCII,
                )
                self.bytes.append(
                    frozenset(b"".join(byte_regex.findall(bytes(range(256)))))
                    - set(SEPARATOR)
                )
                self.follow.append(0)
                position_bit = 1 << len(self.follow) - 1
                return _Fragment(position_bit, position_bit, False)
            case _parser.SUBPATTERN:
                _, added_flags, removed_flags, nodes = value
                return self.sequence(nodes, (flags | added_flags) & ~removed_flags)
            case _parser.BRANCH:
                first_sets, last_sets, nullable = zip(
                    *(self.sequence(nodes, flags) for nodes in value[1])
                )
                return _Fragment(
                    _union_bitsets(first_sets), _union_bitsets(last_sets), any(nullable)
                )
            case _parser.MAX_REPEAT:
                return self._repeat(*value, flags)
        raise ValueError(f"A deterministic automaton cannot express {opcode}")

    def _repeat(
        self, min_count: int, max_count: int, nodes: Iterable[tuple], flags: int
    ) -> _Fragment:
        if max_count == _parser.MAXREPEAT:
            tail = self.sequence(nodes, flags)
            self._joined(tail, tail)
            tail, min_count = tail._replace(
                may_be_empty=tail.may_be_empty or min_count == 0
            ), max(min_count - 1, 0)
        else:
            tail = _Fragment()
            for _ in range(max_count - min_count):
                tail = self._joined(self.sequence(nodes, flags), tail)._replace(
                    may_be_empty=True
                )
        return reduce(
            self._joined,
            [*(self.sequence(nodes, flags) for _ in range(min_count)), tail],
        )

    def _joined(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.follow[position] |= tail.first
        return _Fragment(
            head.first | (tail.first if head.may_be_empty else 0),
            tail.last | (head.last if tail.may_be_empty else 0),
            head.may_be_empty and tail.may_be_empty,
        )


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (highest_bit := bitset.bit_length() - 1)
        bitset ^= 1 << highest_bit


def _union_bitsets(bitsets: Iterable[int]) -> int:
    return reduce(or_, bitsets, 0)
