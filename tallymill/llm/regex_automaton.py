"""Compile multiple regexes into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed with Python's regex parser and built into a position NFA (Glushkov, 1961). The
NFA is determinised by subset construction and minimised by partition refinement (Moore, 1956).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

from tallymill.llm.lanes import run_automaton

# Sentinel byte that never occurs in valid UTF-8 and is not matched by any pattern.
TEXT_END = b"\xff"
IDLE = 0
MAX_PATTERNS = 63

_SINGLE_BYTE_OPCODES = (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY)


@dataclass(frozen=True)
class Automaton:
    """Multi-pattern search DFA. Its state is ``IDLE`` if and only if no match is in progress.

    Attributes:
        byte_classes: maps each byte to its column in ``transitions``.
        transitions: the next state, indexed by state and byte class.
        accepted: per-state bitmask of the patterns with a match ending in that state.
    """

    byte_classes: bytes
    transitions: np.ndarray
    accepted: np.ndarray

    def states(self, content: bytes) -> np.ndarray:
        """Return the DFA state after each input byte."""
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        symbols = np.frombuffer(content.translate(self.byte_classes), np.uint8)
        table_view = memoryview(table)
        return run_automaton(
            lambda state, symbol: table.take(state * num_classes + symbol),
            symbols,
            np.int32,
            step_one=lambda state, symbol: table_view[state * num_classes + symbol],
        )


def compile_patterns(patterns: Sequence[bytes], max_states: int = 100_000) -> Automaton:
    """Compile the patterns into a single DFA with at most ``max_states`` states.

    Raises:
        ValueError: if a pattern uses anchors, lookaround or backreferences, or matches the empty
            string, or if the pattern or state limit is exceeded.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns.")
    nfa, fragments = _Positions(), []
    for pattern in patterns:
        parsed = _parser.parse(pattern)
        fragments.append(nfa.sequence(parsed, parsed.state.flags))
        if fragments[-1].optional:
            raise ValueError(f"{pattern!r} matches the empty text.")
    positions_by_byte = [
        frozenset(pos for pos, allowed in enumerate(nfa.bytes) if byte in allowed)
        for byte in range(256)
    ]
    classes = list(dict.fromkeys(positions_by_byte))
    starts = frozenset().union(*(fragment.first for fragment in fragments))
    subsets, transitions = _determinise(nfa, starts, classes, max_states)
    accepted = [
        sum(
            1 << idx for idx, fragment in enumerate(fragments) if subset & fragment.last
        )
        for subset in subsets
    ]
    byte_classes = bytes(map(classes.index, positions_by_byte))
    return Automaton(
        byte_classes, *_minimise(np.array(transitions), np.array(accepted))
    )


class _Fragment(NamedTuple):
    """A subpattern's first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _Positions:
    """Glushkov NFA builder that tracks each position's allowed bytes and follow set."""

    def __init__(self):
        self.bytes: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        # In x{n,}, later positions subsume earlier ones. Pruning the subsumed positions keeps
        # the number of subsets from growing exponentially with n.
        self.outrun: list[range] = []

    def sequence(self, nodes, flags: int) -> _Fragment:
        return self._chain([self._node(opcode, args, flags) for opcode, args in nodes])

    def _node(self, opcode, args, flags: int) -> _Fragment:
        if opcode in _SINGLE_BYTE_OPCODES:
            regex = _compiler.compile(
                _parser.SubPattern(_parser.State(), [(opcode, args)]), flags
            )
            self.bytes.append(
                frozenset(b"".join(regex.findall(bytes(range(TEXT_END[0])))))
            )
            self.follow.append(set())
            self.outrun.append(range(0))
            positions = frozenset([len(self.bytes) - 1])
            return _Fragment(positions, positions, False)
        if opcode is _parser.SUBPATTERN:
            _, add_flags, del_flags, nodes = args
            return self.sequence(nodes, (flags | add_flags) & ~del_flags)
        if opcode is _parser.BRANCH:
            first, last, optional = zip(
                *(self.sequence(nodes, flags) for nodes in args[1])
            )
            return _Fragment(
                frozenset().union(*first), frozenset().union(*last), any(optional)
            )
        if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT):
            return self._repeat(*args, flags)
        raise ValueError(f"A finite automaton cannot match {opcode}.")

    def _repeat(self, min_count: int, max_count: int, nodes, flags: int) -> _Fragment:
        unbounded = max_count == _parser.MAXREPEAT
        start = len(self.bytes)
        copies = [
            self.sequence(nodes, flags)
            for _ in range(max(min_count, 1) if unbounded else max_count)
        ]
        if unbounded:
            for pos in copies[-1].last:
                self.follow[pos] |= copies[-1].first
            if len(nodes) == 1 and nodes[0][0] in _SINGLE_BYTE_OPCODES:
                self.outrun[start:] = [
                    range(start, end) for end in range(start, len(self.bytes))
                ]
        optional_tail = _Fragment()
        for copy in reversed(copies[min_count:]):
            optional_tail = self._chain([copy, optional_tail])._replace(optional=True)
        return self._chain([*copies[:min_count], optional_tail])

    def _chain(self, fragments: Sequence[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            for pos in combined.last:
                self.follow[pos] |= fragment.first
            combined = _Fragment(
                (
                    combined.first | fragment.first
                    if combined.optional
                    else combined.first
                ),
                combined.last | fragment.last if fragment.optional else fragment.last,
                combined.optional and fragment.optional,
            )
        return combined


def _determinise(
    nfa: _Positions,
    starts: frozenset[int],
    classes: list[frozenset[int]],
    max_states: int,
) -> tuple[list[frozenset[int]], list[list[int]]]:
    """Return the reachable subsets of NFA positions (empty set first) and their transitions."""
    subsets = [frozenset()]
    state_ids = {frozenset(): IDLE}
    transitions = []

    def get_or_create_state(targets: frozenset[int]) -> int:
        if targets not in state_ids:
            pruned = targets.difference(*(nfa.outrun[pos] for pos in targets))
            if pruned not in state_ids:
                state_ids[pruned] = len(subsets)
                subsets.append(pruned)
            state_ids[targets] = state_ids[pruned]
        return state_ids[targets]

    for subset in subsets:
        if len(subsets) > max_states:
            raise ValueError(
                f"The patterns need over {max_states} states; divide them."
            )
        successors = starts.union(*(nfa.follow[pos] for pos in subset))
        transitions.append(
            [get_or_create_state(successors & positions) for positions in classes]
        )
    return subsets, transitions


def _minimise(
    transitions: np.ndarray, accepted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states. The idle state is never merged and remains state 0."""
    signatures = np.column_stack([np.arange(len(accepted)) != IDLE, accepted])
    num_blocks = 0
    while True:
        ids = {}
        blocks = np.array(
            [ids.setdefault(row.tobytes(), len(ids)) for row in signatures], "i4"
        )
        if len(ids) == num_blocks:
            representatives = np.unique(blocks, return_index=True)[1]
            return blocks[transitions[representatives]], accepted[representatives]
        num_blocks, signatures = len(ids), np.column_stack(
            [blocks, blocks[transitions]]
        )
