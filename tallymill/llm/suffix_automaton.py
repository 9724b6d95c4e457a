"""A word-level generalised suffix automaton over multiple items (Blumer et al., 1987).

It accepts every contiguous word sequence in any item, and has at most two states per word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from tallymill.llm.arrays import concat_ranges
from tallymill.llm.lanes import run_automaton
from tallymill.llm.words import Words

_ROOT = 0
_LOW_32_BITS_MASK = (1 << 32) - 1


class _Builder:
    """Incremental builder that tracks each state's transitions, suffix link and maximum length."""

    def __init__(self):
        self.moves = [{}]
        self.link = [-1]
        self.depth = [0]

    def extend(self, last_state: int, word_id: int) -> int:
        """Append ``word_id`` to the item prefix at ``last_state``; return the resulting state."""
        if word_id in self.moves[last_state]:
            return self._exact_target(last_state, word_id)
        new_state = self._add({}, _ROOT, self.depth[last_state] + 1)
        while last_state >= 0 and word_id not in self.moves[last_state]:
            self.moves[last_state][word_id] = new_state
            last_state = self.link[last_state]
        if last_state >= 0:
            self.link[new_state] = self._exact_target(last_state, word_id)
        return new_state

    def _exact_target(self, state: int, word_id: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer sequences."""
        target = self.moves[state][word_id]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word_id) == target:
            self.moves[state][word_id] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.depth.append(depth)
        return len(self.depth) - 1


@dataclass(frozen=True)
class WindowMatches:
    """The last word index, length and automaton state of each matched window."""

    last_words: np.ndarray
    lengths: np.ndarray
    states: np.ndarray


class SuffixAutomaton:
    """Matches item windows: ``window_size`` consecutive words, or the whole item if shorter."""

    def __init__(self, items: Words, window_size: int):
        self.window = window_size
        encoded = items.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_pylist()
        builder = _Builder()
        prefix_states = []
        for start, end in zip(items.offsets[:-1].tolist(), items.offsets[1:].tolist()):
            state = _ROOT
            for word_id in word_ids[start:end]:
                state = builder.extend(state, word_id)
                prefix_states.append(state)

        self.link = np.maximum(np.array(builder.link, np.int32), _ROOT)
        self.depth = np.array(builder.depth, np.int32)
        self._store_moves(builder.moves)
        self._store_windows(items, np.array(prefix_states, np.int64))

    def _store_moves(self, transitions: list[dict[int, int]]) -> None:
        keys = [
            state << 32 | word_id
            for state, edges in enumerate(transitions)
            for word_id in edges
        ]
        targets = [target for edges in transitions for target in edges.values()]
        # A sentinel key larger than all others keeps binary search results in bounds.
        keys = np.array([*keys, np.iinfo(np.int64).max])
        order = np.argsort(keys)
        self.move_keys = keys[order]
        self.move_targets = np.array([*targets, _ROOT], np.int32)[order]

    def _store_windows(self, items: Words, prefix_states: np.ndarray) -> None:
        word_counts = items.counts
        item_ids = np.arange(len(items.counts))
        is_short = (word_counts > 0) & (word_counts < self.window)
        short_states = prefix_states[items.offsets[1:][is_short] - 1]
        self.short_item = self._nearest(
            np.isin(np.arange(len(self.link)), short_states)
        )
        self.full_window = self._nearest(
            (self.depth >= self.window) & (self.depth[self.link] < self.window)
        )
        window_counts = np.maximum(word_counts - self.window + 1, 0)
        window_ends = concat_ranges(items.offsets[:-1] + self.window - 1, window_counts)
        states = np.concatenate(
            [self.full_window[prefix_states[window_ends]], short_states]
        )
        window_item_ids = np.concatenate(
            [np.repeat(item_ids, window_counts), item_ids[is_short]]
        )
        self.window_items = np.unique(states << 32 | window_item_ids)

    def _nearest(self, is_target: np.ndarray) -> np.ndarray:
        """Map each state to the first target on its suffix link path (inclusive), or the root."""
        nearest = np.where(
            is_target, np.arange(len(is_target), dtype=np.int32), self.link
        )
        while not np.array_equal(ancestors := nearest[nearest], nearest):
            nearest = ancestors
        return nearest

    def scan(self, words: Words) -> tuple[np.ndarray, WindowMatches]:
        """Return the length of the longest match ending at each word, and all matched windows."""
        word_ids = (
            pc.index_in(words.spellings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        # An out-of-vocabulary word leads to the root, so skip it and reset at the next word.
        is_reset = np.concatenate([[True], word_ids < 0])
        is_reset[words.offsets] = True
        known_indices = np.flatnonzero(word_ids >= 0)
        packed_states = run_automaton(
            self._step, 2 * word_ids[known_indices] + is_reset[known_indices], np.int64
        )
        lengths = np.zeros(len(word_ids), np.int64)
        lengths[known_indices] = packed_states & _LOW_32_BITS_MASK
        return lengths, self._windows(
            known_indices, packed_states >> 32, lengths[known_indices]
        )

    def _step(self, packed_states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each (state, match length) pair by one word, using suffix links on a mismatch."""
        packed_states = np.where(symbols & 1, 0, packed_states)
        states = packed_states >> 32
        lengths = packed_states & _LOW_32_BITS_MASK
        word_ids = symbols >> 1
        pending = np.arange(len(states))
        while len(pending):
            keys = states[pending] << 32 | word_ids[pending]
            indices = np.searchsorted(self.move_keys, keys)
            has_transition = self.move_keys[indices] == keys
            states[pending[has_transition]] = self.move_targets[indices[has_transition]]
            pending = pending[~has_transition]
            states[pending] = self.link[states[pending]]
            lengths[pending] = self.depth[states[pending]]
        return states << 32 | lengths + 1

    def _windows(
        self, word_indices: np.ndarray, states: np.ndarray, lengths: np.ndarray
    ) -> WindowMatches:
        is_full = lengths >= self.window
        matches = [
            (
                word_indices[is_full],
                np.full(is_full.sum(), self.window),
                self.full_window[states[is_full]],
            )
        ]
        # A whole item is its state's longest sequence, so only a match of that length contains it.
        states = np.where(lengths == self.depth[states], states, self.link[states])
        while len(word_indices):
            states = self.short_item[states]
            word_indices = word_indices[states != _ROOT]
            states = states[states != _ROOT]
            matches.append((word_indices, self.depth[states], states))
            states = self.link[states]
        return WindowMatches(*map(np.concatenate, zip(*matches)))

    def items_with(self, states: np.ndarray) -> np.ndarray:
        """Return the indices of the items that have a window in any of the given states."""
        states = np.unique(states).astype(np.int64)
        starts, ends = np.searchsorted(
            self.window_items, [states << 32, states + 1 << 32]
        )
        return np.unique(
            self.window_items[concat_ranges(starts, ends - starts)] & _LOW_32_BITS_MASK
        )
