"""Vectorized execution of a deterministic automaton over a long input."""

from collections.abc import Callable

import numpy as np

_LANES = 4_096
_MIN_LANE_LENGTH = 32
_SCALAR_FALLBACK_LANES = 32


def run_automaton(
    step: Callable[[np.ndarray, np.ndarray], np.ndarray],
    symbols: np.ndarray,
    dtype: type,
    step_one: Callable[[int, int], int] | None = None,
) -> np.ndarray:
    """Return the state after each symbol, identical to a sequential run from state 0.

    The input is split into lanes, which ``step(states, symbols)`` advances in parallel. Each lane
    starts speculatively from state 0, then continues into the next lane and corrects it until their
    states converge. A pattern-matching automaton converges within the length of a match. If matches
    can be very long, pass ``step_one``, a scalar version of ``step``, to finish the last few lanes.
    """
    lane_length = max(_MIN_LANE_LENGTH, -(-len(symbols) // _LANES))
    symbol_grid = (
        np.pad(symbols, (0, -len(symbols) % lane_length))
        .reshape(-1, lane_length)
        .T.copy()
    )
    state_grid = np.empty(symbol_grid.shape, dtype)
    lane_states = np.zeros(symbol_grid.shape[1], dtype)
    for offset, row in enumerate(symbol_grid):
        state_grid[offset] = lane_states = step(lane_states, row)
    states = state_grid.T.ravel()[: len(symbols)]

    positions = np.arange(lane_length, len(symbols), lane_length)
    lane_states = lane_states[: len(positions)]
    while len(positions) > (_SCALAR_FALLBACK_LANES if step_one else 0):
        lane_states = step(lane_states, symbols[positions])
        is_active = (states[positions] != lane_states) & (positions + 1 < len(symbols))
        states[positions] = lane_states
        positions = positions[is_active] + 1
        lane_states = lane_states[is_active]

    states_view = memoryview(states)
    symbols_view = memoryview(symbols)
    cursor = 0
    for start, state in zip(positions.tolist(), lane_states.tolist()):
        if start > cursor:
            for cursor in range(start, len(symbols)):
                state = step_one(state, symbols_view[cursor])
                if states_view[cursor] == state:
                    break
                states_view[cursor] = state
    return states
