"""An array-backed Aho-Corasick automaton over integer symbols, such as word IDs.

States are numbered in breadth-first order, and within a level by parent and symbol. A single sorted
array of `parent * n_symbols + symbol` therefore encodes the trie, and each state takes 16 bytes.
"""

import itertools

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pqrmill.llm.arrays import sizes_to_offsets

ROOT_STATE = 0
# Sentinel for a symbol that does not occur in any pattern.
UNKNOWN_SYMBOL = -1

_LANE_SYMBOLS = 64


class WordAutomaton:
    """A multi-pattern matcher over integer symbols.

    Pattern `p` is `symbols[starts[p] : starts[p] + lengths[p]]` and its final state is `finals[p]`.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._n_symbols = np.int64(symbols.max(initial=0) + 1)
        self.finals = np.zeros(len(starts), np.int32)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=1)):
            active = np.flatnonzero(lengths > depth)
            edge_keys = (
                self.finals[active] * self._n_symbols + symbols[starts[active] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.finals[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        self._level_starts = sizes_to_offsets([len(level) for level in levels])
        self._from_root = np.full(self._n_symbols + 1, ROOT_STATE, np.int32)
        self._from_root[levels[1]] = 1 + np.arange(len(levels[1]))
        self._edges = np.concatenate(levels)

        self._failure, self._output = np.full(
            (2, len(self._edges)), ROOT_STATE, np.int32
        )
        self._output[self.finals] = self.finals
        for level in itertools.starmap(
            slice, itertools.pairwise(self._level_starts[2:])
        ):
            parents, last_symbols = np.divmod(self._edges[level], self._n_symbols)
            self._failure[level] = self._step(self._failure[parents], last_symbols)
            suffix_outputs = self._output[self._failure[level]]
            self._output[level] = np.maximum(self._output[level], suffix_outputs)

    def depth(self, states: np.ndarray) -> np.ndarray:
        """Return the trie depth of each state, i.e. the number of symbols from the root."""
        return np.searchsorted(self._level_starts, states, side="right") - 1

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until an edge matches."""
        next_states = self._from_root[symbols]
        pending = np.flatnonzero((states != ROOT_STATE) & (symbols != UNKNOWN_SYMBOL))
        states = states[pending]
        while len(pending):
            edge_keys = states * self._n_symbols + symbols[pending]
            edge_indices = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges.take(edge_indices, mode="clip") == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge]
            states = self._failure[states]
            still_pending = ~has_edge & (states != ROOT_STATE)
            pending = pending[still_pending]
            states = states[still_pending]
        return next_states

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the last symbol and the final state of every pattern match.

        The sequence is split into lanes that advance in lockstep. A state depends on at most as
        many symbols as the longest pattern has, so overlapping the lanes to cover that context
        gives exact results.
        """
        overlap = len(self._level_starts) - 3
        end_padding = _LANE_SYMBOLS - len(symbols) % _LANE_SYMBOLS
        padded = np.pad(symbols, (overlap, end_padding), constant_values=UNKNOWN_SYMBOL)
        lanes = sliding_window_view(padded, overlap + _LANE_SYMBOLS)[
            ::_LANE_SYMBOLS
        ].T.copy()
        trace = list(
            itertools.accumulate(lanes, self._step, initial=np.zeros_like(lanes[0]))
        )
        finals = self._output[np.stack(trace[1 + overlap :], axis=1).ravel()]
        results = [(np.flatnonzero(finals), finals[finals != ROOT_STATE])]
        while len(results[-1][0]):
            positions, finals = results[-1]
            suffixes = self._output[self._failure[finals]]
            results.append(
                (positions[suffixes != ROOT_STATE], suffixes[suffixes != ROOT_STATE])
            )
        return tuple(map(np.concatenate, zip(*results)))
