"""A word-level Aho-Corasick automaton, stored in flat arrays at 16 bytes per state.

Word ids start at 1. States are numbered level by level, and within a level by their incoming edge, so a single
sorted array of edges represents the whole trie: the index of an edge is its target state.
"""

from itertools import pairwise

import numpy as np

ROOT = 0
# The id of any word that appears in no pattern. It always transitions to the root.
UNKNOWN = 0

_LANE_WORDS = 96


class Automaton:
    """Matcher for the non-empty patterns ``words[start : start + length]``.

    ``accepting`` holds the accepting state of each pattern.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._n_words = int(words.max(initial=0)) + 1
        self.accepting = np.full(len(starts), ROOT, np.int32)
        levels, self._level_ends = [np.array([-1])], [1]
        for depth in range(lengths.max(initial=1)):
            active_patterns = np.flatnonzero(lengths > depth)
            edge_keys = self._edge(
                self.accepting[active_patterns], words[starts[active_patterns] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.accepting[active_patterns] = self._level_ends[-1] + edge_indices
            levels.append(edges)
            self._level_ends.append(self._level_ends[-1] + len(edges))

        self._from_root = np.full(self._n_words, ROOT, np.int32)
        self._from_root[levels[1]] = np.arange(*self._level_ends[:2])
        self._edges = np.concatenate(levels)
        levels.clear()
        self._link_suffixes()

    def longest_matches(self, words: np.ndarray) -> np.ndarray:
        """Return the accepting state of the longest pattern ending at each word, or the root if there is none.

        A state depends on at most as many words as the longest pattern has. The input is therefore split into lanes
        that are scanned in one vectorized pass, each overlapping the end of the previous lane to warm up its state.
        """
        overlap = len(self._level_ends) - 2
        n_lanes = -(-len(words) // _LANE_WORDS)
        padded = np.pad(
            words,
            (overlap, n_lanes * _LANE_WORDS - len(words)),
            constant_values=UNKNOWN,
        )
        state_history = [np.full(n_lanes, ROOT, np.int32)]
        for position in range(overlap + _LANE_WORDS):
            state_history.append(
                self._step(
                    state_history[-1], padded[position::_LANE_WORDS][:n_lanes].copy()
                )
            )
        return self._output[
            np.column_stack(state_history[-_LANE_WORDS:]).ravel()[: len(words)]
        ]

    def with_suffixes(self, matches: np.ndarray) -> np.ndarray:
        """Return the distinct accepting states of ``matches`` and of all patterns that are suffixes of them."""
        frontiers = [np.setdiff1d(matches, ROOT)]
        while len(frontiers[-1]):
            frontiers.append(
                np.setdiff1d(self._output[self._failure[frontiers[-1]]], ROOT)
            )
        return np.unique(np.concatenate(frontiers))

    def depths(self, states: np.ndarray) -> np.ndarray:
        """Return the trie depth of each state, in words."""
        return np.searchsorted(self._level_ends, states, side="right")

    def _edge(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_words + words

    def _link_suffixes(self) -> None:
        """Build the failure links (longest proper suffix in the trie) and output links (longest pattern suffix)."""
        self._failure, self._output = np.full((2, len(self._edges)), ROOT, np.int32)
        self._output[self.accepting] = self.accepting
        for level in (slice(*bounds) for bounds in pairwise(self._level_ends[1:])):
            parents, words = np.divmod(self._edges[level], self._n_words)
            self._failure[level] = self._step(self._failure[parents], words)
            direct_matches = self._output[level]
            self._output[level] = np.where(
                direct_matches != ROOT,
                direct_matches,
                self._output[self._failure[level]],
            )

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, following failure links until an edge matches."""
        next_states = self._from_root[words]
        active_lanes = np.flatnonzero((states != ROOT) & (words != UNKNOWN))
        states = states[active_lanes]
        while len(active_lanes):
            edge_keys = self._edge(states, words[active_lanes])
            targets = np.searchsorted(self._edges, edge_keys, side="right") - 1
            has_edge = self._edges[targets] == edge_keys
            next_states[active_lanes[has_edge]] = targets[has_edge]
            states = self._failure[states]
            needs_fallback = ~has_edge & (states != ROOT)
            active_lanes = active_lanes[needs_fallback]
            states = states[needs_fallback]
        return next_states
