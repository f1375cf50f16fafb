"""An Aho-Corasick automaton over word ids, stored as flat arrays of 13 bytes per state.

Off-the-shelf implementations use five times as much memory and scan a state's edges linearly,
which scales poorly when the alphabet is a whole vocabulary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The input is split into lanes of this many words, which advance together in vectorised steps.
LANE_WORDS = 128


class Automaton(NamedTuple):
    """A multi-pattern matcher. State 0 is the root; word 0 (out of vocabulary) resets to it."""

    n_words: int
    # Sorted edge keys, encoded as state * n_words + word. The edge at index i leads to state i + 1.
    edges: np.ndarray
    # Per state: the failure link (longest proper suffix), and whether any suffix is a pattern.
    failure: np.ndarray
    accepts: np.ndarray
    # The first state at each depth, and the terminal states of the patterns.
    levels: np.ndarray
    patterns: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[Automaton, np.ndarray]:
        """Return the automaton for the given slices of ``words``, and their terminal states."""
        n_words = int(words.max(initial=0)) + 1
        levels = [0]
        edges = np.zeros(0, np.int64)
        failure = np.zeros(1, np.int32)
        states = np.zeros(len(starts), np.int64)
        for depth in range(lengths.max(initial=0)):
            active = lengths > depth
            edge_keys = states[active] * n_words + words[starts[active] + depth]
            new_edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            parents, last_words = np.divmod(new_edges, n_words)
            partial_automaton = cls(n_words, edges, failure, None, None, None)
            suffix_states = partial_automaton._step(failure[parents], last_words)
            levels.append(len(failure))
            states[active] = levels[-1] + edge_indices
            edges = np.append(edges, new_edges)
            failure = np.append(failure, suffix_states)

        accepts = np.zeros(len(failure), bool)
        accepts[states] = True
        for start, stop in zip(levels, [*levels[1:], len(failure)]):
            accepts[start:stop] |= accepts[failure[start:stop]]
        return (
            cls(n_words, edges, failure, accepts, np.array(levels), np.unique(states)),
            states,
        )

    def find(self, words: np.ndarray) -> np.ndarray:
        """Return one (start, exclusive end, state) row per match, sorted by start."""
        # No state is deeper than the longest pattern, so this much overlap makes each lane exact.
        overlap = len(self.levels)
        lane_starts = np.arange(0, len(words), LANE_WORDS)
        padded = np.pad(words, (overlap, LANE_WORDS))
        states = np.zeros(len(lane_starts), np.int32)
        visited = []
        for offset in range(overlap + LANE_WORDS):
            states = self._step(states, padded[lane_starts + offset])
            visited.append(states)
        states = np.stack(visited[overlap:], axis=1).ravel()

        ends = np.arange(len(states)) + 1
        matches = [np.zeros((0, 3), np.int64)]
        while (active := self.accepts[states]).any():
            ends, states = ends[active], states[active]
            starts = ends - np.searchsorted(self.levels, states, "right") + 1
            is_pattern = _lookup_positions(self.patterns, states) > 0
            matches.append(np.stack([starts, ends, states], axis=1)[is_pattern])
            states = self.failure[states]
        matches = np.concatenate(matches)
        return matches[np.argsort(matches[:, 0])]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next state for each word, following failure links while no edge matches."""
        next_states = np.zeros(len(words), np.int32)
        pending = np.flatnonzero(words)
        states = states[pending]
        while len(pending) and len(self.edges):
            edge_keys = states.astype(np.int64) * self.n_words + words[pending]
            next_states[pending] = _lookup_positions(self.edges, edge_keys)
            failed = (next_states[pending] == 0) & (states > 0)
            pending = pending[failed]
            states = self.failure[states[failed]]
        return next_states


def _lookup_positions(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each value in ``sorted_keys``, or 0 if it is missing."""
    positions = np.searchsorted(sorted_keys, values, "right")
    return positions * (sorted_keys[positions - 1] == values)
