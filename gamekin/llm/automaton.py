"""An Aho-Corasick automaton over word IDs, stored in a few flat arrays.

It uses 13 bytes per state and scans many segments of a text in parallel, so NumPy can vectorize the transitions.
"""

import numpy as np

from gamekin.kernels.arrays import concat_chunks

# Words per segment, excluding the few preceding words that are read to warm up its state.
SEGMENT_LENGTH = 64
UNKNOWN_WORD = -1


class Automaton:
    """Matches the patterns ``words[start : start + length]``, where each word is an ID below ``alphabet_size``.

    States are numbered breadth-first from the root, state 0. The incoming edge of state ``s`` is ``edges[s - 1]``,
    which packs its parent state and word ID into one integer, so the edges are sorted and a transition is a binary search.

    Attributes:
        finals: The accepting state of each pattern.
    """

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        alphabet_size: int,
    ):
        self.alphabet = alphabet_size
        self.finals = np.zeros(len(starts), np.int64)
        edges = np.empty(lengths.sum(), np.int64)
        level_starts = [1]
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            edge_keys = (
                self.finals[is_active] * alphabet_size
                + words[starts[is_active] + depth]
            )
            level_edges, inverse = np.unique(edge_keys, return_inverse=True)
            self.finals[is_active] = level_starts[-1] + inverse
            level_starts.append(level_starts[-1] + len(level_edges))
            edges[level_starts[-2] - 1 : level_starts[-1] - 1] = level_edges
        self.edges = edges[: level_starts[-1] - 1]
        self.firsts = np.array(level_starts)

        # A state's kind is 2 if it is accepting, 1 if its failure links lead to an accepting state, and 0 otherwise.
        self.failures = np.zeros(level_starts[-1], np.int32)
        self.kinds = np.zeros(level_starts[-1], np.int8)
        self.kinds[self.finals] = 2
        for start, stop in zip(level_starts[1:], level_starts[2:], strict=False):
            parents, labels = np.divmod(self.edges[start - 1 : stop - 1], alphabet_size)
            self.failures[start:stop] = self._step(self.failures[parents], labels)
            self.kinds[start:stop] = np.maximum(
                self.kinds[start:stop], self.kinds[self.failures[start:stop]] > 0
            )

    def find(self, words: np.ndarray) -> list[np.ndarray]:
        """Return ``(start, stop, accepting_state)`` for every match of every pattern. No match spans an ``UNKNOWN_WORD``."""
        warmup = len(self.firsts) - 1
        num_segments = -(-len(words) // SEGMENT_LENGTH)
        padded = np.concatenate(
            [
                np.full(warmup, UNKNOWN_WORD),
                words,
                np.full(SEGMENT_LENGTH, UNKNOWN_WORD),
            ]
        )
        states = np.zeros(num_segments, np.int64)
        history = np.zeros((num_segments, SEGMENT_LENGTH), np.int32)
        for step in range(warmup + SEGMENT_LENGTH if warmup else 0):
            states = self._step(states, padded[step::SEGMENT_LENGTH][:num_segments])
            history[:, max(step - warmup, 0)] = states

        stops = np.flatnonzero(self.kinds[history.ravel()]) + 1
        matches = [(np.empty(0, int),) * 3]
        states = history.ravel()[stops - 1]
        while len(stops):
            is_final = self.kinds[states] == 2
            matches.append(
                (
                    stops[is_final]
                    - np.searchsorted(self.firsts, states[is_final], "right"),
                    stops[is_final],
                    states[is_final],
                )
            )
            has_suffix_match = self.kinds[self.failures[states]] > 0
            stops = stops[has_suffix_match]
            states = self.failures[states[has_suffix_match]]
        return concat_chunks(matches)

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        next_states = np.zeros(len(states), np.int64)
        pending = np.flatnonzero(words != UNKNOWN_WORD)
        states = states[pending]
        while len(pending):
            edge_keys = states * np.int64(self.alphabet) + words[pending]
            positions = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges.take(positions, mode="clip") == edge_keys
            next_states[pending[has_edge]] = positions[has_edge] + 1
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states
