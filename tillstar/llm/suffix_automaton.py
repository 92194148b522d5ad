"""A generalised suffix automaton (Blumer et al., 1985) over multiple token sequences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ROOT = 0
UNKNOWN = -1
"""Sentinel for a token that does not appear in any sequence."""


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts all substrings of the sequences. Each state groups those with equal end positions.

    Attributes:
        longest: The length of each state's longest substring.
        link: Each state's suffix link: the state of its longest suffix that is in another state.
        moves, targets: The transitions, as sorted `state << 32 | token` keys and target states.
    """

    longest: np.ndarray
    link: np.ndarray
    moves: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]]) -> SuffixAutomaton:
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = builder.extend(state, token)
        transitions = sorted(
            (state << 32 | token, target)
            for state, edges in enumerate(builder.edges)
            for token, target in edges.items()
        )
        # Append a sentinel transition that never matches, to avoid a bounds check on every lookup.
        keys, targets = np.array([*transitions, (2**62, ROOT)]).T.copy()
        return cls(
            np.array(builder.longest), np.maximum(builder.link, ROOT), keys, targets
        )

    def stream(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and longest match length after each token of the concatenated texts.

        An unknown token resets the match, so runs of known tokens are scanned by parallel cursors.
        A long run gets a new cursor every `max_length` tokens, the longest possible match. Each
        cursor scans twice that far, overwriting results the next one computed without left context.
        """
        states, lengths = np.zeros((2, len(tokens)), np.int64)
        max_length = max(int(self.longest.max()), 1)
        is_known = tokens != UNKNOWN
        continues_run = np.zeros(len(tokens) + 1, bool)
        continues_run[1:-1] = is_known[1:] & is_known[:-1]
        continues_run[bounds] = False
        is_start = ~continues_run[:-1]
        is_start[::max_length] = True
        cursors = np.flatnonzero(is_start & is_known)
        state, length = np.zeros((2, len(cursors)), np.int64)
        for _ in range(2 * max_length):
            if not len(cursors):
                break
            self._advance(state, length, tokens[cursors])
            states[cursors], lengths[cursors] = state, length
            active = np.flatnonzero(continues_run[cursors + 1])
            cursors = cursors[active] + 1
            state = state[active]
            length = length[active]
        return states, lengths

    def suffix_states(
        self, states: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return the states that contain the suffixes of the given positive lengths."""
        while (too_long := self.longest[self.link[states]] >= lengths).any():
            states = np.where(too_long, self.link[states], states)
        return states

    def _advance(
        self, state: np.ndarray, length: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Advance each cursor by a known token, following suffix links to find a transition."""
        pending = np.arange(len(state))
        while len(pending):
            keys = state[pending] << 32 | tokens[pending]
            indices = np.searchsorted(self.moves, keys)
            has_transition = self.moves[indices] == keys
            matched = pending[has_transition]
            pending = pending[~has_transition]
            state[matched] = self.targets[indices[has_transition]]
            length[matched] += 1
            state[pending] = self.link[state[pending]]
            length[pending] = self.longest[state[pending]]


class _AutomatonBuilder:
    """Builds the automaton online, reusing states created by earlier sequences."""

    def __init__(self) -> None:
        self.longest, self.link = [0], [-1]
        self.edges: list[dict[int, int]] = [{}]

    def extend(self, state: int, token: int) -> int:
        if token in self.edges[state]:
            return self._exact_successor(state, token)
        new_state = self._add(self.longest[state] + 1, ROOT, {})
        while state >= 0 and token not in self.edges[state]:
            self.edges[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` followed by `token`.

        Clones the transition's target if it also contains longer substrings.
        """
        target = self.edges[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            self.longest[state] + 1, self.link[target], dict(self.edges[target])
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(token) == target:
            self.edges[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, max_length: int, link: int, edges: dict[int, int]) -> int:
        self.longest.append(max_length)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1
