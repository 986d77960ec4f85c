"""A generalised suffix automaton (Blumer et al., 1985) in flat arrays for cheap serialisation."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Recognises every substring of a set of sequences of unsigned 64-bit tokens.

    Each state represents the substrings that share the same end positions. ``lengths`` holds the
    length of the longest one, and ``links`` the suffix link: the state of the longest suffix with
    more end positions. A state's transitions start at its offset in ``firsts`` and are sorted by
    ``tokens``.
    """

    lengths: array
    links: array
    firsts: array
    tokens: array
    targets: array

    @classmethod
    def of(cls, sequences: Iterable[Iterable[int]]) -> "SuffixAutomaton":
        """Build an automaton from token sequences."""
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = builder.extend(state, token)
        return cls(
            array("i", builder.lengths),
            array("i", builder.links),
            array("i", accumulate(map(len, builder.moves), initial=0)),
            array("Q", (token for edges in builder.moves for token in sorted(edges))),
            array(
                "i",
                (edges[token] for edges in builder.moves for token in sorted(edges)),
            ),
        )

    def move(self, state: int, token: int) -> int:
        """Return the next state for ``token``, or 0 if there is no such transition."""
        end = self.firsts[state + 1]
        index = bisect_left(self.tokens, token, self.firsts[state], end)
        return self.targets[index] if index < end and self.tokens[index] == token else 0

    def scan(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while not (target := self.move(state, token)) and state:
                state = self.links[state]
                length = self.lengths[state]
            state = target
            length = length + 1 if target else 0
            yield state, length

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last ``length`` tokens of a substring in the given state."""
        while self.lengths[self.links[state]] >= length:
            state = self.links[state]
        return state


class _AutomatonBuilder:
    """Builds the automaton incrementally, with a dictionary of transitions for each state."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def extend(self, state: int, token: int) -> int:
        """Append a token to the sequence ending in ``state`` and return the resulting state."""
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, source: int, token: int) -> int:
        """Return a transition's target state, cloning it if it also covers longer substrings."""
        target = self.moves[source][token]
        if self.lengths[target] == self.lengths[source] + 1:
            return target
        clone = self._add_state(
            self.lengths[source] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while source >= 0 and self.moves[source].get(token) == target:
            self.moves[source][token] = clone
            source = self.links[source]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
