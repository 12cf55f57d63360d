"""Word-level generalised suffix automaton (Blumer et al., 1985) for finding n-gram overlap with indexed items."""

from collections.abc import Iterable, Sequence
from math import inf
from typing import NamedTuple

Span = tuple[int, int]


class Matches(NamedTuple):
    """Scan result: word spans covered by matching windows, matched item IDs, and the longest match length."""

    spans: list[Span]
    item_ids: set[str]
    longest: int


class WindowAutomaton:
    """Suffix automaton that recognises every contiguous word sequence in the given items.

    An item's *windows* are its n-grams of ``window`` words, or the whole item if it is shorter. The automaton
    has at most two states per indexed word and scans a text in linear time.
    """

    def __init__(self, items: Sequence[tuple[str, Sequence[bytes]]], window: int):
        self._window = window
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [0]
        self._length = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self._windows: dict[int, tuple[int, set[str]]] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))

        # For each state's suffix-link chain, precompute the nearest state with a window and the minimum window size.
        self._next_window = [0] * len(self._link)
        self._shortest_window = [inf] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            parent = self._link[state]
            entry = self._windows.get(state)
            self._next_window[state] = state if entry else self._next_window[parent]
            self._shortest_window[state] = min(
                entry[0] if entry else inf, self._shortest_window[parent]
            )

    def scan(self, words: Iterable[bytes]) -> Matches:
        """Scan a text for matching windows, tracking the longest match that ends at each word.

        Only matches that contain a full window count towards ``longest``.
        """
        transitions = self._moves
        link = self._link
        length = self._length
        shortest_window = self._shortest_window
        vocabulary = transitions[0]
        state = match_length = longest = 0
        spans: list[Span] = []
        matched_states: set[int] = set()
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state][word]
            match_length += 1
            if match_length >= shortest_window[state]:
                max_window_size = self._collect_windows(
                    state, match_length, matched_states
                )
                merge_span(spans, end - max_window_size, end)
                longest = max(
                    longest,
                    (
                        match_length
                        if max_window_size == self._window
                        else max_window_size
                    ),
                )
        return Matches(
            spans,
            set().union(*(self._windows[state][1] for state in matched_states)),
            longest,
        )

    def _collect_windows(
        self, state: int, match_length: int, matched_states: set[int]
    ) -> int:
        """Add the states of windows that end the match to ``matched_states`` and return the largest window size."""
        max_window_size = 0
        while state := self._next_window[state]:
            size = self._windows[state][0]
            if size <= match_length:
                matched_states.add(state)
                max_window_size = max(max_window_size, size)
            state = self._link[state]
        return max_window_size

    def _mark_windows(self, item_id: str, words: Sequence[bytes], size: int) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            if end >= size:
                while self._length[self._link[state]] >= size:
                    state = self._link[state]
                self._windows.setdefault(state, (size, set()))[1].add(item_id)

    def _extend(self, last_state: int, word: bytes) -> int:
        """Extend an item's prefix with ``word`` and return the resulting state."""
        if word in self._moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state(self._length[last_state] + 1, 0, {})
        state = last_state
        while word not in self._moves[state]:
            self._moves[state][word] = new_state
            if state == 0:
                return new_state
            state = self._link[state]
        self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return a transition's target state, cloning it first if it also represents longer sequences."""
        target = self._moves[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, length: int, link: int, transitions: dict[bytes, int]) -> int:
        self._length.append(length)
        self._link.append(link)
        self._moves.append(transitions)
        return len(self._moves) - 1


def merge_span(spans: list[Span], start: int, end: int) -> None:
    """Append a span, merging it with overlapping or adjacent spans. It must not end before any existing span."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))
