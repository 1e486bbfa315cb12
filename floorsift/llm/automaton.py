"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985)."""

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np

from floorsift.llm.words import lengths_to_offsets


def scan(
    automaton: Mapping[str, np.ndarray], words: Sequence[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Scan ``words``, tracking the longest match with any item that ends at each position.

    ``automaton`` comes from :meth:`SuffixAutomaton.arrays`. Yields ``(end, width, longest match
    length, item index)`` for every matching window.
    """
    keys = (
        "edges",
        "words",
        "targets",
        "link",
        "longest",
        "noted",
        "windows",
        "widths",
        "items",
    )
    (
        edges,
        labels,
        targets,
        suffix_link,
        max_length,
        output_link,
        windows,
        widths,
        items,
    ) = (memoryview(automaton[key]) for key in keys)
    state = match_length = 0
    for end, word in enumerate(words, 1):
        while True:
            edge = bisect_left(labels, word, edges[state], edges[state + 1])
            if edge < edges[state + 1] and labels[edge] == word:
                state = targets[edge]
                match_length = match_length + 1
                break
            if not state:
                break
            state = suffix_link[state]
            match_length = max_length[state]
        output_state = output_link[state]
        while output_state:
            for window in range(windows[output_state], windows[output_state + 1]):
                if widths[window] <= match_length:
                    yield end, widths[window], match_length, items[window]
            output_state = output_link[suffix_link[output_state]]


class SuffixAutomaton:
    """Recognises every contiguous word sequence in ``items``, using linear space.

    A *window* is ``widths[i]`` consecutive words of item ``i``. A state represents the substrings
    that share the same end positions, so each window is recorded on exactly one state. Following
    a state's suffix links visits all of its shorter suffixes.
    """

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        # Maps each state to the (width, item index) pairs of its windows.
        self._windows: dict[int, set[tuple[int, int]]] = {}
        for item_index, (item, width) in enumerate(zip(items, widths)):
            for state in self._window_states(item, width):
                self._windows.setdefault(state, set()).add((width, item_index))
        # Output links: the nearest state with windows on the suffix path (including itself), or 0.
        self._noted = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._noted[state] = (
                state if state in self._windows else self._noted[self._link[state]]
            )

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the automaton as flat arrays, using about 60 bytes per item word.

        ``edges`` holds each state's offsets into the sorted ``words`` and their ``targets``.
        ``windows`` holds its offsets into ``widths`` and ``items``.
        """
        edges = [sorted(transitions.items()) for transitions in self._next]
        windows = [self._windows.get(state, ()) for state in range(len(edges))]
        words, targets = np.array([*chain(*edges)], np.uint64).reshape(-1, 2).T
        widths, items = np.array([*chain(*windows)]).reshape(-1, 2).T
        int_arrays = {
            "edges": lengths_to_offsets(list(map(len, edges))),
            "targets": targets,
            "link": self._link,
            "longest": self._longest,
            "noted": self._noted,
            "windows": lengths_to_offsets(list(map(len, windows))),
            "widths": widths,
            "items": items,
        }
        return {"words": words.copy()} | {
            k: np.array(v, np.int32) for k, v in int_arrays.items()
        }

    def _extend(self, last_state: int, word: int) -> int:
        if word in self._next[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition's current target if it also represents longer substrings.
        """
        target = self._next[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _window_states(self, item: Sequence[int], width: int) -> Iterator[int]:
        state = 0
        for prefix_length, word in enumerate(item, 1):
            state = self._next[state][word]
            while self._longest[self._link[state]] >= width:
                state = self._link[state]
            if prefix_length >= width:
                yield state
