"""Find the words that are one edit apart with a bit-sliced index, for use inside tasks.

The index has one bitset over the vocabulary for each position and letter: bit ``w`` is set if word
``w`` has that letter there. A probe is read letter by letter, and every step updates four sets for
64 words per machine operation. One holds the words without an error so far. The others hold those
with exactly one, which go on at the same position (a letter replaced), one later (inserted) or one
earlier (deleted).
"""

from collections.abc import Sequence

import numpy as np

from floorsift.llm.words import lengths_to_offsets, concat_ranges, iter_slices_by_weight

_WORD_BITS = 64
_ALL_ONES = np.uint64(2**_WORD_BITS - 1)
_LANES_PER_BATCH = 1 << 18


class PositionIndex:
    """The bitsets of ``words``. At every position beyond its end, a word has the letter 0."""

    def __init__(self, words: Sequence[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.positions = int(self.lengths.max(initial=0)) + 2
        points = (
            np.array(words, f"U{self.positions}")
            .view(np.uint32)
            .reshape(-1, self.positions)
        )
        points = np.where(
            np.arange(self.positions) < self.lengths[:, None], points + 1, 0
        )
        alphabet, letters = np.unique(points.T, return_inverse=True)
        self._letters = letters.reshape(self.positions, len(words))
        self._shape = (len(alphabet), -(-len(words) // _WORD_BITS))

    def bitsets(self, position: int) -> np.ndarray:
        """For each letter, the words that have it at ``position``, as a row of machine words."""
        table = np.zeros(self._shape, np.uint64)
        words = np.arange(len(self.lengths))
        bits = np.uint64(1) << (words % _WORD_BITS).astype(np.uint64)
        np.bitwise_or.at(table, (self._letters[position], words // _WORD_BITS), bits)
        return table

    def near(
        self,
        firsts: np.ndarray,
        ends: np.ndarray,
        reach: np.ndarray,
        may_replace: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each word, how many others are exactly one edit away, and the first of them.

        Word ``w`` is compared with those from ``firsts[w]`` up to ``ends[w]``. A pair counts if it
        first differs before position ``reach[w]`` and, for equal lengths, if ``may_replace[w]``.
        """
        counts, nearest = (np.zeros(len(self.lengths), np.int64) for _ in range(2))
        lane_counts = (ends - 1) // _WORD_BITS - firsts // _WORD_BITS + 1
        for some in iter_slices_by_weight(lane_counts, _LANES_PER_BATCH):
            # A *lane* is one probe against one machine word of the vocabulary.
            probes = np.repeat(np.arange(some.start, some.stop), lane_counts[some])
            lanes = concat_ranges(firsts[some] // _WORD_BITS, lane_counts[some])
            origins = lanes * _WORD_BITS
            in_range = _mask_from_bit(firsts[probes] - origins) & ~_mask_from_bit(
                ends[probes] - origins
            )
            found = self._one_error(
                probes, lanes, in_range, reach[probes], may_replace[probes]
            )
            lowest = origins + np.bitwise_count(~found & (found - np.uint64(1)))
            starts = lengths_to_offsets(lane_counts[some])[:-1]
            counts[some] = np.add.reduceat(
                np.bitwise_count(found).astype(np.int64), starts
            )
            nearest[some] = np.minimum.reduceat(
                np.where(found, lowest, len(counts)), starts
            )
        return counts, nearest

    def _one_error(
        self,
        probes: np.ndarray,
        lanes: np.ndarray,
        exact: np.ndarray,
        reach: np.ndarray,
        may_replace: np.ndarray,
    ) -> np.ndarray:
        """The error is always spent on the first difference, so no pair is found in two ways."""
        replaced, inserted, deleted = (np.zeros_like(exact) for _ in range(3))
        lengths = self.lengths[probes]
        here = np.zeros(self._shape, np.uint64)
        after = self.bitsets(0)
        for position in range(self.positions - 1):
            before = here
            here = after
            after = self.bitsets(position + 1)
            letters = self._letters[position][probes]
            same = here[letters, lanes]
            has_ended = here[0, lanes]
            first_error = np.where(position < reach, exact & ~same, 0)
            at_a_letter = np.where(position < lengths, first_error, 0)
            replaced = (replaced & same) | (at_a_letter & ~has_ended)
            inserted = (inserted | first_error) & after[letters, lanes]
            deleted = (deleted & before[letters, lanes]) | at_a_letter
            exact = exact & same
        return np.where(may_replace, replaced, 0) | inserted | deleted


def _mask_from_bit(first: np.ndarray) -> np.ndarray:
    """Machine words with all bits from ``first`` on set."""
    return np.where(
        first < _WORD_BITS,
        _ALL_ONES << np.clip(first, 0, _WORD_BITS - 1).astype(np.uint64),
        0,
    )
