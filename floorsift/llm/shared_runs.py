"""Task-side analysis of the word runs that documents share with earlier documents.

A *window* is a sequence of consecutive words of the minimum passage length. It is *open* if much of
it occurs in earlier documents, but no chain of runs proves that a single one of them contains a
matching passage. This happens when the parts of a copy first occurred in different documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from floorsift.llm.alignment import chain_anchors, max_allowed_edits
from floorsift.llm.words import lengths_to_offsets

# Chains with at least this many seeds are aligned anywhere; those with fewer only in open windows.
_MIN_SEEDS = 4


def guaranteed_seed_length(min_words: int, min_similarity: float) -> int:
    """Return a number of consecutive words that every passage must share with its source."""
    lengths, edits = _worst_case_passages(min_words, min_similarity)
    return max(int((lengths // (edits + 1)).min()), 1)


def spaced_seed_patterns(min_words: int, min_similarity: float) -> list[np.ndarray]:
    """Return the word offsets of each seed pattern that spans a window.

    The first pattern includes every word. The second consists of evenly spaced word pairs, with
    gaps too narrow to contain more edits than allowed. The rest have one pair at each end, at
    varying distances. They can match each other, so they tolerate word insertions and deletions.
    """
    max_edits = int(max_allowed_edits(min_words, min_similarity))
    pair_starts = np.linspace(
        0, min_words - 2, -(-(min_words - 2) // (max_edits + 2)) + 1
    ).astype(np.int64)
    spans = range(max(min_words - 2 * max_edits // 3, 2), min_words + 2)
    spaced_pairs = np.unique([pair_starts, pair_starts + 1])
    return [
        np.arange(min_words),
        spaced_pairs,
        *(np.array([0, 1, span - 2, span - 1]) for span in spans),
    ]


class SharedRuns:
    """All runs for a set of documents. Runs found by spaced seeds are flagged ``is_spaced``."""

    def __init__(
        self, runs: pa.RecordBatch, stride: int, min_words: int, min_similarity: float
    ):
        self._min_words = min_words
        self._min_similarity = min_similarity
        self._edits = int(max_allowed_edits(min_words, min_similarity))
        xs, ys, lengths = (
            runs[name].to_numpy() for name in ("address", "source", "length")
        )
        order = np.lexsort((-lengths, -ys, xs, ys // stride, xs // stride))
        self.xs = xs[order]
        self.ys = ys[order]
        self.lengths = lengths[order]
        self._is_spaced = runs["is_spaced"].to_numpy(zero_copy_only=False)[order]
        documents = self.xs // stride
        sources = self.ys // stride
        is_new_document = np.diff(documents, prepend=-1) != 0
        is_new_pair = is_new_document | (np.diff(sources, prepend=-1) != 0)
        self._pairs = np.cumsum(is_new_pair)

        # Concatenate the documents' word positions, with one window of padding after each document.
        doc_indices = np.cumsum(is_new_document) - 1
        self._places = self.xs % stride
        extents = np.maximum.reduceat(
            self._places + self.lengths, np.flatnonzero(is_new_document)
        )
        self._origins = documents[is_new_document] * stride
        self._offsets = lengths_to_offsets(extents + min_words + 1)
        self._firsts = self._offsets[doc_indices] + self._places
        self._is_open, self._is_patched = self._judge_windows()

    def windows(self) -> pa.RecordBatch:
        """Return ranges of start positions for open windows and for patched windows.

        A window is *patched* if it is fully covered by several runs but not by any single run.
        """
        states = np.where(self._is_open, 2, self._is_patched)
        states[self._offsets[1:, None] - np.arange(1, self._min_words + 1)] = 0
        boundaries = np.flatnonzero(np.diff(states, prepend=0))
        starts, ends = (
            bound[states[boundaries[:-1]] > 0]
            for bound in (boundaries[:-1], boundaries[1:])
        )
        doc_indices = np.searchsorted(self._offsets, starts, "right") - 1
        return pa.record_batch(
            {
                "origin": self._origins[doc_indices],
                "first": starts - self._offsets[doc_indices],
                "count": ends - starts,
                "is_open": states[starts] == 2,
            }
        )

    def chains(self) -> Iterator[list[int]]:
        """Yield the run indices of each chain that could be part of a passage.

        Repetitive text produces the same run every few words. These would all be aligned over the
        same words, so among repeats within a passage's edit budget only the first is kept.
        """
        seed_length = guaranteed_seed_length(self._min_words, self._min_similarity)
        lengths, edits = _worst_case_passages(self._min_words, self._min_similarity)
        min_seeds = np.clip(
            (lengths - seed_length + 1 - edits * seed_length).min(), 1, _MIN_SEEDS
        )
        open_prefix_sums = lengths_to_offsets(self._is_open)
        first_windows = np.maximum(self._firsts + seed_length - self._min_words, 0)
        in_open_window = (
            open_prefix_sums[self._firsts + self.lengths - seed_length + 1]
            > open_prefix_sums[first_windows]
        )
        weights = np.where(
            self._is_spaced | in_open_window, min_seeds, self.lengths - seed_length + 1
        )
        dedup_keys = np.stack(
            [self._places // (self._edits + 1), self.lengths, self.ys, self._pairs]
        )
        order = np.lexsort((-weights, *dedup_keys))
        weights[order[1:][~np.diff(dedup_keys[:, order]).any(axis=0)]] = 0
        return self._chains(weights, min_seeds)

    def _chains(
        self, weights: np.ndarray, min_weight: int, span: int = 0
    ) -> Iterator[list[int]]:
        """Yield chains of nonzero-weight runs with a total weight of at least ``min_weight``.

        Document pairs whose runs span fewer than ``span`` source words are skipped.
        """
        run_indices = np.flatnonzero(weights)
        bounds = np.flatnonzero(np.diff(self._pairs[run_indices], prepend=0, append=0))
        xs, ys, lengths, weights = (
            c[run_indices] for c in (self.xs, self.ys, self.lengths, weights)
        )
        starts = bounds[:-1]
        spans = np.maximum.reduceat(ys + lengths, starts) - np.minimum.reduceat(
            ys, starts
        )
        is_candidate = (np.add.reduceat(weights, starts) >= min_weight) & (
            spans >= span
        )
        run_indices, xs, ys, lengths, weights = (
            c.tolist() for c in (run_indices, xs, ys, lengths, weights)
        )
        for start, end in zip(
            starts[is_candidate].tolist(), bounds[1:][is_candidate].tolist()
        ):
            pair_slice = slice(start, end)
            for chain in chain_anchors(
                xs[pair_slice], ys[pair_slice], lengths[pair_slice]
            ):
                if sum([weights[start + i] for i in chain]) >= min_weight:
                    yield [run_indices[start + i] for i in chain]

    def _judge_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``is_open`` and ``is_patched`` masks for the window starting at each word."""
        window_size = self._min_words
        is_contiguous = ~self._is_spaced
        starts = self._firsts[is_contiguous]
        ends = (self._firsts + self.lengths)[is_contiguous]
        is_shared = self._marked(starts, ends)
        is_proven = self._marked(
            *np.array([*self._proven()], np.int64).reshape(-1, 2).T
        )
        shared_counts, unproven_counts = (
            self._per_window(mask) for mask in (is_shared, is_shared & ~is_proven)
        )
        is_long = ends - starts >= window_size
        in_one_run = self._marked(starts[is_long], ends[is_long] - window_size + 1)
        is_patched = (shared_counts == window_size) & ~in_one_run
        return (2 * shared_counts >= window_size) & (
            unproven_counts > np.where(is_patched, 0, self._edits)
        ), is_patched

    def _proven(self) -> Iterator[tuple[int, int]]:
        """Yield intervals that are passages even if every word between their runs is an edit."""
        weights = np.where(self._is_spaced, 0, self.lengths)
        min_matches = self._min_words - self._edits
        for chain in self._chains(weights, min_matches, span=min_matches):
            runs = zip(
                *(c[chain].tolist() for c in (self._firsts, self.ys, self.lengths))
            )
            intervals, end, source_end = [], 0, 0
            for x, y, length in runs:
                gap = max(x - end, y - source_end, abs(x - end - y + source_end))
                end, source_end = x + length, y + length
                if intervals and gap <= self._edits:
                    start, _, edits = intervals.pop()
                    intervals.append((start, end, edits + gap))
                else:
                    intervals.append((x, end, 0))
            for start, end, edits in intervals:
                max_edits = max_allowed_edits(end - start, self._min_similarity)
                if end - start >= self._min_words and edits <= max_edits:
                    yield start, end

    def _marked(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        boundary_counts = (
            np.bincount(bound, minlength=self._offsets[-1]) for bound in (starts, ends)
        )
        return np.cumsum(np.subtract(*boundary_counts)) > 0

    def _per_window(self, mask: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(
            np.append(mask, np.zeros(self._min_words - 1, bool))
        )
        return prefix_sums[self._min_words :] - prefix_sums[: -self._min_words]


def _worst_case_passages(
    min_words: int, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return short passage lengths and their maximum edits. Longer ones keep more words intact."""
    lengths = np.arange(min_words, 2 * min_words + 1)
    return lengths, max_allowed_edits(lengths, min_similarity).astype(np.int64)
