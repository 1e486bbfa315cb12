"""Chaining and alignment of one pair of texts, for use inside tasks.

An *anchor* ``(x, y)`` says that the same words start at ``x`` in one text and ``y`` in the other.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat
from math import ceil
from typing import NamedTuple

import numpy as np

# A chain gains this for each anchor, and loses one for each word passed in either text.
ANCHOR_REWARD = 128
# It also gains this for each word of an anchor, which more than pays for passing that word.
WORD_REWARD = 3
# An extension gains one for each matching word and loses this for each edit.
_LENIENT_EDIT_COST = 2
# Beyond the ends of a stretch, it gives up once it is this many edits behind its best score.
_DROP_EDITS = 6
# Long runs of equal words are passed this many at a time.
_ANCHOR_STRIDE = 16


class Alignment(NamedTuple):
    first: int
    end: int
    source_first: int
    source_end: int
    edits: int

    def reaches(self, min_similarity: float) -> bool:
        longer = max(self.end - self.first, self.source_end - self.source_first)
        return self.edits <= max_allowed_edits(longer, min_similarity)


def chain_anchors(
    xs: Sequence[int], ys: Sequence[int], lengths: Sequence[int] = ()
) -> Iterator[list[int]]:
    """Split anchors, sorted by rising ``x`` and then falling ``y``, into chains, the best first.

    A chain rises in both texts. Its gap cost is linear, so the best predecessor of an anchor is the
    one with the greatest ``score + x + y`` below it, which a Fenwick tree over the ranks of ``y``
    gives in logarithmic time (Abouelhoda and Ohlebusch, "Chaining Algorithms", 2005).
    """
    ranks = sorted(set(ys))
    tree = [(0, -1)] * (len(ranks) + 1)
    scores, previous = [], []
    for anchor, (x, y, length) in enumerate(zip(xs, ys, lengths or repeat(0))):
        reward = ANCHOR_REWARD + WORD_REWARD * length
        rank = node = bisect_left(ranks, y)
        best = (x + y, -1)
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        scores.append(best[0] - x - y + reward)
        previous.append(best[1])
        entry, node = (best[0] + reward, anchor), rank + 1
        while node < len(tree) and tree[node] < entry:
            tree[node] = entry
            node += node & -node
    used = [False] * len(scores)
    for anchor in sorted(range(len(scores)), key=scores.__getitem__, reverse=True):
        chain = []
        while anchor >= 0 and not used[anchor]:
            used[anchor] = True
            chain.append(anchor)
            anchor = previous[anchor]
        if chain:
            yield chain[::-1]


def max_core_length(min_words: int, min_similarity: float) -> int:
    """A passage of any length holds a passage that has at most this many words in either text."""
    return ceil(2 * min_words / min_similarity)


def align_chain(
    words: list[int],
    source: list[int],
    anchors: Sequence[tuple[int, int]],
    min_similarity: float,
    min_words: int,
) -> Iterator[Alignment]:
    """Alignments along a chain that have ``min_words`` and reach ``min_similarity``.

    The gaps between the anchors are aligned, and each stretch that is similar enough as a whole is
    extended at its ends. An anchor that this leaves out is searched around on its own.
    """
    cost = min(_LENIENT_EDIT_COST, min_similarity / max(1 - min_similarity, 1e-9))
    covered = np.zeros(len(words), bool)
    for stretch in _find_similar_segments(words, source, anchors, min_similarity):
        x, end, y, source_end, edits = stretch
        left, source_left, left_edits = _extend(words, source, x - 1, y - 1, -1, cost)
        right, source_right, right_edits = _extend(
            words, source, end, source_end, 1, cost
        )
        edits += left_edits + right_edits
        extended = Alignment(
            x - left, end + right, y - source_left, source_end + source_right, edits
        )
        found = extended if extended.reaches(min_similarity) else stretch
        if (
            found.end - found.first >= min_words
            and not covered[found.first : found.end].all()
        ):
            covered[found.first : found.end] = True
            yield found
    tried: dict[int, int] = {}
    for x, y in anchors:
        if covered[x] or x < tried.get(x - y, 0) or words[x] != source[y]:
            continue
        tried[x - y] = x + _count_matching_words(words, source, x, y)
        if found := _best_alignment_through(
            words, source, x, y, min_similarity, min_words
        ):
            covered[found.first : found.end] = True
            yield found


def edit_distance(words: Sequence[int], source: Sequence[int]) -> int:
    """Levenshtein distance on bit vectors (Myers, "A Fast Bit-Vector Algorithm", 1999)."""
    places: dict[int, int] = {}
    for place, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << place
    rises = every = (1 << len(words)) - 1
    falls = 0
    for word in source:
        equal = places.get(word, 0) | falls
        level = ((equal & rises) + rises ^ rises) | equal
        up = (falls | ~(level | rises)) << 1 | 1
        down = (rises & level) << 1
        rises = (down | ~(level | up)) & every
        falls = up & level & every
    return len(source) + rises.bit_count() - falls.bit_count()


def _count_matching_words(words: list[int], source: list[int], x: int, y: int) -> int:
    first = x
    limit = x + min(len(words) - x, len(source) - y)
    while x < limit and words[x] == source[y]:
        step = (
            _ANCHOR_STRIDE
            if words[x : x + _ANCHOR_STRIDE] == source[y : y + _ANCHOR_STRIDE]
            else 1
        )
        x, y = x + step, y + step
    return max(min(x, limit) - first, 0)


def _find_similar_segments(
    words: list[int],
    source: list[int],
    anchors: Sequence[tuple[int, int]],
    min_similarity: float,
) -> Iterator[Alignment]:
    """The longest series of a chain's unchanged runs that, with their gaps, are similar enough."""
    runs, end, source_end, edits = [], 0, 0, 0
    for x, y in anchors:
        overlap = max(end - x, source_end - y, 0)
        x, y = x + overlap, y + overlap
        if length := _count_matching_words(words, source, x, y):
            edits += edit_distance(words[end:x], source[source_end:y]) if runs else 0
            end, source_end = x + length, y + length
            runs.append((x, end, y, source_end, edits))
    _, ends, _, source_ends, totals = np.array(runs, np.int64).reshape(-1, 5).T
    reached = 0
    for x, _, y, _, before in runs:
        longer = np.maximum(ends[reached:] - x, source_ends[reached:] - y)
        fits = np.flatnonzero(
            totals[reached:] - before <= max_allowed_edits(longer, min_similarity)
        )
        if fits.size:
            reached += fits[-1] + 1
            _, end, _, source_end, edits = runs[reached - 1]
            yield Alignment(x, end, y, source_end, edits - before)
        if reached == len(runs):
            return


def max_allowed_edits(
    longer: np.ndarray | int, min_similarity: float
) -> np.ndarray | float:
    # The addition keeps rounding from excluding a passage that is exactly at the limit.
    return longer * (1 - min_similarity) + 1e-9


def _may_share_passage(
    words: list[int], source: list[int], min_similarity: float, min_words: int
) -> bool:
    """An edit breaks at most two pairs of neighbouring words, so a passage keeps many of them."""
    least = min_words - 1 - 2 * max_allowed_edits(min_words, min_similarity)
    shared = list(filter(set(pairwise(source)).__contains__, pairwise(words)))
    return (
        len(shared) >= least
        and (Counter(shared) & Counter(pairwise(source))).total() >= least
    )


def _best_alignment_through(
    words: list[int],
    source: list[int],
    x: int,
    y: int,
    min_similarity: float,
    min_words: int,
) -> Alignment | None:
    """The best passage through ``(x, y)``, trying every number of edits that a core can have."""
    core = max_core_length(min_words, min_similarity)
    near = words[max(x - core, 0) : x + core]
    source_near = source[max(y - core, 0) : y + core]
    if not _may_share_passage(near, source_near, min_similarity, min_words):
        return None
    most_edits = int(max_allowed_edits(core, min_similarity))
    lefts = _prefix_alignments(words[:x][::-1], source[:y][::-1], most_edits)
    rights = _prefix_alignments(words[x:], source[y:], most_edits)
    taken, source_taken, edits = lefts[:, :, None] + rights[:, None, :]
    allowed = max_allowed_edits(np.maximum(taken, source_taken), min_similarity)
    fits = (taken >= min_words) & (edits <= allowed) & (rights[0] > 0)
    if not fits.any():
        return None
    scores = np.where(
        fits, (taken + source_taken) / 2 - edits * (_LENIENT_EDIT_COST + 1), -np.inf
    )
    left, right = np.unravel_index(scores.argmax(), scores.shape)
    return Alignment(
        *(x - lefts[0, left], x + rights[0, right]),
        *(y - lefts[1, left], y + rights[1, right], edits[left, right]),
    )


def _prefix_alignments(
    words: list[int], source: list[int], most_edits: int
) -> np.ndarray:
    """The starts of two texts that end on equal words: the words taken of each, and the edits."""
    found, front = [(0, 0, 0)], {0: 0}
    for edits in range(most_edits + 1):
        following: dict[int, int] = {}
        for diagonal, start in front.items():
            if start >= len(words) or start - diagonal >= len(source):
                continue
            end = start
            # A shorter reach may be the last that ends on equal words, so each one is kept.
            if words[start] == source[start - diagonal]:
                end += _count_matching_words(words, source, start, start - diagonal)
                found.append((end, end - diagonal, edits))
            for move, further in (
                (diagonal, end + 1),
                (diagonal + 1, end + 1),
                (diagonal - 1, end),
            ):
                if following.get(move, -1) < further:
                    following[move] = further
        front = following
    return np.array(found).T


def _extend(
    words: list[int], source: list[int], x: int, y: int, step: int, cost: float
) -> tuple[int, int, int]:
    """The best-scoring extension from ``(x, y)``: the words taken of each text, and the edits.

    For each number of edits it keeps the furthest point on every diagonal that has not fallen too
    far behind (Zhang et al., "A Greedy Algorithm for Aligning DNA Sequences", 2000).
    """
    room, source_room = (
        (len(words) - x, len(source) - y) if step > 0 else (x + 1, y + 1)
    )
    best, best_score = (0, 0, 0), 0.0
    front, edits = {0: 0}, 0
    while front:
        following: dict[int, int] = {}
        for diagonal, taken in front.items():
            limit = min(room, source_room + diagonal)
            if taken > limit:
                continue
            origin = y - step * diagonal
            while (
                taken < limit
                and words[x + step * taken] == source[origin + step * taken]
            ):
                taken += 1
            score = taken - diagonal / 2 - edits * (cost + 1)
            if score > best_score:
                best = (taken, taken - diagonal, edits)
                best_score = score
            if score > best_score - _DROP_EDITS * cost and taken < limit:
                # A word is replaced, added or left out.
                moves = (
                    (diagonal, taken + 1),
                    (diagonal + 1, taken + 1),
                    (diagonal - 1, taken),
                )
                for move, further in moves:
                    if following.get(move, -1) < further:
                        following[move] = further
        front, edits = following, edits + 1
    return best
