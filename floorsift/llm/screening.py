"""Rule out many anchors at once, before any is aligned on its own. For use inside tasks.

Most texts that meet by chance have too few pairs of words in common. For the others, the edit
distances from an anchor to all points on either side of it are computed for thousands of anchors
in step. No anchor that lies in a passage is ruled out.
"""

import numpy as np

from floorsift.llm.alignment import max_allowed_edits
from floorsift.llm.words import HASH_MULTIPLIER, hash_ngrams, iter_slices_by_weight

_ANCHORS_PER_BATCH = 2048
# The pairs of this many words are marked at a time, in a table that stays nearly empty.
_WORDS_PER_BATCH = 1 << 15
_HASH_TABLE_BITS = 20


def has_enough_shared_bigrams(
    words: np.ndarray, offsets: np.ndarray, min_words: int, min_similarity: float
) -> np.ndarray:
    """Whether each text could share a passage with its source, judged by pairs of neighbours.

    ``offsets`` cut ``words`` into a text, its source, the next text and so on. None is empty.
    An edit breaks at most two pairs, and a collision in the table can only add to their count.
    """
    least = min_words - 1 - 2 * max_allowed_edits(min_words, min_similarity)
    sizes = np.diff(offsets).reshape(-1, 2)
    verdicts = np.zeros(len(sizes), bool)
    for some in iter_slices_by_weight(sizes.sum(axis=1), _WORDS_PER_BATCH):
        cuts = offsets[2 * some.start : 2 * some.stop + 1]
        pairs = hash_ngrams(
            np.append(words[cuts[0] : cuts[-1]], 0).astype(np.uint64), 2
        )
        owners = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint64), np.diff(cuts))
        slots = (
            (pairs + (owners >> 1)) * HASH_MULTIPLIER
            >> np.uint64(64 - _HASH_TABLE_BITS)
        ).view(np.int64)
        table = np.zeros(1 << _HASH_TABLE_BITS, bool)
        table[slots[owners & 1 == 1]] = True
        counts = np.add.reduceat(table[slots], cuts[:-1] - cuts[0], dtype=np.int64)
        verdicts[some] = counts[::2] >= least
    return verdicts


def is_candidate_anchor(
    words: np.ndarray,
    anchors: np.ndarray,
    firsts: np.ndarray,
    ends: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> np.ndarray:
    """Whether some passage could pass through each anchor.

    ``anchors`` has one row of two places in ``words`` for each, the second being in the source.
    ``firsts`` and ``ends``, of the same shape, bound the two texts.
    """
    verdicts = np.zeros(len(anchors), bool)
    by_size = np.argsort((ends - anchors).max(axis=1))
    for start in range(0, len(anchors), _ANCHORS_PER_BATCH):
        some = by_size[start : start + _ANCHORS_PER_BATCH]
        at = anchors[some]
        left = _edit_slack_bounds(words, at - 1, at - firsts[some], -1, min_similarity)
        right = _edit_slack_bounds(words, at, ends[some] - at, 1, min_similarity)
        at_least = np.maximum.accumulate(right[::-1])[::-1]
        needed = np.maximum(min_words - np.arange(len(left)), 1)
        fits = needed < len(right)
        verdicts[some] = (left[fits] + at_least[needed[fits]] >= 0).any(axis=0)
    return verdicts


def _edit_slack_bounds(
    words: np.ndarray,
    starts: np.ndarray,
    rooms: np.ndarray,
    step: int,
    min_similarity: float,
) -> np.ndarray:
    """For each number of words taken, and each anchor, a bound on the edits that are then spare.

    It is minus infinity unless the last word taken equals one of the source.
    """
    taken, source_taken = (
        np.arange(room + 1, dtype=np.int16)[:, None] for room in rooms.max(0)
    )
    own = words.take(starts[:, 0] + step * taken[:-1], mode="clip")
    source = words.take(starts[:, 1] + step * source_taken[:-1], mode="clip")
    in_source = source_taken[1:] <= rooms[:, 1]
    never = np.int16(2**14)
    spare = np.full((len(taken), len(starts)), -np.inf)
    spare[0] = 0
    # ``costs`` holds each edit distance less the source words taken, so skipping one is free.
    costs = np.zeros((len(source_taken), len(starts)), np.int16)
    for count, word in enumerate(own, 1):
        equal = (source == word) & in_source
        diagonal = costs[:-1] - equal
        edits = (diagonal + source_taken[1:] + never * ~equal).min(
            axis=0, initial=never
        )
        # The source can be the longer text only by words that are edits themselves.
        bound = (
            max_allowed_edits(count + edits.astype(np.int64), min_similarity) - edits
        )
        spare[count] = np.where(edits < never, bound, -np.inf)
        costs += 1
        np.minimum(costs[1:], diagonal, out=costs[1:])
        for reach in 1 << np.arange(len(source).bit_length()):
            costs[reach:] = np.minimum(costs[reach:], costs[:-reach])
    return np.where(taken <= rooms[:, 0], spare, -np.inf)
