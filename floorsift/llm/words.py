"""Words of many texts at once, as NumPy arrays, for use inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Arrays over bytes and words are many times the size of their text, so tasks work on slices.
CHUNK_BYTES = 1 << 20

# Which bytes belong to a word: all but ASCII white space, or all but other ASCII non-alphanumerics.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)

# An odd multiplier, 2^64 divided by the golden ratio, that folds a sequence of hashes into one.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The words of ``texts``, numbered across all of them.

    ``data`` holds the UTF-8 texts end to end, each followed by a line feed. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``firsts[t]:firsts[t + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes = NON_WHITESPACE_TABLE,
        lower: bool = False,
    ):
        ended = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, self.text_starts = flatten_binary_array(ended)
        self.data = data.tobytes().lower() if lower else data.tobytes()
        self.inside = np.frombuffer(self.data.translate(word_bytes), bool)
        edges = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def bytes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def to_arrow(self) -> pa.Array:
        return to_binary_array(
            self.bytes[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        encoded = self.to_arrow().dictionary_encode()
        distinct = map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist())
        return np.fromiter(distinct, np.uint64)[encoded.indices.to_numpy()]

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """The number of code points in ``data`` before each byte offset."""
        continuations = np.flatnonzero(self.bytes & 0xC0 == 0x80)
        return offsets - np.searchsorted(continuations, offsets)

    def char_spans(
        self, firsts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of words as ranges of code points in their own texts."""
        owners = np.searchsorted(self.firsts, firsts, "right") - 1
        offsets = np.stack(
            [self.text_starts[owners], self.starts[firsts], self.ends[ends - 1]]
        )
        origin, start, end = self.code_points(offsets)
        return start - origin, end - origin


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    grams = hashes[:count].copy()
    for shift in range(1, width):
        grams *= HASH_MULTIPLIER
        grams += hashes[shift : shift + count]
    return grams


def find_window_starts(owners: np.ndarray, width: int) -> np.ndarray:
    """The positions from which ``width`` consecutive words belong to one text."""
    return np.flatnonzero(
        owners[: max(len(owners) - width + 1, 0)] == owners[width - 1 :]
    )


def find_minimisers(
    grams: np.ndarray, owners: np.ndarray, gram_words: int, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The positions of the grams that have the least hash in some window of a text.

    The choice depends only on a window's words, so equal windows choose the same gram. Returns
    the chosen positions, and the starts of the first and the last window that chose each.
    """
    position_bits = np.uint64(0xFFFFFFFF)
    least = grams & ~position_bits | np.arange(len(grams), dtype=np.uint64)
    covered, wanted = 1, window_words - gram_words + 1
    while covered < wanted:
        shift = min(covered, wanted - covered)
        least = np.minimum(least[:-shift], least[shift:])
        covered += shift
    windows = find_window_starts(owners, window_words)
    chosen = (least[windows] & position_bits).astype(np.int64)
    firsts = np.flatnonzero(np.diff(chosen, prepend=-1))
    lasts = np.flatnonzero(np.diff(chosen, append=-1))
    return chosen[firsts], windows[firsts], windows[lasts]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the given ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive ``offsets``, which count its elements."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, and the offsets of its values in them."""
    _, offset_buffer, data = values.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return flat, offsets.astype(np.int64) - offsets[0]


def iter_slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose weight exceeds ``limit`` by less than that of their last item."""
    cuts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(weights)])


def iter_text_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of about ``size`` bytes of whole texts."""
    return iter_slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, size
    )


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches of a task, cut into chunks by their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], size)
    )


def make_text_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that calls ``function(texts, *other_columns)`` chunk by chunk."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_slices(columns[0])
        return pa.concat_arrays(
            [function(*(column[rows] for column in columns)) for rows in chunks]
        )

    # The mark keeps the optimizer from copying the call into a filter and so running it twice.
    return arrow_udf(apply, returns).asNondeterministic()


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def group_into_lists(values: pa.Array, owners: np.ndarray, count: int) -> pa.ListArray:
    """One list for each of ``count`` owners, from values that are sorted by owner."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
