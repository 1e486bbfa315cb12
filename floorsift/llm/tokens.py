"""Token ids of many texts at once, for use inside tasks."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from floorsift.llm.words import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    iter_text_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# An encoder forgets its words when it knows this many, or they and their ids take this much room.
# In a script without spaces a word can be a whole paragraph.
WORD_CACHE_SIZE = 1_000_000
CACHED_BYTES = 32 << 20
_BYTES_PER_CALL = 20_000


class Encoder:
    """Gives the ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.

    A byte-level BPE never merges a word with the white space or the punctuation after it. For
    such a tokenizer the texts are cut there, and each distinct word is encoded only once.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offset of each text in them."""
        if self._token_bytes is None:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets([len(own) for own in ids])
        data, text_starts = flatten_binary_array(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[_find_word_boundaries(data)] = is_cut[text_starts] = True
        cuts = np.flatnonzero(is_cut)
        words = to_binary_array(data, cuts).dictionary_encode()
        known = self._look_up(words.dictionary)
        ids, word_starts = flatten_binary_array(known.take(words.indices))
        offsets = (
            word_starts[np.searchsorted(cuts, text_starts)] // TOKEN_ID_DTYPE.itemsize
        )
        return ids.view(TOKEN_ID_DTYPE), offsets

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each of some distinct words, which are learnt if they are new."""
        held = self._words.nbytes + self._word_ids.nbytes
        if len(self._words) > WORD_CACHE_SIZE or held > CACHED_BYTES:
            self._words = self._word_ids = pa.array([], pa.binary())
        # Arrow makes a hash table of the second argument, which must not grow with what is known.
        wanted = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        known = np.flatnonzero(wanted >= 0)
        places = np.full(len(words), -1)
        places[wanted[known]] = known
        is_new = places < 0
        new = words.filter(is_new)
        places[is_new] = len(self._words) + np.arange(len(new))
        calls = (new[some] for some in iter_text_slices(new, _BYTES_PER_CALL))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, calls)]
        )
        self._words = pa.concat_arrays([self._words, new])
        return self._word_ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = self._ids(words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist())
        _, word_starts = flatten_binary_array(words)
        return to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_starts),
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """The spaces and line feeds after a visible character, and the . and , after A to Z."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last = data[spaces - 1]
    before_last = data[spaces - 2]
    # Of the two-byte characters, only some that start with 0xC2 are white space.
    after_visible = (last > 0x20) & ((last < 0x7F) | (before_last > 0xC2))
    marks = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    lowered = data[marks - 1] | 0x20
    after_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    return np.concatenate([spaces[after_visible], marks[after_letter]])


def _token_bytes(definition: dict) -> np.ndarray | None:
    """The bytes that each id stands for, or None unless this is a plain byte-level BPE."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and definition["normalizer"] is None
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            set(token["content"]) & set(" \n.,")
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in added
        )
    )
    if not plain:
        return None
    sizes = {number: len(token) for token, number in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([sizes.get(number, 0) for number in range(max(sizes) + 1)])
