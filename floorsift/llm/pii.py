"""Detect PII with strict regexes plus a conditional random field (CRF) over word shapes.

The regexes match standard formats of email addresses, IP addresses, card and phone numbers. The
CRF tagger adds what they miss: national phone formats, obfuscated addresses, adjacent values that
run together, and any other entity types in its training data. The corpus is scanned once, without
a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    concat,
    lit,
    make_valid_utf8,
    signum,
    upper,
    xxhash64,
)

from floorsift.llm.corpus import replace_spans, text_or_empty
from floorsift.llm.crf import SequenceBatch, fit, token_scores, viterbi
from floorsift.llm.words import (
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    make_text_udf,
)

MAX_EXAMPLES = 5_000

# A final alternative with no capture group consumes runs in which no match can start, which keeps
# the search linear in the length of the text.
BASE_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
BASE_KINDS = tuple(BASE_PATTERNS)
# Valid digit counts for regex and tagger matches. The tagger uses context, so its ranges are wider.
_BASE_DIGIT_COUNTS = {"card": range(16, 20), "phone": range(8, 16)}
_TAGGED_DIGIT_COUNTS = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}

# Words that signal nearby PII or replace its punctuation in obfuscated forms.
CUE_WORDS = (
    *("mr", "mrs", "ms", "dr", "prof", "herr", "frau"),
    *("tel", "phone", "call", "fax", "email", "card", "ssn", "ip"),
    *("[at]", "(at)", "[dot]", "(dot)"),
)
_CUE_TOKENS = [
    (word + suffix).encode() for word, suffix in product(CUE_WORDS, ("", ".", ":"))
]
_CONTEXT_OFFSETS = (0, -1, 1, -2, 2)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
# Byte shapes: X for uppercase, x for lowercase or non-ASCII, 9 for a digit, else the byte itself.
_BYTE_SHAPE_TABLE = bytes(
    ord(
        "X"
        if char.isupper()
        else "x" if char.islower() else "9" if char.isdigit() else char
    )
    for char in (chr(byte) if byte < 0x80 else "x" for byte in range(256))
)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with BIO labels: 0 is outside, 2k + 1 begins kind k, 2k + 2 continues it."""

    kinds: list[str]
    feature_names: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return ``(doc_index, kind, start, end)`` for each tagged span, in code points."""
        tokens = _TokenSequences(texts)
        scores = token_scores(
            self.weights, tokens.features(self.feature_names), tokens.forms
        )
        labels = np.zeros(len(tokens.words), np.int64)
        labels[tokens.batch.tokens] = viterbi(scores, self.transitions, tokens.batch)
        kind_ids = (labels - 1) // 2
        is_continuation = (
            (labels % 2 == 0)
            & (np.diff(kind_ids, prepend=-1) == 0)
            & ~tokens.starts_line
        )
        boundaries = np.append(np.flatnonzero(~is_continuation), len(labels))
        is_entity = labels[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_entity]
        ends = boundaries[1:][is_entity]
        doc_indices = np.searchsorted(tokens.words.firsts, starts, "right") - 1
        kind_names = [self.kinds[kind_id] for kind_id in kind_ids[starts]]
        return zip(
            doc_indices.tolist(),
            kind_names,
            *(offsets.tolist() for offsets in tokens.words.char_spans(starts, ends)),
        )


def train_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Fit a tagger on short texts and their ``spans`` of ``(kind, start, end)`` in code points.

    Up to ``max_examples`` rows, sampled by text hash, are collected to the driver. A word takes the
    kind of a span it overlaps. Null spans are ignored; with no spans, the tagger tags nothing.
    """
    sort_keys = (xxhash64("text"), "spans")
    examples = (
        labelled.select("text", "spans")
        .orderBy(*sort_keys)
        .limit(max_examples)
        .toArrow()
    )
    tokens = _TokenSequences(examples["text"].combine_chunks())
    spans = [
        (doc_index, span)
        for doc_index, doc_spans in enumerate(examples["spans"].to_pylist())
        for span in doc_spans or ()
        if span and None not in span.values()
    ]
    kinds = sorted({span["kind"] for _, span in spans})
    word_indices = np.arange(len(tokens.words))
    starts, ends = tokens.words.char_spans(word_indices, word_indices + 1)
    labels = np.zeros(len(word_indices), np.int64)
    for doc_index, span in spans:
        doc_words = word_indices[
            tokens.words.firsts[doc_index] : tokens.words.firsts[doc_index + 1]
        ]
        span_words = doc_words[
            (ends[doc_words] > span["start"]) & (starts[doc_words] < span["end"])
        ]
        labels[span_words] = 2 * kinds.index(span["kind"]) + 2
        labels[span_words[:1]] -= 1
    feature_names = sorted({name for form in tokens.form_features for name in form})
    features = tokens.features(feature_names)
    labels = labels[tokens.batch.tokens]
    model_params = fit(features, tokens.forms, labels, 2 * len(kinds) + 1, tokens.batch)
    return Tagger(
        kinds, feature_names, *(values.astype(np.float32) for values in model_params)
    )


def find_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal_data``: ``(kind, start, end, by_pattern)`` spans sorted by kind and start.

    Offsets are in code points. Each regex yields leftmost, non-overlapping matches. Invalid matches
    are dropped: an IP octet above 255, a wrong digit count or a failed Luhn check. Tagger spans are
    validated similarly and added where no regex matched. Null text has no spans.
    """
    return_type = (
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    detect_udf = make_text_udf(partial(_detect_pii_spans, tagger), return_type)
    return documents.withColumn(
        "personal_data", detect_udf(make_valid_utf8(text_or_empty()))
    )


def masked_text() -> Column:
    """Return the text of a :func:`find_pii` row with each span replaced by its kind."""
    sorted_spans = array_sort(
        "personal_data", lambda a, b: signum(a.start - b.start).cast("int")
    )
    return replace_spans(
        col("text"),
        sorted_spans,
        lambda span: concat(lit("["), upper(span.kind), lit("]")),
    )


def _detect_pii_spans(tagger: Tagger, texts: pa.Array) -> pa.Array:
    strings = texts.to_pylist()
    spans_by_doc = [[] for _ in strings]
    for doc_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        spans_by_doc[doc_index] = list(_pattern_spans(strings[doc_index]))
    regex_masks = {}
    for doc_index, kind, start, end in tagger.spans(texts):
        if doc_index not in regex_masks:
            regex_masks[doc_index] = np.zeros(len(strings[doc_index]), bool)
            for _, match_start, match_end, _ in spans_by_doc[doc_index]:
                regex_masks[doc_index][match_start:match_end] = True
        value = strings[doc_index][start:end]
        start += len(value) - len(value := value.lstrip("\"'<[{"))
        value = value.rstrip("\"'>]}).,;:!?")
        if (
            _is_valid(kind, value, _TAGGED_DIGIT_COUNTS)
            and not regex_masks[doc_index][start:end].any()
        ):
            spans_by_doc[doc_index].append((kind, start, start + len(value), False))
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys([*BASE_KINDS, *tagger.kinds]))
    }
    return pa.array(
        [
            sorted(doc_spans, key=lambda span: (kind_order[span[0]], span[1]))
            for doc_spans in spans_by_doc
        ],
        _SPANS_TYPE,
    )


def _pattern_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield valid regex matches. None can span lines, so scan only lines with an @ or a digit."""
    for line in re.finditer(r"^[^\n0-9@]*+[0-9@].*", text, re.MULTILINE):
        for kind, pattern in BASE_PATTERNS.items():
            if kind != "email" or "@" in line[0]:
                for match in pattern.finditer(text, *line.span()):
                    if match[1] and _is_valid(kind, match[1], _BASE_DIGIT_COUNTS):
                        yield kind, *match.span(), True


def _is_valid(kind: str, value: str, digit_counts: dict[str, range]) -> bool:
    digits = re.findall("[0-9]", value)
    if kind in digit_counts and len(digits) not in digit_counts[kind]:
        return False
    if kind == "card":
        luhn_terms = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
        return sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    if kind == "ip":
        octets = [re.fullmatch("0*([0-9]{1,3})", part) for part in value.split(".")]
        return len(octets) == 4 and all(
            octet and int(octet[1]) <= 255 for octet in octets
        )
    if kind == "email":
        return bool(re.search(r"\S\s?(@|[\[(]at[\])])\s?\S", value))
    return bool(value)


class _TokenSequences:
    """Texts encoded for the CRF, with one sequence of word shapes and cue words per line."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts)
        line_indices = np.searchsorted(
            np.flatnonzero(words.bytes == ord("\n")), words.starts
        )
        self.starts_line = np.diff(line_indices, prepend=-1) > 0
        self.batch = SequenceBatch(
            np.diff(np.flatnonzero(self.starts_line), append=len(words))
        )

        shapes = _word_shapes(words).dictionary_encode()
        lowercase_words = pc.ascii_lower(words.to_arrow().view(pa.string())).view(
            pa.binary()
        )
        cue_ids = (
            pc.index_in(lowercase_words, pa.array(_CUE_TOKENS)).fill_null(-1).to_numpy()
        )
        # Form 0 is the padding token at line boundaries, followed by cue words and then shapes.
        self.form_features = [
            ["edge"],
            *(
                ["word", "cue", f"cue={cue.decode().rstrip('.:')}"]
                for cue in _CUE_TOKENS
            ),
            *(
                _shape_features(shape.decode())
                for shape in shapes.dictionary.to_pylist()
            ),
        ]
        form_ids = (
            np.where(
                cue_ids >= 0, cue_ids, len(_CUE_TOKENS) + shapes.indices.to_numpy()
            )
            + 1
        )
        # Pad between lines with form 0 so that context windows never reach into another line.
        padding = max(_CONTEXT_OFFSETS)
        positions = np.arange(len(words)) + padding * np.cumsum(self.starts_line)
        padded_forms = np.zeros(positions.max(initial=0) + padding + 1, np.int32)
        padded_forms[positions] = form_ids
        positions = positions[self.batch.tokens]
        self.forms = [padded_forms[positions + offset] for offset in _CONTEXT_OFFSETS]

    def features(self, feature_names: Sequence[str]) -> np.ndarray:
        """Return a binary feature matrix with one row per feature name and one column per form."""
        feature_index = {name: row for row, name in enumerate(feature_names)}
        matrix = np.zeros((len(feature_names), len(self.form_features)), np.float32)
        for form_id, active_features in enumerate(self.form_features):
            matrix[
                [
                    feature_index[name]
                    for name in active_features
                    if name in feature_index
                ],
                form_id,
            ] = 1
        return matrix


def _word_shapes(words: TokenizedTexts) -> pa.Array:
    """Return word shapes, collapsing same-case letter runs: ``Ann.42@mail`` becomes ``Xx.99@x``."""
    shapes = np.frombuffer(words.data.translate(_BYTE_SHAPE_TABLE), np.uint8)
    is_letter = (shapes == ord("x")) | (shapes == ord("X"))
    keep_mask = words.inside & ~(
        is_letter & (np.diff(shapes, prepend=np.uint8(0)) == 0)
    )
    return to_binary_array(
        shapes[keep_mask],
        lengths_to_offsets(keep_mask)[np.append(words.starts, len(keep_mask))],
    )


def _shape_features(shape: str) -> list[str]:
    stripped = shape.rstrip(".,;:!?") or shape
    return [
        "word",
        f"shape={stripped}",
        f"brief={re.sub('9+', '9', stripped)}",
        f"digits={min(stripped.count('9'), 20)}",
        f"first={stripped[0]}",
        f"after={shape[len(stripped) :][:1]}",
        *(f"has={char}" for char in set(stripped)),
    ]
