"""Find and remove passages of test items in training documents.

The items' words form generalised suffix automata, through which the documents are streamed. A match
is a leak once it reaches a length in words or covers a share of its item.

Tasks build one automaton for each block of items, as flat arrays. A bounded number of them is
broadcast for each pass over the corpus, which by default is enough for 16 MB of items. The corpus
is then neither stored nor shuffled. Further passes store only their hits, to be joined to the last.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
)

from floorsift.llm.automaton import SuffixAutomaton, scan
from floorsift.llm.corpus import (
    unique_column_name,
    join_findings,
    restore_columns,
    set_aside,
    text_hash,
    with_struct_fields,
)
from floorsift.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    hash_ngrams,
    group_into_lists,
    concat_ranges,
    to_struct_array,
    iter_text_chunks,
    make_text_udf,
    find_window_starts,
)
from floorsift.operators.cleaning import union_all
from floorsift.workspace import materialize, materialize_with_metrics

_LEAKS_SCHEMA = (
    "n_words long, longest_match long, item_ids array<string>, "
    "leaks array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_REMOVAL_SCHEMA = "remains string, goes boolean"
# A stretch is streamed through the automata that know each of its grams of this many words.
_ROUTING_WORDS = 3


@dataclass(frozen=True)
class DecontaminationConfig:
    """A match leaks at ``min_words`` words, or at ``min_coverage`` of its item if that is less.

    About ``block_bytes`` of item text go into one automaton, and ``blocks_per_pass`` automata, at
    most 64, are broadcast together. They take about twelve times their text. Neither changes a
    leak.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    block_bytes: int = 250_000
    blocks_per_pass: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.blocks_per_pass <= 64:
            raise ValueError("a pass takes from 1 to 64 blocks")

    def width(self, item_words: int) -> int:
        return max(1, min(self.min_words, math.ceil(self.min_coverage * item_words)))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add what each document shares with ``benchmark``, which has ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case.
    ``leaks`` lists the leaked stretches, by words and by code points with exclusive ends; they hold
    ``n_hit`` of the ``n_words``. ``item_ids`` are the sorted, distinct ids of the items that leak,
    as strings, and ``longest_match`` is the most consecutive words shared with one of them.

    An item without words never leaks. One without an id does, but is not listed.
    """
    return _with_leaks(documents, _passes(benchmark, limits))


def remove_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """``documents`` with their leaks cut out. Those without a leak stay as they are.

    A document that was cut goes if no word is left, or if its remains join up to a new leak.
    """
    rows = set_aside(documents)
    passes = _passes(benchmark, limits)
    cut = _apply_scan_passes(rows, passes, _remove_leaks_and_rescan, _REMOVAL_SCHEMA)
    if len(passes) > 1:
        # The other passes have yet to see the remains, so these are stored and joined back.
        changed = cut.select(
            "doc_id", text_hash(), col("remains").alias("text"), "goes"
        )
        remains = materialize(changed.dropna(subset="text").distinct())
        judged = _with_leaks(remains, passes[:-1]).select(
            *("doc_id", "text_hash"),
            col("text").alias("remains"),
            (col("goes") | (F.size("leaks") > 0)).alias("goes"),
        )
        cut = join_findings(rows, materialize(judged))
    clean = cut.filter(col("remains").isNull() | ~col("goes"))
    return restore_columns(clean, documents, coalesce("remains", "text"))


def _with_leaks(documents: DataFrame, passes: Sequence[Broadcast]) -> DataFrame:
    hit = aggregate(
        "leaks",
        lit(0).cast("long"),
        lambda words, leak: words + leak.end_word - leak.first_word,
    )
    return _apply_scan_passes(documents, passes, _scan, _LEAKS_SCHEMA).withColumn(
        "n_hit", hit
    )


def _apply_scan_passes(
    documents: DataFrame,
    passes: Sequence[Broadcast],
    function: Callable[[Broadcast, pa.Array, pa.ListArray], pa.Array],
    returns: str,
) -> DataFrame:
    """Add the fields of ``function(last pass, texts, hits of the earlier passes)``."""

    def hits_of(blocks: Broadcast) -> DataFrame:
        hit = make_text_udf(partial(_scan, blocks), _LEAKS_SCHEMA)("text", nothing)
        found = documents.select("doc_id", text_hash(), hit.alias("hit"))
        return materialize(found.filter(F.size("hit.leaks") > 0))

    name = unique_column_name(documents, "found")
    nothing = lit(None).cast(f"array<struct<{_LEAKS_SCHEMA}>>")
    rows = documents.withColumn(name, nothing)
    if len(passes) > 1:
        hits = union_all(list(map(hits_of, passes[:-1]))).groupBy("doc_id", "text_hash")
        rows = join_findings(
            documents, materialize(hits.agg(collect_set("hit").alias(name)))
        )
    last = make_text_udf(partial(function, passes[-1]), returns)
    return with_struct_fields(rows, last("text", col(name))).drop(name)


def _passes(benchmark: DataFrame, limits: DecontaminationConfig) -> list[Broadcast]:
    """For each of at least one pass, its blocks and their routes. One pass is fetched at a time."""
    items, found = materialize_with_metrics(
        benchmark.select(col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct(),
        size=coalesce(F.sum(octet_length("text") + 1), lit(1)),
    )
    # Shares are a little smaller than a block, so that an uneven one seldom needs a second.
    shares = items.repartition(math.ceil(1.1 * found["size"] / limits.block_bytes))
    built = materialize(
        shares.mapInArrow(partial(_build_blocks, limits), "block binary")
    )
    blocks = (pickle.loads(row.block) for row in built.toLocalIterator())
    passes = []
    while (some := list(islice(blocks, limits.blocks_per_pass))) or not passes:
        routes = _build_routing_tables([block.pop("grams") for block in some])
        passes.append(benchmark.sparkSession.sparkContext.broadcast((some, routes)))
    return passes


def _build_blocks(
    limits: DecontaminationConfig, items: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each block has its ``item_ids``, their ``automaton``, and their ``grams`` by window width."""
    for chunk in iter_text_chunks(items, limits.block_bytes):
        words = TokenizedTexts(chunk["text"], ALPHANUMERIC_TABLE, lower=True)
        hashes, owners = words.hashes(), words.owners()
        sequences = [
            hashes[first:end].tolist() for first, end in pairwise(words.firsts)
        ]
        widths = np.array([limits.width(len(sequence)) for sequence in sequences])
        grams = {}
        for width in np.unique(widths[owners]).tolist():
            size = min(width, _ROUTING_WORDS)
            starts = find_window_starts(owners, size)
            grams[width] = hash_ngrams(hashes, size)[
                starts[widths[owners[starts]] == width]
            ]
        block = {
            "item_ids": chunk["item_id"].to_pylist(),
            "automaton": SuffixAutomaton(sequences, widths.tolist()).arrays(),
            "grams": grams,
        }
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _build_routing_tables(grams: list[dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each window width, a hash table from a gram to one bit for every block that may know it.

    Grams that collide share their bits, which at worst streams a stretch in vain.
    """
    routes = {}
    for width in set().union(*grams):
        count = sum(len(block.get(width, ())) for block in grams)
        table = routes[width] = np.zeros(
            1 << max(count.bit_length() + 1, 16), np.uint64
        )
        for number, block in enumerate(grams):
            if width in block:
                table[block[width] & np.uint64(len(table) - 1)] |= np.uint64(
                    1 << number
                )
    return routes


def _find_candidate_spans(
    routes: dict[int, np.ndarray], hashes: np.ndarray, owners: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """``(block, first word, end)`` of the stretches that could hold a leak of that block.

    An unknown gram takes an automaton back to a match too short to count, so nothing else needs
    streaming.
    """
    wanted = np.zeros(len(hashes), np.uint64)
    for width, table in routes.items():
        size = min(width, _ROUTING_WORDS)
        knowing = table[hash_ngrams(hashes, size) & np.uint64(len(table) - 1)]
        starts = find_window_starts(owners, width)
        blocks = knowing[starts]
        for shift in range(width - size + 1):
            blocks &= knowing[starts + shift]
            starts = starts[blocks > 0]
            blocks = blocks[blocks > 0]
        places = concat_ranges(starts, np.full(len(starts), width))
        np.bitwise_or.at(wanted, places, np.repeat(blocks, width))
    places = np.flatnonzero(wanted)
    for block in range(int(wanted.max(initial=0)).bit_length()):
        own = places[wanted[places] & np.uint64(1 << block) > 0]
        breaks = np.flatnonzero(
            np.diff(own + owners[own], prepend=-2, append=-2) != 1
        ).tolist()
        yield from (
            (block, own[first], own[end - 1] + 1) for first, end in pairwise(breaks)
        )


def _scan(shared: Broadcast, texts: pa.Array, earlier: pa.ListArray) -> pa.Array:
    """What the blocks of a pass find in ``texts``, merged with what ``earlier`` passes found."""
    (blocks, routes), words = shared.value, TokenizedTexts(
        texts, ALPHANUMERIC_TABLE, lower=True
    )
    hashes, owners = words.hashes(), words.owners()
    is_hit = np.zeros(len(words), bool)
    longest = np.zeros(len(texts), np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for text, findings in enumerate(earlier.to_pylist()):
        for found in findings or ():
            longest[text] = max(longest[text], found["longest_match"])
            item_ids[text].update(found["item_ids"])
            for leak in found["leaks"]:
                is_hit[words.firsts[text] :][
                    leak["first_word"] : leak["end_word"]
                ] = True
    for number, first, stop in _find_candidate_spans(routes, hashes, owners):
        block, text = blocks[number], owners[first]
        for end, width, length, item in scan(
            block["automaton"], hashes[first:stop].tolist()
        ):
            is_hit[first + end - width : first + end] = True
            longest[text] = max(longest[text], length)
            item_ids[text].add(block["item_ids"][item])

    edges = np.flatnonzero(np.diff(np.where(is_hit, owners, -1), prepend=-1, append=-1))
    firsts = edges[:-1][is_hit[edges[:-1]]]
    ends = edges[1:][is_hit[edges[:-1]]]
    origins = words.firsts[owners[firsts]]
    start, end = words.char_spans(firsts, ends)
    leaks = to_struct_array(
        first_word=firsts - origins, end_word=ends - origins, start=start, end=end
    )
    return to_struct_array(
        n_words=words.counts,
        longest_match=longest,
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        leaks=group_into_lists(leaks, owners[firsts], len(texts)),
    )


def _remove_leaks_and_rescan(
    shared: Broadcast, texts: pa.Array, earlier: pa.ListArray
) -> pa.Array:
    """The ``remains`` of each text that leaks, and whether it ``goes``: wordless, or leaking again.

    Both scans are one call, because every Python step of a task takes a worker process of its own,
    which the executor then keeps.
    """
    leaks = _scan(shared, texts, earlier).field("leaks").to_pylist()
    remains = pa.array(map(_strip_leaks, texts.cast(pa.binary()), leaks), pa.string())
    again = _scan(shared, remains, pa.nulls(len(remains)))
    leaks_again = pc.greater(pc.list_value_length(again.field("leaks")), 0)
    spoilt = pc.or_(pc.equal(again.field("n_words"), 0), leaks_again)
    return to_struct_array(remains=remains, goes=pc.and_(remains.is_valid(), spoilt))


def _strip_leaks(text: pa.BinaryScalar, leaks: list[dict[str, int]]) -> str | None:
    """``text`` without its ``leaks``, which are sorted and apart, or None if it has none."""
    if not leaks:
        return None
    chars = text.as_py().decode(errors="replace")
    bounds = [
        0,
        *(leak[side] for leak in leaks for side in ("start", "end")),
        len(chars),
    ]
    return "".join(chars[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))
