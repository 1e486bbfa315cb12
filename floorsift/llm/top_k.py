"""Exact search for each query's highest inner products.

Queries are cut into blocks and candidates into shards. A task holds one block and streams one shard
past it: it multiplies them tile by tile, selects from each tile without sorting it, and keeps one
top list per query. The lists of all shards are then merged in a tree.

Queries that were measured to fit one block are broadcast, and the candidates stay where they are.
Otherwise each block meets each shard through a shuffle. The result is the same either way.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from floorsift.llm.vectors import VECTOR, as_matrix, has_integer_vectors, is_usable
from floorsift.llm.words import lists_by_owner, ranges, struct_array
from floorsift.workspace import materialize_measured

_MEGABYTE = 1024 * 1024
_QUERY = ["query_id", "query_hash"]
_LARGEST_LONG = 2**63 - 1
# Fastest first: the types in which sums of integers below a bound are exact, in whatever order.
_EXACT_BELOW = ((np.float32, 2**24), (np.float64, 2**53), (np.int64, _LARGEST_LONG))


@dataclass(frozen=True)
class Tiling:
    """How the work is divided. No setting changes the result for integer vectors.

    Attributes:
        block_bytes: the queries that one task holds, with their lists. It bounds the broadcast.
        shard_bytes: the candidates that one task streams, if they are shuffled.
        tile_queries: the rows of one matrix product.
        tile_candidates: its columns.
        fan_in: how many lists of a query are merged at once.
    """

    block_bytes: int = 64 * _MEGABYTE
    shard_bytes: int = 128 * _MEGABYTE
    tile_queries: int = 512
    tile_candidates: int = 2048
    fan_in: int = 32

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("a merge takes at least two lists")


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tiling: Tiling = Tiling(),
    skip_own: bool = True,
) -> DataFrame:
    """For each query, the ``k`` candidates of another id with the highest inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``. Ties go to the smaller id. Scores are exact longs
    if both sides have integer vectors, and otherwise doubles. One beyond its type is an error.
    If the two sides are numbered independently, turn off ``skip_own``: an equal id means nothing.

    Rows without an id or a usable vector take no part. A repeated query row gets one list, while a
    repeated candidate is listed as often as it occurs. A query with fewer than ``k`` candidates
    gets them all, so an empty table on either side gives no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    number = (
        "long" if all(map(has_integer_vectors, (queries, candidates))) else "double"
    )

    def usable(rows: DataFrame) -> DataFrame:
        return rows.filter(isnotnull("vec_id") & is_usable()).select(
            col("vec_id").cast("long"), col(VECTOR).cast(f"array<{number}>")
        )

    asked, measured = materialize_measured(
        usable(queries).distinct().withColumn("query_hash", xxhash64(VECTOR)),
        count=count("*"),
        width=coalesce(F.max(F.size(VECTOR)), lit(0)),
    )
    search = _Search(k, measured["width"], number, tiling, skip_own)
    blocks = math.ceil(
        measured["count"] * 8 * (search.width + 2 * k) / tiling.block_bytes
    )
    if blocks <= 1:
        lists = search.with_broadcast(asked, usable(candidates))
    else:
        lists = search.with_shuffle(asked, usable(candidates), blocks)
    return (
        _merge_in_tree(lists, k, tiling.fan_in)
        .select("query_id", posexplode("best").alias("place", "hit"))
        .selectExpr("query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score")
    )


@dataclass(frozen=True)
class _Search:
    """Gives each query's ``best`` of every ``shard``, by rising ``loss``: the negated score."""

    k: int
    width: int
    number: str
    tiling: Tiling
    skip_own: bool

    @property
    def schema(self) -> str:
        hit = f"struct<loss: {self.number}, vec_id: long>"
        return f"query_id long, query_hash long, shard long, best array<{hit}>"

    def with_broadcast(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        block = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _TopLists(block.value, self).search(
                batches, TaskContext.get().partitionId()
            )

        return candidates.mapInArrow(search, self.schema)

    def with_shuffle(
        self, queries: DataFrame, candidates: DataFrame, blocks: int
    ) -> DataFrame:
        """A *cell* is one block with one shard. Its queries are sorted ahead of its candidates."""
        cores = queries.sparkSession.sparkContext.defaultParallelism
        size = candidates.count() * 8 * (self.width + 1)
        shards = math.ceil(max(size / self.tiling.shard_bytes, cores / blocks))

        def own(parts: int) -> Column:
            return pmod(xxhash64("vec_id", VECTOR), parts)

        def every(parts: int) -> Column:
            return explode(sequence(lit(0).cast("long"), lit(parts - 1)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, block_turn = None, None
            for turn, runs in groupby(
                _runs(batches, "turn"), lambda run: run["turn"][0].as_py()
            ):
                if turn % 2 == 0:
                    block = pa.Table.from_batches(runs)
                    block_turn = turn
                elif block_turn == turn - 1:
                    yield _TopLists(block, self).search(runs, turn // 2 % shards)

        cell = col("block") * shards + col("shard")
        asked = queries.withColumn("block", own(blocks)).withColumn(
            "shard", every(shards)
        )
        offered = candidates.withColumn("shard", own(shards)).withColumn(
            "block", every(blocks)
        )
        return (
            asked.withColumn("turn", 2 * cell)
            .unionByName(
                offered.withColumn("turn", 2 * cell + 1), allowMissingColumns=True
            )
            .repartitionById(blocks * shards, cell.cast("int"))
            .sortWithinPartitions("turn")
            .mapInArrow(search, self.schema)
        )


class _TopLists:
    """The best ``k`` candidates so far for each query of a block, in order."""

    def __init__(self, queries: pa.Table, search: _Search):
        self._queries, self._search = queries, search
        self._query_ids = queries["vec_id"].to_numpy()
        self._matrix = as_matrix(queries[VECTOR].combine_chunks(), search.width)
        # An empty place in a list has a score below all others.
        self._vacant = -_LARGEST_LONG if search.number == "long" else -np.inf
        self._scores = np.full((len(queries), search.k), self._vacant)
        self._ids = np.zeros((len(queries), search.k), np.int64)

    def search(
        self, candidates: Iterable[pa.RecordBatch], shard: int
    ) -> pa.RecordBatch:
        tiling = self._search.tiling
        step = self._search.tiling.tile_queries
        bands = [
            slice(first, first + step) for first in range(0, len(self._matrix), step)
        ]
        asked = [_Factor(self._matrix[rows]) for rows in bands]
        for batch in candidates:
            for first in range(0, len(batch), tiling.tile_candidates):
                columns = batch.slice(first, tiling.tile_candidates).sort_by("vec_id")
                ids = columns["vec_id"].to_numpy()
                vectors = columns[VECTOR]
                offered = _Factor(as_matrix(vectors, self._search.width))
                for rows, factor in zip(bands, asked):
                    self._take_in(rows, ids, factor.inner_products(offered))
        owners, places = np.nonzero(self._scores > self._vacant)
        hits = struct_array(
            loss=-self._scores[owners, places], vec_id=self._ids[owners, places]
        )
        return pa.record_batch(
            {
                "query_id": self._query_ids,
                "query_hash": self._queries["query_hash"].to_numpy(),
                "shard": np.full(len(self._query_ids), shard),
                "best": lists_by_owner(hits, owners, len(self._query_ids)),
            }
        )

    def _take_in(self, rows: slice, ids: np.ndarray, tile: np.ndarray) -> None:
        """Merge the scores of the candidates with the sorted ``ids`` into the lists of ``rows``."""
        if self._search.skip_own:
            own, after = (
                ids.searchsorted(self._query_ids[rows], end)
                for end in ("left", "right")
            )
            lowest = self._vacant if tile.dtype.kind == "i" else -np.inf
            tile[
                np.repeat(np.arange(len(tile)), after - own), ranges(own, after - own)
            ] = lowest

        # Most rows of a tile hold nothing that could enter a full list, and the others little.
        floors = self._scores[rows, -1].astype(tile.dtype)
        highest = tile.max(axis=1)
        # A crowd of copies ties in every tile, but only a smaller id can win a tie.
        wins_tie = (highest == floors) & (ids[0] < self._ids[rows, -1])
        rivals = np.flatnonzero((highest > floors) | wins_tie)
        k = self._search.k
        tile = tile[rivals]
        lists = rivals + rows.start
        owners, columns = _entrants(tile, floors[rivals], k)

        places = k + np.arange(len(owners)) - np.searchsorted(owners, owners)
        scores = np.hstack(
            [self._scores[lists], np.full((len(lists), k), self._vacant)]
        )
        found = np.hstack([self._ids[lists], np.zeros((len(lists), k), np.int64)])
        scores[owners, places], found[owners, places] = (
            tile[owners, columns],
            ids[columns],
        )
        order = np.lexsort((found, -scores))[:, :k]
        self._scores[lists] = np.take_along_axis(scores, order, axis=1)
        self._ids[lists] = np.take_along_axis(found, order, axis=1)


class _Factor:
    """One side of many matrix products. It is measured once, and converted once for each type."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._as_type = cache(partial(vectors.astype, copy=False))

    @cached_property
    def _longest(self) -> float:
        return np.linalg.norm(self._vectors, axis=1).max(initial=0)

    def inner_products(self, other: "_Factor") -> np.ndarray:
        """Integers are multiplied in the fastest type in which no sum is rounded or overflows.

        By the Cauchy-Schwarz inequality, no partial sum exceeds the product of two lengths.
        """
        if self._vectors.dtype.kind == "f":
            tile = self._vectors @ other._vectors.T
            if not np.isfinite(tile).all():
                raise OverflowError("an inner product is too large for a double")
            return tile
        bound = self._longest * other._longest * (1 + 1e-9)
        exact = next((kind for kind, limit in _EXACT_BELOW if bound < limit), object)
        tile = self._as_type(exact) @ other._as_type(exact).T
        return tile.astype(np.int64) if exact is object else tile


def _entrants(
    tile: np.ndarray, floors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The rows and columns of the scores that reach their row's floor, up to its ``k`` highest."""
    enters = tile >= floors[:, None]
    crowded = np.flatnonzero(enters.sum(axis=1, dtype=np.int32) > k)
    enters[crowded] = False
    enters[crowded[:, None], select_highest(tile[crowded], k)] = True
    return np.divmod(np.flatnonzero(enters), tile.shape[1])


def select_highest(tile: np.ndarray, k: int) -> np.ndarray:
    """The columns of each row's ``k`` highest scores, in linear time. Of ties, the first count."""
    k = min(k, tile.shape[1])
    cut = np.partition(tile, -k, axis=1)[:, -k, None]
    above, tied = tile > cut, tile == cut
    room = k - above.sum(axis=1, keepdims=True)
    chosen = above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= room))
    return (np.flatnonzero(chosen) % tile.shape[1]).reshape(-1, k)


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut wherever the value of ``column`` changes."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch[column].to_numpy(), prepend=-1)).tolist()
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def _merge_in_tree(lists: DataFrame, k: int, fan_in: int) -> DataFrame:
    """Each level merges ``fan_in`` neighbouring shards, so no group grows with the candidates."""
    lists, measured = materialize_measured(lists, last=coalesce(F.max("shard"), lit(0)))
    last_shard = measured["last"]
    while last_shard:
        lists = lists.groupBy(*_QUERY, expr(f"shard DIV {fan_in}").alias("shard")).agg(
            F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
        )
        last_shard //= fan_in
    return lists
