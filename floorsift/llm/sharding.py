"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points on the ring. A key is assigned to the first point clockwise from its
hash. If that shard is full, the key continues clockwise to the first shard with spare capacity
(Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads", 2018).

All keys on an arc share the same probe sequence, so overflow is computed from the row count of each
arc, and each row looks up its shard by its position in ring order.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from floorsift.llm.corpus import unique_column_name
from floorsift.llm.groups import with_global_row_number, range_lookup

# Limit the ring size, since the ring and its row counts are collected and sent to the tasks.
MAX_RING_POINTS = 1 << 20
_RING_START = -(1 << 63)


@dataclass(frozen=True)
class Ring:
    """A hash ring of ``shards`` shards with ``virtual_nodes`` points each.

    A shard holds up to ``1 + slack`` times the average row count. With zero slack, shard sizes
    differ by at most one. With positive slack, fewer rows move when rows or shards are added.
    """

    shards: int
    virtual_nodes: int = 512
    slack: float = 0.0

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a slack of zero or more"
            )
        if self.shards * self.virtual_nodes > MAX_RING_POINTS:
            raise ValueError(
                f"a ring has at most {MAX_RING_POINTS} points; use fewer virtual nodes"
            )

    def points(self) -> list[tuple[int, int]]:
        """Return ``(hash, shard)`` for every virtual node, in clockwise order."""
        return sorted(
            (_RING_START + xxhash.xxh64_intdigest(f"{shard}/{node}".encode()), shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, num_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil(num_rows * (1 + self.slack) / self.shards)] * self.shards
        rows_per_shard, remainder = divmod(num_rows, self.shards)
        return [rows_per_shard + (shard < remainder) for shard in range(self.shards)]


def assign_shards(df: DataFrame, ring: Ring, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in that shard (contiguous from 0) and ``home_shard``.

    ``shard`` differs from ``home_shard`` only if the latter is full. A null key is hashed like any
    other. Rows with the same key are assigned individually, so even a hot key cannot push a shard
    over capacity; which of its rows overflow is arbitrary. The rows are materialized and shuffled,
    so drop wide columns that are not needed.
    """
    hash_col, position_col, range_col = (
        unique_column_name(df, name) for name in ("place", "position", "run")
    )
    points = ring.points()
    owners = [shard for _, shard in points]
    # Arc i ends at point i. One extra arc wraps around from the last point to the first.
    lookup_arc = range_lookup(
        start=[_RING_START, *(point + 1 for point, _ in points)],
        arc=range(len(points) + 1),
    )
    numbered = with_global_row_number(
        df.withColumn(hash_col, xxhash64(key)), [hash_col], position_col
    )
    arcs = numbered.select(lookup_arc(hash_col).arc.alias("arc"))
    rows_per_arc = dict(arcs.groupBy("arc").count().collect())
    ranges = _allocate_ring_ranges(
        rows_per_arc, owners, ring.capacities(sum(rows_per_arc.values()))
    )
    start, shard, slot, home_shard = np.reshape(ranges, (-1, 4)).T
    lookup_range = range_lookup(start=start, shard=shard, slot=slot, home=home_shard)
    matched_range = col(range_col)
    return (
        numbered.withColumn(range_col, lookup_range(position_col))
        .withColumns(
            {
                "shard": matched_range.shard.cast("int"),
                "slot": matched_range.slot + col(position_col) - matched_range.start,
                "home_shard": matched_range.home.cast("int"),
            }
        )
        .drop(hash_col, position_col, range_col)
    )


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write :func:`assign_shards` output to a new folder, partitioned by shard, sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _allocate_ring_ranges(
    rows_per_arc: Mapping[int, int], owners: list[int], capacities: list[int]
) -> list[tuple[int, int, int, int]]:
    """Assign ranges of ring positions to shards, as ``(start, shard, first slot, home shard)``.

    Rows that fit in their home shard are assigned before any overflow, to minimize moved rows.
    """
    loads = [0] * len(capacities)
    ranges = []

    def fill_shard(point: int, home_shard: int, start: int, end: int) -> int:
        shard = owners[point % len(owners)]
        num_assigned = min(end - start, capacities[shard] - loads[shard])
        if num_assigned:
            ranges.append((start, shard, loads[shard], home_shard))
            loads[shard] += num_assigned
        return start + num_assigned

    overflow, end = [], 0
    for arc, count in sorted(rows_per_arc.items()):
        home_shard, start, end = owners[arc % len(owners)], end, end + count
        overflow.append((arc, home_shard, fill_shard(arc, home_shard, start, end), end))
    for point, home_shard, start, end in overflow:
        while start < end:
            point += 1
            start = fill_shard(point, home_shard, start, end)
    return sorted(ranges)
