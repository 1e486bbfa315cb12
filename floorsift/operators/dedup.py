"""Deduplication and top-N selection by key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from floorsift.names import column_names


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, ranked from 1 in ``rank_col``.

    Null keys compare equal. Spark plans this as a ``WindowGroupLimit`` on both sides of the
    shuffle: each map task emits at most ``limit`` rows per key, however many it reads, so a hot
    key never overloads a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, as a deterministic ``dropDuplicates``."""
    (rank_col,) = column_names(["position"], reserved=df.columns)
    return top_n_per_key(df, keys, order_by, 1, rank_col).drop(rank_col)


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle or any state.

    This is the map-side step that streaming ``dropDuplicates`` lacks. Null keys compare equal.
    """
    (index_col,) = column_names(["position"], reserved=keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                index_col, [np.arange(len(batch))]
            )
            groups = indexed.group_by(list(keys), use_threads=False)
            yield batch.take(
                groups.aggregate([(index_col, "min")])[f"{index_col}_min"].to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema)
