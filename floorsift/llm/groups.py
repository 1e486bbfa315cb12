"""Grouped processing and global row numbering with a bounded amount of data per task."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from floorsift.llm.words import lengths_to_offsets, to_struct_array
from floorsift.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
ROW_BITS = 33
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each query's shuffle files as soon as it finishes.

    Otherwise they remain until garbage collection and accumulate on disk across steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def num_salt_buckets(row_count: Column, rows_per_bucket: int) -> Column:
    """Return the smallest power-of-two bucket count giving at most ``rows_per_bucket`` rows each."""
    return F.pow(2, greatest(ceil(log2(row_count / rows_per_bucket)), lit(0))).cast(
        "int"
    )


def salt_large_groups(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Add ``slices``, the group's number of salt buckets, and ``slice``, the row's bucket.

    Groups of up to ``rows_per_bucket`` rows get one bucket. Larger groups are split by a hash of
    ``spread_by``. Their keys are materialized, so Spark broadcasts them only if actually small.
    """
    large_groups = materialize(
        df.groupBy(*keys)
        .count()
        .filter(col("count") > rows_per_bucket)
        .select(*keys, num_salt_buckets(col("count"), rows_per_bucket).alias("slices"))
    )
    return (
        df.join(large_groups, list(keys), "left")
        .withColumn("slices", coalesce("slices", lit(1)))
        .withColumn("slice", pmod(xxhash64(*spread_by), col("slices")).cast("int"))
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete groups, each sorted by ``order``.

    Group ``g`` spans rows ``offsets[g]`` to ``offsets[g + 1]``. Unlike ``applyInArrow``, this
    handles thousands of small groups in one call. The keys must be numeric and non-null, and the
    caller must bound the group size.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_columns = [batch[key].to_numpy() for key in keys]
        key_changed = np.logical_or.reduce(
            [column[1:] != column[:-1] for column in key_columns]
        )
        return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = get_group_offsets(batch)[:-1]
            pending = [batch[offsets[-1] :]]
            if len(offsets) > 1:
                yield func(batch[: offsets[-1]], offsets)
        for batch in pending:
            yield func(batch, get_group_offsets(batch))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Materialize ``df`` and add ``output_col``, a consecutive 0-based row number in ``order``.

    The sort is range-partitioned, and tied rows can span partitions. Only partition sizes are
    collected. Row numbers come from materialized tables, so they are stable across task retries.
    """
    sorted_df = materialize(
        materialize(df)
        .withColumn(output_col, monotonically_increasing_id())
        .repartitionByRange(*order, output_col)
        .sortWithinPartitions(*order, output_col)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=-1) + 1)]
    )
    # Use an array literal: a Python UDF would need an extra worker process per downstream task.
    partition_offsets = expr(
        "array({})".format(", ".join(f"{offset}L" for offset in offsets))
    )
    return sorted_df.withColumn(
        output_col,
        partition_offsets[partition_id]
        + col(output_col).bitwiseAND((1 << ROW_BITS) - 1),
    )


def range_lookup(**table: Sequence[int]) -> Callable[[Column | str], Column]:
    """Build a UDF that maps a value to the last row of ``table`` with ``start <= value``.

    The table must have integer columns and be sorted by ``start``. It is serialized with each task.
    """
    columns = {name: np.asarray(values, np.int64) for name, values in table.items()}

    def look_up(values: pa.Array) -> pa.Array:
        row_indices = np.searchsorted(columns["start"], values.to_numpy(), "right") - 1
        return to_struct_array(
            **{name: column[row_indices] for name, column in columns.items()}
        )

    return arrow_udf(look_up, ", ".join(f"{name} long" for name in columns))
