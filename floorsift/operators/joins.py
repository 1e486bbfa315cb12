"""Joins that handle data skew, where one key accounts for a large share of the rows.

All return the same result as a plain inner, left, semi or anti join. The join keys must have the
same types on both sides.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from floorsift.workspace import materialize

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
# A key with more rows than this is hot. Its salt buckets are smaller, so they distribute evenly.
HOT_KEY_ROWS = 50_000
SALTS_PER_HOT_KEY_ROWS = 8
# Many-to-many joins multiply rows, so they use a much lower hot key threshold.
PAIRING_HOT_KEY_ROWS = 256
# Up to this many hot keys are broadcast. A longer list is materialized and joined normally.
SMALL_HOT_KEY_COUNT = 10_000
# Keys are counted on a sample sized so that a hot key still appears this many times.
_SAMPLES_PER_HOT_KEY = 500


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys``: null matches null, as it does in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (equal_null(key, right_key) for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    nulls_equal: bool = False,
) -> DataFrame:
    """Join ``rows`` with a lookup ``table`` that is cheap to scan and usually small.

    If the table's uncompressed size is small enough it is broadcast, which avoids shuffling
    ``rows``. Otherwise this falls back to :func:`skew_join`.
    """
    table_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if table_bytes <= MAX_BROADCAST_BYTES:
        return _join_on_keys(rows, broadcast(table), keys, how, nulls_equal)
    return skew_join(
        rows, table, keys, spread_by=spread_by, how=how, nulls_equal=nulls_equal
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    nulls_equal: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` with ``table``, salting the hot keys of ``rows`` to spread them across tasks.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate, which is
    the usual case here, so hot keys are detected first. Their rows are salted with a hash of
    ``spread_by``, and the matching rows in ``table`` are replicated for each salt. All other keys
    join as usual. Hot key detection only affects performance, never the result. To detect them on
    a cheaper DataFrame with the same keys, pass it as ``keys_like``.
    """
    hot_keys = _find_hot_keys(rows if keys_like is None else keys_like, keys, hot_rows)
    if hot_keys is None:
        return _join_on_keys(rows, table, keys, how, nulls_equal)
    row_salt = pmod(xxhash64(*spread_by), col("_slices"))
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    salted_df = _add_salt(rows, keys, hot_keys, row_salt)
    # Force a sort-merge join: the optimizer's size estimate ignores replication and could broadcast.
    replicated_df = _add_salt(table, keys, hot_keys, all_salts).hint("merge")
    return _join_on_keys(
        salted_df, replicated_df, [*keys, "_slice"], how, nulls_equal
    ).drop("_slice")


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_equal: bool
) -> DataFrame:
    if nulls_equal:
        return join_nulls_equal(left, right, keys, how)
    return left.join(right, list(keys), how)


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_rows: int
) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if there are no hot keys."""
    sample_threshold = min(_SAMPLES_PER_HOT_KEY, hot_rows)
    num_salts = floor(SALTS_PER_HOT_KEY_ROWS * col("count") / sample_threshold)
    hot_keys = (
        rows.sample(sample_threshold / hot_rows, seed=0)
        .groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(col("count") > sample_threshold)
        .select("_key_hash", num_salts.alias("_slices"))
    )
    top_keys = (
        hot_keys.orderBy(desc("_slices")).limit(SMALL_HOT_KEY_COUNT + 1).toArrow()
    )
    if top_keys.num_rows > SMALL_HOT_KEY_COUNT:
        return materialize(hot_keys)
    return (
        broadcast(rows.sparkSession.createDataFrame(top_keys))
        if top_keys.num_rows
        else None
    )


def _add_salt(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt: Column
) -> DataFrame:
    return (
        rows.withColumn("_key_hash", xxhash64(*keys))
        .join(hot_keys, "_key_hash", "left")
        .withColumn("_slices", coalesce("_slices", lit(1)))
        .withColumn("_slice", salt)
        .drop("_key_hash", "_slices")
    )
