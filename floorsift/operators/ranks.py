"""Exact order statistics of 32-bit floats, for groups too large to sort in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, log2, when

from floorsift.operators.joins import join_nulls_equal
from floorsift.workspace import materialize

_BINS_PER_DOUBLING = 128
_MIN_FLOAT_EXPONENT = -150


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each value per group and materialize the result as ``(*keys, value, rows)``."""
    return materialize(
        df.groupBy(*keys, col(value_col).alias("value")).agg(count("*").alias("rows"))
    )


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return the finite values at the given 1-based ranks for each group of :func:`value_counts`.

    ``ranks`` maps output column names to expressions over ``group_rows``, the group size.
    The first pass uses a log-scale histogram to locate each rank's bin, and the second scans only
    those bins. Floats allow fewer than 100,000 bins, and equally few distinct values per bin, so
    both window partitions are bounded regardless of group size.
    """
    counts = counts.withColumn("bin", _bin_index(col("value")))
    group_window = Window.partitionBy(*keys)
    histogram = (
        counts.groupBy(*keys, "bin")
        .agg(F.sum("rows").alias("bin_rows"))
        .withColumns(
            {
                "group_rows": F.sum("bin_rows").over(group_window),
                "rows_below": F.sum("bin_rows").over(group_window.orderBy("bin"))
                - col("bin_rows"),
            }
        )
    )
    contains_rank = reduce(
        or_,
        (
            (rank - col("rows_below")).between(1, col("bin_rows"))
            for rank in ranks.values()
        ),
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    return (
        join_nulls_equal(counts, histogram.filter(contains_rank), [*keys, "bin"])
        .withColumn("last_rank", col("rows_below") + F.sum("rows").over(bin_window))
        .groupBy(*keys, "group_rows")
        .agg(
            *(
                F.min(when(col("last_rank") >= rank, col("value"))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def _bin_index(value: Column) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in ``value``."""
    magnitude = ceil((log2(F.abs(value)) - _MIN_FLOAT_EXPONENT) * _BINS_PER_DOUBLING)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
