"""Pass a table's files to Spark's reader in batches, so the driver never holds the full file list.

Years of appends can leave a table with millions of small files. The executors list them, read
their footers and group them. The driver holds the paths of only a few batches at a time.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    isnull,
    pmod,
    when,
    xxhash64,
)

from floorsift.operators.joins import lookup_join
from floorsift.sources.inventory import read_inventory
from floorsift.storage import join, escape_globs
from floorsift.workspace import materialize_with_metrics

FILES_PER_BATCH = 10_000

# Paths that Spark's readers ignore, such as markers, checksums and in-progress copies.
_NON_DATA_FILE_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*+(?:/|\z))|\._COPYING_(?:/|\z)"


def list_table_files(spark: SparkSession, location: str) -> DataFrame:
    """Return a materialized inventory of the data files of the table at ``location``.

    Raises:
        ValueError: if a file is not readable Parquet. Rewriting without it would lose its rows.
    """
    files_df, metrics = materialize_with_metrics(
        read_inventory(spark, "", location).filter(
            ~col("object_key").rlike(_NON_DATA_FILE_PATTERN)
        ),
        broken=F.min(when(isnull("footer_columns"), col("object_key"))),
    )
    if metrics["broken"] is not None:
        raise ValueError(f"{metrics['broken']} in {location} is not readable Parquet")
    return files_df


def iter_file_batches(
    files_df: DataFrame,
    group_cols: Sequence[str],
    files_per_batch: int = FILES_PER_BATCH,
) -> Iterator[list[Row]]:
    """Yield each file of an inventory exactly once, in batches of up to about ``files_per_batch``.

    A batch is a list of *bundles*: rows with the ``group_cols`` values, the ``keys`` of files that
    share them, and their total ``row_count``. Only a group too large for one batch is split into
    several bundles.
    """
    num_batches = math.ceil(files_df.count() / files_per_batch)
    if not num_batches:
        return
    bundle_counts_df = files_df.groupBy(*group_cols).agg(
        ceil(count("*") / files_per_batch).alias("bundles")
    )
    bundles_df = (
        lookup_join(files_df, bundle_counts_df, group_cols, spread_by=["object_key"])
        .withColumn("bundle", pmod(xxhash64("object_key"), col("bundles")))
        .repartition(num_batches, *group_cols, "bundle")
        .groupBy(*group_cols, "bundle")
        .agg(
            collect_list("object_key").alias("keys"),
            F.sum("row_count").alias("row_count"),
        )
    )
    batch, file_count = [], 0
    for bundle in bundles_df.toLocalIterator():
        if batch and file_count + len(bundle.keys) > files_per_batch:
            yield batch
            batch, file_count = [], 0
        batch.append(bundle)
        file_count += len(bundle.keys)
    yield batch


def reader_paths(location: str, bundles: Sequence[Row]) -> list[str]:
    """Return the full paths of the files in ``bundles``, glob-escaped for Spark's readers."""
    return [
        escape_globs(join(location, key)) for bundle in bundles for key in bundle.keys
    ]
