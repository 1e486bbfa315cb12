"""Write, append to and replace Parquet folders.

Spark's ``overwrite`` mode deletes a folder before writing, so a job that fails in between loses
data. Here a replacement is fully written to a staging folder and then swapped in by renaming.
The previous contents stay under ``_replaced/``, which Spark's readers ignore, until the storage
retention policy expires them.

Renaming is cheap on HDFS and local disks. For registered tables on an object store, see
:mod:`floorsift.catalog.releases`, which does not move files.
"""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from floorsift.names import quoted
from floorsift.sinks.long_values import (
    get_storage_schema,
    restore_partition_values,
    shorten_partition_values,
)
from floorsift.storage import Storage, join, escape_globs
from floorsift.workspace import unique_name

_PENDING_PREFIX = "pending-"
# Spark's _SUCCESS marker can be disabled, so completed folders get this marker.
_COMPLETE = "_COMPLETE"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a folder with an explicit schema, so that partition values such as ``007`` stay strings.

    Pass ``partition_by`` to restore partition values that were shortened on write.
    """
    reader = spark.read.schema(get_storage_schema(schema, partition_by))
    return restore_partition_values(reader.parquet(escape_globs(path)), partition_by)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write Snappy Parquet. By default, fail if the folder already exists.

    All rows are written in one Spark job with one commit, including those whose partition value is
    too long for a folder name (see :mod:`floorsift.sinks.long_values`).
    """
    if partition_by:
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        partition_cols = (col(quoted(name)) for name in partition_by)
        rows = shorten_partition_values(rows, partition_by).hint(
            "rebalance", *partition_cols
        )
    rows.write.parquet(path, mode, list(partition_by), compression="snappy")
    mark_complete(rows.sparkSession, path)


def mark_complete(spark: SparkSession, path: str) -> None:
    Storage(spark).touch(join(path, _COMPLETE))


def append_to_folder(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append ``rows`` to the folder as new files."""
    recover_pending_replacements(rows.sparkSession, path)
    write_parquet(rows, path, partition_by, "append")


def replace_folder(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Replace the folder's contents with ``rows``, which may be read from that same folder."""
    recover_pending_replacements(rows.sparkSession, path)
    if Storage(rows.sparkSession).exists(path):
        _stage_and_swap(rows, path, partition_by, depth=0)
    else:
        write_parquet(rows, path, partition_by)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``rows``, like a dynamic partition overwrite."""
    recover_pending_replacements(rows.sparkSession, path)
    _stage_and_swap(rows, path, partition_by, depth=len(partition_by))


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the folder's contents with ``rows`` and read them back."""
    replace_folder(rows, path, partition_by)
    stored_df = read_parquet(rows.sparkSession, path, rows.schema, partition_by)
    return stored_df.select(*map(quoted, rows.columns))


@contextmanager
def staged_replacement(spark: SparkSession, path: str, depth: int = 0) -> Iterator[str]:
    """Yield a staging path for any number of writes, and swap it in if the block succeeds.

    With a nonzero ``depth``, only the partitions staged at that depth replace those in ``path``.
    """
    storage = Storage(spark)
    swap_path = join(
        _get_history_path(path), unique_name(f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
    )
    yield join(swap_path, "new")
    storage.make_folder(join(swap_path, f"{_PENDING_PREFIX}{depth}"))
    _swap(storage, swap_path, path, depth)


def recover_pending_replacements(spark: SparkSession, path: str) -> None:
    """Finish an interrupted swap. Call this before reading a folder in order to rewrite it."""
    storage = Storage(spark)
    for attempt in storage.folders(_get_history_path(path))[-1:]:
        swap_path = join(_get_history_path(path), attempt)
        for marker in storage.folders(swap_path):
            if marker.startswith(_PENDING_PREFIX):
                _swap(
                    storage,
                    swap_path,
                    path,
                    depth=int(marker.removeprefix(_PENDING_PREFIX)),
                )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a completion marker from this module or another Spark job."""
    storage = Storage(spark)
    return storage.exists(join(path, _COMPLETE)) or storage.exists(
        join(path, "_SUCCESS")
    )


def list_partition_folders(storage: Storage, path: str, depth: int) -> list[str]:
    """List the partition folders ``depth`` levels below ``path``, as relative paths."""
    folders = [""] if storage.exists(path) else []
    for _ in range(depth):
        folders = [
            posixpath.join(folder, child)
            for folder in folders
            for child in storage.folders(join(path, folder))
            if "=" in child
        ]
    return folders


def _get_history_path(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "_replaced", name)


def _stage_and_swap(
    rows: DataFrame, path: str, partition_by: Sequence[str], depth: int
) -> None:
    with staged_replacement(rows.sparkSession, path, depth) as staging_path:
        write_parquet(rows, staging_path, partition_by)


def _swap(storage: Storage, swap_path: str, path: str, depth: int) -> None:
    """Move the remaining staged folders at ``depth`` into ``path``, archiving those they replace."""
    staging_path = join(swap_path, "new")
    for folder in list_partition_folders(storage, staging_path, depth):
        if storage.exists(join(path, folder)):
            storage.move(join(path, folder), join(swap_path, "old", folder))
        storage.move(join(staging_path, folder), join(path, folder))
    storage.move(join(swap_path, f"{_PENDING_PREFIX}{depth}"), join(swap_path, "done"))
