"""Compact the small files of a Parquet table into fewer, larger files without changing any rows.

Planning uses only the Parquet footers. Only folders with more files than their row count requires
are read, with many folders batched into one Spark job. Each output file is written by its own task.
"""

import logging
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    every,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    sha1,
    substring_index,
    url_decode,
    when,
)

from floorsift.sinks.parquet import (
    recover_pending_replacements,
    mark_complete,
    staged_replacement,
)
from floorsift.sinks.sizing import DEFAULT_SIZING, FileSizing
from floorsift.sources.batches import (
    FILES_PER_BATCH,
    iter_file_batches,
    reader_paths,
    list_table_files,
)
from floorsift.storage import Storage, join, escape_globs
from floorsift.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# Temporary columns added alongside the table's own columns during a rewrite.
_SOURCE = "_source_folder"
_POSITION = "_row_position"
_SLOT = "folder_slot_"
_FIRST, _FILES = "_first_file", "_planned_files"
_PARTITION_PATH_PATTERN = r"\A(?:[^/=]++=[^/]*+/)*+\z"


def compact_folder(
    spark: SparkSession,
    path: str,
    sizing: FileSizing = DEFAULT_SIZING,
    batch_files: int = FILES_PER_BATCH,
) -> bool:
    """Compact a Parquet folder, or each of its partitions. Return whether anything was compacted.

    Partitions that are already compact keep their files, and all folder names are preserved exactly.
    New files are fully written and their row count verified before they replace the old ones, so an
    interrupted run loses no rows and a rerun resumes it. Concurrent writers are not supported.

    Raises:
        ValueError: if a file is not readable Parquet, or the files are not all at the same depth in
            ``name=value`` partition folders. Raised before anything is modified.
    """
    if batch_files < 2:
        raise ValueError("a batch must have room for two files")
    recover_pending_replacements(spark, path)
    was_compacted, is_done = False, False
    while not is_done:
        folder = regexp_extract("object_key", r"(?s)\A.*/", 0)
        files = list_table_files(spark, path).withColumns(
            {"folder": folder, "slot": sha1(folder)}
        )
        fragmented_df, metrics = _find_fragmented_folders(files, path, sizing)
        if not metrics["folders"]:
            break
        with staged_replacement(spark, path, metrics["depth"]) as staging_path:
            small_files_df, slots_path = (
                files.join(fragmented_df, "folder", "semi"),
                f"{staging_path}-by-slot",
            )
            for batch in iter_file_batches(
                small_files_df, ["folder", "slot"], batch_files
            ):
                _compact_batch(spark, path, batch, slots_path, sizing)
            _verify_and_rename(
                fragmented_df, metrics["row_count"], slots_path, staging_path
            )
        log.info(
            "Compacted %d files in %d folders of %s",
            metrics["files"],
            metrics["folders"],
            path,
        )
        # Each batch writes at least one file per folder, so a multi-batch folder may need another pass.
        was_compacted = True
        is_done = metrics["most_files"] <= batch_files
    return was_compacted


def _find_fragmented_folders(
    files: DataFrame, path: str, sizing: FileSizing
) -> tuple[DataFrame, dict]:
    """Return the folders that have too many files, along with summary metrics."""
    is_fragmented = col("files") > sizing.files_column(col("rows"))
    depth = regexp_count("folder", lit("/"))
    is_partition = col("folder").rlike(_PARTITION_PATH_PATTERN)
    folders_df, metrics = materialize_with_metrics(
        files.groupBy("folder", "slot").agg(
            count("*").alias("files"), F.sum("row_count").alias("rows")
        ),
        depth=F.max(depth),
        is_irregular=(F.min(depth) < F.max(depth)) | ~every(is_partition),
        folders=count_if(is_fragmented),
        files=F.sum(when(is_fragmented, col("files"))),
        most_files=F.max(when(is_fragmented, col("files"))),
        row_count=F.sum(when(is_fragmented, col("rows"))),
    )
    if metrics["is_irregular"]:
        raise ValueError(
            f"{path} has subfolders that are not its partitions; compact each instead"
        )
    return folders_df.filter(is_fragmented).select("folder", "slot"), metrics


def _compact_batch(
    spark: SparkSession,
    path: str,
    batch: Sequence[Row],
    slots_path: str,
    sizing: FileSizing,
) -> None:
    """Append a batch's rows to ``slots_path``, partitioned by slot (a hash of the folder name).

    Partition values are never parsed, because Spark might format them differently on write.
    """
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    df = reader.parquet(*reader_paths(path, batch))
    row_counts = dict.fromkeys(
        ((file_group.folder, file_group.slot) for file_group in batch), 0
    )
    for file_group in batch:
        row_counts[file_group.folder, file_group.slot] += file_group.row_count
    target_file_counts = list(map(sizing.files, row_counts.values()))
    storage = Storage(spark)
    folder_lookup = {
        _SOURCE: [folder.removesuffix("/") for folder, _ in row_counts],
        _SLOT: [slot for _, slot in row_counts],
        _FIRST: list(accumulate(target_file_counts, initial=0))[:-1],
        _FILES: target_file_counts,
    }
    depth = batch[0].folder.count("/")
    relative_path = substring_index("_metadata.file_path", "/", -depth - 1)
    encoded_folder = substring_index(relative_path, "/", depth)
    # The row index distributes even identical rows evenly, and is deterministic across task retries.
    source_columns = {
        _SOURCE: url_decode(replace(encoded_folder, lit("+"), lit("%2B"))),
        _POSITION: F.hash("_metadata.file_path") + col("_metadata.row_index"),
    }
    partition_id = (col(_FIRST) + pmod(_POSITION, _FILES)).cast("int")
    (
        df.withColumns(source_columns)
        # Safe to broadcast: the lookup table has at most one row per file in the batch.
        .join(broadcast(spark.createDataFrame(pa.table(folder_lookup))), _SOURCE)
        .withColumn(_FIRST, partition_id)
        .drop(_SOURCE, _POSITION, _FILES)
        .repartitionById(sum(target_file_counts), col(_FIRST))
        .drop(_FIRST)
        .write.parquet(slots_path, "append", _SLOT, compression="snappy")
    )
    for (_, slot), row_count in row_counts.items():
        # Write one empty file for a folder with no rows, to preserve its schema.
        if not row_count and not storage.exists(
            empty_slot_path := join(slots_path, f"{_SLOT}={slot}")
        ):
            df.limit(0).write.parquet(empty_slot_path, compression="snappy")


def _verify_and_rename(
    fragmented_df: DataFrame, row_count: int, slots_path: str, staging_path: str
) -> None:
    """Verify the footer row count, then move each slot to its folder name under ``staging_path``."""
    spark = fragmented_df.sparkSession
    storage = Storage(spark)
    reader = spark.read.option("recursiveFileLookup", True)
    if (written_count := reader.parquet(escape_globs(slots_path)).count()) != row_count:
        raise RuntimeError(
            f"{row_count} rows were to be rewritten, but {slots_path} has {written_count}"
        )
    for folder, slot in fragmented_df.toLocalIterator():
        storage.move(join(slots_path, f"{_SLOT}={slot}"), join(staging_path, folder))
    mark_complete(spark, staging_path)
