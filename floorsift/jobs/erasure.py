"""Erase properties from Parquet stores, rewriting only the files that contain them.

floorsift never deletes user-supplied files, so an erasure has three steps:

1. :meth:`Erasure.prepare` writes a hidden replacement next to each affected file, and lists the
   affected files.
2. The store's owner deletes the listed files.
3. :meth:`Erasure.finish` commits the replacement of every deleted file.

Each retained row always has exactly one live copy: in the original file or, once that is deleted,
in its replacement. If interrupted at any point, restart from step 1. Some rows are not visible to
readers between steps 2 and 3.
"""

import hashlib
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    isnull,
    lit,
    regexp_replace,
    to_date,
    when,
)

from floorsift.functions.text import is_real_uprn
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.sinks.parquet import read_parquet, write_parquet
from floorsift.sources.listing import list_objects, spread
from floorsift.sources.tables import read_table
from floorsift.storage import Storage, join
from floorsift.workspace import materialize, new_output_path

_PARQUET_MAGIC = b"PAR1"
_REPLACEMENT_FILE_PATTERN = r"\A(.*/|)\.([^/]+)\.replacement\z"


@dataclass(frozen=True)
class Erasure:
    """Erases rows from the Parquet files under ``store``, whose schemas need only share ``uprn``.

    This includes folders that readers ignore: replaced outputs, earlier releases, and leftovers of
    interrupted writes. These are siblings of the datasets, so set ``store`` to their common parent.
    """

    spark: SparkSession
    store: str

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        """Stage replacements and return the ``object_key`` of each file that must be deleted.

        A file is listed if it contains a requested ``uprn``. IDs are matched as exact strings; null
        and placeholder IDs never match. Erased rows are never copied, and a file that would be left
        empty gets no replacement. Incomplete files from interrupted writes cannot be scanned, so
        they are listed as well. Any other unreadable file fails the erasure.
        """
        self.finish()
        file_ids_df = _read_ids_by_file(self.spark, self.store)
        # A null ID marks an incomplete file, so add a null request to match it in the join.
        requested_ids_df = (
            _valid_uprns(requests_df)
            .union(self.spark.sql("SELECT string(NULL)"))
            .toDF("wanted")
        )
        affected_files_df = (
            file_ids_df.filter(is_real_uprn("uprn") | isnull("uprn"))
            .join(materialize(requested_ids_df), equal_null("uprn", "wanted"), "semi")
            .groupBy("object_key")
            .agg(collect_set("uprn").alias("uprns"))
        )
        return _for_each_file(affected_files_df, self.store, _write_replacement)

    def finish(self) -> None:
        """Commit the replacement of each deleted file, making it visible to readers."""
        keys_df = list_objects(self.spark, self.store).select("object_key")
        original_keys_df = keys_df.filter(
            col("object_key").rlike(_REPLACEMENT_FILE_PATTERN)
        ).select(
            regexp_replace("object_key", _REPLACEMENT_FILE_PATTERN, "$1$2").alias(
                "object_key"
            )
        )
        _for_each_file(
            original_keys_df.join(keys_df, "object_key", "anti"),
            self.store,
            _commit_replacement,
        )


def filter_requested_rows(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose ``uprn`` is valid and has an erasure request."""
    return (
        df.filter(is_real_uprn("uprn"))
        .distinct()
        .join(_valid_uprns(requests_df), "uprn", "semi")
    )


def erase_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published homes and delivered records partitioned by day, then erase requested IDs.

    Returns a report per store, dataset and day: the row counts before and after, the number of IDs
    erased, and whether the partition was ``kept``, ``rewritten`` or ``emptied``. The stores are
    always newly created, so this run owns their files.
    """
    requests_df = read_table(spark, data_dir, "erasure_requests")
    published_report, history_report = (
        _store_and_erase(
            name,
            df.withColumn("stored_day", to_date(time_column)),
            partition_columns,
            requests_df,
        )
        for name, df, time_column, partition_columns in (
            (
                "published",
                read_table(spark, data_dir, "published_homes"),
                "written_at",
                [DATASET_COLUMN],
            ),
            (
                "history",
                read_table(spark, data_dir, "property_rows"),
                "delivered_at",
                [],
            ),
        )
    )
    action = (
        when(col("erased_uprns") == 0, "kept")
        .when(col("rows_after") == 0, "emptied")
        .otherwise("rewritten")
    )
    return published_report.unionByName(
        history_report, allowMissingColumns=True
    ).withColumn("action", action)


def _store_and_erase(
    name: str, df: DataFrame, partition_columns: list[str], requests_df: DataFrame
) -> DataFrame:
    spark = df.sparkSession
    partition_keys = [*partition_columns, "stored_day"]
    store = new_output_path(spark, name)
    write_parquet(df, store, partition_keys)

    def count_by_partition(input_df: DataFrame, count_column: str) -> DataFrame:
        return input_df.groupBy(*partition_keys).agg(count("*").alias(count_column))

    stored_df = read_parquet(spark, store, df.schema, partition_keys).select(
        *partition_keys, "uprn"
    )
    counts_before_df = materialize(
        count_by_partition(stored_df, "rows_before").unionByName(
            count_by_partition(
                filter_requested_rows(stored_df, requests_df), "erased_uprns"
            ),
            allowMissingColumns=True,
        )
    )
    erasure = Erasure(spark, store)
    _for_each_file(erasure.prepare(requests_df), store, _delete_scratch_file)
    erasure.finish()
    counts_after_df = count_by_partition(
        read_parquet(spark, store, df.schema, partition_keys), "rows_after"
    )
    count_columns = ("rows_before", "rows_after", "erased_uprns")
    return (
        counts_before_df.unionByName(counts_after_df, allowMissingColumns=True)
        .groupBy(lit(name).alias("store"), *partition_keys)
        .agg(
            *(coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns)
        )
    )


def _valid_uprns(requests_df: DataFrame) -> DataFrame:
    return requests_df.filter(is_real_uprn("uprn")).select("uprn").distinct()


def _read_ids_by_file(spark: SparkSession, store: str) -> DataFrame:
    """Return ``object_key`` and ``uprn`` pairs for all Parquet files, including hidden ones."""
    folder = Storage(spark).for_tasks(store)

    def read_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = folder.open()
        for batch in batches:
            for key in batch["object_key"].to_pylist():
                for ids in _iter_file_ids(file_system, root, key):
                    yield pa.record_batch(
                        {"object_key": pa.repeat(key, len(ids)), "uprn": ids}
                    )

    # Skip pending replacements: they are rewritten whenever their original file is affected.
    is_pending = col("object_key").rlike(r"(?:\A|/)\.[^/]+\.(?:replacement|partial)\z")
    files_df = list_objects(spark, store).filter(~is_pending & (col("size_bytes") > 0))
    return spread(files_df.select("object_key")).mapInArrow(
        read_ids, "object_key string, uprn string"
    )


def _iter_file_ids(file_system: FileSystem, root: str, key: str) -> Iterator[pa.Array]:
    """Yield a file's IDs in batches: nothing if it is not Parquet, one null if it is incomplete."""
    with file_system.open_input_file(join(root, key)) as file:
        if file.read_at(len(_PARQUET_MAGIC), 0) != _PARQUET_MAGIC:
            return
        try:
            source = pq.ParquetFile(file)
        except pa.ArrowInvalid as error:
            if "_temporary" not in key.split("/"):
                raise ValueError(f"{key} cannot be searched: {error}") from error
            yield pa.nulls(1, pa.string())
            return
        if "uprn" in source.schema_arrow.names:
            for batch in source.iter_batches(columns=["uprn"]):
                yield batch["uprn"].drop_null().unique().cast(pa.string())


def _for_each_file(
    files_df: DataFrame, store: str, action: Callable[..., None]
) -> DataFrame:
    """Call ``action(file_system, path, **other_columns)`` on executors. It must be idempotent."""
    spark = files_df.sparkSession
    folder = Storage(spark).for_tasks(store)

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = folder.open()
        for batch in batches:
            for row_index in range(len(batch)):
                (record,) = batch.slice(row_index, 1).to_pylist()
                action(file_system, join(root, record.pop("object_key")), **record)
            yield batch.select(["object_key"])

    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "object_key"
    )
    return materialize(repartitioned_df.mapInArrow(apply_action, "object_key string"))


def _hidden(path: str, suffix: str = "replacement") -> str:
    folder, name = posixpath.split(path)
    return f"{folder}/.{name}.{suffix}"


def _write_replacement(file_system: FileSystem, path: str, uprns: list[str]) -> None:
    """Copy the retained rows in batches to a temporary file, and rename it only once complete."""
    if not uprns:
        return
    erased_ids = pa.array(uprns, pa.string())

    def keep_mask(ids: pa.Array) -> pa.Array:
        return pc.invert(pc.is_in(ids, erased_ids))

    with pq.ParquetFile(
        path, filesystem=file_system, coerce_int96_timestamp_unit="us"
    ) as source:
        id_batches = (batch["uprn"] for batch in source.iter_batches(columns=["uprn"]))
        # Always overwrite copies from an interrupted run: they may contain rows that must now be erased.
        stale_copies = file_system.get_file_info(
            [_hidden(path), _hidden(path, "partial")]
        )
        if not any(info.is_file for info in stale_copies) and not any(
            keep_mask(ids).true_count for ids in id_batches
        ):
            return
        partial_path = _hidden(path, "partial")
        uses_int96 = any(column.physical_type == "INT96" for column in source.schema)
        with pq.ParquetWriter(
            partial_path,
            source.schema_arrow,
            file_system,
            use_deprecated_int96_timestamps=uses_int96,
        ) as writer:
            for batch in source.iter_batches():
                writer.write_batch(batch.filter(keep_mask(batch["uprn"])))
    file_system.move(partial_path, _hidden(path))


def _commit_replacement(file_system: FileSystem, path: str) -> None:
    """Commit a replacement under a new name, as readers may have cached the old size or checksum."""
    folder, name = posixpath.split(path)
    if file_system.get_file_info(_hidden(path)).is_file:
        digest = hashlib.sha256(name.encode()).hexdigest()[:32]
        file_system.move(_hidden(path), f"{folder}/part-{digest}.snappy.parquet")


def _delete_scratch_file(file_system: FileSystem, path: str) -> None:
    """Delete a file if it exists. Use only on stores just written by :func:`erase_properties`."""
    if file_system.get_file_info(path).is_file:
        file_system.delete_file(path)
