"""List a bucket and fetch its objects on the executors.

Spark's file index skips empty files and names that start with ``_`` or ``.``, and it is held on
the driver. Senders use such names, so this module lists objects independently of that index.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, xxhash64

from floorsift.operators.cleaning import union_all
from floorsift.operators.joins import join_nulls_equal
from floorsift.sources.pages import (
    FOLDER,
    NAME,
    ListingEntry,
    Pager,
    Pages,
    create_pager,
)
from floorsift.sources.retry import RetryPolicy
from floorsift.storage import Storage
from floorsift.stores import FolderConfig
from floorsift.workspace import materialize_with_metrics

# Maximum number of subfolders a task traverses. The rest are deferred to the next pass.
FOLDERS_PER_TASK = 256
# Maximum number of entries in each page that a task emits.
PAGE_SIZE = 1000
# Columns that identify a version of an object.
VERSION_COLUMNS = ("object_key", "size_bytes", "modified_at")

_ENTRY_TYPE = pa.struct(
    {
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "todo": pa.string(),
        "last_key": pa.string(),
    }
)
_ENTRY_DDL = "object_key string, size_bytes long, modified_at timestamp_ntz, todo string, last_key string"


@dataclass(frozen=True)
class Listing:
    """Materialized ``objects`` (``object_key``, ``size_bytes``, ``modified_at``) with metrics."""

    objects: DataFrame
    count: int
    total_bytes: int
    largest_bytes: int

    def without(self, known_df: DataFrame) -> "Listing":
        """Return the objects that have no match in ``known_df`` on ``VERSION_COLUMNS``."""
        new_df = join_nulls_equal(
            self.objects, known_df.select(*VERSION_COLUMNS), VERSION_COLUMNS, "anti"
        )
        materialized_df, metrics = materialize_with_metrics(
            new_df, count=F.count("*"), **_size_aggregates()
        )
        return Listing(materialized_df, **metrics)


def build_listing(
    spark: SparkSession,
    location: str,
    *,
    only: Column | None = None,
    missing_ok: bool = False,
) -> Listing:
    """Eagerly list all objects under ``location``, optionally filtered by the ``only`` predicate.

    The listing runs in passes. Each pass distributes the pending work across all executors, so no
    single task traverses a large tree or fetches metadata for every file in a large folder. A
    missing location raises ``FileNotFoundError`` unless ``missing_ok`` is set.
    """
    storage = Storage(spark)
    location_exists = storage.exists(location)
    if not location_exists and not missing_ok:
        raise FileNotFoundError(f"the bucket {location} does not exist")
    bucket = storage.for_tasks(location)
    is_file = isnull("todo")
    pending_df = spark.range(int(location_exists), numPartitions=1).select(
        lit("").alias("object_key"), lit(FOLDER).alias("todo")
    )
    pass_dfs, pass_metrics = [], []
    while not pass_metrics or pass_metrics[-1]["left"]:
        entries_df = _run_listing_pass(pending_df, bucket)
        materialized_df, metrics = materialize_with_metrics(
            entries_df if only is None else entries_df.filter(~is_file | only),
            left=F.count("todo"),
            count=count_if(is_file),
            **_size_aggregates(),
        )
        pass_dfs.append(materialized_df)
        pass_metrics.append(metrics)
        pending_df = spread(
            materialized_df.filter(~is_file).select("object_key", "todo", "last_key")
        )
    return Listing(
        union_all(pass_dfs).filter(is_file).drop("todo", "last_key"),
        sum(metrics["count"] for metrics in pass_metrics),
        sum(metrics["total_bytes"] for metrics in pass_metrics),
        max(metrics["largest_bytes"] for metrics in pass_metrics),
    )


def list_objects(
    spark: SparkSession, location: str, *, missing_ok: bool = False
) -> DataFrame:
    """Return the ``objects`` DataFrame from :func:`build_listing`."""
    return build_listing(spark, location, missing_ok=missing_ok).objects


def spread(listing_df: DataFrame) -> DataFrame:
    """Repartition a listing across all cores. Its rows are tiny, but each is slow to process."""
    num_partitions = listing_df.sparkSession.sparkContext.defaultParallelism
    return listing_df.repartition(num_partitions, *listing_df.columns)


def fetch_bodies(
    listing_df: DataFrame, location: str, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Add a ``body`` column with each object's bytes, or null if it cannot be fetched."""
    bucket = Storage(listing_df.sparkSession).for_tasks(location)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = bucket.open()
        for batch in batches:
            for row_index, key in enumerate(batch["object_key"].to_pylist()):
                body = pa.array(
                    [_read_object(file_system, f"{root}/{key}", retry)], pa.binary()
                )
                yield batch.slice(row_index, 1).append_column("body", body)

    schema = listing_df.withColumn("body", lit(b"")).schema.toNullable()
    return spread(listing_df).mapInArrow(fetch_partition, schema)


def read_objects(spark: SparkSession, bucket_name: str, location: str) -> DataFrame:
    """Read a bucket's objects into a DataFrame with the ``bucket_objects`` schema."""
    return to_bucket_objects(
        fetch_bodies(list_objects(spark, location), location), bucket_name
    )


def to_bucket_objects(fetched_df: DataFrame, bucket_name: str) -> DataFrame:
    return fetched_df.select(
        xxhash64(lit(bucket_name), "object_key").alias("object_id"),
        lit(bucket_name).alias("bucket_name"),
        "object_key",
        "modified_at",
        "body",
    )


def is_hidden_from_spark(key: str = "object_key") -> Column:
    """Return whether Spark's file readers may skip an object or fail to open it."""
    return col(key).rlike(r"(?:\A|/)[_.]|\._COPYING_/|:")


def walk(
    pager: Pager, pending_entries: list[ListingEntry], spare_folders: int
) -> Pages:
    """Expand ``pending_entries`` breadth-first, traversing up to ``spare_folders`` subfolders."""
    queue = deque(pager.open(entry) for entry in pending_entries if entry.todo != NAME)
    queue.append(
        pager.look_up(
            entry.object_key for entry in pending_entries if entry.todo == NAME
        )
    )
    while queue:
        for page in queue.popleft():
            folders_to_visit = set(
                [entry for entry in page if entry.todo == FOLDER][:spare_folders]
            )
            spare_folders -= len(folders_to_visit)
            queue.extend(map(pager.open, folders_to_visit))
            yield [entry for entry in page if entry not in folders_to_visit]


def _size_aggregates() -> dict[str, Column]:
    return {
        "total_bytes": coalesce(F.sum("size_bytes"), lit(0)),
        "largest_bytes": coalesce(F.max("size_bytes"), lit(0)),
    }


def _run_listing_pass(pending_df: DataFrame, bucket: FolderConfig) -> DataFrame:
    """Expand ``pending_df`` into the files found and the entries deferred to the next pass."""
    max_folders = FOLDERS_PER_TASK
    page_size = PAGE_SIZE

    def expand_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pager = create_pager(bucket, page_size)
        for batch in batches:
            for page in walk(
                pager, [ListingEntry(**row) for row in batch.to_pylist()], max_folders
            ):
                yield pa.RecordBatch.from_struct_array(pa.array(page, _ENTRY_TYPE))

    return pending_df.mapInArrow(expand_entries, _ENTRY_DDL)


def _read_object(file_system, path: str, retry: RetryPolicy) -> bytes | None:
    def read_bytes() -> bytes:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()

    try:
        return retry.call(read_bytes)
    except OSError:
        return None
