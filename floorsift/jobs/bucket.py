"""Main job: curate the CSV files in a bucket into Parquet datasets and catalog tables."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from floorsift.catalog.folders import register_folders
from floorsift.catalog.releases import Release, ReleaseStore
from floorsift.names import quoted
from floorsift.operators.routing import DATASET_COLUMN, RoutedDatasets
from floorsift.plans.curation import (
    REQUIRED_COLUMNS,
    DEFAULT_RULES,
    CurationRules,
    cast_record_types,
)
from floorsift.sinks.outputs import DatasetOutputs, WriteResult
from floorsift.sources.bucket import (
    SOURCE_FILE_COLUMN,
    CsvBucket,
    FileStatuses,
    ScanPushdown,
)
from floorsift.sources.objects import LOADED
from floorsift.sources.parts import CsvReadOptions
from floorsift.storage import join

log = logging.getLogger(__name__)

DEFAULT_JOB_NAME = "curate-homes"
MAX_CONCURRENT_WRITES = 4


class BucketValidationError(ValueError):
    """Raised when the bucket's ``files`` fail validation, before any output is written.

    ``state`` is ``no_files``, ``schema_mismatch``, ``missing_columns`` or ``too_many_skipped``.
    """

    def __init__(self, state: str, files: FileStatuses, message: str):
        super().__init__(message)
        self.state = state
        self.files = files.table
        self.file_count = files.loaded


@dataclass(frozen=True)
class Run:
    """The result of a successful run that loaded ``file_count`` files.

    ``files`` holds the ``object_key``, ``status`` and ``error`` of every CSV file the run
    discovered. ``tables`` maps each dataset to its table name, once registered.
    """

    file_count: int
    files: DataFrame
    datasets: RoutedDatasets
    outputs: DatasetOutputs
    writes: list[WriteResult]
    tables: dict[str, str] | None = None

    def homes(self) -> DataFrame:
        """Read the current contents of the output datasets."""
        return self.outputs.read(self.datasets)


def curate_bucket(
    spark: SparkSession,
    location: str,
    job_name: str = DEFAULT_JOB_NAME,
    *,
    reading: CsvReadOptions = CsvReadOptions(),
    outputs: DatasetOutputs | None = None,
    **settings,
) -> Run:
    """Curate all CSV files under ``location``, writing to its ``output/`` directory by default.

    The bucket is listed once and each listed file is read once. A file that cannot be fully read,
    or is modified or deleted during the run, is logged and skipped entirely. Files that arrive
    after the listing are left for the next run. ``settings`` are passed to :func:`load_datasets`.

    Raises:
        BucketValidationError: if no file loads, or the headers differ or lack a required column.
        WriteFailed: if a dataset could not be written; the other datasets are still written.
    """
    with _job_context(spark, job_name, location):
        return _curate(CsvBucket(spark, location, reading), outputs, **settings)


def curate_and_register(
    spark: SparkSession,
    location: str,
    database: str,
    job_name: str = DEFAULT_JOB_NAME,
    **settings,
) -> Run:
    """Run :func:`curate_bucket` and, only if it succeeds, register its outputs in ``database``."""
    run = curate_bucket(spark, location, job_name, **settings)
    return replace(run, tables=register_folders(spark, run.outputs.root, database))


def curate_and_release(
    releases: ReleaseStore,
    location: str,
    job_name: str = DEFAULT_JOB_NAME,
    *,
    reading: CsvReadOptions = CsvReadOptions(),
    partition_by: Sequence[str] = (),
    **settings,
) -> Release:
    """Curate a bucket as :func:`curate_bucket` does, and publish the datasets as a new release.

    Use this for reruns on an object store or with concurrent readers, as it moves no existing files.
    """
    with _job_context(releases.spark, job_name, location):
        _, datasets = load_datasets(
            CsvBucket(releases.spark, location, reading), **settings
        )
        return releases.publish(datasets, partition_by)


def curate_validated_bucket(
    bucket: CsvBucket, outputs: DatasetOutputs | None = None, **settings
) -> Run:
    """Like :func:`curate_bucket`, but for a bucket that was checked earlier.

    Headers are validated as of that check. Files that have arrived since are logged and reported
    as ``unlisted``.
    """
    try:
        validate_headers(bucket.check(), bucket.location)
    except BucketValidationError as error:
        bucket.log_skipped(error.files)
        raise
    run = _curate(bucket, outputs, **settings)
    return replace(run, files=_with_late_arriving_files(run.files, bucket))


def curate_and_report(
    bucket: CsvBucket, outputs: DatasetOutputs | None = None
) -> DataFrame:
    """Curate a checked bucket and report on each CSV file. Validation errors are logged, not raised.

    ``status`` is ``unlisted``, ``unreadable``, ``refused`` (header validation failed), ``vanished``,
    ``changed`` or ``loaded``. Per-file row counts are computed from the written outputs.
    """
    status = col("status")
    is_passthrough = status.isin(LOADED, "vanished", "changed", "unlisted")
    report_status = when(is_passthrough, status).otherwise("unreadable")
    count_exprs = {
        f"{name}_rows": count_if(col(DATASET_COLUMN) == name)
        for name in DEFAULT_RULES.datasets
    }
    try:
        run = curate_validated_bucket(bucket, outputs, keep_source=True)
    except BucketValidationError as error:
        log.error("Nothing was written: %s", error)
        failure_status = when(status == LOADED, "refused").otherwise(report_status)
        return (
            _with_late_arriving_files(error.files, bucket)
            .select("object_key", failure_status.alias("status"))
            .withColumns(dict.fromkeys(count_exprs, lit(0).cast("long")))
        )
    grouped_by_file = run.homes().groupBy(col(SOURCE_FILE_COLUMN).alias("object_key"))
    row_counts_df = grouped_by_file.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    statuses_df = run.files.select("object_key", report_status.alias("status"))
    return statuses_df.join(row_counts_df, "object_key", "left").fillna(0)


def load_datasets(
    bucket: CsvBucket,
    curation: CurationRules = DEFAULT_RULES,
    keep_source: bool = False,
    order_by: str | None = None,
    max_skipped_share: float = 1.0,
    reserved: Sequence[str] = (),
) -> tuple[FileStatuses, RoutedDatasets]:
    """Read and clean each file in a bucket, and route the homes to datasets. Writes no output.

    Args:
        curation: the minimum area and routing rules. Properties are always deduplicated per file.
        keep_source: whether to add each row's object key as an extra ``source_file`` column.
        order_by: a sequence number column. Deduplication keeps the record with the lowest value,
            falling back to the sort order of the raw fields.
        max_skipped_share: the fraction of skipped files above which validation fails. A value
            below 1 prevents a storage outage from overwriting good outputs with partial data.
        reserved: column names reserved by the caller. Conflicting header names get a suffix.
    """
    columns = tuple(
        dict.fromkeys((*REQUIRED_COLUMNS, order_by) if order_by else REQUIRED_COLUMNS)
    )
    dedup_order = (
        (col(quoted(order_by)).try_cast("long").asc_nulls_last(),) if order_by else ()
    )
    load_result = bucket.load(
        ScanPushdown(columns, curation.qualifies(), ("uprn",), dedup_order)
    )
    files = load_result.files
    if files.skipped:
        bucket.log_skipped(files.table)
    validate_headers(files, bucket.location, columns)
    if files.skipped > max_skipped_share * (files.loaded + files.skipped):
        message = f"{files.skipped} CSV files in {bucket.location} failed and {files.loaded} loaded"
        raise BucketValidationError("too_many_skipped", files, message)
    homes_df = cast_record_types(load_result.rows(reserved=(DATASET_COLUMN, *reserved)))
    datasets = curation.route(
        homes_df if keep_source else homes_df.drop(SOURCE_FILE_COLUMN)
    )
    return files, replace(datasets, is_stored=True)


def validate_headers(
    files: FileStatuses, location: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Raise :class:`BucketValidationError` unless the loaded files share one valid header."""
    if files.loaded == 0:
        raise BucketValidationError(
            "no_files", files, f"no CSV file in {location} could be loaded"
        )
    if files.header is None:
        message = f"the CSV files in {location} have different headers"
        raise BucketValidationError("schema_mismatch", files, message)
    if missing := [name for name in required if name not in files.header]:
        message = f"the CSV files in {location} lack {', '.join(missing)}"
        raise BucketValidationError("missing_columns", files, message)


def _curate(bucket: CsvBucket, outputs: DatasetOutputs | None, **settings) -> Run:
    outputs = outputs or DatasetOutputs(join(bucket.location, "output"))
    files, datasets = load_datasets(bucket, **settings)
    write_results = outputs.write(datasets, MAX_CONCURRENT_WRITES)
    return Run(files.loaded, files.table, datasets, outputs, write_results)


def _with_late_arriving_files(files: DataFrame, bucket: CsvBucket) -> DataFrame:
    late_files_df = bucket.late_arrivals()
    bucket.log_skipped(late_files_df)
    return files.unionByName(late_files_df, allowMissingColumns=True)


@contextmanager
def _job_context(spark: SparkSession, job_name: str, location: str) -> Iterator[None]:
    """Log a run and set this thread's job description, to identify its jobs in the event log."""
    log.info("Job %s started on %s", job_name, location)
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(job_name)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)
    log.info("Job %s finished", job_name)
