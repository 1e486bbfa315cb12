"""Incrementally load a bucket into the datasets, reading each file version only once.

Each run writes new partitions and then its *bookmarks*, one per file read. A bookmark's
``replaces`` column identifies the earlier run whose rows for that file are superseded, and readers
filter those rows out. As a result, writing the bookmarks commits all datasets atomically,
published files are never moved or rewritten, and the datasets can be read as of any run.
"""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from floorsift.catalog.definitions import (
    TableDefinition,
    create_database,
    define_view,
    describe,
    full_name,
    register_table,
)
from floorsift.jobs.bucket import (
    MAX_CONCURRENT_WRITES,
    BucketValidationError,
    load_datasets,
)
from floorsift.jobs.incremental import RUN_NO_COLUMN
from floorsift.names import quoted
from floorsift.operators.cleaning import union_all
from floorsift.operators.dedup import deduplicate_by_key
from floorsift.operators.joins import lookup_join
from floorsift.operators.routing import DATASET_COLUMN, RoutedDatasets
from floorsift.plans.curation import (
    REQUIRED_COLUMNS,
    DEFAULT_RULES,
    CurationRules,
    cast_record_types,
)
from floorsift.sinks.increments import IncrementalOutputs, IncrementalTable
from floorsift.sources.bucket import (
    SOURCE_FILE_COLUMN,
    CsvBucket,
    map_header_to_columns,
)
from floorsift.sources.objects import LOADED
from floorsift.sources.parts import CsvReadOptions
from floorsift.sources.tables import empty_dataframe
from floorsift.storage import join

log = logging.getLogger(__name__)

# These errors are unrelated to a file's contents, so the next run retries the file.
TRANSIENT_ERRORS = ("vanished", "changed", "io_error")

_BOOKMARK_DDL = (
    "object_key string, size_bytes long, modified_at timestamp_ntz, settings string, read_in int, "
    "status string, error string, header array<string>, record_count long, replaces int"
)
_RESERVED_COLUMNS = (DATASET_COLUMN, RUN_NO_COLUMN)


class TableNameConflictError(ValueError):
    """A dataset's view cannot be created because a table with that name already exists."""


@dataclass(frozen=True)
class BookmarkedBucket:
    """Incrementally curate the bucket at ``location`` into flats and houses in ``<root>/_runs/``.

    Rows are retained when their source file is deleted or a new version of it fails to load. An
    interrupted job can be safely rerun. Only one job may write to ``root`` at a time.
    """

    spark: SparkSession
    location: str
    root: str
    reading: CsvReadOptions = CsvReadOptions()
    minimum_area: float = DEFAULT_RULES.minimum_area
    order_by: str | None = None

    def catch_up(self) -> int | None:
        """Curate pending files and return the run number, or ``None`` if no files are pending.

        A file is pending if it is new, was modified, last failed with one of the
        ``TRANSIENT_ERRORS``, or was last read with different output-affecting settings.

        Raises:
            BucketValidationError: if the headers lack a required column, or differ from each other
                or from those of earlier runs. All files in the batch then remain pending.
        """
        is_processed = ~col("status").isin(*TRANSIENT_ERRORS) & (
            col("settings") == self._settings
        )
        bucket = CsvBucket(
            self.spark, self.location, self.reading, self.files().filter(is_processed)
        )
        if not bucket.listing.count:
            log.info("No file in %s is due", bucket.location)
            return None
        statuses, datasets = self._load(bucket)
        run_no = self.last_run() + 1
        previous_loads = self._published().select(
            "object_key", col(RUN_NO_COLUMN).alias("replaces")
        )
        bookmarks = (
            bucket.listing.objects.join(statuses, "object_key")
            .join(previous_loads, "object_key", "left")
            .withColumn("replaces", when(col("status") == LOADED, col("replaces")))
            .withColumns({"settings": lit(self._settings), "read_in": lit(run_no)})
        )
        self._commit(run_no, datasets, bookmarks)
        log.info(
            "Run %d read %d files of %s", run_no, bucket.listing.count, bucket.location
        )
        return run_no

    def consolidate(
        self, min_records: int = 1_000_000, min_share: float = 0.5
    ) -> int | None:
        """Compact the current rows of small and sparse runs into a new run, and return its number.

        A run is small if its current files have fewer than ``min_records`` records, and sparse if
        they account for less than ``min_share`` of its total records. Query results are unchanged.
        Does nothing and returns ``None`` unless at least one run is sparse or several are small.
        """
        published = self._published()
        total_counts = (
            self._loads()
            .groupBy(RUN_NO_COLUMN)
            .agg(F.sum("record_count").alias("held"))
        )
        is_sparse_by_run = dict(
            published.groupBy(RUN_NO_COLUMN)
            .agg(F.sum("record_count").alias("current"))
            .join(total_counts, RUN_NO_COLUMN)
            .withColumn("is_sparse", col("current") < min_share * col("held"))
            .filter(col("is_sparse") | (col("current") < min_records))
            .select(RUN_NO_COLUMN, "is_sparse")
            .collect()
        )
        if len(is_sparse_by_run) < 2 and not any(is_sparse_by_run.values()):
            return None
        runs = sorted(is_sparse_by_run)
        run_no = self.last_run() + 1
        datasets = RoutedDatasets(
            tuple(DEFAULT_RULES.datasets), self._rows(runs), is_stored=True
        )
        bookmarks = published.filter(col(RUN_NO_COLUMN).isin(runs)).withColumn(
            "replaces", col(RUN_NO_COLUMN)
        )
        self._commit(run_no, datasets, bookmarks)
        log.info("Run %d took over the rows of %d earlier runs", run_no, len(runs))
        return run_no

    def last_run(self) -> int:
        """Return the number of the last committed run, or 0 if there is none."""
        return self._bookmarks.last() or 0

    def files(self) -> DataFrame:
        """Return each file's latest bookmark: version, ``status``, ``error``, ``read_in`` run."""
        return deduplicate_by_key(
            self._entries(), ["object_key"], [desc("read_in"), desc(RUN_NO_COLUMN)]
        )

    def homes(self, as_of: int | None = None) -> DataFrame:
        """Return all rows with ``source_file`` and ``dataset``, as of the given or latest run."""
        as_of = self.last_run() if as_of is None else as_of
        return self._rows(self._needed_runs(as_of), as_of)

    def register(self, database: str, as_of: int | None = None) -> dict[str, str]:
        """Create a view of :meth:`homes` for each dataset, and return the view names by dataset.

        The views are pinned to that snapshot until this is called again, so passing an earlier
        ``as_of`` rolls them back. They query the ``<dataset>_runs`` and ``bookmarks`` tables. No
        views are created until at least one file has loaded.

        Raises:
            FileNotFoundError: if a partition required by the snapshot has been deleted.
            TableNameConflictError: if a table has the same name as a dataset. Both errors are
                raised before any view is changed.
        """
        if self._header() is None:
            return {}
        as_of = self.last_run() if as_of is None else min(as_of, self.last_run())
        views = {name: full_name(database, name) for name in DEFAULT_RULES.datasets}
        runs = self._needed_runs(as_of)
        schema = self._schema()
        for name, view in views.items():
            if missing_runs := sorted(set(runs) - set(self._dataset(name).numbers())):
                raise FileNotFoundError(
                    f"the {name} of the runs {missing_runs} have been deleted"
                )
            if _is_table(self.spark, view):
                raise TableNameConflictError(
                    f"{view} is a table; rename it or choose another database"
                )
        create_database(self.spark, database, self.root)
        bookmarks_table = _register(
            database, "bookmarks", self._bookmarks, _bookmark_schema()
        )
        for name, view in views.items():
            runs_table = _register(
                database, f"{name}_runs", self._dataset(name), schema
            )
            define_view(
                self.spark,
                view,
                f"SELECT {', '.join(map(quoted, schema.names))} FROM {runs_table} AS home "
                f"ANTI JOIN {bookmarks_table} AS later ON later.{RUN_NO_COLUMN} <= {as_of} "
                f"AND later.object_key = home.{SOURCE_FILE_COLUMN} AND later.replaces = home.{RUN_NO_COLUMN} "
                f"WHERE home.{RUN_NO_COLUMN} IN ({', '.join(map(str, runs)) or 'NULL'})",
            )
        return views

    def expired_folders(self, keep: int = 1) -> list[str]:
        """List the folders not needed to read the last ``keep`` runs, for the caller to delete."""
        if keep < 1:
            raise ValueError("the last run must be kept")
        oldest_retained_run = self.last_run() - keep + 1
        required_runs = set(self._needed_runs(oldest_retained_run))
        return [
            dataset.location(run_no)
            for dataset in map(self._dataset, DEFAULT_RULES.datasets)
            for run_no in dataset.numbers()
            if run_no <= oldest_retained_run and run_no not in required_runs
        ]

    @property
    def _settings(self) -> str:
        """The JSON-encoded settings that determine which rows a file version produces."""
        read_settings = [self.reading.multiline, self.reading.max_record_bytes]
        return json.dumps([float(self.minimum_area), self.order_by, *read_settings])

    @property
    def _bookmarks(self) -> IncrementalTable:
        return self._dataset("bookmarks")

    def _dataset(self, name: str) -> IncrementalTable:
        return IncrementalTable(
            self.spark, join(self.root, "_runs", name), RUN_NO_COLUMN
        )

    def _entries(self, as_of: int | None = None) -> DataFrame:
        bookmarks = self._bookmarks.read(_bookmark_schema())
        return (
            bookmarks
            if as_of is None
            else bookmarks.filter(col(RUN_NO_COLUMN) <= as_of)
        )

    def _loads(self, as_of: int | None = None) -> DataFrame:
        return self._entries(as_of).filter(col("status") == LOADED)

    def _published(self, as_of: int | None = None) -> DataFrame:
        """Return each file's latest successful bookmark, whose run holds its current rows."""
        return deduplicate_by_key(
            self._loads(as_of), ["object_key"], [desc(RUN_NO_COLUMN)]
        )

    def _needed_runs(self, as_of: int) -> list[int]:
        return sorted(
            row[RUN_NO_COLUMN]
            for row in self._published(as_of).select(RUN_NO_COLUMN).distinct().collect()
        )

    def _header(self) -> list[str] | None:
        row = self._loads().select("header").first()
        return row and row.header

    def _schema(self) -> StructType:
        column_names = map_header_to_columns(
            self._header() or REQUIRED_COLUMNS, _RESERVED_COLUMNS
        ).values()
        string_schema = StructType(
            [
                StructField(name, StringType())
                for name in (SOURCE_FILE_COLUMN, *column_names)
            ]
        )
        return cast_record_types(empty_dataframe(self.spark, string_schema)).schema

    def _rows(self, runs: list[int], as_of: int | None = None) -> DataFrame:
        """Return the rows from ``runs`` that have not been superseded by a later run."""
        schema = self._schema()
        rows = union_all(
            [
                self._dataset(name)
                .read(schema, runs)
                .withColumn(DATASET_COLUMN, lit(name))
                for name in DEFAULT_RULES.datasets
            ]
        )
        superseding_bookmarks = self._entries(as_of).filter(col("replaces").isin(runs))
        superseded = superseding_bookmarks.select("object_key", "replaces").toDF(
            SOURCE_FILE_COLUMN, RUN_NO_COLUMN
        )
        current = lookup_join(
            rows,
            superseded,
            [SOURCE_FILE_COLUMN, RUN_NO_COLUMN],
            spread_by=["uprn"],
            how="anti",
        )
        return current.select(*map(quoted, schema.names), DATASET_COLUMN)

    def _load(self, bucket: CsvBucket) -> tuple[DataFrame, RoutedDatasets | None]:
        """Return file statuses and curated datasets. A run still commits if every file fails."""
        rules = CurationRules(minimum_area=self.minimum_area)
        try:
            files, datasets = load_datasets(
                bucket,
                rules,
                keep_source=True,
                order_by=self.order_by,
                reserved=_RESERVED_COLUMNS,
            )
        except BucketValidationError as exc:
            if exc.file_count:
                raise
            return exc.files, None
        if self._header() not in (None, files.header):
            message = f"the new CSV files in {bucket.location} have another header than the earlier"
            raise BucketValidationError("schema_mismatch", files, message)
        return files.table, datasets

    def _commit(
        self, run_no: int, datasets: RoutedDatasets | None, bookmarks: DataFrame
    ) -> None:
        if datasets is not None:
            outputs = IncrementalOutputs(
                join(self.root, "_runs"), column=RUN_NO_COLUMN, number=run_no
            )
            outputs.write(datasets, MAX_CONCURRENT_WRITES)
        self._bookmarks.write(
            run_no, bookmarks.select(_bookmark_schema().names).hint("rebalance")
        )


def _bookmark_schema() -> StructType:
    return StructType.fromDDL(_BOOKMARK_DDL)


def _is_table(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and describe(spark, name)["type"] != "VIEW"


def _register(
    database: str, name: str, table: IncrementalTable, schema: StructType
) -> str:
    definition = TableDefinition(
        database,
        name,
        table.path,
        tuple(table.read(schema, []).schema),
        (RUN_NO_COLUMN,),
    )
    register_table(table.spark, definition)
    return definition.full_name
