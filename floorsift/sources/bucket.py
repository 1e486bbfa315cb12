"""Load a bucket's CSV files as a single table, tolerating files that are unreadable or change.

The scan is planned from the bucket listing: each listed file is split into byte ranges (parts),
which are distributed across tasks. Files that arrive later are never opened, and the file list is
never collected to the driver. A single pass validates, parses, filters and deduplicates the
records, and materializes them with a status report per part. The reports then determine which
files are included.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from floorsift.functions import csv
from floorsift.names import column_names, quoted
from floorsift.operators.dedup import deduplicate_by_key
from floorsift.sources import objects
from floorsift.sources.listing import Listing, build_listing
from floorsift.sources.objects import LOADED
from floorsift.sources.parts import (
    BLOCKS_DDL,
    ERROR_STATUSES,
    CsvReadOptions,
    count_quotes,
    read_parts,
)
from floorsift.storage import Storage
from floorsift.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SOURCE_FILE_COLUMN = "source_file"

# Opening this many files is assumed to cost as much as reading one full part.
_FILES_PER_PART = 512
# Maximum number of tasks for one part's worth of work, even if cores are idle.
_TASKS_PER_PART = 8
# Internal scan columns. They share a namespace with the columns named by the CSV headers.
_KEY = "_object_key"
_FIELDS = "_raw_fields"
_REPORT = "_part_report"
_PART = "_part_start"


@dataclass(frozen=True)
class ScanPushdown:
    """Filtering and deduplication applied during the scan, before file headers are compared.

    Attributes:
        columns: the header names the other attributes refer to. Null in files that lack them.
        keep: the filter predicate that a record must satisfy.
        unique: the key columns for deduplicating within each file. Empty disables deduplication.
        prefer: the sort order that picks which duplicate to keep. Raw fields break ties.
    """

    columns: tuple[str, ...] = ()
    keep: Column | None = None
    unique: tuple[str, ...] = ()
    prefer: tuple[Column, ...] = ()


@dataclass(frozen=True)
class FileStatuses:
    """The load status of each listed CSV file in a bucket.

    ``table`` has each file's ``object_key``, ``status`` and ``error``, plus the ``header`` and
    ``record_count`` of ``loaded`` files. The other statuses are ``vanished``, ``changed`` (in
    size or modification time), ``io_error``, ``not_utf8``, ``malformed`` and ``empty``.
    ``header`` is None unless all loaded files have the same header.
    """

    table: DataFrame
    loaded: int
    skipped: int
    header: list[str] | None


@dataclass(frozen=True)
class LoadResult:
    """The materialized result of a scan. Using it never reads the bucket again."""

    files: FileStatuses
    _stored: DataFrame

    def rows(self, reserved: tuple[str, ...] = ()) -> DataFrame:
        """Return the loaded records as string columns, with the object key in ``source_file``.

        The files must have the same header. Header names listed in ``reserved`` get a suffix.
        """
        if self.files.header is None:
            raise ValueError("the loaded CSV files have no common header")
        records_df = self._stored.filter(isnull(_PART))
        if self.files.skipped:
            # Both sides are materialized, so Spark broadcasts the keys only if they really are few.
            skipped_df = self.files.table.filter(col("status") != LOADED)
            records_df = records_df.join(
                skipped_df.select(col("object_key").alias(_KEY)), _KEY, "anti"
            )
        pushdown_cols = set(self._stored.columns) - {_KEY, _FIELDS, _REPORT, _PART}
        field_exprs = (
            (
                quoted(name)
                if name in pushdown_cols
                else f"nullif(get({_FIELDS}, {index}), '')"
            )
            + f" AS {quoted(column)}"
            for index, (name, column) in enumerate(
                map_header_to_columns(self.files.header, reserved).items()
            )
        )
        return records_df.selectExpr(f"{_KEY} AS {SOURCE_FILE_COLUMN}", *field_exprs)


def map_header_to_columns(
    header: Sequence[str], reserved: Sequence[str] = ()
) -> dict[str, str]:
    """Map each distinct name in ``header`` to its column name in :meth:`LoadResult.rows`."""
    columns = column_names(header, (SOURCE_FILE_COLUMN, *reserved))
    return {name: columns[header.index(name)] for name in header}


class CsvBucket:
    """The CSV files under one location, regardless of subfolder, name or size.

    Files that match ``known_files_df`` on key, size and modification time are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        reading: CsvReadOptions = CsvReadOptions(),
        known_files_df: DataFrame | None = None,
    ):
        self.spark = spark
        self.reading = reading
        self._known = known_files_df
        self.location = Storage(spark).qualified(location)
        self._checked: FileStatuses | None = None

    @cached_property
    def listing(self) -> Listing:
        """The file listing as of first access. Only these files are ever opened."""
        return self._list()

    def check(self) -> FileStatuses:
        """Validate the files without retaining records. A later load opens only those that pass.

        :meth:`load` also validates, so this is only needed to assess a bucket ahead of loading it.
        """
        if self._checked is None:
            files_df = self.listing.objects
            scan_fn = partial(self._scan, with_records=False)
            reports_df = (
                self._store(files_df, scan_fn)
                if self._guesses
                else scan_fn(self._parts(files_df))
            )
            self._checked = _summarize_statuses(_aggregate_file_statuses(reports_df))
        return self._checked

    def load(self, pushdown: ScanPushdown = ScanPushdown()) -> LoadResult:
        """Read every listed file once, apply ``pushdown`` and materialize the remaining records."""
        files_df = self.listing.objects
        if self._checked is not None:
            failed_df = self._checked.table.filter(col("status") != LOADED)
            files_df = files_df.join(failed_df, "object_key", "anti")
        scan_df = self._store(
            files_df, lambda parts_df: self._reduce(self._scan(parts_df), pushdown)
        )
        statuses_df = _aggregate_file_statuses(scan_df.filter(isnotnull(_PART)))
        return LoadResult(
            _summarize_statuses(
                statuses_df.union(failed_df) if self._checked else statuses_df
            ),
            scan_df,
        )

    def late_arrivals(self) -> DataFrame:
        """List the bucket again and return the new files, with status ``unlisted``."""
        new_files_df = self._list().objects.join(
            self.listing.objects, "object_key", "anti"
        )
        return new_files_df.select(
            "object_key",
            lit("unlisted").alias("status"),
            lit("it arrived after the bucket was listed").alias("error"),
        )

    def log_skipped(self, files_df: DataFrame) -> None:
        objects.log_unreadable(files_df, lit(self.location))

    def _list(self) -> Listing:
        listing = build_listing(
            self.spark, self.location, only=objects.object_kind() == "csv"
        )
        return listing if self._known is None else listing.without(self._known)

    @property
    def _guesses(self) -> bool:
        """Whether a part may start inside a quoted field, so its quote state must be guessed."""
        return (
            self.reading.multiline
            and self.listing.largest_bytes > self.reading.part_bytes
        )

    def _store(
        self, files_df: DataFrame, scan_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run ``scan_fn`` on the files' parts and materialize the result, fixing misparsed files.

        If a part's quote state was guessed wrong, its file is rescanned after counting its quotes.
        """
        scan_df = materialize(
            scan_fn(self._parts(files_df).withColumn("guesses", lit(self._guesses)))
        )
        if not self._guesses:
            return scan_df
        misparsed_df, misparsed_count = materialize_with_count(
            _find_misparsed_files(scan_df.filter(isnotnull(_PART)))
        )
        if not misparsed_count:
            return scan_df
        parts_df = self._parts(files_df.join(misparsed_df, "object_key", "semi"))
        counts_schema = parts_df.schema.toNullable().add("quotes", "long")
        quote_counts_df = materialize(
            parts_df.mapInArrow(self._in_tasks(count_quotes), counts_schema)
        )
        rescan_df = materialize(scan_fn(self._deal(_with_quote_state(quote_counts_df))))
        return scan_df.join(misparsed_df.toDF(_KEY), _KEY, "anti").unionByName(
            rescan_df
        )

    def _parts(self, files_df: DataFrame) -> DataFrame:
        offsets_sql = (
            f"sequence(0, greatest(size_bytes - 1, 0), {self.reading.part_bytes})"
        )
        return self._deal(files_df.withColumn("start", explode(expr(offsets_sql))))

    def _in_tasks(self, func: Callable, **kwargs) -> Callable:
        folder = Storage(self.spark).for_tasks(self.location)
        return partial(func, folder=folder, reading=self.reading, **kwargs)

    def _scan(self, parts_df: DataFrame, with_records: bool = True) -> DataFrame:
        """Read the parts into blocks of ``records`` with their ``header``, plus one report per part."""
        blocks_df = parts_df.mapInArrow(
            self._in_tasks(read_parts, with_records=with_records), BLOCKS_DDL
        ).withColumn("header", self._split(col("header")))
        report_sql = "struct(status, error, header, record_count, guess, quotes)"
        return blocks_df.selectExpr(
            f"object_key AS {_KEY}",
            f"if(status IS NULL, NULL, start) AS {_PART}",
            f"if(status IS NULL, NULL, {report_sql}) AS {_REPORT}",
            "header",
            "records",
        )

    def _deal(self, parts_df: DataFrame) -> DataFrame:
        """Repartition across the available cores, or one task per part's worth of work if larger."""
        part_bytes = self.reading.part_bytes
        work_units = (
            self.listing.total_bytes / part_bytes + self.listing.count / _FILES_PER_PART
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        return parts_df.repartition(
            math.ceil(max(work_units, min(num_cores, work_units * _TASKS_PER_PART), 1))
        )

    def _split(self, record: Column) -> Column:
        return (
            csv.split_record(record)
            if self.reading.multiline
            else csv.split_fields(record)
        )

    def _reduce(self, blocks_df: DataFrame, pushdown: ScanPushdown) -> DataFrame:
        """Parse the records and apply ``pushdown``, keeping all report rows.

        Reports stay in the same plan because a second branch would read the files again.
        """
        column_indices = [
            array_position("header", name).cast("int") - 1 for name in pushdown.columns
        ]
        # Use the first occurrence of a duplicate header name. Most headers have none and skip this.
        first_indices = expr(
            "if(size(array_distinct(header)) = size(header), NULL,"
            " transform(array_distinct(header), name -> int(array_position(header, name)) - 1))"
        )
        parsed_df = (
            blocks_df.withColumns(
                {"places": array(*column_indices), "firsts": first_indices}
            )
            .withColumn("raw", explode_outer("records"))
            # Exploding a one-element array stops the optimizer from repeating the split in the filter.
            .withColumn("fields", explode(array(self._split(col("raw")))))
            .selectExpr(
                *(_KEY, _PART, _REPORT),
                "if(firsts IS NULL, fields, transform(firsts, at -> nvl(get(fields, at), '')))"
                f" AS {_FIELDS}",
                *(
                    f"nullif(get(fields, places[{index}]), '') AS {quoted(name)}"
                    for index, name in enumerate(pushdown.columns)
                ),
            )
        )
        if pushdown.keep is not None:
            parsed_df = parsed_df.filter(isnotnull(_PART) | pushdown.keep)
        if not pushdown.unique:
            return parsed_df
        dedup_keys = [*map(quoted, pushdown.unique), _KEY, _PART]
        return deduplicate_by_key(parsed_df, dedup_keys, [*pushdown.prefer, _FIELDS])


def _with_quote_state(quote_counts_df: DataFrame) -> DataFrame:
    """Add ``in_quotes``: true if the file's preceding parts contain an odd number of quotes."""
    preceding_window = (
        Window.partitionBy("object_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_known = count_if(isnull("quotes")).over(preceding_window) == 0
    is_odd = coalesce(F.sum("quotes").over(preceding_window), lit(0)) % 2 == 1
    return quote_counts_df.withColumn("in_quotes", when(is_known, is_odd)).drop(
        "quotes"
    )


def _find_misparsed_files(reports_df: DataFrame) -> DataFrame:
    """Return the ``object_key`` of each file with a part whose quote state was guessed wrong.

    Guesses after a failed part cannot be verified and do not need to be: either the failed part's
    own guess was wrong, or the file is skipped.
    """
    parts_df = reports_df.selectExpr(
        f"{_KEY} AS object_key",
        f"{_PART} AS start",
        f"{_REPORT}.guess",
        f"{_REPORT}.quotes",
    )
    return (
        _with_quote_state(parts_df)
        .filter("guess != in_quotes")
        .select("object_key")
        .distinct()
    )


def _aggregate_file_statuses(reports_df: DataFrame) -> DataFrame:
    """Build the ``table`` of :class:`FileStatuses`. A file is loaded only if all its parts are."""
    status_rank = array_position(lit([*ERROR_STATUSES, LOADED]), col("status"))
    files_df = (
        reports_df.select(col(_KEY).alias("object_key"), _PART, f"{_REPORT}.*")
        .groupBy("object_key")
        .agg(
            F.min(struct(status_rank, _PART, "status", "error")).alias("worst"),
            F.max("header").alias("header"),
            F.sum("record_count").alias("record_count"),
        )
    )
    all_parts_loaded = col("worst.status") == LOADED
    has_header = isnotnull("header")
    is_empty = all_parts_loaded & ~has_header
    return files_df.select(
        "object_key",
        when(is_empty, "empty").otherwise(col("worst.status")).alias("status"),
        when(is_empty, "it has no header").otherwise(col("worst.error")).alias("error"),
        when(all_parts_loaded, col("header")).alias("header"),
        when(all_parts_loaded & has_header, col("record_count")).alias("record_count"),
    )


def _summarize_statuses(statuses_df: DataFrame) -> FileStatuses:
    materialized_df, metrics = materialize_with_metrics(
        statuses_df,
        loaded=count("header"),
        files=count("*"),
        least=F.min(to_json("header")),
        greatest=F.max(to_json("header")),
    )
    has_common_header = metrics["loaded"] and metrics["least"] == metrics["greatest"]
    header = json.loads(metrics["least"]) if has_common_header else None
    return FileStatuses(
        materialized_df, metrics["loaded"], metrics["files"] - metrics["loaded"], header
    )
