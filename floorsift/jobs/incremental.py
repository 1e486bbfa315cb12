"""Incrementally load the files that previous runs have not processed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from floorsift.operators.cleaning import union_all
from floorsift.operators.dedup import deduplicate_by_key
from floorsift.operators.joins import lookup_join
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import DEFAULT_RULES, CurationRules, cast_record_types
from floorsift.sinks.increments import IncrementalOutputs, IncrementalTable
from floorsift.sinks.parquet import recover_pending_replacements
from floorsift.sources.tables import empty_table
from floorsift.storage import join
from floorsift.workspace import materialize

RUN_NO_COLUMN = "run_no"

_BOOKMARK_SCHEMA = StructType().add("file_id", "long").add("withdrawn", "boolean")


def get_latest_file_versions(files_df: DataFrame) -> DataFrame:
    """Return the most recently delivered file for each file name."""
    return deduplicate_by_key(
        files_df, ["file_name"], [desc("delivered_at"), desc("file_id")]
    )


@dataclass(frozen=True)
class IncrementalLoad:
    """Loads datasets under ``root`` incrementally, tracking processed files with bookmarks.

    A run writes ``<dataset>/run_no=<n>/`` and then its bookmark. If it fails in between, the next
    run reuses the run number and overwrites those partitions, so no row is published twice.
    """

    spark: SparkSession
    root: str
    curation: CurationRules = DEFAULT_RULES

    def load_new(self, files_df: DataFrame, records_df: DataFrame) -> int | None:
        """Curate the files not yet bookmarked. Return the run number, or None if there are none."""
        new_files_df = files_df.join(self.loaded_files(), "file_id", "left_anti")
        return self._run(
            new_files_df.select("file_id", lit(False).alias("withdrawn")), records_df
        )

    def load_current(self, files_df: DataFrame, records_df: DataFrame) -> int | None:
        """Like :meth:`load_new`, but a file redelivered under the same name replaces the old version.

        A superseded version is only detected and withdrawn if it is present in ``files_df``.
        """
        current_df = get_latest_file_versions(files_df).select(
            "file_id", lit(True).alias("is_current")
        )
        changes_df = (
            files_df.join(current_df, "file_id", "left")
            .join(self.loaded_files(), "file_id", "left")
            .filter(isnull("is_current") == isnotnull(RUN_NO_COLUMN))
            .select("file_id", isnull("is_current").alias("withdrawn"))
        )
        return self._run(changes_df, records_df)

    def loaded_files(self) -> DataFrame:
        """Return the files currently loaded in the datasets, with the ``run_no`` that loaded them."""
        latest_df = deduplicate_by_key(
            self._bookmarks.read(_BOOKMARK_SCHEMA), ["file_id"], [desc(RUN_NO_COLUMN)]
        )
        return latest_df.filter(~col("withdrawn")).select("file_id", RUN_NO_COLUMN)

    def homes(self) -> DataFrame:
        """Return the rows of all bookmarked runs, with their ``dataset`` and ``run_no``."""
        schema = cast_record_types(empty_table(self.spark, "property_rows")).schema
        run_numbers = self._bookmarks.numbers()
        return union_all(
            [
                self._dataset(name)
                .read(schema, run_numbers)
                .withColumn(DATASET_COLUMN, lit(name))
                for name in self.curation.datasets
            ]
        )

    @property
    def _bookmarks(self) -> IncrementalTable:
        return IncrementalTable(
            self.spark, join(self.root, "_bookmarks"), RUN_NO_COLUMN
        )

    def _dataset(self, name: str) -> IncrementalTable:
        return IncrementalTable(self.spark, join(self.root, name), RUN_NO_COLUMN)

    def _run(self, changes_df: DataFrame, records_df: DataFrame) -> int | None:
        changes_df = materialize(changes_df)
        new_file_id = when(~col("withdrawn"), col("file_id"))
        min_file_id, max_file_id, withdrawn_count = changes_df.agg(
            F.min(new_file_id), F.max(new_file_id), count_if("withdrawn")
        ).first()
        if min_file_id is None and not withdrawn_count:
            return None
        run_no = (self._bookmarks.last() or 0) + 1

        # The range predicate is pushed down to the scan, so it can skip row groups of older files.
        in_range_df = records_df.filter(
            col("file_id").between(lit(min_file_id), lit(max_file_id))
        )
        new_records_df = _filter_by_files(
            in_range_df, changes_df.filter(~col("withdrawn")), "semi"
        )
        datasets = self.curation.split(new_records_df)
        IncrementalOutputs(self.root, column=RUN_NO_COLUMN, number=run_no).write(
            datasets
        )
        if withdrawn_count:
            self._withdraw(
                changes_df.filter("withdrawn"),
                datasets.combined.drop(DATASET_COLUMN).schema,
            )
        self._bookmarks.write(run_no, changes_df)
        return run_no

    def _withdraw(self, files_df: DataFrame, schema: StructType) -> None:
        """Remove these files' rows by rewriting the runs that loaded them. Other runs are not read."""
        withdrawn_df = materialize(
            self.loaded_files().join(files_df, "file_id", "left_semi")
        )
        for (run_no,) in withdrawn_df.select(RUN_NO_COLUMN).distinct().collect():
            for dataset in map(self._dataset, self.curation.datasets):
                recover_pending_replacements(self.spark, dataset.location(run_no))
                run_df = dataset.read(schema, [run_no]).drop(RUN_NO_COLUMN)
                dataset.write(run_no, _filter_by_files(run_df, withdrawn_df, "anti"))


def _filter_by_files(df: DataFrame, files_df: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the rows whose ``file_id`` is in ``files_df``."""
    file_ids_df = files_df.select("file_id")
    filtered_df = lookup_join(
        df, file_ids_df, ["file_id"], spread_by=["row_id"], how=how
    )
    return filtered_df.select(*df.columns)
