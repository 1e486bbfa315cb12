"""Clean raw property records and split them into the flats and houses datasets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
)

from floorsift.functions.casts import is_finite, read_float
from floorsift.names import quoted
from floorsift.operators.cleaning import (
    cast_columns,
    filter_by_minimum,
    drop_null_rows,
    have_same_schema,
    union_all,
)
from floorsift.operators.dedup import deduplicate_by_key
from floorsift.operators.routing import (
    DATASET_COLUMN,
    RoutedDatasets,
    route_name,
    split_by_category,
)
from floorsift.sinks.sizing import DEFAULT_SIZING
from floorsift.sources.tables import RECORD_COLUMNS, read_table

AREA_COLUMN = "total_floor_area"
AREA_KNOWN_COLUMN = "total_floor_area_known"
REQUIRED_COLUMNS = ("uprn", "property_type", AREA_COLUMN, AREA_KNOWN_COLUMN)


@dataclass(frozen=True)
class CurationRules:
    """The cleaning rules. Their order matters: filter, then deduplicate, then split.

    A record below the minimum area never wins deduplication over a qualifying one, but a
    qualifying bungalow can win over a flat with the same id. The whole plan needs one shuffle.

    Attributes:
        minimum_area: the minimum floor area to keep, in square metres.
        routes: maps each dataset to the exact ``property_type`` label routed to it.
        scope: the columns that form the deduplication key with ``uprn``; empty means global.
        prefer: the sort order that decides which duplicate is kept.
    """

    minimum_area: float = 80
    routes: Mapping[str, str] = field(
        default_factory=lambda: {"flats": "flat", "houses": "house"}
    )
    scope: tuple[str, ...] = ("file_id",)
    prefer: tuple[Column | str, ...] = ("row_id",)

    @property
    def datasets(self) -> list[str]:
        return list(self.routes)

    def qualifies(self) -> Column:
        """Return the filter predicate for raw records. Any non-null flag passes, as does a NaN area."""
        return isnotnull(AREA_KNOWN_COLUMN) & coalesce(
            read_float(AREA_COLUMN) >= self.minimum_area, lit(False)
        )

    def dataset(self, label: Column | str = "property_type") -> Column:
        """Return the dataset that a label is routed to, or null if there is none."""
        return route_name(label, self.routes)

    def qualifying(self, records: DataFrame) -> DataFrame:
        """Return the records that pass the filter, without casting their string columns."""
        return filter_by_minimum(
            drop_null_rows(records, [AREA_COLUMN, AREA_KNOWN_COLUMN]),
            AREA_COLUMN,
            self.minimum_area,
        )

    def survivors(self, records: DataFrame) -> DataFrame:
        """Deduplicate qualifying records of any type by scope and ``uprn``, and cast area and flag."""
        return cast_record_types(
            deduplicate_by_key(
                self.qualifying(records), ["uprn", *self.scope], self.prefer
            )
        )

    def route(self, records: DataFrame) -> RoutedDatasets:
        """Route records to datasets by property type."""
        return split_by_category(records, "property_type", self.routes)

    def split(self, records: DataFrame) -> RoutedDatasets:
        """Apply all rules to raw records and return the flats and houses datasets."""
        return self.route(self.survivors(records))

    def homes(self, records: DataFrame) -> DataFrame:
        """Return the output of :meth:`split` as one DataFrame with a ``dataset`` column."""
        return self.split(records).combined

    def split_by_source(self, records: DataFrame, source_column: str) -> RoutedDatasets:
        """Like :meth:`split`, for records that have a source column but no load order.

        Within a source, the duplicate that sorts first by its raw fields is kept, so the result
        does not depend on how the records were partitioned. ``source_column`` is dropped.
        """
        return self.route(
            self.survivors_by_source(records, source_column).drop(source_column)
        )

    def survivors_by_source(self, records: DataFrame, source_column: str) -> DataFrame:
        """Return the records that :meth:`split_by_source` routes, retaining ``source_column``."""
        sort_columns = tuple(
            quoted(name) for name in records.columns if name != source_column
        )
        return replace(self, scope=(source_column,), prefer=sort_columns).survivors(
            records
        )

    def split_frames(self, dfs: Sequence[DataFrame]) -> RoutedDatasets:
        """Like :meth:`split_by_source`, with one DataFrame per source."""
        if not have_same_schema(dfs):
            raise ValueError("the frames have different schemas")
        tagged_dfs = [
            df.withColumn("_source", lit(index)) for index, df in enumerate(dfs)
        ]
        return self.split_by_source(union_all(tagged_dfs), "_source")


DEFAULT_RULES = CurationRules()


def cast_record_types(records: DataFrame) -> DataFrame:
    """Cast the floor area to a float and its flag to an integer."""
    return cast_columns(records, floats=[AREA_COLUMN], integers=[AREA_KNOWN_COLUMN])


def filter_finite_area(records: DataFrame) -> DataFrame:
    """Cast the floor area to a float and keep records where it is finite, regardless of size."""
    return cast_columns(records, floats=[AREA_COLUMN]).filter(is_finite(AREA_COLUMN))


def clean_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flats and houses of at least 80 square metres, deduplicated per source file."""
    flats_and_houses = DEFAULT_RULES.split(read_table(spark, data_dir, "property_rows"))
    return flats_and_houses.combined.select(
        "row_id", "file_id", DATASET_COLUMN, *RECORD_COLUMNS
    )


def cast_floor_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the area and flag of records where both are non-null, without filtering by size."""
    non_null_records = drop_null_rows(
        read_table(spark, data_dir, "property_rows"), [AREA_COLUMN, AREA_KNOWN_COLUMN]
    )
    return cast_record_types(non_null_records).select(
        "row_id", "file_id", "uprn", AREA_COLUMN, AREA_KNOWN_COLUMN
    )


def prune_empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that have rows after the size filter, so later steps can skip the rest."""
    counts = (
        DEFAULT_RULES.qualifying(read_table(spark, data_dir, "property_rows"))
        .groupBy("file_id")
        .agg(count("*").alias("qualifying_rows"))
    )
    files = read_table(spark, data_dir, "source_files").select("file_id", "file_name")
    return files.join(counts, "file_id")


def dedup_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw record for each ``uprn`` in each file, with its number of copies."""
    record = struct("row_id", "id", "property_type", AREA_COLUMN, AREA_KNOWN_COLUMN)
    return (
        read_table(spark, data_dir, "property_rows")
        .groupBy("uprn", "file_id")
        .agg(count("*").alias("copies"), min_by(record, "row_id").alias("kept"))
        .select("file_id", "uprn", "copies", "kept.*")
    )


def output_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's row count, estimated size and planned file count, even if it is empty."""
    counts = [
        struct(
            lit(name).alias(DATASET_COLUMN),
            count_if(col(DATASET_COLUMN) == name).alias("row_count"),
        )
        for name in DEFAULT_RULES.datasets
    ]
    row_count = col("row_count")
    return (
        DEFAULT_RULES.homes(read_table(spark, data_dir, "property_rows"))
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .withColumn("estimated_mb", DEFAULT_SIZING.megabytes_column(row_count))
        .withColumn("planned_files", DEFAULT_SIZING.files_column(row_count))
    )
