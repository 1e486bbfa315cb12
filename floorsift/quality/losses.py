"""Reports on the records dropped at each cleaning step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from floorsift.functions.casts import read_float
from floorsift.functions.text import normalize_label
from floorsift.plans.curation import (
    AREA_COLUMN,
    AREA_KNOWN_COLUMN,
    DEFAULT_RULES,
    CurationRules,
)
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize

_ROUTES = [*DEFAULT_RULES.datasets, "unrouted"]


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning step, for every file."""
    files = read_table(spark, data_dir, "source_files").select("file_id", "file_name")
    counts = compute_funnel(read_table(spark, data_dir, "property_rows"))
    return files.join(counts, "file_id", "full").fillna(0)


def compute_funnel(records: DataFrame) -> DataFrame:
    """Compute the funnel counts for each non-empty file in a single scan."""
    is_complete = isnotnull(AREA_COLUMN) & isnotnull(AREA_KNOWN_COLUMN)
    meets_minimum = coalesce(col("area") >= DEFAULT_RULES.minimum_area, lit(False))
    # Rows that fail the filter need no deduplication, so they form a single group per file.
    groups = (
        records.withColumn("area", when(is_complete, read_float(AREA_COLUMN)))
        .withColumn("large", meets_minimum)
        .groupBy("file_id", "large", when(col("large"), col("uprn")))
        .agg(
            count("*").alias("raw_rows"),
            count_if(is_complete).alias("present_rows"),
            count("area").alias("numeric_rows"),
            min_by(_route_index(), "row_id").alias("route"),
        )
    )
    return groups.groupBy("file_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("raw_rows", "present_rows", "numeric_rows")
        ),
        F.sum(when(col("large"), col("raw_rows")).otherwise(0)).alias("large_rows"),
        count_if("large").alias("unique_rows"),
        *(
            expr(f"count_if(large AND route = {route_index}) AS {name}_rows")
            for route_index, name in enumerate(_ROUTES)
        ),
    )


def unrouted_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels that the split drops, flagging those that match a dataset once normalized."""
    label_counts = materialize(
        DEFAULT_RULES.survivors(read_table(spark, data_dir, "property_rows"))
        .groupBy("property_type")
        .agg(
            count("*").alias("row_count"), count_distinct("file_id").alias("file_count")
        )
    )
    return label_counts.filter(isnull(DEFAULT_RULES.dataset())).withColumns(
        {
            "share": col("row_count") / label_counts.agg(F.sum("row_count")).scalar(),
            "near_dataset": DEFAULT_RULES.dataset(normalize_label("property_type")),
        }
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = range(40, 201, 10)
) -> DataFrame:
    """Compute each dataset's row count for a range of minimum floor area thresholds.

    The record kept by deduplication can change with the threshold. One aggregation finds it for
    all thresholds at once, so the records are scanned and shuffled only once.
    """
    thresholds = [int(threshold) for threshold in thresholds]
    records = read_table(spark, data_dir, "property_rows")
    first_route_aggs = [
        expr(f"min_by(route, if(area >= {threshold}, row_id, NULL)) AS route_{index}")
        for index, threshold in enumerate(thresholds)
    ]
    totals = [
        expr(
            f"struct({threshold} AS minimum_area, "
            + ", ".join(
                f"count_if(route_{index} = {route_index}) AS {name}_rows"
                for route_index, name in enumerate(_ROUTES)
            )
            + ")"
        )
        for index, threshold in enumerate(thresholds)
    ]
    return (
        CurationRules(minimum_area=min(thresholds))
        .qualifying(records)
        .withColumns({"area": read_float(AREA_COLUMN), "route": _route_index()})
        .groupBy("file_id", "uprn")
        .agg(*first_route_aggs)
        .agg(array(*totals).alias("totals"))
        .select(inline("totals"))
    )


def _route_index() -> Column:
    """Return a record's index in ``_ROUTES``. A numeric type keeps aggregations hash-based."""
    cases = (
        when(col("property_type") == label, index)
        for index, label in enumerate(DEFAULT_RULES.routes.values())
    )
    return coalesce(*cases, lit(len(DEFAULT_RULES.routes))).cast("byte")
