"""Find files that contain the same properties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from floorsift.functions.text import is_real_uprn
from floorsift.operators.components import connected_components
from floorsift.operators.joins import skew_join
from floorsift.operators.similar_sets import find_similar_sets
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize


def similar_files(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Find pairs of files with similar sets of valid UPRNs, such as a delivery and its refresh.

    ``similarity`` is the exact Jaccard similarity: intersection size divided by union size.
    """
    valid_records = read_table(spark, data_dir, "property_rows").filter(
        is_real_uprn("uprn")
    )
    set_items = valid_records.select(
        col("file_id").alias("set_id"), col("uprn").alias("item")
    )
    return find_similar_sets(set_items, threshold).toDF(
        "file_id_a", "file_id_b", "similarity"
    )


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share properties, directly or transitively.

    No valid UPRN appears in two groups, so cross-file deduplication can be rerun per group.
    """
    records = read_table(spark, data_dir, "property_rows")
    valid_records = records.filter(is_real_uprn("uprn")).withColumnRenamed(
        "file_id", "node"
    )
    # Link each file to the first file containing the UPRN: one edge per row instead of per pair.
    first_files = (
        valid_records.groupBy("uprn")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("last"))
        .filter(col("neighbour") != col("last"))
    )
    edges = skew_join(valid_records, first_files, ["uprn"], spread_by=["row_id"])
    components = connected_components(edges).toDF("file_id", "component")

    source_files = read_table(spark, data_dir, "source_files").select(
        "file_id", lit(0).alias("rows")
    )
    files = materialize(
        records.select("file_id", lit(1).alias("rows"))
        .union(source_files)
        .groupBy("file_id")
        .agg(F.sum("rows").alias("rows"))
        .join(components, "file_id", "left")
        .select("file_id", "rows", coalesce("component", "file_id").alias("group_id"))
    )
    group_sizes = files.groupBy("group_id").agg(
        count("*").alias("group_files"), F.sum("rows").alias("group_rows")
    )
    return skew_join(files, group_sizes, ["group_id"], spread_by=["file_id"]).select(
        "file_id", "group_id", "group_files", "group_rows"
    )
