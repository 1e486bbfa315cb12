"""Cluster records that describe the same property."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from floorsift.functions.text import is_real_uprn, place
from floorsift.operators.components import connected_components
from floorsift.operators.joins import skew_join
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize


def link_property_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a cluster of records linked transitively by UPRN or address.

    Each UPRN and address is represented by its lowest ``row_id``. Most records have the same
    representative for both, so the graph only needs edges for the few where the two differ.
    """
    records = materialize(
        read_table(spark, data_dir, "property_rows").select(
            "row_id",
            when(is_real_uprn("uprn"), col("uprn")).alias("uprn"),
            place("address", "postcode").alias("place"),
        )
    )
    record_edges = materialize(
        _with_first_row_id(
            _with_first_row_id(records, records, "uprn"), records, "place"
        ).select(
            "row_id",
            coalesce("first_of_uprn", "first_of_place", "row_id").alias("node"),
            col("first_of_place").alias("neighbour"),
        )
    )
    components = connected_components(record_edges.select("node", "neighbour"))
    cluster_id = coalesce("component", "node").alias("cluster_id")
    clustered = skew_join(
        record_edges, components, ["node"], spread_by=["row_id"], how="left"
    )
    clustered = materialize(clustered.select("row_id", cluster_id))
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count("*").alias("cluster_rows")
    )
    return skew_join(
        clustered, cluster_sizes, ["cluster_id"], spread_by=["row_id"]
    ).select("row_id", "cluster_id", "cluster_rows")


def _with_first_row_id(df: DataFrame, records: DataFrame, key: str) -> DataFrame:
    first_row_ids = records.groupBy(key).agg(F.min("row_id").alias(f"first_of_{key}"))
    return skew_join(
        df, first_row_ids, [key], spread_by=["row_id"], how="left", keys_like=records
    )
