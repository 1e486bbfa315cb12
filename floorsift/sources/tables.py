"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floorsift.storage import join, escape_globs

# The columns of a property record, in the order of the standard CSV header.
RECORD_COLUMNS = (
    "id",
    "uprn",
    "address",
    "postcode",
    "administrative_area",
    "property_type",
    "built_year",
    "habitable_rooms",
    "total_floor_area",
    "total_floor_area_known",
    "surveyed_on",
    "notes",
)

SCHEMAS = {
    # Raw records before cleaning. row_id is unique and increases in load order.
    "property_rows": "row_id long, file_id long, delivered_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in RECORD_COLUMNS),
    # The source files for property_rows, including those without rows.
    "source_files": "file_id long, file_name string, sender string, delivered_at timestamp_ntz",
    # Objects waiting in landing buckets. body is null if the object could not be fetched.
    "bucket_objects": (
        "object_id long, bucket_name string, object_key string, modified_at timestamp_ntz, "
        "body binary"
    ),
    # Rows that previous runs appended to the flats and houses datasets.
    "published_homes": (
        "uprn string, dataset string, address string, postcode string, "
        "administrative_area string, total_floor_area float, total_floor_area_known int, "
        "written_at timestamp_ntz"
    ),
    # An inventory of output storage. footer_columns is null unless the object is Parquet.
    "output_files": (
        "output_id long, database_name string, object_key string, size_bytes long, "
        "row_count long, written_at timestamp_ntz, "
        "footer_columns array<struct<column_name: string, data_type: string>>"
    ),
    # An export of the catalog's table definitions.
    "catalog_columns": (
        "database_name string, table_name string, column_name string, column_no int, "
        "data_type string, is_partition boolean"
    ),
    # The official district names.
    "admin_areas": "administrative_area string, region_name string",
    # Requests to erase a property from all stored data.
    "erasure_requests": "request_id long, uprn string, requested_at timestamp_ntz",
    # Run history: the objects each run listed, the files it loaded and the files it wrote.
    "run_listings": "run_id long, object_key string, modified_at timestamp_ntz",
    "run_loads": "run_id long, file_id long",
    "run_outputs": "run_id long, dataset string, object_key string, row_count long",
}


def table_path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_globs(table_path(data_dir, name))
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty input table, for deriving a plan's output schema."""
    return empty_dataframe(spark, StructType.fromDDL(SCHEMAS[name]))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
