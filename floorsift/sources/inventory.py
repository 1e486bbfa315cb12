"""Build an inventory of a deployment's output storage, with the ``output_files`` table schema."""

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from floorsift.sources.listing import list_objects, spread
from floorsift.storage import Storage

# The Parquet footer metadata key under which Spark stores its schema.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_FOOTER_DDL = "struct<row_count: long, columns: array<struct<column_name: string, data_type: string>>>"


def read_inventory(spark: SparkSession, database_name: str, location: str) -> DataFrame:
    """Return one row per object under ``location``, with its Parquet footer metadata if present.

    Only the footers are read, and they are read on the executors.
    """
    folder = Storage(spark).for_tasks(location)

    @arrow_udf(_FOOTER_DDL)
    def read_footers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root = folder.open()
        column_type = pa.struct({"column_name": pa.string(), "data_type": pa.string()})
        footer_type = pa.struct(
            {"row_count": pa.int64(), "columns": pa.list_(column_type)}
        )
        for keys in batches:
            yield pa.array(
                [_read_footer(file_system, f"{root}/{k}") for k in keys.to_pylist()],
                footer_type,
            )

    return (
        spread(list_objects(spark, location))
        .withColumn("footer", read_footers("object_key"))
        .select(
            xxhash64(lit(database_name), "object_key").alias("output_id"),
            lit(database_name).alias("database_name"),
            "object_key",
            "size_bytes",
            "footer.row_count",
            col("modified_at").alias("written_at"),
            col("footer.columns").alias("footer_columns"),
        )
    )


def _read_footer(file_system, path: str) -> dict | None:
    try:
        footer = pq.read_metadata(path, filesystem=file_system)
    except (pa.ArrowInvalid, FileNotFoundError):
        return None
    spark_schema_json = (footer.metadata or {}).get(_SPARK_SCHEMA_KEY)
    if spark_schema_json:
        schema = StructType.fromJson(json.loads(spark_schema_json))
    else:
        schema = from_arrow_schema(
            footer.schema.to_arrow_schema(), prefer_timestamp_ntz=True
        )
    columns = [(field.name, field.dataType.simpleString()) for field in schema]
    return {"row_count": footer.num_rows, "columns": columns}
