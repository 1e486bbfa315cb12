"""Write and read the input tables without Spark."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from floorsift.sources.tables import RECORD_COLUMNS

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")

ARROW_SCHEMAS = {
    "property_rows": {"row_id": LONG, "file_id": LONG, "delivered_at": TIME}
    | dict.fromkeys(RECORD_COLUMNS, TEXT),
    "source_files": {
        "file_id": LONG,
        "file_name": TEXT,
        "sender": TEXT,
        "delivered_at": TIME,
    },
    "bucket_objects": {
        "object_id": LONG,
        "bucket_name": TEXT,
        "object_key": TEXT,
        "modified_at": TIME,
        "body": pa.binary(),
    },
    "published_homes": dict.fromkeys(
        ["uprn", "dataset", "address", "postcode", "administrative_area"], TEXT
    )
    | {
        "total_floor_area": pa.float32(),
        "total_floor_area_known": pa.int32(),
        "written_at": TIME,
    },
    "output_files": {
        "output_id": LONG,
        "database_name": TEXT,
        "object_key": TEXT,
        "size_bytes": LONG,
        "row_count": LONG,
        "written_at": TIME,
        "footer_columns": pa.list_(pa.struct({"column_name": TEXT, "data_type": TEXT})),
    },
    "catalog_columns": dict.fromkeys(
        ["database_name", "table_name", "column_name"], TEXT
    )
    | {"column_no": pa.int32(), "data_type": TEXT, "is_partition": pa.bool_()},
    "admin_areas": {"administrative_area": TEXT, "region_name": TEXT},
    "erasure_requests": {"request_id": LONG, "uprn": TEXT, "requested_at": TIME},
    "run_listings": {"run_id": LONG, "object_key": TEXT, "modified_at": TIME},
    "run_loads": {"run_id": LONG, "file_id": LONG},
    "run_outputs": {
        "run_id": LONG,
        "dataset": TEXT,
        "object_key": TEXT,
        "row_count": LONG,
    },
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns omitted from a row are null."""
    table = make_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write each input table as three Parquet files. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        (folder / f"{table_name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = make_arrow_table(table_name, rows.get(table_name, [])[part::3])
            pq.write_table(
                table, folder / f"{table_name}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB with all input tables registered."""
    with duckdb.connect() as connection:
        for table_name in ARROW_SCHEMAS:
            connection.register(
                table_name, pq.read_table(Path(data_dir) / f"{table_name}.parquet")
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def record(
    row_id: int, uprn: str | None = "12", area: str | None = "100", **overrides
) -> dict:
    """Build a ``property_rows`` row, defaulting to a flat with a known floor area in file 1."""
    return {
        "row_id": row_id,
        "file_id": 1,
        "delivered_at": datetime(2024, 1, 1),
        "uprn": uprn,
        "property_type": "flat",
        "total_floor_area": area,
        "total_floor_area_known": "1",
    } | overrides
