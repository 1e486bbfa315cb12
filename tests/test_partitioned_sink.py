"""Tests for single-commit partitioned writes and SQL reads of partition values of any length."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from floorsift.jobs.bucket import curate_and_register
from floorsift.sinks.outputs import DatasetOutputs
from floorsift.sinks.parquet import is_complete, read_parquet, write_parquet
from floorsift.storage import Storage
from floorsift.workspace import unique_name
from tests.support.buckets import HEADER, make_bucket
from tests.support.stops import SimulatedCrash

LONG_DISTRICT = "x" * 300


@pytest.fixture
def rows(spark):
    """Return a DataFrame with a normal and an overlong district, with _SUCCESS markers enabled."""
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    return session.sql(
        f"VALUES (1, 'Avon'), (2, '{LONG_DISTRICT}') AS homes(id, district)"
    )


def test_write_marked_complete_contains_all_rows(rows, tmp_path, stop_at):
    path = str(tmp_path / "homes")
    stop_at(DataFrameWriter, "parquet", 2)
    stop_at(Storage, "touch", 1)
    with pytest.raises(SimulatedCrash):
        write_parquet(rows, path, ["district"])
    assert (tmp_path / "homes" / "_SUCCESS").exists() and is_complete(
        rows.sparkSession, path
    )
    stored_df = read_parquet(rows.sparkSession, path, rows.schema, ["district"])
    assert sorted(stored_df.collect()) == rows.collect()


@pytest.mark.parametrize("failing", [1, 2])
def test_write_failing_on_any_row_is_not_marked_complete(rows, tmp_path, failing):
    path = str(tmp_path / "homes")
    failing_expr = when(col("id") == failing, raise_error("stopped")).otherwise(
        col("id")
    )
    with pytest.raises(PySparkException):
        write_parquet(
            rows.repartition(2).withColumn("id", failing_expr), path, ["district"]
        )
    assert not is_complete(rows.sparkSession, path) and not list(
        tmp_path.rglob("*.parquet")
    )


def test_sql_view_returns_full_district_and_prunes_partitions(spark, tmp_path):
    districts = [LONG_DISTRICT, "Avon", "Ely", None, "a~" + "0" * 64]
    lines = "".join(f"{n},flat,90,1,{name or ''}\n" for n, name in enumerate(districts))
    location = make_bucket(tmp_path, {"a.csv": f"{HEADER}{lines}9,house,90,1,Avon\n"})
    database = unique_name("long")
    outputs = DatasetOutputs(f"{location}/output", partition_by=("district",))
    for _ in range(2):
        curate_and_register(spark, location, database, outputs=outputs)
    view = f"{database}.flats_in_full"
    assert spark.table(view).columns == HEADER.strip().split(",")
    view_rows = spark.sql(f"SELECT district FROM {view} ORDER BY uprn").collect()
    assert [district for (district,) in view_rows] == districts

    # Corrupt this partition so that any query that does not prune it fails.
    next((tmp_path / "output/flats/district=Ely").glob("*.parquet")).write_bytes(
        b"junk"
    )
    for uprn, district in enumerate(districts[:2]):
        matched_rows = spark.sql(
            f"SELECT uprn FROM {view} WHERE district = ?", [district]
        ).collect()
        assert matched_rows == [(str(uprn),)]


def test_write_rejects_helper_column_name_collision(rows, tmp_path):
    with pytest.raises(ValueError, match="district_in_full"):
        write_parquet(
            rows.withColumn("district_in_full", lit("x")), str(tmp_path), ["district"]
        )
