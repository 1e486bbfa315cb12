"""Tests for catalog registration and for querying the registered tables."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from floorsift.catalog.crawl import (
    Deployments,
    crawl,
    crawl_output_tables,
    recrawl_update_catalog,
)
from floorsift.catalog.definitions import describe, full_name
from floorsift.catalog.folders import register_folders
from floorsift.names import catalog_name
from floorsift.sources.inventory import read_inventory
from floorsift.workspace import unique_name
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def database():
    return unique_name("catalog")


def write_parquet(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def group_by_table(report_df, deployments):
    def get_table_name(row):
        database = deployments.database(row["database_name"])
        return full_name(database, catalog_name(row["table_name"]))

    return plain.group_by(collect_rows(report_df), get_table_name)


def test_crawl_report_matches_registered_tables(spark, awkward_dir):
    deployments = Deployments.trial(spark)
    report_df = crawl_output_tables(spark, awkward_dir, deployments)
    for table, columns in group_by_table(report_df, deployments).items():
        assert spark.catalog.tableExists(table) == columns[0]["registered"]
        if columns[0]["registered"]:
            assert spark.catalog.getTable(table).tableType == "EXTERNAL"
            assert dict(spark.table(table).dtypes) == {
                column["column_name"]: column["data_type"] for column in columns
            }
    houses_table = full_name(deployments.database("live"), "houses")
    assert set(describe(spark, houses_table)["partition_columns"]) == {
        "administrative_area",
        "year",
    }


def test_recrawl_report_matches_registered_column_types(spark, awkward_dir, caplog):
    deployments = Deployments.trial(spark)
    with caplog.at_level(logging.WARNING, "floorsift"):
        report_df = recrawl_update_catalog(spark, awkward_dir, deployments)
    assert (
        "live.vanished have vanished" in caplog.text and "Column gone of" in caplog.text
    )
    tables = group_by_table(report_df, deployments)
    assert (
        len({column["change"] for columns in tables.values() for column in columns})
        == 8
    )
    for table, columns in tables.items():
        expected_types = {
            c["column_name"]: c["new_type"] for c in columns if c["new_type"]
        }
        registered_types = (
            spark.table(table).dtypes if spark.catalog.tableExists(table) else []
        )
        assert dict(registered_types) == expected_types


def test_new_column_is_added_in_place(spark, tmp_path, database):
    write_parquet(tmp_path / "flats" / "1.parquet", uprn=["1"])
    (table,) = register_folders(spark, str(tmp_path), database).values()
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES (steward = 'housing')")
    assert spark.table(table).count() == 1
    write_parquet(tmp_path / "flats" / "2.parquet", postcode=["AB1"], uprn=["2"])
    register_folders(spark, str(tmp_path), database)
    expected = [{"uprn": "1", "postcode": None}, {"uprn": "2", "postcode": "AB1"}]
    assert_same_rows(spark.table(table), expected)
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {table} (steward)").first()["value"] == "housing"
    )


def test_column_type_changes_in_place_once_consistent_across_files(
    spark, tmp_path, database
):
    write_parquet(tmp_path / "flats" / "1.parquet", area=[90], old=["x"])
    (table,) = register_folders(spark, str(tmp_path), database).values()
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES (steward = 'housing')")
    write_parquet(tmp_path / "flats" / "2.parquet", area=["91"])
    assert register_folders(spark, str(tmp_path), database) == {}
    assert spark.table(table).dtypes == [("area", "bigint"), ("old", "string")]

    write_parquet(tmp_path / "flats" / "1.parquet", area=["90"])
    register_folders(spark, str(tmp_path), database)
    assert_same_rows(
        spark.table(table), [{"area": "90", "old": None}, {"area": "91", "old": None}]
    )
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {table} (steward)").first()["value"] == "housing"
    )


def test_registering_new_location_updates_table_location_and_layout(
    spark, tmp_path, database
):
    write_parquet(
        tmp_path / "old place" / "flats" / "1.parquet", uprn=["1"], district=["a"]
    )
    write_parquet(
        tmp_path / "new place" / "flats" / "district=b" / "2.parquet", uprn=["2"]
    )
    (table,) = register_folders(spark, str(tmp_path / "old place"), database).values()
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES (steward = 'housing')")
    register_folders(spark, str(tmp_path / "old place"), database)
    assert describe(spark, table)["table_properties"]["steward"] == "housing"

    register_folders(spark, str(tmp_path / "new place"), database)
    assert_same_rows(spark.table(table), [{"uprn": "2", "district": "b"}])
    assert (tmp_path / "old place" / "flats" / "1.parquet").exists()


def test_crawl_does_not_drop_table_when_partitioning_changes(
    spark, tmp_path, database, caplog
):
    write_parquet(tmp_path / "flats" / "year=2024" / "1.parquet", uprn=["1"])
    write_parquet(tmp_path / "houses" / "1.parquet", uprn=["2"])
    tables = register_folders(spark, str(tmp_path), database)
    for table in tables.values():
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES (steward = 'housing')")
    (tmp_path / "flats").rename(tmp_path / "_swap")
    (tmp_path / "houses").rename(tmp_path / "flats")
    (tmp_path / "_swap").rename(tmp_path / "houses")
    with caplog.at_level(logging.ERROR, "floorsift"):
        register_folders(spark, str(tmp_path), database)
    assert caplog.text.count("redefine it") == 2
    for table in tables.values():
        assert describe(spark, table)["table_properties"]["steward"] == "housing"
        assert spark.table(table).columns == ["uprn", "year"]
    assert_same_rows(spark.table(tables["houses"]), [{"uprn": "1", "year": "2024"}])

    register_folders(spark, str(tmp_path), database, redefine=True)
    assert_same_rows(spark.table(tables["flats"]), [{"uprn": "2", "year": None}])
    assert describe(spark, tables["houses"])["partition_columns"] == ["year"]


def test_partition_column_type_changes_in_place(spark, tmp_path, database):
    write_parquet(tmp_path / "flats" / "year=007" / "1.parquet", uprn=["1"])
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(
        f"CREATE TABLE {database}.flats (uprn string, year int) USING parquet "
        f"PARTITIONED BY (year) LOCATION '{tmp_path}/flats' TBLPROPERTIES (steward = 'housing')"
    )
    (table,) = register_folders(spark, str(tmp_path), database).values()
    assert_same_rows(spark.table(table), [{"uprn": "1", "year": "007"}])
    assert describe(spark, table)["table_properties"]["steward"] == "housing"


def test_managed_table_is_never_redefined(spark, tmp_path, database):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.flats")
    write_parquet(tmp_path / "flats" / "1.parquet", uprn=["1"])
    with pytest.raises(ValueError, match="managed"):
        register_folders(spark, str(tmp_path), database)
    assert spark.table(f"{database}.flats").count() == 3


def test_missing_folder_logs_warning_and_keeps_table(spark, tmp_path, database, caplog):
    write_parquet(tmp_path / "before" / "houses" / "1.parquet", uprn=["1"])
    (table,) = register_folders(spark, str(tmp_path / "before"), database).values()
    with caplog.at_level(logging.WARNING, "floorsift"):
        assert register_folders(spark, str(tmp_path / "after"), database) == {}
    assert "houses have vanished" in caplog.text and spark.catalog.tableExists(table)


def test_crawling_real_storage_inventory_registers_queryable_tables(spark, tmp_path):
    output_dir = tmp_path / "stock" / "output"
    homes_df = spark.sql("SELECT '1' AS uprn, float(90) AS area, '007' AS district")
    homes_df.write.partitionBy("district").parquet(str(output_dir / "flats"))
    write_parquet(
        output_dir / "flats" / "district=a%2Fb" / "2.parquet", uprn=["2"], rooms=[3]
    )
    (output_dir / "flats" / "_SUCCESS").touch()
    write_parquet(output_dir / "flats" / "_temporary" / "3.parquet", scratch=[1])

    inventory_df = read_inventory(spark, "stock", str(tmp_path / "stock"))
    row_counts = {
        row["object_key"]: row["row_count"] for row in collect_rows(inventory_df)
    }
    assert (
        row_counts["output/flats/_SUCCESS"] is None
        and sum(filter(None, row_counts.values())) == 3
    )
    deployments = Deployments(str(tmp_path), unique_name("real"))
    crawl(inventory_df, deployments)
    assert_same_rows(
        spark.table(full_name(deployments.database("stock"), "flats")),
        [
            {"uprn": "1", "area": 90.0, "rooms": None, "district": "007"},
            {"uprn": "2", "area": None, "rooms": 3, "district": "a/b"},
        ],
    )
