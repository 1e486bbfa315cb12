"""Tests for the curation rules and underlying cleaning operators, using hand-written records."""

import math

import pytest

from floorsift.operators.cleaning import (
    filter_by_minimum,
    drop_null_rows,
    have_same_schema,
    union_all,
)
from floorsift.plans.curation import (
    AREA_COLUMN,
    AREA_KNOWN_COLUMN,
    DEFAULT_RULES,
    CurationRules,
    cast_record_types,
)
from floorsift.sinks.sizing import DEFAULT_SIZING, FileSizing
from floorsift.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_input_df, record


def kept(spark, records, rules=DEFAULT_RULES) -> dict[int, str]:
    homes_df = rules.homes(make_input_df(spark, "property_rows", records))
    return {row["row_id"]: row["dataset"] for row in collect_rows(homes_df)}


def test_minimum_area_is_inclusive_and_compared_as_float32(spark):
    areas = ["80", "79.999999", "NaN", "inf", "79.99", "n/a", "", None]
    assert set(
        kept(spark, [record(n, str(n), area) for n, area in enumerate(areas)])
    ) == {0, 1, 2, 3}


def test_any_non_null_area_known_flag_is_accepted(spark):
    records = [
        record(n, str(n), **{AREA_KNOWN_COLUMN: flag})
        for n, flag in enumerate(["0", "yes", None])
    ]
    homes = collect_rows(
        DEFAULT_RULES.homes(make_input_df(spark, "property_rows", records))
    )
    assert {row["row_id"]: row[AREA_KNOWN_COLUMN] for row in homes} == {0: 0, 1: None}


def test_deduplicates_after_filter_and_before_split(spark):
    records = [
        record(1, "small first", "50"),
        record(2, "small first", "120"),
        record(3, "bungalow first", property_type="bungalow"),
        record(4, "bungalow first"),
        record(5, "both", property_type="house"),
        record(6, "both"),
    ]
    assert kept(spark, records) == {2: "flats", 5: "houses"}


def test_deduplicates_on_exact_uprn_string_within_each_file(spark):
    records = [record(1, "12"), record(2, "012"), record(3, None), record(4, None)]
    records += [record(5, "12", file_id=2), record(6, "13", property_type="Flat")]
    assert set(kept(spark, records)) == {1, 2, 3, 5}
    assert set(kept(spark, records, CurationRules(scope=()))) == {1, 2, 3}


def test_minimum_area_and_routes_are_configurable(spark):
    rules = CurationRules(minimum_area=30, routes={"cabins": "park home"})
    records = [record(1, "1", "35", property_type="park home"), record(2, "2", "35")]
    assert kept(spark, records, rules) == {1: "cabins"}


def test_both_datasets_are_typed_even_when_empty(spark):
    datasets = DEFAULT_RULES.split(
        make_input_df(spark, "property_rows", [record(1, area="44")])
    )
    assert datasets.names == ("flats", "houses")
    assert have_same_schema([datasets["flats"], datasets["houses"]])
    assert {(AREA_COLUMN, "float"), (AREA_KNOWN_COLUMN, "int")} <= set(
        datasets["flats"].dtypes
    )
    assert datasets["flats"].isEmpty() and datasets["houses"].isEmpty()
    with pytest.raises(KeyError):
        datasets["bungalows"]


def test_dataframes_are_deduplicated_independently_and_keep_extra_columns(spark):
    schema = f"serial long, uprn string, property_type string, {AREA_COLUMN} string, {AREA_KNOWN_COLUMN} string"
    duplicate_rows = [(9, "7", "flat", "81", "1"), (3, "7", "house", "99", "0")]
    duplicates_df = spark.createDataFrame(duplicate_rows, schema)
    below_minimum_df = spark.createDataFrame([(4, "8", "flat", "30", "1")], schema)
    datasets = DEFAULT_RULES.split_frames(
        [duplicates_df, below_minimum_df, duplicates_df]
    )
    assert datasets["flats"].isEmpty()
    assert datasets["houses"].collect() == [(3, "7", "house", 99.0, 0)] * 2
    with pytest.raises(ValueError, match="different schemas"):
        DEFAULT_RULES.split_frames([duplicates_df, below_minimum_df.drop("serial")])


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward_dir):
    records_df = read_table(spark, awkward_dir, "property_rows")
    cleaned_rows = collect_rows(DEFAULT_RULES.survivors(records_df))
    assert_same_rows(
        DEFAULT_RULES.survivors(records_df.repartition(7, "notes", "id")), cleaned_rows
    )
    non_null_flag_df = DEFAULT_RULES.survivors(records_df).dropna(
        subset=[AREA_KNOWN_COLUMN]
    )
    assert_same_rows(
        DEFAULT_RULES.survivors(non_null_flag_df),
        [r for r in cleaned_rows if r[AREA_KNOWN_COLUMN] is not None],
    )


def test_filter_by_minimum_supports_string_and_numeric_columns(spark):
    records_df = make_input_df(
        spark, "property_rows", [record(1, area="80.5"), record(2, area="9")]
    )
    assert [
        row[AREA_COLUMN]
        for row in collect_rows(filter_by_minimum(records_df, AREA_COLUMN, 80))
    ] == ["80.5"]
    assert [
        row[AREA_COLUMN]
        for row in collect_rows(
            filter_by_minimum(cast_record_types(records_df), AREA_COLUMN, 80)
        )
    ] == [80.5]


def test_drop_null_rows_keeps_nan(spark):
    records_df = cast_record_types(
        make_input_df(
            spark, "property_rows", [record(1, area="NaN"), record(2, area=None)]
        )
    )
    (row,) = collect_rows(drop_null_rows(records_df, [AREA_COLUMN]))
    assert math.isnan(row[AREA_COLUMN])


def test_schemas_must_match_on_column_names_order_and_types(spark):
    df = spark.sql("SELECT 1 AS a, 'x' AS b")
    assert have_same_schema([]) and have_same_schema(
        [df, df.selectExpr("nullif(a, 1) AS a", "b")]
    )
    for mismatched_df in (
        df.select("b", "a"),
        df.toDF("a", "c"),
        df.selectExpr("'1' a", "b"),
    ):
        assert not have_same_schema([df, df, mismatched_df])


def test_union_is_positional_and_keeps_duplicates(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    assert_same_rows(union_all([df, df, df.toDF("b", "a")]), [{"a": 1, "b": 2}] * 3)
    with pytest.raises(ValueError):
        union_all([])


def test_file_counts_round_down_but_never_to_zero(spark):
    expected_file_counts = {0: 1, 131_072: 1, 262_143: 1, 262_144: 2, 1_000_000: 7}
    assert {
        row_count: DEFAULT_SIZING.files(row_count) for row_count in expected_file_counts
    } == expected_file_counts
    counts_df = spark.sql(f"SELECT explode(array{tuple(expected_file_counts)}) AS n")
    assert (
        dict(
            counts_df.select("n", DEFAULT_SIZING.files_column(counts_df["n"])).collect()
        )
        == expected_file_counts
    )
    assert FileSizing(row_bytes=10, file_bytes=100).files(35) == 3
