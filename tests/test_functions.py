"""Tests for column expressions against a Python reference, on generated and hand-picked strings."""

import csv as python_csv
import io
from urllib.parse import unquote

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from floorsift.functions import csv
from floorsift.functions.casts import read_float, read_int
from floorsift.functions.text import is_real_uprn, percent_decode
from floorsift.names import catalog_name, column_names
from tests.support import plain
from tests.support.awkward import AREAS, FLAGS
from tests.support.compare import assert_same_rows

# Each Hypothesis example triggers a Spark job, so test a whole batch of values per example.
batch_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def text_batches(alphabet, max_size):
    return st.lists(st.text(alphabet, max_size=max_size), min_size=300, max_size=300)


def assert_expression_results(spark, column_fn, values, expected):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    assert_same_rows(
        df.select("value", column_fn(col("value")).alias("result")),
        [{"value": value, "result": result} for value, result in zip(values, expected)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_return_null_for_malformed_strings_regardless_of_ansi_mode(spark, ansi):
    values = [
        *AREAS,
        *FLAGS,
        ".",
        "-",
        "-2147483648",
        "0" * 30 + "7",
        "0.99999999999999999999",
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert_expression_results(session, read_float, values, map(plain.as_float, values))
    assert_expression_results(session, read_int, values, map(plain.as_int, values))


def test_casts_match_known_values(spark):
    assert_expression_results(
        spark,
        read_float,
        ["79.999999", " 90 ", "1e2", "1,200"],
        [80.0, 90.0, 100.0, None],
    )
    assert_expression_results(
        spark, read_int, ["1.0", ".5", "1e2", "2147483648"], [1, 0, None, None]
    )


@batch_settings
@given(text_batches("0129.+-eEfd \tn", 5))
def test_casts_match_reference_on_generated_strings(spark, values):
    assert_expression_results(spark, read_float, values, map(plain.as_float, values))
    assert_expression_results(spark, read_int, values, map(plain.as_int, values))


@batch_settings
@given(text_batches("001 ９\n", 4))
def test_uprn_validation_matches_reference(spark, values):
    assert_expression_results(
        spark, is_real_uprn, [*values, None], map(plain.is_real, [*values, None])
    )


@batch_settings
@given(
    st.lists(
        st.lists(st.text('a,;" \\é', max_size=4), min_size=1, max_size=4), min_size=150
    )
)
def test_csv_fields_round_trip(spark, records):
    def format_csv_line(fields, separator, quoting):
        buffer = io.StringIO()
        python_csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    for separator, quoting in [
        (",", python_csv.QUOTE_MINIMAL),
        (";", python_csv.QUOTE_ALL),
    ]:
        lines = [format_csv_line(fields, separator, quoting) for fields in records]

        def round_trip(line, separator=separator):
            return csv.split_fields(csv.join_fields(csv.split_fields(line, separator)))

        assert_expression_results(spark, round_trip, lines, records)


def test_long_quoted_field_is_not_truncated(spark):
    note = 'say ""so"", ' * 50_000
    assert_expression_results(
        spark, csv.split_fields, [f'1,"{note}",'], [["1", note.replace('""', '"'), ""]]
    )


def test_percent_decode_preserves_plus_signs_and_malformed_escapes(spark):
    values = ["a%2Fb", "%C3%A9+%c3%a9", "100%", "%zz%4", "%25%32%30", "é%20", ""]
    assert_expression_results(spark, percent_decode, values, map(unquote, values))


def test_catalog_names_are_valid_and_distinct():
    names = [
        catalog_name(text)
        for text in ["flats", "Flats", "park home", "park-home", "", "_x"]
    ]
    assert names[0] == "flats" and len(set(names)) == len(names)
    assert all(name.replace("_", "").isalnum() and name[0] != "_" for name in names)


def test_column_name_collisions_prefer_lowercase_name():
    header = ["ID", "id", "", "id", "dataset", "Notes"]
    expected = ["ID_1", "id", "column_3", "id_4", "dataset_5", "Notes"]
    assert column_names(header, ["dataset"]) == expected
