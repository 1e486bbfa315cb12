"""Tests for bucket scans: files opened, read counts and error handling. All files are synthetic."""

import csv
import io
import logging
import re
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorsift import cli
from floorsift.jobs.bucket import (
    BucketValidationError,
    curate_bucket,
    curate_validated_bucket,
    load_datasets,
)
from floorsift.sources.bucket import CsvBucket
from floorsift.sources.listing import read_objects
from floorsift.sources.parts import CsvReadOptions, count_quotes, read_parts
from floorsift.sources.retry import RetryPolicy
from floorsift.stores import FolderConfig
from tests.support.buckets import (
    HEADER,
    SAMPLE_HOMES_CSV,
    make_bucket,
    collect_statuses,
)
from tests.support.compare import assert_same_rows, collect_rows

MANY_HOMES_CSV = HEADER + "".join(f"{uprn},flat,90,1,x\n" for uprn in range(3000))
WIDE_CSV = ",".join(map(str, range(30_000))) + "\n" + "x," * 30_000 + "\n"
RETRY_NO_DELAY = RetryPolicy(attempts=3, pause_seconds=0)


def make_file_parts(folder, body: bytes, reading: CsvReadOptions) -> list[dict]:
    (folder / "a.csv").write_bytes(body)
    modified_at = pa.scalar(
        (folder / "a.csv").stat().st_mtime_ns // 1000, pa.timestamp("us")
    )
    metadata = {
        "object_key": "a.csv",
        "size_bytes": len(body),
        "modified_at": modified_at,
    }
    return [
        metadata | {"start": start}
        for start in range(0, max(len(body), 1), reading.part_bytes)
    ]


def read_in_parts(
    folder, body: bytes, reading: CsvReadOptions
) -> tuple[set[str], list[str]]:
    """Read a file in parts as Spark tasks would; return the statuses and the header plus records."""
    parts, bucket = make_file_parts(folder, body, reading), FolderConfig(
        folder.as_uri()
    )
    if reading.multiline:
        (counts_batch,) = count_quotes(
            [pa.RecordBatch.from_pylist(parts)], bucket, reading
        )
        quote_counts = counts_batch["quotes"].to_pylist()
        parts = [
            part | {"in_quotes": sum(quote_counts[:n]) % 2 == 1}
            for n, part in enumerate(parts)
        ]
    batches = read_parts(
        [pa.RecordBatch.from_pylist(parts)], bucket, reading, with_records=True
    )
    rows = [row for batch in batches for row in batch.to_pylist()]
    headers = {row["header"] for row in rows} - {None}
    records = [record for row in rows for record in row["records"]]
    return {row["status"] for row in rows} - {None}, [*headers, *records]


read_options_strategy = partial(
    st.builds,
    CsvReadOptions,
    part_bytes=st.integers(4, 40),
    block_bytes=st.integers(4, 40),
)
CSV_TOKENS = st.sampled_from(
    [b"a", b",", b'"', b" ", b"\n", b"\r\n", "é".encode(), "😀".encode()]
)


@settings(max_examples=300, deadline=None)
@given(
    st.booleans(),
    st.lists(CSV_TOKENS | st.just(b"\xe9"), max_size=40),
    read_options_strategy(),
)
def test_returns_each_line_once_for_any_part_and_block_size(
    tmp_path_factory, has_bom, tokens, reading
):
    body = b"\xef\xbb\xbf" * has_bom + b"".join(tokens)
    statuses, lines = read_in_parts(tmp_path_factory.getbasetemp(), body, reading)
    if b"\xe9" in tokens:
        assert "not_utf8" in statuses
    else:
        expected = [
            line
            for line in re.split("\r?\n", body.decode("utf-8-sig"))
            if line.strip(" ")
        ]
        assert (statuses, lines) == ({"loaded"}, expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.lists(CSV_TOKENS, max_size=6), min_size=2, max_size=3), max_size=5
    ),
    st.sampled_from([b"\n", b"\r\n", b"\n \n"]),
    st.sampled_from(
        [b"", b"\n", b'\n"', b'\n"\n', b'\nx,5" pipe\ny,6" pipe\n', b'\n"a"b,c']
    ),
    read_options_strategy(multiline=st.just(True)),
)
def test_multiline_records_stay_intact_for_any_part_size(
    tmp_path_factory, table, line_end, suffix, reading
):
    def encode_field(tokens: list[bytes]) -> bytes:
        field = b"".join(tokens)
        return (
            b'"%s"' % field.replace(b'"', b'""')
            if re.search(b'[",\r\n]', field)
            else field
        )

    records = [b",".join(map(encode_field, fields)) for fields in table]
    body = b"\xef\xbb\xbf" + line_end.join(records) + suffix
    statuses, actual = read_in_parts(tmp_path_factory.getbasetemp(), body, reading)
    if b'"' in suffix:
        assert "malformed" in statuses
    else:
        assert (statuses, actual) == (
            {"loaded"},
            [record.decode() for record in records],
        )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([b'"a\nb"', b'"\n,"', b'""', b'"""a"', b"a", b"", b'"']),
        max_size=12,
    ),
    st.lists(st.sampled_from([b",", b"\n", b"\r\n"]), min_size=12, max_size=12),
    read_options_strategy(multiline=st.just(True)),
)
def test_split_read_matches_full_read_when_inferred_quote_state_is_correct(
    tmp_path_factory, fields, delimiters, reading
):
    folder = tmp_path_factory.getbasetemp()
    body = b"".join(map(bytes.__add__, fields, delimiters))
    statuses, expected = read_in_parts(folder, body, CsvReadOptions(multiline=True))
    parts = [
        part | {"guesses": True} for part in make_file_parts(folder, body, reading)
    ]
    bucket = FolderConfig(folder.as_uri())
    batches = read_parts(
        [pa.RecordBatch.from_pylist(parts)], bucket, reading, with_records=True
    )
    rows = [row for batch in batches for row in batch.to_pylist()]
    quote_count = 0
    for part_result in (row for row in rows if row["status"]):
        assert quote_count == body.count(b'"', 0, part_result["start"])
        if bool(part_result["guess"]) != quote_count % 2:
            return
        if part_result["status"] != "loaded":
            assert statuses == {part_result["status"]}
            return
        quote_count += part_result["quotes"]
    assert (statuses, expected[1:]) == (
        {"loaded"},
        [r for row in rows for r in row["records"]],
    )


def test_split_multiline_file_is_read_once_unless_inferred_quote_state_is_wrong(
    spark, tmp_path, watch
):
    # This quoted field looks like CSV records and spans entire parts that contain no quotes.
    long_note = "9,flat,90,1,x\n" * 2000
    files = {
        "usual.csv": HEADER
        + "".join(f'{n},flat,90,1,"{n} Elm Way\nYork"\n' for n in range(3000)),
        "misleading.csv": f'{HEADER}1,flat,90,1,"{long_note}"\n2,flat,90,1,y\n',
    }
    folder = watch(make_bucket(tmp_path, files))
    bucket = CsvBucket(
        spark, str(tmp_path), CsvReadOptions(multiline=True, part_bytes=8000)
    )
    load_result = bucket.load()
    assert folder.bytes_read()["usual.csv"] < 1.05 * len(files["usual.csv"])
    expected = [("usual.csv", str(n), f"{n} Elm Way\nYork") for n in range(3000)]
    expected += [("misleading.csv", "1", long_note), ("misleading.csv", "2", "y")]
    actual = load_result.rows().select("source_file", "uprn", "district").collect()
    assert sorted(actual) == sorted(expected)
    for status_df in (load_result.files.table, bucket.check().table):
        counts = dict(status_df.select("object_key", "record_count").collect())
        assert counts == {"usual.csv": 3000, "misleading.csv": 2}


@pytest.mark.parametrize("size", [5, 64, 4096])
def test_record_size_limit_is_independent_of_part_size(tmp_path, size):
    options = CsvReadOptions(max_record_bytes=100, part_bytes=size, block_bytes=size)
    assert read_in_parts(tmp_path, b"a\n" + b"x" * 99 + b"\nb\n", options)[0] == {
        "loaded"
    }
    assert (
        "malformed"
        in read_in_parts(tmp_path, b"a\n" + b"x" * 100 + b"\nb\n", options)[0]
    )


def test_curation_reads_each_csv_byte_once(spark, tmp_path, watch):
    files = {"a.csv": MANY_HOMES_CSV, "_b.csv": SAMPLE_HOMES_CSV, "c.csv": b"\xff\n"}
    folder = watch(make_bucket(tmp_path, files | {"d.xlsx": "PK"}))
    run = curate_bucket(
        spark, str(tmp_path), reading=CsvReadOptions(block_bytes=10_000)
    )
    assert folder.bytes_read() == {name: len(body) for name, body in files.items()}
    assert run.homes().count() == 3002
    assert folder.bytes_read().total() == sum(map(len, files.values()))


def test_hidden_file_is_split_across_tasks(spark, tmp_path, watch):
    folder = watch(make_bucket(tmp_path, {"_in/.at 12:30.csv": MANY_HOMES_CSV}))
    df = CsvBucket(spark, str(tmp_path), CsvReadOptions(part_bytes=8000)).load().rows()
    assert sorted(int(row["uprn"]) for row in collect_rows(df)) == list(range(3000))
    assert (
        len(df.inputFiles()) > 3
        and max(n for _, n in folder.reads()) < len(MANY_HOMES_CSV) / 2
    )


def test_unreadable_and_late_files_are_not_opened_after_validation(
    spark, tmp_path, watch
):
    invalid_files = {f"junk/{index}.csv": b"\xff" for index in range(1000)}
    files = invalid_files | {
        "wide.csv": WIDE_CSV.encode() + b"\xff",
        "good.csv": SAMPLE_HOMES_CSV,
    }
    bucket = CsvBucket(spark, make_bucket(tmp_path, files))
    assert (bucket.check().loaded, bucket.check().skipped) == (1, 1001)
    folder = watch(make_bucket(tmp_path, {"late.csv": WIDE_CSV}))
    run = curate_validated_bucket(bucket)
    assert set(folder.bytes_read()) == {"good.csv"} and run.homes().count() == 2
    expected = dict.fromkeys(files, "not_utf8") | {
        "good.csv": "loaded",
        "late.csv": "unlisted",
    }
    assert collect_statuses(run.files) == expected


def test_unreadable_file_does_not_affect_header(spark, tmp_path):
    files = {"a.csv": WIDE_CSV.encode() + b"\xff", "b.csv": SAMPLE_HOMES_CSV}
    files["c.csv"] = MANY_HOMES_CSV.encode() + "9,flat,90,1,café".encode("latin-1")
    run = curate_bucket(
        spark, make_bucket(tmp_path, files), reading=CsvReadOptions(block_bytes=5000)
    )
    assert run.file_count == 1 and run.homes().count() == 2
    errors = dict(run.files.select("object_key", "error").collect())
    assert errors["c.csv"].endswith(f"at byte {len(files['c.csv']) - 1}")


def test_read_error_is_retried_then_skips_only_the_affected_file(
    spark, tmp_path, watch, caplog
):
    files = dict.fromkeys(
        ("steady.csv", "flaky.csv", "dead.csv", "dying.csv"), MANY_HOMES_CSV
    )
    faults = {"flaky": (20_000, 2), "dead": (0, 99), "dying": (20_000, 99)}
    folder = watch(make_bucket(tmp_path, files), **faults)
    options = CsvReadOptions(retry=RETRY_NO_DELAY, block_bytes=10_000)
    with caplog.at_level(logging.ERROR, "floorsift"):
        run = curate_bucket(spark, str(tmp_path), reading=options, keep_source=True)
    loaded = {"status": "loaded", "error": None, "record_count": 3000}
    failed = {"status": "io_error", "error": "OSError: the connection was reset"}
    assert_same_rows(
        run.files.drop("header"),
        [{"object_key": key} | loaded for key in ("steady.csv", "flaky.csv")]
        + [
            {"object_key": k, **failed, "record_count": None}
            for k in ("dead.csv", "dying.csv")
        ],
    )
    home_counts = dict(run.homes().groupBy("source_file").count().collect())
    assert home_counts == {"steady.csv": 3000, "flaky.csv": 3000}
    assert folder.reads().count(("dead.csv", -1)) == 3
    assert folder.bytes_read()["flaky.csv"] == len(MANY_HOMES_CSV)
    assert [
        "the connection was reset" in record.message for record in caplog.records
    ] == [True] * 2


def test_object_body_is_null_when_fetch_fails(spark, tmp_path, watch):
    watch(
        make_bucket(tmp_path, {"dead.csv": "a", "flaky.csv": "b"}),
        dead=(0, 99),
        flaky=(0, 1),
    )
    objects = collect_rows(read_objects(spark, "main", str(tmp_path)))
    assert {r["object_key"]: r["body"] for r in objects} == {
        "dead.csv": None,
        "flaky.csv": b"b",
    }


def test_rejects_bucket_exceeding_max_skipped_share(spark, tmp_path):
    bucket = CsvBucket(
        spark, make_bucket(tmp_path, {"a.csv": SAMPLE_HOMES_CSV, "b.csv": ""})
    )
    assert load_datasets(bucket, max_skipped_share=0.5)[0].skipped == 1
    with pytest.raises(BucketValidationError) as exc_info:
        load_datasets(bucket, max_skipped_share=0.4)
    assert exc_info.value.state == "too_many_skipped"


@pytest.mark.parametrize("part_bytes", [150, 1 << 20])
def test_multiline_preserves_quoted_newlines_and_skips_malformed_files(
    spark, tmp_path, part_bytes
):
    notes = [
        "one\ntwo",
        "a\r\n\r\n b,\n",
        '"\n"',
        "\n",
        '""\n,',
        "9,flat,90,1,x\n" * 30,
        "plain",
    ]
    table = [[*HEADER.split(",")[:4], "the\nnote"]]
    table += [[str(uprn), "flat", "90", "1", note] for uprn, note in enumerate(notes)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(table)
    body = buffer.getvalue()
    files = {
        "whole.csv": body,
        "open.csv": body + '"\n',
        "stray.csv": body + '7,5" x\n8,6"\n',
    }
    options = CsvReadOptions(multiline=True, part_bytes=part_bytes)
    run = curate_bucket(spark, make_bucket(tmp_path, files), reading=options)
    assert [
        row["the\nnote"] for row in collect_rows(run.homes().orderBy("uprn"))
    ] == notes
    assert collect_statuses(run.files) == dict.fromkeys(files, "malformed") | {
        "whole.csv": "loaded"
    }


def test_unclosed_quote_affects_only_its_line_without_multiline(spark, tmp_path):
    location = make_bucket(
        tmp_path, {"a.csv": f'{HEADER}1,flat,90,1,"x\n2,flat,90,1,y\n'}
    )
    homes = collect_rows(curate_bucket(spark, location).homes().filter("uprn = '2'"))
    assert [home["district"] for home in homes] == ["y"]


def test_cli_validates_bucket_and_deduplicates_in_numeric_order(spark, tmp_path):
    body = (
        f'row,{HEADER}10,1,flat,90,1,"a\nb"\n9,1,flat,95,1,"c\nd"\nnone,1,flat,99,1,e\n'
    )
    location = make_bucket(tmp_path / "bucket", {"a.csv": body, "b.csv": b"\xff"})
    assert (
        cli.main(
            ["check", location, "--multiline", "--save", str(tmp_path / "statuses")]
        )
        == 0
    )
    status_df = spark.read.parquet(str(tmp_path / "statuses"))
    assert dict(status_df.select("status", "record_count").collect()) == {
        "loaded": 3,
        "not_utf8": None,
    }
    assert cli.main(["run", location, "--multiline", "--order-by", "row"]) == 0
    assert spark.read.parquet(f"{location}/output/flats").first()["district"] == "c\nd"
    assert cli.main(["run", location, "--multiline", "--order-by", "absent"]) == 1
