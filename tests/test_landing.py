"""Tests for landing file reports and repairs, using Python's CSV reader as the reference."""

import gzip
import logging
import random
import re
import zlib
from datetime import date, datetime

import pyarrow.parquet as pq

from floorsift.landing import column_types, drift, inspection, ragged, realign, rescue
from floorsift.sources.tables import RECORD_COLUMNS
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows, write_tables


def load_readable_files(data_dir):
    return plain.parse_readable_objects(read_rows(data_dir, "bucket_objects"))


def test_scan_reads_each_file_by_its_own_header(spark, data_dir):
    expected = [
        {"object_id": obj["object_id"]} | plain.select_columns(record, *RECORD_COLUMNS)
        for obj, parsed in load_readable_files(data_dir)
        for record in parsed.records()
    ]
    assert_same_rows(inspection.csv_scan_with_source(spark, data_dir), expected)


def test_load_status_reports_and_logs_each_failure(spark, data_dir, caplog):
    loadable_buckets = {obj["bucket_name"] for obj, _ in load_readable_files(data_dir)}
    expected = []
    for obj in read_rows(data_dir, "bucket_objects"):
        if obj["object_key"].endswith(".csv"):
            status, parsed = plain.load(obj["body"])
            expected.append(
                plain.select_columns(obj, "object_id", "bucket_name")
                | {
                    "status": status,
                    "column_count": parsed and len(parsed.header),
                    "record_count": parsed and len(parsed.lines),
                    "bucket_loads": obj["bucket_name"] in loadable_buckets,
                }
            )
    with caplog.at_level(logging.ERROR, "floorsift"):
        assert_same_rows(inspection.file_load_status(spark, data_dir), expected)
    assert len(caplog.records) == sum(row["status"] != "loaded" for row in expected)


def test_schema_gate_report_compares_headers_with_first_file_by_key(spark, data_dir):
    expected = []
    for files in plain.group_by(
        load_readable_files(data_dir), lambda f: f[0]["bucket_name"]
    ).values():
        first_object, first_parsed = min(
            files, key=lambda file: file[0]["object_key"].encode()
        )
        expected += [
            plain.select_columns(obj, "object_id", "bucket_name")
            | {
                "first_object_id": first_object["object_id"],
                "matches": parsed.header == first_parsed.header,
                "missing_columns": sorted(
                    set(first_parsed.header) - set(parsed.header)
                ),
                "extra_columns": sorted(set(parsed.header) - set(first_parsed.header)),
                "bucket_passes": all(
                    other.header == first_parsed.header for _, other in files
                ),
            }
            for obj, parsed in files
        ]
    assert_same_rows(inspection.schema_gate_report(spark, data_dir), expected)


def test_quarantined_and_well_formed_records_add_up_to_input(spark, data_dir, tmp_path):
    lines = [
        {
            "object_id": obj["object_id"],
            "line_no": line_no,
            "expected_fields": len(parsed.header),
            "found_fields": len(fields),
            "raw_line": line,
        }
        for obj, parsed in load_readable_files(data_dir)
        for line_no, line, fields in parsed.lines
    ]
    expected = [
        line for line in lines if line["found_fields"] != line["expected_fields"]
    ]
    assert_same_rows(
        ragged.ragged_record_quarantine(spark, data_dir, str(tmp_path)), expected
    )
    assert pq.read_table(tmp_path / "well_formed").num_rows == len(lines) - len(
        expected
    )


def test_drifted_files_are_aligned_by_column_name_or_quarantined(
    spark, data_dir, tmp_path
):
    expected = []
    expected_quarantined = []
    seen_columns = set()
    for obj, parsed in load_readable_files(data_dir):
        header = [name.strip(" ").lower() for name in parsed.header]
        if missing := plain.REQUIRED_COLUMNS - set(header):
            expected_quarantined.append((obj["object_id"], missing))
            continue
        seen_columns.update(header)
        expected += [
            plain.select_columns(
                record | obj,
                *(
                    "object_id",
                    "uprn",
                    "bucket_name",
                    "dataset",
                    "id",
                    "administrative_area",
                ),
                *(
                    "total_floor_area",
                    "total_floor_area_known",
                    "built_year",
                    "heating_fuel",
                ),
            )
            for record in plain.curate_file(parsed.records(header))
        ]
    assert_same_rows(
        drift.curate_drifted_files(spark, data_dir, str(tmp_path)), expected
    )
    quarantined = pq.read_table(tmp_path / "set_aside").to_pylist()
    assert {
        row["object_id"]: set(row["missing_columns"]) for row in quarantined
    } == dict(expected_quarantined)
    assert seen_columns - {"", "dataset"} <= set(
        pq.read_table(tmp_path / "flats").column_names
    )


def decode(body: bytes) -> tuple[str, str, plain.ParsedCsv] | None:
    try:
        data = gzip.decompress(body) if body[:2] == b"\x1f\x8b" else body
        if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
            encoding = "utf-16"
        else:
            encoding = (
                "utf-8" if data.decode(errors="ignore").encode() == data else "latin-1"
            )
        text = data.decode(encoding)
    except (OSError, EOFError, zlib.error, UnicodeError):
        return None
    lines = [
        line for line in text.removeprefix("\ufeff").split("\n") if line.strip(" \r")
    ]
    if not lines:
        return None
    separator = ";" if lines[0].count(";") > lines[0].count(",") else ","
    return encoding, separator, plain.parse_csv(text, separator)


def test_rescued_copies_preserve_headers_and_fields(spark, data_dir, tmp_path):
    expected, originals = [], {}
    for obj in read_rows(data_dir, "bucket_objects"):
        key, body = obj["object_key"], obj["body"]
        if body is None or not key.lower().endswith((".csv", ".csv.gz")):
            continue
        encoding, separator, parsed = decode(body) or (None, None, None)
        compressed = body[:2] == b"\x1f\x8b"
        expected.append(
            {
                "object_id": obj["object_id"],
                "compressed": compressed,
                "encoding": encoding,
                "separator": separator,
                "column_count": parsed and len(parsed.header),
                "record_count": parsed and len(parsed.lines),
            }
        )
        is_standard_csv = (compressed, encoding, separator, key[-4:]) == (
            False,
            "utf-8",
            ",",
            ".csv",
        )
        if parsed and not is_standard_csv:
            originals[obj["object_id"]] = parsed
    assert_same_rows(
        rescue.rescue_skipped_files(spark, data_dir, str(tmp_path)), expected
    )

    copies = {
        int(path.stem): plain.load(path.read_bytes())[1]
        for path in tmp_path.glob("*/*.csv")
    }
    assert copies.keys() == originals.keys()
    for object_id, copy in copies.items():
        assert copy.header == originals[object_id].header
        assert [line[2] for line in copy.lines] == [
            line[2] for line in originals[object_id].lines
        ]


def is_date(value: str) -> bool:
    try:
        return date.fromisoformat(value).isoformat() == value
    except ValueError:
        return False


def test_column_types_are_inferred_from_all_values(spark, data_dir):
    values_by_column = {}
    for obj, parsed in load_readable_files(data_dir):
        records = parsed.records()
        for name in set(parsed.header):
            values = values_by_column.setdefault((obj["bucket_name"], name), [])
            values += [record[name] for record in records if record[name]]
    integer_pattern = "-?(0|[1-9][0-9]{0,17})"
    expected = []
    for (bucket, name), values in values_by_column.items():
        counts = {
            "bigint": sum(
                bool(re.fullmatch(integer_pattern, value)) for value in values
            ),
            "double": sum(
                bool(re.fullmatch(rf"{integer_pattern}(\.[0-9]+)?", value))
                for value in values
            ),
            "date": sum(map(is_date, values)),
        }
        candidate_types = [
            dtype
            for dtype, count in counts.items()
            if values and 10 * count >= 9 * len(values)
        ]
        expected.append(
            {"bucket_name": bucket, "column_name": name, "value_count": len(values)}
            | dict(
                zip(["integer_count", "number_count", "date_count"], counts.values())
            )
            | {"suggested_type": [*candidate_types, "string"][0]}
        )
    assert_same_rows(column_types.infer_column_types(spark, data_dir), expected)


def test_every_ragged_record_is_realigned_once(spark, data_dir):
    expected = [
        {"object_id": obj["object_id"], "line_no": line_no}
        for obj, parsed in load_readable_files(data_dir)
        for line_no, _, fields in parsed.lines
        if len(fields) != len(parsed.header)
    ]
    repaired_df = realign.realign_ragged_records(spark, data_dir)
    assert_same_rows(
        [
            plain.select_columns(r, "object_id", "line_no")
            for r in collect_rows(repaired_df)
        ],
        expected,
    )


def quote_csv_fields(fields: list[str]) -> list[str]:
    return [
        '"' + f.replace('"', '""') + '"' if re.search('[",]', f) else f for f in fields
    ]


def test_realignment_restores_corrupted_records(spark, larger_sample_dir, tmp_path):
    rng = random.Random(7)
    lines = [",".join(RECORD_COLUMNS)]
    ground_truth = {}
    for row in read_rows(larger_sample_dir, "property_rows")[:6000]:
        fields = [row[name] or "" for name in RECORD_COLUMNS]
        csv_fields = quote_csv_fields(fields)
        index = rng.randrange(1, 11)
        corruption = rng.choice(
            ["cut_off", "lost_field", "stray_field", "split_value", *[None] * 36]
        )
        if corruption == "cut_off":
            csv_fields, fields = csv_fields[:index], fields[:index] + [""] * (
                12 - index
            )
        elif corruption == "lost_field":
            del csv_fields[index]
            fields[index] = ""
        elif corruption == "stray_field":
            csv_fields.insert(index, "#REF!")
        elif corruption == "split_value":
            csv_fields[2] = fields[2]
        lines.append(",".join(csv_fields))
        if corruption and (corruption != "split_value" or "," in fields[2]):
            ground_truth[len(lines)] = corruption, [field or None for field in fields]
    obj = {"object_id": 1, "bucket_name": "b", "object_key": "a.csv"}
    obj |= {"modified_at": datetime(2024, 1, 1), "body": "\n".join(lines).encode()}
    data_dir = write_tables(tmp_path, bucket_objects=[obj])
    repaired_df = realign.realign_ragged_records(spark, data_dir)

    restored = {
        r["line_no"]: [r[name] for name in RECORD_COLUMNS]
        for r in collect_rows(repaired_df)
    }
    for corruption, line_numbers in plain.group_by(
        ground_truth, lambda line_no: ground_truth[line_no][0]
    ).items():
        correct_count = sum(
            restored[line_no] == ground_truth[line_no][1] for line_no in line_numbers
        )
        assert correct_count >= 0.9 * len(
            line_numbers
        ), f"{corruption}: {correct_count} of {len(line_numbers)}"
