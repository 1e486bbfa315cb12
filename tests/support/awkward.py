"""Generate small synthetic tables that cover edge cases.

Values are sampled from short lists so that duplicates, ties and nulls occur in every combination.
"""

import gzip
import itertools
import random
from datetime import datetime, timedelta

from floorsift.sources.tables import RECORD_COLUMNS

AREAS = [
    *(
        "80",
        "79.999999",
        "79.99",
        "90",
        "90.0",
        " 90 ",
        "\t95\x0b",
        "1e2",
        "+85",
        "120.",
        ".5",
    ),
    *(
        "40",
        "200",
        "150.25",
        "433.3",
        "9999",
        "-1",
        "0",
        "90f",
        "1e50",
        "NaN",
        "nan",
        "inf",
    ),
    *("-Infinity", "+NaN", "0x1p7", "n/a", "1,200", "", " ", "９０", "90\x01", None),
    *("85,5", "95 m2", "95M²"),
]
FLAGS = [
    *["1"] * 8,
    *("0", "1.0", "01", " 1", ".5", "-1.9", "2", "yes", "1e2", "2147483648", "", None),
]
TYPES = ["flat", "house"] * 5 + [
    "bungalow",
    "Flat",
    " house",
    "ﬂat",
    "a/b c",
    "unknown",
    "",
    None,
]
EDGE_CASE_DISTRICTS = [
    "Avon",
    "Avon ",
    "AVON",
    "007",
    "7",
    "a/b=c",
    "St Æ's, 100%",
    "null",
    "",
    None,
]
EDGE_CASE_UPRNS = [
    None,
    None,
    "",
    "0",
    "000000000000",
    "99",
    "unknown",
    "12 ",
    " 12",
    "012",
    "1.2E+11",
]
STREETS = [
    "oak road",
    "oak roda",
    "oak rod",
    "Oak,  Road",
    "öak roäd",
    "ash road",
    "a",
    "",
]
POSTCODES = ["AB1 2CD", "ab12cd", "AB1 2CE", "XY9", " ", None]
# The first timestamp falls in the daylight saving gap of the tests' time zone.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 1, 1),
] + [
    datetime(2025, 6, 30, 20) + timedelta(hours=hours) for hours in (0, 1, 2, 5, 6, 30)
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "property_rows": _generate_property_rows(rng),
        "source_files": [
            {
                "file_id": file_id,
                "file_name": rng.choice(["a.csv", "A.csv", "b.csv", f"{file_id}.csv"]),
                "sender": rng.choice(["north", "south", None]),
                "delivered_at": rng.choice(TIMESTAMPS),
            }
            for file_id in range(0, 44)
        ],
        "bucket_objects": _generate_bucket_objects(rng),
        "published_homes": _generate_published_homes(rng),
        "output_files": _generate_output_files(rng),
        "catalog_columns": _generate_catalog_columns(),
        "erasure_requests": [
            {"request_id": request_id, "uprn": uprn, "requested_at": TIMESTAMPS[0]}
            for request_id, uprn in enumerate(
                [*EDGE_CASE_UPRNS, *map(str, range(10, 40)), "13", "71"]
            )
        ],
        "admin_areas": [
            {"administrative_area": name, "region_name": region}
            for name, region in [
                ("Avon", "West"),
                ("avon", None),
                ("007", "West"),
                ("Ely", "East"),
            ]
        ],
    }


def _generate_uprn(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_UPRNS) if rng.random() < 0.35 else str(rng.randint(10, 70))
    )


def _record(rng: random.Random) -> dict:
    house_number = rng.choice(["1", "1", "2", "Flat 1, 2", "1a", ""])
    return {
        "id": rng.choice(["1", "2", "é", "Z", None]),
        "uprn": _generate_uprn(rng),
        "address": (
            None if rng.random() < 0.1 else f"{house_number} {rng.choice(STREETS)}"
        ),
        "postcode": rng.choice(
            [*POSTCODES, f"Z{rng.randint(1, 60)}", f"Z{rng.randint(1, 60)}"]
        ),
        "administrative_area": rng.choice(EDGE_CASE_DISTRICTS),
        "property_type": rng.choice(TYPES),
        "built_year": rng.choice(
            ["1990", "007", "-0", "pre-1900", "1234567890123456789", None]
        ),
        "habitable_rooms": rng.choice(["3", "3.0", "4", "10+", "3.", None]),
        "total_floor_area": (
            rng.choice(AREAS) if rng.random() < 0.6 else rng.choice(AREAS[:5])
        ),
        "total_floor_area_known": rng.choice(FLAGS),
        "surveyed_on": rng.choice(
            ["2024-02-29", "2023-02-29", "0000-01-01", "1582-10-10", None]
        ),
        "notes": rng.choice(
            [None, None, 'a "b", c', "back\\", '"', "😀", "  ", "x,y;" * 3000]
        ),
    }


def _generate_property_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "file_id": rng.choice([1, 1, rng.randint(-3, 12)]),
            "delivered_at": rng.choice(TIMESTAMPS),
        }
        | _record(rng)
        for _ in range(1200)
    ]
    # Files with identical or overlapping UPRN sets, and a chain of files linked by one UPRN each.
    uprns_by_file = {
        20: range(100, 110),
        21: range(100, 110),
        22: range(100, 110),
        23: range(104, 110),
    }
    uprns_by_file |= {24: range(103, 112), 25: range(105, 120)}
    uprns_by_file |= {
        file_id: range(file_id + 200, file_id + 202) for file_id in range(30, 40)
    }
    for file_id, uprns in uprns_by_file.items():
        for uprn in uprns:
            base = {"file_id": file_id, "delivered_at": rng.choice(TIMESTAMPS)}
            rows.append(base | _record(rng) | {"uprn": str(uprn), "address": None})
    for area in ("900", "1076.4", "850,5", "90 sqm", "1200", "640", "n/a"):
        base = {"file_id": 41, "delivered_at": TIMESTAMPS[0]}
        rows.append(base | _record(rng) | {"total_floor_area": area})
    row_ids = rng.sample(range(-50, 5000), len(rows))
    return [{"row_id": row_id} | row for row_id, row in zip(row_ids, rows)]


def _generate_published_homes(rng: random.Random) -> list[dict]:
    areas = [
        79.5,
        80.0,
        90.0,
        90.0,
        100.0,
        299.9,
        3e38,
        -5.0,
        float("nan"),
        float("inf"),
    ]
    rows = [
        {
            "uprn": rng.choice([_generate_uprn(rng), str(rng.randint(500, 540))]),
            "dataset": rng.choice(["flats", "houses"]),
            "address": rng.choice(["1 oak road", None]),
            "postcode": rng.choice(POSTCODES),
            "administrative_area": rng.choice([*EDGE_CASE_DISTRICTS[2:], "Ely"]),
            "total_floor_area": rng.choice(areas),
            "total_floor_area_known": rng.choice([1, 1, 1, 0, 2, None]),
            "written_at": rng.choice(
                [datetime(2023, 7, 1), datetime(2024, 1, 1), *TIMESTAMPS]
            ),
        }
        for _ in range(400)
    ]
    return (
        rows + rows[:40] + [row | {"written_at": TIMESTAMPS[1]} for row in rows[20:60]]
    )


def _generate_csv(
    rng: random.Random, header: list[str], num_records: int, separator: str = ","
) -> str:
    def format_field(value: str | None) -> str:
        text = value or ""
        must_quote = any(char in text for char in ',;"')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    lines = [separator.join(map(format_field, header))]
    for _ in range(num_records):
        record = _record(rng)
        fields = [record.get(name.strip().lower(), "other") for name in header]
        ragged_rows = [fields[:-1], fields[:3], [*fields, ""], [*fields, "x"]]
        fields = rng.choice([fields] * 8 + ragged_rows)
        lines.append(
            rng.choice(
                [separator.join(map(format_field, fields))] * 20 + ["", "  ", lines[0]]
            )
        )
    newline = rng.choice(["\n", "\r\n"])
    prefix = rng.choice(["", "\ufeff"]) + rng.choice(["", "", f"  {newline}{newline}"])
    return prefix + newline.join(lines) + rng.choice(["", newline])


def _generate_bucket_objects(rng: random.Random) -> list[dict]:
    standard_columns = list(RECORD_COLUMNS)
    required_columns = [
        "property_type",
        "total_floor_area_known",
        "uprn",
        "total_floor_area",
    ]
    conflicting_columns = [
        "ID",
        "",
        "a.b",
        "dataset",
        "source_file",
        "_metadata",
        "position",
        "x`y",
    ]
    conflicting_columns += [*required_columns, "id", "uprn"]
    duplicate_body = _generate_csv(rng, standard_columns, 30).encode()
    malformed_files = {
        "missing.csv": None,
        "zero.csv": b"",
        "blank.csv": b"\xef\xbb\xbf \r\n\n  ",
        "late_latin.csv": _generate_csv(rng, required_columns, 20).encode()
        + "\ncaf\xe9\n".encode("latin-1"),
        "surrogate.csv": b"uprn\n\xed\xa0\x80\n",
        "packed.csv": gzip.compress(_generate_csv(rng, standard_columns, 5).encode()),
        "packed.CSV.gz": gzip.compress(
            _generate_csv(rng, standard_columns, 5, ";").encode("utf-16")
        ),
        "broken.csv.gz": gzip.compress(duplicate_body)[:40],
        "twice.csv.gz": gzip.compress(gzip.compress(b"a,b\n", mtime=0)),
        "wide.csv": _generate_csv(rng, standard_columns, 5)
        .lstrip("\ufeff")
        .encode("utf-16"),
        "wide_odd.csv": b"\xff\xfea\x00b",
    }
    buckets = {
        "main": {
            "a.csv": duplicate_body,
            "a.csv/copy.csv": duplicate_body,
            "again [1] 100%+é.csv": duplicate_body,
            "_hidden.csv": _generate_csv(rng, standard_columns, 30).encode(),
            "_metadata.csv": _generate_csv(rng, standard_columns, 5).encode(),
            "_metadata/_a=b.csv": _generate_csv(rng, standard_columns, 5).encode(),
            "at 12:30.csv": _generate_csv(rng, standard_columns, 5).encode(),
            ".dot/b.csv": _generate_csv(rng, standard_columns, 30).encode(),
            "x=1/deep/er/c.xlsx.csv": _generate_csv(rng, standard_columns, 60).encode(),
            "header_only.csv": _generate_csv(rng, standard_columns, 0).encode(),
            "UPPER.CSV": _generate_csv(rng, required_columns, 5).encode(),
            "sheet.xlsx": b"PK",
            "a.csv/readme.txt": b"text",
            **malformed_files,
        },
        "Clash Names": {
            f"{n}.csv": _generate_csv(rng, conflicting_columns, 40).encode()
            for n in range(2)
        },
        "mixed": {
            "b.csv": duplicate_body,
            "a.csv": _generate_csv(rng, standard_columns[::-1], 30).encode(),
            "c.csv": _generate_csv(
                rng, [" UPRN", "Heating_Fuel", *required_columns, "ID "], 40
            ).encode(),
            "d.csv": _generate_csv(rng, standard_columns[:-3], 10).encode(),
            "e.csv": b"a;b;c\n1;2,5;3\n;\n",
            "f.csv": b'only\n""\n \t\n" "\n',
        },
        "contacts": {"a.csv": b"desk,mailbox\n1,box\n"},
        "small": {"a.csv": ",".join(required_columns).encode() + b"\nflat,1,12,79\n"},
        "unreadable": {"a.csv": None, "b.csv": b"\xff"},
        "unfetched": {"a.csv": None},
    }
    object_ids = itertools.count(500, -7)
    return [
        {
            "object_id": next(object_ids),
            "bucket_name": bucket,
            "object_key": key,
            "modified_at": rng.choice(TIMESTAMPS[:2]),
            "body": body,
        }
        for bucket, bodies in buckets.items()
        for key, body in bodies.items()
    ]


def _generate_output_files(rng: random.Random) -> list[dict]:
    base_schema = [("uprn", "string"), ("area", "float")]
    schemas_by_folder = {
        "output/flats": [
            base_schema,
            base_schema[::-1],
            [("UPRN", "string"), ("rooms", "int"), (None, "int")],
        ],
        "output/Flats": [
            [("a b", "decimal(9,2)"), ("A B", "decimal(9,2)"), ("c", None)]
        ],
        "output/retyped": [[("area", "double"), ("tags", "array<string>")]],
        "output/clash": [base_schema, [("area", "double"), ("new", "int")]],
        "output/bare": [[]],
        "output/only_partitions/year=1": [[]],
        "output/houses/administrative_area=a%2Fb+%C3%A9%zz%/Year=1=2": [
            base_schema,
            [("year", "int")],
        ],
        "output/houses/administrative_area=__HIVE_DEFAULT_PARTITION__": [base_schema],
        "output/houses/year=3/administrative_area=": [base_schema],
        "output/houses/plain/year=3": [base_schema, None],
        "output/houses/_temporary/0": [[("scratch", "int")]],
        "output/.hidden": [base_schema],
        "output/gap/": [base_schema],
        "backup/output/flats": [base_schema],
        "output": [base_schema],
    }
    rows = []
    for database, (folder, schemas), file_index in itertools.product(
        ["live", "Trial-2"], schemas_by_folder.items(), range(4)
    ):
        footer = schemas[file_index % len(schemas)]
        rows.append(
            {
                "output_id": len(rows),
                "database_name": database,
                "object_key": f"{folder}/{rng.choice(['part', 'part', 'a=b', '_mark'])}-{file_index}",
                "size_bytes": rng.randint(0, 1000),
                "row_count": rng.choice([0, 5, 131072, 262144, None]),
                "written_at": rng.choice(TIMESTAMPS[:3]),
                "footer_columns": footer
                and [dict(column_name=n, data_type=t) for n, t in footer],
            }
        )
    return rows


def _generate_catalog_columns() -> list[dict]:
    tables = {
        "flats": [("uprn", "string"), ("gone", "int")],
        "retyped": [("area", "float"), ("kept", "date")],
        "clash": [("area", "float"), ("old", "int")],
        "bare": [("uprn", "string")],
        "houses": [("uprn", "string"), ("administrative_area", "string")],
        "vanished": [("uprn", "string")],
    }
    return [
        {
            "database_name": "live",
            "table_name": table,
            "column_name": name,
            "column_no": position,
            "data_type": data_type,
            "is_partition": name == "administrative_area",
        }
        for table, columns in tables.items()
        for position, (name, data_type) in enumerate(columns, 1)
    ]
