"""Row-by-row Python reference implementation of the rules, used to verify the Spark results."""

import csv
import math
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from floorsift.sources.tables import RECORD_COLUMNS

WHITESPACE = " \t\n\x0b\x0c\r"
DATASET_BY_PROPERTY_TYPE = {"flat": "flats", "house": "houses"}
REQUIRED_COLUMNS = {
    "uprn",
    "property_type",
    "total_floor_area",
    "total_floor_area_known",
}


def as_float(text: str | None) -> float | None:
    text = (text or "").strip(WHITESPACE).lower()
    if text == "nan" or re.fullmatch(r"[+-]?inf(inity)?", text):
        return float(text)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[fd]?", text):
        return None
    with np.errstate(over="ignore"):
        return float(np.float32(float(text.rstrip("fd"))))


def as_int(text: str | None) -> int | None:
    text = (text or "").strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    truncated = math.trunc(Fraction(text))
    return truncated if -(2**31) <= truncated < 2**31 else None


def qualifies(record: dict) -> bool:
    area = as_float(record["total_floor_area"])
    return (
        record["total_floor_area_known"] is not None
        and area is not None
        and not area < 80
    )


def is_real(uprn: str | None) -> bool:
    return bool(uprn) and uprn.isascii() and uprn.isdigit() and len(set(uprn)) > 1


def place(record: dict) -> tuple[str, str] | None:
    address = re.sub("[ ,]+", " ", (record["address"] or "").lower()).strip(" ")
    postcode = (record["postcode"] or "").lower().replace(" ", "")
    return (address, postcode) if address and postcode else None


def group_by(items: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def components(
    nodes: Iterable[int], linked_groups: Iterable[Iterable[int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component.

    Each entry of ``linked_groups`` connects all the nodes it contains.
    """
    neighbours = defaultdict(set)
    for group in map(list, linked_groups):
        for node in group:
            neighbours[node].add(group[0])
            neighbours[group[0]].add(node)
    labels = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack.extend(neighbours[node])
    return labels


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


@dataclass
class ParsedCsv:
    """A parsed CSV file. ``lines`` holds the line number, raw text and fields of each record."""

    header: list[str]
    lines: list[tuple[int, str, list[str]]]

    def records(self, header: list[str] | None = None) -> list[dict]:
        columns = header or self.header
        padded_rows = (fields + [""] * len(columns) for _, _, fields in self.lines)
        return [
            {name: fields[columns.index(name)] or None for name in columns}
            for fields in padded_rows
        ]


def parse_csv(text: str, separator: str = ",") -> ParsedCsv | None:
    lines = (
        line.removesuffix("\r") for line in text.removeprefix("\ufeff").split("\n")
    )
    parsed_lines = [
        (line_number, line, next(csv.reader([line], delimiter=separator)))
        for line_number, line in enumerate(lines, 1)
        if line.strip(" ")
    ]
    return ParsedCsv(parsed_lines[0][2], parsed_lines[1:]) if parsed_lines else None


def load(body: bytes | None) -> tuple[str, ParsedCsv | None]:
    if body is None:
        return "missing", None
    try:
        parsed = parse_csv(body.decode())
    except UnicodeDecodeError:
        return "not_utf8", None
    return ("loaded" if parsed else "empty"), parsed


def parse_readable_objects(objects: list[dict]) -> list[tuple[dict, ParsedCsv]]:
    loaded = (
        (obj, load(obj["body"])[1])
        for obj in objects
        if obj["object_key"].endswith(".csv")
    )
    return [(obj, parsed) for obj, parsed in loaded if parsed]


def curate_file(records: list[dict]) -> list[dict]:
    """Return one file's deduplicated, qualifying homes with all record columns and ``dataset``."""

    def raw_sort_key(record: dict) -> list[bytes]:
        return [(value or "").encode() for value in record.values()]

    groups = group_by(
        filter(qualifies, records), lambda record: record["uprn"]
    ).values()
    return [
        {"dataset": DATASET_BY_PROPERTY_TYPE[selected["property_type"]]}
        | dict.fromkeys(RECORD_COLUMNS)
        | {name: value for name, value in selected.items() if name != "dataset"}
        | {
            "total_floor_area": as_float(selected["total_floor_area"]),
            "total_floor_area_known": as_int(selected["total_floor_area_known"]),
        }
        for selected in (min(group, key=raw_sort_key) for group in groups)
        if selected["property_type"] in DATASET_BY_PROPERTY_TYPE
    ]


def select_columns(row: dict, *columns: str) -> dict:
    return {name: row.get(name) for name in columns}
