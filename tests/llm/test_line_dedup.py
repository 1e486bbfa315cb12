import hashlib
import string
from collections import defaultdict

from floorsift.llm.line_dedup import remove_repeated_lines
from floorsift.llm.queries import repeated_lines
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower,
    edge_case_rows,
    collect_id_text_pairs,
)

FOOTER = "Twenty chars exactly"
ROWS = edge_case_rows() + [
    (1, f"own\n{FOOTER}\n{FOOTER}\nNineteen chars only\n"),
    (2, f" \t{FOOTER.upper()}\r\nNineteen chars only"),
    (3, f"{FOOTER}\n\nNineteen chars only\n{FOOTER}"),
    (None, FOOTER),
    (2, FOOTER),
    (4, "É is not é in any line"),
    (5, "é is not é in any line"),
    (6, "é is not é in any line\né is not é in any line"),
    (6, "é is not é in any line"),
]


def reference_dedup(rows) -> list[tuple[int | None, list[str], list[str]]]:
    def normalize(line: str) -> str:
        return lower(line).strip(string.whitespace)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}

    def should_keep(doc_id, line) -> bool:
        return (
            len(normalize(line)) < 20
            or len(doc_ids_by_line[normalize(line)]) < 3
            or doc_id == max(doc_ids_by_line[normalize(line)])
        )

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    return [
        (doc_id, lines, [line for line in lines if should_keep(doc_id, line)])
        for doc_id, lines in doc_lines
    ]


def test_repeated_lines_report_matches_reference(spark, tables, sample_rows):
    rows = ROWS + [(doc_id + 100, text) for doc_id, text in sample_rows]
    assert sort_rows(repeated_lines(spark, tables(rows)).collect()) == sort_rows(
        (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            hashlib.sha256("\n".join(retained_lines).encode()).hexdigest(),
        )
        for doc_id, lines, retained_lines in reference_dedup(rows)
    )


def test_line_dedup_preserves_all_rows_and_columns(spark):
    cleaned_rows = collect_id_text_pairs(remove_repeated_lines(documents(spark, ROWS)))
    assert cleaned_rows == sort_rows(
        (doc_id, text and "\n".join(retained_lines))
        for (_, text), (doc_id, _, retained_lines) in zip(ROWS, reference_dedup(ROWS))
    )
    assert (1, "own\nNineteen chars only\n") in cleaned_rows and (
        None,
        "",
    ) in cleaned_rows
