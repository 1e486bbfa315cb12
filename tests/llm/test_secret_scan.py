import hashlib
import re

from floorsift.llm.queries import leaked_secrets
from floorsift.llm.secret_scan import (
    BASE_RULES,
    Rule,
    read_ledger,
    redacted_text,
    scan_versions,
)
from tests.llm.corpus import documents, sort_rows, edge_case_rows, collect_id_text_pairs

# All of these credentials are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
ROWS = edge_case_rows() + [
    (1, f'😀é token = "{HEX}" and {ACCESS}, {ACCESS[:-1]} {HEX[:23]}'),
    (
        2,
        "PassWord:short\nAPI_KEY':  'made.up/1' secret=token=x ſecret=abcdefg "
        "passwd=a token=abcdefg",
    ),
    (3, f"{HEX}g" * 3000),
    (3, "a" * 200_000),
]
PATTERNS = {
    "assign": (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_report(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(
            pattern, text or "", re.ASCII | (re.IGNORECASE if group else 0)
        )
        if len(match[group]) >= min_length
    )
    serialized = ",".join(span for _, _, span in spans)
    return (
        *map(serialized.count, PATTERNS),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_report_matches_reference_without_python_udfs(spark, tables, sample_rows):
    rows = ROWS + sample_rows
    report_df = leaked_secrets(spark, tables(rows))
    assert sort_rows(row[:6] for row in report_df.collect()) == sort_rows(
        (i, *reference_report(t)) for i, t in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")

    def scan(history, rules) -> tuple[dict, int]:
        versions_df = spark.createDataFrame(
            history, "path string, commit int, text string"
        )
        results = scan_versions(versions_df, ledger_path, rules).collect()
        pair_count = sum(
            len(row.rule_versions) for row in read_ledger(spark, ledger_path).collect()
        )
        return {
            (row.path, row.commit): [span.kind for span in row.secrets]
            for row in results
        }, pair_count

    history = [("a.env", 1, ACCESS), ("copy.env", 1, ACCESS), ("a.env", 2, "pin 1234")]
    expected = {("a.env", 1): ["access"], ("copy.env", 1): ["access"], ("a.env", 2): []}
    assert scan(history, BASE_RULES) == scan(history, BASE_RULES) == (expected, 6)
    history += [("moved.env", 3, ACCESS), ("b.env", 3, HEX)]
    expected |= {("moved.env", 3): ["access"], ("b.env", 3): ["hex"]}
    assert scan(history, BASE_RULES) == (expected, 9)
    assert scan(history, [*BASE_RULES, Rule("pin", r"\d{4}$")]) == (
        expected | {("a.env", 2): ["pin"]},
        12,
    )
    assert scan(history, [*BASE_RULES, Rule("pin", r"\d{5}$")]) == (expected, 15)


def test_redacts_all_secret_formats_and_preserves_other_columns(spark, tmp_path):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nMADEUP==\n-----END RSA PRIVATE KEY-----"
    )
    jwt = "eyJmadeup12.eyJmadeup12.madeup12"
    text = (
        f"é token={HEX}; {private_key}; db://me:madeup@host; ghp_{'X' * 36}; {jwt} end"
    )
    input_df = documents(spark, [*edge_case_rows(), (1, text)])
    scanned_df = scan_versions(input_df, str(tmp_path / "ledger"))
    assert collect_id_text_pairs(scanned_df.drop("blob_id", "secrets")) == sort_rows(
        [*edge_case_rows(), (1, text)]
    )
    redacted = "é [SECRET]; [SECRET]; db://[SECRET]@host; [SECRET]; [SECRET] end"
    assert sort_rows(
        scanned_df.select("doc_id", redacted_text()).collect()
    ) == sort_rows([*edge_case_rows(), (1, redacted)])
