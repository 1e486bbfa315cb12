"""Incremental secret scanning over all file versions, backed by a ledger of completed scans.

Each text is identified by its SHA-256 (the blob id), and each rule by a hash of its definition.
The ledger records the rule versions applied to each blob and their findings. A run scans only the
missing (blob, rule version) pairs, so duplicates and unchanged files are not rescanned with
unchanged rules.

Only built-in Spark functions are used. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from floorsift.llm.corpus import replace_spans, text_or_empty
from floorsift.storage import Storage, escape_globs
from floorsift.workspace import materialize, materialize_with_count

# Limits the broadcast to 16 MB of blob ids.
MAX_BROADCAST_BLOBS = 250_000
LEDGER_SCHEMA = (
    "blob_id string, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: long, end: long>>"
)
_SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex that must never match an empty string.

    Matches are leftmost-first and non-overlapping. A match is reported if its ``secret_group`` has
    at least ``min_chars`` characters; the reported span covers the whole match.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a publicly documented format.
FORMAT_RULES = (
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url", r"(?<=://)[^\s/:@]++:([^\s/@]++)(?=@)", secret_group=1, min_chars=3),
    Rule("vendor", r"(?:gh[oprsu]_|xox[abps]-|[rs]k_live_)[A-Za-z0-9-]{20,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_versions(
    versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Update the ledger at ``ledger_path`` and add ``blob_id`` and ``secrets`` to every row.

    ``versions`` requires only a ``text`` column; others, such as path and commit, identify where
    the text occurs. ``secrets`` is a sorted array of ``(start, end, kind)`` with code-point
    offsets, restricted to the given ``rules``. A null text is treated as an empty blob, and
    duplicate rows all receive their blob's findings.
    """
    update_ledger(versions, ledger_path, rules)
    kind_by_version = create_map(
        *(lit(name) for rule in rules for name in (rule.version, rule.kind))
    )
    span = struct("start", "end", kind_by_version[col("rule_version")].alias("kind"))
    # Materialize so both join inputs are plain scans, which lets Spark split a skewed blob_id.
    findings_df = materialize(
        read_ledger(versions.sparkSession, ledger_path)
        .select("blob_id", inline("findings"))
        .filter(col("rule_version").isin([rule.version for rule in rules]))
        .groupBy("blob_id")
        .agg(sort_array(collect_set(span)).alias("secrets"))
    )
    return (
        versions.drop("secrets")
        .withColumn("blob_id", _blob_id())
        .join(findings_df, "blob_id", "left")
        .withColumn("secrets", coalesce("secrets", array().cast(_SPANS_TYPE)))
    )


def redacted_text() -> Column:
    """Return the text of a :func:`scan_versions` row with each secret replaced by ``[SECRET]``."""
    return replace_spans(col("text"), col("secrets"), lambda span: lit("[SECRET]"))


def update_ledger(versions: DataFrame, ledger_path: str, rules: Sequence[Rule]) -> None:
    """Scan the (blob, rule version) pairs missing from the ledger and append the results.

    Ledger rows are self-contained, so an interrupted run leaves a valid ledger and duplicate
    entries are harmless.

    If the ledger exists, blob ids are checked against it first. When at most
    ``MAX_BROADCAST_BLOBS`` blobs are pending, only their texts are shuffled.
    """
    scanned_df = (
        read_ledger(versions.sparkSession, ledger_path)
        .groupBy("blob_id")
        .agg(flatten(collect_set("rule_versions")).alias("seen"))
    )
    requested_versions = array(*(lit(rule.version) for rule in rules))

    def find_pending_blobs(blobs: DataFrame) -> DataFrame:
        return (
            blobs.dropDuplicates(["blob_id"])
            .join(scanned_df, "blob_id", "left")
            .withColumn(
                "rule_versions",
                array_except(requested_versions, coalesce("seen", array())),
            )
            .filter(size("rule_versions") > 0)
        )

    texts = versions.select(_blob_id().alias("blob_id"), text_or_empty().alias("text"))
    if Storage(versions.sparkSession).exists(ledger_path):
        pending_ids, n_pending = materialize_with_count(
            find_pending_blobs(texts.drop("text")).select("blob_id")
        )
        if n_pending == 0:
            return
        if n_pending <= MAX_BROADCAST_BLOBS:
            texts = texts.join(broadcast(pending_ids), "blob_id", "semi")
    pending_df = find_pending_blobs(texts)
    # A match's end offset is the running total of gap and match lengths.
    end_offset = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("blob_id", "rule_version").orderBy("nth")
    )
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    (
        pending_df.select(
            "blob_id",
            "rule_versions",
            inline_outer(concat(*map(_match_lengths_and_gaps, rules))),
        )
        .withColumn("end", end_offset)
        .groupBy("blob_id", "rule_versions")
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
        .write.parquet(ledger_path, mode="append")
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, one row per blob and scan run. The result is empty if the path is missing."""
    paths = [escape_globs(ledger_path)] if Storage(spark).exists(ledger_path) else []
    return spark.read.schema(LEDGER_SCHEMA).parquet(*paths)


def _blob_id() -> Column:
    return sha2(text_or_empty(), 256)


def _match_lengths_and_gaps(rule: Rule) -> Column:
    """Return the length of each match and its preceding gap, if ``rule`` is pending for the blob."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.secret_group).alias("secret"),
        split("text", pattern).alias("gap"),
    )
    match_lengths = transform(
        F.filter(parts, lambda part: part.match.isNotNull()),
        lambda part, index: struct(
            lit(rule.version).alias("rule_version"),
            index.alias("nth"),
            length(part.gap).alias("gap"),
            length(part.match).alias("length"),
            (length(part.secret) >= rule.min_chars).alias("counts"),
        ),
    )
    should_scan = array_contains("rule_versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(should_scan, match_lengths).otherwise(array())
