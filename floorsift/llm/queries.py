"""Queries that run each corpus operator on ``documents`` or ``embeddings`` with production settings.

The operators return texts, spans and token ids. These reports reduce them to counts and digests,
which are enough to compare two runs and contain no sensitive data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from floorsift.llm.corpus import read_benchmark, read_documents, text_or_empty
from floorsift.llm.decontamination import find_leaks
from floorsift.llm.fuzzy_passages import find_fuzzy_passages
from floorsift.llm.line_dedup import find_repeated_lines
from floorsift.llm.packing import tokenize_and_chunk, pack_chunks
from floorsift.llm.pii import BASE_KINDS, find_pii, train_tagger
from floorsift.llm.pii_examples import generate_synthetic_examples
from floorsift.llm.quality import assess_quality
from floorsift.llm.secret_scan import BASE_RULES, DEFAULT_RULES, scan_versions
from floorsift.llm.sharding import Ring, assign_shards
from floorsift.llm.simhash import find_near_duplicate_groups
from floorsift.llm.spelling import SpellingRules, group_spellings, extract_words
from floorsift.llm.suffix_dedup import find_repeated_passages
from floorsift.llm.top_k import top_k_search
from floorsift.llm.vectors import to_fixed_point, read_embeddings
from floorsift.llm.whitening import build_whitening_report
from floorsift.workspace import new_output_path

SHARDS = 8
COMPONENTS = 8
# Embeddings whose id is a multiple of this value are used as query vectors.
QUERY_SAMPLE_INTERVAL = 100

# DuckDB equivalent of :func:`nearest_embeddings`. Assumes all vectors have the same dimension.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shard row counts differ by at most one."""
    documents = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(documents, Ring(SHARDS)).select(
        *documents.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the number of matching words and test items."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return find_leaks(documents, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, ordered by kind and then by position.

    The counts and digest cover pattern matches only; ``spans`` also includes the tagger's findings.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    pii_df = find_pii(documents, train_tagger(generate_synthetic_examples(spark)))
    base_spans = F.filter("personal_data", lambda span: span.by_pattern)
    return pii_df.select(
        "doc_id", *_span_report_columns(base_spans, col("personal_data"), BASE_KINDS)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of at least 50 words that exactly duplicate text in earlier documents."""
    return find_repeated_passages(read_documents(spark, data_dir)).drop("text_hash")


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token training sequences."""
    return get_packing_layout(read_documents(spark, data_dir))


def get_packing_layout(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into sequences, replacing each chunk's token ids with a checksum."""
    chunks = (
        tokenize_and_chunk(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return pack_chunks(chunks)


def leaked_secrets(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report each document's secret spans, ordered by position and then by rule.

    The counts and digest cover the base rules only; ``spans`` covers all rules. Reuse a ``ledger``
    directory to scan incrementally; by default a new one is created.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    secrets_df = scan_versions(
        documents, ledger or new_output_path(spark, "secret_ledger")
    )
    kinds, base_kinds = (
        [rule.kind for rule in rules] for rules in (DEFAULT_RULES, BASE_RULES)
    )
    spans = sort_array(
        transform(
            "secrets",
            lambda span: struct(
                span.start.alias("start"),
                array_position(lit(kinds), span.kind).alias("rule"),
                span.end.alias("end"),
                span.kind.alias("kind"),
            ),
        )
    )
    base_spans = F.filter(spans, lambda span: span.kind.isin(base_kinds))
    return secrets_df.select(
        "doc_id", *_span_report_columns(base_spans, spans, base_kinds), "blob_id"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate lines dropped per document and a digest of the remaining text."""
    return find_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def fuzzy_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of at least 50 words that are 80% or more similar to an earlier document's."""
    return find_fuzzy_passages(read_documents(spark, data_dir)).drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, what cleaning removes, and whether it is kept."""
    return assess_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_chars",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum document id in its connected component."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's whitened values on the top eight components, with validation checks."""
    return build_whitening_report(
        to_fixed_point(read_embeddings(spark, data_dir)), COMPONENTS
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repeated word of at least seven letters to its more frequent canonical spelling."""
    rules = SpellingRules()
    return group_spellings(
        extract_words(read_documents(spark, data_dir), rules.min_chars), rules
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    vectors = to_fixed_point(read_embeddings(spark, data_dir))
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def _span_report_columns(
    base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
