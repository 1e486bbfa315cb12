import re
from collections import Counter
from itertools import groupby
from unicodedata import category

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from floorsift.llm.quality import BOILERPLATE_PHRASES, QualityRules, filter_by_quality
from floorsift.llm.queries import quality_verdicts
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    collect_id_text_pairs,
    generate_text,
    split_words,
)
from tests.support.compare import collect_rows

# Synthetic lines mapped to the rule each one fails (None if it passes).
LINES = {
    "A plain sentence.": None,
    "Mostly fine. But it trails off": None,
    "Either this | or that, but the rest | of the line is an ordinary long sentence here.": None,
    "这是一个句子。还有": None,
    " ": None,
    "Home | News | About us | Contact.": "navigation",
    "Home > Garden > Tools": "navigation",
    "This site uses cookies.": "boilerplate",
    "A heading without an end": "punctuation",
    "win$$$ big### now&&& ok.": "symbols",
    "BUY THIS NOW!! ÉTÉ!!": "shouting",
    "So so so so so so so so good.": "stutter",
    "go " * 50_000 + "on.": "stutter",
}


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for pos in range(start, start + 8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def plain_line_fails(line: str) -> bool:
    categories = [category(char) for char in line]
    word_count = sum(
        is_word for is_word, _ in groupby(cat[0] in "LN" for cat in categories)
    )
    separator_count = sum(map(line.count, "|•·›")) + len(
        re.findall(r"(?a)\s[>/»]\s", line)
    )
    ends_sentence = [
        word.rstrip("\"'”’»)]").endswith(tuple(".!?…")) for word in split_words(line)
    ]
    runs = [(word, len(list(run))) for word, run in groupby(line.split(" "))]
    repeated_chars = sum(
        (len(word) + 1) * (count - 1) for word, count in runs if word and count > 2
    )
    uppercase_count = categories.count("Lu")
    return bool(ends_sentence) and (
        (separator_count >= 2 and word_count < 4 * (separator_count + 1))
        or (
            len(line) <= 200
            and any(phrase in line.lower() for phrase in BOILERPLATE_PHRASES)
        )
        or not (any(ends_sentence) or set(line) & set("。！？।؟"))
        or 10 * sum(map(line.count, "#*$%&|<>")) > len(line)
        or (
            4 * uppercase_count > len(line)
            and uppercase_count > 2 * categories.count("Ll") + 4
        )
        or 100 * repeated_chars > 40 * len(line)
    )


def reference_verdict(text: str | None) -> tuple:
    failed_lines = list(filter(plain_line_fails, (text or "").split("\n")))
    removed_chars = sum(map(len, failed_lines))
    return (
        not reference_metrics(text)[-1] and 2 * removed_chars <= len(text),
        len(failed_lines),
        removed_chars,
    )


def test_verdicts_match_reference(spark, tables, sample_rows):
    body = generate_text(1, 40)
    boundary_lines = ["x" * (len(body) + extra_chars) for extra_chars in (1, 2)]
    rows = (
        sample_rows
        + edge_case_rows()
        + [(1, f"{line}\n{body}") for line in [*LINES, *boundary_lines]]
    )
    verdicts_df = quality_verdicts(spark, tables(rows))
    actual = verdicts_df.select(
        "doc_id", "kept", "n_removed_lines", "n_removed_chars"
    ).collect()
    assert sort_rows(map(tuple, actual)) == sort_rows(
        (i, *reference_verdict(t)) for i, t in rows
    )


def test_each_rule_flags_expected_lines(spark):
    lines_df = spark.createDataFrame([(line,) for line in LINES], "line string")
    assert (
        dict(lines_df.select("line", QualityRules().failed_rule(col("line"))).collect())
        == LINES
    )


def test_metrics_match_reference(spark, tables, sample_rows):
    rows = (
        sample_rows
        + edge_case_rows()
        + [(1, "a " * 8), (2, "a " * 9), (3, "a\n\n \na\n \na\r\n<>")]
    )
    verdicts = quality_verdicts(spark, tables(rows)).collect()
    assert sort_rows(row[:7] for row in verdicts) == sort_rows(
        (i, *reference_metrics(t)) for i, t in rows
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_filter_drops_failed_lines_and_documents_over_removal_threshold(spark):
    menu = "Home | News | About us | Contact"
    body = generate_text(1, 40)
    long_menu = " | ".join(split_words(generate_text(2, 90)))
    rows = edge_case_rows() + [
        (1, f"{menu}\n{body}\n\nAll rights reserved."),
        (2, f"{long_menu}\n{body}"),
    ]
    clean_rows = [
        (doc_id, text)
        for doc_id, text in edge_case_rows()
        if len(split_words(text)) >= 20
    ]
    assert collect_id_text_pairs(
        filter_by_quality(documents(spark, rows))
    ) == sort_rows([*clean_rows, (1, f"{body}\n")])


def test_verdicts_agree_with_held_out_labels(spark, larger_sample_dir):
    labels = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pydict()
    quality = dict(zip(labels["doc_id"], labels["quality"]))
    verdicts = [
        row
        for row in collect_rows(quality_verdicts(spark, larger_sample_dir))
        if row["doc_id"] in quality
    ]
    high_quality_kept = [
        row["kept"]
        for row in verdicts
        if quality[row["doc_id"]] and not row["base_failed"]
    ]
    low_quality_kept = [row["kept"] for row in verdicts if not quality[row["doc_id"]]]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)
