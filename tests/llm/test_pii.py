import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from floorsift.llm.crf import SequenceBatch, marginals, viterbi
from floorsift.llm.pii import find_pii, masked_text, train_tagger
from floorsift.llm.pii_examples import LABELLED_SCHEMA, generate_synthetic_examples
from floorsift.llm.queries import personal_data
from tests.llm.corpus import documents, sort_rows, edge_case_rows, collect_id_text_pairs
from tests.support.compare import collect_rows

# All addresses, numbers and names are synthetic test data.
CARD_NUMBER = "4111111111111111"
ROWS = edge_case_rows() + [
    (
        1,
        f"😀é a@b.example_c@d.example, a@b 10.0.0.256 1.2.3.4.5.6.7.8 0001.2.3.4\n"
        f"{CARD_NUMBER} and {CARD_NUMBER[:-1]}2",
    ),
    (
        2,
        f"4111-1111 1111-1111, {CARD_NUMBER}  {CARD_NUMBER} 12; +1 (555) 010-0100. +1234567 +49.30.5550100-",
    ),
    (3, "a" * 100_000 + "@ " + "1" * 100_000 + ".1.1.1 ٣.٣.٣.٣"),
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def reference_spans(text: str | None) -> list[str]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value[::-1] if char.isdigit()]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        return {
            "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }.get(kind, True)

    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4, 5])
    scores = rng.normal(size=(3, 17))
    transitions = rng.normal(size=(3, 3))
    batch = SequenceBatch(lengths)
    labels = np.zeros(17, int)
    probabilities = np.zeros((3, 17))
    labels[batch.tokens] = viterbi(scores[:, batch.tokens], transitions, batch)
    probabilities[:, batch.tokens], _ = marginals(
        scores[:, batch.tokens], transitions, batch
    )
    for tokens in np.split(np.arange(17), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        weights = np.exp(
            scores[paths, tokens].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        assert labels[tokens].tolist() == paths[weights.argmax()].tolist()
        assert np.allclose(
            probabilities[1, tokens], weights @ (paths == 1) / weights.sum()
        )


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out = collect_rows(generate_synthetic_examples(spark, 600, seed=1))
    expected = {
        (n, span["kind"], span["start"])
        for n, row in enumerate(held_out)
        for span in row["spans"]
    }
    predicted = {
        span[:3] for span in tagger.spans(pa.array([row["text"] for row in held_out]))
    }
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))


def test_report_includes_all_regex_matches_and_flags_no_clean_documents(
    spark, tables, sample_rows
):
    rows = ROWS[:-1] + sample_rows
    report = personal_data(spark, tables(rows)).collect()
    expected = [(doc_id, ",".join(reference_spans(text))) for doc_id, text in rows]
    assert sort_rows(row[:6] for row in report) == sort_rows(
        (
            doc_id,
            *map(spans.count, PATTERNS),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for doc_id, spans in expected
    )
    reported = {(row.doc_id, span) for row in report for span in row.spans.split(",")}
    assert reported >= {
        (doc_id, span) for doc_id, spans in expected for span in spans.split(",")
    }
    assert {row.doc_id for row in report if row.spans} == {
        doc_id for doc_id, spans in expected if spans
    }


def test_tagger_detects_pii_missed_by_regexes(spark, tagger):
    masked_by_text = {
        "Ring (555) 010-0199, or Dr. Ada Example today.": "Ring [PHONE], or Dr. [PERSON] today.",
        "écrire à ada [at] example [dot] org vite": "écrire à [EMAIL] vite",
        f"paid with {CARD_NUMBER} {CARD_NUMBER} twice": "paid with [CARD] [CARD] twice",
        "from +1 (555) 010-0100 192.168.0.12 at noon": "from [PHONE] [IP] at noon",
        "its number is 000-12-3456.": "its number is [SSN].",
    }
    clean_texts = [
        "On 2024-05-17 version 3.1.4 cost $120.50.",
        f"order {CARD_NUMBER[:-1]}2 shipped",
        ROWS[-1][1],
    ]
    rows = edge_case_rows() + list(enumerate([*masked_by_text, *clean_texts]))
    pii_df = find_pii(documents(spark, rows), tagger)
    assert collect_id_text_pairs(pii_df.drop("personal_data")) == sort_rows(rows)
    assert sort_rows(pii_df.select("doc_id", masked_text()).collect()) == sort_rows(
        (doc_id, masked_by_text.get(text, text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "labelled", [[], [(None, None), ("", []), ("a b", [(None, 0, 1), None])]]
)
def test_only_regexes_match_without_labelled_spans(spark, labelled):
    tagger = train_tagger(spark.createDataFrame(labelled, LABELLED_SCHEMA))
    pii_df = find_pii(documents(spark, [(1, "a@b.example (555) 010-0199")]), tagger)
    assert pii_df.select(masked_text()).first()[0] == "[EMAIL] (555) 010-0199"
