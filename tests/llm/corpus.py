"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "result",
    "finding",
    "found",
    "others",
    "position",
    "run",
    "text_hash",
    "a.b`c",
)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    words = (
        "w" + "".join("aéioukmnst"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)) + "."


def mutate_text(text: str, every: int, seed: int = 0) -> str:
    """Randomly substitute, delete or insert a word at intervals of ``every`` words."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(every // 2, len(words) - 3, every):
        words[i] = rng.choice([f"x{i}", "", f"{words[i]} y{i}"])
    return " ".join(filter(None, words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null and empty values, duplicate rows and IDs, special characters and a long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, "ÀÉ Straße İ 😀 中文。\r\n\n\x00\x1c end\n"),
        (9006, generate_text(9006, 70)),
        (9006, generate_text(9006, 70)),
        (9006, generate_text(9007, 70)),
        (None, generate_text(9008, 70)),
        (None, None),
        (-(2**63), generate_text(9009, 30)),
        (2**63 - 1, "\n".join(generate_text(9100 + line, 300) for line in range(600))),
    ]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame of (ID, text) rows, plus columns with conflicting names."""
    texts = [text for _, text in rows]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
        }
        | {
            name: pa.array([name, None] * len(rows), pa.string())[: len(rows)]
            for name in CONFLICTING_COLUMN_NAMES
        }
    )
    return spark.createDataFrame(table).repartition(3)


def collect_id_text_pairs(df: DataFrame) -> list[tuple]:
    """Collect sorted (ID, text) pairs from ``df`` after validating its other columns."""
    assert df.columns == ["doc_id", "text", "n_chars", *CONFLICTING_COLUMN_NAMES]
    rows = df.toArrow().to_pylist()
    for row in rows:
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        assert all(row[name] in (name, None) for name in CONFLICTING_COLUMN_NAMES)
    return sort_rows([(row["doc_id"], row["text"]) for row in rows])


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
