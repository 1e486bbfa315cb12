"""Brute-force reference implementations of the vector and spelling operators.

All inputs are synthetic.
"""

import math
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import collect_rows

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf], [0.5, -math.inf]]


def make_embedding_table(
    rows: Iterable[tuple], element_type: pa.DataType = pa.float32()
) -> pa.Table:
    """Build an Arrow table of (ID, vector) rows, plus columns with conflicting names."""
    rows = list(rows)
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(element_type)),
    }
    conflicting_names = ("place", "shard", "score", "deviation", "n", "a.b`c")
    return pa.table(
        columns | {name: pa.nulls(len(rows), pa.string()) for name in conflicting_names}
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type=pa.float64()
) -> DataFrame:
    return spark.createDataFrame(make_embedding_table(rows, element_type)).repartition(
        3
    )


def write_embeddings(folder, rows: Iterable[tuple]) -> str:
    pq.write_table(make_embedding_table(rows), folder / "embeddings.parquet")
    return str(folder)


def read_fixed_point_vectors(data_dir: str) -> dict[int, list[int]]:
    return {
        row["vec_id"]: [math.floor(1024 * value) for value in row["embedding"]]
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
        if row["embedding"] is not None
        and all(
            value is not None and math.isfinite(value) for value in row["embedding"]
        )
    }


def assert_whitening_matches_numpy(
    report_df: DataFrame, vectors: dict[int, list], num_components: int
) -> None:
    ids = sorted(vectors)
    matrix = np.array([vectors[vec_id] for vec_id in ids])
    centred = matrix - matrix.mean(axis=0)
    eigh_ascending = np.linalg.eigh(centred.T @ centred / len(ids))
    eigenvalues, eigenvectors = (array[..., ::-1] for array in eigh_ascending)
    expected = (
        centred
        @ eigenvectors[:, :num_components]
        / np.sqrt(eigenvalues[:num_components])
    )
    deviations = ((len(ids) * matrix - matrix.sum(axis=0)).astype(object) ** 2).sum(
        axis=1
    )

    rows = collect_rows(report_df.orderBy("vec_id", "component"))
    assert [(r["vec_id"], r["component"], r["n"], r["deviation"]) for r in rows] == [
        (vec_id, component + 1, len(ids), deviation)
        for vec_id, deviation in zip(ids, deviations)
        for component in range(num_components)
    ]
    whitened = np.array([row["whitened"] for row in rows]).reshape(-1, num_components)
    signs = np.sign((whitened * expected).sum(axis=0))
    np.testing.assert_allclose(whitened, expected * signs, atol=1e-9)
    variance_ratios = np.tile(
        eigenvalues[:num_components] / eigenvalues.sum(), len(ids)
    )
    np.testing.assert_allclose(
        [row["explained"] for row in rows], variance_ratios, rtol=1e-11
    )
    assert all(0 <= row["identity_error"] < 1e-11 for row in rows)


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[prefix_len:] == longer[prefix_len + 1 :]


def reference_spelling_groups(
    words: Iterable[str], min_chars: int = 7, min_count: int = 2
) -> list[dict]:
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_chars and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        w: min(others, key=lambda o: (-counts[o], o))
        for w, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        {"word": word, "form": corrections.get(word), "root": find_root(word), "n": n}
        | {"n_near": len(neighbours[word]), "form_n": counts.get(corrections.get(word))}
        for word, n in counts.items()
    ]
