"""Exact cosine and Euclidean nearest neighbours, reduced to maximum inner product search.

Query and candidate vectors are transformed so that their inner product gives the desired metric.
Tiling, ties, duplicate rows and invalid vectors are therefore handled as in
:func:`floorsift.llm.top_k.top_k_search`, which also receives any extra ``options``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
)

from floorsift.llm.corpus import bind_once
from floorsift.llm.top_k import top_k_search
from floorsift.llm.vectors import EMBEDDING_COLUMN, has_integer_vectors


def knn_cosine(
    queries: DataFrame, candidates: DataFrame, k: int = 10, **options
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``cosine`` for each query's top ``k`` matches.

    Empty and all-zero vectors have no direction and are excluded.
    """
    neighbours = top_k_search(
        _normalize_vectors(queries), _normalize_vectors(candidates), k, **options
    )
    cosine = greatest(least("score", lit(1.0)), lit(-1.0))
    return neighbours.select("query_id", "rank", "vec_id", cosine.alias("cosine"))


def knn_euclidean(
    queries: DataFrame, candidates: DataFrame, k: int = 10, **options
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``squared_distance`` for the ``k`` nearest.

    The distance is exact if both sides have integer vectors. Otherwise the rounding error is
    proportional to the squared norms, so centre the vectors if their mean is far from zero.
    """
    element_type = (
        "long" if all(map(has_integer_vectors, (queries, candidates))) else "double"
    )
    vector = col(EMBEDDING_COLUMN).cast(f"array<{element_type}>")
    zero = lit(0).cast(element_type)
    squared_norm = aggregate(vector, zero, lambda acc, x: acc + x * x)
    # The inner product of these vectors is 2 q.c - q.q - c.c, the negated squared distance.
    query_vector = concat(
        array(-squared_norm, zero - 1), transform(vector, lambda x: 2 * x)
    )
    candidate_vector = concat(array(zero + 1, squared_norm), vector)
    neighbours = top_k_search(
        _project_vectors(queries, query_vector),
        _project_vectors(candidates, candidate_vector),
        k,
        **options,
    )
    squared_distance = greatest(zero, -col("score"))
    return neighbours.select(
        "query_id", "rank", "vec_id", squared_distance.alias("squared_distance")
    )


def _project_vectors(df: DataFrame, vector: Column) -> DataFrame:
    # Exploding a one-element array stops the optimizer from recomputing the vector in later filters.
    return df.select("vec_id", explode(array(vector)).alias(EMBEDDING_COLUMN))


def _normalize_vectors(df: DataFrame) -> DataFrame:
    """L2-normalize vectors. Scaling by the largest magnitude first avoids overflow and underflow."""

    def divide(vector: Column, divisor: Column) -> Column:
        return bind_once(
            divisor, lambda d: transform(vector, lambda x: try_divide(x, d))
        )

    def l2_normalize(vector: Column) -> Column:
        squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)
        return divide(vector, sqrt(squared_norm))

    embedding = col(EMBEDDING_COLUMN).cast("array<double>")
    scaled = divide(embedding, greatest(array_max(embedding), -array_min(embedding)))
    return _project_vectors(
        df.filter(size(EMBEDDING_COLUMN) > 0), bind_once(scaled, l2_normalize)
    )
