"""Shared helpers for embedding operators: vector validation and Arrow/NumPy conversion.

A vector is *valid* unless it is null or has a null, infinite or NaN element. Vectors may differ in
length; shorter ones are treated as zero-padded.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, floor, forall, lit, transform
from pyspark.sql.types import IntegralType

from floorsift.functions.casts import is_finite
from floorsift.llm.words import concat_ranges
from floorsift.sources.tables import table_path
from floorsift.storage import escape_globs

EMBEDDING_COLUMN = "embedding"
# Quantisation steps per unit for fixed-point vectors.
FIXED_POINT_SCALE = 1024


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and any metadata columns."""
    return spark.read.parquet(escape_globs(table_path(data_dir, "embeddings")))


def is_valid_vector() -> Column:
    """Return a boolean column that is true if the row's vector is valid. Never null."""
    return coalesce(
        forall(EMBEDDING_COLUMN, lambda x: is_finite(x.cast("double"))), lit(False)
    )


def to_fixed_point(embeddings: DataFrame, scale: int = FIXED_POINT_SCALE) -> DataFrame:
    """Drop rows with invalid vectors and quantise each element to ``floor(x * scale)``.

    Sums and products of the resulting vectors are exact, so they are reproducible on any cluster
    and in any evaluation order.
    """
    quantised = transform(EMBEDDING_COLUMN, lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_valid_vector()).withColumn(EMBEDDING_COLUMN, quantised)


def has_integer_vectors(rows: DataFrame) -> bool:
    return isinstance(rows.schema[EMBEDDING_COLUMN].dataType.elementType, IntegralType)


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width``. Nulls become all-zero rows."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    clipped_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < clipped_lengths[:, None]] = values[
        concat_ranges(np.cumsum(lengths) - lengths, clipped_lengths)
    ]
    return matrix


def to_list_array(matrix: np.ndarray, mask: pa.Array | None = None) -> pa.ListArray:
    """Convert the rows of ``matrix`` to an Arrow list array, with nulls where ``mask`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)
