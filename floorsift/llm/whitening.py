"""PCA whitening: centre embeddings and scale each principal component to unit variance.

Without whitening, a few high-variance directions dominate every inner product. Fitting takes two
passes over the vectors, one for the mean and one for the covariance, and never shuffles them. The
driver only collects matrices sized by the embedding dimension. The principal components are
computed by :mod:`floorsift.llm.feast`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    nvl,
    posexplode,
    posexplode_outer,
    size,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from floorsift.llm.feast import leading_eigenpairs
from floorsift.llm.vectors import (
    EMBEDDING_COLUMN,
    to_list_array,
    to_matrix,
    is_valid_vector,
)
from floorsift.storage import escape_globs
from floorsift.workspace import materialize

# Caps the covariance matrix, which is collected and broadcast, at 128 MB.
MAX_DIMENSIONS = 4096
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension ``sums`` and population ``covariance`` of a set of vectors.

    Sums are exact for integer vectors.
    """

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of vectors (Chan, Golub and LeVeque, 1979)."""
        if not self.count or not other.count:
            return self if self.count else other
        width = max(len(self.sums), len(other.sums))
        count = self.count + other.count
        left = self._widened(width)
        right = other._widened(width)
        # Use Python numbers so integer sums give the difference in means without cancellation error.
        left_sums = left.sums.astype(object)
        right_sums = right.sums.astype(object)
        delta = (left_sums * other.count - right_sums * self.count) / (
            self.count * other.count
        )
        delta = delta.astype(float)
        left_weight = self.count / count
        right_weight = other.count / count
        within_cov = left_weight * left.covariance + right_weight * right.covariance
        sums = (left_sums + right_sums).astype(np.result_type(self.sums, other.sums))
        if sums.dtype.kind == "f":
            is_rounding_error = np.abs(delta) <= np.finfo(float).eps * np.abs(sums)
            delta[is_rounding_error & (within_cov.diagonal() == 0)] = 0
        return Moments(
            count,
            sums,
            within_cov + left_weight * right_weight * np.outer(delta, delta),
        )

    def _widened(self, width: int) -> "Moments":
        padding = (0, width - len(self.sums))
        return Moments(
            self.count, np.pad(self.sums, padding), np.pad(self.covariance, padding)
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted model: unit-norm ``components`` as columns, sorted by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Add a ``whitened`` column with one element per component, keeping all rows and columns.

        The value is null if the vector is invalid or has more dimensions than the fitted model.
        """
        width = len(self.components)
        broadcast_model = embeddings.sparkSession.sparkContext.broadcast(
            (self.moments.mean, self.components / np.sqrt(self.variances))
        )

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_model.value
            return to_list_array(
                (to_matrix(vectors, width) - mean) @ projection, vectors.is_null()
            )

        can_project = is_valid_vector() & (size(EMBEDDING_COLUMN) <= width)
        return embeddings.withColumn(
            "whitened", project(when(can_project, col(EMBEDDING_COLUMN)))
        )

    def updated(
        self, embeddings: DataFrame, max_components: int = MAX_DIMENSIONS
    ) -> "Whitening":
        """Return a model incrementally refitted with the additional ``embeddings``.

        Equivalent to :func:`fit_whitening` on the old and new vectors together, without rereading
        the old ones. Previously whitened vectors must be whitened again with the new model.
        """
        moments = self.moments + compute_moments(embeddings)
        eigenpairs = leading_eigenpairs(
            embeddings.sparkSession, moments.covariance, max_components
        )
        return Whitening(moments, *eigenpairs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, with one row per dimension.

        Later vectors, such as search queries, must be whitened with the same model to be comparable.
        """
        width = len(self.components)
        columns = {
            "place": np.arange(width),
            "count": np.full(width, self.moments.count),
            "sum": self.moments.sums,
            "covariance": to_list_array(self.moments.covariance),
            "components": to_list_array(self.components),
            "variance": np.pad(self.variances, (0, width - len(self.variances))),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by :meth:`save`. The round trip is bit-exact."""
        table = spark.read.parquet(escape_globs(path)).toArrow().sort_by("place")
        variances = np.trim_zeros(table["variance"].to_numpy(), "b")
        moments = Moments(
            int(table["count"].to_numpy().max(initial=0)),
            table["sum"].to_numpy(),
            to_matrix(table["covariance"].combine_chunks(), len(table)),
        )
        components = to_matrix(table["components"].combine_chunks(), len(variances))
        return Whitening(moments, variances, components)


def fit_whitening(
    embeddings: DataFrame, max_components: int = MAX_DIMENSIONS
) -> Whitening:
    """Fit up to ``max_components`` components to the valid vectors in the ``embedding`` column.

    Rows are not deduplicated. Zero-variance directions cannot be whitened and are dropped, so ``n``
    vectors yield fewer than ``n`` components, and an empty table or identical vectors yield none.
    Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    moments = compute_moments(embeddings)
    eigenpairs = leading_eigenpairs(
        embeddings.sparkSession, moments.covariance, max_components
    )
    return Whitening(moments, *eigenpairs)


def compute_moments(embeddings: DataFrame) -> Moments:
    """Compute the count, sums and covariance of the valid vectors.

    Vectors are centred before multiplication, so a large mean causes no loss of precision.
    """
    vectors = embeddings.filter(is_valid_vector()).select(EMBEDDING_COLUMN)
    dimension_stats = (
        vectors.select(posexplode_outer(EMBEDDING_COLUMN).alias("place", "entry"))
        .groupBy(coalesce("place", lit(0)).alias("place"))
        .agg(
            F.count("*").alias("rows"),
            coalesce(F.sum("entry"), lit(0)).alias("total"),
            when(F.min("entry") == F.max("entry"), F.count("entry")).alias(
                "equal_entries"
            ),
        )
        .orderBy("place")
        .take(MAX_DIMENSIONS + 1)
    )
    if len(dimension_stats) > MAX_DIMENSIONS:
        raise ValueError(f"a vector has more than {MAX_DIMENSIONS} entries")
    if not dimension_stats:
        return Moments(0, np.empty(0), np.empty((0, 0)))
    count = dimension_stats[0].rows
    sums = np.array([row.total for row in dimension_stats])
    # Mask constant dimensions so that rounding error in their mean is not mistaken for variance.
    has_variance = np.array([row.equal_entries != count for row in dimension_stats])
    return Moments(
        count,
        sums,
        _compute_scatter_matrix(vectors, sums / count)
        * np.outer(has_variance, has_variance)
        / count,
    )


def build_whitening_report(embeddings: DataFrame, max_components: int) -> DataFrame:
    """Fit, apply and validate whitening. Return a row per valid vector and 1-based ``component``.

    Each row has ``vec_id``, its ``whitened`` value, the vector count ``n``, the component's
    ``explained`` variance ratio, and ``identity_error``: the maximum absolute difference between
    the recomputed covariance of the whitened values and the identity matrix. ``deviation`` is the
    vector's squared distance from the mean, multiplied by ``n`` squared, and is exact for integer
    vectors. With millions of integer vectors it overflows 64 bits and becomes null;
    ``wide_deviation`` holds the same value with up to 38 digits.
    """
    # Materialize so that the next three passes do not recompute the upstream plan.
    vectors = materialize(embeddings.select("vec_id", EMBEDDING_COLUMN))
    model = fit_whitening(vectors, max_components)
    count = lit(model.moments.count).cast("long")
    numeric_type = vectors.select(col(EMBEDDING_COLUMN)[0] * count).dtypes[0][1]
    scaled_diffs = zip_with(
        EMBEDDING_COLUMN,
        lit(model.moments.sums).cast(f"array<{numeric_type}>"),
        lambda x, total: try_subtract(try_multiply(count, nvl(x, lit(0))), total),
    )
    wide_type = "decimal(38,0)" if numeric_type == "bigint" else numeric_type
    wide_deviation = _sum_of_squares(
        scaled_diffs.cast(f"array<{wide_type}>"), wide_type
    )
    whitened_df = materialize(
        model.apply(vectors)
        .withColumn("deviation", _sum_of_squares(scaled_diffs, numeric_type))
        .withColumn(
            "wide_deviation", coalesce(col("deviation").cast(wide_type), wide_deviation)
        )
        .drop(EMBEDDING_COLUMN)
    )
    whitened_cov = compute_moments(
        whitened_df.select(col("whitened").alias(EMBEDDING_COLUMN))
    ).covariance
    identity_error = np.abs(whitened_cov - np.eye(len(whitened_cov))).max(initial=0)
    exploded_df = whitened_df.select(
        "*", posexplode("whitened").alias("place", "value")
    )
    return exploded_df.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        col("value").alias("whitened"),
        get(lit(model.explained), "place").alias("explained"),
        lit(float(identity_error)).alias("identity_error"),
        "wide_deviation",
    )


def _sum_of_squares(values: Column, numeric_type: str) -> Column:
    """Return the sum of the squared array elements, or null if it overflows ``numeric_type``."""
    zero = lit(0).cast(numeric_type)
    return aggregate(values, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Compute the sum of the outer products of the centred vectors.

    Each task computes a partial matrix. These are then repartitioned by row index and summed
    batch by batch, so neither a task nor the driver ever holds more than one matrix.
    """
    width = len(mean)
    schema = "row long, entries array<double>"

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                centred = (
                    to_matrix(
                        batch[EMBEDDING_COLUMN].slice(start, _ROW_BATCH_SIZE), width
                    )
                    - mean
                )
                total += centred.T @ centred
        yield pa.record_batch(
            {"row": np.arange(width), "entries": to_list_array(total)}
        )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            np.add.at(
                total, batch["row"].to_numpy(), to_matrix(batch["entries"], width)
            )
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, "entries": to_list_array(total[nonzero_rows])}
        )

    scatter_df = (
        vectors.mapInArrow(compute_partials, schema)
        .repartition("row")
        .mapInArrow(sum_partials, schema)
    )
    table = scatter_df.toArrow()
    scatter = np.zeros((width, width))
    scatter[table["row"].to_numpy()] = to_matrix(
        table["entries"].combine_chunks(), width
    )
    return scatter
