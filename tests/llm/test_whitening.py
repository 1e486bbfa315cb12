import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorsift.llm.feast import (
    InertiaCounter,
    MissingEigenvalues,
    plan_intervals,
    solve_interval,
)
from floorsift.llm.queries import whitened_embeddings
from floorsift.llm.whitening import Whitening, fit_whitening, build_whitening_report
from tests.llm import plain
from tests.llm.plain import INVALID_VECTORS, embeddings
from tests.support.compare import collect_rows


def make_matrix_with_eigenvalues(eigenvalues, seed: int = 0) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    ).Q
    return (basis * eigenvalues) @ basis.T


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1e-7, 1, 1 + 1e-13, 1 + 1e-7]) | st.floats(0.01, 9),
        max_size=40,
    ),
    st.integers(1, 41),
    st.integers(0, 9),
)
def test_feast_finds_clustered_and_repeated_eigenvalues(extra_eigenvalues, top_k, seed):
    eigenvalues = np.sort([2.0, *extra_eigenvalues])[::-1] / (
        2 + sum(extra_eigenvalues)
    )
    matrix = (
        make_matrix_with_eigenvalues(eigenvalues, seed)
        if seed
        else np.diag(eigenvalues)
    )
    solutions = [
        solve_interval(matrix, interval)
        for interval in plan_intervals(InertiaCounter(matrix), top_k)
    ]
    actual = np.concatenate([v for v, _ in solutions])
    eigenvectors = np.hstack([v for _, v in solutions])
    expected = eigenvalues[eigenvalues > 0][:top_k]
    np.testing.assert_allclose(
        np.sort(actual)[::-1][:top_k], expected, rtol=0, atol=1e-14
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * actual, rtol=0, atol=1e-14
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(actual)), atol=1e-6
    )


def test_inertia_counts_eigenvalues_above_shift():
    counts = InertiaCounter(make_matrix_with_eigenvalues([0, 1, 1, 2, 5])).above(
        np.array([-1, 0.5, 1.5, 3, 6])
    )
    assert counts.tolist() == [5, 4, 2, 1, 0]


def test_intervals_use_small_blocks_and_missing_eigenvalues_raise():
    eigenvalues = np.linspace(1, 2, 96)
    matrix = make_matrix_with_eigenvalues(eigenvalues / eigenvalues.sum())
    intervals = plan_intervals(InertiaCounter(matrix), 20)
    assert max(interval.block for interval in intervals) <= 12
    assert 20 <= sum(interval.count for interval in intervals) < 32
    with pytest.raises(MissingEigenvalues):
        solve_interval(matrix, intervals[0]._replace(count=intervals[0].count + 1))


def test_report_matches_dense_eigendecomposition(spark, sample_dir):
    report_df = whitened_embeddings(spark, sample_dir)
    plain.assert_whitening_matches_numpy(
        report_df, plain.read_fixed_point_vectors(sample_dir), 8
    )
    assert [dtype for _, dtype in report_df.dtypes][:5] == [
        "bigint",
        "int",
        *["bigint"] * 2,
        "double",
    ]


def test_large_mean_does_not_lose_precision(spark):
    vectors = dict(
        enumerate((np.random.default_rng(1).integers(0, 9, (64, 5)) + 10**12).tolist())
    )
    report_df = build_whitening_report(
        embeddings(spark, vectors.items(), pa.int64()), 8
    )
    plain.assert_whitening_matches_numpy(report_df, vectors, 5)


def test_preserves_all_rows_and_fits_only_valid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [-2.0]),
        (3, []),
        (4, [0.0, 5.0]),
    ]
    input_df = embeddings(spark, valid_rows + list(enumerate(INVALID_VECTORS, 10)))
    model = fit_whitening(input_df)
    result_df = model.apply(input_df.union(embeddings(spark, [(20, [1.0, 2.0, 3.0])])))
    assert (
        result_df.columns == [*input_df.columns, "whitened"]
        and model.moments.count == 5
    )
    whitened = [row["whitened"] for row in collect_rows(result_df.orderBy("vec_id"))]
    assert whitened[5:] == [None] * 6 and whitened[1] == whitened[2]
    np.testing.assert_allclose(
        np.cov(np.array(whitened[:5]).T, bias=True), np.eye(2), atol=1e-12
    )


def test_tied_variances_yield_orthonormal_components(spark):
    unit_vectors = np.vstack([np.eye(20), -np.eye(20)]).tolist()
    report = collect_rows(
        build_whitening_report(embeddings(spark, enumerate(unit_vectors)), 8)
    )
    assert len(report) == 40 * 8 and report[0]["identity_error"] < 1e-12
    np.testing.assert_allclose([row["explained"] for row in report], 1 / 20)


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        (INVALID_VECTORS, 0),
        ([[0.5, 2.0]] * 3, 0),
        ([[0.0, 0.0, 1.0], [1.0, 1.0, 1.0]], 1),
    ],
)
def test_zero_variance_directions_yield_no_component(
    spark, tmp_path, vectors, components
):
    report_df = whitened_embeddings(
        spark, plain.write_embeddings(tmp_path, enumerate(vectors))
    )
    assert report_df.count() == len(vectors) * components


def test_mean_rounding_error_yields_no_spurious_component(spark):
    assert not len(
        fit_whitening(embeddings(spark, enumerate([[0.1, 0.7]] * 3))).variances
    )
    padded_model = fit_whitening(
        embeddings(spark, enumerate([[0.1, 0.7], [0.1, 0.7], [0.1]]))
    )
    np.testing.assert_allclose(padded_model.components, [[0], [1]], atol=1e-15)


def test_deviation_is_exact_beyond_int64_range(spark):
    vectors = [[0, 1], [10**12 + 1, 2], [-(10**12), 4]]
    sums = [sum(column) for column in zip(*vectors)]
    expected = [
        sum((3 * x - total) ** 2 for x, total in zip(vector, sums))
        for vector in vectors
    ]
    report_df = build_whitening_report(
        embeddings(spark, enumerate(vectors), pa.int64()), 1
    )
    actual = report_df.orderBy("vec_id").select("deviation", "wide_deviation").collect()
    assert actual == [
        (expected[0], expected[0]),
        (None, expected[1]),
        (None, expected[2]),
    ]


@pytest.mark.parametrize("count", [0, 1, 30])
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, count):
    vectors = np.random.default_rng(2).normal(size=(count + 5, 6)).tolist()
    model = fit_whitening(embeddings(spark, enumerate(vectors[:count])), 4)
    model.save(spark, str(tmp_path / "fit"))
    loaded = Whitening.load(spark, str(tmp_path / "fit"))
    new_df = embeddings(spark, enumerate(vectors[count:]))
    assert collect_rows(loaded.apply(new_df)) == collect_rows(model.apply(new_df))
    assert (
        loaded.explained.tolist() == model.explained.tolist()
        and loaded.moments.count == count
    )


@pytest.mark.parametrize("first", [0, 25, 60])
def test_incremental_update_matches_full_fit(spark, first):
    matrix = np.random.default_rng(3).integers(0, [9, 20, 50, 99], (60, 4))
    matrix[:25, 3] = 0
    shifted = (matrix + [10**10, 0, 0, 0]).tolist()
    rows = [(n, vector[: 3 if n < 25 else 4]) for n, vector in enumerate(shifted)]
    initial_df, new_df = (
        embeddings(spark, batch, pa.int64()) for batch in (rows[:first], rows[first:])
    )
    model = fit_whitening(initial_df, 2).updated(new_df, 3)
    assert (model.moments.count, model.moments.sums.tolist()) == (
        60,
        list(map(sum, zip(*shifted))),
    )
    covariance = np.cov(matrix.T, bias=True)
    np.testing.assert_allclose(model.moments.covariance, covariance, rtol=0, atol=1e-9)
    np.testing.assert_allclose(model.variances, np.linalg.eigvalsh(covariance)[:0:-1])


def test_update_with_identical_vectors_yields_no_component(spark):
    initial_df, new_df = (
        embeddings(spark, enumerate([[0.1, 0.7]] * count)) for count in (3, 7)
    )
    assert not len(fit_whitening(initial_df).updated(new_df).variances)
