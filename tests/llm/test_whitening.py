"""Test whitening against a dense eigendecomposition of the covariance matrix."""

import math

import numpy as np
import pytest

from ledgerwatch.llm.jacobi import compute_eigenpairs, pivoted_cholesky
from ledgerwatch.llm.queries import embedding_whitening
from ledgerwatch.llm.whitening import (
    deduplicate_vectors,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpus import collect_sorted_by_id
from tests.support import read_rows

INVALID_VECTORS = [None, [1.0, None], [math.nan, 0.0], [0.0, -math.inf]]


def make_embeddings_df(spark, vectors, element_type="double"):
    schema = f"vec_id bigint, embedding array<{element_type}>"
    return spark.createDataFrame(list(enumerate(vectors)), schema)


def run_whitening_query(spark, data_dir, vectors):
    make_embeddings_df(spark, vectors, "float").write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return (
        embedding_whitening(spark, str(data_dir))
        .orderBy("vec_id", "component")
        .collect()
    )


@pytest.mark.parametrize("rows, width", [(200, 31), (200, 32), (5, 12), (3, 1)])
def test_eigenpairs_match_dense_solver(rows, width):
    matrix = np.random.default_rng(rows).normal(size=(rows, width))
    scatter = matrix.T @ matrix
    rank = min(rows, width)

    eigenvalues, eigenvectors = compute_eigenpairs(scatter)

    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(scatter)[::-1][:rank], rel=1e-12
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(rank), abs=1e-13)
    assert scatter @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, abs=1e-11
    )


def test_cholesky_factor_is_triangular_in_descending_pivot_order():
    matrix = np.random.default_rng(1).normal(size=(50, 9))

    factor = pivoted_cholesky(matrix.T @ matrix)

    ordered = factor[np.argsort(np.count_nonzero(factor, axis=1))]
    assert not np.triu(ordered, 1).any() and (np.diff(ordered.diagonal()) <= 0).all()
    assert factor @ factor.T == pytest.approx(matrix.T @ matrix)


def test_whitens_dimensions_with_widely_varying_scales(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1000
    df = make_embeddings_df(spark, (matrix * 1e-4 ** np.arange(6)).tolist())

    model = fit_whitening(df)

    whitened = np.array(collect_sorted_by_id(whiten(df, model), "whitened"))
    assert model.variances[-1] < 1e-38 * model.variances[0]
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(6), abs=1e-9)
    assert identity_error(df, model) < 1e-9 < 0.05 < identity_error(df.limit(20), model)


def test_drops_constant_and_collinear_dimensions_and_handles_tied_eigenvalues(spark):
    corners = [(1.0, 0.0), (-1.0, 0.0), (0.0, 1.0), (0.0, -1.0)] * 3
    df = make_embeddings_df(spark, [[a, b, 0.1, a, b] for a, b in corners])

    model = fit_whitening(df)

    assert (
        model.explained == pytest.approx([0.5, 0.5])
        and identity_error(df, model) < 1e-12
    )


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(spark):
    df = make_embeddings_df(spark, [[], [2.0], [2.0], [4.0, 0.0], *INVALID_VECTORS])
    df = df.selectExpr("*", "'kept' AS vector", "0 AS pos", "'replaced' AS whitened")

    model = fit_whitening(deduplicate_vectors(df))

    expected_max = pytest.approx([math.sqrt(1.5)])
    expected = [
        pytest.approx([-math.sqrt(1.5)]),
        [0],
        [0],
        expected_max,
        None,
        None,
        None,
        None,
    ]
    assert collect_sorted_by_id(whiten(df, model), "whitened", "vector") == [
        (w, "kept") for w in expected
    ]
    assert collect_sorted_by_id(
        whiten(make_embeddings_df(spark, [[4.0, 0.0, 9.0]]), model), "whitened"
    ) == [expected_max]
    assert (model.count, fit_whitening(df).count) == (3, 4)


def test_raises_when_squared_values_overflow(spark):
    with pytest.raises(OverflowError):
        fit_whitening(make_embeddings_df(spark, [[1e200], [-1e200]]))


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS, [[0.5, 1.0]] * 3, [[]]], ids=str
)
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    assert run_whitening_query(spark, tmp_path, vectors) == []


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    result = run_whitening_query(
        spark, tmp_path, [[3e38, 1.0], [3e38, 2.0], [0.0, 7.0]]
    )

    assert {row.deviation for row in result} == {None} and len(result) == 6


def test_whitening_query_matches_dense_solver(spark, sample_dir, tmp_path):
    vectors = [row["embedding"] for row in read_rows(sample_dir, "embeddings")]
    vectors += [vectors[0]] * 250

    result = run_whitening_query(spark, tmp_path, [*vectors, *INVALID_VECTORS])

    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    eigenvalues, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    top = slice(None, -5, -1)
    expected = (
        (quantized - distinct.mean(axis=0))
        @ components[:, top]
        / np.sqrt(eigenvalues[top])
    )
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert [row[:4] for row in result] == [
        (vec_id, component, len(distinct), deviation)
        for vec_id, deviation in enumerate(deviations)
        for component in (1, 2, 3, 4)
    ]
    whitened = np.array([row.whitened for row in result]).reshape(-1, 4)
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-9
    )
    assert [row.explained for row in result[:4]] == pytest.approx(
        eigenvalues[top] / eigenvalues.sum()
    )
    assert max(row.identity_error for row in result) < 1e-12
