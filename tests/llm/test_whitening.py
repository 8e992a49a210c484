"""Tests that exact PCA whitening matches a NumPy reference and stays accurate where double precision would not."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from itinera.llm import queries, spectrum
from itinera.llm.documents import read_embeddings
from itinera.llm.whitening import Whitening, prepare_fit_points, quantize_embeddings
from itinera.scale.frames import literal_frame

SCHEMA = "vec_id bigint, embedding array<double>"
COLUMNS = [
    "vec_id",
    "component",
    "n",
    "deviation",
    "whitened",
    "explained",
    "identity_error",
]


def stored(spark, output_dir, rows) -> str:
    conflicting_columns = {
        name: lit(name) for name in ("point", "length", "place", *COLUMNS[1:])
    }
    literal_frame(spark, rows, SCHEMA).withColumns(conflicting_columns).write.parquet(
        f"{output_dir}/embeddings.parquet"
    )
    return str(output_dir)


def fitted(spark, vectors, partitions: int = 3) -> Whitening:
    points_df = quantize_embeddings(
        literal_frame(spark, enumerate(vectors), SCHEMA), scale=1
    )
    return Whitening.fit(prepare_fit_points(points_df).repartition(partitions))


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial's coefficients with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // step)
    return coefficients


def assert_matches_reference_whitening(result_df, rows) -> None:
    points = {
        vec_id: tuple(math.floor(64 * entry) + 1_000_000 for entry in vector)
        for vec_id, vector in rows
    }
    distinct_points = np.array(sorted(set(points.values())))
    count = len(distinct_points)
    sums = distinct_points.sum(axis=0).tolist()
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    num_components = min(
        16, np.linalg.matrix_rank(distinct_points - distinct_points[0])
    )
    actual = result_df.collect()
    assert result_df.columns == COLUMNS and len(actual) == num_components * len(rows)
    for row in actual:
        variance = variances[-row.component]
        eigenvector = eigenvectors[:, -row.component]
        scaled_deviations = [
            count * entry - total for entry, total in zip(points[row.vec_id], sums)
        ]
        whitened = (
            np.array(scaled_deviations)
            / count
            @ eigenvector
            / math.sqrt(variance)
            * np.sign(max(eigenvector, key=abs))
        )
        assert (row.n, row.deviation) == (
            count,
            sum(delta * delta for delta in scaled_deviations),
        ) and row.identity_error < 1e-12
        assert abs(row.whitened - whitened) < 1e-9 and math.isclose(
            row.explained, variance / variances.sum()
        )


@pytest.mark.parametrize(
    "size, rank, spread",
    [(1, 1, 9), (2, 2, 9), (7, 3, 2), (9, 12, 1), (12, 12, 10**15)],
)
def test_characteristic_polynomial_is_exact(spark, size, rank, spread):
    factor = (
        np.random.default_rng(size)
        .integers(-spread, spread + 1, (rank, size))
        .astype(object)
    )
    factor[:, 1::4] = 0
    assert spectrum.characteristic_polynomial(
        spark, factor.T @ factor
    ) == reference_characteristic_polynomial(factor.T @ factor)


def test_isolates_close_repeated_and_small_roots():
    eigenvalues = [10**30 + 1, 10**30, 8, 8, 8, 1, 0, 0]
    roots = spectrum.find_largest_roots(
        reference_characteristic_polynomial(np.diag(np.array(eigenvalues, object))), 16
    )
    assert [round(root) for root in roots] == eigenvalues[:6]
    assert all(
        abs(root / eigenvalue - 1) <= Fraction(1, 2**128)
        for root, eigenvalue in zip(roots, eigenvalues)
    )
    assert spectrum.find_largest_roots([1, 0, 0], 16) == []


def test_whitening_matches_reference_on_stored_embeddings(spark, small_dir):
    rows = read_embeddings(spark, small_dir).select("vec_id", "embedding").collect()
    assert_matches_reference_whitening(
        queries.whitened_embeddings(spark, small_dir), rows
    )


def test_drops_invalid_rows_and_deduplicates_before_fitting(strained, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(4, 6)).tolist()
    valid_rows = [*enumerate(vectors), *[(9, vectors[0])] * 40, (None, vectors[1])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        *(
            [invalid_value, *vectors[0][1:]]
            for invalid_value in (None, math.nan, math.inf, -math.inf, 1e300)
        ),
    ]
    input_dir = stored(
        strained, tmp_path, valid_rows + list(enumerate(invalid_vectors, start=100))
    )
    assert_matches_reference_whitening(
        queries.whitened_embeddings(strained, input_dir), valid_rows
    )


def test_equal_variances_yield_same_orthogonal_basis_regardless_of_order_and_partitioning(
    spark,
):
    axis_vectors = (np.vstack([np.eye(5), -np.eye(5)]) * [3, 3, 3, 1, 1]).tolist()
    model = fitted(spark, axis_vectors)
    assert model.variances == (1.8, 1.8, 1.8, 0.2, 0.2)
    assert np.allclose(
        model.components @ model.components.T, np.eye(5), rtol=0, atol=1e-15
    )
    assert np.abs(model.components[:3, 3:]).max() < 1e-30
    assert np.array_equal(
        model.components, fitted(spark, axis_vectors[::-1], partitions=7).components
    )


def test_variances_are_exact_for_ill_conditioned_data_with_large_mean(spark):
    corners = [
        [1e15 + major + minor, 1e15 + major - minor]
        for major in (-1e12, 1e12)
        for minor in (-1, 1)
    ]
    model = fitted(spark, corners)
    assert model.variances == (2e24, 2.0) and np.abs(model.components) == pytest.approx(
        math.sqrt(0.5), rel=1e-15
    )
    points_df = literal_frame(
        spark, [[[10**15 + 1, 10**15]], [[0, 0]]], "point array<bigint>"
    )
    assert [
        value for (value,) in points_df.select(model.deviation(col("point"))).collect()
    ] == [16, None]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]]
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, rows):
    result_df = queries.whitened_embeddings(spark, stored(spark, tmp_path, rows))
    assert result_df.columns == COLUMNS and not result_df.collect()
