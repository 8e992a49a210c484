"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Vectors are quantized to integers first so that their sums and products accumulate exactly. The model is therefore
bit-identical under any partitioning, and vectors far from the origin do not suffer catastrophic cancellation.
Each task emits only a dim-by-dim matrix, and ``spectrum`` derives the components from the sum of those matrices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    floor,
    forall,
    lit,
    max_by,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from itinera.llm import spectrum
from itinera.sources.storage import stage

NUM_COMPONENTS = 16

# Products of two limbs, summed over this many rows, stay below 2**53, so float64 matrix multiplication is exact.
_LIMB_BITS, _ROWS_AT_ONCE = 20, 1 << 13
_DIGIT_BITS = 32
_QUANTIZATION_LIMIT = 2.0**61


def quantize_embeddings(
    embeddings: DataFrame, scale: float = 64, offset: int = 0
) -> DataFrame:
    """Return ``vec_id`` and ``point`` for each valid row, quantizing each element x to floor(scale * x) + offset.

    A row is dropped if its ``embedding`` is null or empty, or has an element that is null, non-finite, or at least
    2**61 in magnitude after scaling. Duplicate rows and null ids are kept; other columns are dropped.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    valid_df = embeddings.filter(
        (size("embedding") > 0)
        & forall(scaled, lambda x: F.abs(x) < _QUANTIZATION_LIMIT)
    )
    return valid_df.select(
        "vec_id", transform(scaled, lambda x: floor(x) + offset).alias("point")
    )


def prepare_fit_points(points: DataFrame) -> DataFrame:
    """Deduplicate and stage the points, keeping only those of the most common dimension (the largest on ties)."""
    distinct_df = stage(
        points.select("point", size("point").alias("length")).distinct()
    )
    dim = (
        distinct_df.groupBy("length")
        .count()
        .agg(max_by("length", struct("count", "length")))
        .first()[0]
    )
    return distinct_df.filter(col("length") == lit(dim)).select("point")


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` points with per-dimension ``sums``.

    ``components`` holds one principal component per row, by descending variance. ``explained`` holds each component's
    explained variance ratio, relative to all dimensions. ``variances`` are population variances.
    """

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: tuple[float, ...]
    explained: tuple[float, ...]

    @classmethod
    def fit(cls, points: DataFrame, num_components: int = NUM_COMPONENTS) -> Whitening:
        """Fit the model on the output of ``prepare_fit_points`` in a single pass.

        Zero-variance directions cannot be scaled, so rank-deficient data yields fewer components, and fewer than two
        points yield none. Repeated eigenvalues get an arbitrary but deterministic orthogonal basis.
        """
        moments = _compute_moments(points)
        count, sums = moments[0, 0], moments[0, 1:]
        scatter = count * moments[1:, 1:] - np.outer(sums, sums)
        polynomial = (
            spectrum.characteristic_polynomial(points.sparkSession, scatter)
            if count
            else [1]
        )
        eigenvalues = spectrum.find_largest_roots(polynomial, num_components)
        return cls(
            count=count,
            sums=tuple(sums),
            components=spectrum.compute_eigenvectors(scatter, eigenvalues),
            variances=tuple(float(eigenvalue / count**2) for eigenvalue in eigenvalues),
            explained=tuple(
                float(eigenvalue / scatter.trace()) for eigenvalue in eigenvalues
            ),
        )

    def apply(self, points: DataFrame) -> DataFrame:
        """Keep rows whose ``point`` matches the model's dimension and add a ``whitened`` column, without a shuffle."""

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = self._whitened(
                vectors.flatten().to_numpy().reshape(len(vectors), len(self.sums))
            )
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(self.components)
            return pa.ListArray.from_arrays(offsets, whitened.ravel())

        return points.filter(size("point") == len(self.sums)).withColumn(
            "whitened", whiten("point")
        )

    def deviation(self, point: Column) -> Column:
        """Return the exact squared distance from the mean times ``count`` squared, or null on 64-bit overflow."""
        floor_mean, remainders = (
            lit(values.tolist()).cast("array<bigint>") for values in self._mean()
        )
        scaled_diffs = zip_with(
            point, floor_mean, lambda x, mean: try_multiply(x - mean, lit(self.count))
        )
        deviations = zip_with(scaled_diffs, remainders, try_subtract)
        return aggregate(
            transform(deviations, lambda x: try_multiply(x, x)),
            lit(0).cast("bigint"),
            try_add,
        )

    def identity_error(self, points: DataFrame) -> float:
        """Compute the maximum absolute difference between the whitened covariance and the identity, in one pass."""

        def compute_partial_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                _prepend_ones(self._whitened(block)) for block in _iter_blocks(batches)
            )
            products = np.ravel(sum((block.T @ block for block in blocks), 0.0))
            yield pa.record_batch({"cell": np.arange(len(products)), "value": products})

        if not self.variances:
            return 0.0
        cell_sums = (
            points.select("point")
            .mapInArrow(compute_partial_moments, "cell bigint, value double")
            .groupBy("cell")
            .sum("value")
        )
        dim = len(self.variances)
        moments = np.array([value for _, value in sorted(cell_sums.collect())]).reshape(
            dim + 1, dim + 1
        )
        moments /= moments[0, 0]
        return float(
            np.abs(
                moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(dim)
            ).max()
        )

    def _mean(self) -> np.ndarray:
        """Return the mean as two rows: the quotients and remainders of dividing ``sums`` by ``count``."""
        return (
            np.array([divmod(value, self.count) for value in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )

    def _whitened(self, points: np.ndarray) -> np.ndarray:
        floor_mean, remainders = self._mean()
        return (
            (points - floor_mean - remainders / self.count)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def _compute_moments(points: DataFrame) -> np.ndarray:
    """Sum the outer products of all points, each prefixed with a 1. Spark sums digit by digit to avoid overflow."""
    digits = points.select("point").mapInArrow(
        _emit_moment_digits, "row bigint, column bigint, shift bigint, digit bigint"
    )
    sums = digits.groupBy("row", "column", "shift").sum("digit").toArrow()
    rows, columns, shifts, values = (column.to_numpy() for column in sums.columns)
    upper_triangle = np.zeros([columns.max(initial=0) + 1] * 2, object)
    np.add.at(
        upper_triangle, (rows, columns), values.astype(object) << shifts.astype(object)
    )
    return upper_triangle + np.triu(upper_triangle, 1).T


def _emit_moment_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.atleast_2d(
        sum(_exact_gram_matrix(_prepend_ones(block)) for block in _iter_blocks(batches))
    ).astype(object)
    rows, columns = np.triu_indices(len(moments))
    for shift, digits in _split_digits(moments[rows, columns], _DIGIT_BITS):
        key_columns = {
            "row": rows,
            "column": columns,
            "shift": np.full(len(rows), shift),
        }
        yield pa.record_batch(key_columns | {"digit": digits.astype(np.int64)})


def _exact_gram_matrix(points: np.ndarray) -> np.ndarray:
    limbs = [
        (shift, limb.astype(float)) for shift, limb in _split_digits(points, _LIMB_BITS)
    ]
    return sum(
        (left.T @ right).astype(np.int64).astype(object) << (left_shift + right_shift)
        for (left_shift, left), (right_shift, right) in product(limbs, repeat=2)
    )


def _split_digits(values: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Split integers into signed base ``2**bits`` digits, yielding (bit shift, digits) for each position."""
    signs = np.sign(values)
    magnitudes = np.abs(values)
    for shift in range(0, int(magnitudes.max()).bit_length(), bits):
        yield shift, signs * (magnitudes >> shift & (1 << bits) - 1)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            vectors = batch["point"].slice(start, _ROWS_AT_ONCE)
            yield vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _prepend_ones(block: np.ndarray) -> np.ndarray:
    return np.insert(block, 0, 1, axis=1)
