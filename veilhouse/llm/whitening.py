"""PCA whitening: transform integer vectors into uncorrelated components with unit variance.

Sums and cross-products are computed and centred in exact integer arithmetic. The covariance is therefore rounded
only once, regardless of the magnitude of the vectors, and does not depend on partitioning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    forall,
    get,
    lit,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from veilhouse.functions.logic import is_true
from veilhouse.functions.sql import quoted
from veilhouse.llm.batches import (
    Batches,
    apply_arrow_udf,
    to_list_array,
    map_batches,
    to_matrix,
)
from veilhouse.llm.bit_scatter import compute_moments

# Below this fraction of the largest variance, rounding noise leaves fewer than four accurate digits.
MIN_VARIANCE = 1e-11


@dataclass(frozen=True, eq=False)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors with exact per-dimension ``sums``.

    Components are sorted by descending ``variances``. Each column of ``directions`` is a unit eigenvector of the
    covariance matrix, signed so that its largest-magnitude entry is positive.
    Model size is quadratic in the number of dimensions and independent of the number of vectors.
    """

    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, vectors: DataFrame, num_components: int, column: str = "vector"
    ) -> "Whitening":
        """Fit the model on a column of 64-bit integer vectors in a single pass. Other columns are ignored.

        Vectors that are null or contain a null are skipped. Duplicates are counted, and shorter vectors are
        zero-padded. Zero-variance directions cannot be scaled, so the model may have fewer than ``num_components``
        components, and has none if all vectors are equal or the table is empty. Components with equal variance form
        an arbitrary orthonormal basis of their subspace, which is the same for all rows.
        """
        vector = col(quoted(column))
        moments = compute_moments(vectors.filter(_has_no_nulls(vector)).select(vector))
        count, sums = moments[0, 0], moments[0, 1:]
        covariance = (
            (count * moments[1:, 1:] - np.outer(sums, sums)) / max(count, 1) ** 2
        ).astype(float)
        variances, directions = np.linalg.eigh(covariance)
        indices = np.flatnonzero(variances > MIN_VARIANCE * variances.max(initial=0))[
            ::-1
        ][:num_components]
        signs = [np.sign(max(directions[:, i], key=abs)) for i in indices]
        return cls(
            count,
            tuple(sums),
            variances[indices],
            directions[:, indices] * signs,
            float(covariance.trace()),
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(variance) / self.total_variance for variance in self.variances]

    def whitened(self, vector: Column) -> Column:
        """Return the vector's centred and scaled components, or null if it is null or contains a null.

        Dimensions not seen during fitting are ignored.
        """
        is_valid = _has_no_nulls(vector)
        return when(
            is_valid,
            apply_arrow_udf(self._project, when(is_valid, vector), "array<double>"),
        )

    def deviation(self, vector: Column) -> Column:
        """The squared distance from the mean, times ``count`` squared, exactly; null if that exceeds 64 bits."""
        floors, remainders = (
            lit(part.tolist()).cast("array<bigint>") for part in self._mean
        )

        def add_square(acc: Column, distance: Column) -> Column:
            return try_add(acc, try_multiply(distance, distance))

        def compute_scaled_distance(floor: Column, index: Column) -> Column:
            offset = try_subtract(coalesce(get(vector, index), lit(0)), floor)
            return try_subtract(
                try_multiply(offset, lit(self.count)), get(remainders, index)
            )

        sum_of_squares = aggregate(
            transform(floors, compute_scaled_distance),
            lit(0).cast("bigint"),
            add_square,
        )
        return when(_has_no_nulls(vector), sum_of_squares)

    def identity_error(self, vectors: DataFrame, column: str = "vector") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        All vectors are used, and empty input returns 0. Pass the training vectors to validate the fit, or later
        vectors to detect drift.
        """
        vector = col(quoted(column))
        size = len(self.variances) + 1
        valid_df = vectors.filter(_has_no_nulls(vector)).select(vector)
        moments = (
            map_batches(valid_df, self._whitened_moments, "cell int, value double")
            .groupBy("cell")
            .sum("value")
        )
        sums = dict(moments.collect())
        if not sums.get(0):
            return 0.0
        means = np.array([sums[cell] / sums[0] for cell in range(size**2)]).reshape(
            size, size
        )
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))

    @property
    def _mean(self) -> np.ndarray:
        """The exact mean, as the integer quotients and remainders of ``sums`` divided by ``count``."""
        return (
            np.array([divmod(total, self.count) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )

    def _components(self, vectors: pa.ListArray) -> np.ndarray:
        floors, remainders = self._mean
        centred = (
            to_matrix(vectors, len(floors), np.int64) - floors
        ) - remainders / max(self.count, 1)
        return centred @ (self.directions / np.sqrt(self.variances))

    def _project(self, vectors: pa.ListArray) -> pa.ListArray:
        return to_list_array(
            self._components(vectors).ravel(),
            np.full(len(vectors), len(self.variances)),
        )

    def _whitened_moments(self, batches: Batches) -> Batches:
        moments = np.zeros((len(self.variances) + 1,) * 2)
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), self._components(batch.column(0))]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            [np.arange(moments.size, dtype=np.int32), moments.ravel()],
            names=["cell", "value"],
        )


def _has_no_nulls(vector: Column) -> Column:
    return is_true(forall(vector, lambda value: value.isNotNull()))
