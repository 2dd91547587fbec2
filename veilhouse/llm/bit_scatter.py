"""Exact sums and cross-products of integer vectors, computed from population counts of their bit planes."""

from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    estimate_byte_sizes,
    list_sizes,
    map_batches,
    to_matrix,
    runs,
)

# Each partial sum is shuffled as two decimal limbs (low bits and high bits) to avoid overflow.
_LOW_BITS = 64
_LIMB = pa.decimal128(38, 0)
_PARTIAL_SUMS = "i int, j int, high decimal(38,0), low decimal(38,0)"


def compute_moments(vectors_df: DataFrame) -> np.ndarray:
    """Return the sum of ``outer([1, *v], [1, *v])`` over a single-column DataFrame, as Python integers.

    Row 0 holds the count and the sum of each dimension. Shorter vectors are zero-padded. Regardless of the number
    of vectors, each task shuffles one upper triangle of the matrix and the driver collects one.
    """
    partial_sums_df = map_batches(vectors_df, _compute_partition_moments, _PARTIAL_SUMS)
    sums = (
        partial_sums_df.groupBy("i", "j")
        .agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
        .toArrow()
    )
    size = 1 + sums["j"].to_numpy().max(initial=0)
    moments = np.zeros((size, size), object)
    for i, j, high, low in zip(*sums.to_pydict().values()):
        moments[i, j] = moments[j, i] = (int(high) << _LOW_BITS) + int(low)
    return moments


def compute_block_moments(block: np.ndarray) -> np.ndarray:
    """Return the moment matrix of the rows of ``block``, as defined in ``compute_moments``.

    Each dimension is shifted to start at 0, so the number of bit planes depends only on the range of its values.
    """
    column_mins = block.min(axis=0)
    shifted_moments = compute_cross_products(
        np.column_stack(
            [np.ones(len(block), np.uint64), (block - column_mins).view(np.uint64)]
        )
    )
    shift = np.array([0, *column_mins.tolist()], object)
    cross_terms = np.outer(shift, shifted_moments[0])
    return (
        shifted_moments
        + cross_terms
        + cross_terms.T
        + len(block) * np.outer(shift, shift)
    )


def compute_cross_products(values: np.ndarray) -> np.ndarray:
    """Compute ``values.T @ values`` exactly for unsigned integers.

    Each row with bit a set in one column and bit b set in another contributes 2^(a+b) to their cross-product.
    """
    planes = [
        _pack_bit_plane(values, bit) for bit in range(int(values.max()).bit_length())
    ]
    counts = np.zeros((2 * len(planes), values.shape[1], values.shape[1]), np.int64)
    for a, b in combinations_with_replacement(range(len(planes)), 2):
        popcounts = np.stack(
            [
                np.bitwise_count(words & planes[b]).sum(axis=1, dtype=np.int64)
                for words in planes[a]
            ]
        )
        counts[a + b] += popcounts if a == b else popcounts + popcounts.T
    return sum(
        count.astype(object) << exponent for exponent, count in enumerate(counts)
    )


def _pack_bit_plane(values: np.ndarray, bit: int) -> np.ndarray:
    """Extract the given bit of each column and pack it across rows into 64-bit words."""
    bits = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.uint8)
    bits[:, : len(values)] = (values >> np.uint64(bit) & np.uint64(1)).T
    return np.packbits(bits, axis=1).view(np.uint64)


def _compute_partition_moments(batches: Batches) -> Batches:
    moments = np.zeros((1, 1), object)
    for vectors in (batch.column(0) for batch in batches):
        for chunk in (
            vectors[row_slice]
            for row_slice in runs(estimate_byte_sizes(vectors), SLICE_BYTES)
        ):
            block_moments = compute_block_moments(
                to_matrix(chunk, list_sizes(chunk).max(), np.int64)
            )
            smaller, moments = sorted([block_moments, moments], key=len)
            moments[: len(smaller), : len(smaller)] += smaller
    for i, row in enumerate(moments):
        limbs = zip(*(map(Decimal, divmod(value, 1 << _LOW_BITS)) for value in row[i:]))
        indices = np.full(len(row) - i, i, np.int32), np.arange(
            i, len(row), dtype=np.int32
        )
        yield pa.record_batch(
            [*indices, *(pa.array(limb, _LIMB) for limb in limbs)],
            names=["i", "j", "high", "low"],
        )
