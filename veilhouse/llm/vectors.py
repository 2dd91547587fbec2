"""Column expressions for embeddings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when

from veilhouse.functions.logic import is_true


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements. Never returns null."""
    return is_true(forall(vector, lambda value: F.abs(value) < float("inf")))


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each element by ``scale`` and floor it to a 64-bit integer. Return null if ``is_finite`` is false."""
    return when(
        is_finite(vector),
        transform(vector, lambda value: floor(value.cast("double") * scale)),
    )
