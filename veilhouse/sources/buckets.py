"""Hash-bucket a table by its key so that joins on that key avoid shuffling it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from veilhouse.frames import estimate_size_bytes, order_keys_for_sort, fits_broadcast
from veilhouse.functions.sql import quoted
from veilhouse.session import get_shuffle_partitions

BUCKET_BYTES = 128 * 1024**2
MAX_BUCKETS = 100_000
UNKNOWN_BYTES = 2**55


@dataclass(frozen=True)
class Buckets:
    """A table's bucket spec: its key columns, from coarsest to finest, and its bucket count."""

    keys: tuple[str, ...]
    count: int

    @classmethod
    def sized_for(cls, df: DataFrame, keys: Sequence[str]) -> "Buckets | None":
        """Size the buckets for ``df`` to keep all cores busy. Return None if it is small enough to broadcast."""
        if fits_broadcast(df):
            return None
        spark = df.sparkSession
        size_bytes = estimate_size_bytes(df)
        # Spark assumes an unrealistically large size for sources without statistics, such as databases.
        num_buckets = (
            size_bytes // BUCKET_BYTES
            if size_bytes < UNKNOWN_BYTES
            else get_shuffle_partitions(spark)
        )
        return cls(
            tuple(keys),
            min(max(num_buckets, spark.sparkContext.defaultParallelism), MAX_BUCKETS),
        )

    @property
    def columns(self) -> list[str]:
        """The key columns in the order used for hashing and for sorting in joins."""
        return order_keys_for_sort(self.keys)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, *map(quoted, self.columns))
