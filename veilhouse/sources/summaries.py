"""Sidecar metadata that avoids scanning a table's data files. It is stored in their directory and moves with them."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, lit

from veilhouse.conventions import CHANGE_TS
from veilhouse.sources.filesystem import Folder

# Spark skips files whose names start with an underscore.
SUMMARY_FILE = "_summary.json"


@dataclass(frozen=True)
class Summary:
    """Metadata for a single write.

    :param marks: the high-water mark (``max_change_timestamp``) of each partition directory. An unpartitioned
        write uses the empty string as its key.
    :param replaces: the partitions that the write overwrites, or None for all.
    """

    marks: dict[str, str | None]
    replaces: list[int] | None = None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Summary":
        """Read a directory's summary file, or return an empty summary if there is none."""
        text = Folder(spark, path).read_text(SUMMARY_FILE)
        return cls(**json.loads(text)) if text else cls({})

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the summary file to a directory."""
        Folder(spark, path).write_text(SUMMARY_FILE, json.dumps(asdict(self)))


def max_change_timestamp(df: DataFrame) -> Column:
    """Return an aggregate for the latest change timestamp as a session-independent string, or null if there is none."""
    match dict(df.dtypes).get(CHANGE_TS):
        case None:
            return F.max(lit(None).cast("string"))
        case "timestamp":
            return date_format(F.max(CHANGE_TS), "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
        case _:
            return F.max(CHANGE_TS).cast("string")
