"""Spreadsheet-compatible CSV that round-trips without data loss.

Files are UTF-8 with a header row, and quotes inside a field are doubled. Null is written as an empty field, and an
empty string as a pair of quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, folder_per: str) -> None:
    """Write ``df`` as CSV partitioned by the column ``folder_per``, overwriting any previous export."""
    writer = (
        df.hint("rebalance", folder_per).write.partitionBy(folder_per).mode("overwrite")
    )
    writer.options(
        **_DIALECT, **_KEEP_WHITESPACE_OPTIONS, partitionOverwriteMode="static"
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any record that does not match ``schema``."""
    # By default Spark reads both an empty field and "" as null. With a random null sentinel that matches no real value,
    # only the empty field is read as null.
    reader = spark.read.schema(schema).options(
        **_DIALECT, **_KEEP_WHITESPACE_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.options(
        multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    ).csv(path)
