"""Read and write CSV files that are compatible with other tools and round-trip every value losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from proxyledger.sources.filesystem import NO_SIDECAR_FILE_OPTIONS
from proxyledger.sources.layout import driver_side_listing, rebalance_for_write

# RFC 4180 quoting: quotes are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write CSV partitioned by `folders`, failing if `path` exists. Nulls are empty fields; empty strings are `""`."""
    writer = rebalance_for_write(df, folders).write.options(
        **_CSV_OPTIONS, **NO_SIDECAR_FILE_OPTIONS
    )
    writer.partitionBy(list(folders)).csv(path)


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    # An unquoted empty field is always null. A random `nullValue` sentinel stops `""` from being read as null too.
    reader = spark.read.schema(ddl).options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    with driver_side_listing(spark):
        return reader.csv(path)
