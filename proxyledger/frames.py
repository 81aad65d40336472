"""Helpers for creating and unioning DataFrames and estimating their size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of job metadata via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the estimated size of `rows` is within the broadcast join threshold and `max_bytes`, if set."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if max_bytes is not None:
        threshold = min(threshold, max_bytes)
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of `rows` in bytes from the leaf nodes of its logical plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
