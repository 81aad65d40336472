"""Intermediate tables stored in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from proxyledger.sources.filesystem import (
    NO_SIDECAR_FILE_OPTIONS,
    Location,
    OwnedFolder,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)
_folder_by_df: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_folder = OwnedFolder(
        Location(spark, tempfile.gettempdir()), f"proxyledger-{uuid.uuid4().hex}"
    )
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create an empty folder accessible to all executors. It is removed when the application exits."""
    folder = OwnedFolder(
        Location(spark, get_scratch_root(spark)),
        f"proxyledger-{label}-{uuid.uuid4().hex}",
    )
    folder.remove_at_exit()
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like `checkpoint()`, but the copy is compressed, supports column pruning,
    and has a known size, which the optimizer uses to decide whether to broadcast it in joins.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.write.mode("append").options(**NO_SIDECAR_FILE_OPTIONS).parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete results of `materialize` that will not be read again, such as the previous step of an iteration."""
    for df in dfs:
        _folder_by_df.pop(df).remove()


def materialize_next_step(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows`, then release the `previous_df` that they were computed from."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete scratch folders created inside the block on exit, so they don't accumulate in a long-running job.

    Yields a variant of `materialize` whose output outlives the block, for use on the block's result.
    """
    outer_context = copy_context()
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()
