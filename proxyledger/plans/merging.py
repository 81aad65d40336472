"""Merge a separately loaded warehouse into the main one, remapping conflicting ids and proxy numbers."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe
from proxyledger.operators.dimensions import stack_members
from proxyledger.operators.joins import lookup
from proxyledger.plans.load import add_dimension_members
from proxyledger.schemas import (
    DIMENSIONS,
    LOAD_RUNS,
    QUARANTINE,
    SET_ASIDE_RECORDS,
    STAGING,
    SUMMARY,
    TRAFFIC,
    Table,
)
from proxyledger.session import run_in_parallel
from proxyledger.sources.scratch import scratch_scope
from proxyledger.sources.store import RowCountError
from proxyledger.sources.warehouse import Warehouse

PROXY_KIND = "proxy"
MERGED_IDS = Table(
    "merged_ids",
    "branch string, kind string, branch_id bigint, new_id bigint",
    "kind string",
)

_PER_PROXY_TABLES = (TRAFFIC, SUMMARY, STAGING)


def merge_branch(main: Warehouse, branch: Warehouse) -> dict[int, int]:
    """Append all of `branch` to `main` in one run, and return the mapping from old to new proxy numbers.

    Branch proxies are separate machines, so they get the smallest unused numbers, in order. Names already in
    `main` map to their smallest id there, and new names get new ids. Both mappings are stored in `merged_ids`.
    Null and 0 ids are preserved; ids missing from the branch's dimensions become null. The run commits only if
    row counts and byte totals reconcile, and a branch that has already been merged is rejected.
    """
    with scratch_scope(), main.run() as run_id:
        if branch.time_zone != main.time_zone:
            raise ValueError(
                f"the branch keeps its days in {branch.time_zone}, not in {main.time_zone}"
            )
        merged_branches = main.properties.setdefault("merged_branches", [])
        if branch.root.path in (main.root.path, *merged_branches):
            raise ValueError(f"{branch.root.path} is already part of this warehouse")
        merged_branches.append(branch.root.path)
        expected = {
            table: main.read(table).union(branch.read(table))
            for table in (TRAFFIC, SUMMARY)
        }
        proxy_mapping = _allocate_proxy_numbers(main, branch)
        proxy_mapping_df = create_local_dataframe(
            main.spark, proxy_mapping.items(), "branch_id bigint, new_id bigint"
        )
        id_mappings = _merge_dimensions(main, branch).unionByName(
            proxy_mapping_df.withColumn("kind", F.lit(PROXY_KIND))
        )
        main.append(
            MERGED_IDS, id_mappings.withColumn("branch", F.lit(branch.root.path))
        )
        id_mappings = main.read_run(MERGED_IDS, run_id)

        def merge_table(table: Table) -> None:
            main.append(table, _remap_ids(branch.read(table), id_mappings))
            if table in expected and _get_row_and_byte_totals(
                main.read(table)
            ) != _get_row_and_byte_totals(expected[table]):
                raise RowCountError(
                    f"merging would change the rows or bytes of {table.name}"
                )

        tables = [
            table
            for table in (*_PER_PROXY_TABLES, LOAD_RUNS, QUARANTINE, SET_ASIDE_RECORDS)
            if branch.folders(table)
        ]
        run_in_parallel(main.spark, [partial(merge_table, table) for table in tables])
        main.seal(
            {(proxy_mapping[numproxy], day) for numproxy, day in branch.sealed_days()}
        )
    return proxy_mapping


def _allocate_proxy_numbers(main: Warehouse, branch: Warehouse) -> dict[int, int]:
    used, incoming = (
        {key[0] for table in _PER_PROXY_TABLES for key in side.partitions(table)}
        for side in (main, branch)
    )
    incoming |= {
        numproxy
        for (numproxy,) in branch.read(LOAD_RUNS)
        .select("numproxy")
        .dropna()
        .distinct()
        .collect()
    }
    return dict(
        zip(
            sorted(incoming),
            (number for number in count(1) if number not in used),
            strict=False,
        )
    )


def _merge_dimensions(main: Warehouse, branch: Warehouse) -> DataFrame:
    """Add the branch's new dimension members to `main`, and return the (kind, branch_id, new_id) mapping."""
    join_keys = ["kind", "member_name"]
    incoming = stack_members(branch.dimensions()).withColumnRenamed(
        "member_id", "branch_id"
    )
    add_dimension_members(
        main,
        incoming.select(join_keys)
        .distinct()
        .join(stack_members(main.dimensions()), join_keys, "anti"),
    )
    matches = incoming.join(stack_members(main.dimensions()), join_keys)
    return matches.groupBy("kind", "branch_id").agg(F.min("member_id").alias("new_id"))


def _remap_ids(df: DataFrame, id_mappings: DataFrame) -> DataFrame:
    remapped = df
    for kind, column in [
        (PROXY_KIND, "numproxy"),
        *((dim.kind, dim.id_column) for dim in DIMENSIONS),
    ]:
        if column in df.columns:
            id_lookup = id_mappings.filter(F.col("kind") == kind).select(
                F.col("branch_id").alias(column), "new_id"
            )
            new_id = F.coalesce("new_id", F.when(F.col(column) == 0, 0))
            remapped = (
                lookup(remapped, id_lookup, [column], key_source=df)
                .withColumn(column, new_id)
                .drop("new_id")
            )
    return remapped


def _get_row_and_byte_totals(df: DataFrame) -> tuple:
    return tuple(
        df.agg(F.count("*"), F.sum(F.col("sizeinbytes").cast("decimal(28)"))).first()
    )
