"""Assign surrogate keys to new dimension members, and map between names and ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.frames import fits_broadcast, create_local_dataframe, union_all
from proxyledger.operators.joins import lookup
from proxyledger.schemas import ADDRESS, LOGIN, NO_LOGIN, Dimension
from proxyledger.sources.scratch import materialize

Members = Mapping[Dimension, DataFrame]


def stack_by_kind(
    df: DataFrame,
    columns: Mapping[str, Column | str],
    value_column: str,
    *passthrough_columns: str,
) -> DataFrame:
    """Unpivot each row into one row per entry of `columns`, with the key in `kind` and the value in `value_column`."""
    entries = [
        F.named_struct(F.lit("kind"), F.lit(kind), F.lit(value_column), value)
        for kind, value in columns.items()
    ]
    return df.select(F.inline(F.array(*entries)), *passthrough_columns)


def stack_members(members: Members) -> DataFrame:
    """Union several dimension tables into one table of `kind`, `member_id` and `member_name`."""
    return union_all(
        dimension_df.select(
            F.lit(dimension.kind).alias("kind"),
            F.col(dimension.id_column).alias("member_id"),
            F.col(dimension.name_column).alias("member_name"),
        )
        for dimension, dimension_df in members.items()
    )


def find_new_member_names(records: DataFrame, members: Members) -> DataFrame:
    """Return the distinct (`kind`, `member_name`) pairs in `records` that are missing from their dimension table."""
    names = stack_by_kind(
        records,
        {dimension.kind: dimension.name_column for dimension in members},
        "member_name",
    )
    return names.distinct().join(
        stack_members(members), ["kind", "member_name"], "anti"
    )


def assign_member_ids(
    names: DataFrame, last_ids: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Assign a `member_id` to distinct (`kind`, `member_name`) rows: their kind's last id plus their rank by name.

    Returns the rows and the new last id of each kind present. Each partition of a range sort numbers its
    own names, and only one row per partition and kind is collected to compute the id offsets.
    """
    position_columns = {
        "task": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed_names = materialize(
        names.orderBy("kind", "member_name").withColumns(position_columns)
    )
    offsets, new_last_ids = [], {}
    for kind, partition_id, first_index, count in sorted(
        indexed_names.groupBy("kind", "task")
        .agg(F.min("place"), F.count("*"))
        .collect()
    ):
        last_id = new_last_ids.get(kind, last_ids[kind])
        offsets.append((kind, partition_id, last_id + 1 - first_index))
        new_last_ids[kind] = last_id + count
    offsets_df = F.broadcast(
        create_local_dataframe(
            names.sparkSession, offsets, "kind string, task int, shift bigint"
        )
    )
    member_id = (F.col("place") + F.col("shift")).alias("member_id")
    return (
        indexed_names.join(offsets_df, ["kind", "task"]).select(
            "kind", member_id, "member_name"
        ),
        new_last_ids,
    )


def build_id_lookups(records: DataFrame, members: Members) -> Members:
    """Build lookup tables mapping each name to its smallest id, since concurrent loads can insert duplicate names.

    A large dimension is filtered to the names in `records`, which often makes it small enough to broadcast.
    """
    id_lookups = {}
    for dimension, dimension_df in members.items():
        name_column = dimension.name_column
        lookup_df = dimension_df.groupBy(name_column).agg(
            F.min(dimension.id_column).alias(dimension.id_column)
        )
        if not fits_broadcast(lookup_df):
            lookup_df = materialize(
                lookup_df.join(
                    records.select(name_column).distinct(), name_column, "semi"
                )
            )
        id_lookups[dimension] = lookup_df
    return id_lookups


def encode(records: DataFrame, id_lookups: Members) -> DataFrame:
    """Replace names with ids, using the tables from `build_id_lookups`. Unmatched names map to null."""
    encoded = records
    for dimension, lookup_df in id_lookups.items():
        encoded = lookup(
            encoded, lookup_df, [dimension.name_column], key_source=records
        ).drop(dimension.name_column)
    return encoded


def decode(requests: DataFrame, members: Members) -> DataFrame:
    """Replace ids with names. Null or unmatched ids map to null."""
    decoded = requests
    for dimension, dimension_df in members.items():
        join_key = dimension.id_column
        decoded = lookup(decoded, dimension_df, [join_key], key_source=requests).drop(
            join_key
        )
    return decoded


def is_signed_in() -> Column:
    """Return whether the `login` column identifies a user, or null where the login is unknown."""
    return F.col("login") != NO_LOGIN


def get_signed_in_requests(
    requests: DataFrame, logins: DataFrame, addresses: DataFrame | None = None
) -> DataFrame:
    """Return signed-in users' requests with their `login`. If given, `addresses` is inner-joined to add `ipaddress`."""
    with_logins = lookup(
        requests, logins.filter(is_signed_in()), [LOGIN.id_column], "inner"
    ).drop(LOGIN.id_column)
    if addresses is None:
        return with_logins
    return lookup(
        with_logins, addresses, [ADDRESS.id_column], "inner", key_source=requests
    ).drop(ADDRESS.id_column)
