"""Extract URL templates per host, such as `/img/*/{id}.png` and `/api/v1/orders/{id}?token=*`.

Numbers, hashes and long tokens are matched by regex. Other variable segments, such as article slugs, are
inferred: among a host's URLs with the same shape (depth, extension and query parameter names), a path position
is variable if it has high cardinality, and only high-frequency values at that position are kept as literals.
Hosts with too few URLs fall back to a weighted majority vote of the hosts with enough URLs of that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.functions.text import digest
from proxyledger.functions.urls import (
    extract_file_extension,
    extract_path,
    extract_query_string,
)
from proxyledger.operators.joins import lookup
from proxyledger.operators.measures import host, sum_if, sum_columns, volume_aggregates
from proxyledger.schemas import ESCAPED_QUOTE
from proxyledger.sources.scratch import materialize

ID_PLACEHOLDER = "{id}"
WILDCARD = "*"

_IDENTIFIER_PATTERNS = (
    "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "[0-9]++",
    "(?=[a-f]*+[0-9])[0-9a-f]{5,}+",
    "(?=[a-z]*+[0-9])[0-9a-z]{16,}+",
)
_IDENTIFIER = f"(?i)(?<![0-9a-z%])(?:{'|'.join(_IDENTIFIER_PATTERNS)})(?![0-9a-z])"


def extract_url_templates(
    traffic: DataFrame, min_cardinality: int = 5, min_literal_percent: int = 25
) -> DataFrame:
    """Return the distinct URL count, request count, total bytes and an example URL per host and template.

    CONNECT tunnels have no URL and are excluded. A path position with at least `min_cardinality` distinct values
    becomes a wildcard. Values found there in at least `min_literal_percent` percent of paths are kept as literals.
    """
    shape_keys = ["host", "depth", "ending"]
    agg_exprs = [
        *sum_columns("urls", "requests", "total_bytes"),
        F.min("example").alias("example"),
    ]
    urls = (
        traffic.filter(F.col("http_method") != "CONNECT")
        .groupBy("site")
        .agg(F.lit(1).alias("urls"), *volume_aggregates())
    )
    paths = materialize(
        _mask_identifiers(urls)
        .groupBy(*shape_keys, "stem")
        .agg(*agg_exprs)
        .withColumn("path_id", digest("stem"))
    )

    segments = paths.select(
        *shape_keys,
        "path_id",
        F.posexplode(F.split("stem", "/")).alias("place", "name"),
    )
    wildcard_positions = (
        lookup(
            segments,
            _find_wildcard_segments(segments, min_cardinality, min_literal_percent),
            [*shape_keys, "place", "name"],
            "inner",
        )
        .groupBy(*shape_keys, "path_id")
        .agg(F.collect_list("place").alias("variable_places"))
    )
    template_segments = F.transform(
        F.split("stem", "/"),
        lambda segment, pos: F.when(
            F.array_contains("variable_places", pos), WILDCARD
        ).otherwise(segment),
    )
    template = F.concat(F.array_join(template_segments, "/"), "ending")
    return (
        paths.join(wildcard_positions, [*shape_keys, "path_id"], "left")
        .groupBy("host", template.alias("template"))
        .agg(*agg_exprs)
    )


def _find_wildcard_segments(
    segments: DataFrame, min_cardinality: int, min_literal_percent: int
) -> DataFrame:
    """Return the segment values to replace with a wildcard, per host, URL shape and path position."""
    cross_host_keys = ["depth", "ending", "place"]
    position_keys = ["host", *cross_host_keys]
    segment_counts = materialize(
        segments.groupBy(*position_keys, "name").agg(F.count("*").alias("uses"))
    )
    position_stats = segment_counts.groupBy(position_keys).agg(
        (F.count("*") >= min_cardinality).alias("varies"), F.sum("uses").alias("paths")
    )
    is_majority_variable = sum_if(F.col("varies"), "paths") * 2 > F.sum("paths")
    votes = (
        position_stats.filter(F.col("paths") >= min_cardinality)
        .groupBy(cross_host_keys)
        .agg(is_majority_variable.alias("usually_varies"))
    )
    is_rare = F.col("varies") & (
        F.col("uses") * 100 < F.col("paths") * min_literal_percent
    )
    is_fallback_wildcard = (F.col("paths") < 2 * min_cardinality) & F.col(
        "usually_varies"
    )
    segment_stats = lookup(
        lookup(segment_counts, position_stats, position_keys, "inner"),
        votes,
        cross_host_keys,
        key_source=segment_counts,
    )
    return materialize(
        segment_stats.filter(is_rare | is_fallback_wildcard).select(
            *position_keys, "name"
        )
    )


def _mask_identifiers(urls: DataFrame) -> DataFrame:
    """Split each URL into `stem` (path with identifiers masked) and `ending` (file extension and query template)."""
    path = F.coalesce(F.nullif(extract_path("site"), F.lit("")), F.lit("/"))
    extension = extract_file_extension(path)
    stem = F.regexp_replace(
        F.left(path, F.length(path) - F.length(extension)), _IDENTIFIER, ID_PLACEHOLDER
    )
    return urls.select(
        "*",
        host(),
        stem.alias("stem"),
        F.regexp_count(path, F.lit("/")).alias("depth"),
        F.concat(extension, _build_query_template(extract_query_string("site"))).alias(
            "ending"
        ),
        F.col("site").alias("example"),
    )


def _build_query_template(query: Column) -> Column:
    masked_query = F.regexp_replace(
        F.replace(query, F.lit(ESCAPED_QUOTE)), "=[^&]*", f"={WILDCARD}"
    )
    params = F.split(F.regexp_replace(masked_query, _IDENTIFIER, ID_PLACEHOLDER), "&")
    sorted_params = F.sort_array(F.array_distinct(F.array_remove(params, "")))
    return F.when(
        query != "", F.concat(F.lit("?"), F.array_join(sorted_params, "&"))
    ).otherwise("")
