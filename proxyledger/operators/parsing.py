"""Parse raw access-log lines into typed request records.

A line has at least ten whitespace-separated fields:

    time elapsed address status bytes method url login route/peer content-type

All functions take a batch or streaming DataFrame with a `line` column and keep its other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.functions.text import digest, is_full_match
from proxyledger.operators.joins import lookup
from proxyledger.schemas import ESCAPED_QUOTE
from proxyledger.sources.scratch import materialize

BLANK = "blank"
VALID = "valid"

# Zero-based position of each field in a line.
FIELD_POSITIONS = {
    "time": 0,
    "elapsed": 1,
    "ipaddress": 2,
    "httpstatus": 3,
    "size": 4,
    "http_method": 5,
    "site": 6,
    "login": 7,
    "upstream": 8,
    "mime": 9,
}
_TEXT_FIELDS = (
    "ipaddress",
    "httpstatus",
    "http_method",
    "site",
    "login",
    "upstream",
    "mime",
)
_SOURCE_POSITION_COLUMNS = ("file_id", "file_path", "line_no")


def escape_quotes(line: Column) -> Column:
    return F.replace(
        F.replace(line, F.lit("'"), F.lit(ESCAPED_QUOTE)),
        F.lit('"'),
        F.lit(ESCAPED_QUOTE),
    )


def split_fields(line: Column) -> Column:
    """Split a line on Unicode whitespace and escape its quotes.

    Nearly all lines are printable ASCII without quotes and take a fast path that halves the cost.
    """
    is_plain_ascii = line.rlike(r"\A[(-~ !#-&]*\z")
    unicode_fields = F.regexp_extract_all(
        escape_quotes(line), F.lit(r"\P{IsWhite_Space}+"), 0
    )
    return F.when(is_plain_ascii, F.array_remove(F.split(line, " "), "")).otherwise(
        unicode_fields
    )


def is_blank(line: Column) -> Column:
    return line.isin("", "\r")


def is_valid() -> Column:
    return F.col("verdict") == VALID


def is_rejected() -> Column:
    return ~F.col("verdict").isin(BLANK, VALID)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add a validation result (`verdict`) to every line, and parsed fields to the valid ones.

    `verdict` is `blank`, `valid`, or the first rejection reason: `no_fields`, `too_few_fields`,
    `bad_timestamp` or `bad_size`. Oversized or malformed lines never fail the job.
    `elapsed_ms` is null if a valid line's elapsed time cannot be parsed.
    """
    # Filters cannot be pushed below a generator, so each line is split once rather than once per filter.
    split_df = lines_df.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line"))))
    )
    raw_fields = {
        name: F.get("fields", position) for name, position in FIELD_POSITIONS.items()
    }
    validation_result = (
        F.when(is_blank(F.col("line")), BLANK)
        .when(F.size("fields") == 0, "no_fields")
        .when(F.size("fields") < len(FIELD_POSITIONS), "too_few_fields")
        .when(
            ~is_full_match(raw_fields["time"], r"[0-9]{1,10}(\.[0-9]{1,3})?"),
            "bad_timestamp",
        )
        .when(~is_full_match(raw_fields["size"], "[0-9]{1,18}"), "bad_size")
        .otherwise(VALID)
    )
    parsed_fields = {
        "ts_ms": (raw_fields["time"].try_cast("decimal(13,3)") * 1000).cast("bigint"),
        "elapsed_ms": F.when(
            is_full_match(raw_fields["elapsed"], "[0-9]{1,9}"),
            raw_fields["elapsed"].try_cast("bigint"),
        ),
        "sizeinbytes": raw_fields["size"].try_cast("bigint"),
        **{name: raw_fields[name] for name in _TEXT_FIELDS},
    }
    classified_df = split_df.withColumn(
        "verdict", F.explode(F.array(validation_result))
    )
    return classified_df.withColumns(
        {name: F.when(is_valid(), value) for name, value in parsed_fields.items()}
    ).drop("fields")


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Return the valid lines with their parsed fields, including duplicates."""
    return classify_lines(lines_df).filter(is_valid()).drop("verdict")


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines that are neither blank nor valid, with their `reason` and source position where available."""
    rejected_df = classified_df.filter(is_rejected())
    if "read_order" in classified_df.columns:
        rejected_df = _with_line_no(rejected_df, classified_df)
    position_columns = [
        name if name in rejected_df.columns else F.lit(None).alias(name)
        for name in _SOURCE_POSITION_COLUMNS
    ]
    return rejected_df.select(
        *position_columns, "numproxy", "line", F.col("verdict").alias("reason")
    )


def deduplicate_lines(records_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate each proxy's lines and return `numproxy` and `columns`."""
    return (
        records_df.select("numproxy", digest("line").alias("line_digest"), *columns)
        .distinct()
        .drop("line_digest")
    )


def _with_line_no(df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Add each line's number within its file. Only one count per input split is shuffled."""
    split_keys = ["file_path", "split_start"]
    splits_df = all_lines_df.groupBy(split_keys).agg(
        F.min("read_order").alias("first"), F.count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - F.col("lines")
    offsets_df = materialize(
        splits_df.select(
            *split_keys, (lines_before + 1 - F.col("first")).alias("shift")
        )
    )
    return lookup(df, offsets_df, split_keys).withColumn(
        "line_no", F.col("read_order") + F.col("shift")
    )
