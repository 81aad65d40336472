"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n",
    "x",
    "X",
    "é É ß 日本語 😀 \0 a b",
    "one\ntwo\none\n\n \none",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row key size shard slot spans finding kept group lane start end grade toxic quality words content original "
    "payload taken epoch pieces new_text stratum cutoff data tile band pivot count _bucket _lane _block"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", f"src{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_table_df(spark, "documents", make_document_rows(texts))


def make_table_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    spark_types = {"int64": "long", "int32": "int", "string": "string"}
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(
            f"{name} {spark_types[dtype]}" for name, dtype in SCHEMAS[table].items()
        ),
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def write_corpus(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the corpus tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)
