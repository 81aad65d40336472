from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from proxyledger.llm import queries
from proxyledger.llm.__main__ import main
from proxyledger.llm.corpus import read_table
from proxyledger.sources.scratch import materialize
from tests.comparing import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_table_df,
    random_text,
    with_clashing_columns,
    split_words,
    write_corpus,
)


def test_cli_writes_query_result(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=make_document_rows(["one two"]))
    output = str(tmp_path / "result")
    main(["benchmark_contamination", "--data", corpus_dir, "--output", output])
    assert spark.read.parquet(output).first().n_words == 2


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.source_mix, queries.balanced_shards]
)
def test_task_retries_do_not_change_results(spark, data_root, monkeypatch, query):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test: this executor is lost")

    def flaky_read_table(*args):
        df = read_table(*args).repartition(3)
        return df.mapInArrow(fail_first_attempt, df.schema)

    expected = collect_sorted(query(spark, data_root / "sf0.001"))
    monkeypatch.setattr(queries, "read_table", flaky_read_table)
    assert collect_sorted(query(spark, data_root / "sf0.001")) == expected


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [random_text(rng, 200) for _ in range(100)]
    question = random_text(rng, 30)
    # "zorx" is a synthetic toxic term.
    toxic = [f"{random_text(rng, 100)} zorx zorx zorx" for _ in range(30)]
    texts = [
        *clean,
        *toxic,
        clean[0],
        f"{clean[1]} and more",
        f"{random_text(rng, 100)} {question}",
        *EDGE_CASE_TEXTS,
    ]
    rows = make_document_rows(texts)
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(0, 130, 2)]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )
    docs = with_clashing_columns(
        make_table_df(
            spark, "documents", [*rows, rows[5], (None, None, None, None, None)]
        )
    )

    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }
    assert set(range(len(texts))) - set(id_counts["toxicity"]) == set(range(100, 130))
    assert set(id_counts["toxicity"] - id_counts["near_duplicates"]) == {
        5,
        130,
        131,
        texts.index("X"),
    }
    assert set(id_counts["near_duplicates"] - id_counts["decontamination"]) == {132}
    word_counts = {
        name: sum(len(split_words(row.text)) for row in result)
        for name, result in results.items()
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["decontamination"], abs=2
    )
    assert (
        max(id_counts["mixing"].values()) == 2
        and id_counts["sharding"] == id_counts["mixing"]
    )
    assert {row.shard for row in results["sharding"]} == set(range(24))
