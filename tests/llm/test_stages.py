"""Tests for resuming a multi-stage pipeline, using stub stages and a simulated failure."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from newsflow.llm.stages import run_stages
from tests.compare import assert_rows
from tests.llm.corpus import documents


def keep_even_ids(spark, docs, data_folder):
    return docs.filter("doc_id % 2 = 0")


def keep_small_ids(spark, docs, data_folder):
    return docs.filter("doc_id < 3")


def failing_stage(spark, docs, data_folder):
    return docs.withColumn("text", raise_error("stopped").cast("string"))


@pytest.fixture
def corpus(spark):
    return documents(spark, [(n, "text") for n in range(10)])


def test_failed_run_resumes_without_rerunning_completed_stages(spark, corpus, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            corpus,
            [("even", keep_even_ids), ("small", failing_stage)],
            "",
            str(tmp_path),
        )
    results = run_stages(
        corpus, [("even", failing_stage), ("small", keep_small_ids)], "", str(tmp_path)
    )

    assert [(result.name, result.rows) for result in results] == [
        ("even", 5),
        ("small", 2),
    ]
    assert_rows(spark.read.parquet(results[-1].path).select("doc_id"), [(0,), (2,)])
    assert (
        run_stages(
            corpus,
            [("even", failing_stage), ("small", failing_stage)],
            "",
            str(tmp_path),
        )
        == results
    )


def test_stage_reruns_when_upstream_stages_change(corpus, tmp_path):
    run_stages(
        corpus, [("even", keep_even_ids), ("small", keep_small_ids)], "", str(tmp_path)
    )
    (result,) = run_stages(corpus, [("small", keep_small_ids)], "", str(tmp_path))
    assert result.rows == 3


def test_empty_corpus_produces_empty_tables(no_documents, tmp_path):
    stages = [("even", keep_even_ids), ("small", keep_small_ids)]
    assert [
        result.rows for result in run_stages(no_documents, stages, "", str(tmp_path))
    ] == [0, 0]
