"""Tests for the corpus pipeline stages, using sample documents with injected synthetic cases."""

import pytest

import corpus_pipeline
from newsflow.llm.queries import read_table
from newsflow.workspace import materialize_as_table
from tests.compare import collect_rows
from tests.llm.corpus import documents, with_conflicting_columns


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


def test_each_stage_drops_targeted_documents_and_retains_most_others(
    spark, sample_dir, sample_documents
):
    labels = (
        read_table(spark, sample_dir, "labels")
        .toPandas()
        .join(sample_documents, "doc_id")
    )
    clean_docs = labels.query(
        "toxic == 0 and quality == 1 and lang == 'en'"
    ).sort_values("doc_id")
    words = " ".join(clean_docs.text).split()[::-1]
    clean_texts = [
        " ".join(words[start : start + 1500]) for start in range(0, 7500, 1500)
    ]
    benchmark_text = (
        read_table(spark, sample_dir, "benchmark").orderBy("item_id").first().text
    )
    dropped_by_stage = {
        "toxicity": [
            (-1, f"{clean_texts[0]} {'worthless idiot, pathetic moron. ' * 4}")
        ],
        "language_id": [(-2, None), (-3, ""), (-4, "12 34 !!")],
        "simhash_near_dedup": [(-5, clean_texts[1]), (-6, f"{clean_texts[1]} more")],
        "decontamination": [(-7, f"{clean_texts[2]} {benchmark_text}")],
        "packing": [],
    }
    retained = [
        (-20, clean_texts[1]),
        (-21, clean_texts[3]),
        (-21, clean_texts[3]),
        (None, f"{clean_texts[4]} " * 150),
    ]
    injected_df = documents(
        spark, [*retained, *(row for rows in dropped_by_stage.values() for row in rows)]
    )
    docs_df = materialize_as_table(
        with_conflicting_columns(
            read_table(spark, sample_dir, "documents").union(injected_df)
        )
    )

    assert [name for name, _ in corpus_pipeline.STAGES] == list(dropped_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize_as_table(stage(spark, docs_df, sample_dir))
        input_ids, output_ids = (
            {doc_id for doc_id, *_ in collect_rows(df)} for df in (docs_df, result_df)
        )
        assert {n for n in input_ids - output_ids if n < 0} == {
            n for n, _ in dropped_by_stage[name]
        }
        assert len(output_ids) >= 0.85 * len(input_ids)
        if name != "packing":
            assert (
                result_df.dtypes == docs_df.dtypes
                and result_df.exceptAll(docs_df).isEmpty()
            )
        docs_df = result_df
    assert docs_df.where("start = 0").count() == len(output_ids) == len(input_ids)


def test_every_stage_handles_empty_input(spark, small_dir, no_documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, small_dir).isEmpty()


def test_run_packs_documents_that_pass_all_filters(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir).where("start = 0").toPandas()
    packed_docs = packed.merge(read_table(spark, small_dir, "documents").toPandas())
    assert len(packed) > 140 and packed_docs.text.is_unique
    assert not packed.merge(
        read_table(spark, small_dir, "labels").toPandas()
    ).toxic.any()


def test_main_prints_row_count_and_path_for_each_stage(
    spark, small_dir, tmp_path, capsys
):
    corpus_pipeline.main(["--data", small_dir, "--output", str(tmp_path)], spark)
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [name for name, *_ in lines] == [name for name, _ in corpus_pipeline.STAGES]
    assert all(
        spark.read.parquet(path).count() == int(row_count) > 140
        for _, row_count, path in lines
    )
