"""Tests for table writes and compaction, including recovery and retries after failures."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from newsflow.plans import compaction
from newsflow.plans.queries import compact_silver
from newsflow.session import temporary_settings
from newsflow.sources.named_table import CatalogTable
from newsflow.sources.schemas import LONG, STRING, schema
from newsflow.sources.table import Table
from newsflow.sql import load_statement
from newsflow.workspace import IntermediateStore
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)
from tests.made_up import frame
from tests.reads import with_read_counter
from tests.stops import inject_failure

COUNTS_SCHEMA = schema(key=LONG, amount=LONG, part=STRING)
EDGE_CASE_PARTITION_VALUES = [
    "",
    "007",
    "a/b=c%20",
    "A",
    "a",
    " *?",
    "${a,b}",
    "it's [\\]",
]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "counts"), COUNTS_SCHEMA, ["part"])


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, COUNTS_SCHEMA, list(values))


def list_data_files(table, part="*"):
    return set(Path(table.path).glob(f"part={part}/*.parquet"))


def merge_by_sum(stored, new):
    return (
        stored.unionByName(new)
        .groupBy("key", "part")
        .agg(F.sum("amount").alias("amount"))
    )


def test_empty_table_reads_as_empty_dataframe(table, rows):
    assert table.read().dtypes == table.read_evolved().dtypes == rows().dtypes
    assert table.append(rows()).rows == 0
    assert table.read_evolved().isEmpty()
    assert compaction.compact(table) == compaction.CompactionReport(0, 0)


def test_edge_case_partition_values_round_trip(table, rows):
    values = [(n, None, part) for n, part in enumerate(EDGE_CASE_PARTITION_VALUES)]
    assert table.append(rows(*values)).rows == len(values)
    table.upsert(rows(*values), ["key"])
    assert_rows(table.read(), values)


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="key is missing.*amount is string"):
        table.append(rows((1, 1, "a")).drop("key").withColumn("amount", lit("1")))


def test_added_column_is_null_in_existing_rows(table, rows):
    table.append(rows((1, 1, "a")))
    files_before = list_data_files(table)
    table.append(rows((2, 2, "a")).withColumn("note", lit("new")))
    assert_rows(table.read_evolved(), [(1, 1, "a", None), (2, 2, "a", "new")])
    assert files_before < list_data_files(table)


def test_overwrite_removes_stale_partitions(table, rows):
    table.overwrite(rows((1, 1, "a")))
    table.overwrite(rows((2, 2, "b")))
    assert_rows(table.read(), [(2, 2, "b")])


def test_overwrite_interrupted_during_publish_loses_no_data(spark, table, rows):
    table.overwrite(rows((1, 1, "a")))
    with inject_failure(Table, "_write"):
        table.overwrite(table.read().withColumn("part", lit("b")))
    shutil.rmtree(table.path)
    assert_rows(table.read(), [(1, 1, "b")])
    table.recover()
    assert_rows(spark.read.parquet(table.path), [(1, 1, "b")])
    table.overwrite(rows())
    assert table.read().isEmpty()


def test_highest_id_and_evolved_schema_survive_interrupted_append(spark, table, rows):
    table_with_id = Table(spark, table.path, COUNTS_SCHEMA, ["part"], id_column="key")
    assert table_with_id.highest_id() is None
    table_with_id.append(rows((5, 1, "a")))
    with inject_failure(Table, "_write", after=True):
        table_with_id.append(rows((9, 1, "b")).withColumn("note", lit("new")))
    assert table_with_id.highest_id() == 9
    table_with_id.append(rows((7, 1, "c")))

    for file in list_data_files(table):
        file.write_text("made-up damage, so that opening the file fails")
    assert (table_with_id.highest_id(), table_with_id.read_evolved().columns[-1]) == (
        9,
        "note",
    )


def test_catalog_table_writes_are_visible_to_sql(spark, table, rows):
    values = [(n, None, part) for n, part in enumerate(EDGE_CASE_PARTITION_VALUES)]
    table.append(rows(values[1]))
    catalog_table = CatalogTable(table, "counts_by_name")
    catalog_table.append(rows(values[0], *values[3:]))
    assert spark.sql("SELECT * FROM counts_by_name").count() == len(values) - 1
    with inject_failure(CatalogTable, "_announce"):
        catalog_table.append(rows(values[2]).withColumn("note", lit("new")))
    catalog_table.recover()
    assert_rows(
        spark.sql("SELECT key, part, note FROM counts_by_name"),
        [(n, part or None, "new" if n == 2 else None) for n, _, part in values],
    )


def test_catalog_table_stays_readable_after_failed_overwrites(spark, table, rows):
    catalog_table = CatalogTable(
        Table(spark, table.path, COUNTS_SCHEMA), "replaced_by_name"
    )
    assert spark.table(catalog_table.name).isEmpty()
    catalog_table.overwrite(rows((1, 1, "a")))
    with pytest.raises(PySparkException, match="made-up failure"):
        catalog_table.overwrite(
            catalog_table.read().filter("raise_error('made-up failure') IS NULL")
        )
    assert_rows(spark.table(catalog_table.name), [(1, 1, "a")])

    with inject_failure(CatalogTable, "_write"):
        catalog_table.overwrite(rows((2, 2, "b")))
    shutil.rmtree(table.path)
    assert_rows(spark.table(catalog_table.name), [(2, 2, "b")])
    catalog_table.overwrite(rows((3, 3, "c")))
    assert_rows(spark.table(catalog_table.name), [(3, 3, "c")])


def test_intermediate_store_deletes_saved_files_on_finish(rows):
    store = IntermediateStore()
    saved_df, metrics = store.save(rows((1, 4, "a")), amount=F.sum("amount"))
    files = [Path(uri.removeprefix("file://")) for uri in saved_df.inputFiles()]
    assert metrics == {"amount": 4} and all(map(Path.exists, files))
    assert_rows(store.finish(saved_df.select("key")), [(1,)])
    assert not any(map(Path.exists, files))


def test_append_once_resumes_partial_batch_and_is_idempotent(table, rows):
    batch = [(1, 1, "a"), (2, 2, "b")]
    with inject_failure(Table, "append", after=True):
        table.append_once(rows(batch[0]), ["key"], "load/1")
    assert table.append_once(rows(*batch), ["key"], "load/1") == 1
    assert table.append_once(rows(*batch), ["key"], "load/1") == 0
    assert_rows(table.read(), batch)


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(table, rows):
    table.append(rows((1, 1, "a"), (2, 2, "b")))
    unaffected_files = list_data_files(table, "b")
    for _ in range(2):
        table.merge(rows((1, 10, "a"), (3, 3, "c")), merge_by_sum, "load")
    assert_rows(table.read(), [(1, 11, "a"), (2, 2, "b"), (3, 3, "c")])
    assert list_data_files(table, "b") == unaffected_files
    assert "PartitionFilters" in get_physical_plan(
        table.read().filter(table.in_partitions([["a"]]))
    )


def test_upsert_rejects_unpartitioned_table(spark, table, rows):
    unpartitioned_table = Table(spark, table.path, COUNTS_SCHEMA)
    unpartitioned_table.append(rows((1, 1, "a")))
    with pytest.raises(ValueError, match="partitioned"):
        unpartitioned_table.upsert(rows((1, 2, "a")), ["key"])
    assert_rows(unpartitioned_table.read(), [(1, 1, "a")])


def test_merge_interrupted_between_delete_and_write_loses_no_data(spark, table, rows):
    table.append(rows((1, 1, "a"), (2, 2, "a"), (3, 3, "b")))
    with inject_failure(Table, "_publish"):
        table.merge(rows((1, 10, "a")), merge_by_sum, "load")
    shutil.rmtree(Path(table.path, "part=a"))

    expected_rows = [(1, 11, "a"), (2, 2, "a"), (3, 3, "b")]
    assert_rows(table.read(), expected_rows)
    table.merge(rows((1, 10, "a")), merge_by_sum, "load")
    assert_rows(spark.read.parquet(table.path), expected_rows)
    table.merge(rows((2, 10, "a")), merge_by_sum, "next load")
    assert_rows(table.read(), [(1, 11, "a"), (2, 12, "a"), (3, 3, "b")])


@pytest.fixture
def crowded(table, rows):
    """Return a table with three small files in partition "a" and one in partition "b".

    Partition "a" contains duplicate rows and a column added through schema evolution.
    """
    table.append(rows((1, None, "a"), (2, 2, "b")))
    table.append(rows((1, None, "a")))
    table.append(rows((3, 3, "a")).withColumn("note", lit("new")))
    return table


def test_compaction_rewrites_only_fragmented_partitions(crowded):
    rows_before = collect_rows(crowded.read_evolved())
    unaffected_files = list_data_files(crowded, "b")
    assert compaction.compact(
        crowded, target_file_bytes=10
    ) == compaction.CompactionReport(0, 0)
    assert compaction.compact(crowded) == compaction.CompactionReport(1, 3)
    assert len(list_data_files(crowded, "a")) == 1
    assert list_data_files(crowded, "b") == unaffected_files
    assert_rows(crowded.read_evolved(), rows_before)


def test_compaction_splits_large_partition_into_multiple_files(spark, table):
    large_df = spark.range(0, 50_000, 1, 16).selectExpr(
        "id key", "xxhash64(id) amount", "'a' part"
    )
    large_df.write.partitionBy("part").parquet(table.path)
    total_bytes = sum(path.stat().st_size for path in list_data_files(table))
    compaction.compact(table, target_file_bytes=total_bytes // 4 + 1)
    assert len(list_data_files(table)) == 4
    assert compaction.have_same_rows(table.read(), large_df)


def test_compaction_writes_at_most_one_file_per_task(table, rows):
    for amount in range(2):
        table.append(rows(*((key, amount, f"p{key}") for key in range(12))))
    compaction.compact(table)
    task_ids = [file.name.split("-")[1] for file in list_data_files(table)]
    assert len(task_ids) == len(set(task_ids)) == 12


def test_temporary_settings_restores_config_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    conf_before = spark.conf.getAll
    with pytest.raises(RuntimeError), temporary_settings(spark, settings):
        assert settings.items() <= spark.conf.getAll.items()
        raise RuntimeError("made-up failure")
    assert spark.conf.getAll == conf_before


def test_default_target_size_compacts_four_18_mb_files_into_one(spark, table):
    padding_expr = "sha2(string(id), 512) noise"
    large_df = spark.range(0, 600_000, 1, 4).selectExpr(
        "id key", "id amount", "'a' part", padding_expr
    )
    large_df.write.partitionBy("part").parquet(table.path)
    assert [
        path.stat().st_size > 18 * 1024**2 for path in list_data_files(table)
    ] == [True] * 4
    compaction.compact(table)
    assert len(list_data_files(table)) == 1


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(crowded, after):
    rows_before = collect_rows(crowded.read_evolved())
    with inject_failure(Table, "_write", after=after):
        compaction.compact(crowded)
    assert_rows(crowded.read_evolved(), rows_before)
    compaction.compact(crowded)
    assert_rows(crowded.read_evolved(), rows_before)
    assert len(list_data_files(crowded)) == 2


def test_compaction_keeps_original_files_when_validation_fails(crowded, monkeypatch):
    files_before = list_data_files(crowded)
    monkeypatch.setattr(compaction, "have_same_rows", lambda *_: False)
    with pytest.raises(RuntimeError, match="nothing replaced"):
        compaction.compact(crowded)
    crowded.recover()
    assert list_data_files(crowded) == files_before


def test_compaction_scans_source_once_and_preserves_nulls_and_duplicates(
    crowded, monkeypatch
):
    rows_before = collect_rows(crowded.read_evolved())
    source_df, read_counter = with_read_counter(crowded.read_evolved([["a"]]), "key")
    with monkeypatch.context() as patch:
        patch.setattr(crowded, "read_evolved", lambda _: source_df)
        assert compaction.compact(crowded) == compaction.CompactionReport(1, 3)
    assert read_counter.value == 3
    assert_rows(crowded.read_evolved(), rows_before)


def test_compaction_detects_corrupted_values_in_staged_copy(crowded, monkeypatch):
    files_before = list_data_files(crowded)
    original_replace = crowded.replace_partitions
    # Simulate data corruption by replacing nulls with zeros in the staged copy.
    monkeypatch.setattr(
        crowded,
        "replace_partitions",
        lambda rows, **options: original_replace(rows.fillna(0), **options),
    )
    with pytest.raises(RuntimeError, match="nothing replaced"):
        compaction.compact(crowded)
    assert list_data_files(crowded) == files_before


def test_compaction_handles_empty_files(table, rows):
    for _ in range(2):
        rows().drop("part").write.mode("append").parquet(f"{table.path}/part=a")
    compaction.compact(table)
    assert table.read().isEmpty()


def test_row_comparison_detects_different_duplicate_counts_and_null_positions(rows):
    row_a, row_b = (1, None, "a"), (None, 1, "a")
    assert compaction.have_same_rows(rows(row_a, row_b), rows(row_b, row_a))
    assert not compaction.have_same_rows(rows(row_a), rows(row_b))
    assert not compaction.have_same_rows(
        rows(row_a, row_a, row_b), rows(row_a, row_b, row_b)
    )


def test_compact_silver_preserves_contents_in_one_file_per_partition(
    spark, awkward_dir
):
    partitions = compact_silver(spark, awkward_dir).toArrow()
    contents = partitions.drop_columns(["files_before", "files_after"])
    assert_matches_sql(
        contents, load_statement("silver_partition_contents"), awkward_dir
    )
    assert max(partitions["files_before"].to_pylist()) > 1
    assert set(partitions["files_after"].to_pylist()) == {1}
