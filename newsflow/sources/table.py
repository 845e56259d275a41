"""Plain partitioned Parquet tables whose writes can be safely interrupted and retried.

Any Parquet reader can read these folders. Hidden entries make reruns safe: `_loads` holds a marker
for each completed load ID, and `_staged` holds rewritten partitions until they are published. A
full overwrite is staged in the sibling folder `_<table>.next`. Concurrent writers are not
supported.
"""

import secrets
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, collect_set, count
from pyspark.sql.types import BinaryType, StructField, StructType

from newsflow.functions.text import null_to_empty
from newsflow.functions.values import constant, quoted
from newsflow.operators.joins import join_null_safe
from newsflow.operators.rows import create_empty_df
from newsflow.sources.folders import Folder
from newsflow.sources.schemas import TIMESTAMP, LONG, STRING, require_schema, schema
from newsflow.workspace import materialize_with_metrics, observe_metrics

_SEALED = "_SEALED"
_PUBLISHED = "_PUBLISHED"
_SUMMARY = "summary"
_BINARY_FILES = schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)

Transform = Callable[[DataFrame], DataFrame]
# Partition column values as strings, with null represented as an empty string.
Partition = Sequence[str]


class WriteResult(NamedTuple):
    """The row count, affected partitions and maximum ID of a write."""

    rows: int
    partitions: list[Partition]
    highest_id: int | None = None


class Table:
    """A Parquet folder with a declared schema. A table that was never written reads as empty.

    With an `id_column`, each append records the maximum ID and the added columns in a metadata
    file, so loads need not scan existing files. All later appends must go through this class.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_schema: StructType,
        partition_by: Sequence[str] = (),
        id_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.declared = declared_schema
        self.partition_by = list(partition_by)
        self.id_column = id_column
        self.folder = Folder(spark, path)
        self._loads = self.folder / "_loads"
        self._staging = self.folder / "_staged"
        parent, separator, name = self.folder.path.rpartition("/")
        self._next = Folder(spark, f"{parent}{separator}_{name}.next")

    def read(
        self,
        extra_fields: Iterable[StructField] = (),
        partitions: list[Partition] | None = None,
    ) -> DataFrame:
        """Read the declared columns plus `extra_fields`, which are null in files that lack them.

        If `partitions` is given, other partition folders are not listed. Data affected by an
        interrupted overwrite is read from its staged copy.
        """
        read_schema = StructType([*self.declared, *extra_fields])
        rows = scanned = self._scan("parquet", read_schema, partitions)
        for version in self._unpublished_versions():
            rows = self.spark.read.schema(read_schema).parquet(version.path)
        for _, staging_folder in self._interrupted():
            staged_rows = self.spark.read.schema(read_schema).parquet(
                staging_folder.path
            )
            is_replaced = self.in_partitions(
                staged_rows.agg(self.partitions_of_rows()).first()[0]
            )
            rows = rows.filter(~is_replaced).unionByName(staged_rows)
        if rows is scanned or partitions is None:
            return rows
        return rows.filter(self.in_partitions(partitions))

    def read_evolved(self, partitions: list[Partition] | None = None) -> DataFrame:
        """Read the table with its evolved schema, including columns added by any load."""
        return self.read(self.added_columns(), partitions)

    def added_columns(self) -> list[StructField]:
        """Return the undeclared columns from metadata, falling back to all Parquet footers."""
        if summary := self.folder.read_note(_SUMMARY):
            return StructType.fromJson(summary["added_columns"]).fields
        if self.is_empty():
            return []
        existing = self.spark.read.parquet(
            self.path, mergeSchema=True, recursiveFileLookup=True
        )
        return [
            field for field in existing.schema if field.name not in self.declared.names
        ]

    def highest_id(self) -> int | None:
        """Return the maximum `id_column` value from metadata, falling back to a column scan."""
        if summary := self.folder.read_note(_SUMMARY):
            return summary["highest_id"]
        return (
            None
            if self.is_empty()
            else self.read().agg(F.max(self.id_column)).first()[0]
        )

    def is_empty(self) -> bool:
        """Return whether the table has no data files."""
        return all(name.startswith(("_", ".")) for name in self.folder.names())

    def files(self, partitions: list[Partition] | None = None) -> DataFrame:
        """List each data file's `path`, `length` and partition values without opening it."""
        partition_schema = StructType(
            [self.declared[name] for name in self.partition_by]
        )
        listing = self._scan(
            "binaryFile", schema(_BINARY_FILES, partition_schema), partitions
        )
        return listing.select("path", "length", *self.partition_by)

    def partitions_of_rows(self) -> Column:
        """Return an aggregate expression that collects the rows' distinct partitions."""
        return collect_set(self._partition())

    def in_partitions(self, partitions: list[Partition]) -> Column:
        """Return a predicate that prunes the table to the given partitions."""
        return array_contains(
            constant(partitions, "array<array<string>>"), self._partition()
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether the load with this ID has completed."""
        return self._loads.has(f"{_encode_load_id(load_id)}.done")

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written.

        Existing data is kept until the new rows are fully staged, so a failure loses no data.
        """
        self.recover()
        if self.is_empty():
            return self._write_whole(rows)
        require_schema(rows, self.declared)
        with self._next.scratch("rows") as version:
            rows.write.mode("append").parquet(version.path)
            version.mark(_SEALED)
            return self._publish_version(version)

    def append(self, rows: DataFrame) -> WriteResult:
        """Append the rows, including any new columns.

        Rows from the same input task and partition go to a single file, so an interrupted write
        commits either all or none of them.
        """
        self.recover()
        # With the default attempt ID, the commit would pick up files left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))
        }
        options = {"maxRecordsPerFile": "0", **attempt_options}
        if not self.id_column:
            return self._write(self._clustered(rows), "append", **options)

        column_types = {
            field.name: field.dataType
            for field in (*self.added_columns(), *rows.schema)
        }
        added_cols = {
            name: data_type
            for name, data_type in column_types.items()
            if name not in self.declared.names
        }
        previous_highest_id = self.highest_id()
        self.folder.write_note(_SUMMARY, None)
        result = self._write(self._clustered(rows), "append", **options)
        highest_id = max(
            {previous_highest_id, result.highest_id} - {None}, default=None
        )
        summary = {
            "added_columns": schema(**added_cols).jsonValue(),
            "highest_id": highest_id,
        }
        self.folder.write_note(_SUMMARY, summary)
        return result

    def append_once(self, rows: DataFrame, keys: Sequence[str], load_id: str) -> int:
        """Append a load idempotently by `load_id` and return the number of rows added.

        Only a retry of an incomplete load needs an anti-join against the existing keys.
        """
        if self.has_load(load_id):
            return 0
        self.recover()
        encoded_id = _encode_load_id(load_id)
        if self._loads.has(f"{encoded_id}.begun"):
            rows = rows.join(self.read(), list(keys), "left_anti")
        self._loads.mark(f"{encoded_id}.begun")
        result = self.append(rows)
        self._loads.mark(f"{encoded_id}.done")
        return result.rows

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing, changes)`.

        Other partitions are neither read nor written. Existing rows are read with the declared
        columns only. Passing a `load_id` makes the merge idempotent.
        """
        self.recover()
        if load_id is not None and self.has_load(load_id):
            return
        changes, metrics = materialize_with_metrics(
            changes, partitions=self.partitions_of_rows()
        )
        if metrics["partitions"]:
            existing = self.read(partitions=metrics["partitions"])
            self.replace_partitions(merge_fn(existing, changes), load_id)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `changes` by `keys`, matching only rows in the affected partitions."""

        def apply_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return join_null_safe(existing, updates, keys, "left_anti").unionByName(
                updates
            )

        self.merge(changes, apply_upsert)

    def replace_partitions(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        *,
        audit: Callable[[DataFrame], None] | None = None,
        layout: Transform | None = None,
    ) -> None:
        """Overwrite every partition present in `rows`, using write-audit-publish.

        The rows are fully staged first, and `audit` can reject the staged copy by raising. A
        failure up to that point leaves the table unchanged; after it, `recover` completes the
        write. `layout` distributes the rows across tasks, each writing one file per partition.
        """
        if not self.partition_by:
            raise ValueError(
                "only a partitioned table can be rewritten in place; use overwrite"
            )
        require_schema(rows, self.declared)
        encoded_id = _encode_load_id(load_id or uuid.uuid4().hex)
        with self._staging.scratch(f"load-{encoded_id}") as staging_folder:
            rows.write.mode("append").parquet(staging_folder.path)
            staged_rows = self.spark.read.schema(rows.schema).parquet(
                staging_folder.path
            )
            if audit:
                audit(staged_rows)
            staging_folder.mark(_SEALED)
            self._publish((layout or self._clustered)(staged_rows), encoded_id)

    def recover(self) -> None:
        """Complete interrupted overwrites. Jobs that read before writing should call this first."""
        for version in self._unpublished_versions():
            self._publish_version(version)
        for encoded_id, staging_folder in self._interrupted():
            self._publish(
                self._clustered(self.spark.read.parquet(staging_folder.path)),
                encoded_id,
            )

    def _interrupted(self) -> list[tuple[str, Folder]]:
        pending_loads = []
        for entry in self._staging.names():
            encoded_id = entry.removeprefix("load-").rpartition(".")[0]
            if self._staging.has(f"{entry}/{_SEALED}") and not self._loads.has(
                f"{encoded_id}.done"
            ):
                pending_loads.append((encoded_id, self._staging / entry))
        return pending_loads

    def _unpublished_versions(self) -> list[Folder]:
        versions = (self._next / entry for entry in self._next.names())
        return [
            version
            for version in versions
            if version.has(_SEALED) and not version.has(_PUBLISHED)
        ]

    def _publish(self, rows: DataFrame, encoded_id: str) -> None:
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")
        self._loads.mark(f"{encoded_id}.done")

    def _publish_version(self, version: Folder) -> int:
        row_count = self._write_whole(self.spark.read.parquet(version.path))
        version.mark(_PUBLISHED)
        return row_count

    def _write_whole(self, rows: DataFrame) -> int:
        return self._write(
            self._clustered(rows), "overwrite", partitionOverwriteMode="static"
        ).rows

    def _write(self, rows: DataFrame, mode: str, **options: str) -> WriteResult:
        require_schema(rows, self.declared)
        id_metrics = {"highest_id": F.max(self.id_column)} if self.id_column else {}
        observed_rows, observation = observe_metrics(
            rows, rows=count("*"), partitions=self.partitions_of_rows(), **id_metrics
        )
        writer = (
            observed_rows.write.mode(mode)
            .options(**options)
            .partitionBy(self.partition_by)
        )
        writer.parquet(self.path)
        return WriteResult(**observation.get)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance to avoid small files: Spark coalesces small partitions and splits skewed ones."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _partition(self) -> Column:
        values = (null_to_empty(col(name).cast("string")) for name in self.partition_by)
        return array(*values).cast("array<string>")

    def _scan(
        self,
        file_format: str,
        read_schema: StructType,
        partitions: list[Partition] | None,
    ) -> DataFrame:
        if self.is_empty():
            paths = []
        elif partitions is None or not self.partition_by:
            paths = [self.path]
        else:
            folders = self.folder.partitions(self.partition_by, partitions)
            # Paths are read as globs. Spark's partition escaping covers all glob syntax except "}".
            paths = sorted(
                {
                    folder.path.replace("}", r"\}")
                    for folder in folders
                    if folder.exists()
                }
            )
        if not paths:
            return create_empty_df(self.spark, read_schema)
        rows = self.spark.read.load(paths, file_format, read_schema, basePath=self.path)
        # Partition paths store empty strings as null; string partition columns are never null here.
        return rows.fillna("", self.partition_by).selectExpr(
            *map(quoted, read_schema.names)
        )


def _encode_load_id(load_id: str) -> str:
    return quote(load_id, safe="")
