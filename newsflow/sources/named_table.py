"""Tables registered in the session catalog for SQL access and kept in sync on every write."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from newsflow.functions.values import quoted, to_sql_literal
from newsflow.sources.folders import Folder
from newsflow.sources.schemas import schema
from newsflow.sources.table import Partition, Table, WriteResult

_CATALOG_SYNC_MARKER = "catalog-in-step"


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the storage location of a catalog table."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])[
        "location"
    ]


class CatalogTable(Table):
    """A table registered as `name`. Each write syncs new partitions and columns to the catalog."""

    def __init__(self, table: Table, name: str):
        super().__init__(
            table.spark, table.path, table.declared, table.partition_by, table.id_column
        )
        self.name = name
        if not self.spark.catalog.tableExists(name):
            self.folder.write_note(_CATALOG_SYNC_MARKER, self.is_empty())
            partition_cols = ", ".join(map(quoted, self.partition_by))
            self.spark.sql(
                f"CREATE TABLE {name} ({self.declared.toDDL()}) USING parquet"
                f"{f' PARTITIONED BY ({partition_cols})' if partition_cols else ''}"
                f" LOCATION {to_sql_literal(self.folder.full_path())}"
            )
        self._catch_up()

    def recover(self) -> None:
        """Sync the catalog with an interrupted job's writes, then recover the table."""
        self._catch_up()
        super().recover()

    def _catch_up(self) -> None:
        if not self.folder.read_note(_CATALOG_SYNC_MARKER):
            if self.partition_by:
                self.spark.catalog.recoverPartitions(self.name)
            self._announce(self.added_columns(), [])

    def _write(self, rows: DataFrame, mode: str, **options: str) -> WriteResult:
        self.folder.write_note(_CATALOG_SYNC_MARKER, False)
        result = super()._write(rows, mode, **options)
        self._announce(rows.schema.fields, result.partitions)
        return result

    def _publish_version(self, version: Folder) -> int:
        """Point catalog readers at the staged version while the table's files are replaced."""
        self._point_to(version)
        return super()._publish_version(version)

    def _write_whole(self, rows: DataFrame) -> int:
        row_count = super()._write_whole(rows)
        self._point_to(self.folder)
        return row_count

    def _point_to(self, folder: Folder) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(folder.full_path())}"
        )

    def _announce(self, fields: list[StructField], partitions: list[Partition]) -> None:
        existing_cols = self.spark.table(self.name).columns
        if new_cols := {
            field.name: field.dataType
            for field in fields
            if field.name not in existing_cols
        }:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({schema(**new_cols).toDDL()})"
            )
        if self.partition_by and partitions:
            clauses = " ".join(map(self._partition_clause, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(self.name)
        self.folder.write_note(_CATALOG_SYNC_MARKER, True)

    def _partition_clause(self, partition: Partition) -> str:
        values = (to_sql_literal(value) if value else "NULL" for value in partition)
        pairs = (
            f"{quoted(column)} = {value}"
            for column, value in zip(self.partition_by, values)
        )
        return f"PARTITION ({', '.join(pairs)})"
