"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from newsflow.sources.folders import Folder, ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session without that setting falls back to a temporary folder, which is
    removed when the program ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="newsflow-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{_get_work_root(spark).path}/{prefix}-{uuid.uuid4().hex}"


def _get_work_root(spark: SparkSession) -> Folder:
    return Folder(spark, get_shared_folder(spark)) / "newsflow"


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` that collects the named aggregates during the first action on `rows`."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregates in the same pass."""
    observed, observation = observe_metrics(rows, **aggregates)
    return materialize(observed), observation.get


class IntermediateStore:
    """Stores a job's intermediate results as Parquet tables until they are released.

    A checkpoint inherits the optimizer's size estimate. Each join multiplies that estimate, until
    planning time is dominated by arithmetic on numbers with millions of digits. Writing a table
    resets the estimate to the actual size.
    """

    def __init__(self) -> None:
        self._stored: list[tuple[DataFrame, ScratchFolder]] = []

    def save(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write `rows` to an intermediate table and compute the named aggregates in the same pass."""
        spark = rows.sparkSession
        observed, observation = (
            observe_metrics(rows, **aggregates) if aggregates else (rows, None)
        )
        folder = ScratchFolder(_get_work_root(spark), "step")
        observed.write.mode("append").parquet(folder.path)
        saved = spark.read.schema(rows.schema).parquet(folder.path)
        self._stored.append((saved, folder))
        return saved, observation.get if observation else {}

    def keep_only(self, *retained: DataFrame) -> None:
        """Delete all of this job's tables except `retained`, which must be DataFrames returned by `save`."""
        entries, self._stored = self._stored, []
        for df, folder in entries:
            if any(df is retained_df for retained_df in retained):
                self._stored.append((df, folder))
            else:
                folder.remove()

    def finish(self, result: DataFrame) -> DataFrame:
        """Save the job's result and delete all other intermediate tables."""
        if not any(result is df for df, _ in self._stored):
            result, _ = self.save(result)
        self.keep_only(result)
        return result


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to a compressed Parquet table in the shared folder and read them back."""
    return IntermediateStore().finish(rows)
