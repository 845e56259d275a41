"""Run pipeline stages over a corpus in order, checkpointing each output so a run can resume."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from newsflow.sources.folders import Folder, ScratchFolder
from newsflow.workspace import observe_metrics

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PROGRESS = "progress"


class StageResult(NamedTuple):
    """The name, output row count and Parquet path of a completed stage."""

    name: str
    rows: int
    path: str


def run_stages(
    documents: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Run each stage on the previous stage's output and write its result under `output_dir`.

    A stage is marked complete only after its table is fully written, and each attempt writes to
    its own directory, so rerunning after a failure resumes from the first incomplete stage.
    Completed stages are matched by name and order only: use a new `output_dir` for new input.
    """
    spark = documents.sparkSession
    folder, results = Folder(spark, output_dir), []
    completed = [StageResult(*entry) for entry in folder.read_note(_PROGRESS) or []]
    for result, (name, _) in zip(completed, stages):
        if result.name != name:
            break
        results.append(result)

    for name, stage in stages[len(results) :]:
        input_df = spark.read.parquet(results[-1].path) if results else documents
        output_df, metrics = observe_metrics(
            stage(spark, input_df, data_dir), rows=count("*")
        )
        stage_folder = ScratchFolder(folder, name)
        output_df.write.mode("append").parquet(stage_folder.path)
        results.append(StageResult(name, metrics.get["rows"], stage_folder.full_path()))
        folder.write_note(_PROGRESS, results)
    return results
