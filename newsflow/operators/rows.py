"""Shuffle-free helpers to select, explode, timestamp and assign IDs to rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from newsflow.functions.times import utc_date
from newsflow.functions.values import ColumnOrName, quoted
from newsflow.workspace import materialize_with_metrics

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROWS_PER_TASK = 2**33


def select_without_pushdown(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `columns` while blocking predicate pushdown through the projection.

    Spark pushes a filter on a derived column below its projection and so evaluates the column
    twice. That doubles the cost of a job whose derived column scans the article text.
    """
    return df.select(inline(array(struct(*columns))))


def explode_non_null(
    df: DataFrame, array_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode the non-null elements of `array_col` into `output_col`.

    A plain `explode` would make Spark evaluate the array again just to check that it isn't empty.
    """
    return df.withColumn(output_col, explode_outer(array_col)).filter(
        col(output_col).isNotNull()
    )


def explode_tickers(silver: DataFrame, output_col: str = "ticker") -> DataFrame:
    """Return one row per article and mentioned ticker."""
    return explode_non_null(silver, "mentioned_tickers", output_col)


def explode_commodities(silver: DataFrame) -> DataFrame:
    """Return one row per article and mentioned commodity."""
    return explode_non_null(silver, "mentioned_commodities", "commodity")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins with it are eliminated."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def with_run_timestamp(
    df: DataFrame, step: str, run_time: datetime | None = None
) -> DataFrame:
    """Add `<step>_timestamp` (the current time by default) and its UTC date, `<step>_date`.

    The timestamp is a literal, so it is the same in every row and every evaluation of the result.
    """
    run_ts = lit(run_time or datetime.now(UTC))
    return df.withColumns(
        {f"{step}_timestamp": run_ts, f"{step}_date": utc_date(run_ts)}
    )


def with_surrogate_ids(
    df: DataFrame, id_col: str, last_used_id: int
) -> tuple[DataFrame, int]:
    """Assign unique IDs above `last_used_id`; return the rows and the highest reserved ID.

    IDs are interleaved across partitions, so no sort or shuffle is needed. The rows are
    materialised first, so a retried task can't assign duplicate IDs.
    """
    partition_id = spark_partition_id()
    row_index = monotonically_increasing_id() % _ROWS_PER_TASK
    indexed, metrics = materialize_with_metrics(
        df.withColumns({"_task": partition_id, "_place": row_index}),
        tasks=zeroifnull(F.max("_task") + 1),
        places=zeroifnull(F.max("_place") + 1),
    )
    surrogate_id = last_used_id + 1 + col("_place") * metrics["tasks"] + col("_task")
    with_ids = indexed.select(surrogate_id.alias(id_col), *df.columns)
    return with_ids, last_used_id + metrics["tasks"] * metrics["places"]
