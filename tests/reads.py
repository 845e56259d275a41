"""Test helper for counting the rows that a job reads."""

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf


def with_read_counter(df: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator incremented each time a row's `column` is scanned."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        read_count.add(1)
        return True

    return df.filter(count_read(column)), read_count
