"""Compare Spark results with expected rows or with DuckDB, in any row order."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_RUN_TIMESTAMP_COLUMNS = {
    "ingestion_timestamp",
    "ingestion_date",
    "transformation_timestamp",
    "transformation_date",
}


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples of Python values, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(result), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run the query in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the reference query.

    A query cannot reproduce the time a job ran, so run timestamp columns that it omits are
    only checked for nulls.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    timestamp_columns = list(
        _RUN_TIMESTAMP_COLUMNS.intersection(actual.column_names).difference(
            expected.column_names
        )
    )
    assert not any(actual[name].null_count for name in timestamp_columns)
    actual = actual.drop_columns(timestamp_columns)
    assert _column_names_and_types(actual) == _column_names_and_types(
        expected
    ), f"found {_column_names_and_types(actual)}\nwanted {_column_names_and_types(expected)}"
    assert_rows(actual, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _column_names_and_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors can't change which rows are compared."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
