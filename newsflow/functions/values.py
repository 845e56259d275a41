"""Small helpers for building expressions."""

import json
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    lit,
    transform,
    try_divide,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Return a SQL string literal, escaping quotes, backslashes and `$` (variable substitution)."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of any size, which Spark constant-folds during planning."""
    return from_json(lit(json.dumps(value)), data_type)


def array_sum(values: Column) -> Column:
    """Return the exact sum of an integer array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
