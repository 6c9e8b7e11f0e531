"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return F.lit(list(values)).cast("array<string>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row; pass the result directly to ``withColumn``.

    The optimizer inlines a regular column's expression into the filters and lambdas that
    reference it, but does not inline the output of a generator.
    """
    return F.explode(F.array(value))
