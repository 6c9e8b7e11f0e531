"""Validate and deduplicate raw sales to one row per transaction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.functions.dates import strict_date
from tillhouse.operators.quality import filter_valid_sales


def with_transaction_date(sales: DataFrame) -> DataFrame:
    """Add ``transaction_date`` by strictly parsing ``date``; invalid dates become null."""
    return sales.withColumn("transaction_date", strict_date("date"))


def deduplication_order(columns: Sequence[str]) -> Column:
    """Build the deduplication sort key: transaction date, then the other columns, nulls first.

    This is a total order, so the same row is kept regardless of how the input is split across
    files, tasks or runs.
    """
    tie_breakers = [
        name for name in columns if name not in ("transaction_id", "transaction_date")
    ]
    return F.struct("transaction_date", *map(quoted, tie_breakers))


def clean_sales(raw_sales: DataFrame, through: str | None = None) -> DataFrame:
    """Apply all validation rules, add ``transaction_date`` and deduplicate by transaction ID.

    An aggregation keeps the first row in ``deduplication_order``, so each input task shuffles at
    most one row per ID and a hot key cannot overload a task. This requires each task to sort its
    entire input, so read ``raw_sales`` in a session from ``clone_small_task_session``. A scan uses
    the split size of the session that created it, regardless of which session executes it.

    Every column is part of the sort key, which prevents column pruning. Set ``through`` to the
    last column needed to exclude later columns from the scan and shuffle. They only break ties
    between rows that are identical up to that column.
    """
    columns = (
        raw_sales.columns
        if through is None
        else raw_sales.columns[: raw_sales.columns.index(through) + 1]
    )
    return (
        with_transaction_date(filter_valid_sales(raw_sales))
        .groupBy("transaction_id")
        .agg(F.min(deduplication_order(columns)).alias("first"))
        .select("transaction_id", "first.*")
        .selectExpr(*map(quoted, columns), "transaction_date")
    )
