"""Helpers for building small tables and comparing results."""

import contextlib
import io
import itertools
import math
import pkgutil
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import RAW_SALES_SCHEMA, TABLE_SCHEMAS

Record = Mapping[str, Any]


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stopping_after(target: str, call_number: int = 1) -> Iterator[None]:
    """Inject a failure right after the n-th call to ``target`` and assert that it is raised."""
    original = pkgutil.resolve_name(target)
    call_counter = itertools.count(1)

    def call_and_stop(*args: Any, **kwargs: Any) -> Any:
        result = original(*args, **kwargs)
        if next(call_counter) == call_number:
            raise Stopped("Stopped on purpose")
        return result

    with mock.patch(target, call_and_stop), pytest.raises(
        Exception, match="Stopped on purpose"
    ):
        yield


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sale(transaction_id: str | None = "TXN1", **changes: Any) -> dict[str, Any]:
    """Build a valid raw sales record with optional column overrides."""
    return {
        "transaction_id": transaction_id,
        "date": "2025-03-03",
        "customer_id": "CUST1",
        "product_id": "PROD1",
        "quantity": 1,
        "unit_price": 10.0,
        "total_amount": 10.0,
        "region": "US-EAST",
        "payment_method": "paypal",
        "year": 2025,
        "month": 3,
        "day": 3,
        **changes,
    }


def utc(timestamp: str) -> datetime:
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def create_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    """Create an Arrow table from records, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, records: Iterable[Record], schema: StructType
) -> DataFrame:
    """Create a DataFrame from records with the given schema."""
    return spark.createDataFrame(create_arrow_table(records, schema))


def create_sales_df(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from records with the raw sales schema."""
    return create_df(spark, records, RAW_SALES_SCHEMA)


def write_parquet_file(
    path: Path, records: Iterable[Record], schema: StructType
) -> str:
    """Write records to one Parquet file, using small row groups so it can be split across tasks."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(records, schema), path, row_group_size=500)
    return str(path)


def write_data_dir(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all raw tables to a data directory; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(data_dir / f"{name}.parquet", tables.get(name, ()), schema)
    return str(data_dir)


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a directory to its modification time."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file() and not path.name.startswith(("_", "."))
    }


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or selected columns as tuples in row order, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (
        table.column(name).to_pylist() for name in columns or table.column_names
    )
    return [tuple(map(_normalize_value, row)) for row in zip(*column_values)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output for a DataFrame."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query).arrow())


def run_sql_as_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(data_dir, query).to_pandas()


def local(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Collect a DataFrame to pandas, preserving row order unless sort columns are given."""
    pandas_df = df.toArrow().to_pandas()
    return (
        pandas_df.sort_values(list(sort_columns), ignore_index=True)
        if sort_columns
        else pandas_df
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point rounding."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(collect_tuples(df), collect_tuples(expected))


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
