"""Register external catalog tables over existing files so they can be queried with SQL."""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.functions.columns import quoted
from tillhouse.sources.files import strip_scheme_and_host

TABLE_FORMATS = ("parquet", "json", "csv")


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing and partitioning spec for a table at ``location`` that is bucketed by ``key``."""

    location: str
    key: str
    count: int
    partition_by: Sequence[str]


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog database if it does not exist."""
    location_literal = _quote_string_literal(storage.qualify_path(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(name)} LOCATION {location_literal}"
    )


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Create an external table, recover its partitions, and return it as a DataFrame.

    Dropping the table leaves its files in place. An existing external table with the same name
    is recreated; a managed table raises ``ValueError``, since dropping it would delete its data.
    """
    if file_format not in TABLE_FORMATS:
        raise ValueError(
            f"unsupported table format {file_format!r}; use one of {TABLE_FORMATS}"
        )
    table = _quote_qualified_name(name)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")

    clauses = [
        f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING {file_format}"
    ]
    if options:
        clauses.append(f"OPTIONS ({_format_options(options)})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    clauses.append(
        f"LOCATION {_quote_string_literal(storage.qualify_path(spark, location))}"
    )
    spark.sql(" ".join(clauses))
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def set_table_options(
    spark: SparkSession, name: str, options: Mapping[str, str]
) -> None:
    """Add or update a table's read options (SerDe properties)."""
    if options:
        spark.sql(
            f"ALTER TABLE {_quote_qualified_name(name)} SET SERDEPROPERTIES ({_format_options(options)})"
        )
        spark.catalog.refreshTable(_quote_qualified_name(name))


def is_registered_at(spark: SparkSession, name: str, location: str) -> bool:
    """Return whether the table exists in the catalog and points to ``location``."""
    if not spark.catalog.tableExists(_quote_qualified_name(name)):
        return False
    metadata_rows = spark.sql(
        f"DESCRIBE TABLE EXTENDED {_quote_qualified_name(name)}"
    ).collect()
    table_location = {row.col_name: row.data_type for row in metadata_rows}.get(
        "Location", ""
    )
    expected_path = strip_scheme_and_host(storage.qualify_path(spark, location))
    return expected_path in (
        strip_scheme_and_host(table_location),
        strip_scheme_and_host(unquote(table_location)),
    )


def get_partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return the names of a table's partition columns."""
    columns = spark.catalog.listColumns(_quote_qualified_name(name))
    return [column.name for column in columns if column.isPartition]


def list_registered_partitions(spark: SparkSession, name: str) -> list[str]:
    """List a table's registered partitions as paths such as ``year=2025/month=3``."""
    return [
        partition
        for (partition,) in spark.sql(
            f"SHOW PARTITIONS {_quote_qualified_name(name)}"
        ).collect()
    ]


def add_partitions(
    spark: SparkSession, name: str, location: str, partition_paths: Sequence[str]
) -> None:
    """Register partition paths relative to ``location`` without listing other directories."""
    root = storage.qualify_path(spark, location)
    clauses = []
    for partition_path in partition_paths:
        pairs = (
            map(unquote, segment.split("=", 1)) for segment in partition_path.split("/")
        )
        partition_spec = ", ".join(
            f"{quoted(key)} = {_format_partition_value(value)}" for key, value in pairs
        )
        clauses.append(
            f"PARTITION ({partition_spec}) LOCATION {_quote_string_literal(f'{root}/{partition_path}')}"
        )
    if clauses:
        spark.sql(
            f"ALTER TABLE {_quote_qualified_name(name)} ADD IF NOT EXISTS {' '.join(clauses)}"
        )


@contextmanager
def bucketed_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    key: str,
    buckets: int,
    partition_by: Sequence[str] = (),
) -> Iterator[str]:
    """Register ``location`` as a table bucketed by ``key``, yield its name, and drop it on exit.

    Spark supports bucketed writes and shuffle-free bucketed joins only through the catalog.
    """
    name = f"tillhouse_{uuid.uuid4().hex}"
    partition_clause = (
        f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet{partition_clause}"
        f" CLUSTERED BY ({quoted(key)}) INTO {buckets} BUCKETS"
        f" LOCATION {_quote_string_literal(storage.qualify_path(spark, location))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def read_buckets(
    spark: SparkSession, buckets: BucketSpec, schema: StructType
) -> Iterator[DataFrame]:
    """Yield a partitioned, bucketed table as a DataFrame for use inside the ``with`` block."""
    bucket_args = (buckets.key, buckets.count, buckets.partition_by)
    with bucketed_table(spark, buckets.location, schema, *bucket_args) as name:
        spark.catalog.recoverPartitions(name)
        yield spark.table(name)


def normalize_catalog_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map names to unique, catalog-safe identifiers (lowercase letters, digits and underscores)."""
    used_names = set(reserved)
    mapping = {}
    for name in sorted(names, key=lambda name: (name != _sanitize_name(name), name)):
        candidate, suffix = _sanitize_name(name), 1
        while candidate in used_names:
            suffix += 1
            candidate = f"{_sanitize_name(name)}_{suffix}"
        used_names.add(candidate)
        mapping[name] = candidate
    return mapping


def _sanitize_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_") or "unnamed"


def _format_options(options: Mapping[str, str]) -> str:
    return ", ".join(
        " ".join(map(_quote_string_literal, pair)) for pair in options.items()
    )


def _format_partition_value(text: str) -> str:
    return (
        "NULL" if text == "__HIVE_DEFAULT_PARTITION__" else _quote_string_literal(text)
    )


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
