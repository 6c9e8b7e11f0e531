"""Batch and streaming readers for Parquet and catalog tables."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse import storage
from tillhouse.functions.columns import quoted
from tillhouse.functions.dates import utc_date
from tillhouse.sources.footers import group_by_layout, read_footers

# Cap the micro-batch size so that a failure while processing a backlog only replays this many files.
MAX_FILES_PER_BATCH = 10_000


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, in that schema's column order.

    Columns match by name: missing columns are null and extra columns are ignored.
    """
    return (
        spark.read.schema(schema)
        .parquet(location)
        .selectExpr(*map(quoted, schema.names))
    )


def read_parquet_or_empty(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if storage.exists(spark, location):
        return read_parquet(spark, location, schema)
    return create_empty_df(spark, schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return create_literal_df(spark, [], schema)


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table by name, or a Parquet path with schema merging enabled.

    A source that contains a slash is treated as a path.
    """
    if "/" in source:
        return spark.read.option("mergeSchema", True).parquet(source)
    return spark.table(source)


def read_conformed(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a source and apply ``conform_to_schema``, even if its files have conflicting column types.

    If schema merging fails, files are grouped by schema and each group is conformed separately.
    """
    try:
        return conform_to_schema(read_source(spark, source), schema)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    path_groups = (
        [storage.escape_glob(footer.path) for footer in footers]
        for footers in group_by_layout(read_footers(spark, source))
    )
    group_dfs = (
        spark.read.option("basePath", source).parquet(*paths) for paths in path_groups
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, (conform_to_schema(df, schema) for df in group_dfs))


def read_partitions(
    spark: SparkSession,
    location: str,
    partition_paths: Iterable[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read the given partitions, such as ``year=2025/month=11``, including partition columns.

    Only those directories are listed, and only their ``.parquet`` files are read.
    """
    reader = spark.read.options(basePath=location, pathGlobFilter="*.parquet")
    return reader.load(
        [f"{location}/{path}" for path in partition_paths], "parquet", schema
    )


def stream_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet table as a stream, limiting the number of files per micro-batch."""
    if location.endswith(".parquet") and storage.is_file(spark, location):
        # The file source only accepts directories and globs, so match the single file with a glob.
        location = storage.escape_glob(location[:-1]) + "[t]"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", MAX_FILES_PER_BATCH
    )
    return reader.parquet(location).selectExpr(*map(quoted, schema.names))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder the columns of ``df`` to match ``schema``, keeping extra columns at the end.

    Missing columns are null. Timestamps declared as strings become ``yyyy-MM-dd`` dates.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    schema_columns = [
        _conform_column(field, source_types.get(field.name)).alias(field.name)
        for field in schema
    ]
    extra_columns = [quoted(name) for name in source_types if name not in schema.names]
    return df.select(*schema_columns, *extra_columns)


def _conform_column(field: StructField, source_type: DataType | None) -> Column:
    value = F.lit(None) if source_type is None else F.col(quoted(field.name))
    if source_type == field.dataType:
        return value
    if isinstance(field.dataType, StringType):
        if isinstance(source_type, TimestampType):
            value = utc_date(value)
        elif isinstance(source_type, TimestampNTZType):
            value = value.cast("date")
    return value.cast(field.dataType)
