"""Register catalog tables over existing Parquet directories without modifying any files."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.functions.columns import quoted
from tillhouse.lake import Lake
from tillhouse.operators.profiling import aggregate_to_rows
from tillhouse.sources import catalog
from tillhouse.sources.files import strip_scheme_and_host, scan_file_metadata
from tillhouse.sources.footers import group_by_layout, read_footers
from tillhouse.sources.tables import create_empty_df

log = logging.getLogger(__name__)

DESCRIPTION_SCHEMA = (
    "column_name string, data_type string, is_partition boolean, filled_count long,"
    " row_count long, partition_count long"
)

_DATA_FILE_GLOB = "*.parquet"


@dataclass(frozen=True)
class CrawlResult:
    """The number of partitions a crawl added, plus any schema drift and unreadable files."""

    new_partitions: int
    schema_changes: tuple[str, ...] = ()
    unreadable_files: tuple[str, ...] = ()


def crawl_parquet(
    spark: SparkSession, location: str, table_name: str
) -> CrawlResult | None:
    """Register the Parquet files under ``location`` as a table, or return None if there are none.

    The first crawl infers partition columns from the ``key=value`` directories and merges the
    schemas of all files by column name. Files that do not end in ``.parquet`` are ignored. Later
    crawls list the directories and read only new partitions, which inherit the table's schema.
    Schema drift in new files is logged but does not change the table's schema. New files with
    unreadable footers are also logged.
    """
    if catalog.is_registered_at(spark, table_name, location):
        return _add_new_partitions(spark, location, table_name)
    if not storage.exists(spark, location):
        return None
    sample_file = scan_file_metadata(spark, location, _DATA_FILE_GLOB).first()
    if sample_file is None:
        return None
    root = strip_scheme_and_host(storage.qualify_path(spark, location))
    folders = (
        strip_scheme_and_host(sample_file.path).removeprefix(root).split("/")[1:-1]
    )
    partition_by = [
        unquote(folder.partition("=")[0]) for folder in folders if "=" in folder
    ]
    # List the directories explicitly so Spark does not mistake a marker for a partition.
    leaf_folders = (
        _list_partition_folders(spark, location, partition_by) if partition_by else [""]
    )
    options = {
        "pathGlobFilter": _DATA_FILE_GLOB,
        "recursiveFileLookup": str(not partition_by),
    }
    reader = spark.read.options(mergeSchema=True, basePath=location, **options)
    schema = reader.parquet(*_build_folder_paths(location, leaf_folders)).schema
    if partition_by:
        options = _get_table_options(
            spark, table_name, _build_folder_paths(location, leaf_folders)
        )
    catalog.register_table(spark, table_name, location, schema, partition_by, **options)
    return CrawlResult(len(leaf_folders) if partition_by else 0)


def crawl_sources(
    spark: SparkSession, locations: Mapping[str, str], lake: Lake
) -> DataFrame:
    """Register each source directory as a lake table and return a profile of its columns.

    Returns one row per ``source`` and column, with the data type and non-null count, computed
    by querying the registered table. Empty sources produce no rows.
    """
    profiles_df = create_empty_df(spark, f"source string, {DESCRIPTION_SCHEMA}")
    for source, location in locations.items():
        table_name = lake.table(spark, source)
        if crawl_parquet(spark, location, table_name):
            source_profile_df = describe_table(spark, table_name).withColumn(
                "source", F.lit(source)
            )
            profiles_df = profiles_df.unionByName(source_profile_df)
    return profiles_df


def describe_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Profile a catalog table in one scan, returning a ``DESCRIPTION_SCHEMA`` row per column."""
    df = spark.table(table_name)
    partition_by = catalog.get_partition_columns(spark, table_name)
    non_null_counts = F.array(*(F.count(quoted(column)) for column in df.columns))
    partition_stats_df = df.groupBy(*map(quoted, partition_by)).agg(
        F.count("*").alias("_rows"), non_null_counts.alias("_filled")
    )
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.lit(column in partition_by).alias("is_partition"),
            F.sum(F.col("_filled")[position]).alias("filled_count"),
            F.sum("_rows").alias("row_count"),
            F.count("*").alias("partition_count"),
        )
        for position, (column, data_type) in enumerate(df.dtypes)
    ]
    return aggregate_to_rows(partition_stats_df, column_stats).filter("row_count > 0")


def _add_new_partitions(
    spark: SparkSession, location: str, table_name: str
) -> CrawlResult:
    partition_by = catalog.get_partition_columns(spark, table_name)
    if not partition_by:
        spark.catalog.refreshTable(table_name)
        return CrawlResult(0)
    registered_partitions = set(
        map(
            _parse_partition_values,
            catalog.list_registered_partitions(spark, table_name),
        )
    )
    footers_by_folder = {
        folder: read_footers(
            spark, storage.escape_glob(f"{location}/{folder}"), _DATA_FILE_GLOB
        )
        for folder in _list_partition_folders(spark, location, partition_by)
        if _parse_partition_values(folder) not in registered_partitions
    }
    new_folders = [folder for folder, footers in footers_by_folder.items() if footers]
    catalog.set_table_options(
        spark,
        table_name,
        _get_table_options(
            spark, table_name, _build_folder_paths(location, new_folders)
        ),
    )
    catalog.add_partitions(spark, table_name, location, new_folders)

    table_schema = spark.table(table_name).drop(*partition_by).schema
    changes = set()
    readable_footers = (
        footer
        for footers in footers_by_folder.values()
        for footer in footers
        if not footer.error
    )
    for first_footer, *_ in group_by_layout(readable_footers):
        file_schema = spark.read.parquet(storage.escape_glob(first_footer.path)).schema
        changes |= _diff_schemas(table_schema, file_schema)
    for change in sorted(changes):
        log.warning("%s keeps its schema, although in new files %s", table_name, change)
    unreadable_footers = [
        footer
        for footers in footers_by_folder.values()
        for footer in footers
        if footer.error
    ]
    for footer in unreadable_footers:
        log.warning("%s cannot read %s: %s", table_name, footer.path, footer.error)
    return CrawlResult(
        len(new_folders),
        tuple(sorted(changes)),
        tuple(footer.path for footer in unreadable_footers),
    )


def _list_partition_folders(
    spark: SparkSession, location: str, partition_by: list[str]
) -> list[str]:
    pattern = "/".join(f"{storage.escape_glob(column)}=*" for column in partition_by)
    return storage.find(spark, location, pattern, folders_only=True)


def _build_folder_paths(location: str, folders: list[str]) -> list[str]:
    return [storage.escape_glob(f"{location}/{folder}") for folder in folders]


def _get_table_options(
    spark: SparkSession, table_name: str, partition_paths: list[str]
) -> dict[str, str]:
    """Return options that enable ``ignoreCorruptFiles`` only if non-Parquet files are present.

    Spark applies no glob filter in catalog partitions. This workaround also skips corrupt Parquet.
    """
    files_df = spark.read.load(
        partition_paths, "binaryFile", recursiveFileLookup=True
    ).select("path")
    if (
        non_parquet_file := files_df.filter(~F.col("path").endswith(".parquet")).first()
    ) is None:
        return {}
    log.warning(
        "%s will pass over all files that are not Parquet, such as %s",
        table_name,
        non_parquet_file.path,
    )
    return {"ignoreCorruptFiles": "true"}


def _parse_partition_values(folder: str) -> tuple[int | str, ...]:
    """Parse partition values from a path, treating ``month=03`` and ``month=3`` as equal."""
    values = (unquote(part.partition("=")[2]) for part in folder.split("/"))
    return tuple(int(value) if value.isdecimal() else value for value in values)


def _diff_schemas(expected: StructType, actual: StructType) -> set[str]:
    expected_types, actual_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (expected, actual)
    )
    return {
        f"{column} is {actual_types.get(column, 'absent')} instead of {expected_types.get(column, 'absent')}"
        for column in expected_types.keys() | actual_types.keys()
        if expected_types.get(column) != actual_types.get(column)
    }
