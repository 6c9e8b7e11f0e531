"""Crawl the landing zone for partitions, and monitor it for schema drift and corrupt records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tillhouse import storage
from tillhouse.jobs.progress import preview_rows, read_report, report
from tillhouse.operators import landing_audit
from tillhouse.schemas import (
    LANDING_DAY_COLUMNS,
    LANDING_SOURCE_SCHEMAS,
    TEXT,
    build_schema,
)
from tillhouse.sinks.tables import publish_table, write_table
from tillhouse.sources import landing
from tillhouse.sources.tables import read_parquet, read_parquet_or_empty

PARTITION_LIST_SCHEMA = build_schema(
    source=TEXT,
    year=IntegerType(),
    month=IntegerType(),
    day=IntegerType(),
    crawl_no=IntegerType(),
    file_count=LongType(),
)


def crawl_new_folders(
    spark: SparkSession, root: str, partition_list_path: str
) -> DataFrame:
    """Run ``crawl_partitions`` on a landing directory, listing files only in new partitions."""
    existing = read_parquet_or_empty(spark, partition_list_path, PARTITION_LIST_SCHEMA)
    known_keys = set(existing.select("source", *LANDING_DAY_COLUMNS).collect())
    discovered = landing.list_landing_partitions(spark, root)
    new_folders = [
        folder for folder, key in discovered.items() if key not in known_keys
    ]
    files = landing.read_landing_folder(spark, root, folders=new_folders)
    return crawl_partitions(files, partition_list_path)


def crawl_partitions(files: DataFrame, partition_list_path: str) -> DataFrame:
    """Append newly discovered partitions to the stored partition list and return the full list.

    The list is append-only and known partitions are skipped, so existing entries never change and
    an interrupted crawl is retried with the same crawl number. A crawl that finds no new
    partitions still increments the number. File contents are never read.
    """
    spark = files.sparkSession
    keys = ["source", *LANDING_DAY_COLUMNS]
    existing = read_parquet_or_empty(spark, partition_list_path, PARTITION_LIST_SCHEMA)
    crawl_no = (read_report(spark, partition_list_path) or {}).get("crawl_no", 0) + 1
    new_partitions = storage.checkpoint(
        landing.filter_dated_files(files)
        .filter(landing.has_suffix(landing.CSV) | landing.has_suffix(landing.JSON))
        .groupBy(*keys)
        .agg(F.lit(crawl_no).alias("crawl_no"), F.count("*").alias("file_count"))
        .join(existing, keys, "left_anti")
    )
    new_partition_count = new_partitions.count()
    if new_partition_count:
        write_table(new_partitions, partition_list_path, mode="append")
    report(
        spark,
        partition_list_path,
        crawl_no=crawl_no,
        new_partitions=new_partition_count,
    )
    return read_parquet(spark, partition_list_path, PARTITION_LIST_SCHEMA)


def report_schema_drift(files: DataFrame, location: str) -> DataFrame:
    """Write and log schema drift in landing files, leaving the declared schemas unchanged."""
    drift = publish_table(
        landing_audit.schema_drift(files, LANDING_SOURCE_SCHEMAS), location
    )
    most_common = preview_rows(
        drift.orderBy(F.desc("file_count"), "source", "field_name")
    )
    report(files.sparkSession, location, most_common_drift=most_common)
    return drift


def quarantine_corrupt_records(files: DataFrame, location: str) -> DataFrame:
    """Overwrite the quarantine table with the landing files and lines that cannot be parsed."""
    errors = publish_table(
        landing_audit.find_format_errors(files).hint("rebalance"), location
    )
    report(
        files.sparkSession,
        location,
        faults=dict(errors.groupBy("reason").count().collect()),
    )
    return errors
