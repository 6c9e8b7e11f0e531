"""Entry points for scheduled jobs. Each takes its input and output locations as arguments.

An input table is a Parquet path, or a catalog table name if it has no slash. Omitted dates and
times default to the current UTC time. ``python -m tillhouse job --help`` lists these functions.
"""

from collections.abc import Mapping
from datetime import date, datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.dates import landing_day_columns
from tillhouse.jobs import (
    conversion,
    crawling,
    incremental,
    modelling,
    parquet_crawl,
    sales,
)
from tillhouse.jobs.nightly import run_nightly_flow
from tillhouse.jobs.reporting import run_report
from tillhouse.jobs.schema_crawl import crawl_schemas
from tillhouse.jobs.segment_dashboard import refresh_dashboard, refresh_from_raw_sales
from tillhouse.lake import Lake
from tillhouse.operators.reports import REPORTS
from tillhouse.schemas import LANDING_DAY_COLUMNS, TABLE_SCHEMAS
from tillhouse.sinks import compaction, deliveries
from tillhouse.sources.clicks import from_kafka
from tillhouse.sources.landing import read_landing_folder
from tillhouse.sources.tables import read_source, stream_parquet
from tillhouse.streaming.clicks import count_checkouts_per_user
from tillhouse.streaming.sales import load_feed_files

_Choice = TypeVar("_Choice")


def land(
    spark: SparkSession,
    table: str,
    raw_zone: str,
    source: str,
    delivery_id: str,
    file_format: str = "json",
    landing_day: date | None = None,
) -> DataFrame:
    """Write a table to the raw zone as one delivery, and return the zone's ingest metrics.

    Rows are partitioned by their year, month and day columns, or by ``landing_day`` if any of
    those columns is missing.
    """
    df = read_source(spark, table)
    if not set(LANDING_DAY_COLUMNS) <= set(df.columns):
        df = df.withColumns(landing_day_columns(F.lit(landing_day or _now().date())))
    deliveries.land(df, deliveries.Delivery(raw_zone, source, file_format, delivery_id))
    return deliveries.records_ingested(spark, raw_zone)


def convert(spark: SparkSession, raw_zone: str, source: str, output: str) -> DataFrame:
    """Convert one source's landed CSV or JSON files to Parquet, and report the space saved."""
    storage.require_disjoint_paths(spark, f"{raw_zone}/{source}", output)
    spec = _choose(source, conversion.CONVERSIONS)
    return conversion.convert_and_measure(
        read_landing_folder(spark, raw_zone), {spec: output}
    )


def crawl(spark: SparkSession, raw_zone: str, lake: Lake) -> DataFrame:
    """Register a table per landed source, discover new partitions and log schema drift."""
    files_df = read_landing_folder(spark, raw_zone)
    crawling.crawl_partitions(files_df, lake.state("partitions"))
    crawling.report_schema_drift(files_df, lake.results("schema_drift"))
    return crawl_schemas(files_df, lake)


def crawl_partitions(spark: SparkSession, raw_zone: str, lake: Lake) -> DataFrame:
    """Discover and record new daily partitions, without listing files in known partitions."""
    return crawling.crawl_new_folders(spark, raw_zone, lake.state("partitions"))


def crawl_parquet(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Register a Parquet directory as a table, or add its new partitions, and return its schema."""
    if parquet_crawl.crawl_parquet(spark, location, table_name) is None:
        raise FileNotFoundError(f"no Parquet files under {location}")
    return spark.sql("DESCRIBE TABLE IDENTIFIER(:name)", {"name": table_name})


def nightly(spark: SparkSession, raw_zone: str, products: str, lake: Lake) -> DataFrame:
    """Process the landed sales files through the raw, processed and curated zones."""
    files_df = read_landing_folder(spark, raw_zone)
    return run_nightly_flow(files_df, read_source(spark, products), lake)


def repair(spark: SparkSession, location: str) -> DataFrame:
    """Rewrite Parquet files in place with timestamps and other non-portable types as strings."""
    return conversion.repair_table(spark, location)


def compact(
    spark: SparkSession,
    table: str,
    output: str,
    partition_by: tuple[str, ...] = ("region",),
) -> DataFrame:
    """Write a compacted, partitioned copy of a table, and return file statistics per partition."""
    compacted = compaction.compact(
        _read_input(spark, table, output), output, partition_by
    )
    return compaction.get_partition_file_stats(compacted, partition_by)


def basic_sales(
    spark: SparkSession,
    raw_sales: str,
    output: str,
    run_date: date | None = None,
    landing_day: date | None = None,
) -> DataFrame:
    """Run the basic sales job on all raw sales, or reprocess a single landing day."""
    run_date = run_date or _now().date()
    if landing_day is None:
        return sales.run_basic_job(spark, raw_sales, output, run_date)
    return sales.reprocess_day(spark, raw_sales, output, landing_day, run_date)


def enrich_sales(
    spark: SparkSession,
    raw_sales: str,
    output: str,
    run_time: datetime | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Publish the transactions table and its daily summary, and return the run's counts."""
    return sales.run_main_job(
        spark, raw_sales, output, run_time or _now(), table_name
    ).report


def merge_sales(
    spark: SparkSession, raw_folder: str, output: str, before: date | None = None
) -> DataFrame:
    """Merge the raw sales that have landed since the last run into the clean table."""
    storage.require_disjoint_paths(spark, raw_folder, output)
    return incremental.merge_new_sales(spark, raw_folder, output, before)


def merge_customers(spark: SparkSession, feed: str, dimension: str) -> DataFrame:
    """Upsert the customer feed into the customer dimension table."""
    return incremental.upsert_customer_feed(
        _read_input(spark, feed, dimension), dimension
    )


def report(
    spark: SparkSession, name: str, transactions: str, landing_day: date | None = None
) -> DataFrame:
    """Run one of the standard reports on the published transactions."""
    return run_report(spark, _choose(name, REPORTS), transactions, landing_day)


def sql(spark: SparkSession, statement: str, tables: tuple[str, ...] = ()) -> DataFrame:
    """Run Spark SQL against the catalog and any temporary views given as NAME=LOCATION."""
    for table_spec in tables:
        name, _, location = table_spec.partition("=")
        if not location:
            raise ValueError(f"{table_spec!r} is not of the form NAME=LOCATION")
        read_source(spark, location).createOrReplaceTempView(name)
    return spark.sql(statement)


def segment(
    spark: SparkSession,
    transactions: str,
    output: str,
    as_of: date | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Cluster customers into segments based on their transactions, and return segment profiles."""
    df = _read_input(spark, transactions, output)
    return modelling.segment_customers(
        df, output, as_of or _now().date(), table_name
    ).profile


def segment_dashboard(
    spark: SparkSession, transactions: str, segments: str, lake: Lake
) -> DataFrame:
    """Join published transactions and segments, and return revenue down to customer level."""
    return refresh_dashboard(spark, transactions, segments, lake)


def refresh_segments(
    spark: SparkSession, raw_sales: str, lake: Lake, run_time: datetime | None = None
) -> DataFrame:
    """Run ``enrich_sales``, ``segment`` and ``segment_dashboard`` in order, within one lake."""
    return refresh_from_raw_sales(spark, raw_sales, lake, run_time or _now())


def train_value(
    spark: SparkSession,
    segments: str,
    model: str,
    output: str,
    partitions: int | None = None,
) -> DataFrame:
    """Train and save the lifetime-value model on published segments; write predictions as CSV.

    ``partitions`` is the number of training tasks. It affects the model and is saved with it.
    """
    storage.require_disjoint_paths(spark, model, output)
    storage.require_disjoint_paths(spark, segments, model)
    customers_df = _read_input(spark, segments, output)
    return modelling.predict_customer_value(customers_df, model, output, partitions)


def score_value(
    spark: SparkSession,
    segments: str,
    model: str,
    output: str,
    population: str | None = None,
) -> DataFrame:
    """Score published segments with a saved lifetime-value model, without retraining.

    Engagement is relative to the ``population`` table, or to the training customers by default.
    """
    storage.require_disjoint_paths(spark, model, output)
    population_df = (
        None if population is None else _read_input(spark, population, output)
    )
    customers_df = _read_input(spark, segments, output)
    return modelling.score_customers(
        customers_df, model, output, population=population_df
    )


def stream_feed(
    spark: SparkSession,
    raw_zone: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Ingest each new JSON sales feed file once; run until stopped if ``interval`` is set."""
    files_df = read_landing_folder(spark, raw_zone, streaming=True)
    load_feed_files(files_df, output, checkpoint, interval).awaitTermination()


def stream_checkouts(
    spark: SparkSession,
    clicks: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    kafka_servers: str | None = None,
) -> None:
    """Count checkouts per user in ten-second windows; run until stopped if ``interval`` is set.

    ``clicks`` is a directory of Parquet click records, or a Kafka topic if ``kafka_servers`` is
    set. Reading a topic requires Spark's Kafka connector on the classpath.
    """
    if kafka_servers is None:
        clicks_df = stream_parquet(spark, clicks, TABLE_SCHEMAS["click_records"])
    else:
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", kafka_servers
        )
        clicks_df = from_kafka(reader.option("subscribe", clicks).load())
    count_checkouts_per_user(clicks_df, output, checkpoint, interval).awaitTermination()


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _choose(name: str, choices: Mapping[str, _Choice]) -> _Choice:
    if name not in choices:
        raise ValueError(f"{name!r} is not one of {', '.join(choices)}")
    return choices[name]


def _read_input(spark: SparkSession, table: str, output: str) -> DataFrame:
    storage.require_disjoint_paths(spark, table, output)
    return read_source(spark, table)
