"""Plans for the landing zone: ingest, convert, crawl and audit source files."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import landing_day_columns, landing_folder, strict_date
from tillhouse.jobs import conversion, crawling
from tillhouse.jobs.nightly import run_nightly_flow
from tillhouse.jobs.schema_crawl import crawl_schemas
from tillhouse.lake import Lake
from tillhouse.operators import landing_audit
from tillhouse.plans import inputs
from tillhouse.plans.inputs import TODAY, read_landed_files
from tillhouse.schemas import LANDING_DAY_COLUMNS
from tillhouse.sinks.deliveries import (
    Delivery,
    repartition_for_landing,
    land,
    read_landed,
)


def sales_landing_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, run_date: date = TODAY
) -> DataFrame:
    """Write all raw sales to the landing zone as JSON and CSV, then read them back for auditing.

    No cleaning is applied, because the raw zone stores data as received. The audit has one row per
    format and partition, with its record count and total amount. The run date is the delivery ID,
    so reruns for the same date are idempotent.
    """
    lake = lake or Lake.scratch(spark)
    sales = inputs.table(spark, data_dir, "raw_sales")
    json_delivery, csv_delivery = (
        Delivery(lake.landing(), "sales", file_format, run_date.isoformat())
        for file_format in ("json", "csv")
    )
    sales_by_day = repartition_for_landing(sales, [json_delivery, csv_delivery])

    def land_and_audit(delivery: Delivery) -> DataFrame:
        land(sales_by_day, delivery, is_grouped=True)
        source = F.lit(delivery.source)
        return (
            read_landed(spark, delivery, sales.schema)
            .groupBy(*LANDING_DAY_COLUMNS)
            .agg(
                F.lit(delivery.file_format).alias("file_format"),
                landing_folder(source).alias("folder"),
                source.alias("source"),
                F.count("*").alias("record_count"),
                money.total().alias("amount_sum"),
            )
            .drop(*LANDING_DAY_COLUMNS)
        )

    return land_and_audit(json_delivery).union(land_and_audit(csv_delivery))


def customer_feed_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, run_date: date = TODAY
) -> DataFrame:
    """Write the customer feed to the landing zone as JSON and read it back.

    Rows are partitioned by creation date, falling back to the run date, and returned unchanged
    with their ``folder``. Nulls and empty strings stay distinct, which downstream merges rely on.
    """
    lake = lake or Lake.scratch(spark)
    feed = inputs.table(spark, data_dir, "customer_feed")
    created_date = strict_date(F.substring("created_at", 1, len("yyyy-MM-dd")))
    dated_feed = feed.withColumns(
        landing_day_columns(F.coalesce(created_date, F.lit(run_date)))
    )
    delivery = Delivery(lake.landing(), "customers", "json", run_date.isoformat())
    land(dated_feed, delivery)
    folder = landing_folder(F.lit(delivery.source)).alias("folder")
    return read_landed(spark, delivery, dated_feed.schema).select(*feed.columns, folder)


def convert_sales_csv(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Convert landed sales CSV files with varying column layouts to one typed table.

    Columns are resolved by header name. Each well-formed line produces a row with its file's
    landing day. Values that cannot be parsed as the column's type become null.
    """
    lake = lake or Lake.scratch(spark)
    return conversion.SALES_CSV.run(
        read_landed_files(spark, data_dir), lake.raw("sales")
    )


def convert_customers_json(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Convert landed customer JSON arrays in the profile or feed schema to one typed table.

    Each object produces a row, with nulls for fields specific to the other schema. Files that are
    not a single complete array of objects are skipped.
    """
    lake = lake or Lake.scratch(spark)
    return conversion.CUSTOMERS_JSON.run(
        read_landed_files(spark, data_dir), lake.raw("customers")
    )


def convert_products_json(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Convert landed product JSON arrays to a typed table.

    Each object produces a row. A price or stock flag of the wrong JSON type becomes null without
    affecting other fields.
    """
    lake = lake or Lake.scratch(spark)
    return conversion.PRODUCTS_JSON.run(
        read_landed_files(spark, data_dir), lake.raw("products")
    )


def conversion_size_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the three conversions and report how much space Parquet saves for each source.

    Sizes are measured from the written files. For very small datasets, Parquet metadata overhead
    can make ``reduction_pct`` negative.
    """
    lake = lake or Lake.scratch(spark)
    conversions = (
        conversion.SALES_CSV,
        conversion.CUSTOMERS_JSON,
        conversion.PRODUCTS_JSON,
    )
    output_paths = {job: lake.raw(job.source) for job in conversions}
    return conversion.convert_and_measure(
        read_landed_files(spark, data_dir), output_paths
    )


def sales_feed_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the landed JSON sales feed into a catalog table partitioned by landing day.

    Every record keeps its source file's ``object_key`` for lineage, so suspect rows can be traced
    to their delivery. Resent files are loaded again; cleaning happens downstream.
    """
    lake = lake or Lake.scratch(spark)
    table_name = "sales_feed"
    files = read_landed_files(spark, data_dir)
    return conversion.ingest_sales_feed(
        files, lake.raw(table_name), lake.table(spark, table_name)
    )


def landing_to_curated_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the nightly pipeline from landed sales files to revenue by region and category.

    CSV and JSON sales are parsed, cleaned and aggregated, and each zone's table is registered in
    the catalog. Malformed input is quarantined without failing the pipeline.
    """
    products = inputs.table(spark, data_dir, "product_catalog")
    return run_nightly_flow(
        read_landed_files(spark, data_dir), products, lake or Lake.scratch(spark)
    )


def catalog_schema_crawl(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Infer each source's schema and register a catalog table for it.

    This makes a new source queryable without a declared schema. Returns one row per source and
    column, with the narrowest type that fits all its values and the count of populated values.
    """
    return crawl_schemas(
        read_landed_files(spark, data_dir), lake or Lake.scratch(spark)
    )


def catalog_partition_crawl(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    first_crawl_at: datetime = datetime(2025, 11, 18, 3, tzinfo=timezone.utc),
) -> DataFrame:
    """Discover partitions as of ``first_crawl_at``, then run an incremental crawl.

    Returns one row per source and landing day, with the crawl that discovered the partition and
    its CSV and JSON file count at that time. Later crawls do not update existing partitions.
    """
    state_path = (lake or Lake.scratch(spark)).state("partitions")
    files = read_landed_files(spark, data_dir)
    crawling.crawl_partitions(
        files.filter(F.col("ingestion_time") < first_crawl_at), state_path
    )
    return crawling.crawl_partitions(files, state_path)


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested files and records by source and status.

    A rise in failed files or a stale ``last_ingestion_time`` indicates a broken source.
    """
    return landing_audit.ingest_metrics(read_landed_files(spark, data_dir))


def landing_malformed_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine landed files and lines that cannot be parsed.

    The conversions skip these silently. Each quarantined record includes its file, line number,
    raw text and rejection reason, so that it can be corrected and resent.
    """
    lake = lake or Lake.scratch(spark)
    return crawling.quarantine_corrupt_records(
        read_landed_files(spark, data_dir), lake.quarantine("landing")
    )


def schema_drift_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report added and missing fields in landed files relative to their declared schemas.

    Conversions drop unknown fields and fill missing ones with null, so upstream schema changes
    would otherwise go unnoticed. Each row has the number of affected files and when the drift was
    first and last seen.
    """
    lake = lake or Lake.scratch(spark)
    return crawling.report_schema_drift(
        read_landed_files(spark, data_dir), lake.results("schema_drift")
    )


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its size and the total size of its source.

    Sizes are in UTF-8 bytes. Folder markers and unreadable files are included because they also
    consume storage.
    """
    return landing_audit.file_inventory(read_landed_files(spark, data_dir))


def partition_calendar_gaps(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = 365
) -> DataFrame:
    """List each source's expected daily partitions and flag those with no files.

    A missed delivery cannot be detected from the data alone, so files are compared against a
    calendar covering the ``days`` days before ``today`` (one year by default).
    """
    files = read_landed_files(spark, data_dir)
    return landing_audit.delivery_calendar(
        files, today - timedelta(days), today - timedelta(1)
    )
