"""Nightly pipeline from sales files in the landing zone to the curated summary."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillhouse import storage
from tillhouse.jobs.conversion import SALES_CSV, SALES_FEED
from tillhouse.jobs.incremental import merge_new_sales
from tillhouse.jobs.loads import LoadBatch, get_next_load
from tillhouse.jobs.progress import report
from tillhouse.jobs.subtotals import refresh_subtotals
from tillhouse.lake import Lake
from tillhouse.operators.landing_audit import find_format_errors
from tillhouse.operators.summaries import roll_up_to_category, sales_by_product
from tillhouse.schemas import LANDING_DAY_COLUMNS, RAW_SALES_SCHEMA, extend_schema
from tillhouse.sinks.tables import publish_table, stage_table
from tillhouse.sources import landing
from tillhouse.sources.catalog import register_table

LANDED_SALES_SCHEMA = extend_schema(RAW_SALES_SCHEMA, date=DateType())


def run_nightly_flow(files: DataFrame, products: DataFrame, lake: Lake) -> DataFrame:
    """Refresh the raw, processed and curated sales tables, and return the curated table.

    Only unprocessed files are parsed, once each. Valid records are appended to the raw table,
    corrupt records are quarantined, and new rows are merged into the clean table. The summary is
    rolled up from subtotals per day and product, recomputed only for changed days, so a product
    can change category without rescanning historical sales. All three tables are registered in
    the catalog. The pipeline is safe to rerun if interrupted.
    """
    spark = files.sparkSession
    raw_path = lake.raw("landed_sales")
    processed_path = lake.processed("clean_landed_sales")
    storage.make_dirs(spark, raw_path)
    if load := get_next_load(files, lake.state("nightly_files")):
        _ingest_load(load, raw_path, lake.quarantine("nightly"))
    register_table(
        spark,
        lake.table(spark, "landed_sales"),
        raw_path,
        LANDED_SALES_SCHEMA,
        LANDING_DAY_COLUMNS,
    )

    cleaned = merge_new_sales(
        spark, raw_path, processed_path, schema=LANDED_SALES_SCHEMA
    )
    if storage.exists(spark, processed_path):
        table_name = lake.table(spark, "clean_landed_sales")
        register_table(
            spark, table_name, processed_path, cleaned.schema, LANDING_DAY_COLUMNS
        )

    aggregate_sales = partial(sales_by_product, by=[*LANDING_DAY_COLUMNS, "region"])
    subtotals = refresh_subtotals(
        cleaned, processed_path, lake.state("nightly_subtotals"), aggregate_sales
    )
    table_name = "sales_by_region_and_category"
    summary = roll_up_to_category(subtotals, products, by=["region"])
    summary = summary.withColumnRenamed("revenue", "total_revenue")
    return publish_table(
        summary, lake.curated(table_name), name=lake.table(spark, table_name)
    )


def _ingest_load(load: LoadBatch, raw_path: str, quarantine_path: str) -> None:
    is_sales = F.col("body").isNotNull() & (
        landing.is_source_file(SALES_CSV.source, SALES_CSV.ending)
        | landing.is_source_file(SALES_FEED.source, SALES_FEED.ending)
    )
    sales_files = load.files.filter(is_sales)
    schema = SALES_CSV.schema
    parsed_csv = landing.parse_csv_with_errors(sales_files, SALES_CSV.source, schema)
    parsed_feed = landing.parse_json_with_errors(sales_files, SALES_FEED.source, schema)
    parsed = stage_table(parsed_csv.unionByName(parsed_feed))
    load.append(
        parsed.filter("fault IS NULL").select(*LANDED_SALES_SCHEMA.names),
        raw_path,
        *LANDING_DAY_COLUMNS,
    )

    sales_errors = parsed.filter("fault IS NOT NULL").select("object_key", "fault.*")
    errors = stage_table(
        sales_errors.unionByName(find_format_errors(load.files.filter(~is_sales)))
    )
    load.append(errors, quarantine_path)
    error_counts = dict(errors.groupBy("reason").count().collect())
    report(
        errors.sparkSession, quarantine_path, load_no=load.number, faults=error_counts
    )
    load.finish()
