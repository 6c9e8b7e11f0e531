"""Plans that clean, store and maintain the sales tables."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.jobs import sales as sales_jobs
from tillhouse.jobs.conversion import repair_table
from tillhouse.jobs.incremental import merge_new_sales
from tillhouse.lake import Lake
from tillhouse.operators import enrichment, profiling, quality, sales_audit, summaries
from tillhouse.operators.partitioning import can_write_without_shuffle
from tillhouse.plans import inputs
from tillhouse.plans.inputs import RUN_TIME, TODAY
from tillhouse.schemas import LANDING_DAY_COLUMNS
from tillhouse.sinks import compaction, repair
from tillhouse.sinks.tables import publish_table, write_table
from tillhouse.sources.catalog import register_table
from tillhouse.sources.tables import read_parquet


def sales_basic_etl(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, run_date: date = TODAY
) -> DataFrame:
    """Run the original ETL job: validate, add metadata and derived columns, and partition by day.

    Each valid sale gets a low, medium or high revenue category and an average unit price.
    Duplicates are retained; use ``sales_enrich_etl`` to deduplicate.
    """
    output_path = (lake or Lake.scratch(spark)).processed("basic_sales")
    source_path = inputs.location(data_dir, "raw_sales")
    return sales_jobs.run_basic_job(spark, source_path, output_path, run_date)


def sales_day_reprocess(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    landing_day: date = date(2025, 11, 16),
    run_date: date = TODAY,
) -> DataFrame:
    """Run the basic job, reprocess one landing day a day later, and summarize each partition.

    Returns the record count, revenue and processing date per landing day. The processing date
    shows that only the target partition was overwritten.
    """
    output_path = (lake or Lake.scratch(spark)).processed("basic_sales")
    source_path = inputs.location(data_dir, "raw_sales")
    sales_jobs.run_basic_job(spark, source_path, output_path, run_date)
    sales = sales_jobs.reprocess_day(
        spark, source_path, output_path, landing_day, run_date + timedelta(1)
    )
    return (
        sales.withColumnsRenamed(
            dict(zip(enrichment.PROCESSING_DAY_COLUMNS, LANDING_DAY_COLUMNS))
        )
        .groupBy(*LANDING_DAY_COLUMNS, "processed_date")
        .agg(F.count("*").alias("record_count"), money.total().alias("total_revenue"))
    )


def sales_enrich_etl(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the main ETL job and return the validated, deduplicated and enriched transactions.

    This table is the source for all reports, dashboards and models. Enrichment adds the weekday,
    month, revenue category, order size, list total and discount. The daily summary and run report
    are written alongside the table.
    """
    output_path = (lake or Lake.scratch(spark)).processed("sales")
    source_path = inputs.location(data_dir, "raw_sales")
    return sales_jobs.run_main_job(
        spark, source_path, output_path, run_time
    ).transactions


def sales_daily_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, run_date: date = TODAY
) -> DataFrame:
    """Publish only the summary of clean sales by landing day and region.

    It covers revenue, units, distinct customers and products, weekend sales and the main payment
    methods, so daily monitoring does not have to scan the transactions.
    """
    output_path = (lake or Lake.scratch(spark)).processed("sales/daily_summary")
    summary = summaries.daily_summary(inputs.clean_sales(spark, data_dir), run_date)
    return publish_table(summary, output_path, LANDING_DAY_COLUMNS)


def sales_etl_run_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the main job's data quality metrics and record counts without publishing its tables.

    Returns one row that counts every input record as rejected, duplicate or output. The saved
    report also includes the start and end times.
    """
    output_path = (lake or Lake.scratch(spark)).results("sales_run_report")
    started_at = datetime.now(timezone.utc)
    metrics = quality.compute_quality_metrics(
        inputs.table(spark, data_dir, "raw_sales")
    )
    summary = summaries.daily_summary(inputs.clean_sales(spark, data_dir), TODAY)
    return sales_jobs.record_run(metrics, summary, started_at, output_path).drop(
        "started_at", "ended_at"
    )


def sales_incremental_etl(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    stops: tuple[date, ...] = (date(2025, 11, 1), date(2025, 11, 30)),
) -> DataFrame:
    """Load the clean sales table incrementally, reading only new data in each run.

    Each date in ``stops`` is an exclusive landing-day cutoff, and a final run loads the rest. The
    result matches a full load regardless of the batch boundaries.
    """
    output_path = (lake or Lake.scratch(spark)).processed("clean_sales")
    source_path = inputs.location(data_dir, "raw_sales")
    for cutoff in stops:
        merge_new_sales(spark, source_path, output_path, before=cutoff)
    return merge_new_sales(spark, source_path, output_path)


def sales_wide_fact(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish a denormalized table of clean sales with customer and product attributes.

    This avoids joins downstream. Sales with an unmatched customer or product are retained, with
    ``customer_found`` or ``product_found`` set to false.
    """
    wide_sales = enrichment.join_dimensions(
        inputs.clean_sales(spark, data_dir),
        inputs.table(spark, data_dir, "customer_profiles"),
        inputs.table(spark, data_dir, "product_catalog"),
        keys_like=inputs.table(spark, data_dir, "raw_sales"),
    )
    return publish_table(
        wide_sales,
        (lake or Lake.scratch(spark)).processed("wide_sales"),
        LANDING_DAY_COLUMNS,
    )


def curated_sales_by_region(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish revenue, order count and customer count per region, ranked by descending revenue.

    Customers are counted in every region they purchased in, so only revenue and orders are additive.
    """
    output_path = (lake or Lake.scratch(spark)).curated("sales_by_region")
    region_summary = summaries.sales_by_region(
        inputs.clean_sales(spark, data_dir, through="region")
    )
    return publish_table(region_summary, output_path).orderBy("revenue_rank")


def sales_reject_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine raw sales that fail validation, along with their rejection reasons.

    ``failed_columns`` lists every missing ID and every measure that is not positive. Together, the
    rejected and accepted rows equal the input exactly.
    """
    output_path = (lake or Lake.scratch(spark)).quarantine("sales")
    return sales_jobs.quarantine_rejects(
        inputs.table(spark, data_dir, "raw_sales"), output_path
    )


def sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and null count of each raw sales column.

    Only nulls count as missing; empty strings and invalid dates do not.
    """
    return profiling.null_profile(inputs.table(spark, data_dir, "raw_sales"))


def sales_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion delay of each region's sales, in days.

    The percentiles show how late data arrives, which determines the lookback window for refreshes.
    """
    return sales_audit.arrival_delays(inputs.kept_sales(spark, data_dir))


def sales_repeat_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by deduplication by cause: copies, corrections or reused IDs.

    Dropping copies is harmless, but each row dropped because of a reused ID is a real sale lost.
    """
    raw_sales = inputs.table(spark, data_dir, "raw_sales")
    return sales_audit.count_duplicates_by_cause(quality.filter_valid_sales(raw_sales))


def sales_unknown_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer and product IDs in clean sales that are missing from the dimension tables.

    The order count and revenue per ID show which missing dimension records matter most.
    """
    return sales_audit.find_unmatched_ids(
        inputs.read_clean_sale_amounts(spark, data_dir),
        inputs.table(spark, data_dir, "customer_profiles"),
        inputs.table(spark, data_dir, "product_catalog"),
    )


def sales_schema_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Union current and legacy sales into one table, merging their schemas.

    Columns are matched by name and no rows are dropped. Legacy timestamps become date strings, and
    ``till_no`` is null for current sales.
    """
    return sales_jobs.merge_schema_versions(
        inputs.table(spark, data_dir, "raw_sales"),
        inputs.table(spark, data_dir, "legacy_sales"),
        (lake or Lake.scratch(spark)).raw("all_sales"),
    )


def parquet_timestamp_repair(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load legacy sales into the lake and rewrite the files for cross-engine compatibility.

    Engines differ in their handling of timestamp precision and narrow types, so timestamps are
    converted to date strings and other non-portable types are cast to strings.
    """
    table_path = (lake or Lake.scratch(spark)).raw("legacy_sales")
    legacy_sales = inputs.table(spark, data_dir, "legacy_sales")
    write_table(
        legacy_sales,
        table_path,
        LANDING_DAY_COLUMNS,
        is_grouped=can_write_without_shuffle(legacy_sales, LANDING_DAY_COLUMNS),
    )
    repair_table(spark, table_path)
    return read_parquet(
        spark,
        table_path,
        repair.get_repaired_schema(legacy_sales.schema, LANDING_DAY_COLUMNS),
    )


def external_table_query(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    month: date = date(2025, 11, 1),
) -> DataFrame:
    """Register a narrow external table over sales and query one month with partition pruning.

    ``month`` is any date in the target month. Returns valid sales that landed in that month and are
    not dated before it. The table is external, so dropping it does not delete the data files.
    """
    lake = lake or Lake.scratch(spark)
    table_path = lake.processed("kept_sales")
    table_name = lake.table(spark, "kept_sales")
    valid_sales = inputs.kept_sales(spark, data_dir)
    sales = valid_sales.withColumn("date", F.col("transaction_date")).drop(
        "transaction_date"
    )
    write_table(
        sales,
        table_path,
        LANDING_DAY_COLUMNS,
        is_grouped=can_write_without_shuffle(sales, LANDING_DAY_COLUMNS),
    )

    projection = sales.select(
        "transaction_id", "date", "customer_id", "total_amount", *LANDING_DAY_COLUMNS
    )
    register_table(
        spark, table_name, table_path, projection.schema, LANDING_DAY_COLUMNS
    )
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:name) WHERE year = :year AND month = :month AND date >= :start",
        {
            "name": table_name,
            "year": month.year,
            "month": month.month,
            "start": month.replace(day=1),
        },
    )


def sales_compact_by_region(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    partition_by: tuple[str, ...] = ("region",),
) -> DataFrame:
    """Compact the raw sales files and return file statistics for each partition.

    Too many small files slow down reads. All rows are retained, including invalid ones; null and
    empty regions share a partition.
    """
    output_path = (lake or Lake.scratch(spark)).raw("compacted_sales")
    compacted_sales = compaction.compact(
        inputs.table(spark, data_dir, "raw_sales"), output_path, partition_by
    )
    return compaction.get_partition_file_stats(
        compacted_sales, partition_by, amount_sum=money.total()
    )
