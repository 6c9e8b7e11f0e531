"""ETL jobs that load sales from the raw zone into the processed zone."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.dates import landed_on
from tillhouse.jobs.progress import preview_rows, report
from tillhouse.operators import quality
from tillhouse.operators.cleaning import clean_sales
from tillhouse.operators.enrichment import PROCESSING_DAY_COLUMNS, enrich, enrich_basic
from tillhouse.operators.joins import bucket_count
from tillhouse.operators.partitioning import (
    group_by_folder,
    can_write_without_shuffle,
    is_partitioned_by,
)
from tillhouse.operators.summaries import daily_summary
from tillhouse.schemas import LANDING_DAY_COLUMNS, RAW_SALES_SCHEMA
from tillhouse.session import bind_to_session, clone_small_task_session
from tillhouse.sinks.tables import publish_bucketed_table, publish_table, write_table
from tillhouse.sources.catalog import BucketSpec
from tillhouse.sources.tables import conform_to_schema, read_conformed, read_parquet

log = logging.getLogger(__name__)

_PREVIEW_COLUMNS = ("transaction_id", "customer_id", "total_amount", "revenue_category")


@dataclass(frozen=True)
class MainJobResult:
    """The main job's published tables, single-row run report and optional bucket spec."""

    transactions: DataFrame
    daily_summary: DataFrame
    report: DataFrame
    buckets: BucketSpec | None = None


def read_raw_sales(spark: SparkSession, source: str) -> DataFrame:
    """Read raw sales by table name or path, tolerating schema differences between files."""
    return read_conformed(spark, source, RAW_SALES_SCHEMA)


def run_basic_job(
    spark: SparkSession, source: str, output_path: str, run_date: date
) -> DataFrame:
    """Apply basic validation, add metadata and derived metrics, and overwrite ``output_path``.

    Input partitioned by landing day, as in the raw zone, is processed without a shuffle.
    The run report contains the input and output record counts and a five-row preview.
    """
    storage.require_disjoint_paths(spark, source, output_path)
    raw_df = read_raw_sales(spark, source)
    enriched_df = enrich_basic(quality.kept_sales(raw_df), run_date)
    is_grouped = is_partitioned_by(
        raw_df, LANDING_DAY_COLUMNS
    ) or can_write_without_shuffle(raw_df, LANDING_DAY_COLUMNS)
    output_df = publish_table(
        enriched_df, output_path, PROCESSING_DAY_COLUMNS, is_grouped=is_grouped
    )
    preview = preview_rows(output_df.select(*_PREVIEW_COLUMNS), 5)
    report(
        spark,
        output_path,
        records_read=raw_df.count(),
        records_kept=output_df.count(),
        preview=preview,
    )
    return output_df


def reprocess_day(
    spark: SparkSession,
    source: str,
    output_path: str,
    landing_day: date,
    run_date: date,
) -> DataFrame:
    """Rerun the basic job for one landing day, overwrite only that day, and return the table."""
    storage.require_disjoint_paths(spark, source, output_path)
    raw_df = read_raw_sales(spark, source).filter(landed_on(landing_day))
    enriched_df = enrich_basic(quality.kept_sales(raw_df), run_date)
    write_table(enriched_df, output_path, PROCESSING_DAY_COLUMNS, "replace_partitions")
    return read_parquet(spark, output_path, enriched_df.schema)


def run_main_job(
    spark: SparkSession,
    source: str,
    output_path: str,
    run_time: datetime,
    table_name: str | None = None,
    bucket_by: str | None = None,
) -> MainJobResult:
    """Validate, deduplicate and enrich raw sales.

    Overwrites ``transactions``, ``daily_summary`` and ``run_report`` under ``output_path``. The
    summary is built from the written transactions, so deduplication runs only once. If
    ``table_name`` is set, the transactions are registered in the catalog. If ``bucket_by`` is set,
    each daily partition is bucketed by that column so later joins on it can avoid a shuffle.
    """
    location = f"{output_path}/transactions"
    storage.require_disjoint_paths(spark, source, location)
    started_at = datetime.now(timezone.utc)
    raw_df = bind_to_session(
        read_raw_sales(clone_small_task_session(spark), source), spark
    )
    metrics_df = storage.checkpoint(quality.compute_quality_metrics(raw_df))
    log.info("quality before cleaning: %s", metrics_df.first().asDict())

    clean_df = clean_sales(raw_df)
    # Enrichment doubles the row width, so apply it after the last shuffle and sort.
    partitioned_df = group_by_folder(
        clean_df, LANDING_DAY_COLUMNS
    ).sortWithinPartitions(*LANDING_DAY_COLUMNS)
    enriched_df = enrich(partitioned_df, run_time)
    bucket_spec = None
    if bucket_by is None:
        transactions_df = publish_table(
            enriched_df, location, LANDING_DAY_COLUMNS, table_name, is_grouped=True
        )
    else:
        bucket_spec = BucketSpec(
            location, bucket_by, bucket_count(raw_df, bucket_by), LANDING_DAY_COLUMNS
        )
        transactions_df = publish_bucketed_table(enriched_df, bucket_spec, table_name)
    summary_df = publish_table(
        daily_summary(transactions_df, run_time.date()),
        f"{output_path}/daily_summary",
        LANDING_DAY_COLUMNS,
    )
    report_df = record_run(
        metrics_df, summary_df, started_at, f"{output_path}/run_report"
    )
    return MainJobResult(transactions_df, summary_df, report_df, bucket_spec)


def record_run(
    metrics_df: DataFrame, summary_df: DataFrame, started_at: datetime, location: str
) -> DataFrame:
    """Write and return the run report: quality metrics, output counts, and start and end times."""
    output_counts = summary_df.agg(
        F.zeroifnull(F.sum("total_transactions")), F.count("*")
    ).first()
    output_records, summary_records = (
        F.lit(count).cast("long") for count in output_counts
    )
    report_df = metrics_df.withColumns(
        {
            "output_records": output_records,
            "duplicates_removed": F.col("accepted_records") - output_records,
            "summary_records": summary_records,
            "started_at": F.lit(started_at),
            "ended_at": F.current_timestamp(),
        }
    )
    published_df = publish_table(report_df, location)
    log.info("main sales job: %s", published_df.first().asDict())
    return published_df


def quarantine_rejects(raw_df: DataFrame, location: str) -> DataFrame:
    """Overwrite the quarantine table with rows that fail full validation, including the reasons."""
    rejected_df = publish_table(
        quality.filter_rejected_sales(raw_df).hint("rebalance"), location
    )
    rejected_count = rejected_df.count()
    report(
        raw_df.sparkSession,
        location,
        accepted=raw_df.count() - rejected_count,
        rejected=rejected_count,
    )
    return rejected_df


def merge_schema_versions(
    current_df: DataFrame, legacy_df: DataFrame, location: str
) -> DataFrame:
    """Write two schema versions of raw sales to one location and read them as a single table.

    Each version keeps its own columns on disk. Only the data types are aligned, so all files
    can be read with either schema or with the merged schema.
    """
    current_df = conform_to_schema(current_df, RAW_SALES_SCHEMA)
    legacy_df = conform_to_schema(legacy_df, RAW_SALES_SCHEMA)
    for df, mode in ((current_df, "replace"), (legacy_df, "append")):
        write_table(
            df,
            location,
            LANDING_DAY_COLUMNS,
            mode,
            can_write_without_shuffle(df, LANDING_DAY_COLUMNS),
        )
    merged_df = current_df.unionByName(legacy_df, allowMissingColumns=True)
    data_columns = [
        name for name in merged_df.columns if name not in LANDING_DAY_COLUMNS
    ]
    schema = merged_df.select(*data_columns, *LANDING_DAY_COLUMNS).schema
    return read_parquet(current_df.sparkSession, location, schema)
