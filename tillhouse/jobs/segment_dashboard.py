"""Build the segment dashboard from the lake's transactions and recomputed customer segments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.modelling import segment_customers
from tillhouse.jobs.sales import run_main_job
from tillhouse.lake import Lake
from tillhouse.operators.joins import bucket_join, fits_broadcast, lookup_join
from tillhouse.operators.segments import customer_drill_down
from tillhouse.schemas import LANDING_DAY_COLUMNS
from tillhouse.sinks.tables import publish_table, write_table
from tillhouse.sources.catalog import BucketSpec, read_buckets, register_table
from tillhouse.sources.tables import read_source


def refresh_from_raw_sales(
    spark: SparkSession, raw_sales_source: str, lake: Lake, run_time: datetime
) -> DataFrame:
    """Run the main sales job, customer segmentation and ``refresh_dashboard``, in that order.

    The first two steps register their outputs as ``transactions`` and ``customer_segments``.
    """
    transactions_table = lake.table(spark, "transactions")
    segments_table = lake.table(spark, "customer_segments")
    sales_result = run_main_job(
        spark,
        raw_sales_source,
        lake.processed("sales"),
        run_time,
        transactions_table,
        bucket_by="customer_id",
    )
    segment_customers(
        spark.table(transactions_table),
        lake.curated("customer_segments"),
        run_time.date(),
        segments_table,
    )
    return refresh_dashboard(
        spark, transactions_table, segments_table, lake, sales_result.buckets
    )


def refresh_dashboard(
    spark: SparkSession,
    transactions_source: str,
    segments_source: str,
    lake: Lake,
    bucket_spec: BucketSpec | None = None,
) -> DataFrame:
    """Overwrite and register both dashboard tables, and return ``segment_drill_down``.

    ``segmented_transactions`` holds every transaction with its customer's segment (null if none);
    ``segment_drill_down`` holds every buyer with their segment's totals. Clustering is not rerun.
    If the segments are too large to broadcast, a ``bucket_spec`` keyed on customer allows a bucket
    join that avoids shuffling transactions; otherwise both sides are shuffled with hot keys salted.
    """
    labels_df = read_source(spark, segments_source).select(
        "customer_id", "segment", "segment_label"
    )
    segmented_df = _publish_segmented_transactions(
        read_source(spark, transactions_source), labels_df, lake, bucket_spec
    )
    name = "segment_drill_down"
    drill_down_df = customer_drill_down(segmented_df)
    return publish_table(
        drill_down_df, lake.curated(name), name=lake.table(spark, name)
    )


def _publish_segmented_transactions(
    sales_df: DataFrame,
    labels_df: DataFrame,
    lake: Lake,
    bucket_spec: BucketSpec | None,
) -> DataFrame:
    spark = sales_df.sparkSession
    name = "segmented_transactions"
    can_broadcast = fits_broadcast(labels_df)
    location = lake.curated(name)
    table_name = lake.table(spark, name)
    if (
        bucket_spec is not None
        and bucket_spec.key == "customer_id"
        and not can_broadcast
    ):
        with read_buckets(spark, bucket_spec, sales_df.schema) as bucketed_df:
            if (
                joined_df := bucket_join(bucketed_df, labels_df, bucket_spec)
            ) is not None:
                write_table(joined_df, location, LANDING_DAY_COLUMNS, is_grouped=True)
                return register_table(
                    spark, table_name, location, joined_df.schema, LANDING_DAY_COLUMNS
                )
    joined_df = lookup_join(sales_df, labels_df, ["customer_id"])
    return publish_table(
        joined_df, location, LANDING_DAY_COLUMNS, table_name, is_grouped=can_broadcast
    )
