"""Readers for the raw tables in a data directory and the derived inputs shared across plans."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage
from tillhouse.operators import cleaning, quality
from tillhouse.operators.customers import complete_rfm_features
from tillhouse.operators.segments import with_latest_label
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.session import bind_to_session, clone_small_task_session
from tillhouse.sources.clicks import parse_clicks
from tillhouse.sources.tables import read_parquet, stream_parquet

# Default run time. Plans take the current time as a parameter so that reruns are deterministic.
RUN_TIME = datetime(2025, 12, 1, 3)
TODAY = RUN_TIME.date()


def location(data_dir: str, table_name: str) -> str:
    """Return a raw table's path: a Parquet file or directory named ``<table_name>.parquet``."""
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return read_parquet(
        spark, location(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_raw_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table as a streaming file source."""
    return stream_parquet(
        spark, location(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files, including their contents."""
    return table(spark, data_dir, "landing_files")


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the click records and parse their payloads into columns."""
    return parse_clicks(table(spark, data_dir, "click_records"))


def clean_sales(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    """Return valid sales, deduplicated by transaction, with the raw columns up to ``through``."""
    raw_sales = table(clone_small_task_session(spark), data_dir, "raw_sales")
    return cleaning.clean_sales(bind_to_session(raw_sales, spark), through)


def read_clean_sale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean sales with only the ID, date, quantity, price and amount columns."""
    return clean_sales(spark, data_dir, through="total_amount")


def kept_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that pass the basic quality checks, with their transaction date.

    Duplicates are retained.
    """
    return cleaning.with_transaction_date(
        quality.kept_sales(table(spark, data_dir, "raw_sales"))
    )


def customers(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Return numeric RFM features for each customer with a dated sale, checkpointed for reuse."""
    return storage.checkpoint(
        complete_rfm_features(read_clean_sale_amounts(spark, data_dir), as_of)
    )


def read_labelled_customers(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    """Return ``customers`` plus primary region, preferred payment and latest segment label."""
    features = complete_rfm_features(
        clean_sales(spark, data_dir, through="payment_method"), as_of
    )
    snapshots = table(spark, data_dir, "segment_snapshots")
    return storage.checkpoint(with_latest_label(features, snapshots))
