"""Plans that run a streaming query over all available input and return its output table.

When rerun with the same lake, each plan resumes from its checkpoint. With a trigger ``interval``
such as ``"10 seconds"``, it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.jobs.conversion import SALES_FEED
from tillhouse.lake import Lake
from tillhouse.plans import inputs
from tillhouse.schemas import CLICK_SCHEMA, LANDING_DAY_COLUMNS, RAW_SALES_SCHEMA
from tillhouse.sources.tables import read_parquet_or_empty
from tillhouse.streaming import clicks, sales


def click_archive_stream(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse the click stream into a typed archive and quarantine malformed records.

    Each record is written to exactly one of the two tables, and rejected records keep their payload.
    Returns the union of both tables, distinguished by ``status``.
    """
    lake = lake or Lake.scratch(spark)
    archive_path = lake.raw("clicks")
    quarantine_path = lake.quarantine("clicks")
    raw_df = inputs.read_raw_stream(spark, data_dir, "click_records")
    query = clicks.archive_clicks(
        raw_df, archive_path, quarantine_path, lake.state("click_archive"), interval
    )
    query.awaitTermination()
    return clicks.read_archive(spark, archive_path, quarantine_path).select(
        "sequence_no", "arrival_date", "status", *CLICK_SCHEMA.names, "rejected_payload"
    )


def checkout_count_stream(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count checkout clicks per user in ten-second tumbling windows.

    Windows are based on arrival time, and duplicate events are counted again.
    """
    output_path, checkpoint_path = _get_stream_locations(
        spark, lake, "checkouts_per_user"
    )
    raw_df = inputs.read_raw_stream(spark, data_dir, "click_records")
    clicks.count_checkouts_per_user(
        raw_df, output_path, checkpoint_path, interval
    ).awaitTermination()
    return clicks.read_user_counts(spark, output_path)


def checkout_daily_stream(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count distinct checkout events per day, allowing an hour for late arrivals.

    Days are based on event time, and duplicate events are counted once. Records that arrive more
    than an hour after their day ends are counted in ``late_records`` instead.
    """
    output_path, checkpoint_path = _get_stream_locations(spark, lake, "daily_checkouts")
    raw_df = inputs.read_raw_stream(spark, data_dir, "click_records")
    clicks.count_daily_checkouts(
        raw_df, output_path, checkpoint_path, interval
    ).awaitTermination()
    return read_parquet_or_empty(spark, output_path, clicks.DAILY_COUNTS_SCHEMA)


def checkout_closed_days_stream(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Finalize each day's checkout count once the stream passes its one-hour grace period.

    Unlike in ``checkout_daily_stream``, emitted counts never change, and the latest day is omitted.
    On-time events processed after their day has closed are counted in ``after_close_count``.
    """
    output_path, checkpoint_path = _get_stream_locations(
        spark, lake, "closed_checkout_days"
    )
    raw_df = inputs.read_raw_stream(spark, data_dir, "click_records")
    clicks.close_checkout_days(
        raw_df, output_path, checkpoint_path, interval
    ).awaitTermination()
    return clicks.read_closed_days(spark, output_path)


def landing_file_stream(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load each new JSON sales file once, and summarize the loaded table per landing day.

    An unreadable file adds no records and does not stop the stream.
    """
    output_path, checkpoint_path = _get_stream_locations(
        spark, lake, "streamed_sales_feed"
    )
    files_df = inputs.read_raw_stream(spark, data_dir, "landing_files")
    sales.load_feed_files(
        files_df, output_path, checkpoint_path, interval
    ).awaitTermination()
    loaded_df = read_parquet_or_empty(
        spark, output_path, SALES_FEED.records(files_df).schema
    )
    return loaded_df.groupBy(*LANDING_DAY_COLUMNS).agg(
        F.count_distinct("object_key").alias("file_count"),
        F.count("*").alias("record_count"),
        money.total().alias("amount_sum"),
    )


def sales_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming sales and deduplicate them by transaction ID.

    The first valid row to arrive is emitted and never retracted. It can differ from the row chosen
    by batch cleaning, which sees all duplicates at once.
    """
    output_path, checkpoint_path = _get_stream_locations(spark, lake, "first_sales")
    raw_df = inputs.read_raw_stream(spark, data_dir, "raw_sales")
    sales.emit_deduplicated_sales(
        raw_df, output_path, checkpoint_path, interval
    ).awaitTermination()
    return read_parquet_or_empty(spark, output_path, RAW_SALES_SCHEMA)


def daily_revenue_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update revenue per sale date and region as sales arrive.

    An accepted sale updates its sale date however late it arrives. Other dates are not rewritten.
    """
    output_path, checkpoint_path = _get_stream_locations(spark, lake, "daily_revenue")
    raw_df = inputs.read_raw_stream(spark, data_dir, "raw_sales")
    sales.refresh_daily_revenue(
        raw_df, output_path, checkpoint_path, interval
    ).awaitTermination()
    return read_parquet_or_empty(spark, output_path, sales.DAILY_REVENUE_SCHEMA)


def revenue_drop_alert_stream(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    interval: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Alert on days when a region's revenue falls well below its trailing seven-day average.

    A day is flagged while its revenue is below ``threshold`` times the mean of the previous seven
    days, so late-arriving sales can retract an alert.
    """
    output_path, checkpoint_path = _get_stream_locations(spark, lake, "revenue_alerts")
    raw_df = inputs.read_raw_stream(spark, data_dir, "raw_sales")
    sales.alert_on_revenue_drops(
        raw_df, output_path, checkpoint_path, interval, threshold
    ).awaitTermination()
    return read_parquet_or_empty(spark, output_path, sales.ALERTS_SCHEMA)


def _get_stream_locations(
    spark: SparkSession, lake: Lake | None, name: str
) -> tuple[str, str]:
    lake = lake or Lake.scratch(spark)
    return lake.processed(name), lake.state(name)
