"""Streaming queries for sales records and sales feed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType

from tillhouse import storage
from tillhouse.jobs.conversion import SALES_FEED
from tillhouse.operators import series
from tillhouse.operators.cleaning import with_transaction_date
from tillhouse.operators.partitioning import group_by_folder
from tillhouse.operators.quality import filter_valid_sales, kept_sales
from tillhouse.schemas import LANDING_DAY_COLUMNS, TEXT, build_schema
from tillhouse.session import with_settings
from tillhouse.sinks.journal import JournaledTable
from tillhouse.sinks.tables import PARALLEL_WRITE, write_table
from tillhouse.streaming.running import SMALL_STATE_SETTINGS, deduplicate_stream, start

DAILY_REVENUE_SCHEMA = build_schema(
    sale_date=DateType(),
    region=TEXT,
    order_count=LongType(),
    revenue=DoubleType(),
    min_transaction=DoubleType(),
    max_transaction=DoubleType(),
)
ALERTS_SCHEMA = build_schema(
    region=TEXT,
    sale_date=DateType(),
    revenue=DoubleType(),
    baseline=DoubleType(),
    drop_pct=DoubleType(),
)


def load_feed_files(
    files_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append records from each new JSON sales file exactly once to a table partitioned by landing day."""
    records_df = with_settings(
        group_by_folder(SALES_FEED.records(files_df), LANDING_DAY_COLUMNS),
        PARALLEL_WRITE,
    )
    writer = (
        records_df.writeStream.format("parquet")
        .partitionBy(*LANDING_DAY_COLUMNS)
        .option("path", output_path)
    )
    return start(writer, checkpoint_path, trigger_interval)


def emit_deduplicated_sales(
    raw_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Append one valid row per transaction ID, in the micro-batch where the ID first appears.

    IDs are retained in RocksDB indefinitely by default. If duplicates arrive within a known window,
    set ``forget_after`` (such as ``"90 days"``) to bound the state size.
    """
    deduplicated_df = deduplicate_stream(
        filter_valid_sales(raw_df), "transaction_id", forget_after
    )
    writer = deduplicated_df.writeStream.format("parquet").option("path", output_path)
    return start(writer, checkpoint_path, trigger_interval)


def refresh_daily_revenue(
    raw_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update revenue by sale date and region, rewriting only the affected date partitions.

    The output table holds the state, so there is no limit on how late a sale can arrive. The batch ID
    is committed together with the rows, so replayed batches are detected and skipped.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = JournaledTable(
            batch_df.sparkSession, output_path, DAILY_REVENUE_SCHEMA, ["sale_date"]
        )
        if table.recover().get("batch_id") == batch_id:
            return
        batch_revenue_df = storage.checkpoint(series.daily_revenue(batch_df))
        affected_dates = [
            sale_date
            for (sale_date,) in batch_revenue_df.select("sale_date")
            .distinct()
            .collect()
        ]
        partition_filter = F.col("sale_date").isin(affected_dates) | (
            F.col("sale_date").isNull() & (None in affected_dates)
        )
        merged_df = series.combine_daily_revenue(
            table.read().filter(partition_filter), batch_revenue_df
        )
        table.replace(merged_df, bookmark={"batch_id": batch_id})

    return start(
        _extract_sale_amounts(raw_df).writeStream.foreachBatch(merge_batch),
        checkpoint_path,
        trigger_interval,
    )


def alert_on_revenue_drops(
    raw_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    threshold: float = 0.5,
) -> StreamingQuery:
    """Maintain a table of the days when a region's revenue fell below ``threshold`` times its recent mean.

    The state holds one sum per region and day. Alerts are recomputed from it in every batch,
    so an alert is removed if late-arriving sales invalidate it.
    """

    def write_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        write_table(
            series.detect_revenue_drops(storage.checkpoint(batch_df), threshold),
            output_path,
        )

    daily_revenue_df = series.daily_revenue(_extract_sale_amounts(raw_df)).select(
        *series.REGION_DAY_KEYS, "revenue"
    )
    writer = with_settings(
        daily_revenue_df, SMALL_STATE_SETTINGS
    ).writeStream.outputMode("complete")
    return start(writer.foreachBatch(write_alerts), checkpoint_path, trigger_interval)


def _extract_sale_amounts(raw_df: DataFrame) -> DataFrame:
    sales_df = with_transaction_date(kept_sales(raw_df))
    return sales_df.select("transaction_date", "region", "total_amount")
