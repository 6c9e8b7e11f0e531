"""Streaming queries over clickstream records.

No records are dropped by a watermark: lateness depends on each record's own timestamps, so every
record is accounted for regardless of processing order. Micro-batches never reread earlier input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, TimestampType

from tillhouse import storage
from tillhouse.functions.dates import utc_date, utc_day_end
from tillhouse.operators.partitioning import can_write_without_shuffle
from tillhouse.schemas import TEXT, extend_schema, build_schema
from tillhouse.sinks.journal import JournaledTable
from tillhouse.sources.clicks import parse_checkout_clicks, parse_clicks
from tillhouse.sources.tables import read_parquet_or_empty
from tillhouse.streaming.running import append_by_day, deduplicate_stream, start

_ARRIVAL_SCHEMA = build_schema(sequence_no=LongType(), arrival_date=DateType())
ARCHIVED_CLICK_SCHEMA = extend_schema(
    _ARRIVAL_SCHEMA, event_id=TEXT, user_id=TEXT, page=TEXT, event_time=TimestampType()
)
REJECTED_CLICK_SCHEMA = extend_schema(_ARRIVAL_SCHEMA, rejected_payload=TEXT)
USER_COUNTS_SCHEMA = build_schema(
    batch_start=TimestampType(), user_id=TEXT, checkout_count=LongType()
)
_BASE_DAILY_COUNT_SCHEMA = build_schema(
    event_date=DateType(), checkout_count=LongType()
)
DAILY_COUNTS_SCHEMA = extend_schema(_BASE_DAILY_COUNT_SCHEMA, late_records=LongType())
CLOSING_DAYS_SCHEMA = extend_schema(
    _BASE_DAILY_COUNT_SCHEMA, after_close_count=LongType(), is_closed=BooleanType()
)


def archive_clicks(
    records_df: DataFrame,
    archive_path: str,
    rejects_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write parsed clicks to ``archive_path`` and malformed ones to ``rejects_path``, by arrival date."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        clicks_df = (
            parse_clicks(batch_df)
            .withColumn("arrival_date", utc_date("arrival_time"))
            .withColumn(
                "rejected_payload", F.when(~F.col("is_parsed"), F.col("payload"))
            )
            .drop("arrival_time", "payload")
            .persist()
        )
        try:
            parsed_df = clicks_df.filter("is_parsed").select(
                *ARCHIVED_CLICK_SCHEMA.names
            )
            # Records read in arrival order are already clustered by date and need no shuffle.
            is_clustered = can_write_without_shuffle(parsed_df, ["arrival_date"])
            append_by_day(
                parsed_df, batch_id, archive_path, "arrival_date", is_clustered
            )
            rejected_df = clicks_df.filter("NOT is_parsed").select(
                *REJECTED_CLICK_SCHEMA.names
            )
            append_by_day(rejected_df, batch_id, rejects_path, "arrival_date")
        finally:
            clicks_df.unpersist()

    return start(
        records_df.writeStream.foreachBatch(write_batch),
        checkpoint_path,
        trigger_interval,
    )


def read_archive(
    spark: SparkSession, archive_path: str, rejects_path: str
) -> DataFrame:
    """Return the union of archived and rejected records, labeled by a ``status`` column."""
    parsed_df = read_parquet_or_empty(spark, archive_path, ARCHIVED_CLICK_SCHEMA)
    rejected_df = read_parquet_or_empty(spark, rejects_path, REJECTED_CLICK_SCHEMA)
    return parsed_df.withColumn("status", F.lit("parsed")).unionByName(
        rejected_df.withColumn("status", F.lit("rejected")), allowMissingColumns=True
    )


def count_checkouts_per_user(
    records_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    window_duration: str = "10 seconds",
) -> StreamingQuery:
    """Count checkout clicks per user in tumbling windows over arrival time.

    Each micro-batch appends partial counts. A window that spans several micro-batches has a row
    from each, which ``read_user_counts`` sums.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            parse_checkout_clicks(batch_df)
            .groupBy(
                F.window("arrival_time", window_duration)["start"].alias("batch_start"),
                "user_id",
            )
            .agg(F.count("*").alias("checkout_count"))
            .withColumn("arrival_date", utc_date("batch_start"))
        )
        append_by_day(counts_df, batch_id, output_path, "arrival_date")

    return start(
        records_df.writeStream.foreachBatch(write_batch),
        checkpoint_path,
        trigger_interval,
    )


def read_user_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the current checkout totals, with one row per window and user."""
    partial_counts_df = read_parquet_or_empty(spark, output_path, USER_COUNTS_SCHEMA)
    total = F.sum("checkout_count").alias("checkout_count")
    return partial_counts_df.groupBy("batch_start", "user_id").agg(total)


def count_daily_checkouts(
    records_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    grace_minutes: int = 60,
    state_ttl: str | None = None,
) -> StreamingQuery:
    """Maintain a table of distinct checkout event counts per UTC event date.

    A record that arrives more than ``grace_minutes`` after its event date ends is counted as late
    instead. The state store retains each day's event IDs, indefinitely or for ``state_ttl``, so
    each batch counts only new events. The batch ID is committed atomically with the counts so
    that replayed batches can be detected and skipped.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("event_date").agg(
            F.count_if("is_on_time").alias("checkout_count"),
            F.count_if(~F.col("is_on_time")).alias("late_records"),
        )
        increments_df = storage.checkpoint(counts_df)
        table = JournaledTable(batch_df.sparkSession, output_path, DAILY_COUNTS_SCHEMA)
        if table.recover().get("batch_id") != batch_id:
            table.replace(
                _merge_daily_counts(table.read(), increments_df), {"batch_id": batch_id}
            )

    # Every late record must be counted, so use its unique sequence number as the deduplication key.
    dedup_key = F.when(F.col("is_on_time"), _build_event_dedup_key()).otherwise(
        F.col("sequence_no").cast("string")
    )
    flagged_df = _extract_checkout_events(records_df).withColumn(
        "is_on_time", _is_on_time(grace_minutes)
    )
    keyed_df = flagged_df.select(dedup_key.alias("key"), "event_date", "is_on_time")
    deduplicated_df = deduplicate_stream(keyed_df, "key", state_ttl)
    return start(
        deduplicated_df.writeStream.foreachBatch(merge_batch),
        checkpoint_path,
        trigger_interval,
    )


def close_checkout_days(
    records_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    grace_minutes: int = 60,
    state_ttl: str | None = None,
) -> StreamingQuery:
    """Finalize each day's count of distinct on-time checkout events for ``read_closed_days``.

    Use this for consumers that cannot handle corrections. A day closes with the first batch that
    contains a checkout arriving more than ``grace_minutes`` after the day ends; event time never
    closes a day. If the stream is read out of order, an on-time event may belong to a closed day.
    It is then written to ``OUTPUT_PATH.after_close`` and counted in ``after_close_count``.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkpointed_df = storage.checkpoint(batch_df)
        table = JournaledTable(batch_df.sparkSession, output_path, CLOSING_DAYS_SCHEMA)
        last_commit = table.recover()
        if last_commit.get("batch_id") == batch_id:
            return
        event_date = F.col("event_date")
        prev_closed_through = F.lit(last_commit.get("closed")).cast("date")
        is_after_close = F.coalesce(event_date <= prev_closed_through, F.lit(False))
        events_df = checkpointed_df.filter("event_id IS NOT NULL").drop("key")
        after_close_path = f"{output_path.rstrip('/')}.after_close"
        append_by_day(
            events_df.filter(is_after_close), batch_id, after_close_path, "event_date"
        )

        increments_df = events_df.groupBy(event_date).agg(
            F.count_if(~is_after_close).alias("checkout_count"),
            F.count_if(is_after_close).alias("after_close_count"),
        )
        max_closed_date = F.greatest(F.max(event_date), prev_closed_through).cast(
            "string"
        )
        closed_through = (
            checkpointed_df.filter("event_id IS NULL").agg(max_closed_date).first()[0]
        )
        is_closed = F.coalesce(
            event_date <= F.lit(closed_through).cast("date"), F.lit(False)
        )
        merged_df = _merge_daily_counts(
            table.read().drop("is_closed"), increments_df
        ).withColumn("is_closed", is_closed)
        table.replace(merged_df, {"batch_id": batch_id, "closed": closed_through})

    # Each record emits an event row and a marker row (null event_id) with the latest date it closes.
    just_before_arrival = F.col("arrival_time") - F.expr("INTERVAL 1 MICROSECOND")
    closable_date = F.date_sub(
        utc_date(F.timestamp_add("MINUTE", F.lit(-grace_minutes), just_before_arrival)),
        1,
    )
    on_time_date = F.when(_is_on_time(grace_minutes), F.col("event_date"))
    event_and_marker = F.stack(
        F.lit(2), on_time_date, "event_id", closable_date, F.lit(None)
    )
    stacked_df = _extract_checkout_events(records_df).select(
        event_and_marker.alias("event_date", "event_id")
    )
    keyed_df = stacked_df.filter("event_date IS NOT NULL").withColumn(
        "key", _build_event_dedup_key()
    )
    deduplicated_df = deduplicate_stream(keyed_df, "key", state_ttl)
    return start(
        deduplicated_df.writeStream.foreachBatch(merge_batch),
        checkpoint_path,
        trigger_interval,
    )


def read_closed_days(spark: SparkSession, output_path: str) -> DataFrame:
    """Return closed days with their final ``checkout_count`` and their ``after_close_count``."""
    return (
        read_parquet_or_empty(spark, output_path, CLOSING_DAYS_SCHEMA)
        .filter("is_closed")
        .drop("is_closed")
    )


def _merge_daily_counts(existing_df: DataFrame, increments_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in increments_df.drop("event_date").columns
    )
    return existing_df.unionByName(increments_df).groupBy("event_date").agg(*sum_exprs)


def _build_event_dedup_key() -> Column:
    return F.concat_ws(" ", "event_date", "event_id")


def _extract_checkout_events(records_df: DataFrame) -> DataFrame:
    events_df = parse_checkout_clicks(records_df).dropna(
        subset=["event_id", "event_time"]
    )
    return events_df.withColumn("event_date", utc_date("event_time"))


def _is_on_time(grace_minutes: int) -> Column:
    deadline = F.timestamp_add(
        "MINUTE", F.lit(grace_minutes), utc_day_end("event_date")
    )
    return F.col("arrival_time") <= deadline
