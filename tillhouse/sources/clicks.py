"""Parse clickstream records with a JSON ``payload`` from batch or streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import evaluate_once
from tillhouse.functions.dates import strict_utc_timestamp
from tillhouse.functions.json_text import parse_json_strict
from tillhouse.schemas import CLICK_SCHEMA

CHECKOUT_PAGE = "checkout"

# Kafka offsets are only unique per partition, so the low bits of sequence_no hold the partition ID.
_MAX_KAFKA_PARTITIONS = 2**16


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to click records."""
    return kafka_df.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "sequence_no"
        ),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("payload"),
    )


def parse_clicks(records_df: DataFrame) -> DataFrame:
    """Add ``is_parsed`` and the top-level ``event_id``, ``user_id``, ``page`` and ``event_time``.

    A payload is parsed only if it is one complete JSON object; otherwise its fields are null.
    """
    return (
        records_df.withColumn(
            "event", evaluate_once(parse_json_strict(F.col("payload"), CLICK_SCHEMA))
        )
        .select(
            "*",
            F.col("event").isNotNull().alias("is_parsed"),
            "event.event_id",
            "event.user_id",
            "event.page",
            strict_utc_timestamp("event.event_time").alias("event_time"),
        )
        .drop("event")
    )


def parse_checkout_clicks(records_df: DataFrame) -> DataFrame:
    """Parse the records whose top-level page is exactly the checkout page."""
    # Prefilter before parsing: a match must contain either the literal page name or a \u escape.
    payload = F.col("payload")
    candidates_df = records_df.filter(
        payload.contains(CHECKOUT_PAGE) | payload.contains("\\u")
    )
    return parse_clicks(candidates_df).filter(F.col("page") == CHECKOUT_PAGE)
