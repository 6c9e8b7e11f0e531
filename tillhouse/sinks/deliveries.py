"""Land deliveries in the raw zone as text files under ``SOURCE/year=YYYY/month=MM/day=DD/``.

Tasks write directly to the target partitions, using a file prefix unique to the delivery. A receipt
marker then records the delivery as complete. Concurrent deliveries to one source are not supported.
"""

import hashlib
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from tillhouse import storage
from tillhouse.functions.dates import padded_landing_day
from tillhouse.operators.partitioning import group_by_folder, can_write_without_shuffle
from tillhouse.schemas import LANDING_DAY_COLUMNS, TEXT, build_schema
from tillhouse.session import with_settings
from tillhouse.sinks.tables import (
    PARALLEL_WRITE,
    get_file_prefix_options,
    stage_table,
    write_table,
)
from tillhouse.sources import files
from tillhouse.sources.tables import read_parquet_or_empty, create_literal_df

log = logging.getLogger(__name__)

SUCCESS = "Success"
FAILED = "Failed"

AUDIT_SCHEMA = build_schema(
    source=TEXT,
    delivery_id=TEXT,
    file_format=TEXT,
    status=TEXT,
    ingestion_time=TimestampType(),
    record_count=LongType(),
)

_WRITE_OPTIONS = {
    "json": {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "ignoreNullFields": "false",
    },
    "csv": files.CSV_DIALECT,
}
_READERS = {"json": files.read_json_lines, "csv": files.read_csv}
# Gzip and multi-line files are not splittable, so cap their size.
_RECORDS_PER_FILE = 250_000
# Text writers are cheap, so each task keeps one open per output partition instead of sorting its rows.
_UNSORTED_WRITE = {**PARALLEL_WRITE, "spark.sql.maxConcurrentOutputFileWriters": "128"}


@dataclass(frozen=True)
class Delivery:
    """The identity and destination of a delivery. A retry must use the same values."""

    raw_zone: str
    source: str
    file_format: str
    delivery_id: str

    def __post_init__(self) -> None:
        for name in (self.source, self.file_format, self.delivery_id):
            if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
                raise ValueError(f"{name!r} cannot be used as a folder name")

    @property
    def folder(self) -> str:
        """The directory that holds all deliveries from this source."""
        return f"{self.raw_zone}/{self.source}"

    @property
    def key(self) -> str:
        """A unique key for this delivery, safe to use as a directory name."""
        return f"{self.source}+{self.file_format}+{self.delivery_id}"

    @property
    def file_prefix(self) -> str:
        """The file name prefix for this delivery's data files."""
        return f"part-{int.from_bytes(hashlib.sha256(self.key.encode()).digest()[:10], 'big')}"


def repartition_for_landing(df: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Cluster a stored table by landing day so that several deliveries share one shuffle.

    On failure, every delivery is recorded as failed in the audit table.
    """
    start_time = datetime.now(timezone.utc)
    try:
        if can_write_without_shuffle(df, LANDING_DAY_COLUMNS):
            return df
        return stage_table(
            with_settings(group_by_folder(df, LANDING_DAY_COLUMNS), PARALLEL_WRITE)
        )
    except Exception:
        for delivery in deliveries:
            _write_audit_entry(df.sparkSession, delivery, FAILED, start_time, 0)
        raise


def land(df: DataFrame, delivery: Delivery, is_grouped: bool = False) -> int:
    """Write ``df`` unchanged, partitioned by year, month and day, and return the record count.

    JSON is written as gzipped JSON Lines and CSV with a header; other formats are rejected. The
    outcome is recorded in the raw zone's audit table, with zero records if the delivery fails.
    Set ``is_grouped`` to skip the shuffle when the rows are already clustered by day.
    """
    spark = df.sparkSession
    incoming_dir = f"{delivery.raw_zone}/_incoming/{delivery.key}"
    start_time = datetime.now(timezone.utc)
    try:
        _require_supported_format(delivery)
        receipt = storage.read_marker(spark, f"{incoming_dir}/receipt.json")
        if receipt is None:
            count = _recover_previous_attempt(df, delivery, incoming_dir)
            if count is None:
                storage.write_marker(
                    spark, f"{incoming_dir}/attempt.json", {"started": start_time}
                )
                count = _write_files(df, delivery, is_grouped)
            receipt = {"ingestion_time": start_time.isoformat(), "record_count": count}
            storage.write_marker(spark, f"{incoming_dir}/receipt.json", receipt)
    except Exception:
        _write_audit_entry(spark, delivery, FAILED, start_time, 0)
        raise
    ingestion_time = datetime.fromisoformat(receipt["ingestion_time"])
    _write_audit_entry(
        spark, delivery, SUCCESS, ingestion_time, receipt["record_count"]
    )
    return receipt["record_count"]


def read_landed(
    spark: SparkSession, delivery: Delivery, schema: StructType
) -> DataFrame:
    """Read all landed data for the delivery's source and file format."""
    _require_supported_format(delivery)
    return _READERS[delivery.file_format](spark, delivery.folder, schema)


def read_audit(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Read the audit table: source, ingestion time and record count per delivery and status."""
    return read_parquet_or_empty(spark, _get_audit_table_path(raw_zone), AUDIT_SCHEMA)


def records_ingested(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Return a raw zone's monitoring metrics: delivery and record counts by source and status."""
    return (
        read_audit(spark, raw_zone)
        .groupBy("source", "status")
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("record_count").alias("records_ingested"),
        )
    )


def _require_supported_format(delivery: Delivery) -> None:
    if delivery.file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"unsupported format {delivery.file_format!r}; use json or csv"
        )


def _recover_previous_attempt(
    df: DataFrame, delivery: Delivery, incoming_dir: str
) -> int | None:
    """Return the record count if a previous attempt wrote all rows but no receipt, else None.

    Files from a partially committed attempt are moved to the ``abandoned`` directory.
    """
    spark = df.sparkSession
    pattern = f"year=*/month=*/day=*/{delivery.file_prefix}-*"
    if not storage.exists(spark, f"{incoming_dir}/attempt.json"):
        return None
    if not (written_files := storage.find(spark, delivery.folder, pattern)):
        return None
    delivery_glob = f"{storage.escape_glob(delivery.folder)}/{pattern}"
    count = _READERS[delivery.file_format](
        spark, delivery_glob, df.drop(*LANDING_DAY_COLUMNS).schema
    ).count()
    if count == df.count():
        return count
    storage.move_files(
        spark, delivery.folder, written_files, f"{incoming_dir}/abandoned"
    )
    return None


def _write_files(df: DataFrame, delivery: Delivery, is_grouped: bool) -> int:
    padded_df = with_settings(df.withColumns(padded_landing_day()), _UNSORTED_WRITE)
    clustered_df = (
        padded_df if is_grouped else group_by_folder(padded_df, LANDING_DAY_COLUMNS)
    )
    # Count after the shuffle, in the final stage, where retried tasks are not double-counted.
    observation = Observation()
    observed_df = clustered_df.observe(observation, F.count("*").alias("records"))
    options = {
        **_WRITE_OPTIONS[delivery.file_format],
        "maxRecordsPerFile": _RECORDS_PER_FILE,
        **get_file_prefix_options(delivery.file_prefix),
    }
    observed_df.write.save(
        delivery.folder, delivery.file_format, "append", LANDING_DAY_COLUMNS, **options
    )
    return observation.get["records"]


def _get_audit_table_path(raw_zone: str) -> str:
    return f"{raw_zone}/_audit/deliveries"


def _write_audit_entry(
    spark: SparkSession, delivery: Delivery, status: str, moment: datetime, count: int
) -> None:
    log.info("delivery %s: %s, %d records landed", delivery.key, status, count)
    values = (
        delivery.source,
        delivery.delivery_id,
        delivery.file_format,
        status,
        moment,
        count,
    )
    entry_df = create_literal_df(spark, [values], AUDIT_SCHEMA)
    write_table(
        entry_df,
        f"{_get_audit_table_path(delivery.raw_zone)}/entry={delivery.key}+{status}",
    )
