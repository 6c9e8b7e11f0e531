"""Helpers for starting streaming queries and writing micro-batches exactly once."""

from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType

from tillhouse import storage
from tillhouse.session import with_settings
from tillhouse.sinks.tables import write_table

MICRO_BATCH_COLUMN = "micro_batch"
BATCHES_PER_COMPACTION = 20

# Reserved batch ID for compacted partitions, so a replayed batch cannot overwrite them.
_COMPACTED_BATCH_ID = -1

# Keep state on executor disks because it can exceed the heap, and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each state partition writes a file per batch, so use few partitions for small state like daily totals.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


def start(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_path``.

    With a ``trigger_interval`` such as ``"10 seconds"``, the query runs until stopped. Otherwise
    it processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def append_idempotent(
    df: DataFrame,
    batch_id: int,
    table_path: str,
    partition_by: Sequence[str] = (),
    is_grouped: bool = False,
) -> None:
    """Append a micro-batch to a table partitioned by batch ID, so a replay overwrites its own output."""
    batch_df = df.withColumn(MICRO_BATCH_COLUMN, F.lit(batch_id))
    write_table(
        batch_df,
        table_path,
        [*partition_by, MICRO_BATCH_COLUMN],
        "replace_partitions",
        is_grouped,
    )


def append_by_day(
    df: DataFrame,
    batch_id: int,
    table_path: str,
    date_column: str,
    is_grouped: bool = False,
) -> None:
    """Append to a date-partitioned table with ``append_idempotent`` and compact it periodically.

    Every date partition except the latest is compacted to a single batch directory, and is
    compacted again if it receives late-arriving rows.
    """
    spark = df.sparkSession
    journal_path = f"{table_path.rstrip('/')}.journal"
    _finish_compaction(spark, table_path, journal_path)
    if batch_id % BATCHES_PER_COMPACTION == 0:
        batch_dirs = storage.find(
            spark,
            table_path,
            f"{date_column}=*/{MICRO_BATCH_COLUMN}=*",
            folders_only=True,
        )
        batch_counts = Counter(batch_dir.partition("/")[0] for batch_dir in batch_dirs)
        for partition in (
            date_dir
            for date_dir in sorted(batch_counts)[:-1]
            if batch_counts[date_dir] > 1
        ):
            # Exclude rows from an earlier attempt at this batch; they are rewritten below.
            partition_df = spark.read.parquet(f"{table_path}/{partition}")
            write_table(
                partition_df.where(F.col(MICRO_BATCH_COLUMN) < batch_id),
                f"{journal_path}/rows",
            )
            storage.write_marker(
                spark, f"{journal_path}/compaction.json", {"day": partition}
            )
            _finish_compaction(spark, table_path, journal_path)
    append_idempotent(df, batch_id, table_path, [date_column], is_grouped)


def deduplicate_stream(
    df: DataFrame, key_column: str, forget_after: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``key_column``, keeping the first row seen for each key.

    Keys are retained in RocksDB indefinitely unless ``forget_after`` sets a TTL such as ``"90 days"``.
    """

    @F.pandas_udf(BooleanType())
    def is_first_occurrence(keys: pd.Series) -> pd.Series:
        return ~keys.duplicated()

    # Streaming deduplication has no map-side combine, so every duplicate of a hot key would be
    # shuffled to one task. Reduce skew by keeping one row per key in each Arrow batch. The UDF depends
    # on other rows in the batch, so mark it nondeterministic to stop the optimizer from moving it.
    prefiltered_df = with_settings(df, _ROCKSDB_STATE_SETTINGS).where(
        is_first_occurrence.asNondeterministic()(key_column)
    )
    if not forget_after:
        return prefiltered_df.dropDuplicates([key_column])
    return (
        prefiltered_df.withColumn("seen_at", F.current_timestamp())
        .withWatermark("seen_at", forget_after)
        .dropDuplicatesWithinWatermark([key_column])
        .drop("seen_at")
    )


def _finish_compaction(spark: SparkSession, table_path: str, journal_path: str) -> None:
    """Complete any pending compaction by overwriting the date partition with the rows staged in the journal."""
    if pending := storage.read_marker(spark, f"{journal_path}/compaction.json"):
        compacted_df = spark.read.parquet(f"{journal_path}/rows").withColumn(
            MICRO_BATCH_COLUMN, F.lit(_COMPACTED_BATCH_ID)
        )
        write_table(
            compacted_df, f"{table_path}/{pending['day']}", [MICRO_BATCH_COLUMN]
        )
        storage.write_marker(spark, f"{journal_path}/compaction.json", {})
