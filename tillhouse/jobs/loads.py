"""Track processed landing files in a manifest so that a job parses each file in only one run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampType

from tillhouse import storage
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.schemas import TEXT, build_schema
from tillhouse.sinks.tables import get_file_prefix_options, write_table
from tillhouse.sources.tables import read_parquet_or_empty

LOAD_NO_COLUMN = "load_no"

_FILE_KEY_COLUMNS = ["object_key", "ingestion_time"]
_MANIFEST_SCHEMA = build_schema(
    object_key=TEXT, ingestion_time=TimestampType(), load_no=IntegerType()
)


@dataclass(frozen=True)
class LoadBatch:
    """A batch of landing ``files`` that no completed load has processed.

    A load interrupted before ``finish`` is retried with the same load number, and the retry
    replaces its partial output.
    """

    ledger: str
    number: int
    files: DataFrame
    keys: DataFrame
    is_retry: bool

    def append(self, df: DataFrame, location: str, *partition_by: str) -> None:
        """Append rows to a table, prefixing the output file names with the load number."""
        spark = df.sparkSession
        prefix = f"part-load{self.number}"
        if self.is_retry:
            stale_files = storage.find(
                spark, location, "*/" * len(partition_by) + f"{prefix}-*"
            )
            storage.move_files(
                spark, location, stale_files, f"{self.ledger}/_abandoned"
            )
        write_table(
            df, location, partition_by, "append", **get_file_prefix_options(prefix)
        )

    def append_numbered(self, df: DataFrame, location: str, *partition_by: str) -> None:
        """Add rows to a table, using the load number as the last partition column."""
        with_load_no = df.withColumn(LOAD_NO_COLUMN, F.lit(self.number))
        write_table(
            with_load_no,
            location,
            [*partition_by, LOAD_NO_COLUMN],
            "replace_partitions",
        )

    def finish(self) -> None:
        """Commit the load by marking its files as processed."""
        self.append_numbered(self.keys, self.ledger)
        storage.write_marker(
            self.keys.sparkSession,
            _progress_path(self.ledger),
            {LOAD_NO_COLUMN: self.number},
        )


def get_next_load(files: DataFrame, manifest_path: str) -> LoadBatch | None:
    """Return the next batch of unprocessed landing files, or None if there are none.

    Files are matched against the manifest by object key and ingestion time, without being opened.
    A file rewritten under the same key counts as new.
    """
    spark = files.sparkSession
    progress = storage.read_marker(spark, _progress_path(manifest_path)) or {}
    last_load_no = progress.get(LOAD_NO_COLUMN, 0)
    processed = read_parquet_or_empty(spark, manifest_path, _MANIFEST_SCHEMA).filter(
        F.col(LOAD_NO_COLUMN) <= last_load_no
    )
    new_keys = storage.checkpoint(
        files.select(*_FILE_KEY_COLUMNS).join(processed, _FILE_KEY_COLUMNS, "left_anti")
    )
    min_ingestion_time = new_keys.agg(F.min(F.unix_micros("ingestion_time"))).first()[0]
    if min_ingestion_time is None:
        return None
    # The semi join ensures correctness; the time filter is pushed down to skip older files.
    recent_files = files.filter(
        F.col("ingestion_time") >= F.timestamp_micros(F.lit(min_ingestion_time))
    )
    new_files = recent_files.join(
        broadcast_if_small(new_keys), _FILE_KEY_COLUMNS, "left_semi"
    )
    storage.write_marker(
        spark,
        _progress_path(manifest_path),
        {LOAD_NO_COLUMN: last_load_no, "next_is_begun": True},
    )
    return LoadBatch(
        manifest_path,
        last_load_no + 1,
        new_files,
        new_keys,
        progress.get("next_is_begun", False),
    )


def _progress_path(manifest_path: str) -> str:
    return f"{manifest_path}/_progress.json"
