"""Materialize subtotals per landing day so full-history summaries read only changed partitions."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.dates import landing_date
from tillhouse.schemas import LANDING_DAY_COLUMNS
from tillhouse.sinks.journal import JournaledTable
from tillhouse.sources.files import scan_file_metadata

_DAY_PARTITION_FILE_PATTERN = (
    "".join(rf"/{part}=(\d+)" for part in LANDING_DAY_COLUMNS) + "/[^/]+$"
)


def refresh_subtotals(
    source_df: DataFrame,
    source_path: str,
    subtotals_path: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally refresh and return ``aggregate_fn(source_df)``, stored at ``subtotals_path``.

    ``source_df`` reads the daily partitions under ``source_path``, and ``aggregate_fn`` must group
    by landing day. Only partitions whose files changed are read. Their fingerprints are committed
    with the subtotals, so the result stays correct after external writes or interrupted runs.
    """
    subtotals = JournaledTable(
        source_df.sparkSession, subtotals_path, aggregate_fn(source_df).schema
    )
    stored_fingerprints = subtotals.recover()
    fingerprints = _get_partition_fingerprints(source_df.sparkSession, source_path)
    if fingerprints != stored_fingerprints:
        unchanged_days = {
            day for day, _ in fingerprints.items() & stored_fingerprints.items()
        }
        recomputed_df = aggregate_fn(
            _filter_by_landing_days(source_df, fingerprints.keys() - unchanged_days)
        )
        subtotals.replace(
            _filter_by_landing_days(subtotals.read(), unchanged_days).unionByName(
                recomputed_df
            ),
            fingerprints,
        )
    return subtotals.read()


def _get_partition_fingerprints(spark: SparkSession, location: str) -> dict[str, int]:
    """Hash each day's file paths, sizes and modification times without opening any files."""
    if not storage.exists(spark, location):
        return {}
    date_parts = (
        F.regexp_extract("path", _DAY_PARTITION_FILE_PATTERN, group).cast("int")
        for group in (1, 2, 3)
    )
    fingerprints_df = (
        scan_file_metadata(spark, location)
        .filter(F.col("path").rlike(_DAY_PARTITION_FILE_PATTERN))
        .groupBy(F.make_date(*date_parts).cast("string"))
        .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    )
    return dict(fingerprints_df.collect())


def _filter_by_landing_days(df: DataFrame, days: Iterable[str]) -> DataFrame:
    return df.filter(landing_date().isin([date.fromisoformat(day) for day in days]))
