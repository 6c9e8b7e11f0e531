"""Compact a partitioned table into files sized for efficient reads."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.operators.joins import lookup_join
from tillhouse.sinks.tables import write_table
from tillhouse.sources.files import get_total_file_bytes
from tillhouse.sources.tables import read_parquet

_MB = 1_000_000
_SAMPLE_ROWS = 500_000
# Each rewrite uses the partition's measured size, so limits still violated after this many
# rewrites cannot be met, e.g. when a single row exceeds the maximum file size.
_REWRITES_BEFORE_FAILING = 8


@dataclass(frozen=True)
class FileSizePolicy:
    """File size limits in bytes: aim for ``target`` and never exceed ``largest``.

    Excluding one remainder file, a partition's files must average at least ``smallest``.
    """

    smallest: int = 50 * _MB
    target: int = 140 * _MB
    largest: int = 200 * _MB


def compact(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str],
    size_policy: FileSizePolicy = FileSizePolicy(),
) -> DataFrame:
    """Overwrite the table at ``location`` with ``df`` in compacted files and read it back.

    Each file is written by its own task, so a partition with a third of the rows gets a third of
    the tasks. File counts are estimated from a sample write. Partitions that violate
    ``size_policy`` are rewritten using their measured sizes, and the job fails if they never meet
    it. Empty strings and nulls share one partition and read back as null. ``df`` should be a plain
    file scan, so that row order is deterministic across task retries.
    """
    partition_cols = list(partition_by)
    if not partition_cols:
        raise ValueError("name at least one column to partition by")
    string_cols = [
        name
        for name, type_name in df.dtypes
        if name in partition_cols and type_name == "string"
    ]
    df = df.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in string_cols}
    )

    estimated_bytes = F.count("*") * _estimate_bytes_per_row(df)
    pending_df = storage.checkpoint(
        df.groupBy(*partition_cols).agg(estimated_bytes.alias("total_bytes"))
    )
    for attempt in range(_REWRITES_BEFORE_FAILING + 1):
        _write_compacted_partitions(
            df,
            pending_df,
            location,
            partition_cols,
            size_policy,
            "dynamic" if attempt else "static",
        )
        compacted_df = read_parquet(df.sparkSession, location, df.schema)
        pending_df = storage.checkpoint(
            _find_partitions_to_compact(
                get_partition_file_stats(compacted_df, partition_cols),
                partition_cols,
                size_policy,
            )
        )
        if pending_df.isEmpty():
            return compacted_df
    raise RuntimeError(
        f"{pending_df.count()} folders of {location} cannot be cut into {size_policy}"
    )


def get_partition_file_stats(
    df: DataFrame, partition_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute per-partition file statistics for a DataFrame read directly from files.

    Returns ``record_count``, any additional row ``aggregates``, ``file_count``, ``total_bytes``
    and ``largest_file_bytes``.
    """
    # Take the size from the first row only, so that each file is counted once.
    file_bytes = F.when(F.col("_metadata.row_index") == 0, F.col("_metadata.file_size"))
    return df.groupBy(*partition_by).agg(
        F.count("*").alias("record_count"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        F.count(file_bytes).alias("file_count"),
        F.sum(file_bytes).alias("total_bytes"),
        F.max(file_bytes).alias("largest_file_bytes"),
    )


def _estimate_bytes_per_row(df: DataFrame) -> float:
    """Estimate the on-disk size of a row by writing a sample."""
    spark = df.sparkSession
    row_count = max(df.count(), 1)
    sample_path = f"{storage.create_scratch_dir(spark)}/trial"
    sample_size = min(row_count, _SAMPLE_ROWS)
    write_table(
        df.sample(sample_size / row_count, seed=0).hint("rebalance"), sample_path
    )
    return get_total_file_bytes(spark, sample_path) / sample_size


def _find_partitions_to_compact(
    stats_df: DataFrame, partition_cols: list[str], size_policy: FileSizePolicy
) -> DataFrame:
    has_oversized_file = F.col("largest_file_bytes") > size_policy.largest
    has_too_many_files = (
        F.col("file_count") > 1 + F.col("total_bytes") / size_policy.smallest
    )
    planned_bytes = F.when(
        has_oversized_file, F.col("largest_file_bytes") * F.col("file_count")
    )
    return stats_df.filter(has_oversized_file | has_too_many_files).select(
        *partition_cols, F.coalesce(planned_bytes, "total_bytes").alias("total_bytes")
    )


def _write_compacted_partitions(
    df: DataFrame,
    partition_sizes_df: DataFrame,
    location: str,
    partition_cols: list[str],
    size_policy: FileSizePolicy,
    overwrite_mode: str,
) -> None:
    file_count = F.ceil(F.col("total_bytes") / size_policy.target)
    first_task_id = F.sum(file_count).over(Window.orderBy(*partition_cols)) - file_count
    layout_df = partition_sizes_df.select(
        *partition_cols, file_count.alias("_files"), first_task_id.alias("_first_task")
    )
    task_count = partition_sizes_df.agg(F.sum(file_count)).first()[0] or 1

    # Distribute rows round-robin rather than by hash, so that identical rows do not cause skew.
    indexed_df = df.withColumn(
        "_turn", F.monotonically_increasing_id() + F.spark_partition_id()
    )
    task_id = F.col("_first_task") + F.col("_turn") % F.col("_files")
    (
        lookup_join(indexed_df, layout_df, partition_cols, "inner", null_safe=True)
        .repartitionById(task_count, task_id.cast("int"))
        .select(*df.columns)
        .write.option("partitionOverwriteMode", overwrite_mode)
        .parquet(
            location, mode="overwrite", partitionBy=partition_cols, compression="snappy"
        )
    )
