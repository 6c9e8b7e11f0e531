"""Partitioning helpers for using all cores while avoiding small output files."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task writes its files sequentially, so above this limit a shuffle is faster.
_MAX_OUTPUT_PARTITIONS_PER_TASK = 64


def core_count(rows: DataFrame) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return rows.sparkSession.sparkContext.defaultParallelism


def shuffle_task_count(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    conf = rows.sparkSession.conf
    initial_count = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if initial_count and conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return int(initial_count)
    return int(conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    row_count: int, cores: int, least_rows: int, most_rows: int
) -> int:
    """Return one task per core, adjusted to target ``least_rows`` to ``most_rows`` rows each."""
    parallelism = min(cores, math.ceil(row_count / least_rows))
    return max(1, parallelism, math.ceil(row_count / most_rows))


def group_by_folder(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files; large partitions are split."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def is_partitioned_by(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Check whether a table is partitioned by these columns, based on one input file path."""
    first_row = rows.select(F.input_file_name()).first()
    return first_row is not None and all(
        f"/{name}=" in first_row[0] for name in partition_by
    )


def can_write_without_shuffle(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Check whether a partitioned write of a stored table can skip the shuffle.

    It can if each read task covers only a few output partitions, as when the table is already
    partitioned or sorted by the partition columns. The check scans only those columns.
    """
    task_partitions_df = rows.select(
        *partition_by, F.spark_partition_id().alias("_task")
    ).distinct()
    num_files, num_partitions, num_tasks = task_partitions_df.agg(
        F.count("*"),
        F.count_distinct(F.struct(*partition_by)),
        F.count_distinct("_task"),
    ).first()
    return num_files <= min(
        2 * (num_tasks + num_partitions), _MAX_OUTPUT_PARTITIONS_PER_TASK * num_tasks
    )
