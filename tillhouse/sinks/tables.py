"""Write Snappy Parquet tables and CSV exports."""

import uuid
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from tillhouse import storage
from tillhouse.operators.partitioning import group_by_folder
from tillhouse.session import bind_to_session, clone_small_task_session, with_settings
from tillhouse.sources import catalog
from tillhouse.sources.catalog import BucketSpec
from tillhouse.sources.files import CSV_DIALECT
from tillhouse.sources.tables import read_parquet

WriteMode = Literal["replace", "replace_partitions", "append"]

# File creation dominates the write time of a small table with hundreds of partitions, so keep
# partitioned writes spread across all cores, however little data each task gets.
PARALLEL_WRITE = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

_BUCKETED_WRITE = {
    **PARALLEL_WRITE,
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "snappy",
}

# A row group is always read by a single task, regardless of the split size.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 1024**2)}

_SPARK_MODES = {
    "replace": ("overwrite", "static"),
    "replace_partitions": ("overwrite", "dynamic"),
    "append": ("append", "static"),
}


def write_table(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    mode: WriteMode = "replace",
    is_grouped: bool = False,
    **options: str,
) -> None:
    """Write a DataFrame as a Parquet table.

    ``replace`` overwrites the whole table, ``replace_partitions`` overwrites only the partitions
    present in ``rows``, and ``append`` keeps existing data. Rows are first shuffled by the partition
    columns, unless ``is_grouped`` indicates that they are already clustered that way.
    """
    save_mode, overwrite_mode = _SPARK_MODES[mode]
    clustered_df = rows if is_grouped else group_by_folder(rows, partition_by)
    output_df = (
        with_settings(clustered_df, PARALLEL_WRITE) if partition_by else clustered_df
    )
    writer = output_df.write.options(partitionOverwriteMode=overwrite_mode, **options)
    writer.parquet(location, save_mode, list(partition_by), compression="snappy")


def get_file_prefix_options(prefix: str) -> dict[str, str]:
    """Return write options that prefix appended file names so that a retry can identify them."""
    return {
        "mapreduce.output.basename": prefix,
        # A unique attempt ID prevents committing task output left behind by a failed write.
        "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31),
    }


def publish_table(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    name: str | None = None,
    is_grouped: bool = False,
) -> DataFrame:
    """Overwrite a table and read it back, registering it in the catalog if ``name`` is given."""
    spark = rows.sparkSession
    write_table(rows, location, partition_by, is_grouped=is_grouped)
    if name is not None:
        catalog.register_table(spark, name, location, rows.schema, partition_by)
    return read_parquet(spark, location, rows.schema)


def publish_bucketed_table(
    rows: DataFrame, buckets: BucketSpec, name: str | None = None
) -> DataFrame:
    """Like ``publish_table``, but write one file per partition and bucket.

    ``rows`` should be clustered by the partition columns, which must come last in the schema. ``name``
    is registered as a non-bucketed table so that readers are not limited to one task per bucket.
    """
    spark = rows.sparkSession
    location = buckets.location
    partition_by = buckets.partition_by
    if rows.columns[-len(partition_by) :] != list(partition_by):
        raise ValueError(f"the last columns must be {', '.join(partition_by)}")
    layout = (buckets.key, buckets.count, partition_by)
    with catalog.bucketed_table(
        spark, location, rows.schema, *layout
    ) as bucketed_table_name:
        with_settings(rows, _BUCKETED_WRITE).write.insertInto(
            bucketed_table_name, overwrite=True
        )
    if name is not None:
        catalog.register_table(spark, name, location, rows.schema, partition_by)
    return read_parquet(spark, location, rows.schema)


def stage_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in the shared scratch directory and read it back.

    For large tables such as sales, this outperforms a checkpoint: columnar storage is much
    smaller and allows column pruning in downstream reads.
    """
    return publish_table(rows, f"{storage.create_scratch_dir(rows.sparkSession)}/rows")


def stage_in_small_splits(rows: DataFrame) -> DataFrame:
    """Like ``stage_table``, but with input splits small enough to group or sort in memory."""
    spark = rows.sparkSession
    location = f"{storage.create_scratch_dir(spark)}/rows"
    write_table(rows, location, **_SMALL_ROW_GROUPS)
    return bind_to_session(
        read_parquet(clone_small_task_session(spark), location, rows.schema), spark
    )


def export_csv(rows: DataFrame, location: str) -> None:
    """Overwrite ``location`` with CSV files that include headers, preserving sort order across files."""
    rows.write.options(**CSV_DIALECT).csv(location, mode="overwrite")
