"""Repair Parquet files in place so that they are compatible with all readers.

Files are grouped by footer schema. Spark reads and casts each group, splitting large files, and
stages the result next to the source directory. A file is replaced only if its repaired copy has
the same row count. The original is moved to ``LOCATION.repair`` and never deleted.
"""

import hashlib
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse import storage
from tillhouse.functions.columns import quoted
from tillhouse.functions.dates import utc_date
from tillhouse.session import clone_session
from tillhouse.sinks.tables import publish_table, write_table
from tillhouse.sources.files import strip_scheme_and_host, source_path
from tillhouse.sources.footers import ParquetFooter, group_by_layout, read_footers
from tillhouse.sources.tables import MAX_FILES_PER_BATCH, create_literal_df

REPAIRED = "repaired"
UNCHANGED = "unchanged"
UNREADABLE = "unreadable"

_PORTABLE_TYPES = (pa.string(), pa.large_string(), pa.int64(), pa.float64(), pa.bool_())
_PERMISSIVE_READ_SETTINGS = {
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.caseSensitive": "true",
}
_NANOSECONDS_PER_DAY = 86_400 * 10**9
_SOURCE_FILE_COLUMN = "repair_of_file"


def repair_parquet_files(spark: SparkSession, location: str) -> DataFrame:
    """Repair the ``.parquet`` files under a directory, then save and return each file's outcome.

    Timestamps become ``yyyy-MM-dd`` strings. String, bigint, double and boolean columns are kept.
    All other columns become strings: JSON for nested types, and hexadecimal for binary values that
    are not valid UTF-8. Other files are left untouched. A file that cannot be fully read is
    reported with its ``error`` and skipped, whereas a write failure fails the job. After an
    interruption, the next run first completes any pending swaps.
    """
    work_dir = f"{location.rstrip('/')}.repair"
    _apply_pending_swaps(spark, work_dir)
    footers = read_footers(spark, location, "*.parquet")
    outcomes = {
        footer.path: (UNREADABLE if footer.error else UNCHANGED, footer.error)
        for footer in footers
    }
    for group in group_by_layout(filter(_needs_repair, footers)):
        for offset in range(0, len(group), MAX_FILES_PER_BATCH):
            batch, batch_id = (
                group[offset : offset + MAX_FILES_PER_BATCH],
                uuid.uuid4().hex,
            )
            errors = _stage_repaired_files(
                spark, batch, f"{work_dir}/staged/{batch_id}"
            )
            repaired_paths = [
                footer.path for footer in batch if footer.path not in errors
            ]
            storage.write_marker(
                spark,
                f"{work_dir}/swaps.json",
                {"step": batch_id, "paths": repaired_paths},
            )
            _apply_pending_swaps(spark, work_dir)
            outcomes |= {path: (UNREADABLE, error) for path, error in errors.items()}
            outcomes |= dict.fromkeys(repaired_paths, (REPAIRED, None))
    rows = [(path, *outcome) for path, outcome in outcomes.items()]
    outcomes_df = create_literal_df(
        spark, rows, "path string, outcome string, error string"
    )
    return publish_table(outcomes_df, f"{work_dir}/outcomes")


def get_repaired_schema(
    schema: StructType, partition_by: Sequence[str] = ()
) -> StructType:
    """Return the read schema for a repaired table. Partition columns keep their types."""
    preserved_types = (LongType(), DoubleType(), BooleanType())
    repaired_schema = StructType()
    for field in schema:
        is_preserved = field.name in partition_by or field.dataType in preserved_types
        repaired_schema.add(
            field.name, field.dataType if is_preserved else StringType()
        )
    return repaired_schema


def _needs_repair(footer: ParquetFooter) -> bool:
    if footer.error:
        return False
    is_portable = all(
        arrow_type in _PORTABLE_TYPES for _, arrow_type in footer.layout.columns
    )
    return not (is_portable and footer.codecs <= {"SNAPPY"})


def _stage_repaired_files(
    spark: SparkSession, footers: list[ParquetFooter], staging_dir: str
) -> dict[str, str]:
    """Stage each repaired file in its own partition and return errors by path for incomplete reads."""
    reader = clone_session(spark, _PERMISSIVE_READ_SETTINGS).read.options(
        ignoreCorruptFiles=True, recursiveFileLookup=True
    )
    try:
        source_df = reader.parquet(
            *(storage.escape_glob(footer.path) for footer in footers)
        )
    except AnalysisException as error:
        return {footer.path: error.getMessage() for footer in footers}
    arrow_types = dict(footers[0].layout.columns)
    columns = [
        _cast_to_portable_type(field, arrow_types[field.name]).alias(field.name)
        for field in source_df.schema
    ]
    repaired_df = source_df.select(
        *columns, F.sha2(source_path(), 256).alias(_SOURCE_FILE_COLUMN)
    )
    write_table(repaired_df, staging_dir, [_SOURCE_FILE_COLUMN], is_grouped=True)
    for footer in footers:
        if footer.row_count == 0:
            write_table(
                source_df.select(*columns).limit(0),
                f"{staging_dir}/{_get_staging_partition(footer.path)}",
            )

    counts_df = (
        spark.read.schema(f"{_SOURCE_FILE_COLUMN} string")
        .parquet(staging_dir)
        .groupBy(_SOURCE_FILE_COLUMN)
        .count()
    )
    staged_counts = {
        f"{_SOURCE_FILE_COLUMN}={digest}": count
        for digest, count in counts_df.collect()
    }
    return {
        footer.path: f"only {count} of {footer.row_count} rows can be read"
        for footer in footers
        if (count := staged_counts.get(_get_staging_partition(footer.path), 0))
        != footer.row_count
    }


def _cast_to_portable_type(field: StructField, arrow_type: pa.DataType) -> Column:
    column = F.col(quoted(field.name))
    spark_type = field.dataType
    if arrow_type in _PORTABLE_TYPES:
        return column
    if pa.types.is_timestamp(arrow_type) and spark_type == LongType():
        epoch_days = F.call_function("div", column, F.lit(_NANOSECONDS_PER_DAY))
        floor_adjustment = (column % _NANOSECONDS_PER_DAY < 0).cast("int")
        column = F.date_from_unix_date(epoch_days.cast("int") - floor_adjustment)
    elif isinstance(spark_type, TimestampType):
        column = utc_date(column)
    elif isinstance(spark_type, TimestampNTZType):
        column = column.cast("date")
    elif isinstance(spark_type, (ArrayType, MapType, StructType)):
        column = F.to_json(column, {"timeZone": "UTC", "ignoreNullFields": "false"})
    elif isinstance(spark_type, BinaryType):
        column = F.coalesce(F.try_validate_utf8(column.cast("string")), F.hex(column))
    return column.cast("string")


def _get_staging_partition(path: str) -> str:
    return f"{_SOURCE_FILE_COLUMN}={hashlib.sha256(strip_scheme_and_host(path).encode()).hexdigest()}"


def _apply_pending_swaps(spark: SparkSession, work_dir: str) -> None:
    """Apply the swaps recorded in ``swaps.json``. Each step is idempotent and safe to retry."""
    pending_swaps = storage.read_marker(spark, f"{work_dir}/swaps.json")
    if not pending_swaps:
        return

    def swap_file(path: str) -> None:
        partition_dir = (
            f"{work_dir}/staged/{pending_swaps['step']}/{_get_staging_partition(path)}"
        )
        if not (part_files := storage.find(spark, partition_dir, "part-*")):
            return
        backup_path = (
            f"{work_dir}/originals/{pending_swaps['step']}{strip_scheme_and_host(path)}"
        )
        if not storage.exists(spark, backup_path):
            storage.move(spark, path, backup_path)
        for part_file in part_files[:-1]:
            storage.move(
                spark,
                f"{partition_dir}/{part_file}",
                f"{path.removesuffix('.parquet')}-{part_file}",
            )
        storage.move(spark, f"{partition_dir}/{part_files[-1]}", path)

    storage.parallel_map(swap_file, pending_swaps["paths"])
    storage.write_marker(spark, f"{work_dir}/swaps.json", {})
