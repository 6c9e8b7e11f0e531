"""Read Parquet footer metadata for directories whose files have different schemas.

Spark merges footers but does not expose them per file, so this module reads them through the
cluster's file systems. Only a few kilobytes are fetched per file, and no row data is read.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillhouse import storage
from tillhouse.sources.files import list_file_paths

# A Parquet file ends with a 4-byte footer length and a 4-byte magic number.
_TRAILER_BYTES = 8


@dataclass(frozen=True)
class ParquetLayout:
    """A file's column names and Arrow types, and the physical types of its leaf columns."""

    columns: tuple[tuple[str, pa.DataType], ...]
    stored_as: tuple[str, ...]


@dataclass(frozen=True)
class ParquetFooter:
    """A file's layout, row count and column chunk codecs, or the error if it is unreadable."""

    path: str
    layout: ParquetLayout | None = None
    row_count: int = 0
    codecs: frozenset[str] = frozenset()
    error: str | None = None


def read_footers(
    spark: SparkSession, location: str, pattern: str = "*"
) -> list[ParquetFooter]:
    """Return a ``ParquetFooter`` for each file under a directory, including empty files."""
    return storage.parallel_map(
        partial(_read_footer, spark), list_file_paths(spark, location, pattern)
    )


def group_by_layout(footers: Iterable[ParquetFooter]) -> list[list[ParquetFooter]]:
    """Group footers by layout so that Spark can read each group's files together."""
    groups = defaultdict(list)
    for footer in footers:
        groups[footer.layout].append(footer)
    return list(groups.values())


# Many files share the same few layouts, so cache one instance per layout.
_cached_layout = cache(ParquetLayout)


def _read_footer(spark: SparkSession, path: str) -> ParquetFooter:
    try:
        footer_length = int.from_bytes(
            storage.read_tail(spark, path, _TRAILER_BYTES)[:4], "little"
        )
        metadata = pq.read_metadata(
            pa.BufferReader(
                storage.read_tail(spark, path, footer_length + _TRAILER_BYTES)
            )
        )
        columns = tuple(
            (field.name, field.type) for field in metadata.schema.to_arrow_schema()
        )
    except (pa.ArrowException, OSError, EOFError, Py4JJavaError) as error:
        return ParquetFooter(path, error=str(getattr(error, "java_exception", error)))
    leaf_indices = range(metadata.num_columns)
    row_groups = map(metadata.row_group, range(metadata.num_row_groups))
    return ParquetFooter(
        path,
        _cached_layout(
            columns,
            tuple(metadata.schema.column(i).physical_type for i in leaf_indices),
        ),
        metadata.num_rows,
        frozenset(
            row_group.column(i).compression
            for row_group in row_groups
            for i in leaf_indices
        ),
    )
