"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays scale with the size of the input text, so this bounds worker memory.
SLICE_BYTES = 2 << 20


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: Column,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_columns)`` as an Arrow UDF on about ``slice_bytes`` of text per call.

    Null texts become empty strings, and a text larger than a slice is not split. Only the given
    columns are serialized to Python, so other columns are unaffected and can be pruned.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, stop in split_by_byte_size(columns[0], slice_bytes):
                yield func(*(column[start:stop] for column in columns))

    add_library_to_worker_path(SparkSession.active())
    non_null_text = F.coalesce(text.cast("string"), F.lit(""))
    return F.arrow_udf(process_batches, from_arrow_type(return_type))(
        non_null_text, *extra_columns
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after making this library importable on the workers."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames and apply ``func`` for each key present on both sides.

    The caller must bound the number of rows per key and use the same key types on both sides.
    """

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            func(left_group, right_group)
            if len(left_group) and len(right_group)
            else pa.table({})
        )

    add_library_to_worker_path(left_df.sparkSession)
    # Re-alias the columns to avoid ambiguous references when both sides share a lineage.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*keys) for df in (left_df, right_df)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(process_cogroup, schema)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library's location on the driver to the Python workers' ``PYTHONPATH``.

    This is sufficient on a single machine. On a cluster, install the library or ship it with
    ``--py-files``; the extra path entry is harmless there.
    """
    environment = spark.sparkContext.environment
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, root])


def split_by_byte_size(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges, each holding at most ``max_bytes`` or one oversized row."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield start, stop
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of ``texts`` and its offsets. The input must not contain nulls."""
    texts = texts.cast(pa.binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray | pa.Buffer,
    offsets: np.ndarray,
    data_type: pa.DataType = pa.string(),
) -> pa.Array:
    """Build an Arrow array without copying the data; the inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all segments, in order."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices
