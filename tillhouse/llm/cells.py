"""Partition a large set of vectors into cells to prune comparisons in similarity search.

Each vector is assigned to the centroid with the largest dot product, so cell boundaries are
hyperplanes. The distance between two unit vectors on opposite sides of a hyperplane is at least
the sum of their distances to it. If a matching pair spans two cells, one vector must therefore lie
within half the match radius of the boundary, so replicating only those vectors misses no pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.llm.batches import map_cogroups, lengths_to_offsets
from tillhouse.operators.joins import lookup_join

# Cell sizes vary, so target half a shard per cell to make most cells fit in one shard.
_CELLS_PER_SHARD = 2
# Maximum centroids per task. Larger spaces get larger cells, which does not affect recall.
_MAX_CELLS = 20_000
_VECTORS_PER_STEP = 256
# Quantized centroids have exact dot products, so pruning is deterministic across machines.
_QUANTIZATION_SCALE = 1 << 16
_ROUNDING_TOLERANCE = 1e-7


def with_cells(vectors_df: DataFrame, shard_size: int, threshold: float) -> DataFrame:
    """Add ``cell`` and ``borders`` to a stored table of ``space``, unique ``key`` and ``vector``.

    Two vectors in a space with cosine similarity of at least ``threshold`` either share a cell,
    or one lists the other's cell in ``borders``. A space of up to ``shard_size`` vectors is one
    cell. Larger spaces are processed in blocks of about that size, with centroids replicated to
    each block. Vectors must be finite, nonzero and of equal dimension within a space.
    """
    block_counts_df = vectors_df.groupBy("space").agg(
        F.ceil(F.count("*") / shard_size).alias("blocks")
    )
    large_spaces_df = storage.checkpoint(block_counts_df.filter("blocks > 1"))
    single_cell_columns = {"cell": F.lit(0), "borders": F.array().cast("array<int>")}
    if large_spaces_df.isEmpty():
        return vectors_df.withColumns(single_cell_columns)

    joined_df = lookup_join(vectors_df, large_spaces_df, ["space"])
    multi_block_df = joined_df.filter("blocks > 1")
    n_blocks = F.col("blocks")
    key_hash = F.xxhash64("key")
    centroid_id = F.pmod(
        key_hash, F.least(_CELLS_PER_SHARD * n_blocks, F.lit(_MAX_CELLS))
    ).alias("number")
    min_key_vector = F.min_by("vector", "key").alias("vector")
    centroids_df = multi_block_df.groupBy("space", "blocks", centroid_id).agg(
        min_key_vector
    )

    def assign_block_cells(block: pa.Table, candidate_centroids: pa.Table) -> pa.Table:
        centroids = prune_centroids(
            unit_vectors(candidate_centroids.sort_by("number")), threshold
        )
        cells, borders = assign_cells(unit_vectors(block), centroids, threshold)
        output_table = block.drop_columns(["blocks", "block"])
        return output_table.append_column("cell", cells).append_column(
            "borders", borders
        )

    schema = f"{vectors_df.schema.toNullable().toDDL()}, cell int, borders array<int>"
    salted_df = multi_block_df.withColumn("block", F.pmod(key_hash, n_blocks))
    replicated_centroids_df = storage.checkpoint(centroids_df).withColumn(
        "block", explode_range("blocks")
    )
    assigned_df = storage.checkpoint(
        map_cogroups(
            salted_df,
            replicated_centroids_df,
            ["space", "block"],
            assign_block_cells,
            schema,
        )
    )
    return (
        joined_df.filter("blocks IS NULL")
        .drop("blocks")
        .withColumns(single_cell_columns)
        .unionByName(assigned_df)
    )


def explode_range(count_column: str) -> Column:
    """Explode a row into one row per integer from 0 up to, but excluding, ``count_column``."""
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def unit_vectors(table: pa.Table) -> np.ndarray:
    """Return the ``vector`` column as a float64 matrix with L2-normalized rows."""
    vectors = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def prune_centroids(candidates: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids close to an earlier one to avoid splitting dense clusters across cells."""
    centroids = np.round(candidates * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    similarity_cutoff = np.cos(min(np.pi, 2 * np.arccos(threshold)))
    is_redundant = np.zeros(len(centroids), bool)
    for start in range(0, len(centroids), _VECTORS_PER_STEP):
        stop = start + _VECTORS_PER_STEP
        is_close = centroids[start:stop] @ centroids[:stop].T >= similarity_cutoff
        is_redundant[start:stop] = np.tril(is_close, start - 1).any(axis=1)
    return centroids[~is_redundant]


def assign_cells(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> tuple[pa.Array, pa.ListArray]:
    """Return each unit vector's cell and other cells with a boundary within half the match radius."""
    half_radius = np.sqrt(2 - 2 * threshold) / 2
    squared_norms = (centroids**2).sum(axis=1)
    cells, border_counts, borders = [], [], []
    for start in range(0, len(vectors), _VECTORS_PER_STEP):
        dot_products = vectors[start : start + _VECTORS_PER_STEP] @ centroids.T
        cell_ids = dot_products.argmax(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(
                squared_norms[cell_ids, None]
                + squared_norms
                - 2 * centroids[cell_ids] @ centroids.T,
                0,
            )
        )
        is_near_border = (
            dot_products.max(axis=1, keepdims=True) - dot_products
            <= half_radius * centroid_distances + _ROUNDING_TOLERANCE
        )
        is_near_border[np.arange(len(cell_ids)), cell_ids] = False
        cells.append(cell_ids)
        border_counts.append(is_near_border.sum(axis=1))
        borders.append(np.nonzero(is_near_border)[1].astype(np.int32))
    offsets = lengths_to_offsets(np.concatenate(border_counts)).astype(np.int32)
    return (
        pa.array(np.concatenate(cells), pa.int32()),
        pa.ListArray.from_arrays(offsets, np.concatenate(borders)),
    )
