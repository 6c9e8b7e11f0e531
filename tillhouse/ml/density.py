"""Density-based clustering on a grid, based on DENCLUE (Hinneburg and Keim, 1998).

Rows are binned into grid cells, which avoids pairwise comparisons. Hill climbing on the smoothed
density assigns each cell to a peak, and cells that share a peak form a cluster. The number of
clusters is inferred from the data, and work after the initial count scales only with the cells.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.operators.joins import lookup_join

OUTLIER = -1


def with_density_cluster(
    df: DataFrame,
    features: Sequence[str],
    cell_width: float = 0.5,
    noise_level: float = 0.01,
    min_cluster_share: float = 0.01,
) -> DataFrame:
    """Add ``cluster``, numbered from 0 in descending order of size, and ``is_outlier``.

    ``features`` should be a few standardized columns of a stored or checkpointed table. A row is
    an outlier (cluster -1) if its cell's density is below ``noise_level`` times the maximum, or
    if its peak accounts for less than ``min_cluster_share`` of all rows.
    """
    axes = [f"_axis_{index}" for index in range(len(features))]
    binned = df.withColumns(
        {
            axis: F.floor(F.col(feature) / cell_width)
            for axis, feature in zip(axes, features)
        }
    )
    cells = storage.checkpoint(_with_density(binned.groupBy(*axes).count(), axes))
    row_count, max_density = cells.agg(F.sum("count"), F.max("density")).first()
    dense_cells = cells.filter(F.col("density") >= noise_level * (max_density or 0))
    cell_peaks = _resolve_density_peaks(
        _with_densest_neighbour(dense_cells, axes), axes
    )

    # At most 1 / min_cluster_share peaks pass the filter, so the window and broadcast stay small.
    clusters = (
        cell_peaks.groupBy("peak")
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") >= min_cluster_share * (row_count or 0))
        .withColumn(
            "cluster", F.row_number().over(Window.orderBy(F.desc("size"), "peak")) - 1
        )
    )
    cell_clusters = cell_peaks.join(F.broadcast(clusters), "peak").select(
        *axes, "cluster"
    )
    return (
        lookup_join(binned, storage.checkpoint(cell_clusters), axes)
        .withColumn("is_outlier", F.col("cluster").isNull())
        .fillna(OUTLIER, "cluster")
        .drop(*axes)
    )


def _explode_to_neighbours(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Explode each cell to its own and all adjacent coordinates; ``steps`` counts shifted axes."""
    exploded = cells.withColumns({"origin": F.struct(*axes), "steps": F.lit(0)})
    for axis in axes:
        exploded = exploded.withColumn(
            "shift", F.explode(F.lit([-1, 0, 1]))
        ).withColumns(
            {
                axis: F.col(axis) + F.col("shift"),
                "steps": F.col("steps") + F.abs("shift"),
            }
        )
    return exploded


def _centre_cell_count() -> Column:
    """Aggregate ``_explode_to_neighbours`` rows to the centre cell's count, or null if absent."""
    return F.max(F.when(F.col("steps") == 0, F.col("count"))).alias("count")


def _with_density(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    density = F.sum(F.col("count") * F.pow(0.5, "steps")).alias("density")
    return (
        _explode_to_neighbours(cells, axes)
        .groupBy(*axes)
        .agg(_centre_cell_count(), density)
        .dropna()
    )


def _with_densest_neighbour(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    densest = F.max(F.struct("density", "origin"))["origin"].alias("peak")
    return (
        _explode_to_neighbours(cells, axes)
        .groupBy(*axes)
        .agg(_centre_cell_count(), densest)
        .dropna()
    )


def _resolve_density_peaks(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Find each cell's peak by pointer jumping until convergence; each pass halves every path."""
    cells = storage.checkpoint(cells)
    while True:
        pointers = cells.select(
            F.struct(*axes).alias("peak"), F.col("peak").alias("further")
        )
        joined = storage.checkpoint(cells.join(pointers, "peak"))
        cells = joined.select(*axes, "count", F.col("further").alias("peak"))
        if joined.filter(F.col("peak") != F.col("further")).isEmpty():
            return cells
