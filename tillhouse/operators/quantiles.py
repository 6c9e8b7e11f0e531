"""Exact quantiles of groups too large for one task.

Spark's ``percentile`` collects all of a group's distinct values in one buffer. Here a sketch
first bounds each quantile to at most 0.08% of a large group, and that range is split into
thousands of equal-width bins. Only the distinct values of the bin containing the quantile are
sorted; all others are just counted.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.operators.joins import with_group_totals

# The sketch's relative rank error is at most 1 / accuracy; the bounds allow three times that.
_ACCURACY = 10_000
_RANK_ERROR_MARGIN = 3
_SLICES = 16_384


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = _ACCURACY,
) -> DataFrame:
    """Return one row per group with a quantile column per named probability, ignoring nulls.

    A quantile is interpolated linearly at position ``probability * (n - 1)`` of the sorted values.
    ``df`` is read twice, so it should be stored or checkpointed. A higher ``accuracy`` makes
    the sketch larger and the sort smaller; it does not change the result.
    """
    values_df = df.select(*by, F.col(column).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    counts_df = storage.checkpoint(
        _count_values_near_quantiles(values_df, by, probabilities, accuracy)
    )
    position = F.col("_position")
    count = F.sum("_count")

    bin_key = F.struct(*by, "_name", "_slice")
    end_rank = F.sum(count).over(Window.partitionBy(*by, "_name").orderBy("_slice"))
    target_bins_df = (
        counts_df.groupBy(*by, "_name", "_slice", "_position")
        .agg((end_rank - count).alias("_start"), end_rank.alias("_end"))
        .filter(
            (F.col("_start") <= F.ceil(position)) & (F.floor(position) < F.col("_end"))
        )
        .select(bin_key.alias("_key"), "_start")
    )
    bin_window = Window.partitionBy("_key").orderBy("_value")
    ranked_df = (
        counts_df.withColumn("_key", bin_key)
        .join(target_bins_df.hint("shuffle_hash"), "_key")
        .withColumn("_end", F.col("_start") + count.over(bin_window))
    )

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (F.col("_end") - F.col("_count") <= rank) & (
            rank < F.col("_end")
        )
        return F.max(F.when(contains_rank, F.col("_value")))

    lower = get_value_at_rank(F.floor(position))
    upper = get_value_at_rank(F.ceil(position))
    quantiles_df = ranked_df.groupBy(*by, "_name", "_position").agg(
        (lower + (upper - lower) * (position - F.floor(position))).alias("_quantile")
    )
    return quantiles_df.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("_name") == name, F.col("_quantile"))).alias(name)
            for name in probabilities
        )
    )


def _count_values_near_quantiles(
    values_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Count each value near a quantile, collapsing values outside its bounds to -inf or +inf."""
    margin = _RANK_ERROR_MARGIN / accuracy
    bound_probabilities = [
        min(1.0, max(0.0, probability + offset))
        for probability in probabilities.values()
        for offset in (-margin, margin)
    ]
    with_bounds_df = with_group_totals(
        values_df,
        by,
        _size=F.count("*"),
        _edges=F.percentile_approx("_value", bound_probabilities, accuracy),
    )

    # In a small group the margin spans few ranks and may miss the quantile, so keep all values.
    value = F.col("_value")
    edges = F.col("_edges")
    is_large_group = F.col("_size") > 2 * accuracy
    bin_assignments = []
    for index, (name, probability) in enumerate(probabilities.items()):
        low, high = edges[2 * index], edges[2 * index + 1]
        sentinel = F.when(
            is_large_group, F.when(value < low, -math.inf).when(value > high, math.inf)
        )
        # ``width_bucket`` returns null for a zero-width range, so its few counts share a null bin.
        bin_assignments.append(
            F.struct(
                F.lit(name).alias("_name"),
                ((F.col("_size") - 1) * float(probability)).alias("_position"),
                F.width_bucket(value, low, high, _SLICES).alias("_slice"),
                F.coalesce(sentinel, value).alias("_value"),
            )
        )
    return (
        with_bounds_df.select(*by, F.inline(F.array(*bin_assignments)))
        .groupBy(*by, "_name", "_position", "_slice", "_value")
        .agg(F.count("*").alias("_count"))
    )
