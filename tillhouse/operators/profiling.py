"""Data profiling for any table: null counts, distributions and correlations.

Operators that need quantiles or a range read their input more than once, so give them a stored
or checkpointed table.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions import money, statistics
from tillhouse.functions.columns import quoted
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.sources.tables import create_empty_df, create_literal_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null count, in a single scan."""
    row_count = F.count("*")
    column_stats = []
    for position, (name, type_name) in enumerate(df.dtypes, start=1):
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(type_name).alias("data_type"),
                row_count.alias("row_count"),
                (row_count - F.count(quoted(name))).alias("null_count"),
            )
        )
    return aggregate_to_rows(df, column_stats).withColumn(
        "null_pct", money.percentage("null_count", "row_count")
    )


def numeric_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation, range and exact quartiles."""
    values = {name: F.col(name).cast("double") for name in features}
    feature_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean_value"),
            statistics.stddev(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        for name, value in values.items()
    ]
    unpivoted_df = df.withColumns(values).unpivot(
        [], list(features), "feature", "value"
    )
    quartiles_df = exact_quantiles(unpivoted_df, "value", QUARTILES, by=["feature"])
    return (
        aggregate_to_rows(df, feature_stats)
        .join(quartiles_df, "feature", "left")
        .select(
            "feature",
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered feature pair over pairwise-complete rows."""
    upper_triangle_df = _pair_statistics(
        df, list(combinations_with_replacement(features, 2))
    )
    pair = F.array("feature_a", "feature_b")
    symmetric_pairs = F.explode(F.array_distinct(F.array(pair, F.reverse(pair))))
    return upper_triangle_df.withColumn("pair", symmetric_pairs).selectExpr(
        "pair[0] AS feature_a", "pair[1] AS feature_b", "pair_count", "correlation"
    )


def rank_features(
    df: DataFrame, features: Sequence[str], target: str, top_k: int
) -> DataFrame:
    """Rank features by absolute correlation with ``target`` and flag the ``top_k`` as selected."""
    # Round so that correlations differing only by floating-point error tie; break ties by name.
    abs_correlation = F.round(F.abs("correlation"), 12)
    rank_window = Window.orderBy(abs_correlation.desc_nulls_last(), "feature")
    is_selected = (F.col("feature_rank") <= top_k) & F.col("correlation").isNotNull()
    return (
        _pair_statistics(df, [(name, target) for name in features])
        .selectExpr(
            "feature_a AS feature", "variance_a AS feature_variance", "correlation"
        )
        .withColumn("feature_rank", F.row_number().over(rank_window))
        .withColumn("is_selected", is_selected)
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count values in equal-width bins over their range; the last bin includes its upper edge.

    If all values are equal, the range is first widened by 0.5 on each side.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        schema = "bin_no int, bin_low double, bin_high double, value_count bigint"
        return create_empty_df(df.sparkSession, schema)
    if low == high:
        low, high = low - 0.5, high + 0.5

    edges = [low + (high - low) * step / bins for step in range(bins)] + [float(high)]
    bin_stats = []
    for bin_no in range(1, bins + 1):
        upper_bound = edges[bin_no] if bin_no < bins else math.inf
        in_bin = (F.col(column) >= edges[bin_no - 1]) & (F.col(column) < upper_bound)
        bin_stats.append(
            F.struct(
                F.lit(bin_no).alias("bin_no"),
                F.lit(edges[bin_no - 1]).alias("bin_low"),
                F.lit(edges[bin_no]).alias("bin_high"),
                F.count_if(in_bin).alias("value_count"),
            )
        )
    return aggregate_to_rows(df, bin_stats)


def box_statistics(
    df: DataFrame, column: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per group: exact quartiles, whiskers and outlier count.

    Whiskers reach the outermost values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    values_df = df.select(*by, column).dropna(subset=column)
    quartiles_df = storage.checkpoint(exact_quantiles(values_df, column, QUARTILES, by))
    fence_offset = (F.col("p75") - F.col("p25")) * iqr_multiplier
    is_inlier = F.col(column).between(
        F.col("p25") - fence_offset, F.col("p75") + fence_offset
    )
    return (
        lookup_join(values_df, quartiles_df, by, "inner", null_safe=True)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.count("*").alias("value_count"),
            F.min(F.when(is_inlier, F.col(column))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col(column))).alias("whisker_high"),
            F.count_if(~is_inlier).alias("outlier_count"),
        )
    )


def aggregate_to_rows(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in one pass and return one row each, even for empty input."""
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def _pair_statistics(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the count, variance and correlation for each column pair in a single scan.

    Groups by pair, because a single wide aggregation is too large for code generation.
    """
    schema = "feature_a string, feature_b string, a double, b double"
    # Null placeholders do not affect the aggregates, but keep each pair when the input is empty.
    placeholders_df = create_literal_df(
        df.sparkSession, [(*pair, None, None) for pair in pairs], schema
    )
    pair_structs = [
        F.struct(F.lit(a), F.lit(b), F.col(a), F.col(b)).cast(placeholders_df.schema)
        for a, b in pairs
    ]
    return (
        placeholders_df.union(df.select(F.inline(F.array(*pair_structs))))
        .groupBy("feature_a", "feature_b")
        .agg(
            F.regr_count("a", "b").alias("pair_count"),
            statistics.variance("a").alias("variance_a"),
            statistics.correlation("a", "b").alias("correlation"),
        )
    )
