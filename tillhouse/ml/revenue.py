"""Forecasting and anomaly detection for daily revenue by region.

Both take ``daily_revenue`` rows and fit all regions at once, using aggregates and windows bounded
by the date range. Rows with a null date or region are dropped, and days without sales count as 0.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.series import REGION_DAY_KEYS

# Factors converting median and mean absolute deviation to standard deviation, assuming normality.
_SIGMA_PER_MEDIAN_DEVIATION = 1.4826
_SIGMA_PER_MEAN_DEVIATION = 1.2533
# Pseudo-count, in weeks, that shrinks each weekday factor towards 1 to stabilize short histories.
_NEUTRAL_WEEKS = 2


def forecast(
    daily: DataFrame,
    start: date,
    days: int = 30,
    half_life_days: float = 28,
    trend_damping: float = 0.95,
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using only earlier data, and include actual revenue.

    Revenue is modelled as a weekday factor times a level with a damped trend. Level and trend are
    fitted by weighted least squares, with weights that halve every ``half_life_days``.
    """
    valid_df = daily.dropna(subset=list(REGION_DAY_KEYS))
    models = _fit_trends(
        valid_df.filter(F.col("sale_date") < start), start, half_life_days
    )

    step = F.col("step")
    damped_steps = (
        trend_damping * (1 - F.pow(trend_damping, step)) / (1 - trend_damping)
    )
    factor = F.coalesce(F.get("factors", F.weekday("sale_date")), F.lit(1.0))
    prediction = (F.col("level") + F.col("slope") * damped_steps) * factor
    return (
        models.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .withColumn("sale_date", F.date_add(F.lit(start), step - 1))
        .join(
            valid_df.select(*REGION_DAY_KEYS, "revenue"), list(REGION_DAY_KEYS), "left"
        )
        .select(
            "region",
            F.col("sale_date").alias("forecast_date"),
            F.zeroifnull("revenue").cast("double").alias("actual_revenue"),
            F.greatest(prediction, F.lit(0.0)).alias("forecast_revenue"),
        )
    )


def detect_anomalies_before(
    daily: DataFrame, as_of: date, threshold: float = 3.5, history_days: int = 1096
) -> DataFrame:
    """Run ``detect_anomalies`` on the ``history_days`` before ``as_of``; leave other days unscored.

    Bounding the range means a mistyped year adds one row instead of decades of zero-filled days.
    """
    valid_df = daily.dropna(subset=list(REGION_DAY_KEYS))
    in_range = F.datediff(F.lit(as_of), "sale_date").between(1, history_days)
    unscored = valid_df.filter(~in_range).selectExpr(
        *REGION_DAY_KEYS, "revenue", "false AS is_anomaly"
    )
    scored = detect_anomalies(valid_df.filter(in_range), threshold)
    return scored.unionByName(unscored, allowMissingColumns=True)


def detect_anomalies(
    daily: DataFrame, threshold: float = 3.5, trend_days: int = 14
) -> DataFrame:
    """Score each region's daily revenue against its weekly seasonality and local trend.

    Expected revenue is the weekday factor times the rolling median level over ``trend_days`` on
    either side. Medians prevent outliers from distorting the baseline.
    ``anomaly_score`` is the residual in robust standard deviations, on a square-root scale
    because the noise in a sales total grows with its square root. ``direction`` is spike or drop
    for scores beyond ``threshold``.
    """
    valid_df = daily.dropna(subset=list(REGION_DAY_KEYS))
    end_date = valid_df.agg(F.max("sale_date")).first()[0]
    region_window = Window.partitionBy("region")
    weekday_window = Window.partitionBy("region", F.weekday("sale_date"))
    rolling_window = region_window.orderBy("sale_date").rowsBetween(
        -trend_days, trend_days
    )

    def rolling_median(value: Column) -> Column:
        values = F.sort_array(F.collect_list(value).over(rolling_window))
        return F.get(values, (F.array_size(values) / 2).cast("int"))

    revenue = F.col("revenue")
    residual = F.sqrt("revenue") - F.sqrt("expected_revenue")
    factor = F.coalesce(
        F.nullifzero(F.median("relative").over(weekday_window)), F.lit(1.0)
    )
    # If most days have no sales, the median residual is 0; use the mean of the nonzero ones.
    robust_stddev = F.coalesce(
        F.nullifzero(F.median("miss").over(region_window))
        * _SIGMA_PER_MEDIAN_DEVIATION,
        F.avg(F.nullifzero("miss")).over(region_window) * _SIGMA_PER_MEAN_DEVIATION,
    )
    score = F.col("anomaly_score")
    return (
        _fill_missing_days(valid_df, F.lit(end_date).cast("date"))
        .withColumn("relative", F.try_divide(revenue, rolling_median(revenue)))
        .withColumn("factor", factor)
        .withColumn(
            "expected_revenue",
            F.col("factor") * rolling_median(revenue / F.col("factor")),
        )
        .withColumn("miss", F.abs(residual))
        .withColumn(
            "anomaly_score", F.zeroifnull(F.try_divide(residual, robust_stddev))
        )
        .select(
            *REGION_DAY_KEYS,
            "revenue",
            "expected_revenue",
            "anomaly_score",
            (F.abs(score) > threshold).alias("is_anomaly"),
            F.when(score > threshold, "spike")
            .when(score < -threshold, "drop")
            .alias("direction"),
        )
    )


def _fit_trends(history: DataFrame, start: date, half_life_days: float) -> DataFrame:
    """Fit each region's ``slope``, weekday ``factors`` and ``level`` on the day before ``start``."""
    weekday = F.weekday("sale_date")
    weekday_window = Window.partitionBy("region", weekday)
    relative_revenue = F.try_divide(
        "revenue", F.avg("revenue").over(Window.partitionBy("region"))
    )
    weeks = F.count("*").over(weekday_window) + _NEUTRAL_WEEKS
    with_factors = (
        _fill_missing_days(history, F.date_sub(F.lit(start), 1))
        .withColumn("relative", relative_revenue)
        .withColumn(
            "factor", (F.sum("relative").over(weekday_window) + _NEUTRAL_WEEKS) / weeks
        )
    )

    time = (F.datediff("sale_date", F.lit(start)) + 1).cast("double")
    level = F.col("revenue") / F.col("factor")
    weight = F.pow(2.0, time / half_life_days)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    mean_time = weighted_mean(time)
    mean_level = weighted_mean(level)
    covariance = weighted_mean(time * level) - mean_time * mean_level
    # Regularize by adding (7 days)^2 to the time variance, so a few days cannot imply a steep trend.
    slope = covariance / (weighted_mean(time * time) - mean_time * mean_time + 7**2)
    factors = [
        F.max(F.when(weekday == day_index, F.col("factor"))) for day_index in range(7)
    ]
    return with_factors.groupBy("region").agg(
        (mean_level - slope * mean_time).alias("level"),
        slope.alias("slope"),
        F.array(*factors).alias("factors"),
    )


def _fill_missing_days(daily: DataFrame, end_date: Column) -> DataFrame:
    """Fill missing dates with zero revenue, from each region's first sale through ``end_date``."""
    next_sale_date = F.lead("sale_date").over(
        Window.partitionBy("region").orderBy("sale_date")
    )
    exploded_dates = F.posexplode(F.sequence("sale_date", "until")).alias(
        "gap", "sale_date"
    )
    filled_revenue = F.when(
        F.col("gap") == 0, F.col("revenue").cast("double")
    ).otherwise(0.0)
    return (
        daily.withColumn("until", F.coalesce(F.date_sub(next_sale_date, 1), end_date))
        .select("region", exploded_dates, "revenue")
        .select(*REGION_DAY_KEYS, filled_revenue.alias("revenue"))
    )
