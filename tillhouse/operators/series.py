"""Revenue time series per region.

Sales are always pre-aggregated to one row per region and day. Window functions then run over
daily rows, so a region with a large share of the sales does not cause skew.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions import money
from tillhouse.operators.joins import lookup_join

REGION_DAY_KEYS = ("region", "sale_date")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and min/max amounts per sale date and region, keeping null keys."""
    return sales.groupBy(F.col("transaction_date").alias("sale_date"), "region").agg(
        F.count("*").alias("order_count"),
        money.total().alias("revenue"),
        F.min("total_amount").alias("min_transaction"),
        F.max("total_amount").alias("max_transaction"),
    )


def combine_daily_revenue(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the ``daily_revenue`` aggregates of two disjoint sets of sales."""
    return (
        left.unionByName(right)
        .groupBy("sale_date", "region")
        .agg(
            F.sum("order_count").alias("order_count"),
            money.total("revenue").alias("revenue"),
            F.min("min_transaction").alias("min_transaction"),
            F.max("max_transaction").alias("max_transaction"),
        )
    )


def with_rolling_revenue(sales: DataFrame, days: int = 30) -> DataFrame:
    """Add the region's rolling sum and mean of sale amounts to each sale.

    The window covers the sale date and the preceding ``days`` days. Undated sales are
    aggregated with their region's other undated sales.
    """
    # A range frame groups rows with a null date together, separately from all dated rows.
    window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-days, 0)
    )
    revenue = F.sum("revenue").over(window)
    orders = F.sum("order_count").over(window)
    rolling_stats = daily_revenue(sales).select(
        *REGION_DAY_KEYS,
        revenue.alias(f"rolling_sum_{days}d"),
        money.ratio(revenue, orders).alias(f"rolling_avg_{days}d"),
    )
    keyed_sales = sales.withColumnRenamed("transaction_date", "sale_date")
    return lookup_join(
        keyed_sales,
        storage.checkpoint(rolling_stats),
        REGION_DAY_KEYS,
        "inner",
        null_safe=True,
    )


def detect_revenue_drops(
    daily_totals: DataFrame, threshold: float = 0.5, baseline_days: int = 7
) -> DataFrame:
    """Return the days on which a region's revenue fell below ``threshold`` times its trailing mean.

    ``daily_totals`` is a stored or checkpointed ``daily_revenue`` result. Days without sales count
    as 0, and only days with a full baseline period are evaluated. Null dates and regions are
    excluded.
    """
    valid_totals = daily_totals.dropna(subset=list(REGION_DAY_KEYS))
    first_day, last_day = valid_totals.agg(
        F.min("sale_date"), F.max("sale_date")
    ).first()
    in_evaluation_range = F.col("sale_date").between(
        F.date_add(F.lit(first_day).cast("date"), baseline_days),
        F.lit(last_day).cast("date"),
    )

    # Each day's revenue contributes to that day and to the baselines of the following days. A day
    # with no contributions has a baseline of 0 and cannot drop, so no date spine is needed.
    lag, amount = F.col("lag"), F.col("revenue")
    with_baseline = (
        valid_totals.withColumn(
            "lag", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .withColumns(
            {"own": F.when(lag == 0, amount), "earlier": F.when(lag > 0, amount)}
        )
        .groupBy("region", F.date_add("sale_date", lag).alias("sale_date"))
        .agg(
            F.zeroifnull(money.total("own")).alias("own"),
            money.total("earlier").alias("earlier"),
        )
    )
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    is_drop = money.compute_as_decimal(
        lambda revenue, baseline_sum: revenue * (baseline_days * denominator)
        < baseline_sum * numerator,
        "own",
        "earlier",
    )
    shortfall = money.compute_as_decimal(
        lambda revenue, baseline_sum: baseline_sum - revenue * baseline_days,
        "own",
        "earlier",
    )
    return with_baseline.filter(in_evaluation_range & is_drop).select(
        *REGION_DAY_KEYS,
        F.col("own").alias("revenue"),
        money.ratio("earlier", F.lit(baseline_days)).alias("baseline"),
        money.percentage(shortfall, "earlier").alias("drop_pct"),
    )
