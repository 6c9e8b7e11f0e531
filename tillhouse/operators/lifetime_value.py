"""Twelve-month customer lifetime value (CLV) from past spend, and marketing recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.bands import Bins
from tillhouse.operators.joins import with_group_totals
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.segments import AT_RISK

# The marketing action for each range of twelve-month CLV.
STANDARD_CARE = "Standard Care"
RETENTION_FOCUS = "Retention Focus"
CARE_LEVELS = Bins(
    (150, 300, 500),
    (STANDARD_CARE, "Growth Potential", "Premium Care", "VIP Treatment"),
    edge_in_lower=True,
)

DAYS_PER_YEAR = 365


def with_clv_estimate(customers_df: DataFrame, cap_quantile: float = 0.95) -> DataFrame:
    """Add ``days_active``, ``uncapped_clv`` and ``clv_12_months``.

    The estimate annualizes total spend over the days since the last purchase (at least one), and
    is capped at the exact ``cap_quantile`` quantile of all customers. ``customers_df`` is read more
    than once, so it should be stored or checkpointed.
    """
    days_active = F.greatest("days_since_purchase", F.lit(1))
    # Multiply as decimals first so floating-point error does not shift a value off a threshold.
    scaled_spend = money.compute_as_decimal(
        lambda spent: spent * DAYS_PER_YEAR, "total_spent"
    )
    clv_df = customers_df.withColumns(
        {
            "days_active": days_active,
            "uncapped_clv": money.ratio(scaled_spend, days_active),
        }
    )
    cap = exact_quantiles(clv_df, "uncapped_clv", {"cap": cap_quantile}).first()["cap"]
    return clv_df.withColumn(
        "clv_12_months", F.least("uncapped_clv", F.lit(cap).cast("double"))
    )


def with_recommendation(customers_df: DataFrame, clv_column: str) -> DataFrame:
    """Add ``segment_avg_clv``, ``clv_vs_segment_avg`` and ``recommendation`` for a CLV column.

    Customers without a segment form one group. At-risk customers in the standard care tier get a
    retention campaign instead.
    """
    care_level = CARE_LEVELS.of(clv_column)
    needs_retention = (care_level == STANDARD_CARE) & (
        F.col("segment_label") == AT_RISK
    )
    enriched_df = with_group_totals(
        customers_df, ["segment_label"], segment_avg_clv=F.avg(clv_column)
    )
    return enriched_df.withColumns(
        {
            "clv_vs_segment_avg": money.ratio(clv_column, "segment_avg_clv"),
            "recommendation": F.when(needs_retention, RETENTION_FOCUS).otherwise(
                care_level
            ),
        }
    )


def value_by_segment(customers_df: DataFrame, clv_column: str) -> DataFrame:
    """Return the customer count, total spend and mean, min, max and total CLV per segment."""
    aggregations = {
        "mean_clv": F.avg,
        "min_clv": F.min,
        "max_clv": F.max,
        "sum_clv": F.sum,
    }
    return customers_df.groupBy("segment_label").agg(
        F.count("*").alias("customer_count"),
        money.total("total_spent").alias("total_spent"),
        *(
            F.round(agg_func(clv_column), 2).alias(name)
            for name, agg_func in aggregations.items()
        ),
    )
