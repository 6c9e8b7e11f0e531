"""Customer growth, cohort retention and survival analysis. Sales without a date are excluded.

The unpartitioned windows operate on one row per month or lifetime day, so their size is bounded
by the date range rather than the number of customers.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import month_label


def growth_rate(sales: DataFrame) -> DataFrame:
    """Compute new customers per month, their running total and month-over-month growth."""
    month_window = Window.orderBy("month_start")
    new_customer_counts = (
        _filter_dated_sales(sales)
        .groupBy("customer_id")
        .agg(F.trunc(F.min("transaction_date"), "month").alias("month_start"))
        .groupBy("month_start")
        .count()
    )
    # Fill gaps by expanding each month to cover any following months with no new customers.
    range_end = F.coalesce(
        F.add_months(F.lead("month_start").over(month_window), -1), "month_start"
    )
    month_range = F.sequence("month_start", "last_covered", F.expr("INTERVAL 1 MONTH"))
    months = (
        new_customer_counts.withColumn("last_covered", range_end)
        .select(F.posexplode(month_range).alias("gap", "month_start"), "count")
        .withColumn(
            "new_customers", F.when(F.col("gap") == 0, F.col("count")).otherwise(0)
        )
    )
    prev_count = F.lag("new_customers").over(month_window)
    return months.select(
        month_label("month_start").alias("month_year"),
        "new_customers",
        F.sum("new_customers").over(month_window).alias("total_customers"),
        money.percentage(F.col("new_customers") - prev_count, prev_count).alias(
            "growth_pct"
        ),
    )


def retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    sale_month = F.col("sale_month")
    cohort_start = F.col("cohort_start")
    customer_months = (
        _filter_dated_sales(sales)
        .groupBy(
            "customer_id", F.trunc("transaction_date", "month").alias("sale_month")
        )
        .agg(money.total().alias("spent"))
        .withColumn(
            "cohort_start", F.min(sale_month).over(Window.partitionBy("customer_id"))
        )
    )
    activity = customer_months.groupBy(cohort_start, sale_month).agg(
        F.count("*").alias("active_customers"), money.total("spent").alias("revenue")
    )
    # Every member is active in the first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort_start))
    return activity.select(
        month_label(cohort_start).alias("cohort_month"),
        F.months_between(sale_month, cohort_start).cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        money.percentage("active_customers", cohort_size).alias("retention_pct"),
        "revenue",
    )


def survival_curve(sales: DataFrame, as_of: date, churn_days: int = 90) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of customer lifetimes.

    Lifetime is the number of days from first to last purchase. Customers with no purchase for
    more than ``churn_days`` have churned; all others are right-censored.
    """
    first_sale = F.min("transaction_date")
    last_sale = F.max("transaction_date")
    lifetimes = (
        _filter_dated_sales(sales)
        .groupBy("customer_id")
        .agg(
            F.datediff(last_sale, first_sale).alias("lifetime_days"),
            (F.datediff(F.lit(as_of), last_sale) > churn_days).alias("has_lapsed"),
        )
        .groupBy("lifetime_days")
        .agg(F.count("*").alias("customers"), F.count_if("has_lapsed").alias("lapsed"))
    )
    life_table = lifetimes.select(
        "lifetime_days",
        F.sum("customers")
        .over(Window.orderBy(F.desc("lifetime_days")))
        .alias("at_risk"),
        "lapsed",
        (F.col("customers") - F.col("lapsed")).alias("still_active"),
    )
    survival_prob = F.product(1 - F.col("lapsed") / F.col("at_risk"))
    return life_table.withColumn(
        "survival", survival_prob.over(Window.orderBy("lifetime_days"))
    )


def _filter_dated_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("transaction_date").isNotNull())
