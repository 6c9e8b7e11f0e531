"""Standard sales reports. Each takes the transactions table or any subset of it.

Percentage shares use windows over the aggregated rows, never over individual transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.bands import ORDER_SIZES
from tillhouse.functions.columns import string_array
from tillhouse.functions.dates import WEEKDAY_NAMES


def region_payment_revenue(transactions: DataFrame) -> DataFrame:
    """Return revenue by region and payment method, highest first."""
    return (
        transactions.groupBy("region", "payment_method")
        .agg(
            F.count("*").alias("transaction_count"),
            money.total().alias("total_revenue"),
            money.rounded_mean().alias("avg_transaction_value"),
            F.min("total_amount").alias("min_transaction"),
            F.max("total_amount").alias("max_transaction"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def weekend_vs_weekday(transactions: DataFrame) -> DataFrame:
    """Compare weekday and weekend sales; sales with a null date are labeled as weekday."""
    day_type = F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
    return (
        transactions.groupBy("is_weekend", day_type.alias("day_type"))
        .agg(
            F.count("*").alias("transactions"),
            money.total().alias("revenue"),
            money.rounded_mean().alias("avg_value"),
        )
        .orderBy("is_weekend")
    )


def revenue_categories(transactions: DataFrame) -> DataFrame:
    """Return the distribution of transactions and revenue across revenue categories."""
    revenue = money.total()
    grand_total = F.round(F.sum(revenue).over(Window.partitionBy()), 6)
    return (
        transactions.groupBy("revenue_category")
        .agg(
            F.count("*").alias("transaction_count"),
            revenue.alias("total_revenue"),
            money.rounded_mean().alias("avg_transaction"),
            money.rounded_percentage(revenue, grand_total).alias("revenue_percentage"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def order_sizes(transactions: DataFrame) -> DataFrame:
    """Return order count, units and revenue by order size, from single to bulk."""
    return (
        transactions.groupBy("order_size")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("total_units_sold"),
            money.total().alias("total_revenue"),
            money.rounded_ratio(F.sum("quantity"), F.count("*")).alias(
                "avg_quantity_per_order"
            ),
            money.rounded_mean().alias("avg_revenue_per_order"),
        )
        .orderBy(F.array_position(string_array(ORDER_SIZES.names), F.col("order_size")))
    )


def discount_summary(transactions: DataFrame) -> DataFrame:
    """Summarize discount frequency and size in one row; surcharges count as negative discounts."""
    transaction_count = F.count("*")
    discounted_count = F.count_if(F.col("discount_amount") > 0)
    return transactions.agg(
        transaction_count.alias("total_transactions"),
        discounted_count.alias("discounted_transactions"),
        money.rounded_percentage(discounted_count, transaction_count).alias(
            "discount_rate_pct"
        ),
        money.rounded_mean("discount_amount").alias("avg_discount"),
        money.rounded_mean("discount_percentage").alias("avg_discount_pct"),
        money.total("discount_amount").alias("total_discounts_given"),
    )


def top_customers(transactions: DataFrame, count: int = 5) -> DataFrame:
    """Return the top customers by total spend, breaking ties by ascending customer ID.

    ``last_purchase_day`` is the alphabetically last weekday name on which they bought, which
    existing consumers of this report expect; ``last_purchase_date`` is their latest purchase.
    """
    # Take the max of array positions, because a max over strings forces a sort of all rows.
    sorted_weekdays = string_array(sorted(WEEKDAY_NAMES))
    max_position = F.max(F.array_position(sorted_weekdays, F.col("day_of_week"))).cast(
        "int"
    )
    return (
        transactions.groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_count"),
            money.total().alias("total_spent"),
            money.rounded_mean().alias("avg_order_value"),
            F.sum("quantity").alias("total_items_purchased"),
            F.element_at(sorted_weekdays, max_position).alias("last_purchase_day"),
            F.max("transaction_date").alias("last_purchase_date"),
        )
        .orderBy(F.desc("total_spent"), "customer_id")
        .limit(count)
    )


def product_performance(transactions: DataFrame) -> DataFrame:
    """Return sales count, units, revenue and mean prices per product, highest revenue first."""
    return (
        transactions.groupBy("product_id")
        .agg(
            F.count("*").alias("times_sold"),
            F.sum("quantity").alias("total_units"),
            money.total().alias("total_revenue"),
            money.rounded_mean("unit_price").alias("avg_unit_price"),
            money.rounded_mean().alias("avg_transaction_value"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def amount_validation(transactions: DataFrame) -> DataFrame:
    """Return the count and share of sales by whether amount matches quantity times unit price."""
    transaction_count = F.count("*")
    total_count = F.sum(transaction_count).over(Window.partitionBy())
    return transactions.groupBy("amount_validation").agg(
        transaction_count.alias("transaction_count"),
        money.rounded_percentage(transaction_count, total_count).alias("percentage"),
    )


def day_of_week(transactions: DataFrame) -> DataFrame:
    """Return sales by day of week, highest revenue first; null dates form their own group."""
    return (
        transactions.groupBy("day_of_week")
        .agg(
            F.count("*").alias("transactions"),
            money.total().alias("revenue"),
            money.rounded_mean().alias("avg_transaction_value"),
            F.sum("quantity").alias("total_units_sold"),
        )
        .orderBy(F.desc("revenue"))
    )


def payment_share_by_region(transactions: DataFrame) -> DataFrame:
    """Return each payment method's share of a region's transactions, most used first."""
    transaction_count = F.count("*")
    region_total = F.sum(transaction_count).over(Window.partitionBy("region"))
    return (
        transactions.groupBy("region", "payment_method")
        .agg(
            transaction_count.alias("usage_count"),
            money.rounded_percentage(transaction_count, region_total).alias(
                "pct_in_region"
            ),
        )
        .orderBy(F.asc_nulls_last("region"), F.desc("usage_count"))
    )


REPORTS = {
    report.__name__: report
    for report in (
        region_payment_revenue,
        weekend_vs_weekday,
        revenue_categories,
        order_sizes,
        discount_summary,
        top_customers,
        product_performance,
        amount_validation,
        day_of_week,
        payment_share_by_region,
    )
}
