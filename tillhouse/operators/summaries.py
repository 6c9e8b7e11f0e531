"""Materialized aggregates of clean sales."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.bands import REVENUE_CATEGORIES
from tillhouse.functions.dates import is_weekend
from tillhouse.schemas import LANDING_DAY_COLUMNS

# Payment methods that get their own count column in the daily summary.
COUNTED_PAYMENT_METHODS = ("credit_card", "paypal", "debit_card")


def daily_summary(
    sales: DataFrame,
    processing_date: date,
    payment_methods: Sequence[str] = COUNTED_PAYMENT_METHODS,
) -> DataFrame:
    """Summarize sales per landing day and region, with exact distinct counts.

    Two distinct counts in one aggregate would triple the rows, so products are counted separately.
    """
    keys = [*LANDING_DAY_COLUMNS, "region"]
    totals = sales.groupBy(*keys).agg(
        F.count("*").alias("total_transactions"),
        money.total().alias("total_revenue"),
        money.mean().alias("avg_transaction_value"),
        F.min("total_amount").alias("min_transaction"),
        F.max("total_amount").alias("max_transaction"),
        F.sum("quantity").alias("total_units_sold"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_if(is_weekend("transaction_date")).alias("weekend_transactions"),
        *(
            F.count_if(F.col("payment_method") == method).alias(f"{method}_count")
            for method in payment_methods
        ),
    )
    product_counts = (
        sales.groupBy(*keys)
        .agg(F.count_distinct("product_id").alias("unique_products"))
        .select(F.struct(*keys).alias("key"), "unique_products")
    )
    columns = totals.columns
    columns.insert(columns.index("unique_customers") + 1, "unique_products")
    # Use a struct as the join key so that null regions match.
    joined = totals.withColumn("key", F.struct(*keys)).join(product_counts, "key")
    return joined.select(*columns, F.lit(processing_date).alias("processing_date"))


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and distinct customers per region, ranked by revenue."""
    region_totals = sales.groupBy("region").agg(
        money.total().alias("total_revenue"),
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    rank_window = Window.orderBy(F.desc("total_revenue"), "region")
    return region_totals.withColumn("revenue_rank", F.row_number().over(rank_window))


def sales_by_category(
    sales: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate orders, units and ``revenue`` per product category (null for unmatched products).

    Sales are aggregated per product before the join to avoid skew from best-selling products.
    """
    return roll_up_to_category(sales_by_product(sales, by), products, by)


def sales_by_product(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the additive measures ``orders``, ``units`` and ``amount`` per product."""
    return sales.groupBy(*by, "product_id").agg(
        F.count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        money.total().alias("amount"),
    )


def roll_up_to_category(
    subtotals: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up ``sales_by_product`` subtotals to the grain of ``sales_by_category``."""
    return (
        subtotals.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy(*by, "category")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("units").alias("total_units"),
            money.total("amount").alias("revenue"),
        )
    )


def additive_aggregate(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue at the base grain that dashboard charts roll up from."""
    return sales.groupBy(
        F.col("transaction_date").alias("sale_date"),
        "region",
        "payment_method",
        REVENUE_CATEGORIES.of("total_amount").alias("revenue_category"),
    ).agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("total_units"),
        money.total().alias("revenue"),
    )
