"""Sales dashboard datasets, computed from cleaned sales."""

import operator
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions import money
from tillhouse.functions.bands import DISCOUNT_TIERS, Bins, translate
from tillhouse.functions.columns import any_of
from tillhouse.functions.dates import month_label, strict_date, utc_date
from tillhouse.operators.enrichment import with_bands, with_pricing
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.profiling import aggregate_to_rows
from tillhouse.operators.summaries import sales_by_category
from tillhouse.sources.clicks import CHECKOUT_PAGE

# Display labels for revenue categories and order sizes.
REVENUE_LABELS = {
    "low": "Low Revenue (<$50)",
    "medium": "Medium Revenue ($50-200)",
    "high": "High Revenue ($200+)",
    "premium": "Premium Revenue ($500+)",
}
ORDER_SIZE_LABELS = {
    "single": "Single Order",
    "small": "Small Order",
    "medium": "Medium Order",
    "bulk": "Bulk Order",
}


def labelled_sales(
    sales: DataFrame, segment_labels: DataFrame, today: date
) -> DataFrame:
    """Build the row-level dataset with display labels, calculated fields and customer segments.

    ``sales`` is read twice, so it should be stored or checkpointed.
    """
    customer_type = F.when(F.count("*") > 1, "Repeat").otherwise("New")
    customers = (
        sales.groupBy("customer_id")
        .agg(customer_type.alias("customer_type"))
        .join(segment_labels, "customer_id", "left")
    )
    enriched = lookup_join(sales, storage.checkpoint(customers), ["customer_id"])
    margin = money.compute_as_decimal(operator.sub, "total_amount", "discount_amount")
    return with_pricing(with_bands(enriched)).select(
        "transaction_id",
        "customer_id",
        "total_amount",
        month_label("transaction_date").alias("month_year"),
        F.datediff(F.lit(today), "transaction_date").alias("days_since_sale"),
        translate("revenue_category", REVENUE_LABELS).alias("revenue_label"),
        translate("order_size", ORDER_SIZE_LABELS).alias("order_size_label"),
        money.percentage(margin, "total_amount").alias("profit_margin_pct"),
        "customer_type",
        "segment_label",
    )


def compute_kpis(sales: DataFrame) -> DataFrame:
    """Compute revenue, customer, order and basket size KPIs as a single row."""
    customer_count = F.count_distinct("customer_id")
    return sales.agg(
        money.total().alias("total_revenue"),
        customer_count.alias("total_customers"),
        F.count("*").alias("order_count"),
        money.mean().alias("avg_order_value"),
        money.ratio(money.total(), customer_count).alias("revenue_per_customer"),
        F.avg("quantity").alias("avg_basket_size"),
    )


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue and order counts along with their monthly rollups."""
    day = F.col("transaction_date")
    periods = F.stack(
        F.lit(2), F.lit("day"), day, F.lit("month"), F.trunc(day, "month")
    )
    return (
        sales.filter(day.isNotNull())
        .groupBy(day)
        .agg(money.total().alias("revenue"), F.count("*").alias("orders"))
        .select(periods.alias("grain", "period_start"), "revenue", "orders")
        .groupBy("grain", "period_start")
        .agg(
            money.total("revenue").alias("revenue"),
            F.sum("orders").alias("order_count"),
        )
    )


def top_products(sales: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue with catalog details, including uncataloged products."""
    sort_order = [F.desc("revenue"), F.asc("product_id")]
    ranked_products = (
        sales.groupBy("product_id")
        .agg(money.total().alias("revenue"))
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("revenue_rank", F.row_number().over(Window.orderBy(*sort_order)))
    )
    return (
        ranked_products.join(products, "product_id", "left")
        .select(
            "product_id",
            "revenue_rank",
            "revenue",
            F.col("name").alias("product_name"),
            "category",
        )
        .orderBy("revenue_rank")
    )


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by payment method, per month and overall (period ``all``)."""
    orders = F.sum("orders")
    period_orders = F.sum(orders).over(Window.partitionBy("period"))
    return (
        sales.groupBy(
            F.trunc("transaction_date", "month").alias("sale_month"), "payment_method"
        )
        .agg(money.total().alias("amount"), F.count("*").alias("orders"))
        .withColumn(
            "period", F.explode(F.array(F.lit("all"), month_label("sale_month")))
        )
        .filter(F.col("period").isNotNull())
        .groupBy("period", "payment_method")
        .agg(
            orders.alias("order_count"),
            money.total("amount").alias("revenue"),
            money.percentage(orders, period_orders).alias("order_pct"),
        )
    )


def discount_tiers(sales: DataFrame, tiers: Bins = DISCOUNT_TIERS) -> DataFrame:
    """Compute the order count and average discount for each discount percentage tier."""
    return (
        with_pricing(sales)
        .groupBy(tiers.of("discount_percentage").alias("discount_tier"))
        .agg(
            F.count("*").alias("order_count"),
            money.mean("discount_amount").alias("avg_discount"),
        )
    )


def category_distribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute orders, units, revenue and revenue share by product category."""
    share = money.percentage("revenue", F.sum("revenue").over(Window.partitionBy()))
    return sales_by_category(sales, products).withColumn("revenue_pct", share)


def relative_periods(today: date) -> dict[str, tuple[date, date]]:
    """Return inclusive ranges for the last 7 and 30 full days and the previous calendar quarter."""
    yesterday = today - timedelta(days=1)
    quarter_end = date(today.year, today.month - (today.month - 1) % 3, 1) - timedelta(
        days=1
    )
    return {
        "last_7_days": (today - timedelta(days=7), yesterday),
        "last_30_days": (today - timedelta(days=30), yesterday),
        "last_quarter": (date(quarter_end.year, quarter_end.month - 2, 1), quarter_end),
    }


def compute_period_kpis(sales: DataFrame, region: str, today: date) -> DataFrame:
    """Compute a region's KPIs for each relative period; periods with no sales have zero totals."""
    periods = relative_periods(today)
    period_filters = {
        name: F.col("transaction_date").between(*bounds)
        for name, bounds in periods.items()
    }
    # Pre-aggregate to one row per customer, with columns per period, to avoid distinct counts.
    per_customer = (
        sales.filter((F.col("region") == region) & any_of(period_filters.values()))
        .withColumns(
            {
                name: F.when(condition, F.col("total_amount"))
                for name, condition in period_filters.items()
            }
        )
        .groupBy("customer_id")
        .agg(
            *(F.count(name).alias(f"{name}_orders") for name in periods),
            *(money.total(name).alias(f"{name}_revenue") for name in periods),
        )
    )

    kpi_structs = []
    for name, (start_date, end_date) in periods.items():
        revenue = money.total(f"{name}_revenue")
        orders = F.sum(f"{name}_orders")
        kpi_structs.append(
            F.struct(
                F.lit(name).alias("period"),
                F.lit(region).alias("region"),
                F.lit(start_date).alias("first_day"),
                F.lit(end_date).alias("last_day"),
                F.zeroifnull(revenue).alias("revenue"),
                F.zeroifnull(orders).alias("order_count"),
                F.count_if(F.col(f"{name}_orders") > 0).alias("customer_count"),
                money.ratio(revenue, orders).alias("avg_order_value"),
            )
        )
    return aggregate_to_rows(per_customer, kpi_structs)


def revenue_vs_target(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare actual and target revenue for every month that has sales or a target."""
    monthly_actuals = (
        sales.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.trunc("transaction_date", "month").alias("month_start"))
        .agg(money.total().alias("sold"))
    )
    monthly_targets = (
        targets.withColumn(
            "month_start", strict_date(F.concat("target_month", F.lit("-01")))
        )
        .filter(F.col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(money.total("target_amount").alias("planned"))
    )
    revenue = F.zeroifnull("sold")
    target = F.col("planned")
    return monthly_actuals.join(monthly_targets, "month_start", "full").select(
        month_label("month_start").alias("month_year"),
        revenue.alias("revenue"),
        target.alias("target"),
        money.compute_as_decimal(operator.sub, revenue, target).alias("gap"),
        money.percentage(revenue, target).alias("attainment_pct"),
    )


def checkout_conversion(clicks: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the conversion funnel per UTC day: visit, checkout, then same-day purchase."""
    visits = (
        clicks.dropna(subset=["user_id", "event_time"])
        .groupBy(utc_date("event_time").alias("event_date"), "user_id")
        .agg(F.bool_or(F.col("page") == CHECKOUT_PAGE).alias("checked_out"))
    )
    purchases = (
        sales.selectExpr("transaction_date AS event_date", "customer_id AS user_id")
        .distinct()
        .withColumn("bought", F.lit(True))
    )
    return (
        visits.join(purchases, ["event_date", "user_id"], "left")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("visitors"),
            F.count_if("checked_out").alias("checkout_users"),
            F.count_if(F.col("checked_out") & F.col("bought")).alias("buyers"),
        )
        .withColumn("conversion_pct", money.percentage("buyers", "checkout_users"))
    )
