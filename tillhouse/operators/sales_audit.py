"""Sales audits: arrival delays, causes of duplicates, and ids missing from the dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import landing_date
from tillhouse.schemas import LANDING_DAY_COLUMNS

DELAY_PERCENTILES = (50, 95, 99)


def arrival_delays(sales: DataFrame) -> DataFrame:
    """Summarize the days between sale date and landing date per region, excluding undated sales.

    Use it to size the reprocessing and deduplication windows. ``p95_delay_days`` is the
    shortest delay that covers 95% of the sales. Sales are pre-aggregated by delay, so exact
    percentiles only require sorting one row per region and distinct delay.
    """
    delay, orders = F.col("delay"), F.col("orders")
    region_window = Window.partitionBy("region")
    delay_counts = (
        sales.filter(F.col("transaction_date").isNotNull())
        .groupBy(
            "region", F.datediff(landing_date(), "transaction_date").alias("delay")
        )
        .agg(F.count("*").alias("orders"))
        .withColumn("so_far", F.sum(orders).over(region_window.orderBy(delay)))
        .withColumn("in_all", F.sum(orders).over(region_window))
    )
    percentiles = [
        F.min(F.when(100 * F.col("so_far") >= percent * F.col("in_all"), delay)).alias(
            f"p{percent}_delay_days"
        )
        for percent in DELAY_PERCENTILES
    ]
    return delay_counts.groupBy("region").agg(
        F.sum(orders).alias("order_count"),
        F.sum(F.when(delay > 0, orders).otherwise(0)).alias("late_count"),
        money.ratio(F.sum(delay * orders), F.sum(orders)).alias("avg_delay_days"),
        *percentiles,
        F.max(delay).alias("max_delay_days"),
    )


def count_duplicates_by_cause(sales: DataFrame) -> DataFrame:
    """Count duplicated transaction ids and their surplus rows, by cause.

    An id is ``reused`` if its rows reference different customers or products, which means that
    deduplication drops a real sale. Otherwise it is ``corrected`` if other values differ,
    ``redelivered`` if only the landing day differs, and ``copied`` if the rows are identical.
    """
    fields_by_cause = {
        "reused": F.struct("customer_id", "product_id"),
        "corrected": F.struct(
            "date", "quantity", "unit_price", "total_amount", "region", "payment_method"
        ),
        "redelivered": F.struct(*LANDING_DAY_COLUMNS),
    }
    # Structs compare field by field, so min and max differ in the first field that varies by row.
    row = F.struct(*(fields.alias(cause) for cause, fields in fields_by_cause.items()))
    cause_exprs = [
        F.when(F.col("least")[cause] != F.col("greatest")[cause], cause)
        for cause in fields_by_cause
    ]
    return (
        sales.groupBy("transaction_id")
        .agg(
            F.count("*").alias("rows"),
            F.min(row).alias("least"),
            F.max(row).alias("greatest"),
        )
        .filter(F.col("rows") > 1)
        .groupBy(F.coalesce(*cause_exprs, F.lit("copied")).alias("cause"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum(F.col("rows") - 1).alias("surplus_rows"),
            F.max("rows").alias("most_rows"),
        )
    )


def find_unmatched_ids(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find the customer and product ids in sales that are missing from their dimension table.

    Their orders and revenue are what an inner join to that dimension would drop. Sales are
    aggregated per id before the join to avoid skew from hot keys.
    """
    referenced_ids = sales.selectExpr(
        "stack(2, 'customer', customer_id, 'product', product_id) AS (dimension, missing_id)",
        "total_amount",
        "transaction_date",
    )
    dimension_ids = customers.selectExpr(
        "'customer' AS dimension", "customer_id AS missing_id"
    ).union(products.selectExpr("'product'", "product_id"))
    return (
        referenced_ids.groupBy("dimension", "missing_id")
        .agg(
            F.count("*").alias("order_count"),
            money.total().alias("revenue"),
            F.min("transaction_date").alias("first_sale_date"),
            F.max("transaction_date").alias("last_sale_date"),
        )
        .join(dimension_ids, dimension_ids.columns, "left_anti")
    )
