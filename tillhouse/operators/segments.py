"""Marketing segment labels and aggregations over dated segment snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions import money
from tillhouse.operators.joins import lookup_join

HIGH_VALUE = "High-Value Frequent"
AT_RISK = "At-Risk"
NEW_LOW_SPEND = "New/Low-Spend"
MODERATE = "Moderate"

# Numeric code of each segment in published tables.
SEGMENT_NUMBERS = {HIGH_VALUE: 0, AT_RISK: 1, NEW_LOW_SPEND: 2, MODERATE: 3}


def latest_labels(snapshots: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``segment_label`` from the latest snapshot."""
    latest_date = snapshots.agg(F.max("snapshot_date")).first()[0]
    latest_snapshot = snapshots.filter(
        F.col("snapshot_date") == F.lit(latest_date).cast("date")
    )
    return latest_snapshot.select("customer_id", "segment_label")


def with_latest_label(customers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the latest snapshot's ``segment_label`` to a customer-level table; null if unmatched."""
    return customers.join(latest_labels(snapshots), "customer_id", "left")


def revenue_by_segment(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate transactions, customers and revenue per current segment (null if unlabelled)."""
    customer_totals = sales.groupBy("customer_id").agg(
        F.count("*").alias("purchases"), money.total().alias("spent")
    )
    revenue = money.total("spent")
    total_revenue = F.sum(revenue).over(Window.partitionBy())
    return (
        with_latest_label(customer_totals, snapshots)
        .groupBy("segment_label")
        .agg(
            F.sum("purchases").alias("transaction_count"),
            F.count("*").alias("customer_count"),
            revenue.alias("revenue"),
            money.percentage(revenue, total_revenue).alias("revenue_pct"),
        )
        .orderBy(F.desc("revenue"))
    )


def customer_drill_down(segmented_sales: DataFrame) -> DataFrame:
    """Return each customer's transactions and revenue with their segment's totals and shares.

    Customers without a segment form one group.
    """
    customer_totals = segmented_sales.groupBy(
        "customer_id", "segment", "segment_label"
    ).agg(F.count("*").alias("transaction_count"), money.total().alias("revenue"))
    customer_totals = storage.checkpoint(customer_totals)
    customer_count = F.count("*")
    revenue = money.total("revenue")
    global_window = Window.partitionBy()
    segment_totals = customer_totals.groupBy("segment").agg(
        customer_count.alias("segment_customers"),
        F.sum("transaction_count").alias("segment_transactions"),
        revenue.alias("segment_revenue"),
        money.percentage(
            customer_count, F.sum(customer_count).over(global_window)
        ).alias("segment_customer_pct"),
        money.percentage(revenue, F.sum(revenue).over(global_window)).alias(
            "segment_revenue_pct"
        ),
    )
    return lookup_join(
        customer_totals,
        storage.checkpoint(segment_totals),
        ["segment"],
        "inner",
        null_safe=True,
    )


def count_customers_by_segment(snapshots: DataFrame) -> DataFrame:
    """Count customers per snapshot date and segment, with their share of that date's total."""
    customer_count = F.count("*")
    snapshot_total = F.sum(customer_count).over(Window.partitionBy("snapshot_date"))
    return snapshots.groupBy("snapshot_date", "segment_label").agg(
        customer_count.alias("customer_count"),
        money.percentage(customer_count, snapshot_total).alias("customer_pct"),
        (F.col("segment_label") == AT_RISK).alias("is_at_risk"),
    )


def count_segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Count transitions between consecutive snapshots; absent customers get a null label."""
    date_window = Window.orderBy("snapshot_date")
    snapshot_dates = (
        snapshots.select("snapshot_date")
        .distinct()
        .withColumn("previous_date", F.lag("snapshot_date").over(date_window))
        .withColumn("next_date", F.lead("snapshot_date").over(date_window))
    )
    with_adjacent_dates = lookup_join(
        snapshots, storage.checkpoint(snapshot_dates), ["snapshot_date"], "inner"
    )

    # Each snapshot row starts one transition and ends another; grouping pairs up the endpoints.
    endpoints = with_adjacent_dates.selectExpr(
        "customer_id",
        """stack(2,
                 snapshot_date, next_date, segment_label, NULL,
                 previous_date, snapshot_date, NULL, segment_label
           ) AS (from_date, to_date, from_label, to_label)""",
    ).dropna(subset=["from_date", "to_date"])
    transitions = endpoints.groupBy("from_date", "to_date", "customer_id").agg(
        F.max("from_label").alias("from_label"), F.max("to_label").alias("to_label")
    )

    customer_count = F.count("*")
    from_segment_total = F.sum(customer_count).over(
        Window.partitionBy("from_date", "from_label")
    )
    return transitions.groupBy("from_date", "to_date", "from_label", "to_label").agg(
        customer_count.alias("customer_count"),
        money.percentage(customer_count, from_segment_total).alias("pct_of_from"),
    )
