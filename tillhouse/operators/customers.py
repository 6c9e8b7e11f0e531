"""Customer-level transformations: purchase features, engagement scores and dimension upserts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money, statistics

ACTIVITY_COLUMNS = ("days_since_purchase", "purchase_count", "total_spent")

# Weights of the recency, frequency and monetary components of the engagement score.
ENGAGEMENT_WEIGHTS = {
    "recency_score": 0.3,
    "frequency_score": 0.3,
    "monetary_score": 0.4,
}

# Maps each sales column to the output column that holds its per-customer mode.
MODE_COLUMN_ALIASES = {
    "region": "primary_region",
    "payment_method": "preferred_payment",
}

CONTACT_FIELDS = ("name", "email", "country", "signup_date")


def rfm_features(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features for each customer with sales.

    Recency is null for customers with no dated sale. Primary region and preferred payment are
    modes, with ties broken by the smallest value. Each is omitted if its source column is missing.

    Sales are pre-aggregated by customer, region and payment method before the shuffle. This
    avoids skew: a task receives only a few subtotals per customer, regardless of purchase volume.
    """
    mode_columns = [column for column in MODE_COLUMN_ALIASES if column in sales.columns]
    subtotals = sales.groupBy("customer_id", *mode_columns).agg(
        money.total().alias("spent"),
        F.count("*").alias("purchases"),
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("baskets"),
        F.max("transaction_date").alias("latest"),
    )
    if mode_columns:
        subtotals = subtotals.repartition("customer_id").withColumns(
            {f"{column}_standing": _standing(column) for column in mode_columns}
        )

    total_spent = money.total("spent")
    purchase_count = F.sum("purchases")
    last_purchase = F.max("latest")
    recency = F.datediff(F.lit(as_of), last_purchase)
    return subtotals.groupBy("customer_id").agg(
        total_spent.alias("total_spent"),
        purchase_count.alias("purchase_count"),
        money.ratio(F.sum("units"), F.sum("baskets")).alias("avg_basket_size"),
        money.ratio(total_spent, purchase_count).alias("avg_transaction_value"),
        last_purchase.alias("last_purchase_date"),
        recency.alias("days_since_purchase"),
        (recency / purchase_count).alias("avg_days_between_purchases"),
        *(
            F.min(f"{column}_standing")[column].alias(MODE_COLUMN_ALIASES[column])
            for column in mode_columns
        ),
    )


def complete_rfm_features(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM features for customers with at least one dated sale, so recency is never null."""
    return rfm_features(sales, as_of).filter(F.col("last_purchase_date").isNotNull())


def greatest_activity(customers: DataFrame) -> dict[str, float | None]:
    """Return the maximum of each column in ``ACTIVITY_COLUMNS`` across all customers."""
    return (
        customers.agg(*(F.max(name).alias(name) for name in ACTIVITY_COLUMNS))
        .first()
        .asDict()
    )


def with_engagement(
    customers: DataFrame, activity_maxima: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Add ``avg_order_value``, the three RFM scores and their weighted sum, ``engagement_score``.

    Scores are normalized by ``activity_maxima``, which defaults to the maxima of ``customers``.
    Pass the result of ``greatest_activity`` to score against a different population.
    """
    activity_maxima = activity_maxima or greatest_activity(customers)
    recency, frequency, monetary = (
        money.ratio(name, F.lit(activity_maxima[name])) for name in ACTIVITY_COLUMNS
    )
    scores = {
        "avg_order_value": money.ratio("total_spent", "purchase_count"),
        "recency_score": 1 - recency,
        "frequency_score": frequency,
        "monetary_score": monetary,
    }
    engagement = sum(
        weight * F.col(score) for score, weight in ENGAGEMENT_WEIGHTS.items()
    )
    return customers.withColumns(scores).withColumn("engagement_score", engagement)


def region_features(sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute spending features per registered customer and region.

    Sales are aggregated before the join to avoid skew from high-volume customers.
    """
    return (
        sales.groupBy("customer_id", "region")
        .agg(
            money.total().alias("lifetime_value"),
            F.count("*").alias("purchase_frequency"),
            F.avg("quantity").alias("avg_basket_size"),
            statistics.stddev("total_amount").alias("spend_volatility"),
        )
        .join(profiles, "customer_id", "left_semi")
    )


def merge_feed(dimension: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each customer's latest feed record into the dimension.

    An update overwrites all contact fields, even with nulls, and preserves the tier. Records are
    ordered by ``created_at``, then by contact fields. Existing records from earlier feeds are
    included in the comparison, so the upsert is idempotent and independent of delivery order.
    ``merge_action`` marks each customer as inserted, updated or untouched (absent from this feed).
    """
    version = F.struct("created_at", *CONTACT_FIELDS)
    latest_updates = (
        feed.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(version).alias("fed"))
    )
    existing = dimension.select("customer_id", "customer_tier", version.alias("stored"))

    existing_feed_record = F.when(
        F.col("stored.created_at").isNotNull(), F.col("stored")
    )
    merged_record = F.coalesce(F.greatest("fed", existing_feed_record), "stored")
    action = (
        F.when(F.col("fed").isNull(), "untouched")
        .when(F.col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    return existing.join(latest_updates, "customer_id", "full").select(
        "customer_id",
        *(merged_record[name].alias(name) for name in CONTACT_FIELDS),
        "customer_tier",
        merged_record["created_at"].alias("created_at"),
        action.alias("merge_action"),
    )


def _standing(column: str) -> Column:
    """Build a per-customer mode sort key (frequency descending, then value); null for nulls."""
    frequency = F.sum("purchases").over(Window.partitionBy("customer_id", column))
    return F.when(
        F.col(column).isNotNull(), F.struct((-frequency).alias("rarity"), column)
    )
