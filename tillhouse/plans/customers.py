"""Customer plans: the dimension, features, lifetime value (CLV), segments and cohorts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage
from tillhouse.functions.bands import translate
from tillhouse.jobs.incremental import upsert_customer_feed
from tillhouse.jobs.modelling import publish_region_features
from tillhouse.lake import Lake
from tillhouse.ml.preparation import CategoryEncoding, standardize
from tillhouse.ml.segmentation import CLUSTERING_FEATURES, Z_SCORES
from tillhouse.ml.value_model import ENGAGEMENT_FEATURES, TARGET
from tillhouse.operators import cohorts, profiling, segments
from tillhouse.operators.customers import (
    complete_rfm_features,
    rfm_features,
    with_engagement,
)
from tillhouse.operators.lifetime_value import with_recommendation, with_clv_estimate
from tillhouse.plans import inputs
from tillhouse.plans.inputs import TODAY
from tillhouse.sinks.tables import publish_table

RFM = ("total_spent", "purchase_count", "days_since_purchase")


def customer_feed_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the customer feed into the stored dimension, which is seeded from the profiles.

    A customer's latest record overwrites their contact details and preserves their tier.
    ``merge_action`` indicates whether the row was inserted, updated or untouched.
    """
    return upsert_customer_feed(
        inputs.table(spark, data_dir, "customer_feed"),
        (lake or Lake.scratch(spark)).processed("customers"),
        initial=inputs.table(spark, data_dir, "customer_profiles"),
    )


def customer_rfm_features(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Build recency, frequency and monetary features for every customer with a purchase.

    They are the input to segmentation and the CLV model. Recency is the number of days from the
    latest dated sale to ``as_of``.
    """
    return rfm_features(
        inputs.clean_sales(spark, data_dir, through="payment_method"), as_of
    )


def customer_region_features(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish spending features per registered customer and region.

    The features are total spend, purchase count, mean basket size and standard deviation of spend,
    computed from ``inputs.kept_sales``. The run report includes correlations of the first three.
    """
    return publish_region_features(
        inputs.kept_sales(spark, data_dir),
        inputs.table(spark, data_dir, "customer_profiles"),
        (lake or Lake.scratch(spark)).curated("customer_region_features"),
    )


def customer_features_standardized(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = TODAY
) -> DataFrame:
    """Publish each customer's four clustering features as z-scores.

    Standardizing keeps spend from dominating frequency, basket size and recency. Outliers are
    not clipped.
    """
    output = (lake or Lake.scratch(spark)).curated("standardized_features")
    scaled = standardize(inputs.customers(spark, data_dir, as_of), CLUSTERING_FEATURES)
    return publish_table(scaled.select("customer_id", *Z_SCORES), output)


def customer_engagement_scores(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Score each customer's recency, frequency, spend and overall engagement.

    Each component is normalized by the maximum across customers. Engagement is their weighted sum,
    with weights 0.3, 0.3 and 0.4.
    """
    scored = with_engagement(inputs.customers(spark, data_dir, as_of))
    return scored.select("customer_id", *ENGAGEMENT_FEATURES)


def customer_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each customer's region, payment method and segment as numeric features.

    The most frequent region and payment method are one-hot encoded and the segment is
    label-encoded, with categories in bytewise order. A customer without a segment gets -1.
    """
    customers = inputs.read_labelled_customers(spark, data_dir, TODAY).select(
        "customer_id", "primary_region", "preferred_payment", "segment_label"
    )
    return CategoryEncoding.fit(customers).apply(customers)


def clv_proxy_target(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Estimate each customer's twelve-month CLV from past spending, capping outliers.

    Total spend is annualized using the days since the last purchase and capped at the 95th
    percentile. This estimate is the CLV model's training target.
    """
    customer_clv = with_clv_estimate(inputs.customers(spark, data_dir, as_of))
    return customer_clv.select(
        "customer_id", *RFM, "days_active", "uncapped_clv", TARGET
    )


def clv_rule_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Recommend a marketing action from each customer's estimated CLV using fixed rules.

    Values above 150, 300 and 500 map to increasing service tiers; below that, at-risk customers get
    a retention campaign. Each value is also compared with the mean of its segment.
    """
    return with_recommendation(_clv_with_segment(spark, data_dir, as_of), TARGET)


def clv_histogram(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, bins: int = 10
) -> DataFrame:
    """Count customers in equal-width bins of estimated CLV.

    Empty bins are included. The last bin contains all customers at the cap.
    """
    customer_clv = with_clv_estimate(inputs.customers(spark, data_dir, as_of))
    counts = profiling.histogram(customer_clv, TARGET, bins)
    return counts.withColumnRenamed("value_count", "customer_count")


def clv_box_by_segment(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute box-plot statistics of estimated CLV for each segment.

    Quartiles are exact. Values more than 1.5 interquartile ranges outside them are outliers.
    """
    customer_clv = _clv_with_segment(spark, data_dir, as_of)
    return profiling.box_statistics(customer_clv, TARGET, ["segment_label"]).selectExpr(
        "segment_label",
        "value_count AS customer_count",
        "p25 AS q1_clv",
        "p50 AS median_clv",
        "p75 AS q3_clv",
        "whisker_low",
        "whisker_high",
        "outlier_count",
    )


def clv_feature_selection(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, keep: int = 3
) -> DataFrame:
    """Select the customer features that correlate most strongly with estimated CLV.

    All six candidates are ranked by absolute Pearson correlation, and the top ``keep`` are flagged.
    """
    customer_clv = with_clv_estimate(inputs.customers(spark, data_dir, as_of))
    candidates = [
        *RFM,
        "avg_basket_size",
        "avg_transaction_value",
        "avg_days_between_purchases",
    ]
    return profiling.rank_features(customer_clv, candidates, TARGET, keep)


def customer_numeric_profile(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute summary statistics for customer spend, frequency, recency and estimated CLV.

    Returns one row per feature with count, mean, sample standard deviation, min, max and exact
    quartiles.
    """
    customer_clv = with_clv_estimate(inputs.customers(spark, data_dir, as_of))
    return profiling.numeric_profile(customer_clv, [*RFM, TARGET])


def customer_feature_correlation(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute the correlation matrix of spend, frequency, recency and segment number.

    Returns one row per ordered pair, computed over customers with both values non-null. Use it to
    identify redundant features.
    """
    labelled = _with_segment(spark, data_dir, as_of)
    encoded = labelled.withColumn(
        "segment", translate("segment_label", segments.SEGMENT_NUMBERS)
    )
    return profiling.correlation_matrix(encoded, [*RFM, "segment"])


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, customers and revenue by current segment.

    Customers missing from the latest snapshot get a null segment, so no revenue is dropped.
    """
    snapshots = inputs.table(spark, data_dir, "segment_snapshots")
    return segments.revenue_by_segment(
        inputs.read_clean_sale_amounts(spark, data_dir), snapshots
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment on each snapshot date.

    ``is_at_risk`` flags the rows to target with a retention campaign.
    """
    return segments.count_customers_by_segment(
        inputs.table(spark, data_dir, "segment_snapshots")
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment transitions between consecutive snapshots.

    A null label means that the customer was absent from that snapshot.
    """
    return segments.count_segment_transitions(
        inputs.table(spark, data_dir, "segment_snapshots")
    )


def customer_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time buyers per month, with month-over-month growth.

    Months without any are filled with 0, and ``total_customers`` is the running total.
    """
    return cohorts.growth_rate(
        inputs.clean_sales(spark, data_dir, through="customer_id")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month.

    Each row has a cohort's retention rate and revenue ``months_since`` months after its first
    month, so cohorts can be compared at the same age.
    """
    return cohorts.retention(inputs.read_clean_sale_amounts(spark, data_dir))


def customer_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, lapse_days: int = 90
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve, treating active customers as right-censored.

    ``survival`` is the share of customers whose purchases span more than ``lifetime_days``. A
    customer has lapsed after more than ``lapse_days`` without a purchase.
    """
    sales = inputs.clean_sales(spark, data_dir, through="customer_id")
    return cohorts.survival_curve(sales, as_of, lapse_days)


def _with_segment(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    features = complete_rfm_features(
        inputs.read_clean_sale_amounts(spark, data_dir), as_of
    )
    snapshots = inputs.table(spark, data_dir, "segment_snapshots")
    return segments.with_latest_label(features.select("customer_id", *RFM), snapshots)


def _clv_with_segment(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    customer_clv = with_clv_estimate(
        storage.checkpoint(_with_segment(spark, data_dir, as_of))
    )
    return customer_clv.select("customer_id", "segment_label", TARGET)
