"""Plans for model training and inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.jobs import modelling
from tillhouse.lake import Lake
from tillhouse.ml import behaviour, recommendation, revenue
from tillhouse.ml.segmentation import CLUSTERING_FEATURES, with_customer_density_cluster
from tillhouse.ml.value_model import (
    PREDICTION,
    ValueModel,
    compute_regression_metrics,
    build_training_table,
)
from tillhouse.operators.customers import complete_rfm_features
from tillhouse.operators.lifetime_value import value_by_segment
from tillhouse.operators.segments import latest_labels, with_latest_label
from tillhouse.operators.series import daily_revenue
from tillhouse.plans import inputs
from tillhouse.plans.inputs import TODAY
from tillhouse.sinks.tables import stage_in_small_splits, stage_table

LAST_MONTH_START = date(2025, 11, 1)


def customer_segmentation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = TODAY
) -> DataFrame:
    """Cluster customers into four labelled segments and publish them.

    K-means runs on standardized spend, purchase count, basket size and recency. Labels are assigned
    by each cluster's mean spend, so their meaning is stable across runs.
    """
    return _run_segmentation(
        spark, data_dir, lake or Lake.scratch(spark), as_of
    ).segments


def segment_profile(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = TODAY
) -> DataFrame:
    """Run the segmentation and return each segment's size, means, centroid and silhouette score.

    The centroid is in standardized units. A silhouette score near 1 means well-separated segments.
    """
    return _run_segmentation(
        spark, data_dir, lake or Lake.scratch(spark), as_of
    ).profile


def customer_segmentation_unscaled(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = TODAY
) -> DataFrame:
    """Cluster registered customers into three groups on unscaled features and publish them.

    Without scaling, spend dominates, so the clusters in ``prediction`` are mostly spend tiers.
    Country and tier come from the customer profile.
    """
    return modelling.group_registered_customers(
        inputs.kept_sales(spark, data_dir),
        inputs.table(spark, data_dir, "customer_profiles"),
        (lake or Lake.scratch(spark)).curated("customer_groups"),
        as_of,
    )


def customer_cluster_discovery(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, cell_width: float = 0.5
) -> DataFrame:
    """Find customer segments and outliers using density-based clustering.

    Unlike the K-means segmentation, which always returns four segments, this infers the number of
    clusters. They are numbered from 0 in descending order of size, and outliers have cluster -1.
    """
    clustered = with_customer_density_cluster(
        inputs.customers(spark, data_dir, as_of), cell_width
    )
    return clustered.select(
        "customer_id", *CLUSTERING_FEATURES, "cluster", "is_outlier"
    )


def customer_feature_pca(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = TODAY
) -> DataFrame:
    """Publish the first two principal components of the standardized customer features.

    The components project customers into 2D for plotting. The run report contains each component's
    loadings and explained variance ratio.
    """
    output_path = (lake or Lake.scratch(spark)).curated("customer_components")
    return modelling.publish_components(
        inputs.customers(spark, data_dir, as_of), output_path
    )


def clv_prediction(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = TODAY
) -> DataFrame:
    """Train and save the lifetime-value model, then score all customers and recommend actions.

    A random forest is fitted to the estimated value of 80% of customers; ``split`` marks the rest
    as ``test``. The predictions are also exported as CSV in descending order.
    """
    customers = inputs.read_labelled_customers(spark, data_dir, as_of)
    return _predict_value(customers, lake or Lake.scratch(spark))


def clv_model_evaluation(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Evaluate the lifetime-value model on the training and test splits.

    A much better fit on the training split than on the test split indicates overfitting.
    """
    training_table = build_training_table(
        inputs.read_labelled_customers(spark, data_dir, as_of)
    )
    model = ValueModel.fit(training_table)
    feature_count = F.lit(len(model.feature_names)).alias("feature_count")
    metrics = compute_regression_metrics(model.score(training_table))
    return metrics.select("split", "row_count", feature_count, "r2", "rmse", "mae")


def clv_feature_importance(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Rank the lifetime-value model's features by importance.

    Importance is a feature's share of the total variance reduction across the forest's splits.
    """
    training_table = build_training_table(
        inputs.read_labelled_customers(spark, data_dir, as_of)
    )
    return ValueModel.fit(training_table).importances(spark)


def clv_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date = TODAY,
    trained_on: date = date(2025, 10, 1),
) -> DataFrame:
    """Train and save the model as of an earlier date, then score current customers.

    This simulates scoring with a stale model. The model is loaded from storage, and
    ``is_new_customer`` flags customers with no purchases before ``trained_on``.
    """
    lake = lake or Lake.scratch(spark)
    model_path = lake.models(f"customer_value_{trained_on}")
    snapshots = inputs.table(spark, data_dir, "segment_snapshots")
    clean_sales = inputs.clean_sales(spark, data_dir, through="payment_method")
    sales = stage_table(
        clean_sales.drop("transaction_id", "date", "product_id", "unit_price")
    )

    past_features = complete_rfm_features(
        sales.filter(F.col("transaction_date") < trained_on), trained_on
    )
    past_snapshots = snapshots.filter(F.col("snapshot_date") < trained_on)
    existing_customers = storage.checkpoint(
        with_latest_label(past_features, past_snapshots)
    )
    current_customers = storage.checkpoint(
        with_latest_label(complete_rfm_features(sales, as_of), snapshots)
        .join(
            existing_customers.selectExpr("customer_id", "false AS is_new_customer"),
            "customer_id",
            "left",
        )
        .fillna(True, "is_new_customer")
    )
    if not current_customers.isEmpty():
        ValueModel.fit(build_training_table(existing_customers)).save(spark, model_path)
    output_path = lake.curated("customer_value_scores")
    return modelling.score_customers(
        current_customers,
        model_path,
        output_path,
        ["is_new_customer"],
        current_customers,
    )


def segment_to_clv_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = TODAY
) -> DataFrame:
    """Rerun the segmentation, predict customer lifetime value, and summarize it by segment.

    The model is trained on the newly published segments instead of the snapshot labels.
    """
    lake = lake or Lake.scratch(spark)
    predictions = _predict_value(
        _run_segmentation(spark, data_dir, lake, as_of).segments, lake
    )
    return value_by_segment(predictions, PREDICTION)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 9, 1)
) -> DataFrame:
    """Predict each customer's churn probability as of the cutoff.

    A logistic regression is trained on recency, frequency and spend before the cutoff.
    ``churned`` is the observed outcome, which is held out from training for ``test`` customers.
    """
    return behaviour.predict_churn(
        inputs.read_clean_sale_amounts(spark, data_dir), cutoff
    )


def segment_migration_prediction(
    spark: SparkSession, data_dir: str, held_out: int = 1
) -> DataFrame:
    """Predict each customer's segment probabilities for the next snapshot.

    Returns one row per customer and candidate label. The latest ``held_out`` snapshots are
    excluded so that the predictions can be validated against them.
    """
    snapshots = inputs.table(spark, data_dir, "segment_snapshots")
    return behaviour.predict_migration(
        snapshots, inputs.kept_sales(spark, data_dir), held_out
    )


def next_purchase_recommendation(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH_START, count: int = 5
) -> DataFrame:
    """Recommend products to each customer based on purchases and segments before the cutoff.

    Each customer gets ``count`` products, scored by next-purchase probability. Previously
    purchased products are not excluded.
    """
    sales = inputs.clean_sales(spark, data_dir, through="product_id")
    return _recommend_at_cutoff(
        sales, inputs.table(spark, data_dir, "segment_snapshots"), cutoff, count
    )


def recommendation_hit_rate(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH_START, count: int = 5
) -> DataFrame:
    """Evaluate the recommendations made at the cutoff against subsequent purchases.

    Returns one row per recommendation rank; the hit rate should decrease from first to last.
    """
    clean_sales = inputs.clean_sales(spark, data_dir, through="product_id")
    sales = stage_in_small_splits(
        clean_sales.select("customer_id", "product_id", "transaction_date")
    )
    recommendations = _recommend_at_cutoff(
        sales, inputs.table(spark, data_dir, "segment_snapshots"), cutoff, count
    )
    return recommendation.compute_hit_rates(
        recommendations, sales.filter(F.col("transaction_date") >= cutoff)
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = LAST_MONTH_START, days: int = 30
) -> DataFrame:
    """Forecast each region's daily revenue and return it alongside the actuals.

    The forecast uses only valid sales dated before ``start`` and combines weekly seasonality with
    a damped trend.
    """
    return revenue.forecast(_checkpoint_daily_revenue(spark, data_dir), start, days)


def revenue_anomaly_detection(
    spark: SparkSession, data_dir: str, threshold: float = 3.5, as_of: date = TODAY
) -> DataFrame:
    """Detect anomalies in each region's daily revenue, adjusting for weekly seasonality and trend.

    Each region and day gets an expected revenue and a robust z-score. Scores beyond ``threshold``
    are flagged as spikes or drops. Only the three years before ``as_of`` are scored; revenue
    outside that window is passed through unchanged.
    """
    return revenue.detect_anomalies_before(
        _checkpoint_daily_revenue(spark, data_dir), as_of, threshold
    )


def _run_segmentation(
    spark: SparkSession, data_dir: str, lake: Lake, as_of: date
) -> modelling.SegmentationRun:
    sales = inputs.clean_sales(spark, data_dir, through="payment_method")
    table_name = "customer_segments"
    return modelling.segment_customers(
        sales, lake.curated(table_name), as_of, lake.table(spark, table_name)
    )


def _predict_value(customers: DataFrame, lake: Lake) -> DataFrame:
    return modelling.predict_customer_value(
        customers,
        lake.models("customer_value"),
        lake.curated("customer_value_predictions"),
    )


def _recommend_at_cutoff(
    sales: DataFrame, snapshots: DataFrame, cutoff: date, count: int
) -> DataFrame:
    labels = latest_labels(snapshots.filter(F.col("snapshot_date") < cutoff))
    return recommendation.recommend(
        sales.filter(F.col("transaction_date") < cutoff), labels, count
    )


def _checkpoint_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.checkpoint(daily_revenue(inputs.kept_sales(spark, data_dir)))
