"""Train, apply and publish the customer models."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.jobs.progress import preview_rows, report
from tillhouse.ml import components
from tillhouse.ml.preparation import standardize
from tillhouse.ml.segmentation import (
    CLUSTERING_FEATURES,
    Z_SCORES,
    Segmentation,
    with_kmeans_cluster,
)
from tillhouse.ml.value_model import (
    PREDICTION,
    TARGET,
    ValueModel,
    compute_regression_metrics,
    build_training_table,
)
from tillhouse.operators.customers import (
    MODE_COLUMN_ALIASES,
    complete_rfm_features,
    greatest_activity,
    region_features,
    with_engagement,
)
from tillhouse.operators.lifetime_value import with_recommendation
from tillhouse.operators.partitioning import core_count, compute_task_count
from tillhouse.operators.profiling import correlation_matrix
from tillhouse.sinks.tables import export_csv, publish_table

SEGMENT_COLUMNS = (
    "customer_id",
    "segment",
    "segment_label",
    *CLUSTERING_FEATURES,
    "primary_region",
    "preferred_payment",
)
_CUSTOMER_COLUMNS = ("customer_id", "segment_label", "total_spent", "purchase_count")
# Minimum customers to justify a task, and maximum that one task should encode and score.
_CUSTOMERS_PER_TASK = (5_000, 100_000)


@dataclass(frozen=True)
class SegmentationRun:
    """The published segments, read back from storage, and a profile of each segment."""

    segments: DataFrame
    profile: DataFrame


def segment_customers(
    sales: DataFrame, output_path: str, as_of: date, table_name: str | None = None
) -> SegmentationRun:
    """Cluster the customers in clean ``sales`` and overwrite the segments table at ``output_path``.

    The run report includes each segment's size, feature means and centroid, and the silhouette
    score. If ``table_name`` is given, the table is registered in the catalog.
    """
    segmentation = Segmentation.fit(
        storage.checkpoint(complete_rfm_features(sales, as_of))
    )
    assignments = segmentation.customers.select(*SEGMENT_COLUMNS)
    segments = publish_table(assignments, output_path, ["segment"], table_name)
    profile = storage.checkpoint(segmentation.profile())
    report(sales.sparkSession, output_path, as_of=as_of, segments=preview_rows(profile))
    return SegmentationRun(segments, profile)


def group_registered_customers(
    sales: DataFrame,
    profiles: DataFrame,
    output_path: str,
    as_of: date,
    num_clusters: int = 3,
) -> DataFrame:
    """Cluster registered customers on unscaled spend, frequency and recency, and publish them."""
    features = ["total_spent", "num_purchases", "days_since_purchase"]
    customers = (
        complete_rfm_features(sales.drop(*MODE_COLUMN_ALIASES), as_of)
        .join(profiles, "customer_id")
        .selectExpr(
            "customer_id",
            "total_spent",
            "purchase_count AS num_purchases",
            "avg_basket_size",
            "days_since_purchase",
            "country",
            "customer_tier",
        )
    )
    clustered = with_kmeans_cluster(
        storage.checkpoint(customers), features, num_clusters
    )
    return publish_table(clustered, output_path, ["prediction"])


def predict_customer_value(
    customers: DataFrame,
    model_path: str,
    output_path: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Train and save the lifetime-value model, score every customer and recommend an action.

    ``customers`` is a materialized feature table with segment labels. Predictions are written to
    ``output_path`` as CSV and returned with their target and split, highest value first. The run
    report includes R-squared, RMSE and MAE for both splits. Empty input leaves any saved model
    unchanged.
    """
    # When partitioned by segment, millions of customers fit in one row group, read by one task.
    num_tasks = compute_task_count(
        customers.count(), core_count(customers), *_CUSTOMERS_PER_TASK
    )
    repartitioned = storage.checkpoint(customers.repartition(num_tasks, "customer_id"))
    spark = customers.sparkSession
    dataset = build_training_table(repartitioned)
    model = ValueModel.fit(dataset, partitions=num_partitions)
    if model.forest is not None:
        model.save(spark, model_path)

    scored = model.score(dataset).select(
        *_CUSTOMER_COLUMNS, TARGET, "split", PREDICTION
    )
    scored = storage.checkpoint(scored)
    recommendations = with_recommendation(scored, PREDICTION).drop("segment_avg_clv")
    ranked = storage.checkpoint(
        recommendations.orderBy(F.desc(PREDICTION), "customer_id")
    )
    export_csv(
        ranked.select(*_CUSTOMER_COLUMNS, PREDICTION, "recommendation"), output_path
    )
    report(
        spark,
        output_path,
        features=model.feature_names,
        fit=preview_rows(compute_regression_metrics(scored)),
    )
    return ranked


def score_customers(
    customers: DataFrame,
    model_path: str,
    output_path: str,
    passthrough_cols: Sequence[str] = (),
    population: DataFrame | None = None,
) -> DataFrame:
    """Score a materialized customer table with a saved model and publish the predictions.

    ``passthrough_cols`` lists columns of ``customers`` to include in the output. Engagement is
    normalized against ``population``, which defaults to the customers seen at training time, so a
    customer's score does not depend on the rest of the batch.
    """
    if customers.isEmpty():
        scored = customers.withColumn(PREDICTION, F.lit(None).cast("double"))
    else:
        model = ValueModel.load(customers.sparkSession, model_path)
        max_activity = (
            model.greatest_activity
            if population is None
            else greatest_activity(population)
        )
        scored = model.score(with_engagement(customers, max_activity))
    return publish_table(
        scored.select("customer_id", *passthrough_cols, PREDICTION), output_path
    )


def publish_region_features(
    sales: DataFrame, profiles: DataFrame, output_path: str
) -> DataFrame:
    """Publish spending features per customer and region, and report their correlations."""
    features = publish_table(region_features(sales, profiles), output_path)
    metric_cols = ["lifetime_value", "purchase_frequency", "avg_basket_size"]
    correlations = preview_rows(correlation_matrix(features, metric_cols))
    report(sales.sparkSession, output_path, correlations=correlations)
    return features


def publish_components(
    customers: DataFrame, output_path: str, num_components: int = 2
) -> DataFrame:
    """Publish the top principal components of a materialized table's clustering features."""
    scaled = standardize(customers, CLUSTERING_FEATURES)
    top_components = components.fit_components(scaled, Z_SCORES, num_components)
    names = [component.name for component in top_components]
    table = publish_table(
        components.project(scaled, top_components).select("customer_id", *names),
        output_path,
    )
    report(
        customers.sparkSession,
        output_path,
        components=list(map(asdict, top_components)),
    )
    return table
