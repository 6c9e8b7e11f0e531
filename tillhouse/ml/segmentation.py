"""Customer segmentation using k-means with a fixed segment count, or density-based clustering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.bands import translate
from tillhouse.ml.density import with_density_cluster
from tillhouse.ml.preparation import (
    assemble_feature_vector,
    standardize,
    repartition_for_training,
    training_partition_count,
)
from tillhouse.operators.segments import (
    AT_RISK,
    HIGH_VALUE,
    MODERATE,
    NEW_LOW_SPEND,
    SEGMENT_NUMBERS,
)

# Maps each clustering feature to the name of its z-score column.
CLUSTERING_FEATURES = {
    "total_spent": "z_spent",
    "purchase_count": "z_count",
    "avg_basket_size": "z_basket",
    "days_since_purchase": "z_recency",
}
Z_SCORES = tuple(CLUSTERING_FEATURES.values())

# K-means cluster ids are arbitrary, so labels are assigned in descending order of mean spend.
LABELS_BY_SPEND = (HIGH_VALUE, NEW_LOW_SPEND, MODERATE, AT_RISK)

# An extreme outlier can consume an entire k-means|| initialization step. If that leaves a cluster
# empty, the fit is retried with more steps.
_KMEANS_INIT_STEPS = (2, 10)


def with_kmeans_cluster(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    seed: int = 42,
    max_iterations: int = 20,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the k-means cluster as ``prediction`` to a stored or checkpointed table of customers."""
    row_count = df.count()
    if row_count == 0:
        return df.withColumn("prediction", F.lit(0))
    feature_vector = assemble_feature_vector(features).alias("features")
    num_partitions = num_partitions or training_partition_count(row_count)
    train_df = repartition_for_training(df, "customer_id", num_partitions).select(
        feature_vector
    )
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=max_iterations, solver="row")
    for init_steps in _KMEANS_INIT_STEPS:
        model = kmeans.setInitSteps(init_steps).fit(train_df)
        if all(model.summary.clusterSizes):
            break
    return model.transform(df.select("*", feature_vector)).drop("features")


def with_customer_density_cluster(
    customers: DataFrame, cell_width: float = 0.5
) -> DataFrame:
    """Add ``cluster`` and ``is_outlier`` to a stored table, with one cluster per density peak.

    Spend, frequency and basket size are heavy-tailed, so they are log-transformed. Recency is
    not, because that would spread out active customers and compress lapsed ones.
    ``cell_width`` is in standard deviations; smaller values give finer-grained clusters.
    """
    features = {
        output_col: (
            F.col(input_col)
            if input_col == "days_since_purchase"
            else F.log1p(input_col)
        )
        for input_col, output_col in CLUSTERING_FEATURES.items()
    }
    scaled = standardize(
        customers.withColumns(features), {name: name for name in features}
    )
    return with_density_cluster(scaled, list(features), cell_width).drop(*features)


@dataclass(frozen=True)
class Segmentation:
    """Customers with their z-scores, ``segment`` and ``segment_label``."""

    customers: DataFrame
    segment_count: int

    @classmethod
    def fit(cls, customers: DataFrame, seed: int = 42) -> "Segmentation":
        """Cluster customers with no missing features into the four marketing segments."""
        valid_df = customers.dropna(subset=list(CLUSTERING_FEATURES))
        scaled = standardize(valid_df, CLUSTERING_FEATURES)
        clustered = storage.checkpoint(
            with_kmeans_cluster(scaled, Z_SCORES, len(LABELS_BY_SPEND), seed)
        )

        mean_spend = dict(
            clustered.groupBy("prediction").agg(F.avg("total_spent")).collect()
        )
        ranked_clusters = sorted(
            mean_spend, key=lambda cluster: (-mean_spend[cluster], cluster)
        )
        label = translate(
            "prediction", dict(zip(ranked_clusters, LABELS_BY_SPEND))
        ).cast("string")
        labelled = clustered.withColumns(
            {"segment": translate(label, SEGMENT_NUMBERS), "segment_label": label}
        )
        return cls(labelled.drop("prediction"), len(ranked_clusters))

    def silhouette(self) -> float | None:
        """Return the mean silhouette (squared Euclidean), or None for fewer than two segments."""
        if self.segment_count < 2:
            return None
        points = self.customers.select(
            "segment", assemble_feature_vector(Z_SCORES).alias("features")
        )
        return ClusteringEvaluator(predictionCol="segment").evaluate(points)

    def profile(self) -> DataFrame:
        """Return each segment's size, feature means and z-score centroid, plus the silhouette."""
        return (
            self.customers.groupBy("segment", "segment_label")
            .agg(
                F.count("*").alias("customer_count"),
                F.avg("total_spent").alias("avg_spent"),
                F.avg("purchase_count").alias("avg_purchases"),
                F.avg("avg_basket_size").alias("avg_basket"),
                F.avg("days_since_purchase").alias("avg_recency"),
                F.array(*map(F.avg, Z_SCORES)).alias("centre"),
            )
            .withColumn("silhouette", F.lit(self.silhouette()).cast("double"))
            .orderBy("segment")
        )
