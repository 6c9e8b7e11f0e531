"""Random forest regression model for 12-month customer lifetime value (CLV).

The target is the spend-based CLV estimate, which is derived from two of the features. A good fit
therefore shows that the model reproduces that estimate, not that it predicts future revenue.
"""

from dataclasses import dataclass, field

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions import statistics
from tillhouse.ml.preparation import (
    TRAIN,
    CategoryEncoding,
    assemble_feature_vector,
    repartition_for_training,
    training_partition_count,
    with_split,
)
from tillhouse.operators.customers import ACTIVITY_COLUMNS, with_engagement
from tillhouse.operators.lifetime_value import with_clv_estimate
from tillhouse.sinks.tables import write_table
from tillhouse.sources.tables import create_literal_df

TARGET = "clv_12_months"
PREDICTION = "predicted_clv"

ENGAGEMENT_FEATURES = (
    "total_spent",
    "purchase_count",
    "days_since_purchase",
    "avg_order_value",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "engagement_score",
)
_SCALAR_FEATURES = (*ENGAGEMENT_FEATURES, "segment_encoded")


def build_training_table(customers: DataFrame) -> DataFrame:
    """Add engagement scores, target and split to stored customer features with segment labels."""
    return with_split(with_engagement(with_clv_estimate(customers)), "customer_id")


@dataclass(frozen=True)
class ValueModel:
    """A random forest CLV model and the metadata needed for scoring and retraining.

    The metadata consists of the category encoding, the target range, the activity maxima seen at
    fit time (``greatest_activity``) and the training partition count. A model fitted on an empty
    table has no forest, returns null predictions and cannot be saved.
    """

    encoding: CategoryEncoding
    forest: RandomForestRegressionModel | None = None
    target_range: tuple[float, float] = (0.0, 0.0)
    greatest_activity: dict[str, float] = field(default_factory=dict)
    partitions: int | None = None

    @classmethod
    def fit(
        cls,
        training_table: DataFrame,
        trees: int = 100,
        max_depth: int = 10,
        seed: int = 42,
        partitions: int | None = None,
    ) -> "ValueModel":
        """Fit on the training rows from ``build_training_table``, using all features at each node.

        The result is deterministic for the same rows, seed and ``partitions`` on any core count.
        """
        encoding = CategoryEncoding.fit(training_table)
        is_train = F.col("split") == TRAIN
        target = F.when(is_train, F.col(TARGET))
        total_count, train_count, min_target, max_target, *max_values = (
            training_table.agg(
                F.count("*"),
                F.count_if(is_train),
                F.min(target),
                F.max(target),
                *map(F.max, ACTIVITY_COLUMNS),
            ).first()
        )
        if total_count == 0:
            return cls(encoding)
        if train_count == 0:
            raise ValueError(
                "all customers are held out; there are too few to train on"
            )
        # Cache node IDs to avoid sending the trees to executors and traversing them on every pass.
        regressor = RandomForestRegressor(
            labelCol=TARGET,
            predictionCol=PREDICTION,
            numTrees=trees,
            maxDepth=max_depth,
            featureSubsetStrategy="all",
            seed=seed,
            cacheNodeIds=True,
        )
        partitions = partitions or training_partition_count(train_count)
        features_df = _with_features(training_table.filter(is_train), encoding)
        train_df = repartition_for_training(
            features_df, "customer_id", partitions
        ).select("features", TARGET)
        activity_maxima = dict(zip(ACTIVITY_COLUMNS, max_values))
        return cls(
            encoding,
            regressor.fit(train_df),
            (min_target, max_target),
            activity_maxima,
            partitions,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ValueModel":
        """Load a model written by ``save``."""
        metadata = storage.read_marker(spark, f"{location}/details.json")
        if metadata is None:
            raise FileNotFoundError(f"no complete lifetime-value model at {location}")
        return cls(
            CategoryEncoding(
                spark.read.parquet(f"{location}/vocabulary"), metadata["sizes"]
            ),
            RandomForestRegressionModel.load(location),
            tuple(metadata["target_range"]),
            metadata["greatest_activity"],
            metadata["partitions"],
        )

    @property
    def feature_names(self) -> list[str]:
        """Feature names in feature vector order."""
        return [*_SCALAR_FEATURES, *self.encoding.flag_names]

    def save(self, spark: SparkSession, location: str) -> None:
        """Overwrite the model at ``location``, writing the metadata last as a completion marker."""
        if self.forest is None:
            raise ValueError(
                "there were no customers to train the lifetime-value model on"
            )
        self.forest.write().overwrite().save(location)
        write_table(self.encoding.vocabulary, f"{location}/vocabulary")
        metadata = {
            "sizes": self.encoding.sizes,
            "target_range": self.target_range,
            "greatest_activity": self.greatest_activity,
            "partitions": self.partitions,
        }
        storage.write_marker(spark, f"{location}/details.json", metadata)

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``predicted_clv`` to customers with engagement scores, allowing unseen categories."""
        if self.forest is None:
            return customers.withColumn(PREDICTION, F.lit(None).cast("double"))
        min_target, max_target = map(F.lit, self.target_range)
        # Sort for CPU cache locality: similar customers follow the same tree branches.
        features_df = _with_features(customers, self.encoding)
        sorted_df = features_df.sortWithinPartitions(
            "days_since_purchase", "total_spent"
        )
        predictions = self.forest.transform(sorted_df)
        # Rounding errors when averaging leaf values can push a prediction outside the target range.
        clipped = F.greatest(min_target, F.least(max_target, PREDICTION))
        return predictions.select(*customers.columns, clipped.alias(PREDICTION))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance (share of variance reduction) and rank."""
        scores = dict.fromkeys(self.feature_names, 0.0)
        if self.forest is not None:
            scores.update(
                zip(self.feature_names, map(float, self.forest.featureImportances))
            )
        ranked = sorted(scores, key=lambda name: (-scores[name], name))
        return create_literal_df(
            spark,
            [
                (name, scores[name], rank, rank <= 10)
                for rank, name in enumerate(ranked, start=1)
            ],
            "feature string, importance double, importance_rank int, is_top_ten boolean",
        )


def compute_regression_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the row count, R-squared, RMSE and MAE for each split in a single pass."""
    error = F.col(PREDICTION) - F.col(TARGET)
    total_sum_squares = statistics.variance(TARGET) * (F.count("*") - 1)
    return predictions.groupBy("split").agg(
        F.count("*").alias("row_count"),
        (1 - F.try_divide(F.sum(error * error), total_sum_squares)).alias("r2"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def _with_features(customers: DataFrame, encoding: CategoryEncoding) -> DataFrame:
    # The recency score is null only when the maximum recency is 0, and then for all customers.
    scalars = [F.zeroifnull(name) for name in _SCALAR_FEATURES]
    vector = assemble_feature_vector(scalars, "region_flags", "payment_flags")
    return encoding.apply(customers).withColumn("features", vector)
