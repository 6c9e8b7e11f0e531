"""Predict customer churn and segment migration."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.ml.preparation import (
    TRAIN,
    assemble_feature_vector,
    index_in,
    with_split,
)
from tillhouse.sources.tables import create_empty_df

RECENT_DAYS = 90

# Clips the infinite intercept that is fitted when all training rows belong to one class.
_CERTAIN_MARGIN = 1e6

_MIGRATION_COLUMNS = (
    "customer_id string, next_label string, current_label string, probability double"
)


def predict_churn(sales: DataFrame, cutoff: date) -> DataFrame:
    """Predict the churn probability of each customer with a purchase before ``cutoff``.

    Churn means no purchases on or after the cutoff. To avoid leakage, features use only earlier
    sales and the model is fitted on the train split, so ``churned`` in the test split can be used
    for evaluation.
    """
    age_days = F.datediff(F.lit(cutoff), "transaction_date")
    is_before_cutoff = age_days > 0
    features = {
        "recency": F.min(F.when(is_before_cutoff, age_days)),
        "tenure": F.max(F.when(is_before_cutoff, age_days)),
        "frequency": F.count_if(is_before_cutoff),
        "recent_frequency": F.count_if(age_days.between(1, RECENT_DAYS)),
        "spend": F.sum(F.when(is_before_cutoff, F.col("total_amount"))),
    }
    customers = sales.groupBy("customer_id").agg(
        (F.min(age_days) > 0).alias("churned"),
        *(F.log1p(expr).alias(name) for name, expr in features.items()),
    )
    customers = storage.checkpoint(
        with_split(customers.dropna(subset="recency"), "customer_id")
    )

    train_df = customers.filter(F.col("split") == TRAIN)
    scored = _with_class_probabilities(
        customers, train_df, list(features), F.col("churned"), classes=2
    )
    probability = F.col("chances")[1].alias("churn_probability")
    return scored.select("customer_id", "churned", "split", probability)


def predict_migration(
    snapshots: DataFrame, sales: DataFrame, held_out: int = 1
) -> DataFrame:
    """Predict each customer's probability of having each segment label in the next snapshot.

    The latest ``held_out`` snapshots are reserved for evaluation; pass 0 to predict a future
    snapshot. The model is trained on transitions between the last two remaining snapshots, using
    the earlier label and the preceding quarter's sales as features. It then scores the same
    features one snapshot later. Returns an empty DataFrame if there are too few snapshots.
    """
    dates = (
        snapshots.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date"))
    )
    training_dates = [day for (day,) in dates.limit(held_out + 2).collect()][held_out:]
    if len(training_dates) < 2:
        return create_empty_df(snapshots.sparkSession, _MIGRATION_COLUMNS)
    current_date, previous_date = training_dates

    current = storage.checkpoint(
        _snapshot_with_activity(snapshots, sales, current_date)
    )
    labels = sorted(current.agg(F.collect_set("current_label")).first()[0])
    outcomes = current.selectExpr("customer_id", "current_label AS next_label")
    transitions = _snapshot_with_activity(snapshots, sales, previous_date).join(
        outcomes, "customer_id"
    )

    one_hot_labels = [(F.col("current_label") == label).cast("int") for label in labels]
    features = ["recency", "frequency", "spend", *one_hot_labels]
    scored = _with_class_probabilities(
        current,
        storage.checkpoint(transitions),
        features,
        index_in("next_label", labels),
        len(labels),
    )
    label_probs = F.inline(F.arrays_zip(F.lit(labels), "chances")).alias(
        "next_label", "probability"
    )
    return scored.select("customer_id", "current_label", label_probs).select(
        "customer_id", "next_label", "current_label", "probability"
    )


def _snapshot_with_activity(
    snapshots: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Return a snapshot with RFM features. A fixed lookback window keeps snapshots comparable."""
    recent = sales.filter(
        F.col("transaction_date").between(as_of - timedelta(RECENT_DAYS - 1), as_of)
    )
    activity = recent.groupBy("customer_id").agg(
        (F.datediff(F.lit(as_of), F.max("transaction_date")) / RECENT_DAYS).alias(
            "recency"
        ),
        F.log1p(F.count("*")).alias("frequency"),
        F.log1p(F.sum("total_amount")).alias("spend"),
    )
    return (
        snapshots.filter(F.col("snapshot_date") == as_of)
        .selectExpr("customer_id", "segment_label AS current_label")
        .join(activity, "customer_id", "left")
        .fillna({"recency": 1.0, "frequency": 0.0, "spend": 0.0})
    )


def _with_class_probabilities(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[ColumnOrName],
    label: Column,
    classes: int,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and score ``df``.

    Adds ``chances``, an array with one probability per class.
    """
    if classes == 1 or train_df.isEmpty():
        return df.withColumn("chances", F.array_repeat(F.lit(1 / classes), classes))
    # Declare the class count so the model also covers classes missing from the training data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    examples = train_df.select(
        assemble_feature_vector(features).alias("features"),
        label.cast("double").alias("label", metadata=label_metadata),
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=0.002, maxIter=50, tol=1e-4
    )
    model = estimator.fit(examples)

    # Score with column expressions. model.transform() serializes the training summary and its
    # SparkSession, which fails once any job has used an Observation.
    intercepts = (
        model.interceptVector.toArray().clip(-_CERTAIN_MARGIN, _CERTAIN_MARGIN).tolist()
    )
    margins = [
        sum(
            (as_column(feature) * weight for feature, weight in zip(features, weights)),
            intercept,
        )
        for weights, intercept in zip(
            model.coefficientMatrix.toArray().tolist(), intercepts
        )
    ]
    exp_margins = [
        F.exp(F.col("margins")[i] - F.array_max("margins")) for i in range(classes)
    ]
    softmax_denominator = sum(exp_margins)
    return (
        df.withColumn("margins", F.array(*margins))
        .withColumn(
            "chances", F.array(*(value / softmax_denominator for value in exp_margins))
        )
        .drop("margins")
    )
