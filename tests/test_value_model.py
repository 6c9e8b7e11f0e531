"""Tests for the customer lifetime value (CLV) model: holdout metrics, outputs and persistence."""

from datetime import date
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, local, run_sql_as_pandas, collect_tuples
from tillhouse import storage
from tillhouse.jobs.modelling import predict_customer_value, score_customers
from tillhouse.jobs.progress import read_report
from tillhouse.lake import Lake
from tillhouse.ml.preparation import TEST, CategoryEncoding, with_split
from tillhouse.ml.value_model import (
    ENGAGEMENT_FEATURES,
    PREDICTION,
    TARGET,
    ValueModel,
    build_training_table,
)
from tillhouse.plans import customers_sql, inputs, models
from tillhouse.plans.inputs_sql import SEGMENT_LABELS_CTE


@pytest.fixture(scope="module")
def model_lake(tmp_path_factory):
    return Lake(str(tmp_path_factory.mktemp("value")))


@pytest.fixture(scope="module")
def predictions(spark, medium_data, model_lake):
    return models.clv_prediction(spark, medium_data, model_lake)


@pytest.fixture(scope="module")
def saved_model(predictions, model_lake):
    return model_lake.models("customer_value")


def create_unsorted_customers(spark, count):
    """Create a single-partition customer DataFrame that is not sorted by spend or recency."""
    return spark.range(0, count, 1, 1).selectExpr(
        "concat('CUST', id) AS customer_id",
        "double(1 + id * 7919 % 1000) AS total_spent",
        "1 + id % 9 AS purchase_count",
        "int(id * 37 % 50) AS days_since_purchase",
        "'EU-WEST' AS primary_region",
        "'card' AS preferred_payment",
        "'Moderate' AS segment_label",
    )


def test_predictions_include_every_customer_with_proxy_target(predictions, medium_data):
    actual_df = predictions.drop(
        "split", PREDICTION, "clv_vs_segment_avg", "recommendation"
    )
    expected_sql = f"""WITH {SEGMENT_LABELS_CTE} SELECT {", ".join(actual_df.columns)}
        FROM ({customers_sql.CLV_PROXY_TARGET}) LEFT JOIN labels USING (customer_id)"""
    assert_matches_sql(actual_df, medium_data, expected_sql)


def test_reported_metrics_are_correct_and_model_generalizes(
    spark, predictions, model_lake
):
    scored_pdf = local(predictions)
    assert abs((scored_pdf.split == TEST).mean() - 0.2) <= 2 / len(scored_pdf) ** 0.5
    train_targets = scored_pdf[scored_pdf.split != TEST][TARGET]
    assert (
        scored_pdf[PREDICTION].between(train_targets.min(), train_targets.max()).all()
    )

    reported_metrics = read_report(
        spark, model_lake.curated("customer_value_predictions")
    )["fit"]
    assert len(reported_metrics) == 2
    for metrics in reported_metrics:
        split_pdf = scored_pdf[scored_pdf.split == metrics["split"]]
        errors = split_pdf[PREDICTION] - split_pdf[TARGET]
        mse = (errors**2).mean()
        assert metrics["row_count"] == len(split_pdf)
        assert metrics["mae"] == pytest.approx(errors.abs().mean())
        assert metrics["rmse"] == pytest.approx(mse**0.5)
        assert metrics["r2"] == pytest.approx(1 - mse / split_pdf[TARGET].var(ddof=0))
        assert metrics["r2"] >= 0.8


def test_recommendation_depends_on_predicted_value_and_segment(predictions):
    scored_pdf = local(predictions)
    clv = scored_pdf[PREDICTION]
    expected = np.select(
        [clv > 500, clv > 300, clv > 150, scored_pdf.segment_label == "At-Risk"],
        ["VIP Treatment", "Premium Care", "Growth Potential", "Retention Focus"],
        "Standard Care",
    )
    assert list(scored_pdf.recommendation) == list(expected)
    segment_means = scored_pdf.groupby("segment_label", dropna=False)[
        PREDICTION
    ].transform("mean")
    assert np.allclose(scored_pdf.clv_vs_segment_avg, clv / segment_means)


def test_predictions_are_exported_in_descending_order(predictions, model_lake):
    part_files = sorted(
        Path(model_lake.curated("customer_value_predictions")).glob("*.csv")
    )
    exported_pdf = pd.concat(
        pd.read_csv(path, float_precision="round_trip") for path in part_files
    )
    assert exported_pdf[PREDICTION].is_monotonic_decreasing
    assert list(exported_pdf.customer_id) == list(local(predictions).customer_id)


def test_loaded_model_reproduces_original_predictions(
    spark, medium_data, predictions, saved_model, tmp_path
):
    customers_df = inputs.read_labelled_customers(spark, medium_data, inputs.TODAY)
    rescored_df = score_customers(customers_df, saved_model, str(tmp_path))
    assert sorted(collect_tuples(rescored_df)) == sorted(
        collect_tuples(predictions, "customer_id", PREDICTION)
    )


def test_single_customer_score_matches_batch_score(
    spark, medium_data, predictions, saved_model, tmp_path
):
    expected = collect_tuples(predictions, "customer_id", PREDICTION)[1000]
    customers_df = inputs.read_labelled_customers(spark, medium_data, inputs.TODAY)
    single_row_df = customers_df.where(F.col("customer_id") == expected[0])
    assert collect_tuples(
        score_customers(single_row_df, saved_model, str(tmp_path))
    ) == [expected]


def test_saved_model_retains_feature_subset_strategy_and_partition_count(
    spark, saved_model
):
    model = ValueModel.load(spark, saved_model)
    assert (model.forest.getFeatureSubsetStrategy(), model.partitions) == ("all", 8)


def test_training_is_deterministic_across_core_counts(spark, medium_data, monkeypatch):
    training_df = build_training_table(
        inputs.read_labelled_customers(spark, medium_data, inputs.TODAY)
    )
    predictions = []
    for cores in (1, 2, 8):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", cores)
        scored_df = ValueModel.fit(training_df.repartition(cores), trees=2).score(
            training_df
        )
        predictions.append(sorted(collect_tuples(scored_df, "customer_id", PREDICTION)))
    assert predictions[0] == predictions[1] == predictions[2]


def test_single_file_input_is_repartitioned_across_cores(spark, tmp_path):
    create_unsorted_customers(spark, 40_000).write.parquet(str(tmp_path / "segments"))
    customers_df = spark.read.parquet(str(tmp_path / "segments"))
    with mock.patch.object(ValueModel, "fit", side_effect=InterruptedError) as mock_fit:
        with pytest.raises(InterruptedError):
            predict_customer_value(
                customers_df, str(tmp_path / "model"), str(tmp_path / "values")
            )
    training_df = mock_fit.call_args.args[0]
    rows_per_task = local(
        training_df.selectExpr("spark_partition_id() AS task")
    ).task.value_counts()
    assert rows_per_task.sum() == 40_000 and rows_per_task.max() <= 6_000


def test_scoring_sorts_customers_by_recency_and_spend(spark):
    training_df = build_training_table(create_unsorted_customers(spark, 500))
    scored_df = ValueModel.fit(training_df, trees=1).score(training_df)
    sort_keys = collect_tuples(scored_df, "days_since_purchase", "total_spent")
    assert len(sort_keys) == 500 and sort_keys == sorted(sort_keys)


@pytest.mark.usefixtures("without_broadcast")
def test_encodes_high_cardinality_categories(spark):
    customers_df = spark.range(10_001).selectExpr(
        "id",
        "format_string('r%05d', id) AS primary_region",
        "'card' AS preferred_payment",
        "string(NULL) AS segment_label",
    )
    encoded_row = (
        CategoryEncoding.fit(customers_df)
        .apply(customers_df.where("id = 9999"))
        .first()
    )
    assert encoded_row[-3:] == ([0] * 9_999 + [1, 0], [1], -1)


def test_training_before_first_sale_raises_value_error(spark, awkward_data):
    with pytest.raises(ValueError, match="no customers to train"):
        models.clv_batch_scoring(spark, awkward_data, trained_on=date(1900, 1, 1))


def test_scores_customers_with_unseen_categories(
    spark, awkward_data, saved_model, tmp_path
):
    customers_df = inputs.read_labelled_customers(spark, awkward_data, inputs.TODAY)
    scored_pdf = local(score_customers(customers_df, saved_model, str(tmp_path)))
    assert (
        len(scored_pdf) == customers_df.count() and (scored_pdf[PREDICTION] > 0).all()
    )


def test_loading_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete"):
        ValueModel.load(spark, str(tmp_path))


def test_engagement_features_outrank_region_and_payment(spark, saved_model):
    ranked_pdf = local(
        ValueModel.load(spark, saved_model).importances(spark), "importance_rank"
    )
    assert (
        ranked_pdf.importance.is_monotonic_decreasing
        and ranked_pdf.importance.min() >= 0
    )
    assert ranked_pdf.importance.sum() == pytest.approx(1)
    assert list(ranked_pdf.is_top_ten) == [
        rank <= 10 for rank in range(1, len(ranked_pdf) + 1)
    ]
    assert ranked_pdf.feature[0] in ENGAGEMENT_FEATURES
    assert (
        ranked_pdf[ranked_pdf.feature.str.match("region_|payment_")].importance.sum()
        < 0.1
    )


def test_each_observed_category_becomes_a_feature(spark, awkward_data):
    customers_pdf = run_sql_as_pandas(
        awkward_data, customers_sql.CUSTOMER_CATEGORY_ENCODING
    )
    expected = {*ENGAGEMENT_FEATURES, "segment_encoded"}
    expected |= {f"region_{value}" for value in customers_pdf.primary_region.dropna()}
    expected |= {
        f"payment_{value}" for value in customers_pdf.preferred_payment.dropna()
    }

    features = local(models.clv_feature_importance(spark, awkward_data)).feature
    assert sorted(features) == sorted(expected)
    evaluation_pdf = local(models.clv_model_evaluation(spark, awkward_data))
    assert set(evaluation_pdf.feature_count) == {len(expected)}
    assert evaluation_pdf.row_count.sum() == len(customers_pdf)


def test_holdout_targets_do_not_leak_into_training(spark, small_data):
    customers_df = inputs.read_labelled_customers(spark, small_data, inputs.TODAY)
    training_df = storage.checkpoint(build_training_table(customers_df))
    corrupted_target = F.when(F.col("split") == TEST, -1e9).otherwise(F.col(TARGET))
    corrupted_df = training_df.withColumn(TARGET, corrupted_target)
    expected, actual = (
        sorted(
            collect_tuples(
                ValueModel.fit(df, trees=3).score(training_df),
                "customer_id",
                PREDICTION,
            )
        )
        for df in (training_df, corrupted_df.repartition(5))
    )
    assert expected == actual


def test_split_assignment_is_stable_as_table_grows(spark):
    small, large = (
        set(collect_tuples(with_split(spark.range(size), "id")))
        for size in (100, 1_000)
    )
    assert small <= large


def test_older_model_still_ranks_current_customers(spark, medium_data):
    scored_pdf = local(models.clv_batch_scoring(spark, medium_data), "customer_id")
    expected_pdf = run_sql_as_pandas(
        medium_data, f"FROM ({customers_sql.CLV_PROXY_TARGET}) ORDER BY 1"
    )
    assert list(scored_pdf.customer_id) == list(expected_pdf.customer_id)
    assert scored_pdf[PREDICTION].rank().corr(expected_pdf[TARGET].rank()) >= 0.8

    sales_pdf = local(inputs.clean_sales(spark, medium_data)).dropna(
        subset="transaction_date"
    )
    first_sale_dates = sales_pdf.groupby("customer_id").date.min()
    assert list(scored_pdf.is_new_customer) == list(first_sale_dates >= "2025-10-01")


def test_segment_clv_summary_reconciles_with_customer_totals(spark, medium_data):
    summary_pdf = local(models.segment_to_clv_summary(spark, medium_data))
    customers_pdf = run_sql_as_pandas(medium_data, customers_sql.CLV_PROXY_TARGET)
    assert len(summary_pdf) == 4 and summary_pdf.customer_count.sum() == len(
        customers_pdf
    )
    assert summary_pdf.total_spent.sum() == pytest.approx(
        customers_pdf.total_spent.sum()
    )
    assert summary_pdf.mean_clv.between(summary_pdf.min_clv, summary_pdf.max_clv).all()
    assert np.allclose(
        summary_pdf.sum_clv / summary_pdf.customer_count,
        summary_pdf.mean_clv,
        atol=0.01,
    )
    assert summary_pdf.sum_clv.sum() == pytest.approx(
        customers_pdf[TARGET].sum(), rel=0.1
    )
