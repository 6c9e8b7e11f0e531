"""Test churn, migration, recommendation and revenue models for holdout accuracy and data leakage."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    local,
    get_physical_plan,
    sale,
    session_settings,
    run_sql_as_pandas,
    collect_tuples,
    write_data_dir,
)
from tillhouse.ml import behaviour, recommendation, revenue
from tillhouse.ml.preparation import TEST, with_split
from tillhouse.plans import inputs, models
from tillhouse.plans.inputs_sql import CLEAN_SALES_CTE, KEPT
from tillhouse.sources.tables import create_literal_df

CHURN_CUTOFF = date(2025, 9, 1)
FIRST_MONDAY = date(2025, 1, 6)
WEEKLY_REVENUE_PATTERN = (90, 95, 100, 100, 110, 160, 140)


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def create_daily_revenue_df(spark, **revenue_by_region):
    rows = [
        (region, FIRST_MONDAY + timedelta(day), float(amount))
        for region, amounts in revenue_by_region.items()
        for day, amount in enumerate(amounts)
        if amount
    ]
    null_key_rows = [(None, FIRST_MONDAY, 5.0), (rows[0][0], None, 5.0)]
    return create_literal_df(
        spark, rows + null_key_rows, "region string, sale_date date, revenue double"
    )


def test_churn_auc_and_calibration_on_holdout_customers(spark, medium_data):
    predictions_df = models.churn_prediction(spark, medium_data)
    labels_sql = f"""WITH {CLEAN_SALES_CTE} SELECT customer_id, max(sale_date) < '{CHURN_CUTOFF}' AS churned
        FROM clean GROUP BY customer_id HAVING min(sale_date) < '{CHURN_CUTOFF}'"""
    assert_matches_sql(
        predictions_df.select("customer_id", "churned"), medium_data, labels_sql
    )

    holdout = local(predictions_df).query("split == 'test'")
    assert holdout.churn_probability.between(0, 1).all()
    assert area_under_roc(holdout.churned, holdout.churn_probability) >= 0.7
    assert holdout.churn_probability.mean() == pytest.approx(
        holdout.churned.mean(), abs=0.08
    )


def test_post_cutoff_holdout_sales_do_not_leak_into_churn_probabilities(
    spark, small_data
):
    sales_df = with_split(
        inputs.read_clean_sale_amounts(spark, small_data), "customer_id"
    )
    censored_df = sales_df.where(
        (F.col("split") != TEST) | (F.col("transaction_date") < CHURN_CUTOFF)
    )
    full_predictions, censored_predictions = (
        local(behaviour.predict_churn(df, CHURN_CUTOFF), "customer_id")
        for df in (sales_df, censored_df)
    )
    assert censored_predictions.churned.sum() > full_predictions.churned.sum()
    assert np.allclose(
        full_predictions.churn_probability, censored_predictions.churn_probability
    )


def test_migration_error_is_comparable_to_transition_matrix_baseline(
    spark, medium_data
):
    snapshots = run_sql_as_pandas(medium_data, "FROM segment_snapshots")
    labels = snapshots.pivot(
        index="customer_id", columns="snapshot_date", values="segment_label"
    )
    labels.columns = ["earlier", "current", "following"]

    predictions = local(models.segment_migration_prediction(spark, medium_data))
    probabilities = predictions.pivot(
        index="customer_id", columns="next_label", values="probability"
    )
    assert list(probabilities.index) == list(labels.current.dropna().index)
    assert (
        np.allclose(probabilities.sum(axis=1), 1) and probabilities.min(axis=None) >= 0
    )

    eval_labels = labels.dropna(subset=["current", "following"])
    y_true = pd.get_dummies(eval_labels.following)[probabilities.columns].to_numpy(
        float
    )
    transition_matrix = pd.crosstab(labels.earlier, labels.current, normalize="index")[
        probabilities.columns
    ]
    model_mse = ((probabilities.loc[eval_labels.index].to_numpy() - y_true) ** 2).mean()
    baseline_mse = (
        (transition_matrix.loc[eval_labels.current].to_numpy() - y_true) ** 2
    ).mean()
    assert model_mse <= 1.05 * baseline_mse


def test_migration_ignores_data_after_current_snapshot(spark, small_data):
    snapshots_df = inputs.table(spark, small_data, "segment_snapshots")
    sales_df = inputs.kept_sales(spark, small_data)
    cutoff_date = date(2025, 6, 30)
    full_history_df = behaviour.predict_migration(snapshots_df, sales_df)
    point_in_time_df = behaviour.predict_migration(
        snapshots_df.where(F.col("snapshot_date") <= cutoff_date),
        sales_df.where(F.col("transaction_date") <= cutoff_date),
        held_out=0,
    )
    sort_columns = ("customer_id", "next_label")
    actual, expected = (
        local(df, *sort_columns).probability
        for df in (full_history_df, point_in_time_df)
    )
    assert np.allclose(actual, expected)


@pytest.mark.usefixtures("without_broadcast")
def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(8)
    products = [f"P{i:02}" for i in range(30)]
    segment_by_customer = {f"C{i}": (None, "a", "b")[i % 3] for i in range(40)}
    segment_by_customer["C1"] = "alone"
    history = [("C0", rng.choice(products)) for _ in range(300)]
    for i, customer in enumerate(segment_by_customer):
        preferred_products = rng.sample(products[i % 3 * 8 :], 3)
        history += [
            (customer, rng.choice(preferred_products)) for _ in range(1 + i % 20)
        ]
    prior = 25.0

    customer_counts = Counter(history)
    product_counts = Counter(product for _, product in history)
    segment_counts = Counter(
        (segment_by_customer[customer], product) for customer, product in history
    )
    expected = []
    for customer, segment in segment_by_customer.items():
        smoothed = {
            p: segment_counts[segment, p] + 1_000 * product_counts[p] / len(history)
            for p in product_counts
        }
        weights = {
            p: customer_counts[customer, p]
            + prior * smoothed[p] / sum(smoothed.values())
            for p in product_counts
        }
        top_products = sorted(product_counts, key=lambda p: (-weights[p], p))[:5]
        total = sum(weights.values())
        expected += [
            (customer, rank, p, weights[p] / total)
            for rank, p in enumerate(top_products, 1)
        ]

    labels = [pair for pair in segment_by_customer.items() if pair[1]]
    recommendations_df = recommendation.recommend(
        create_literal_df(spark, history, "customer_id string, product_id string"),
        create_literal_df(spark, labels, "customer_id string, segment_label string"),
        prior=prior,
    )
    assert_same_rows(collect_tuples(recommendations_df), expected)


def test_ranking_task_count_scales_with_customer_count(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 1)
    history_df = spark.range(60_000).selectExpr(
        "string(id) customer_id", "string(id % 9) product_id"
    )
    labels_df = create_literal_df(
        spark, [("1", "Moderate")], "customer_id string, segment_label string"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        recommendations_df = recommendation.recommend(history_df, labels_df)
        rows_per_task = local(
            recommendations_df.selectExpr("spark_partition_id() AS task")
        ).task.value_counts()
    assert rows_per_task.sum() == 300_000 and rows_per_task.max() <= 250_000


def test_recommendations_beat_popularity_baseline_on_holdout_purchases(
    spark, large_data
):
    sales = run_sql_as_pandas(
        large_data,
        f"""WITH {CLEAN_SALES_CTE} SELECT customer_id, product_id, sale_date >= '2025-11-01' AS is_later
            FROM clean WHERE sale_date IS NOT NULL""",
    )
    history = sales[~sales.is_later]
    holdout = sales[sales.is_later & sales.customer_id.isin(history.customer_id)]
    best_sellers = history.product_id.value_counts().index[:5]

    recommendations = local(models.next_purchase_recommendation(spark, large_data))

    assert set(recommendations.customer_id) == set(history.customer_id)
    assert (recommendations.groupby("customer_id").product_id.nunique() == 5).all()
    hits = holdout.merge(
        recommendations, on=["customer_id", "product_id"]
    ).customer_id.nunique()
    assert hits > holdout[holdout.product_id.isin(best_sellers)].customer_id.nunique()


def test_hit_rate_ranking_partitions_are_not_coalesced(spark, small_data):
    plan = get_physical_plan(models.recommendation_hit_rate(spark, small_data))
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_hit_rate_counts_each_holdout_buyer_once(spark, small_data):
    holdout_sql = f"""WITH {CLEAN_SALES_CTE} SELECT DISTINCT customer_id, product_id, 1 AS hit FROM clean
        WHERE sale_date >= '2025-11-01'"""
    recommendations = local(models.next_purchase_recommendation(spark, small_data))
    hits_by_rank = (
        recommendations.merge(run_sql_as_pandas(small_data, holdout_sql), how="left")
        .groupby("item_rank")
        .hit
    )
    expected = [
        (rank, len(hits), hits.count(), 100 * hits.count() / len(hits))
        for rank, hits in hits_by_rank
    ]
    assert_same_rows(
        collect_tuples(models.recommendation_hit_rate(spark, small_data)), expected
    )


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_forecast_error_against_zero_and_seasonal_naive_baselines(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily_revenue_sql = f"""WITH {KEPT} SELECT region, sale_date, sum(amount)::DOUBLE FROM kept
        WHERE region IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL"""
    actuals = {
        (region, day): amount
        for region, day, amount in run_sql_as_pandas(
            data_dir, daily_revenue_sql
        ).to_numpy()
    }
    regions = {region for region, day in actuals if day < models.LAST_MONTH_START}

    forecast = local(models.revenue_forecast(spark, data_dir))

    keys = list(zip(forecast.region, forecast.forecast_date))
    assert sorted(keys) == sorted(
        (r, date(2025, 11, day)) for r in regions for day in range(1, 31)
    )
    assert np.allclose(forecast.actual_revenue, [actuals.get(key, 0) for key in keys])
    seasonal_naive = [
        actuals.get((r, date(2025, 10, 25 + (day.day - 1) % 7)), 0) for r, day in keys
    ]
    error = (forecast.forecast_revenue - forecast.actual_revenue).abs().sum()
    assert (
        forecast.forecast_revenue >= 0
    ).all() and error < forecast.actual_revenue.sum()
    assert error <= 2 * (forecast.actual_revenue - seasonal_naive).abs().sum()


def test_forecast_follows_weekly_seasonality_and_ignores_future_data(spark):
    weeks = 40
    daily_df = create_daily_revenue_df(
        spark, steady=[*WEEKLY_REVENUE_PATTERN * weeks, 1e9], new=[0] * 7 * weeks + [50]
    )
    start = FIRST_MONDAY + timedelta(weeks=weeks)
    forecast = local(revenue.forecast(daily_df, start, days=14), "forecast_date")
    assert set(forecast.region) == {"steady"}
    assert np.allclose(forecast.forecast_revenue, WEEKLY_REVENUE_PATTERN * 2, rtol=0.03)


def test_only_injected_anomalies_are_flagged_despite_seasonality_and_trend(spark):
    rng = random.Random(2)
    amounts = [
        WEEKLY_REVENUE_PATTERN[day % 7] * (1 + day / 200) * rng.uniform(0.9, 1.1)
        for day in range(210)
    ]
    # The third anomaly is a Tuesday whose revenue would be normal for a Saturday.
    anomaly_factors = {40: 0.0, 103: 0.5, 148: 1.7}
    for day, factor in anomaly_factors.items():
        amounts[day] *= factor
    daily_df = create_daily_revenue_df(spark, growing=amounts, flat=[7] * 210)

    result = local(revenue.detect_anomalies(daily_df), "sale_date")

    assert len(result) == 2 * 210
    anomalies = result[result.is_anomaly]
    assert [(day - FIRST_MONDAY).days for day in anomalies.sale_date] == list(
        anomaly_factors
    )
    assert list(anomalies.direction) == ["drop", "drop", "spike"]


def test_outlier_date_adds_one_unscored_row(spark, tmp_path):
    days = ["2025-11-01", "2025-11-03", "2052-11-02", "1925-11-02"]
    data_dir = write_data_dir(tmp_path, raw_sales=[sale(day, date=day) for day in days])
    result = local(models.revenue_anomaly_detection(spark, data_dir), "sale_date")
    assert list(result.revenue) == [10, 10, 0, 10, 10]
    assert list(result.expected_revenue.isna()) == [True, False, False, False, True]
