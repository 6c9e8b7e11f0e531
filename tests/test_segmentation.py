"""Test clustering and PCA against NumPy and on synthetic data with known clusters."""

from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    local,
    sale,
    run_sql_as_pandas,
    collect_tuples,
    write_data_dir,
)
from tillhouse.jobs.modelling import segment_customers
from tillhouse.jobs.progress import read_report
from tillhouse.ml.density import OUTLIER, with_density_cluster
from tillhouse.ml.segmentation import CLUSTERING_FEATURES
from tillhouse.plans import customers_sql, inputs, models
from tillhouse.plans.inputs_sql import KEPT
from tillhouse.sources.tables import create_literal_df

FEATURES = list(CLUSTERING_FEATURES)
CUSTOMERS_WITH_PURCHASE_DATE_SQL = f"""FROM ({customers_sql.CUSTOMER_RFM_FEATURES})
    WHERE last_purchase_date IS NOT NULL ORDER BY customer_id"""


def standardize_features(customers):
    values = customers[FEATURES].to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)


def squared_distances(points, other_points):
    return sum(
        (points[:, None, axis] - other_points[:, axis]) ** 2
        for axis in range(points.shape[1])
    )


def assert_well_clustered(points, labels, num_clusters):
    assert sorted(set(labels)) == list(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert distances[np.arange(len(points)), labels].sum() <= 0.7 * total_sum_of_squares


def silhouette(points, labels):
    distances = squared_distances(points, points)
    sizes = np.bincount(labels)
    scores = []
    for point_distances, label in zip(distances, labels):
        distance_sums = np.bincount(labels, point_distances)
        nearest_cluster_dist = np.delete(distance_sums / sizes, label).min()
        intra_cluster_dist = (
            distance_sums[label] / (sizes[label] - 1)
            if sizes[label] > 1
            else nearest_cluster_dist
        )
        scores.append(
            (nearest_cluster_dist - intra_cluster_dist)
            / max(nearest_cluster_dist, intra_cluster_dist)
        )
    return np.mean(scores)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("segments"))


@pytest.fixture(scope="module")
def run(spark, medium_data, output):
    return segment_customers(
        inputs.clean_sales(spark, medium_data), output, inputs.TODAY
    )


def test_publishes_features_for_all_customers_with_purchase_date(
    run, medium_data, output
):
    features_df = run.segments.drop("segment", "segment_label")
    expected_sql = (
        f"SELECT {', '.join(features_df.columns)} {CUSTOMERS_WITH_PURCHASE_DATE_SQL}"
    )
    assert_matches_sql(features_df, medium_data, expected_sql)
    partition_dirs = sorted(path.name for path in Path(output).glob("segment=*"))
    assert partition_dirs == [f"segment={segment}" for segment in range(4)]


def test_segments_are_compact_and_labelled_by_descending_spend(run):
    customers = local(run.segments)
    assert_well_clustered(
        standardize_features(customers), customers.segment.to_numpy(), 4
    )
    avg_spend = customers.groupby(["segment", "segment_label"]).total_spent.mean()
    assert list(avg_spend.sort_values(ascending=False).index) == [
        (0, "High-Value Frequent"),
        (2, "New/Low-Spend"),
        (3, "Moderate"),
        (1, "At-Risk"),
    ]


def test_profile_matches_published_segments(spark, run, output):
    customers = local(run.segments)
    profile = local(run.profile)
    points = standardize_features(customers)
    labels = customers.segment.to_numpy()

    assert list(profile.segment) == [0, 1, 2, 3]
    assert list(profile.customer_count) == list(np.bincount(labels))
    means = profile[["avg_spent", "avg_purchases", "avg_basket", "avg_recency"]]
    assert np.allclose(means, customers.groupby("segment")[FEATURES].mean())
    centroids = [points[labels == segment].mean(axis=0) for segment in range(4)]
    assert np.allclose(np.stack(profile.centre), centroids)
    assert np.allclose(profile.silhouette, silhouette(points, labels))
    assert len(read_report(spark, output)["segments"]) == 4


def test_four_distinct_feature_vectors_yield_four_segments_and_rerun_overwrites(
    spark, tmp_path, lake
):
    amounts = [1.0] * 200 + [2.0, 3.0, 1e9]
    sales = [
        sale(f"T{i}", customer_id=f"C{i}", total_amount=amount)
        for i, amount in enumerate(amounts)
    ]
    segments_df = models.customer_segmentation(
        spark, write_data_dir(tmp_path, raw_sales=sales), lake
    )
    assert set(collect_tuples(segments_df, "total_spent", "segment")) == {
        (1e9, 0),
        (3, 2),
        (2, 3),
        (1, 1),
    }

    single_customer_dir = write_data_dir(tmp_path / "later", raw_sales=sales[:1])
    profile_df = models.segment_profile(spark, single_customer_dir, lake)
    assert collect_tuples(profile_df, "segment", "customer_count", "silhouette") == [
        (0, 1, None)
    ]
    assert spark.read.parquet(lake.curated("customer_segments")).count() == 1


def test_registered_customers_are_clustered_on_unscaled_features(spark, medium_data):
    clusters_df = models.customer_segmentation_unscaled(spark, medium_data)
    expected_sql = f"""WITH {KEPT}
        SELECT customer_id, sum(amount)::DOUBLE AS total_spent, count(*) AS num_purchases,
            avg(quantity) AS avg_basket_size,
            DATE '2025-12-01' - max(sale_date) AS days_since_purchase, country, customer_tier
        FROM kept JOIN customer_profiles USING (customer_id)
        GROUP BY ALL HAVING days_since_purchase IS NOT NULL"""
    assert_matches_sql(clusters_df.drop("prediction"), medium_data, expected_sql)

    customers = local(clusters_df)
    points = customers[
        ["total_spent", "num_purchases", "days_since_purchase"]
    ].to_numpy(float)
    assert_well_clustered(points, customers.prediction.to_numpy(), 3)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_pca_matches_numpy_svd(spark, request, lake, data):
    data_dir = request.getfixturevalue(data)
    points = standardize_features(
        run_sql_as_pandas(data_dir, CUSTOMERS_WITH_PURCHASE_DATE_SQL)
    )
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    components = [
        component * np.sign(max(component, key=abs)) for component in components[:2]
    ]

    projected = local(models.customer_feature_pca(spark, data_dir, lake), "customer_id")

    assert np.allclose(projected[["pc1", "pc2"]], points @ np.transpose(components))
    reported_components = read_report(spark, lake.curated("customer_components"))[
        "components"
    ]
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    assert np.allclose(
        [component["explained_variance"] for component in reported_components],
        variance_ratios[:2],
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("sizes", [(900, 600), (900, 700, 500, 300)])
def test_density_clustering_recovers_synthetic_clusters(spark, sizes):
    rng = np.random.default_rng(3)
    outliers = [(OUTLIER, 40.0, -40.0), (OUTLIER, -9.0, 3.0), (OUTLIER, 1e9, 0.0)]
    inliers = [
        (cluster_id, *map(float, rng.normal((6 * cluster_id, cluster_id**2), 0.5)))
        for cluster_id, size in enumerate(sizes)
        for _ in range(size)
    ]
    points_df = create_literal_df(
        spark, inliers + outliers, "planted int, x double, y double"
    )

    result = local(with_density_cluster(points_df, ["x", "y"]))

    assert len(result) == len(inliers) + len(outliers)
    assert result[result.planted == OUTLIER].is_outlier.all()
    assert ((result.cluster == result.planted) | result.is_outlier).all()
    assert result.is_outlier.mean() < 0.02


def test_cluster_discovery_flags_top_spender_as_outlier(spark, medium_data):
    result = local(models.customer_cluster_discovery(spark, medium_data), "total_spent")
    assert len(result) == len(
        run_sql_as_pandas(medium_data, CUSTOMERS_WITH_PURCHASE_DATE_SQL)
    )
    assert result.is_outlier.iloc[-1] and result.is_outlier.mean() < 0.1
    assert result.cluster.max() >= 1
