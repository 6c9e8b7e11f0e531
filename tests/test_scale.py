"""Test scalability: predicate pushdown, column pruning, early aggregation and skew handling."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    get_physical_plan,
    sale,
    session_settings,
    utc,
    write_data_dir,
)
from tests.test_plans import PLANS, get_reference_sql
from tillhouse.operators import partitioning
from tillhouse.sinks.tables import write_table

ROW_COUNT = 9_000


@pytest.fixture
def as_if_large(spark, without_broadcast):
    """Simulate large tables by disabling broadcast joins and splitting scans into many tasks."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        yield


@pytest.fixture(scope="module")
def skewed_data(tmp_path_factory):
    """Write data where one transaction, customer, referrer and user each have a third of the rows."""
    rng = random.Random(6)
    customers = [f"CUST{i}" for i in range(2_000)]

    def pick_skewed_customer_id(row_index):
        return "CUST1" if row_index % 3 == 1 else rng.choice(customers)

    sales = [
        sale(
            "HOT" if i % 3 == 0 else f"TXN{i}",
            customer_id=pick_skewed_customer_id(i),
            date=f"2025-03-{rng.randint(1, 31):02}",
            total_amount=rng.randint(1, 60_000) / 100,
            day=i % 4 + 1,
        )
        for i in range(ROW_COUNT)
    ]
    click = {"page": "checkout", "event_time": "2025-03-03T10:00:00Z"}
    return write_data_dir(
        tmp_path_factory.mktemp("skewed"),
        raw_sales=sales,
        customer_profiles=[{"customer_id": customer} for customer in customers[:-100]],
        product_catalog=[{"product_id": "PROD1", "category": "Kitchen"}],
        referrals=[
            {
                "referrer_id": pick_skewed_customer_id(i),
                "referred_id": rng.choice(customers),
            }
            for i in range(ROW_COUNT)
        ],
        click_records=[
            {
                "sequence_no": i,
                "arrival_time": utc("2025-03-03 10:00:00"),
                "payload": json.dumps(click | {"user_id": pick_skewed_customer_id(i)}),
            }
            for i in range(ROW_COUNT)
        ],
    )


def steps(df):
    """Return the physical plan's operator names, ordered from scan to output."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "sales_basic_etl",
        "sales_enrich_etl",
        "sales_wide_fact",
        "sales_repeat_causes",
        "dashboard_dataset",
        "rolling_30d_region_sales",
        "checkout_conversion",
        "click_archive_stream",
        "clv_box_by_segment",
        "referral_community_revenue",
    ],
)
def test_plan_matches_sql_on_skewed_data(spark, skewed_data, name):
    assert_matches_sql(
        PLANS[name](spark, skewed_data), skewed_data, get_reference_sql(name)
    )


@pytest.mark.usefixtures("as_if_large")
def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_shuffle(
    spark, skewed_data
):
    report_df = PLANS["report_day_of_week"](spark, skewed_data)
    physical_plan = get_physical_plan(report_df)
    assert re.search(r"PushedFilters: .*GreaterThan\(quantity,0\)", physical_plan)
    assert "region" not in re.search(r"ReadSchema: .*", physical_plan).group()
    operators = steps(report_df)
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        *(name for name in PLANS if name.startswith("report_")),
        "customer_rfm_features",
        "cohort_retention",
        "customer_survival_curve",
        "sales_arrival_delay",
        "sales_unknown_ids",
        "product_category_distribution",
        "revenue_by_segment",
    ],
)
def test_sales_are_aggregated_before_any_window_or_join(spark, skewed_data, name):
    operators = " ".join(steps(PLANS[name](spark, skewed_data)))
    assert not re.search("Python|Cartesian|NestedLoop", operators)
    upstream, *downstream = re.split("Window|Join", operators)
    assert not downstream or "Aggregate Exchange" in upstream


def test_small_and_large_inputs_use_same_physical_plan(spark, awkward_data, large_data):
    small_df, large_df = (
        PLANS["report_day_of_week"](spark, data_dir)
        for data_dir in (awkward_data, large_data)
    )
    assert steps(small_df) == steps(large_df)


@pytest.mark.parametrize(("rows", "tasks"), [(0, 1), (25, 3), (500, 8), (10_000, 100)])
def test_task_count_matches_core_count_within_rows_per_task_limits(rows, tasks):
    assert (
        partitioning.compute_task_count(rows, cores=8, least_rows=10, most_rows=100)
        == tasks
    )


def test_shuffle_is_skipped_only_when_rows_are_clustered_by_partition_key(spark):
    df = spark.range(0, 8_000, 1, 8).selectExpr(
        "id div 100 AS sorted", "id % 100 AS mixed"
    )
    assert partitioning.can_write_without_shuffle(df, ["sorted"])
    assert not partitioning.can_write_without_shuffle(df, ["mixed"])


def test_table_partitioning_is_detected_without_scan(spark, tmp_path):
    write_table(
        spark.range(4).selectExpr("id", "id % 2 AS part"), str(tmp_path), ["part"]
    )
    partitioned_df = spark.read.parquet(str(tmp_path))
    assert partitioning.is_partitioned_by(partitioned_df, ["part"])
    assert not partitioning.is_partitioned_by(partitioned_df, ["id"])


def test_output_file_count_scales_with_partition_size(spark, tmp_path):
    partition_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 2_000)
    df = (
        spark.range(0, 60_000, 1, 16)
        .withColumn("folder", partition_key)
        .filter("folder < 30")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        write_table(df, str(tmp_path), ["folder"])
    file_counts = [len(get_file_mtimes(tmp_path / f"folder={i}")) for i in range(30)]
    assert file_counts[0] > 2 and sorted(file_counts)[len(file_counts) // 2] == 1
