"""Compare each plan with its reference SQL on realistic, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from tests.support import assert_matches_sql, run_sql, session_settings, collect_tuples
from tillhouse.plans.registry import get_all_plans

PLANS = get_all_plans()


def get_reference_sql(name):
    module_name = f"{PLANS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]
PLANS_WITHOUT_SQL = [name for name in PLANS if name not in PLANS_WITH_SQL]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql(spark, small_data, name):
    assert_matches_sql(
        PLANS[name](spark, small_data), small_data, get_reference_sql(name)
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_cases_in_another_time_zone(spark, awkward_data, name):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        assert_matches_sql(
            PLANS[name](spark, awkward_data), awkward_data, get_reference_sql(name)
        )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(
        PLANS[name](spark, empty_data), empty_data, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_schema_is_stable_on_edge_case_and_empty_tables(
    spark, awkward_data, empty_data, name
):
    edge_case_df, empty_df = (
        PLANS[name](spark, data_dir) for data_dir in (awkward_data, empty_data)
    )
    assert edge_case_df.dtypes == empty_df.dtypes
    assert len(collect_tuples(edge_case_df)) >= max(1, len(collect_tuples(empty_df)))


@pytest.mark.parametrize(
    ("name", "sort_columns"),
    [
        ("report_region_payment_revenue", ["total_revenue"]),
        ("report_weekend_vs_weekday", ["is_weekend"]),
        ("report_revenue_categories", ["total_revenue"]),
        ("report_order_sizes", ["order_size"]),
        ("report_top_customers", ["customer_id"]),
        ("report_product_performance", ["total_revenue"]),
        ("report_day_of_week", ["revenue"]),
        ("report_payment_share_by_region", ["region", "usage_count"]),
        ("revenue_by_segment", ["revenue"]),
        ("top_products", ["product_id"]),
    ],
)
def test_report_sort_order_matches_sql(spark, small_data, name, sort_columns):
    expected = collect_tuples(
        run_sql(small_data, get_reference_sql(name)), *sort_columns
    )
    assert collect_tuples(PLANS[name](spark, small_data), *sort_columns) == expected
