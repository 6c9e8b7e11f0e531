"""Test reports and pricing rules against hand-calculated values."""

import json
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    sale,
    create_sales_df,
    collect_tuples,
    utc,
    write_data_dir,
)
from tillhouse.operators.enrichment import with_pricing
from tillhouse.plans.registry import get_all_plans

PLANS = get_all_plans()
MONDAY, SATURDAY = "2025-03-03", "2025-03-08"
COLUMNS = (
    "date customer_id product_id quantity unit_price total_amount region payment_method"
)
SALES = [
    ("A", MONDAY, "C1", "P1", 1, 10.005, 10.01, "EU", "card"),
    ("B", SATURDAY, "C1", "P1", 3, 20.0, 50.0, "EU", "card"),
    ("C", SATURDAY, "C2", "P2", 5, 40.0, 200.01, "EU", "cash"),
    ("D", "soon", "C3", "P2", 6, 100.0, 600.0, None, "card"),
    # A later duplicate and an invalid row, which every report must exclude.
    ("A", SATURDAY, "C9", "P9", 1, 1.0, 1.0, "US", "card"),
    ("E", MONDAY, "C9", "P9", 0, 1.0, 1.0, "US", "card"),
]
EXPECTED_REPORTS = {
    "report_region_payment_revenue": [
        (None, "card", 1, 600.0, 600.0, 600.0, 600.0),
        ("EU", "cash", 1, 200.01, 200.01, 200.01, 200.01),
        ("EU", "card", 2, 60.01, 30.01, 10.01, 50.0),
    ],
    "report_weekend_vs_weekday": [
        (False, "Weekday", 2, 610.01, 305.01),
        (True, "Weekend", 2, 250.01, 125.01),
    ],
    "report_revenue_categories": [
        ("premium", 1, 600.0, 600.0, 69.77),
        ("high", 1, 200.01, 200.01, 23.26),
        ("medium", 1, 50.0, 50.0, 5.81),
        ("low", 1, 10.01, 10.01, 1.16),
    ],
    "report_order_sizes": [
        ("single", 1, 1, 10.01, 1.0, 10.01),
        ("small", 1, 3, 50.0, 3.0, 50.0),
        ("medium", 1, 5, 200.01, 5.0, 200.01),
        ("bulk", 1, 6, 600.0, 6.0, 600.0),
    ],
    "report_discount_summary": [(4, 1, 25.0, 2.5, 4.17, 9.99)],
    "report_top_customers": [
        ("C3", 1, 600.0, 600.0, 6, None, None),
        ("C2", 1, 200.01, 200.01, 5, "Saturday", date(2025, 3, 8)),
        ("C1", 2, 60.01, 30.01, 4, "Saturday", date(2025, 3, 8)),
    ],
    "report_product_performance": [
        ("P2", 2, 11, 800.01, 70.0, 400.01),
        ("P1", 2, 4, 60.01, 15.0, 30.01),
    ],
    "report_amount_validation": [("VALID", 2, 50.0), ("MISMATCH", 2, 50.0)],
    "report_day_of_week": [
        (None, 1, 600.0, 600.0, 6),
        ("Saturday", 2, 250.01, 125.01, 8),
        ("Monday", 1, 10.01, 10.01, 1),
    ],
    "report_payment_share_by_region": [
        ("EU", "card", 2, 66.67),
        ("EU", "cash", 1, 33.33),
        (None, "card", 1, 100.0),
    ],
}


@pytest.fixture(scope="module")
def four_sales(tmp_path_factory):
    rows = [
        sale(transaction_id, **dict(zip(COLUMNS.split(), values)))
        for transaction_id, *values in SALES
    ]
    return write_data_dir(tmp_path_factory.mktemp("by_hand"), raw_sales=rows)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, four_sales, name):
    assert_same_rows(
        collect_tuples(PLANS[name](spark, four_sales)), EXPECTED_REPORTS[name]
    )


def test_pricing_multiplies_before_rounding_and_does_not_overflow(spark):
    cases = {
        (1_000_000, 0.0000014, 1.4): (1.4, "VALID", 0.0, 0.0),
        (3, 0.335, 1.0): (1.01, "MISMATCH", 0.01, 0.99),
        (2, 1e18, 1e18): (2e18, "MISMATCH", 1e18, 50.0),
        (2**40, 1.0, 2.0**40): (2.0**40, "VALID", 0.0, 0.0),
        (1, 1.0, 1e300): (1.0, "MISMATCH", -1e300, -1e302),
    }
    rows = [
        sale(quantity=qty, unit_price=price, total_amount=total)
        for qty, price, total in cases
    ]
    priced_rows = collect_tuples(with_pricing(create_sales_df(spark, rows)))
    assert_same_rows([row[-4:] for row in priced_rows], cases.values())


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("dashboard_kpis", "total_revenue"),
        ("report_revenue_categories", "total_revenue"),
        ("sales_enrich_etl", "total_amount"),
        ("sales_compact_by_region", "amount_sum"),
        ("daily_revenue_refresh_stream", "revenue"),
        ("monthly_revenue_vs_target", "revenue"),
        ("clv_proxy_target", "total_spent"),
    ],
)
def test_plan_handles_extreme_amounts(spark, tmp_path, name, column):
    sales = [sale("A", total_amount=1e18), sale("B", total_amount=1e19), sale("C")]
    result_df = PLANS[name](spark, write_data_dir(tmp_path, raw_sales=sales))
    assert sum(
        value for (value,) in collect_tuples(result_df, column)
    ) == pytest.approx(1.1e19)


def test_sessions_span_hour_boundaries_and_time_out_after_thirty_minutes(
    spark, tmp_path
):
    # Synthetic clicks for one user; the second event is redelivered with a different page.
    clicks = [
        (1, "09:50:00", "home"),
        (2, "10:20:00", "cart"),
        (2, "10:21:00", "resent"),
    ]
    clicks += [
        (3, "10:50:00", "home"),
        (4, "11:10:00", "cart"),
        (5, "11:40:01", "home"),
    ]
    clicks += [(6, "12:00:01", "cart"), (7, "20:00:00", "cart")]
    records = [
        {
            "sequence_no": sequence_no,
            "arrival_time": utc("2025-11-02"),
            "payload": json.dumps(
                dict(
                    event_id=str(event_id),
                    user_id="U",
                    page=page,
                    event_time=f"2025-11-01T{time}Z",
                )
            ),
        }
        for sequence_no, (event_id, time, page) in enumerate(clicks)
    ]
    transitions_df = PLANS["customer_journey_map"](
        spark, write_data_dir(tmp_path, click_records=records)
    )
    assert_same_rows(
        collect_tuples(transitions_df),
        [
            (None, "home", 2, 2, 1, 200 / 3, None),
            (None, "cart", 1, 1, 1, 100 / 3, None),
            ("home", "cart", 3, 2, 1, 100.0, 1400.0),
            ("cart", "home", 1, 1, 1, 25.0, 1800.0),
            ("cart", None, 3, 3, 1, 75.0, None),
        ],
    )
