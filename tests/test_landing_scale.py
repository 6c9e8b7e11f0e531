"""Sales ingested in two file formats are shuffled at most once."""

from unittest import mock

import pytest

from tests.support import assert_matches_sql, sale, collect_tuples, write_data_dir
from tillhouse.plans import landing, landing_sql
from tillhouse.sinks import deliveries


@pytest.fixture
def mixed_days(tmp_path):
    sales = [sale(f"TXN{n}", month=n % 5 + 1, day=n % 13 + 1) for n in range(200)]
    return write_data_dir(tmp_path / "data", raw_sales=sales)


def test_both_formats_share_one_shuffle(spark, mixed_days):
    with mock.patch.object(
        deliveries, "group_by_folder", wraps=deliveries.group_by_folder
    ) as spy:
        audit_df = landing.sales_landing_ingest(spark, mixed_days)
    assert spy.call_count == 1
    assert_matches_sql(audit_df, mixed_days, landing_sql.SALES_LANDING_INGEST)


def test_failed_shuffle_is_audited_for_both_formats(spark, mixed_days, lake):
    with mock.patch.object(
        deliveries, "stage_table", side_effect=OSError
    ), pytest.raises(OSError):
        landing.sales_landing_ingest(spark, mixed_days, lake)
    assert collect_tuples(deliveries.records_ingested(spark, lake.landing())) == [
        ("sales", "Failed", 2, 0)
    ]
