"""Test that bucket joins match regular joins without shuffling the bucketed table."""

from unittest import mock

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    sale,
    collect_tuples,
    write_data_dir,
)
from tillhouse.operators import joins
from tillhouse.plans.dashboard import segment_dashboard_refresh
from tillhouse.sinks import tables
from tillhouse.sources.catalog import BucketSpec, read_buckets


@pytest.mark.usefixtures("without_broadcast")
def test_bucket_join_shuffles_only_lookup_and_limits_rows_per_task(
    spark, tmp_path, monkeypatch
):
    fact_df = spark.range(0, 3_000, 1, 1).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 100) END AS key",
        "nullif(int(id % 10), 0) AS day",
    )
    lookup_df = spark.range(90).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "-id AS label"
    )
    bucket_spec = BucketSpec(str(tmp_path / "rows"), "key", 3, ["day"])
    tables.publish_bucketed_table(fact_df.fillna(99, "day"), bucket_spec)
    tables.publish_bucketed_table(fact_df, bucket_spec)

    with read_buckets(spark, bucket_spec, fact_df.schema) as bucketed_df:
        monkeypatch.setattr(joins, "_ROWS_PER_BUCKET_TASK", 400)
        joined_df = joins.bucket_join(bucketed_df, lookup_df, bucket_spec)
        assert_same_rows(
            collect_tuples(joined_df),
            collect_tuples(fact_df.join(lookup_df, "key", "left"), *joined_df.columns),
        )
        assert "hashpartitioning(key" not in get_physical_plan(joined_df)
        task_sizes_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(count for _, count in collect_tuples(task_sizes_df)) <= 400

        monkeypatch.setattr(joins, "_ROWS_PER_BUCKET_TASK", 99)
        assert joins.bucket_join(bucketed_df, lookup_df, bucket_spec) is None


@pytest.mark.usefixtures("without_broadcast")
def test_joins_segments_without_repartitioning_transactions(spark, lake, tmp_path):
    sales = [
        sale(
            f"TXN{n}", customer_id=f"CUST{n % 17}", total_amount=1.0 + n, day=n % 3 + 1
        )
        for n in range(60)
    ]
    null_date_sale = sale("UNDATED", customer_id="CUST99", date=None)
    data_dir = write_data_dir(tmp_path / "data", raw_sales=[*sales, null_date_sale])

    with mock.patch.object(
        tables, "group_by_folder", wraps=tables.group_by_folder
    ) as repartition_spy:
        assert segment_dashboard_refresh(spark, data_dir, lake).count() == 18

    assert not any(
        "transaction_id" in call.args[0].columns
        for call in repartition_spy.call_args_list
    )
    expected_df = spark.sql(
        f"""SELECT sales.*, segment, segment_label FROM {lake.database}.transactions AS sales
            LEFT JOIN {lake.database}.customer_segments USING (customer_id)"""
    )
    published_df = spark.table(f"{lake.database}.segmented_transactions")
    assert_same_rows(
        collect_tuples(published_df, *expected_df.columns), collect_tuples(expected_df)
    )
