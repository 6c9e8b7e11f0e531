"""Tests that merge and crawl results are unaffected by batching, reruns or interruptions."""

import os
from datetime import date
from unittest import mock

import pytest

from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    create_df,
    get_physical_plan,
    sale,
    stopping_after,
    collect_tuples,
    utc,
    write_parquet_file,
)
from tillhouse.jobs.incremental import (
    upsert_customer_feed,
    merge_new_sales,
    stored_places,
)
from tillhouse.plans import inputs, landing, landing_sql, sales_sql
from tillhouse.schemas import CUSTOMER_SCHEMA, FEED_CUSTOMER_SCHEMA, SALE_SCHEMA
from tillhouse.sinks.tables import write_table

JOURNAL_FAILURE_POINTS = {
    "rows staged": ("tillhouse.sinks.journal.write_table", 1),
    "change recorded": ("tillhouse.storage.write_marker", 1),
    "table written": ("tillhouse.sinks.journal.write_table", 2),
}
SWAP_FAILURE_POINTS = {
    "rows staged": JOURNAL_FAILURE_POINTS["rows staged"],
    "change recorded": JOURNAL_FAILURE_POINTS["change recorded"],
    "first folder moved": ("tillhouse.storage.move", 1),
    "second folder moved": ("tillhouse.storage.move", 2),
}


def land_sales(folder, day, name, *sales):
    write_parquet_file(
        folder / f"year=2025/month=3/day={day}/{name}.parquet", sales, SALE_SCHEMA
    )


@pytest.mark.parametrize("step", SWAP_FAILURE_POINTS)
def test_interrupted_sales_merge_recovers_without_data_loss_or_duplicates(
    spark, awkward_data, tmp_path, step
):
    args = (spark, inputs.location(awkward_data, "raw_sales"), str(tmp_path / "clean"))
    merge_new_sales(*args, before=date(2025, 6, 1))
    with stopping_after(*SWAP_FAILURE_POINTS[step]):
        merge_new_sales(*args)
    assert_matches_sql(
        merge_new_sales(*args), awkward_data, sales_sql.SALES_INCREMENTAL_ETL
    )


def test_sales_merge_rewrites_only_changed_partitions(spark, tmp_path):
    raw_path = tmp_path / "raw"
    output_path = str(tmp_path / "clean")
    land_sales(raw_path, 1, "a", sale("KEPT"))
    land_sales(raw_path, 2, "a", sale("CORRECTED"))
    merge_new_sales(spark, str(raw_path), output_path)
    first_day_mtimes = {
        item for item in get_file_mtimes(output_path).items() if "day=1/" in item[0]
    }

    land_sales(raw_path, 3, "a", sale("KEPT"), sale("CORRECTED", date="2025-03-02"))
    merged_df = merge_new_sales(spark, str(raw_path), output_path)
    assert sorted(collect_tuples(merged_df, "transaction_id", "day")) == [
        ("CORRECTED", 3),
        ("KEPT", 1),
    ]
    mtimes = get_file_mtimes(output_path)
    assert first_day_mtimes and first_day_mtimes <= mtimes.items()

    merge_new_sales(spark, str(raw_path), output_path)
    assert get_file_mtimes(output_path) == mtimes


@pytest.mark.usefixtures("without_broadcast")
def test_sales_merge_avoids_shuffling_existing_ids_and_writes_once(
    spark, tmp_path, monkeypatch
):
    raw_path = tmp_path / "raw"
    output_path = str(tmp_path / "clean")
    plans = []
    land_sales(raw_path, 1, "a", sale("OLD"))
    merge_new_sales(spark, str(raw_path), output_path)
    land_sales(raw_path, 2, "a", sale("OLD"), sale("NEW"))

    def capture_plan(*args):
        plans.append(get_physical_plan(locations_df := stored_places(*args)))
        return locations_df

    monkeypatch.setattr("tillhouse.jobs.incremental.stored_places", capture_plan)
    with mock.patch(
        "tillhouse.sinks.journal.write_table", wraps=write_table
    ) as write_spy:
        assert merge_new_sales(spark, str(raw_path), output_path).count() == 2
    assert "Bucketed: true" in plans[0] and plans[0].count(") Exchange") == 1
    assert write_spy.call_count == 1


def test_ingests_late_arriving_file_in_older_partition(spark, tmp_path):
    raw_path = tmp_path / "raw"
    output_path = str(tmp_path / "clean")
    land_sales(raw_path, 2, "a", sale("FIRST"))
    merge_new_sales(spark, str(raw_path), output_path)
    land_sales(raw_path, 1, "late", sale("LATE"))
    merged_df = merge_new_sales(spark, str(raw_path), output_path)
    assert sorted(collect_tuples(merged_df, "transaction_id")) == [
        ("FIRST",),
        ("LATE",),
    ]


@pytest.mark.parametrize("is_stopped", [False, True])
def test_ingests_backfilled_file_with_old_mtime(spark, tmp_path, is_stopped):
    raw_path = tmp_path / "raw sales 100%"
    output_path = str(tmp_path / "clean")
    land_sales(raw_path, 2, "a", sale("FIRST"))
    merge_new_sales(spark, str(raw_path), output_path)
    land_sales(raw_path, 1, "restored", sale("RESTORED"))
    os.utime(next(raw_path.rglob("restored.parquet")), (1_000_000, 1_000_000))
    if is_stopped:
        with stopping_after("tillhouse.jobs.incremental.write_table"):
            merge_new_sales(spark, str(raw_path), output_path)
    merged_df = merge_new_sales(spark, str(raw_path), output_path)
    assert sorted(collect_tuples(merged_df, "transaction_id")) == [
        ("FIRST",),
        ("RESTORED",),
    ]


def test_bookmark_advances_when_all_sales_are_rejected(spark, tmp_path):
    raw_path = tmp_path / "raw"
    output_path = str(tmp_path / "clean")
    land_sales(raw_path, 1, "a", sale(None))
    assert merge_new_sales(spark, str(raw_path), output_path).count() == 0
    journal_mtimes = get_file_mtimes(f"{output_path}.journal")
    merge_new_sales(spark, str(raw_path), output_path)
    assert get_file_mtimes(f"{output_path}.journal") == journal_mtimes != {}


@pytest.fixture
def dimension(tmp_path):
    profiles = [
        {"customer_id": key, "name": "old", "customer_tier": "select"} for key in "AB"
    ]
    write_parquet_file(tmp_path / "customers/export.parquet", profiles, CUSTOMER_SCHEMA)
    return tmp_path / "customers"


def feed(spark, name, created_at):
    records = [
        {"customer_id": key, "name": name, "created_at": created_at} for key in "BC"
    ]
    return create_df(spark, records, FEED_CUSTOMER_SCHEMA)


def customers(df):
    return sorted(
        collect_tuples(df, "customer_id", "name", "customer_tier", "created_at")
    )


EXPECTED_MERGED_ROWS = [
    ("A", "old", "select", None),
    ("B", "new", "select", "2025"),
    ("C", "new", None, "2025"),
]


def test_customer_upsert_ignores_duplicate_and_stale_feeds(spark, dimension):
    for name, created_at in [("new", "2025"), ("new", "2025"), ("stale", "2024")]:
        merged_df = upsert_customer_feed(feed(spark, name, created_at), str(dimension))
        assert customers(merged_df) == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize("step", JOURNAL_FAILURE_POINTS)
def test_interrupted_customer_upsert_can_be_retried(spark, dimension, step):
    with stopping_after(*JOURNAL_FAILURE_POINTS[step]):
        upsert_customer_feed(feed(spark, "new", "2025"), str(dimension))
    assert (
        customers(upsert_customer_feed(feed(spark, "new", "2025"), str(dimension)))
        == EXPECTED_MERGED_ROWS
    )


def test_restores_dimension_corrupted_during_overwrite(spark, dimension):
    with stopping_after(*JOURNAL_FAILURE_POINTS["change recorded"]):
        upsert_customer_feed(feed(spark, "new", "2025"), str(dimension))
    # Simulate corruption from a job that crashed while overwriting the table.
    (dimension / "export.parquet").write_text("half a file")
    assert (
        customers(
            upsert_customer_feed(
                create_df(spark, [], FEED_CUSTOMER_SCHEMA), str(dimension)
            )
        )
        == EXPECTED_MERGED_ROWS
    )


def test_interrupted_and_repeated_crawls_register_each_partition_once(
    spark, awkward_data, lake
):
    with stopping_after("tillhouse.jobs.crawling.write_table"):
        landing.catalog_partition_crawl(spark, awkward_data, lake)
    landing.catalog_partition_crawl(spark, awkward_data, lake)
    mtimes = get_file_mtimes(lake.state("partitions"))

    partitions_df = landing.catalog_partition_crawl(spark, awkward_data, lake)
    assert_matches_sql(partitions_df, awkward_data, landing_sql.CATALOG_PARTITION_CRAWL)
    assert get_file_mtimes(lake.state("partitions")) == mtimes


def test_empty_crawl_increments_crawl_number(spark, awkward_data):
    partitions_df = landing.catalog_partition_crawl(
        spark, awkward_data, first_crawl_at=utc("2020-01-01")
    )
    assert set(collect_tuples(partitions_df, "crawl_no")) == {(2,)}
