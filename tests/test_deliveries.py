"""Tests for landing deliveries in the raw zone."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    sale,
    create_sales_df,
    stopping_after,
    collect_tuples,
)
from tillhouse.jobs.conversion import SALES_CSV
from tillhouse.operators.landing_audit import find_format_errors
from tillhouse.schemas import RAW_SALES_SCHEMA, SALE_SCHEMA
from tillhouse.sinks.deliveries import (
    Delivery,
    land,
    read_audit,
    read_landed,
    records_ingested,
)
from tillhouse.sources.landing import read_landing_folder


@pytest.fixture
def delivery(tmp_path):
    return Delivery(str(tmp_path), "sales", "json", "first")


def get_landed_ids(spark, delivery):
    landed_df = read_landed(spark, delivery, RAW_SALES_SCHEMA)
    return sorted(value for (value,) in collect_tuples(landed_df, "transaction_id"))


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_landing_round_trips_edge_case_values(spark, delivery, file_format):
    texts = [
        *EDGE_CASE_STRINGS,
        "back\\slash",
        '\\"',
        "#comment",
        "null",
        "tab\t",
        "lone\rreturn",
    ]
    records = [sale(text, region=text, payment_method=text) for text in texts]
    sales_df = create_sales_df(
        spark, [*records, sale() | dict.fromkeys(SALE_SCHEMA.names)]
    )
    delivery = replace(delivery, file_format=file_format)

    assert land(sales_df, delivery) == len(texts) + 1

    expected_df = sales_df.replace("", None) if file_format == "csv" else sales_df
    assert_same_rows(
        collect_tuples(read_landed(spark, delivery, RAW_SALES_SCHEMA)),
        collect_tuples(expected_df),
    )
    (relative_path,) = get_file_mtimes(delivery.folder)
    assert relative_path.startswith("year=2025/month=03/day=03/part-")
    assert relative_path.endswith(".json.gz" if file_format == "json" else ".csv")


def test_retry_is_idempotent_and_preserves_earlier_deliveries(spark, delivery):
    land(create_sales_df(spark, [sale("A")]), delivery)
    earlier_mtimes = get_file_mtimes(delivery.folder)
    for _ in range(2):
        sales_df = create_sales_df(spark, [sale("B"), sale("C", day=4)])
        assert land(sales_df, replace(delivery, delivery_id="second")) == 2

    assert get_landed_ids(spark, delivery) == ["A", "B", "C"]
    assert earlier_mtimes.items() <= get_file_mtimes(delivery.folder).items()
    assert collect_tuples(records_ingested(spark, delivery.raw_zone)) == [
        ("sales", "Success", 2, 3)
    ]


@pytest.mark.parametrize(
    "step",
    [
        ("tillhouse.storage.write_marker", 1),
        ("tillhouse.sinks.deliveries._write_files", 1),
        ("tillhouse.storage.write_marker", 2),
    ],
)
def test_retry_completes_interrupted_delivery_without_moving_files(
    spark, delivery, step, monkeypatch
):
    monkeypatch.delattr("tillhouse.storage.move")
    sales_df = create_sales_df(spark, [sale("A"), sale("B", day=4)])
    with stopping_after(*step):
        land(sales_df, delivery)
    land(sales_df, delivery)

    assert get_landed_ids(spark, delivery) == ["A", "B"]
    audit_rows = collect_tuples(
        read_audit(spark, delivery.raw_zone), "status", "record_count"
    )
    assert sorted(audit_rows) == [("Failed", 0), ("Success", 2)]


def test_retry_replaces_partially_committed_delivery(spark, delivery):
    sales = [sale("A"), sale("B", day=4)]
    with stopping_after("tillhouse.sinks.deliveries._write_files"):
        land(create_sales_df(spark, sales[:1]), delivery)
    # Simulate output left by a task that finished before its job failed.
    orphaned_task_dir = Path(
        delivery.folder, "_temporary/0/task_1_0001_m_000000/year=2025/month=03/day=04"
    )
    orphaned_task_dir.mkdir(parents=True)
    (orphaned_task_dir / "part-00000-left.json").write_text('{"transaction_id": "B"}')

    assert land(create_sales_df(spark, sales), delivery) == 2
    assert get_landed_ids(spark, delivery) == ["A", "B"]


def test_landing_and_conversion_preserve_line_breaks(spark, delivery):
    regions = ["two\nlines", 'a,"\r\n",b', "plain"]
    sales_df = create_sales_df(spark, [sale(region=region) for region in regions])
    land(sales_df, replace(delivery, file_format="csv"))
    files_df = read_landing_folder(spark, delivery.raw_zone)
    assert_same_rows(
        collect_tuples(SALES_CSV.records(files_df), "region"),
        collect_tuples(sales_df, "region"),
    )
    assert find_format_errors(files_df).isEmpty()


def test_unsupported_format_is_rejected_and_audited_as_failed(spark, delivery):
    with pytest.raises(ValueError, match="unsupported format"):
        land(create_sales_df(spark, [sale()]), replace(delivery, file_format="xml"))
    assert get_file_mtimes(delivery.folder) == {}
    assert collect_tuples(records_ingested(spark, delivery.raw_zone)) == [
        ("sales", "Failed", 1, 0)
    ]


def test_empty_delivery_succeeds_with_zero_records(spark, delivery):
    assert land(create_sales_df(spark, []), delivery) == 0
    assert get_landed_ids(spark, delivery) == []


@pytest.mark.parametrize("source", ["", "../sales", "a/b", "_hidden"])
def test_rejects_unsafe_source_folder_names(delivery, source):
    with pytest.raises(ValueError, match="folder name"):
        replace(delivery, source=source)
