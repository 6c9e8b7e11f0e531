"""Tests that crawls and the nightly flow process data incrementally."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import IntegerType

from tests.support import (
    get_file_mtimes,
    create_df,
    sale,
    stopping_after,
    collect_tuples,
    write_parquet_file,
)
from tillhouse.jobs import crawling, schema_crawl
from tillhouse.jobs.nightly import run_nightly_flow
from tillhouse.jobs.parquet_crawl import CrawlResult, crawl_parquet, crawl_sources
from tillhouse.jobs.progress import read_report
from tillhouse.operators.landing_audit import find_format_errors
from tillhouse.schemas import PRODUCT_SCHEMA, SALE_SCHEMA, TEXT, extend_schema
from tillhouse.sources import landing


def write_landing_file(root, source, day, name, body):
    path = root / f"{source}/year=2025/month=03/day={day}/{name}"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body if isinstance(body, str) else json.dumps(body))
    return path


def corrupt_preserving_mtime(path):
    """Corrupt a file but preserve its mtime, so the corruption only shows if it is reread."""
    mtime_ns = path.stat().st_mtime_ns
    path.write_text("spoiled")
    os.utime(path, ns=(mtime_ns, mtime_ns))


@pytest.fixture
def zone(tmp_path):
    return tmp_path / "zone"


def test_parquet_crawl_registers_table_in_place_then_only_adds_partitions(
    spark, zone, lake
):
    month_dir = zone / "year=2025/month=03"
    table_name = lake.table(spark, "found")
    write_parquet_file(month_dir / "day=01/a.parquet", [sale("A")], SALE_SCHEMA)
    write_parquet_file(
        month_dir / "day=2/b.parquet",
        [sale("B", till=7)],
        extend_schema(SALE_SCHEMA, till=IntegerType()),
    )
    for non_parquet_file in (
        "day=01/notes.json",
        "day=01/x_$folder$",
        "day=2_$folder$",
    ):
        (month_dir / non_parquet_file).write_text(
            "{}" if non_parquet_file.endswith("json") else ""
        )
    mtimes = get_file_mtimes(zone)

    assert crawl_parquet(spark, str(zone), table_name) == CrawlResult(2)
    rows = collect_tuples(
        spark.table(table_name), "transaction_id", "till", "month", "day"
    )
    assert (
        sorted(rows) == [("A", None, 3, 1), ("B", 7, 3, 2)]
        and get_file_mtimes(zone) == mtimes
    )
    assert crawl_parquet(spark, str(zone), table_name) == CrawlResult(0)

    original_schema = spark.table(table_name).schema
    corrupt_preserving_mtime(month_dir / "day=01/a.parquet")
    write_parquet_file(
        month_dir / "day=04/c.parquet",
        [sale("C")],
        extend_schema(SALE_SCHEMA, coupon=TEXT),
    )
    schema_changes = (
        "coupon is string instead of absent",
        "till is absent instead of int",
    )
    assert crawl_parquet(spark, str(zone), table_name) == CrawlResult(1, schema_changes)
    assert crawl_parquet(spark, str(zone), table_name) == CrawlResult(0)
    assert spark.table(table_name).schema == original_schema
    assert collect_tuples(
        spark.table(table_name).filter("day = 4"), "transaction_id"
    ) == [("C",)]


def test_non_parquet_files_in_new_partition_do_not_break_table(spark, zone, lake):
    table_name = lake.table(spark, "found")
    for day in (1, 2):
        write_parquet_file(zone / f"day={day}/a.parquet", [sale()], SALE_SCHEMA)
        if day == 2:
            (zone / "day=2/manifest.json").write_text('{"files": ["a.parquet"]}')
        crawl_parquet(spark, str(zone), table_name)
        assert len(collect_tuples(spark.table(table_name))) == day


def test_incremental_crawl_reports_unreadable_files(spark, zone, lake):
    table_name = lake.table(spark, "found")
    write_parquet_file(zone / "day=1/a.parquet", [sale()], SALE_SCHEMA)
    crawl_parquet(spark, str(zone), table_name)
    corrupt_preserving_mtime(
        Path(write_parquet_file(zone / "day=2/b.parquet", [sale()], SALE_SCHEMA))
    )
    (unreadable_path,) = crawl_parquet(spark, str(zone), table_name).unreadable_files
    assert unreadable_path.endswith("day=2/b.parquet")


def test_crawl_sources_profiles_table_columns_of_non_empty_sources(spark, zone, lake):
    for day, region in ((1, None), (2, "")):
        write_parquet_file(
            zone / f"sales/day={day}/a.parquet", [sale(region=region)], SALE_SCHEMA
        )
    locations = {source: str(zone / source) for source in ("sales", "absent")}
    column_profiles = collect_tuples(crawl_sources(spark, locations, lake))
    assert len(column_profiles) == len(SALE_SCHEMA) + 1
    assert ("sales", "region", "string", False, 1, 2, 2) in column_profiles
    assert ("sales", "day", "int", True, 2, 2, 2) in column_profiles


def test_registered_partitions_are_not_listed_again(spark, zone, lake, monkeypatch):
    listed_folders = []
    original_read = landing.read_landing_folder

    def spy_read(*args, folders):
        listed_folders.append(folders)
        return original_read(*args, folders=folders)

    monkeypatch.setattr(landing, "read_landing_folder", spy_read)
    for day, name in ((1, "a.csv"), (2, "a.csv"), ("01", "b.csv")):
        write_landing_file(zone, "sales", day, name, "")
        partitions_df = crawling.crawl_new_folders(
            spark, str(zone), lake.state("partitions")
        )
    assert listed_folders == [
        ["sales/year=2025/month=03/day=1"],
        ["sales/year=2025/month=03/day=2"],
        [],
    ]
    assert sorted(collect_tuples(partitions_df, "day", "crawl_no", "file_count")) == [
        (1, 1, 1),
        (2, 2, 1),
    ]


def test_schema_crawl_parses_each_file_once_despite_type_widening(spark, zone, lake):
    for day, value, expected in (
        (1, 7, [7]),
        (2, 8, [7, 8]),
        (2, "x", ["7", "8", "x"]),
    ):
        path = write_landing_file(zone, "stock", day, f"{value}.json", [{"n": value}])
        schema_crawl.crawl_schemas(landing.read_landing_folder(spark, str(zone)), lake)
        stock_df = spark.table(f"{lake.database}.landing_stock")
        assert sorted(value for (value,) in collect_tuples(stock_df, "n")) == expected
        corrupt_preserving_mtime(path)


def test_schema_crawl_infers_bigint_on_overflow_and_isolates_source_failures(
    spark, zone, lake, monkeypatch
):
    original_update = schema_crawl._update_table

    def reject_wide_tables(records, types, *args):
        if len(types) > 100_000:
            raise AnalysisException("too wide for this catalog")
        original_update(records, types, *args)

    monkeypatch.setattr(schema_crawl, "_update_table", reject_wide_tables)
    write_landing_file(zone, "as_json", 1, "a.json", [{"n": 10**19}, {"n": 1}])
    write_landing_file(zone, "as_csv", 1, "a.csv", f"n\n{10**19}\n1")
    write_landing_file(
        zone, "wild", 1, "a.json", [{f"key{i}": 1} for i in range(100_001)]
    )

    columns_df = schema_crawl.crawl_schemas(
        landing.read_landing_folder(spark, str(zone)), lake
    )

    assert collect_tuples(columns_df.groupBy("data_type").count()) == [
        ("bigint", 100_003)
    ]
    assert set(
        collect_tuples(spark.table(f"{lake.database}.landing_as_json"), "n")
    ) == {(None,), (1,)}
    report = read_report(spark, lake.raw("crawled"))
    assert report["integers_too_long"] == {"as_json": 1, "as_csv": 1}
    assert list(report["undeclared"]) == ["wild"]


def test_empty_json_file_is_flagged_for_quarantine(spark, zone):
    write_landing_file(zone, "sales_feed", 1, "no bytes.json", "")
    errors_df = find_format_errors(landing.read_landing_folder(spark, str(zone)))
    key = "sales_feed/year=2025/month=03/day=1/no bytes.json"
    assert collect_tuples(errors_df) == [(key, 0, "bad_json", "")]


@pytest.mark.parametrize(
    "step", [("tillhouse.jobs.loads.write_table", 3), ("tillhouse.storage.move", 1)]
)
def test_nightly_retry_ingests_each_new_file_exactly_once(spark, zone, lake, step):
    def run_nightly():
        files_df = landing.read_landing_folder(spark, str(zone))
        return run_nightly_flow(files_df, create_df(spark, [], PRODUCT_SCHEMA), lake)

    first_path = write_landing_file(
        zone, "sales_feed", 1, "a.json", [sale("A"), sale("B")]
    )
    run_nightly()
    corrupt_preserving_mtime(first_path)
    write_landing_file(
        zone, "sales_feed", 1, "b.json", [sale("B", total_amount=4.0), sale("C")]
    )
    write_landing_file(zone, "sales_feed", 2, "cut.json", "[{")
    write_landing_file(zone, "sales", 2, "short.csv", "transaction_id,date\nD")
    write_landing_file(zone, "products", 2, "list.xml", "<list/>")
    with stopping_after(*step):
        run_nightly()

    assert collect_tuples(run_nightly()) == [("US-EAST", None, 3, 3, 24.0)]
    assert spark.table(f"{lake.database}.landed_sales").count() == 4
    errors = collect_tuples(
        spark.read.parquet(lake.quarantine("nightly")), "reason", "line_no", "raw_text"
    )
    assert sorted(errors) == [
        ("bad_csv_line", 2, "D"),
        ("bad_json", 0, "[{"),
        ("unsupported_format", 0, "<list/>"),
    ]


def test_nightly_summary_reads_only_changed_partitions(spark, zone, lake):
    def run_nightly(category):
        products_df = create_df(
            spark, [{"product_id": "PROD1", "category": category}], PRODUCT_SCHEMA
        )
        files_df = landing.read_landing_folder(spark, str(zone))
        return collect_tuples(run_nightly_flow(files_df, products_df, lake))

    write_landing_file(zone, "sales_feed", 1, "a.json", [sale("KEPT")])
    write_landing_file(zone, "sales_feed", 2, "a.json", [sale("CORRECTED")])
    assert run_nightly("toys") == [("US-EAST", "toys", 2, 2, 20.0)]

    # Corrupt the first day's file while preserving its size and mtime.
    (path,) = Path(lake.processed("clean_landed_sales")).glob("*/*/day=1/*.parquet")
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    write_landing_file(
        zone,
        "sales_feed",
        3,
        "a.json",
        [sale("CORRECTED", total_amount=4.0), sale("NEW")],
    )
    with stopping_after("tillhouse.jobs.nightly.merge_new_sales"):
        run_nightly("toys")
    assert run_nightly("games") == [("US-EAST", "games", 3, 3, 24.0)]
