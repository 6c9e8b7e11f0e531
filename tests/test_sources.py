"""Tests for the file, landing folder and catalog table readers."""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import CSV_HEADER, CSV_LINE
from tests.support import (
    get_file_mtimes,
    get_physical_plan,
    run_sql,
    sale,
    collect_tuples,
    utc,
    write_parquet_file,
)
from tillhouse.jobs.conversion import SALES_CSV, ingest_sales_feed
from tillhouse.operators.landing_audit import find_format_errors, ingest_metrics
from tillhouse.plans import landing as landing_plans
from tillhouse.plans import landing_sql
from tillhouse.schemas import LANDING_DAY_COLUMNS, RAW_SALES_SCHEMA, SALE_SCHEMA
from tillhouse.sources import catalog, files
from tillhouse.sources.clicks import parse_checkout_clicks, from_kafka
from tillhouse.sources.landing import read_landing_folder
from tillhouse.sources.tables import read_partitions, create_literal_df


def write_text_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )


def ids(df):
    return sorted(value for (value,) in collect_tuples(df, "transaction_id"))


@pytest.fixture
def landing_root(tmp_path):
    root = tmp_path / "landing zone+1"
    write_text_file(
        root / "sales_feed/year=2025/month=03/day=01/a b.json",
        json.dumps([sale("A")], indent=2),
    )
    write_text_file(
        root / "sales_feed/year=2025/month=3/day=1/b.json.gz",
        json.dumps([sale("B")], indent=2),
    )
    write_text_file(root / "sales_feed/year=2025/month=3/day=1/c.xml", "<sales/>")
    write_text_file(root / "sales_feed/year=2025/month=3/day=1/x_$folder$", "")
    write_text_file(
        root / "sales/year=2025/month=3/day=2/d.csv.gz",
        f"{CSV_HEADER}\r\n{CSV_LINE}\r\n",
    )
    return root


@pytest.fixture
def partitioned(tmp_path):
    root = tmp_path / "it's a table"
    partition_dirs = {
        "A": "month=01/day=01",
        "B": "month=1/day=2",
        "C": "month=2/day=1",
    }
    for sale_id, folder in partition_dirs.items():
        write_parquet_file(
            root / f"year=2025/{folder}/part.parquet", [sale(sale_id)], SALE_SCHEMA
        )
    return str(root)


def test_landing_folder_loads_plain_and_gzip_files(spark, landing_root, lake):
    landing_df = read_landing_folder(spark, str(landing_root))
    feed_df = ingest_sales_feed(landing_df, lake.raw("feed"), lake.table(spark, "feed"))
    assert sorted(collect_tuples(feed_df, "transaction_id", "object_key", "month")) == [
        ("A", "sales_feed/year=2025/month=03/day=01/a b.json", 3),
        ("B", "sales_feed/year=2025/month=3/day=1/b.json", 3),
    ]
    assert ids(SALES_CSV.records(landing_df)) == ["C1"]


def test_corrupt_gzip_files_are_quarantined_and_valid_files_load(spark, tmp_path):
    folder = tmp_path / "sales/year=2025/month=3/day=3"
    write_text_file(folder / "whole.csv.gz", f"{CSV_HEADER}\n{CSV_LINE}")
    # Simulate corruption: a truncated file, and a plain text file with a .gz extension.
    (folder / "cut.csv.gz").write_bytes((folder / "whole.csv.gz").read_bytes()[:-12])
    (folder / "plain.json.gz").write_text("[]")

    landing_df = read_landing_folder(spark, str(tmp_path))

    assert collect_tuples(SALES_CSV.records(landing_df), "transaction_id") == [("C1",)]
    assert (
        collect_tuples(find_format_errors(landing_df), "reason")
        == [("damaged_file",)] * 2
    )
    status_counts = collect_tuples(ingest_metrics(landing_df), "status", "file_count")
    assert sorted(status_counts) == [("Failed", 2), ("Success", 1)]
    assert "content" not in get_physical_plan(landing_df.select("object_key"))


def test_file_readers_ignore_other_formats(spark, landing_root):
    assert ids(
        files.read_json_arrays(spark, str(landing_root / "sales_feed"), SALE_SCHEMA)
    ) == ["A", "B"]
    assert ids(files.read_csv(spark, str(landing_root / "sales"), SALE_SCHEMA)) == [
        "C1"
    ]


def test_total_file_bytes_matches_size_on_disk(spark, landing_root):
    expected = sum(
        (landing_root / name).stat().st_size for name in get_file_mtimes(landing_root)
    )
    assert files.get_total_file_bytes(spark, str(landing_root), "*") == expected


def test_read_partitions_preserves_partition_columns(spark, partitioned):
    february_df = read_partitions(spark, partitioned, ["year=2025/month=2"])
    assert collect_tuples(february_df, "transaction_id", *LANDING_DAY_COLUMNS) == [
        ("C", 2025, 2, 1)
    ]


@pytest.mark.parametrize(
    "january", ["month = 1", "month = '1'", "year = '2025' AND month = '01'"]
)
def test_partition_pruning_handles_padded_and_unpadded_values(
    spark, partitioned, lake, january
):
    name = lake.table(spark, "sales")
    df = catalog.register_table(
        spark, name, partitioned, RAW_SALES_SCHEMA, LANDING_DAY_COLUMNS
    )
    january_df = df.filter(january).select("transaction_id")
    assert ids(january_df) == ["A", "B"]
    assert len(january_df.inputFiles()) == 2
    assert "ReadSchema: struct<transaction_id:string>" in get_physical_plan(january_df)


def test_dropping_or_reregistering_table_preserves_files(spark, partitioned, lake):
    name = lake.table(spark, "sales")
    mtimes_before = get_file_mtimes(partitioned)
    for _ in range(2):
        catalog.register_table(
            spark, name, partitioned, RAW_SALES_SCHEMA, LANDING_DAY_COLUMNS
        )
    spark.sql(f"DROP TABLE {name}")
    assert get_file_mtimes(partitioned) == mtimes_before


def test_register_table_refuses_to_replace_managed_table(spark, partitioned, lake):
    name = lake.table(spark, "managed")
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(spark, name, partitioned, RAW_SALES_SCHEMA)
    assert spark.table(name).count() == 3


def test_register_table_supports_csv_files(spark, landing_root, lake):
    name = lake.table(spark, "text")
    location = str(landing_root / "sales")
    df = catalog.register_table(
        spark,
        name,
        location,
        RAW_SALES_SCHEMA,
        LANDING_DAY_COLUMNS,
        "csv",
        **files.CSV_DIALECT,
    )
    assert collect_tuples(df, "transaction_id", "day") == [("C1", 2)]


def test_catalog_names_are_normalized_and_unique():
    names = catalog.normalize_catalog_names(
        ["Region", "region", "a.b c", "", "year"], reserved=["year"]
    )
    assert names == {
        "region": "region",
        "Region": "region_2",
        "a.b c": "a_b_c",
        "": "unnamed",
        "year": "year_2",
    }


def test_schema_crawl_registers_partitioned_table_per_source(spark, awkward_data, lake):
    columns_df = landing_plans.catalog_schema_crawl(spark, awkward_data, lake)
    tables = [
        table
        for table in spark.catalog.listTables(lake.database)
        if not table.isTemporary
    ]
    assert len(tables) == len(set(collect_tuples(columns_df, "source")))

    name = f"{lake.database}.landing_sales"
    catalog_columns = spark.catalog.listColumns(name)
    assert (
        tuple(col.name for col in catalog_columns if col.isPartition)
        == LANDING_DAY_COLUMNS
    )
    quantity_stats = columns_df.filter(
        "source = 'sales' AND column_name = 'quantity'"
    ).first()
    assert dict(spark.table(name).dtypes)["quantity"] == quantity_stats.data_type
    assert (
        spark.table(name).agg(F.count("quantity")).first()[0]
        == quantity_stats.filled_count
    )


def test_size_report_matches_written_tables(spark, small_data, lake, tmp_path):
    rows = collect_tuples(landing_plans.conversion_size_report(spark, small_data, lake))
    report = {row[0]: row for row in rows}
    conversions = {
        "sales": (".csv", landing_sql.CONVERT_SALES_CSV),
        "customers": (".json", landing_sql.CONVERT_CUSTOMERS_JSON),
        "products": (".json", landing_sql.CONVERT_PRODUCTS_JSON),
    }
    assert report.keys() == conversions.keys()
    for source, (extension, conversion_sql) in conversions.items():
        sizes_sql = f"""SELECT strlen(body) FROM landing_files
            WHERE object_key GLOB '{source}/*{extension}'"""
        sizes = [size for (size,) in collect_tuples(run_sql(small_data, sizes_sql))]
        output_bytes = sum(
            path.stat().st_size
            for path in tmp_path.glob(f"lake/raw/{source}/*.parquet")
        )
        row_count = run_sql(small_data, conversion_sql).num_rows
        saved_pct = round(100 * (1 - output_bytes / sum(sizes)), 1)
        assert report[source] == (
            source,
            len(sizes),
            sum(sizes),
            row_count,
            output_bytes,
            saved_pct,
        )


def test_kafka_messages_parse_to_clicks_with_unique_sequence_numbers(spark):
    # Synthetic messages using the columns of Spark's Kafka source.
    value = '{"page": "checkout", "user_id": "é"}'.encode()
    timestamp = utc("2025-11-01 10:00:00")
    messages = [
        (partition, offset, timestamp, value)
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    clicks = collect_tuples(
        parse_checkout_clicks(from_kafka(create_literal_df(spark, messages, schema))),
        "sequence_no",
        "user_id",
    )
    assert len(set(clicks)) == 4 and {user_id for _, user_id in clicks} == {"é"}
