"""Test the side effects of the batch jobs: written tables and run reports."""

import logging
from datetime import date, datetime

import pytest

from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    sale,
    create_sales_df,
    stopping_after,
    collect_tuples,
    write_parquet_file,
)
from tillhouse.jobs import sales as jobs
from tillhouse.jobs.progress import read_report
from tillhouse.jobs.reporting import run_report
from tillhouse.operators import reports
from tillhouse.operators.cleaning import clean_sales
from tillhouse.plans import dashboard, inputs, landing, landing_sql, sales, sales_sql
from tillhouse.plans import reports as report_plans
from tillhouse.plans.inputs import RUN_TIME, TODAY
from tillhouse.schemas import (
    LANDING_DAY_COLUMNS,
    RAW_SALES_SCHEMA,
    SALE_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    extend_schema,
)
from tillhouse.sources.catalog import register_table
from tillhouse.sources.tables import read_parquet, read_source

REPORT_NAMES = [name for name in vars(report_plans) if name.startswith("report_")]


@pytest.fixture(scope="module")
def main_run(spark, awkward_data, tmp_path_factory):
    """Interrupt the main job partway, rerun it, and return the output directory and result."""
    source = inputs.location(awkward_data, "raw_sales")
    output_dir = tmp_path_factory.mktemp("main")
    with stopping_after("tillhouse.jobs.sales.publish_table"):
        jobs.run_main_job(spark, source, str(output_dir), RUN_TIME)
    return output_dir, jobs.run_main_job(spark, source, str(output_dir), RUN_TIME)


def test_main_job_publishes_transactions_summary_and_report(main_run, awkward_data):
    output_dir, run = main_run
    assert_matches_sql(run.transactions, awkward_data, sales_sql.SALES_ENRICH_ETL)
    assert_matches_sql(run.daily_summary, awkward_data, sales_sql.SALES_DAILY_SUMMARY)
    counts_df = run.report.drop("started_at", "ended_at")
    assert_matches_sql(counts_df, awkward_data, sales_sql.SALES_ETL_RUN_REPORT)
    assert run.report.filter("started_at < ended_at").count() == 1
    for table in ("transactions", "daily_summary"):
        assert (
            len(
                list(
                    output_dir.glob(f"{table}/year=2025/month=3/day=3/*.snappy.parquet")
                )
            )
            == 1
        )


def test_pricing_uses_exact_decimal_arithmetic(main_run):
    priced_df = main_run[1].transactions.filter(
        "transaction_id IN ('HALF-CENT', 'FREE', 'TIER99.99')"
    )
    columns = (
        "calculated_total",
        "amount_validation",
        "discount_amount",
        "discount_percentage",
    )
    assert sorted(collect_tuples(priced_df, *columns)) == [
        (0.0, "MISMATCH", -0.01, 0.0),
        (1.01, "VALID", 0.0, 0.0),
        (100.0, "MISMATCH", 0.01, 0.01),
    ]


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_single_day_report_matches_between_raw_and_published_data(
    spark, main_run, awkward_data, name
):
    day = date(2025, 11, 16)
    report_fn = getattr(reports, name.removeprefix("report_"))
    from_table_df = run_report(spark, report_fn, str(main_run[0] / "transactions"), day)
    from_raw_df = getattr(report_plans, name)(spark, awkward_data, landing_day=day)
    assert (
        set(collect_tuples(from_table_df)) == set(collect_tuples(from_raw_df)) != set()
    )


def test_report_reads_catalog_table_and_saves_results(spark, main_run, lake):
    output_dir, run = main_run
    table_name = lake.table(spark, "transactions")
    register_table(
        spark,
        table_name,
        str(output_dir / "transactions"),
        run.transactions.schema,
        LANDING_DAY_COLUMNS,
    )
    report_args = (
        spark,
        reports.region_payment_revenue,
        table_name,
        date(2025, 11, 30),
    )

    assert len(run_report(*report_args).inputFiles()) == 1
    run_report(*report_args, results=lake.results("saved"))
    saved_rows = collect_tuples(spark.read.parquet(lake.results("saved")))
    assert saved_rows == [("US-EAST", "paypal", 1, 10.0, 10.0, 10.0, 10.0)]


@pytest.mark.parametrize("through", ["customer_id", "total_amount", "payment_method"])
def test_pruning_trailing_columns_does_not_change_remaining_columns(
    spark, small_data, through
):
    raw_df = inputs.table(spark, small_data, "raw_sales")
    pruned_df = clean_sales(raw_df, through)
    assert set(collect_tuples(pruned_df)) == set(
        collect_tuples(clean_sales(raw_df), *pruned_df.columns)
    )


def test_main_job_reads_files_with_different_schemas(spark, tmp_path):
    partition_dir = tmp_path / "raw/year=2025/month=03/day=03"
    write_parquet_file(partition_dir / "a.parquet", [sale("A")], SALE_SCHEMA[:-1])
    write_parquet_file(
        partition_dir / "b.parquet",
        [sale("B", coupon="SPRING")],
        extend_schema(SALE_SCHEMA, coupon=TEXT),
    )
    run = jobs.run_main_job(
        spark, str(tmp_path / "raw"), str(tmp_path / "out"), RUN_TIME
    )
    assert sorted(
        collect_tuples(run.transactions, "transaction_id", "payment_method", "coupon")
    ) == [
        ("A", None, None),
        ("B", "paypal", "SPRING"),
    ]


def test_main_job_accepts_dates_stored_as_timestamps(spark, tmp_path):
    evening_sale = sale(date=datetime(2024, 9, 1, 23, 30))
    source = write_parquet_file(
        tmp_path / "old.parquet", [evening_sale], TABLE_SCHEMAS["legacy_sales"]
    )
    run = jobs.run_main_job(spark, source, str(tmp_path / "out"), RUN_TIME)
    assert collect_tuples(run.transactions, "date", "day_of_week") == [
        ("2024-09-01", "Sunday")
    ]


def test_basic_job_writes_report_and_overwrites_output(spark, tmp_path, caplog):
    create_sales_df(spark, [sale(day=9)]).createOrReplaceTempView("delivered")
    jobs.run_basic_job(spark, "delivered", str(tmp_path), TODAY)
    create_sales_df(spark, [sale()] * 7 + [sale(None)]).createOrReplaceTempView(
        "delivered"
    )
    with caplog.at_level(logging.INFO, "tillhouse"):
        result_df = jobs.run_basic_job(spark, "delivered", str(tmp_path), TODAY)

    report = read_report(spark, str(tmp_path))
    assert (report["records_read"], report["records_kept"]) == (8, 7)
    assert collect_tuples(result_df, "processing_day") == [(3,)] * 7
    assert len(report["preview"]) == caplog.text.count("TXN1") == 5


def test_reprocess_day_does_not_rewrite_other_partitions(spark, tmp_path):
    source = write_parquet_file(
        tmp_path / "raw.parquet", [sale("A"), sale("B", day=4)], RAW_SALES_SCHEMA
    )
    output_dir = str(tmp_path / "out")
    jobs.run_basic_job(spark, source, output_dir, TODAY)
    other_partition_mtimes = {
        item for item in get_file_mtimes(output_dir).items() if "day=3" in item[0]
    }
    for day in (4, 4, 5):
        result_df = jobs.reprocess_day(
            spark, source, output_dir, date(2025, 3, day), date(2025, 12, 2)
        )

    processed_dates = sorted(
        collect_tuples(result_df, "transaction_id", "processed_date")
    )
    assert processed_dates == [("A", "2025-12-01"), ("B", "2025-12-02")]
    assert (
        other_partition_mtimes
        and other_partition_mtimes <= get_file_mtimes(output_dir).items()
    )


def test_merged_schema_versions_are_readable_with_explicit_or_inferred_schema(
    spark, awkward_data, lake
):
    merged_df = sales.sales_schema_merge(spark, awkward_data, lake)
    location = lake.raw("all_sales")
    inferred_df = read_source(spark, location).select(*merged_df.columns)
    assert_matches_sql(inferred_df, awkward_data, sales_sql.SALES_SCHEMA_MERGE)
    base_columns_sql = (
        f"SELECT * EXCLUDE (till_no) FROM ({sales_sql.SALES_SCHEMA_MERGE})"
    )
    assert_matches_sql(
        read_parquet(spark, location, RAW_SALES_SCHEMA), awkward_data, base_columns_sql
    )


def test_nightly_pipeline_restarts_and_registers_tables(spark, awkward_data, lake):
    with stopping_after("tillhouse.jobs.nightly.merge_new_sales"):
        landing.landing_to_curated_run(spark, awkward_data, lake)
    landing.landing_to_curated_run(spark, awkward_data, lake)

    curated_df = spark.table(f"{lake.database}.sales_by_region_and_category")
    assert_matches_sql(curated_df, awkward_data, landing_sql.LANDING_TO_CURATED_RUN)
    quarantined_df = spark.read.parquet(lake.quarantine("nightly"))
    assert_matches_sql(
        quarantined_df, awkward_data, landing_sql.LANDING_MALFORMED_QUARANTINE
    )
    for name in ("landed_sales", "clean_landed_sales"):
        partitions = collect_tuples(
            spark.sql(f"SHOW PARTITIONS {lake.database}.{name}")
        )
        assert ("year=2025/month=3/day=3",) in partitions


def test_dashboard_tables_are_registered_filtered_and_overwritten(
    spark, awkward_data, lake
):
    dashboard.dashboard_dataset(spark, awkward_data, lake)
    dashboard.dashboard_dataset(
        spark, awkward_data, lake, row_filter="transaction_id = 'EDGE500'"
    )
    published_df = spark.table(f"{lake.database}.dashboard_sales")
    assert collect_tuples(published_df, "revenue_label", "customer_type") == [
        ("Premium Revenue ($500+)", "Repeat")
    ]

    for _ in range(2):
        dashboard.dashboard_preaggregate(spark, awkward_data, lake)
    order_count_df = spark.sql(
        f"SELECT sum(order_count) FROM {lake.database}.dashboard_aggregate"
    )
    assert order_count_df.first()[0] == inputs.clean_sales(spark, awkward_data).count()
