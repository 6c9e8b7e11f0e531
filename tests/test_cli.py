"""Tests for the CLI and its jobs, run against real directories."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import IntegerType, TimestampNTZType

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    local,
    sale,
    collect_tuples,
    write_parquet_file,
)
from tillhouse import commands
from tillhouse.cli import build_parser, run
from tillhouse.plans import customers_sql, inputs, reports_sql, sales_sql, streams_sql
from tillhouse.plans.inputs_sql import CLEAN_SALES_CTE
from tillhouse.plans.registry import get_all_plans, get_public_functions
from tillhouse.schemas import (
    PRODUCT_SCHEMA,
    RAW_SALES_SCHEMA,
    SALE_SCHEMA,
    extend_schema,
)
from tillhouse.streaming.clicks import read_user_counts


@pytest.fixture
def job(spark):
    return lambda *args: run(spark, build_parser().parse_args(["job", *map(str, args)]))


@pytest.fixture
def raw_sales(awkward_data):
    return inputs.location(awkward_data, "raw_sales")


@pytest.fixture
def raw_zone(job, tmp_path):
    """Create a raw zone with one CSV and one JSON delivery that share a transaction."""
    zone = tmp_path / "landing"
    shared_sale = sale("SHARED", region='a,"b"')
    for source, file_format in (("sales", "csv"), ("sales_feed", "json")):
        input_path = write_parquet_file(
            tmp_path / f"{source}.parquet", [shared_sale, sale(source)], SALE_SCHEMA
        )
        options = ("--file-format", file_format, "--landing-day", "2025-03-04")
        job("land", input_path, zone, source, "first", *options)
    return zone


@pytest.mark.parametrize(
    ("kind", "names"),
    [("plan", get_all_plans()), ("job", get_public_functions(commands))],
)
def test_help_lists_all_plans_and_jobs(capsys, kind, names):
    with pytest.raises(SystemExit):
        build_parser().parse_args([kind, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in names)


def test_options_are_parsed_using_plan_parameter_types():
    def parse(*args):
        return build_parser().parse_args(["plan", *args])

    assert parse("top_products", "data", "--count", "3").count == 3
    stops = parse(
        "sales_incremental_etl", "data", "--stops", "2025-01-01", "2025-02-01"
    ).stops
    assert stops == [date(2025, 1, 1), date(2025, 2, 1)]
    with pytest.raises(SystemExit):
        parse("report_order_sizes", "data", "--landing-day", "yesterday")


def test_plan_publishes_to_lake_and_saves_result(spark, awkward_data, tmp_path):
    args = [
        "plan",
        "report_region_payment_revenue",
        awkward_data,
        "--landing-day",
        "2025-11-30",
    ]
    args += ["--lake", str(tmp_path / "lake"), "--save", str(tmp_path / "copy")]
    run(spark, build_parser().parse_args(args))
    for location in ("lake/results/region_payment_revenue", "copy"):
        assert collect_tuples(
            spark.read.parquet(str(tmp_path / location)), "total_revenue"
        ) == [(10.0,)]


def test_landed_deliveries_reach_the_curated_zone(job, raw_zone, lake, tmp_path):
    products = [{"product_id": "PROD1", "category": "Kitchen"}]
    products_path = write_parquet_file(
        tmp_path / "products.parquet", products, PRODUCT_SCHEMA
    )
    job("nightly", raw_zone, products_path, lake.root, "--database", lake.database)
    curated_df = job(
        "sql", f"SELECT * FROM {lake.database}.sales_by_region_and_category"
    )
    expected = [("US-EAST", "Kitchen", 2, 2, 20.0), ('a,"b"', "Kitchen", 1, 1, 10.0)]
    assert_same_rows(collect_tuples(curated_df), expected)


def test_landed_deliveries_are_converted_and_crawled(
    spark, job, raw_zone, lake, tmp_path
):
    sizes_df = job("convert", raw_zone, "sales", tmp_path / "converted")
    assert collect_tuples(sizes_df, "source", "file_count", "record_count") == [
        ("sales", 1, 2)
    ]

    columns_df = job("crawl", raw_zone, lake.root, "--database", lake.database)
    assert columns_df.count() == 2 * len(SALE_SCHEMA)
    assert collect_tuples(
        spark.table(f"{lake.database}.landing_sales_feed"), "day"
    ) == [(4,), (4,)]


def test_streaming_jobs_read_from_directories(
    spark, job, raw_zone, awkward_data, tmp_path
):
    job("stream_feed", raw_zone, tmp_path / "feed", tmp_path / "feed_state")
    loaded_ids = collect_tuples(
        spark.read.parquet(str(tmp_path / "feed")), "transaction_id"
    )
    assert sorted(loaded_ids) == [("SHARED",), ("sales_feed",)]

    clicks_path = inputs.location(awkward_data, "click_records")
    job("stream_checkouts", clicks_path, tmp_path / "counts", tmp_path / "count_state")
    counts_df = read_user_counts(spark, str(tmp_path / "counts"))
    assert_matches_sql(counts_df, awkward_data, streams_sql.CHECKOUT_COUNT_STREAM)


def test_jobs_run_end_to_end_from_raw_sales_to_scores(
    job, raw_sales, awkward_data, tmp_path
):
    transactions_path = tmp_path / "sales/transactions"
    segments_path = tmp_path / "segments"
    job(
        "enrich_sales",
        raw_sales,
        tmp_path / "sales",
        "--run-time",
        "2025-12-01T03:00:00",
    )
    report_df = job("report", "order_sizes", transactions_path)
    assert_matches_sql(report_df, awkward_data, reports_sql.REPORT_ORDER_SIZES)
    single_day_sql = "SELECT transaction_id FROM t WHERE year = '2025' AND month = '11' AND day = '30'"
    assert collect_tuples(
        job("sql", single_day_sql, "--tables", f"t={transactions_path}")
    ) == [("MOVES",)]

    job("segment", transactions_path, segments_path, "--as-of", "2025-12-01")
    predictions_df = job(
        "train_value", segments_path, tmp_path / "model", tmp_path / "predictions"
    )
    model_mtimes = get_file_mtimes(tmp_path / "model")
    scored_df = job(
        "score_value", segments_path, tmp_path / "model", tmp_path / "scores"
    )
    assert_same_rows(
        collect_tuples(scored_df),
        collect_tuples(predictions_df, "customer_id", "predicted_clv"),
    )
    assert get_file_mtimes(tmp_path / "model") == model_mtimes


def test_merge_jobs_run_on_given_paths(spark, job, raw_sales, awkward_data, tmp_path):
    clean_df = job("merge_sales", raw_sales, tmp_path / "clean")
    assert_matches_sql(clean_df, awkward_data, sales_sql.SALES_INCREMENTAL_ETL)

    dimension_path = str(tmp_path / "customers")
    inputs.table(spark, awkward_data, "customer_profiles").write.parquet(dimension_path)
    merged_df = job(
        "merge_customers",
        inputs.location(awkward_data, "customer_feed"),
        dimension_path,
    )
    assert_matches_sql(merged_df, awkward_data, customers_sql.CUSTOMER_FEED_UPSERT)


def test_basic_sales_can_reprocess_a_single_day(job, raw_sales, tmp_path):
    job("basic_sales", raw_sales, tmp_path, "--run-date", "2025-12-01")
    options = ("--run-date", "2025-12-02", "--landing-day", "2025-11-30")
    result_df = job("basic_sales", raw_sales, tmp_path, *options)
    assert collect_tuples(
        result_df.filter("processed_date = '2025-12-02'"), "transaction_id"
    ) == [("MOVES",)]


@pytest.mark.parametrize("name", ["compact", "basic_sales", "merge_sales", "segment"])
@pytest.mark.parametrize("output", ["", "sales", "sales/../sales/", "sales/inside"])
def test_rejects_output_path_overlapping_input(job, tmp_path, name, output):
    write_parquet_file(tmp_path / "sales/part.parquet", [sale()], SALE_SCHEMA)
    mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="overlaps"):
        job(name, tmp_path / "sales", f"{tmp_path}/{output}")
    assert get_file_mtimes(tmp_path) == mtimes


def test_unknown_report_error_lists_valid_choices(job):
    with pytest.raises(ValueError, match="top_customers"):
        job("report", "best_customers", "anywhere")


def test_enrich_sales_reads_timestamp_and_string_dates(job, tmp_path):
    legacy_schema = extend_schema(
        SALE_SCHEMA, date=TimestampNTZType(), till_no=IntegerType()
    )
    legacy_sale = sale("OLD", date=datetime(2024, 9, 1, 23, 59), till_no=4)
    write_parquet_file(
        tmp_path / "raw/year=2024/month=9/day=2/a.parquet", [legacy_sale], legacy_schema
    )
    write_parquet_file(
        tmp_path / "raw/year=2025/month=3/day=3/a.parquet", [sale("NEW")], SALE_SCHEMA
    )
    job("enrich_sales", tmp_path / "raw", tmp_path / "sales")
    query = "SELECT transaction_id, date, till_no, year FROM t ORDER BY year"
    result_df = job("sql", query, "--tables", f"t={tmp_path}/sales/transactions")
    assert collect_tuples(result_df) == [
        ("OLD", "2024-09-01", 4, 2024),
        ("NEW", "2025-03-03", None, 2025),
    ]


def test_refreshed_segment_revenue_reconciles_with_clean_sales(
    spark, job, raw_sales, awkward_data, lake, tmp_path
):
    earlier_path = write_parquet_file(
        tmp_path / "earlier.parquet", [sale(customer_id="GONE")], RAW_SALES_SCHEMA
    )
    for source in (earlier_path, raw_sales):
        result_df = job(
            "refresh_segments", source, lake.root, "--database", lake.database
        )

    customer_totals_sql = f"""WITH {CLEAN_SALES_CTE} SELECT customer_id, count(*) AS transaction_count,
        sum(amount)::DOUBLE AS revenue, count(sale_date) > 0 AS has_segment FROM clean GROUP BY 1"""
    customer_exprs = (
        "customer_id",
        "transaction_count",
        "revenue",
        "segment IS NOT NULL AS has_segment",
    )
    assert_matches_sql(
        result_df.selectExpr(*customer_exprs), awkward_data, customer_totals_sql
    )
    segment_cols = ("customer_id", "segment", "segment_label")
    published_df = spark.table(f"{lake.database}.customer_segments")
    assert_same_rows(
        collect_tuples(result_df.dropna(), *segment_cols),
        collect_tuples(published_df, *segment_cols),
    )
    result_pdf = local(result_df)
    segmented_df = spark.table(f"{lake.database}.segmented_transactions")
    assert segmented_df.count() == result_pdf.transaction_count.sum()
    for _, segment_pdf in result_pdf.groupby("segment", dropna=False):
        revenue = segment_pdf.revenue.sum()
        count = len(segment_pdf)
        shares = [
            100 * count / len(result_pdf),
            100 * revenue / result_pdf.revenue.sum(),
        ]
        expected = [count, segment_pdf.transaction_count.sum(), revenue, *shares]
        assert all(
            list(row) == pytest.approx(expected)
            for row in segment_pdf.iloc[:, 5:].values
        )
