"""Plans for dashboard datasets and revenue time series."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.reporting import publish_dashboard_dataset
from tillhouse.jobs.segment_dashboard import refresh_from_raw_sales
from tillhouse.lake import Lake
from tillhouse.operators import dashboard, journeys, series, sketches, summaries
from tillhouse.plans import inputs
from tillhouse.plans.inputs import RUN_TIME, TODAY
from tillhouse.sinks.tables import publish_table, stage_table


def dashboard_dataset(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    today: date = TODAY,
    row_filter: str | None = None,
) -> DataFrame:
    """Publish clean sales with display labels, calculated fields and the customer's segment.

    The table is registered as ``dashboard_sales`` so that all dashboards share the same
    definitions. ``row_filter`` is a SQL predicate on its columns, e.g. to exclude test orders.
    """
    lake = lake or Lake.scratch(spark)
    table_name = "dashboard_sales"
    sales = stage_table(
        inputs.read_clean_sale_amounts(spark, data_dir).drop("date", "product_id")
    )
    snapshots = inputs.table(spark, data_dir, "segment_snapshots")
    return publish_dashboard_dataset(
        sales,
        snapshots,
        today,
        lake.curated(table_name),
        lake.table(spark, table_name),
        row_filter,
    )


def segment_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish transactions and refreshed segments, join them, and return revenue per customer.

    Each row also includes the segment's totals and shares, so a dashboard can drill down without
    another query. Customers without a dated sale have no segment and are grouped together, so
    revenue across segments reconciles with total transaction revenue.
    """
    sales_path = inputs.location(data_dir, "raw_sales")
    return refresh_from_raw_sales(
        spark, sales_path, lake or Lake.scratch(spark), run_time
    )


def dashboard_preaggregate(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish a small pre-aggregated table so that charts do not need to scan transactions.

    ``dashboard_aggregate`` has orders, units and revenue per sale date, region, payment method and
    revenue category. The measures are additive across all of these dimensions.
    """
    lake = lake or Lake.scratch(spark)
    table_name = "dashboard_aggregate"
    sales = inputs.clean_sales(spark, data_dir, through="payment_method")
    aggregate = summaries.additive_aggregate(sales)
    return publish_table(
        aggregate, lake.curated(table_name), name=lake.table(spark, table_name)
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: revenue, customers, orders, order value and basket size.

    Returns a single row covering all clean sales, including those without a sale date.
    """
    return dashboard.compute_kpis(inputs.read_clean_sale_amounts(spark, data_dir))


def relative_period_kpis(
    spark: SparkSession, data_dir: str, region: str = "US-EAST", today: date = TODAY
) -> DataFrame:
    """Compute one region's KPIs for the last 7 days, the last 30 days and the last quarter.

    The 7-day and 30-day periods end yesterday; the quarter is the previous calendar quarter.
    """
    sales = inputs.clean_sales(spark, data_dir, through="region")
    return dashboard.compute_period_kpis(sales, region, today)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and orders by day and by month.

    ``grain`` distinguishes daily from monthly rows. Periods are based on the sale date, and those
    without sales are omitted.
    """
    return dashboard.revenue_trend(inputs.read_clean_sale_amounts(spark, data_dir))


def monthly_revenue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue with its target.

    Targets are summed across regions. Gap and attainment are null for months without a target.
    """
    targets = inputs.table(spark, data_dir, "revenue_targets")
    return dashboard.revenue_vs_target(
        inputs.read_clean_sale_amounts(spark, data_dir), targets
    )


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue, with their catalog names.

    Products missing from the catalog are still ranked and have a null name.
    """
    products = inputs.table(spark, data_dir, "product_catalog")
    return dashboard.top_products(
        inputs.read_clean_sale_amounts(spark, data_dir), products, count
    )


def product_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by product category.

    Products missing from the catalog get a null category, so that the shares cover all revenue.
    """
    products = inputs.table(spark, data_dir, "product_catalog")
    return dashboard.category_distribution(
        inputs.read_clean_sale_amounts(spark, data_dir), products
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by payment method, overall and per month.

    ``period`` is ``all`` or a sale month; ``order_pct`` is the method's share of orders in that
    period.
    """
    sales = inputs.clean_sales(spark, data_dir, through="payment_method")
    return dashboard.payment_method_mix(sales)


def discount_tier_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and average discount per discount tier.

    The tiers are none, low (up to 10% of the list total), medium (up to 20%) and high.
    """
    return dashboard.discount_tiers(inputs.read_clean_sale_amounts(spark, data_dir))


def customer_journey_map(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize the clickstream and count entries, page transitions and exits.

    Events are deduplicated, and a session ends after more than ``gap_minutes`` of inactivity.
    Entries have a null ``from_page`` and exits a null ``to_page``, so each page's inbound and
    outbound transition counts match.
    """
    clicks = journeys.deduplicate_clicks(inputs.clicks(spark, data_dir))
    return journeys.aggregate_page_transitions(
        journeys.sessionize_clicks(clicks, gap_minutes)
    )


def checkout_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel from visit to checkout to purchase.

    A visitor who reached checkout counts as converted if they have a clean sale dated that UTC day.
    """
    clicks = inputs.clicks(spark, data_dir)
    sales = inputs.clean_sales(spark, data_dir, through="customer_id")
    return dashboard.checkout_conversion(clicks, sales)


def rolling_30d_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the region's rolling 30-day revenue and mean amount to each sale.

    Uses sales that pass the basic quality checks. The window runs from 30 days before the sale
    date through that date, which smooths out weekly seasonality.
    """
    sales = inputs.kept_sales(spark, data_dir)
    sale_amounts = sales.select(
        "transaction_id", "region", "transaction_date", "total_amount"
    )
    return series.with_rolling_revenue(sale_amounts, days=30)


def approx_distinct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and products per region by landing day, month and overall.

    Exact distinct counts are not additive and require shuffling all IDs. These estimates need one
    scan of the sales that pass the basic quality checks and are typically accurate to within 1%.
    """
    return sketches.estimate_distinct_counts(inputs.kept_sales(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of sale amounts per region.

    Uses sales that pass the basic quality checks. Each estimate is an observed amount; count and
    range are exact.
    """
    return sketches.estimate_amount_quantiles(inputs.kept_sales(spark, data_dir))
