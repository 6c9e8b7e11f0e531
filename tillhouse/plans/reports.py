"""Plans for the standard sales reports, optionally filtered to one landing day.

These plans clean the raw sales on read. If the main job has already published the transactions,
``tillhouse.jobs.reporting.run_report`` runs the same reports on that table without a large shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.reporting import run_report
from tillhouse.lake import Lake
from tillhouse.operators import reports
from tillhouse.operators.enrichment import with_bands, with_calendar, with_pricing
from tillhouse.plans import inputs


def report_region_payment_revenue(
    spark: SparkSession,
    data_dir: str,
    landing_day: date | None = None,
    table: str | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Report and save revenue by region and payment method, reading from ``table`` if provided.

    Each row has the sales count and the total, mean, min and max amount, by descending revenue.
    """
    sales = table or _read_report_sales(
        spark, data_dir, landing_day, through="payment_method"
    )
    output_path = (lake or Lake.scratch(spark)).results("region_payment_revenue")
    return run_report(
        spark, reports.region_payment_revenue, sales, landing_day, output_path
    )


def report_weekend_vs_weekday(
    spark: SparkSession, data_dir: str, landing_day: date | None = None
) -> DataFrame:
    """Compare weekend and weekday sales.

    Saturday and Sunday are the weekend; undated sales count as weekday sales.
    """
    sales = with_calendar(_read_report_sales(spark, data_dir, landing_day))
    return run_report(spark, reports.weekend_vs_weekday, sales, landing_day)


def report_revenue_categories(
    spark: SparkSession, data_dir: str, landing_day: date | None = None
) -> DataFrame:
    """Report the distribution of sales and revenue across the four revenue categories.

    The categories are low (under 50), medium (under 200), high (under 500) and premium (500+).
    """
    sales = with_bands(_read_report_sales(spark, data_dir, landing_day))
    return run_report(spark, reports.revenue_categories, sales, landing_day)


def report_order_sizes(
    spark: SparkSession, data_dir: str, landing_day: date | None = None
) -> DataFrame:
    """Report orders, units and revenue by order size.

    The sizes are single (1 unit), small (2-3), medium (4-5) and bulk (6+).
    """
    sales = with_bands(_read_report_sales(spark, data_dir, landing_day))
    return run_report(spark, reports.order_sizes, sales, landing_day)


def report_discount_summary(
    spark: SparkSession, data_dir: str, landing_day: date | None = None
) -> DataFrame:
    """Report the frequency and size of discounts.

    The discount is quantity times unit price, minus the amount charged. Averages include all
    sales, and surcharges count as negative discounts.
    """
    sales = with_pricing(_read_report_sales(spark, data_dir, landing_day))
    return run_report(spark, reports.discount_summary, sales, landing_day)


def report_top_customers(
    spark: SparkSession, data_dir: str, landing_day: date | None = None
) -> DataFrame:
    """List the top five customers by total spend.

    ``last_purchase_date`` is the date of their latest purchase. Despite its name,
    ``last_purchase_day`` is the alphabetically last weekday name among their purchases.
    """
    sales = with_calendar(_read_report_sales(spark, data_dir, landing_day))
    return run_report(spark, reports.top_customers, sales, landing_day)


def report_product_performance(
    spark: SparkSession, data_dir: str, landing_day: date | None = None
) -> DataFrame:
    """Report sales, units, revenue and mean prices for every product sold.

    The mean unit price is not weighted by quantity. Rows are sorted by descending revenue.
    """
    sales = _read_report_sales(spark, data_dir, landing_day)
    return run_report(spark, reports.product_performance, sales, landing_day)


def report_amount_validation(
    spark: SparkSession, data_dir: str, landing_day: date | None = None
) -> DataFrame:
    """Report the share of sales whose amount matches quantity times unit price.

    Even a one-cent difference is a mismatch, so discounts and fees are flagged as well as errors.
    """
    sales = with_pricing(_read_report_sales(spark, data_dir, landing_day))
    return run_report(spark, reports.amount_validation, sales, landing_day)


def report_day_of_week(
    spark: SparkSession, data_dir: str, landing_day: date | None = None
) -> DataFrame:
    """Report sales by day of the week.

    Rows are sorted by descending revenue. Undated sales are grouped under a null day.
    """
    sales = with_calendar(_read_report_sales(spark, data_dir, landing_day))
    return run_report(spark, reports.day_of_week, sales, landing_day)


def report_payment_share_by_region(
    spark: SparkSession, data_dir: str, landing_day: date | None = None
) -> DataFrame:
    """Report each payment method's share of sales within each region.

    Shares are based on transaction count, not revenue.
    """
    sales = _read_report_sales(spark, data_dir, landing_day, through="payment_method")
    return run_report(spark, reports.payment_share_by_region, sales, landing_day)


def _read_report_sales(
    spark: SparkSession,
    data_dir: str,
    landing_day: date | None,
    through: str = "total_amount",
) -> DataFrame:
    """Read clean sales for a report, pruning columns unless it must filter by landing day."""
    return inputs.clean_sales(spark, data_dir, through if landing_day is None else None)
