"""Enrich sales with derived columns and customer and product attributes."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.bands import (
    BASIC_REVENUE_CATEGORIES,
    ORDER_SIZES,
    REVENUE_CATEGORIES,
    Bins,
)
from tillhouse.functions.columns import quoted
from tillhouse.functions.dates import is_weekend, month_name, weekday_name
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import LANDING_DAY_COLUMNS, SALE_SCHEMA

PROCESSING_DAY_COLUMNS = tuple(f"processing_{part}" for part in LANDING_DAY_COLUMNS)

# Derived columns of the transactions table, in schema order.
ENRICHED_COLUMNS = (
    "processing_timestamp",
    "processing_date",
    "transaction_date",
    "day_of_week",
    "is_weekend",
    "month_name",
    "calculated_total",
    "amount_validation",
    "revenue_category",
    "order_size",
    "discount_amount",
    "discount_percentage",
)


def with_calendar(sales: DataFrame) -> DataFrame:
    """Add ``day_of_week``, ``is_weekend`` and ``month_name`` from the transaction date."""
    return sales.withColumns(
        {
            "day_of_week": weekday_name("transaction_date"),
            "is_weekend": is_weekend("transaction_date"),
            "month_name": month_name("transaction_date"),
        }
    )


def with_bands(
    sales: DataFrame, revenue_categories: Bins = REVENUE_CATEGORIES
) -> DataFrame:
    """Bin the amount into ``revenue_category`` and the quantity into ``order_size``."""
    return sales.withColumns(
        {
            "revenue_category": revenue_categories.of("total_amount"),
            "order_size": ORDER_SIZES.of("quantity"),
        }
    )


def with_pricing(sales: DataFrame) -> DataFrame:
    """Validate the amount charged against quantity times unit price using decimal arithmetic.

    Adds ``calculated_total``, ``amount_validation``, ``discount_amount`` and
    ``discount_percentage``. A difference of one cent or more is a mismatch, and a surcharge is a
    negative discount. Falls back to doubles on decimal overflow.
    """
    decimal_columns = _pricing_columns(
        F.col("quantity").try_cast("int"),
        money.exact("unit_price"),
        money.exact("total_amount"),
    )
    double_columns = _pricing_columns(
        F.col("quantity"), F.col("unit_price"), F.col("total_amount")
    )
    return sales.withColumns(
        {
            name: F.coalesce(value, double_columns[name])
            for name, value in decimal_columns.items()
        }
    )


def enrich(
    sales: DataFrame, run_time: datetime, revenue_categories: Bins = REVENUE_CATEGORIES
) -> DataFrame:
    """Build the transactions table from cleaned sales, with ``run_time`` as the processing time."""
    audit_columns = {
        "processing_timestamp": F.lit(f"{run_time:%Y-%m-%d %H:%M:%S}"),
        "processing_date": F.lit(f"{run_time:%Y-%m-%d}"),
    }
    enriched = with_pricing(with_bands(with_calendar(sales), revenue_categories))
    source_columns = [
        name
        for name in sales.columns
        if name not in (*ENRICHED_COLUMNS, *LANDING_DAY_COLUMNS)
    ]
    return enriched.withColumns(audit_columns).selectExpr(
        *map(quoted, source_columns), *ENRICHED_COLUMNS, *LANDING_DAY_COLUMNS
    )


def enrich_basic(
    sales: DataFrame, run_date: date, data_source: str = "raw_sales_parquet"
) -> DataFrame:
    """Add the legacy schema's run metadata, three-tier revenue category and average unit price."""
    return sales.select(
        *SALE_SCHEMA.names,
        F.col("date").cast("string").alias("date_str"),
        F.lit(run_date.isoformat()).alias("processed_date"),
        F.lit(data_source).alias("data_source"),
        BASIC_REVENUE_CATEGORIES.of("total_amount").alias("revenue_category"),
        money.ratio("total_amount", "quantity").alias("avg_unit_price"),
        *(
            F.col(part).alias(name)
            for part, name in zip(LANDING_DAY_COLUMNS, PROCESSING_DAY_COLUMNS)
        ),
    )


def join_dimensions(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join cleaned sales to the customer and product dimensions, keeping unmatched sales.

    ``keys_like`` is used to detect hot join keys when a dimension is too large to broadcast.
    """
    customer_details = customers.selectExpr(
        "customer_id",
        "name AS customer_name",
        "country",
        "customer_tier",
        "true AS customer_found",
    )
    product_details = products.selectExpr(
        "product_id",
        "name AS product_name",
        "category",
        "manufacturer",
        "price AS list_price",
        "true AS product_found",
    )
    joined = lookup_join(sales, customer_details, ["customer_id"], keys_like=keys_like)
    joined = lookup_join(joined, product_details, ["product_id"], keys_like=keys_like)
    match_flags = ["customer_found", "product_found"]
    return joined.fillna(False, match_flags).select(
        *("transaction_date" if name == "date" else name for name in SALE_SCHEMA.names),
        *customer_details.columns[1:-1],
        *product_details.columns[1:-1],
        *match_flags,
        *LANDING_DAY_COLUMNS,
    )


def _pricing_columns(
    quantity: Column, price: Column, amount: Column
) -> dict[str, Column]:
    list_total = F.round(quantity * price, 2)
    difference = list_total - amount
    discount = F.round(difference, 2)
    has_discount = (list_total != 0) & (discount != 0)
    discount_pct = F.when(has_discount, money.rounded_percentage(discount, list_total))
    amount_matches = F.abs(difference) < Decimal("0.01")
    return {
        "calculated_total": list_total.cast("double"),
        "amount_validation": F.when(amount_matches, "VALID").when(
            ~amount_matches, "MISMATCH"
        ),
        "discount_amount": discount.cast("double"),
        "discount_percentage": discount_pct.when(~has_discount, 0.0),
    }
