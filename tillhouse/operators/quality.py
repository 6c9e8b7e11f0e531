"""Data quality checks, metrics and rejected records for sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_of
from tillhouse.functions.money import rounded_percentage

REQUIRED_IDS = ("transaction_id", "customer_id", "product_id")
POSITIVE_MEASURES = ("quantity", "unit_price", "total_amount")


def column_checks() -> dict[str, Column]:
    """Return all validation checks, keyed by column. A check fails if it is false or null."""
    return {
        **{name: F.col(name).isNotNull() for name in REQUIRED_IDS},
        **{name: F.col(name) > 0 for name in POSITIVE_MEASURES},
    }


def filter_valid_sales(raw_df: DataFrame) -> DataFrame:
    """Apply full validation: require all three IDs and a positive quantity, price and amount."""
    return raw_df.filter(all_of(column_checks().values()))


def kept_sales(raw_df: DataFrame) -> DataFrame:
    """Apply basic validation: require a transaction ID and a positive amount. Keeps duplicates."""
    return raw_df.filter(
        F.col("transaction_id").isNotNull() & (F.col("total_amount") > 0)
    )


def filter_rejected_sales(raw_df: DataFrame) -> DataFrame:
    """Return rows that fail full validation, with every failure listed in ``failed_columns``."""
    failures = [
        F.when(check, None).otherwise(name) for name, check in column_checks().items()
    ]
    checked_df = raw_df.withColumn("failed_columns", F.concat_ws(",", *failures))
    return checked_df.filter(F.col("failed_columns") != "")


def compute_quality_metrics(raw_df: DataFrame) -> DataFrame:
    """Return one row of common error counts and full validation results, in a single scan."""
    total_count = F.count("*")
    accepted_count = F.count_if(all_of(column_checks().values()))
    return raw_df.agg(
        total_count.alias("total_records"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_transaction_ids"),
        F.count_if(F.col("total_amount").isNull()).alias("null_amounts"),
        F.count_if(F.col("total_amount") < 0).alias("negative_amounts"),
        F.count_if(F.col("quantity") <= 0).alias("zero_quantities"),
        accepted_count.alias("accepted_records"),
        (total_count - accepted_count).alias("rejected_records"),
        rounded_percentage(accepted_count, total_count).alias("accepted_pct"),
        rounded_percentage(total_count - accepted_count, total_count).alias(
            "rejected_pct"
        ),
    )
