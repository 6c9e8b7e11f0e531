"""Estimates from mergeable sketches, which shuffle a few kilobytes per group instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import landing_date, month_label
from tillhouse.schemas import LANDING_DAY_COLUMNS

AMOUNT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def estimate_distinct_counts(sales: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct customers and products per region by landing day, month and overall.

    Daily HyperLogLog sketches are built once and merged for longer periods. The default precision
    has a standard error of 0.8%.
    """
    id_columns = {"approx_customers": "customer_id", "approx_products": "product_id"}
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    hashes = {
        name: F.when(F.col(column).isNotNull(), F.xxhash64(column))
        for name, column in id_columns.items()
    }
    daily_sketches = sales.groupBy(*LANDING_DAY_COLUMNS, "region").agg(
        F.count("*").alias("order_count"),
        *(
            F.hll_sketch_agg(value, precision_bits).alias(name)
            for name, value in hashes.items()
        ),
    )
    periods = F.array(
        landing_date().cast("string"), month_label(landing_date()), F.lit("all")
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period", "region")
        .agg(
            F.sum("order_count").alias("order_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )


def estimate_amount_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of sale amounts per region, within ``1 / accuracy`` of the true rank."""
    estimates = F.percentile_approx(
        "total_amount", list(AMOUNT_QUANTILES.values()), accuracy
    )
    return sales.groupBy("region").agg(
        F.count("*").alias("order_count"),
        F.min("total_amount").alias("min_amount"),
        *(estimates[index].alias(name) for index, name in enumerate(AMOUNT_QUANTILES)),
        F.max("total_amount").alias("max_amount"),
    )
