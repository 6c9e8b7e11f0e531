"""Convert landing text files to typed Parquet tables, and make legacy Parquet files portable."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillhouse.functions import money
from tillhouse.jobs.progress import report
from tillhouse.operators.profiling import aggregate_to_rows
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    FEED_SALE_SCHEMA,
    LANDING_DAY_COLUMNS,
    PRODUCT_SCHEMA,
    SALE_SCHEMA,
    TEXT,
    extend_schema,
)
from tillhouse.sinks.repair import repair_parquet_files
from tillhouse.sinks.tables import publish_table, write_table
from tillhouse.sources import landing
from tillhouse.sources.catalog import register_table
from tillhouse.sources.files import get_total_file_bytes

_READERS = {landing.CSV: landing.csv_records, landing.JSON: landing.json_records}


@dataclass(frozen=True)
class Conversion:
    """The source, file extension and target schema for converting landing files to a table."""

    source: str
    ending: str
    schema: StructType

    def records(self, files: DataFrame) -> DataFrame:
        """Return the source's valid, typed records with their object key and landing date."""
        return _READERS[self.ending](files, self.source, self.schema)

    def run(self, files: DataFrame, output_path: str) -> DataFrame:
        """Overwrite and return the table at ``output_path``, skipping malformed lines and files."""
        return publish_table(self.records(files).drop("object_key"), output_path)

    def takes(self) -> Column:
        """Return a filter matching the date-partitioned files that this conversion reads."""
        return (F.col("source") == self.source) & landing.has_suffix(self.ending)


SALES_CSV = Conversion(
    "sales", landing.CSV, extend_schema(SALE_SCHEMA, date=DateType())
)
SALES_FEED = Conversion("sales_feed", landing.JSON, FEED_SALE_SCHEMA)
CUSTOMERS_JSON = Conversion(
    "customers",
    landing.JSON,
    extend_schema(CUSTOMER_SCHEMA, signup_date=DateType(), created_at=TEXT),
)
PRODUCTS_JSON = Conversion("products", landing.JSON, PRODUCT_SCHEMA)
CONVERSIONS = {
    spec.source: spec for spec in (SALES_CSV, SALES_FEED, CUSTOMERS_JSON, PRODUCTS_JSON)
}


def ingest_sales_feed(files: DataFrame, output_path: str, table_name: str) -> DataFrame:
    """Write the JSON sales feed partitioned by landing date, then register and return the table."""
    spark = files.sparkSession
    records = SALES_FEED.records(files)
    write_table(records, output_path, LANDING_DAY_COLUMNS)
    return register_table(
        spark, table_name, output_path, records.schema, LANDING_DAY_COLUMNS
    )


def convert_and_measure(
    files: DataFrame, output_paths: Mapping[Conversion, str]
) -> DataFrame:
    """Run each conversion and compare input and output sizes in bytes, per source."""
    spark = files.sparkSession
    metrics = []
    for conversion, output_path in output_paths.items():
        table = conversion.run(files, output_path)
        source_bytes = F.sum(F.when(conversion.takes(), F.octet_length("body")))
        metrics.append(
            F.struct(
                F.lit(conversion.source).alias("source"),
                F.count_if(conversion.takes()).alias("file_count"),
                F.zeroifnull(source_bytes).alias("source_bytes"),
                F.lit(table.count()).cast("long").alias("record_count"),
                F.lit(get_total_file_bytes(spark, output_path))
                .cast("long")
                .alias("parquet_bytes"),
            )
        )
    reduction_pct = money.percentage(
        F.col("source_bytes") - F.col("parquet_bytes"), "source_bytes"
    )
    sizes = aggregate_to_rows(landing.filter_dated_files(files), metrics)
    return sizes.withColumn("reduction_pct", F.round(reduction_pct, 1))


def repair_table(spark: SparkSession, location: str) -> DataFrame:
    """Repair the Parquet files under ``location``, report counts and return per-file outcomes."""
    outcomes = repair_parquet_files(spark, location)
    report(spark, location, files=dict(outcomes.groupBy("outcome").count().collect()))
    return outcomes
