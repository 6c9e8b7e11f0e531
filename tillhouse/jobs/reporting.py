"""Run reports against a stored transactions table and publish the dashboard dataset."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse import storage
from tillhouse.functions.dates import landed_on
from tillhouse.operators.dashboard import labelled_sales
from tillhouse.operators.segments import latest_labels
from tillhouse.sinks.tables import publish_table, write_table
from tillhouse.sources.tables import read_source

Report = Callable[[DataFrame], DataFrame]


def run_report(
    spark: SparkSession,
    report_fn: Report,
    transactions: DataFrame | str,
    landing_day: date | None = None,
    results: str | None = None,
) -> DataFrame:
    """Run a report over the transactions, given as a table name, a path or a DataFrame.

    ``landing_day`` filters to one day; for a stored table, only that partition is read.
    If ``results`` is set, the report is also written to that path.
    """
    if isinstance(transactions, str):
        transactions = read_source(spark, transactions)
    if landing_day is not None:
        transactions = transactions.filter(landed_on(landing_day))
    report_df = report_fn(transactions)
    if results is not None:
        # Checkpoint to preserve row order, which would be lost by reading the output back.
        report_df = storage.checkpoint(report_df)
        write_table(report_df, results)
    return report_df


def publish_dashboard_dataset(
    sales_df: DataFrame,
    snapshots_df: DataFrame,
    as_of_date: date,
    location: str,
    table_name: str,
    row_filter: Column | str | None = None,
) -> DataFrame:
    """Publish the row-level dashboard table, applying ``row_filter`` to the final rows."""
    dashboard_df = labelled_sales(sales_df, latest_labels(snapshots_df), as_of_date)
    if row_filter is not None:
        dashboard_df = dashboard_df.filter(row_filter)
    return publish_table(dashboard_df, location, name=table_name)
