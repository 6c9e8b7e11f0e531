"""Run reports: log a job's metrics and save them to a small file in its output directory."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage

log = logging.getLogger(__name__)

# Table readers ignore files whose names start with an underscore.
REPORT_FILE = "_report.json"


def report(spark: SparkSession, output_path: str, **metrics: Any) -> None:
    """Log metrics for the table just written to ``output_path`` and save them alongside it."""
    for name, value in metrics.items():
        log.info("%s: %s = %s", output_path, name, json.dumps(value, default=str))
    storage.write_marker(spark, f"{output_path}/{REPORT_FILE}", metrics)


def read_report(spark: SparkSession, output_path: str) -> dict[str, Any] | None:
    """Return a table's saved metrics, or None if the run stopped before writing its report."""
    return storage.read_marker(spark, f"{output_path}/{REPORT_FILE}")


def preview_rows(df: DataFrame, limit: int = 20) -> list[dict[str, Any]]:
    """Return the first ``limit`` rows as dicts for use in a report."""
    return [row.asDict() for row in df.take(limit)]
