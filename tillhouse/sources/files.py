"""Readers for CSV and JSON files with a known schema, and file listing helpers."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CSV_GLOB = "*.{csv,csv.gz}"
_JSON_GLOB = "*.{json,json.gz}"
_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(//[^/]*)?"


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read plain or gzipped CSV files whose header lists the schema's columns in order.

    A mismatched header raises an error instead of silently misaligning columns. Use
    ``tillhouse.sources.landing`` for files with mixed schemas.
    """
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(
        location, multiLine=True, enforceSchema=False, pathGlobFilter=_CSV_GLOB
    )


def read_json_lines(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read plain or gzipped JSON Lines files."""
    return spark.read.schema(schema).json(location, pathGlobFilter=_JSON_GLOB)


def read_json_arrays(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read plain or gzipped files that each contain one JSON array of objects, possibly multiline."""
    return spark.read.schema(schema).json(
        location, multiLine=True, pathGlobFilter=_JSON_GLOB
    )


def scan_file_metadata(
    spark: SparkSession, location: str, pattern: str = "*"
) -> DataFrame:
    """Return one row per non-empty file under ``location``, with the hidden ``_metadata`` column."""
    reader = spark.read.format("binaryFile")
    return reader.load(location, recursiveFileLookup=True, pathGlobFilter=pattern).drop(
        "content"
    )


def list_files(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """List the ``path`` and ``size_bytes`` of each non-empty file under a directory."""
    return scan_file_metadata(spark, location, pattern).selectExpr(
        "path", "length AS size_bytes"
    )


def get_total_file_bytes(
    spark: SparkSession, location: str, pattern: str = "*.parquet"
) -> int:
    """Return the total size in bytes of the matching files under a directory."""
    return list_files(spark, location, pattern).agg(F.sum("size_bytes")).first()[0] or 0


def list_file_paths(
    spark: SparkSession, location: str, pattern: str = "*"
) -> list[str]:
    """List file paths under a directory, including empty files, from Spark's existing file index."""
    return sorted(
        map(unquote, scan_file_metadata(spark, location, pattern).inputFiles())
    )


def strip_scheme_and_host(location: str) -> str:
    """Strip the scheme, host and trailing slashes from an absolute URI."""
    return re.sub(_SCHEME_AND_HOST_PATTERN, "", location).rstrip("/")


def source_path() -> Column:
    """Return each row's source file path, in the same form as ``strip_scheme_and_host``."""
    uri_path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    return F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))
