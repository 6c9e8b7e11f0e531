"""Landing zone audits: file inventory, missing deliveries, format errors and schema drift."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.functions import csv_text, json_text
from tillhouse.functions.columns import evaluate_once
from tillhouse.functions.dates import landing_day_columns, landing_folder
from tillhouse.operators.joins import with_group_totals
from tillhouse.schemas import LANDING_DAY_COLUMNS
from tillhouse.sources import landing
from tillhouse.sources.landing import CSV, FOLDER_MARKER, JSON, has_suffix

BYTES_PER_MB = 1024 * 1024


def file_inventory(files_df: DataFrame) -> DataFrame:
    """Return each file's size in bytes, with the file count and total size of its source."""
    sizes_df = files_df.select(
        "object_key",
        landing.extract_source_name().alias("source"),
        F.octet_length("body").cast("long").alias("size_bytes"),
    )
    totals = {"source_files": F.count("*"), "source_bytes": F.sum("size_bytes")}
    inventory_df = with_group_totals(storage.checkpoint(sizes_df), ["source"], **totals)
    return inventory_df.withColumn("source_mb", F.col("source_bytes") / BYTES_PER_MB)


def delivery_calendar(
    files_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the expected folder and its file count for each source and day in a date range."""
    delivered_df = storage.checkpoint(
        _delivered_files(files_df)
        .groupBy("source", *LANDING_DAY_COLUMNS)
        .agg(F.count("*").alias("file_count"))
    )
    dates = F.sequence(F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 DAY"))
    expected_df = (
        delivered_df.select("source")
        .distinct()
        .withColumn("landing_date", F.explode(dates))
        .withColumns(landing_day_columns("landing_date"))
    )
    return expected_df.join(
        delivered_df, ["source", *LANDING_DAY_COLUMNS], "left"
    ).select(
        "source",
        "landing_date",
        landing_folder(F.col("source")).alias("folder"),
        F.zeroifnull("file_count").alias("file_count"),
        F.col("file_count").isNull().alias("is_missing"),
    )


def ingest_metrics(files_df: DataFrame) -> DataFrame:
    """Count files and valid records by source and status. CSV and well-formed JSON succeed."""
    record_count = F.when(has_suffix(CSV), F.array_size(_record_lines(good=True))).when(
        has_suffix(JSON), _json_record_count()
    )
    status = F.when(F.col("records").isNull(), "Failed").otherwise("Success")
    return (
        _with_header(_delivered_files(files_df))
        .withColumn("records", evaluate_once(record_count))
        .groupBy("source", status.alias("status"))
        .agg(
            F.count("*").alias("file_count"),
            F.zeroifnull(F.sum("records")).alias("records_ingested"),
            F.max("ingestion_time").alias("last_ingestion_time"),
        )
    )


def find_format_errors(files_df: DataFrame) -> DataFrame:
    """Return malformed CSV lines and unreadable files, with the raw text and error reason.

    File-level errors have ``line_no`` 0. Each body is read once, regardless of format.
    """
    is_readable_csv = has_suffix(CSV) & F.col("body").isNotNull()
    file_error = F.array(
        F.struct(F.lit(0).alias("line_no"), F.col("body").alias("raw_text"))
    )
    errors = F.when(is_readable_csv, _record_lines(good=False)).when(
        ~has_suffix(JSON) | _json_record_count().isNull(), file_error
    )
    reason = (
        F.when(F.col("raw_text").isNull(), "damaged_file")
        .when(has_suffix(CSV), landing.BAD_CSV_LINE)
        .when(has_suffix(JSON), landing.BAD_JSON)
        .otherwise("unsupported_format")
    )
    return (
        _with_header(files_df.filter(~has_suffix(FOLDER_MARKER)))
        .select("object_key", F.inline(errors))
        .select("object_key", "line_no", reason.alias("reason"), "raw_text")
    )


def parse_untyped_records(files_df: DataFrame) -> DataFrame:
    """Parse valid records into ``names``, ``texts`` and ``types`` arrays, with source and day.

    Null values and empty CSV cells have a null text and a null type.
    """
    dated_df = landing.filter_dated_files(files_df)
    values = F.map_values("fields")
    csv_df = landing.csv_lines(dated_df).select(
        "source",
        F.col("header").alias("names"),
        F.transform("cells", lambda cell: csv_text.typed_value(cell, "string")).alias(
            "texts"
        ),
        F.transform("cells", csv_text.value_type).alias("types"),
        *LANDING_DAY_COLUMNS,
    )
    json_df = landing.explode_json_objects(dated_df).select(
        "source",
        F.map_keys("fields").alias("names"),
        F.transform(values, lambda value: value.cast("string")).alias("texts"),
        F.transform(values, json_text.value_type).alias("types"),
        *LANDING_DAY_COLUMNS,
    )
    return csv_df.unionByName(json_df)


def count_value_types(records_df: DataFrame) -> DataFrame:
    """Count ``values`` by source, column and type in the output of ``parse_untyped_records``.

    ``too_long`` counts the integers that overflow 64 bits.
    """
    fields = F.inline(F.arrays_zip("names", "texts", "types"))
    overflows_bigint = F.expr(
        "value_type = 'bigint' AND try_cast(text AS bigint) IS NULL"
    )
    return (
        records_df.select("source", fields.alias("column_name", "text", "value_type"))
        .groupBy("source", "column_name", "value_type")
        .agg(
            F.count("value_type").alias("values"),
            F.count_if(overflows_bigint).alias("too_long"),
        )
    )


def infer_column_types(type_counts_df: DataFrame) -> DataFrame:
    """Infer each column's narrowest common type from one or more ``count_value_types`` results.

    A mix of bigint and double widens to double. Other mixes and all-null columns become string.
    """
    types_seen = F.col("types_seen")
    inferred_type = (
        F.when(F.array_size(types_seen) == 1, types_seen[0])
        .when(F.sort_array(types_seen) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        type_counts_df.groupBy("source", "column_name")
        .agg(
            F.collect_set("value_type").alias("types_seen"),
            F.sum("values").alias("filled_count"),
        )
        .select(
            "source", "column_name", inferred_type.alias("data_type"), "filled_count"
        )
    )


def schema_drift(files_df: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Report added and missing fields against each source's schema, and when they were seen."""
    body = F.col("body")
    objects = json_text.parse_object_array(body)
    names_per_object = F.when(has_suffix(JSON), F.transform(objects, F.map_keys)).when(
        has_suffix(CSV) & (body != ""), F.array(csv_text.parse_header(body))
    )
    expected_fields = F.coalesce(
        *(
            F.when(F.col("source") == name, F.lit(schema.names))
            for name, schema in schemas.items()
        )
    )
    comparison_df = (
        landing.filter_dated_files(files_df)
        .filter(F.col("source").isin(*schemas))
        .withColumn("names", evaluate_once(names_per_object))
        .filter(F.array_size("names") > 0)
        .withColumns(
            {"found": F.array_distinct(F.flatten("names")), "expected": expected_fields}
        )
    )
    differences = F.create_map(
        F.lit("added"),
        F.array_except("found", "expected"),
        F.lit("missing"),
        F.array_except("expected", "found"),
    )
    return (
        comparison_df.select(
            "source", "ingestion_time", F.explode(differences).alias("drift", "fields")
        )
        .withColumn("field_name", F.explode("fields"))
        .groupBy("source", "field_name", "drift")
        .agg(
            F.count("*").alias("file_count"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
    )


def _delivered_files(files_df: DataFrame) -> DataFrame:
    return landing.filter_dated_files(files_df).filter(~has_suffix(FOLDER_MARKER))


def _with_header(files_df: DataFrame) -> DataFrame:
    header = F.when(has_suffix(CSV), csv_text.parse_header(F.col("body")))
    return files_df.withColumn("header", evaluate_once(header))


def _record_lines(good: bool) -> Column:
    """Return a CSV file's valid or malformed lines as an array of ``line_no`` and ``raw_text``."""

    def add_line_number(text: Column, index: Column) -> Column:
        return F.struct((index + 1).alias("line_no"), text.alias("raw_text"))

    def should_include(line: Column) -> Column:
        is_valid = csv_text.matches_header(
            csv_text.split_cells(line["raw_text"]), F.col("header")
        )
        return (line["line_no"] > 1) & (line["raw_text"] != "") & (is_valid == good)

    return F.filter(
        F.transform(landing.split_csv_body(), add_line_number), should_include
    )


def _json_record_count() -> Column:
    """Count the objects in a JSON file; null unless the file is a single array of objects."""
    return F.array_size(
        json_text.parse_object_array(F.col("body"), json_text.EMPTY_SCHEMA)
    )
