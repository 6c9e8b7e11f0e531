"""Infer the schemas of landed CSV and JSON files and maintain a typed table for each source.

Crawls are incremental: each new file is parsed once into untyped records, stored by source.
Type inference and table loads both use those records, so widening a type later does not
require reparsing any files.
"""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from tillhouse import storage
from tillhouse.jobs.loads import LOAD_NO_COLUMN, get_next_load
from tillhouse.jobs.progress import report
from tillhouse.lake import Lake
from tillhouse.operators import landing_audit
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.schemas import LANDING_DAY_COLUMNS, TEXT, build_schema
from tillhouse.sinks.tables import write_table
from tillhouse.sources.catalog import normalize_catalog_names, register_table
from tillhouse.sources.tables import read_parquet_or_empty

log = logging.getLogger(__name__)

_RECORDS = build_schema(
    source=TEXT,
    **dict.fromkeys(("names", "texts", "types"), ArrayType(TEXT)),
    **dict.fromkeys(LANDING_DAY_COLUMNS, IntegerType()),
    source_key=TEXT,
    load_no=IntegerType(),
)
_TYPE_COUNTS = build_schema(
    source=TEXT,
    column_name=TEXT,
    value_type=TEXT,
    values=LongType(),
    too_long=LongType(),
)


def crawl_schemas(files: DataFrame, lake: Lake) -> DataFrame:
    """Infer each source's schema, register one table per source, and return all columns.

    Each table combines the source's CSV and JSON records and is partitioned by landing day. Names
    that are invalid or ambiguous in the catalog are normalized in the table, but not in the result.
    Sources are registered in parallel; a failed source does not block the others and is retried
    on the next crawl. The report in the lake's ``crawled`` directory lists failed sources and
    counts the integers stored as null because they overflow 64 bits.
    """
    spark = files.sparkSession
    state_path = lake.state("schema_crawl")
    read_records = partial(
        read_parquet_or_empty, spark, f"{state_path}/records", _RECORDS
    )
    if load := get_next_load(files, f"{state_path}/files"):
        parsed_df = landing_audit.parse_untyped_records(load.files).withColumn(
            "source_key", _key()
        )
        load.append_numbered(parsed_df, f"{state_path}/records", "source_key")
        new_records_df = read_records().filter(F.col(LOAD_NO_COLUMN) == load.number)
        load.append(
            landing_audit.count_value_types(new_records_df), f"{state_path}/types"
        )
        load.finish()
    type_counts_df = read_parquet_or_empty(spark, f"{state_path}/types", _TYPE_COUNTS)
    columns_df = storage.checkpoint(landing_audit.infer_column_types(type_counts_df))
    records_df = read_records()
    overflow_count = F.sum("too_long").alias("too_long")
    sources = (
        type_counts_df.groupBy("source", _key().alias("key"))
        .agg(overflow_count)
        .collect()
    )
    normalized_names = normalize_catalog_names(row.source for row in sources)
    table_names = {
        source: lake.table(spark, f"landing_{name}")
        for source, name in normalized_names.items()
    }

    def register_source(source_row: Row) -> str | None:
        source_columns_df = columns_df.filter(F.col("source") == source_row.source)
        types = dict(
            sorted(source_columns_df.select("column_name", "data_type").collect())
        )
        source_records_df = records_df.filter(F.col("source_key") == source_row.key)
        location = lake.raw(f"crawled/{normalized_names[source_row.source]}")
        try:
            _update_table(
                source_records_df, types, location, table_names[source_row.source]
            )
        except (PySparkException, Py4JJavaError) as error:
            log.exception("could not declare a table for %s", source_row.source)
            return str(error).partition("\n")[0]
        return None

    errors = storage.parallel_map(register_source, sources)
    report(
        spark,
        lake.raw("crawled"),
        undeclared={row.source: error for row, error in zip(sources, errors) if error},
        integers_too_long={row.source: row.too_long for row in sources if row.too_long},
    )
    return columns_df


def _key() -> Column:
    """Hash the source name, which may be arbitrary text, into a path-safe partition key."""
    return F.sha2("source", 256)


def _update_table(
    records: DataFrame, types: dict[str, str], location: str, name: str
) -> None:
    """Overwrite the daily partitions with new records, or the whole table if the schema changed."""
    spark = records.sparkSession
    column_aliases = normalize_catalog_names(types, reserved=LANDING_DAY_COLUMNS)
    previous_state = storage.read_marker(spark, f"{location}.json") or {}
    latest_load_no = records.agg(F.max(LOAD_NO_COLUMN)).first()[0]
    is_incremental = previous_state.get("types") == types
    if is_incremental:
        changed_days_df = (
            records.filter(F.col(LOAD_NO_COLUMN) > previous_state[LOAD_NO_COLUMN])
            .select(*LANDING_DAY_COLUMNS)
            .distinct()
        )
        day_filter_df = broadcast_if_small(storage.checkpoint(changed_days_df))
        records = records.join(day_filter_df, list(LANDING_DAY_COLUMNS), "left_semi")
    typed_columns = (
        F.get("texts", F.array_position("names", column).cast("int") - 1)
        .try_cast(data_type)
        .alias(column_aliases[column])
        for column, data_type in types.items()
    )
    typed_df = records.select(*typed_columns, *LANDING_DAY_COLUMNS)
    if not is_incremental or previous_state[LOAD_NO_COLUMN] != latest_load_no:
        mode = "replace_partitions" if is_incremental else "replace"
        write_table(typed_df, location, LANDING_DAY_COLUMNS, mode)
        storage.write_marker(
            spark, f"{location}.json", {"types": types, LOAD_NO_COLUMN: latest_load_no}
        )
    register_table(spark, name, location, typed_df.schema, LANDING_DAY_COLUMNS)
    log.info("registered %s with %d columns", name, len(types))
