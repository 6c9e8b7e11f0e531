"""Incremental jobs that merge new input into a table. Each is safe to rerun if interrupted."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillhouse import storage
from tillhouse.functions.dates import landing_date
from tillhouse.operators.cleaning import clean_sales, deduplication_order
from tillhouse.operators.customers import merge_feed
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.partitioning import shuffle_task_count
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    LANDING_DAY_COLUMNS,
    RAW_SALES_SCHEMA,
    SALE_SCHEMA,
    TEXT,
    extend_schema,
)
from tillhouse.session import bind_to_session, clone_small_task_session
from tillhouse.sinks.journal import JournaledTable
from tillhouse.sinks.tables import stage_table, write_table
from tillhouse.sources.catalog import bucketed_table
from tillhouse.sources.files import scan_file_metadata
from tillhouse.sources.tables import read_parquet

log = logging.getLogger(__name__)

CUSTOMER_DIMENSION_SCHEMA = extend_schema(
    CUSTOMER_SCHEMA, created_at=TEXT, merge_action=TEXT
)

_INDEX_SCHEMA = StructType(
    [RAW_SALES_SCHEMA[name] for name in ("transaction_id", *LANDING_DAY_COLUMNS)]
)


def merge_new_sales(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    before: date | None = None,
    schema: StructType = RAW_SALES_SCHEMA,
) -> DataFrame:
    """Upsert unprocessed raw sales into the clean table and return that table.

    ``before`` is an exclusive upper bound on new landing dates. The bookmark tracks the last
    processed landing date and a manifest of seen files, so a run reads only later partitions plus
    late-arriving files in earlier ones, regardless of their age. An existing row is replaced only
    by one that takes precedence, and only partitions that gain or lose a row are rewritten, once.
    ``schema`` describes the raw files, whose ``date`` column may be a string or a date.
    """
    clean_schema = extend_schema(
        SALE_SCHEMA, date=schema["date"].dataType, transaction_date=DateType()
    )
    clean_schema = StructType(
        [*clean_schema, *(schema[name] for name in LANDING_DAY_COLUMNS)]
    )
    table = JournaledTable(spark, output_path, clean_schema, LANDING_DAY_COLUMNS)
    bookmark = table.recover()
    # List files before reading the sales, so that no file is marked as seen without being read.
    files = scan_file_metadata(spark, source_path).select(_file_version())
    raw_sales = clone_small_task_session(spark).read.schema(schema).parquet(source_path)
    unprocessed = bind_to_session(
        _get_unprocessed_rows(table, raw_sales, files, bookmark, before), spark
    )
    max_landing_date = unprocessed.agg(F.max(landing_date())).first()[0]
    if max_landing_date is None:
        log.info("no new sales for %s", output_path)
        return table.read()

    # Alternate between two manifests so the active one stays intact until the merge commits.
    next_bookmark = {
        "landing_day": max(
            max_landing_date.isoformat(), bookmark.get("landing_day", "")
        ),
        "file_list": "files_b" if bookmark.get("file_list") == "files_a" else "files_a",
    }
    write_table(files.hint("rebalance"), table.in_journal(next_bookmark["file_list"]))
    incoming = clean_sales(unprocessed)
    if table.exists():
        incoming = stage_table(incoming)
        with _open_id_index(table) as index:
            index_matches = storage.checkpoint(
                stored_places(spark.table(index.name), incoming)
            )
            upserts, merged, changed_days = _get_changed_partitions(
                table.read(), incoming, index_matches
            )
            index.add(upserts)
        table.swap(
            merged,
            next_bookmark,
            [(day.year, day.month, day.day) for day in changed_days],
        )
    else:
        table.replace(incoming, next_bookmark)
        _build_id_index(table)
    log.info(
        "merged the sales landed through %s into %s", max_landing_date, output_path
    )
    return table.read()


def stored_places(index: DataFrame, incoming: DataFrame) -> DataFrame:
    """Look up incoming transaction IDs in the bucketed index, shuffling only the incoming side."""
    ids = incoming.select("transaction_id").hint("shuffle_hash")
    return index.join(ids, "transaction_id", "left_semi")


def upsert_customer_feed(
    feed: DataFrame, location: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert the customer feed into the dimension table at ``location`` and return the table.

    If the table does not exist, it is first seeded from ``initial``. A table that predates the
    feed gains the ``created_at`` and ``merge_action`` columns.
    """
    spark = feed.sparkSession
    dimension = JournaledTable(spark, location, CUSTOMER_DIMENSION_SCHEMA)
    dimension.recover()
    if initial is not None and not dimension.exists():
        JournaledTable(spark, location, initial.schema).replace(initial)
    dimension.replace(merge_feed(dimension.read(), feed))
    return dimension.read()


def _file_version() -> Column:
    """Identify a row's source file by path, size and mtime, so a rewritten file counts as new."""
    fields = ("file_path", "file_size", "file_modification_time")
    return F.struct(*(f"_metadata.{field}" for field in fields)).alias("file")


def _get_unprocessed_rows(
    table: JournaledTable,
    raw_sales: DataFrame,
    files: DataFrame,
    bookmark: dict[str, Any],
    before: date | None,
) -> DataFrame:
    eligible = (
        raw_sales if before is None else raw_sales.filter(landing_date() < before)
    )
    if not bookmark:
        return eligible.select(*RAW_SALES_SCHEMA.names)

    is_processed_day = landing_date() <= date.fromisoformat(bookmark["landing_day"])
    new_partition_rows = eligible.filter(~is_processed_day).select(
        *RAW_SALES_SCHEMA.names
    )
    seen_files = read_parquet(
        table.spark, table.in_journal(bookmark["file_list"]), files.schema
    )
    new_files = storage.checkpoint(files.join(seen_files, "file", "left_anti"))
    min_mtime = new_files.agg(
        F.min(F.unix_micros("file.file_modification_time"))
    ).first()[0]
    if min_mtime is None:
        return new_partition_rows

    # The semi join ensures correctness; the mtime filter only avoids opening older files.
    is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
        F.lit(min_mtime)
    )
    late_rows = (
        raw_sales.filter(is_processed_day & is_recent)
        .select(*RAW_SALES_SCHEMA.names, _file_version())
        .join(broadcast_if_small(new_files), "file", "left_semi")
    )
    return new_partition_rows.unionByName(late_rows.drop("file"))


@dataclass(frozen=True)
class _IdIndex:
    """Index from each transaction ID to its current and former partitions, bucketed by ID.

    Entries are written before their rows and never deleted. A stale entry only causes an
    unnecessary partition scan during a merge, so the index needs no recovery logic of its own.
    """

    name: str
    buckets: int

    def add(self, df: DataFrame, overwrite: bool = False) -> None:
        entries = df.select(*_INDEX_SCHEMA.names).repartition(
            self.buckets, "transaction_id"
        )
        entries.write.insertInto(self.name, overwrite)


@contextmanager
def _open_id_index(
    table: JournaledTable, buckets: int | None = None
) -> Iterator[_IdIndex]:
    if buckets is None:
        metadata = storage.read_marker(table.spark, table.in_journal("ids.json"))
        buckets = metadata["buckets"] if metadata else _build_id_index(table)
    location = table.in_journal("ids")
    with bucketed_table(
        table.spark, location, _INDEX_SCHEMA, "transaction_id", buckets
    ) as name:
        yield _IdIndex(name, buckets)


def _build_id_index(table: JournaledTable) -> int:
    """Index the full table with one bucket per shuffle partition and return the bucket count."""
    existing = table.read()
    with _open_id_index(table, shuffle_task_count(existing)) as index:
        index.add(existing, overwrite=True)
    storage.write_marker(
        table.spark, table.in_journal("ids.json"), {"buckets": index.buckets}
    )
    return index.buckets


def _get_changed_partitions(
    existing: DataFrame, incoming: DataFrame, index_matches: DataFrame
) -> tuple[DataFrame, DataFrame, list[date]]:
    """Return the rows to upsert, the merged contents of changed partitions, and their dates."""
    conflicts = storage.checkpoint(
        _resolve_conflicts(existing, incoming, index_matches)
    )

    def drop_conflicts(df: DataFrame, condition: str) -> DataFrame:
        ids = conflicts.filter(condition).select("transaction_id")
        return df.join(broadcast_if_small(ids), "transaction_id", "left_anti")

    upserts = drop_conflicts(incoming, "NOT arrival_wins")
    superseded_days = conflicts.filter("arrival_wins").select(*LANDING_DAY_COLUMNS)
    changed_days = _collect_landing_days(
        upserts.select(*LANDING_DAY_COLUMNS).union(superseded_days)
    )
    retained = drop_conflicts(
        existing.filter(landing_date().isin(changed_days)), "arrival_wins"
    )
    return upserts, retained.unionByName(upserts), changed_days


def _resolve_conflicts(
    existing: DataFrame, incoming: DataFrame, index_matches: DataFrame
) -> DataFrame:
    """Return each conflicting ID's current partition and whether the incoming row takes precedence.

    Only the partitions that the index lists for those IDs are scanned.
    """
    ids = broadcast_if_small(index_matches.select("transaction_id"))
    rank = deduplication_order(existing.columns)
    existing_ranks = (
        existing.filter(landing_date().isin(_collect_landing_days(index_matches)))
        .join(ids, "transaction_id", "left_semi")
        .select("transaction_id", *LANDING_DAY_COLUMNS, rank.alias("stored_rank"))
    )
    incoming_ranks = incoming.join(ids, "transaction_id", "left_semi").select(
        "transaction_id", rank.alias("arrival_rank")
    )
    return existing_ranks.join(incoming_ranks, "transaction_id").selectExpr(
        "transaction_id",
        *LANDING_DAY_COLUMNS,
        "arrival_rank < stored_rank AS arrival_wins",
    )


def _collect_landing_days(df: DataFrame) -> list[date]:
    """Collect distinct landing dates to the driver; the result is bounded at one row per day."""
    return [day for (day,) in df.select(landing_date()).distinct().collect()]
