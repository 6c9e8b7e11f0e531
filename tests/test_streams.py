"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    run_sql,
    sale,
    stopping_after,
    collect_tuples,
    utc,
    write_data_dir,
    write_parquet_file,
)
from tillhouse.plans import inputs, streams, streams_sql
from tillhouse.plans.inputs_sql import VALID_SALE_PREDICATE
from tillhouse.schemas import RAW_SALES_SCHEMA
from tillhouse.sources.tables import create_literal_df
from tillhouse.streaming import clicks, running, sales

SOURCES = {
    "click_archive_stream": "click_records",
    "checkout_count_stream": "click_records",
    "checkout_daily_stream": "click_records",
    "landing_file_stream": "landing_files",
    "daily_revenue_refresh_stream": "raw_sales",
    "revenue_drop_alert_stream": "raw_sales",
}


def deliver_in_batches(data_dir, table_name, output_dir, order_by=None):
    """Write a table to ``output_dir`` as three files, shuffled or sorted, yielding after each."""
    table = pq.read_table(inputs.location(data_dir, table_name))
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    table = table.sort_by(order_by) if order_by else table.take(shuffled_indices)
    table_dir = Path(inputs.location(output_dir, table_name))
    table_dir.mkdir()
    batch_size = len(table) // 3 + 1
    for batch in range(3):
        pq.write_table(
            table.slice(batch * batch_size, batch_size), table_dir / ".unfinished"
        )
        (table_dir / ".unfinished").rename(table_dir / f"part{batch}.parquet")
        yield batch


def delete_last_commit(lake):
    """Delete the checkpoint's latest commit to simulate a crash just before the batch commits."""
    last_commit = max(
        Path(lake.root).glob("state/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize("name", SOURCES)
def test_restarts_and_replays_are_idempotent(spark, awkward_data, tmp_path, lake, name):
    plan = getattr(streams, name)
    for batch in deliver_in_batches(awkward_data, SOURCES[name], tmp_path):
        result_df = plan(spark, str(tmp_path), lake)
        if batch == 1:
            delete_last_commit(lake)
    assert_matches_sql(result_df, awkward_data, getattr(streams_sql, name.upper()))

    mtimes_before = get_file_mtimes(lake.root)
    plan(spark, str(tmp_path), lake)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_closed_days_are_written_once_for_ordered_input(
    spark, small_data, tmp_path, lake
):
    for _ in deliver_in_batches(
        small_data, "click_records", tmp_path, order_by="arrival_time"
    ):
        result_df = streams.checkout_closed_days_stream(spark, str(tmp_path), lake)
    assert_matches_sql(result_df, small_data, streams_sql.CHECKOUT_CLOSED_DAYS_STREAM)


def test_closed_days_are_immutable_and_late_events_are_retained(
    spark, small_data, tmp_path, lake
):
    closed_counts = set()
    for batch in deliver_in_batches(small_data, "click_records", tmp_path):
        result_df = streams.checkout_closed_days_stream(spark, str(tmp_path), lake)
        previous = closed_counts
        closed_counts = set(collect_tuples(result_df, "event_date", "checkout_count"))
        assert previous <= closed_counts
        if batch == 1:
            delete_last_commit(lake)
    totals_df = result_df.selectExpr(
        "event_date", "checkout_count + after_close_count AS checkout_count"
    ).selectExpr("*", "0 AS after_close_count")
    assert_matches_sql(totals_df, small_data, streams_sql.CHECKOUT_CLOSED_DAYS_STREAM)
    late_count = spark.read.parquet(
        lake.processed("closed_checkout_days.after_close")
    ).count()
    assert (
        late_count
        == sum(count for (count,) in collect_tuples(result_df, "after_close_count"))
        > 0
    )


def test_deduplicates_events_received_across_midnight(spark, tmp_path):
    # Synthetic clicks; the first simulates clock skew, with an event time two minutes ahead.
    events = [("A", "02T00:01", "01 23:59"), ("A", "02T00:01", "02 00:05")]
    events += [("B", "04T12:00", "04 12:00")]
    records = [
        {
            "sequence_no": sequence_no,
            "arrival_time": utc(f"2025-11-{arrival_time}"),
            "payload": json.dumps(
                {
                    "event_id": event_id,
                    "page": "checkout",
                    "event_time": f"2025-11-{event_time}:00Z",
                }
            ),
        }
        for sequence_no, (event_id, event_time, arrival_time) in enumerate(events)
    ]
    data_dir = write_data_dir(tmp_path, click_records=records)
    closed_days_df = streams.checkout_closed_days_stream(spark, data_dir)
    assert collect_tuples(closed_days_df) == [(date(2025, 11, 2), 1, 0)]


def test_completed_day_is_compacted_despite_crashes_and_replays(spark, tmp_path):
    def append_batch(batch_id, *days):
        df = create_literal_df(
            spark, [(batch_id, day) for day in days], "value int, day int"
        )
        running.append_by_day(df, batch_id, str(tmp_path / "table"), "day")

    compaction_batch = running.BATCHES_PER_COMPACTION
    for batch_id in range(compaction_batch - 6, compaction_batch):
        append_batch(batch_id, 1, 2)
    with stopping_after("tillhouse.storage.write_marker"):
        append_batch(compaction_batch, 1, 2)
    # Corrupt a file to simulate a crash while the day's partition was being rewritten.
    next((tmp_path / "table/day=1").rglob("*.parquet")).write_text("half a file")
    for _ in range(2):
        append_batch(compaction_batch, 1, 2)

    rows = collect_tuples(spark.read.parquet(str(tmp_path / "table")), "value", "day")
    assert sorted(rows) == [
        (i, day)
        for i in range(compaction_batch - 6, compaction_batch + 1)
        for day in (1, 2)
    ]
    assert [len(get_file_mtimes(tmp_path / f"table/day={day}")) for day in (1, 2)] == [
        2,
        7,
    ]


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_each_valid_sale_id_is_emitted_once_and_never_retracted(
    spark, request, tmp_path, lake, data
):
    data_dir, emitted = request.getfixturevalue(data), []
    for batch in deliver_in_batches(data_dir, "raw_sales", tmp_path):
        previous, emitted = emitted, collect_tuples(
            streams.sales_dedup_stream(spark, str(tmp_path), lake)
        )
        assert set(previous) <= set(emitted)
        if batch == 1:
            delete_last_commit(lake)

    valid_rows = collect_tuples(
        run_sql(data_dir, f"FROM raw_sales WHERE {VALID_SALE_PREDICATE}")
    )
    assert set(emitted) <= set(valid_rows)
    assert sorted(row[0] for row in emitted) == sorted({row[0] for row in valid_rows})


def test_deduplicates_ids_within_retention_window(spark, tmp_path):
    output = str(tmp_path / "out")
    for batch, ids in enumerate(["AAB", "BC"]):
        write_parquet_file(
            tmp_path / f"raw_sales.parquet/{batch}.parquet",
            map(sale, ids),
            RAW_SALES_SCHEMA,
        )
        raw_df = inputs.read_raw_stream(spark, str(tmp_path), "raw_sales")
        query = sales.emit_deduplicated_sales(
            raw_df, output, str(tmp_path / "state"), forget_after="1 day"
        )
        query.awaitTermination()
    assert sorted(collect_tuples(spark.read.parquet(output), "transaction_id")) == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_late_sale_rewrites_only_its_date_partition(spark, tmp_path, lake):
    raw_dir = tmp_path / "raw_sales.parquet"
    output = lake.processed("daily_revenue")
    write_parquet_file(
        raw_dir / "0.parquet",
        [sale(), sale(date=None), sale(date="2020-01-01")],
        RAW_SALES_SCHEMA,
    )
    streams.daily_revenue_refresh_stream(spark, str(tmp_path), lake)
    mtimes_before = get_file_mtimes(output)

    write_parquet_file(
        raw_dir / "1.parquet",
        [sale(date="2020-01-01", total_amount=0.1)],
        RAW_SALES_SCHEMA,
    )
    with stopping_after("tillhouse.sinks.journal.write_table", 2):
        streams.daily_revenue_refresh_stream(spark, str(tmp_path), lake)
    revenue_df = streams.daily_revenue_refresh_stream(spark, str(tmp_path), lake)

    assert sorted(collect_tuples(revenue_df, "order_count", "revenue")) == [
        (1, 10.0),
        (1, 10.0),
        (2, 10.1),
    ]
    changed_files = get_file_mtimes(output).items() - mtimes_before.items()
    assert [name.partition("/")[0] for name, _ in changed_files] == [
        "sale_date=2020-01-01"
    ]


def test_revenue_alert_fires_below_threshold_and_clears_after_late_sale(
    spark, tmp_path, lake
):
    def collect_alerts():
        alerts_df = streams.revenue_drop_alert_stream(
            spark, str(tmp_path), lake, threshold=0.7
        )
        return collect_tuples(alerts_df, "revenue", "baseline", "drop_pct")

    raw_dir = tmp_path / "raw_sales.parquet"
    baseline = [sale(date=f"2025-03-0{day}") for day in range(1, 8)]
    write_parquet_file(
        raw_dir / "0.parquet",
        [*baseline, sale(date="2025-03-08", total_amount=6.0)],
        RAW_SALES_SCHEMA,
    )
    assert collect_alerts() == [(6.0, 10.0, 40.0)]
    write_parquet_file(
        raw_dir / "1.parquet",
        [sale(date="2025-03-08", total_amount=1.0)],
        RAW_SALES_SCHEMA,
    )
    assert collect_alerts() == []


def test_stream_with_trigger_interval_runs_until_stopped(spark, awkward_data, tmp_path):
    batches = deliver_in_batches(awkward_data, "click_records", tmp_path)
    next(batches)
    clicks_df = inputs.read_raw_stream(spark, str(tmp_path), "click_records")
    output = str(tmp_path / "out")
    query = clicks.count_checkouts_per_user(
        clicks_df, output, str(tmp_path / "state"), "1 second"
    )
    try:
        query.processAllAvailable()
        list(batches)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    counts_df = clicks.read_user_counts(spark, output)
    assert_matches_sql(counts_df, awkward_data, streams_sql.CHECKOUT_COUNT_STREAM)
