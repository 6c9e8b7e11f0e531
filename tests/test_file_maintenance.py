"""Tests for Parquet file repair and compaction."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    session_settings,
    stopping_after,
    collect_tuples,
)
from tillhouse.plans import sales
from tillhouse.schemas import RAW_SALES_SCHEMA
from tillhouse.sinks.compaction import FileSizePolicy, compact, get_partition_file_stats
from tillhouse.sinks.repair import repair_parquet_files
from tillhouse.sources.tables import read_parquet

LAST_NANOSECOND_OF_2024 = 1_735_689_599_999_999_999


def get_repair_outcomes(spark, folder):
    report = collect_tuples(repair_parquet_files(spark, str(folder)), "path", "outcome")
    return {path.rpartition("/")[2]: outcome for path, outcome in report}


def test_repair_converts_columns_based_on_type(spark, tmp_path):
    columns = {
        "nanos": pa.array([LAST_NANOSECOND_OF_2024, -1, None], pa.timestamp("ns")),
        "zoned": pa.array(
            [LAST_NANOSECOND_OF_2024, 0, None], pa.timestamp("ns", "Asia/Tokyo")
        ),
        "date": pa.array(["just text", "", None]),
        "day": pa.array([date(2024, 2, 29), None, None]),
        "small": pa.array([-7, 0, None], pa.int32()),
        "tags": pa.array([["a"], [], None]),
        "kind": pa.array(["x", "y", None]).dictionary_encode(),
        "count": pa.array([1, 2, None]),
        "share": pa.array([0.5, 1.0, None]),
        "flag": pa.array([True, False, None]),
    }
    pq.write_table(pa.table(columns), tmp_path / "old.parquet", compression="gzip")

    assert get_repair_outcomes(spark, tmp_path) == {"old.parquet": "repaired"}

    assert collect_tuples(spark.read.parquet(str(tmp_path))) == [
        (
            "2024-12-31",
            "2024-12-31",
            "just text",
            "2024-02-29",
            "-7",
            '["a"]',
            "x",
            1,
            0.5,
            True,
        ),
        ("1969-12-31", "1970-01-01", "", None, "0", "[]", "y", 2, 1.0, False),
        (None,) * len(columns),
    ]
    assert (
        pq.read_metadata(tmp_path / "old.parquet").row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_repair_reports_corrupt_file_and_is_idempotent(spark, tmp_path):
    folder = tmp_path / "odd name=50%25 #1"
    folder.mkdir()
    pq.write_table(
        pa.table({"till": pa.array([1], pa.int32())}), folder / "good.parquet"
    )
    # Add two non-Parquet files, one with a .parquet extension and one without.
    (folder / "broken.parquet").write_text("not Parquet")
    (folder / "notes.json").write_text("{}")
    mtimes_before = get_file_mtimes(folder)

    assert get_repair_outcomes(spark, tmp_path) == {
        "good.parquet": "repaired",
        "broken.parquet": "unreadable",
    }
    mtimes_after = get_file_mtimes(folder)
    assert [
        name for name in mtimes_after if mtimes_after[name] != mtimes_before[name]
    ] == ["good.parquet"]

    assert get_repair_outcomes(spark, tmp_path)["good.parquet"] == "unchanged"
    assert get_file_mtimes(folder) == mtimes_after


def test_repair_handles_binary_data_and_mixed_codecs_and_reports_all_corrupt_files(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"raw": [b"\xff\xfe", "é".encode(), None]}), tmp_path / "bytes.parquet"
    )
    mixed_codec_table = pa.table({"a": ["x"], "b": ["y"]})
    pq.write_table(
        mixed_codec_table,
        tmp_path / "mixed.parquet",
        compression={"a": "snappy", "b": "gzip"},
    )
    tills = pa.table({"till": pa.array(range(1000), pa.int32())})
    for name, table in (("whole", tills), ("torn", tills), ("no_rows", tills[:0])):
        pq.write_table(table, tmp_path / f"{name}.parquet")
    # Corrupt one file's first page, leaving its footer intact, and add many zero-byte files.
    corrupt_bytes = bytearray((tmp_path / "torn.parquet").read_bytes())
    corrupt_bytes[4:200] = bytes(196)
    (tmp_path / "torn.parquet").write_bytes(corrupt_bytes)
    empty_files = [f"empty{i}.parquet" for i in range(25)]
    for name in empty_files:
        (tmp_path / name).touch()

    repaired_files = [
        f"{name}.parquet" for name in ("bytes", "mixed", "whole", "no_rows")
    ]
    assert get_repair_outcomes(spark, tmp_path) == {
        **dict.fromkeys(repaired_files, "repaired"),
        **dict.fromkeys([*empty_files, "torn.parquet"], "unreadable"),
    }
    assert pq.read_table(tmp_path / "bytes.parquet")["raw"].to_pylist() == [
        "FFFE",
        "é",
        None,
    ]
    assert pq.read_schema(tmp_path / "no_rows.parquet").types == [pa.string()]
    assert (tmp_path / "torn.parquet").read_bytes() == corrupt_bytes
    assert (
        spark.read.parquet(f"{tmp_path}.repair/outcomes").filter("error != ''").count()
        == 26
    )


@pytest.mark.parametrize(
    "step",
    [
        ("tillhouse.sinks.repair.write_table", 1),
        ("tillhouse.storage.move", 1),
        ("tillhouse.storage.move", 2),
    ],
)
def test_retry_completes_interrupted_repair_of_split_file(spark, tmp_path, step):
    table_path = tmp_path / "table"
    tills_df = spark.range(0, 3000, 1, 1).selectExpr("int(id) AS till")
    tills_df.write.option("parquet.block.size", 2000).parquet(str(table_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        with stopping_after(*step):
            repair_parquet_files(spark, str(table_path))
        repair_parquet_files(spark, str(table_path))
    assert len(get_file_mtimes(table_path)) > 1
    assert_same_rows(
        collect_tuples(spark.read.parquet(str(table_path))),
        [(str(n),) for n in range(3000)],
    )


def test_compaction_fails_when_size_limits_cannot_be_met(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.sinks.compaction._REWRITES_BEFORE_FAILING", 1)
    df = spark.range(1).selectExpr("'only' AS kind", "id")
    with pytest.raises(RuntimeError, match="cannot be cut"):
        compact(
            df,
            str(tmp_path),
            ["kind"],
            FileSizePolicy(smallest=50, target=140, largest=200),
        )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_compaction_preserves_all_rows(spark, request, lake, data):
    data_dir = request.getfixturevalue(data)
    partition_stats_df = sales.sales_compact_by_region(spark, data_dir, lake)

    rows_sql = "SELECT * REPLACE (nullif(region, '') AS region) FROM raw_sales"
    assert_matches_sql(
        read_parquet(spark, lake.raw("compacted_sales"), RAW_SALES_SCHEMA),
        data_dir,
        rows_sql,
    )
    totals_sql = f"""SELECT region, count(*) AS record_count, sum(total_amount) AS amount_sum,
        1 AS file_count FROM ({rows_sql}) GROUP BY ALL"""
    assert_matches_sql(
        partition_stats_df.drop("total_bytes", "largest_file_bytes"),
        data_dir,
        totals_sql,
    )


def test_compaction_splits_large_partitions_into_files_within_size_limits(
    spark, tmp_path
):
    row_id = F.col("id")
    text = F.sha2(row_id.cast("string"), 256)
    long_text = F.concat(text, F.md5(text))
    df = spark.range(0, 60_000, 1, 6).select(
        F.when(row_id % 3 == 0, "wide").when(row_id > 9, "narrow").alias("kind"),
        F.when(row_id % 3 == 0, long_text).otherwise(text.substr(1, 8)).alias("text"),
    )
    size_policy = FileSizePolicy(smallest=50_000, target=140_000, largest=200_000)

    compacted_df = compact(df, str(tmp_path), ["kind"], size_policy)

    assert_same_rows(collect_tuples(compacted_df), collect_tuples(df))
    stats_by_kind = {
        stats.kind: stats
        for stats in get_partition_file_stats(compacted_df, ["kind"]).collect()
    }
    assert (
        stats_by_kind["wide"].file_count
        > stats_by_kind["narrow"].file_count
        > stats_by_kind[None].file_count
        == 1
    )
    for stats in stats_by_kind.values():
        assert stats.largest_file_bytes <= size_policy.largest
        assert stats.file_count <= 1 + stats.total_bytes / size_policy.smallest
