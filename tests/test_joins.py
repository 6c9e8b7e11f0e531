"""Tests that skew-safe joins match plain joins and that salting distributes hot keys."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    collect_tuples,
)
from tillhouse.operators import joins

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return skewed data: 1/3 identical rows, 1/6 null keys, and the rest spread over many keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1000)
    value = F.when(row_id % 3 != 0, row_id)
    return spark.range(0, ROW_COUNT, 1, 32).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(900).select(
        F.nullifzero("id").alias("key"), (-F.col("id")).alias("label")
    )


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, lookup, how, threshold):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_rows = collect_tuples(joins.lookup_join(skewed, lookup, ["key"], how))
    assert_same_rows(joined_rows, collect_tuples(skewed.join(lookup, "key", how)))


@pytest.mark.usefixtures("without_broadcast")
def test_group_totals_are_added_to_all_rows_including_null_keys(skewed):
    with_totals_df = joins.with_group_totals(skewed, ["key"], size=F.count("*"))
    sizes = collect_tuples(
        with_totals_df.groupBy("key", "size").count(), "size", "count"
    )
    assert all(size == count for size, count in sizes)
    assert sum(count for _, count in sizes) == ROW_COUNT


def test_salting_distributes_identical_rows(skewed):
    hot_keys_df = joins.find_hot_keys(skewed, ["key"])
    assert hot_keys_df.count() == 2
    salt_counts_df = (
        joins.salt(skewed, ["key"], hot_keys_df).groupBy("key", "_salt").count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] < ROW_COUNT / 10


def test_uniform_or_empty_input_has_no_hot_keys(spark):
    assert joins.find_hot_keys(spark.range(ROW_COUNT), ["id"]) is None
    assert joins.find_hot_keys(spark.range(0), ["id"]) is None


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, lookup):
    wide_lookup_df = lookup.withColumn(
        "label", F.repeat(F.col("label").cast("string"), 1000)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert joins.fits_broadcast(lookup)
        assert "_salt" not in get_physical_plan(
            joins.lookup_join(skewed, lookup, ["key"])
        )
        assert not joins.fits_broadcast(wide_lookup_df)
        assert "_salt" in get_physical_plan(
            joins.lookup_join(skewed, wide_lookup_df, ["key"])
        )
