from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import get_executed_plan, reference_connected_components
from tillhouse.llm.batches import split_by_byte_size, from_bytes, utf8_bytes
from tillhouse.llm.components import EDGE_SCHEMA, find_component_roots
from tillhouse.llm.rows import bounded_sample, filter_by_keys
from tillhouse.sources.tables import create_literal_df


def test_slices_respect_byte_limit_without_splitting_oversized_text():
    texts = pa.array(["aa", "bb", "c" * 9, "", "é", "d"])
    assert list(split_by_byte_size(texts, 4)) == [(0, 2), (2, 3), (3, 6)]
    assert from_bytes(*utf8_bytes(texts[2:5])) == texts[2:5]


def test_connected_components_match_reference_across_partitions(spark):
    rng = Random(1)
    chain_edges = [(node, node + 1) for node in range(-20, 40)]
    hub_edges = [(5000, node) for node in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges = chain_edges + hub_edges + random_edges + [(7, 7), (1, 0)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    roots = find_component_roots(
        create_literal_df(session, edges, EDGE_SCHEMA)
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


@pytest.mark.parametrize(
    ("least", "join"),
    [(2, "ShuffledHashJoin"), (50, "ShuffledHashJoin"), (97, "BroadcastHashJoin")],
)
def test_filter_by_keys_returns_matching_rows_for_each_join_strategy(
    spark, least, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    keys = [None, *range(100)]
    df = create_literal_df(
        session, [(key, "x") for key in keys], "key long, wanted_key string"
    )
    keys_df = df.filter(F.coalesce(F.col("key") >= least, F.lit(True))).select("key")
    filtered_df = filter_by_keys(df, F.col("key"), keys_df)
    assert join in get_executed_plan(filtered_df)
    assert set(filtered_df.collect()) == {
        (key, "x") for key in [None, *range(least, 100)]
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n_partitions), F.col("id"), 40).collect()
        for n_partitions in (1, 7)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]
    assert bounded_sample(spark.range(3), F.col("id"), 40).count() == 3


def test_sample_excludes_nulls_and_duplicates(spark):
    texts = [None] * 100 + [f"text {i}" for i in range(100)] * 2
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    sample = [text for (text,) in bounded_sample(df, F.col("text"), 60).collect()]
    assert None not in sample and len(set(sample)) == len(sample) > 30
