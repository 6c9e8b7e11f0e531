"""Tests comparing graph algorithms with pure Python versions on a graph with a hub vertex."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows, collect_tuples
from tillhouse.operators import graph
from tillhouse.sources.tables import create_literal_df

VERTICES = [f"V{i}" for i in range(5_000)]


@pytest.fixture(scope="module")
def edge_list():
    rng = random.Random(4)
    random_edges = [tuple(rng.choices(VERTICES[:4_500], k=2)) for _ in range(5_000)]
    hub_edges = [("V7", vertex) for vertex in VERTICES[:3_000]]
    return random_edges + hub_edges + [("V1", "V2")] * 500 + [("V4999", "V4999")]


@pytest.fixture
def tables(spark, edge_list):
    vertices_df = create_literal_df(
        spark, [(vertex,) for vertex in VERTICES], "customer_id string"
    )
    return vertices_df, create_literal_df(spark, edge_list, "src string, dst string")


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_pagerank_matches_python_reference(tables, edge_list, iterations):
    out_degree = Counter(source for source, _ in edge_list)
    ranks = dict.fromkeys(VERTICES, 1.0)
    for _ in range(iterations):
        contributions = defaultdict(float)
        for source, target in edge_list:
            contributions[target] += ranks[source] / out_degree[source]
        ranks = {vertex: 0.15 + 0.85 * contributions[vertex] for vertex in VERTICES}
    assert_same_rows(collect_tuples(graph.pagerank(*tables, iterations)), ranks.items())


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_label_propagation_matches_python_reference(tables, edge_list, iterations):
    labels = {vertex: vertex for vertex in VERTICES}
    for _ in range(iterations):
        votes = defaultdict(Counter)
        for source, target in edge_list:
            votes[source][labels[target]] += 1
            votes[target][labels[source]] += 1
        for vertex, label_counts in votes.items():
            labels[vertex] = min(
                (-count, label) for label, count in label_counts.items()
            )[1]
    assert_same_rows(
        collect_tuples(graph.propagate_labels(*tables, iterations)), labels.items()
    )
