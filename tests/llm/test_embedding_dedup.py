import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, reference_connected_components
from tillhouse.llm import inputs, queries
from tillhouse.llm.cells import assign_cells, prune_centroids, with_cells
from tillhouse.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from tillhouse.llm.hnsw import SmallWorld
from tillhouse.sources.tables import create_literal_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_duplicate_groups(vectors, labels):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return adjacency.sum(axis=1), np.array([roots[i] for i in range(len(vectors))])


def generate_near_duplicate_vectors():
    """Generate vectors with near and exact duplicates, dense and borderline clusters and a chain."""
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(1500, 48)))
    near_duplicates = 3 * (base[:200] + rng.normal(0, 0.02, (200, 48)))
    dense = base[200] + rng.normal(0, 0.012, (400, 48))
    borderline = base[201] + rng.normal(0, 0.022, (150, 48))
    angles = np.arange(12)[:, None] * 0.15
    chain = np.cos(angles) * base[202] + np.sin(angles) * base[203]
    return np.vstack(
        [base, near_duplicates, dense, borderline, chain, near_duplicates[[0] * 300]]
    )


def test_narrow_beam_finds_near_duplicates_in_multilayer_hnsw():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(2500, 32)))
    graph = SmallWorld.build(vectors)
    near_duplicates = l2_normalize(vectors[::5] + rng.normal(0, 0.015, (500, 32)))
    rows, nodes = np.nonzero(graph.candidates(near_duplicates, 0.98, beam=32))
    assert len(graph.layers) == 3 and (nodes == 5 * rows).all() and len(rows) >= 495


def test_sharded_search_with_beam_widening_has_high_recall(spark):
    vectors = generate_near_duplicate_vectors()
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    df = create_literal_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = find_near_duplicate_vectors(
        df, shard_size=700, search=SearchConfig(beam=1)
    ).toPandas()
    actual = actual.sort_values("vec_id")
    n_links, roots = reference_duplicate_groups(vectors, labels)
    assert (
        actual.n_links <= n_links
    ).all() and actual.n_links.sum() >= 0.995 * n_links.sum()
    assert np.mean(actual.component_id == roots) >= 0.999
    assert (
        roots[actual.component_id] == roots
    ).all() and actual.audited_recall.min() >= 0.99


@pytest.mark.parametrize(
    "width, threshold", [(2, 0.98), (5, 0.98), (5, 0.5), (48, 0.98), (3, -1)]
)
def test_similar_pairs_are_colocated_in_one_of_their_primary_cells(width, threshold):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(900, width)))
    vectors = np.vstack(
        [base, l2_normalize(base + 0.19 * l2_normalize(rng.normal(size=base.shape)))]
    )
    centroids = prune_centroids(base[:300], threshold)
    cells, borders = (
        column.to_pylist() for column in assign_cells(vectors, centroids, threshold)
    )
    assignments = np.zeros((len(vectors), len(centroids)), bool)
    for row, (cell, border_cells) in enumerate(zip(cells, borders)):
        assignments[row, [cell, *border_cells]] = True
    colocated = assignments[:, cells]
    assert (colocated | colocated.T)[vectors @ vectors.T >= threshold].all()


def test_large_space_has_low_replication_and_keeps_dense_cluster_in_one_cell(spark):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(4000, 48)))
    vectors = np.vstack([base, base[0] + rng.normal(0, 0.01, (2000, 48))])
    rows = [(0, key, vector) for key, vector in enumerate(vectors.tolist())] + [
        (1, -1, [1.0])
    ]
    df = create_literal_df(spark, rows, "space int, key long, vector array<double>")
    assignments = collect_by_id(with_cells(df, 20, 0.98), "key")
    assert len(assignments) == len(rows) and assignments[-1][3:] == (0, [])
    assert len({assignments[key].cell for key in range(4000, 6000)}) == 1
    cells = {row.cell for row in assignments.values()}
    assert np.mean([len(row.borders) for row in assignments.values()]) < len(cells) / 25


@pytest.mark.parametrize("count, width, shard_size", [(1500, 5, 150), (24, 2, 1)])
def test_cross_cell_edges_are_counted_exactly_once(spark, count, width, shard_size):
    rng = np.random.default_rng(4)
    base = l2_normalize(rng.normal(size=(count, width)))
    dense = base[0] + rng.normal(0, 0.05, (count // 3, width))
    vectors = np.vstack([base, dense, base[: count // 4]])
    labels = (np.arange(len(vectors)) % 31 == 0).astype(int)
    df = create_literal_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    exhaustive_search = SearchConfig(beam=len(vectors))
    result_df = find_near_duplicate_vectors(
        df, shard_size=shard_size, search=exhaustive_search
    )
    expected = zip(range(len(labels)), *reference_duplicate_groups(vectors, labels))
    assert sorted(row[:3] for row in result_df.collect()) == list(expected)


def test_query_matches_brute_force(spark, medium_data):
    rows = sorted(inputs.table(spark, medium_data, "embeddings").collect())
    n_links, roots = reference_duplicate_groups(
        *(np.array([row[i] for row in rows]) for i in (1, 2))
    )
    actual = collect_by_id(
        queries.near_duplicate_embeddings(spark, medium_data), "vec_id"
    )
    for row, count, root in zip(rows, n_links, roots):
        assert actual[row.vec_id][1:4] == (count, rows[root].vec_id, rows[root] == row)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    duplicates = [
        (31, [1e300, 0.0]),
        (30, [1e-300, 0.0]),
        (32, [1.0, 0.1]),
        (32, [1.0, 0.1]),
    ]
    duplicates += [(None, [2.0, 0.0])]
    df = create_literal_df(spark, rows + [(*row, 1) for row in duplicates], SCHEMA)
    name_collision_df = df.withColumns(
        dict.fromkeys(["key", "n_links", "vector", "id"], F.lit("x"))
    )
    actual = [
        row[:3] for row in find_near_duplicate_vectors(name_collision_df).collect()
    ]
    expected = [(vec_id, 0, vec_id) for vec_id, *_ in rows] + [
        (vec_id, 4, 30) for vec_id, _ in duplicates
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            create_literal_df(spark, [], SCHEMA), label=None
        ).collect()
        == []
    )
