"""Near-duplicate embedding detection using one HNSW index per shard, with audited recall.

Exact duplicates are merged first. The distinct vectors of each label are partitioned into cells,
each cell is hash-partitioned into shards of bounded size, and each shard is indexed. The search
covers every shard of a vector's label, but the vector is only shuffled to the shards of its own and
bordering cells: an edge to any other shard is always searched from its other end (see ``cells``).

Each task handles one index and a bounded batch of queries, or two shards of a cell. It widens the
beam until a recall audit against brute force passes, verifies every candidate in double precision,
and returns a count and one edge per vector, so a dense cluster is never expanded into all pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.columns import evaluate_once
from tillhouse.llm.batches import (
    add_library_to_worker_path,
    map_cogroups,
    lengths_to_offsets,
)
from tillhouse.llm.cells import explode_range, unit_vectors, with_cells
from tillhouse.llm.components import union_sets, with_components
from tillhouse.llm.hnsw import MAX_DEGREE, QUERY_BATCH_SIZE, SmallWorld
from tillhouse.operators.joins import lookup_join

SIMILARITY_THRESHOLD = 0.98
SHARD_SIZE = 20_000

_CELL_KEY_COLUMNS = ["space", "cell"]
_POINT_COLUMNS = [
    *_CELL_KEY_COLUMNS,
    "borders",
    "shards",
    "shard",
    "node",
    "copies",
    "vector",
]
_VERIFY_BATCH_SIZE = 4096
_SEARCH_RESULT_SCHEMA = "node long, parent long, n_links long, audited_recall double"


@dataclass(frozen=True)
class SearchConfig:
    """The beam width starts at ``beam`` and doubles until the audited recall reaches ``recall``."""

    beam: int = 32
    recall: float = 0.99


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shard_size: int = SHARD_SIZE,
    search: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``audited_recall`` of every row.

    Vectors with the same ``label`` and dimension match if their cosine similarity is at least
    ``threshold``; without a label column, all are compared. ``n_links`` counts the other rows that
    match directly, and ``component_id`` is the smallest id in the row's connected component.
    ``audited_recall`` is the lowest recall measured for any search involving the vector.

    A row has no matches if its label is null, or its vector is null, empty or zero or has a
    null or non-finite element. Rows with identical vectors match each other regardless of their
    ids. Other columns are ignored, and empty input produces an empty result.
    """
    input_df = embeddings.select(
        F.col(id_column).alias("id"),
        (F.lit(0) if label is None else F.col(label)).alias("label"),
        F.col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    keyed_df = input_df.select(
        "id",
        "vector",
        _hash128("label", F.size("vector")).alias("space"),
        evaluate_once(F.when(is_valid, _hash128("label", "vector"))).alias("key"),
    )
    grouped_vectors = keyed_df.filter("key IS NOT NULL").groupBy(
        "key", "space", "vector"
    )
    points_df = storage.checkpoint(
        grouped_vectors.agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        ).withColumn("node", F.monotonically_increasing_id())
    )
    index_df = _build_sharded_index(
        with_cells(points_df.drop("first_id"), shard_size, threshold), shard_size
    )
    results_df = _search_cells(index_df, threshold, search)
    if not index_df.filter(F.size("borders") > 0).isEmpty():
        results_df = results_df.union(
            _search_borders(index_df, shard_size, threshold, search)
        )
    results_df = storage.checkpoint(results_df)
    node_stats_df = results_df.groupBy("node").agg(
        F.sum("n_links").alias("n_links"),
        F.min("audited_recall").alias("audited_recall"),
    )
    nodes_df = points_df.select("key", "node", "first_id", "copies").join(
        node_stats_df, "node"
    )
    components_df = with_components(
        nodes_df, results_df.select("node", "parent")
    ).select(
        "key",
        F.expr("n_links + copies - 1").alias("n_links"),
        "component_id",
        "audited_recall",
    )
    ids_df = storage.checkpoint(keyed_df.select("id", "key"))
    return lookup_join(ids_df, storage.checkpoint(components_df), ["key"]).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        "audited_recall",
    )


def _hash128(*columns: Column | str) -> Column:
    """Build a 128-bit hash from two 64-bit hashes with different seeds."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*halves))


def _build_sharded_index(points: DataFrame, shard_size: int) -> DataFrame:
    """Hash-partition each cell into shards and add each point's HNSW position and neighbours."""
    add_library_to_worker_path(points.sparkSession)
    shard_counts_df = points.groupBy(*_CELL_KEY_COLUMNS).agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    sharded_df = lookup_join(
        points, storage.checkpoint(shard_counts_df), _CELL_KEY_COLUMNS
    )
    sharded_df = sharded_df.withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.col("shards"))
    )
    point_ddl = sharded_df.select(*_POINT_COLUMNS).schema.toNullable().toDDL()
    schema = f"{point_ddl}, position long, neighbours array<int>"
    return storage.checkpoint(
        sharded_df.groupBy(*_CELL_KEY_COLUMNS, "shard").applyInArrow(
            _build_shard, schema
        )
    )


def _search_cells(
    index_df: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    """Compare all shard pairs within each cell, replicating each point to its shard's pairs."""
    replicated_df = index_df.drop("borders").withColumn(
        "other", explode_range("shards")
    )
    shard_pairs_df = replicated_df.withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )

    def compare_shard_pair(points: pa.Table) -> pa.Table:
        return _compare_shards(points, threshold, search)

    return shard_pairs_df.groupBy(*_CELL_KEY_COLUMNS, "low", "high").applyInArrow(
        compare_shard_pair, _SEARCH_RESULT_SCHEMA
    )


def _search_borders(
    index_df: DataFrame, shard_size: int, threshold: float, search: SearchConfig
) -> DataFrame:
    """Query each point against every shard of its bordering cells, in shard-sized batches."""
    queries_df = index_df.withColumnRenamed("cell", "home").select(
        "space", "home", "node", "copies", "vector", F.explode("borders").alias("cell")
    )
    batch_counts_df = queries_df.groupBy(*_CELL_KEY_COLUMNS).agg(
        F.ceil(F.count("*") / shard_size).alias("parties")
    )
    target_cells_df = storage.checkpoint(
        batch_counts_df.join(
            index_df.select(*_CELL_KEY_COLUMNS, "shards").distinct(), _CELL_KEY_COLUMNS
        )
    )
    batched_queries_df = (
        lookup_join(
            queries_df.withColumn("draw", F.xxhash64("vector")),
            target_cells_df,
            _CELL_KEY_COLUMNS,
            "inner",
        )
        .withColumn("party", F.pmod("draw", "parties"))
        .withColumn("shard", explode_range("shards"))
    )
    target_index_df = lookup_join(
        index_df, target_cells_df.drop("shards"), _CELL_KEY_COLUMNS, "inner"
    )
    replicated_index_df = target_index_df.withColumn("party", explode_range("parties"))
    compare_batch = partial(_compare_border_points, threshold=threshold, search=search)
    return map_cogroups(
        replicated_index_df,
        batched_queries_df,
        [*_CELL_KEY_COLUMNS, "shard", "party"],
        compare_batch,
        _SEARCH_RESULT_SCHEMA,
    )


def _build_shard(points: pa.Table) -> pa.Table:
    """Build a shard's HNSW index. Each point's ``neighbours`` spans its layers, bottom first."""
    points = points.sort_by("key")
    layers = SmallWorld.build(unit_vectors(points)).layers
    positions = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency_lists = np.concatenate(layers)[np.argsort(positions, kind="stable")]
    offsets = (lengths_to_offsets(np.bincount(positions)) * MAX_DEGREE).astype(np.int32)
    return (
        points.select(_POINT_COLUMNS)
        .append_column("position", pa.array(np.arange(len(points))))
        .append_column(
            "neighbours", pa.ListArray.from_arrays(offsets, adjacency_lists.ravel())
        )
    )


class _Shard:
    """An HNSW index reconstructed from the output of ``_build_shard``."""

    def __init__(self, points: pa.Table):
        self.vectors = unit_vectors(points)
        adjacency_lists = (
            pc.list_flatten(points["neighbours"]).to_numpy().reshape(-1, MAX_DEGREE)
        )
        layer_counts = (
            pc.list_value_length(points["neighbours"]).to_numpy() // MAX_DEGREE
        )
        offsets = lengths_to_offsets(layer_counts)[:-1]
        layers = [
            adjacency_lists[offsets[layer_counts > level] + level]
            for level in range(layer_counts.max())
        ]
        self._graph = SmallWorld(self.vectors, layers)

    def links(self, queries: np.ndarray, threshold: float, beam: int) -> np.ndarray:
        """Return a mask of each query's candidates that meet the threshold in double precision."""
        match_mask = self._graph.candidates(queries, threshold, beam)
        candidates = np.flatnonzero(match_mask.any(axis=0))
        for start in range(0, len(candidates), _VERIFY_BATCH_SIZE):
            batch = candidates[start : start + _VERIFY_BATCH_SIZE]
            match_mask[:, batch] &= queries @ self.vectors[batch].T >= threshold
        return match_mask


class _EdgeAccumulator:
    """Tracks edge counts and connected components for the points in one task."""

    def __init__(self, points: pa.Table):
        self._copies = points["copies"].to_numpy()
        self._nodes = points["node"].to_numpy()
        self._n_links = np.zeros(len(points), np.int64)
        self._roots = np.arange(len(points))

    def add(
        self, sources: np.ndarray, targets: np.ndarray, match_mask: np.ndarray
    ) -> None:
        """Add the edges in a boolean matrix of ``sources`` by ``targets``.

        Unioning one edge per column at a time merges a dense cluster without enumerating its pairs.
        """
        self._n_links[sources] += np.einsum(
            "ro,o->r", match_mask, self._copies[targets]
        )
        self._n_links[targets] += np.einsum(
            "ro,r->o", match_mask, self._copies[sources]
        )
        while (
            unmerged := match_mask
            & (self._roots[sources, None] != self._roots[targets])
        ).any():
            has_edge = unmerged.any(axis=0)
            union_sets(
                self._roots,
                sources[unmerged.argmax(axis=0)[has_edge]],
                targets[has_edge],
            )

    def findings(self, recall: float) -> pa.Table:
        """Return each point's edge count and an edge to the smallest node in its component."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        return pa.table(
            {
                "node": self._nodes,
                "parent": min_nodes[self._roots],
                "n_links": self._n_links,
                "audited_recall": np.full(len(min_nodes), recall),
            }
        )


def _compare_shards(
    points: pa.Table, threshold: float, search: SearchConfig
) -> pa.Table:
    """Find matches between two shards, or within a single shard.

    A match counts if it is found in either direction. Matches are stored as one bit per pair and
    unpacked in batches, so a shard of near-duplicates uses no more memory than any other.
    """
    points = points.sort_by([("shard", "ascending"), ("position", "ascending")])
    _, offsets, sizes = np.unique(
        points["shard"].to_numpy(), return_index=True, return_counts=True
    )
    if len(sizes) == 1 and points["low"][0] != points["high"][0]:
        # The other shard is empty, and a separate task finds the matches within this one.
        return pa.table({})
    shards = [
        _Shard(points.slice(offset, size)) for offset, size in zip(offsets, sizes)
    ]
    run_query = partial(_query_shard, threshold=threshold, search=search)
    packed_matches, recalls = zip(*map(run_query, shards, reversed(shards)))

    accumulator = _EdgeAccumulator(points)
    for start in range(0, sizes[0], QUERY_BATCH_SIZE):
        rows = np.arange(start, min(start + QUERY_BATCH_SIZE, sizes[0]))
        outgoing = np.unpackbits(packed_matches[0][rows], axis=1, count=sizes[-1])
        incoming = np.unpackbits(
            packed_matches[-1][:, start // 8 :], axis=1, count=len(rows)
        )
        match_mask = (outgoing | incoming.T).view(bool)
        matched_positions = np.flatnonzero(match_mask.any(axis=0))
        targets = matched_positions + offsets[-1]
        # Within a single shard each pair appears twice, so count it from the lower index only.
        accumulator.add(
            rows, targets, match_mask[:, matched_positions] & (rows[:, None] < targets)
        )
    return accumulator.findings(min(recalls))


def _compare_border_points(
    hosts: pa.Table, guests: pa.Table, threshold: float, search: SearchConfig
) -> pa.Table:
    """Match an indexed shard (``hosts``) against query points from other cells (``guests``).

    If two points each border the other's cell, their match is counted in the lower-numbered cell.
    """
    hosts = hosts.sort_by("position")
    guests = guests.sort_by([("home", "ascending"), ("draw", "ascending")])
    shard = _Shard(hosts)
    queries = unit_vectors(guests)
    source_cells = guests["home"].to_numpy()
    beam, recall = _tune_beam_width(queries, shard, threshold, search)
    positions_by_border_cell = _group_by_lower_border_cell(hosts)

    node_tables = [table.select(["node", "copies"]) for table in (hosts, guests)]
    accumulator = _EdgeAccumulator(
        pa.concat_tables(node_tables, promote_options="default")
    )
    for start in range(0, len(guests), QUERY_BATCH_SIZE):
        rows = np.arange(start, min(start + QUERY_BATCH_SIZE, len(guests)))
        match_mask = shard.links(queries[rows], threshold, beam)
        for cell in positions_by_border_cell.keys() & source_cells[rows].tolist():
            match_mask[
                np.ix_(source_cells[rows] == cell, positions_by_border_cell[cell])
            ] = False
        matched_positions = np.flatnonzero(match_mask.any(axis=0))
        accumulator.add(
            len(hosts) + rows, matched_positions, match_mask[:, matched_positions]
        )
    return accumulator.findings(recall)


def _group_by_lower_border_cell(shard: pa.Table) -> dict[int, np.ndarray]:
    """Map each cell numbered below the shard's own to the positions of the points bordering it."""
    border_cells = pc.list_flatten(shard["borders"]).to_numpy()
    positions = np.repeat(
        np.arange(len(shard)), pc.list_value_length(shard["borders"]).to_numpy()
    )
    unique_cells, counts = np.unique(border_cells, return_counts=True)
    position_groups = np.split(
        positions[np.argsort(border_cells)], np.cumsum(counts)[:-1]
    )
    shard_cell = shard["cell"][0].as_py()
    return {
        cell: group
        for cell, group in zip(unique_cells.tolist(), position_groups)
        if cell < shard_cell
    }


def _query_shard(
    asking: _Shard, asked: _Shard, threshold: float, search: SearchConfig
) -> tuple[np.ndarray, float]:
    """Query ``asked`` with each ``asking`` vector; return bit-packed matches and audited recall."""
    beam, recall = _tune_beam_width(asking.vectors, asked, threshold, search)
    packed_matches = np.empty(
        (len(asking.vectors), -(-len(asked.vectors) // 8)), np.uint8
    )
    for start in range(0, len(packed_matches), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        packed_matches[batch] = np.packbits(
            asked.links(asking.vectors[batch], threshold, beam), axis=1
        )
    return packed_matches, recall


def _tune_beam_width(
    queries: np.ndarray, shard: _Shard, threshold: float, search: SearchConfig
) -> tuple[int, float]:
    """Return the first beam width that passes the recall audit, and its measured recall.

    The audit checks a sample of the queries against brute force. Since few of them may have a
    match, it adds probes just within the threshold of a vector in the shard. Recall is averaged
    over queries, so that one dense cluster cannot mask many missed isolated pairs.
    """
    probes = _generate_probes(shard.vectors, threshold)
    sample = np.vstack([_sample_evenly(queries), probes])
    expected_counts = (sample @ shard.vectors.T >= threshold).sum(axis=1)
    beam = search.beam
    while True:
        match_counts = shard.links(sample, threshold, beam).sum(axis=1)
        query_recalls = np.minimum(
            match_counts[expected_counts > 0] / expected_counts[expected_counts > 0], 1
        )
        recall = float(query_recalls.mean()) if len(query_recalls) else 1.0
        if recall >= search.recall or beam >= len(shard.vectors):
            return beam, recall
        beam *= 2


def _sample_evenly(vectors: np.ndarray) -> np.ndarray:
    return vectors[:: -(-2 * len(vectors) // QUERY_BATCH_SIZE)]


def _generate_probes(vectors: np.ndarray, threshold: float) -> np.ndarray:
    targets = _sample_evenly(vectors)
    orthogonal = np.random.default_rng(0).normal(size=targets.shape)
    orthogonal -= targets * (orthogonal * targets).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    angle = 0.95 * np.arccos(threshold)
    return np.cos(angle) * targets + np.sin(angle) * orthogonal
