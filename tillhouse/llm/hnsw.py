"""A hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin 2018).

Queries and insertions are batched, so that each step is a few NumPy operations. Vectors are
unit-normalised and randomly ordered, so each layer can simply be a prefix of the layer below.
"""

import numpy as np

from tillhouse.llm.batches import ragged_indices
from tillhouse.llm.components import union_sets

# A new node gets LINKS_PER_NODE edges and accepts reverse edges up to MAX_DEGREE neighbours.
LINKS_PER_NODE = 16
MAX_DEGREE = 2 * LINKS_PER_NODE
BUILD_BEAM_WIDTH = 64
# Maximum queries to pass to ``candidates`` at once, since it allocates a query-by-node mask.
QUERY_BATCH_SIZE = 512

_ROUNDING_TOLERANCE = 1e-4
_SCORE_SCALE = 1 << 24
_NO_SCORE = -2.0


class SmallWorld:
    """An HNSW graph. ``layers[0]`` lists every node's neighbours, padded with the node's own id."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers
        self._regions: dict[float, np.ndarray] = {}

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        """Build the graph top-down, initialising each layer with the edges of the one above."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > MAX_DEGREE:
            layer_sizes.append(-(-layer_sizes[-1] // LINKS_PER_NODE))
        graph, n_inserted = cls(vectors, []), 1
        for size in reversed(layer_sizes):
            layer = np.repeat(
                np.arange(size, dtype=np.int32)[:, None], MAX_DEGREE, axis=1
            )
            if graph.layers:
                layer[:n_inserted] = graph.layers[0]
            graph.layers.insert(0, layer)
            while n_inserted < size:
                stop = min(
                    size,
                    n_inserted
                    + min(max(n_inserted // 2, LINKS_PER_NODE), QUERY_BATCH_SIZE // 2),
                )
                graph._insert(np.arange(n_inserted, stop))
                n_inserted = stop
        return graph

    def candidates(
        self, queries: np.ndarray, threshold: float, beam: int
    ) -> np.ndarray:
        """Return a per-query mask of the nodes whose cosine similarity may reach ``threshold``.

        A beam search finds the nearest nodes. A dense cluster can be larger than any beam, so each
        hit is expanded to all nodes connected to it by high-similarity edges. If the beam is as
        wide as the graph, every node is a candidate.
        """
        if beam >= len(self.vectors):
            return np.ones((len(queries), len(self.vectors)), bool)
        # Two nodes that match the same query are within twice the threshold angle of each other.
        region_threshold = (
            np.cos(min(np.pi, 2 * np.arccos(threshold))) - _ROUNDING_TOLERANCE
        )
        regions = self._dense_regions(region_threshold)
        nearest, scores = self._nearest(queries.astype(np.float32), beam)
        rows, ranks = np.nonzero(scores >= region_threshold)
        is_hit = np.zeros((len(queries), len(self.vectors)), bool)
        is_hit[rows, regions[nearest[rows, ranks]]] = True
        return np.take(is_hit, regions, axis=1)

    def _nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._search(layer, queries, entry_points, 1)[0][:, 0]
        return self._search(self.layers[0], queries, entry_points, beam)

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search one layer, expanding each query's best open node until none remain.

        The score, node id and open flag are packed into one integer, so that a plain sort orders a
        beam best first. Empty slots have a score below -1.
        """
        active = np.arange(len(queries))
        beams = _pack_entries(
            np.full((len(queries), beam), _NO_SCORE), entry_points[:, None], False
        )
        beams[:, :1] = _pack_entries(
            self._products(queries, entry_points[:, None]), entry_points[:, None], True
        )
        final_beams = np.empty_like(beams)
        unvisited = np.ones(len(queries) * len(layer), bool)
        unvisited[active * len(layer) + entry_points] = False
        while len(active):
            rows = np.arange(len(active))
            best_slots = (beams & 1).argmax(axis=1)
            best_entries = beams[rows, best_slots]
            if not (is_open := best_entries & 1 == 1).all():
                final_beams[active[~is_open]] = beams[~is_open]
                active = active[is_open]
                beams = beams[is_open]
                queries = queries[is_open]
                continue
            beams[rows, best_slots] -= 1
            neighbours = layer[_nodes(best_entries)]
            flat_indices = neighbours + active[:, None] * len(layer)
            is_new, unvisited[flat_indices] = unvisited[flat_indices], False
            scores = np.where(is_new, self._products(queries, neighbours), _NO_SCORE)
            _update_beams(beams, _pack_entries(scores, neighbours, is_new))
        return _nodes(final_beams), (final_beams >> 32) / -_SCORE_SCALE

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Insert a batch into the bottom layer, also considering neighbours within the batch."""
        layer = self.layers[0]
        vectors = self.vectors[new_nodes]
        nearest, scores = self._nearest(vectors, BUILD_BEAM_WIDTH)
        nearest = np.where(scores > _NO_SCORE, nearest, new_nodes[:, None])
        batch_neighbours = new_nodes[
            np.argsort(-(vectors @ vectors.T), axis=1)[:, : LINKS_PER_NODE + 1]
        ]
        layer[new_nodes, :LINKS_PER_NODE] = self._choose(
            new_nodes, np.hstack([nearest, batch_neighbours]), LINKS_PER_NODE
        )

        sources = np.repeat(new_nodes, LINKS_PER_NODE)
        targets = layer[new_nodes, :LINKS_PER_NODE].ravel()
        needs_reverse_edge = (sources != targets) & (
            layer[targets] != sources[:, None]
        ).all(axis=1)
        sources = sources[needs_reverse_edge]
        targets = targets[needs_reverse_edge]
        similarities = self._products(self.vectors[sources], targets[:, None])[:, 0]
        order = np.lexsort((-similarities, targets))
        unique_targets, counts = np.unique(targets, return_counts=True)
        row = np.repeat(np.arange(len(unique_targets)), counts)
        rank = ragged_indices(0 * counts, counts)
        incoming = np.repeat(unique_targets[:, None], LINKS_PER_NODE, axis=1)
        incoming[row[rank < LINKS_PER_NODE], rank[rank < LINKS_PER_NODE]] = sources[
            order
        ][rank < LINKS_PER_NODE]

        merged = np.hstack([layer[unique_targets], incoming])
        is_padding = merged == unique_targets[:, None]
        compacted = np.take_along_axis(
            merged, np.argsort(is_padding, axis=1, kind="stable"), axis=1
        )
        layer[unique_targets] = compacted[:, :MAX_DEGREE]
        # Prune to below MAX_DEGREE, so that a node is not pruned again for each new edge.
        overflows = compacted[:, MAX_DEGREE] != unique_targets
        pruned_degree = MAX_DEGREE * 3 // 4
        nodes_to_prune = unique_targets[overflows]
        layer[nodes_to_prune] = nodes_to_prune[:, None]
        layer[nodes_to_prune, :pruned_degree] = self._choose(
            nodes_to_prune, compacted[overflows], pruned_degree
        )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
    ) -> np.ndarray:
        """Prefer candidates closer to the node than to any selected one, to bridge clusters."""
        scores = self._products(self.vectors[nodes], candidates)
        scores[candidates == nodes[:, None]] = -np.inf
        order = np.argsort(-scores, axis=1)
        candidates, scores = (
            np.take_along_axis(array, order, 1) for array in (candidates, scores)
        )
        candidate_vectors = self.vectors[candidates]
        dominates = np.triu(
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :],
            1,
        )
        is_dominated = np.zeros(candidates.shape, bool)
        for rank in range(candidates.shape[1]):
            is_dominated |= dominates[:, rank] & ~is_dominated[:, rank, None]
        selection_order = np.argsort(
            is_dominated + 2 * np.isinf(scores), axis=1, kind="stable"
        )
        return np.take_along_axis(candidates, selection_order[:, :n_neighbours], axis=1)

    def _products(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.einsum("qnd,qd->qn", np.take(self.vectors, nodes, axis=0), queries)

    def _dense_regions(self, min_similarity: float) -> np.ndarray:
        """Map each node to the smallest id reachable over edges of at least ``min_similarity``."""
        if min_similarity not in self._regions:
            regions = self._regions[min_similarity] = np.arange(len(self.vectors))
            for neighbours in self.layers[0].T:
                is_similar = (
                    self._products(self.vectors, neighbours[:, None])[:, 0]
                    >= min_similarity
                )
                union_sets(regions, np.flatnonzero(is_similar), neighbours[is_similar])
        return self._regions[min_similarity]


def _update_beams(beams: np.ndarray, candidates: np.ndarray) -> None:
    """Replace each beam's worst entries with better candidates, skipping beams that have none."""
    rows = np.flatnonzero((candidates < beams[:, -1:]).any(axis=1))
    merged = np.hstack([beams[rows], np.minimum(candidates[rows], beams[rows, -1:])])
    # Clamping rejected candidates to one value leaves rows nearly sorted, speeding up stable sort.
    merged.sort(axis=1, kind="stable")
    beams[rows] = merged[:, : beams.shape[1]]


def _pack_entries(
    scores: np.ndarray, nodes: np.ndarray, is_open: np.ndarray | bool
) -> np.ndarray:
    return (scores * -_SCORE_SCALE).astype(np.int64) << 32 | (nodes << 1 | is_open)


def _nodes(packed: np.ndarray) -> np.ndarray:
    return packed.astype(np.int32) >> 1
