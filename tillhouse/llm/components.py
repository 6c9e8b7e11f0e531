"""Distributed connected components, used to cluster duplicate pairs into groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.llm.batches import map_batches
from tillhouse.operators.joins import lookup_join

EDGE_SCHEMA = "node long, parent long"

# Each task merges this many edges at a time to bound its memory usage.
_EDGES_PER_BLOCK = 1_000_000


def with_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` to a materialised table of ``node`` and ``first_id``.

    The root is the smallest node reachable through ``edges_df``, and ``component_id`` is the
    minimum ``first_id`` in the component. An isolated node forms its own component.
    """
    roots_df = find_component_roots(edges_df)
    joined_df = nodes_df.join(roots_df, "node", "left")
    members_df = storage.checkpoint(
        joined_df.withColumn("root", F.coalesce("root", "node"))
    )
    component_stats_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("least"), F.count("*").alias("n")
    )
    multi_node_df = storage.checkpoint(component_stats_df.filter("n > 1").drop("n"))
    labelled_df = lookup_join(members_df, multi_node_df, ["root"])
    return labelled_df.withColumn("component_id", F.coalesce("least", "first_id")).drop(
        "least"
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has ``EDGE_SCHEMA``; edges are undirected and may be duplicated. Two steps
    alternate until the graph is a forest of stars (Kiveris et al. 2014), which takes a logarithmic
    number of iterations in practice: each edge is redirected to its parent's smallest parent, and
    the parents of each node are merged. A node's children never need to be co-located, and its
    parents are merged before the shuffle, so large components do not cause task skew. Every
    iteration is checkpointed.
    """
    endpoint_cols = ("node", "parent")
    oriented_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges_df = storage.checkpoint(oriented_df.filter("node != parent").distinct())
    while True:
        unconverged_df = storage.checkpoint(_find_unconverged_nodes(edges_df))
        if unconverged_df.isEmpty():
            return edges_df.withColumnRenamed("parent", "root").distinct()
        reparented_df = lookup_join(
            edges_df, unconverged_df.withColumnRenamed("node", "parent"), ["parent"]
        )
        reparented_df = reparented_df.select(
            "node", F.coalesce("lowest", "parent").alias("parent")
        )
        partitioned_df = map_batches(
            reparented_df, _merge_edge_batches, EDGE_SCHEMA
        ).repartition("node")
        edges_df = storage.checkpoint(
            map_batches(partitioned_df, _merge_edge_batches, EDGE_SCHEMA)
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets containing ``left[i]`` and ``right[i]``.

    ``roots`` maps each element to the smallest member of its set and is updated in place.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the root assigned by ``union_sets``."""
    parents = nodes[roots]
    has_parent = nodes != parents
    return pa.record_batch({"node": nodes[has_parent], "parent": parents[has_parent]})


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and a child."""
    parent_nodes_df = edges_df.select(
        F.col("parent").alias("node"), F.lit(None).alias("parent")
    )
    has_child = F.bool_or(F.col("parent").isNull())
    return (
        edges_df.union(parent_nodes_df)
        .groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            (has_child | (F.min("parent") < F.max("parent"))).alias("is_open"),
        )
        .filter("is_open AND lowest IS NOT NULL")
        .drop("is_open")
    )


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(
            np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()], axis=1)
        )
        if sum(map(len, edge_buffer)) >= _EDGES_PER_BLOCK:
            yield _contract_to_stars(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _contract_to_stars(np.concatenate(edge_buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, node_indices[0::2], node_indices[1::2])
    return build_star_edges(nodes, roots)
