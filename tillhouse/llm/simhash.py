"""Near-duplicate text detection with SimHash fingerprints and covering locality-sensitive hashing.

Texts are read once for fingerprinting; later stages shuffle only a few numbers per distinct
fingerprint. Bit masks chosen as in Pagh (2016) put any two fingerprints within the Hamming radius
into a common bucket, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse import storage
from tillhouse.llm.batches import map_batches, apply_text_udf
from tillhouse.llm.components import (
    EDGE_SCHEMA,
    build_star_edges,
    union_sets,
    with_components,
)
from tillhouse.llm.rows import filter_by_keys
from tillhouse.operators.joins import lookup_join

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
# Buckets with more distinct fingerprints than this are split by further masks; no edges are lost.
BUCKET_SIZE = 512

_BITS = 64
_HASHES_PER_BATCH = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a signed long.

    Words are split on ASCII whitespace, and A-Z is lower-cased. Each shingle of
    ``shingle_words`` words, or all words of a shorter text, is joined by spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes. Null and blank texts give 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words), pa.int64(), text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``root`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest
    id in the connected component, and ``root`` its smallest fingerprint. Null and blank texts
    form a group like any other. Rows with a duplicate or null id are each grouped by their own
    text; a group with only null ids has a null ``component_id``. Other columns are ignored,
    and empty input produces empty output.
    """
    fingerprints = docs.select(
        F.col(id_column).alias("id"),
        fingerprint(F.col(text), shingle_words).alias("fingerprint"),
    )
    groups = group_fingerprints(storage.checkpoint(fingerprints), radius)
    return groups.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest text.
    """
    groups = storage.checkpoint(
        find_near_duplicate_groups(docs, radius, shingle_words, id_column, text)
    )
    doc_id = F.col(id_column)
    is_canonical = doc_id.eqNullSafe(F.col("component_id"))
    id_flags = storage.checkpoint(
        groups.groupBy(doc_id.alias("key")).agg(
            F.bool_or(is_canonical).alias("is_first"),
            (F.count("*") > 1).alias("repeats"),
        )
    )
    canonical_docs = filter_by_keys(
        docs, doc_id, id_flags.filter("is_first AND NOT repeats").select("key")
    )
    duplicate_ids = id_flags.filter("is_first AND repeats").select("key")
    if duplicate_ids.isEmpty():
        return canonical_docs
    # A duplicate id does not identify a single row, so use the text to break the tie.
    doc_fingerprint = fingerprint(F.col(text), shingle_words).alias("fingerprint")
    candidates = filter_by_keys(docs, doc_id, duplicate_ids).select(
        F.struct(doc_id, doc_fingerprint).alias("key"), F.struct("*").alias("row")
    )
    canonical_keys = groups.filter(is_canonical).select(
        F.struct(doc_id, "fingerprint").alias("key"), "root"
    )
    min_text_row = F.min_by("row", F.coalesce(F.col("row")[text], F.lit(""))).alias(
        "row"
    )
    resolved_docs = (
        candidates.join(canonical_keys.distinct(), "key")
        .groupBy("root")
        .agg(min_text_row)
    )
    return canonical_docs.union(resolved_docs.select("row.*"))


def group_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``root`` and ``component_id`` to a materialised table of ``id`` and ``fingerprint``."""
    nodes = storage.checkpoint(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    edges = _build_similarity_edges(
        nodes.select("node"), radius, max(bucket_size, 2**radius)
    )
    is_singleton = F.expr("copies = 1 AND root = node AND component_id <=> first_id")
    components = with_components(nodes, edges).filter(~is_singleton)
    lookup = components.select(
        F.col("node").alias("fingerprint"), "root", "component_id"
    )
    return lookup_join(
        fingerprints, storage.checkpoint(lookup), ["fingerprint"]
    ).select(
        "id",
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("root"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Extend ``base_mask`` into masks such that any ``radius`` free bits are excluded by some mask.

    Each free bit gets a non-zero vector over GF(2) of length ``radius + 1``, and each such vector
    defines the mask of the bits that are not orthogonal to it. Any ``radius`` vectors share an
    orthogonal vector, whose mask therefore excludes all their bits. Masks are signed, like longs.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    extensions = (
        sum(
            1 << bit
            for bit, bit_vector in vector_by_bit.items()
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return [
        base_mask | int.from_bytes(bits.to_bytes(8, "big"), "big", signed=True)
        for bits in extensions
    ]


def _build_similarity_edges(
    nodes: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Build edges that connect all distinct fingerprints within Hamming distance ``radius``.

    Members of an oversized bucket agree on its masked bits, so the covering family of the remaining
    bits splits it while keeping each close pair together in some sub-bucket. The number of free
    bits roughly halves at each level, and a bucket with f free bits has at most 2^f members.
    """
    bucket_keys = ["mask", "masked"]
    pending, masks, edge_dfs = nodes.withColumn("mask", F.lit(0).cast("long")), [0], []
    while masks:
        child_masks = F.map_from_arrays(
            _long_array_literal(masks),
            F.array(
                *(_long_array_literal(covering_masks(radius, mask)) for mask in masks)
            ),
        )
        entries = pending.select(
            "node", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        entries = entries.withColumn("masked", F.expr("node & mask"))
        bucket_counts = storage.checkpoint(
            entries.groupBy(*bucket_keys).count().filter("count > 1")
        )
        candidates = storage.checkpoint(
            lookup_join(entries, bucket_counts, bucket_keys, "inner")
        )
        within_limit = F.col("count") <= bucket_size
        buckets = (
            candidates.filter(within_limit)
            .groupBy(*bucket_keys)
            .agg(F.collect_list("node").alias("members"))
        )
        edge_dfs.append(
            map_batches(buckets, partial(_link_bucket_members, radius), EDGE_SCHEMA)
        )
        pending = candidates.filter(~within_limit)
        masks = (
            bucket_counts.filter(~within_limit).agg(F.collect_set("mask")).first()[0]
        )
    return reduce(DataFrame.union, edge_dfs)


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")


def _link_bucket_members(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's members and yield a spanning forest instead of all matching pairs."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_ids = np.append(pc.list_parent_indices(batch["members"]).to_numpy(), -1)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left, offset = np.arange(len(members)), 1
        while len(left := left[bucket_ids[left] == bucket_ids[left + offset]]):
            differing_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(differing_bits) <= radius]
            union_sets(roots, node_indices[matches], node_indices[matches + offset])
            offset += 1
        yield build_star_edges(nodes, roots)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), _BITS), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        # On bytes, lower() and split() handle only ASCII letters and ASCII whitespace.
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            hash_bytes = hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            bit_counts += (
                np.unpackbits(hash_bytes, bitorder="little")
                .reshape(-1, _BITS)
                .sum(0, np.uint16)
            )
        bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))
