import re
import string
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    reference_connected_components,
    create_text_df,
)
from tillhouse.llm import inputs, queries, simhash
from tillhouse.sources.tables import create_literal_df

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def slow_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_duplicate_groups(fingerprints, radius=2):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_guarantee_collision_within_hamming_radius(radius):
    masks = simhash.covering_masks(radius)
    refined_masks = [
        mask
        for parent_mask in masks
        for mask in simhash.covering_masks(radius, parent_mask)
    ]
    for bits in combinations(range(64), radius):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(not mask & diff_mask for mask in masks)
        assert any(not mask & diff_mask for mask in refined_masks)


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [None, "", " \t\n", "One", "ONE two", "É é\xa0x\x0by\x1cz 😀"]
    texts += ["a b c d", "a b " * 40_000]
    actual = (
        documents(spark, texts).select(simhash.fingerprint(F.col("text"))).collect()
    )
    assert [value % 2**64 for (value,) in actual] == list(map(slow_fingerprint, texts))


def test_query_matches_brute_force_pairwise_comparison(spark, small_data):
    docs = inputs.table(spark, small_data, "documents").collect()
    fingerprints = {row.doc_id: slow_fingerprint(row.text) for row in docs}
    groups = reference_duplicate_groups(fingerprints)
    assert len(set(groups.values())) < len(docs)
    expected = {
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert (
        set(collect_by_id(queries.near_duplicate_documents(spark, small_data)).values())
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng, fingerprints = Random(2), {}
    for doc_id in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(63), rng.choice((0, 3, 3, 3, 4)))
        )
        fingerprints[doc_id] = -0x1234_5678_9ABC ^ flip_mask
    fingerprints_df = create_literal_df(
        spark, fingerprints.items(), "id long, fingerprint long"
    )
    rows_by_id = collect_by_id(
        simhash.group_fingerprints(fingerprints_df, bucket_size=16), "id"
    )
    expected = reference_duplicate_groups(fingerprints)
    assert 20 < len(set(expected.values())) < 390
    assert {doc_id: row.component_id for doc_id, row in rows_by_id.items()} == expected


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (5, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(2)),
        (8, None),
        (9, " "),
    ]
    rows += [
        (None, generate_text(1)),
        (None, generate_text(3)),
        (None, generate_text(3)),
        (None, generate_text(4)),
    ]
    conflicting_columns = ("fingerprint", "component_id", "key", "row", "root", "id")
    docs_df = create_text_df(spark, rows).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )
    actual = simhash.drop_near_duplicates(docs_df).collect()
    expected = [
        (3, generate_text(1)),
        (3, generate_text(2)),
        (8, None),
        (None, generate_text(3)),
        (None, generate_text(4)),
    ]
    assert len(actual) == 5 and set(actual) == {
        (*row, *["mine"] * 6) for row in expected
    }


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
