import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_text,
    create_text_df,
)
from tests.llm.test_tokens import load_reference_encoder
from tillhouse.llm import cutting_stock, inputs, packing, queries
from tillhouse.llm.tokenization import Tokenizer


def count_sequences(demand, capacity, **options):
    patterns = cutting_stock.solve(demand, capacity, **options)
    packed_counts = Counter()
    for pattern, repeats in patterns:
        assert (
            repeats > 0
            and sum(length * count for length, count in pattern.items()) <= capacity
        )
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(demand)
    return sum(repeats for _, repeats in patterns)


def get_sequence_lengths(chunks, capacity):
    """Return the token count per sequence, asserting contiguous sequence IDs and offsets."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert count_sequences(demand, 100, pricing_passes=0) == 11_000
    assert count_sequences(demand, 100) == 9000


@pytest.mark.parametrize("seed", range(4))
def test_large_random_demand_is_packed_near_lower_bound(seed):
    rng = Random(seed)
    demand = {
        length: rng.randint(1, 10**11) for length in rng.sample(range(40, 130), 50)
    }
    lower_bound = sum(length * count for length, count in demand.items()) / 256
    assert count_sequences(demand, 256) <= 1.01 * lower_bound


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        cutting_stock.solve({9: 1}, 8)


def test_packing_layout_assigns_each_token_once_with_low_padding(spark, small_data):
    encode = load_reference_encoder(inputs.PACKING_TOKENIZER)
    chunks = queries.packing_layout(spark, small_data).collect()
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc in inputs.table(spark, small_data, "documents").collect():
        token_ids = np.array([*encode(doc.text), 1], "<u4")
        position = 0
        for chunk in chunks_by_doc.pop(doc.doc_id):
            assert (chunk.start, chunk.doc_tokens) == (position, len(token_ids))
            position += chunk.length
            assert chunk.ids_crc32 == zlib.crc32(
                token_ids[chunk.start : position].tobytes()
            )
        assert position == len(token_ids)
    lengths = get_sequence_lengths(chunks, 2048)
    assert not chunks_by_doc and len(lengths) <= 1.03 * math.ceil(
        sum(lengths.values()) / 2048
    )


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    encode = load_reference_encoder(inputs.PACKING_TOKENIZER)
    tokenizer = Tokenizer(inputs.PACKING_TOKENIZER)
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 23),
        (None, "b " * 24),
        (4, generate_text(1, 3000)),
    ]
    rows += [(5, "c " * 15)] * 40 + [(6, "d " * 18)] * 3
    docs_df = create_text_df(spark, rows).withColumns(
        {"length": F.lit("x"), "start": F.lit("y")}
    )
    chunks_df = packing.chunk_documents(docs_df, tokenizer, capacity=24)
    assert get_executed_plan(chunks_df).count("EvalPython") == 1
    extra_columns = {"rank": F.lit("kept"), "offset": F.lit("replaced")}
    layout_df = packing.assign_chunks_to_sequences(
        chunks_df.withColumns(extra_columns), capacity=24
    )
    chunks = layout_df.collect()
    lengths = get_sequence_lengths(chunks, 24)
    sequences = {}
    for row in packing.assemble_sequences(layout_df, capacity=24, pad_id=7).collect():
        sequences[row.sequence_id] = token_ids = np.frombuffer(
            row.token_ids, "<u4"
        ).tolist()
        padding = 0 if row.n_tokens.bit_count() == 1 else 24 - row.n_tokens
        assert (
            row.n_tokens == lengths[row.sequence_id]
            and token_ids[row.n_tokens :] == [7] * padding
        )
    unpacked_tokens = Counter(
        (chunk.doc_id, chunk.start + i, sequences[chunk.sequence_id][chunk.offset + i])
        for chunk in chunks
        for i in range(chunk.length)
    )
    assert unpacked_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*encode(text), 1])
    )
    assert {chunk.rank for chunk in chunks} == {"kept"}


def test_layout_is_independent_of_partition_count(spark):
    layouts = []
    for num_partitions in (1, 5):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        length_expr = "if(id % 3 = 0, 9, id % 20 + 1) AS length"
        chunks_df = session.range(0, 3000, 1, num_partitions).selectExpr(
            "id AS doc_id", "0 AS start", length_expr
        )
        layouts.append(
            sorted(packing.assign_chunks_to_sequences(chunks_df, capacity=32).collect())
        )
    assert layouts[0] == layouts[1] and len(layouts[0]) == 3000
    get_sequence_lengths(layouts[0], 32)


def test_empty_input_returns_no_sequences(spark):
    chunks_df = packing.chunk_documents(
        documents(spark, []), Tokenizer(inputs.PACKING_TOKENIZER)
    )
    assert (
        packing.assemble_sequences(
            packing.assign_chunks_to_sequences(chunks_df)
        ).collect()
        == []
    )
