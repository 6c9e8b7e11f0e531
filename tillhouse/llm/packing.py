"""Pack tokenized documents into training sequences with little padding.

``chunk_documents`` tokenizes texts and splits only those longer than one sequence.
``assign_chunks_to_sequences`` computes packing patterns from the chunk length histogram, then
assigns chunks to slots by their rank within each length. ``assemble_sequences`` concatenates the
chunks of each sequence.
"""

import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import cutting_stock
from tillhouse.llm.batches import (
    from_bytes,
    lengths_to_offsets,
    ragged_indices,
    apply_text_udf,
)
from tillhouse.llm.tokenization import Tokenizer
from tillhouse.operators.partitioning import shuffle_task_count
from tillhouse.sinks.tables import stage_table
from tillhouse.sources.tables import create_literal_df

SEQUENCE_TOKENS = 2048
END_ID = 1
# Token ids are stored contiguously in a binary column, ready for ``numpy.frombuffer``.
TOKEN_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
# Target number of salted ranking groups per shuffle partition. Rounding up adds at most one group
# per distinct chunk length.
_GROUPS_PER_PARTITION = 8
_CHUNK_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def chunk_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into full-length chunks and a remainder.

    Each output row has the document id, the chunk's ``start`` offset, ``length`` and ``token_ids``,
    and the document's token count, ``doc_tokens``. Null or empty text yields only ``end_id``.
    Duplicate rows and rows with a null id are processed normally. Other columns are dropped.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    chunk_fn = partial(_tokenize_and_chunk, broadcast_tokenizer, capacity, end_id)
    chunks = apply_text_udf(
        chunk_fn, pa.list_(_CHUNK_TYPE), F.col(text_column), slice_bytes=_SLICE_BYTES
    )
    # The array is never empty; inline_outer only stops Spark from tokenizing twice to check that.
    return docs.select(id_column, F.inline_outer(chunks))


def assign_chunks_to_sequences(
    chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id"
) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and its ``offset`` in that sequence.

    ``chunks_df`` must have the id column, ``start`` and a ``length`` from 1 to ``capacity``; other
    columns are passed through. Sequences are numbered from 0 and filled contiguously from offset 0.
    Duplicate chunks get separate slots, and empty input yields an empty DataFrame.

    The chunks are staged once and shuffled once. Collected and broadcast data is bounded by the
    capacity and the number of shuffle partitions. To avoid skew, frequent lengths are ranked in
    salted groups, and cumulative group sizes give each group's starting rank.
    """
    spark = chunks_df.sparkSession
    staged_df = stage_table(chunks_df).select(
        F.struct("*").alias("piece"),
        F.col("length").cast("long"),
        F.xxhash64(id_column, "start").alias("draw"),
    )
    length_counts = dict(staged_df.groupBy("length").count().collect())
    if None in length_counts:
        raise ValueError("a piece has no length")
    slots = _build_packing_slots(cutting_stock.solve(length_counts, capacity))

    group_size = sum(length_counts.values()) / (
        _GROUPS_PER_PARTITION * shuffle_task_count(staged_df)
    )
    salt_counts = [
        (length, math.ceil(count / group_size))
        for length, count in length_counts.items()
    ]
    salted_df = staged_df.join(
        F.broadcast(create_literal_df(spark, salt_counts, "length long, salts long")),
        "length",
    ).withColumn("salt", _hash_range_index(F.col("draw"), F.col("salts")))
    group_ranks, next_rank = [], Counter()
    for length, salt, count in sorted(
        salted_df.groupBy("length", "salt").count().collect()
    ):
        group_ranks.append((length, salt, next_rank[length]))
        next_rank[length] += count
    group_ranks_df = create_literal_df(
        spark, group_ranks, "length long, salt long, group_rank long"
    )
    group_window = Window.partitionBy("length", "salt").orderBy("draw")
    ranked_df = salted_df.join(
        F.broadcast(group_ranks_df), ["length", "salt"]
    ).withColumn("rank", F.col("group_rank") + F.row_number().over(group_window) - 1)

    slot_schema = (
        "slot_length long, first_rank long, end_rank long, per_sequence long,"
        " first_sequence long, first_offset long"
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    assigned_chunk = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked_df.join(
            F.broadcast(create_literal_df(spark, slots, slot_schema)), join_condition
        )
        .select(assigned_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    assigned_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned chunks into one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``token_ids``.
    Sequences are padded to ``capacity`` unless their length is a power of two, which a trainer can
    batch as is. ``piece_offsets`` marks the chunk boundaries where attention should reset.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    pad_hex = np.array(pad_id, TOKEN_TYPE).tobytes().hex()
    padding = F.unhex(F.repeat(F.lit(pad_hex), pad_length.cast("int")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.concat(token_ids, padding).alias("token_ids"),
    )


def _hash_range_index(hash_value: Column, num_ranges: Column) -> Column:
    """Map a hash to one of ``num_ranges`` equal-width buckets.

    The mapping preserves hash order, so ranks do not depend on the number of buckets.
    """
    return F.shiftright(
        F.shiftright(hash_value, 32) * num_ranges + F.shiftleft(num_ranges, 31), 32
    )


def _build_packing_slots(
    patterns: list[cutting_stock.Pattern],
) -> list[tuple[int, ...]]:
    """Return the rank range, first sequence and first offset for each pattern and chunk length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for length_counts, num_sequences in patterns:
        offset = 0
        for length, per_sequence in length_counts.items():
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * per_sequence
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += length * per_sequence
        sequence_id += num_sequences
    return slots


def _tokenize_and_chunk(
    tokenizer: Broadcast, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    encoded = tokenizer.value.encode(texts)
    doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(doc_tokens - 1), end_id)
    chunk_counts = -(-doc_tokens // capacity)
    starts = ragged_indices(np.zeros_like(chunk_counts), chunk_counts) * capacity
    totals = np.repeat(doc_tokens, chunk_counts)
    lengths = np.minimum(totals - starts, capacity)
    byte_offsets = lengths_to_offsets(lengths) * TOKEN_TYPE.itemsize
    token_ids = from_bytes(
        ids.astype(TOKEN_TYPE, copy=False), byte_offsets, pa.binary()
    )
    chunks = pa.StructArray.from_arrays(
        [starts, lengths, totals, token_ids], fields=list(_CHUNK_TYPE)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(chunk_counts).astype(np.int32), chunks
    )
