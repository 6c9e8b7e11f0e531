"""Token counts cached by content digest, so each text is tokenized once per tokenizer version."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.rows import filter_by_keys
from tillhouse.llm.tokenization import Tokenizer
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.sinks.tables import stage_table, write_table
from tillhouse.sources.tables import read_parquet_or_empty

CACHE_SCHEMA = StructType(
    [StructField("digest", BinaryType()), StructField("n_tokens", LongType())]
)

_SLICE_BYTES = 4 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    id_column: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``was_cached``.

    Null text is treated as empty, and ``normalise``, if given, is applied before counting.
    ``cache_dir`` stores counts keyed by the SHA-256 of that content, partitioned by tokenizer
    version. For each cache miss, one row is tokenized and its count is appended to the cache.
    Entries are immutable, so duplicates written by a retried or concurrent run
    are harmless.

    Duplicate rows and rows with a null id are counted like any other, other columns are ignored,
    and empty input produces empty output. The result reads only the digests and the cache.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    content = (
        content if normalise is None else F.coalesce(normalise(content), F.lit(""))
    )
    contents = docs.select(F.col(id_column).alias("id"), content.alias("content"))
    contents = contents.withColumn("digest", F.unhex(F.sha2("content", 256)))
    n_bytes = F.octet_length("content").cast("long").alias("n_bytes")
    digests = stage_table(contents.select("id", "digest", n_bytes))
    distinct_digests = stage_table(
        digests.groupBy("digest").agg(F.min("id").alias("first_id"))
    )
    partition_path = f"{cache_dir}/tokenizer={tokenizer.version}"

    def read_cached_counts() -> DataFrame:
        entries = read_parquet_or_empty(spark, partition_path, CACHE_SCHEMA)
        return entries.join(
            broadcast_if_small(distinct_digests), "digest", "left_semi"
        ).distinct()

    cache_hits = read_cached_counts().select("digest", F.lit(True).alias("was_cached"))
    cache_status = stage_table(
        distinct_digests.join(cache_hits, "digest", "left").fillna(
            {"was_cached": False}
        )
    )
    cache_misses = cache_status.filter("NOT was_cached")
    if not cache_misses.isEmpty():
        # Join on both id and digest to avoid skew from shuffling all copies of a text to one task.
        miss_keys = cache_misses.select(
            F.struct(F.col("first_id").alias("id"), "digest").alias("key")
        )
        uncached_docs = filter_by_keys(contents, F.struct("id", "digest"), miss_keys)
        count_batch = partial(_count_tokens, spark.sparkContext.broadcast(tokenizer))
        n_tokens = apply_text_udf(
            count_batch, pa.int64(), F.col("content"), slice_bytes=_SLICE_BYTES
        )
        new_counts = uncached_docs.select("digest", n_tokens.alias("n_tokens"))
        write_table(new_counts.distinct(), partition_path, mode="append")
    counts = stage_table(
        read_cached_counts().join(cache_status.drop("first_id"), "digest")
    )
    return lookup_join(digests, counts, ["digest"]).select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", "was_cached"
    )


def _count_tokens(tokenizer: Broadcast, texts: pa.Array) -> pa.Array:
    return pc.list_value_length(tokenizer.value.encode(texts)).cast(pa.int64())
