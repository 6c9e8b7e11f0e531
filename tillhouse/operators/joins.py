"""Skew-resistant joins and group aggregates."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tillhouse import storage
from tillhouse.functions.columns import all_of, quoted
from tillhouse.operators.partitioning import core_count, shuffle_task_count
from tillhouse.session import get_setting_bytes, with_settings
from tillhouse.sources.catalog import BucketSpec
from tillhouse.sources.tables import create_literal_df

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Extra join key column added by ``salt`` and ``replicate_per_salt``.
SALT = "_salt"

_SLOT_BYTES = 8
_PROBE_FRACTION = 0.02
# Salts are hash-partitioned, so each must cover few enough rows that collisions do not cause skew.
_SALTS_PER_PARTITION = 32

# Per-task sizing for a bucket join: lookup keys held in memory, and output rows.
_KEYS_PER_BUCKET = 2_000_000
_ROWS_PER_BUCKET_TASK = 1_000_000
# Each batch of table partitions rescans the lookup, so above this limit a shuffle is cheaper.
_MOST_FOLDER_BATCHES = 128


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``lookup_df`` with few rows per key.

    The lookup is scanned first to estimate its size, so it should be stored or checkpointed. It is
    broadcast if it fits the session's broadcast threshold. Otherwise both sides are shuffled and
    hot keys are salted. Hot keys are detected in ``keys_like`` if given: a DataFrame with a similar
    key distribution that is cheaper to scan than ``df``. With ``null_safe``, null keys match.
    """
    if fits_broadcast(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how, null_safe)
    hot_keys_df = find_hot_keys(df if keys_like is None else keys_like, keys)
    if hot_keys_df is None:
        return _join(df, lookup_df, keys, how, null_safe)
    salted_df = salt(df, keys, hot_keys_df)
    replicated_df = replicate_per_salt(lookup_df, keys, hot_keys_df)
    return _join(salted_df, replicated_df, [*keys, SALT], how, null_safe).drop(SALT)


def bucket_count(df: DataFrame, key: str) -> int:
    """Estimate the buckets needed for each to fit in a task, given one lookup row per ``key``."""
    key_count = df.agg(F.approx_count_distinct(key)).first()[0]
    return max(1, math.ceil(key_count / _KEYS_PER_BUCKET))


def bucket_join(
    df: DataFrame, lookup_df: DataFrame, buckets: BucketSpec
) -> DataFrame | None:
    """Left-join the output of ``read_buckets`` to a lookup of any size, shuffling only the lookup.

    Each task reads one bucket of a few table partitions, so the result stays clustered by
    partition. Returns None if the task size or batch count would exceed its limit, as with a hot
    key; ``lookup_join`` handles such keys by salting.
    """
    partition_hash = F.xxhash64(*buckets.partition_by)
    batches = _plan_partition_batches(df, partition_hash, buckets)
    if batches is None:
        return None
    hinted_df = lookup_df.hint("shuffle_hash")
    batch_dfs = (
        _join(
            df.filter(partition_hash.isin(batch)),
            hinted_df,
            [buckets.key],
            "left",
            null_safe=False,
        )
        for batch in batches
    )
    # Without this setting, the union would merge the batches into one task per bucket.
    union_settings = {"spark.sql.unionOutputPartitioning": "false"}
    return with_settings(reduce(DataFrame.union, batch_dfs), union_settings)


def with_group_totals(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, or global aggregates if ``by`` is empty.

    Aggregates first and joins back, because a window would move a whole group into one task. Null
    keys form a group. ``df`` is read twice, so it should be stored or checkpointed.
    """
    totals_df = df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    if by:
        return lookup_join(
            df, storage.checkpoint(totals_df), by, "inner", null_safe=True
        )
    totals = totals_df.first()
    return df.withColumns(
        {
            field.name: F.lit(totals[field.name]).cast(field.dataType)
            for field in totals_df.schema
        }
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame if it fits the threshold."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table's rows and compare them with ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = get_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if threshold <= 0:
        return False
    fixed_bytes = F.lit(_SLOT_BYTES * (len(df.columns) + 1)).cast("long")
    row_bytes = sum(
        (_estimate_variable_bytes(field) for field in df.schema), fixed_bytes
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find keys that would fill at least half a shuffle partition, or None if there are none.

    Returns ``_key_hash`` and the number of ``_salts`` to spread the key over. There can be at
    most two such keys per shuffle partition, which bounds the data collected and broadcast.
    Frequencies are estimated from a random sample; they affect a join's balance, never its result.
    """
    num_partitions = shuffle_task_count(df)
    sample_df = df.select(F.xxhash64(*keys).alias("key_hash")).sample(
        _PROBE_FRACTION, seed=0
    )
    top_keys_df = (
        sample_df.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(2 * num_partitions + 1)
    )
    counts = dict(top_keys_df.collect())
    total = counts.pop(None, 0)
    hot_keys = [
        (key_hash, _SALTS_PER_PARTITION * num_partitions * count // total)
        for key_hash, count in counts.items()
        if 2 * num_partitions * count >= total
    ]
    return (
        create_literal_df(df.sparkSession, hot_keys, "_key_hash long, _salts int")
        if hot_keys
        else None
    )


def salt(df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame) -> DataFrame:
    """Add a ``SALT`` column that distributes the rows of each hot key and is 0 for other keys.

    The salt depends on a row's values and input partition but not on row order, so it is
    deterministic across task retries and still distributes large numbers of duplicate rows.
    """
    row_hash = F.xxhash64(F.spark_partition_id(), *map(quoted, df.columns))
    return (
        _with_salt_counts(df, keys, hot_keys_df)
        .withColumn(
            SALT, F.when(F.col("_salts") > 1, F.pmod(row_hash, "_salts")).otherwise(0)
        )
        .drop("_salts")
    )


def replicate_per_salt(
    lookup_df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Add a ``SALT`` column, replicating the rows of each hot key once per salt value."""
    salt_values = F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1)
    salt_counts_df = _with_salt_counts(lookup_df, keys, hot_keys_df)
    return salt_counts_df.withColumn(SALT, F.explode(salt_values)).drop("_salts")


def _plan_partition_batches(
    df: DataFrame, partition_hash: Column, buckets: BucketSpec
) -> list[list[int]] | None:
    """Bin-pack table partitions into batches that use all cores without overloading a task."""
    bucket_id = F.pmod(F.hash(buckets.key), F.lit(buckets.count))
    bucket_sizes_df = df.groupBy(partition_hash.alias("folder"), bucket_id).count()
    max_sizes = dict(bucket_sizes_df.groupBy("folder").agg(F.max("count")).collect())
    min_batches = math.ceil(sum(max_sizes.values()) / _ROWS_PER_BUCKET_TASK)
    if (
        min_batches > _MOST_FOLDER_BATCHES
        or max(max_sizes.values(), default=0) > _ROWS_PER_BUCKET_TASK
    ):
        return None
    parallel_batches = min(
        math.ceil(core_count(df) / buckets.count), len(max_sizes), _MOST_FOLDER_BATCHES
    )
    batches = [[] for _ in range(max(1, min_batches, parallel_batches))]
    batch_sizes = [0] * len(batches)
    for partition in sorted(
        max_sizes, key=lambda partition: (-max_sizes[partition], partition)
    ):
        smallest_index = batch_sizes.index(min(batch_sizes))
        batches[smallest_index].append(partition)
        batch_sizes[smallest_index] += max_sizes[partition]
    return batches


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    return (
        df.withColumn("_key_hash", F.xxhash64(*keys))
        .join(F.broadcast(hot_keys_df), "_key_hash", "left")
        .fillna(1, "_salts")
        .drop("_key_hash")
    )


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    null_safe: bool,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _estimate_variable_bytes(field: StructField) -> Column | int:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(field.dataType, AtomicType):
        return 0
    return F.coalesce(F.octet_length(value.cast("string")), F.lit(0)) * _SLOT_BYTES
