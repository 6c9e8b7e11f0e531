"""Helpers for sampling rows and filtering a wide table by keys selected from a narrow one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import fits_broadcast

_HASH_RANGE = 1 << 62


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from all lower-cased columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the materialised, single-column ``keys_df`` on ``key`` (null-safe).

    If the keys are small enough to broadcast, the wide rows are filtered without a shuffle.
    Otherwise a shuffle hash join shuffles them once and avoids a sort.
    """
    key_column = unique_column_name(df, "wanted_key")
    strategy = "broadcast" if fits_broadcast(keys_df) else "shuffle_hash"
    return df.join(
        keys_df.toDF(key_column).hint(strategy),
        key.eqNullSafe(F.col(key_column)),
        "left_semi",
    )


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` training rows, taking those with the smallest key hashes.

    The sample is independent of the table's file layout. A pre-filter reduces the table to about
    twice the sample size, so the final sort stays small regardless of the input size.
    Null keys are dropped and rows are deduplicated, so neither can dominate the sample.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    candidates = df.filter(key.isNotNull() & (key_hash <= int(fraction * _HASH_RANGE)))
    return candidates.distinct().orderBy(key_hash).limit(max_rows)
