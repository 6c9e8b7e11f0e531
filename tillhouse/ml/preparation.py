"""Feature preprocessing: train/test splitting, scaling, encoding and vector assembly."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions import statistics
from tillhouse.functions.columns import ColumnOrName, string_array
from tillhouse.operators.joins import fits_broadcast, lookup_join

TRAIN = "train"
TEST = "test"

CATEGORY_COLUMNS = ("primary_region", "preferred_payment", "segment_label")

_MIN_TRAINING_PARTITIONS = 8
# Maximum number of rows that one task should hold in memory.
_ROWS_PER_TRAINING_PARTITION = 250_000


def with_split(
    df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a train/test ``split``. Hashing ``key`` keeps it stable across runs and partitionings."""
    num_buckets = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_buckets))
    return df.withColumn(
        "split", F.when(bucket < test_share * num_buckets, TEST).otherwise(TRAIN)
    )


def training_partition_count(row_count: int) -> int:
    """Return the default number of training partitions, based on data size, not cluster size."""
    return max(
        _MIN_TRAINING_PARTITIONS, math.ceil(row_count / _ROWS_PER_TRAINING_PARTITION)
    )


def repartition_for_training(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Hash-partition by the unique ``key`` and sort within partitions for reproducible training.

    Estimators draw random numbers per task and per row, so a seed only reproduces a model if the
    partitioning and row order are fixed.
    """
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def standardize(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add each feature's z-score under its mapped output name. Constant features get 0."""
    moments = df.agg(
        *(F.array(F.avg(name), statistics.stddev(name)) for name in features)
    )
    z_scores = {
        output_col: (F.col(input_col) - mean) / stddev if stddev else F.lit(0.0)
        for (input_col, output_col), (mean, stddev) in zip(
            features.items(), moments.first()
        )
    }
    return df.withColumns(z_scores)


def assemble_feature_vector(
    features: Sequence[ColumnOrName], *arrays: ColumnOrName
) -> Column:
    """Assemble non-null numeric columns, followed by any array columns, into a dense vector."""
    return array_to_vector(F.concat(F.array(*features).cast("array<double>"), *arrays))


def index_in(column: str, values: list[str]) -> Column:
    """Return the zero-based index of the column's value in ``values``; -1 if null or not found."""
    return (
        F.zeroifnull(F.array_position(string_array(values), F.col(column))) - 1
    ).cast("int")


@dataclass(frozen=True)
class CategoryEncoding:
    """A materialized vocabulary mapping each categorical ``column`` and ``value`` to a ``position``.

    ``sizes`` holds the cardinality of each of ``CATEGORY_COLUMNS``, which is unrestricted.
    """

    vocabulary: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, customers: DataFrame) -> "CategoryEncoding":
        """Index each column's distinct non-null values from 0, in binary sort order."""
        values = customers.unpivot(
            [], list(CATEGORY_COLUMNS), "column", "value"
        ).dropna()
        position = (
            F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1
        )
        vocabulary = storage.checkpoint(
            values.distinct().withColumn("position", position)
        )
        sizes = dict(vocabulary.groupBy("column").count().collect())
        return cls(vocabulary, {name: sizes.get(name, 0) for name in CATEGORY_COLUMNS})

    @property
    def flag_names(self) -> list[str]:
        """Feature names for the elements of ``region_flags``, followed by ``payment_flags``."""
        entries = sorted(self.vocabulary.collect(), key=lambda entry: entry.position)
        return [
            f"{prefix}_{entry.value}"
            for prefix, column in (
                ("region", "primary_region"),
                ("payment", "preferred_payment"),
            )
            for entry in entries
            if entry.column == column
        ]

    def apply(self, customers: DataFrame) -> DataFrame:
        """Add one-hot ``region_flags`` and ``payment_flags``, and the index ``segment_encoded``.

        Null and unseen values are encoded as all-zero flags or as index -1.
        """
        indexed = customers
        can_broadcast = fits_broadcast(self.vocabulary)
        for name in CATEGORY_COLUMNS:
            column_vocabulary = self.vocabulary.filter(F.col("column") == name)
            positions = column_vocabulary.select("value", "position").toDF(
                name, f"{name}_position"
            )
            if can_broadcast:
                indexed = indexed.join(F.broadcast(positions), name, "left")
            else:
                indexed = lookup_join(indexed, positions, [name], keys_like=customers)
        return indexed.select(
            *customers.columns,
            self._flags("primary_region").alias("region_flags"),
            self._flags("preferred_payment").alias("payment_flags"),
            F.coalesce("segment_label_position", F.lit(-1)).alias("segment_encoded"),
        )

    def _flags(self, name: str) -> Column:
        position = F.col(f"{name}_position")
        zeros = F.array_repeat(F.lit(0), self.sizes[name])
        return F.transform(
            zeros, lambda _, index: index.eqNullSafe(position).cast("int")
        )
