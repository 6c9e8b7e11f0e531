"""Document quality classifier: a factorisation machine over word, structure and metadata features.

Pairwise terms capture feature interactions: for example, many repeated words are normal in a
long text but not in a short one. Scoring is a single pass over the corpus with no shuffle, and
runs in time linear in the length of each text.
"""

import json
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import lengths_to_offsets, apply_text_udf
from tillhouse.llm.factorization import FactorizationMachine, SparseRows
from tillhouse.llm.rows import bounded_sample, unique_column_name

THRESHOLD = 0.3
# Maximum number of labelled documents used for training.
TRAINING_ROWS = 10_000

STRUCTURE_FEATURES = (
    "is_blank",
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)
_METADATA_BUCKETS = 1 << 12
_WORD_BUCKETS = 1 << 15
_WORD_FEATURE_OFFSET = len(STRUCTURE_FEATURES) + _METADATA_BUCKETS

_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    set(string.punctuation) - set(_PUNCTUATION),
)
_IS_IN_CLASS = np.array(
    [
        [chr(code) in char_class for code in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    np.int64,
)
_FEATURES_TYPE = pa.struct(
    {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model, its metadata columns, and scaling parameters for ``STRUCTURE_FEATURES``."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    max_training_rows: int = TRAINING_ROWS,
    rank: int = 8,
    epochs: int = 4,
    penalty: float = 1e-3,
    seed: int = 42,
) -> QualityModel:
    """Train a model to predict ``label_column`` from document text and ``metadata`` columns.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Spark extracts
    features for a sample of at most ``max_training_rows``, and the model is fitted on the driver.
    Duplicate labels and documents count once.
    """
    doc_id = F.col(id_column).alias("id")
    valid_labels = labels.select(
        doc_id, F.col(label_column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sample = bounded_sample(
        valid_labels.distinct(), F.struct("id", "label"), max_training_rows
    )
    examples = (
        docs.select(
            doc_id, F.col(text).alias("text"), _metadata(metadata).alias("metadata")
        )
        .join(F.broadcast(sample), "id")
        .withColumn(
            "row",
            apply_text_udf(
                _extract_arrow_features,
                _FEATURES_TYPE,
                F.col("text"),
                F.col("metadata"),
            ),
        )
        .groupBy("id", "label")
        .agg(F.min("row").alias("row"))
        .select("id", "label", "row.*")
        .toArrow()
        .sort_by([("id", "ascending"), ("label", "ascending")])
    )
    indices, values = (
        examples[name].combine_chunks() for name in ("indices", "values")
    )
    features = SparseRows(
        lengths_to_offsets(indices.value_lengths().to_numpy()),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(zero_copy_only=False, writable=True),
    )
    structure_values = features.values[_structure_feature_indices(features)]
    if len(structure_values):
        mean = structure_values.mean(axis=0)
        std = np.maximum(structure_values.std(axis=0), 0.05)
    else:
        mean = np.zeros(len(STRUCTURE_FEATURES))
        std = np.ones(len(STRUCTURE_FEATURES))
    _standardise(features, mean, std)
    fm = FactorizationMachine.fit(
        features,
        examples["label"].to_numpy(),
        _WORD_FEATURE_OFFSET + _WORD_BUCKETS,
        rank,
        epochs,
        penalty,
        seed,
    )
    return QualityModel(fm, tuple(metadata), mean, std)


def with_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add or replace the ``output`` column with the predicted probability of label 1.

    Null text is scored as empty, and null metadata as missing. Rows are scored independently,
    so identical rows get identical scores.
    """
    predict = partial(_predict_scores, docs.sparkSession.sparkContext.broadcast(model))
    return docs.withColumn(
        output,
        apply_text_udf(predict, pa.float64(), F.col(text), _metadata(model.metadata)),
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all input columns."""
    score_column = unique_column_name(docs, "score")
    return (
        with_quality(docs, model, text, score_column)
        .filter(F.col(score_column) >= threshold)
        .drop(score_column)
    )


def _metadata(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns)) if columns else F.lit("{}")


def _predict_scores(model: Broadcast, texts: pa.Array, metadata: pa.Array) -> pa.Array:
    features = _extract_features(texts, metadata)
    _standardise(features, model.value.centre, model.value.spread)
    return pa.array(model.value.machine.probabilities(features))


def _extract_arrow_features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    features = _extract_features(texts, metadata)
    offsets = features.offsets.astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, array)
        for array in (features.indices, features.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, fields=list(_FEATURES_TYPE))


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse rows of structure features, hashed metadata and L2-normalised word features."""
    indices, values = [], []
    for text, metadata_json in zip(
        texts.cast(pa.binary()).to_pylist(), metadata.to_pylist()
    ):
        word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
        buckets, counts = np.unique(word_hashes % _WORD_BUCKETS, return_counts=True)
        metadata_indices = _metadata_features(metadata_json)
        indices.append(
            np.concatenate(
                [
                    [*range(len(STRUCTURE_FEATURES)), *metadata_indices],
                    _WORD_FEATURE_OFFSET + buckets,
                ]
            )
        )
        non_word_values = _structure_features(text, word_hashes, counts) + [1] * len(
            metadata_indices
        )
        values.append(
            np.concatenate(
                [non_word_values, np.sqrt(counts / max(len(word_hashes), 1))]
            )
        )
    return SparseRows(
        lengths_to_offsets(np.fromiter(map(len, indices), np.int64)),
        np.concatenate(indices).astype(np.int32),
        np.concatenate(values).astype(np.float32),
    )


def _structure_features(
    text: bytes, word_hashes: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Compute the statistics listed in ``STRUCTURE_FEATURES``."""
    if not len(word_hashes):
        return [1.0] + [0.0] * (len(STRUCTURE_FEATURES) - 1)
    lines = [line for line in text.splitlines() if line]
    trigrams = np.sort(
        (word_hashes[:-2] << 30) + (word_hashes[1:-1] << 15) + word_hashes[2:]
    )
    class_counts = _IS_IN_CLASS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        0.0,
        *np.log(
            [
                len(word_hashes),
                len(text) / len(word_hashes),
                len(word_hashes) / len(lines),
            ]
        ),
        len(counts) / len(word_hashes),
        (counts.max() - 1) / len(word_hashes),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / len(word_hashes),
        1 - len(set(lines)) / len(lines),
        *(class_counts / len(text)),
    ]


def _metadata_features(metadata_json: str) -> list[int]:
    """Hash each column-value pair to a feature index, bucketing numbers by order of magnitude."""
    terms = (
        f"{name}={np.frexp(value)[1] if type(value) in (int, float) else value}"
        for name, value in json.loads(metadata_json).items()
        if value is not None
    )
    return [
        len(STRUCTURE_FEATURES) + zlib.crc32(term.encode()) % _METADATA_BUCKETS
        for term in terms
    ]


def _structure_feature_indices(features: SparseRows) -> np.ndarray:
    return features.offsets[:-1, None] + np.arange(len(STRUCTURE_FEATURES))


def _standardise(features: SparseRows, mean: np.ndarray, std: np.ndarray) -> None:
    """Scale structure features in place, clipping so outliers cannot dominate pairwise terms."""
    indices = _structure_feature_indices(features)
    features.values[indices] = np.clip((features.values[indices] - mean) / std, -4, 4)
