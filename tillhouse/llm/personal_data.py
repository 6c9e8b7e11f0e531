"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Valid values in standard formats are always detected by rules. For other formats, high-recall
generators propose overlapping candidate spans, boosted trees score each on its format and context,
and a per-kind threshold, calibrated on held-out examples, selects the ones to redact. Inference
is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.personal_data_candidates import (
    KINDS,
    N_FEATURES,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    extract_features,
    find_plain_spans,
)
from tillhouse.llm.rows import bounded_sample, unique_column_name

# Maximum number of labelled texts used to fit and calibrate a detector.
TRAINING_ROWS = 20_000

_CANDIDATES_PER_BATCH = 4096
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_plain": pa.bool_(),
        }
    )
)
_EXAMPLES_TYPE = pa.list_(
    pa.struct({"kind": pa.int32(), "features": pa.binary(), "label": pa.bool_()})
)


@dataclass(frozen=True)
class Detector:
    """A boosted-tree span classifier with a decision threshold for each of ``KINDS``."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        """Return the rule-based (plain) spans and the additional spans predicted by the model.

        Overlapping predictions are resolved by highest probability. Predictions fully covered by
        plain spans are dropped.
        """
        plain_spans = find_plain_spans(text)
        model_spans = []
        plain_mask, selected_mask = np.zeros((2, len(text)), bool)
        for start, _, end in plain_spans:
            plain_mask[start:end] = True
        for _, span in sorted(self._selected(text)):
            if not selected_mask[span.start : span.end].any():
                selected_mask[span.start : span.end] = True
                if not plain_mask[span.start : span.end].all():
                    model_spans.append(span)
        return plain_spans, model_spans

    def _selected(self, text: str) -> Iterator[tuple[float, Span]]:
        candidates = find_candidate_spans(text)
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            scores = self.trees.probabilities(
                _to_feature_matrix([extract_features(text, span) for span in batch])
            )
            for score, span in zip(scores, batch):
                if score >= self.thresholds[span.kind]:
                    yield -score, span


def fit_detector(
    examples_df: DataFrame,
    training_rows: int = TRAINING_ROWS,
    recall_weight: float = 2.0,
) -> Detector:
    """Fit a detector on a ``text`` column and its annotated ``spans`` (kind, start, end).

    A candidate is positive if it exactly matches an annotated span. Up to ``training_rows`` texts
    are sampled and split 75/25 into training and validation sets. Each kind gets the threshold that
    maximizes the validation F-beta score, with ``recall_weight`` as beta. The model never predicts
    a kind that has no positive candidates in the validation set.
    """
    sample_df = bounded_sample(
        examples_df.select("text", "spans"), F.col("text"), training_rows
    )
    labelled = apply_text_udf(
        _label_candidates, _EXAMPLES_TYPE, F.col("text"), F.col("spans")
    )
    is_held_out = (F.pmod(F.hash("text"), F.lit(4)) == 0).alias("is_held_out")
    candidates = (
        sample_df.select(is_held_out, F.inline_outer(labelled)).toArrow().drop_null()
    )
    features = _to_feature_matrix(candidates["features"].to_pylist())
    holdout_mask, kinds, labels = (
        candidates[name].to_numpy() for name in ("is_held_out", "kind", "label")
    )
    trees = BoostedTrees.fit(features[~holdout_mask], labels[~holdout_mask])
    thresholds = (
        _find_best_threshold(
            trees.probabilities(features[mask]), labels[mask], recall_weight
        )
        for mask in (holdout_mask & (kinds == kind) for kind in range(len(KINDS)))
    )
    return Detector(trees, tuple(thresholds))


def with_personal_data(
    docs: DataFrame, detector: Detector, text: str = "text", output: str = "spans"
) -> DataFrame:
    """Add or replace a column of PII spans with ``kind``, ``start``, ``end`` and ``is_plain``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then in
    ``KINDS`` order. Spans of different kinds may overlap. Null or empty text has no spans. Rows are
    processed independently, so duplicates are preserved.
    """
    return docs.withColumn(
        output,
        apply_text_udf(partial(_detect_spans, detector), _SPANS_TYPE, F.col(text)),
    )


def redact_personal_data(
    docs: DataFrame, detector: Detector, text: str = "text", length: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder using the first span's kind. For redacted
    rows, the ``length`` column, if given, is set to the new length in code points. Nulls stay null,
    and all rows and other columns are preserved.
    """
    temp_column = unique_column_name(docs, "redacted")
    redacted = apply_text_udf(
        partial(_redact_texts, detector), pa.string(), F.col(text)
    )
    updates = {text: F.coalesce(temp_column, text)}
    if length is not None:
        updates[length] = F.coalesce(F.length(temp_column), length)
    return docs.withColumn(temp_column, redacted).withColumns(updates).drop(temp_column)


def _to_feature_matrix(feature_vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(feature_vectors), np.uint8).reshape(-1, N_FEATURES)


def _find_best_threshold(
    scores: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the best F-beta threshold, midway between the lowest selected score and the next."""
    if not labels.any():
        return np.inf
    negated_scores, inverse = np.unique(-scores, return_inverse=True)
    true_positives = np.bincount(inverse, labels).cumsum()
    predicted_positives = np.bincount(inverse).cumsum()
    best_index = np.argmax(
        true_positives / (recall_weight**2 * labels.sum() + predicted_positives)
    )
    return float(-np.append(negated_scores, 0)[best_index : best_index + 2].mean())


def _label_candidates(texts: pa.Array, marked: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts.to_pylist(), marked.to_pylist()):
        true_spans = {
            (span["start"], span["kind"], span["end"]) for span in spans or () if span
        }
        rows.append(
            [
                (
                    span.kind,
                    extract_features(text, span),
                    (span.start, KINDS[span.kind], span.end) in true_spans,
                )
                for span in find_candidate_spans(text)
            ]
        )
    return pa.array(rows, _EXAMPLES_TYPE)


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _detect_spans(detector: Detector, texts: pa.Array) -> pa.Array:
    rows: list[list] = [[]] * len(texts)
    for index, text in _prefilter_texts(texts):
        plain_spans, model_spans = detector.find(text)
        spans = sorted(
            [(*span, True) for span in plain_spans]
            + [(*span, False) for span in model_spans]
        )
        rows[index] = [
            (KINDS[kind], start, end, is_plain) for start, kind, end, is_plain in spans
        ]
    return pa.array(rows, _SPANS_TYPE)


def _redact_texts(detector: Detector, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for unchanged texts (the common case)."""
    rows: list[str | None] = [None] * len(texts)
    for index, text in _prefilter_texts(texts):
        plain_spans, model_spans = detector.find(text)
        parts, cursor = [], 0
        for start, kind, end in sorted(plain_spans + model_spans):
            if start >= cursor:
                parts += [text[cursor:start], f"[{KINDS[kind].upper()}]"]
            cursor = max(cursor, end)
        if parts:
            rows[index] = "".join(parts) + text[cursor:]
    return pa.array(rows, pa.string())
