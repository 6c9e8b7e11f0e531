"""Checksums computed from formatted conversations to verify that formatting is lossless."""

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import split_by_byte_size, map_batches
from tillhouse.llm.chat_format import extract_loss_texts, parse_turns

_SUMMARY_COLUMNS = [
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
]
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
# Maps each digest column to the text column it hashes.
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss"}


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Summarise each conversation using only the output of ``format_conversations``.

    ``turns_sha256`` hashes the role, newline, text and newline of the ``n_turns`` parsed turns.
    ``loss_chars`` and ``loss_sha256`` are the length and hash of the unescaped text under the loss
    mask, and ``formatted_chars`` is the length of the formatted text in code points.

    Single-row conversations are hashed map-side, so their text is not shuffled. SHA-256 is
    sequential, so the parts of a multi-row conversation are parsed map-side and then streamed
    through a single task, one part at a time.
    """
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_df = formatted_df.withColumn(
        "turns", parse_turns(F.col("text"))
    ).withColumns(
        {
            "transcript": F.array_join(turn_texts, ""),
            "loss": F.array_join(
                extract_loss_texts(F.col("text"), F.col("loss_spans")), ""
            ),
        }
    )
    is_whole = F.col("is_whole")
    parts_df = parsed_df.select(
        "conv_id",
        "section",
        "part",
        is_whole,
        F.size("turns").cast("long").alias("n_turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.length("text").cast("long").alias("formatted_chars"),
        *(
            F.when(is_whole, F.sha2(source_col, 256)).alias(name)
            for name, source_col in _DIGEST_SOURCE_COLUMNS.items()
        ),
        *(
            F.when(~is_whole, F.col(source_col)).alias(source_col)
            for source_col in _DIGEST_SOURCE_COLUMNS.values()
        ),
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(
        sorted_df,
        _summarise_batches,
        parts_df.select(_SUMMARY_COLUMNS).schema.toNullable().toDDL(),
    )


class _SummaryAccumulator:
    """Accumulates counts and digests across the parts of one conversation."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self._counts: Counter[str] = Counter()
        self._digests = {name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS}

    def add(self, part: dict) -> None:
        self._counts.update({name: part[name] for name in _COUNT_COLUMNS})
        for name, source_col in _DIGEST_SOURCE_COLUMNS.items():
            self._digests[name].update(part[source_col].encode())

    def row(self) -> dict:
        digests = {name: digest.hexdigest() for name, digest in self._digests.items()}
        return {"conv_id": self.conv_id, **self._counts, **digests}


def _summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass single-row conversations through and aggregate the rest, which may span batches."""
    accumulators: list[_SummaryAccumulator] = []
    for batch in batches:
        complete_summaries = batch.select(_SUMMARY_COLUMNS).filter(batch["is_whole"])
        for part in _rows(batch.filter(pc.invert(batch["is_whole"]))):
            if not accumulators or accumulators[-1].conv_id != part["conv_id"]:
                accumulators.append(_SummaryAccumulator(part["conv_id"]))
            accumulators[-1].add(part)
        yield pa.concat_batches(
            [
                complete_summaries,
                _to_record_batch(accumulators[:-1], complete_summaries.schema),
            ]
        )
        accumulators = accumulators[-1:]
    if accumulators:
        yield _to_record_batch(accumulators, complete_summaries.schema)


def _rows(parts: pa.RecordBatch) -> Iterator[dict]:
    for start, stop in split_by_byte_size(parts["transcript"]):
        yield from parts[start:stop].to_pylist()


def _to_record_batch(
    summaries: list[_SummaryAccumulator], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([summary.row() for summary in summaries], schema)
