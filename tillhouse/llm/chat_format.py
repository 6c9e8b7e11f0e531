"""Vectorised formatting of conversations as training text with a loss mask.

A turn is written as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Spark escapes the texts and sorts the turns. Each task then computes the lengths of all segments
and their cumulative offsets, and scatters headers and contents into one preallocated Arrow buffer,
with no Python work per turn.

Escaping prevents marker injection: a backslash is inserted between every ``<`` and ``|`` separated
by zero or more backslashes. Unescaping removes one backslash. All other text is unchanged.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.llm.batches import (
    SLICE_BYTES,
    split_by_byte_size,
    from_bytes,
    map_batches,
    lengths_to_offsets,
    ragged_indices,
    utf8_bytes,
)
from tillhouse.llm.spans import extract_span_texts
from tillhouse.operators.joins import lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Conversations are split into sections of this many turn numbers to distribute them across tasks.
SECTION_TURNS = 1024


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_end_marker: bool = False,
    section_turns: int = SECTION_TURNS,
    part_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    The result has ``conv_id``, ``section``, ``part``, ``is_whole``, ``n_turns``, the formatted
    ``text`` and ``loss_spans``: the ``start`` and exclusive ``end``, in code points, of each
    message from ``loss_roles``. A typical conversation produces one row with ``is_whole`` set.
    Conversations with more than ``section_turns`` turn numbers or about ``part_bytes`` of text are
    split into multiple rows so they need not fit in one task; read these in section and part
    order. A turn is never split.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one
    conversation, and empty input produces empty output.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    section = F.floor(F.col("turn") / section_turns).cast("long")
    sectioned_df = turns.select(
        "conv_id",
        F.coalesce(section, F.lit(2**63 - 1)).alias("section"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    has_multiple_sections = (F.min("section") < F.max("section")).alias("has_sections")
    multi_section_df = (
        sectioned_df.groupBy("conv_id")
        .agg(has_multiple_sections)
        .filter("has_sections")
    )
    sorted_df = (
        lookup_join(
            sectioned_df,
            storage.checkpoint(multi_section_df),
            ["conv_id"],
            null_safe=True,
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    segments_df = sorted_df.select(
        "conv_id",
        "section",
        F.col("has_sections").isNull().alias("is_only_section"),
        F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n")).alias(
            "header"
        ),
        escape(F.col("text")).alias("content"),
        F.col("role").isin(*loss_roles).alias("has_loss"),
    )
    schema = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, section long, part long,"
        " is_whole boolean, n_turns long, text string,"
        " loss_spans array<struct<start: long, end: long>>"
    )
    return map_batches(
        segments_df, partial(_format_batches, loss_on_end_marker, part_bytes), schema
    )


def escape(text: Column) -> Column:
    """Escape ``<|`` so the text cannot contain a control marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(formatted_text: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn from formatted text."""
    turns = F.split(formatted_text, re.escape(TURN_END + "\n"))

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.replace(header, F.lit(TURN_START))
        text = F.substr(turn, F.length(header) + 2)
        return F.struct(
            _unescape_role(role).alias("role"), unescape(text).alias("text")
        )

    return F.transform(
        F.filter(turns, lambda turn: turn.startswith(TURN_START)), parse_turn
    )


def extract_loss_texts(formatted_text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(extract_span_texts(formatted_text, loss_spans), unescape)


def _escape_role(role: Column) -> Column:
    """Escape a role, percent-encoding newlines because a newline terminates the header."""
    return escape(F.regexp_replace(F.regexp_replace(role, "%", "%25"), "\n", "%0A"))


def _unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(unescape(role), "%0A", "\n"), "%25", "%")


def _format_batches(
    loss_on_end_marker: bool, part_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Format turns in slices, carrying over each last section unless it exceeds ``part_bytes``."""
    assemble = partial(_assemble_parts, loss_on_end_marker=loss_on_end_marker)
    pending_batches, first_part = [], 0
    for batch in batches:
        for start, stop in split_by_byte_size(batch["content"], part_bytes):
            turns = pa.concat_batches([*pending_batches, batch[start:stop]])
            section_starts = _find_section_starts(turns)
            is_oversized = (
                pc.sum(pc.binary_length(turns["content"][section_starts[-1] :])).as_py()
                > part_bytes
            )
            flush_count = len(turns) - 1 if is_oversized else int(section_starts[-1])
            has_more_parts = bool(flush_count > section_starts[-1])
            if flush_count:
                yield assemble(
                    turns[:flush_count],
                    section_starts[section_starts < flush_count],
                    first_part,
                    has_more_parts,
                )
            first_part = (
                first_part if len(section_starts) == 1 else 0
            ) + has_more_parts
            pending_batches = [turns[flush_count:]]
    for turns in pending_batches:
        yield assemble(turns, np.zeros(1, np.int64), first_part, goes_on=False)


def _find_section_starts(turns: pa.RecordBatch) -> np.ndarray:
    conv_codes = (
        turns["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    sections = turns["section"].to_numpy()
    is_boundary = (conv_codes[1:] != conv_codes[:-1]) | (sections[1:] != sections[:-1])
    return np.flatnonzero(np.append(True, is_boundary))


def _assemble_parts(
    turns: pa.RecordBatch,
    firsts: np.ndarray,
    first_part: int,
    goes_on: bool,
    loss_on_end_marker: bool,
) -> pa.RecordBatch:
    """Build one output row for each run of turns starting at an index in ``firsts``.

    ``goes_on`` indicates that the last run's section continues in a later part.
    """
    segments = (
        turns["header"],
        turns["content"],
        pa.repeat(TURN_END + "\n", len(turns)),
    )
    stride = len(segments)
    segment_buffers = [utf8_bytes(segment) for segment in segments]
    byte_lengths = np.stack(
        [np.diff(offsets) for _, offsets in segment_buffers], axis=1
    )
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment_idx, (data, _) in enumerate(segment_buffers):
        output[
            ragged_indices(
                byte_offsets[segment_idx:-1:stride], byte_lengths[:, segment_idx]
            )
        ] = data

    part_bounds = np.append(firsts, len(turns))
    char_lengths = np.stack(
        [pc.utf8_length(segment).to_numpy() for segment in segments], axis=1
    )
    char_offsets = lengths_to_offsets(char_lengths.ravel())
    span_starts = char_offsets[1::stride] - np.repeat(
        char_offsets[firsts * stride], np.diff(part_bounds)
    )
    span_ends = (
        span_starts + char_lengths[:, 1] + (len(TURN_END) if loss_on_end_marker else 0)
    )
    has_loss = turns["has_loss"].to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays(
        [span_starts[has_loss], span_ends[has_loss]], ["start", "end"]
    )
    span_offsets = lengths_to_offsets(has_loss)[part_bounds].astype(np.int32)
    part_numbers = np.where(firsts == 0, first_part, 0)
    is_whole = turns["is_only_section"].to_numpy(zero_copy_only=False)[firsts] & (
        part_numbers == 0
    )
    is_whole[-1] &= not goes_on
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(firsts),
            "section": turns["section"].take(firsts),
            "part": part_numbers,
            "is_whole": is_whole,
            "n_turns": np.diff(part_bounds),
            "text": from_bytes(buffer, byte_offsets[part_bounds * stride]),
            "loss_spans": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )
