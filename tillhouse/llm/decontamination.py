"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Documents and benchmark items use the same normalisation: A-Z is lower-cased, and a word is a run of
ASCII letters, digits and any non-ASCII characters. All word n-grams from the benchmark go into one
automaton, which scans each document once. The corpus is never shuffled.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.columns import evaluate_once
from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.rows import unique_column_name

NGRAM_SIZE = 10
# Bytes of n-gram text per automaton. A worker needs up to about 60 times this much memory.
AUTOMATON_BYTES = 16 << 20

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()

_PASSAGE_TYPE = pa.struct(
    {name: pa.int64() for name in ("start", "end", "first_word", "n_words")}
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


def build_benchmark_ngrams(
    benchmark_df: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    id_column: str = "item_id",
    texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Return distinct pairs of normalised n-gram (``window``) and source ``item_id``, as strings.

    N-grams are built separately for each column in ``texts``, such as question and answer. A text
    with fewer than ``ngram_size`` words produces one n-gram; a null or wordless text produces none.
    """
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, ngram_size), " ")
    )
    return (
        benchmark_df.select(
            F.col(id_column).cast("string").alias("item_id"),
            F.explode(F.array(*texts)).alias("text"),
        )
        .withColumn(
            "words",
            evaluate_once(
                F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN.pattern), 0)
            ),
        )
        .filter(F.size("words") > 0)
        .select(F.explode(ngrams).alias("window"), "item_id")
        .distinct()
    )


def with_overlap(
    docs_df: DataFrame,
    ngrams_df: DataFrame,
    text_column: str = "text",
    output_column: str = "overlap",
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add or replace a struct column describing each text's overlap with ``ngrams_df``.

    The struct holds ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; the
    sorted ``item_ids`` of those n-grams; and ``passages``, the contiguous runs of matched words,
    with their ``start`` and exclusive ``end`` in code points of the original text. A null text has
    no words. Items with a null ID still match but are not listed. Rows are processed
    independently, so duplicates are preserved. An empty benchmark matches nothing.

    The total n-gram size is checked before broadcasting. Above ``automaton_bytes``, the n-grams are
    hash-partitioned into several automata, each needing one corpus pass; the result is the same.
    """
    ngrams_df = storage.checkpoint(ngrams_df)
    total_bytes = F.sum(F.octet_length(F.concat_ws(" ", "window", "item_id")))
    n_shards = max(
        1, math.ceil((ngrams_df.agg(total_bytes).first()[0] or 0) / automaton_bytes)
    )
    for shard_idx in range(n_shards):
        shard_df = ngrams_df.filter(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(n_shards)) == shard_idx
        )
        matcher = docs_df.sparkSession.sparkContext.broadcast(
            _NgramMatcher(shard_df.toArrow())
        )
        docs_df, previous_overlap = (
            (storage.checkpoint(docs_df), [F.col(output_column)])
            if shard_idx
            else (docs_df, [])
        )
        overlap = apply_text_udf(
            partial(_compute_overlaps, matcher),
            _OVERLAP_TYPE,
            F.col(text_column),
            *previous_overlap
        )
        docs_df = docs_df.withColumn(output_column, overlap)
    return docs_df


def drop_contaminated(
    docs_df: DataFrame, ngrams_df: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Drop rows containing a benchmark n-gram, keeping rows with null text and all columns."""
    overlap_column = unique_column_name(docs_df, "overlap")
    overlap_df = with_overlap(docs_df, ngrams_df, text_column, overlap_column)
    return overlap_df.filter(F.col(overlap_column)["n_hit"] == 0).drop(overlap_column)


class _NgramMatcher:
    """Broadcastable n-gram matcher; each worker lazily builds the automaton once."""

    def __init__(self, ngrams: pa.Table):
        self._windows = ngrams

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        item_ids_by_ngram = defaultdict(list)
        for ngram, item_id in zip(
            *(column.to_pylist() for column in self._windows.columns)
        ):
            item_ids_by_ngram[ngram].append(item_id)
        automaton = ahocorasick.Automaton()
        interned_entries = {}
        for ngram, item_ids in item_ids_by_ngram.items():
            words = ngram.encode().split()
            # N-grams from the same items share one ID set, merged once per text, not per match.
            entry = len(words), frozenset(item_ids)
            automaton.add_word(
                _pad_words(words).decode("latin-1"),
                interned_entries.setdefault(entry, entry),
            )
        automaton.make_automaton()
        return automaton

    def overlap(self, text: bytes, earlier: dict | None) -> dict:
        """Compute one text's overlap and merge it with the result from earlier automata."""
        words = text.translate(_NORMALISATION_TABLE).split()
        normalised_text = _pad_words(words)
        matches = (
            list(self._automaton.iter(normalised_text.decode("latin-1")))
            if len(self._automaton)
            else []
        )
        previous_overlap = earlier or {
            "n_words": len(words),
            "n_hit": 0,
            "item_ids": [],
            "passages": [],
        }
        if not matches:
            return previous_overlap
        # A match ends on the space after its last word, and the space at index n follows n words.
        space_offsets = np.flatnonzero(
            np.frombuffer(normalised_text, np.uint8) == ord(" ")
        )
        stop_indices = np.searchsorted(
            space_offsets, [end for end, _ in matches]
        ).tolist()
        word_ranges = [
            (stop - length, length)
            for stop, (_, (length, _)) in zip(stop_indices, matches)
        ]
        word_ranges += [
            (passage["first_word"], passage["n_words"])
            for passage in previous_overlap["passages"]
        ]
        passages = _merge_passages(text.decode(), word_ranges)
        item_ids = set(previous_overlap["item_ids"]).union(
            *{ids for _, (_, ids) in matches}
        ) - {None}
        return {
            "n_words": len(words),
            "n_hit": sum(passage["n_words"] for passage in passages),
            "item_ids": sorted(item_ids),
            "passages": passages,
        }


def _pad_words(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends so that only whole words can match."""
    return b" " + b" ".join(words) + b" "


def _merge_passages(text: str, word_ranges: list[tuple[int, int]]) -> list[dict]:
    """Merge overlapping or adjacent (start, count) word ranges and map them to text offsets."""
    merged: list[list[int]] = []
    for start, count in sorted(word_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + count)
        else:
            merged.append([start, start + count])
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    return [
        {
            "start": word_spans[start][0],
            "end": word_spans[stop - 1][1],
            "first_word": start,
            "n_words": stop - start,
        }
        for start, stop in merged
    ]


def _compute_overlaps(
    matcher: Broadcast, texts: pa.Array, earlier: pa.Array | None = None
) -> pa.Array:
    previous_overlaps = [None] * len(texts) if earlier is None else earlier.to_pylist()
    overlaps = map(
        matcher.value.overlap, texts.cast(pa.binary()).to_pylist(), previous_overlaps
    )
    return pa.array(list(overlaps), _OVERLAP_TYPE)
