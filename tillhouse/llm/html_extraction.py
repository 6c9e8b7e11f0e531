"""Extract the main text of web pages as the maximum-scoring span of their words and tags.

Each token type has a probability of being main text, learned from labelled pages. A word's score
is that probability, and a tag is penalised in proportion to its complement. One linear scan finds
the span with the highest total score (based on Pasternack and Roth 2009). Extraction is a single
pass over the pages with no shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.markup import (
    ARTICLE,
    FURNITURE,
    INSET,
    LINK_WORDS,
    OUTSIDE,
    TEXT_TAGS,
    UNMARKED,
    WORDS,
    Token,
    page_tokens,
)
from tillhouse.llm.rows import bounded_sample

# Maximum number of pages used to fit the weights.
TRAINING_PAGES = 2000
# Number of words with probability 1 needed to offset a tag that is never part of the main text.
TAG_COST = 3.0

# Smoothing pseudocount: each token type's prior is weighted as this many observations.
_PRIOR_TOKENS = 20
_TRAINING_TASKS = 8
_WEIGHTED_TAGS = TEXT_TAGS | {"a", "div", "section", "article", "main"}
_TOKEN_COUNTS_TYPE = pa.list_(
    pa.struct(
        {
            "zone": pa.string(),
            "name": pa.string(),
            "is_main": pa.bool_(),
            "n": pa.int64(),
        }
    )
)


class Weights(dict):
    """Token scores keyed by zone and name. Types unseen in training fall back to their prior."""

    def __init__(self, counts: Mapping[tuple[str, str], tuple[int, int]] | None = None):
        """``counts`` maps each token type to its main-text count and total count."""
        super().__init__(
            {
                kind: _score(*kind, *kind_counts)
                for kind, kind_counts in (counts or {}).items()
            }
        )

    def __missing__(self, kind: tuple[str, str]) -> float:
        return _score(*kind, 0, 0)


def fit_weights(
    pages: DataFrame,
    html: str = "html",
    label: str | None = None,
    max_pages: int = TRAINING_PAGES,
) -> Weights:
    """Fit weights from how often each token type is main text, on at most ``max_pages`` pages.

    ``label`` names a column of ground-truth text, in the format returned by ``with_main_text``.
    An unlabelled page is labelled from its article markup, or skipped if it has none.
    Each page is also counted as if that markup were missing, to fit the weights for pages
    without article markup.
    """
    ground_truth = F.lit(None).cast("string") if label is None else F.col(label)
    labelled_df = pages.select(F.col(html).alias("html"), ground_truth.alias("right"))
    sample_df = bounded_sample(labelled_df, F.col("html"), max_pages).repartition(
        _TRAINING_TASKS
    )
    counts = (
        sample_df.select(
            F.inline_outer(
                apply_text_udf(
                    _count, _TOKEN_COUNTS_TYPE, F.col("html"), F.col("right")
                )
            )
        )
        .groupBy("zone", "name")
        .agg(F.sum(F.col("n") * F.col("is_main").cast("int")), F.sum("n"))
        .collect()
    )
    return Weights(
        {
            (zone, name): (main_count, total_count)
            for zone, name, main_count, total_count in counts
            if zone
        }
    )


def with_main_text(
    pages: DataFrame, weights: Weights, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add or replace a column containing the main text of each page.

    The text consists of the blocks overlapping the highest-scoring span, excluding any menus,
    adverts, forms and comments within it. Character references are decoded, whitespace in a block
    collapses to one space, and blocks are separated by a blank line. Ties go to the first span.
    A null, empty or boilerplate-only page yields an empty string. Rows are processed
    independently, so duplicates are preserved.
    """
    text = apply_text_udf(
        partial(_extract_main_texts, weights), pa.string(), F.col(html)
    )
    return pages.withColumn(output, text)


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the first subarray with the largest positive sum."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = (start, index + 1)
            best_sum = running_sum
    return best_span


def _score(zone: str, name: str, main_count: int, total_count: int) -> float:
    probability = (main_count + _PRIOR_TOKENS * _prior(zone, name)) / (
        total_count + _PRIOR_TOKENS
    )
    return probability if name in (WORDS, LINK_WORDS) else -TAG_COST * (1 - probability)


def _prior(zone: str, name: str) -> float:
    if zone in (FURNITURE, OUTSIDE):
        return 1e-4
    if zone == INSET:
        return 1e-4 if name in (WORDS, LINK_WORDS) else 0.99
    if name == WORDS or name.lstrip("/") in TEXT_TAGS:
        return 0.99
    if name == LINK_WORDS:
        return 0.1
    if name in ("a", "/a"):
        return 0.8
    return 0.95 if zone == ARTICLE else 0.1


def _extract_text_blocks(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the non-boilerplate text of each block, omitting empty blocks."""
    content_tokens = (
        token for token in tokens if token.text and token.zone not in (FURNITURE, INSET)
    )
    block_texts = (
        (block, " ".join("".join(token.text for token in block_tokens).split()))
        for block, block_tokens in groupby(content_tokens, lambda token: token.block)
    )
    return {block: text for block, text in block_texts if text}


def _extract_main_texts(weights: Weights, pages: pa.Array) -> pa.Array:
    texts = []
    for tokens in map(page_tokens, pages.to_pylist()):
        start, end = find_max_subarray(
            weights[token.zone, token.name] * token.size for token in tokens
        )
        block_range = (
            range(tokens[start].block, tokens[end - 1].block + 1) if end else ()
        )
        blocks = _extract_text_blocks(
            token for token in tokens if token.block in block_range
        )
        texts.append("\n\n".join(blocks.values()))
    return pa.array(texts, pa.string())


def _count(pages: pa.Array, right_texts: pa.Array) -> pa.Array:
    rows = []
    for tokens, ground_truth in zip(
        map(page_tokens, pages.to_pylist()), right_texts.to_pylist()
    ):
        counts: Counter[tuple] = Counter()
        for token, is_main in zip(tokens, _label_tokens(tokens, ground_truth)):
            # Other tags keep their prior, so arbitrary tag names cannot grow the model.
            if (
                token.name in (WORDS, LINK_WORDS)
                or token.name.lstrip("/") in _WEIGHTED_TAGS
            ):
                counts[token.zone, token.name, is_main] += token.size
                if token.zone in (ARTICLE, OUTSIDE):
                    counts[UNMARKED, token.name, is_main] += token.size
        rows.append([(*key, count) for key, count in counts.items()])
    return pa.array(rows, _TOKEN_COUNTS_TYPE)


def _label_tokens(tokens: list[Token], ground_truth: str | None) -> list[bool]:
    """Flag main-text words and the tags within their span; return [] if there is no main text."""
    if ground_truth is None:
        is_main = [token.zone == ARTICLE for token in tokens]
    else:
        expected_texts = set(ground_truth.split("\n\n"))
        main_blocks = {
            block
            for block, text in _extract_text_blocks(tokens).items()
            if text in expected_texts
        }
        is_main = [
            token.block in main_blocks and token.zone not in (FURNITURE, INSET)
            for token in tokens
        ]
    is_text = [token.name in (WORDS, LINK_WORDS) for token in tokens]
    main_indices = [
        index
        for index, token in enumerate(tokens)
        if is_text[index] and is_main[index] and token.size
    ]
    if not main_indices:
        return []

    def is_enclosing_token(index: int, boundary: int) -> bool:
        """Treat the first block's opening tags and the last block's closing tags as main text."""
        in_same_block = (
            0 <= index < len(tokens) and tokens[index].block == tokens[boundary].block
        )
        return in_same_block and (
            not tokens[index].size or tokens[index].name.lstrip("/") in TEXT_TAGS
        )

    first, last = main_indices[0], main_indices[-1]
    while is_enclosing_token(first - 1, first):
        first -= 1
    while is_enclosing_token(last + 1, last):
        last += 1
    return [
        is_main[index] if is_text[index] else first <= index <= last
        for index in range(len(tokens))
    ]
