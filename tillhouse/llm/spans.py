"""Extract and replace text spans in Spark SQL without rescanning the text for each span.

A span is a struct with a ``start`` and an exclusive ``end``, counted in code points.
"""

import codecs
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_WIDTH, _WIDTH = "UTF-32", 4


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span.

    Locating a code point in UTF-8 requires scanning from the start, so the text is re-encoded once
    in a fixed-width encoding.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = encoded.substr(
            _WIDTH * span["start"] + 1, _WIDTH * (span["end"] - span["start"])
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve the text's own.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), _FIXED_WIDTH)

    return let(
        F.encode(text, _FIXED_WIDTH),
        lambda encoded: F.transform(spans, lambda span: extract_span(encoded, span)),
    )


def replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with ``placeholder``, merging overlaps. Spans must be sorted by start."""

    def rebuild_text(bound_spans: Column, max_ends: Column) -> Column:
        def gap_between(prev_max_end: Column, start: Column) -> Column:
            return F.when(
                start >= prev_max_end,
                F.struct(prev_max_end.alias("start"), start.alias("end")),
            )

        gaps = F.zip_with(
            max_ends, F.array_append(bound_spans["start"], F.length(text)), gap_between
        )
        return F.array_join(
            extract_span_texts(text, F.array_compact(gaps)), placeholder
        )

    def apply_replacements(bound_spans: Column) -> Column:
        max_ends = prefix_scan(
            F.concat(F.array(F.lit(0)), bound_spans["end"]), F.greatest
        )
        return F.when(
            F.size(bound_spans) > 0, let(max_ends, partial(rebuild_text, bound_spans))
        ).otherwise(text)

    return let(spans, apply_replacements)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan, such as a running sum, over an array of non-negative numbers.

    The stride doubles on each pass, since appending elements one at a time would be quadratic.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(array))))
        return F.when(
            F.size(array) > 1, F.aggregate(exponents, array, scan_step)
        ).otherwise(array)

    return let(values, scan)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``body``; Spark lambdas lack subexpression elimination."""
    return F.transform(F.array(value), body)[0]
