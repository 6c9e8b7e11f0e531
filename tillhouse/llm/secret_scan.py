"""Secret scanning in pure Spark SQL, using known formats and statistical randomness tests.

Known formats are always reported. Any other long token is assigned the smallest standard encoding
that contains all its characters, then given three tests: chi-squared uniformity over that alphabet,
a runs test on character classes, and serial correlation. The statistics measure whether the token
is consistent with random data, and how unlikely a word or identifier of the same length is to look
this random. The latter is a p-value, corrected with the Benjamini-Hochberg procedure over the whole
corpus, separately for each token length band. This prevents short tokens, which are numerous and
hard to classify, from inheriting a lenient threshold from long ones.

A scan reads the texts once. Only spans and p-values are stored, never the secrets themselves.
"""

import math
import operator
import re
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.spans import let, replace_spans, prefix_scan
from tillhouse.sinks.tables import stage_table

KINDS = ("assign", "access", "hex", "random")
FALSE_DISCOVERY_RATE = 0.01
# Fraction of truly random tokens that the randomness tests may reject as patterned.
PATTERN_SIGNIFICANCE_LEVEL = 0.001
MIN_TOKEN_LENGTH = 20
PLACEHOLDER = "[SECRET]"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
_HEX_KEY = r"[0-9a-f]{32,}"

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
# P-values are rounded up to a grid of this many levels per power of ten, down to 1e-30. This
# keeps the histogram small without invalidating the Benjamini-Hochberg procedure.
_LEVELS_PER_DECADE = 10
_MAX_LEVEL = 300


class Encoding(NamedTuple):
    """An alphabet with baseline statistics for words, identifiers and padded numbers that use it.

    ``coincidence`` is the probability that two characters of such a string are equal, and
    ``class_changes`` is the probability that adjacent characters belong to different classes.
    """

    alphabet: str
    coincidence: float
    class_changes: float


_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
ENCODINGS = {
    "hex": Encoding(string.digits + "abcdef", 0.14, 0.2),
    "upper_hex": Encoding(string.digits + "ABCDEF", 0.14, 0.2),
    "base32": Encoding(string.ascii_uppercase + "234567", 0.06, 0.1),
    "base36": Encoding(string.digits + string.ascii_lowercase, 0.06, 0.1),
    "upper_base36": Encoding(string.digits + string.ascii_uppercase, 0.06, 0.1),
    "base62": Encoding(_BASE62, 0.045, 0.35),
    "base64": Encoding(_BASE62 + "+/", 0.045, 0.35),
}


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id and ``spans``: the ``kind``, ``start`` and ``end`` of each secret.

    Offsets are in code points, ends are exclusive, and spans are sorted by start and then in
    ``KINDS`` order. An ``assign`` span covers the name and the value. Spans of different known
    formats may overlap, but a ``random`` token inside one of them is not reported again. Null text
    has no spans. Duplicate rows are preserved, and each counts towards the FDR correction.
    Other columns are ignored, and empty input produces empty output.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    scanned = stage_table(
        docs.select(
            F.col(id_column).alias("id"),
            find_known_format_spans(content).alias("known"),
            score_tokens(content).alias("tokens"),
        )
    )
    cutoffs = _compute_cutoffs(scanned, F.col("tokens"), false_discovery_rate)
    spans = _merge_secret_spans(F.col("known"), F.col("tokens"), cutoffs)
    return scanned.select(F.col("id").alias(id_column), spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    text: str = "text",
) -> DataFrame:
    """Replace the spans reported by ``scan_secrets`` with ``PLACEHOLDER``.

    The texts are read twice, first to compute the thresholds, and are neither stored nor shuffled.
    Overlapping spans become one placeholder. Null text stays null, and all rows and other columns
    are preserved.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    tokens = score_tokens(content)
    cutoffs = _compute_cutoffs(docs, tokens, false_discovery_rate)
    spans = _merge_secret_spans(find_known_format_spans(content), tokens, cutoffs)
    return docs.withColumn(text, replace_spans(F.col(text), spans, PLACEHOLDER))


def find_known_format_spans(text: Column) -> Column:
    """Find the spans of credential assignments, access keys and long hexadecimal strings."""
    assignments = F.filter(
        _find_matches(text, _ASSIGNMENT),
        lambda match: F.length(F.regexp_extract(match["text"], _ASSIGNMENT, 2))
        >= _MIN_ASSIGNED_VALUE_LENGTH,
    )
    return F.concat(
        F.transform(assignments, lambda match: _match_to_span("assign", match)),
        F.transform(
            _find_matches(text, _ACCESS_KEY),
            lambda match: _match_to_span("access", match),
        ),
        F.transform(
            _find_matches(text, _HEX_KEY), lambda match: _match_to_span("hex", match)
        ),
    )


def score_tokens(text: Column) -> Column:
    """Return each long token's ``start``, ``end``, length ``band`` and p-value ``level``.

    There are two bands per doubling of length. Clearly patterned tokens get level 0 (p = 1).
    """

    def score_match(match: Column) -> Column:
        def quantise_p_value(result: Column) -> Column:
            neg_log_p = -F.log10(F.greatest(result["p_ordinary"], F.lit(1e-300)))
            level = F.least(F.floor(neg_log_p * _LEVELS_PER_DECADE), F.lit(_MAX_LEVEL))
            return F.when(
                result["p_random"] >= PATTERN_SIGNIFICANCE_LEVEL, level
            ).otherwise(0)

        return _struct(
            start=match["start"],
            end=match["end"],
            band=F.floor(2 * F.log2(match["end"] - match["start"])).cast("int"),
            level=let(run_randomness_tests(match["text"]), quantise_p_value).cast(
                "int"
            ),
        )

    return F.transform(
        _find_matches(text, rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}={{0,2}}"),
        score_match,
    )


def run_randomness_tests(token: Column) -> Column:
    """Return the ``encoding``, ``p_random`` and ``p_ordinary`` of a token of base64 characters.

    ``p_random`` combines the three tests by Fisher's method under the null hypothesis of uniform,
    independent characters. ``p_ordinary`` combines uniformity and runs by Stouffer's method under
    the null hypothesis of an ordinary string, as modelled by its ``Encoding``.
    """
    normalised = F.translate(token, "-_=", "+/")
    return let(
        normalised,
        lambda value: let(
            _infer_encoding(value),
            lambda encoding: let(
                _compute_token_statistics(value, encoding), _compute_p_values
            ),
        ),
    )


def compute_discovery_thresholds(
    histogram: list[Row], false_discovery_rate: float
) -> dict[int, int]:
    """Return each band's lowest significant level (Benjamini-Hochberg), if it has one."""
    band_totals = Counter()
    cumulative_counts = Counter()
    cutoffs = {}
    for band, _, count in histogram:
        band_totals[band] += count
    for band, level, count in sorted(histogram, reverse=True):
        cumulative_counts[band] += count
        critical_value = (
            false_discovery_rate * cumulative_counts[band] / band_totals[band]
        )
        if 10 ** (-level / _LEVELS_PER_DECADE) <= critical_value:
            cutoffs[band] = level
    return cutoffs


def _compute_cutoffs(
    df: DataFrame, tokens: Column, false_discovery_rate: float
) -> Column:
    """Compute an array of cutoff levels, indexed by band, from the ``tokens`` of all rows."""
    histogram = df.select(F.inline(tokens)).groupBy("band", "level").count().collect()
    levels = compute_discovery_thresholds(histogram, false_discovery_rate)
    return F.lit([levels.get(band, _MAX_LEVEL + 1) for band in range(64)])


def _merge_secret_spans(known_spans: Column, tokens: Column, cutoffs: Column) -> Column:
    """Merge known-format spans with the significant tokens they do not cover, in sorted order.

    Known spans sort before tokens with the same start, so a token is covered exactly when an
    earlier span ends at or after its end. This avoids comparing every token with every span.
    """
    significant_tokens = F.filter(
        tokens, lambda token: token["level"] >= cutoffs[token["band"]]
    )
    random_spans = F.transform(
        significant_tokens, lambda token: _match_to_span("random", token)
    )

    def drop_covered_tokens(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return (span["kind"] != KINDS.index("random")) | (
                span["end"] > prev_max_end
            )

        return let(
            prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest),
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, max_ends[i])
            ),
        )

    return F.transform(
        let(F.array_sort(F.concat(known_spans, random_spans)), drop_covered_tokens),
        lambda span: _struct(
            kind=F.lit(list(KINDS))[span["kind"]], start=span["start"], end=span["end"]
        ),
    )


def _infer_encoding(token: Column) -> Column:
    """Return the first encoding that contains all of the token's characters, with its constants."""
    candidates = []
    for name, (alphabet, coincidence, class_changes) in ENCODINGS.items():
        class_probs = [
            len(re.findall(char_class, alphabet)) / len(alphabet)
            for char_class in _CHARACTER_CLASSES
        ]
        constants = _struct(
            name=F.lit(name),
            alphabet=F.lit(alphabet),
            two_alike=F.lit(sum(prob**2 for prob in class_probs)),
            three_alike=F.lit(sum(prob**3 for prob in class_probs)),
            coincidence=F.lit(coincidence),
            class_changes=F.lit(class_changes),
        )
        candidates.append(F.when(~token.rlike(f"[^{alphabet}]"), constants))
    return F.coalesce(*candidates)


def _compute_token_statistics(token: Column, encoding: Column) -> Column:
    """Compute a token's length, equal character pairs, class transitions and serial correlation."""
    n = F.length(token).cast("double")
    k = F.length(encoding["alphabet"]).cast("double")

    def add_equal_pairs(acc: Column, character: Column) -> Column:
        count = n - F.length(F.replace(token, character))
        return acc + let(count, lambda freq: freq * (freq - 1) / 2)

    def add_lag_product(acc: Column, character: Column) -> Column:
        z_score = (F.instr(encoding["alphabet"], character) - (k + 1) / 2) / F.sqrt(
            (k * k - 1) / 12
        )
        return let(z_score, lambda z: _struct(sum=acc["sum"] + acc["last"] * z, last=z))

    zero = F.lit(0.0)
    return let(
        F.split(token, ""),
        lambda characters: _struct(
            encoding=encoding,
            n=n,
            k=k,
            equal_pairs=F.aggregate(
                F.array_distinct(characters), zero, add_equal_pairs
            ),
            changes=F.regexp_count(token, F.lit("+|".join(_CHARACTER_CLASSES) + "+"))
            - 1,
            serial=F.aggregate(
                characters, _struct(sum=zero, last=zero), add_lag_product
            )["sum"]
            / (n - 1),
        ),
    )


def _compute_p_values(found: Column) -> Column:
    encoding = found["encoding"]
    n = found["n"]
    k = found["k"]
    n_pairs, n_adjacent = n * (n - 1) / 2, n - 1

    # Pearson's chi-squared statistic, made approximately normal by the Wilson-Hilferty transform.
    chi_squared = k * (2 * found["equal_pairs"] + n) / n - n
    uniformity_variance = 2 / (9 * (k - 1))
    uniformity_z = (F.cbrt(chi_squared / (k - 1)) - 1 + uniformity_variance) / F.sqrt(
        uniformity_variance
    )
    p_pair = encoding["two_alike"]
    p_triple = encoding["three_alike"]
    runs_variance = n_adjacent * p_pair * (1 - p_pair) + 2 * (n_adjacent - 1) * (
        p_triple - p_pair * p_pair
    )
    runs_z = (found["changes"] - n_adjacent * (1 - p_pair)) / F.sqrt(runs_variance)
    serial_z = found["serial"] * F.sqrt(n_adjacent)
    p_product = (
        _normal_upper_tail(uniformity_z)
        * 4
        * _normal_upper_tail(F.abs(runs_z))
        * _normal_upper_tail(F.abs(serial_z))
    )
    p_random = let(
        -F.log(F.greatest(p_product, F.lit(1e-300))),
        lambda x: F.exp(-x) * (1 + x + x * x / 2),
    )

    def binomial_z_score(observed: Column, trials: Column, prob: Column) -> Column:
        return (observed - trials * prob) / F.sqrt(trials * prob * (1 - prob))

    fewer_repeats_z = -binomial_z_score(
        found["equal_pairs"], n_pairs, encoding["coincidence"]
    )
    more_changes_z = binomial_z_score(
        found["changes"], n_adjacent, encoding["class_changes"]
    )
    p_ordinary = _normal_upper_tail((fewer_repeats_z + more_changes_z) / math.sqrt(2))
    return _struct(encoding=encoding["name"], p_random=p_random, p_ordinary=p_ordinary)


def _normal_upper_tail(z: Column) -> Column:
    """Approximate the normal upper tail to 0.3%, even for large z (Borjesson and Sundberg 1979)."""

    def approximate_tail(x: Column) -> Column:
        density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        return F.when(x >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, approximate_tail)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``text``, ``start`` and ``end`` of a pattern's leftmost non-overlapping matches.

    Spark does not expose match offsets, so they come from a running sum of match and gap lengths.
    """

    def add_offsets(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        segment_lengths = F.zip_with(
            gaps, found, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            found,
            prefix_scan(segment_lengths, operator.add),
            lambda match, end: _struct(
                text=match, start=end - F.length(match), end=end
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda found: F.when(F.size(found) > 0, add_offsets(found)).otherwise(
            F.array()
        ),
    )


def _match_to_span(kind: str, match: Column) -> Column:
    return _struct(
        start=match["start"], kind=F.lit(KINDS.index(kind)), end=match["end"]
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
