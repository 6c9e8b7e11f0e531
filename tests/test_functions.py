"""Tests for column functions, using Python's decimal, csv and json modules as references."""

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.awkward_data import INVALID_DATES
from tests.support import collect_tuples
from tillhouse.functions import csv_text, dates, json_text, money, statistics
from tillhouse.functions.bands import ORDER_SIZES, REVENUE_CATEGORIES, Bins
from tillhouse.operators.dashboard import relative_periods
from tillhouse.schemas import TEXT, build_schema
from tillhouse.sources.tables import create_literal_df


def evaluate(spark, column_fn, values, type_name="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {type_name}")
    return [
        result
        for (result,) in collect_tuples(
            df.select(column_fn(F.col("value")).alias("result"))
        )
    ]


def test_strict_date_accepts_only_valid_iso_dates(spark):
    parsed = evaluate(
        spark, dates.strict_date, ["2024-02-29", "2025-02-29", *INVALID_DATES]
    )
    assert parsed == [date(2024, 2, 29), None] + [None] * len(INVALID_DATES)


def test_strict_timestamp_accepts_only_utc_with_second_precision(spark):
    texts = ["2025-11-01T23:59:59Z", "2025-11-01T23:59:60Z", "2025-11-01T23:59:59.5Z"]
    texts += ["2025-11-01T23:59:59+01:00", "2025-11-01T23:59:59"]
    parsed = evaluate(spark, dates.strict_utc_timestamp, texts)
    assert parsed == [datetime(2025, 11, 1, 23, 59, 59), None, None, None, None]


@pytest.mark.parametrize(
    ("today", "quarter"),
    [
        (date(2025, 1, 1), (date(2024, 10, 1), date(2024, 12, 31))),
        (date(2025, 6, 30), (date(2025, 1, 1), date(2025, 3, 31))),
        (date(2025, 12, 1), (date(2025, 7, 1), date(2025, 9, 30))),
    ],
)
def test_last_quarter_is_the_previous_calendar_quarter(today, quarter):
    assert relative_periods(today)["last_quarter"] == quarter


def test_rounded_ratio_rounds_half_away_from_zero_exactly(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-(10**7), 10**7) / 100, rng.choice([2, 8, 40, 7]))
        for _ in range(500)
    ]
    pairs += [(1.005, 1), (-1.005, 1), (49_999_999.99, 10**10), (50_000_000.0, 10**10)]
    df = create_literal_df(spark, pairs, "amount double, count long")
    rounded = collect_tuples(
        df.select(money.rounded_ratio(money.exact("amount"), "count"))
    )
    cent = Decimal("0.01")
    assert rounded == [
        (float((Decimal(str(amount)) / count).quantize(cent, ROUND_HALF_UP)),)
        for amount, count in pairs
    ]


def test_division_by_zero_returns_null(spark):
    for divide in (money.ratio, money.rounded_ratio, money.percentage):
        assert evaluate(
            spark, lambda divisor, f=divide: f(F.lit(1), divisor), [0], "int"
        ) == [None]


def test_total_avoids_floating_point_error(spark):
    amounts_df = spark.range(1000).select(F.lit(0.1).alias("total_amount"))
    assert amounts_df.agg(money.total()).first()[0] == 100.0


def test_constant_column_has_zero_stddev_and_null_correlation_across_partitions(spark):
    df = spark.range(0, 1001, 1, 7).select("id", F.lit(0.1).alias("constant"))
    stats_df = df.agg(
        statistics.stddev("constant"), statistics.correlation("id", "constant")
    )
    assert tuple(stats_df.first()) == (0.0, None)


def test_bins_respect_configured_edge_inclusivity(spark):
    assert evaluate(spark, REVENUE_CATEGORIES.of, [49, 50, None], "int") == [
        "low",
        "medium",
        None,
    ]
    assert evaluate(spark, ORDER_SIZES.of, [3, 4, 6], "int") == [
        "small",
        "medium",
        "bulk",
    ]


@pytest.mark.parametrize(
    ("edges", "names"), [((2, 1), "abc"), ((1, 2), "ab"), ((), "a")]
)
def test_rejects_invalid_bins(edges, names):
    with pytest.raises(ValueError):
        Bins(edges, tuple(names))


def test_csv_fields_round_trip(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a ,"\\é😀', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    records += [['"' * 100_000, "x" * 100_000], [","] * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(spark, csv_text.split_cells, buffer.getvalue().splitlines()) == records
    )


def test_split_cells_returns_null_for_malformed_quoting(spark):
    lines = ['a,"b', 'a,b"', 'a,"b"c', ' "a",b', '"a"",b', "a\rb"]
    assert evaluate(spark, csv_text.split_cells, lines) == [None] * len(lines)


@pytest.mark.parametrize(
    "object_type",
    [
        json_text.VARIANT_MAP_TYPE,
        json_text.EMPTY_SCHEMA,
        json_text.to_lenient_schema(build_schema(a=TEXT, d=LongType())),
    ],
)
def test_parse_object_array_matches_python_on_mutated_json(spark, object_type):
    # Mutate sample JSON by truncating at every position and deleting or replacing each character.
    valid_json = '[{"a": [1, {"b": null}], "c": "x\\"]"}, {"d": -1.5e3, "e": true}, {}]'
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    texts += [
        valid_json[:i] + replacement + valid_json[i + 1 :]
        for i in range(len(valid_json) + 1)
        for replacement in ("", "]", "}", ",", '"', "0", " ", "\n")
    ]

    def count_objects_in_python(text):
        try:
            items = json.loads(text)
        except ValueError:
            return None
        is_object_array = isinstance(items, list) and all(
            isinstance(item, dict) for item in items
        )
        return len(items) if is_object_array else None

    def count_objects_in_spark(text):
        return F.array_size(json_text.parse_object_array(text, object_type))

    counts = evaluate(spark, count_objects_in_spark, texts)
    assert dict(zip(texts, counts)) == {
        text: count_objects_in_python(text) for text in texts
    }
