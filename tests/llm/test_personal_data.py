import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, documents, get_executed_plan, generate_text
from tillhouse.llm import inputs, queries
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.personal_data import (
    fit_detector,
    redact_personal_data,
    with_personal_data,
)
from tillhouse.llm.personal_data_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_plain_spans,
)
from tillhouse.llm.personal_data_examples import (
    EXAMPLE_SCHEMA,
    generate_synthetic_examples,
)
from tillhouse.sources.tables import create_literal_df

# All addresses and numbers in this file are synthetic test data.
FRAGMENTS = [
    *"@.+-( )a_é\n",
    "x@y.z",
    "b.c",
    "1.2.",
    "256",
    "007",
    "4111 1111 ",
    "11111111",
]
FRAGMENTS += [" dot ", "[AT]", " at ", "::", "a:b"]


@pytest.fixture(scope="module")
def detector(spark):
    return inputs.train_personal_data_detector(spark)


def reference_regex_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    formats = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(formats)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    assert find_plain_spans(text) == reference_regex_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not [
        *find_plain_spans(text),
        *find_candidate_spans(text),
    ]


def test_query_reports_all_plain_spans_and_flags_no_clean_documents(spark, medium_data):
    result_df = queries.personal_data_spans(spark, medium_data)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("EvalPython") == 1
    )
    rows_by_id = collect_by_id(result_df)
    for doc in inputs.table(spark, medium_data, "documents").collect():
        spans, row = reference_regex_spans(doc.text), rows_by_id[doc.doc_id]
        serialized_spans = [
            f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        ]
        assert row[1:5] == tuple(
            sum(span[1] == kind for span in spans) for kind in range(4)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans or re.search("[0-9]{16}", doc.text))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 200, (3000, 4)).astype(np.uint8)
    labels = (features[:, 0] > 60) ^ (features[:, 2] > 150)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], n_trees=15)
    assert np.mean((trees.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.98


def test_precision_and_recall_on_unseen_examples(spark, detector):
    labeled_spans = set()
    model_spans = set()
    plain_spans = set()
    examples_df = generate_synthetic_examples(spark, 600, seed=7)
    for i, row in enumerate(
        with_personal_data(examples_df, detector, output="found").collect()
    ):
        labeled_spans |= {(i, *span) for span in row.spans}
        model_spans |= {(i, *span[:3]) for span in row.found if not span.is_plain}
        plain_spans |= {(i, *span[:3]) for span in row.found if span.is_plain}
    assert len(labeled_spans & plain_spans) < 0.5 * len(labeled_spans)
    assert len(labeled_spans & (model_spans | plain_spans)) > 0.95 * len(labeled_spans)
    assert len(labeled_spans & model_spans) > 0.93 * len(model_spans)


def test_redacts_only_personal_data_in_handwritten_sentences(spark, detector):
    redactions = {
        "Write to ada [at] example [dot] org, please.": "Write to [EMAIL], please.",
        "😀 josé.ruiz@example.com!": "😀 [EMAIL]!",
        "Call (415) 555-0132 or +44 20 7946 0958.": "Call [PHONE] or [PHONE].",
        "Seen at 2001:db8::8a2e:7334 and 192.0.2.7": "Seen at [IP] and [IP]",
        "Paid by card 4111 1111 1111 1112 today": "Paid by card [CARD] today",
    }
    clean_texts = [
        "On 2024-03-15 10:22:31 we met at noon.",
        "Order 4111111111111112 costs 1.250.000",
    ]
    clean_texts += [
        "Pi is 3.14159265 in version 2.0.",
        "ISBN 978-3-161-48410-0, 1990-2005",
    ]
    actual = redact_personal_data(
        documents(spark, [*redactions, *clean_texts]), detector
    ).collect()
    assert [row.text for row in actual] == [*redactions.values(), *clean_texts]


def test_redacts_edge_case_rows_and_preserves_other_columns(spark, detector):
    long_text = " ".join(
        [
            "7" * 90_000,
            "a" * 90_000 + "@",
            "0" * 5000 + "999.1.1.1",
            generate_text(1, 9000),
        ]
    )
    texts = [None, "", "x@example.com", "x@example.com", long_text + " x@example.com"]
    docs_df = documents(spark, texts).withColumns(
        {"redacted": F.lit("mine"), "n": F.lit(-1)}
    )
    actual = (
        redact_personal_data(docs_df, detector, length="n").drop("doc_id").collect()
    )
    assert actual[:4] == [
        (None, "mine", -1),
        ("", "mine", -1),
        *[("[EMAIL]", "mine", 7)] * 2,
    ]
    assert actual[4].text == long_text + " [EMAIL]"
    assert with_personal_data(documents(spark, []), detector).collect() == []


def test_untrained_detector_finds_only_plain_spans(spark):
    untrained = fit_detector(create_literal_df(spark, [(None, None)], EXAMPLE_SCHEMA))
    assert untrained.find("Call (415) 555-0132 or x@example.com") == ([(23, 0, 36)], [])
