import hashlib
import re
import string
from random import Random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    create_text_df,
)
from tillhouse.llm import inputs, queries, secret_scan

# All credentials in this file are synthetic test data.
FRAGMENTS = [
    "Token",
    "API_KEY",
    "paſswd",
    "toKen=",
    " : ",
    '"',
    "'",
    "short",
    "long/enough.1",
]
FRAGMENTS += ["AKIA", "ABCDEFGH", "0123456789abcdef", "😀", "\n", "=", " "]
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def slow_known_spans(text):
    formats = [
        ("(?ai)" + ASSIGNMENT_PATTERN, 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(formats)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(secret_scan.KINDS[kind], start, end) for start, kind, end in spans]


def random_tokens(encoding, length, count):
    rng = Random(encoding)
    alphabet = secret_scan.ENCODINGS[encoding].alphabet
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_query_matches_reference_regexes_without_false_positives(spark, medium_data):
    rows_by_id = collect_by_id(queries.secret_spans(spark, medium_data))
    for doc in inputs.table(spark, medium_data, "documents").collect():
        spans = slow_known_spans(doc.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in secret_scan.KINDS[:3]
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert rows_by_id[doc.doc_id][1:] == (*counts, digest, serialized_spans)
    assert any(row.n_assign for row in rows_by_id.values())


def test_detects_known_formats_in_edge_case_rows(spark):
    rng = Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300)]
    texts += [
        None,
        "",
        texts[0],
        "secret=abcdefgh " * 5000 + generate_text(1, 20_000) + "a" * 50_000,
    ]
    docs_df = create_text_df(spark, [(None, text) for text in texts]).withColumn(
        "spans", F.lit(1)
    )
    actual = [
        [tuple(span) for span in row.spans if span.kind != "random"]
        for row in secret_scan.scan_secrets(docs_df).collect()
    ]
    assert sorted(actual) == sorted(map(slow_known_spans, texts))
    assert secret_scan.scan_secrets(documents(spark, [])).collect() == []


def test_random_token_p_values_are_near_uniform_and_use_no_python_udf(spark):
    tokens = [
        token
        for encoding in secret_scan.ENCODINGS
        for token in random_tokens(encoding, 300, 150)
    ]
    result_df = documents(spark, tokens).select(
        secret_scan.run_randomness_tests(F.col("text"))
    )
    assert "Python" not in get_executed_plan(result_df)
    results = [result for (result,) in result_df.collect()]
    for i, encoding in enumerate(secret_scan.ENCODINGS):
        encoding_results = results[150 * i : 150 * (i + 1)]
        assert {result.encoding for result in encoding_results} == {encoding}
        quartiles = np.quantile(
            [result.p_random for result in encoding_results], [0.25, 0.5, 0.75]
        )
        assert np.abs(quartiles - [0.25, 0.5, 0.75]).max() < 0.13


def test_distinguishes_random_tokens_from_words_identifiers_and_patterns(spark):
    rng = Random(4)
    secrets = random_tokens("base62", 32, 40) + random_tokens("base64", 44, 40)
    secrets += random_tokens("upper_hex", 40, 40) + random_tokens("base36", 28, 40)
    words = [
        "".join(rng.choices(SYLLABLES[:-1], k=rng.randint(9, 16))) for _ in range(300)
    ]
    parts = "get user account manager factory request handler build default value index".split()
    identifiers = ["".join(map(str.title, rng.sample(parts, 5))) for _ in range(100)]
    identifiers += [separator.join(rng.sample(parts, 5)) for separator in "_-/" * 30]
    patterns = [
        string.ascii_letters + string.digits,
        "Ab1" * 12,
        "0123456789ABCDEF" * 2,
        "1" * 30,
    ]
    texts = [f"é {token}." for token in secrets + words + identifiers + patterns]
    rows_by_id = collect_by_id(secret_scan.scan_secrets(documents(spark, texts)))
    flagged_ids = {doc_id for doc_id, row in rows_by_id.items() if row.spans}
    assert all(
        rows_by_id[doc_id].spans == [("random", 2, len(texts[doc_id]) - 1)]
        for doc_id in flagged_ids
    )
    assert sum(doc_id < len(secrets) for doc_id in flagged_ids) >= 0.95 * len(secrets)
    assert sum(doc_id >= len(secrets) for doc_id in flagged_ids) <= 0.01 * len(
        flagged_ids
    )


def test_redaction_replaces_only_detected_spans(spark):
    rng = Random(6)
    tokens = random_tokens("base62", 40, 20)
    fragments = [*FRAGMENTS, chr(0xFEFF), *(f" {token} " for token in tokens[:3])]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    texts += [
        None,
        "",
        tokens[3],
        tokens[3],
        f"token={tokens[4]} {tokens[5]}",
        generate_text(1, 20_000),
    ]
    texts += ["é " + "\n".join(random_tokens("hex", 40, 5000))]
    docs_df = documents(spark, texts).withColumn("spans", F.lit(1))
    scan_results = collect_by_id(secret_scan.scan_secrets(docs_df))
    assert [span.kind for span in scan_results[204].spans] == ["assign", "random"]
    assert [span.kind for span in scan_results[206].spans] == ["hex"] * 5000

    def redact_spans(text, spans):
        parts, position = [], 0
        for _, start, end in spans:
            parts += [text[position:start], "[SECRET]"] if start >= position else []
            position = max(position, end)
        return text and "".join(parts) + text[position:]

    expected = [
        (doc_id, redact_spans(text, scan_results[doc_id].spans), 1)
        for doc_id, text in enumerate(texts)
    ]
    redacted_df = secret_scan.redact_secrets(docs_df)
    assert redacted_df.collect() == expected
    assert secret_scan.redact_secrets(documents(spark, [])).collect() == []


def test_thresholds_follow_step_up_procedure_per_band():
    histogram = [
        (8, 0, 1000),
        (8, 30, 5),
        (8, 60, 1),
        (9, 0, 10),
        (9, 30, 5),
        (10, 10, 3),
    ]
    assert secret_scan.compute_discovery_thresholds(histogram, 0.01) == {8: 60, 9: 30}
