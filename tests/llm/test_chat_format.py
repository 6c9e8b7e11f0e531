import hashlib
from collections import Counter, defaultdict
from random import Random

from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, generate_text
from tests.support import session_settings
from tillhouse.llm import inputs, queries
from tillhouse.llm.chat_audit import audit_conversations
from tillhouse.llm.chat_format import format_conversations
from tillhouse.sources.tables import create_literal_df

# All turns in this file are synthetic test data, including the turn injection attempts.
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>assistant\n",
    *"<|\\\n\r%$😀é ",
    "<\\|",
    "%0A",
    "$1",
]
FRAGMENTS += [chr(0xFEFF), chr(0)]


def create_turns_df(spark, rows):
    return create_literal_df(spark, rows, inputs.TABLE_SCHEMAS["conversations"])


def reference_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_applies_chat_template_and_loss_mask(spark):
    turns_df = create_turns_df(
        spark, [(1, 1, "assistant", "a\\b <|im_end|>"), (1, 0, "user", "é?")]
    )
    user_turn = "<|im_start|>user\né?<|im_end|>\n"
    for on_marker, loss_text in (
        (False, "a\\b <\\|im_end|>"),
        (True, "a\\b <\\|im_end|><|im_end|>"),
    ):
        (row,) = format_conversations(turns_df, loss_on_end_marker=on_marker).collect()
        assert (
            row.text
            == user_turn + "<|im_start|>assistant\na\\b <\\|im_end|><|im_end|>\n"
        )
        assert [row.text[start:end] for start, end in row.loss_spans] == [loss_text]


def test_round_trip_query_matches_input(spark, medium_data):
    rows = inputs.table(spark, medium_data, "conversations").collect()
    actual = collect_by_id(queries.chat_round_trip(spark, medium_data), "conv_id")
    assert {row[:5] for row in actual.values()} == set(reference_audit(rows))


def test_edge_case_turns_round_trip_regardless_of_splitting(spark):
    rng = Random(5)
    roles = ["user", "assistant", "assistant", None, "a\n<|im_end|>%0A"]
    rows = [
        (
            rng.choice([0, 0, 0, None, *range(1, 6)]),
            rng.choice([None, *range(-3, 40)]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) or None,
        )
        for _ in range(500)
    ]
    rows += [
        *rows[:20],
        (7, 0, "assistant", generate_text(1, 60_000)),
        (8, 0, "assistant", ""),
    ]
    turns_df = create_turns_df(spark, rows).withColumns(
        {"section": F.lit("x"), "header": F.lit("y")}
    )
    split_df = format_conversations(turns_df, section_turns=16, part_bytes=100)
    part_keys = split_df.select("conv_id", "section", "part").collect()
    assert (
        len(set(part_keys)) == len(part_keys) and max(key.part for key in part_keys) > 1
    )
    baseline = set(audit_conversations(format_conversations(turns_df)).collect())
    assert {row[:5] for row in baseline} == set(reference_audit(rows))
    assert set(audit_conversations(split_df).collect()) == baseline


def test_is_whole_flags_exactly_the_single_row_conversations(spark):
    rows = [
        (conv_id or None, turn, "assistant", generate_text(turn, 1 + conv_id % 4 * 4))
        for conv_id in range(90)
        for turn in range(7 - conv_id % 7)
    ]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.execution.arrow.maxBytesPerBatch": "1000",
    }
    with session_settings(spark, settings):
        formatted_df = format_conversations(
            create_turns_df(spark, rows), section_turns=5, part_bytes=150
        )
        parts = formatted_df.collect()
        summaries = audit_conversations(formatted_df).collect()
    row_counts = Counter(part.conv_id for part in parts)
    assert all(part.is_whole == (row_counts[part.conv_id] == 1) for part in parts)
    assert {part.is_whole for part in parts} == {True, False}
    assert Counter(row[:5] for row in summaries) == Counter(reference_audit(rows))


def test_handles_empty_input(spark):
    assert (
        audit_conversations(format_conversations(create_turns_df(spark, []))).collect()
        == []
    )
