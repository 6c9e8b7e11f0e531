"""Test that each corpus job runs from the CLI and writes an output table and a report."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import documents, generate_text
from tillhouse import cli
from tillhouse.jobs.progress import read_report
from tillhouse.llm import inputs
from tillhouse.llm.__main__ import build_parser
from tillhouse.sources.tables import create_literal_df


@pytest.fixture
def job(spark, tmp_path):
    def run_job(name, *args, options=()):
        output_path = str(tmp_path / name)
        parsed_args = build_parser().parse_args(
            [name, *map(str, args), output_path, *options]
        )
        rows = cli.run(spark, parsed_args).collect()
        assert read_report(spark, output_path)["rows_written"] == len(rows)
        return rows

    return run_job


def test_jobs_can_be_chained(spark, tmp_path, job):
    # The email address, credential and benchmark item are synthetic test data.
    texts = [
        generate_text(1),
        generate_text(1),
        "Through the green gate.",
        "ada@example.com password=abcdefgh1",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "raw"))
    items_df = create_literal_df(
        spark, [(1, "Which gate?", "green gate")], "item_id int, q string, a string"
    )
    items_df.write.parquet(str(tmp_path / "items"))

    job("drop_near_copies", tmp_path / "raw")
    column_args = ["--item-texts", "q", "a"]
    job(
        "decontaminate",
        tmp_path / "drop_near_copies",
        tmp_path / "items",
        options=column_args,
    )
    job("redact_personal_data", tmp_path / "decontaminate")
    redacted_rows = job("redact_secrets", tmp_path / "redact_personal_data")
    assert sorted(redacted_rows) == [(0, generate_text(1)), (3, "[EMAIL] [SECRET]")]

    redacted_path = tmp_path / "redact_secrets"
    tokenizer = inputs.PACKING_TOKENIZER
    assert sorted(job("scan_secrets", redacted_path)) == [(0, []), (3, [])]
    token_counts = job("count_tokens", redacted_path, tokenizer, tmp_path / "cache")
    sequences = job("pack", redacted_path, tokenizer, options=["--capacity", "48"])
    assert sum(row.n_tokens for row in sequences) == sum(
        row.n_tokens + 1 for row in token_counts
    )
    assert max(row.n_tokens for row in sequences) == 48


def test_runs_page_embedding_quality_and_chat_jobs(spark, small_data, job):
    def table_path(name):
        return f"{small_data}/{name}.parquet"

    def count_rows(name):
        return inputs.table(spark, small_data, name).count()

    pages = job("extract_pages", table_path("pages"))
    assert len(pages) == count_rows("pages") and all(
        page.text and "html" not in page for page in pages
    )
    assert len(job("group_embeddings", table_path("embeddings"))) == count_rows(
        "embeddings"
    )
    filtered_rows = job("filter_quality", table_path("documents"), table_path("labels"))
    assert count_rows("documents") / 2 < len(filtered_rows) < count_rows("documents")
    chats = job("format_chats", table_path("conversations"))
    assert sum(chat.n_turns for chat in chats) == count_rows("conversations")
    with pytest.raises(AnalysisException, match="already exists"):
        job("format_chats", table_path("conversations"))
