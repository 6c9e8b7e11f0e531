import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import collect_by_id, generate_text
from tests.llm.test_packing import get_sequence_lengths
from tillhouse.jobs.progress import read_report
from tillhouse.llm import inputs
from tillhouse.sources.tables import create_literal_df


def create_documents_df(spark, rows):
    records = [(doc_id, text, None, None, len(text or "")) for doc_id, text in rows]
    return create_literal_df(spark, records, inputs.TABLE_SCHEMAS["documents"])


def test_each_stage_affects_only_its_target_rows(spark, medium_data):
    # The spam text and email address are synthetic test data.
    benchmark_text = inputs.table(spark, medium_data, "benchmark").first().text
    rows = [
        (1, generate_text(1, 300)),
        (2, "WIN!! BIG!! " * 80),
        (3, generate_text(1, 300)),
        (1, generate_text(1, 300)),
    ]
    rows += [
        (4, f"{generate_text(2, 300)} {benchmark_text}"),
        (5, f"{generate_text(3, 300)} ada@example.com"),
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "overlap", "fingerprint", "redacted", "length"], F.lit("x")
    )
    docs_df = create_documents_df(spark, rows).withColumns(conflicting_columns)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        filter_stages, ([1, 1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]), strict=True
    ):
        result_df = stage(spark, docs_df, medium_data)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = create_literal_df(spark, result_df.collect(), result_df.schema)
        assert sorted(row.doc_id for row in docs_df.collect()) == expected_ids
    redacted_text = f"{generate_text(3, 300)} [EMAIL]"
    assert collect_by_id(docs_df)[5][1:5] == (
        redacted_text,
        None,
        None,
        len(redacted_text),
    )
    assert {chunk.doc_id for chunk in pack(spark, docs_df, medium_data).collect()} == {
        1,
        5,
    }


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, ""), (2, generate_text(1, 50_000))]]
)
def test_each_stage_handles_empty_input_nulls_and_long_texts(spark, small_data, rows):
    for _, stage in corpus_pipeline.STAGES:
        output_ids = {
            row.doc_id
            for row in stage(
                spark, create_documents_df(spark, rows), small_data
            ).collect()
        }
        assert output_ids - {None, 1} == ({2} if rows else set())


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_data, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, small_data, str(tmp_path))
    completed_stages = [(name, fail_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[2:]])
    chunks = corpus_pipeline.run(spark, small_data, str(tmp_path)).collect()
    cleaned_docs = collect_by_id(spark.read.parquet(f"{tmp_path}/personal_data-2"))
    input_count = inputs.table(spark, small_data, "documents").count()
    assert input_count / 2 < len(cleaned_docs) < input_count and {
        chunk.doc_id for chunk in chunks
    } == set(cleaned_docs)
    assert not any("@" in row.text for row in cleaned_docs.values())
    get_sequence_lengths(chunks, 2048)
    counts = read_report(spark, f"{tmp_path}/packing-2")
    assert counts == {"rows_read": len(cleaned_docs), "rows_written": len(chunks)}
