"""Compare corpus queries with their reference SQL, where an SQL equivalent exists."""

import pytest
from pyspark.sql.types import StructType

from tests.llm.support import assert_matches_corpus_sql, generate_text
from tests.support import write_parquet_file
from tillhouse.llm import inputs, queries, queries_sql

QUERIES_WITH_SQL = ["benchmark_overlap", "chat_round_trip"]
# The benchmark items and chat turns are synthetic test data.
EDGE_CASE_ROWS = {
    "benchmark": [
        (10, generate_text(1, 14)),
        (9, generate_text(1, 14)),
        (None, "Green gate"),
        (3, "?"),
        (4, None),
    ],
    "documents": [
        (1, None),
        (2, ""),
        (None, f"😀 {generate_text(1, 12)} x GREEN_gate"),
        (3, "green"),
    ]
    * 2,
    "conversations": [
        (None, None, None, None),
        (1, 0, "a\n%", "<\\|"),
        (1, 0, "assistant", "<|"),
    ],
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, medium_data, name):
    result_df = getattr(queries, name)(spark, medium_data)
    assert_matches_corpus_sql(
        result_df, medium_data, getattr(queries_sql, name.upper())
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_rows(spark, tmp_path, name):
    for table, ddl in inputs.TABLE_SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        records = [
            dict(zip(schema.names, row)) for row in EDGE_CASE_ROWS.get(table, ())
        ]
        write_parquet_file(tmp_path / f"{table}.parquet", records, schema)
    result_df = getattr(queries, name)(spark, str(tmp_path))
    assert_matches_corpus_sql(result_df, tmp_path, getattr(queries_sql, name.upper()))
