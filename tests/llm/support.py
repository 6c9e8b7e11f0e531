"""Synthetic text and small DataFrames for the corpus tests."""

from random import Random

import duckdb
import pyarrow as pa

from tests.support import assert_same_rows, collect_tuples
from tillhouse.llm.inputs import TABLE_SCHEMAS
from tillhouse.sources.tables import create_literal_df

SYLLABLES = (
    "ta",
    "ren",
    "mo",
    "sil",
    "ka",
    "en",
    "dor",
    "vi",
    "lu",
    "the",
    "on",
    "ést",
)


def generate_text(seed, n_words=60):
    """Generate sentences of random pseudo-words. Different seeds produce unrelated texts."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return " ".join(sentences)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_text_df(spark, enumerate(texts))


def create_text_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, text string")


def collect_by_id(df, id_column="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_corpus_sql(result_df, data_dir, query):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(query).arrow())
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_tuples(result_df), collect_tuples(expected))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: set() for node in nodes}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots
