import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, documents, get_executed_plan, generate_text
from tillhouse.llm import inputs, quality, queries
from tillhouse.llm.factorization import FactorizationMachine, SparseRows
from tillhouse.sources.tables import create_literal_df


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return inputs.train_quality_model(spark, medium_data)


def test_linear_time_scores_match_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(0.2, rng.normal(size=9), rng.normal(0, 0.5, (3, 9)))
    indices = np.array([1, 4, 5, 8, 2])
    values = rng.normal(size=5)
    scores = fm.probabilities(SparseRows(np.array([0, 4, 5]), indices, values))
    for score, entries in zip(scores, ([0, 1, 2, 3], [4])):
        margin = 0.2 + fm.weights[indices[entries]] @ values[entries]
        for i, j in combinations(entries, 2):
            interaction_weight = fm.factors[:, indices[i]] @ fm.factors[:, indices[j]]
            margin += interaction_weight * values[i] * values[j]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_factorization_machine_learns_xor():
    bits = np.random.default_rng(1).integers(0, 2, (600, 2))
    features = SparseRows(
        np.arange(0, 1201, 2), (bits + [0, 2]).ravel(), np.ones(1200, np.float32)
    )
    labels = bits[:, 0] ^ bits[:, 1]
    fm = FactorizationMachine.fit(
        features, labels, 4, rank=4, epochs=4, penalty=1e-3, seed=0
    )
    assert ((fm.probabilities(features) > 0.5) == labels).all()


def test_held_out_recall_is_high_for_both_classes(spark, large_data):
    result_df = queries.quality_scores(spark, large_data)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("EvalPython") == 1
    )
    scores = collect_by_id(result_df)
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = inputs.table(spark, large_data, "labels").collect()
    for label in (0, 1):
        class_rows = [scores[row.doc_id] for row in labels if row.quality == label]
        assert (
            np.mean([row.predicted == label for row in class_rows if row.held_out])
            > 0.95
        )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_data, tmp_path
):
    docs_df, labels_df = (
        inputs.table(spark, small_data, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(inputs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    modified_df = docs_df.withColumns(
        {"lang": F.lit("xx"), "source": F.lit("yy")}
    ).repartition(3)
    modified_df.write.parquet(f"{tmp_path}/documents.parquet")
    before_df, after_df = (
        queries.quality_scores(spark, str(data_dir))
        for data_dir in (small_data, tmp_path)
    )
    assert collect_by_id(before_df) == collect_by_id(after_df)


def test_scores_edge_case_rows_and_drops_spam(spark, model):
    # The spam text is synthetic test data.
    texts = [
        None,
        "",
        generate_text(1, 200),
        generate_text(1, 200),
        generate_text(2, 80_000),
        "BUY!! NOW!! " * 90,
    ]
    rows = [(None, text, len(text) if text else None, "mine") for text in texts]
    docs_df = create_literal_df(
        spark, rows, "doc_id long, text string, n_chars long, score string"
    )
    scores = [row.score for row in quality.with_quality(docs_df, model).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3]
    assert (
        quality.drop_low_quality(docs_df.filter("text != ''"), model).collect()
        == rows[2:5]
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (0, 1), (1, 1), (2, None), (9, 0)], 0.75)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, ["a", None, "c"])
    model = quality.fit_quality_model(
        docs_df, create_literal_df(spark, labels, "doc_id long, quality int")
    )
    scores = [row.score for row in quality.with_quality(docs_df, model).collect()]
    assert scores == pytest.approx([score] * 3)
    assert quality.drop_low_quality(documents(spark, []), model).collect() == []
