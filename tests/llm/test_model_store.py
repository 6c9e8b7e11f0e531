import pytest

from tests.llm.support import documents, generate_text
from tillhouse.llm import commands, html_extraction, inputs, personal_data, quality
from tillhouse.llm.model_store import load_model, save_model
from tillhouse.llm.personal_data_examples import generate_synthetic_examples


def test_reloaded_models_produce_identical_results(spark, small_data, tmp_path):
    docs, pages = (
        inputs.table(spark, small_data, name) for name in ("documents", "pages")
    )
    trained, untrained = (
        personal_data.fit_detector(generate_synthetic_examples(spark, n))
        for n in (400, 0)
    )
    cases = [
        (quality.with_quality, docs, inputs.train_quality_model(spark, small_data)),
        (html_extraction.with_main_text, pages, html_extraction.fit_weights(pages)),
        (personal_data.with_personal_data, docs, trained),
        (personal_data.with_personal_data, docs, untrained),
    ]
    for i, (transform, df, model) in enumerate(cases):
        model_path = str(tmp_path / f"{i}.json")
        save_model(spark, model, model_path)
        loaded_model = load_model(spark, type(model), model_path)
        assert transform(df, loaded_model).collect() == transform(df, model).collect()


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    model_path = str(tmp_path / "model.json")
    weights = html_extraction.Weights({("article", "p"): (3, 40)})
    with pytest.raises(FileNotFoundError):
        load_model(spark, html_extraction.Weights, model_path)
    save_model(spark, weights, model_path)
    with pytest.raises(FileExistsError):
        save_model(spark, html_extraction.Weights(), model_path)
    with pytest.raises(ValueError, match="holds no QualityModel"):
        load_model(spark, quality.QualityModel, model_path)
    assert load_model(spark, html_extraction.Weights, model_path) == weights


def test_saved_model_scores_later_batch_without_labels(spark, small_data, tmp_path):
    labels_path = f"{small_data}/labels.parquet"
    model_path = f"{tmp_path}/quality.json"
    first_path = f"{small_data}/documents.parquet"
    later_path = f"{tmp_path}/later"
    commands.filter_quality(
        spark, first_path, labels_path, f"{tmp_path}/kept", model=model_path
    )
    # The spam text is synthetic test data.
    documents(spark, [generate_text(1, 300), "WIN!! BIG!! " * 80]).write.parquet(
        later_path
    )
    filtered_df = commands.filter_quality(
        spark, later_path, "no_labels", f"{later_path}_kept", model=model_path
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]
