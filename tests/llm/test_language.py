import numpy as np
import pyarrow as pa
import pytest

from flightmart.llm import queries
from flightmart.llm.language import (
    LanguageFilter,
    identify_language,
    filter_known_languages,
    train_language_filter,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
)


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES] * 20 + ["north", None, "south"]
    texts = [
        generate_text(150, seed, language)
        for seed, language in enumerate(languages[:-2])
    ]
    return train_language_filter(
        documents(spark, [*texts, "qqq zzz", None], lang=languages)
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(sample_dir, "documents")
    }
    predictions = collect_by_id(
        queries.language_id(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    is_correct = [
        labels[doc_id] == lang
        for doc_id, (held_out, lang, _) in predictions.items()
        if held_out
    ]
    assert predictions.keys() == labels.keys() and all(
        0 <= score <= 1 for _, _, score in predictions.values()
    )
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.96


def test_handles_edge_case_texts(spark, model):
    mostly_east = (
        generate_text(2000, 1, "north") + " " + generate_text(200_000, 2, "east")
    )
    texts = [
        None,
        "",
        " \n",
        "12 + 34!",
        generate_text(9, 100, "south").upper(),
        mostly_east,
        "q",
        "qqq zzz",
    ]
    predictions = collect_by_id(
        identify_language(documents(spark, texts), model), "lang_pred", "score"
    )
    assert [predictions[doc_id] for doc_id in range(4)] == [("und", 0.0)] * 4
    assert (predictions[4][0], predictions[5][0]) == ("south", "east")
    assert predictions[6] == ("north", 0.0) and predictions[7][1] < 0.3


def test_filter_preserves_rows_in_known_languages(spark, model):
    east_text = generate_text(40, 200, "east")
    docs_df = documents(
        spark,
        [east_text, east_text, None, "1234", "why would wyverns vex my phlegmy lynx"],
        [7, 7, 1, 2, None],
    )
    filtered_df = filter_known_languages(docs_df, model)
    assert (
        filtered_df.collect() == docs_df.filter("doc_id = 7").collect()
        and filtered_df.columns == docs_df.columns
    )


def test_heavy_duplication_does_not_shrink_language_training_sample(spark):
    languages = ["north", "south"] * 20
    texts = [
        generate_text(150, seed, language) for seed, language in enumerate(languages)
    ]
    skewed_df = documents(
        spark, texts + ["be do"] * 30_000, lang=languages + ["south"] * 30_000
    )
    trained_model = train_language_filter(skewed_df, rows_per_language=10)
    (prediction,) = identify_language(
        documents(spark, [generate_text(50, 99, "south")]), trained_model
    ).collect()
    assert prediction.lang_pred == "south" and prediction.score > 0.7


def test_handles_empty_input_and_unusable_training_data(spark, model):
    empty_df = documents(spark, [], lang=[])
    assert identify_language(empty_df, model).count() == 0
    for train_df in (empty_df, documents(spark, [None, "12"], lang=["north", "south"])):
        empty_model = train_language_filter(train_df)
        assert collect_by_id(
            identify_language(documents(spark, ["kari"]), empty_model), "lang_pred"
        ) == {0: "und"}


def test_coverage_corrects_for_false_positives_in_every_plane():
    rng = np.random.default_rng(0)
    unrelated_ngrams = {
        f"language {i}": rng.integers(1 << 50, 1 << 60, 4000) for i in range(11)
    }
    dense_filter = LanguageFilter.of(unrelated_ngrams)
    text = "".join(rng.choice([*"abcdefghijklmnopqrstuvwxyz "], 50_000))
    assert (
        dense_filter.planes.shape[0] == 2
        and dense_filter.false_positive_rates.min() > 0.04
    )
    assert dense_filter.coverage(pa.array([text])).max() < 0.01
