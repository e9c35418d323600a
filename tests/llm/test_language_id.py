"""Test language identification accuracy on held-out data."""

import pytest

from martworks.llm.corpus import read_corpus_table
from martworks.llm.language_id import filter_by_language, train_language_model
from martworks.llm.queries import languages
from tests.compare import assert_rows
from tests.llm.builders import documents, generate_text

# Synthetic languages: two families whose members differ by a single syllable.
SYLLABLES = {
    "north_a": "ka ti ku pe sto lak",
    "north_b": "ka ti ku pe sto lik",
    "south_a": "zo mu ña bró vu dem",
    "south_b": "zo mu ña bró vu dom",
}


@pytest.fixture(scope="module")
def labelled(spark):
    langs = [*SYLLABLES] * 40 + ["north_a"] * 200
    rows = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang) for n, lang in enumerate(langs)
    ]
    edge_case_rows = [
        (-1, None, "none"),
        (-2, "123", "digits"),
        (-3, "unlabelled", None),
        rows[0],
    ]
    return documents(spark, rows + edge_case_rows)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, examples_per_language=30)


def test_groups_related_languages_into_families_and_distinguishes_them(model):
    assert model.families == (("north_a", "north_b"), ("south_a", "south_b"))
    for lang, syllables in SYLLABLES.items():
        predictions = [
            model.classify(generate_text(seed, 40, syllables))
            for seed in range(1000, 1050)
        ]
        assert {label for label, _ in predictions} == {lang}
        assert all(0.5 < score <= 1 for _, score in predictions)


def test_accepts_explicit_language_families(labelled):
    custom_model = train_language_model(
        labelled, {"north_a": "north", "north_b": "north"}
    )
    assert custom_model.families == (("north_a", "north_b"), ("south_a",), ("south_b",))
    assert all(
        custom_model.classify(generate_text(999, 60, s))[0] == lang
        for lang, s in SYLLABLES.items()
    )


def test_classification_does_not_truncate_long_text(model):
    prefix = generate_text(1, 2000, SYLLABLES["north_a"])
    suffix = generate_text(2, 2000, SYLLABLES["south_b"])
    assert model.classify(" ".join([prefix] * 80 + [suffix] * 400))[0] == "south_b"


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    valid_row = (4, generate_text(7, 50, SYLLABLES["south_a"]))
    docs_df = documents(
        spark, [(0, None), (1, ""), (2, "12 ½ _ \U0001f600"), valid_row, valid_row]
    )
    predictions_df = (
        docs_df.filter("doc_id < 4")
        .select(model.predict("text").alias("p"))
        .select("p.*")
    )
    assert_rows(predictions_df, [("und", 0.0)] * 3)
    assert_rows(
        filter_by_language(docs_df, model), docs_df.filter("doc_id = 4").collect()
    )
    assert filter_by_language(docs_df, model, languages=["north_a"]).isEmpty()


def test_handles_single_language_and_unlabelled_training_data(spark):
    assert train_language_model(documents(spark, [(1, "abc", "x")])).classify("q") == (
        "x",
        1.0,
    )
    unlabelled_df = documents(spark, [(1, "abc"), (2, "123")])
    empty_model = train_language_model(unlabelled_df)
    assert empty_model.classify("q") == ("und", 0.0)
    assert_rows(filter_by_language(unlabelled_df, empty_model).select("doc_id"), [(1,)])


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    ground_truth_df = read_corpus_table(spark, large_dir, "documents")
    held_out_df = (
        languages(spark, large_dir).filter("held_out").join(ground_truth_df, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 0.2 < count / ground_truth_df.count() < 0.3 and accuracy > 0.995
