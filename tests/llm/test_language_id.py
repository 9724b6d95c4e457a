"""Tests for language identification on synthetic languages, including two closely related pairs."""

import random
from string import ascii_lowercase

import pytest

from tallymill.llm.language_id import fit_languages, identify_languages
from tests.llm.by_hand import documents, generate_random_text
from tests.support import to_multiset, collect_rows, table

SYLLABLES = {
    "da": "sk jeg ør en hv ig ed",
    "sv": "sk jag ör en hv ig ed",
    "es": "la ción que os ra ña",
    "pt": "la ção que os ra nha",
    "zh": "的 一 是 不 了 人",
}


def make_samples_df(spark, seeds, num_words):
    rows = [
        (lang, generate_random_text(seed, num_words, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]
    return table(spark, "lang STRING, text STRING", rows)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "unlabelled"),
        ("xx", None),
        ("xx", "123"),
        *[("da", "jeg")] * 500,
    ]
    return fit_languages(
        make_samples_df(spark, range(60), 80).union(
            table(spark, "l STRING, t STRING", edge_case_rows)
        ),
        40,
    )


def test_distinguishes_related_languages_within_family(spark, model):
    assert {
        family: classifier.candidates for family, classifier in model.languages.items()
    } == {"germanic": ["da", "sv"], "romance": ["es", "pt"], "other": ["zh"]}
    predictions = identify_languages(
        make_samples_df(spark, range(100, 150), 25), model
    ).collect()
    assert sum(row.lang == row.lang_pred for row in predictions) >= 0.98 * len(
        predictions
    )
    assert all(
        row.lang in model.languages[row.lang_family].candidates for row in predictions
    )
    assert all(0 <= row.lang_score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_is_independent_of_adjacent_rows(spark, model):
    long_text = (
        generate_random_text(0, 3_000, SYLLABLES["es"])
        + " "
        + generate_random_text(0, 60_000, SYLLABLES["sv"])
    )
    texts = ["jeg", long_text, None, "", "12 + 3 = 15 €", "jeg", "ção"]
    docs_df = documents(spark, texts).selectExpr("*", "'x' AS lang_pred").coalesce(1)
    predictions = [
        row[2:] for row in sorted(identify_languages(docs_df, model).collect())
    ]
    assert (
        predictions[0] == predictions[5]
        and predictions[1][0] == "sv"
        and predictions[2:5] == 3 * [("und", "und", 0)]
    )


def test_learns_over_100_languages_with_few_pairwise_classifiers(spark):
    rng = random.Random(0)
    syllables_by_lang = {
        f"x{i:03}": " ".join(
            "".join(rng.choices(ascii_lowercase, k=3)) for _ in range(6)
        )
        for i in range(105)
    }

    def make_labeled_df(seeds):
        rows = [
            (lang, generate_random_text(seed, 40, syllables))
            for lang, syllables in syllables_by_lang.items()
            for seed in seeds
        ]
        return table(spark, "lang STRING, text STRING", rows)

    fitted_model = fit_languages(make_labeled_df(range(6)))
    predictions = identify_languages(make_labeled_df([10, 11]), fitted_model).collect()
    assert sum(row.lang == row.lang_pred for row in predictions) == 210
    assert (
        sum(
            len(classifier.weights)
            for classifier in [fitted_model.families, *fitted_model.languages.values()]
        )
        < 750
    )


def test_single_language_and_empty_models_return_constant_predictions(spark):
    docs_df = make_samples_df(spark, range(3), 5)
    single_lang_model = fit_languages(docs_df, max_languages=1)
    empty_model = fit_languages(docs_df.limit(0))
    assert to_multiset(
        identify_languages(docs_df, single_lang_model).select("lang_pred", "lang_score")
    ) == {("da", 1): 15}
    assert to_multiset(
        identify_languages(docs_df, empty_model).select("lang_pred", "lang_score")
    ) == {("und", 0): 15}
    assert collect_rows(identify_languages(docs_df.limit(0), single_lang_model)) == []
