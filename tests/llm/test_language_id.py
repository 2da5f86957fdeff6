"""Tests for language identification using three synthetic languages."""

import base64
import random

import pyarrow as pa
import pytest

from affinery.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    table,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def fit_test_model(spark, labelled_texts, **options):
    records = [(i, *record) for i, record in enumerate(labelled_texts)]
    return fit_language_model(table(spark, records, LABELLED_SCHEMA), **options)


def predicted(model, *texts):
    return [
        (row["lang_pred"], row["score"])
        for row in model.predict(pa.array(texts)).to_pylist()
    ]


@pytest.fixture(scope="module")
def model(spark):
    training = [
        (generate_text(i, 80, language), language)
        for i in range(40)
        for language in SYLLABLES
    ]
    return fit_test_model(
        spark, [*training, (None, "aa"), ("", "bb"), ("qqq xxx", None)]
    )


def test_identifies_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 30
    texts = [
        generate_text(1000 + i, 3 + i, language) for i, language in enumerate(languages)
    ]
    predictions = collect_by_doc_id(
        identify_languages(make_docs_df(spark, texts), model)
    )
    assert [predictions[i].lang_pred for i in range(len(texts))] == languages
    assert all(0.9 < row.score <= 1 for row in predictions.values())


def test_backs_off_from_known_words_to_long_then_short_ngrams(spark):
    model = fit_test_model(
        spark, [("abcde " + "zzzz " * 20, "one"), ("abcdef xabcde ba ab " * 20, "two")]
    )
    texts = ["ABCDE!", "abcdeq", "qzzzzq", "qzq", "zzzzbbbbbbbbbbbb"]
    assert [language for language, _ in predicted(model, *texts)] == ["one", "two"] + [
        "one"
    ] * 3


def test_long_text_is_not_truncated(model):
    [(language, _)] = predicted(
        model, generate_text(1, 100_000, "aa") + " " + generate_text(2, 200_000, "bb")
    )
    assert language == "bb"


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    predictions = collect_by_doc_id(
        identify_languages(make_docs_df(spark, EDGE_CASE_TEXTS), model)
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(map(str.isalpha, text or ""))
        assert predictions[doc_id].lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= predictions[doc_id].score <= has_letter
    assert predicted(model, "漢字", "́") == [("aa", 0.0), ("und", 0.0)]


def test_gibberish_in_known_script_scores_low(model):
    # Synthetic inputs: shuffled characters from each language, and base64-encoded random bytes.
    rng = random.Random(1)
    texts = [generate_text(1, 200, language) for language in SYLLABLES]
    shuffled = ["".join(rng.sample(text, len(text))) for text in texts]
    noise = base64.b64encode(rng.randbytes(1000)).decode()
    assert all(0 < score < 0.5 for _, score in predicted(model, *shuffled, noise))


def test_ties_are_broken_alphabetically(spark):
    assert predicted(
        fit_test_model(spark, [("same", "yy"), ("same", "xx")]), "same"
    ) == [("xx", 0.5)]


def test_model_size_is_capped_at_max_entries(spark):
    training = [
        (generate_text(i, 80, language), language)
        for i in range(40)
        for language in SYLLABLES
    ]
    small_model = fit_test_model(
        spark, training, documents_per_language=10, max_entries=200
    )
    assert len(small_model.gains) == 200
    assert predicted(small_model, generate_text(99, 20, "bb"))[0][0] == "bb"


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], "und"), ([("text", None)], "und"), ([(None, "aa")], "aa")],
)
def test_model_without_labelled_text_scores_zero(spark, training, expected):
    assert predicted(fit_test_model(spark, training), "text") == [(expected, 0.0)]
