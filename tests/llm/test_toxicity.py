"""Tests for toxicity scoring on synthetic text with injected placeholder insults."""

import random

import pyarrow as pa
import pytest

from affinery.llm import toxicity
from affinery.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    table,
)

INSULTS = ["oaf", "dolt", "nitwit", "blorgish", "blorgful", "blorgy"]
LABEL_SCHEMA = "doc_id long, toxic int"


def document(seed, is_toxic, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(20, 300), rng.choice(["aa", "bb"])).split()
    for _ in range(max(2, len(words) // 50) if is_toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def scores(model, *texts):
    return model.predict(pa.array(texts, pa.string())).field("score").to_pylist()


@pytest.fixture(scope="module")
def training(spark):
    return make_docs_df(
        spark, [*(document(i, i % 6 == 0) for i in range(600)), None, ""]
    )


@pytest.fixture(scope="module")
def model(spark, training):
    edge_case_labels = [(0, 0), (1, None), (600, 1), (601, 1), (None, 1), (9999, 1)]
    labels = [(i, int(i % 6 == 0)) for i in range(600)] + edge_case_labels
    return fit_toxicity_model(training, table(spark, labels, LABEL_SCHEMA))


def test_classifies_unseen_documents(spark, model):
    texts = [document(1000 + i, i % 4 == 0) for i in range(400)]
    predictions = collect_by_doc_id(score_toxicity(make_docs_df(spark, texts), model))
    assert (
        sum(row.predicted != (doc_id % 4 == 0) for doc_id, row in predictions.items())
        <= 4
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    assert all(row.toxic_windows > 0 for row in predictions.values() if row.predicted)


def test_score_depends_on_compression_dictionaries(model):
    cues = model.dictionaries.cues
    non_toxic_dictionary = model.dictionaries.ordinary
    identical_dictionaries = toxicity.CompressionDictionaries(
        cues, non_toxic_dictionary, toxic=non_toxic_dictionary
    )
    ablated_model = toxicity.ToxicityModel(
        identical_dictionaries, model.window_threshold, model.curve
    )
    assert (
        scores(ablated_model, document(1, True))
        < [0.3]
        < scores(model, document(1, True))
    )


def test_detects_unseen_words_with_toxic_stem(model):
    assert scores(
        model, generate_text(1, 40) + " BLORGEST, blorgness and blorging!"
    ) > [0.3]


def test_long_text_is_not_truncated(model):
    clean_text = generate_text(1, 50_000)
    results = model.predict(
        pa.array([clean_text, clean_text + " oaf dolt"])
    ).to_pylist()
    assert results[1]["toxic_windows"] > results[0]["toxic_windows"]
    assert results[0]["score"] < 0.3


def test_edge_case_texts_score_low_and_empty_texts_score_zero(spark, model):
    predictions = collect_by_doc_id(
        score_toxicity(make_docs_df(spark, EDGE_CASE_TEXTS), model)
    )
    assert all(0 <= row.score < 0.3 for row in predictions.values())
    assert predictions[0].score == predictions[1].score == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0), (3, 0)], [(0, 1)]])
def test_predicts_constant_class_when_labels_are_empty_or_single_class(
    spark, training, labels
):
    model = fit_toxicity_model(training, table(spark, labels, LABEL_SCHEMA))
    [score] = set(scores(model, document(1, True), document(2, False)))
    assert (score >= 0.3) == any(toxic for _, toxic in labels)


def test_out_of_sample_labels_calibrate_scores(spark, training, either_join):
    labels = table(spark, [(i, int(i % 6 == 0)) for i in range(600)], LABEL_SCHEMA)
    # These texts contain many insults but are labelled non-toxic, and are too long to be sampled.
    hard_negatives = [
        (1000 + i, " ".join([document(i, True)] * 200)) for i in range(40)
    ]
    augmented_docs = training.union(make_docs_df(spark, hard_negatives))
    augmented_labels = labels.union(
        table(spark, [(i, 0) for i, _ in hard_negatives], LABEL_SCHEMA)
    )
    strict_model = fit_toxicity_model(training, labels, bytes_per_class=100_000)
    lenient_model = fit_toxicity_model(
        augmented_docs, augmented_labels, bytes_per_class=100_000
    )
    assert strict_model.dictionaries.toxic == lenient_model.dictionaries.toxic
    unseen_text = " ".join([document(77, True)] * 200)
    assert (
        scores(lenient_model, unseen_text) < [0.3] < scores(strict_model, unseen_text)
    )


def test_training_sample_respects_document_and_byte_limits(spark, training):
    labels = table(
        spark, [(i, i % 6 == 0) for i in range(600)], "doc_id long, is_toxic boolean"
    )
    assert (
        len(
            toxicity._sample_training_docs(
                training, labels, n_documents=20, n_bytes=10**6
            )
        )
        == 40
    )
    texts = toxicity._sample_training_docs(
        training, labels, n_documents=500, n_bytes=20_000
    )["text"]
    assert 30_000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 40_000
