"""Test language identification: held-out accuracy, score calibration and edge cases."""

import re
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sessionbook.llm import queries
from sessionbook.llm.arrays import random_odd_uint64
from sessionbook.llm.language import identify_language, train_language_model
from sessionbook.llm.settings import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_in_order, random_text

# Two synthetic languages with mostly overlapping alphabets, and one with a disjoint alphabet.
ALPHABETS = {"aa": "abcdefgh", "bb": "abcdefxy", "cc": "éñøßžλ"}


@pytest.fixture(scope="module")
def model(spark):
    random = Random(0)
    rows = [
        (random_text(random, random.choice([1, 2, 5, 60]), letters), language)
        for language, letters in [*ALPHABETS.items()] * 600
    ]
    rows += [(None, "aa"), ("unlabelled", None), ("", "dd"), *[rows[0]] * 900]
    return train_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_accuracy_on_held_out_documents(spark, medium_folder):
    predictions = queries.language_id(spark, medium_folder)
    rows = predictions.join(
        read_table(spark, medium_folder, "documents"), "doc_id"
    ).collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == 1_000 and 280 < len(is_correct) < 390
    assert np.mean(is_correct) > 0.98


def test_scores_are_calibrated_and_low_confidence_predictions_are_rejected(model):
    random = Random(1)
    labels = np.array([*ALPHABETS] * 700)
    predictions = model.predict(
        pa.array([random_text(random, 1, ALPHABETS[language]) for language in labels])
    )
    is_correct = predictions["lang_pred"] == labels
    assert is_correct.mean() < 0.97 and predictions["score"].mean() == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert (
        predictions["accepted"].mean() > 0.3
        and is_correct[predictions["accepted"]].mean() > 0.98
    )
    assert not model.predict(pa.array(["漢字だけの文章"]))["accepted"][0]


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    random = Random(2)
    text = random_text(random, 3_000, ALPHABETS["aa"]) + random_text(
        random, 30_000, ALPHABETS["cc"]
    )
    assert model.predict(pa.array([text]))["lang_pred"][0] == "cc"
    batched_score = model.predict(pa.array([text, "abc", "xyxy"]))["score"][1]
    assert batched_score == pytest.approx(model.predict(pa.array(["abc"]))["score"][0])


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == tuple(ALPHABETS)
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    predictions = collect_in_order(identify_language(docs, model), "lang_pred", "score")
    for text, (language, score) in zip(EDGE_CASE_TEXTS * 2, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert language in ALPHABETS and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_trains_on_languages_with_only_very_long_texts(spark):
    random = Random(3)
    rows = [
        (random_text(random, 20_000, letters), language)
        for language, letters in ALPHABETS.items()
    ]
    examples = spark.createDataFrame(
        [*rows, ("qz " * 90_000, "dd")], "text string, lang string"
    )
    trained_model = train_language_model(examples, max_sample_bytes=60_000)
    texts = [
        *(random_text(random, 50, letters) for letters in ALPHABETS.values()),
        "qz qz",
    ]
    assert trained_model.predict(pa.array(texts))["lang_pred"].tolist() == [
        *ALPHABETS,
        "dd",
    ]


def test_trains_with_1000_labels(spark):
    rows = [(random_text(Random(n), 12), f"l{n:04d}") for n in range(1_000)]
    trained_model = train_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )
    texts, labels = zip(*rows)
    assert trained_model.languages == labels
    assert np.mean(trained_model.predict(pa.array(texts))["lang_pred"] == labels) > 0.5


def test_logits_match_mean_pooled_subword_embedding_reference(model):
    def reference_logits(text):
        encoded = f"    {' '.join(re.findall(r'[a-zà-ž]+', text.lower()))} ".encode()
        ngram_hashes = [
            int.from_bytes(encoded[i : i + size].ljust(size), "little")
            * int(random_odd_uint64(size))
            for i in range(len(encoded) - text[-1].isalpha())
            for size in (2, 3, 4, 5)
        ]
        return (
            model.embeddings[[h % 2**64 >> 47 for h in ngram_hashes]].mean(axis=0)
            @ model.weights
        )

    texts = ["a", "Éñø, ab 12 XY!", random_text(Random(4), 10_000, "abxyéž")]
    logits, _ = model.evidence(pa.array(texts))
    assert logits == pytest.approx(
        np.array([reference_logits(text) for text in texts]), abs=0.01
    )


def test_ties_resolve_to_first_language(model):
    predictions = replace(model, weights=0 * model.weights).predict(pa.array(["xyxy"]))
    assert (predictions["lang_pred"][0], predictions["score"][0]) == (
        "aa",
        pytest.approx(1 / 3),
    )
