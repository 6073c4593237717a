"""Test the classifier chain on held-out texts. The offensive words are made up for the test."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sessionbook.llm import toxicity
from sessionbook.llm.settings import read_table
from sessionbook.llm.toxicity import score_toxicity, train_chain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_in_order, random_text

INSULTS = ["zorks", "quuxy", "vrutz"]
THREATS = ["wyzzt", "szurt"]
CATEGORIES = ["insult", "threat", "toxic"]


def generate_examples(rng, count):
    for _ in range(count):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        toxic_words = rng.choices(INSULTS, k=2 * is_insult) + rng.choices(
            THREATS, k=2 * is_threat
        )
        text = " ".join([random_text(rng, rng.randint(1, 80)), *toxic_words])
        yield text, int(is_insult), int(is_threat), int(is_insult or is_threat)


@pytest.fixture(scope="module")
def chain(spark):
    rows = list(generate_examples(Random(0), 600))
    labels = [(n, *row[1:]) for n, row in enumerate(rows)]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (1, None, None, None),
        (600, 0, 0, 0),
        (999, 1, 1, 1),
    ]
    docs = documents(
        spark, [*enumerate(row[0] for row in rows), (600, None), (0, rows[0][0])]
    )
    schema = "doc_id long, insult int, threat int, toxic int"
    return train_chain(
        docs, spark.createDataFrame(labels, schema), CATEGORIES, max_examples=500
    )


def test_chain_learns_all_categories_and_last_classifier_uses_earlier_scores(chain):
    texts, *label_columns = zip(*generate_examples(Random(1), 400))
    scores = chain.predict(pa.array(texts))
    for category, labels in zip(CATEGORIES, label_columns):
        assert np.mean((scores[f"{category}_score"] > 0.5) == labels) > 0.99
    assert [len(link.earlier_weights) for link in chain.links] == [0, 1, 2]
    assert (chain.links[2].earlier_weights > 0.5).all()


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, chain):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(Random(2), 100_000) + " ZORKS!! vrutz",
        "wyzzt szurt",
    ]
    docs = documents(spark, [(None, text) for text in texts])
    kept_flags = collect_in_order(
        score_toxicity(docs, chain, rejected_for=["insult"]), "kept"
    )
    assert kept_flags == [(True,)] * len(EDGE_CASE_TEXTS) + [(False,), (True,)]


def test_later_classifier_trains_on_out_of_fold_scores(spark, monkeypatch):
    original_fit_link = toxicity._fit_link
    captured_scores = []

    class OverfitModel:
        """Stub model that scores its training rows 1.0 and all other rows 0.25."""

        def __init__(self, train_mask):
            self.probabilities = lambda examples: np.where(train_mask, 1.0, 0.25)

    def fake_fit_link(examples, *args):
        captured_scores.append(examples.earlier)
        return (
            original_fit_link(examples, *args)
            if examples.earlier.size
            else OverfitModel(args[-1])
        )

    monkeypatch.setattr(toxicity, "_fit_link", fake_fit_link)
    rows = [(n, *row) for n, row in enumerate(generate_examples(Random(3), 60))]
    labelled_df = spark.createDataFrame(rows, ["doc_id", "text", *CATEGORIES])
    train_chain(labelled_df, labelled_df, ["insult", "toxic"])
    assert captured_scores[-1].tolist() == [[0.25]] * 60


def test_cross_validated_accuracy_on_sample_corpus_across_languages(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    labels, rows = labels.selectExpr("*", "quality = 0 as junk"), []
    for fold in range(4):
        chain = train_chain(
            docs, labels.filter(f"doc_id % 4 != {fold}"), ["junk", "toxic"]
        )
        held_out_df = docs.join(labels.filter(f"doc_id % 4 = {fold}"), "doc_id")
        rows += (
            score_toxicity(held_out_df, chain, ["toxic"])
            .select("lang", "toxic", "kept")
            .collect()
        )
    assert np.mean([row.kept for row in rows if not row.toxic]) > 0.99
    assert np.mean([row.kept for row in rows if row.toxic]) < 0.1
    for lang in {row.lang for row in rows}:
        assert (
            np.mean([row.kept for row in rows if row.toxic and row.lang == lang]) < 0.15
        )
