"""Toxicity scoring with a classifier chain: one linear model per category, fed the earlier scores.

Follows Read et al., "Classifier Chains for Multi-label Classification" (2011). Each model is
trained on out-of-fold probabilities from the preceding models, so that it does not overestimate
their accuracy on unseen texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    forall,
    greatest,
    pmod,
    xxhash64,
)

from sessionbook.llm.arrays import (
    distinct_pairs,
    offsets_to_row_indices,
    find_run_starts,
)
from sessionbook.llm.frames import (
    Columns,
    map_chunks,
    repeated,
    valid_utf8_text,
    with_computed_columns,
)
from sessionbook.llm.words import SPACE, Vocabulary, Words, split_terms
from sessionbook.sources.scratch import Scratch

_NUM_FOLDS = 3
_STEM_BYTES = (4, 6)
# Feature selection: the minimum lift in positive texts, and the z-score by which to exceed it.
_MIN_LIFT, _MIN_ASSOCIATION = 2.0, 3.0
_LASSO, _RIDGE = 0.5, 0.01
_NUM_PASSES = 40


class _SparseExamples(NamedTuple):
    """Sparse (row, feature id) pairs for a set of texts, plus the preceding categories' scores."""

    rows: np.ndarray
    cues: np.ndarray
    earlier: np.ndarray


class CategoryClassifier(NamedTuple):
    """Logistic regression model for a single category."""

    bias: float
    cue_weights: np.ndarray
    earlier_weights: np.ndarray

    def probabilities(self, examples: _SparseExamples) -> np.ndarray:
        """Return the category's probability for each example."""
        rows, feature_ids, previous_scores = examples
        feature_logits = np.bincount(
            rows, self.cue_weights[feature_ids], len(previous_scores)
        )
        return _sigmoid(
            self.bias + feature_logits + previous_scores @ self.earlier_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers, in the order in which they are applied."""

    categories: tuple[str, ...]
    cues: Vocabulary
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> Columns:
        """Return a ``<category>_score`` column per category for a batch of texts."""
        rows, feature_ids = _match_vocabulary_features(texts, self.cues)
        scores = np.empty((len(texts), 0))
        for model in self.links:
            scores = np.column_stack(
                [
                    scores,
                    model.probabilities(_SparseExamples(rows, feature_ids, scores)),
                ]
            )
        return {f"{name}_score": scores[:, i] for i, name in enumerate(self.categories)}


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    rejected_for: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add each category's probability as ``<category>_score``, and a boolean ``kept`` column.

    A text is rejected if its score exceeds ``threshold`` in any ``rejected_for`` category (default:
    all categories). A null or empty text scores the same as any text with no matching features.
    Each row is scored independently on its full text, without a shuffle.
    """
    schema = ", ".join(f"`{name}_score` double" for name in chain.categories)
    filter_categories = chain.categories if rejected_for is None else rejected_for
    scores = array(*(col(f"`{name}_score`") for name in filter_categories))
    is_kept = forall(scores, lambda score: score <= threshold)
    return with_computed_columns(docs, chain.predict, schema).withColumn(
        "kept", is_kept
    )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 30_000,
    max_cues: int = 1_000,
) -> ClassifierChain:
    """Train a chain on ``docs`` to predict the 0/1 ``categories`` columns of ``labels``, in order.

    The chain is fitted on a sample of at most ``max_examples`` labelled ids. Word, stem and
    punctuation features are counted in Spark. A repeated occurrence is a separate feature, since a
    harmless word may match a stem once by chance. Only each text's matches among the ``max_cues``
    most predictive features per category and fold are collected to the driver.

    A null label excludes a text from that category only. Identical texts are deduplicated, and
    conflicting labels for the same text or id resolve to positive. A category that lacks either
    positive or negative examples scores zero.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample_df = scratch.store(
            _sample_labelled_texts(docs, labels, categories, max_examples)
        )
        vocabulary = _select_candidate_features(sample_df, len(categories), max_cues)
        features_df = with_computed_columns(
            sample_df, partial(_build_feature_id_lists, vocabulary), "cues array<int>"
        )
        table = features_df.drop("text").toArrow().sort_by("text_hash")

    id_lists = table["cues"].combine_chunks()
    rows = id_lists.value_parent_indices().to_numpy()
    feature_ids = id_lists.flatten().to_numpy()
    folds = table["fold"].to_numpy()
    models = []
    previous_scores = np.empty((len(table), 0))
    for i in range(len(categories)):
        y_true = table[f"label_{i}"].to_numpy()
        examples = _SparseExamples(rows, feature_ids, previous_scores)
        has_label = ~np.isnan(y_true)
        fit = partial(_fit_link, examples, y_true, len(vocabulary), max_cues)
        models.append(fit(has_label))
        out_of_fold = np.zeros(len(table))
        for fold in range(_NUM_FOLDS if i + 1 < len(categories) else 0):
            is_holdout = folds == fold
            out_of_fold[is_holdout] = fit(has_label & ~is_holdout).probabilities(
                examples
            )[is_holdout]
        previous_scores = np.column_stack([previous_scores, out_of_fold])
    return ClassifierChain(tuple(categories), vocabulary, tuple(models))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_examples: int
) -> DataFrame:
    """Return the distinct texts of the sampled ids with ``fold`` and ``label_0``, ``label_1``..."""
    label_cols = {
        f"label_{i}": (col(f"`{name}`").cast("int") > 0).cast("double")
        for i, name in enumerate(categories)
    }
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    labelled_df = (
        labels.filter("doc_id is not null")
        .select(
            "doc_id", *(label_col.alias(name) for name, label_col in label_cols.items())
        )
        .groupBy("doc_id")
        .agg(*label_aggs)
    )
    # Downsample first so that each partition does not send ``max_examples`` rows to the limit.
    sample_key = pmod(xxhash64("doc_id"), 1 << 52) / (1 << 52)
    downsampled_df = labelled_df.filter(
        sample_key * labelled_df.count() < 2 * max_examples
    )
    sampled_df = downsampled_df.orderBy(sample_key, "doc_id").limit(max_examples)
    return (
        docs.select("doc_id", valid_utf8_text())
        .join(broadcast(sampled_df), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), *label_aggs)
        .withColumn("text_hash", xxhash64("text"))
        .groupBy("text_hash")
        .agg(F.max("text").alias("text"), *label_aggs)
        .withColumn("fold", pmod("text_hash", _NUM_FOLDS))
    )


def _select_candidate_features(
    sample_df: DataFrame, n_categories: int, max_cues: int
) -> Vocabulary:
    """Return the candidate features for all models, scored on each model's own training rows."""
    passthrough_cols = ["fold", *(f"label_{i}" for i in range(n_categories))]
    count_exprs = {
        f"n_{i}_{holdout}_{label}": F.expr(
            f"count_if(fold != {holdout} and label_{i} = {label})"
        )
        for i in range(n_categories)
        for holdout in range(_NUM_FOLDS + 1)
        for label in (1, 0)
    }
    counts = [expr.cast("double").alias(name) for name, expr in count_exprs.items()]
    totals = sample_df.select(*counts).first()
    names = list(count_exprs)
    scores = [
        _association_z_score(
            col(positive), col(negative), totals[positive], totals[negative]
        )
        for positive, negative in zip(names[0::2], names[1::2])
    ]
    schema = f"feature long, {sample_df.select(*passthrough_cols).schema.toDDL()}"
    top_df = (
        map_chunks(sample_df, partial(_build_feature_rows, passthrough_cols), schema)
        .groupBy("feature")
        .agg(*counts)
        .select("feature", greatest(*scores).alias("score"))
        .filter(col("score") >= _MIN_ASSOCIATION)
        .orderBy(desc("score"), "feature")
        .limit(max_cues * len(scores))
    )
    return Vocabulary(
        np.array([row.feature for row in top_df.collect()], np.int64).view(np.uint64)
    )


def _association_z_score(
    positives: Column | np.ndarray,
    negatives: Column | np.ndarray,
    n_positive: float,
    n_negative: float,
) -> Column | np.ndarray:
    """Return the z-score by which a feature's rate in positive texts exceeds the minimum lift."""
    doc_freq = positives + negatives
    n_texts = n_positive + n_negative
    variance = (
        doc_freq * (n_texts - doc_freq) * n_positive * n_negative / max(n_texts, 1)
    )
    return (positives * n_negative - _MIN_LIFT * negatives * n_positive) / (
        variance + 1
    ) ** 0.5


def _extract_hashed_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, hashes) for words, word prefixes and punctuation runs."""
    terms = split_terms(texts)
    rows = offsets_to_row_indices(terms.bounds)
    for prefix_bytes in (0, *_STEM_BYTES):
        yield rows, terms.hashes(seed=prefix_bytes, max_bytes=prefix_bytes)
    data = terms.data
    is_punctuation = (
        (data > SPACE) & (data < 127) & (data - ord("a") > 25) & (data - ord("0") > 9)
    )
    punctuation_runs = Words.marked(data, terms.offsets, is_punctuation)
    yield offsets_to_row_indices(punctuation_runs.bounds), punctuation_runs.hashes()


def _build_feature_rows(cell: Sequence[str], batch: pa.RecordBatch) -> Columns:
    """Return one row per text and distinct feature, passing through the ``cell`` columns.

    A feature that repeats within a text also emits the bitwise complement of its hash.
    """
    features, rows = [], []
    for row_indices, hashes in _extract_hashed_features(batch["text"]):
        for row_hashes in np.split(hashes, find_run_starts(row_indices)[1:]):
            row_hashes.sort()
        run_starts = find_run_starts(hashes, row_indices)
        repeat_starts = run_starts[np.diff(run_starts, append=len(hashes)) > 1]
        features += [hashes[run_starts], ~hashes[repeat_starts]]
        rows += [row_indices[run_starts], row_indices[repeat_starts]]
    passthrough = repeated(batch, cell, np.concatenate(rows))
    return {"feature": np.concatenate(features).view(np.int64), **passthrough}


def _match_vocabulary_features(
    texts: pa.Array, cues: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    rows, hashes = map(np.concatenate, zip(*_extract_hashed_features(texts)))
    matches = []
    for ids, min_count in ((cues.ids(hashes), 1), (cues.ids(~hashes), 2)):
        packed_pairs, counts = np.unique(
            rows[ids >= 0] << 32 | ids[ids >= 0], return_counts=True
        )
        matches.append(packed_pairs[counts >= min_count])
    packed_pairs = np.sort(np.concatenate(matches))
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _build_feature_id_lists(cues: Vocabulary, texts: pa.Array) -> Columns:
    rows, ids = _match_vocabulary_features(texts, cues)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return {
        "cues": pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
    }


def _fit_link(
    examples: _SparseExamples,
    truth: np.ndarray,
    n_cues: int,
    max_cues: int,
    training: np.ndarray,
) -> CategoryClassifier:
    """Fit a sparse logistic regression model on the training rows by coordinate descent.

    Feature weights are non-negative, so padding a text with harmless words cannot evade detection.
    """
    n_previous = examples.earlier.shape[1]
    n_positive = truth[training].sum()
    n_negative = (1 - truth[training]).sum()
    if not n_positive or not n_negative:
        return CategoryClassifier(-np.inf, np.zeros(n_cues), np.zeros(n_previous))

    pair_mask = training[examples.rows]
    feature_ids, rows = distinct_pairs(
        examples.cues[pair_mask], examples.rows[pair_mask]
    )
    offsets = np.searchsorted(feature_ids, np.arange(n_cues + 1))
    positives = np.bincount(feature_ids, truth[rows], n_cues)
    scores = _association_z_score(
        positives, np.diff(offsets) - positives, n_positive, n_negative
    )
    ranked_ids = np.argsort(-scores, kind="stable")[:max_cues]
    selected_ids = ranked_ids[scores[ranked_ids] >= _MIN_ASSOCIATION]

    train_rows = np.flatnonzero(training)
    dense = np.column_stack([np.ones(len(train_rows)), examples.earlier[train_rows]])
    dense_weights = np.zeros(1 + n_previous)
    feature_weights = np.zeros(n_cues)
    dense_weights[0] = np.log(n_positive / n_negative)
    penalty = np.array([_RIDGE, *[1.0] * n_previous])
    logits = np.full(len(truth), dense_weights[0])
    for _ in range(_NUM_PASSES):
        for feature in selected_ids:
            feature_rows = rows[offsets[feature] : offsets[feature + 1]]
            weight = feature_weights[feature]
            probs = _sigmoid(logits[feature_rows])
            gradient = probs.sum() - positives[feature] + _LASSO + _RIDGE * weight
            if weight or gradient < 0:
                step = max(
                    min(-gradient / (probs @ (1 - probs) + _RIDGE), 2.0), -2.0, -weight
                )
                feature_weights[feature] += step
                logits[feature_rows] += step
        probs = _sigmoid(logits[train_rows])
        gradient = dense.T @ (probs - truth[train_rows]) + penalty * dense_weights
        hessian = dense.T * (probs * (1 - probs)) @ dense + np.diag(penalty)
        step = -np.linalg.solve(hessian, gradient)
        step /= max(1.0, np.abs(step).max())
        dense_weights += step
        logits[train_rows] += dense @ step
    return CategoryClassifier(dense_weights[0], feature_weights, dense_weights[1:])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
