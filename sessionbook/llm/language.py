"""Language identification by averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    lit,
    nullifzero,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    when,
    xxhash64,
)

from sessionbook.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    random_odd_uint64,
    concat_ranges,
)
from sessionbook.llm.frames import Columns, valid_utf8_text, with_computed_columns
from sessionbook.llm.words import SPACE, letter_byte_mask, to_utf8_buffer
from sessionbook.operators.joins import small_lookup_join
from sessionbook.sources.scratch import Scratch

UNDETERMINED = "und"

_SUBWORD_BYTES = (2, 3, 4, 5)
_BUCKET_BITS = 17
_DIMENSIONS = 16
_CHUNK_BYTES = 1 << 16

_SNIPPET_BYTES = (12, 400)
_BATCH_SNIPPETS = 16
_MIN_STEPS = 500
_LEARNING_RATE = 0.3
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Logits are scaled by ``sharpness * length ** length_power``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.5

    def predict(self, texts: pa.Array) -> Columns:
        """Return the result columns of ``identify_language`` for a batch of texts."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.languages and has_letters.true_count:
            probabilities = self.probabilities(
                *self.evidence(texts.filter(has_letters))
            )
            mask = has_letters.to_numpy(zero_copy_only=False)
            labels[mask] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[mask] = probabilities.max(axis=1)
        return {
            "lang_pred": labels,
            "score": scores,
            "accepted": scores > self.min_score,
        }

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the normalized byte length of each full text."""
        stream, offsets = _normalize_to_byte_stream(texts)
        # The model is linear, so average whichever is narrower: embeddings or per-language scores.
        project_first = len(self.languages) < _DIMENSIONS
        table = self.embeddings @ self.weights if project_first else self.embeddings
        sums = np.zeros((len(texts), table.shape[1]))
        for start in range(0, offsets[-1], _CHUNK_BYTES):
            end = min(start + _CHUNK_BYTES, offsets[-1])
            first, last = np.searchsorted(offsets, [start, end - 1], side="right") - 1
            vectors = sum(
                table.take(ids, axis=0)
                for ids in _iter_subword_buckets(stream, slice(start, end))
            )
            text_starts = np.maximum(offsets[first : last + 1] - start, 0)
            sums[first : last + 1] += np.add.reduceat(
                vectors, text_starts, dtype=np.float64
            )
        lengths = np.diff(offsets)
        means = sums / (len(_SUBWORD_BYTES) * lengths[:, None])
        return (means if project_first else means @ self.weights), lengths

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, scaled by length since short texts are less reliable."""
        return _softmax(logits * self.sharpness * lengths[:, None] ** self.length_power)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and an ``accepted`` flag.

    Predictions use the full text and no other column. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if the model has no languages. A rejected text keeps
    its top prediction, and ties are broken alphabetically. No shuffle is required.
    """
    return with_computed_columns(
        docs, model.predict, "lang_pred string, score double, accepted boolean"
    )


def train_language_model(
    examples: DataFrame,
    max_sample_bytes: int = 8_000_000,
    target_precision: float = 0.999,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, dropping duplicates and rows missing either.

    The model is fitted on a sample of at most ``max_sample_bytes``, split into equal quotas per
    language. A text larger than a quarter of the quota is split into chunks that are sampled
    independently. A fifth of the sample is held out to calibrate the scores and to find the lowest
    score threshold that achieves ``target_precision``.
    """
    sample = _sample_by_language(examples, max_sample_bytes, seed)
    texts = sample["text"].combine_chunks()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    is_holdout = sample["turn"].to_numpy() % _CALIBRATION_STRIDE == 0
    parameters = _fit_adagrad(
        texts.filter(~is_holdout),
        labels[~is_holdout],
        len(languages),
        np.random.default_rng(seed),
    )
    model = LanguageModel(tuple(languages), *parameters)
    if not is_holdout.any():
        return model
    return _calibrate_model(
        model, texts.filter(is_holdout), labels[is_holdout], target_precision
    )


def _sample_by_language(examples: DataFrame, max_bytes: int, seed: int) -> pa.Table:
    """Sample texts in hash order, up to an equal byte quota per language."""
    labeled = examples.select(col("lang").cast("string"), valid_utf8_text())
    labeled = labeled.filter("lang is not null and text != ''")
    text_bytes = octet_length("text")

    def uniform_hash(*columns: Column | str) -> Column:
        return pmod(xxhash64(lit(seed), *columns), 1 << 52) / (1 << 52)

    # A third of the rows may be duplicates of one text, so estimate the size from distinct texts.
    distinct_bytes = (
        approx_count_distinct(uniform_hash("text")) * avg(text_bytes)
    ).alias("supply")
    with Scratch(examples.sparkSession) as scratch:
        lang_sizes = scratch.store(labeled.groupBy("lang").agg(distinct_bytes))
        quota = max_bytes / max(lang_sizes.count(), 1)
        # A character has up to four bytes, so no chunk exceeds a quarter of the quota.
        split_text = regexp_extract_all(
            "text", lit(f"(?s).{{1,{max(int(quota / 16), 1)}}}"), 0
        )
        chunks = when(text_bytes <= quota / 4, array("text")).otherwise(split_text)
        sample_window = Window.partitionBy("lang").orderBy("draw", "text")
        return (
            small_lookup_join(labeled, lang_sizes, ["lang"])
            .select("lang", "supply", posexplode(chunks).alias("piece", "text"))
            .withColumn("draw", uniform_hash("text", nullifzero("piece")))
            .filter(col("draw") < 2 * quota / col("supply"))
            .distinct()
            .withColumns(
                {
                    "turn": row_number().over(sample_window),
                    "drawn": F.sum(text_bytes).over(sample_window),
                }
            )
            .filter(col("drawn") <= quota)
            .select("lang", "turn", "text")
            .toArrow()
            .sort_by([("lang", "ascending"), ("turn", "ascending")])
        )


def _fit_adagrad(
    texts: pa.Array, labels: np.ndarray, n_languages: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and softmax weights by mini-batch gradient descent with AdaGrad steps."""
    # Unseen subwords keep zero embeddings, so text in an unknown script gets uniform probabilities.
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (_DIMENSIONS, n_languages)).astype(np.float32)
    embedding_sq_grads = np.full(len(embeddings), 1e-6, np.float32)
    weight_sq_grads = 1.0
    stream, offsets = _normalize_to_byte_stream(texts)
    for starts, lengths, text_indices in _iter_snippet_batches(offsets, rng):
        buckets = np.concatenate(
            list(_iter_subword_buckets(stream, concat_ranges(starts, lengths)))
        )
        active_buckets, columns = np.unique(buckets, return_inverse=True)
        rows = np.tile(
            offsets_to_row_indices(counts_to_offsets(lengths)), len(_SUBWORD_BYTES)
        )
        counts = np.bincount(
            rows * len(active_buckets) + columns,
            minlength=len(starts) * len(active_buckets),
        )
        features = counts.reshape(len(starts), -1).astype(np.float32)
        features /= features.sum(axis=1, keepdims=True)

        hidden = features @ embeddings[active_buckets]
        errors = _softmax(hidden @ weights)
        errors[np.arange(len(text_indices)), labels[text_indices]] -= 1
        embedding_grad = features.T @ (errors @ weights.T)
        weight_grad = hidden.T @ errors
        embedding_sq_grads[active_buckets] += np.square(embedding_grad).mean(axis=1)
        weight_sq_grads += np.square(weight_grad).mean()
        embeddings[active_buckets] -= (
            _LEARNING_RATE
            * embedding_grad
            / np.sqrt(embedding_sq_grads[active_buckets, None])
        )
        weights -= _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_grads)
    return embeddings, weights


def _iter_snippet_batches(
    offsets: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Split texts into short snippets, the hardest to classify, and yield shuffled mini-batches."""
    steps = 0
    while len(offsets) > 1 and steps < _MIN_STEPS:
        widths = np.exp(rng.uniform(*np.log(_SNIPPET_BYTES), len(offsets) - 1)).astype(
            int
        )
        n_snippets = -(-np.diff(offsets) // widths)
        text_indices = offsets_to_row_indices(counts_to_offsets(n_snippets))
        starts = (
            offsets[text_indices] + concat_ranges(0, n_snippets) * widths[text_indices]
        )
        lengths = np.minimum(widths[text_indices], offsets[text_indices + 1] - starts)
        order = rng.permutation(len(text_indices))
        for batch in np.array_split(order, -(-len(order) // _BATCH_SNIPPETS)):
            steps += 1
            yield starts[batch], lengths[batch], text_indices[batch]


def _calibrate_model(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, target_precision: float
) -> LanguageModel:
    """Choose the logit scaling that minimizes held-out log loss, then the score threshold."""
    logits, lengths = model.evidence(texts)
    # Label smoothing keeps a perfectly classified sample from pushing every score to 1.
    targets = np.eye(len(model.languages))[labels] + 1 / (
        len(model.languages) * (len(labels) + 2)
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, lengths) + 1e-12)
        ).sum()

    candidates = (
        replace(model, sharpness=scale / 100**power, length_power=power)
        for scale, power in product(np.geomspace(0.1, 10, 21), (0.0, 0.25, 0.5))
    )
    model = min(candidates, key=log_loss)
    probabilities = model.probabilities(logits, lengths)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    # Cap the threshold at the target: calibrated scores above it are trusted despite label noise.
    for threshold in sorted(
        {model.min_score, *scores[~is_correct].clip(model.min_score, target_precision)}
    ):
        if (
            is_correct[scores > threshold].sum()
            >= target_precision * (scores > threshold).sum()
        ):
            break
    return replace(model, min_score=float(threshold))


def _normalize_to_byte_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' lowercase letters as bytes, with a space after each word, and their offsets.

    Each text is left-padded with enough spaces that no subword spans two texts.
    """
    padding = max(_SUBWORD_BYTES) - 1
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts), padding)
    is_letter = letter_byte_mask(data)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[(offsets[:-1, None] + np.arange(padding)).ravel()] = True
    keep_mask[offsets[-1] :] = True
    lengths = np.add.reduceat(keep_mask, offsets, dtype=np.int32)[:-1]
    return np.where(is_letter, data, SPACE)[keep_mask], counts_to_offsets(lengths)


def _iter_subword_buckets(
    stream: np.ndarray, positions: np.ndarray | slice
) -> Iterator[np.ndarray]:
    """For each subword length, yield the hash buckets of the subwords starting at ``positions``."""
    packed_bytes = np.ndarray(len(stream) - 7, "<u8", stream, strides=(1,))[
        positions
    ].copy()
    for size in _SUBWORD_BYTES:
        hashes = (packed_bytes & (1 << 8 * size) - 1) * random_odd_uint64(size)
        yield (hashes >> 64 - _BUCKET_BITS).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
