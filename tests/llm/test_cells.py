"""Test the IVF and exact vector indexes against brute-force search."""

import numpy as np
import pytest

from sessionbook.llm.cells import (
    IvfIndex,
    CoarseQuantizer,
    ExactIndex,
    ProbeConfig,
    normalize_rows,
)


def count_candidates(index, queries, n_vectors):
    counts = np.zeros((len(queries), n_vectors), int)
    for query_ids, vector_ids in index.meetings(queries):
        counts[np.ix_(query_ids, vector_ids)] += 1
    return counts


def test_ivf_index_has_high_recall_with_few_candidates_regardless_of_sharding():
    random = np.random.default_rng(0)
    vectors = normalize_rows(random.normal(0.5, size=(40_000, 64)))
    queries = normalize_rows(vectors[-200:] + random.normal(scale=0.12, size=(200, 64)))
    quantizer = CoarseQuantizer(
        vectors[: ProbeConfig().max_sample], len(vectors), ProbeConfig()
    )

    counts = count_candidates(IvfIndex(quantizer, vectors), queries, len(vectors))

    nearest = (queries @ vectors.T).argmax(axis=1)
    assert (counts[np.arange(200), nearest] > 0).mean() >= 0.9
    assert counts.mean() < 0.15
    shard_counts = [
        count_candidates(IvfIndex(quantizer, shard), queries, len(shard))
        for shard in np.split(vectors, 2)
    ]
    assert (np.hstack(shard_counts) == counts).all()


@pytest.mark.parametrize("n_vectors", [0, 1, 5_000])
def test_identical_vectors_are_candidates_for_every_query_including_zero_vector(
    n_vectors,
):
    quantizer = CoarseQuantizer(np.eye(1, 8), n_vectors, ProbeConfig())
    index = IvfIndex(quantizer, np.eye(1, 8).repeat(n_vectors, axis=0))
    assert (count_candidates(index, normalize_rows(np.eye(9, 8)), n_vectors) == 1).all()


@pytest.mark.parametrize(
    ("min_cosine", "most_met"), [(-1, 1), (0, 1), (0.3, 1), (0.95, 0.3)]
)
def test_exact_index_returns_every_vector_above_threshold_once(min_cosine, most_met):
    random = np.random.default_rng(1)
    vectors = normalize_rows(random.normal(size=(20_000, 8))).astype(np.float32)
    vectors[-1] = 0
    queries = vectors[-2_100:]
    quantizer = CoarseQuantizer(
        vectors[:5_000], len(vectors), ProbeConfig(max_sample=5_000)
    )

    counts = np.zeros((len(queries), len(vectors)), np.int8)
    for query_ids, vector_ids in ExactIndex(quantizer, vectors).meetings(
        queries, min_cosine
    ):
        counts[np.ix_(query_ids, vector_ids)] += 1

    assert counts[queries @ vectors.T >= min_cosine].all()
    assert counts.max() == 1 and counts.mean() <= most_met
    assert not list(ExactIndex(quantizer, vectors[:0]).meetings(queries, min_cosine))
