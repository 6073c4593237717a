"""Test similarity sketch guarantees, and near-duplicate clusters against all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from sessionbook.llm import near_dedup
from sessionbook.llm.arrays import counts_to_offsets
from sessionbook.llm.minhash import compute_similarity_sketches
from sessionbook.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_order,
    random_text,
    split,
    words,
)


def shingles(text):
    tokens = [word.encode().lower() for word in split(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_near_dedup(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        if (
            None not in (id_a, id_b)
            and set_a
            and 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (len(shingle_set), min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id, shingle_set in shingle_sets
    ]


@pytest.mark.parametrize("size", [4, 40, 2_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_at_least_as_well_as_sampling(
    size,
):
    elements = np.random.default_rng(size).integers(0, 2**64, (400, size), np.uint64)
    full_sketches, subset_sketches = (
        compute_similarity_sketches(
            sets.ravel(), counts_to_offsets([sets.shape[1]] * 400), 128
        )
        for sets in (elements, elements[:, : 3 * size // 4])
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert subset_sketches.max() < 2**64 - 1
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.var() < 1.15 * 0.75 * 0.25 / 128
    assert (
        (full_sketches == subset_sketches)
        .reshape(400, 32, 4)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


@pytest.mark.usefixtures("hostile_settings")
def test_clusters_match_brute_force_with_many_borderline_duplicates(spark):
    random = Random(0)
    base = words(random, 70)
    chain = words(random, 160)
    borderline = words(random, 44)
    texts = [random_text(random, 30) for _ in range(20)] + [
        random_text(random, 30)
    ] * 100
    for _ in range(150):
        edited = list(base)
        for pos in random.sample(range(3, 70, 7), random.randint(2, 4)):
            edited[pos] = random.choice(["this", "that"])
        texts.append(" ".join(edited))
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 100, 6)]
    texts += [
        " ".join(borderline),
        " ".join(borderline[:34]),
        " ".join(borderline[11:]),
    ]
    texts += [
        "Few  Words\nhere",
        "few words HERE",
        "few words",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(random.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], rows[30], (None, texts[30]), (None, None), (rows[1][0], texts[2])]

    result = find_near_duplicates(documents(spark, rows), block_size=8)

    assert collect_in_order(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(rows)


def test_prunes_dissimilar_candidates_before_pairwise_comparison(spark, monkeypatch):
    random = Random(1)
    original_tiles = near_dedup._tiles
    tile_row_counts = []
    base = words(random, 100)
    texts = [" ".join(base + words(random, 1 if n % 2 else 32)) for n in range(600)]
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda *args: tile_row_counts.append(
            (tiles_df := original_tiles(*args)).count()
        )
        or tiles_df,
    )
    rows = list(enumerate(texts))
    result = find_near_duplicates(documents(spark, rows), block_size=20)
    assert collect_in_order(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(rows)
    assert tile_row_counts == [0]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [(2, "a b"), (1, "A B"), (1, "A B"), (3, None), (4, None), (None, "a b")]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated.collect()) == [
        "1",
        "3",
        "4",
        "None",
    ]
