"""Test SimHash fingerprints and the trie join against brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from sessionbook.llm import queries
from sessionbook.llm.hamming_trie import iter_close_leaf_pairs, find_spanning_edges
from sessionbook.llm.simhash import find_simhash_duplicates, cluster_fingerprints
from sessionbook.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_order,
    random_text,
    split,
    words,
    write_corpus,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    tokens = [word.encode().lower() for word in split(text)]
    shingles = (
        [tokens[n : n + 3] for n in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    is_close = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(is_close, labels, len(values)).min(axis=1),
            labels,
        )
    return labels.tolist()


def flip_random_bits(rng, value, n_bits, bit_positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


def make_clustered_fingerprints(rng):
    """Generate pairs near the distance threshold, a long chain, and a dense cluster."""
    values = [0, 7, 15, 2**64 - 1, 2**63]
    for n in range(400):
        values += [
            centre := rng.getrandbits(64),
            flip_random_bits(rng, centre, 1 + n % 6),
        ]
    for _ in range(40):
        values.append(flip_random_bits(rng, values[-1], 3))
    variable_bits = rng.sample(range(64), 24)
    return values + [
        flip_random_bits(rng, centre, rng.randint(0, 7), variable_bits)
        for _ in range(300)
    ]


@pytest.mark.usefixtures("hostile_settings")
@pytest.mark.parametrize(
    ("max_distance", "max_node_size"), [(3, 1_000), (3, 3), (0, 50), (4, 50)]
)
def test_clusters_match_brute_force(spark, max_distance, max_node_size):
    values = make_clustered_fingerprints(Random(max_distance))
    fingerprints_df = spark.createDataFrame(
        enumerate(map(signed, values)), "doc_id long, fingerprint long"
    )
    with Scratch(spark) as scratch:
        groups = dict(
            cluster_fingerprints(
                fingerprints_df, max_distance, scratch, max_node_size
            ).collect()
        )
    assert [groups[signed(value)] for value in values] == reference_groups(
        values, max_distance
    )


def test_trie_traversal_yields_each_in_budget_pair_once_and_only_close_pairs():
    keys = np.unique(np.array(make_clustered_fingerprints(Random(1)), np.uint64))
    root = np.array([[0], [len(keys)], [0], [len(keys)], [0]])
    pairs = [
        pair
        for batch in iter_close_leaf_pairs(keys, root, 0, 3)
        for pair in zip(*batch)
    ]
    differences = keys[:, None] ^ keys
    is_close = np.triu(np.bitwise_count(differences) <= 3, 1)
    in_budget = is_close & (np.bitwise_count(differences >> 32) <= 1)
    assert (
        set(zip(*np.nonzero(in_budget))) <= set(pairs) < set(zip(*np.nonzero(is_close)))
    )
    assert len(set(pairs)) == len(pairs)


def test_dense_cluster_yields_far_fewer_edges_than_close_pairs(spark):
    cluster_df = spark.range(1 << 11).toDF("fingerprint")
    with Scratch(spark) as scratch:
        n_edges = find_spanning_edges(cluster_df, 3, scratch).count()
    assert (1 << 11) - 1 <= n_edges <= 2 << 11


def test_simhash_duplicates_match_python_reference(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\twords ",
        "a b c d",
        "go " * 200_000,
    ]
    for length in (30, 100, 400, 400, 400):
        original = words(rng, length)
        for n_edits in range(8):
            texts.append(" ".join([*words(rng, n_edits), *original[n_edits:]]))
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = reference_groups(fingerprints, 3)

    result_df = find_simhash_duplicates(documents(spark, enumerate(texts)))

    expected = [
        (signed(fingerprints[n]), min_id, min_id == n)
        for n, min_id in enumerate(groups)
    ]
    assert (
        collect_in_order(result_df, "fingerprint", "component_id", "kept") == expected
    )
    assert len(set(groups)) < len(set(fingerprints))


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark, tmp_path):
    rows = [{"doc_id": 1, "text": "Ünï  CODE\n漢字"}, {"doc_id": 2}]
    folder = write_corpus(tmp_path, documents=rows)
    [(spark_hash,)] = spark.range(1).select(xxhash64(lit("Ünï code 漢字"))).collect()
    actual = queries.simhash_duplicates(spark, folder).orderBy("doc_id").collect()
    assert actual == [
        (1, f"{spark_hash % 2**64:016x}", 1, True),
        (2, "0" * 16, 2, True),
    ]


def test_handles_duplicate_and_null_ids(spark):
    first, second, third = (random_text(Random(seed), 30) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (5, second),
        (2, second),
        (None, first),
        (None, third),
    ]
    actual = collect_in_order(
        find_simhash_duplicates(documents(spark, rows)), "component_id", "kept"
    )
    assert actual == [
        (5, True),
        (5, True),
        (2, False),
        (2, True),
        (5, False),
        (None, True),
    ]
