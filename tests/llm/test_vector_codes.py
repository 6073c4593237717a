"""Test product quantization against Lloyd's algorithm in pure Python integer arithmetic."""

from math import floor, inf, nan
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sessionbook.llm import vector_codes
from sessionbook.llm.vector_codes import encode_vectors, train_codebooks
from sessionbook.sources.buckets import BucketSpec
from sessionbook.sources.scratch import Scratch

CONFLICTING_COLUMNS = (
    "_result code error position entry salt part vector nearest".split()
)


def table(spark, rows):
    numbered_rows = [(row_no, *row) for row_no, row in enumerate(rows)]
    vectors_df = spark.createDataFrame(
        numbered_rows, "row_no int, vec_id long, embedding array<double>"
    )
    return vectors_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def collect_codes(vectors_df, codebooks):
    rows = encode_vectors(vectors_df, codebooks).orderBy("row_no").collect()
    assert all(row["_result"] == row.entry == "mine" for row in rows)
    return [(row.code and list(row.code), row.error) for row in rows]


def nearest(subvector, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, c)), n)
        for n, c in enumerate(centroids)
    )


def reference_lloyd(vectors, n_parts, n_entries, rounds):
    """Return the codebooks, and each vector's code and quantization error."""
    width = len(vectors[0]) // n_parts
    codebooks = []
    subspace_results = []
    for start in range(0, n_parts * width, width):
        subvectors = [
            [floor(256 * x) for x in vector[start : start + width]]
            for vector in vectors
        ]
        centroids = subvectors[:n_entries]
        for _ in range(rounds):
            assignments = [nearest(subvector, centroids)[1] for subvector in subvectors]
            for cluster in set(assignments):
                members = [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == cluster
                ]
                centroids[cluster] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codebooks.append(centroids)
        subspace_results.append(
            [nearest(subvector, centroids) for subvector in subvectors]
        )
    return codebooks, [
        ([n for _, n in row], sum(error for error, _ in row))
        for row in zip(*subspace_results)
    ]


def random_vectors(count, length, spread=1.0):
    rng = Random(count)
    return [[rng.uniform(-spread, spread) for _ in range(length)] for _ in range(count)]


@pytest.mark.parametrize(
    ("count", "spread", "rounds"),
    [(200, 1.0, 4), (200, 0.01, 2), (5, 1.0, 2), (60, 1e6, 1), (60, 1.0, 0)],
    ids=["many rounds", "ties", "few vectors", "large values", "untrained"],
)
def test_codebooks_and_codes_match_python_reference(spark, count, spread, rounds):
    values = random_vectors(count, 6, spread)
    # A third of the rows are copies of one vector, which also seeds two of the initial centroids.
    values = [values[0], *values, *[values[0]] * (count // 2)]
    vectors_df = table(spark, enumerate(values))
    codebooks = train_codebooks(vectors_df, n_parts=3, n_entries=10, rounds=rounds)
    assert (
        codebooks.entries.tolist(),
        collect_codes(vectors_df, codebooks),
    ) == reference_lloyd(values, 3, 10, rounds)


def test_invalid_vectors_are_excluded_from_training_and_get_null_codes(spark, caplog):
    valid = random_vectors(12, 4)
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0],
        *([0.0, 0.0, 0.0, x] for x in (None, nan, inf, -inf, 1e30)),
    ]
    vectors_df = table(spark, enumerate(invalid + valid))
    codebooks = train_codebooks(vectors_df, n_parts=2, n_entries=3)
    assert (
        collect_codes(vectors_df, codebooks)
        == [(None, None)] * len(invalid) + reference_lloyd(valid, 2, 3, 2)[1]
    )
    assert (
        "2 vectors are left out for their length" in caplog.text
        and "1e+30" in caplog.text
    )


def test_initial_centroids_are_ordered_by_id_then_vector_with_null_ids_last(spark):
    vectors_df = table(
        spark, [(None, [0.0]), (7, [3.0]), (7, [2.0]), (7, [2.0]), (1, [9.0])]
    )
    codebooks = train_codebooks(vectors_df, n_parts=1, rounds=0, scale=1)
    assert codebooks.entries.ravel().tolist() == [9, 2, 2, 3, 0]
    assert codebooks.decode(b"\x03").tolist() == [3.0]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [1.0])]])
def test_codes_are_null_without_valid_vectors(spark, rows):
    vectors_df = table(spark, rows)
    assert collect_codes(vectors_df, train_codebooks(vectors_df)) == [
        (None, None)
    ] * len(rows)


def test_only_reassigned_subvectors_are_shuffled_and_each_file_has_one_bucket(
    spark, monkeypatch
):
    values = random_vectors(400, 4)
    vectors_df = table(spark, enumerate(values))
    shuffled_counts = []
    file_counts = []
    original_deal = BucketSpec.deal
    original_store = Scratch.store_in_buckets

    def spy_deal(buckets, rows):
        shuffled_counts.append(rows.count())
        return original_deal(buckets, rows)

    def spy_store(scratch, rows, buckets):
        bucketed_df = original_store(scratch, rows, buckets)
        file_counts.append(len(bucketed_df.inputFiles()))
        aggregated_df = bucketed_df.groupBy(*vector_codes._PARTITION_KEY).count()
        assert (
            "Exchange"
            not in aggregated_df._jdf.queryExecution().executedPlan().toString()
        )
        return bucketed_df

    monkeypatch.setattr(BucketSpec, "deal", spy_deal)
    monkeypatch.setattr(Scratch, "store_in_buckets", spy_store)
    train_codebooks(vectors_df, n_parts=2, n_entries=8, rounds=3)

    assignments = [
        np.array([code for code, _ in reference_lloyd(values, 2, 8, n)[1]])
        for n in range(3)
    ]
    reassigned_counts = [
        (before != after).sum() for before, after in zip(assignments, assignments[1:])
    ]
    assert (
        shuffled_counts[:3] == [800, *reassigned_counts]
        and 0 < reassigned_counts[0] < 400
    )
    assert file_counts == [8, 16, 24]
