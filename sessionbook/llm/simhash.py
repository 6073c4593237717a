"""Near-duplicate clustering by the Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh64_intdigest

from sessionbook.llm.arrays import counts_to_offsets, concat_ranges
from sessionbook.llm.frames import (
    Columns,
    select_keyed_texts,
    with_computed_columns,
    join_text_results,
)
from sessionbook.llm.hamming_trie import MAX_NODE_SIZE, find_spanning_edges
from sessionbook.llm.words import SPACE, lower_ascii, split_words
from sessionbook.operators.components import find_connected_components
from sessionbook.operators.joins import salted_join
from sessionbook.sources.scratch import Scratch, materialize_for_session

# Matches the seed of Spark's ``xxhash64``, so shingle hashes can be reproduced in SQL.
_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_node_size: int = MAX_NODE_SIZE,
) -> DataFrame:
    """Add the 64-bit ``fingerprint``, ``component_id`` and ``kept`` columns.

    Each fingerprint bit is a majority vote over the XXH64 hashes of the text's word shingles, with
    repeats counted and ASCII letters lowercased; ties give 0. A text with fewer than
    ``shingle_words`` words is a single shingle. Fingerprints within Hamming distance
    ``max_distance`` are connected, with no false negatives. ``component_id`` is the minimum id in
    the connected component, and the row with that id is kept.

    Null and empty texts have fingerprint 0, which is matched like any other. Each row is
    fingerprinted from its own text, so duplicate rows get the same result. Rows with a null id still
    connect other rows but are ignored when choosing ``component_id``, which is null if every id in
    the component is null.
    """
    with Scratch(docs.sparkSession) as scratch:
        compute = partial(_compute_fingerprints, shingle_words)
        fingerprints = with_computed_columns(
            select_keyed_texts(docs), compute, "fingerprint long"
        ).drop("text")
        fingerprints = scratch.store(fingerprints.distinct())
        clusters = cluster_fingerprints(
            fingerprints, max_distance, scratch, max_node_size
        )
        results = materialize_for_session(
            salted_join(fingerprints, clusters, ["fingerprint"])
        )
    return join_text_results(docs, results).withColumn(
        "kept", expr("doc_id <=> component_id")
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    max_node_size: int = MAX_NODE_SIZE,
) -> DataFrame:
    """Return a ``component_id`` per distinct ``fingerprint``. The input needs a ``doc_id`` column."""
    nodes = scratch.store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    edges = find_spanning_edges(nodes, max_distance, scratch, max_node_size)
    roots = find_connected_components(edges, scratch).toDF("fingerprint", "root")
    with_roots = nodes.join(roots, "fingerprint", "left")
    with_roots = scratch.store(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return salted_join(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    hashes, shingle_counts = _hash_shingles(texts, shingle_words)
    # Building a histogram per hash byte and expanding it to bit counts is faster than summing bits.
    bin_offsets = np.repeat(np.arange(len(texts)) << 8, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(texts) << 8).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    }


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash shingles as slices of the space-joined words; return the hashes and per-text counts."""
    words = split_words(texts)
    lengths = words.ends - words.starts + 1
    offsets = counts_to_offsets(lengths)
    joined = lower_ascii(words.data[concat_ranges(words.starts, lengths)])
    joined[offsets[1:] - 1] = SPACE

    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    start_indices = concat_ranges(words.bounds[:-1], counts)
    ends = offsets[start_indices + np.repeat(widths, counts)] - 1
    shingles = map(
        joined.tobytes().__getitem__,
        map(slice, offsets[start_indices].tolist(), ends.tolist()),
    )
    return (
        np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(ends)
        ),
        counts,
    )
