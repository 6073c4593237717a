"""A self-join of 64-bit fingerprints by Hamming distance, over a binary trie.

The trie is traversed in pairs of nodes. Each pair tracks the Hamming distance between its two
prefixes, and is pruned along with its subtrees once that exceeds the distance limit.

By the pigeonhole principle, two matching fingerprints differ by at most half the limit in one of
their 32-bit halves. The trie is therefore traversed twice, once with each half as the prefix, and
only half the limit is allowed within that prefix. The number of candidates per node is then roughly
linear in its depth instead of cubic.

Spark joins expand the top of the trie one byte at a time until both nodes of a pair are small;
skewed branches are simply expanded further. Tasks traverse the rest bit by bit and return a
spanning forest of the matches.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
)

from sessionbook.llm.arrays import counts_to_offsets, find_run_starts
from sessionbook.llm.frames import Batches, map_batches
from sessionbook.operators.joins import salted_join
from sessionbook.runtime import shuffle_partitions
from sessionbook.sources.scratch import Scratch

MAX_NODE_SIZE = 16_384

_BITS, _HALF, _STRIDE = 64, 32, 8
# Approximate fingerprints per batch within a task, and maximum node pairs expanded per step.
_KEY_BATCH_SIZE = _PAIRS_AT_ONCE = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    max_node_size: int = MAX_NODE_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have distinct values in ``fingerprint``. Regardless of
    skew, no task needs more than two nodes of ``max_node_size`` fingerprints at once.
    """
    keys = fingerprints.select(
        explode(lit([False, True])).alias("swapped"), "fingerprint"
    )
    keys = keys.select("swapped", _restore_half_order("fingerprint").alias("key"))
    roots = [
        expr(f"struct({swapped} as swapped, 0L as a, 0L as b)")
        for swapped in ("false", "true")
    ]
    pairs = keys.sparkSession.range(1).select(
        inline(array(*roots)), lit(0).alias("errors")
    )
    edge_dfs = []
    for depth in range(_STRIDE, _BITS + 1, _STRIDE):
        node_keys = keys.withColumn("node", shiftrightunsigned("key", _BITS - depth))
        node_sizes = scratch.store(
            node_keys.groupBy("swapped", "node").agg(count("*").alias("size"))
        )
        pairs = scratch.store(
            _expand_child_pairs(
                pairs, node_sizes, _max_prefix_distance(depth, max_distance)
            )
        )
        is_small = col("size") <= max_node_size
        subtries = _with_subtree_keys(pairs.filter(is_small), node_keys, scratch)
        traverse = partial(_traverse_subtries, depth, max_distance)
        edge_dfs.append(map_batches(subtries, traverse, "fingerprint long, other long"))
        pairs = pairs.filter(~is_small).drop("size")
        if pairs.isEmpty():
            break
    return reduce(DataFrame.union, edge_dfs)


def _max_prefix_distance(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between two prefixes of ``depth`` bits."""
    return max_distance // 2 if depth <= _HALF else max_distance


def _restore_half_order(name: str) -> Column:
    return expr(f"if(swapped, {name} << {_HALF} | {name} >>> {_HALF}, {name})")


def _expand_child_pairs(
    pairs: DataFrame, node_sizes: DataFrame, max_errors: int
) -> DataFrame:
    """Return the child pairs one byte deeper within ``max_errors``, with the larger node's size."""
    flip_masks = [
        mask for mask in range(1 << _STRIDE) if mask.bit_count() <= max_errors
    ]
    children = node_sizes.selectExpr(
        "swapped", f"node >>> {_STRIDE} as a", "node", "size"
    )
    other_children = node_sizes.selectExpr("swapped", "node as b", "size as other_size")
    return (
        pairs.join(children, ["swapped", "a"])
        .withColumn("flip", explode(lit(flip_masks)))
        .withColumn(
            "partner", expr(f"b << {_STRIDE} | ((node ^ flip) & {(1 << _STRIDE) - 1})")
        )
        .filter(
            f"errors + bit_count(flip) <= {max_errors} and (a != b or node <= partner)"
        )
        .selectExpr(
            "swapped",
            "node as a",
            "partner as b",
            "errors + bit_count(flip) as errors",
            "size",
        )
        .filter("a != b or size > 1")
        .join(other_children, ["swapped", "b"])
        .selectExpr("swapped", "a", "b", "errors", "greatest(size, other_size) as size")
    )


def _with_subtree_keys(
    pairs: DataFrame, node_keys: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add both nodes' sorted keys to each pair of small nodes; self-pairs get empty ``other_keys``."""
    paired_nodes = pairs.selectExpr(
        "swapped", "explode(array(a, b)) as node"
    ).distinct()
    subtries = scratch.store(
        salted_join(node_keys, paired_nodes, ["swapped", "node"])
        .groupBy("swapped", "node")
        .agg(sort_array(collect_list("key")).alias("keys"))
    ).hint("merge")
    n_partitions = shuffle_partitions(pairs.sparkSession)
    # The key lists are small but expensive to process, so Spark must not coalesce these partitions.
    return (
        pairs.selectExpr("swapped", "a", "nullif(b, a) as b", "errors", "b as second")
        .join(subtries.toDF("swapped", "second", "other_keys"), ["swapped", "second"])
        .selectExpr(
            "swapped", "a", "errors", "nvl2(b, other_keys, array()) as other_keys"
        )
        .repartition(n_partitions, "swapped", "a")
        .join(subtries.toDF("swapped", "a", "keys"), ["swapped", "a"])
        .drop("a")
    )


def _traverse_subtries(depth: int, max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        key_counts = sum(
            pc.list_value_length(batch[column]).to_numpy()
            for column in ("keys", "other_keys")
        )
        starts = find_run_starts(
            counts_to_offsets(key_counts)[:-1] // _KEY_BATCH_SIZE
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield _build_spanning_forest(batch[start:end], depth, max_distance)


def _build_spanning_forest(
    pairs: pa.RecordBatch, depth: int, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint in these node pairs to the minimum of its connected component."""
    key_lists = pa.concat_arrays(
        [pairs["keys"], pairs["other_keys"].cast(pairs["keys"].type)]
    )
    keys = key_lists.flatten().to_numpy().view(np.uint64)
    key_counts = pc.list_value_length(key_lists).to_numpy()
    swapped = np.repeat(
        np.tile(pairs["swapped"].to_numpy(zero_copy_only=False), 2), key_counts
    )
    unswapped = np.where(swapped, keys << _HALF | keys >> _HALF, keys).view(np.int64)
    fingerprints, vertex_ids = np.unique(unswapped, return_inverse=True)

    offsets = counts_to_offsets(key_counts)
    a_ranges, b_ranges = np.split(np.stack([offsets[:-1], offsets[1:]]), 2, axis=1)
    b_ranges = np.where(b_ranges[0] == b_ranges[1], a_ranges, b_ranges)
    node_pairs = np.vstack([a_ranges, b_ranges, pairs["errors"].to_numpy()]).astype(
        np.int32
    )

    roots = np.arange(len(fingerprints))
    for left, right in iter_close_leaf_pairs(keys, node_pairs, depth, max_distance):
        roots = _union_components(roots, vertex_ids[left], vertex_ids[right])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    endpoints = [fingerprints[non_roots], fingerprints[roots[non_roots]]]
    return pa.record_batch(endpoints, ["fingerprint", "other"])


def iter_close_leaf_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs depth-first and yield the indices of keys within ``max_distance``.

    A node is a range of sorted keys with a common ``depth``-bit prefix. Each column of ``pairs``
    holds the start and end of two nodes, the earlier one first, and their prefix distance.
    """

    @cache
    def cumulative_zero_counts(level: int) -> np.ndarray:
        return counts_to_offsets(keys >> (_BITS - 1 - level) & 1 == 0).astype(np.int32)

    stack = [(depth, pairs)]
    while stack:
        level, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        # Single-key nodes cannot branch further, so compare their remaining bits in one step.
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        a, a_end, b, b_end, errors = pairs.compress(~is_leaf_pair, axis=1)
        zero_counts = cumulative_zero_counts(level)
        a_split = a + zero_counts[a_end] - zero_counts[a]
        b_split = b + zero_counts[b_end] - zero_counts[b]
        children = np.hstack(
            [
                (a, a_split, b, b_split, errors),
                (a_split, a_end, b_split, b_end, errors),
                (a, a_split, b_split, b_end, errors + 1),
                (a_split, a_end, b, b_split, errors + 1),
            ]
        )
        is_valid = (
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[0] <= children[2])
        )
        children = children.compress(
            is_valid & (children[4] <= _max_prefix_distance(level + 1, max_distance)),
            axis=1,
        )
        batch_starts = range(0, children.shape[1], _PAIRS_AT_ONCE)
        stack += [
            (level + 1, children[:, start : start + _PAIRS_AT_ONCE])
            for start in batch_starts
        ]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each element's root, the minimum of its component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
