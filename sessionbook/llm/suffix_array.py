"""Build a distributed suffix array over symbol sequences and use it to find repeated substrings.

Only symbols that occur at least twice can be part of a repeat, so each suffix is truncated at its
first unique symbol. A suffix's ``rank`` is the array index at which its group of equal suffixes
begins, and ``size`` is the size of that group. Groups are split by prefix doubling, as in Larsson
and Sadakane, "Faster Suffix Sorting" (2007): a rank never changes once its suffix is unique or
fully compared.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, rank, shiftright, struct

from sessionbook.llm.frames import TEXT_KEY
from sessionbook.operators.joins import salted_join
from sessionbook.runtime import shuffle_partitions
from sessionbook.sources.scratch import Scratch

POSITION_KEY = [*TEXT_KEY, "position"]

_MIN_HOT_GROUP = 500


class SuffixArray(NamedTuple):
    """Sorted suffixes, with the ``POSITION_KEY`` columns, ``length``, ``rank`` and ``size``."""

    suffixes: DataFrame
    # Level k holds the suffixes that share a 2^k-symbol prefix with another, ranked by that prefix.
    levels: list[DataFrame]
    n_suffixes: int


def build_suffix_array(symbols: DataFrame, scratch: Scratch) -> SuffixArray:
    """Sort the suffixes of ``symbols``, which has a ``high``, ``low`` fingerprint per position."""
    n_partitions = shuffle_partitions(symbols.sparkSession)
    state = scratch.store(_rank_by_first_symbol(symbols, scratch))
    n_suffixes = state.count()
    finished = []
    levels = []
    while True:
        prefix_length = 1 << len(levels)
        is_tied = expr(f"fresh and size > 1 and length >= {prefix_length}")
        finished.append(state.filter(col("fresh") & ~is_tied))
        level = state.filter(is_tied)
        n_tied, max_group_size = level.agg(count("*"), F.max("size")).first()
        if not n_tied:
            suffixes = reduce(DataFrame.union, finished).select(
                *POSITION_KEY, "length", "rank", "size"
            )
            return SuffixArray(suffixes, levels, n_suffixes)
        levels.append(level)

        next_ranks = state.filter(f"depth >= {prefix_length}").select(
            *TEXT_KEY,
            (col("position") - prefix_length).alias("position"),
            col("rank").alias("next"),
        )
        rank_pairs = level.join(next_ranks, POSITION_KEY, "left").fillna({"next": -1})
        skew_threshold = max(n_tied // n_partitions, _MIN_HOT_GROUP)
        refined = _split_small_groups(rank_pairs.filter(f"size <= {skew_threshold}"))
        if max_group_size > skew_threshold:
            skewed_pairs = scratch.store(rank_pairs.filter(f"size > {skew_threshold}"))
            refined = refined.unionByName(
                _split_skewed_groups(skewed_pairs, n_suffixes // n_partitions + 1)
            )
        # Retain a finished suffix only while it can still be the second half of another's prefix.
        retained = state.filter(~is_tied).filter(f"depth >= {2 * prefix_length}")
        retained = retained.withColumn("fresh", lit(False))
        state = scratch.store(retained.unionByName(refined.drop("next")))


def compute_lcp_array(suffix_array: SuffixArray, distinct: DataFrame) -> DataFrame:
    """Return ``rank`` and ``lcp``, the longest common prefix (LCP) length with the previous group.

    Groups with an LCP of zero are omitted. ``distinct`` has one suffix per group. Adjacent suffixes
    are compared by rank at each level, longest prefix first, and advance by that level's prefix
    length whenever the ranks match.
    """
    representatives = distinct.join(
        suffix_array.levels[0].select(*POSITION_KEY, col("rank").alias("symbol")),
        POSITION_KEY,
    )
    representatives = representatives.withColumn("place", struct(*POSITION_KEY))
    pairs = (
        representatives.selectExpr("rank", "symbol", "place as own")
        .join(
            representatives.selectExpr(
                "rank + size as rank", "symbol", "place as previous"
            ),
            ["rank", "symbol"],
        )
        .select("rank", "own", "previous", lit(0).alias("lcp"))
    )
    for k, level in reversed(list(enumerate(suffix_array.levels))):
        for side in ("own", "previous"):
            level_ranks = level.select(*POSITION_KEY, col("rank").alias(f"{side}_name"))
            join_condition = expr(
                f"doc_id = {side}.doc_id and text_hash = {side}.text_hash"
                f" and position = {side}.position + lcp"
            )
            pairs = pairs.join(level_ranks, join_condition, "left").drop(*POSITION_KEY)
        lcp_expr = f"lcp + if(own_name = previous_name, {1 << k}, 0) as lcp"
        pairs = pairs.selectExpr("rank", "own", "previous", lcp_expr)
    return pairs.select("rank", "lcp")


def find_longest_previous_factors(
    suffix_array: SuffixArray, scratch: Scratch, block_bits: int = 12
) -> DataFrame:
    """Return per ``POSITION_KEY`` the ``length`` of the longest substring that also starts earlier.

    This is the depth of the deepest LCP interval in which the suffix is not the earliest. Blocks of
    ``2 ** block_bits`` ranks resolve the intervals they contain. For each interval that crosses a
    block boundary, only the earliest suffix is passed on to successively larger blocks.

    ``occurrences`` is the count of the substring's first symbol across all sequences.
    """
    occurrences = col("size").alias("occurrences")
    if not suffix_array.levels:
        return suffix_array.suffixes.select(*POSITION_KEY, "length", occurrences)
    suffixes = scratch.store(suffix_array.suffixes)
    first_position = F.min(struct(*POSITION_KEY)).alias("first")
    earliest = suffixes.groupBy("rank", "size", "length").agg(first_position)
    distinct = scratch.store(earliest.select("rank", "size", "length", "first.*"))
    first_occurrences = distinct.filter("size > 1").select(
        "rank", struct(*POSITION_KEY).alias("first")
    )
    duplicates = salted_join(suffixes, first_occurrences, ["rank"]).filter(
        struct(*POSITION_KEY) != col("first")
    )

    matches = duplicates.select(*POSITION_KEY, "length")
    unresolved = distinct.join(
        compute_lcp_array(suffix_array, distinct), "rank", "left"
    ).selectExpr("rank", *POSITION_KEY, "coalesce(lcp, 0) as before", "length as after")
    schema = f"{unresolved.schema.toNullable().toDDL()}, length int, open boolean"
    for bits in range(
        block_bits, suffix_array.n_suffixes.bit_length() + block_bits, block_bits
    ):
        blocks = unresolved.withColumn("block", shiftright("rank", bits)).groupBy(
            "block"
        )
        block_results = scratch.store(
            blocks.applyInArrow(_resolve_block_intervals, schema)
        )
        matches = matches.union(
            block_results.filter("length > 0").select(*POSITION_KEY, "length")
        )
        unresolved = block_results.filter("open").drop("length", "open")
    return (
        matches.unionByName(
            suffix_array.levels[0].select(*POSITION_KEY, occurrences),
            allowMissingColumns=True,
        )
        .groupBy(*POSITION_KEY)
        .agg(*(F.max(name).alias(name) for name in ("length", "occurrences")))
        .filter("length is not null")
    )


def _rank_by_first_symbol(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each repeated symbol an id, which is the rank of the suffixes that start with it.

    ``depth`` counts the consecutive repeated symbols before a position, and ``length`` counts those
    from the position onward.
    """
    n_slices = 16 * shuffle_partitions(symbols.sparkSession)
    sizes = (
        symbols.groupBy("high", "low").agg(count("*").alias("size")).filter("size > 1")
    )
    initial_group = scratch.store(sizes).withColumn("rank", lit(0).cast("long"))
    symbol_ranks = _rank_subgroups(initial_group, pmod("high", n_slices), "high", "low")
    symbol_ranks = symbol_ranks.selectExpr("high", "low", "new_rank as rank", "size")
    ranked_symbols = salted_join(symbols, symbol_ranks, ["high", "low"])
    run_window = Window.partitionBy(*TEXT_KEY, "stretch")
    row_number = F.row_number().over(Window.partitionBy(*TEXT_KEY).orderBy("position"))
    return ranked_symbols.withColumn("stretch", col("position") - row_number).select(
        *POSITION_KEY,
        (col("position") - F.min("position").over(run_window)).alias("depth"),
        (F.max("position").over(run_window) - col("position") + 1).alias("length"),
        "rank",
        "size",
        lit(True).alias("fresh"),
    )


def _split_small_groups(rank_pairs: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("rank").orderBy("next")
    rank_offset = rank().over(group_window) - 1
    size = count("*").over(group_window) - rank_offset
    return rank_pairs.withColumns({"rank": col("rank") + rank_offset, "size": size})


def _split_skewed_groups(rank_pairs: DataFrame, slice_width: int) -> DataFrame:
    """Split groups that are too large for one task, using aggregated subgroup counts."""
    sizes = rank_pairs.groupBy("rank", "next").agg(count("*").alias("size"))
    ranks = _rank_subgroups(sizes, expr(f"next div {slice_width}"), "next")
    reranked = salted_join(rank_pairs.drop("size"), ranks, ["rank", "next"])
    return reranked.withColumn("rank", col("new_rank")).drop("new_rank")


def _rank_subgroups(sizes: DataFrame, slice_expr: Column, *order: str) -> DataFrame:
    """Add ``new_rank``: ``rank`` plus the sizes of preceding subgroups, prefix-summed by slice."""

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(window) - col("size")

    sliced = sizes.withColumn("slice", slice_expr)
    offsets = (
        sliced.groupBy("rank", "slice")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "offset", exclusive_prefix_sum(Window.partitionBy("rank").orderBy("slice"))
        )
        .drop("size")
    )
    offset_in_slice = exclusive_prefix_sum(
        Window.partitionBy("rank", "slice").orderBy(*order)
    )
    with_offsets = sliced.join(offsets, ["rank", "slice"])
    return with_offsets.select(
        *sizes.columns, (expr("rank + offset") + offset_in_slice).alias("new_rank")
    )


def _resolve_block_intervals(block: pa.Table) -> pa.Table:
    """Find each suffix's longest match with an earlier suffix in the same block.

    ``before`` and ``after`` are upper bounds on the LCP with the adjacent suffixes. A suffix stays
    ``open`` while it could have a longer match outside the block than with any earlier one inside.
    """
    block = block.sort_by("rank")
    before = block["before"].to_numpy()
    after = block["after"].to_numpy()
    gaps = np.minimum(np.append(before, after[-1]), np.append(before[0], after))
    position_ranks = np.argsort(
        np.lexsort([block[name].to_numpy() for name in reversed(POSITION_KEY)])
    )
    lengths = np.maximum(
        _lcp_with_nearest_earlier(position_ranks, gaps[:-1]),
        _lcp_with_nearest_earlier(position_ranks[::-1], gaps[:0:-1])[::-1],
    )
    left_boundary_lcp = np.minimum.accumulate(gaps[:-1])
    right_boundary_lcp = np.minimum.accumulate(gaps[:0:-1])[::-1]
    is_open = np.maximum(left_boundary_lcp, right_boundary_lcp) > lengths

    lcp_between_open = np.minimum.reduceat(
        gaps, np.append(0, np.flatnonzero(is_open) + 1)
    )
    before, after = before.copy(), after.copy()
    before[is_open], after[is_open] = lcp_between_open[:-1], lcp_between_open[1:]
    results = {"before": before, "after": after, "length": lengths, "open": is_open}
    return pa.table({name: block[name] for name in ("rank", *POSITION_KEY)} | results)


def _lcp_with_nearest_earlier(
    position_ranks: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return each entry's LCP with the nearest entry to its left that starts earlier, or -1."""
    stack, match_lengths = [], []
    for position_rank, lcp in zip(position_ranks.tolist(), gaps.tolist()):
        while stack and stack[-1][0] > position_rank:
            lcp = min(lcp, stack.pop()[1])
        match_lengths.append(lcp if stack else -1)
        stack.append((position_rank, lcp))
    return np.array(match_lengths, np.int32)
