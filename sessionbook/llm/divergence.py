"""Chi-squared divergence of term distributions, between sources and against their language."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    nullifzero,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from sessionbook.llm.term_counts import (
    GROUP_KEY,
    SLOT_KEY,
    ShardSizes,
    TermCounts,
    count_terms,
    explode_shard_terms,
)
from sessionbook.operators.joins import salted_join, small_lookup_join
from sessionbook.runtime import shuffle_partitions
from sessionbook.sources.scratch import Scratch, materialize_for_session

# Frequencies are fixed-point integers (billionths), so results are exact under any partitioning.
_FIXED_POINT_SCALE = 1_000_000_000
_SOURCES_PER_BLOCK = 32


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    smoothing: int = 1,
    sizes: ShardSizes = ShardSizes(),
    block_sources: int = _SOURCES_PER_BLOCK,
) -> DataFrame:
    """Return ranked divergences: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the V terms found in at least ``min_documents`` of its rows. Within a
    source or a whole language, a term with c of N occurrences has the smoothed relative frequency
    1 + floor(10^9 * (c + smoothing) / (N + smoothing * V)). Its contribution to the chi-squared
    divergence is floor((p - q)^2 / q), for frequency p and reference frequency q.

    * Part ``pair`` has one item per other source in the language, with the divergence summed over
      the vocabulary. Sources with unusually low divergence may be mirrors of each other.
    * Part ``term`` has the ``top_terms`` most overrepresented in a source relative to its language,
      which reveals its boilerplate, spam and jargon.

    Ranks start at 1 in descending order of value, with ties broken by item in UTF-8 order. A null
    text, language or source is treated as empty. Duplicate rows are all counted, and ids and other
    columns are ignored. A source without terms still gets ``pair`` rows, whose value is 0 if the
    language's vocabulary is empty.
    """
    columns = (*GROUP_KEY, "text")
    utf8_exprs = (
        f"make_valid_utf8(coalesce(string({name}), '')) as {name}" for name in columns
    )
    texts = docs.selectExpr(*utf8_exprs)
    with Scratch(docs.sparkSession) as scratch:
        term_counts = count_terms(texts, min_documents, scratch, sizes)
        groups = scratch.store(
            _compute_group_totals(texts, term_counts, smoothing, scratch)
        )
        freqs = small_lookup_join(term_counts.counts, groups, GROUP_KEY)
        freqs = freqs.withColumn(
            "share", _fixed_point_ratio(col("count") + smoothing, "total")
        )
        unseen_freqs = groups.withColumn(
            "unseen", _fixed_point_ratio(lit(smoothing), "total")
        )

        pairs = _rank_items(
            _compute_pairwise_divergences(
                freqs, unseen_freqs, term_counts.shards, block_sources
            ),
            "pair",
        )
        overrepresented = _rank_items(
            _find_overrepresented_terms(freqs, term_counts, smoothing), "term"
        )
        return materialize_for_session(
            pairs.union(overrepresented.filter(col("rank") <= top_terms))
        )


def _fixed_point_ratio(count: Column, total_col: str) -> Column:
    """Return 1 + the fixed-point ratio, using decimals as a scaled count can overflow 64 bits."""
    return 1 + call_function(
        "div", count.cast("decimal(20)") * _FIXED_POINT_SCALE, nullifzero(total_col)
    )


def _compute_group_totals(
    texts: DataFrame, term_counts: TermCounts, smoothing: int, scratch: Scratch
) -> DataFrame:
    """Return each group's smoothed ``total``, plus its language's ``lang_total`` and ``n_sources``."""
    zero_counts = texts.select(*GROUP_KEY, lit(0).alias("count"))
    all_counts = zero_counts.union(term_counts.counts.select(*GROUP_KEY, "count"))
    groups = scratch.store(
        all_counts.groupBy(*GROUP_KEY).agg(F.sum("count").alias("count"))
    )
    pseudocounts = term_counts.shards.groupBy("lang").agg(
        (smoothing * F.sum(size("terms"))).alias("added")
    )
    lang_totals = (
        groups.groupBy("lang")
        .agg(F.sum("count").alias("lang_count"), F.count("*").alias("n_sources"))
        .join(pseudocounts, "lang", "left")
    )
    return salted_join(groups, lang_totals, ["lang"]).selectExpr(
        *GROUP_KEY,
        "count + added as total",
        "lang_count + added as lang_total",
        "n_sources",
    )


def _find_overrepresented_terms(
    freqs: DataFrame, term_counts: TermCounts, smoothing: int
) -> DataFrame:
    lang_counts = term_counts.counts.groupBy(*SLOT_KEY).agg(
        F.sum("count").alias("lang_count")
    )
    return (
        freqs.join(
            lang_counts.join(explode_shard_terms(term_counts.shards), [*SLOT_KEY]),
            [*SLOT_KEY],
        )
        .withColumn(
            "usual", _fixed_point_ratio(col("lang_count") + smoothing, "lang_total")
        )
        .filter("share > usual")
        .selectExpr(
            *GROUP_KEY,
            "term as item",
            "(share - usual) * (share - usual) div usual as value",
        )
    )


def _compute_pairwise_divergences(
    freqs: DataFrame, groups: DataFrame, shards: DataFrame, block_sources: int
) -> DataFrame:
    """Sum divergences over tiles, each comparing two blocks of sources on one shard of terms."""
    sparse_freqs = freqs.groupBy(*GROUP_KEY, "shard").agg(
        expr("collect_list(struct(slot, share)) as seen")
    )
    shard_widths = shards.select("lang", "shard", size("terms").alias("width"))
    n_blocks = ceil(col("n_sources") / block_sources)
    tile_key = ["lang", "shard", "low", "high"]
    return (
        salted_join(groups, shard_widths, ["lang"], "left")
        .join(sparse_freqs.hint("merge"), [*GROUP_KEY, "shard"], "left")
        .withColumn("block", pmod(xxhash64("source"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*tile_key, "source", "block", "width", "unseen", "seen")
        .repartition(shuffle_partitions(freqs.sparkSession), *tile_key)
        .groupBy(tile_key)
        .applyInArrow(
            _compute_tile_divergences,
            "lang string, source string, item string, value long",
        )
        .groupBy(*GROUP_KEY, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_divergences(tile: pa.Table) -> pa.Table:
    unseen_freqs = tile["unseen"].fill_null(1).to_numpy()
    freqs = np.repeat(unseen_freqs[:, None], tile["width"][0].as_py() or 0, axis=1)
    for row, sparse_freqs in zip(freqs, tile["seen"]):
        if sparse_freqs.is_valid:
            slots, values = sparse_freqs.values.flatten()
            row[slots.to_numpy()] = values.to_numpy()
    blocks = tile["block"].to_numpy()
    is_diagonal_tile = tile["low"][0] == tile["high"][0]
    pair_mask = (
        ~np.eye(len(tile), dtype=bool)
        if is_diagonal_tile
        else blocks[:, None] != blocks
    )
    source_rows, item_rows = np.nonzero(pair_mask)
    values = [
        (np.square(freqs[p] - freqs[q]) // freqs[q]).sum()
        for p, q in zip(source_rows, item_rows)
    ]
    pairs = (
        tile.select(GROUP_KEY)
        .take(source_rows)
        .append_column("item", tile["source"].take(item_rows))
    )
    return pairs.append_column("value", pa.array(values, pa.int64()))


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank_window = Window.partitionBy(*GROUP_KEY).orderBy(desc("value"), "item")
    rank = row_number().over(rank_window).alias("rank")
    return items.select(*GROUP_KEY, lit(part).alias("part"), "item", "value", rank)
