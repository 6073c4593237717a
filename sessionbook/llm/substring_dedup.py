"""Substring deduplication: a count-min sketch prefilter, then exact grouping of candidate windows.

The sketch is keyed by a window's *anchor* (its minimizer), the minimum hash of the shorter word
n-grams inside it. Equal windows have equal anchors, so an anchor's count is at least the number of
documents that contain the window. Adjacent windows usually share an anchor, so one sketch update
covers about twenty windows.

The sketch grows with the corpus, so it is stored as a table and never collected or broadcast. It is
split into blocks, with all counters for a given anchor in the same block.

A very common window has a very common anchor. To handle this skew, such windows are first grouped
with a salt (``lane``), and only the smallest document id per salt reaches the final grouping.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
)

from sessionbook.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from sessionbook.llm.frames import (
    TEXT_KEY,
    Columns,
    select_keyed_texts,
    map_chunks,
    repeated,
    with_computed_columns,
    join_text_results,
)
from sessionbook.llm.words import Words, hash_ngrams, split_words
from sessionbook.operators.hot_keys import find_hot_keys
from sessionbook.operators.joins import salted_join
from sessionbook.runtime import shuffle_partitions
from sessionbook.sources.scratch import Scratch, materialize_for_session

# Rows per block. Each row has 64 counters, indexed by six bits of the anchor.
_SKETCH_DEPTH = 3
_ANCHORS_PER_BLOCK = 12
_MAX_SHARD_BLOCKS = 1 << 17


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every ``window``-word span that also occurs under a smaller document id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, whose ``start`` and
    ``end`` are word offsets. Words are not normalized, and windows are compared by 128-bit
    fingerprint, always against the original input. Whitespace in the remaining text is preserved.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    are excluded from matching. Null texts stay null and have a word count of zero.
    """
    texts = select_keyed_texts(docs).filter("doc_id is not null")
    # Hint shuffle joins: runs and masks compress so well that their on-disk size is not a reliable
    # basis for a broadcast.
    with Scratch(docs.sparkSession) as scratch:
        with Scratch(docs.sparkSession) as prefilter_scratch:
            anchors = prefilter_scratch.store(find_anchors(texts, window))
            candidates = scratch.store(
                estimate_repeated_windows(anchors, prefilter_scratch)
            ).hint("shuffle_hash")
        duplicates = materialize_for_session(
            _find_duplicate_windows(texts.join(candidates, TEXT_KEY), window)
        ).hint("shuffle_hash")
    # Rename the masks to the output column that will overwrite them.
    docs_with_masks = join_text_results(
        docs, duplicates.withColumnRenamed("masks", "removed_spans")
    )
    schema = """text string, n_words long, n_removed long,
                removed_spans array<struct<start int, end int>>"""
    return with_computed_columns(
        docs_with_masks,
        partial(_remove_duplicate_spans, window),
        schema,
        col("removed_spans"),
    )


def find_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return a row for each run of ``count`` windows from ``start`` that share an ``anchor``."""
    schema = "doc_id long, text_hash long, start int, count int, anchor long"
    return map_chunks(texts, partial(_compute_anchor_runs, window), schema)


def estimate_repeated_windows(anchors: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each text's ``runs`` of windows with an estimated count of at least two.

    A run is flagged ``hot`` if its anchor's block is a hot key, too frequent for a single task.
    Equal runs always get the same flag.
    """
    n_blocks = anchors.count() // _ANCHORS_PER_BLOCK + 1
    block_anchors = anchors.withColumn(
        "block", shiftrightunsigned("anchor", 6 * _SKETCH_DEPTH) % n_blocks
    )
    sketch = scratch.store(
        _build_merged_sketch(block_anchors.select("block", "anchor"), n_blocks)
    )
    bit_conditions = [
        f"getbit(row_{row}, int(anchor >> {6 * row} & 63)) = 1"
        for row in range(_SKETCH_DEPTH)
    ]
    hot_keys = find_hot_keys(block_anchors, ["block"])
    return (
        salted_join(block_anchors, sketch, ["block"], hot=hot_keys)
        .filter(" and ".join(bit_conditions))
        .withColumn("hot", hot_keys.condition if hot_keys else lit(False))
        .groupBy(*TEXT_KEY)
        .agg(collect_set(struct("start", "count", "hot")).alias("runs"))
    )


def _build_merged_sketch(block_anchors: DataFrame, n_blocks: int) -> DataFrame:
    """Return one bitmask per block and sketch row, marking the counters that reached two."""
    n_partitions = shuffle_partitions(block_anchors.sparkSession)
    blocks_per_shard = min(n_blocks // (4 * n_partitions) + 1, _MAX_SHARD_BLOCKS)
    counters_per_shard = blocks_per_shard * _SKETCH_DEPTH * 64

    def build_partition_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Build a sparse sketch that lists each counter index once per increment, at most twice."""
        batch_indices = [_compute_counter_indices(batch) for batch in batches]
        counters = np.sort(np.concatenate([np.empty(0, np.int64), *batch_indices]))
        counters = np.concatenate(
            [counters[:2], counters[2:][counters[2:] != counters[:-2]]]
        )
        shards, local_indices = np.divmod(counters, counters_per_shard)
        starts = find_run_starts(shards)
        offsets = np.append(starts, len(counters)).astype(np.int32)
        counter_lists = pa.ListArray.from_arrays(
            offsets, local_indices.astype(np.int32)
        )
        yield pa.record_batch({"shard": shards[starts], "counters": counter_lists})

    def merge_shard_sketches(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(counters_per_shard, np.uint8)
        for batch in batches:
            counters, counts = np.unique(
                batch["counters"].flatten(), return_counts=True
            )
            totals[counters] = np.minimum(totals[counters] + counts, 2)
        masks = (
            np.packbits(totals == 2, bitorder="little")
            .view("<i8")
            .reshape(-1, _SKETCH_DEPTH)
        )
        blocks = np.flatnonzero(masks.all(axis=1))
        row_masks = {f"row_{row}": masks[blocks, row] for row in range(_SKETCH_DEPTH)}
        yield pa.record_batch(
            {"block": key[0].as_py() * blocks_per_shard + blocks, **row_masks}
        )

    schema = ", ".join(
        ["block long", *(f"row_{row} long" for row in range(_SKETCH_DEPTH))]
    )
    partial_sketches = block_anchors.mapInArrow(
        build_partition_sketch, "shard long, counters array<int>"
    )
    return partial_sketches.groupBy("shard").applyInArrow(merge_shard_sketches, schema)


def _compute_counter_indices(batch: pa.RecordBatch) -> np.ndarray:
    rows = np.arange(_SKETCH_DEPTH)
    blocks, anchors = (batch[name].to_numpy()[:, None] for name in ("block", "anchor"))
    return ((blocks * _SKETCH_DEPTH + rows) * 64 + (anchors >> 6 * rows & 63)).ravel()


def _find_duplicate_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Return 64-bit ``masks`` per text, marking starts of windows also found under a smaller id."""
    schema = "doc_id long, text_hash long, first int, bits long, high long, low long, hot boolean"
    salt = pmod(F.hash("doc_id"), shuffle_partitions(candidates.sparkSession))
    windows = map_chunks(candidates, partial(_fingerprint_windows, window), schema)
    windows = windows.withColumn("lane", when(col("hot"), salt))
    remaining_windows = (
        _mark_duplicate_windows(windows, "lane")
        .filter("low is null or lane is not null")
        .groupBy(*TEXT_KEY, "first", "high", "low")
        .agg(bit_or("bits").alias("bits"))
    )
    masks = collect_list(struct("first", "bits")).alias("masks")
    return (
        _mark_duplicate_windows(remaining_windows)
        .filter("low is null")
        .groupBy(*TEXT_KEY)
        .agg(masks)
    )


def _mark_duplicate_windows(windows: DataFrame, *partition_cols: str) -> DataFrame:
    """Mark a window as a duplicate by nulling its fingerprint if its group has a smaller id."""
    # Known duplicates need no grouping. Partition them by document so they can be combined later.
    window_spec = Window.partitionBy(coalesce("high", "doc_id"), "low", *partition_cols)
    flagged = windows.withColumn(
        "earliest", col("doc_id") == F.min("doc_id").over(window_spec)
    )
    fingerprint_cols = {
        name: when(col("earliest"), col(name)) for name in ("high", "low")
    }
    return flagged.withColumns(fingerprint_cols).drop("earliest")


def _compute_anchor_runs(window: int, batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    hashes = words.hashes()
    ngram_size = (window + 2) // 3
    min_hashes = hash_ngrams(
        hashes, np.arange(max(len(hashes) - ngram_size + 1, 0)), ngram_size
    )
    covered = 1
    while covered < window - ngram_size + 1:
        step = min(covered, window - ngram_size + 1 - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    n_windows = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_windows)
    rows = offsets_to_row_indices(counts_to_offsets(n_windows))
    run_starts = find_run_starts(min_hashes[starts], rows)
    return {
        **repeated(batch, TEXT_KEY, rows[run_starts]),
        "start": starts[run_starts] - words.bounds[rows[run_starts]],
        "count": np.diff(run_starts, append=len(starts)),
        # Rehash, because a minimum hash has few high bits set.
        "anchor": hash_ngrams(
            min_hashes[starts[run_starts]], np.arange(len(run_starts)), 1
        ).view(np.int64),
    }


def _fingerprint_windows(window: int, batch: pa.RecordBatch) -> Columns:
    """Fingerprint candidate windows, using null for those found under a smaller id in the batch.

    This map-side deduplication means only one document per batch reaches a window's group, however
    many contain the window. Windows with the same fingerprint and text are combined into a bitmask
    covering the 64 start positions from ``first``.
    """
    words = split_words(batch["text"])
    runs = batch["runs"].flatten()
    counts = runs.field("count").to_numpy()
    rows = np.repeat(
        offsets_to_row_indices(
            counts_to_offsets(batch["runs"].value_lengths().to_numpy())
        ),
        counts,
    )
    starts = concat_ranges(runs.field("start").to_numpy(), counts)
    is_hot = np.repeat(runs.field("hot").to_numpy(zero_copy_only=False), counts)
    high, low = (
        hash_ngrams(words.hashes(seed), words.bounds[rows] + starts, window).view(
            np.int64
        )
        for seed in (0, 1)
    )
    order = np.argsort(high, kind="stable")
    group_starts = find_run_starts(high[order], low[order])
    doc_ids = batch["doc_id"].to_numpy()[rows[order]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(doc_ids)),
    )
    unresolved_indices = order[doc_ids == min_doc_ids]
    duplicate_indices = np.sort(order[doc_ids > min_doc_ids])
    high[duplicate_indices] = low[duplicate_indices] = 0

    order = np.concatenate([unresolved_indices, duplicate_indices])
    rows, starts, high, low, is_hot = (
        column[order] for column in (rows, starts, high, low, is_hot)
    )
    mask_starts = find_run_starts(high, low, rows, starts >> 6)
    is_duplicate = mask_starts >= len(unresolved_indices)
    return {
        **repeated(batch, TEXT_KEY, rows[mask_starts]),
        "first": starts[mask_starts] & -64,
        "bits": np.bitwise_or.reduceat(1 << (starts & 63), mask_starts),
        "high": pa.array(high[mask_starts], mask=is_duplicate),
        "low": pa.array(low[mask_starts], mask=is_duplicate),
        "hot": is_hot[mask_starts],
    }


def _remove_duplicate_spans(
    window: int, texts: pa.Array, masks: pa.ListArray
) -> Columns:
    words = split_words(texts)
    flat_masks = masks.flatten()
    rows = offsets_to_row_indices(
        counts_to_offsets(masks.value_lengths().fill_null(0).to_numpy())
    )
    bits = np.unpackbits(
        flat_masks.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    mask_indices, bit_indices = np.nonzero(bits.reshape(-1, 64))
    # Leave a gap between texts so that spans never merge across a text boundary.
    text_offsets = words.bounds + np.arange(len(words.bounds))
    starts = np.sort(
        text_offsets[rows[mask_indices]]
        + flat_masks.field("first").to_numpy()[mask_indices]
        + bit_indices
    )
    ends = starts[np.diff(starts, append=np.iinfo(np.int64).max) > window] + window
    starts = starts[np.diff(starts, prepend=-window - 1) > window]

    span_offsets = np.searchsorted(starts, text_offsets)
    rows = offsets_to_row_indices(span_offsets)
    starts = starts - text_offsets[rows]
    ends = ends - text_offsets[rows]
    deduped_texts = texts.cast(pa.binary()).to_pylist()
    for row in np.flatnonzero(np.diff(span_offsets)):
        spans = slice(span_offsets[row], span_offsets[row + 1])
        deduped_texts[row] = _remove_word_spans(words, row, starts[spans], ends[spans])
    spans = pa.StructArray.from_arrays(
        np.array([starts, ends], np.int32), ["start", "end"]
    )
    return {
        "text": deduped_texts,
        "n_words": words.counts,
        "n_removed": np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        "removed_spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }


def _remove_word_spans(
    words: Words, row: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Return the text at ``row`` without the given word spans and their trailing whitespace."""
    text_end = words.offsets[row + 1]
    byte_offsets = np.append(
        words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
    )
    retained_ranges = zip(
        [words.offsets[row] + 1, *byte_offsets[ends]], [*byte_offsets[starts], text_end]
    )
    return b"".join(words.data[start:end].tobytes() for start, end in retained_ranges)
