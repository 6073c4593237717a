"""Benchmark decontamination: latent and exact retrieval, then subsequence and answer checks."""

import logging
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from sessionbook.llm.alignment import SubsequenceMatcher
from sessionbook.llm.arrays import (
    counts_to_offsets,
    distinct_pairs,
    splitmix64,
    concat_ranges,
)
from sessionbook.llm.cells import ProbeConfig
from sessionbook.llm.frames import (
    TEXT_KEY,
    Columns,
    select_keyed_texts,
    map_chunks,
    repeated,
    valid_utf8_text,
    join_text_results,
)
from sessionbook.llm.latent import (
    PASSAGE_WORDS,
    LatentIndex,
    LatentSpace,
    fit_latent_space,
    hash_terms,
    lookup_term_ids,
)
from sessionbook.llm.words import Vocabulary, hash_ngrams, split_terms
from sessionbook.sources.scratch import Scratch, materialize_for_session

logger = logging.getLogger(__name__)

_LEAKS_SCHEMA = """doc_id long, text_hash long,
            item_id long, overlap double, cosine double, answer_found boolean"""
_TRAILING_WORDS = 4


class ContaminationCriteria(NamedTuple):
    """Leak thresholds. Overlap is the fraction of an item's words that a text contains in order."""

    min_overlap: float = 0.7
    # Lower threshold for paraphrases that also contain the answer.
    min_overlap_with_answer: float = 0.5
    # A verbatim excerpt of this many consecutive words is a leak regardless of overlap.
    min_excerpt_words: int = 13
    # Retrieval thresholds for a text window and an item passage; see ``LatentIndex.search``.
    min_cosine: float = 0.3
    min_share: float = 0.4
    # Shorter items would match by chance, so they must appear verbatim and with their answer.
    min_item_words: int = 8


class _CandidateRegion(NamedTuple):
    """The word span ``start:end`` of a row's text that may contain a benchmark item."""

    row: int
    item: int
    start: int
    end: int
    cosine: float


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    rank: int = 128,
    max_shard_bytes: int = 8_000_000,
    probing: ProbeConfig = ProbeConfig(),
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the benchmark items in the text, sorted by ``item_id``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; a missing answer defaults to
    the item's last four words. Case and punctuation are ignored. Each leak has its retrieval
    ``cosine``, the ``overlap`` within a window 1.5 times the item's length, and ``answer_found``.
    Verbatim excerpts are also looked up in an n-gram index, so none is missed; ``cosine`` is 0 if
    only that lookup found the leak.

    Two passes over the documents fit one latent space for the whole benchmark. A third queries an
    index of benchmark passages with each document window, retrieving all within ``min_cosine``;
    ``ProbeConfig(exact=False)`` probes only the nearest cells instead, and can miss matches. The
    index is broadcast, so it is sharded to at most ``max_shard_bytes`` of items, unless one item is
    larger. Each additional shard repeats only the third pass, and the result is independent of the
    shard count. Null or empty texts are never flagged. Results depend on a row's text, not its id.

    An item shorter than ``min_item_words`` is a leak if a text contains all of it verbatim, with
    its answer within 32 words on either side. Items with no words cannot be checked, nor can items
    with no answer and at most four words. Their count is logged as a warning.
    """
    spark = docs.sparkSession
    texts_df = select_keyed_texts(docs)
    n_unchecked = 0
    with Scratch(spark) as scratch:
        leak_dfs = [spark.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
        benchmark = scratch.store(_items(benchmark))
        space = fit_latent_space(docs, benchmark, rank, probing)
        for shard in _iter_shards(benchmark, max_shard_bytes):
            items = BenchmarkItems(shard, criteria)
            n_unchecked += items.n_unchecked
            if items.ids:
                leak_dfs.append(_find_shard_leaks(texts_df, items, space, scratch))
        if n_unchecked:
            logger.warning(
                "%d benchmark items have too few words to be checked", n_unchecked
            )
        leak_struct = struct("item_id", "overlap", "cosine", "answer_found")
        results_df = materialize_for_session(
            reduce(DataFrame.union, leak_dfs)
            .groupBy(*TEXT_KEY, "item_id")
            .agg(F.max(leak_struct).alias("leak"))
            .groupBy(*TEXT_KEY)
            .agg(sort_array(collect_list("leak")).alias("leaks"))
        )
    return join_text_results(docs, results_df).withColumns(
        {"contaminated": col("leaks").isNotNull(), "leaks": coalesce("leaks", array())}
    )


def _find_shard_leaks(
    texts_df: DataFrame, items: "BenchmarkItems", space: LatentSpace, scratch: Scratch
) -> DataFrame:
    """Search all texts for one shard's items, broadcasting the shard only during the search."""
    shard_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (items, items.index(space))
    )

    def find_batch_leaks(batch: pa.RecordBatch) -> Columns:
        shard_items, index = shard_broadcast.value
        return shard_items.leaks(index, batch)

    try:
        return scratch.store(map_chunks(texts_df, find_batch_leaks, _LEAKS_SCHEMA))
    finally:
        shard_broadcast.destroy()


class _NgramIndex:
    """Inverted index from hashed word n-grams of one length to the items that contain them."""

    def __init__(
        self, word_ids: np.ndarray, offsets: np.ndarray, items: np.ndarray, length: int
    ):
        self._length = length
        counts = (np.diff(offsets)[items] - length + 1).clip(min=0)
        hashes = self._hashes(word_ids, concat_ranges(offsets[items], counts))
        self._runs = Vocabulary(hashes)
        ngram_ids, self._items = distinct_pairs(
            self._runs.ids(hashes), np.repeat(items, counts)
        )
        self._item_bounds = np.searchsorted(ngram_ids, np.arange(len(self._runs) + 1))

    def search(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the row, the item and the position within the row for each matching n-gram."""
        oov_cumsum = counts_to_offsets(word_ids < 0)
        starts = np.flatnonzero(
            oov_cumsum[self._length :] == oov_cumsum[: -self._length]
        )
        ngram_ids = self._runs.ids(self._hashes(word_ids, starts))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        hits = np.flatnonzero(
            (ngram_ids >= 0) & (starts + self._length <= offsets[rows + 1])
        )
        for row, ngram_id, pos in zip(
            rows[hits], ngram_ids[hits], starts[hits] - offsets[rows[hits]]
        ):
            for item in self._items[
                self._item_bounds[ngram_id] : self._item_bounds[ngram_id + 1]
            ]:
                yield row, item, pos

    def _hashes(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return hash_ngrams(
            splitmix64((word_ids + 1).astype(np.uint64)), starts, self._length
        )


class BenchmarkItems:
    """One shard of benchmark items encoded as word ids, with the checks that verify a leak."""

    def __init__(self, items: pa.Table, criteria: ContaminationCriteria):
        n_words, n_answer_words = (
            split_terms(items[name].combine_chunks()).counts
            for name in ("text", "answer")
        )
        is_long = n_words >= criteria.min_item_words
        has_question = n_words > np.where(n_answer_words, 0, _TRAILING_WORDS)
        long_items = np.flatnonzero(is_long)
        short_items = np.flatnonzero(~is_long & has_question)
        self.n_unchecked = len(items) - len(long_items) - len(short_items)
        # Put the long items first; only they are split into passages.
        items = items.take(np.append(long_items, short_items))
        texts, answers = (items[name].combine_chunks() for name in ("text", "answer"))
        self.ids = items["item_id"].to_pylist()
        self.vocabulary = Vocabulary(
            split_terms(pa.concat_arrays([texts, answers])).hashes()
        )
        self._words, self._bounds = lookup_term_ids(texts, self.vocabulary)
        self._answers, self._answer_bounds = lookup_term_ids(answers, self.vocabulary)
        self._criteria = criteria
        self._long_texts = texts[: len(long_items)]
        all_items = np.arange(len(self.ids))
        lengths = np.diff(self._bounds)
        self._exact = [
            _NgramIndex(
                self._words, self._bounds, all_items, criteria.min_excerpt_words
            )
        ]
        self._exact += [
            _NgramIndex(self._words, self._bounds, all_items[lengths == length], length)
            for length in np.unique(n_words[short_items]).tolist()
        ]

    def index(self, space: LatentSpace) -> LatentIndex:
        """Build an index of the long items' passages in the given latent space."""
        return LatentIndex(space, *hash_terms(self._long_texts))

    def leaks(self, index: LatentIndex, batch: pa.RecordBatch) -> Columns:
        """Return a row for each region of the batch's texts that leaks an item."""
        hashes, offsets = hash_terms(batch["text"])
        word_ids = self.vocabulary.ids(hashes)
        regions = chain(
            self._regions(index, hashes, offsets),
            self._exact_regions(word_ids, offsets),
        )
        matches = []
        for row, item, start, end, cosine in _merge_regions(regions):
            if result := self.check(
                item, word_ids[offsets[row] : offsets[row + 1]], start, end
            ):
                matches.append((row, self.ids[item], round(cosine, 3), *result))
        rows, *columns = zip(*matches) if matches else [()] * 5
        names = ("item_id", "cosine", "overlap", "answer_found")
        return repeated(batch, TEXT_KEY, np.array(rows, np.int64)) | dict(
            zip(names, columns)
        )

    def check(
        self, item: int, text: np.ndarray, start: int, end: int
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, answer_found)`` if ``text[start:end]`` leaks the item, else None."""
        words = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
        answer = self._answers[
            self._answer_bounds[item] : self._answer_bounds[item + 1]
        ].tolist()
        if len(words) < self._criteria.min_item_words:
            return (
                (1.0, True)
                if _is_quoted_with_answer(words, answer, text, start, end)
                else None
            )
        matcher = SubsequenceMatcher(words)
        region = text[start:end].tolist()
        lcs_length = matcher.common_length(region)
        criteria = self._criteria
        n = criteria.min_excerpt_words
        has_excerpt = lcs_length >= n and not _runs(words, n).isdisjoint(
            _runs(region, n)
        )
        if not has_excerpt and lcs_length < criteria.min_overlap_with_answer * len(
            words
        ):
            return None
        width = 3 * len(words) // 2
        stride = len(words) // 64 + 1
        starts = range(0, max(len(region) - width, 0) + stride, stride)
        overlap = max(
            matcher.common_length(region[pos : pos + width]) for pos in starts
        ) / len(words)

        answer = answer or words[-_TRAILING_WORDS:]
        context = text[start : end + PASSAGE_WORDS + len(answer)].tolist()
        answer_found = tuple(answer) in _runs(context, len(answer))
        threshold = (
            criteria.min_overlap_with_answer if answer_found else criteria.min_overlap
        )
        return (overlap, answer_found) if has_excerpt or overlap >= threshold else None

    def _regions(
        self, index: LatentIndex, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_CandidateRegion]:
        """Expand each retrieved window to a candidate region that could contain the whole item."""
        passages = index.space.terms.passages(hashes, offsets)
        queries = index.queries
        retrieved = index.search(
            passages, self._criteria.min_cosine, self._criteria.min_share
        )
        for window, query, cosine in retrieved:
            row = passages.texts[window]
            item = queries.texts[query]
            pos = passages.word_bounds[window] - offsets[row]
            left_pad = 3 * (queries.word_bounds[query + 1] - self._bounds[item]) // 2
            right_pad = 3 * (self._bounds[item + 1] - queries.word_bounds[query]) // 2
            yield _CandidateRegion(
                row,
                item,
                max(pos - left_pad, 0),
                pos + 2 * PASSAGE_WORDS + right_pad,
                cosine,
            )

    def _exact_regions(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_CandidateRegion]:
        """Expand each n-gram match to a region, since latent retrieval can miss short excerpts."""
        lengths = np.diff(self._bounds)
        for ngram_index in self._exact:
            for row, item, pos in ngram_index.search(word_ids, offsets):
                yield _CandidateRegion(
                    row, item, max(pos - lengths[item], 0), pos + lengths[item], 0.0
                )


def _is_quoted_with_answer(
    words: list[int], answer: list[int], text: np.ndarray, start: int, end: int
) -> bool:
    """Return whether ``text[start:end]`` has the words verbatim and the answer, if any, nearby."""
    region = text[start:end].tolist()
    context_size = PASSAGE_WORDS + len(answer)
    positions = (
        start + pos
        for pos in range(len(region))
        if region[pos : pos + len(words)] == words
    )
    return any(
        not answer or tuple(answer) in _runs(context.tolist(), len(answer))
        for pos in positions
        for context in (
            text[:pos][-context_size:],
            text[pos + len(words) :][:context_size],
        )
    )


def _runs(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[shift:] for shift in range(length))))


def _merge_regions(regions: Iterator[_CandidateRegion]) -> list[_CandidateRegion]:
    merged = []
    for region in sorted(regions):
        if merged and merged[-1][:2] == region[:2] and region.start <= merged[-1].end:
            last = merged.pop()
            end = max(last.end, region.end)
            cosine = max(last.cosine, region.cosine)
            region = last._replace(end=end, cosine=cosine)
        merged.append(region)
    return merged


def _items(benchmark: DataFrame) -> DataFrame:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    answer = make_valid_utf8(answer.cast("string")).alias("answer")
    return benchmark.select(
        col("item_id").cast("long"), valid_utf8_text(), answer
    ).distinct()


def _iter_shards(
    items_df: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Bisect the items by hash until each shard fits ``max_bytes`` or has one item; collect it."""
    total_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "text", "answer")))
    n_items, n_bytes = items_df.agg(count("*"), total_bytes).first()
    if n_items > 1 and n_bytes > max_bytes:
        in_first_half = xxhash64(lit(depth), to_json(struct("*"))) > 0
        yield from _iter_shards(items_df.filter(in_first_half), max_bytes, depth + 1)
        yield from _iter_shards(items_df.filter(~in_first_half), max_bytes, depth + 1)
    elif n_items:
        yield items_df.toArrow().sort_by(
            [(name, "ascending") for name in items_df.columns]
        )
