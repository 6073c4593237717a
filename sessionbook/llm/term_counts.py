"""Compute exact counts of recurring terms per language and source, in two passes.

The first pass computes each term's document frequency and indexes the retained terms with minimal
perfect hashes, in shards of bounded size. The second pass looks up every occurrence in the
broadcast shards, verifies it against the stored key, and increments its slot in a dense per-source
array. Slot ids are shuffled instead of term strings.

The broadcast size is capped. If the vocabulary exceeds the cap, its rarest terms go into separate
shards, and the few occurrences that miss the broadcast shards are resolved with a join.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    floor,
    lit,
    log2,
    octet_length,
    posexplode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sessionbook.llm.arrays import (
    counts_to_offsets,
    distinct_pairs,
    offsets_to_row_indices,
    find_run_starts,
)
from sessionbook.llm.frames import Batches, map_batches
from sessionbook.llm.perfect_hash import PerfectHash, string_hashes
from sessionbook.llm.words import Words, iter_chunk_slices, lower_ascii, to_utf8_buffer
from sessionbook.operators.joins import small_lookup_join
from sessionbook.sources.scratch import Scratch

# A term is a sequence of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
GROUP_KEY = ("lang", "source")
SLOT_KEY = ("lang", "shard", "slot")

# Per-term storage overhead in a shard: an offset and a pilot.
_BYTES_PER_TERM = 12
# The first pass pre-aggregates terms over this many bytes of text before returning them to Spark.
_FIRST_PASS_BYTES = 1 << 22

_FREQUENCIES_SCHEMA = pa.schema(
    {"lang": pa.string(), "term": pa.string(), "documents": pa.int64()}
)
_COUNTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*GROUP_KEY, "term"), pa.string()),
        **dict.fromkeys(("shard", "slot"), pa.int32()),
        "count": pa.int64(),
    }
)
_SHARDS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        **dict.fromkeys(("shard", "n_shards", "seed"), pa.int32()),
        "pilots": pa.binary(),
        "terms": pa.list_(pa.string()),
    }
)


class ShardSizes(NamedTuple):
    """Target shard size and maximum broadcast size, in bytes."""

    shard_bytes: int = 1 << 20
    max_broadcast_bytes: int = 1 << 25


class TermCounts(NamedTuple):
    """The materialized vocabulary shards and term counts."""

    # ``lang``, ``shard`` and the shard's ``terms`` in slot order.
    shards: DataFrame
    # The ``count`` for each ``SLOT_KEY`` that occurs in each ``source``.
    counts: DataFrame


def count_terms(
    texts: DataFrame,
    min_documents: int,
    scratch: Scratch,
    sizes: ShardSizes = ShardSizes(),
) -> TermCounts:
    """Count the terms that occur in at least ``min_documents`` rows of a language.

    The ``GROUP_KEY`` columns and ``text`` must not be null.
    """
    frequent_terms = scratch.store(_find_frequent_terms(texts, min_documents))
    broadcast_filter = _build_top_terms_filter(
        frequent_terms, sizes.max_broadcast_bytes
    )
    shards = scratch.store(
        _build_shards(frequent_terms, broadcast_filter, sizes.shard_bytes, scratch)
    )
    complete = shards.where("shard < 0").isEmpty()

    vocabularies = texts.sparkSession.sparkContext.broadcast(
        _collected(shards.where("shard >= 0"))
    )
    count_partition = partial(_count_group_terms, vocabularies, complete)
    partial_counts = map_batches(
        texts.sortWithinPartitions(*GROUP_KEY),
        count_partition,
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    total = F.sum("count").alias("count")
    counts = scratch.store(
        partial_counts.groupBy(*SLOT_KEY, "source", "term").agg(total)
    )
    vocabularies.destroy()

    if not complete:
        unmatched_counts = counts.where("term is not null").drop("shard", "slot")
        rare_counts = unmatched_counts.join(
            explode_shard_terms(shards.where("shard < 0")), ["lang", "term"]
        )
        counts = counts.where("term is null").unionByName(scratch.store(rare_counts))
    return TermCounts(shards.select("lang", "shard", "terms"), counts.drop("term"))


def explode_shard_terms(shards: DataFrame) -> DataFrame:
    """Return one row per ``SLOT_KEY`` with its ``term``."""
    # Hint a sort-merge join: a few shard rows explode into many terms, so Spark underestimates
    # the size.
    return shards.select(
        "lang", "shard", posexplode("terms").alias("slot", "term")
    ).hint("merge")


@dataclass(frozen=True)
class _Vocabulary:
    """The broadcast shards of one language, with their slots concatenated into a single range."""

    shards: Sequence[PerfectHash | None]

    @cached_property
    def bounds(self) -> np.ndarray:
        return counts_to_offsets(
            [len(shard.keys) if shard else 0 for shard in self.shards]
        )

    def slots(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        slots = np.full(len(terms), -1)
        shard_ids = _extract_shard_bits(hashes) % len(self.shards)
        for shard_id, shard in enumerate(self.shards):
            if shard:
                term_indices = np.flatnonzero(shard_ids == shard_id)
                local_slots = shard.slots(
                    terms.take(term_indices), hashes[term_indices]
                )
                slots[term_indices] = np.where(
                    local_slots < 0, -1, local_slots + self.bounds[shard_id]
                )
        return slots


def _find_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    by_language = texts.select("lang", "text").sortWithinPartitions("lang")
    return (
        map_batches(
            by_language,
            _count_document_frequencies,
            from_arrow_schema(_FREQUENCIES_SCHEMA),
        )
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"))
        .where(col("documents") >= min_documents)
        .withColumn("bytes", octet_length("term") + _BYTES_PER_TERM)
    )


def _build_top_terms_filter(frequent_terms: DataFrame, max_bytes: int) -> Column:
    """Return a predicate that selects the most frequent terms that fit within ``max_bytes``."""
    frequency_bucket = floor(log2("documents"))
    for bucket, bucket_bytes in sorted(
        frequent_terms.groupBy(frequency_bucket).sum("bytes").collect(), reverse=True
    ):
        if (max_bytes := max_bytes - bucket_bytes) < 0:
            return frequency_bucket > bucket
    return lit(True)


def _build_shards(
    frequent_terms: DataFrame,
    broadcast_filter: Column,
    shard_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Build the shards, numbering broadcast shards up from 0 and the others down from -1."""

    def compute_shard_bits(terms: pa.Array) -> pa.Array:
        return pa.array(_extract_shard_bits(string_hashes(terms)))

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        perfect_hash = PerfectHash.build(rows["term"].combine_chunks())
        values = (
            *(part.as_py() for part in key),
            perfect_hash.seed,
            perfect_hash.pilots.tobytes(),
            perfect_hash.keys,
        )
        return pa.table([[value] for value in values], schema=_SHARDS_SCHEMA)

    tiered_terms = frequent_terms.withColumn("frequent", broadcast_filter)
    tier_key = ["lang", "frequent"]
    n_shards = ceil(F.sum("bytes") / shard_bytes).cast("int").alias("n_shards")
    return (
        small_lookup_join(
            tiered_terms,
            scratch.store(tiered_terms.groupBy(tier_key).agg(n_shards)),
            tier_key,
        )
        .withColumn(
            "number", arrow_udf(compute_shard_bits, "int")("term") % col("n_shards")
        )
        .selectExpr(
            "lang", "if(frequent, number, ~number) as shard", "n_shards", "term"
        )
        .groupBy("lang", "shard", "n_shards")
        .applyInArrow(build_shard, from_arrow_schema(_SHARDS_SCHEMA))
    )


def _collected(shards: DataFrame) -> dict[str, _Vocabulary]:
    table = shards.toArrow()
    by_language = defaultdict(list)
    for row, terms in zip(table.drop_columns("terms").to_pylist(), table["terms"]):
        lang_shards = by_language[row["lang"]]
        lang_shards += [None] * (row["n_shards"] - len(lang_shards))
        pilots = np.frombuffer(row["pilots"], np.int32)
        keys = terms.values.cast(pa.large_string())
        # Copy the keys, because pickling a slice would serialize its entire parent buffer.
        lang_shards[row["shard"]] = PerfectHash(
            row["seed"], pilots, pa.concat_arrays([keys])
        )
    return {lang: _Vocabulary(lang_shards) for lang, lang_shards in by_language.items()}


def _count_document_frequencies(batches: Batches) -> Batches:
    for (lang,), texts in _runs(batches, ["lang"]):
        for rows in iter_chunk_slices(texts, _FIRST_PASS_BYTES):
            words = _tokenize(texts[rows])
            encoded = words.strings().dictionary_encode()
            _, term_ids = distinct_pairs(
                offsets_to_row_indices(words.bounds), encoded.indices.to_numpy()
            )
            doc_frequencies = np.bincount(term_ids)
            yield _rows(
                _FREQUENCIES_SCHEMA,
                {"lang": lang},
                term=encoded.dictionary,
                documents=doc_frequencies,
            )


def _count_group_terms(
    vocabularies: Broadcast[Mapping[str, _Vocabulary]], complete: bool, batches: Batches
) -> Batches:
    """Count terms in sorted rows one group at a time, so a task needs only one dense array."""
    for key, runs in groupby(_runs(batches, GROUP_KEY), itemgetter(0)):
        group = dict(zip(GROUP_KEY, key))
        vocabulary = vocabularies.value.get(group["lang"], _Vocabulary([None]))
        counts = np.zeros(vocabulary.bounds[-1], np.int64)
        for words in (
            _tokenize(texts[rows])
            for _, texts in runs
            for rows in iter_chunk_slices(texts)
        ):
            terms = words.strings()
            slots = vocabulary.slots(terms, words.hashes())
            np.add.at(counts, slots[slots >= 0], 1)
            if not complete:
                unmatched_terms, unmatched_counts = (
                    terms.filter(slots < 0).value_counts().flatten()
                )
                yield _rows(
                    _COUNTS_SCHEMA, group, term=unmatched_terms, count=unmatched_counts
                )
        nonzero_slots = np.flatnonzero(counts)
        shard_ids = np.searchsorted(vocabulary.bounds, nonzero_slots, "right") - 1
        local_slots = nonzero_slots - vocabulary.bounds[shard_ids]
        yield _rows(
            _COUNTS_SCHEMA,
            group,
            shard=shard_ids,
            slot=local_slots,
            count=counts[nonzero_slots],
        )


def _runs(
    batches: Batches, key: Sequence[str]
) -> Iterator[tuple[tuple[str, ...], pa.Array]]:
    """Yield ``(key, texts)`` for each run of consecutive rows with equal keys within a batch."""
    for batch in batches:
        codes = (batch[name].dictionary_encode().indices.to_numpy() for name in key)
        starts = find_run_starts(*codes).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield tuple(batch[name][start].as_py() for name in key), batch["text"][
                start:end
            ]


def _tokenize(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts into terms matching ``TERM_PATTERN``."""
    data, offsets = to_utf8_buffer(texts)
    data = lower_ascii(data)
    return Words.marked(data, offsets, (data - ord("a") < 26) | (data > 127))


def _extract_shard_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the hash bits that select a shard, disjoint from those that select a bucket in it."""
    return (hashes >> 33).astype(np.int32)


def _rows(
    schema: pa.Schema, constants: Mapping[str, str], **columns: Sequence
) -> pa.RecordBatch:
    """Build a record batch from ``columns``, filling other fields from ``constants`` or with null."""
    [n_rows] = set(map(len, columns.values()))
    arrays = [
        (
            columns[field.name]
            if field.name in columns
            else pa.repeat(pa.scalar(constants.get(field.name), field.type), n_rows)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
