"""Near-duplicate detection using LSH banding, exact verification and connected components.

Texts with the same band key form a bucket. Buckets can be huge, so their pairs are never listed:

1. Exact duplicates are linked to the one with the minimum id, and only that one is processed further.
2. Each bucket member is verified against a single pivot. This takes linear time and resolves every
   bucket whose members end up connected.
3. Large unresolved buckets are pruned of texts with too many unique shingles to match any other
   member. This is also linear, and handles heavily edited copies.
4. The remaining members outside a bucket's largest component are compared with all members of the
   bucket, in bounded-size tiles that each return only a spanning forest.

The resulting components are the same as if every pair in every bucket had been verified.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from sessionbook.llm.arrays import offsets_to_row_indices
from sessionbook.llm.frames import (
    TEXT_KEY,
    Columns,
    select_keyed_texts,
    map_chunks,
    repeated,
    with_computed_columns,
    join_text_results,
)
from sessionbook.llm.minhash import SimilarityConfig
from sessionbook.operators.components import find_connected_components
from sessionbook.operators.joins import salted_join
from sessionbook.runtime import shuffle_partitions
from sessionbook.sources.scratch import Scratch, materialize_for_session

_IS_REPRESENTATIVE = "doc_id <=> component_id"

_BLOCK_SIZE = 400
# Each text uses one slot in a block, plus one more per this many shingles.
_SHINGLES_PER_BLOCK_SLOT = 1_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (minimum id in the connected component) and ``kept``.

    Texts are ASCII-lowercased and compared as sets of word shingles; a text shorter than the
    shingle size is a single shingle. Every edge is verified on the full sets, and the similarity
    threshold is inclusive. Each tile compares two blocks of about ``block_size`` texts.

    Null and empty texts never match. Rows with the same id share the edges of all their texts, and
    therefore the same component. Rows with a null id are kept and have no component.
    """
    groups = _find_duplicate_groups(docs, similarity, block_size).drop("n_rows")
    return join_text_results(docs, groups).withColumn("kept", expr(_IS_REPRESENTATIVE))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = _BLOCK_SIZE,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Return the rows with the minimum id in each duplicate group, deduplicated by id and text.

    ``versions`` optionally provides additional texts per ``doc_id``, which also link documents.
    """
    texts = docs.select("doc_id", "text")
    texts = texts if versions is None else texts.union(versions.select(texts.columns))
    nested_docs = docs.select(
        "doc_id", "text", struct(docs.drop("text")["*"]).alias("others")
    )
    representatives = join_text_results(
        nested_docs,
        _find_duplicate_groups(texts, similarity, block_size).filter(
            _IS_REPRESENTATIVE
        ),
    )
    deduped_rows = representatives.filter("n_rows > 1").dropDuplicates(
        ["doc_id", "text"]
    )
    unique_rows = representatives.filter("n_rows = 1").union(deduped_rows)
    return unique_rows.select("text", "others.*").select(
        *(f"`{name}`" for name in docs.columns)
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and the row count for each distinct id and text."""
    with Scratch(docs.sparkSession) as scratch:
        texts = select_keyed_texts(docs)
        sketches = scratch.store(_compute_sketches(texts, similarity))
        valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
        unique_sketches = scratch.store(_deduplicate_exact(valid_sketches))
        members = scratch.store(_build_lsh_buckets(unique_sketches, scratch))
        candidates = scratch.store(
            _select_candidate_texts(texts, unique_sketches, members)
        )

        edges = _build_exact_duplicate_edges(valid_sketches, unique_sketches)
        edges = edges.union(
            _build_pivot_edges(members, candidates, similarity, scratch)
        )
        roots = find_connected_components(edges, scratch)
        candidates = _with_root(candidates, roots)
        weighted_members = scratch.store(
            _assign_member_weights(members, candidates, block_size)
        )
        weighted_members = _prune_isolated_members(
            weighted_members, candidates, similarity, scratch
        )
        tiles = _tiles(weighted_members, candidates, scratch)
        root_edges = tiles.groupBy("bucket", "tile").applyInArrow(
            lambda tile: _build_spanning_forest(tile, similarity),
            "root long, other_root long",
        )
        merged_roots = find_connected_components(root_edges, scratch).toDF(
            "root", "merged_root"
        )

        row_counts = sketches.groupBy(*TEXT_KEY, "n_shingles").agg(
            count("*").alias("n_rows")
        )
        with_roots = salted_join(
            scratch.store(_with_root(row_counts, roots)), merged_roots, ["root"], "left"
        )
        component_id = coalesce("merged_root", "root").alias("component_id")
        return materialize_for_session(
            with_roots.select(*TEXT_KEY, "n_shingles", component_id, "n_rows")
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sketch each text and add ``text_check``, extending its hash to 128 bits for exact matching."""
    with_checksum = texts.withColumn("text_check", xxhash64(lit(1), "text"))
    schema = "n_shingles long, bands array<long>"
    return with_computed_columns(
        with_checksum, partial(_sketch_batch, similarity), schema
    ).drop("text")


def _deduplicate_exact(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("text_hash", "text_check").agg(
        F.min("doc_id").alias("doc_id"),
        expr("min(doc_id) < max(doc_id) as copied"),
        first("n_shingles").alias("n_shingles"),
        first("bands").alias("bands"),
    )


def _build_exact_duplicate_edges(
    sketches: DataFrame, unique_sketches: DataFrame
) -> DataFrame:
    join_keys = ["text_hash", "text_check"]
    duplicated = unique_sketches.filter("copied").select(
        *join_keys, col("doc_id").alias("original_id")
    )
    return salted_join(
        sketches.select(*join_keys, "doc_id"), duplicated, join_keys
    ).drop(*join_keys)


def _build_lsh_buckets(unique_sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per bucket member, with ``bucket``, ``size``, ``pivot`` and ``text_hash``.

    The bucket id is derived from its members, so bands with identical members collapse into one
    bucket. Buckets whose texts all share one document id cannot add edges and are dropped.
    """
    band_entries = unique_sketches.select(
        "text_hash", "doc_id", explode("bands").alias("band")
    )
    buckets = (
        band_entries.groupBy("band")
        .agg(
            expr("bit_xor(text_hash) as bucket"),
            expr("count(*) as size"),
            expr("min(text_hash) as pivot"),
            expr("min(doc_id) < max(doc_id) as several_ids"),
        )
        .filter("several_ids")
        .drop("several_ids")
    )
    members = salted_join(band_entries.drop("doc_id"), scratch.store(buckets), ["band"])
    return members.drop("band").distinct()


def _select_candidate_texts(
    texts: DataFrame, unique_sketches: DataFrame, members: DataFrame
) -> DataFrame:
    candidate_sketches = unique_sketches.join(
        members.select("text_hash").distinct(), "text_hash"
    )
    return texts.join(
        candidate_sketches.select(*TEXT_KEY, "n_shingles"), TEXT_KEY
    ).distinct()


def _build_pivot_edges(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    pairs = members.filter("text_hash != pivot").select("text_hash", "pivot")
    pairs = scratch.store(pairs.distinct())
    pivots = candidates.selectExpr(
        "text_hash as pivot", "doc_id as pivot_id", "text as pivot_text"
    )
    text_pairs = salted_join(pairs, pivots, ["pivot"]).join(candidates, "text_hash")
    verify = partial(_verify_pairs, similarity)
    verified = with_computed_columns(
        text_pairs, verify, "similar boolean", col("pivot_text")
    )
    return verified.filter("similar").select("doc_id", "pivot_id")


def _assign_member_weights(
    members: DataFrame, candidates: DataFrame, block_size: int
) -> DataFrame:
    """Add ``root`` and ``weight`` (fraction of a block) to members of buckets with unverified pairs."""
    weight = least(
        (1 + col("n_shingles") / _SHINGLES_PER_BLOCK_SLOT) / block_size, lit(1)
    )
    weights = candidates.select(
        "text_hash", "root", "n_shingles", weight.alias("weight")
    )
    return (
        members.filter("size > 2")
        .select("bucket", "text_hash")
        .join(weights, "text_hash")
    )


def _prune_isolated_members(
    placed: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Drop texts that provably match no other member from buckets larger than one block.

    This uses an upper bound on similarity: a text can only share shingles that also occur in
    another text, and the best possible match contains all of them and is as small as the bucket's
    minimum shingle count allows.
    """
    large_buckets = scratch.store(
        placed.groupBy("bucket")
        .agg(
            expr("sum(weight) > 1 and min(root) < max(root) as crowded"),
            expr("min(n_shingles) as smallest"),
        )
        .filter("crowded")
    )
    if large_buckets.isEmpty():
        return placed
    flagged = scratch.store(salted_join(placed, large_buckets, ["bucket"], "left"))
    texts = candidates.join(
        flagged.filter("crowded").select("text_hash").distinct(), "text_hash"
    )
    unique_counts = (
        map_chunks(
            texts,
            partial(_explode_shingles, similarity),
            "text_hash long, shingle long",
        )
        .groupBy("shingle")
        .agg(expr("if(count(*) = 1, min(text_hash), null) as text_hash"))
        .groupBy("text_hash")
        .agg(count("*").alias("n_own"))
    )
    max_shared = expr("n_shingles - nvl(n_own, 0)")
    can_match = similarity.accepts(
        max_shared, col("n_shingles"), greatest(max_shared, "smallest")
    )
    remaining = flagged.join(unique_counts, "text_hash", "left").filter(
        isnull("crowded") | can_match
    )
    return scratch.store(remaining.select(*placed.columns))


def _tiles(placed: DataFrame, candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign texts in unresolved buckets to tiles so that any two with different roots share one.

    Texts outside a bucket's largest component fill the first blocks, and the largest component
    fills the rest. A tile is a pair of blocks, at least one of which is outside that component.
    """
    block_layouts = (
        placed.groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            expr("count(*) as n_roots"),
            expr("max_by(root, weight) as core"),
            expr("int(ceil(sum(weight) - max(weight))) as stray_blocks"),
            expr("int(ceil(max(weight))) as core_blocks"),
        )
        .filter("n_roots > 1")
    )
    assignments = (
        salted_join(placed, scratch.store(block_layouts), ["bucket"])
        .selectExpr(
            "bucket",
            "text_hash",
            "if(root = core, stray_blocks + pmod(text_hash, core_blocks),"
            " pmod(text_hash, stray_blocks)) as block",
            "explode(sequence(0L, stray_blocks + if(root = core, 0, core_blocks) - 1)) as other",
        )
        .filter("block != other")
        .withColumn("tile", expr("least(block, other) << 32 | greatest(block, other)"))
        .select("bucket", "tile", "text_hash")
    )
    tile_texts = assignments.join(
        candidates.select("text_hash", "root", "text"), "text_hash"
    )
    # Near duplicates compress very well, so fix the partition count to prevent size-based coalescing.
    return tile_texts.repartition(
        shuffle_partitions(placed.sparkSession), "bucket", "tile"
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("root", coalesce("root", "doc_id"))


def _sketch_batch(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    shingles, shingle_offsets = similarity.shingles(texts)
    keys = similarity.band_keys(shingles, shingle_offsets)
    band_offsets = np.arange(len(texts) + 1, dtype=np.int32) * similarity.bands
    return {
        "n_shingles": np.diff(shingle_offsets),
        "bands": pa.ListArray.from_arrays(band_offsets, keys.ravel()),
    }


def _explode_shingles(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = similarity.shingles(batch["text"])
    return {
        "shingle": shingles.view(np.int64),
        **repeated(batch, ["text_hash"], offsets_to_row_indices(offsets)),
    }


def _verify_pairs(
    similarity: SimilarityConfig, texts: pa.Array, pivots: pa.Array
) -> Columns:
    return {"similar": similarity.of_pairs(texts, pivots)}


def _build_spanning_forest(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges from each root in a tile to the minimum root connected to it by similar texts."""
    roots, root_indices = np.unique(tile["root"].to_numpy(), return_inverse=True)
    is_similar = similarity.of_group(tile["text"].combine_chunks())
    edges = np.nonzero(is_similar & (root_indices[:, None] != root_indices))
    sources = root_indices[edges[0]]
    targets = root_indices[edges[1]]
    labels = np.arange(len(roots))
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, sources, labels[targets])
        labels = labels[labels]
    is_merged = labels != np.arange(len(roots))
    return pa.table({"root": roots[is_merged], "other_root": roots[labels[is_merged]]})
