"""Compress embeddings to short codes by product quantization, in exact integer arithmetic.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest
centroid in the codebook for its position. The codebooks are trained on all vectors with a variant
of Lloyd's algorithm (k-means) that keeps subvectors partitioned by cluster:

1. Subvectors are shuffled once into a table bucketed by position, centroid index (``entry``) and
   salt. The salt mitigates skew from very large clusters.
2. Partial sums are computed within each bucket, and only those sums are shuffled.
3. After the centroid update, a subvector whose assignment is unchanged is written back to its
   bucket by the task that read it. Only reassigned subvectors are shuffled again.
"""

import logging
from dataclasses import dataclass
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    spark_partition_id,
    transform,
    when,
)

from sessionbook.llm.frames import limit_arrow_batch_size, unique_column_prefix
from sessionbook.runtime import shuffle_partitions
from sessionbook.sources.buckets import BucketSpec
from sessionbook.sources.scratch import Scratch

logger = logging.getLogger(__name__)

_PARTITION_KEY = ("position", "entry", "salt")
# A code stores one byte per subvector.
_MAX_CENTROIDS = 256


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids indexed by (position, centroid, component), in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def length(self) -> int:
        """The dimension of the vectors that these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return a digest of all components in order, written in decimal and joined by commas."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def nearest(
        self, position: int, subvectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index (lowest on ties) and squared distance."""
        centroids = self.entries[position]
        partial_distances = (centroids * centroids).sum(axis=1) - 2 * (
            subvectors @ centroids.T
        )
        indexes = partial_distances.argmin(axis=1)
        return indexes, np.square(subvectors - centroids[indexes]).sum(axis=1)

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from a code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks on all rows of ``vec_id`` and ``embedding``.

    Each component x is quantized to floor(scale * x). Centroids are initialized from the vectors
    with the smallest ids, with ties broken by vector and null ids last. Each round replaces a
    centroid with the floored mean of its cluster. An empty cluster keeps its centroid.

    Vectors that are null or have a null or non-finite component are skipped. Vectors are skipped
    with a warning if their dimension is not the most common one divisible by ``n_parts``, or if
    their distances could overflow 64 bits. Rows are not deduplicated. Fewer than ``n_entries``
    vectors yield fewer centroids, and no vectors yield empty codebooks.
    """
    if not 0 < n_entries <= _MAX_CENTROIDS:
        raise ValueError(f"a codebook has 1 to {_MAX_CENTROIDS} entries")
    dimension = _most_common_dimension(vectors, n_parts, scale)
    if not dimension:
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), scale)
    valid_df = vectors.filter(_is_valid_vector(dimension, scale))
    valid_df = valid_df.select("vec_id", _quantize_embedding(scale).alias("vector"))
    seed_rows = valid_df.orderBy(asc_nulls_last("vec_id"), "vector").take(n_entries)
    seeds = np.array([row.vector for row in seed_rows], np.int64).reshape(
        len(seed_rows), n_parts, -1
    )
    codebooks = Codebooks(seeds.swapaxes(0, 1), scale)

    bucket_spec = BucketSpec(_PARTITION_KEY, shuffle_partitions(vectors.sparkSession))
    with Scratch(vectors.sparkSession) as scratch:
        subvectors_df = _split_subvectors(valid_df, codebooks, bucket_spec.number)
        assigned_df = bucket_spec.deal(
            subvectors_df.withColumn("entry", _nearest_centroid(codebooks))
        )
        for _ in range(rounds):
            bucketed_df = scratch.store_in_buckets(assigned_df, bucket_spec)
            codebooks = _update_centroids(codebooks, bucketed_df)
            assigned_df = _reassign_subvectors(bucketed_df, codebooks, bucket_spec)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error).

    Both are null for a vector that training would have skipped. No shuffle is required.
    """

    def encode(quantized: pa.Array) -> pa.Array:
        is_valid = quantized.is_valid().to_numpy(zero_copy_only=False)
        n_parts, _, subvector_dim = codebooks.entries.shape
        codes = np.zeros((len(is_valid), n_parts), np.uint8)
        errors = np.zeros(len(is_valid), np.int64)
        if is_valid.any():
            subvectors = (
                quantized.flatten().to_numpy().reshape(-1, n_parts, subvector_dim)
            )
            for position in range(n_parts):
                codes[is_valid, position], distances = codebooks.nearest(
                    position, subvectors[:, position]
                )
                errors[is_valid] += distances
        buffers = [None, pa.py_buffer(codes)]
        packed = pa.Array.from_buffers(pa.binary(n_parts), len(is_valid), buffers).cast(
            pa.binary()
        )
        columns = [pc.if_else(is_valid, column, None) for column in (packed, errors)]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    limit_arrow_batch_size(vectors.sparkSession)
    quantized = when(
        _is_valid_vector(codebooks.length, codebooks.scale),
        _quantize_embedding(codebooks.scale),
    )
    temp_col = unique_column_prefix(vectors)
    encoded_df = vectors.withColumn(
        temp_col, arrow_udf(encode, "code binary, error long")(quantized)
    )
    return encoded_df.withColumns(
        {"code": col(temp_col).code, "error": col(temp_col).error}
    ).drop(temp_col)


def _quantize_embedding(scale: int) -> Column:
    return transform("embedding", lambda x: floor(x.cast("double") * scale))


def _max_abs_component() -> Column:
    """Return a vector's largest absolute component, or null if any is null or non-finite."""
    max_abs = greatest(array_max("embedding"), -array_min("embedding")).cast("double")
    # Spark sorts NaN above infinity, and array_contains never returns false for arrays with nulls.
    has_no_nulls = array_contains("embedding", float("nan")).isNotNull()
    return when(has_no_nulls & (max_abs < float("inf")), max_abs)


def _max_safe_magnitude(dimension: int, scale: int) -> float:
    """Return the largest component magnitude for which squared distances cannot overflow."""
    return (isqrt((2**63 - 1) // dimension) // 2 - 1) / scale


def _is_valid_vector(dimension: int, scale: int) -> Column:
    if not dimension:
        return lit(False)
    return (size("embedding") == dimension) & (
        _max_abs_component() <= _max_safe_magnitude(dimension, scale)
    )


def _most_common_dimension(vectors: DataFrame, n_parts: int, scale: int) -> int:
    """Return the most common dimension divisible by ``n_parts`` (smallest on ties), or else 0."""
    finite_df = vectors.filter(_max_abs_component().isNotNull())
    by_dimension = finite_df.groupBy(size("embedding").alias("length"))
    aggs = (count("*").alias("rows"), F.max(_max_abs_component()).alias("largest"))
    stats = by_dimension.agg(*aggs).collect()
    divisible = [row for row in stats if row.length % n_parts == 0]
    most_common = max(divisible, key=lambda row: (row.rows, -row.length), default=None)
    if n_skipped := sum(row.rows for row in stats if row is not most_common):
        logger.warning("%d vectors are left out for their length", n_skipped)
    if most_common and most_common.largest > _max_safe_magnitude(
        most_common.length, scale
    ):
        logger.warning(
            "vectors with components as large as %g are left out", most_common.largest
        )
    return most_common.length if most_common else 0


def _split_subvectors(
    valid_df: DataFrame, codebooks: Codebooks, n_salts: int
) -> DataFrame:
    n_parts, _, subvector_dim = codebooks.entries.shape
    subvectors = array(
        *(
            F.slice("vector", 1 + n * subvector_dim, subvector_dim)
            for n in range(n_parts)
        )
    )
    # Hashing the input partition id spreads duplicate ids too, and is stable across task retries.
    salt = pmod(F.hash("vec_id", spark_partition_id()), n_salts)
    salted_df = valid_df.withColumn("salt", salt)
    return salted_df.select("salt", posexplode(subvectors).alias("position", "part"))


def _nearest_centroid(codebooks: Codebooks) -> Column:
    def assign_centroids(positions: pa.Array, subvectors: pa.Array) -> pa.Array:
        positions = positions.to_numpy()
        subvectors = subvectors.flatten().to_numpy().reshape(len(positions), -1)
        assignments = np.empty(len(positions), np.int32)
        for position in np.unique(positions):
            rows = np.flatnonzero(positions == position)
            assignments[rows], _ = codebooks.nearest(position, subvectors[rows])
        return pa.array(assignments)

    # Marked nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return arrow_udf(assign_centroids, "int").asNondeterministic()("position", "part")


def _update_centroids(codebooks: Codebooks, bucketed_df: DataFrame) -> Codebooks:
    """Recompute centroids by summing subvectors within each bucket, then merging across salts."""
    sum_cols = [f"sum_{n}" for n in range(codebooks.entries.shape[2])]
    totals_df = (
        bucketed_df.groupBy(*_PARTITION_KEY)
        .agg(
            count("*").alias("members"),
            *(F.sum(col("part")[n]).alias(name) for n, name in enumerate(sum_cols)),
        )
        .groupBy("position", "entry")
        .agg(F.sum("members"), array(*map(F.sum, sum_cols)))
    )
    centroids = codebooks.entries.copy()
    for position, centroid_index, cluster_size, total in totals_df.collect():
        centroids[position, centroid_index] = np.array(total) // cluster_size
    return Codebooks(centroids, codebooks.scale)


def _reassign_subvectors(
    bucketed_df: DataFrame, codebooks: Codebooks, bucket_spec: BucketSpec
) -> DataFrame:
    """Assign each subvector to its nearest centroid, shuffling only those that change cluster."""
    nearest_df = bucketed_df.withColumn("nearest", _nearest_centroid(codebooks))
    unchanged_df = nearest_df.filter("nearest = entry").drop("nearest")
    reassigned_df = (
        nearest_df.filter("nearest != entry")
        .withColumn("entry", col("nearest"))
        .drop("nearest")
    )
    return unchanged_df.union(bucket_spec.deal(reassigned_df))
