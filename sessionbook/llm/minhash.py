"""Shingling, fast similarity sketches and exact Jaccard verification for small batches of texts."""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from sessionbook.llm.arrays import (
    counts_to_offsets,
    distinct_per_row,
    splitmix64,
    offsets_to_row_indices,
    random_odd_uint64,
    concat_ranges,
)
from sessionbook.llm.words import hash_ngrams, split_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_MATRIX_CELLS = 1 << 22

_Numbers = TypeVar("_Numbers", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    A pair with Jaccard similarity ``s`` collides in no band with a probability of about
    ``(1 - s ** rows_per_band) ** bands``: five in a million at the default threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 32
    rows_per_band: int = 4

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with row offsets."""
        words = split_words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        hashes = hash_ngrams(words.hashes(), starts, np.repeat(widths, counts))
        return distinct_per_row(hashes, counts_to_offsets(counts))

    def band_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``bands`` LSH keys per set; equal keys mean equal values in the same band."""
        sketches = compute_similarity_sketches(
            shingles, offsets, self.bands * self.rows_per_band
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows_per_band):
            keys = splitmix64(splitmix64(keys) ^ sketches[:, row :: self.rows_per_band])
        return keys.view(np.int64)

    def accepts(
        self, n_shared: _Numbers, sizes: _Numbers, other_sizes: _Numbers
    ) -> _Numbers:
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return (n_shared > 0) & (
            denominator * n_shared >= numerator * (sizes + other_sizes - n_shared)
        )

    def of_pairs(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Return whether each text is a near duplicate of the same row in ``other_texts``."""
        encoded = other_texts.dictionary_encode()
        other_indices = encoded.indices.to_numpy()
        shingles, offsets = self.shingles(texts)
        other_shingles, other_offsets = self.shingles(encoded.dictionary)
        n_shared = np.zeros(len(texts), np.int64)
        for row, other_index in enumerate(other_indices):
            left = shingles[offsets[row] : offsets[row + 1]]
            right = other_shingles[
                other_offsets[other_index] : other_offsets[other_index + 1]
            ]
            n_shared[row] = len(np.intersect1d(left, right, assume_unique=True))
        return self.accepts(
            n_shared, np.diff(offsets), np.diff(other_offsets)[other_indices]
        )

    def of_group(self, texts: pa.Array) -> np.ndarray:
        """Return the pairwise near-duplicate adjacency matrix for a small group of texts."""
        shingles, offsets = self.shingles(texts)
        order = np.argsort(shingles)
        is_repeat = shingles[order][1:] == shingles[order][:-1]
        equals_prev = np.append(False, is_repeat)
        equals_next = np.append(is_repeat, False)
        rows = offsets_to_row_indices(offsets)[order][equals_prev | equals_next]
        columns = np.cumsum(equals_next & ~equals_prev)[equals_prev | equals_next] - 1

        n_shared = np.zeros((len(texts), len(texts)), np.int64)
        n_columns = columns.max(initial=-1) + 1
        chunk_size = max(_MATRIX_CELLS // len(texts), 1)
        for start in range(0, n_columns, chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            incidence = np.zeros(
                (len(texts), min(chunk_size, n_columns - start)), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            n_shared += (incidence @ incidence.T).astype(np.int64)
        sizes = np.diff(offsets)
        return self.accepts(n_shared, sizes[:, None], sizes)


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Sketch sets as in Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).

    The first ``size`` rounds hash each element to a random bin. The next ``size`` rounds each send
    all elements to one fixed bin, which guarantees that a non-empty set fills every bin. A bin
    keeps the minimum value from the first round that hits it, and a set is skipped once its sketch
    is full. The probability that two sketches agree in a bin equals the Jaccard similarity, and the
    fraction of matching bins satisfies Chernoff bounds.
    """
    counts = np.diff(offsets)
    sketches = np.full((len(counts), size), _EMPTY_BIN)
    unfilled_rows = np.flatnonzero(counts)
    n_gathered = None
    for round_index in range(2 * size):
        if not len(unfilled_rows):
            break
        if len(unfilled_rows) != n_gathered:
            n_gathered = len(unfilled_rows)
            active_elements = elements[
                concat_ranges(offsets[unfilled_rows], counts[unfilled_rows])
            ]
            bin_offsets = np.repeat(unfilled_rows * size, counts[unfilled_rows])
        hashes = splitmix64(active_elements + random_odd_uint64(round_index))
        bins = (
            ((hashes >> 48) * size >> 16).view(np.int64)
            if round_index < size
            else round_index - size
        )
        values = hashes & (1 << _VALUE_BITS) - 1 | round_index << _VALUE_BITS
        np.minimum.at(sketches.ravel(), bin_offsets + bins, values)
        unfilled_rows = unfilled_rows[sketches[unfilled_rows].max(axis=1) == _EMPTY_BIN]
    return sketches
