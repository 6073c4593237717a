"""Latent semantic search for a set of query passages in a corpus, by distributed randomised SVD.

Texts are split into passages, which form the rows of a TF-IDF matrix with binary term frequencies.
Its columns are the query words, since no other word can make a passage similar to a query. Words
are hashed to at most ``MAX_TERMS`` columns, which bounds the size of the space for any query set.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from sessionbook.llm.arrays import (
    counts_to_offsets,
    distinct_pairs,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
    sum_rows,
)
from sessionbook.llm.cells import (
    IvfIndex,
    CoarseQuantizer,
    ExactIndex,
    ProbeConfig,
    row_norms,
    normalize_rows,
)
from sessionbook.llm.frames import Columns, map_chunks, sum_over_texts
from sessionbook.llm.words import Vocabulary, split_terms

PASSAGE_WORDS = 32
MAX_TERMS = 1 << 15

_SLOT_BITS = 20
_OVERSAMPLING = 16
_PAIR_BATCH_SIZE = 1 << 12
_WINDOW_BATCH_SIZE = 1 << 12


class Passages(NamedTuple):
    """Spans of consecutive words, with their distinct vocabulary terms as a binary CSR matrix."""

    # Each passage's text index, and the passages' offsets into the concatenated words of all texts.
    texts: np.ndarray
    word_bounds: np.ndarray
    terms: np.ndarray
    term_bounds: np.ndarray

    @classmethod
    def cut(
        cls, term_ids: np.ndarray, text_offsets: np.ndarray, evenly: bool = False
    ) -> "Passages":
        """Split texts every ``PASSAGE_WORDS`` words, or ``evenly`` into the same number of passages."""
        word_counts = np.diff(text_offsets)
        n_passages = -(-word_counts // PASSAGE_WORDS)
        text_indices = offsets_to_row_indices(counts_to_offsets(n_passages))
        ordinals = concat_ranges(0, n_passages)
        spans = word_counts if evenly else n_passages * PASSAGE_WORDS
        starts = (
            text_offsets[text_indices]
            + ordinals * spans[text_indices] // n_passages[text_indices]
        )
        word_offsets = np.append(starts, len(term_ids))
        in_vocab = np.flatnonzero(term_ids >= 0)
        rows, terms = distinct_pairs(
            offsets_to_row_indices(word_offsets)[in_vocab], term_ids[in_vocab]
        )
        return cls(
            text_indices,
            word_offsets,
            terms,
            np.searchsorted(rows, np.arange(len(text_indices) + 1)),
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this passage-term matrix by a dense matrix with one row per term."""
        return sum_rows(matrix, self.terms, self.term_bounds)

    def add_gram_product(self, total: np.ndarray, matrix: np.ndarray) -> None:
        """Add ``A.T @ A @ matrix`` to ``total`` in place, where ``A`` is this passage-term matrix."""
        terms, rows = distinct_pairs(
            self.terms, offsets_to_row_indices(self.term_bounds)
        )
        run_starts = find_run_starts(terms)
        total[terms[run_starts]] += sum_rows(
            self.times(matrix), rows, np.append(run_starts, len(terms))
        )


class HashedVocabulary:
    """A mapping from the hash slots of the query words to column indices of the TF-IDF matrix."""

    def __init__(self, used_slots: np.ndarray):
        self.count = min(len(used_slots), MAX_TERMS)
        self._of_slot = np.full(1 << _SLOT_BITS, -1, np.int16)
        self._of_slot[used_slots] = np.arange(len(used_slots)) % MAX_TERMS

    def passages(
        self, hashes: np.ndarray, offsets: np.ndarray, evenly: bool = False
    ) -> Passages:
        """Map word hashes to term ids and split the texts with ``Passages.cut``."""
        return Passages.cut(
            self._of_slot.take(_hashes_to_slots(hashes)), offsets, evenly
        )


class LatentSpace(NamedTuple):
    """The fitted model: vocabulary, IDF weights, term vectors and the index's coarse quantizer."""

    terms: HashedVocabulary
    idf: np.ndarray
    term_vectors: np.ndarray
    cells: CoarseQuantizer


class LatentIndex:
    """A vector index of query passages in the latent space, searched with corpus windows.

    A window is a passage plus the next one in the same text, so it can contain a query passage
    that starts at any offset.
    """

    def __init__(self, space: LatentSpace, hashes: np.ndarray, offsets: np.ndarray):
        self.space = space
        self.queries = queries = space.terms.passages(hashes, offsets, evenly=True)
        vectors = queries.times(space.term_vectors)
        self._lengths = row_norms(vectors)
        self._directions = normalize_rows(vectors)
        self._exact = space.cells.probing.exact
        self._index = (ExactIndex if self._exact else IvfIndex)(
            space.cells, self._directions
        )
        # Each query's term ids and normalized IDF weights, padded with zero-weight terms.
        term_mask = np.arange(PASSAGE_WORDS) < np.diff(queries.term_bounds)[:, None]
        self._terms = np.zeros(term_mask.shape, np.int16)
        self._terms[term_mask] = queries.terms
        weights = space.idf[self._terms] * term_mask
        self._weights = (weights / weights.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    def search(
        self, passages: Passages, min_cosine: float, min_coverage: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(window, query, cosine)`` for each match, once per index cell the two share.

        A single shared rare word can give a high cosine, so the window must also cover at least
        ``min_coverage`` of the query: first in the latent space, then by IDF-weighted term overlap.
        """
        for first in range(0, len(passages.texts), _WINDOW_BATCH_SIZE):
            windows = _Windows(self.space, passages, first)
            for window_ids, query_ids in _rebatch_pairs(
                self._close(windows, min_cosine, min_coverage)
            ):
                has_term = windows.hold(window_ids, self._terms.take(query_ids, axis=0))
                coverage = np.einsum(
                    "ij,ij->i", has_term, self._weights.take(query_ids, axis=0)
                )
                window_ids = window_ids[coverage >= min_coverage]
                query_ids = query_ids[coverage >= min_coverage]
                cosines = np.einsum(
                    "ij,ij->i",
                    windows.directions[window_ids],
                    self._directions[query_ids],
                )
                yield from zip(first + window_ids, query_ids, cosines.tolist())

    def _close(
        self, windows: "_Windows", min_cosine: float, min_coverage: float
    ) -> Iterator[np.ndarray]:
        """Yield pairs that pass the latent-space filters, as 2 x n arrays of window and query ids."""
        if self._exact:
            candidates = self._index.meetings(windows.directions, min_cosine)
        else:
            candidates = self._index.meetings(windows.directions)
        for window_ids, query_ids in candidates:
            cosines = windows.directions[window_ids] @ self._directions[query_ids].T
            match_indices = np.flatnonzero(cosines >= min_cosine)
            rows, columns = np.divmod(match_indices, len(query_ids))
            window_ids = window_ids[rows]
            query_ids = query_ids[columns]
            projections = cosines.ravel()[match_indices] * windows.lengths[window_ids]
            covers_query = projections >= min_coverage * self._lengths[query_ids]
            yield np.stack([window_ids[covers_query], query_ids[covers_query]])


class _Windows:
    """A batch of windows starting at passage ``first``, with their latent vectors and term bitsets."""

    def __init__(self, space: LatentSpace, passages: Passages, first: int):
        text_indices = passages.texts[first : first + _WINDOW_BATCH_SIZE + 1]
        offsets = passages.term_bounds[first : first + len(text_indices) + 1]
        terms = passages.terms[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        rows_with_next = np.flatnonzero(text_indices[1:] == text_indices[:-1])
        vectors = sum_rows(space.term_vectors, terms, offsets)
        vectors[rows_with_next] += vectors[rows_with_next + 1]
        vectors = vectors[:_WINDOW_BATCH_SIZE]
        self.lengths = row_norms(vectors)
        self.directions = normalize_rows(vectors)
        self._bits = np.zeros((len(text_indices), space.terms.count // 8 + 1), np.uint8)
        bit_masks = (1 << (terms & 7)).astype(np.uint8)
        np.add.at(
            self._bits.ravel(),
            self._bytes(offsets_to_row_indices(offsets), terms),
            bit_masks,
        )
        self._bits[rows_with_next] |= self._bits[rows_with_next + 1]

    def hold(self, window_ids: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return a 0/1 matrix indicating which terms of each row occur in that row's window."""
        bitset_bytes = self._bits.take(self._bytes(window_ids[:, None], terms))
        return (bitset_bytes >> (terms & 7).astype(np.uint8) & 1).astype(np.float32)

    def _bytes(self, window_ids: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return window_ids * self._bits.shape[1] + (terms >> 3)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in the texts, and each text's offsets into those hashes."""
    terms = split_terms(texts)
    return terms.hashes(), terms.bounds


def lookup_term_ids(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_terms``, but return each word's vocabulary id, or -1 if out of vocabulary."""
    hashes, offsets = hash_terms(texts)
    return vocabulary.ids(hashes), offsets


def fit_latent_space(
    docs: DataFrame,
    queries: DataFrame,
    rank: int,
    probe_config: ProbeConfig,
    seed: int = 0,
) -> LatentSpace | None:
    """Fit a ``rank``-dimensional space to docs and queries, or return None if no query has a word.

    The first pass counts the passages containing each term. The second multiplies the Gram matrix
    of the TF-IDF rows by random vectors, from which the top right singular vectors are recovered
    as in Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). The queries are
    given the same total weight as the corpus, so that a large corpus does not dominate the fit.
    """
    slot_usage = sum_over_texts(
        queries, _mark_slots, np.zeros(1 << _SLOT_BITS, np.int32)
    )
    vocabulary = HashedVocabulary(np.flatnonzero(slot_usage))
    if not vocabulary.count:
        return None

    def sum_docs_and_queries(
        accumulate: Callable[..., None], zero: np.ndarray
    ) -> list[np.ndarray]:
        inputs = ((docs, False), (queries, True))
        return [
            sum_over_texts(df, partial(accumulate, evenly), zero)
            for df, evenly in inputs
        ]

    def accumulate_counts(evenly: bool, total: np.ndarray, texts: pa.Array) -> None:
        passages = vocabulary.passages(*hash_terms(texts), evenly)
        total += np.append(
            np.bincount(passages.terms, minlength=vocabulary.count), len(passages.texts)
        )

    doc_counts, query_counts = sum_docs_and_queries(
        accumulate_counts, np.zeros(vocabulary.count + 1, np.int64)
    )
    passage_freqs = (doc_counts + query_counts)[:-1]
    n_passages = doc_counts[-1]
    n_queries = int(query_counts[-1])
    idf = np.log1p((n_passages + n_queries) / passage_freqs)

    rng = np.random.default_rng(seed)
    random_basis = np.linalg.qr(
        rng.normal(size=(vocabulary.count, rank + _OVERSAMPLING))
    ).Q
    weighted_basis = (idf[:, None] * random_basis).astype(np.float32, order="C")

    def accumulate_sketch(evenly: bool, total: np.ndarray, texts: pa.Array) -> None:
        vocabulary.passages(*hash_terms(texts), evenly).add_gram_product(
            total, weighted_basis
        )

    doc_sketch, query_sketch = sum_docs_and_queries(
        accumulate_sketch, np.zeros_like(weighted_basis)
    )
    sketch = idf[:, None] * (
        doc_sketch * (n_queries / max(n_passages, 1)) + query_sketch
    )
    singular_vectors = _recover_top_eigenvectors(sketch, random_basis)[:, :rank]
    term_vectors = (idf[:, None] * singular_vectors).astype(np.float32, order="C")
    sample = _sample_passage_vectors(
        queries, vocabulary, term_vectors, probe_config.max_sample
    )
    return LatentSpace(
        vocabulary, idf, term_vectors, CoarseQuantizer(sample, n_queries, probe_config)
    )


def _sample_passage_vectors(
    queries: DataFrame,
    vocabulary: HashedVocabulary,
    term_vectors: np.ndarray,
    sample_size: int,
) -> np.ndarray:
    """Return up to ``sample_size`` distinct unit vectors of query passages, sampled in hash order."""

    def embed_passages(batch: pa.RecordBatch) -> Columns:
        vectors = vocabulary.passages(*hash_terms(batch["text"]), evenly=True).times(
            term_vectors
        )
        return {"direction": [row.tobytes() for row in normalize_rows(vectors)]}

    distinct_vectors = map_chunks(
        queries.select("text"), embed_passages, "direction binary"
    ).distinct()
    sample = (
        distinct_vectors.orderBy(xxhash64("direction")).limit(sample_size).collect()
    )
    values = np.frombuffer(b"".join(row.direction for row in sample), np.float32)
    return values.reshape(len(sample), -1)


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _mark_slots(total: np.ndarray, texts: pa.Array) -> None:
    total[_hashes_to_slots(split_terms(texts).hashes())] = 1


def _rebatch_pairs(pair_batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup arrays with one column per pair into batches that fit in the CPU cache."""
    buffer = np.empty((2, 0), np.int64)
    for batch in pair_batches:
        buffer = np.concatenate([buffer, batch], axis=1)
        while buffer.shape[1] >= _PAIR_BATCH_SIZE:
            yield buffer[:, :_PAIR_BATCH_SIZE]
            buffer = buffer[:, _PAIR_BATCH_SIZE:]
    yield buffer


def _recover_top_eigenvectors(
    sketch: np.ndarray, random_basis: np.ndarray
) -> np.ndarray:
    """Recover a Gram matrix's top eigenvectors from its product with a random orthonormal basis."""
    shifted = sketch + 1e-5 * np.linalg.norm(sketch) * random_basis
    core = random_basis.T @ shifted
    factor = np.linalg.cholesky((core + core.T) / 2)
    return np.linalg.svd(np.linalg.solve(factor, shifted.T).T, full_matrices=False).U
