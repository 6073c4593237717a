"""NumPy helpers for ragged arrays, in which row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

import numpy as np

_MAX_STEPS = 32


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` over all pairs."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of integers below 2^31."""
    packed = np.sort(rows.astype(np.int64) << 32 | columns)
    packed = packed[find_run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of every row, and their offsets. Sorts in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    run_starts = find_run_starts(values, offsets_to_row_indices(offsets))
    return values[run_starts], np.searchsorted(run_starts, offsets)


def sum_rows(
    matrix: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the ``matrix`` rows selected by each row of ``indices``: a sparse 0/1 matrix product.

    Rows are processed longest first, so that each step adds to one contiguous block. Long rows are
    summed in chunks to limit the number of steps.
    """
    counts = np.diff(offsets)
    if counts.max(initial=0) > _MAX_STEPS:
        n_chunks = -(-counts // _MAX_STEPS)
        chunk_starts = np.repeat(offsets[:-1], n_chunks) + _MAX_STEPS * concat_ranges(
            0, n_chunks
        )
        partial_sums = sum_rows(matrix, indices, np.append(chunk_starts, offsets[-1]))
        return sum_rows(
            partial_sums, np.arange(len(partial_sums)), counts_to_offsets(n_chunks)
        )
    order = np.argsort(-counts, kind="stable")
    starts = offsets[order]
    sums = np.zeros((len(counts), matrix.shape[1]), matrix.dtype)
    rows_per_step = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)))
    for step, n_rows in enumerate(rows_per_step.tolist()):
        sums[:n_rows] += matrix.take(indices[starts[:n_rows] + step], axis=0)
    return sums[np.argsort(order)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def random_odd_uint64(seed: int) -> np.uint64:
    """Return a pseudorandom odd 64-bit integer, deterministic for a given seed."""
    return splitmix64(np.array([seed + 1], np.uint64))[0] | np.uint64(1)
