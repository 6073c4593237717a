"""Tokenize Arrow string arrays and hash the words without creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sessionbook.llm.arrays import (
    counts_to_offsets,
    splitmix64,
    random_odd_uint64,
    concat_ranges,
    find_run_starts,
)

# A word is a run of any characters except space, tab, LF, vertical tab, form feed and CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

_CHUNK_BYTES = 1 << 19
_BYTES_PER_ROW = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices whose working arrays fit in the CPU cache. Texts are never split."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy() + _BYTES_PER_ROW
    starts = find_run_starts(counts_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as byte ranges into a shared buffer."""

    data: np.ndarray
    # Start offset of each text in ``data``, including its leading padding, then the end offset.
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Index of each text's first word, followed by the total word count.
    bounds: np.ndarray

    @classmethod
    def marked(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Build one word from each run of bytes where ``word_mask`` is true."""
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        return cls(
            data,
            offsets,
            edges[0::2],
            edges[1::2],
            np.searchsorted(edges[0::2], offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = self.ends - self.starts
        if max_bytes:
            lengths = np.minimum(lengths, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        heads = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = splitmix64(heads + lengths.view(np.uint64) * random_odd_uint64(seed))

        long_idx = np.flatnonzero(lengths > 8)
        n_tails = (lengths[long_idx] - 1) >> 3
        word_idx = np.repeat(long_idx, n_tails)
        tail_offsets = concat_ranges(1, n_tails) << 3
        tails = uint64_view[self.starts[word_idx] + tail_offsets]
        tails &= _LOW_BYTE_MASKS.take(lengths[word_idx] - tail_offsets, mode="clip")
        tails ^= splitmix64(hashes[word_idx] + tail_offsets.view(np.uint64))
        hashes[long_idx] = np.add.reduceat(
            splitmix64(tails), counts_to_offsets(n_tails)[:-1]
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        # View the buffer as alternating words and separators, then take every other element.
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers)
        return segments.take(np.arange(0, len(segments), 2))


def to_utf8_buffer(
    texts: pa.Array, leading_spaces: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return one byte buffer of the left-padded texts and their offsets. Nulls count as empty."""
    empty, padding = (
        pa.scalar(" " * n, pa.large_string()) for n in (0, leading_spaces)
    )
    padded = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_string()).fill_null(""), padding
    )
    offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.full(offsets[-1] + 8, SPACE, np.uint8)
    data[:-8] = np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1])
    return data, offsets


def split_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, consistent with ``WORD_PATTERN``."""
    data, offsets = to_utf8_buffer(texts)
    return Words.marked(data, offsets, (data != SPACE) & (data - 9 > 4))


def split_terms(texts: pa.Array) -> Words:
    """Lowercase the texts and tokenize them into runs of letters and digits."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    return Words.marked(data, offsets, letter_byte_mask(data) | (data - ord("0") < 10))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z in a UTF-8 buffer, leaving all other bytes unchanged."""
    return data | (data - ord("A") < 26).view(np.uint8) << 5


def letter_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of a-z and non-ASCII bytes, excluding Latin-1, general and CJK punctuation."""
    is_letter = (data - ord("a") < 26) | (data > 127)
    lead_idx = np.flatnonzero((data == 0xC2) | (data - 0xE2 < 2))
    first, second = data[lead_idx], data[lead_idx + 1]
    two_byte = lead_idx[first == 0xC2]
    three_byte = lead_idx[
        (first == 0xE2) & (second < 0x82) | (first == 0xE3) & (second == 0x80)
    ]
    is_letter[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return is_letter


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Hash each n-gram in O(1), using the prefix sums of a polynomial rolling hash."""
    base = random_odd_uint64(0)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), base)), out=prefix_sums[1:])
    inverse_powers = np.cumprod(np.full(len(hashes), inverse))
    return splitmix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


class Vocabulary:
    """An immutable set of 64-bit hashes, with IDs assigned in sorted order."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = np.unique(hashes)
        bits = len(self._hashes).bit_length() + 5
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self._hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self._hashes)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return the ID of each hash, or -1 if it is out of vocabulary."""
        candidates = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        positions = np.searchsorted(self._hashes, hashes[candidates])
        ids = np.full(len(hashes), -1)
        ids[candidates] = np.where(
            self._hashes.take(positions, mode="clip") == hashes[candidates],
            positions,
            -1,
        )
        return ids
