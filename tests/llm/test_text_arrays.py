"""Test the array helpers and sequence alignment against pure Python references."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionbook.llm.alignment import (
    SubsequenceMatcher,
    longest_increasing_subsequence,
    patience_alignment,
)
from sessionbook.llm.arrays import counts_to_offsets, sum_rows
from sessionbook.llm.words import (
    Vocabulary,
    iter_chunk_slices,
    hash_ngrams,
    split_terms,
    split_words,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, split

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
word_ids = st.lists(st.integers(0, 6), max_size=12)


def decode_words(words):
    decoded = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    return [decoded[start:end] for start, end in pairwise(words.bounds)]


@deterministic_settings
@given(
    st.lists(
        st.none()
        | st.text("aaaaaaaab\x00é \n", max_size=40)
        | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(words) == [split(text) for text in texts]
    flat_words = sum(decode_words(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_split_terms_lowercases_and_strips_punctuation():
    terms = split_terms(pa.array(["«Été» “V2.0”—漢字。x"]))
    assert decode_words(terms) == [["été", "v2", "0", "漢字", "x"]]


def test_ngram_hashes_are_position_independent():
    hashes = split_words(pa.array(["a b c b a b c"])).hashes()
    ngram_hashes = hash_ngrams(hashes, np.arange(5), 3).tolist()
    assert ngram_hashes[0] == ngram_hashes[4] and len(set(ngram_hashes)) == 4


def test_chunks_cover_every_row_once():
    texts = pa.array(["x" * 700_000, None, *["short"] * 5_000])
    chunk_rows = [list(range(len(texts)))[chunk] for chunk in iter_chunk_slices(texts)]
    assert len(chunk_rows) > 2 and sum(chunk_rows, []) == list(range(len(texts)))


def test_vocabulary_assigns_ids_only_to_known_hashes():
    known_hashes, query_hashes = (
        np.array(values, np.uint64) for values in ([2**63, 7, 7], [8, 2**63, 7, 0])
    )
    assert Vocabulary(known_hashes).ids(query_hashes).tolist() == [-1, 1, 0, -1]
    assert Vocabulary(known_hashes[:0]).ids(query_hashes).tolist() == [-1] * 4


def test_sum_rows_handles_empty_short_and_long_segments():
    rng = np.random.default_rng(0)
    offsets = counts_to_offsets([0, 3, 2_000, 0, 33, 1, 0])
    matrix = rng.integers(0, 9, (50, 4))
    row_indices = rng.integers(0, 50, offsets[-1])
    expected = [
        matrix[row_indices[start:end]].sum(axis=0) for start, end in pairwise(offsets)
    ]
    assert (sum_rows(matrix, row_indices, offsets) == expected).all()


def common_length(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        previous_row = row[:]
        for j, other in enumerate(second):
            row[j + 1] = (
                previous_row[j] + 1
                if word == other
                else max(row[j], previous_row[j + 1])
            )
    return row[-1]


@deterministic_settings
@given(word_ids, word_ids)
def test_lcs_length_matches_dynamic_programming_and_alignment_is_valid(template, text):
    assert SubsequenceMatcher(template).common_length(text) == common_length(
        template, text
    )
    pairs = patience_alignment(template, text)
    assert all(template[i] == text[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in combinations(pairs, 2))
    assert len(patience_alignment(template, template)) == len(template)


@deterministic_settings
@given(st.permutations(range(9)))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    assert len(
        longest_increasing_subsequence(list(enumerate(values)))
    ) == common_length(values, sorted(values))


def test_repeated_words_are_aligned_between_anchors():
    template = "x the A y the z B the w".split()
    text = "the q A q the q B q the".split()
    assert patience_alignment(template, text) == [
        (1, 0),
        (2, 2),
        (4, 4),
        (6, 6),
        (7, 8),
    ]
