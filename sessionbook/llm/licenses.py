"""License detection: match documents against license templates using patience alignment."""

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from sessionbook.llm.alignment import patience_alignment
from sessionbook.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from sessionbook.llm.frames import Columns, with_computed_columns
from sessionbook.llm.license_templates import TEMPLATES, LicenseTemplate
from sessionbook.llm.words import Vocabulary, Words, hash_ngrams, split_terms

_SCHEMA = """
    matches array<struct<license string, category string, coverage double, start int, end int>>"""

# Full license texts are located by n-grams of _RUN_WORDS words. A candidate region needs at least
# _MIN_RUNS hits, at most _MAX_GAP words apart, and is padded by _MARGIN words per side to align it.
_RUN_WORDS = 5
_MIN_RUNS = 8
_MAX_GAP = 500
_MARGIN = 20


class LicenseMatch(NamedTuple):
    """A template match covering the word range ``start:end`` of a text."""

    license: str
    category: str
    coverage: float
    start: int
    end: int


ScoredMatch = tuple[int, LicenseMatch]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    min_quoted_words: int = 100,
) -> DataFrame:
    """Add ranked ``matches`` and the top match's ``license``, ``category`` and ``coverage``.

    Coverage is the fraction of a template's words that align with the text, ignoring case and
    punctuation. A notice must reach ``min_coverage`` within a window 1.5 times its length. A full
    license text needs ``min_quoted_words`` aligned words, so half a license is reported with half
    the coverage. When matches overlap, the highest score (matched words minus missing and inserted
    words) is kept. Ties are broken by higher coverage, then by template order.

    Texts with no match, including null and empty texts, get a null license and coverage 0. Each row
    is scanned independently and in full, without a shuffle.
    """
    best_match = get("matches", 0)
    scanner = LicenseScanner(templates, min_coverage, min_quoted_words)
    return with_computed_columns(docs, scanner.scan, _SCHEMA).withColumns(
        {
            "license": best_match["license"],
            "category": best_match["category"],
            "coverage": coalesce(best_match["coverage"], lit(0.0)),
        }
    )


class LicenseScanner:
    """Finds license notices and full license texts, keeping the best non-overlapping matches."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_coverage: float,
        min_quoted_words: int,
    ):
        if not _tokenize_templates(templates).counts.all():
            raise ValueError("a license template has no words")
        self._finders = (
            _FullTextMatcher(
                [template for template in templates if template.whole], min_quoted_words
            ),
            _NoticeMatcher(
                [template for template in templates if not template.whole], min_coverage
            ),
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Return the ``matches`` column for a batch of texts."""
        tokens = split_terms(texts)
        matches_by_row = [[] for _ in range(len(texts))]
        hashes = tokens.hashes()
        for row, scored_match in chain(
            *(matcher.find(hashes, tokens.bounds) for matcher in self._finders)
        ):
            matches_by_row[row].append(scored_match)
        return {
            "matches": [
                _drop_overlapping_matches(row_matches) for row_matches in matches_by_row
            ]
        }


class _FullTextMatcher:
    """Matches long templates by finding regions of shared n-grams and aligning each region once."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_words: int):
        tokens = _tokenize_templates(templates)
        self._names = [template[:2] for template in templates]
        self._words = tokens.hashes()
        self._bounds = tokens.bounds
        self._min_words = min_words
        positions, ngrams = _runs(self._words, self._bounds)
        self._runs = Vocabulary(ngrams)
        # Index only n-grams that are unique within a template, since repeats have no single position.
        keys = (
            self._runs.ids(ngrams) * len(templates)
            + offsets_to_row_indices(self._bounds)[positions]
        )
        keys, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._places = positions[first_indices[counts == 1]]
        boundary_keys = np.arange(len(self._runs) + 1) * len(templates)
        self._place_bounds = np.searchsorted(keys[counts == 1], boundary_keys)

    def find(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ScoredMatch]]:
        starts, ngrams = _runs(words, offsets)
        ngrams = self._runs.ids(ngrams)
        starts = starts[ngrams >= 0]
        ngrams = ngrams[ngrams >= 0]
        counts = np.diff(self._place_bounds)[ngrams]
        text_positions = np.repeat(starts, counts)
        template_positions = self._places[
            concat_ranges(self._place_bounds[ngrams], counts)
        ]
        rows = np.searchsorted(offsets, text_positions, "right") - 1
        template_ids = np.searchsorted(self._bounds, template_positions, "right") - 1
        hits = np.stack([rows, template_ids, text_positions, template_positions])[
            :, np.lexsort([template_ids, rows])
        ]
        # An isolated hit could split a match in two, so build regions only from dense runs of hits.
        dense_hits = np.hstack([hits[:, :0], *_regions(hits, _MARGIN)])
        for region in _regions(dense_hits, _MAX_GAP):
            row, template_id = region[:2, 0]
            text_words = words[offsets[row] : offsets[row + 1]]
            spans = region[2:, [0, -1]] - [[offsets[row]], [self._bounds[template_id]]]
            if scored_match := self._aligned(
                template_id, text_words, *(spans + [0, _RUN_WORDS]).tolist()
            ):
                yield row, scored_match

    def _aligned(
        self,
        template_id: int,
        text_words: np.ndarray,
        text_span: list[int],
        template_span: list[int],
    ) -> ScoredMatch | None:
        template_words = self._words[
            self._bounds[template_id] : self._bounds[template_id + 1]
        ]
        left_pad = min(_MARGIN, template_span[0], text_span[0])
        right_pad = min(_MARGIN, len(template_words) - template_span[1])
        start = text_span[0] - left_pad
        excerpt = template_words[
            template_span[0] - left_pad : template_span[1] + right_pad
        ]
        pairs = patience_alignment(
            excerpt.tolist(), text_words[start : text_span[1] + right_pad].tolist()
        )
        if len(pairs) < max(min(self._min_words, len(template_words)), 1):
            return None
        (template_first, text_first), (template_last, text_last) = pairs[0], pairs[-1]
        score = (
            3 * len(pairs)
            - (template_last - template_first + 1)
            - (text_last - text_first + 1)
        )
        coverage = len(pairs) / len(template_words)
        return score, LicenseMatch(
            *self._names[template_id],
            coverage,
            start + text_first,
            start + text_last + 1,
        )


class _NoticeMatcher:
    """Matches short templates, aligning only where word counts can meet the minimum coverage."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = tuple(templates)
        tokens = _tokenize_templates(templates)
        self._vocabulary = Vocabulary(tokens.hashes())
        self._words = [self._ids(template.text) for template in templates]
        self._required = [set(self._ids(template.required)) for template in templates]
        self._needed = (
            np.ceil(min_coverage * tokens.counts - 1e-9).astype(int).clip(min=1)
        )
        self._uses = np.zeros((len(self._vocabulary), len(templates)), np.float32)
        np.add.at(
            self._uses,
            (
                self._vocabulary.ids(tokens.hashes()),
                offsets_to_row_indices(tokens.bounds),
            ),
            1,
        )
        self._requires = np.zeros_like(self._uses)
        for template_id, required_words in enumerate(self._required):
            self._requires[list(required_words), template_id] = 1

    def find(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ScoredMatch]]:
        word_ids = self._vocabulary.ids(words)
        known_positions = np.flatnonzero(word_ids >= 0)
        has_word = np.zeros((len(offsets) - 1, len(self._vocabulary)), np.float32)
        has_word[
            offsets_to_row_indices(offsets)[known_positions], word_ids[known_positions]
        ] = 1
        is_candidate = (has_word @ self._uses >= self._needed) & (
            (1 - has_word) @ self._requires == 0
        )
        for row, template_id in np.argwhere(is_candidate):
            for scored_match in self._aligned(
                template_id, word_ids[offsets[row] : offsets[row + 1]]
            ):
                yield row, scored_match

    def _aligned(self, template_id: int, word_ids: np.ndarray) -> Iterator[ScoredMatch]:
        """Yield ``(score, match)`` for each matching window that starts at a template word."""
        template_words = self._words[template_id]
        min_matched = self._needed[template_id]
        spdx_id, category = self._templates[template_id][:2]
        hits = np.flatnonzero(np.append(self._uses[:, template_id], 0)[word_ids])
        window_size = 3 * len(template_words) // 2
        has_enough_hits = (
            np.searchsorted(hits, hits + window_size) - np.arange(len(hits))
            >= min_matched
        )
        skip_until = 0
        for start in hits[has_enough_hits].tolist():
            if start < skip_until:
                continue
            pairs = patience_alignment(
                template_words, word_ids[start : start + window_size].tolist()
            )
            if len(pairs) >= min_matched and self._required[template_id] <= {
                template_words[i] for i, _ in pairs
            }:
                match_start = start + pairs[0][1]
                match_end = start + pairs[-1][1] + 1
                score = 3 * len(pairs) - len(template_words) - (match_end - match_start)
                skip_until = match_end if score == len(template_words) else skip_until
                yield score, LicenseMatch(
                    spdx_id,
                    category,
                    len(pairs) / len(template_words),
                    match_start,
                    match_end,
                )

    def _ids(self, text: str) -> list[int]:
        return self._vocabulary.ids(split_terms(pa.array([text])).hashes()).tolist()


def _tokenize_templates(templates: Sequence[LicenseTemplate]) -> Words:
    return split_terms(pa.array([template.text for template in templates], pa.string()))


def _runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every word n-gram within each text."""
    starts = concat_ranges(
        offsets[:-1], (np.diff(offsets) - _RUN_WORDS + 1).clip(min=0)
    )
    return starts, hash_ngrams(words, starts, _RUN_WORDS)


def _regions(hits: np.ndarray, max_gap: int) -> list[np.ndarray]:
    """Split hits into regions in which the text and template positions advance together.

    Each column of ``hits`` is (row, template, text position, template position). Regions with fewer
    than ``_MIN_RUNS`` hits are dropped.
    """
    gaps = np.diff(hits[2:], prepend=0)
    is_boundary = ((gaps <= 0) | (gaps > max_gap)).any(axis=0)
    regions = np.split(
        hits, find_run_starts(*hits[:2], np.cumsum(is_boundary))[1:], axis=1
    )
    return [region for region in regions if region.shape[1] >= _MIN_RUNS]


def _drop_overlapping_matches(scored_matches: list[ScoredMatch]) -> list[LicenseMatch]:
    selected, covered_positions = [], set()
    for _, match in sorted(
        scored_matches, key=lambda entry: (-entry[0], -entry[1].coverage)
    ):
        if covered_positions.isdisjoint(range(match.start, match.end)):
            covered_positions.update(range(match.start, match.end))
            selected.append(match)
    return selected
