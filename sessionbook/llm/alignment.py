"""Alignment algorithms for pairs of short word id sequences."""

from bisect import bisect_left
from collections.abc import Sequence

PositionPair = tuple[int, int]


def patience_alignment(
    template: Sequence[int], text: Sequence[int]
) -> list[PositionPair]:
    """Return matching positions in template and text, ascending in both, using patience diff.

    Words that occur exactly once in each are anchors. The longest increasing subsequence of anchors
    is matched, then the gaps between them, where more words are unique, are aligned recursively.
    A gap without anchors matches only its common prefix and suffix.
    """
    matches = []
    gaps = [(range(len(template)), range(len(text)))]
    while gaps:
        left, right = gaps.pop()
        if not left or not right:
            continue
        left_unique, right_unique = _unique_positions(
            template, left
        ), _unique_positions(text, right)
        candidates = [
            (i, right_unique[word])
            for word, i in left_unique.items()
            if word in right_unique
        ]
        anchors = longest_increasing_subsequence(candidates) or _match_common_suffix(
            template, text, left, right
        )
        matches += anchors
        if anchors:
            edges = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in zip(edges, edges[1:])
            ]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[PositionPair]) -> list[PositionPair]:
    """Return a longest subsequence of pairs with increasing second values, by patience sorting."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


class SubsequenceMatcher:
    """Bit-parallel longest common subsequence (LCS) matcher, with one bit per pattern word."""

    def __init__(self, pattern: Sequence[int]):
        self._length = len(pattern)
        self._masks: dict[int, int] = {}
        for position, word in enumerate(pattern):
            self._masks[word] = self._masks.get(word, 0) | 1 << position

    def common_length(self, text: Sequence[int]) -> int:
        """Return the length of the longest common subsequence of the pattern and the text."""
        full_mask = unmatched = (1 << self._length) - 1
        for mask in filter(None, map(self._masks.get, text)):
            matches = unmatched & mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return self._length - unmatched.bit_count()


def _unique_positions(words: Sequence[int], span: range) -> dict[int, int]:
    positions = {}
    for position in span:
        positions[words[position]] = -1 if words[position] in positions else position
    return {word: position for word, position in positions.items() if position >= 0}


def _match_common_suffix(
    template: Sequence[int], text: Sequence[int], left: range, right: range
) -> list[PositionPair]:
    for i, j in ((left[0], right[0]), (left[-1], right[-1])):
        if template[i] == text[j]:
            return [(i, j)]
    return []
