"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align_words(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Return index pairs of matching words, in increasing order on both sides.

    Words that occur once on each side are anchors, and their longest common subsequence is kept.
    Each gap between anchors is aligned the same way, since a word that repeats in the full sequence
    may be unique within the gap. In a gap without anchors, equal first or last words are aligned.
    """
    aligned = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_span, right_span = gaps.pop()
        if not left_span or not right_span:
            continue
        left_index, right_index = _index_unique_words(
            left, left_span
        ), _index_unique_words(right, right_span)
        unique_matches = [
            (i, right_index[word])
            for word, i in left_index.items()
            if word in right_index
        ]
        end_matches = [
            (left_span[end], right_span[end])
            for end in (0, -1)
            if left[left_span[end]] == right[right_span[end]]
        ]
        if (
            anchors := find_longest_increasing_subsequence(unique_matches)
            or end_matches[:1]
        ):
            aligned += anchors
            boundaries = [
                (left_span.start - 1, right_span.start - 1),
                *anchors,
                (left_span.stop, right_span.stop),
            ]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in pairwise(boundaries)
            ]
    return sorted(aligned)


def find_longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence whose second elements increase, using patience sorting."""
    pile_tops, predecessors = [], []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _index_unique_words(words: Sequence[str], span: range) -> dict[str, int]:
    positions = {}
    for i in span:
        positions[words[i]] = None if words[i] in positions else i
    return {word: i for word, i in positions.items() if i is not None}
