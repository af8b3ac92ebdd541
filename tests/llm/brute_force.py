"""Brute-force, all-pairs reference implementations for validating the operators."""

import re
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    """Return a text's word n-grams; non-empty text shorter than ``width`` yields one shingle."""
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def jaccard_pairs(
    sets: list[set], threshold: str = "0.75"
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every pair at or above the threshold."""
    indexed_pairs = combinations(enumerate(sets), 2)
    overlaps = ((i, j, len(a & b), len(a) + len(b)) for (i, a), (j, b) in indexed_pairs)
    cutoff = Fraction(threshold)
    return {
        (i, j): n / (total - n)
        for i, j, n, total in overlaps
        if n and n >= cutoff * (total - n)
    }
