"""A hierarchical index in Gray code order for linking near-duplicate fingerprints within a task's buckets.

Neighbours in Gray order share many bits. Each tree node stores the bits that are common to all fingerprints in its
subtree and not already stored by its parent. A search accumulates the Hamming distance as it descends and prunes a
subtree as soon as the maximum distance is exceeded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cellfade.llm.words import concat_ranges

_FANOUT = 4
_SEARCH_STEP = 1 << 14


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the position of each 64-bit value in the reflected binary (Gray) code."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    return rank


@dataclass
class _Level:
    """One tree level: each node's shared bits, child range on the level below and last fingerprint index."""

    pattern: np.ndarray
    mask: np.ndarray
    last_leaf: np.ndarray
    first_child: np.ndarray | None = None
    n_children: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per bucket. ``sizes`` gives the number of consecutive fingerprints in each bucket."""

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray):
        self.buckets = np.repeat(np.arange(len(sizes)), sizes)
        self.fingerprints = fingerprints[
            np.lexsort((gray_rank(fingerprints), self.buckets))
        ]
        all_set = any_set = self.fingerprints
        self.levels = [
            _Level(all_set, ~np.zeros_like(all_set), np.arange(len(all_set)))
        ]
        while sizes.max(initial=0) > 1:
            children = self.levels[-1]
            starts = np.flatnonzero(concat_ranges(0, sizes) % _FANOUT == 0)
            n_children = np.diff(starts, append=len(all_set))
            all_set = np.bitwise_and.reduceat(all_set, starts)
            any_set = np.bitwise_or.reduceat(any_set, starts)
            shared = ~(all_set ^ any_set)
            children.mask &= ~np.repeat(shared, n_children)
            self.levels.append(
                _Level(
                    all_set,
                    shared,
                    children.last_leaf[starts + n_children - 1],
                    starts,
                    n_children,
                )
            )
            sizes = -(-sizes // _FANOUT)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each same-bucket pair within ``max_distance`` bits exactly once, in bounded batches."""
        queries = np.arange(len(self.fingerprints))
        stack = [
            (
                len(self.levels) - 1,
                queries,
                self.buckets,
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > _SEARCH_STEP:
                stack.append((height, *(values[_SEARCH_STEP:] for values in frontier)))
            queries, nodes, distances = (values[:_SEARCH_STEP] for values in frontier)
            level = self.levels[height]
            diff_bits = (
                self.fingerprints[queries] ^ level.pattern[nodes]
            ) & level.mask[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distances <= max_distance) & (level.last_leaf[nodes] > queries)
            )
            queries = queries[candidates]
            nodes = nodes[candidates]
            distances = distances[candidates]
            if len(candidates) and height == 0:
                yield queries, nodes
            elif len(candidates):
                counts = level.n_children[nodes]
                children = concat_ranges(level.first_child[nodes], counts)
                stack.append(
                    (
                        height - 1,
                        np.repeat(queries, counts),
                        children,
                        np.repeat(distances, counts),
                    )
                )

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per fingerprint, to the minimum of its local component, preserving connectivity."""
        distinct, vertex_ids = np.unique(
            self.fingerprints.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(distinct))
        for left, right in self.close_pairs(max_distance):
            left, right = vertex_ids[left], vertex_ids[right]
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
        non_root = roots != np.arange(len(distinct))
        return distinct[non_root], distinct[roots[non_root]]
