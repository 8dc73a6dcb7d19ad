"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, 1993).

Each node has a vantage point and a radius. Fingerprints within the radius belong to its inner child, and the rest to
its outer child. By the triangle inequality, a query at distance ``m`` from the other side of the radius is at least
``m`` from every fingerprint on that side, so that child is pruned if ``m`` exceeds the maximum search distance.

Distances over all 64 bits concentrate around 32, so with that bound alone the number of visited leaves grows 1.4x per
level. Each level therefore measures distance on its own block of bits. Distances on disjoint blocks are additive, and
so are their lower bounds: each boundary a query crosses consumes part of its distance budget, leaving only the
remainder (the *slack*) for the levels below. With a maximum distance of 2, the number of visited leaves is then
quadratic in the depth. A node whose block does not split its points evenly, as in a cluster of near-duplicates, falls
back to all bits.

The tree is complete, with the children of node ``i`` at ``2i`` and ``2i + 1`` of the next level. This allows both
construction and search to be vectorized with NumPy, one level at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from pricewright.llm.batches import sizes_to_offsets, get_parent_indices

_ALL_BITS = -1
_DISTANCES = 65
_VANTAGE_TRIALS = 3
_LEAF_SIZE = 16
# Allowed imbalance of a block split, as a fraction of the node's points, on top of sampling noise.
_UNEVENNESS = 0.1
# Maximum number of (query, node) or (query, fingerprint) pairs per search batch.
_FRONTIER = 1 << 18


def hamming_distance(
    a: np.ndarray, b: np.ndarray, mask: np.ndarray | int = _ALL_BITS
) -> np.ndarray:
    return np.bitwise_count(((a ^ b) & mask).view(np.uint64)).astype(np.int16)


def compute_tree_depth(n_points: int) -> int:
    """Return the number of levels needed to partition ``n_points`` into leaves of the target size."""
    return math.ceil(math.log2(max(1, n_points / _LEAF_SIZE)))


def build_block_masks(depth: int) -> np.ndarray:
    """Return one disjoint bitmask per level. Widths are odd, since only then can a radius split random bits evenly."""
    n_pairs, n_wider = divmod((64 - depth) // 2, max(depth, 1))
    offsets = accumulate(
        (1 + 2 * (n_pairs + (level < n_wider)) for level in range(depth)), initial=0
    )
    return np.array(
        [2**end - 2**start for start, end in pairwise(offsets)], np.uint64
    ).view(np.int64)


@dataclass(frozen=True)
class _Level:
    """The vantage point, radius and distance bitmask of each node in one tree level."""

    vantage: np.ndarray
    radius: np.ndarray
    bits: np.ndarray

    def beyond(self, points: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return each point's signed distance from its node's radius, positive if the point is outside."""
        return (
            hamming_distance(points, self.vantage[node_ids], self.bits[node_ids])
            - self.radius[node_ids]
        )


@dataclass(frozen=True)
class VantageTree:
    levels: list[_Level]

    @classmethod
    def build(
        cls, points: np.ndarray, blocks: np.ndarray, max_distance: int
    ) -> VantageTree:
        """Build one level per block, splitting each node at the median distance from its best sampled vantage point."""
        rng = np.random.default_rng(0)
        levels, node_ids = [], np.zeros(len(points), np.int64)
        for depth, block in enumerate(blocks):
            trial_masks = [block, _ALL_BITS] * _VANTAGE_TRIALS
            trials = [
                _try_split(points, node_ids, 2**depth, mask, max_distance, rng)
                for mask in trial_masks
            ]
            vantages, radii, costs = map(np.array, zip(*trials))
            best = costs.argmin(axis=0)
            level_nodes = np.arange(2**depth)
            levels.append(
                _Level(
                    vantages[best, level_nodes],
                    radii[best, level_nodes],
                    np.array(trial_masks)[best],
                )
            )
            node_ids = 2 * node_ids + (levels[-1].beyond(points, node_ids) > 0)
        return cls(levels)

    @property
    def n_leaves(self) -> int:
        return 2 ** len(self.levels)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(len(points), np.int64)
        for level in self.levels:
            node_ids = 2 * node_ids + (level.beyond(points, node_ids) > 0)
        return node_ids

    def leaves_near(
        self, queries: np.ndarray, max_distance: int, slack: np.ndarray | int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of ``(query, leaf, remaining slack)`` for every leaf that may contain a neighbour.

        A neighbour differs in at most ``max_distance`` bits, of which at most ``slack`` lie in this tree's blocks.
        """
        stack = [
            (
                0,
                queries,
                np.zeros(len(queries), np.int64),
                np.full(len(queries), slack, np.int16),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            query, node, budget = frontier
            if len(query) > _FRONTIER:
                stack += [
                    (depth, *half)
                    for half in zip(*(np.array_split(array, 2) for array in frontier))
                ]
            elif depth == len(self.levels):
                yield query, node, budget
            else:
                level = self.levels[depth]
                margin = level.beyond(query, node)
                uses_block = level.bits[node] != _ALL_BITS
                near_child = 2 * node + (margin > 0)
                far_distance = np.maximum(margin, 1 - margin)
                far_budget = budget - far_distance * uses_block
                far_idx = np.flatnonzero(
                    (far_distance <= max_distance) & (far_budget >= 0)
                )
                branches = (
                    (query, query[far_idx]),
                    (near_child, near_child[far_idx] ^ 1),
                    (budget, far_budget[far_idx]),
                )
                stack.append((depth + 1, *map(np.concatenate, branches)))


class VantageIndex:
    """A radius-search index of distinct fingerprints, sorted by leaf of its own vantage-point tree.

    When nested under a leaf of another tree, the index takes the unused ``blocks`` and queries pass their remaining
    slack.
    """

    def __init__(
        self, points: np.ndarray, max_distance: int, blocks: np.ndarray | None = None
    ) -> None:
        depth = compute_tree_depth(len(points))
        blocks = (
            build_block_masks(depth)
            if blocks is None
            else np.append(blocks, np.full(depth, _ALL_BITS))[:depth]
        )
        self._reach = max_distance
        self._tree = VantageTree.build(points, blocks, max_distance)
        leaf_ids = self._tree.leaf_of(points)
        self._points = points[np.argsort(leaf_ids, kind="stable")]
        self._bounds = sizes_to_offsets(
            np.bincount(leaf_ids, minlength=self._tree.n_leaves)
        )

    def neighbours(
        self, queries: np.ndarray, slack: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of ``(query, point)`` for exactly the pairs within the maximum distance."""
        for query, leaf, _ in self._tree.leaves_near(
            queries, self._reach, self._reach if slack is None else slack
        ):
            leaf_sizes = self._bounds[leaf + 1] - self._bounds[leaf]
            batch_starts = (
                np.flatnonzero(np.diff(np.cumsum(leaf_sizes) // _FRONTIER)) + 1
            )
            for batch in np.split(np.arange(len(leaf)), batch_starts):
                offsets = sizes_to_offsets(leaf_sizes[batch])
                parent_idx = get_parent_indices(offsets)
                repeated_queries = query[batch][parent_idx]
                candidates = self._points[
                    np.arange(offsets[-1])
                    + (self._bounds[leaf[batch]] - offsets[:-1])[parent_idx]
                ]
                is_match = hamming_distance(repeated_queries, candidates) <= self._reach
                yield repeated_queries[is_match], candidates[is_match]


def _try_split(
    points: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    mask: int,
    max_distance: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a randomly sampled vantage point, the median radius under ``mask``, and the split cost for each node.

    For a split over all bits, the cost is the number of pairs a search would still compare. A block split costs less
    than any all-bits split if it is balanced, and more if it is not.
    """
    vantage = np.zeros(n_nodes, np.int64)
    order = rng.permutation(len(points))
    vantage[node_ids[order]] = points[order]
    counts = np.bincount(
        node_ids * _DISTANCES + hamming_distance(points, vantage[node_ids], mask),
        minlength=n_nodes * _DISTANCES,
    )
    cumulative_counts = counts.reshape(n_nodes, _DISTANCES).cumsum(axis=1)
    total = cumulative_counts[:, -1]
    radius = np.abs(2 * cumulative_counts - total[:, None]).argmin(axis=1)

    def count_within(distance: np.ndarray) -> np.ndarray:
        return cumulative_counts[np.arange(n_nodes), distance.clip(0, _DISTANCES - 1)]

    n_inner = count_within(radius)
    n_outer = total - count_within(radius)
    if mask == _ALL_BITS:
        cost = n_inner * count_within(radius + max_distance) + n_outer * (
            total - count_within(radius - max_distance)
        )
    else:
        excess_imbalance = np.abs(n_inner - n_outer) - (
            _UNEVENNESS * total + 2 * np.sqrt(total)
        )
        cost = np.where(excess_imbalance <= 0, excess_imbalance, np.inf)
    return vantage, radius.astype(np.int16), cost
