"""Top-k inner product search over one shard with the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Each dimension has a list of the shard's vectors, sorted by that component. Query weights can be positive or negative,
so the lists are scanned sequentially from both ends, and every unread component lies between the next low and high
entries of its list. This gives a lower and an upper bound on each score. A vector is pruned when its upper bound falls
below the k-th largest lower bound, and a query terminates once only k candidates remain. Exact scores are computed only
for those candidates.

All queries in a block scan the same entries, so their bounds are computed as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BOUNDS_BATCH_SIZE = 1 << 19
_EXACT_DOUBLE_LIMIT = 2**52


class SortedLists:
    """Per-dimension sorted lists for one shard of integer vectors. Ids must be unique and in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        n_rows, n_dimensions = vectors.shape
        order = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, order, axis=0)
        # A component's depth is its zero-based position from the nearer end of its sorted list.
        self._depth_of = np.empty(vectors.shape, np.int32)
        self._depth_of[order, np.arange(n_dimensions)] = np.minimum(
            np.arange(n_rows), np.arange(n_rows)[::-1]
        )[:, None]

    @property
    def n_dimensions(self) -> int:
        return self._vectors.shape[1]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(query id, vector id, score)`` arrays of each query's top ``k`` vectors, one query block at a time."""
        block_size = max(1, _BOUNDS_BATCH_SIZE // len(self._ids))
        for start in range(0, len(queries), block_size):
            block_ids = query_ids[start : start + block_size]
            block = queries[start : start + block_size]
            is_excluded = (block_ids[:, None] == self._ids) & skip_own
            weights = block.astype(self._exact_type(block))
            query_idx, row_idx, _ = self.winners(weights, is_excluded, k)
            scores = (
                weights[query_idx] * self._vectors[row_idx].astype(weights.dtype)
            ).sum(axis=1)
            yield block_ids[query_idx], self._ids[row_idx], scores.astype(np.int64)

    def winners(
        self, weights: np.ndarray, is_excluded: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query index, row index, scan depth)`` arrays for each query's top ``k`` non-excluded rows."""
        n_rows = len(self._ids)
        active_queries = np.arange(len(weights))
        active_rows = np.arange(n_rows)
        is_candidate = ~is_excluded
        results = []
        for depth in self._depths():
            if depth:
                lower, upper = self._bounds(weights[active_queries], active_rows, depth)
                lower[~is_candidate] = -np.inf
                lower.partition(-k, axis=1)
                is_candidate &= upper >= lower[:, [-k]]
            is_done = np.count_nonzero(is_candidate, axis=1) <= k
            query_idx, row_idx = np.nonzero(is_candidate[is_done])
            results.append(
                (
                    active_queries[is_done][query_idx],
                    active_rows[row_idx],
                    np.full(len(row_idx), depth),
                )
            )
            if is_done.all():
                break
            row_mask = is_candidate[~is_done].any(axis=0)
            active_queries = active_queries[~is_done]
            active_rows = active_rows[row_mask]
            is_candidate = is_candidate[~is_done][:, row_mask]
        return tuple(map(np.concatenate, zip(*results)))

    def _depths(self) -> Iterator[int]:
        """Yield the scan depths at which bounds are checked. Each step scans half of the remaining entries."""
        remaining = max_depth = (len(self._ids) + 1) // 2
        yield 0
        while remaining:
            remaining //= 2
            yield max_depth - remaining

    def _bounds(
        self, weights: np.ndarray, rows: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on ``score * n_rows - row``, a sort key that breaks score ties by id."""
        n_rows, dtype = len(self._ids), weights.dtype
        is_read = self._depth_of[rows] < depth
        components = self._vectors[rows]
        next_low = self._values[min(depth, n_rows - 1)]
        next_high = self._values[max(n_rows - 1 - depth, 0)]
        min_values = np.where(is_read, components, next_low)
        max_values = np.where(is_read, components, next_high)
        component_bounds = (
            np.hstack([min_values, max_values, -rows[:, None]]).astype(dtype).T
        )
        pos_weights = np.maximum(weights, 0) * n_rows
        neg_weights = np.minimum(weights, 0) * n_rows
        ones = np.ones((len(weights), 1), dtype)
        return (
            np.hstack([pos_weights, neg_weights, ones]) @ component_bounds,
            np.hstack([neg_weights, pos_weights, ones]) @ component_bounds,
        )

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return ``float`` if doubles represent every bound exactly, otherwise ``object`` to use Python integers."""
        max_abs_components = np.abs(self._values[[0, -1]].astype(float)).max(axis=0)
        max_abs_score = (np.abs(queries.astype(float)) @ max_abs_components).max()
        return (
            float
            if (max_abs_score + 1) * len(self._ids) < _EXACT_DOUBLE_LIMIT
            else object
        )
