"""Array-based regression trees with vectorized traversal over batches of rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise, zip_longest
from operator import iand, itemgetter
from typing import NamedTuple

import numpy as np

_BIN_BITS = 32
_EVERY_BIN = 2**_BIN_BITS - 1
_MOST_GRID_CELLS = 100_000
# Bitmask traversal starts from at most 16 nodes and encodes up to 64 descendants of each in one integer.
_LEVELS_ABOVE_SIEVE, _SIEVE_LEVELS = 4, 6
# Descending one level costs about as much as bitmask lookups for this many features.
_FEATURES_PER_LEVEL = 3
# State machine limits: the state count multiplies with each feature, and each state needs one bit per leaf.
_MOST_CHAIN_STEPS = 2
_MOST_CHAIN_LEAVES = 2_048
_MOST_CHAIN_ENTRIES = 1_000_000
# A task holds the state machines for all of its trees in memory at once.
_MOST_CHAIN_BYTES = 64 * 1024 * 1024


class Tree(NamedTuple):
    """A regression tree stored as parallel arrays with one entry per node, in breadth-first order.

    ``level_ends`` holds the cumulative node count per level. A row goes to node ``left`` if its bin for ``feature`` is
    at most ``last_left``, and to ``left + 1`` otherwise. Leaves point to themselves. ``gain`` is the reduction in
    squared error from a node's split.
    """

    feature: np.ndarray
    last_left: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    price: np.ndarray
    level_ends: np.ndarray

    @classmethod
    def root(cls, price: float) -> Tree:
        return cls._of_leaves(np.array([price]), np.array([1]))

    @classmethod
    def _of_leaves(cls, price: np.ndarray, level_ends: np.ndarray) -> Tree:
        n = len(price)
        return cls(
            np.zeros(n, np.int64),
            np.full(n, _EVERY_BIN),
            np.arange(n),
            np.zeros(n),
            price,
            level_ends,
        )

    @property
    def depth(self) -> int:
        return len(self.level_ends) - 1

    def level(self, depth: int) -> range:
        """Return the indices of the nodes at the given depth."""
        if depth > self.depth:
            return range(0)
        return range(self.level_ends[depth - 1] if depth else 0, self.level_ends[depth])

    def with_splits(self, splits: Mapping[str, np.ndarray]) -> Tree:
        """Return the tree extended by one level.

        ``splits`` holds the arrays ``(nodes, feature, last_left, gain, left_price, right_price)`` in node order.
        """
        nodes = splits["nodes"]
        if not len(nodes):
            return self
        price = np.append(
            self.price, np.column_stack([splits["left_price"], splits["right_price"]])
        )
        extended = self._resized(price, np.append(self.level_ends, len(price)))
        for name in ("feature", "last_left", "gain"):
            getattr(extended, name)[nodes] = splits[name]
        extended.left[nodes] = np.arange(len(self.price), len(price), 2)
        return extended

    def down_to(self, depth: int) -> Tree:
        """Return the tree truncated to ``depth``, equivalent to training on the same rows with that depth limit."""
        level_ends = self.level_ends[: depth + 1]
        return self._resized(self.price[: level_ends[-1]], level_ends)

    def _resized(self, price: np.ndarray, level_ends: np.ndarray) -> Tree:
        tree = self._of_leaves(price, level_ends)
        last_level_start = tree.level(tree.depth).start
        for name in ("feature", "last_left", "left", "gain"):
            getattr(tree, name)[:last_level_start] = getattr(self, name)[
                :last_level_start
            ]
        return tree

    def parents(self, depth: int) -> np.ndarray:
        """Return the indices of the internal nodes at the given depth."""
        nodes = np.array(self.level(depth), np.int64)
        return nodes[self.left[nodes] != nodes]

    def leaves(self) -> np.ndarray:
        """Return the indices of the leaf nodes."""
        return np.flatnonzero(self.left == np.arange(len(self.left)))

    def bin_ranges(self, feature: int, n_bins: int) -> np.ndarray:
        """Return the half-open range of ``feature`` bins that can reach each node, with shape ``(2, n_nodes)``."""
        ranges = np.repeat([[0], [n_bins]], len(self.price), axis=1)
        for depth in range(self.depth):
            nodes = self.parents(depth)
            ranges[:, self.left[nodes]] = ranges[:, self.left[nodes] + 1] = ranges[
                :, nodes
            ]
            nodes = nodes[self.feature[nodes] == feature]
            ranges[1, self.left[nodes]] = np.minimum(
                ranges[1, nodes], self.last_left[nodes] + 1
            )
            ranges[0, self.left[nodes] + 1] = np.maximum(
                ranges[0, nodes], self.last_left[nodes] + 1
            )
        return ranges

    def descend(self, bins: np.ndarray, nodes: np.ndarray, n_levels: int) -> np.ndarray:
        """Return the node each row reaches ``n_levels`` below ``nodes``. ``bins`` has shape ``(n_features, n_rows)``."""
        if not n_levels:
            return nodes
        flat_bins = bins.ravel()
        row_indices = np.arange(len(nodes))
        feature_offsets = self.feature * len(nodes)
        # Adding a bin greater than ``last_left`` carries into the high bits, which selects the right child.
        packed_splits = (self.left << _BIN_BITS) + (_EVERY_BIN - self.last_left)
        for _ in range(n_levels):
            offsets = feature_offsets.take(nodes, mode="wrap")
            offsets += row_indices
            nodes = packed_splits.take(nodes, mode="wrap")
            nodes += flat_bins.take(offsets, mode="wrap")
            nodes >>= _BIN_BITS
        return nodes

    def moves(self, n_features: int) -> np.ndarray:
        """Return each feature's cumulative contribution to the price along the path from the root to each node."""
        contributions = np.zeros((len(self.price), n_features))
        for depth in range(self.depth):
            nodes = self.parents(depth)
            for children in (self.left[nodes], self.left[nodes] + 1):
                contributions[children] = contributions[nodes]
                contributions[children, self.feature[nodes]] += (
                    self.price[children] - self.price[nodes]
                )
        return contributions

    def gain_shares(self, n_features: int) -> np.ndarray:
        """Return each feature's share of the total reduction in squared error."""
        gains = np.bincount(self.feature, self.gain, n_features)
        return gains / (gains.sum() or 1.0)


class Grid:
    """A partition of the binned feature space into cells, defined by per-feature split thresholds."""

    def __init__(self, cuts: Mapping[int, set[int]]) -> None:
        self.cuts = {
            feature: np.array(sorted(thresholds))
            for feature, thresholds in cuts.items()
        }
        self.size, self._cell_parts = 1, {}
        for feature, thresholds in self.cuts.items():
            self._cell_parts[feature] = (
                np.searchsorted(thresholds, np.arange(thresholds[-1] + 2)) * self.size
            ).astype(np.int32)
            self.size *= len(thresholds) + 1

    def corners(self) -> np.ndarray:
        """Return the bins of one representative row per cell, in the layout ``Tree.descend`` expects."""
        corners = np.zeros((max(self.cuts, default=0) + 1, self.size), np.int32)
        stride = 1
        for feature, thresholds in self.cuts.items():
            corners[feature].reshape(-1, len(thresholds) + 1, stride)[:] = np.append(
                thresholds, thresholds[-1] + 1
            )[:, None]
            stride *= len(thresholds) + 1
        return corners

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return the cell index of each row."""
        cells = np.zeros(bins.shape[1], np.int32)
        for feature, cell_offsets in self._cell_parts.items():
            cells += cell_offsets.take(bins[feature], mode="clip")
        return cells.astype(np.intp)


class BitmaskTraversal:
    """Traverses several levels below ``start_depth`` with one bitmask lookup per feature.

    Each possible end node is assigned a bit. The mask for a bin clears the bits of the nodes it rules out, so ANDing
    the masks leaves exactly one bit set. ``last_bins`` pairs each split feature with a bin above all its thresholds.
    """

    def __init__(
        self, tree: Tree, start_depth: int, last_bins: tuple[tuple[int, int], ...]
    ) -> None:
        tree = tree.down_to(start_depth + _SIEVE_LEVELS)
        self.depth = tree.depth
        self.last_bins = last_bins
        self.starts = tree.down_to(start_depth).leaves()
        # The high bits of a path hold the index of its start node, and each set low bit marks a right branch.
        paths = np.zeros(len(tree.price), np.int64)
        end_nodes = tree.leaves()
        paths[self.starts] = np.arange(len(self.starts)) << _SIEVE_LEVELS
        for depth in range(start_depth, tree.depth):
            nodes = tree.parents(depth)
            paths[tree.left[nodes]], paths[tree.left[nodes] + 1] = paths[nodes], paths[
                nodes
            ] + 2 ** (depth - start_depth)
        self.ends = np.zeros(len(self.starts) << _SIEVE_LEVELS, np.int64)
        self.ends[paths[end_nodes]] = end_nodes
        start, branches = np.divmod(paths[end_nodes], 2**_SIEVE_LEVELS)
        bits = np.left_shift(np.uint64(1), branches.astype(np.uint64))
        self._allowed = []
        for feature, last_bin in last_bins:
            lower, upper = tree.bin_ranges(feature, last_bin + 1)[:, end_nodes]
            toggles = np.zeros((last_bin + 2, 2**_LEVELS_ABOVE_SIEVE), np.uint64)
            np.bitwise_xor.at(toggles, (lower, start), bits)
            np.bitwise_xor.at(toggles, (np.maximum(lower, upper), start), bits)
            self._allowed.append(
                np.bitwise_xor.accumulate(toggles)
                .astype(np.min_scalar_type(bits.max()))
                .ravel()
            )

    def places(self, bins: np.ndarray) -> list[np.ndarray]:
        """Return the rows' offsets into each feature's mask table, valid for any traversal with these ``last_bins``."""
        return [
            bins[feature].astype(np.intp).clip(max=last_bin) << _LEVELS_ABOVE_SIEVE
            for feature, last_bin in self.last_bins
        ]

    def paths(self, start: np.ndarray, offsets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's index into ``ends``, given its index into ``starts``."""
        start = start.astype(np.intp)
        bit = reduce(
            iand,
            (
                masks.take(offset + start, mode="clip")
                for masks, offset in zip(self._allowed, offsets)
            ),
        )
        # Exactly one bit is set, so the float32 exponent gives its position.
        start <<= _SIEVE_LEVELS
        start += (bit.astype(np.float32).view(np.int32) >> 23) - 127
        return start


class LeafStateMachine:
    """Maps rows to leaves at any depth with one ``grid`` lookup plus one lookup per feature outside the grid.

    A state represents the leaves still reachable given the bins seen so far. It is stored as a row offset into the next
    transition table, where the bin selects the next state. The last table holds the leaf labels. The tables are larger
    than those of ``BitmaskTraversal``, so they pay off when one tree processes many rows at a time.
    """

    def __init__(self, grid: Grid, steps: Sequence[tuple[int, np.ndarray]]) -> None:
        self.grid = grid
        self._steps = steps[len(grid.cuts) :]
        self._starts, corners = 0, grid.corners()
        for feature, table in steps[: len(grid.cuts)]:
            self._starts = table.take(self._starts + corners[feature])

    @classmethod
    def for_all(
        cls, trees: Sequence[Tree], labels: Sequence[np.ndarray]
    ) -> list[LeafStateMachine]:
        """Build one state machine per tree, all sharing a single grid.

        Returns an empty list if grids alone are sufficient, there are too many features, or a table would be too large.
        """
        if all(_select_upper_levels(tree)[0] == tree.depth for tree in trees):
            return []
        grid_sizes, step_sizes = {}, {}
        for feature, last_bin in sorted(
            _get_last_bins(trees), key=itemgetter(1), reverse=True
        ):
            fits = math.prod(grid_sizes.values()) * (last_bin + 1) <= _MOST_GRID_CELLS
            (grid_sizes if fits else step_sizes)[feature] = last_bin + 1
        if not grid_sizes or len(step_sizes) > _MOST_CHAIN_STEPS:
            return []
        grid = Grid(
            {feature: set(range(n_bins - 1)) for feature, n_bins in grid_sizes.items()}
        )
        bin_counts = grid_sizes | dict(reversed(step_sizes.items()))
        machines = []
        n_bytes = 0
        for tree, tree_labels in zip(trees, labels, strict=True):
            tables = _build_transition_tables(tree, bin_counts, tree_labels)
            n_bytes += sum(table.nbytes for table in tables)
            if not tables or n_bytes > _MOST_CHAIN_BYTES:
                return []
            machines.append(cls(grid, list(zip(bin_counts, tables))))
        return machines

    def places(self, bins: np.ndarray) -> list[np.ndarray]:
        """Return the rows' column offsets into each transition table, valid for any state machine on this grid."""
        lookups = (
            (feature, _downcast(np.arange(table.shape[1])))
            for feature, table in self._steps
        )
        return [lookup.take(bins[feature], mode="clip") for feature, lookup in lookups]

    def leaves(
        self, bins: np.ndarray, cells: np.ndarray, offsets: Sequence[np.ndarray] = ()
    ) -> np.ndarray:
        """Return the leaf label for each row, given the rows' ``cells`` in ``grid``."""
        states = self._starts.take(cells, mode="clip")
        for (_, table), offset in zip(self._steps, offsets or self.places(bins)):
            states += offset
            states = table.take(states, mode="clip")
        return states


class LeafFinder:
    """Maps rows to leaves, resolving the tree's upper levels with one lookup in a grid of their split thresholds.

    Uses ``BitmaskTraversal`` when many levels remain. Leaves are reported by their entry in ``labels`` (one per node),
    or by node index if no labels are given.
    """

    def __init__(
        self,
        tree: Tree,
        grid: Grid | None = None,
        labels: np.ndarray | None = None,
        last_bins: tuple[tuple[int, int], ...] = (),
    ) -> None:
        last_bins = last_bins or _get_last_bins([tree])
        depth, cuts, use_bitmask = _plan_grid_levels(tree, last_bins)
        self.tree = tree
        self.grid = grid or Grid(cuts)
        self.sieve = BitmaskTraversal(tree, depth, last_bins) if use_bitmask else None
        nodes = tree.descend(
            self.grid.corners(), np.zeros(self.grid.size, np.int64), depth
        )
        if self.sieve:
            self._starts = _downcast(np.searchsorted(self.sieve.starts, nodes))
            depth, nodes = self.sieve.depth, self.sieve.ends
        self._levels_left = tree.depth - depth
        self._labels = (
            _downcast(np.arange(len(tree.price))) if labels is None else labels
        )
        self._found = _downcast(nodes) if self._levels_left else self._labels[nodes]

    @classmethod
    def sharing_grids(
        cls, trees: Sequence[Tree], labels: Sequence[np.ndarray] = ()
    ) -> list[LeafFinder]:
        """Build one finder per tree. Trees share a grid as long as their merged thresholds fit its size limit."""
        grid_cuts = []
        grid_ids = []
        last_bins = _get_last_bins(trees)
        for tree in trees:
            _, cuts, _ = _plan_grid_levels(tree, last_bins)
            candidates = enumerate(
                _merge_cuts(cuts, other_cuts) for other_cuts in [*grid_cuts, {}]
            )
            grid_id, merged = next(
                (grid_id, merged)
                for grid_id, merged in candidates
                if _fits_in_grid(merged)
            )
            grid_cuts[grid_id : grid_id + 1] = [merged]
            grid_ids.append(grid_id)
        grids = list(map(Grid, grid_cuts))
        return [
            cls(tree, grids[grid_id], tree_labels, last_bins)
            for tree, grid_id, tree_labels in zip_longest(trees, grid_ids, labels)
        ]

    def places(self, bins: np.ndarray) -> list[np.ndarray]:
        return self.sieve.places(bins) if self.sieve else []

    def leaves(
        self,
        bins: np.ndarray,
        cells: np.ndarray | None = None,
        offsets: Sequence[np.ndarray] = (),
    ) -> np.ndarray:
        """Return the leaf for each row. ``bins`` has the layout ``Tree.descend`` expects.

        The rows' grid ``cells`` and mask table ``offsets`` are computed if not provided.
        """
        indices = self.grid.cells(bins) if cells is None else cells
        if self.sieve:
            indices = self.sieve.paths(
                self._starts.take(indices, mode="clip"),
                offsets or self.sieve.places(bins),
            )
        result = self._found.take(indices, mode="clip")
        if not self._levels_left:
            return result
        return self._labels.take(
            self.tree.descend(bins, result.astype(np.int64), self._levels_left),
            mode="clip",
        )


def iter_leaves_by_tree(
    finders: Sequence[LeafFinder | LeafStateMachine], bins: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rows' leaves for each tree.

    ``finders`` must come from a single call to ``LeafFinder.sharing_grids`` or ``LeafStateMachine.for_all``. Cell
    indices are computed once per grid and cached until its last use. Table offsets are shared by all trees.
    """
    offsets = next(filter(None, (finder.places(bins) for finder in finders)), ())
    last_finder_by_grid = {finder.grid: finder for finder in finders}
    cells_by_grid = {}
    for finder in finders:
        if finder.grid not in cells_by_grid:
            cells_by_grid[finder.grid] = finder.grid.cells(bins)
        yield finder.leaves(bins, cells_by_grid[finder.grid], offsets)
        if last_finder_by_grid[finder.grid] is finder:
            del cells_by_grid[finder.grid]


def _build_transition_tables(
    tree: Tree, bin_counts: Mapping[int, int], labels: np.ndarray
) -> list[np.ndarray]:
    """Return one transition table per feature in ``bin_counts`` order, or an empty list if any would be too large."""
    leaves, tables = tree.leaves(), []
    states = np.packbits(np.ones((1, len(leaves)), bool), axis=1)
    for feature, n_bins in bin_counts.items():
        if (
            max(len(states) * n_bins, states.size) > _MOST_CHAIN_ENTRIES
            or len(leaves) > _MOST_CHAIN_LEAVES
        ):
            return []
        table, states = _compute_next_states(
            states, *tree.bin_ranges(feature, n_bins)[:, leaves], n_bins
        )
        tables.append(table)
    state_labels = labels[leaves[np.unpackbits(states, axis=1).argmax(axis=1)]]
    offset_tables = [
        (table * next_table.shape[1]).astype(np.min_scalar_type(next_table.size))
        for table, next_table in pairwise(tables)
    ]
    return [*offset_tables, state_labels[tables[-1]]]


def _compute_next_states(
    states: np.ndarray, lower: np.ndarray, upper: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition table, indexed by state and bin, and the next states. Each state is a bitset of leaves."""
    bins = np.arange(n_bins)[:, None]
    leaf_masks = np.packbits((lower <= bins) & (bins < upper), axis=1)
    # For a given state, the next state changes only at bins where the range of one of its leaves starts.
    state, leaf = np.divmod(
        np.flatnonzero(np.unpackbits(states).view(bool)), 8 * states.shape[1]
    )
    is_boundary = np.zeros(len(states) * n_bins, bool)
    is_boundary[state * n_bins + lower[leaf]] = True
    boundaries = np.flatnonzero(is_boundary)
    next_states = states[boundaries // n_bins] & leaf_masks[boundaries % n_bins]
    _, unique_indices, state_ids = np.unique(
        next_states.view(f"V{states.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    table = state_ids.astype(np.int32).repeat(
        np.diff(boundaries, append=len(is_boundary))
    )
    return table.reshape(-1, n_bins), next_states[unique_indices]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _get_last_bins(trees: Sequence[Tree]) -> tuple[tuple[int, int], ...]:
    """Return each feature used in a split, paired with the first bin above all its thresholds."""
    features, cuts = np.hstack(
        [
            np.delete([tree.feature, tree.last_left], tree.leaves(), axis=1)
            for tree in trees
        ]
    )
    return tuple(
        (feature, int(cuts[features == feature].max()) + 1)
        for feature in np.unique(features).tolist()
    )


def _plan_grid_levels(
    tree: Tree, last_bins: Sequence[tuple[int, int]]
) -> tuple[int, dict[int, set[int]], bool]:
    """Return the number of grid levels, their thresholds, and whether bitmask traversal is faster below them."""
    depth, cuts = _select_upper_levels(tree)
    start_depth = min(depth, _LEVELS_ABOVE_SIEVE)
    levels_saved = min(start_depth + _SIEVE_LEVELS, tree.depth) - depth
    n_entries = sum(last_bin + 1 for _, last_bin in last_bins) << _LEVELS_ABOVE_SIEVE
    if (
        len(last_bins) < _FEATURES_PER_LEVEL * levels_saved
        and n_entries <= _MOST_GRID_CELLS
    ):
        return *_select_upper_levels(tree.down_to(start_depth)), True
    return depth, cuts, False


def _select_upper_levels(tree: Tree) -> tuple[int, dict[int, set[int]]]:
    """Return the maximum number of upper levels that fit in a grid, and their thresholds by feature."""
    cuts = {}
    for depth in range(tree.depth):
        nodes, level_cuts = tree.parents(depth), {}
        for feature, cut in zip(
            tree.feature[nodes].tolist(), tree.last_left[nodes].tolist()
        ):
            level_cuts.setdefault(feature, set()).add(cut)
        if not _fits_in_grid(merged := _merge_cuts(cuts, level_cuts)):
            return depth, cuts
        cuts = merged
    return tree.depth, cuts


def _merge_cuts(
    cuts: Mapping[int, set[int]], other_cuts: Mapping[int, set[int]]
) -> dict[int, set[int]]:
    return {
        feature: {*cuts.get(feature, ()), *other_cuts.get(feature, ())}
        for feature in {*cuts, *other_cuts}
    }


def _fits_in_grid(cuts: Mapping[int, set[int]]) -> bool:
    return (
        math.prod(len(thresholds) + 1 for thresholds in cuts.values())
        <= _MOST_GRID_CELLS
    )
