"""Distributed, histogram-based random forest training with one grouped aggregation per tree level.

Binned rows are partitioned into slices and packed into blocks once. At each level, a task scans one slice for a subset
of the trees and builds histograms of sample counts and price totals by node, feature and bin. Spark groups the
histograms by tree and span (a range of nodes), each group selects its best splits, and only the splits are collected
to the driver. No state is stored per row and tree: bootstrap counts are regenerated from the seed, and node
assignments are recomputed. Histograms are built only for the smaller of two siblings; the other's is obtained by
subtraction from the parent's.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.models.tree_nodes import (
    LeafStateMachine,
    LeafFinder,
    Tree,
    iter_leaves_by_tree,
)
from pricewright.storage.location import checkpointed

# A block fits in the CPU cache. Every slice shuffles histograms for all active nodes, so large slices are cheaper.
_BLOCK_ROWS = 32_768
_FEWEST_SLICES, _MOST_SLICE_ROWS = 4, 8_000_000
# The histogram of one tree and feature stays in the CPU cache while this many blocks are accumulated into it.
_BLOCKS_PER_RUN = 8
# Up to this many slots per tree, it is faster to keep a single block in the CPU cache across all trees.
_SMALL_HISTOGRAM_SLOTS = 32_768
# Bin indices are bit-packed into a few longs for the shuffle. Skipping the sign bit preserves their sort order.
_WORD_BITS = 63
# A histogram slot holds the sample count and price total of one node, feature and bin, in 16 bytes.
_SLOTS_PER_SPAN = 1_000_000
_SLOTS_PER_TASK = 8_000_000
# Two features are bundled as long as a tree's joint histogram for them fits in the CPU cache alongside a block.
_SLOTS_PER_PAIR = 20_000

# Bootstrap sample counts follow Poisson(1). The lookup table maps each 16-bit random value to a count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DRAW_COUNT_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_FIRST_IN_BAG_INDEX = int(np.count_nonzero(_DRAW_COUNT_TABLE == 0))
# Relative differences between means below this tolerance are floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9

_BLOCKS_SCHEMA = "slice long, block long, bins binary, prices binary"
_HISTOGRAMS_SCHEMA = "tree long, span long, slice long, nodes array<long>, used binary, draws binary, totals binary"
_SPLITS_SCHEMA = """
    feature array<long>, last_left array<long>, gain array<double>,
    left_price array<double>, right_price array<double>, right_is_smaller array<boolean>
"""
_SPLIT_COLUMNS = (
    "feature",
    "last_left",
    "gain",
    "left_price",
    "right_price",
    "right_is_smaller",
)
# Sentinel slice ID for histograms aggregated over all slices.
_ALL_SLICES = -1


class _NodeSpan(NamedTuple):
    """The ``nodes`` to build histograms for: the root, or the smaller children of a range of parent nodes."""

    tree_number: int
    number: int
    tree: Tree
    nodes: np.ndarray

    def lines(self) -> np.ndarray:
        """Map each node of the tree to its index in ``nodes``, or -1 if it is not in this span."""
        node_indices = np.full(
            len(self.tree.price), -1, np.min_scalar_type(-len(self.nodes))
        )
        node_indices[self.nodes] = np.arange(len(self.nodes))
        return node_indices


class _RowBlock(NamedTuple):
    """A block of rows from one slice. ``bins`` has shape ``(n_features, n_rows)``."""

    slice: int
    number: int
    bins: np.ndarray
    prices: np.ndarray

    def generator(self, seed: int, tree_id: int) -> np.random.PCG64:
        """Return the seeded random generator for a tree's bootstrap sample of this block."""
        return np.random.PCG64((seed, tree_id, self.slice, self.number))

    def sample(
        self, rng: np.random.PCG64, node_indices: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        """Bootstrap the rows that have a non-negative node index, given ``width`` histogram slots per node.

        Returns the in-bag row indices, their nodes' slot offsets, and their counts and price totals as complex numbers.
        """
        in_bag, counts = bootstrap_sample(rng, node_indices >= 0)
        stats = counts.astype(complex)
        np.multiply(stats.real, self.prices.take(in_bag, mode="clip"), out=stats.imag)
        return (
            in_bag,
            np.multiply(node_indices.take(in_bag, mode="clip"), width, dtype=np.intp),
            stats,
        )


def bootstrap_sample(
    seed: Sequence[int] | np.random.PCG64, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and sample counts of the in-bag rows among those selected by ``mask``."""
    rng = seed if isinstance(seed, np.random.PCG64) else np.random.PCG64(seed)
    random_values = rng.random_raw(math.ceil(len(mask) / 4)).view(np.uint16)[
        : len(mask)
    ]
    (in_bag,) = ((random_values >= _FIRST_IN_BAG_INDEX) & mask).nonzero()
    return in_bag, _DRAW_COUNT_TABLE.take(
        random_values.take(in_bag, mode="clip"), mode="clip"
    )


class _FeatureBundles:
    """Histogram layout that pairs features where ``n_nodes`` allows. A pair has one slot per combination of bins."""

    def __init__(self, bin_counts: Sequence[int], n_nodes: int) -> None:
        self.shapes = []
        for n_bins in bin_counts:
            last_shape = self.shapes[-1] if self.shapes else []
            if (
                len(last_shape) == 1
                and n_nodes * last_shape[0] * n_bins <= _SLOTS_PER_PAIR
            ):
                last_shape.append(n_bins)
            else:
                self.shapes.append([n_bins])
        *self.offsets, self.width = accumulate(map(math.prod, self.shapes), initial=0)

    def slots(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's slot index within a node's histogram, with shape ``(n_bundles, n_rows)``."""
        feature_bins = iter(bins)
        indices = [
            np.ravel_multi_index(tuple(islice(feature_bins, len(shape))), shape)
            for shape in self.shapes
        ]
        return np.array(
            [offset + idx for offset, idx in zip(self.offsets, indices)],
            np.min_scalar_type(self.width),
        )

    def by_feature(self, histogram: np.ndarray) -> np.ndarray:
        """Marginalise a bundled histogram into a flat one ordered by node, feature and bin."""
        by_node = histogram.reshape(-1, self.width)
        marginals = []
        for shape, bundle in zip(
            self.shapes, np.split(by_node, self.offsets[1:], axis=1)
        ):
            marginals += (
                [bundle.reshape(-1, *shape).sum(axis) for axis in (2, 1)]
                if len(shape) == 2
                else [bundle]
            )
        return np.hstack(marginals).ravel()


@dataclass(frozen=True)
class ForestTrainer:
    """Train bootstrapped squared-error regression trees, evaluating every bin of every feature at each split.

    ``sizes`` holds the number of bins per feature.
    """

    sizes: Sequence[int]
    min_leaf_rows: int
    seed: int

    def blocks(self, binned_df: DataFrame, n_rows: int) -> DataFrame:
        """Pack ``(*bin indices, price, partition key)`` rows into blocks whose layout depends only on the data."""
        *bin_cols, price_col, key_col = binned_df.columns
        words = defaultdict(int)
        for name, (word, shift, _) in zip(bin_cols, self._bit_fields):
            words[f"_word_{word}"] += F.shiftleft(F.col(name).cast("long"), shift)
        return (
            binned_df.select(
                *(value.alias(name) for name, value in words.items()),
                price_col,
                key_col,
            )
            .repartition(
                max(math.ceil(n_rows / _MOST_SLICE_ROWS), _FEWEST_SLICES), key_col
            )
            .sortWithinPartitions(key_col, *words, price_col)
            .select(*words, price_col, F.spark_partition_id().alias("slice"))
            .mapInArrow(self._pack, _BLOCKS_SCHEMA)
        )

    def grow(self, blocks_df: DataFrame, n_trees: int, max_depth: int) -> list[Tree]:
        """Train the trees level by level on a materialised ``blocks_df``."""
        n_slices = blocks_df.rdd.getNumPartitions()
        trees = [Tree.root(math.nan)] * n_trees
        spans = [
            _NodeSpan(tree_id, 0, tree, np.array([0]))
            for tree_id, tree in enumerate(trees)
        ]
        parent_dfs = []
        with ExitStack() as stack:
            for depth in range(max(max_depth, 1)):
                hist_df = reduce(
                    DataFrame.union,
                    [*self._scans(blocks_df, n_slices, spans), *parent_dfs],
                )
                level_df = stack.enter_context(
                    checkpointed(self._splits(hist_df, keep_sums=depth + 1 < max_depth))
                )
                parent_dfs = [level_df.where("size(nodes) > 0").select(hist_df.columns)]
                splits_pdf = (
                    level_df.drop("used", "draws", "totals").toArrow().to_pandas()
                )
                spans = []
                for tree_id, tree_pdf in splits_pdf.groupby("tree"):
                    splits = {
                        name: np.concatenate(tree_pdf[name].tolist())
                        for name in ("nodes", *_SPLIT_COLUMNS)
                    }
                    splits = {
                        name: values[splits["nodes"].argsort()]
                        for name, values in splits.items()
                    }
                    tree = (
                        trees[tree_id] if depth else Tree.root(tree_pdf["price"].item())
                    )
                    trees[tree_id] = tree.with_splits(splits)
                    spans += self._spans(tree_id, trees[tree_id], splits)
                if not spans:
                    break
        return [tree.down_to(max_depth) for tree in trees]

    @property
    def _span_nodes(self) -> int:
        return max(_SLOTS_PER_SPAN // sum(self.sizes), 1)

    @property
    def _bin_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.sizes))

    @property
    def _offsets(self) -> list[int]:
        """The start offset of each feature in a node's histogram, followed by the end offset of the last feature."""
        return np.cumsum([0, *self.sizes]).tolist()

    @property
    def _bit_fields(self) -> list[tuple[int, int, int]]:
        """The ``(word, shift, mask)`` of each feature's bin index. Words are filled from the high bits down."""
        fields, word, free_bits = [], 0, _WORD_BITS
        for n_bins in self.sizes:
            n_bits = (n_bins - 1).bit_length()
            if n_bits > free_bits:
                word, free_bits = word + 1, _WORD_BITS
            free_bits -= n_bits
            fields.append((word, free_bits, 2**n_bits - 1))
        return fields

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, table in enumerate(_iter_blocks(batches)):
            *words, prices, slice_ids = (values.to_numpy() for values in table.columns)
            bin_indices = [
                (words[word] >> shift) & mask for word, shift, mask in self._bit_fields
            ]
            bins = np.column_stack(bin_indices).astype(self._bin_type)
            record = {
                "slice": int(slice_ids[0]),
                "block": block_id,
                "bins": bins.tobytes(),
                "prices": prices.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([record])

    def _unpack(self, record: Mapping) -> _RowBlock:
        prices = np.frombuffer(record["prices"])
        bins_by_row = np.frombuffer(record["bins"], self._bin_type).reshape(
            len(prices), -1
        )
        return _RowBlock(
            record["slice"],
            record["block"],
            np.ascontiguousarray(bins_by_row.T),
            prices,
        )

    def _spans(
        self, tree_id: int, tree: Tree, splits: Mapping[str, np.ndarray]
    ) -> list[_NodeSpan]:
        smaller = tree.left[splits["nodes"]] + splits["right_is_smaller"]
        span_ids = splits["nodes"] // self._span_nodes
        return [
            _NodeSpan(tree_id, i, tree, smaller[span_ids == i])
            for i in np.unique(span_ids).tolist()
        ]

    def _bundles(self, spans: Sequence[_NodeSpan]) -> _FeatureBundles:
        """Return the feature bundles for a level.

        They depend only on its depth, so floating-point rounding is the same however spans are assigned to scans.
        """
        return _FeatureBundles(self.sizes, 2 ** max(spans[0].tree.depth - 1, 0))

    def _scans(
        self, blocks_df: DataFrame, n_slices: int, spans: Sequence[_NodeSpan]
    ) -> list[DataFrame]:
        """Return one DataFrame per scan, with a histogram for each span and slice.

        Spans are distributed round-robin over enough scans to fit in task memory and to use all cores.
        """
        n_slots = sum(len(span.nodes) for span in spans) * self._bundles(spans).width
        n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
        candidates = range(math.ceil(n_slots / _SLOTS_PER_TASK), len(spans))
        n_scans = next(
            (
                n
                for n in candidates
                if _has_high_core_utilization(n * n_slices, n_cores)
            ),
            len(spans),
        )
        return [
            blocks_df.mapInArrow(
                partial(self._sum_slice, spans[i::n_scans]), _HISTOGRAMS_SCHEMA
            )
            for i in range(n_scans)
        ]

    def _sum_slice(
        self, spans: Sequence[_NodeSpan], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Build the histograms for one slice, yielding one ``_HISTOGRAMS_SCHEMA`` row per span.

        Counts and price totals are the real and imaginary parts of a complex number, so one pass accumulates both.
        """
        bundles = self._bundles(spans)
        trees = [span.tree for span in spans]
        node_indices = [span.lines() for span in spans]
        finders = LeafStateMachine.for_all(
            trees, node_indices
        ) or LeafFinder.sharing_grids(trees, node_indices)
        histograms = [
            np.zeros(len(span.nodes) * bundles.width, complex) for span in spans
        ]
        blocks = map(self._unpack, _iter_records(batches))
        slice_id = None
        has_few_slots = (
            max(len(span.nodes) for span in spans) * sum(self.sizes)
            <= _SMALL_HISTOGRAM_SLOTS
        )
        while run := list(islice(blocks, 1 if has_few_slots else _BLOCKS_PER_RUN)):
            slice_id, leaf_iters = run[0].slice, [
                iter_leaves_by_tree(finders, block.bins) for block in run
            ]
            slots = [bundles.slots(block.bins) for block in run]
            # Seed up front: passes over a block evict the seeding code from the cache, making it several times slower.
            rngs = iter(
                [
                    block.generator(self.seed, span.tree_number)
                    for span in spans
                    for block in run
                ]
            )
            for histogram in histograms:
                samples = [
                    block.sample(next(rngs), next(it), bundles.width)
                    for block, it in zip(run, leaf_iters)
                ]
                for bundle_slots in zip(*slots):
                    for block_slots, (in_bag, node_offsets, stats) in zip(
                        bundle_slots, samples
                    ):
                        np.add.at(
                            histogram,
                            node_offsets + block_slots.take(in_bag, mode="clip"),
                            stats,
                        )
        if slice_id is None:
            return
        for span, histogram in zip(spans, histograms):
            metadata = {
                "tree": span.tree_number,
                "span": span.number,
                "slice": slice_id,
                "nodes": span.nodes,
            }
            yield pa.RecordBatch.from_pylist(
                [metadata | _to_sparse(bundles.by_feature(histogram))]
            )

    def _splits(self, hist_df: DataFrame, keep_sums: bool) -> DataFrame:
        """Find the best split for each node, keeping only nodes with positive gain.

        With ``keep_sums``, their histograms are retained for histogram subtraction at the next level.
        """

        def find_splits(group: pa.Table) -> pa.Table:
            nodes, histograms = self._add_up(group)
            candidates = [
                self._best_cuts(histograms[:, start:end])
                for start, end in pairwise(self._offsets)
            ]
            feature = np.argmax([candidate["gain"] for candidate in candidates], axis=0)
            best = {
                name: np.array([c[name] for c in candidates])[
                    feature, range(len(nodes))
                ]
                for name in candidates[0]
            }
            best |= {"nodes": nodes, "feature": feature}
            total = histograms[:, : self.sizes[0]].sum()
            span_ids = nodes // self._span_nodes
            metadata = {
                "tree": group["tree"][0].as_py(),
                "slice": _ALL_SLICES,
                "price": total.imag / total.real,
            }
            rows = []
            for span_id in np.unique(span_ids).tolist():
                mask = (span_ids == span_id) & (best["gain"] > 0)
                splits = {name: values[mask] for name, values in best.items()}
                rows.append(
                    {
                        "span": span_id,
                        **metadata,
                        **splits,
                        **_to_sparse(histograms[mask & keep_sums].ravel()),
                    }
                )
            return pa.Table.from_pylist(rows)

        return hist_df.groupBy("tree", "span").applyInArrow(
            find_splits, f"{_HISTOGRAMS_SCHEMA}, price double, {_SPLITS_SCHEMA}"
        )

    def _add_up(self, group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Merge a span's per-slice histograms, and return its nodes and their siblings with one histogram each."""
        parent_histograms, merged = {}, 0
        for record in _iter_records(group.sort_by("slice").to_batches()):
            histograms = _to_dense(record, sum(self.sizes))
            if record["slice"] == _ALL_SLICES:
                parent_histograms.update(zip(record["nodes"], histograms))
            else:
                nodes = np.array(record["nodes"])
                merged = merged + histograms
        if not parent_histograms:
            return nodes, merged
        sibling_histograms = (
            np.array([parent_histograms[node] for node in sorted(parent_histograms)])
            - merged
        )
        sibling_histograms[sibling_histograms.real == 0] = 0
        # Children are numbered in pairs after the root, so left children have odd IDs.
        return np.append(nodes, np.where(nodes % 2, nodes + 1, nodes - 1)), np.vstack(
            [merged, sibling_histograms]
        )

    def _best_cuts(self, histograms: np.ndarray) -> dict[str, np.ndarray]:
        """Return each node's best split on one feature, given histograms of shape ``(n_nodes, n_bins)``."""
        left = histograms.cumsum(axis=1)
        right = left[:, -1:] - left
        left_price, right_price = (
            side.imag / np.maximum(side.real, 1) for side in (left, right)
        )
        diff = np.abs(left_price - right_price)
        is_valid = (np.minimum(left.real, right.real) >= self.min_leaf_rows) & (
            diff > _ROUNDING_TOLERANCE * np.abs(left_price)
        )
        gain = np.where(
            is_valid, diff**2 * left.real * right.real / left.real[:, -1:], 0
        )
        node_indices = np.arange(len(histograms))
        best_bins = gain.argmax(axis=1)
        stats = {"gain": gain, "left_price": left_price, "right_price": right_price}
        stats["right_is_smaller"] = right.real < left.real
        return {
            "last_left": best_bins,
            **{name: values[node_indices, best_bins] for name, values in stats.items()},
        }


def _has_high_core_utilization(n_tasks: int, n_cores: int) -> bool:
    """Return whether equal-length tasks, scheduled in waves, reach at least 90% core utilisation."""
    return n_tasks >= 0.9 * n_cores * math.ceil(n_tasks / n_cores)


def _to_sparse(histogram: np.ndarray) -> dict[str, bytes]:
    """Serialise only the non-empty histogram slots. Most slots are empty at deeper tree levels."""
    non_empty = histogram.real > 0
    arrays = {
        "used": np.packbits(non_empty),
        "draws": histogram.real[non_empty].astype(np.int64),
        "totals": histogram.imag[non_empty],
    }
    return {name: array.tobytes() for name, array in arrays.items()}


def _to_dense(record: Mapping, width: int) -> np.ndarray:
    histogram = np.zeros(len(record["nodes"]) * width, complex)
    non_empty = np.unpackbits(
        np.frombuffer(record["used"], np.uint8), count=len(histogram)
    ).view(bool)
    histogram[non_empty] = np.frombuffer(
        record["draws"], np.int64
    ) + 1j * np.frombuffer(record["totals"])
    return histogram.reshape(-1, width)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the input into tables of up to ``_BLOCK_ROWS`` rows, regardless of the session's Arrow batch size."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= _BLOCK_ROWS:
            yield buffer[:_BLOCK_ROWS]
            buffer = buffer[_BLOCK_ROWS:]
    if buffer:
        yield buffer


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying only one row out of its batch at a time."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()
