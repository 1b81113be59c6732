"""A squared-error random forest regressor that avoids a full data pass per tree level.

Each feature is discretized into at most ``BINS`` bins and splits fall on bin edges, so no tree can
separate products with identical bins. Such products form a *cell*. Each product is sampled
independently into each tree's bootstrap sample, but a tree only needs each cell's draw count and
rating sum. Tasks pre-aggregate these, and only the aggregates are shuffled, keyed by tree and node.

A node with too many cells for one task is split using histograms aggregated across all tasks. Once
a node is small enough, one task builds its entire subtree. Only the finished nodes are collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, xxhash64

from formulint.models.features import FEATURES, LABEL, PREDICTION
from formulint.runtime import register_module_by_value

BINS = 32
# Approximate sample size for computing bin edges. Binning and training still use all products.
EDGE_SAMPLE = 10_000
MAX_CELLS_PER_TASK = 500_000

_CELL = np.dtype([("bins", "u1", len(FEATURES)), ("draws", "f8"), ("total", "f8")])
# The root is node 1, and node n has children 2n and 2n + 1. Bins above ``cut`` go to 2n + 1.
# ``open_cells`` is an upper bound on a leaf's cell count, or 0 once the node is final.
_NODE = np.dtype(
    [
        ("id", "i8"),
        ("feature", "u1"),
        ("cut", "u1"),
        ("value", "f8"),
        ("open_cells", "i8"),
    ]
)
_NO_SPLIT = BINS
# Partial aggregates for each leaf, keyed by (tree index, node ID).
_LeafPartials = dict[tuple[int, int], np.ndarray]

# Gains within this relative tolerance tie and the first wins, so splits ignore summation order.
_TIE_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-12
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])


@dataclass(frozen=True)
class Forest:
    """A random forest model: each feature's bin edges and each tree's nodes, sorted by ID."""

    edges: Sequence[np.ndarray]
    trees: Sequence[np.ndarray]
    label_range: tuple[float, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, the mean tree prediction, to a DataFrame of features."""

        def predict(*features: pa.Array) -> pa.Array:
            bins, run_starts = _binned_runs(features, self.edges)
            mean = sum(tree["value"][_leaves(tree, bins)] for tree in self.trees) / len(
                self.trees
            )
            run_lengths = np.diff(run_starts, append=len(features[0]))
            # Clip because rounding error can push the mean just outside the label range.
            return pa.array(np.repeat(np.clip(mean, *self.label_range), run_lengths))

        return df.withColumn(PREDICTION, arrow_udf(predict, "double")(*FEATURES))


def train_forest(products: DataFrame, trees: int, depth: int, seed: int) -> Forest:
    """Train a random forest on all products.

    The result is independent of partitioning and row order, but sorted input trains fastest.
    """
    columns = [col(name).cast("double").alias(name) for name in (*FEATURES, LABEL)]
    train_df = products.select(
        *columns, xxhash64(lit(seed), "product_id", *columns).alias("hash")
    )
    row_count, label_mean, label_min, label_max = train_df.agg(
        F.count("*"), avg(LABEL), F.min(LABEL), F.max(LABEL)
    ).first()
    if not row_count:
        raise ValueError("A forest needs at least one product")
    sample = (
        train_df.filter(pmod("hash", lit(row_count)) < EDGE_SAMPLE)
        .select(*FEATURES)
        .toArrow()
    )
    edges = [_compute_bin_edges(column.to_numpy()) for column in sample.columns]

    cell_count = (
        row_count if row_count <= MAX_CELLS_PER_TASK else _count_cells(train_df, edges)
    )
    # On tiny datasets a tree's bootstrap sample may be empty. It then predicts the overall mean.
    root = np.array([(1, 0, _NO_SPLIT, label_mean, cell_count)], _NODE)
    forest = Forest(edges, [root] * trees, (label_min, label_max))
    while any(tree["open_cells"].max() > MAX_CELLS_PER_TASK for tree in forest.trees):
        forest = _expand_leaves(
            forest, train_df, depth, MAX_CELLS_PER_TASK, _task_histograms, _split_once
        )
    return _expand_leaves(forest, train_df, depth, 0, iter, _grow_subtree)


def _count_cells(df: DataFrame, edges: Sequence[np.ndarray]) -> int:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_count = sum(
            len(_binned_runs(batch.columns, edges)[1]) for batch in batches
        )
        yield pa.record_batch([[cell_count]], ["cells"])

    return (
        df.select(*FEATURES)
        .mapInArrow(count_partition, "cells long")
        .agg(F.sum("cells"))
        .first()[0]
    )


def _expand_leaves(
    forest: Forest,
    train_df: DataFrame,
    depth: int,
    cell_threshold: int,
    pre_aggregate: Callable[[Iterator[_LeafPartials]], Iterator[_LeafPartials]],
    build_nodes: Callable[[int, bytes, int], np.ndarray],
) -> Forest:
    """Expand every leaf with more than ``cell_threshold`` open cells, in a single pass.

    Each task runs ``pre_aggregate`` on its cells, and ``build_nodes`` receives all partial
    aggregates for a leaf.
    """
    task_by_leaf = _assign_leaves_to_tasks(
        forest, cell_threshold, train_df.sparkSession.sparkContext.defaultParallelism
    )
    if not task_by_leaf:
        return forest

    def get_open_cells(batch: pa.RecordBatch) -> _LeafPartials:
        return {
            (tree_idx, node): leaf_cells
            for tree_idx, cells in enumerate(_bootstrap_cells(batch, forest))
            for node, leaf_cells in _group_cells_by_leaf(
                forest.trees[tree_idx], cells, cell_threshold
            )
        }

    def emit_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partials in filter(None, pre_aggregate(map(get_open_cells, batches))):
            records = [
                (task_by_leaf[leaf], *leaf, partial.tobytes())
                for leaf, partial in partials.items()
            ]
            yield pa.record_batch(
                list(map(list, zip(*records))), ["task", "tree", "node", "share"]
            )

    def expand_leaf(group: pa.Table) -> pa.Table:
        new_nodes = build_nodes(
            group["node"][0].as_py(), b"".join(group["share"].to_pylist()), depth
        )
        return pa.table({"tree": group["tree"][:1], "nodes": [new_nodes.tobytes()]})

    nodes_df = (
        train_df.mapInArrow(
            emit_partials, "task long, tree long, node long, share binary"
        )
        .withColumn("task", col("task").cast("int"))
        .repartitionById(max(task_by_leaf.values()) + 1, "task")
        .groupBy("task", "tree", "node")
        .applyInArrow(expand_leaf, "tree long, nodes binary")
    )
    parts = [[tree] for tree in forest.trees]
    for tree_idx, node_bytes in nodes_df.collect():
        parts[tree_idx].append(np.frombuffer(node_bytes, _NODE))
    return Forest(
        forest.edges, list(map(_merge_latest_nodes, parts)), forest.label_range
    )


def _assign_leaves_to_tasks(
    forest: Forest, cell_threshold: int, parallelism: int
) -> dict[tuple[int, int], int]:
    """Bin-pack open leaves into tasks, returning a task ID per (tree index, node ID).

    Hash partitioning could cause skew by sending several large leaves to the same task.
    """
    leaf_sizes = {
        (tree_idx, int(leaf["id"])): int(leaf["open_cells"])
        for tree_idx, tree in enumerate(forest.trees)
        for leaf in tree[tree["open_cells"] > cell_threshold]
    }
    capacity = min(
        MAX_CELLS_PER_TASK, math.ceil(sum(leaf_sizes.values()) / parallelism)
    )
    task_by_leaf, task_id, load = {}, 0, 0
    for leaf, size in leaf_sizes.items():
        if load and load + size > capacity:
            task_id, load = task_id + 1, 0
        task_by_leaf[leaf], load = task_id, load + size
    return task_by_leaf


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, reduced to quantiles if there are too many."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= BINS:
        return midpoints
    steps = np.arange(1, BINS)
    nearest = np.abs(np.cumsum(counts)[:-1, None] - steps * len(sample) / BINS).argmin(
        axis=0
    )
    # When one value spans several quantiles, shift the duplicate edges to the following values.
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def _binned_runs(
    features: Sequence[pa.Array], edges: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Bin and run-length encode the rows, returning each run's bins and start index."""
    bins = np.empty((len(features[0]), len(features)), "u1")
    for feature, values in enumerate(features):
        bins[:, feature] = np.searchsorted(edges[feature], values.to_numpy())
    is_run_start = np.ones(len(bins), bool)
    is_run_start[1:] = (bins[1:] != bins[:-1]).any(axis=1)
    return bins[is_run_start], np.flatnonzero(is_run_start)


def _bootstrap_cells(batch: pa.RecordBatch, forest: Forest) -> Iterator[np.ndarray]:
    """Yield the cells of each tree's bootstrap sample, with Poisson(1) draws per product."""
    bins, run_starts = _binned_runs([batch[name] for name in FEATURES], forest.edges)
    hashes = batch["hash"].to_numpy().view("u8")
    labels = batch[LABEL].to_numpy()
    poisson_lookup = np.searchsorted(
        _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
    ).astype("f8")
    for tree_idx in range(len(forest.trees)):
        draws = poisson_lookup[_random_16_bits(hashes, tree_idx)]
        cells = np.empty(len(run_starts), _CELL)
        cells["bins"] = bins
        cells["draws"] = np.add.reduceat(draws, run_starts)
        cells["total"] = np.add.reduceat(draws * labels, run_starts)
        yield cells.compress(cells["draws"] > 0)


def _random_16_bits(seeds: np.ndarray, place: int) -> np.ndarray:
    """Return the top 16 bits of the value at index ``place`` in each seed's SplitMix64 sequence."""
    bits = seeds + np.uint64((place + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return (bits >> np.uint64(48)).view("i8")


def _leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index in ``tree`` of the leaf that each binned row reaches."""
    ids, features, thresholds = (
        np.ascontiguousarray(tree[name]) for name in ("id", "feature", "cut")
    )
    left_child = np.searchsorted(ids, np.where(thresholds == _NO_SPLIT, ids, 2 * ids))
    node_indices = np.zeros(len(bins), int)
    row_offsets = np.arange(0, bins.size, len(FEATURES))
    flat_bins = bins.ravel()
    for _ in range(int(ids[-1]).bit_length() - 1):
        node_indices = left_child[node_indices] + (
            flat_bins[row_offsets + features[node_indices]] > thresholds[node_indices]
        )
    return node_indices


def _group_cells_by_leaf(
    tree: np.ndarray, cells: np.ndarray, cell_threshold: int
) -> Iterator[tuple[int, np.ndarray]]:
    leaf_indices = _leaves(tree, cells["bins"])
    has_cells = np.bincount(leaf_indices, minlength=len(tree)) > 0
    for leaf_idx in np.flatnonzero(has_cells & (tree["open_cells"] > cell_threshold)):
        yield int(tree["id"][leaf_idx]), cells.compress(leaf_indices == leaf_idx)


def _histograms(
    bins: np.ndarray, stats: Sequence[np.ndarray], node_indices: np.ndarray, nodes: int
) -> np.ndarray:
    """Build histograms indexed by (statistic, node, feature, bin). ``bins`` is feature-major."""
    histograms = np.empty((len(stats), nodes, len(bins), BINS))
    node_offsets = node_indices * BINS
    for feature, feature_bins in enumerate(bins):
        flat_indices = node_offsets + feature_bins
        for histogram, stat in zip(histograms, stats):
            histogram[:, feature] = np.bincount(
                flat_indices, stat, nodes * BINS
            ).reshape(nodes, BINS)
    return histograms


def _node_histograms(cells: np.ndarray) -> np.ndarray:
    stats = cells["draws"], cells["total"], np.ones(len(cells))
    return _histograms(cells["bins"].T, stats, np.zeros(len(cells), int), 1)


def _task_histograms(batches: Iterator[_LeafPartials]) -> Iterator[_LeafPartials]:
    """Aggregate all of a task's batches into one set of histograms per leaf."""
    histograms: _LeafPartials = {}
    for cells_by_leaf in batches:
        for leaf, cells in cells_by_leaf.items():
            histograms[leaf] = histograms.get(leaf, 0) + _node_histograms(cells)
    yield histograms


def _split_once(node: int, shares: bytes, depth: int) -> np.ndarray:
    """Split a node using its serialized partial histograms; return it with its children."""
    histograms = (
        np.frombuffer(shares).reshape(-1, 3, 1, len(FEATURES), BINS).sum(axis=0)
    )
    parent, children = _split(np.array([node]), histograms[:2], depth)
    if len(children) and 2 * node < 2**depth:
        child_cell_counts = np.split(
            histograms[2, 0, parent["feature"][0]], parent["cut"] + 1
        )
        children["open_cells"] = [counts.sum() for counts in child_cell_counts]
    return _merge_latest_nodes([parent, children])


def _grow_subtree(node: int, shares: bytes, depth: int) -> np.ndarray:
    """Build the entire subtree rooted at ``node`` from its serialized cells."""
    cells = np.frombuffer(shares, _CELL)
    bins, stats = cells["bins"].T.copy(), np.array([cells["draws"], cells["total"]])
    ids, node_indices, levels = np.array([node]), np.zeros(len(cells), int), []
    while True:
        parents, children = _split(
            ids, _histograms(bins, stats, node_indices, len(ids)), depth
        )
        levels += [parents, children]
        ids = children["id"]
        is_split = parents["cut"] != _NO_SPLIT
        if not len(ids) or ids[0] >= 2**depth:
            return _merge_latest_nodes(levels)
        is_active = is_split[node_indices]
        bins, stats, node_indices = (
            x.compress(is_active, axis=-1) for x in (bins, stats, node_indices)
        )
        split_bins = bins[
            parents["feature"][node_indices], np.arange(len(node_indices))
        ]
        node_indices = 2 * (np.cumsum(is_split) - 1)[node_indices] + (
            split_bins > parents["cut"][node_indices]
        )


def _split(
    ids: np.ndarray, histograms: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the split that minimizes each node's squared error; return parents and children."""
    left_stats = histograms.cumsum(axis=-1)
    child_stats = np.stack(
        [left_stats, left_stats[..., -1:] - left_stats], axis=1
    ).reshape(2, 2, len(ids), -1)
    draws = child_stats[0]
    means = child_stats[1] / np.maximum(child_stats[0], 1)
    node_draws, label_sums = left_stats[:, :, 0, -1]
    gains = draws[0] * draws[1] * (means[0] - means[1]) ** 2
    max_gains = gains.max(axis=1)
    splittable = np.flatnonzero(
        (max_gains > (_ROUNDING_TOLERANCE * label_sums) ** 2) & (ids < 2**depth)
    )
    best_splits = (gains >= (1 - _TIE_TOLERANCE) * max_gains[:, None]).argmax(axis=1)[
        splittable
    ]

    parents = _as_leaves(ids, label_sums / node_draws)
    parents["feature"][splittable], parents["cut"][splittable] = np.divmod(
        best_splits, BINS
    )
    return parents, _as_leaves(
        2 * ids[splittable, None] + [0, 1], means[:, splittable, best_splits].T
    )


def _as_leaves(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    nodes = np.zeros(ids.size, _NODE)
    nodes["id"], nodes["cut"], nodes["value"] = ids.ravel(), _NO_SPLIT, values.ravel()
    return nodes


def _merge_latest_nodes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Merge node arrays, sorting and deduplicating by ID. Later arrays take precedence."""
    nodes = np.concatenate(parts[::-1])
    return nodes[np.unique(nodes["id"], return_index=True)[1]]


register_module_by_value(__name__)
