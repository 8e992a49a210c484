"""Histogram-based, level-wise training of regression trees on large datasets.

Spark caches the binned rows in columnar blocks. For each level, every task aggregates its rows by node, feature and bin,
Spark merges these histograms per tree, and the best splits are selected from them. Every tree is trained on all rows,
and histogram size is independent of the row count. Only the smaller of two sibling nodes is aggregated: the other's
histogram is derived by subtracting it from the parent's.

Row count and label sum are packed into one complex number (real and imaginary part), so one addition updates both.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cache, partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from itinera.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_ROWS = 1 << 18
_TREES_PER_TASK = 25
# A feature is aggregated per run if its average run of equal bins is longer than this many rows.
_MIN_ROWS_PER_RUN = 24
# Hundreds of passes read the same blocks, so they are cached without compression.
_BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# A Python worker only exceeds this many GC-tracked objects after importing libraries.
_GC_FREEZE_THRESHOLD = 50_000
# Boosting re-caches its residuals after this many trees. In between, each pass subtracts the newer trees on the fly.
_TREES_PER_CACHE = 10
# Relative tolerances for rounding error when comparing the gains of two splits and the means of two nodes.
_SAME_GAIN, _SAME_MEAN = 1e-10, 1e-13
# Poisson(1) CDF: the probability that a bootstrap sample contains a row at most 0, 1, 2, ... times.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])


class Block(NamedTuple):
    """A columnar block of rows: its (partition ID, block index), one array of bins per feature, and the labels."""

    place: tuple[int, int]
    bins: np.ndarray
    labels: np.ndarray


class Split(NamedTuple):
    """A split of ``node``: rows go left if their bin for ``input`` is at most ``cut``. ``gain`` is the variance reduction."""

    node: int
    input: int
    cut: int
    gain: float


class Tree(NamedTuple):
    """A regression tree. Split k has children 2k + 1 and 2k + 2; ``to_count`` lists the nodes to aggregate next."""

    sums: tuple[complex, ...] = ()
    splits: tuple[Split, ...] = ()
    to_count: tuple[int, ...] = (0,)

    def means(self) -> np.ndarray:
        """Return the mean label of each node."""
        return np.imag(self.sums) / np.real(self.sums)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf node ID of each row."""
        node_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(self.sums)))
        for split_idx, split in enumerate(self.splits):
            child_offset = (bins[split.input] > split.cut) + node_ids.dtype.type(
                2 * split_idx + 1 - split.node
            )
            node_ids += child_offset * (node_ids == split.node)
        return node_ids


def cache_blocks(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    width: int,
    cuts: Mapping[str, Sequence[float]] | None = None,
    key: Sequence[str] = (),
    tasks: int = 1,
    row_count: int | None = None,
) -> AbstractContextManager[RDD[Block]]:
    """Cache ``label`` and the binned features as blocks. Bins are integers in ``[0, width)``.

    Without ``cuts``, the features must already be binned. With a ``key``, rows are repartitioned into ``tasks``
    partitions and sorted by it, so the blocks are deterministic. Each row's bins are packed into one compact binary
    column for that shuffle. Every task of a pass emits full histograms regardless of its size, so when ``row_count``
    is given, partitions with less than a full block are coalesced. This does not change the blocks.
    """
    bin_dtype = np.min_scalar_type(width - 1)
    block_size = _BLOCK_ROWS
    big_endian_dtype = bin_dtype.newbyteorder(">")
    sort_cols = {f"_key_{name}": train_df[name] for name in key}
    passthrough_cols = [*sort_cols, "label"]

    def encode_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.empty((len(batch), len(feature_cols)), big_endian_dtype)
            for feature_idx, name in enumerate(feature_cols):
                bins[:, feature_idx] = (
                    bin_numbers(batch[name].to_numpy(), cuts[name])
                    if cuts
                    else batch[name].to_numpy()
                )
            encoded = pa.Array.from_buffers(
                pa.binary(len(feature_cols) * bin_dtype.itemsize),
                len(bins),
                [None, pa.py_buffer(bins)],
            )
            yield batch.select(passthrough_cols).append_column(
                "bins", encoded.cast(pa.binary())
            )

    def serialize_block(table: pa.Table) -> pa.RecordBatch:
        bins = (
            np.frombuffer(b"".join(table["bins"].to_numpy()), big_endian_dtype)
            .reshape(len(table), -1)
            .astype(bin_dtype)
        )
        return pa.record_batch(
            {
                "bins": [bins.T.tobytes()],
                "labels": [table["label"].to_numpy().tobytes()],
            }
        )

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rebatch into fixed-size blocks. Sampling is per block, so blocks must not depend on the Arrow batch size."""
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += len(batch)
            while buffered_rows >= block_size:
                table = pa.Table.from_batches(buffer)
                yield serialize_block(table[:block_size])
                buffer = table[block_size:].to_batches()
                buffered_rows = buffered_rows - block_size
        if buffered_rows:
            yield serialize_block(pa.Table.from_batches(buffer))

    def unpack_blocks(partition_id: int, rows: Iterable[Row]) -> Iterator[Block]:
        for block_idx, (bins, labels) in enumerate(rows):
            yield Block(
                (partition_id, block_idx),
                np.frombuffer(bins, bin_dtype).reshape(len(feature_cols), -1),
                np.frombuffer(labels),
            )

    cast_exprs = (f"double(`{name}`) AS `{name}`" for name in ("label", *feature_cols))
    numeric_df = train_df.withColumns(sort_cols).selectExpr(*sort_cols, *cast_exprs)
    binned_df = numeric_df.mapInArrow(
        encode_bins,
        numeric_df.selectExpr(*passthrough_cols, "binary(NULL) AS bins").schema,
    )
    if key:
        binned_df = (
            binned_df.repartition(tasks, *sort_cols)
            .sortWithinPartitions(*sort_cols, "bins")
            .drop(*sort_cols)
        )
    blocks = binned_df.mapInArrow(
        pack_blocks, "bins binary, labels binary"
    ).rdd.mapPartitionsWithIndex(unpack_blocks)
    if row_count and (num_partitions := math.ceil(row_count / block_size)) < tasks:
        blocks = blocks.coalesce(num_partitions)
    return _cached(blocks)


def cache_unsorted_blocks(
    train_df: DataFrame, cuts: Mapping[str, Sequence[float]], width: int, tasks: int
) -> AbstractContextManager[RDD[Block]]:
    """Like ``cache_blocks``, for fits without sampling: repartition whole batches across ``tasks`` without sorting."""
    bin_dtype = np.min_scalar_type(width - 1)
    block_size = _BLOCK_ROWS // 2

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = np.array(
                [
                    bin_numbers(batch[name].to_numpy(), edges)
                    for name, edges in cuts.items()
                ],
                bin_dtype,
            )
            yield pa.record_batch(
                {
                    "bins": [bins.tobytes()],
                    "labels": [batch["label"].to_numpy().tobytes()],
                }
            )

    def unpack_blocks(partition_id: int, batches: Iterable[Row]) -> Iterator[Block]:
        bins, labels, block_idx = [], [], 0
        for batch in chain(batches, [None]):
            if batch:
                bins.append(np.frombuffer(batch.bins, bin_dtype).reshape(len(cuts), -1))
                labels.append(np.frombuffer(batch.labels))
            if labels and (not batch or sum(map(len, labels)) >= block_size):
                yield Block(
                    (partition_id, block_idx), np.hstack(bins), np.hstack(labels)
                )
                bins, labels, block_idx = [], [], block_idx + 1

    numeric_df = train_df.selectExpr(
        *(f"double(`{name}`) AS `{name}`" for name in ("label", *cuts))
    )
    packed_df = numeric_df.mapInArrow(
        pack_batches, "bins binary, labels binary"
    ).repartition(tasks)
    return _cached(packed_df.rdd.mapPartitionsWithIndex(unpack_blocks))


@contextmanager
def _cached(blocks: RDD[Block]) -> Iterator[RDD[Block]]:
    try:
        # Materialize eagerly, or concurrent jobs would block on partitions that another job is still caching.
        blocks.persist(_BLOCK_STORAGE_LEVEL).count()
        yield blocks
    finally:
        blocks.unpersist()


def grow_forest(
    blocks: RDD[Block],
    width: int,
    count: int,
    depth: int,
    min_leaf_rows: int,
    seed: int | None,
) -> list[Tree]:
    """Train ``count`` trees, each on a bootstrap sample of all rows, or on the unsampled rows if ``seed`` is None.

    Each pass adds one level to every tree. The histograms stay on the executors, and only the splits are collected.
    """
    tasks, trees = math.ceil(count / _TREES_PER_TASK), dict.fromkeys(
        range(count), Tree()
    )
    level_rdds = [
        blocks.context.parallelize(
            [(tree_id, (tree, None)) for tree_id, tree in trees.items()], 1
        )
    ]
    try:
        for remaining_levels in reversed(range(depth)):
            histograms = blocks.flatMap(
                partial(_compute_bootstrap_histograms, trees, width, seed)
            ).reduceByKey(np.add, tasks)
            level_rdd = (
                level_rdds[-1]
                .join(histograms, tasks)
                .mapValues(lambda pair: _grow_level(*pair[0], pair[1], min_leaf_rows))
            )
            if remaining_levels:
                level_rdds.append(level_rdd.persist(_BLOCK_STORAGE_LEVEL))
            trees = level_rdd.mapValues(lambda state: state[0]).collectAsMap()
    finally:
        for level_rdd in level_rdds:
            level_rdd.unpersist()
    return (
        [trees[tree_id] for tree_id in range(count)]
        if depth
        else [_fit_mean_tree(blocks)] * count
    )


def grow_boosted_trees(
    blocks: RDD[Block], width: int, count: int, depth: int, learning_rate: float
) -> list[Tree]:
    """Train gradient-boosted trees: a single leaf with the mean label, then trees fitted to the successive residuals.

    The root histogram is updated incrementally by subtracting the previous tree's predictions, which only requires
    counting the rows in that tree's smaller leaves. The same pass speculatively aggregates the second level under the
    most likely root split. That result is used only if the exact root histogram gives the same split, so speculation
    never affects the trained tree.
    """
    trees, residuals = [_fit_mean_tree(blocks)], blocks
    pending_trees, root_hist, sizes = [(trees[0], 1.0)], None, {}

    def run_pass(*histogram_fns: Callable[[Block], np.ndarray]) -> list[np.ndarray]:
        block_hists = residuals.mapPartitions(_freeze_worker_gc).map(
            lambda block: [fn(block) for fn in histogram_fns]
        )
        return block_hists.reduce(lambda acc, hists: list(map(np.add, acc, hists)))

    def make_histogram_fn(tree: Tree) -> Callable[[Block], np.ndarray]:
        return partial(_residual_histograms, pending_trees, tree, width)

    try:
        for _ in range(count if depth else 0):
            prefetched = {}
            if len(pending_trees) == _TREES_PER_CACHE:
                stale_residuals, residuals, pending_trees = (
                    residuals,
                    residuals.map(partial(_compute_residuals, pending_trees)),
                    [],
                )
                residuals.persist(_BLOCK_STORAGE_LEVEL)
                # Recomputing the root histogram materializes the cache and keeps rounding errors from accumulating.
                (root_hist,) = run_pass(make_histogram_fn(Tree()))
                if stale_residuals is not blocks:
                    stale_residuals.unpersist()
            elif root_hist is None:
                (root_hist,) = run_pass(make_histogram_fn(Tree()))
            else:
                prev_tree = trees[-1]
                speculative_tree, _ = _grow_level(
                    Tree(),
                    None,
                    root_hist - learning_rate * _explained(prev_tree, sizes),
                    1,
                )
                leaf_counts, child_hists = run_pass(
                    partial(_compute_count_histograms, prev_tree, width),
                    make_histogram_fn(speculative_tree),
                )
                root_hist = root_hist - learning_rate * _explained(
                    prev_tree, sizes | dict(zip(prev_tree.to_count, leaf_counts))
                )
                prefetched[_get_tree_structure(speculative_tree)] = child_hists
            tree, parents = _grow_level(Tree(), None, root_hist, 1)
            sizes = {0: root_hist[0].real}
            for _ in range(depth - 1):
                level_hists = (
                    prefetched[_get_tree_structure(tree)]
                    if _get_tree_structure(tree) in prefetched
                    else run_pass(make_histogram_fn(tree))[0]
                )
                sizes |= zip(tree.to_count, level_hists.real)
                tree, parents = _grow_level(tree, parents, level_hists, 1)
            trees.append(tree)
            pending_trees = [*pending_trees, (tree, learning_rate)]
    finally:
        if residuals is not blocks:
            residuals.unpersist()
    return trees


def _get_tree_structure(tree: Tree) -> tuple:
    """Return a key of the splits (without gains) and nodes that determine which rows the next level aggregates."""
    return tuple(split[:-1] for split in tree.splits), tree.to_count


def _explained(tree: Tree, sizes: Mapping[int, np.ndarray]) -> np.ndarray:
    """Sum a tree's predictions per feature and bin, given row counts for the root and one child of each split.

    If neither child has counts, they are estimated by assuming the other features are independent of the split feature.
    """
    leaf_counts = {0: sizes[0]}
    for split_idx, split in enumerate(tree.splits):
        parent_counts = leaf_counts.pop(split.node)
        left = 2 * split_idx + 1
        right = 2 * split_idx + 2
        if left in sizes or right in sizes:
            left_counts = sizes[left] if left in sizes else parent_counts - sizes[right]
        else:
            left_counts = parent_counts * (
                tree.sums[left].real / tree.sums[split.node].real
            )
            left_counts[split.input] = np.where(
                np.arange(parent_counts.shape[1]) > split.cut,
                0,
                parent_counts[split.input],
            )
        leaf_counts |= {left: left_counts, right: parent_counts - left_counts}
    means = tree.means()
    return 1j * sum(means[node] * counts for node, counts in leaf_counts.items())


def _freeze_worker_gc(blocks: Iterable[Block]) -> Iterable[Block]:
    """Exempt the worker's libraries from garbage collection, which runs after every task and takes longer than a pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
    return blocks


def bin_numbers(values: np.ndarray, cuts: Sequence[float]) -> np.ndarray:
    """Return the 1-based bin index of each value. As in Spark ML's ``Bucketizer``, negative zero sorts below zero."""

    def to_sortable_bits(floats: Sequence[float]) -> np.ndarray:
        bits = np.asarray(floats, float).view(np.int64)
        return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)

    return to_sortable_bits(cuts).searchsorted(to_sortable_bits(values), "right") + 1


def _fit_mean_tree(blocks: RDD[Block]) -> Tree:
    return Tree(
        (
            blocks.map(
                lambda block: complex(len(block.labels), block.labels.sum())
            ).sum(),
        ),
        (),
        (),
    )


def _compute_residuals(
    weighted_trees: Sequence[tuple[Tree, float]], block: Block
) -> Block:
    predictions = sum(
        (weight * tree.means()).take(tree.leaves(block.bins))
        for tree, weight in weighted_trees
    )
    return block._replace(labels=block.labels - predictions)


def _residual_histograms(
    earlier: Sequence[tuple[Tree, float]], tree: Tree, width: int, block: Block
) -> np.ndarray:
    """Build residual histograms, computing residuals and bin pairs only for rows in the ``tree.to_count`` nodes."""
    slots = None
    if tree.splits or not tree.to_count:
        row_indices, slots = _select_histogram_rows(
            tree, _make_split_mask_fn(block.bins), np.ones(len(block.labels), bool)
        )
        block = Block(
            block.place,
            _take_unchecked(block.bins, row_indices),
            _take_unchecked(block.labels, row_indices),
        )
    row_stats = np.ones(len(block.labels), complex)
    row_stats.imag = _compute_residuals(earlier, block).labels
    return _compute_histograms(
        _pack_bin_pairs(block.bins, width), slots, row_stats, len(tree.to_count), width
    )[:, : len(block.bins)]


def _compute_count_histograms(tree: Tree, width: int, block: Block) -> np.ndarray:
    """Count rows per node in ``tree.to_count``, feature and bin."""
    row_indices, slots = _select_histogram_rows(
        tree, _make_split_mask_fn(block.bins), np.ones(len(block.labels), bool)
    )
    num_nodes, histograms = len(tree.to_count), []
    offsets = 0 if slots is None else slots.astype(np.intp) * (width * width)
    for pair in _pack_bin_pairs(_take_unchecked(block.bins, row_indices), width):
        joint_hist = np.bincount(
            pair + offsets, minlength=num_nodes * width * width
        ).reshape(num_nodes, width, width)
        histograms += [joint_hist.sum(axis=2), joint_hist.sum(axis=1)]
    return np.stack(histograms, axis=1)[:, : len(block.bins)]


def _compute_bootstrap_histograms(
    trees: dict[int, Tree], width: int, seed: int | None, block: Block
) -> Iterator[tuple[int, np.ndarray]]:
    get_right_mask = _make_split_mask_fn(block.bins)
    get_run_length_fn = cache(lambda: _make_run_length_histogram_fn(block.bins, width))
    pairs = _pack_bin_pairs(block.bins, width)
    for tree_id, tree in trees.items():
        sample_counts = _draw_bootstrap_counts(block, seed, tree_id)
        row_indices, slots = _select_histogram_rows(
            tree, get_right_mask, sample_counts > 0
        )
        row_stats = _take_unchecked(sample_counts, row_indices).astype(complex)
        np.multiply(
            row_stats.real,
            _take_unchecked(block.labels, row_indices),
            out=row_stats.imag,
        )
        if len(tree.to_count) == 1 and len(row_indices):
            yield tree_id, get_run_length_fn()(row_indices, row_stats)
        else:
            # Gather each pair lazily so that it is still in the CPU cache when it is aggregated.
            selected_pairs = (_take_unchecked(pair, row_indices) for pair in pairs)
            yield tree_id, _compute_histograms(
                selected_pairs, slots, row_stats, len(tree.to_count), width
            )[:, : len(block.bins)]


def _make_run_length_histogram_fn(
    bins: np.ndarray, width: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that builds one node's histograms from its row indices and row statistics.

    In sorted data, features that depend on the sort key repeat across consecutive rows. Such slowly changing features
    are detected here and aggregated once per run of rows in which all of them are constant.
    """
    changes = np.diff(bins, prepend=bins[:, :1]) != 0
    has_long_runs = np.array(
        [
            np.count_nonzero(changed) * _MIN_ROWS_PER_RUN < len(changed)
            for changed in changes
        ]
    )
    run_ids = changes[has_long_runs].any(axis=0).cumsum(dtype=np.int32)
    run_pairs = _pack_bin_pairs(bins[has_long_runs], width)
    row_pairs = _pack_bin_pairs(bins[~has_long_runs], width)

    def compute_node_histograms(
        row_indices: np.ndarray, row_stats: np.ndarray
    ) -> np.ndarray:
        run_starts = np.flatnonzero(
            np.diff(_take_unchecked(run_ids, row_indices), prepend=np.int32(-1)) != 0
        )
        feature_groups = (
            has_long_runs,
            run_pairs,
            row_indices[run_starts],
            np.add.reduceat(row_stats, run_starts),
        ), (~has_long_runs, row_pairs, row_indices, row_stats)
        histograms = np.empty((1, len(bins), width), complex)
        for feature_mask, pairs, indices, stats in feature_groups:
            if len(pairs):
                selected_pairs = (_take_unchecked(pair, indices) for pair in pairs)
                histograms[:, feature_mask] = _compute_histograms(
                    selected_pairs, None, stats, 1, width
                )[:, : feature_mask.sum()]
        return histograms

    return compute_node_histograms


def _draw_bootstrap_counts(block: Block, seed: int | None, tree: int) -> np.ndarray:
    """Return how often each row occurs in a tree's bootstrap sample. Deterministic across passes and task retries."""
    num_rows = len(block.labels)
    if seed is None:
        return np.ones(num_rows, np.uint8)
    draws = (
        np.random.PCG64([seed, tree, *block.place])
        .random_raw(num_rows // 4 + 1)
        .view(np.uint16)[:num_rows]
    )
    sample_counts = np.zeros(num_rows, np.uint8)
    for threshold in np.rint(_POISSON_CDF * (1 << 16)):
        if threshold < 1 << 16:
            sample_counts += (draws >= int(threshold)).view(np.uint8)
    return sample_counts


def _make_split_mask_fn(bins: np.ndarray) -> Callable[[int, int], np.ndarray]:
    """Return a function mapping a feature and cut to a bitmask of the rows that go right, memoized across trees."""
    return cache(lambda feature_idx, cut: np.packbits(bins[feature_idx] > cut))


def _select_histogram_rows(
    tree: Tree, get_right_mask: Callable[[int, int], np.ndarray], is_sampled: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the indices of the sampled rows in the ``tree.to_count`` nodes, and each row's slot.

    A slot is the position of the row's node in ``tree.to_count``. Slots are None if there are fewer than two nodes.
    """
    node_masks = [np.packbits(is_sampled)]
    for split in tree.splits:
        right_mask = node_masks[split.node] & get_right_mask(split.input, split.cut)
        node_masks += [node_masks[split.node] ^ right_mask, right_mask]

    def union_masks(nodes: Iterable[int]) -> np.ndarray:
        bits = reduce(
            np.bitwise_or,
            (node_masks[node] for node in nodes),
            np.zeros_like(node_masks[0]),
        )
        return np.unpackbits(bits, count=len(is_sampled))

    row_indices = np.flatnonzero(union_masks(tree.to_count).view(bool))
    max_slot = len(tree.to_count) - 1
    if max_slot < 1:
        return row_indices, None
    slots = np.zeros(len(is_sampled), np.min_scalar_type(max_slot))
    for bit in reversed(range(max_slot.bit_length())):
        slots += slots + union_masks(
            node for slot, node in enumerate(tree.to_count) if slot >> bit & 1
        )
    return row_indices, _take_unchecked(slots, row_indices)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values along the last axis. The indices are always valid, and clipping is faster than bounds checking."""
    return values.take(indices, axis=-1, mode="clip")


def _pack_bin_pairs(bins: np.ndarray, width: int) -> np.ndarray:
    """Pack the bins of each pair of features into one integer, which halves the number of histogram updates."""
    pairs = bins[::2].astype(np.min_scalar_type(width * width)) * width
    pairs[: len(bins) // 2] += bins[1::2]
    return pairs


def _compute_histograms(
    pairs: Iterable[np.ndarray],
    slots: np.ndarray | None,
    row_stats: np.ndarray,
    count: int,
    width: int,
) -> np.ndarray:
    """Sum ``row_stats`` by node, feature and bin for ``count`` nodes."""
    joint_hist = np.empty((count, width, width), complex)
    flat_indices = np.empty(len(row_stats), np.intp)
    histograms = []
    offsets = (
        None
        if slots is None
        else slots.astype(np.min_scalar_type(joint_hist.size)) * (width * width)
    )
    for pair in pairs:
        joint_hist.view(float).fill(0)
        flat_indices[:] = pair if offsets is None else pair + offsets
        np.add.at(joint_hist.reshape(-1), flat_indices, row_stats)
        histograms += [joint_hist.sum(axis=2), joint_hist.sum(axis=1)]
    return np.stack(histograms, axis=1)


def _grow_level(
    tree: Tree, parents: np.ndarray | None, level_hists: np.ndarray, min_leaf_rows: int
) -> tuple[Tree, np.ndarray]:
    """Return the tree grown by one level and the histograms of the nodes that were split. Ties go to the first split."""
    nodes, histograms = tree.to_count, level_hists
    if tree.splits:
        sibling_hists = parents - level_hists
        nodes += tuple(node + 1 if node % 2 else node - 1 for node in nodes)
        histograms = np.concatenate(
            [level_hists, np.where(sibling_hists.real > 0, sibling_hists, 0)]
        )
    left = histograms.cumsum(axis=2)[..., :-1]
    right = histograms[..., ::-1].cumsum(axis=2)[..., -2::-1]
    with np.errstate(all="ignore"):
        left_mean = left.imag / left.real
        right_mean = right.imag / right.real
        gains = (
            (left_mean - right_mean) ** 2
            * left.real
            * right.real
            / (left.real + right.real) ** 2
        )
        means_differ = np.abs(left_mean - right_mean) > _SAME_MEAN * np.abs(left_mean)
    gains = np.where(
        means_differ & (np.minimum(left.real, right.real) >= min_leaf_rows), gains, 0
    )

    sums = list(tree.sums or [complex(level_hists[0, 0].sum())])
    splits = list(tree.splits)
    to_count = []
    split_slots = np.flatnonzero(gains.any(axis=(1, 2)))
    for slot in split_slots:
        feature_idx, cut = np.argwhere(
            gains[slot] >= gains[slot].max() * (1 - _SAME_GAIN)
        )[0].tolist()
        best_idx = slot, feature_idx, cut
        splits.append(Split(nodes[slot], feature_idx, cut, float(gains[best_idx])))
        to_count.append(len(sums) + int(right[best_idx].real < left[best_idx].real))
        sums += [complex(left[best_idx]), complex(right[best_idx])]
    return Tree(tuple(sums), tuple(splits), tuple(to_count)), histograms[split_slots]
