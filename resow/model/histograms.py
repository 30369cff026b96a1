"""Per-task operations on blocks of binned examples for histogram-based tree training.

Each histogram cell is a complex number: the real part is the residual sum and the imaginary part is
the row count, so one addition updates both. The root is node 1; node n has children 2n and 2n + 1.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin indices of several numeric features are bit-packed into a code of up to this many bits,
# so their histograms can be built in one pass.
CODE_BITS = 10


class Tree(NamedTuple):
    """A decision tree: the (feature, last left bin) of each split and the value of each leaf."""

    splits: dict[int, tuple[int, int]]
    steps: dict[int, float]


class BinnedBlock(NamedTuple):
    """A block of examples with bit-packed numeric bins and sparsely stored flags."""

    # 1 or -1.
    labels: np.ndarray
    codes: np.ndarray
    # The rows with the n-th flag are flag_rows[flag_bounds[n] : flag_bounds[n + 1]].
    flag_rows: np.ndarray
    flag_bounds: np.ndarray
    # Running sum of tree predictions for each model; None before the first tree.
    margins: np.ndarray | None = None


def entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert dense or sparse vectors to COO format: row indices, feature indices and values."""
    values = vectors.field("values")
    lengths = values.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(vectors), dtype=np.int32), lengths)
    feature_indices = (
        np.arange(len(row_indices)) - (lengths.cumsum() - lengths)[row_indices]
    )
    is_sparse = vectors.field("type").to_numpy() == 0
    feature_indices[is_sparse[row_indices]] = (
        vectors.field("indices").flatten().to_numpy()
    )
    return row_indices, feature_indices, values.flatten().to_numpy()


class Binning:
    """Bin layout of the splittable features: numeric features, then flags with two bins each."""

    def __init__(self, thresholds: dict[int, list[float]], first_flag_index: int):
        # Each feature's vector index and the thresholds between its bins.
        self.places = np.array(sorted(thresholds), int)
        self.cuts = [thresholds[index] for index in self.places]
        self.first_flag = first_flag_index
        self.numbers = int(np.searchsorted(self.places, first_flag_index))
        self.flags = len(thresholds) - self.numbers
        self.bits = max(map(len, self.cuts), default=1).bit_length()
        self.per_code = max(CODE_BITS // self.bits, 1)

    def block(self, batches: Sequence[pa.RecordBatch]) -> BinnedBlock:
        """Bin record batches of labels and feature vectors into a single block."""
        labels, vectors = pa.concat_batches(batches).columns
        row_indices, feature_indices, values = entries(vectors)
        is_numeric = feature_indices < self.first_flag
        numeric_values = np.zeros((self.first_flag, len(labels)))
        numeric_values[feature_indices[is_numeric], row_indices[is_numeric]] = values[
            is_numeric
        ]
        code_dtype = np.min_scalar_type((1 << self.bits * self.per_code) - 1)
        codes = np.zeros((-(-self.numbers // self.per_code), len(labels)), code_dtype)
        for i in range(self.numbers):
            bins = np.searchsorted(self.cuts[i], numeric_values[self.places[i]]).astype(
                code_dtype
            )
            codes[i // self.per_code] |= bins << self.bits * (i % self.per_code)

        flag_entries = np.flatnonzero(~is_numeric & (values != 0))
        flag_entries = flag_entries[np.isin(feature_indices[flag_entries], self.places)]
        flag_entries = flag_entries[
            np.argsort(feature_indices[flag_entries], kind="stable")
        ]
        flag_offsets = np.searchsorted(
            feature_indices[flag_entries], self.places[self.numbers :]
        )
        signed_labels = (2 * labels.to_numpy() - 1).astype(np.int8)
        return BinnedBlock(
            signed_labels,
            codes,
            row_indices[flag_entries],
            np.append(flag_offsets, len(flag_entries)),
        )

    def advanced(self, block: BinnedBlock, trees: Sequence[Tree]) -> BinnedBlock:
        """Return the block with the predictions of each model's new tree added to its margins."""
        predictions = np.zeros((len(trees), len(block.labels)))
        for tree_predictions, tree in zip(predictions, trees, strict=True):
            node_masks = self._reached(block, tree)
            for leaf, leaf_value in tree.steps.items():
                tree_predictions[np.flatnonzero(node_masks[leaf])] = leaf_value
        return block._replace(
            margins=(
                predictions if block.margins is None else block.margins + predictions
            )
        )

    def tallies(
        self,
        block: BinnedBlock,
        model_index: int,
        tree: Tree,
        nodes: Sequence[int],
        rounding_unit: float,
    ) -> np.ndarray:
        """Build one histogram row per node: its total, each numeric feature's bins, then each flag.

        Residuals are rounded to integer multiples of ``rounding_unit``.
        """
        node_masks = self._reached(block, tree)
        num_bins = 1 << self.bits
        rows_by_node = [np.flatnonzero(node_masks[node]) for node in nodes]
        row_indices = np.concatenate(rows_by_node)
        node_indices = np.repeat(np.arange(len(nodes)), list(map(len, rows_by_node)))
        residuals = block.labels[row_indices].astype(float)
        if block.margins is not None:
            residuals = (
                4
                * residuals
                / (1 + np.exp(2 * residuals * block.margins[model_index][row_indices]))
            )
        row_stats = np.rint(residuals / rounding_unit) * rounding_unit + 1j

        def build_histogram(
            cells: np.ndarray, width: int, stats: np.ndarray = row_stats
        ) -> np.ndarray:
            histogram = np.zeros((len(nodes), width), complex)
            np.add.at(histogram.ravel(), cells, stats)
            return histogram

        histograms = [build_histogram(node_indices, 1)]
        width = num_bins**self.per_code
        offsets = node_indices * width
        for code in (
            block.codes.take(row_indices, axis=1) if tree.splits else block.codes
        ):
            joint_histogram = build_histogram(offsets + code, width)
            for _ in range(self.per_code):
                joint_histogram = joint_histogram.reshape(len(nodes), -1, num_bins)
                histograms.append(joint_histogram.sum(axis=1))
                joint_histogram = joint_histogram.sum(axis=2)

        row_positions = np.full(len(block.labels), -1)
        row_positions[row_indices] = np.arange(len(row_indices))
        flagged_rows = row_positions[block.flag_rows]
        flag_indices = np.repeat(np.arange(self.flags), np.diff(block.flag_bounds))[
            flagged_rows >= 0
        ]
        flagged_rows = flagged_rows[flagged_rows >= 0]
        flag_histogram = build_histogram(
            node_indices[flagged_rows] * self.flags + flag_indices,
            self.flags,
            row_stats[flagged_rows],
        )
        return np.hstack([*histograms[: 1 + self.numbers], flag_histogram])

    def best_split(
        self, histogram: np.ndarray
    ) -> tuple[float, tuple[int, int], complex] | None:
        """Return a node's best split as (variance reduction, split, left child statistics).

        Ties go to the first split. Return None if no split reduces the variance.
        """
        total, bin_stats, flag_stats = np.split(
            histogram, [1, 1 + (self.numbers << self.bits)]
        )
        left = np.append(
            bin_stats.reshape(-1, 1 << self.bits).cumsum(axis=1), total - flag_stats
        )
        candidates = np.flatnonzero((left.imag > 0) & (left.imag < total.imag))
        left, right = left[candidates], total - left[candidates]
        mean_diff = left.real / left.imag - right.real / right.imag
        gains = left.imag * right.imag * (mean_diff / total.imag) ** 2
        if not gains.any():
            return None
        best_index = gains.argmax()
        best_cell = int(candidates[best_index])
        flag_index = best_cell - len(bin_stats)
        split = (
            divmod(best_cell, 1 << self.bits)
            if flag_index < 0
            else (self.numbers + flag_index, 0)
        )
        return float(gains[best_index]), split, complex(left[best_index])

    def _reached(self, block: BinnedBlock, tree: Tree) -> dict[int, np.ndarray]:
        """Map each node to a boolean mask of the rows that reach it."""
        node_masks = {1: np.ones(len(block.labels), bool)}
        for node, (feature, last_left_bin) in sorted(tree.splits.items()):
            if feature < self.numbers:
                shifted_codes = block.codes[feature // self.per_code] >> self.bits * (
                    feature % self.per_code
                )
                goes_right = (shifted_codes & (1 << self.bits) - 1) > last_left_bin
            else:
                start, stop = block.flag_bounds[feature - self.numbers :][:2]
                goes_right = np.zeros(len(block.labels), bool)
                goes_right[block.flag_rows[start:stop]] = True
            node_masks[2 * node] = node_masks[node] & ~goes_right
            node_masks[2 * node + 1] = node_masks[node] & goes_right
        return node_masks
