"""Gradient boosting on compact blocks, for training sets that are too large for ``GBTClassifier``.

``GBTClassifier`` stores four bytes per feature per example, including unset flags, and scans them
all at each level of each tree. This implementation scans only the smaller child of each split, and
only the flags that are set. It uses the same candidate splits, loss and growth rules, so it produces
the same trees up to rounding and tie-breaking between equally good splits.
"""

import json
import math
import operator
import pickle
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resow.model.encoding import VECTOR_COLUMN
from resow.model.histograms import Binning, BinnedBlock, Tree, entries
from resow.operators.packing import LABEL
from resow.sources.tables import create_local_df
from resow.storage.files import temporary_folder
from resow.storage.scratch import scratch_dir

# Minimum sample size that ``GBTClassifier`` uses to find candidate splits.
SPLIT_SAMPLE_SIZE = 10_000
BATCHES_PER_BLOCK = 8
ROWS_PER_TASK = 2_000_000
# Maximum number of tasks whose histograms are merged by a single reducer.
FAN_IN = 32
# Checkpoint interval, in trees. Each tree extends the RDD lineage, and checkpointing truncates it.
CHECKPOINT_TREES = 25
NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


@dataclass
class _TreeBuilder:
    """Builds a tree level by level, with one pass over the examples per level."""

    max_depth: int
    weight: float
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    totals: dict[int, complex] = field(default_factory=dict)
    # Nodes that need histograms next. Sibling histograms are derived by subtraction from the parent.
    wanted: list[int] = field(default_factory=lambda: [1])
    parents: dict[int, np.ndarray] = field(default_factory=dict)

    def grow(self, histograms: Iterator[np.ndarray], binning: Binning) -> None:
        """Consume one histogram per node in ``wanted`` and split the nodes at that level."""
        level = {node: next(histograms) for node in self.wanted}
        level |= {
            node ^ 1: self.parents[node // 2] - level[node]
            for node in level
            if node > 1
        }
        self.parents, self.wanted = level, []
        for node, histogram in level.items():
            depth, self.totals[node] = node.bit_length() - 1, complex(histogram[0])
            if depth < self.max_depth and (best_split := binning.best_split(histogram)):
                self.gains[node], self.splits[node], left = best_split
                right = self.totals[node] - left
                self.totals |= {2 * node: left, 2 * node + 1: right}
                if depth + 1 < self.max_depth:
                    self.wanted.append(2 * node + (right.imag < left.imag))

    def mean(self, node: int) -> float:
        return self.totals[node].real / self.totals[node].imag

    @property
    def tree(self) -> Tree:
        leaves = self.totals.keys() - self.splits.keys()
        return Tree(
            dict(self.splits), {leaf: self.mean(leaf) * self.weight for leaf in leaves}
        )


def fit_in_blocks(
    classifiers: Sequence[GBTClassifier],
    examples: DataFrame,
    count: int,
    num_numeric: int,
    flags: int,
) -> list[GBTClassificationModel]:
    """Fit classifiers that differ only in depth and step size, sharing each pass over the data.

    ``examples`` has ``count`` rows. Each vector holds ``num_numeric`` numeric features followed by
    ``flags`` binary features.
    """
    if (
        len(
            {(clf.getMaxIter(), clf.getMaxBins(), clf.getSeed()) for clf in classifiers}
        )
        != 1
    ):
        raise ValueError(
            "models fitted together must share their number of trees, bins and seed"
        )
    spark = examples.sparkSession
    first_classifier = classifiers[0]
    scratch_dir(spark)
    binning = Binning(
        _find_candidate_splits(examples, count, first_classifier), num_numeric
    )
    # Residuals are bounded by 4, so quantizing to this unit makes sums exact in any reduction order.
    unit = 2.0 ** (count.bit_length() + 2 - 53)
    cached_rdds = [_blocks(examples, count, binning)]
    rounds = []
    try:
        for iteration in range(first_classifier.getMaxIter()):
            if rounds:
                cached_rdds.append(
                    _advanced(
                        cached_rdds[-1], binning, [prev.tree for prev in rounds[-1]]
                    )
                )
            blocks = cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK)
            if iteration and iteration % CHECKPOINT_TREES == 0:
                blocks.checkpoint()
            trees = [
                _TreeBuilder(clf.getMaxDepth(), clf.getStepSize() if iteration else 1.0)
                for clf in classifiers
            ]
            while any(tree.wanted for tree in trees):
                histograms = iter(_aggregate_histograms(blocks, binning, trees, unit))
                for tree in trees:
                    tree.grow(histograms, binning)
            rounds.append(trees)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return [
        _to_spark_model(spark, classifier, trees, binning, num_numeric + flags)
        for classifier, trees in zip(classifiers, zip(*rounds), strict=True)
    ]


def _find_candidate_splits(
    examples: DataFrame, count: int, classifier: GBTClassifier
) -> dict[int, list[float]]:
    """Find each feature's split thresholds, using the same rows the classifier would sample."""
    spark = examples.sparkSession
    num_bins = min(classifier.getMaxBins(), count)
    fraction = min(max(num_bins**2, SPLIT_SAMPLE_SIZE) / count, 1.0)
    sample_df = examples.select(VECTOR_COLUMN)
    if fraction < 1:
        # Sample the JVM RDD, since DataFrames and Python RDDs select different rows for the same seed.
        rng = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            classifier.getSeed()
        )
        rows = sample_df._jdf.javaRDD().sample(False, fraction, rng.nextInt())
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(rows, sample_df._jdf.schema()), spark
        )
    _, indices, values = entries(
        sample_df.select(F.unwrap_udt(VECTOR_COLUMN)).toArrow()[0].combine_chunks()
    )
    indices = indices[values != 0]
    values = values[values != 0]
    order = np.argsort(indices)
    unique_indices, starts = np.unique(indices[order], return_index=True)
    by_feature = zip(
        unique_indices.tolist(), np.split(values[order], starts)[1:], strict=True
    )
    return {
        i: splits
        for i, nonzero in by_feature
        if (splits := _compute_split_thresholds(nonzero, fraction * count, num_bins))
    }


def _compute_split_thresholds(
    nonzero: np.ndarray, rows: float, num_bins: int
) -> list[float]:
    """Return midpoint thresholds for roughly equal-frequency bins, counting implicit zeros."""
    counts = dict(
        zip(*(array.tolist() for array in np.unique(nonzero, return_counts=True)))
    )
    if rows - len(nonzero) > 100 * math.ulp(1) * len(nonzero):
        counts[0.0] = rows - len(nonzero)
    thresholds = []
    cumulative = 0
    target = rows / num_bins
    for lower, upper in pairwise(sorted(counts)):
        cumulative += counts[lower]
        if len(counts) <= num_bins or abs(cumulative - target) < abs(
            cumulative + counts[upper] - target
        ):
            thresholds.append((lower + upper) / 2)
            target += rows / num_bins
    return thresholds


def _blocks(examples: DataFrame, count: int, binning: Binning) -> RDD:
    """Bin the examples into blocks, repartitioned so every core gets the same number of tasks.

    Blocks are stored as plain tuples so executors can unpickle them without this package.
    """

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, group in enumerate(batched(batches, BATCHES_PER_BLOCK)):
            yield pa.record_batch(
                {"n": [i], "block": [pickle.dumps(tuple(binning.block(group)))]}
            )

    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(count / num_cores / ROWS_PER_TASK)
    blocks = examples.select(LABEL, F.unwrap_udt(VECTOR_COLUMN)).mapInArrow(
        bin_batches, "n long, block binary"
    )
    # Round-robin repartitioning starts at a random partition, which causes skew with so few rows.
    partition_id = (F.spark_partition_id() + F.col("n")).cast("int")
    repartitioned_df = blocks.withColumn("turn", partition_id).repartitionById(
        num_partitions, "turn"
    )
    return repartitioned_df.rdd.map(lambda row: pickle.loads(row.block))


def _advanced(blocks: RDD, binning: Binning, trees: Sequence[Tree]) -> RDD:
    return blocks.map(lambda block: tuple(binning.advanced(BinnedBlock(*block), trees)))


def _aggregate_histograms(
    blocks: RDD, binning: Binning, trees: Sequence[_TreeBuilder], unit: float
) -> np.ndarray:
    """Return one histogram row per pending node of each tree, summed over all examples in one pass."""
    requests = [
        (i, builder.tree, builder.wanted)
        for i, builder in enumerate(trees)
        if builder.wanted
    ]

    def compute_histograms(block: tuple) -> np.ndarray:
        return np.vstack(
            [
                binning.tallies(BinnedBlock(*block), *request, unit)
                for request in requests
            ]
        )

    depth = max(math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)), 1)
    return blocks.map(compute_histograms).treeReduce(operator.add, depth)


def _to_spark_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    trees: Sequence[_TreeBuilder],
    binning: Binning,
    inputs: int,
) -> GBTClassificationModel:
    """Convert the trees to a Spark ML model via temporary files, as it cannot be built directly."""
    model_params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        version_info = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
        }
        identity = {"class": f"org.apache.spark.ml.{class_name}", "uid": classifier.uid}
        return json.dumps(
            identity
            | version_info
            | {"paramMap": params, "defaultParamMap": {}}
            | sizes
        )

    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        model_params,
        numFeatures=inputs,
        numTrees=len(trees),
    )
    tree_metadata = build_metadata(
        "regression.DecisionTreeRegressionModel", {"impurity": "variance"}
    )
    weights = [
        (tree_id, tree_metadata, tree.weight) for tree_id, tree in enumerate(trees)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_node_data(tree, binning)
    ]
    tables = {
        "treesMetadata": create_local_df(
            spark, weights, "treeID int, metadata string, weights double"
        ),
        "data": create_local_df(spark, nodes, NODE_SCHEMA),
    }
    with temporary_folder(spark, scratch_dir(spark)) as folder:
        folder.write_text("metadata", model_metadata)
        for name, table in tables.items():
            table.write.parquet((folder / name).path)
        return GBTClassificationModel.read().session(spark).load(folder.path)


def _iter_node_data(tree: _TreeBuilder, binning: Binning) -> Iterator[tuple]:
    """Yield a tree's ``nodeData`` rows. Squared residuals are NaN, as scores and gains don't use them."""
    node_ids = {node: i for i, node in enumerate(sorted(tree.totals))}
    for node, total in tree.totals.items():
        if node in tree.splits:
            feature, split_bin = tree.splits[node]
            split = int(binning.places[feature]), [binning.cuts[feature][split_bin]], -1
            split_fields = (
                tree.gains[node],
                node_ids[2 * node],
                node_ids[2 * node + 1],
                split,
            )
        else:
            split_fields = -1.0, -1, -1, (-1, [], -1)
        impurity_stats = [total.imag, total.real, math.nan]
        yield node_ids[node], tree.mean(node), math.nan, impurity_stats, int(
            total.imag
        ), *split_fields
