"""Isolation forest (Liu, Ting and Zhou 2008): rows isolated by few random splits are outliers.

Rows are assigned to trees by hash, so every row is used to train at least one tree. All trees are built
together, one level per pass, using only the row count and feature ranges of each node.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shoal.errors import DataError
from shoal.functions.arrow import to_transposed_matrix
from shoal.functions.sql import aliased_columns, quote
from shoal.operators.staging import Sized
from shoal.operators.tiles import point_expr

# On small datasets, trees share training rows so that each gets about this many.
MIN_TREE_ROWS = 256


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees, stored one per array row; the children of node i are 2i and 2i + 1.

    `sizes` holds the row count of each node. Unsplit nodes have an infinite threshold in `cuts`.
    """

    features: Sequence[str]
    axes: np.ndarray
    cuts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(
        cls,
        dataset: Sized,
        key: str,
        features: Sequence[str],
        trees: int = 100,
        depth: int = 10,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit the forest on all rows. The model size depends only on `trees` and `depth`."""
        if dataset.rows < 2:
            raise DataError(
                f"At least 2 rows of {key} are needed, but there are {dataset.rows}"
            )
        num_shards = min(max(dataset.rows // MIN_TREE_ROWS, 1), trees)
        tree_ids_expr = f"sequence(pmod(xxhash64({quote(key)}, {seed}), {num_shards}), {trees - 1}, {num_shards})"
        examples = dataset.frame.selectExpr(
            point_expr(features), f"explode({tree_ids_expr}) AS tree"
        )

        rng = np.random.default_rng(seed)
        split_shape = (trees, 2**depth)
        forest = cls(
            features,
            np.zeros(split_shape, int),
            np.full(split_shape, np.inf),
            np.zeros((trees, 2 ** (depth + 1)), int),
        )
        for level in range(depth + 1):
            node_stats = forest._nodes_at(level, examples)
            tree = node_stats["tree"].to_numpy()
            node = node_stats["node"].to_numpy()
            forest.sizes[tree, node] = node_stats["size"].to_numpy()
            if level < depth:
                lows, highs = to_transposed_matrix(
                    node_stats["lows"]
                ), to_transposed_matrix(node_stats["highs"])
                axis = (rng.random(lows.shape) + (lows < highs)).argmax(axis=0)
                low, high = (
                    bounds[axis, np.arange(len(axis))] for bounds in (lows, highs)
                )
                threshold = np.minimum(
                    rng.uniform(low, high), np.nextafter(high, -np.inf)
                )
                forest.axes[tree, node], forest.cuts[tree, node] = axis, np.where(
                    low < high, threshold, np.inf
                )
        return forest

    def score(self, df: DataFrame) -> DataFrame:
        """Append `outlier_score`, which is near 1 for outliers and 0.5 or less for inliers."""
        trees, width = self.cuts.shape
        depth = width.bit_length() - 1
        leaves = np.arange(width, 2 * width)
        split_counts = sum(
            np.isfinite(self.cuts[:, leaves >> shift]).astype(int)
            for shift in range(1, depth + 1)
        )
        path_lengths = (
            split_counts + _expected_path_length(self.sizes[:, leaves])
        ) / _expected_path_length(self.sizes[:, [1]])

        @arrow_udf("double")
        def outlier_score(column: pa.Array) -> pa.Array:
            points = to_transposed_matrix(column)
            total = sum(
                path_lengths[tree].take(self._descend(points, tree, depth) - width)
                for tree in range(trees)
            )
            return pa.array(2 ** (-total / trees))

        scored = df.selectExpr("*", point_expr(self.features)).withColumn(
            "outlier_score", outlier_score("_point")
        )
        return scored.drop("_point")

    def _descend(
        self, points: np.ndarray, tree: int | np.ndarray, levels: int
    ) -> np.ndarray:
        """Return the node each point reaches after traversing the given number of levels of its tree."""
        row_indices = np.arange(points.shape[1])
        node = np.ones(points.shape[1], np.int64)
        for _ in range(levels):
            flat_index = tree * self.cuts.shape[1] + node
            node = 2 * node + (
                points.take(self.axes.take(flat_index) * len(row_indices) + row_indices)
                > self.cuts.take(flat_index)
            )
        return node

    def _nodes_at(self, level: int, examples: DataFrame) -> pa.Table:
        """Collect the row count (`size`) and feature bounds (`lows`, `highs`) of each non-empty node at `level`."""

        def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                nodes = self._descend(
                    to_transposed_matrix(batch["_point"]),
                    batch["tree"].to_numpy(),
                    level,
                )
                yield batch.append_column("node", pa.array(nodes))

        lows, highs = (
            ", ".join(f"{agg}(_point[{i}])" for i in range(len(self.features)))
            for agg in ("min", "max")
        )
        grouped = examples.mapInArrow(
            assign_nodes, "_point array<double>, tree bigint, node bigint"
        ).groupBy("tree", "node")
        node_stats = grouped.agg(
            *aliased_columns(
                size="count(*)", lows=f"array({lows})", highs=f"array({highs})"
            )
        ).toArrow()
        return node_stats.sort_by([("tree", "ascending"), ("node", "ascending")])


def _expected_path_length(num_rows: np.ndarray) -> np.ndarray:
    """Return the mean leaf depth of a random binary tree over n rows: 2H(n) - 2, where H is the harmonic number."""
    n = np.maximum(num_rows, 1.0)
    return np.where(
        num_rows > 1,
        2 * (np.log(n) + np.euler_gamma + 1 / (2 * n) - 1 / (12 * n**2) - 1),
        0,
    )
