"""Partition points into compact spatial tiles of bounded size, and route queries to the relevant tiles.

A *point table* has a unique `_id` (bigint) and a `_point` (array of doubles); other columns are passed
through. Tiles are split at the medians of a sample, so they adapt to the density of the data.
Duplicates of a single point are salted across as many tiles as needed.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit
from pyspark.sql.types import StructType

from shoal.functions.arrow import to_transposed_matrix
from shoal.functions.sql import double, in_sample, aliased_columns, quote
from shoal.operators.boxtree import BoxTree
from shoal.operators.joins import HotKeys
from shoal.operators.staging import Sized, checkpoint
from shoal.session import MIN_TASK_ROWS, size_limit, task_count

# Distance between groups along a dedicated axis, large enough that no search crosses groups.
GROUP_SPACING = 2.0**400
ANY_DISTANCE2 = GROUP_SPACING**2 / 2
MAX_COORDINATE = 1e100

# Only this bounded sample and one summary row per tile are collected to the driver.
MAX_SAMPLE_ROWS = 1 << 22
SAMPLE_ROWS_PER_TILE = 64

_SALTED_POINT_EXPR = "array_append(_point, double(hash(_id)))"

# A function of (queries, targets) that one task applies to one tile.
TileFunction = Callable[[pa.Table, pa.Table], pa.Table]


def with_ids(df: DataFrame, id_col: str = "_id") -> DataFrame:
    """Append a unique, non-negative row id. The ids are stable only after the result is checkpointed."""
    return df.selectExpr("*", f"monotonically_increasing_id() AS {id_col}")


def is_valid_point(coordinates: Sequence[str]) -> str:
    """Build a predicate that is true if no coordinate is null, NaN or large enough to overflow distances."""
    checks = [
        f"abs(double({quote(column)})) <= {double(MAX_COORDINATE)}"
        for column in coordinates
    ]
    return f"coalesce({' AND '.join(checks)}, false)"


def point_expr(coordinates: Sequence[str], group_col: str | None = None) -> str:
    """Build the `_point` expression. Points with different integer values in `group_col` are never neighbors."""
    axis_exprs = [f"double({quote(column)})" for column in coordinates]
    if group_col:
        axis_exprs.insert(0, f"{quote(group_col)} * {double(GROUP_SPACING)}")
    return f"array({', '.join(axis_exprs)}) AS _point"


class TilePartitioner:
    """A k-d tree partitioner that splits space into tiles holding roughly equal shares of a sample.

    The sample's last axis is a salt (a hash of the row id), used only to split duplicates of one point.
    """

    def __init__(self, sample: np.ndarray, tiles: int):
        self.dimensions = len(sample) - 1
        nodes, queue = [], deque([sample])
        while queue:
            block = queue.popleft()
            split = self._choose_cut(
                block, round(tiles * block.shape[1] / sample.shape[1])
            )
            if split is None:
                nodes.append((0, 0.0, -1))
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(nodes) + len(queue) + 1))
            queue += [
                block[:, block[axis] <= threshold],
                block[:, block[axis] > threshold],
            ]
        self.axis, self.value, self.first_child = map(
            np.array, zip(*nodes, strict=True)
        )
        self.tile = np.cumsum(self.first_child < 0, dtype=np.int32) - 1
        self.tiles = int(self.tile[-1]) + 1

    @staticmethod
    def _choose_cut(block: np.ndarray, tiles: int) -> tuple[int, float] | None:
        if tiles < 2:
            return None
        sorted_coords = np.sort(block, axis=1)
        trim = block.shape[1] // 10
        # Choose the axis mainly by its trimmed range, so a single extreme outlier does not produce thin tiles.
        spread = (
            sorted_coords[:, -1 - trim]
            - sorted_coords[:, trim]
            + (sorted_coords[:, -1] - sorted_coords[:, 0]) / 1000
        )[:-1]
        axis = int(spread.argmax()) if spread.any() else len(spread)
        split_positions = np.flatnonzero(np.diff(sorted_coords[axis]))
        if not len(split_positions):
            return None
        target_rank = block.shape[1] * (tiles // 2) / tiles
        return (
            axis,
            sorted_coords[
                axis,
                split_positions[np.abs(split_positions + 1 - target_rank).argmin()],
            ],
        )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the tile id of each point."""
        node = np.zeros(points.shape[1], dtype=np.int64)
        active = np.arange(points.shape[1])
        while len(active := active[self.first_child[node[active]] >= 0]):
            parent = node[active]
            node[active] = self.first_child[parent] + (
                points[self.axis[parent], active] > self.value[parent]
            )
        return self.tile[node]


@dataclass(frozen=True)
class TiledPoints:
    """A point table with each point assigned to a `_tile`."""

    points: Sized
    cuts: TilePartitioner | None

    @classmethod
    def build(cls, points: Sized) -> "TiledPoints":
        """Partition the point table into one tile per task."""
        tiles = task_count(points.frame.sparkSession, points.rows)
        partitioner = None
        if tiles > 1:
            fraction = min(tiles * SAMPLE_ROWS_PER_TILE, MAX_SAMPLE_ROWS) / points.rows
            sample = (
                points.frame.filter(in_sample("_id", fraction))
                .selectExpr(_SALTED_POINT_EXPR)
                .toArrow()
            )
            partitioner = (
                TilePartitioner(to_transposed_matrix(sample.column(0)), tiles)
                if len(sample)
                else None
            )
        tiled = cls(points, partitioner).locate(points.frame)
        return cls(
            points.derive(checkpoint(tiled) if partitioner else tiled), partitioner
        )

    @property
    def tiles(self) -> int:
        """The number of tiles."""
        return self.cuts.tiles if self.cuts else 1

    def locate(self, queries: DataFrame) -> DataFrame:
        """Append a `_tile` column identifying the tile that contains each query point."""
        partitioner = self.cuts
        if partitioner is None:
            return queries.withColumn("_tile", lit(0))
        tile_udf = arrow_udf(
            lambda points: pa.array(partitioner.locate(to_transposed_matrix(points))),
            "int",
        )
        return queries.withColumn("_tile", tile_udf(expr(_SALTED_POINT_EXPR)))

    def outline(self, **totals: str) -> tuple[BoxTree, dict[str, np.ndarray]]:
        """Return a tree over the tiles' bounding boxes, and the named aggregates in tile order."""
        axes = range(self.cuts.dimensions)
        bbox_aggs = {
            agg: f"array({', '.join(f'{agg}(_point[{axis}])' for axis in axes)})"
            for agg in ("min", "max")
        }
        tile_stats = (
            self.points.frame.groupBy("_tile")
            .agg(*aliased_columns(**bbox_aggs, **totals))
            .toArrow()
            .sort_by("_tile")
        )
        tree = BoxTree(
            to_transposed_matrix(tile_stats["min"]),
            to_transposed_matrix(tile_stats["max"]),
        )
        return tree, {name: tile_stats[name].to_numpy() for name in totals}

    def each_tile(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply `func` to the rows of each tile."""
        return (
            self.points.frame.repartitionById(self.tiles, "_tile")
            .groupBy("_tile")
            .applyInArrow(func, schema)
        )

    def visit(
        self,
        routed_queries: Sized,
        target_columns: Sequence[str],
        func: TileFunction,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the queries and the indexed points by `_tile`, and apply `func` to each group.

        A tile with too many queries for one task is salted: its points are replicated and its queries
        are split across the replicas. `func` is also called for tiles with no queries.
        """
        spark = routed_queries.frame.sparkSession
        queries = routed_queries.frame
        targets = self.points.frame.select("_tile", *target_columns)
        partition_expr, num_partitions = "_tile", self.tiles
        if routed_queries.rows > 4 * size_limit(spark, MIN_TASK_ROWS):
            hot_tiles = HotKeys.find(
                queries,
                ["_tile"],
                routed_queries.rows // task_count(spark, routed_queries.rows),
            )
            if hot_tiles.salts:
                queries, targets = hot_tiles.deal(queries), hot_tiles.copy(targets)
                partition_expr = f"int(if(_salt = 0, _tile, {self.tiles - 1} + _salt))"
                num_partitions = self.tiles + hot_tiles.salts
        # Both sides may share lineage, so re-alias the columns to avoid ambiguous references.
        targets = targets.selectExpr(*(f"{name} AS {name}" for name in targets.columns))
        left, right = (
            df.selectExpr("*", f"{partition_expr} AS _task")
            .repartitionById(num_partitions, "_task")
            .groupBy("_task")
            for df in (queries, targets)
        )
        return left.cogroup(right).applyInArrow(func, schema)
