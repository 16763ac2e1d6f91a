"""Exact neighbour searches over tiled points.

Every search takes two passes. Each query first runs against its home tile, the one that contains it.
That result and the tiles' bounding boxes prune the tiles that cannot affect it; the query is sent to
the remaining tiles, and the partial results are merged. No radius has to be guessed, and the work
scales with the number of points rather than with the number of close pairs.

A query may include `_reach2`, its maximum squared search distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from shoal.functions.arrow import to_transposed_matrix, to_list_array
from shoal.functions.sql import aliased_columns, quote_all
from shoal.operators.boxtree import BoxTree
from shoal.operators.staging import Sized, checkpoint, materialize
from shoal.operators.tiles import ANY_DISTANCE2, TiledPoints

_NO_VALUE = np.iinfo(np.int64).max
_NEIGHBOR = pa.struct([("dist2", pa.float64()), ("id", pa.int64())])


def nearest(index: TiledPoints, k: int | None, queries: Sized | None = None) -> Sized:
    """Append `_near`: the `dist2` and `id` of each query's k nearest neighbours, nearest first.

    Without `queries` the indexed points are the queries, and each counts as its own neighbour.
    With `k=None` all points within `_reach2` are returned. Ties are broken by lowest id, except
    that the choice among many duplicates of the query point is arbitrary.
    """
    result_type = ArrayType(
        StructType([StructField("dist2", DoubleType()), StructField("id", LongType())])
    )
    return _search(
        index,
        queries,
        _KnnQuery(k or np.iinfo(np.int32).max),
        StructField("_near", result_type),
    )


def sum_within(
    index: TiledPoints,
    radius: float,
    tolerance: float = 0.0,
    queries: Sized | None = None,
) -> Sized:
    """Append `_total`: the sum of `_value`, a positive integer, over points within `radius` of each query.

    Points up to `tolerance` beyond the radius may be included, so whole boxes can be aggregated at once.
    """
    tile_query = _RadiusAggregateQuery("sum", radius**2, (radius + tolerance) ** 2)
    return _search(index, queries, tile_query, StructField("_total", LongType()))


def lowest_within(
    index: TiledPoints, radius: float, queries: Sized | None = None
) -> Sized:
    """Append `_lowest`: the minimum `_value` of the points within `radius`, or null if there are none."""
    results = _search(
        index,
        queries,
        _RadiusAggregateQuery("min", radius**2, radius**2),
        StructField("_lowest", LongType()),
    )
    return results.derive(
        results.frame.withColumn("_lowest", expr(f"nullif(_lowest, {_NO_VALUE}L)"))
    )


class _TileQuery(Protocol):
    """Interface for a search that is evaluated per tile and merged across tiles."""

    target_columns: Sequence[str]

    def tile_totals(self) -> dict[str, str]:
        """Return the per-tile aggregate expressions that `widen` needs."""

    def combine(self, column: str) -> str:
        """Return the SQL aggregate that combines a query's partial results from other tiles."""

    def merge(self, home_column: str, other_column: str) -> str:
        """Return the SQL expression that merges the home tile's result with the other tiles' combined result."""

    def answer(self, queries: pa.Table, targets: pa.Table) -> pa.Array:
        """Evaluate each query against the points of one tile."""

    def widen(
        self, tiles: BoxTree, totals: dict, queries: pa.Table, home_results: pa.Array
    ) -> tuple:
        """Return partial results refined by the tile bounding boxes, and the (query, tile) pairs left to search."""


@dataclass(frozen=True)
class _KnnQuery:
    """A k-nearest-neighbour search."""

    k: int
    target_columns = ("_id", "_point")

    def tile_totals(self) -> dict[str, str]:
        return {}

    def combine(self, column: str) -> str:
        return f"flatten(collect_list({column}))"

    def merge(self, home_column: str, other_column: str) -> str:
        return f"slice(sort_array(concat({home_column}, {other_column})), 1, {self.k})"

    def answer(self, queries: pa.Table, targets: pa.Table) -> pa.ListArray:
        if not len(queries) or not len(targets):
            return to_list_array(np.empty(0), pa.array([], _NEIGHBOR), len(queries))
        points, ids = self._without_spare_copies(
            to_transposed_matrix(targets["_point"]), targets["_id"].to_numpy()
        )
        tree = BoxTree(points)
        cost = tree.gap2(to_transposed_matrix(queries["_point"]))
        bound = np.minimum(
            self._reach2(queries), tree.cost_bound(len(queries), cost, self.k)
        )
        query_idx, dist2, item_idx = tree.cheapest(cost, bound, self.k, ids)
        return to_list_array(
            query_idx,
            pa.StructArray.from_arrays([dist2, ids[item_idx]], type=_NEIGHBOR),
            len(queries),
        )

    def widen(
        self,
        tiles: BoxTree,
        totals: dict,
        queries: pa.Table,
        home_results: pa.ListArray,
    ):
        bound = self._reach2(queries)
        offsets = home_results.offsets.to_numpy()
        has_k_neighbors = np.diff(offsets) == self.k
        kth_dist2 = home_results.values.field("dist2").to_numpy()[
            offsets[1:][has_k_neighbors] - 1
        ]
        # A query with k neighbours at distance zero cannot improve, so it skips all other tiles.
        bound[has_k_neighbors] = np.where(kth_dist2 > 0, kth_dist2, -1)
        return home_results, *tiles.within(
            tiles.gap2(to_transposed_matrix(queries["_point"])), bound
        )

    @staticmethod
    def _reach2(queries: pa.Table) -> np.ndarray:
        if "_reach2" in queries.column_names:
            return np.minimum(queries["_reach2"].to_numpy(), ANY_DISTANCE2)
        return np.full(len(queries), ANY_DISTANCE2)

    def _without_spare_copies(
        self, points: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, *points))
        sorted_points = points[:, order]
        keep_mask = np.ones(len(ids), dtype=bool)
        keep_mask[self.k :] = (
            sorted_points[:, self.k :] != sorted_points[:, : -self.k]
        ).any(axis=0)
        return points.take(order[keep_mask], axis=1), ids[order[keep_mask]]


@dataclass(frozen=True)
class _RadiusAggregateQuery:
    """A `sum` or `min` over a radius search. Points between the inner and outer radii may be included."""

    how: str
    inner2: float
    outer2: float
    target_columns = ("_point", "_value")

    def tile_totals(self) -> dict[str, str]:
        return {"value": self.combine("_value")}

    def combine(self, column: str) -> str:
        return f"{self.how}({column})"

    def merge(self, home_column: str, other_column: str) -> str:
        return (
            f"{home_column} + {other_column}"
            if self.how == "sum"
            else f"least({home_column}, {other_column})"
        )

    def answer(self, queries: pa.Table, targets: pa.Table) -> pa.Array:
        if not len(queries) or not len(targets):
            return pa.array(self._neutral(len(queries)))
        return pa.array(
            self._fold(
                BoxTree(to_transposed_matrix(targets["_point"])),
                targets["_value"].to_numpy(),
                queries,
            )[0]
        )

    def widen(
        self, tiles: BoxTree, totals: dict, queries: pa.Table, home_results: pa.Array
    ):
        result, query_idx, tile_idx = self._fold(tiles, totals["value"], queries)
        home_query_idx = query_idx[tile_idx == queries["_tile"][0].as_py()]
        result[home_query_idx] = self._operation(
            result[home_query_idx], home_results.to_numpy()[home_query_idx]
        )
        affects_result = (
            self._operation(result[query_idx], totals["value"][tile_idx])
            != result[query_idx]
        )
        return pa.array(result), query_idx[affects_result], tile_idx[affects_result]

    @property
    def _operation(self) -> np.ufunc:
        return np.add if self.how == "sum" else np.minimum

    def _neutral(self, num_rows: int) -> np.ndarray:
        return np.full(num_rows, 0 if self.how == "sum" else _NO_VALUE)

    def _fold(self, tree: BoxTree, values: np.ndarray, queries: pa.Table):
        """Aggregate the nodes fully within each query's radius; also return partially overlapping (query, item) pairs."""
        points = to_transposed_matrix(queries["_point"])
        result = self._neutral(len(queries))
        min_dist2 = tree.gap2(points)
        max_dist2 = tree.span2(points)
        node_aggregates = tree.rollup(values, self._operation)

        def visit_nodes(level, query_idx, node_idx):
            intersects = min_dist2(level, query_idx, node_idx) <= self.inner2
            node_values = node_aggregates[level][node_idx]
            contained = intersects & (
                max_dist2(level, query_idx, node_idx) <= self.outer2
            )
            self._operation.at(result, query_idx[contained], node_values[contained])
            return (
                intersects
                & ~contained
                & (self._operation(result[query_idx], node_values) != result[query_idx])
            )

        query_idx, item_idx = tree.pairs(len(queries), visit_nodes)
        return result, query_idx, item_idx


def _search(
    index: TiledPoints,
    queries: Sized | None,
    tile_query: _TileQuery,
    result_field: StructField,
) -> Sized:
    query_points = (
        index.points if queries is None else queries.derive(index.locate(queries.frame))
    )
    search_columns = [
        column
        for column in ("_id", "_point", "_reach2")
        if column in query_points.frame.columns
    ]
    first_pass = materialize(
        _query_home_tiles(
            index, query_points, search_columns, tile_query, result_field
        ),
        visits="sum(size(_other_tiles))",
    )
    result_name = result_field.name
    output_columns = [*search_columns, "_rest.*", result_field.name]
    if not first_pass.totals["visits"]:
        return query_points.derive(
            first_pass.frame.select(*output_columns).drop("_tile")
        )

    def search_tile(batch: pa.Table, targets: pa.Table) -> pa.Table:
        return pa.table(
            {"_id": batch["_id"], result_name: tile_query.answer(batch, targets)}
        )

    cross_tile_queries = Sized(
        first_pass.frame.selectExpr(*search_columns, "explode(_other_tiles) AS _tile"),
        first_pass.totals["visits"],
    )
    partial_results = index.visit(
        cross_tile_queries,
        tile_query.target_columns,
        search_tile,
        StructType([StructField("_id", LongType()), result_field]),
    )
    second_pass = partial_results.groupBy("_id").agg(
        *aliased_columns(_later=tile_query.combine(result_name))
    )
    merged = first_pass.frame.filter("size(_other_tiles) > 0").join(second_pass, "_id")
    merged = merged.withColumn(
        result_name, expr(tile_query.merge(result_name, "_later"))
    ).drop("_later")
    results = first_pass.frame.filter("size(_other_tiles) = 0").unionByName(merged)
    return query_points.derive(
        checkpoint(results.select(*output_columns).drop("_tile"))
    )


def _query_home_tiles(
    index: TiledPoints,
    query_points: Sized,
    search_columns: Sequence[str],
    tile_query: _TileQuery,
    result_field: StructField,
) -> DataFrame:
    """Append each query's result from its home tile, and the `_other_tiles` left to search.

    Columns that the search does not need are passed through in the `_rest` struct.
    """
    tile_summary = (
        index.outline(**tile_query.tile_totals()) if index.tiles > 1 else None
    )
    passthrough_columns = quote_all(
        column for column in query_points.frame.columns if column not in search_columns
    )
    extra_target_columns = [
        column
        for column in tile_query.target_columns
        if column not in search_columns and query_points is index.points
    ]
    packed = query_points.select(
        *search_columns,
        *extra_target_columns,
        "_tile",
        f"struct({passthrough_columns}) AS _rest",
    )

    def search_tile(batch: pa.Table, targets: pa.Table) -> pa.Table:
        results = tile_query.answer(batch, targets)
        query_idx = tile_idx = np.empty(0, dtype=np.int64)
        if tile_summary and len(batch):
            results, query_idx, tile_idx = tile_query.widen(
                *tile_summary, batch, results
            )
            is_other_tile = tile_idx != batch["_tile"][0].as_py()
            query_idx = query_idx[is_other_tile]
            tile_idx = tile_idx[is_other_tile]
        other_tiles = to_list_array(
            query_idx, pa.array(tile_idx, pa.int32()), len(batch)
        )
        return (
            batch.append_column(result_field.name, results)
            .append_column("_other_tiles", other_tiles)
            .select(schema.names)
        )

    schema = StructType(
        [
            *packed.frame.schema,
            result_field,
            StructField("_other_tiles", ArrayType(IntegerType())),
        ]
    )
    if query_points is index.points:
        return replace(index, points=packed).each_tile(
            lambda batch: search_tile(batch, batch), schema
        )
    return index.visit(packed, tile_query.target_columns, search_tile, schema)
