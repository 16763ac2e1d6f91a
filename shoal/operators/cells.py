"""Find density-connected core points without enumerating all neighbor pairs.

Core points are aggregated into grid cells small enough that all points in a cell are neighbors (Gan
and Tao 2015). Each cell is one graph node regardless of its point count, and can link to only a fixed
number of other cells. The extreme points of two cells almost always determine whether they are linked;
the few remaining candidate pairs are verified by an exact search.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoal.functions.arrow import to_transposed_matrix
from shoal.functions.sql import double, aliased_columns, quote, quote_all
from shoal.operators.boxtree import BoxTree
from shoal.operators.components import merge_labels
from shoal.operators.joins import lookup_join
from shoal.operators.neighbors import nearest
from shoal.operators.staging import Sized, materialize
from shoal.operators.tiles import GROUP_SPACING, TiledPoints, point_expr, with_ids
from shoal.session import task_count

# Cell diagonal, and side length of the blocks in which cells are compared, in units of the radius.
CELL_DIAGONAL = 0.999
BLOCK_SIDE = 6
MAX_BLOCK_AXES = 4


def cell_columns(coordinates: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions for a point's grid position, based on its `_radius`."""
    side_length = f"(_radius * {double(CELL_DIAGONAL / math.sqrt(len(coordinates)))})"
    return {
        f"_cell{axis}": f"rint({quote(name)} / {side_length}) + 0D"
        for axis, name in enumerate(coordinates)
    }


def cell_keys(coordinates: Sequence[str]) -> list[str]:
    """Return the key columns that identify a cell."""
    return ["_group", *cell_columns(coordinates)]


def summarize_cells(
    core_points: DataFrame, key_col: str, coordinates: Sequence[str]
) -> Sized:
    """Aggregate core points to one row per cell, with its `node` ID, `first_key` and `extremes` along each axis.

    `is_whole` is true if every point in the cell is an extreme point. `_settled` holds the previous cluster
    of a point whose links are already known, and `is_fresh` is true if any point in the cell lacks one.
    """
    coords_expr = f"array({quote_all(coordinates)})"
    extreme_exprs = [
        f"{agg}_by({coords_expr}, {quote(name)})"
        for name in coordinates
        for agg in ("min", "max")
    ]
    summary_aggs = aliased_columns(
        first_key=f"min(struct({quote(key_col)}))",
        _radius="min(_radius)",
        extremes=f"concat({', '.join(extreme_exprs)})",
        is_whole=f"count(*) <= size(array_distinct(array({', '.join(extreme_exprs)})))",
        settled="min(_settled)",
        is_fresh="bool_or(_settled IS NULL)",
    )
    cells = core_points.groupBy(*cell_keys(coordinates)).agg(*summary_aggs)
    return materialize(with_ids(cells, "node"), settled="count(settled)")


def link_cells(
    cells: Sized, core_points: DataFrame, coordinates: Sequence[str]
) -> Sized:
    """Build edges (`a`, `b`) that connect exactly those cells whose core points are density-connected."""
    links = materialize(
        _compare_in_blocks(cells, len(coordinates)), doubtful="count_if(NOT is_certain)"
    )
    edges = links.frame.filter("is_certain").select("a", "b")
    if links.totals["doubtful"]:
        candidate_pairs = (
            links.frame.filter("NOT is_certain").select("a", "b").distinct()
        )
        edges = edges.unionByName(
            _verify_candidate_pairs(candidate_pairs, cells, core_points, coordinates)
        )
    if cells.totals["settled"]:
        prior_cluster_edges = cells.frame.filter("settled IS NOT NULL").selectExpr(
            "node AS a", "-1 - settled AS b"
        )
        edges = edges.unionByName(prior_cluster_edges)
    return Sized(edges, links.rows + cells.totals["settled"])


def _bounding_box_indices(num_dims: int) -> list[tuple[str, str]]:
    """Return SQL expressions that read each axis's minimum and maximum from `extremes`."""
    return [
        (
            f"extremes[{2 * axis * num_dims + axis}]",
            f"extremes[{(2 * axis + 1) * num_dims + axis}]",
        )
        for axis in range(num_dims)
    ]


def _compare_in_blocks(cells: Sized, num_dims: int) -> DataFrame:
    """Compare cells within spatial blocks.

    Each cell is replicated to all blocks within half a radius, so any two neighbors share a block.
    The grid geometry bounds the number of cells per block, regardless of the number of points.
    """
    corner_exprs = [
        f"rint(if(getbit(corner, {axis}) = 0, {low} / _radius - 0.51D, {high} / _radius + 0.51D) / {BLOCK_SIDE}) + 0D"
        for axis, (low, high) in enumerate(
            _bounding_box_indices(num_dims)[:MAX_BLOCK_AXES]
        )
    ]
    blocks_expr = f"transform(sequence(0, {2 ** len(corner_exprs) - 1}), corner -> xxhash64(_group, {', '.join(corner_exprs)}))"
    num_tasks = task_count(cells.frame.sparkSession, 2 * cells.rows)
    columns = ["node", "_group", "_radius", "extremes", "is_whole", "is_fresh"]
    return (
        cells.frame.selectExpr(
            *columns, f"explode(array_distinct({blocks_expr})) AS block"
        )
        .selectExpr("*", f"int(pmod(block, {num_tasks})) AS task")
        .repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            lambda table: _compare_cells(table, num_dims),
            "a bigint, b bigint, is_certain boolean",
        )
    )


def _compare_cells(cells: pa.Table, num_dims: int) -> pa.Table:
    """Link cells whose extreme points are neighbors, and flag the candidate pairs that need an exact search."""
    radius_sq = cells["_radius"].to_numpy() ** 2
    is_whole = cells["is_whole"].to_numpy()
    is_fresh = cells["is_fresh"].to_numpy()
    extremes = to_transposed_matrix(cells["extremes"]).reshape(
        2 * num_dims, num_dims, len(cells)
    )
    # A task processes many blocks, so add two axes that separate groups and blocks within a single tree.
    offsets = [
        np.unique(cells[name].to_numpy(), return_inverse=True)[1] * GROUP_SPACING
        for name in ("_group", "block")
    ]
    low = np.vstack([*offsets, extremes.min(axis=0)])
    high = np.vstack([*offsets, extremes.max(axis=0)])
    tree = BoxTree(low, high)
    min_squared_distance = tree.gap2(low, high)

    def is_candidate(level, cell, node):
        return is_fresh[cell] & (
            min_squared_distance(level, cell, node) <= radius_sq[cell]
        )

    labels = np.arange(len(cells))
    candidate_batches = []
    for a, leaf in tree.walk(len(cells), is_candidate):
        b = tree.order[leaf]
        a, b = _filter_pairs(a, b, (a < b) | ~is_fresh[b])
        for point in extremes:
            a, b = _filter_pairs(a, b, labels[a] != labels[b])
            is_neighbor = ((point[:, a] - extremes[:, :, b]) ** 2).sum(axis=1).min(
                axis=0
            ) <= radius_sq[a]
            labels = merge_labels(labels, a[is_neighbor], b[is_neighbor])
        candidate_batches.append(_filter_pairs(a, b, ~(is_whole[a] & is_whole[b])))

    node_ids = cells["node"].to_numpy()
    a, b = np.hstack(candidate_batches)
    candidate_pairs = np.sort(
        _filter_pairs(node_ids[a], node_ids[b], labels[a] != labels[b]), axis=0
    )
    confirmed_pairs = _filter_pairs(
        node_ids, node_ids[labels], node_ids != node_ids[labels]
    )
    a, b = np.hstack([confirmed_pairs, candidate_pairs])
    return pa.table(
        {"a": a, "b": b, "is_certain": np.arange(len(a)) < confirmed_pairs.shape[1]}
    )


def _filter_pairs(a: np.ndarray, b: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.stack([a[mask], b[mask]])


def _verify_candidate_pairs(
    candidate_pairs: DataFrame,
    cells: Sized,
    core_points: DataFrame,
    coordinates: Sequence[str],
) -> DataFrame:
    """Return the candidate cell pairs that contain neighboring points.

    Only points within the radius of the other cell's bounding box are searched.
    """
    join_keys = cell_keys(coordinates)
    columns = [quote(name) for name in coordinates]
    gap_exprs = [
        f"greatest(_low{axis} - {name}, {name} - _high{axis}, 0D)"
        for axis, name in enumerate(columns)
    ]
    candidate_points = (
        lookup_join(
            core_points.select(*join_keys, *columns, "_radius"),
            _explode_pair_sides(candidate_pairs, cells, coordinates),
            join_keys,
        )
        .filter(
            " + ".join(f"{gap} * {gap}" for gap in gap_exprs) + " <= _radius * _radius"
        )
        .selectExpr(
            "_a",
            "_b",
            "_asks",
            "_radius * _radius AS _reach2",
            point_expr(coordinates, "_pair"),
        )
        .distinct()
    )
    points = materialize(with_ids(candidate_points), asking="count_if(_asks)")
    queries = Sized(points.frame.filter("_asks"), points.totals["asking"])
    targets = Sized(points.frame.filter("NOT _asks"), points.rows - queries.rows)
    if not queries.rows or not targets.rows:
        return candidate_pairs.limit(0)
    neighbors = nearest(TiledPoints.build(targets), 1, queries)
    return (
        neighbors.frame.filter("size(_near) > 0")
        .selectExpr("_a AS a", "_b AS b")
        .distinct()
    )


def _explode_pair_sides(
    pairs: DataFrame, cells: Sized, coordinates: Sequence[str]
) -> Sized:
    """Expand each pair into two rows sharing a `_pair` ID, each with one cell's keys and the other's bounding box."""
    bound_exprs = [
        f"{low} AS _low{axis}, {high} AS _high{axis}"
        for axis, (low, high) in enumerate(_bounding_box_indices(len(coordinates)))
    ]
    cell_boxes = cells.select(
        "node",
        f"struct({quote_all(cell_keys(coordinates))})",
        f"struct({', '.join(bound_exprs)})",
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            cell_boxes.frame.toDF(side, f"cell_{side}", f"box_{side}"), side
        )
    stack_expr = (
        "stack(2, true, cell_a, box_b, false, cell_b, box_a) AS (_asks, cell, box)"
    )
    sides = with_ids(pairs, "_pair").selectExpr(
        "_pair", "a AS _a", "b AS _b", stack_expr
    )
    return materialize(sides.selectExpr("* EXCEPT (cell, box)", "cell.*", "box.*"))
