"""Minimum spanning tree under mutual reachability distance (Campello, Moulavi and Sander 2013).

An edge's weight is the maximum of its length and its endpoints' core distances. The tree's edges up
to any radius connect exactly the core points that DBSCAN connects at that radius.

The tree is built with Boruvka's algorithm: each round adds every component's minimum outgoing edge,
which at least halves the number of components. These edges are found by searching tiles, without
enumerating all pairs. Ties are broken by endpoint ids to prevent cycles. Duplicate points are attached
directly to their *site*, the duplicate with the lowest id, and excluded from the search.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoal.errors import ConvergenceError
from shoal.functions.arrow import to_transposed_matrix
from shoal.functions.sql import double, aliased_columns, quote
from shoal.operators.boxtree import BoxTree, PairFunction
from shoal.operators.components import (
    connected_components,
    merge_labels,
    with_component,
)
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import with_row_numbers
from shoal.operators.segmentation import FeatureSpace
from shoal.operators.staging import Sized, Stage, scratch_tables, materialize
from shoal.operators.tiles import ANY_DISTANCE2, TiledPoints, point_expr

_EDGE_SCHEMA = "weight2 double, a bigint, b bigint, component bigint, other bigint"
_VERTEX_COLUMNS = ("_id", "_point", "core2", "component")


def density_spanning_tree(space: FeatureSpace, min_samples: int) -> DataFrame:
    """Return the n - 1 edges as `step` (rank by ascending weight), lower `key_a`, higher `key_b` and `weight`."""
    edges = spanning_tree_edges(space, min_samples).frame
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            space.points.select(
                f"_id AS {endpoint}", f"{quote(space.key)} AS key_{endpoint}"
            ),
            [endpoint],
        )
    sorted_keys = "sort_array(array(key_a, key_b))"
    return edges.selectExpr(
        "step", f"{sorted_keys}[0] AS key_a", f"{sorted_keys}[1] AS key_b", "weight"
    )


def spanning_tree_edges(space: FeatureSpace, min_samples: int) -> Sized:
    """Return the tree's edges with endpoint `_id`s `a` and `b`, their `weight` and a 1-based `step`."""
    coordinates = space.scale.columns
    sites = space.sites(min_samples)
    points_with_site = lookup_join(
        space.points.frame,
        sites.select(*map(quote, coordinates), "_id AS a", "core2"),
        coordinates,
    )
    edges = points_with_site.filter("a != _id").selectExpr(
        "core2 AS weight2", "a", "_id AS b"
    )

    index = TiledPoints.build(
        sites.select("_id", point_expr(coordinates), "core2", "_id AS component")
    )
    with scratch_tables(edges.sparkSession) as stage:
        tiles = index.outline()[0] if index.tiles > 1 else None
        new_edges = stage(
            index.each_tile(
                lambda tile_sites: _merge_components_in_tile(tile_sites, tiles),
                _EDGE_SCHEMA,
            )
        )
        num_missing = sites.rows - 1 - new_edges.rows
        edges = edges.unionByName(new_edges.frame.select(edges.columns))
        while num_missing:
            merged = connected_components(
                new_edges.select("component AS a", "other AS b")
            )
            index = replace(
                index,
                points=stage(with_component(index.points.frame, "component", merged)),
            )
            new_edges = stage(_min_edges_across_tiles(index, stage))
            if not 0 < new_edges.rows <= num_missing:
                raise ConvergenceError(
                    f"The spanning tree lacks {num_missing} links, but a pass found {new_edges.rows}"
                )
            num_missing -= new_edges.rows
            edges = edges.unionByName(new_edges.frame.select(edges.columns))
        weighted_edges = Sized(
            edges.selectExpr("a", "b", "sqrt(weight2) AS weight"), space.points.rows - 1
        )
        return materialize(
            with_row_numbers(weighted_edges, ["weight", "a", "b"], "step", start=1)
        )


def _min_edges_across_tiles(index: TiledPoints, stage: Stage) -> DataFrame:
    """Return each component's minimum outgoing edge, deduplicating edges selected by both components.

    The best edge within any single tile bounds the search, so only sites near other tiles are replicated.
    """
    local_edges = stage(
        index.each_tile(lambda sites: _min_outgoing_edges(sites, sites), _EDGE_SCHEMA)
    )
    bounds = local_edges.derive(
        local_edges.frame.groupBy("component").agg(
            *aliased_columns(bound="min(weight2)")
        )
    )
    candidates = (
        lookup_join(index.points.frame, bounds, ["component"], "left")
        .selectExpr(
            *_VERTEX_COLUMNS,
            f"coalesce(bound, {double(ANY_DISTANCE2)}) AS bound",
            "_tile",
        )
        .filter("core2 <= bound")
    )
    tile_summary = index.outline(
        first="min(component)",
        last="max(component)",
        low="min(core2)",
        high="max(core2)",
    )
    replicate = partial(_replicate_to_candidate_tiles, *tile_summary)
    routed_queries = stage(
        candidates.mapInArrow(
            lambda batches: map(replicate, batches), candidates.schema
        )
    )
    cross_tile_edges = index.visit(
        routed_queries, _VERTEX_COLUMNS, _min_outgoing_edges, _EDGE_SCHEMA
    )

    edge_expr = "struct(weight2, a, b, least(component, other) AS component, greatest(component, other) AS other)"
    min_edges = (
        local_edges.frame.unionByName(cross_tile_edges)
        .groupBy("component")
        .agg(*aliased_columns(link=f"min({edge_expr})"))
    )
    return min_edges.select("link.*").distinct()


def _merge_components_in_tile(sites: pa.Table, tiles: BoxTree | None) -> pa.Table:
    """Merge components within a tile as long as no other tile is close enough to contain a lower-weight edge."""
    sites = sites.sort_by("_id")
    ids = sites["_id"].to_numpy()
    margin2 = np.full(len(sites), ANY_DISTANCE2)
    if tiles:
        min_dist2 = tiles.gap2(to_transposed_matrix(sites["_point"]))
        _, two_nearest_dist2, _ = tiles.cheapest(
            min_dist2, tiles.cost_bound(len(sites), min_dist2, 2), 2
        )
        margin2 = two_nearest_dist2[1::2]

    labels, edge_batches = np.arange(len(sites)), []
    while not edge_batches or len(edge_batches[-1]):
        sites = sites.drop_columns("component").append_column(
            "component", pa.array(labels)
        )
        min_edges = _min_outgoing_edges(sites, sites)
        is_safe = (
            min_edges["weight2"].to_numpy()
            < _component_minimum(labels, margin2)[min_edges["component"].to_numpy()]
        )
        edge_batches.append(min_edges.filter(is_safe))
        labels = merge_labels(
            labels,
            np.searchsorted(ids, edge_batches[-1]["a"]),
            np.searchsorted(ids, edge_batches[-1]["b"]),
        )
    edges = pa.concat_tables(edge_batches).group_by(["weight2", "a", "b"]).aggregate([])
    return edges.append_column("component", edges["a"]).append_column(
        "other", edges["b"]
    )


def _replicate_to_candidate_tiles(
    tiles: BoxTree, totals: dict[str, np.ndarray], sites: pa.RecordBatch
) -> pa.RecordBatch:
    """Replicate each site to the other tiles that may contain its component's minimum outgoing edge."""
    cost = _edge_weight_lower_bound(
        tiles, totals["first"], totals["last"], totals["low"], sites
    )
    # The nearest tile with a point from another component has an edge no longer than the distance to its far corner.
    site_idx, lower_bound, tile_idx = tiles.cheapest(
        cost, tiles.cost_bound(len(sites), cost, 1), 1
    )
    max_dist2 = tiles.span2(to_transposed_matrix(sites["_point"]))(
        0, site_idx, np.argsort(tiles.order)[tile_idx]
    )
    upper_bound = np.maximum.reduce([lower_bound, max_dist2, totals["high"][tile_idx]])
    bound = _component_minimum(
        sites["component"].to_numpy(),
        np.minimum(sites["bound"].to_numpy(), upper_bound),
    )

    site_idx, tile_idx = tiles.within(cost, bound)
    is_remote = tile_idx != sites["_tile"].to_numpy()[site_idx]
    return (
        sites.drop_columns("_tile")
        .take(site_idx[is_remote])
        .append_column("_tile", pa.array(tile_idx[is_remote], pa.int32()))
    )


def _min_outgoing_edges(sites: pa.Table, targets: pa.Table) -> pa.Table:
    """Return the minimum outgoing edge from each component in `sites` to `targets`, if one exists within `bound`."""
    components = sites["component"].to_numpy()
    target_components = targets["component"].to_numpy()
    target_ids = targets["_id"].to_numpy()
    site_idx = target_idx = np.empty(0, dtype=np.int64)
    weight2 = np.empty(0)
    if len(sites) and len(targets):
        tree = BoxTree(to_transposed_matrix(targets["_point"]))
        cost = _edge_weight_lower_bound(
            tree,
            target_components,
            target_components,
            targets["core2"].to_numpy(),
            sites,
        )
        initial_bound = (
            sites["bound"].to_numpy()
            if "bound" in sites.column_names
            else ANY_DISTANCE2
        )
        bound = _component_minimum(
            components, np.minimum(initial_bound, tree.cost_bound(len(sites), cost, 1))
        )
        site_idx, weight2, target_idx = tree.cheapest(cost, bound, 1, target_ids)

    a, b = np.sort([sites["_id"].to_numpy()[site_idx], target_ids[target_idx]], axis=0)
    edges = pa.table(
        {
            "weight2": weight2,
            "a": a,
            "b": b,
            "component": components[site_idx],
            "other": target_components[target_idx],
        }
    )
    sort_order = np.lexsort((b, a, weight2))
    _, first_per_component = np.unique(
        components[site_idx[sort_order]], return_index=True
    )
    return edges.take(sort_order[first_per_component])


def _edge_weight_lower_bound(
    tree: BoxTree,
    min_component: np.ndarray,
    max_component: np.ndarray,
    core2: np.ndarray,
    sites: pa.Table | pa.RecordBatch,
) -> PairFunction:
    """Build a cost function giving a lower bound on the squared edge weight from a site to a tree node.

    The cost is infinite if the node contains only the site's own component. `min_component` and
    `max_component` give each item's component id range, and `core2` its minimum squared core distance.
    """
    min_component = tree.rollup(min_component, np.minimum)
    max_component = tree.rollup(max_component, np.maximum)
    min_core2 = tree.rollup(core2, np.minimum)
    min_dist2 = tree.gap2(to_transposed_matrix(sites["_point"]))
    site_components = sites["component"].to_numpy()
    site_core2 = sites["core2"].to_numpy()

    def cost(level, site_idx, node):
        has_other_component = (
            min_component[level][node] != site_components[site_idx]
        ) | (max_component[level][node] != site_components[site_idx])
        weight2 = np.maximum.reduce(
            [
                min_dist2(level, site_idx, node),
                min_core2[level][node],
                site_core2[site_idx],
            ]
        )
        return np.where(has_other_component, weight2, np.inf)

    return cost


def _component_minimum(components: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its component."""
    unique_components, component_idx = np.unique(components, return_inverse=True)
    min_values = np.full(len(unique_components), np.inf)
    np.minimum.at(min_values, component_idx, values)
    return min_values[component_idx]
