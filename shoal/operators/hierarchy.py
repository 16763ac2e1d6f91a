"""Variable-density clustering from the minimum spanning tree (HDBSCAN; Campello, Moulavi and Sander 2013).

As the radius shrinks, a cluster loses points to noise and occasionally splits into several large
subclusters. Its *stability* is its size integrated over `level` = 1 / radius during its lifetime. The
selected clusters are the non-overlapping set with the highest total stability; the root is never selected.

The hierarchy's depth can be linear in the row count, so no step traverses it edge by edge. Each uses
divide and conquer or pointer jumping, and needs a number of passes logarithmic in the row count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoal.functions.sql import OUTLIER, double, aliased_columns, quote
from shoal.operators.components import (
    connected_components,
    merge_labels,
    with_component,
)
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import with_row_numbers
from shoal.operators.segmentation import FeatureSpace
from shoal.operators.spanning_tree import spanning_tree_edges
from shoal.operators.staging import Sized, Stage, checkpoint, scratch_tables
from shoal.session import task_count

# Weights equal to this many decimals are treated as ties. Duplicate points split at the minimum weight.
WEIGHT_DECIMALS = 6
MIN_WEIGHT = 0.001


def variable_density_clusters(
    space: FeatureSpace, min_samples: int, min_size: int
) -> DataFrame:
    """Return each entity's `cluster`, numbered from 0 by smallest key, or -1 if it is in no selected cluster."""
    if min_size < 2:
        raise ValueError(f"min_size must be at least 2, not {min_size}")
    level_expr = (
        f"1 / greatest(round(weight, {WEIGHT_DECIMALS}), {double(MIN_WEIGHT)}) AS level"
    )
    edges = spanning_tree_edges(space, min_samples).select("step", "a", "b", level_expr)
    stability_expr = f"sum(if(size >= {min_size}, size * (level - parent_level), 0D))"
    key = quote(space.key)

    with scratch_tables(edges.frame.sparkSession) as stage:
        nodes = _condense_tree(_build_dendrogram(edges, stage), min_size, stage)
        clusters = nodes.frame.groupBy("cluster").agg(
            *aliased_columns(parent="max(parent_cluster)", stability=stability_expr)
        )
        non_root_clusters = stage(clusters.filter("parent IS NOT NULL"))
        selected = _select_clusters(
            _propagate_stabilities(non_root_clusters, stage), stage
        )

        members = lookup_join(
            nodes.frame.selectExpr("node AS _id", "cluster"), selected, ["cluster"]
        )
        entities = stage(
            space.points.frame.select("_id", key)
            .join(members, "_id", "left")
            .select(key, "chosen")
        )
        min_keys = (
            entities.frame.filter("chosen IS NOT NULL")
            .groupBy("chosen")
            .agg(*aliased_columns(first=f"min(struct({key}))"))
        )
        cluster_ids = with_row_numbers(
            selected.derive(min_keys), ["first"], "cluster"
        ).select("chosen", "cluster")
        labelled = lookup_join(
            entities.frame, selected.derive(cluster_ids), ["chosen"], "left"
        )
        return checkpoint(
            labelled.selectExpr(key, f"coalesce(cluster, {OUTLIER}) AS cluster")
        )


def _build_dendrogram(edges: Sized, stage: Stage) -> Sized:
    """Return one row per non-root `node`, with its `size`, `level`, `parent` and `parent_level`.

    A node is either a point or the component formed by edge number `-node`. Edges are range-partitioned
    by weight into bands, one per task. To run independently, a band needs the components formed by all
    lighter edges, so the lighter half of the bands is contracted for the heavier half, and the same is
    done recursively within each half.
    """
    num_bands = task_count(edges.frame.sparkSession, edges.rows)
    band_expr = f"int((step - 1) * {num_bands} div {max(edges.rows, 1)}) AS band"
    banded_edges = edges.select("*", "1L AS size_a", "1L AS size_b", band_expr)
    for bit in reversed(range((num_bands - 1).bit_length())):
        lighter_edges = banded_edges.frame.filter(f"getbit(band, {bit}) = 0")
        heavier_edges = banded_edges.frame.filter(f"getbit(band, {bit}) = 1")
        banded_edges = stage(
            lighter_edges.unionByName(
                _contract_edges(
                    banded_edges.derive(lighter_edges), heavier_edges, stage
                )
            )
        )

    schema = "node bigint, size bigint, parent bigint, parent_level double"
    nodes = (
        banded_edges.frame.repartitionById(num_bands, "band")
        .groupBy("band")
        .applyInArrow(_compute_merge_children, schema)
    )
    return stage(
        nodes.join(edges.frame.selectExpr("-step AS node", "level"), "node", "left")
    )


def _contract_edges(
    lighter_edges: Sized, heavier_edges: DataFrame, stage: Stage
) -> DataFrame:
    """Contract the lighter edges and return the heavier edges with each endpoint replaced by its component."""
    endpoints = lighter_edges.frame.selectExpr(
        "step", "stack(2, a, size_a, b, size_b) AS (part, size)"
    )
    distinct_endpoints = endpoints.groupBy("part", "size").agg(
        *aliased_columns(step="max(step)")
    )
    nodes = stage(
        with_component(distinct_endpoints, "part", connected_components(lighter_edges))
    )
    components = nodes.frame.groupBy("component").agg(
        *aliased_columns(piece="-max(step)", piece_size="sum(size)")
    )
    mapping = stage(lookup_join(nodes.frame, nodes.derive(components), ["component"]))
    for side in ("a", "b"):
        heavier_edges = lookup_join(
            heavier_edges,
            mapping.select(f"part AS {side}", "piece", "piece_size"),
            [side],
            "left",
        ).selectExpr(
            f"* EXCEPT ({side}, size_{side}, piece, piece_size)",
            f"coalesce(piece, {side}) AS {side}",
            f"coalesce(piece_size, size_{side}) AS size_{side}",
        )
    return heavier_edges


def _compute_merge_children(band: pa.Table) -> pa.Table:
    """Find the two components each edge merges, contracting halves as in `_contract_edges` down to single edges."""
    band = band.sort_by("step")
    edge_idx = np.tile(np.arange(len(band)), 2)
    steps = np.tile(band["step"].to_numpy(), 2)
    endpoints, sizes = (
        np.concatenate([band[f"{prefix}a"], band[f"{prefix}b"]])
        for prefix in ("", "size_")
    )
    for bit in reversed(range((len(band) - 1).bit_length())):
        is_lighter = (edge_idx >> bit) & 1 == 0
        nodes, first_idx, node_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        labels = merge_labels(
            np.arange(len(nodes)), *node_idx[is_lighter].reshape(2, -1)
        )
        last_step = np.zeros(len(nodes), np.int64)
        np.maximum.at(last_step, labels[node_idx[is_lighter]], steps[is_lighter])
        remap_mask = ~is_lighter & (last_step[labels[node_idx]] > 0)
        component_sizes = np.bincount(labels, sizes[first_idx]).astype(np.int64)
        endpoints[remap_mask], sizes[remap_mask] = (
            -last_step[labels[node_idx[remap_mask]]],
            component_sizes[labels[node_idx[remap_mask]]],
        )
    return pa.table(
        {
            "node": endpoints,
            "size": sizes,
            "parent": -steps,
            "parent_level": np.tile(band["level"], 2),
        }
    )


def _condense_tree(nodes: Sized, min_size: int, stage: Stage) -> Sized:
    """Append each node's `cluster`, and the `parent_cluster` for each cluster's top node.

    Connected nodes at the same level form a single split event. If an event produces several children
    of at least `min_size`, each starts a new cluster; every other node inherits its parent's cluster.
    """

    def merge_with_parents(children: DataFrame) -> Sized:
        return connected_components(
            nodes.derive(children.selectExpr("node AS a", "parent AS b"))
        )

    events = merge_with_parents(nodes.frame.filter("level = parent_level"))
    large_nodes = nodes.frame.filter(f"size >= {min_size} AND level > parent_level")
    candidates = stage(with_component(large_nodes, "parent", events, "event"))
    splits = candidates.frame.groupBy("event").count().filter("count > 1")
    cluster_roots = lookup_join(
        candidates.frame, candidates.derive(splits), ["event"], "semi"
    ).selectExpr("node", "true AS is_top")

    flagged_nodes = stage(nodes.frame.join(cluster_roots, "node", "left")).frame
    clusters = stage(merge_with_parents(flagged_nodes.filter("is_top IS NULL")).frame)
    labelled = with_component(
        with_component(flagged_nodes, "node", clusters, "cluster"),
        "parent",
        clusters,
        "above",
    )
    return stage(labelled.selectExpr("*", "if(is_top, above, null) AS parent_cluster"))


def _propagate_stabilities(clusters: Sized, stage: Stage) -> Sized:
    """Append `best`: the maximum of a cluster's own stability and the sum of its children's `best`.

    An unresolved value is represented as max(`best`, `offset` + the sum over the children of cluster `awaits`).
    Once that cluster has at most one unresolved child, the dependency advances to that child's `awaits`.
    """
    child_aggs = aliased_columns(
        open_children="count(awaits)",
        best_below="sum(best)",
        offset_below="sum(if(awaits IS NULL, best, offset))",
        awaits_below="max(awaits)",
    )
    state = clusters.select(
        "*", "stability AS best", "0D AS offset", "cluster AS awaits"
    )
    unresolved_count = clusters.rows
    while unresolved_count:
        child_sums = (
            state.frame.groupBy("parent")
            .agg(*child_aggs)
            .withColumnRenamed("parent", "awaits")
        )
        next_state = lookup_join(
            state.frame, state.derive(child_sums), ["awaits"], "left"
        ).selectExpr(
            *clusters.frame.columns,
            "if(open_children > 1, best, greatest(best, offset + best_below)) AS best",
            "if(open_children > 1, offset, offset + offset_below) AS offset",
            "if(open_children > 1, awaits, awaits_below) AS awaits",
        )
        state = stage(next_state, unknown="count(awaits)")
        unresolved_count = state.totals["unknown"]
    return state


def _select_clusters(clusters: Sized, stage: Stage) -> Sized:
    """Map each `cluster` to `chosen`: its highest ancestor, including itself, at least as stable as its descendants."""
    state = clusters.select(
        "cluster", "parent", "if(stability >= best, cluster, null) AS chosen"
    )
    unresolved_count = clusters.rows
    while unresolved_count:
        ancestors = state.select(
            "cluster AS parent", "parent AS next", "chosen AS higher"
        )
        joined = lookup_join(state.frame, ancestors, ["parent"], "left")
        next_state = joined.selectExpr(
            "cluster", "next AS parent", "coalesce(higher, chosen) AS chosen"
        )
        state = stage(next_state, climbing="count(parent)")
        unresolved_count = state.totals["climbing"]
    return state.select("cluster", "chosen")
