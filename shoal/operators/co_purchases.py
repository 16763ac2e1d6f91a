"""Density-based clustering of products that are frequently purchased together.

Two products are neighbours if they share enough of their orders. Pairs that co-occur in a regular order are
enumerated. Pairs that qualify through bulk orders alone can make up most of all pairs, so they are only
counted per equivalence class and reduced to a spanning forest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from shoal.functions.sql import OUTLIER, aliased_columns
from shoal.operators.bulk_orders import (
    BULK_ORDER_LINES,
    group_into_classes,
    count_pairs,
    reduce_class_pairs,
    split_orders,
)
from shoal.operators.components import (
    connected_components,
    merge_labels,
    with_component,
)
from shoal.operators.dbscan import validate_parameters
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import with_row_numbers
from shoal.operators.staging import Sized, checkpoint, materialize


@dataclass(frozen=True)
class Affinity:
    """Neighbour thresholds: at least `min_orders` shared orders and a Jaccard index of at least 1 / `one_in`."""

    min_orders: int = 2
    one_in: int = 20

    def holds(self, shared_orders, orders_a, orders_b):
        """Return whether both thresholds are met. Accepts Spark columns or NumPy arrays."""
        return (shared_orders >= self.min_orders) & (
            shared_orders * (self.one_in + 1) >= orders_a + orders_b
        )


def co_purchase_clusters(
    products: DataFrame,
    order_lines: DataFrame,
    affinity: Affinity = Affinity(),
    min_samples: int = 5,
    bulk_size: int = BULK_ORDER_LINES,
) -> DataFrame:
    """Return each product with its `n_orders`, `n_neighbors`, `role` and `cluster`, using the rules of `dbscan`.

    `bulk_size` only affects the counting strategy, never the result.
    """
    validate_parameters(None, min_samples)
    order_counts = order_lines.groupBy("product_id").agg(
        *aliased_columns(n_orders="count(DISTINCT order_id)")
    )
    catalog = materialize(
        products.select("product_id")
        .join(order_counts, "product_id", "left")
        .fillna(0, ["n_orders"])
    )
    regular, bulk = split_orders(
        catalog.frame.filter(f"n_orders >= {affinity.min_orders}"),
        order_lines,
        bulk_size,
    )

    edges = checkpoint(_find_basket_neighbors(regular, bulk, catalog, affinity))
    neighbor_counts = edges.selectExpr("a AS product_id", "1L AS neighbors")
    if bulk is not None:
        bulk_products = bulk.groupBy("product_id").agg(
            *aliased_columns(orders="sort_array(collect_list(order_id))")
        )
        bulk_products = bulk_products.join(catalog.frame, "product_id").withColumn(
            "shared", size("orders")
        )
        # Prune products that fail even in the best case: a partner that appears in exactly their bulk orders.
        bulk_products = checkpoint(
            bulk_products.filter(
                affinity.holds(*map(col, ["shared", "n_orders", "shared"]))
            )
        )
        neighbor_counts = neighbor_counts.union(
            _count_bulk_neighbors(bulk_products, affinity)
        )
    neighbor_counts = neighbor_counts.groupBy("product_id").agg(
        *aliased_columns(n_neighbors="sum(neighbors)")
    )
    points = catalog.frame.join(neighbor_counts, "product_id", "left").fillna(
        0, ["n_neighbors"]
    )
    points = materialize(
        points.selectExpr("*", f"n_neighbors + 1 >= {min_samples} AS is_core")
    )

    if bulk is not None:
        flagged_products = bulk_products.join(
            points.frame.select("product_id", "is_core"), "product_id"
        )
        edges = edges.union(_link_bulk_neighbors(flagged_products, affinity))
    return _assign_cluster_labels(points, edges)


def _find_basket_neighbors(
    regular: Sized, bulk: DataFrame | None, catalog: Sized, affinity: Affinity
) -> DataFrame:
    """Return neighbour pairs (`a`, `b`) in both directions, excluding those that qualify on bulk orders alone."""
    pairs = enriched = checkpoint(
        count_pairs(regular, bulk).filter(
            f"orders + bulk_orders >= {affinity.min_orders}"
        )
    )
    for side in "ab":
        enriched = lookup_join(
            enriched,
            catalog.select(f"product_id AS {side}", f"n_orders AS orders_{side}"),
            [side],
            like=pairs,
        )
    is_neighbor, is_bulk_neighbor = (
        affinity.holds(expr(shared_expr), col("orders_a"), col("orders_b"))
        for shared_expr in ("orders + bulk_orders", "bulk_orders")
    )
    return enriched.filter(is_neighbor & ~is_bulk_neighbor).selectExpr(
        "stack(2, a, b, b, a) AS (a, b)"
    )


def _count_bulk_neighbors(bulk_products: DataFrame, affinity: Affinity) -> DataFrame:
    """Count each product's `neighbors` that qualify on bulk orders alone."""
    members, classes = group_into_classes(bulk_products)

    def count_neighbors(
        left: pa.Table,
        right: pa.Table,
        a: np.ndarray,
        b: np.ndarray,
        shared: np.ndarray,
    ) -> pa.Table:
        is_neighbor = affinity.holds(
            shared, left["n_orders"].to_numpy()[a], right["n_orders"].to_numpy()[b]
        )
        counts = np.bincount(
            a[is_neighbor], right["size"].to_numpy()[b[is_neighbor]], len(left)
        ).astype(np.int64)
        return pa.table({"class": left["class"], "neighbors": counts}).filter(
            counts > 0
        )

    intra_class_counts = _filter_clique_classes(classes.frame, affinity).selectExpr(
        "class", "size - 1 AS neighbors"
    )
    partial_counts = intra_class_counts.union(
        reduce_class_pairs(
            classes.frame, count_neighbors, "class bigint, neighbors bigint"
        )
    )
    totals = materialize(
        partial_counts.groupBy("class").agg(
            *aliased_columns(neighbors="sum(neighbors)")
        )
    )
    return lookup_join(members.frame, totals, ["class"]).select(
        "product_id", "neighbors"
    )


def _link_bulk_neighbors(bulk_products: DataFrame, affinity: Affinity) -> DataFrame:
    """Return enough bulk-order edges (`a`, `b`) to preserve core connectivity, plus all border-to-core edges."""
    members, classes = group_into_classes(bulk_products)

    def build_edges(
        left: pa.Table,
        right: pa.Table,
        a: np.ndarray,
        b: np.ndarray,
        shared: np.ndarray,
    ) -> pa.Table:
        combined = pa.concat_tables([left, right])
        b = b + len(left)
        class_ids, order_counts, is_core = (
            combined[column].to_numpy() for column in ("class", "n_orders", "is_core")
        )
        is_core_neighbor = (
            affinity.holds(shared, order_counts[a], order_counts[b]) & is_core[b]
        )
        core_mask = is_core_neighbor & is_core[a]
        border_mask = is_core_neighbor & ~is_core[a]
        indices = np.arange(len(combined))
        roots = merge_labels(indices, a[core_mask], b[core_mask])
        a = np.r_[indices[roots != indices], a[border_mask]]
        b = np.r_[roots[roots != indices], b[border_mask]]
        return pa.table({"a": class_ids[a], "b": class_ids[b], "is_core": is_core[a]})

    self_loops = (
        _filter_clique_classes(classes.frame, affinity)
        .filter("is_core")
        .selectExpr("class AS a", "class AS b", "is_core")
    )
    edges = checkpoint(
        self_loops.union(
            reduce_class_pairs(
                classes.frame, build_edges, "a bigint, b bigint, is_core boolean"
            )
        ).distinct()
    )
    core_edges = edges.filter("is_core").select("a", "b")
    connected_classes = materialize(
        core_edges.selectExpr("explode(array(a, b)) AS class").distinct()
    )
    member_edges = lookup_join(
        members.frame, connected_classes, ["class"], "semi"
    ).select("product_id", "class")

    # Fan-out is bounded: a class adjacent to non-core products must be small, or those products would be core.
    border_edges = lookup_join(
        edges.filter("NOT is_core"),
        members.select("product_id AS core", "class AS b"),
        ["b"],
    )
    border_edges = lookup_join(
        members.frame,
        materialize(border_edges.selectExpr("a AS class", "core")),
        ["class"],
    )
    return core_edges.union(member_edges).union(
        border_edges.select("product_id", "core")
    )


def _filter_clique_classes(classes: DataFrame, affinity: Affinity) -> DataFrame:
    """Return the classes whose members are all neighbours of each other."""
    return classes.filter(affinity.holds(*map(col, ["shared", "n_orders", "n_orders"])))


def _assign_cluster_labels(points: Sized, edges: DataFrame) -> DataFrame:
    """Number core components by minimum product ID and assign border products their lowest neighbouring cluster."""
    cores = points.derive(points.frame.filter("is_core").select("product_id"))
    edges_to_cores = checkpoint(
        lookup_join(edges, cores.select("product_id AS b"), ["b"], "semi")
    )
    core_edges = materialize(
        lookup_join(edges_to_cores, cores.select("product_id AS a"), ["a"], "semi")
    )
    core_components = checkpoint(
        with_component(cores.frame, "product_id", connected_components(core_edges))
    )
    min_ids = materialize(
        core_components.groupBy("component").agg(
            *aliased_columns(first="min(product_id)")
        )
    )
    clusters = materialize(
        lookup_join(
            core_components,
            min_ids.derive(with_row_numbers(min_ids, ["first"], "cluster")),
            ["component"],
        )
    )

    neighbor_labels = lookup_join(
        edges_to_cores, clusters.select("product_id AS b", "cluster"), ["b"]
    ).select("a", "cluster")
    labels = clusters.frame.select("product_id", "cluster").union(neighbor_labels)
    labels = labels.groupBy("product_id").agg(*aliased_columns(cluster="min(cluster)"))
    return points.frame.join(labels, "product_id", "left").selectExpr(
        "product_id",
        "n_orders",
        "n_neighbors",
        "CASE WHEN is_core THEN 'core' WHEN cluster IS NULL THEN 'outlier' ELSE 'border' END AS role",
        f"coalesce(cluster, {OUTLIER}) AS cluster",
    )
