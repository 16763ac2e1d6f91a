"""Slow, sequential reference implementations of the algorithms, written directly from their definitions."""

from itertools import groupby

import numpy as np


def z_scores(values, reference=None):
    reference = values if reference is None else reference
    has_variance = reference.min(axis=0) < reference.max(axis=0)
    return np.where(
        has_variance,
        (values - reference.mean(axis=0))
        / np.where(has_variance, reference.std(axis=0), 1),
        0.0,
    )


def distances(queries, points):
    return np.sqrt(
        sum(
            (queries[:, [axis]] - points[:, axis]) ** 2
            for axis in range(points.shape[1])
        )
    )


def per_query(queries, points, reduce_fn):
    """Apply `reduce_fn` to the distance matrix in small batches of rows."""
    return np.concatenate(
        [
            reduce_fn(distances(batch, points))
            for batch in np.array_split(queries, 1 + len(queries) // 16)
        ]
    )


def nearest_distances(points, k, queries=None):
    queries = points if queries is None else queries
    return per_query(
        queries,
        points,
        lambda dists: np.sort(np.partition(dists, k - 1, axis=1)[:, :k], axis=1),
    )


def count_within(points, radius):
    return per_query(points, points, lambda dists: (dists <= radius).sum(axis=1))


def lowest_within(queries, points, labels, eps):
    sentinel = np.iinfo(np.int64).max
    min_labels = per_query(
        queries,
        points,
        lambda dists: np.where(dists <= eps * (1 + 1e-12), labels, sentinel).min(
            axis=1
        ),
    )
    return np.where(min_labels == sentinel, -1, min_labels)


def knee_position(curve):
    n = len(curve)
    if n < 3 or curve[0] == curve[-1]:
        return None
    diff_curve = [
        1 - (curve[n - 1 - r] - curve[0]) / (curve[-1] - curve[0]) - r / (n - 1)
        for r in range(n)
    ]
    peak = threshold = None
    for r in range(n - 1):
        adjacent = [diff_curve[r + 1], *diff_curve[max(r - 1, 0) : r]]
        if diff_curve[r] >= max(adjacent):
            peak, threshold = r, diff_curve[r] - 1 / (n - 1)
        if diff_curve[r] <= min(adjacent):
            threshold = 0
        if peak is not None and diff_curve[r + 1] < threshold - 1e-12:
            return n - 1 - peak
    return None


def choose_eps(points, k):
    curve = np.sort(nearest_distances(points, k)[:, -1])
    knee_index = knee_position(curve)
    return (curve.mean(), "mean") if knee_index is None else (curve[knee_index], "knee")


def dbscan(points, eps, min_samples):
    """Return the labels and roles from classic DBSCAN, visiting the points in order."""
    radius = eps * (1 + 1e-12)
    is_core = count_within(points, radius) >= min_samples
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] >= 0:
            continue
        cluster_id = labels.max() + 1
        stack = [seed]
        unassigned = np.flatnonzero(labels < 0)
        while stack:
            in_radius = (
                distances(points[[stack.pop()]], points[unassigned])[0] <= radius
            )
            labels[unassigned[in_radius]] = cluster_id
            stack.extend(unassigned[in_radius & is_core[unassigned]])
            unassigned = unassigned[~in_radius]
    return labels, np.where(is_core, "core", np.where(labels >= 0, "border", "outlier"))


def co_purchase_labels(products, lines, one_in=20):
    """Return each product's order count, neighbour count, role and cluster by comparing all product pairs."""
    orders = {product: set() for product in sorted(products)}
    for order, product in lines:
        orders.get(product, set()).add(order)

    def are_neighbors(a, b):
        return (
            a != b
            and (shared := len(orders[a] & orders[b])) >= 2
            and shared * one_in >= len(orders[a] | orders[b])
        )

    neighbors, labels = {
        a: {b for b in orders if are_neighbors(a, b)} for a in orders
    }, {}
    cores = {product for product in orders if len(neighbors[product]) >= 4}
    for seed in sorted(cores):
        cluster_id, frontier = (
            max(labels.values(), default=-1) + 1,
            {seed} - labels.keys(),
        )
        while frontier:
            labels |= dict.fromkeys(frontier, cluster_id)
            frontier = {
                neighbor for core in frontier & cores for neighbor in neighbors[core]
            } - labels.keys()
    roles = dict.fromkeys(labels, "border") | dict.fromkeys(cores, "core")
    return [
        (
            a,
            len(orders[a]),
            len(neighbors[a]),
            roles.get(a, "outlier"),
            labels.get(a, -1),
        )
        for a in orders
    ]


def local_outlier_factors(points, k):
    dists = distances(points, points) + np.diag(np.full(len(points), np.inf))
    k_distance = np.sort(dists, axis=1)[:, k - 1]
    neighbors = dists <= k_distance[:, None] + 1e-9
    density = 1 / np.maximum(np.maximum(dists, k_distance), 0.001).mean(
        axis=1, where=neighbors
    )
    return k_distance, neighbors @ density / neighbors.sum(axis=1) / density


def mutual_reachability_distances(points, min_samples):
    core_distances = nearest_distances(points, min_samples)[:, -1]
    return np.maximum(
        distances(points, points), np.maximum.outer(core_distances, core_distances)
    )


def spanning_tree(weights):
    """Return the minimum spanning tree from Prim's algorithm as (weight, a, b) edges in ascending weight order."""
    min_weights = weights[0].copy()
    parents = np.zeros(len(weights), int)
    unvisited = np.arange(1, len(weights))
    edges = []
    while len(unvisited):
        node = unvisited[min_weights[unvisited].argmin()]
        edges.append((min_weights[node], parents[node], node))
        unvisited = unvisited[unvisited != node]
        parents = np.where(weights[node] < min_weights, node, parents)
        min_weights = np.minimum(min_weights, weights[node])
    return sorted(edges)


def hdbscan(points, min_samples, min_cluster_size):
    """Return HDBSCAN labels by merging connected components one edge weight at a time."""
    components = [
        {"members": [point], "area": 0.0, "level": 0.0, "below": (0.0, [])}
        for point in range(len(points))
    ]
    tree = spanning_tree(mutual_reachability_distances(points, min_samples))
    for weight, edges in groupby(tree, key=lambda edge: max(round(edge[0], 6), 0.001)):
        merge_groups = []
        for _, a, b in edges:
            connected = {
                id(components[a]): components[a],
                id(components[b]): components[b],
            }
            for group in [
                group for group in merge_groups if group.keys() & connected.keys()
            ]:
                merge_groups.remove(group)
                connected |= group
            merge_groups.append(connected)
        for group in merge_groups:
            merged = _merge_components(
                list(group.values()), 1 / weight, min_cluster_size
            )
            for member in merged["members"]:
                components[member] = merged
    labels = np.full(len(points), -1)
    for cluster_id, members in enumerate(sorted(components[0]["below"][1], key=min)):
        labels[members] = cluster_id
    return labels


def _merge_components(components, level, min_cluster_size):
    merged = {
        "members": sum((component["members"] for component in components), []),
        "area": 0.0,
        "level": level,
    }
    clusters = [
        component
        for component in components
        if len(component["members"]) >= min_cluster_size
    ]
    stabilities = [
        cluster["area"] + len(cluster["members"]) * (cluster["level"] - level)
        for cluster in clusters
    ]
    if len(clusters) == 1:
        return merged | {"area": stabilities[0], "below": clusters[0]["below"]}
    selections = [
        (
            (stability, [cluster["members"]])
            if stability >= cluster["below"][0]
            else cluster["below"]
        )
        for cluster, stability in zip(clusters, stabilities, strict=True)
    ]
    return merged | {
        "below": (
            sum(stability for stability, _ in selections),
            sum((selected for _, selected in selections), []),
        )
    }
