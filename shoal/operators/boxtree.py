"""A NumPy bounding volume hierarchy that lets a task search its tile without comparing all pairs.

Coordinates are matrices with one row per axis. Level 0 of the tree holds the items themselves, and
each node at a higher level covers `FANOUT` consecutive nodes of the level below.
"""

from collections.abc import Callable, Iterator

import numpy as np

FANOUT = 4
MAX_PAIRS = 1 << 14

# Takes (level, queries, nodes) and returns one result per (query, node) pair.
PairFunction = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def kd_order(points: np.ndarray, leaf_size: int = FANOUT) -> np.ndarray:
    """Return point indices in k-d tree order, so each aligned block of `leaf_size * 2**n` is spatially compact."""
    num_points = points.shape[1]
    lex_order = np.lexsort(points[::-1])
    points = points[:, lex_order]
    ranks = np.argsort(np.argsort(points, axis=1, kind="stable"), axis=1)
    order = np.arange(num_points)
    block_size = 1 << (num_points - 1).bit_length()
    while block_size > leaf_size:
        starts = np.arange(0, num_points, block_size)
        sorted_points = points.take(order, axis=1)
        spread = np.maximum.reduceat(
            sorted_points, starts, axis=1
        ) - np.minimum.reduceat(sorted_points, starts, axis=1)
        block_ids = np.arange(num_points) // block_size
        order = order[
            np.argsort(
                block_ids * num_points + ranks[spread.argmax(axis=0)[block_ids], order]
            )
        ]
        block_size //= 2
    return lex_order[order]


class BoxTree:
    """A tree of axis-aligned bounding boxes over a non-empty set of points or boxes."""

    def __init__(self, low: np.ndarray, high: np.ndarray | None = None):
        high = low if high is None else high
        self.order = kd_order(low + high)
        self.low = self.rollup(low, np.minimum)
        self.high = self.rollup(high, np.maximum)

    def rollup(self, values: np.ndarray, ufunc: np.ufunc) -> list[np.ndarray]:
        """Aggregate per-item values into per-node values for every level."""
        levels = [values.take(self.order, axis=-1)]
        while (num_nodes := levels[-1].shape[-1]) > 1:
            levels.append(
                ufunc.reduceat(levels[-1], np.arange(0, num_nodes, FANOUT), axis=-1)
            )
        return levels

    def gap2(self, low: np.ndarray, high: np.ndarray | None = None) -> PairFunction:
        """Return a function computing the minimum squared distance from query points or boxes to a node's box."""

        def min_squared_distance(level, query, node):
            total = np.zeros(len(query))
            for axis, (node_low, node_high) in enumerate(
                zip(self.low[level], self.high[level], strict=True)
            ):
                query_low = low[axis].take(query)
                query_high = query_low if high is None else high[axis].take(query)
                gap = np.maximum(
                    node_low.take(node) - query_high, query_low - node_high.take(node)
                )
                total += np.square(np.maximum(gap, 0, out=gap), out=gap)
            return total

        return min_squared_distance

    def span2(self, points: np.ndarray) -> PairFunction:
        """Return a function computing the maximum squared distance from query points to a node's box."""

        def max_squared_distance(level, query, node):
            total = np.zeros(len(query))
            for coords, node_low, node_high in zip(
                points, self.low[level], self.high[level], strict=True
            ):
                total += (
                    np.maximum(
                        coords[query] - node_low[node], node_high[node] - coords[query]
                    )
                    ** 2
                )
            return total

        return max_squared_distance

    def walk(
        self, num_queries: int, predicate: PairFunction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the tree, pruning nodes that fail `predicate`, and yield the remaining (query, leaf node) pairs.

        Pairs are yielded in query order, in batches of bounded size that never split a query.
        """
        stack = [
            (
                len(self.low) - 1,
                np.arange(num_queries),
                np.zeros(num_queries, dtype=np.int64),
            )
        ]
        while stack:
            level, query, node = stack.pop()
            if len(query) > MAX_PAIRS and query[0] < query[-1]:
                split = np.searchsorted(query, (query[0] + query[-1] + 1) // 2)
                stack += [
                    (level, query[split:], node[split:]),
                    (level, query[:split], node[:split]),
                ]
                continue
            mask = predicate(level, query, node)
            query, node = query[mask], node[mask]
            if level == 0:
                yield query, node
            else:
                child = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                exists = child < self.low[level - 1].shape[1]
                stack.append((level - 1, query.repeat(FANOUT)[exists], child[exists]))

    def within(
        self, cost_fn: PairFunction, bound: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, item) pairs whose cost is at most the query's bound, in query order."""
        return self.pairs(
            len(bound),
            lambda level, query, node: cost_fn(level, query, node) <= bound[query],
        )

    def pairs(
        self, num_queries: int, predicate: PairFunction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collect the results of `walk` as (query, item) pairs, in query order."""
        query, node = map(
            np.concatenate, zip(*self.walk(num_queries, predicate), strict=True)
        )
        return query, self.order[node]

    def cost_bound(self, num_queries: int, cost_fn: PairFunction, k: int) -> np.ndarray:
        """Compute an upper bound on each query's k-th smallest cost from the items found by greedy descent."""
        num_items = len(self.order)
        bound = np.full(num_queries, np.inf)
        if num_items < k:
            return bound

        def is_min_cost(level, query, node):
            costs = cost_fn(level, query, node)
            starts, lengths = _run_starts_and_lengths(query)
            return (costs == np.minimum.reduceat(costs, starts).repeat(lengths)) & (
                costs < np.inf
            )

        width = min(num_items, 4 << k.bit_length())
        for query, node in self.walk(num_queries, is_min_cost):
            starts = _run_starts_and_lengths(query)[0]
            candidates = np.minimum(node[starts] // width * width, num_items - width)[
                :, None
            ] + np.arange(width)
            costs = cost_fn(0, query[starts].repeat(width), candidates.ravel())
            bound[query[starts]] = np.partition(
                costs.reshape(-1, width), k - 1, axis=1
            )[:, k - 1]
        return bound

    def cheapest(
        self,
        cost_fn: PairFunction,
        bound: np.ndarray,
        k: int,
        ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the k lowest-cost items within each query's bound, as sorted (query, cost, item) arrays.

        Ties are broken by lowest ID, or by lowest item index if `ids` is not given.
        """
        bound = bound.copy()

        def within_bound(level, query, node):
            # Many candidate nodes indicate a loose bound. Tighten it by evaluating one item from each node.
            lengths = _run_starts_and_lengths(query)[1]
            is_loose = (lengths > 32 + 4 * k).repeat(lengths)
            if level > 0 and is_loose.any():
                loose_query = query[is_loose]
                costs = cost_fn(0, query[is_loose], node[is_loose] * FANOUT**level)
                kth = np.lexsort((costs, loose_query))[
                    _run_starts_and_lengths(loose_query)[0] + k - 1
                ]
                bound[loose_query[kth]] = np.minimum(
                    bound[loose_query[kth]], costs[kth]
                )
            return cost_fn(level, query, node) <= bound[query]

        batches = []
        for query, node in self.walk(len(bound), within_bound):
            costs, item = cost_fn(0, query, node), self.order[node]
            starts, lengths = _run_starts_and_lengths(query)
            ranked = np.lexsort((item if ids is None else ids[item], costs, query))
            top_k = ranked[np.arange(len(query)) - starts.repeat(lengths) < k]
            batches.append((query[top_k], costs[top_k], item[top_k]))
        return tuple(np.concatenate(arrays) for arrays in zip(*batches, strict=True))


def _run_starts_and_lengths(query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of equal query indices."""
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    return starts, np.diff(starts, append=len(query))
