"""Learn a small set of interpretable range rules that separate segments, using a pruned decision tree.

The leaves with the most misclassified rows are split first. Spark counts their rows between candidate thresholds,
which are recomputed per leaf and include its cluster bounds, so even very narrow gaps are found.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from shoal.functions.sql import double, aliased_columns, quote
from shoal.operators.ordering import with_row_numbers, top_rows
from shoal.operators.staging import Sized

# The tree may grow to this multiple of `max_rules` leaves, so that pruning has alternatives to choose from.
TREE_GROWTH_FACTOR = 4
CUTS_PER_CLUSTER = 17

# Values within this relative tolerance may differ only due to summation order, so no split separates them.
ROUNDING_TOLERANCE = 1e-12

_BOUND_AGGREGATES = ("min", "max")

# Maps each constrained feature to its (low, high] range. None means unbounded.
Rule = dict[str, tuple[float | None, float | None]]


@dataclass
class _Node:
    """A tree node: its rule, matching row count, and the sizes and feature ranges of its largest clusters."""

    rule: Rule
    size: int = 0
    clusters: pd.DataFrame | None = None
    children: list["_Node"] = field(default_factory=list)

    @property
    def correct(self) -> int:
        return int(self.clusters["_size"].max()) if self.size else 0


def learn_rules(
    labelled: DataFrame,
    features: Sequence[str],
    max_rules: int = 32,
    accuracy: float = 0.99,
) -> DataFrame:
    """Learn mutually exclusive, exhaustive rules, each predicting the most frequent `cluster` among its rows.

    A row matches a rule if each feature is above `<feature>_low` and at most `<feature>_high`. `size`
    counts the matching rows and `n_correct` those in the predicted cluster. Returns the fewest rules
    that reach `accuracy`, falling back to the most accurate set within `max_rules`.
    """
    rules = _choose_rules(labelled, features, max_rules, accuracy)
    bound_exprs = {}
    for feature in features:
        for side, suffix in enumerate(("low", "high")):
            bounds = (rule.get(feature, (None, None))[side] for rule in rules)
            literals = ", ".join(
                "double(null)" if bound is None else double(bound) for bound in bounds
            )
            bound_exprs[f"{feature}_{suffix}"] = f"array({literals})[_rule]"

    counts = _assign_rules(labelled, rules).groupBy("_rule", "cluster").count()
    aggregates = aliased_columns(
        cluster="min_by(cluster, struct(-count, cluster))",
        size="sum(count)",
        n_correct="max(count)",
    )
    rule_stats = with_row_numbers(
        Sized(counts.groupBy("_rule").agg(*aggregates), len(rules)),
        ["_rule"],
        "rule_id",
        start=1,
    )
    return rule_stats.select(
        *aliased_columns(rule_id="int(rule_id)", **bound_exprs),
        "cluster",
        "size",
        "n_correct",
    )


def _assign_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter to rows that match a rule and append that rule's index as `_rule`."""
    cases = []
    for rule_index, rule in enumerate(rules):
        conditions = [
            f"{quote(feature)} {operator} {double(bound)}"
            for feature, bounds in rule.items()
            for operator, bound in zip((">", "<="), bounds, strict=True)
            if bound is not None
        ]
        cases.append(f"WHEN {' AND '.join(conditions) or 'true'} THEN {rule_index}")
    return df.selectExpr("*", f"CASE {' '.join(cases)} END AS _rule").where(
        "_rule IS NOT NULL"
    )


def _choose_rules(
    df: DataFrame, features: Sequence[str], max_rules: int, accuracy: float
) -> list[Rule]:
    root = _Node({})
    new_leaves, impure, splits_left = [root], [], TREE_GROWTH_FACTOR * max_rules - 1
    while True:
        if new_leaves:
            _compute_leaf_stats(df, new_leaves, features, max_rules)
        target_correct, prunings = (
            accuracy * root.size,
            _enumerate_prunings(root, max_rules).values(),
        )
        correct, rules = min(
            prunings,
            key=lambda pruning: (-min(pruning[0], target_correct), len(pruning[1])),
        )
        impure += [leaf for leaf in new_leaves if leaf.correct < leaf.size]
        if correct >= target_correct or not impure or not splits_left:
            return rules

        impure.sort(key=lambda leaf: leaf.correct - leaf.size)
        to_split, impure = (
            impure[: min(splits_left, max_rules)],
            impure[min(splits_left, max_rules) :],
        )
        for leaf, histogram in _compute_histograms(df, to_split, features):
            leaf.children = _split_leaf(leaf, histogram)
        new_leaves = [child for leaf in to_split for child in leaf.children]
        splits_left -= len(new_leaves) // 2


def _compute_leaf_stats(
    df: DataFrame, leaves: Sequence[_Node], features: Sequence[str], max_rules: int
) -> None:
    """Set each leaf's size and its `max_rules` largest clusters, the most that its subtree can predict."""
    bounds = {
        f"_{agg}{axis}": f"double({agg}({quote(name)}))"
        for axis, name in enumerate(features)
        for agg in _BOUND_AGGREGATES
    }
    clusters = _assign_rules(df, [leaf.rule for leaf in leaves]).rollup(
        "_rule", "cluster"
    )
    clusters = clusters.agg(
        *aliased_columns(_level="grouping_id()", _size="count(*)", **bounds)
    ).where("_level < 2")
    # The first row for each leaf is its rollup subtotal.
    top_clusters = top_rows(
        clusters, ["_rule"], "_level DESC, _size DESC, cluster", max_rules + 1, "_rank"
    )
    for leaf_index, stats in (
        top_clusters.toArrow().to_pandas().sort_values("_rank").groupby("_rule")
    ):
        leaves[leaf_index].size, leaves[leaf_index].clusters = (
            int(stats["_size"].iloc[0]),
            stats.iloc[1:],
        )


def _compute_histograms(
    df: DataFrame, leaves: Sequence[_Node], features: Sequence[str]
) -> Iterator[tuple[_Node, pd.DataFrame]]:
    """Compute each leaf's `rows`, `low` and `high` by `feature`, `bin` and `label`. Small clusters share label 0."""
    thresholds = [
        _candidate_thresholds(leaf.clusters, axis)
        for leaf in leaves
        for axis in range(len(features))
    ]

    @arrow_udf("int")
    def assign_bins(grid_ids: pa.Array, values: pa.Array) -> pa.Array:
        grid_ids, values, bins = (
            grid_ids.to_numpy(),
            values.to_numpy(),
            np.empty(len(values), np.int32),
        )
        for grid_id in np.unique(grid_ids):
            bins[grid_ids == grid_id] = np.searchsorted(
                thresholds[grid_id], values[grid_ids == grid_id]
            )
        return pa.array(bins)

    clusters_sql = ", ".join(
        f"array({', '.join(f'{int(cluster)}L' for cluster in leaf.clusters['cluster'])})"
        for leaf in leaves
    )
    values_sql = ", ".join(f"double({quote(feature)})" for feature in features)
    exploded = _assign_rules(df, [leaf.rule for leaf in leaves]).selectExpr(
        "_rule",
        f"array_position(array({clusters_sql})[_rule], cluster) AS label",
        f"posexplode(array({values_sql})) AS (axis, value)",
    )
    exploded = exploded.withColumn(
        "bin", assign_bins(expr(f"_rule * {len(features)} + axis"), "value")
    )
    aggregates = aliased_columns(rows="count(*)", low="min(value)", high="max(value)")
    histograms = (
        exploded.groupBy("_rule", "axis", "bin", "label")
        .agg(*aggregates)
        .toArrow()
        .to_pandas()
    )
    histograms["feature"] = np.array(features)[histograms["axis"]]
    return (
        (leaves[leaf_index], histogram)
        for leaf_index, histogram in histograms.groupby("_rule")
    )


def _candidate_thresholds(clusters: pd.DataFrame, axis: int) -> np.ndarray:
    low, high = (clusters[f"_{agg}{axis}"].to_numpy() for agg in _BOUND_AGGREGATES)
    grid = np.linspace(low, high, CUTS_PER_CLUSTER).ravel()
    return np.union1d(
        np.nextafter(low - ROUNDING_TOLERANCE * np.abs(low), -np.inf),
        grid + ROUNDING_TOLERANCE * np.abs(grid),
    )


def _split_leaf(leaf: _Node, histogram: pd.DataFrame) -> list[_Node]:
    """Return the two children of the minimum-entropy split, or an empty list if no feature separates the rows."""
    candidates = []
    for feature, feature_histogram in histogram.groupby("feature"):
        counts = (
            feature_histogram.pivot(index="bin", columns="label", values="rows")
            .fillna(0)
            .to_numpy()
        )
        bins = feature_histogram.groupby("bin")
        left_counts = counts.cumsum(axis=0)[:-1]
        left_max, right_min = (
            bins["high"].max().to_numpy()[:-1],
            bins["low"].min().to_numpy()[1:],
        )
        entropy = _weighted_entropy(left_counts) + _weighted_entropy(
            counts.sum(axis=0) - left_counts
        )
        gaps = np.flatnonzero(
            right_min - left_max > ROUNDING_TOLERANCE * np.abs(right_min)
        )
        candidates += [
            (entropy[gap], feature, left_max[gap], right_min[gap]) for gap in gaps
        ]
    if not candidates:
        return []
    _, feature, left_max, right_min = min(candidates)
    threshold, (low, high) = _round_threshold(left_max, right_min), leaf.rule.get(
        feature, (None, None)
    )
    return [
        _Node({**leaf.rule, feature: bounds})
        for bounds in ((low, threshold), (threshold, high))
    ]


def _weighted_entropy(counts: np.ndarray) -> np.ndarray:
    """Return the entropy of each row of label counts, weighted by the row total."""
    return -(
        counts * np.log(np.maximum(counts, 1) / counts.sum(axis=1, keepdims=True))
    ).sum(axis=1)


def _round_threshold(left_max: float, right_min: float) -> float:
    """Return the value with the fewest digits in the middle half of a gap, safe from rounding error in a mean."""
    midpoint = (left_max + right_min) / 2
    rounded = (float(f"{midpoint:.{digits}e}") for digits in range(17))
    return next(
        threshold
        for threshold in rounded
        if abs(threshold - midpoint) <= (right_min - left_max) / 4
    )


def _enumerate_prunings(
    node: _Node, max_rules: int
) -> dict[int, tuple[int, list[Rule]]]:
    """Map each feasible rule count to the subtree's most accurate pruning, as (correct row count, rules)."""
    prunings = {1: (node.correct, [node.rule])}
    if node.children:
        left, right = (_enumerate_prunings(child, max_rules) for child in node.children)
        for left_correct, left_rules in left.values():
            for right_correct, right_rules in right.values():
                correct = left_correct + right_correct
                rules = left_rules + right_rules
                if (
                    len(rules) <= max_rules
                    and correct > prunings.get(len(rules), (-1,))[0]
                ):
                    prunings[len(rules)] = correct, rules
    return prunings
