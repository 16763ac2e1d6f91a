"""Compare two labellings, or two periods, of the same entities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoal.functions.sql import OUTLIER, is_finite, aliased_columns, quote
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import with_running_aggregates
from shoal.operators.staging import materialize

# Round values so that floating-point error between equal means is not reported as drift.
DRIFT_DECIMALS = 8


def count_cluster_transitions(
    history: DataFrame, key: str, period_col: str
) -> DataFrame:
    """Count entities per (`from_cluster`, `to_cluster`) transition from `from_period` to the next integer period.

    The cluster is null for a period in which the entity is absent. Cluster IDs are independent across periods.
    """
    labelled = history.filter("cluster IS NOT NULL")
    stack_expr = f"stack(2, {quote(period_col)}, cluster, null, {quote(period_col)} - 1, null, cluster)"
    transitions = (
        labelled.selectExpr(
            quote(key), f"{stack_expr} AS (from_period, from_cluster, to_cluster)"
        )
        .groupBy("from_period", quote(key))
        .agg(
            *aliased_columns(
                from_cluster="max(from_cluster)", to_cluster="max(to_cluster)"
            )
        )
    )
    counts = materialize(
        transitions.groupBy("from_period", "from_cluster", "to_cluster").agg(
            *aliased_columns(size="count(*)")
        )
    )
    periods = counts.frame.groupBy("from_period").agg(
        *aliased_columns(both="count(from_cluster) > 0 AND count(to_cluster) > 0")
    )
    return lookup_join(
        counts.frame, counts.derive(periods.filter("both")), ["from_period"], "semi"
    )


def compute_cluster_lineage(transitions: DataFrame) -> DataFrame:
    """Trace each cluster to its source in the previous period, given the output of `count_cluster_transitions`.

    `from_cluster` contributed the most members (`shared` out of `size`); `overlap` is their Jaccard index.
    A source cluster's successor (`heir`) is the cluster that receives the largest share of its members.
    `event` is `merged` for the successor of several clusters, `continued` for the successor of one,
    `split_off` for the successor of none, and `new` if no member was previously clustered. Ties are
    broken by the lowest cluster ID.
    """
    transitions = materialize(transitions)
    source_keys = ["from_period", "from_cluster"]
    target_keys = ["from_period", "to_cluster"]
    stays_clustered = "from_cluster >= 0 AND to_cluster >= 0"
    successor_expr = (
        f"min(struct(-size, to_cluster)) FILTER (WHERE {stays_clustered}).to_cluster"
    )
    sources = transitions.frame.groupBy(*source_keys).agg(
        *aliased_columns(from_size="sum(size)", heir=successor_expr)
    )
    clusters = (
        lookup_join(
            transitions.frame.filter("to_cluster >= 0"),
            transitions.derive(sources),
            source_keys,
            "left",
        )
        .groupBy(*target_keys)
        .agg(
            *aliased_columns(
                size="sum(size)",
                main=f"min(struct(-size, from_cluster, size, from_size)) FILTER (WHERE {stays_clustered})",
                bequests="count_if(heir = to_cluster)",
            )
        )
    )
    return clusters.selectExpr(
        *target_keys,
        "size",
        "main.from_cluster",
        "coalesce(main.size, 0) AS shared",
        "coalesce(main.size / (size + main.from_size - main.size), 0) AS overlap",
        "CASE WHEN main IS NULL THEN 'new' WHEN bequests = 0 THEN 'split_off' "
        "WHEN bequests = 1 THEN 'continued' ELSE 'merged' END AS event",
    )


def compute_cluster_agreement(
    label_pairs: DataFrame, group_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Compare two label columns, returning `size`, the `adjusted_rand` index and `n_outliers_both` per group.

    Entity pairs are counted from the contingency table using exact decimal arithmetic.
    Rows where either label is null are excluded.
    """
    group_key = quote(group_col)
    first_col = quote(first_col)
    second_col = quote(second_col)
    groupings = {
        "both": (first_col, second_col),
        "first": (first_col, "null"),
        "second": ("null", second_col),
    }
    stack_args = ", ".join(
        f"'{kind}', bigint({a}), bigint({b})" for kind, (a, b) in groupings.items()
    )
    labelled = label_pairs.filter(
        f"{first_col} IS NOT NULL AND {second_col} IS NOT NULL"
    )
    contingency = (
        labelled.selectExpr(group_key, f"stack(3, {stack_args}) AS (kind, a, b)")
        .groupBy(group_key, "kind", "a", "b")
        .count()
    )
    pair_count = "CAST(count AS decimal(16, 0)) * CAST(count - 1 AS decimal(16, 0))"
    totals = contingency.groupBy(group_key).agg(
        *aliased_columns(
            **{
                f"in_{kind}": f"double(sum({pair_count}) FILTER (WHERE kind = '{kind}'))"
                for kind in groupings
            }
        ),
        *aliased_columns(
            size="sum(count) FILTER (WHERE kind = 'both')",
            n_outliers_both=f"sum(if(a = {OUTLIER} AND b = {OUTLIER}, count, 0))",
        ),
    )
    expected = "in_first * try_divide(in_second, double(size) * (size - 1))"
    ari_expr = f"coalesce(try_divide(in_both - {expected}, (in_first + in_second) / 2 - {expected}), 1D)"
    return totals.selectExpr(
        group_key, "size", f"{ari_expr} AS adjusted_rand", "n_outliers_both"
    )


def compute_feature_drift(
    history: DataFrame, period_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic (`max_gap`) for each `feature` between consecutive periods.

    Null and non-finite values are skipped; `n_from` and `n_to` count the remaining values.
    """
    keys = ["from_period", "feature"]
    values = history.select(
        *aliased_columns(
            period=quote(period_col),
            **{name: f"double({quote(name)})" for name in features},
        )
    )
    values = values.unpivot("period", None, "feature", "value").filter(
        is_finite("value")
    )
    samples = values.selectExpr(
        "feature",
        f"round(value, {DRIFT_DECIMALS}) AS value",
        "stack(2, period, true, period - 1, false) AS (from_period, is_earlier)",
    )
    count_aggs = aliased_columns(
        earlier="count_if(is_earlier)", later="count_if(NOT is_earlier)"
    )
    value_counts = materialize(samples.groupBy(*keys, "value").agg(*count_aggs))
    sample_sizes = value_counts.frame.groupBy(*keys).agg(
        *aliased_columns(n_from="sum(earlier)", n_to="sum(later)")
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        ["value"],
        {"earlier_through": "earlier", "later_through": "later"},
        keys,
    )
    joined = lookup_join(
        cumulative_counts,
        materialize(sample_sizes.filter("n_from > 0 AND n_to > 0")),
        keys,
        like=value_counts.frame,
    )
    ks_expr = "max(abs(earlier_through / n_from - later_through / n_to))"
    return joined.groupBy(*keys, "n_from", "n_to").agg(
        *aliased_columns(max_gap=ks_expr)
    )
