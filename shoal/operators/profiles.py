"""Reports over a table with a `cluster` column. Outliers (cluster -1) are treated as a separate group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import IntegralType

from shoal.errors import DataError
from shoal.functions.sql import (
    CLUSTER_LABEL,
    OUTLIER,
    double,
    aliased_columns,
    nan_to_null,
    quote,
    round_half_even,
)
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import with_running_aggregates
from shoal.operators.scaling import require_numeric
from shoal.operators.staging import Sized, materialize

MAX_MEMBER_LIST_BYTES = 16 << 20

_CLUSTER_SUMMARY_AGGS = {
    "n_entities": "coalesce(sum(size), 0)",
    "n_clusters": f"count_if(cluster != {OUTLIER})",
    "n_outliers": f"coalesce(sum(if(cluster = {OUTLIER}, size, 0)), 0)",
}


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """Return one row with `n_entities`, `n_clusters` (excluding outliers) and `n_outliers`."""
    return cluster_profile(labelled, []).agg(*aliased_columns(**_CLUSTER_SUMMARY_AGGS))


def cluster_profile(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each cluster's `size` and feature means, rounded to 2 decimals. Null and NaN are ignored."""
    means = {
        feature: round_half_even(f"avg({nan_to_null(quote(feature))})", 2)
        for feature in features
    }
    return labelled.groupBy("cluster").agg(*aliased_columns(size="count(*)", **means))


def cluster_stats(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each cluster's `<feature>_mean`, `_min`, `_max` and `_count` of values, rounded to 2 decimals."""
    require_numeric(labelled, features)
    statistics = {}
    for feature in features:
        is_integral = isinstance(labelled.schema[feature].dataType, IntegralType)
        value = quote(feature) if is_integral else nan_to_null(quote(feature))
        statistics[f"{feature}_mean"] = round_half_even(f"avg({value})", 2)
        for agg in ("min", "max"):
            statistics[f"{feature}_{agg}"] = (
                f"{agg}({value})"
                if is_integral
                else round_half_even(f"{agg}({value})", 2)
            )
        statistics[f"{feature}_count"] = f"count({value})"
    return labelled.groupBy("cluster").agg(*aliased_columns(**statistics))


def select_outliers(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns from the outlier rows."""
    return labelled.filter(f"cluster = {OUTLIER}").select(*map(quote, columns))


def cluster_members(
    labelled: DataFrame, name_column: str, max_bytes: int = MAX_MEMBER_LIST_BYTES
) -> DataFrame:
    """Return each cluster's `member_count` and its `members` as a comma-separated string, sorted with nulls first.

    Each list is a single value, so its size is checked before it is built. Lists are never truncated:
    exceeding `max_bytes` raises `DataError`. Use `chunked_cluster_members` or `cluster_report` to list
    a large cluster across multiple rows.
    """
    sizes = labelled.groupBy("cluster").agg(
        *aliased_columns(bytes=f"sum({_member_bytes_expr(name_column)})")
    )
    if oversized := sizes.filter(f"bytes > {max_bytes}").take(1):
        raise DataError(
            f"The names in cluster {oversized[0].cluster} exceed {max_bytes} bytes; use cluster_report"
        )
    return labelled.groupBy("cluster").agg(*_member_list_aggs(name_column))


def chunked_cluster_members(
    labelled: Sized, name_column: str, chunk_bytes: int = MAX_MEMBER_LIST_BYTES
) -> DataFrame:
    """Like `cluster_members`, but split lists of any size into chunks of about `chunk_bytes`, numbered by `part`."""
    with_offsets = with_running_aggregates(
        labelled.select("cluster", quote(name_column)),
        [name_column],
        {"_through": _member_bytes_expr(name_column)},
        ["cluster"],
    )
    chunk_expr = f"(_through - {_member_bytes_expr(name_column)}) div {chunk_bytes}"
    return with_offsets.groupBy("cluster", *aliased_columns(part=chunk_expr)).agg(
        *_member_list_aggs(name_column)
    )


def cluster_shares(labelled: DataFrame) -> DataFrame:
    """Return each cluster's `label`, `size`, `percent` of all rows and `size_rank`, largest first."""
    clusters = materialize(
        cluster_profile(labelled, []), total="coalesce(sum(size), 0)"
    )
    size_counts = clusters.frame.groupBy("size").agg(
        *aliased_columns(tied="count(*)", descending="-size")
    )
    ranks = with_running_aggregates(
        clusters.derive(size_counts), ["descending"], {"through": "tied"}
    )
    ranks = clusters.derive(ranks.selectExpr("size", "through - tied + 1 AS size_rank"))
    percent = round_half_even(f"try_divide(100D * size, {clusters.totals['total']})", 1)
    return (
        lookup_join(clusters.frame, ranks, ["size"])
        .selectExpr(
            "cluster",
            f"{CLUSTER_LABEL} AS label",
            "size",
            f"{percent} AS percent",
            "size_rank",
        )
        .orderBy("size_rank", "cluster")
    )


def cluster_points(labelled: DataFrame, key: str, axes: Sequence[str]) -> DataFrame:
    """Return scatter plot data with two or three columns, raw or scaled, aliased as `x`, `y` and `z`."""
    if len(axes) not in (2, 3):
        raise ValueError(f"A chart has two or three axes, not {len(axes)}")
    require_numeric(labelled, axes)
    coordinate_exprs = [
        f"double({quote(column)}) AS {axis}"
        for axis, column in zip("xyz", axes, strict=False)
    ]
    legend_exprs = [f"{CLUSTER_LABEL} AS label", f"cluster = {OUTLIER} AS is_outlier"]
    return labelled.selectExpr(quote(key), *coordinate_exprs, "cluster", *legend_exprs)


def cluster_point_bins(points: DataFrame, width: float) -> DataFrame:
    """Bin `cluster_points` output on a 2D or 3D grid and return each cluster's `size` per non-empty bin."""
    if not width > 0:
        raise ValueError(f"width must be above 0, not {width}")
    bins = {
        f"bin_{axis}": f"floor({axis} / {double(width)})"
        for axis in "xyz"
        if axis in points.columns
    }
    return points.groupBy("cluster", *aliased_columns(**bins)).agg(
        *aliased_columns(size="count(*)")
    )


def cluster_report(labelled: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Enrich each row with its cluster's label, size and means and the overall counts, sorting outliers first."""
    profile = materialize(cluster_profile(labelled, features), **_CLUSTER_SUMMARY_AGGS)
    means = [f"{quote(feature)} AS {quote(f'mean_{feature}')}" for feature in features]
    entities = labelled.selectExpr("*", f"{CLUSTER_LABEL} AS label")
    clusters = profile.select("cluster", "size AS cluster_size", *means)
    summary_exprs = [
        f"{profile.totals[name]}L AS {name}" for name in _CLUSTER_SUMMARY_AGGS
    ]
    columns = map(quote, [*entities.columns, *clusters.frame.columns[1:]])
    return (
        lookup_join(entities, clusters, ["cluster"])
        .selectExpr(*columns, *summary_exprs)
        .orderBy("cluster", quote(key))
    )


def _display_name_expr(name_column: str) -> str:
    return f"coalesce(string({quote(name_column)}), '(null)')"


def _member_bytes_expr(name_column: str) -> str:
    return f"(octet_length({_display_name_expr(name_column)}) + 2)"


def _member_list_aggs(name_column: str) -> list[Column]:
    members_expr = f"array_join(sort_array(collect_list(struct({quote(name_column)}, {_display_name_expr(name_column)} AS shown))).shown, ', ')"
    return aliased_columns(member_count="count(*)", members=members_expr)
