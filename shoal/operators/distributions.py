"""Distribution statistics for entity features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoal.functions.sql import double, is_finite, aliased_columns, nan_to_null, quote
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import with_running_aggregates
from shoal.operators.scaling import is_constant, require_numeric
from shoal.operators.staging import materialize


def describe_features(
    entities: DataFrame, features: Sequence[str], fill_missing: bool = False
) -> DataFrame:
    """Return one row per `feature` with its counts, mean, population standard deviation, range and `top_share`.

    `top_share` is the fraction of the variance contributed by the most extreme entity; near 1, that entity
    dominates the scale. Missing values are treated as 0 if `fill_missing` is set, and skipped otherwise.
    """
    require_numeric(entities, features)
    summary_exprs = []
    for feature in features:
        nullable_value = nan_to_null(quote(feature))
        value = f"coalesce({nullable_value}, 0D)" if fill_missing else nullable_value
        max_deviation = (
            f"greatest(max({value}) - avg({value}), avg({value}) - min({value}))"
        )
        top_share = (
            f"try_divide(pow({max_deviation}, 2), var_pop({value}) * count({value}))"
        )
        summary_exprs.append(
            f"struct({feature!r} AS feature, count(*) AS n_entities, count(*) - count({nullable_value}) AS n_missing, "
            f"avg({value}) AS mean, stddev_pop({value}) AS deviation, min({value}) AS min_value, "
            f"max({value}) AS max_value, if({is_constant(value)}, null, {top_share}) AS top_share)"
        )
    return entities.agg(
        *aliased_columns(rows=f"array({', '.join(summary_exprs)})")
    ).selectExpr("inline(rows)")


def lower_quantile(entities: DataFrame, column: str, percent: int):
    """Return the smallest value with at least `percent` percent of rows at or below it, or None for empty input."""
    value_counts = materialize(
        entities.groupBy(*aliased_columns(value=quote(column))).count(),
        total="coalesce(sum(count), 0)",
    )
    cumulative_counts = with_running_aggregates(
        value_counts, ["value"], {"through": "count"}
    )
    candidates = cumulative_counts.filter(
        f"100 * through >= {percent * value_counts.totals['total']}"
    )
    return candidates.agg(*aliased_columns(value="min(value)")).first().value


def with_cumulative_share(entities: DataFrame, column: str) -> DataFrame:
    """Append each row's `share` of the column total, and the `cumulative_share` of all rows at or below its value.

    Tied rows get the same shares. Both are null unless the total is positive and finite.
    """
    value = quote(column)
    valid_total_expr = (
        f"if({is_finite('sum(_sum)')} AND sum(_sum) > 0, sum(_sum), null)"
    )
    value_sums = materialize(
        entities.groupBy(value).agg(*aliased_columns(_sum=f"sum(double({value}))")),
        total=valid_total_expr,
    )
    total = (
        "double(null)"
        if value_sums.totals["total"] is None
        else double(value_sums.totals["total"])
    )
    cumulative_sums = value_sums.derive(
        with_running_aggregates(value_sums, [column], {"_through": "_sum"}).drop("_sum")
    )
    share_exprs = (
        f"{value} / {total} AS share",
        f"_through / {total} AS cumulative_share",
    )
    return lookup_join(entities, cumulative_sums, [column], null_safe=True).selectExpr(
        *map(quote, entities.columns), *share_exprs
    )
