"""Feature validation and standardization."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from shoal.errors import DataError, SchemaError
from shoal.functions.sql import double, aliased_columns, nan_to_null, quote
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import exact_quantiles
from shoal.operators.staging import materialize

# Means of equal values can differ by floating-point error, so a smaller relative range counts as constant.
CONSTANT_TOLERANCE = 1e-13
MIN_IQR = 1e-9

# Larger values could overflow the sum of squares, so scaling treats them as infinite.
MAX_FEATURE_MAGNITUDE = 1e145


def z_columns(features: Sequence[str]) -> list[str]:
    """Return the z-score column name for each feature."""
    return [f"z_{feature}" for feature in features]


def require_numeric(df: DataFrame, features: Sequence[str]) -> None:
    """Raise if the feature list is empty or any feature is missing or non-numeric."""
    if not features:
        raise ValueError("At least one feature is needed")
    dtypes = {column.name: column.dataType for column in df.schema}
    for feature in features:
        if feature not in dtypes:
            raise SchemaError(f"Feature {feature} is missing")
        if not isinstance(dtypes[feature], NumericType):
            raise SchemaError(
                f"Feature {feature} is {dtypes[feature].simpleString()}, not a number"
            )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise if the key column is missing or contains duplicates. A single null key is allowed."""
    if key not in df.columns:
        raise SchemaError(f"Key column {key} is missing")
    if (
        duplicates := df.groupBy(quote(key))
        .agg(*aliased_columns(_rows="count(*)"))
        .filter("_rows > 1")
        .take(1)
    ):
        raise DataError(f"Key {key} = {duplicates[0][0]!r} is repeated")


def prepare_features(
    df: DataFrame, key: str, features: Sequence[str], fill: bool = True
) -> DataFrame:
    """Select the key and features, cast the features to double and validate them for clustering.

    Null and NaN values are replaced with 0 if `fill` is set and rejected otherwise. Infinite values
    and duplicate keys are always rejected.
    """
    require_numeric(df, features)
    if key not in df.columns:
        raise SchemaError(f"Key column {key} is missing")
    features_df = df.select(
        quote(key),
        *aliased_columns(
            **{feature: feature_value(feature, fill) for feature in features}
        ),
    )
    prepared = materialize(
        features_df,
        unusable=_invalid_features_expr(
            features, fill=False, largest=sys.float_info.max
        ),
    )
    _raise_if_invalid(prepared.totals["unusable"], fill)
    require_unique(prepared.frame, key)
    return prepared.frame


@dataclass(frozen=True)
class Scale:
    """Per-feature means and population standard deviations. A constant feature has a deviation of 0."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    fill: bool = False

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], fill: bool = False) -> "Scale":
        """Compute feature statistics over all rows, handling invalid values as in `prepare_features`."""
        require_numeric(df, features)
        stats = df.agg(
            *aliased_columns(
                **_moment_aggs(features, fill),
                unusable=_invalid_features_expr(features, fill),
            )
        ).first()
        _raise_if_invalid(stats.unusable, fill)
        means = [stats[f"_mean{axis}"] or 0.0 for axis in range(len(features))]
        stddevs = [stats[f"_deviation{axis}"] or 0.0 for axis in range(len(features))]
        return cls(list(features), means, stddevs, fill)

    @property
    def columns(self) -> list[str]:
        """The names of the columns that `apply` appends."""
        return z_columns(self.features)

    def apply(self, df: DataFrame) -> DataFrame:
        """Append a `z_<feature>` column for each feature. Constant features get a z-score of 0."""
        require_numeric(df, self.features)
        score_exprs = [
            (
                f"({feature_value(feature, self.fill)} - {double(mean)}) / {double(stddev)}"
                if stddev
                else "0D"
            )
            for feature, mean, stddev in zip(
                self.features, self.means, self.deviations, strict=True
            )
        ]
        return df.select(
            "*", *aliased_columns(**dict(zip(self.columns, score_exprs, strict=True)))
        )


def standardize(
    df: DataFrame, features: Sequence[str], fill: bool = False
) -> DataFrame:
    """Append z-scores computed over all rows, so that features contribute equally to distances."""
    return Scale.fit(df, features, fill).apply(df)


def standardize_groups(
    points: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    fill: bool = False,
) -> DataFrame:
    """Append per-group z-scores and a `_group` column holding the group's minimum `_id`."""
    require_numeric(points, features)
    aggs = aliased_columns(
        **_moment_aggs(features, fill),
        _unusable=_invalid_features_expr(features, fill),
        _group="min(_id)",
    )
    group_stats = materialize(
        points.groupBy(*map(quote, group_cols)).agg(*aggs), unusable="max(_unusable)"
    )
    _raise_if_invalid(group_stats.totals["unusable"], fill)
    score_exprs = {
        column: f"coalesce(try_divide({feature_value(feature, fill)} - _mean{axis}, _deviation{axis}), 0D)"
        for axis, (feature, column) in enumerate(
            zip(features, z_columns(features), strict=True)
        )
    }
    return lookup_join(points, group_stats, group_cols, null_safe=True).select(
        *map(quote, points.columns), "_group", *aliased_columns(**score_exprs)
    )


def standardize_robust(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Append `r_<feature>` columns, centered on the exact median and scaled by the interquartile range (IQR).

    Unlike z-scores, these are not compressed by a few outliers. A near-zero IQR is replaced with 1.
    """
    require_numeric(df, features)
    features_df = df.select(
        *aliased_columns(
            **{feature: feature_value(feature, False) for feature in features}
        )
    )
    unpivoted = features_df.unpivot([], None, "feature", "value")
    quartiles = exact_quantiles(
        unpivoted, ["feature"], "value", {"first": 0.25, "median": 0.5, "third": 0.75}
    )
    score_exprs = {f"r_{feature}": "0D" for feature in features}
    for feature, q1, median, q3 in quartiles.take(len(features)):
        iqr = q3 - q1 if q3 - q1 >= MIN_IQR else 1.0
        score_exprs[f"r_{feature}"] = (
            f"({quote(feature)} - {double(median)}) / {double(iqr)}"
        )
    return df.select("*", *aliased_columns(**score_exprs))


def is_constant(expr: str) -> str:
    """Build an aggregate expression that is true if all values are equal within floating-point tolerance."""
    min_expr = f"min({expr})"
    max_expr = f"max({expr})"
    return f"({max_expr} = {min_expr} OR {max_expr} - {min_expr} < {double(CONSTANT_TOLERANCE)} * abs({max_expr}))"


def feature_value(feature: str, fill: bool) -> str:
    """Build an expression that casts a feature to double, replacing null and NaN with 0 if `fill` is set."""
    return (
        f"coalesce({nan_to_null(quote(feature))}, 0D)"
        if fill
        else f"double({quote(feature)})"
    )


def _moment_aggs(features: Sequence[str], fill: bool) -> dict[str, str]:
    aggs = {}
    for axis, expr in enumerate(feature_value(feature, fill) for feature in features):
        aggs[f"_mean{axis}"] = f"avg({expr})"
        aggs[f"_deviation{axis}"] = f"if({is_constant(expr)}, 0D, stddev_pop({expr}))"
    return aggs


def _invalid_features_expr(
    features: Sequence[str], fill: bool, largest: float = MAX_FEATURE_MAGNITUDE
) -> str:
    """Build an aggregate expression listing the features with missing values or magnitudes above `largest`."""
    checks = [
        f"if(bool_or((abs({feature_value(feature, fill)}) <= {double(largest)}) IS NOT TRUE), {feature!r}, null)"
        for feature in features
    ]
    return f"concat_ws(', ', {', '.join(checks)})"


def _raise_if_invalid(invalid_features: str | None, fill: bool) -> None:
    if invalid_features:
        raise DataError(
            f"There are {'infinite' if fill else 'null, NaN or infinite'} values in {invalid_features}"
        )
