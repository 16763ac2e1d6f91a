"""Mahalanobis distances from minimum covariance determinant (MCD) estimates, for any number of groups at once.

The MCD estimate is the mean and covariance of the fixed-size subset of a group whose covariance has the smallest
determinant. It is found by concentration steps (C-steps, Rousseeuw and Van Driessen 1999): select the rows nearest
to the current estimate and re-estimate. Everything runs in Spark SQL, including the Cholesky factorization.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoal.functions.sql import double, aliased_columns
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import top_rows
from shoal.operators.staging import Sized, scratch_tables, materialize
from shoal.session import task_count

# Rows are binned by log(1 + squared distance), so that a C-step can aggregate them instead of sorting them.
BINS_PER_LOG_UNIT = 64

# Number of C-steps run on every initial estimate before selecting the best one per group.
TRIAL_STEPS = 2

# Features are quantized to this many steps per unit, so that their sums are exact and order-independent.
GRID_STEPS = 1 << 12


def robust_distances(
    points: Sized,
    group_key: str,
    features: Sequence[str],
    *,
    families: Sequence[str] = (),
    support: float = 0.7,
    random_starts: int = 12,
    max_steps: int = 20,
    tolerance: float = 0.02,
) -> DataFrame:
    """Append `distance`, each row's Mahalanobis distance from the robust center of its `group_key` group.

    `support` is the fraction of a group's rows used for its estimate; the rest may be arbitrary outliers.
    The `features` columns must be finite and scaled so that 1 is the smallest meaningful difference. Every variance
    is regularized by adding 1 (as in Boudt et al. 2020), so that near-constant features keep a nonzero scale.
    Each group is initialized from its median and from `random_starts` small subsets of rows. The candidate with the
    smallest determinant is refined until its log-determinant changes by at most `tolerance`, or for `max_steps`.
    Every step scans all rows. Rows with a null group key get a null distance.

    `families` lists deduplication keys, applied in order. Rows in a group that share a key are averaged into one
    observation, so heavy duplication cannot dominate the estimate. Every row still gets its own distance.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    spark = points.frame.sparkSession
    with scratch_tables(spark) as stage:
        observations = stage(
            _collapse_families(points.frame, group_key, features, families)
        )
        observations = observations.frame.coalesce(task_count(spark, observations.rows))
        candidates = _initial_estimates(
            observations, group_key, features, random_starts
        )
        for _ in range(TRIAL_STEPS):
            candidates = _concentration_step(
                observations, stage(candidates), group_key, features, support
            )
        estimates = top_rows(
            candidates, [group_key], "_log_det, _start", 1, "_rank"
        ).drop("_rank")
        for _ in range(max_steps):
            staged = stage(estimates, moving=f"count_if(_change > {tolerance})")
            estimates = staged.frame.filter(f"_change <= {tolerance}")
            if not staged.totals["moving"]:
                break
            unconverged = Sized(
                staged.frame.filter(f"_change > {tolerance}"), staged.totals["moving"]
            )
            estimates = estimates.unionByName(
                _concentration_step(
                    observations, unconverged, group_key, features, support
                )
            )
        final_estimates = materialize(estimates)
    scored = _with_squared_distance(
        lookup_join(points.frame, final_estimates, [group_key], "left"), features
    )
    return scored.select(
        *points.frame.columns, *aliased_columns(distance="sqrt(_distance2)")
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for `dof` degrees of freedom by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + term for term in range(100 + 2 * int(value)))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _snap_to_grid(expr: str) -> str:
    return f"rint({expr} * {GRID_STEPS}) / {GRID_STEPS}"


def _collapse_families(
    points: DataFrame, group_key: str, features: Sequence[str], families: Sequence[str]
) -> DataFrame:
    """Return the observations used for fitting, averaging the rows in each group that share a `families` key."""
    df = points.select(
        group_key,
        *families,
        *aliased_columns(**{feature: _snap_to_grid(feature) for feature in features}),
    )
    df = df.filter(f"{group_key} IS NOT NULL")
    mean_exprs = {feature: _snap_to_grid(f"avg({feature})") for feature in features}
    for next_index, dedup_key in enumerate(families, 1):
        df = df.groupBy(group_key, dedup_key).agg(
            *aliased_columns(
                **mean_exprs, **{key: f"min({key})" for key in families[next_index:]}
            )
        )
    return df.select(group_key, *features)


def _lower_triangle(features: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(features)) for j in range(i + 1)]


def _moment_exprs(features: Sequence[str]) -> dict[str, str]:
    """Return the first- and second-moment expressions whose averages give the mean vector and covariance matrix."""
    products = {
        f"_product{i}_{j}": f"{features[i]} * {features[j]}"
        for i, j in _lower_triangle(features)
    }
    return {f"_mean{i}": feature for i, feature in enumerate(features)} | products


def _initial_estimates(
    df: DataFrame, group_key: str, features: Sequence[str], random_starts: int
) -> DataFrame:
    """Initialize each group from its median (identity covariance) and from subsets of `len(features) + 1` rows."""
    # Rounding bounds the number of distinct values that the median aggregate has to buffer.
    medians = df.groupBy(group_key).agg(
        *aliased_columns(
            **{feature: f"median(rint({feature} * 8)) / 8" for feature in features},
            _start="-1L",
        )
    )
    sampled = top_rows(
        df,
        [group_key],
        f"xxhash64({', '.join(features)})",
        random_starts * (len(features) + 1),
        "_rank",
    )
    subsets = medians.union(
        sampled.selectExpr(group_key, *features, f"(_rank - 1) div {len(features) + 1}")
    )
    mean_aggs = aliased_columns(
        **{name: f"avg({expr})" for name, expr in _moment_exprs(features).items()},
        _last_log_det="double('inf')",
    )
    return _estimates_from_moments(
        subsets.groupBy(group_key, "_start").agg(*mean_aggs), group_key, features, 1
    )


def _with_squared_distance(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Append the squared Mahalanobis distance, whitening by forward substitution with the joined Cholesky factor."""
    whitened = {}
    for i, feature in enumerate(features):
        substitution_terms = "".join(f" - _factor{i}_{j} * _white{j}" for j in range(i))
        whitened[f"_white{i}"] = (
            f"({_snap_to_grid(feature)} - _mean{i}{substitution_terms}) / _factor{i}_{i}"
        )
    return df.select(
        "*",
        *aliased_columns(
            **whitened, _distance2=" + ".join(f"{name} * {name}" for name in whitened)
        ),
    )


def _concentration_step(
    df: DataFrame,
    estimates: Sized,
    group_key: str,
    features: Sequence[str],
    support: float,
) -> DataFrame:
    """Re-estimate from the nearest `support` fraction of rows (one C-step). The cutoff bin gets a partial weight."""
    keys = [group_key, "_start", "_last_log_det"]
    scored = _with_squared_distance(
        lookup_join(df, estimates, [group_key]), features
    ).withColumnRenamed("_log_det", keys[-1])
    moments = _moment_exprs(features)
    bins = scored.groupBy(
        *keys, *aliased_columns(_bin=f"floor(log1p(_distance2) * {BINS_PER_LOG_UNIT})")
    ).agg(
        *aliased_columns(
            _rows="count(*)", **{name: f"sum({expr})" for name, expr in moments.items()}
        )
    )

    partition_clause = f"PARTITION BY {group_key}, _start"
    preceding_rows = f"sum(_rows) OVER ({partition_clause} ORDER BY _bin) - _rows"
    support_size = f"{double(support)} * sum(_rows) OVER ({partition_clause})"
    bins = bins.selectExpr(
        "*",
        f"least(1, ({support_size} - ({preceding_rows})) / _rows) / ({support_size}) AS _weight",
    )
    mean_aggs = aliased_columns(**{name: f"sum({name} * _weight)" for name in moments})
    subset_moments = bins.filter("_weight > 0").groupBy(*keys).agg(*mean_aggs)

    # Correct for truncation: using only the nearest rows underestimates the covariance of a normal distribution.
    consistency_factor = support / _chi_square_cdf(
        chi_square_quantile(support, len(features)), len(features) + 2
    )
    return _estimates_from_moments(
        subset_moments, group_key, features, consistency_factor
    )


def _estimates_from_moments(
    moments: DataFrame, group_key: str, features: Sequence[str], scale: float
) -> DataFrame:
    """Compute the Cholesky factor and log-determinant of `scale` * covariance + I from averaged `_moment_exprs`."""
    cholesky_exprs = {}
    for i, j in _lower_triangle(features):
        residual = f"{double(scale)} * (_product{i}_{j} - _mean{i} * _mean{j})"
        residual += "".join(f" - _factor{i}_{k} * _factor{j}_{k}" for k in range(j))
        cholesky_exprs[f"_factor{i}_{j}"] = (
            f"sqrt(1 + {residual})" if i == j else f"({residual}) / _factor{j}_{j}"
        )
    log_det = " + ".join(f"2 * ln(_factor{i}_{i})" for i in range(len(features)))
    mean_columns = [f"_mean{i}" for i in range(len(features))]
    return moments.select(
        group_key,
        "_start",
        *mean_columns,
        *aliased_columns(
            **cholesky_exprs, _log_det=log_det, _change="abs(_last_log_det - _log_det)"
        ),
    )
