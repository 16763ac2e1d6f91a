"""Choose a neighbourhood radius at the knee of the k-distance curve (Kneedle; Satopää et al. 2011).

The curve holds every point's distance to its k-th nearest neighbour, in ascending order. `depth` is
the index from the largest value, and `bend` is the difference curve: how far the normalised curve lies
below the line between its endpoints. Scanning from the largest distance, the knee is the first local
maximum of `bend` after which it drops by more than one step, 1 / (n - 1), before rising again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoal.functions.sql import double, aliased_columns, quote_all
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import with_row_numbers, with_running_aggregates, top_rows
from shoal.operators.staging import Sized, materialize
from shoal.session import task_rows

HEAD_ROWS = 1000

# Tied distances lower `bend` by exactly one step; rounding error must not turn that into a knee.
TIE_TOLERANCE = 1e-12

_CURVE_STATS = {
    "n_entities": "count(*)",
    "low": "min(k_distance)",
    "high": "max(k_distance)",
    "mean": "avg(k_distance)",
}
_LATEST_EXTREMA = {
    "peak": "if(is_peak, struct(depth, bend, k_distance), null)",
    "trough": "if(is_trough, depth, null)",
}


def k_distance_curve(distances: Sized) -> DataFrame:
    """Return each `k_distance` with its zero-based `position` in ascending order."""
    return with_row_numbers(
        distances.select("k_distance"), ["k_distance"], "position"
    ).select("position", "k_distance")


def find_knees(distances: Sized, head_rows: int = HEAD_ROWS) -> Sized:
    """Return `n_entities`, `position`, `eps` and `method` for each `_group` of `k_distance` values.

    If the curve has a knee, `method` is `knee`, and `position` and `eps` locate it. Otherwise `method`
    is `mean`, `eps` is the mean distance and `position` is null.

    The knee is almost always among the largest distances, so the top `head_rows` are searched first.
    Only curves that remain unresolved need a full sort.
    """
    values = distances.frame.select("_group", "k_distance")
    curve_stats = values.groupBy("_group").agg(*aliased_columns(**_CURVE_STATS))

    head = top_rows(values, ["_group"], "k_distance DESC", head_rows).selectExpr(
        "*", "rank - 1L AS depth"
    )
    running_window = (
        "OVER (PARTITION BY _group ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    latest_extrema = aliased_columns(
        **{
            name: f"max({expr}) {running_window}"
            for name, expr in _LATEST_EXTREMA.items()
        }
    )
    with_extrema = _flag_local_extrema(
        head.join(curve_stats.hint("merge"), "_group"), ["_group"]
    ).select("*", *latest_extrema)

    is_unresolved = f"knee IS NULL AND n_entities > {head_rows} AND high > low"
    knees = materialize(
        _find_first_knee(with_extrema), undecided=f"count_if({is_unresolved})"
    )
    if knees.totals["undecided"]:
        unresolved = knees.derive(knees.frame.filter(is_unresolved).drop("knee"))
        full_search_knees = _search_full_curves(distances.derive(values), unresolved)
        knees = materialize(
            knees.frame.filter(f"NOT ({is_unresolved})").unionByName(full_search_knees)
        )
    return knees.select(
        "_group",
        "n_entities",
        "n_entities - 1 - knee.depth AS position",
        "coalesce(knee.k_distance, mean) AS eps",
        "if(knee IS NULL, 'mean', 'knee') AS method",
    )


def _search_full_curves(values: Sized, curve_stats: Sized) -> DataFrame:
    with_stats = lookup_join(values.frame, curve_stats, ["_group"]).selectExpr(
        "*", "-k_distance AS descending"
    )
    ranked = with_row_numbers(
        values.derive(with_stats), ["descending"], "depth", ["_group"]
    )
    # Replicate boundary rows into the adjacent chunk, where they only serve as lag/lead inputs.
    chunk_size = task_rows(with_stats.sparkSession, values.rows)
    chunks_expr = f"explode(sequence(greatest(depth - 1, 0) div {chunk_size}, (depth + 1) div {chunk_size})) AS stretch"
    flagged = _flag_local_extrema(
        ranked.selectExpr("*", chunks_expr), ["_group", "stretch"]
    )
    deduplicated = materialize(flagged.filter(f"stretch = depth div {chunk_size}"))
    return _find_first_knee(
        with_running_aggregates(
            deduplicated, ["depth"], _LATEST_EXTREMA, ["_group"], how="max"
        )
    )


def _flag_local_extrema(ranked: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    bend_expr = "1 - try_divide(k_distance - low, high - low) - try_divide(depth, n_entities - 1) AS bend"
    window = f"OVER (PARTITION BY {quote_all(partition_by)} ORDER BY depth)"
    return (
        ranked.selectExpr("*", bend_expr)
        .selectExpr(
            "*",
            f"lag(bend) {window} AS bend_before",
            f"lead(bend) {window} AS bend_after",
        )
        .selectExpr(
            "*",
            "bend >= greatest(bend_before, bend_after) AS is_peak",
            "bend <= least(bend_before, bend_after) AS is_trough",
        )
    )


def _find_first_knee(with_extrema: DataFrame) -> DataFrame:
    threshold = (
        "if(trough >= peak.depth, 0D, peak.bend - try_divide(1, n_entities - 1))"
    )
    is_below_threshold = (
        f"n_entities >= 3 AND bend_after < {threshold} - {double(TIE_TOLERANCE)}"
    )
    return with_extrema.groupBy("_group", *_CURVE_STATS).agg(
        *aliased_columns(knee=f"min(if({is_below_threshold}, peak, null))")
    )
