import numpy as np
import pytest

from shoal.operators.knee import find_knees
from shoal.operators.staging import materialize
from tests.support import brute_force
from tests.support.tables import assert_result_equal

KNEE_CASES = [
    ([1, 1, 1, 1, 1, 1, 1, 2, 5, 10], 6, 1),
    ([1, 1, 1, 1, 1, 1, 6, 6, 6, 10], 8, 6),
    ([0, 0, 0, 0, 0, 9], 4, 0),
    ([0, 1, 2, 3, 4], None, 2),
    ([2, 2, 2, 2], None, 2),
    ([1, 5], None, 3),
    ([7], None, 7),
]


def run_find_knees(spark, curves, **options):
    rows = [
        (group, float(value)) for group, curve in enumerate(curves) for value in curve
    ]
    return find_knees(
        materialize(spark.createDataFrame(rows, "_group long, k_distance double")),
        **options
    ).frame


def test_finds_knees_of_known_curves(spark):
    expected_rows = [
        (group, len(curve), position, eps, "mean" if position is None else "knee")
        for group, (curve, position, eps) in enumerate(KNEE_CASES)
    ]
    assert_result_equal(
        run_find_knees(spark, [curve for curve, _, _ in KNEE_CASES]), expected_rows
    )


@pytest.mark.parametrize("head_rows", [1000, 4])
def test_distributed_knee_detection_matches_brute_force(spark, spread_out, head_rows):
    rng = np.random.default_rng(0)
    curves = [
        np.sort(rng.lognormal(0, 1, size)).round(size % 3 + 1)
        for size in rng.integers(3, 60, 20)
    ]
    curves += [np.arange(200.0) ** 3, np.arange(129.0), np.sqrt(np.arange(70.0))]
    expected_rows = []
    for group, curve in enumerate(curves):
        position = brute_force.knee_position(curve)
        eps_and_method = (
            (curve.mean(), "mean") if position is None else (curve[position], "knee")
        )
        expected_rows.append((group, len(curve), position, *eps_and_method))
    assert_result_equal(
        run_find_knees(spark, curves, head_rows=head_rows), expected_rows
    )
