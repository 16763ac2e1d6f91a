from decimal import Decimal

import numpy as np
import pytest

from shoal.errors import DataError, SchemaError
from shoal.operators.scaling import prepare_features, standardize, standardize_robust
from tests.support.tables import assert_result_equal, to_sorted_table, create_points_df

NAN, INF = float("nan"), float("inf")


def test_standardize_uses_population_stddev_and_zeroes_constant_features(spark):
    almost_constant = [0.1 + 0.2, 0.3] * 4
    df, feature_cols = create_points_df(
        spark, np.column_stack([[2, 4, 4, 4, 5, 5, 7, 9], [0.1] * 8, almost_constant])
    )
    scaled = to_sorted_table(standardize(df, feature_cols), "id")
    assert scaled["z_x0"].to_pylist() == pytest.approx(
        [-1.5, -0.5, -0.5, -0.5, 0, 0, 1, 2]
    )
    assert scaled["z_x1"].to_pylist() == scaled["z_x2"].to_pylist() == [0] * 8


@pytest.mark.parametrize("value", [None, NAN, INF])
def test_standardize_error_names_invalid_feature(spark, value):
    with pytest.raises(DataError, match="values in b$"):
        standardize(
            spark.createDataFrame([(1.0, 1.0), (2.0, value)], "a double, b double"),
            ["a", "b"],
        )


def test_prepare_features_fills_only_missing_values_with_zero(spark):
    rows = [
        (1, None, Decimal("2.5"), "x"),
        (2, NAN, None, "y"),
        (None, 3.0, Decimal(0), "z"),
    ]
    prepared_df = prepare_features(
        spark.createDataFrame(rows, "k long, a double, b decimal(5,1), c string"),
        "k",
        ["a", "b"],
    )
    assert_result_equal(prepared_df, [(1, 0, 2.5), (2, 0, 0), (None, 3, 0)])
    assert_result_equal(
        prepare_features(prepared_df, "k", ["a", "b"], fill=False), prepared_df
    )


@pytest.mark.parametrize(
    ("second_row", "features", "fill", "error", "message"),
    [
        ((2, INF, ""), ["a"], True, DataError, "infinite"),
        ((2, None, ""), ["a"], False, DataError, "null"),
        ((1, 5.0, ""), ["a"], True, DataError, "k = 1 is repeated"),
        ((2, 5.0, ""), ["c"], True, SchemaError, "not a number"),
        ((2, 5.0, ""), ["d"], True, SchemaError, "missing"),
    ],
)
def test_prepare_features_rejects_invalid_input(
    spark, second_row, features, fill, error, message
):
    with pytest.raises(error, match=message):
        prepare_features(
            spark.createDataFrame(
                [(1, 1.0, ""), second_row], "k long, a double, c string"
            ),
            "k",
            features,
            fill,
        )


def test_robust_scaling_interpolates_quantiles_and_handles_zero_iqr(spark, spread_out):
    heavy_tailed_values = np.random.default_rng(0).standard_cauchy(202).round(1)
    zero_iqr_values = np.r_[np.full(200, 3.0), 5, 9]
    df, feature_cols = create_points_df(
        spark, np.column_stack([heavy_tailed_values, zero_iqr_values])
    )
    scaled = to_sorted_table(standardize_robust(df, feature_cols), "id")
    q1, median, q3 = np.quantile(heavy_tailed_values, [0.25, 0.5, 0.75])
    np.testing.assert_allclose(
        scaled["r_x0"], (heavy_tailed_values - median) / (q3 - q1), atol=1e-12
    )
    np.testing.assert_array_equal(scaled["r_x1"], zero_iqr_values - 3)
