import pytest

from shoal.errors import DataError
from shoal.operators import profiles
from shoal.operators.comparison import (
    compute_cluster_agreement,
    compute_feature_drift,
    compute_cluster_lineage,
    count_cluster_transitions,
)
from shoal.operators.distributions import (
    describe_features,
    lower_quantile,
    with_cumulative_share,
)
from tests.support.tables import assert_result_equal

NAN = float("nan")


@pytest.mark.parametrize(
    ("labels", "summary"),
    [([0, 0, 1], (3, 2, 0)), ([-1, -1], (2, 0, 2)), ([], (0, 0, 0))],
)
def test_summary_with_and_without_outliers(spark, labels, summary):
    assert_result_equal(
        profiles.cluster_summary(spark.createDataFrame(zip(labels), "cluster long")),
        [summary],
    )


def test_profile_rounds_half_to_even_and_skips_missing_values(spark):
    rows = [
        (0, 0.125),
        (0, None),
        (0, NAN),
        (1, 0.375),
        (2, 2.675),
        (3, 1.005),
        (-1, None),
    ]
    actual = profiles.cluster_profile(
        spark.createDataFrame(rows, "cluster long, x double"), ["x"]
    )
    assert_result_equal(
        actual, [(0, 3, 0.12), (1, 1, 0.38), (2, 1, 2.68), (3, 1, 1.0), (-1, 1, None)]
    )


def test_cluster_members_returns_full_list_or_raises_over_size_limit(spark):
    names_df = spark.createDataFrame(
        [(0, name) for name in ["é", "b, c", None, "", " a", "Z"]],
        "cluster long, name string",
    )
    assert_result_equal(
        profiles.cluster_members(names_df, "name"), [(0, 6, "(null), ,  a, Z, b, c, é")]
    )
    with pytest.raises(DataError, match="cluster_report"):
        profiles.cluster_members(names_df, "name", max_bytes=10)


def test_equal_size_clusters_share_a_rank(spark):
    labels_df = spark.createDataFrame(
        zip([0] * 9 + [1] * 3 + [-1] * 3 + [2]), "cluster long"
    )
    assert [tuple(row) for row in profiles.cluster_shares(labels_df).collect()] == [
        (0, "Cluster 0", 9, 56.2, 1),
        (-1, "Outliers", 3, 18.8, 2),
        (1, "Cluster 1", 3, 18.8, 2),
        (2, "Cluster 2", 1, 6.2, 4),
    ]


def test_chart_data_requires_two_or_three_axes(spark):
    df = spark.createDataFrame(
        [(1, -0.01, 2, 0.07, -1)], "id long, a double, b int, c double, cluster long"
    )
    points_df = profiles.cluster_points(df, "id", ["a", "b", "c"])
    assert_result_equal(points_df, [(1, -0.01, 2, 0.07, -1, "Outliers", True)])
    assert_result_equal(
        profiles.cluster_point_bins(points_df, 0.05), [(-1, -1, 40, 1, 1)]
    )
    with pytest.raises(ValueError, match="two or three"):
        profiles.cluster_points(df, "id", ["a"])


def test_describe_features_handles_constant_and_all_null_columns(spark):
    df = spark.createDataFrame(
        [(1.0, 5, None), (NAN, 5, None), (4.0, 5, None)], "a double, b int, c double"
    )
    assert_result_equal(
        describe_features(df, ["a", "b", "c"]),
        [
            ("a", 3, 1, 2.5, 1.5, 1, 4, 0.5),
            ("b", 3, 0, 5, 0, 5, 5, None),
            ("c", 3, 3, None, None, None, None, None),
        ],
    )


def test_lower_quantile_is_exact_at_rank_boundary(spark):
    assert [lower_quantile(spark.range(size), "id", 20) for size in (0, 10, 11)] == [
        None,
        1,
        2,
    ]


def test_cumulative_share_handles_ties_negative_values_and_non_positive_total(spark):
    sales_df = spark.createDataFrame(zip([-2.0, 0.0, 3.0, 3.0, 6.0]), "units double")
    expected_rows = [
        (-2, -0.2, -0.2),
        (0, 0, -0.2),
        (3, 0.3, 0.4),
        (3, 0.3, 0.4),
        (6, 0.6, 1),
    ]
    assert_result_equal(with_cumulative_share(sales_df, "units"), expected_rows)
    assert_result_equal(
        with_cumulative_share(sales_df.filter("units <= 0"), "units"),
        [(-2, None, None), (0, None, None)],
    )


def test_cluster_transitions_require_consecutive_periods(spark):
    rows = [
        (2020, 1, 0),
        (2020, 2, -1),
        (2021, 1, 3),
        (2021, 3, 3),
        (2022, 1, None),
        (2023, 1, 0),
    ]
    actual = count_cluster_transitions(
        spark.createDataFrame(rows, "year int, id long, cluster long"), "id", "year"
    )
    assert_result_equal(
        actual, [(2020, 0, 3, 1), (2020, -1, None, 1), (2020, None, 3, 1)]
    )


def test_lineage_events(spark):
    transitions = [
        (0, 0, 8),
        (0, 1, 2),
        (1, 2, 5),
        (2, 2, 4),
        (2, None, 9),
        (-1, 3, 2),
        (None, 3, 3),
        (3, -1, 6),
    ]
    transitions = spark.createDataFrame(
        transitions, "from_cluster long, to_cluster long, size long"
    )
    assert_result_equal(
        compute_cluster_lineage(transitions.selectExpr("1 AS from_period", "*")).drop(
            "from_period"
        ),
        [
            (0, 8, 0, 8, 0.8, "continued"),
            (1, 2, 0, 2, 0.2, "split_off"),
            (2, 9, 1, 5, 5 / 9, "merged"),
            (3, 5, None, 0, 0, "new"),
        ],
    )


def test_agreement_is_invariant_to_label_permutation(spark):
    labellings = {
        "renumbered": ([0, 0, 1, -1], [5, 5, 2, -1]),
        "crossed": ([0, 0, 1, 1], [0, 1, 0, 1]),
        "one": ([0], [0]),
        "unlabelled": ([None, None], [0, 1]),
    }
    rows = [
        (name, *pair)
        for name, label_lists in labellings.items()
        for pair in zip(*label_lists, strict=True)
    ]
    actual = compute_cluster_agreement(
        spark.createDataFrame(rows, "g string, a long, b long"), "g", "a", "b"
    )
    assert_result_equal(
        actual, [("renumbered", 4, 1, 1), ("crossed", 4, -0.5, 0), ("one", 1, 1, 0)]
    )


def test_drift_ignores_rounding_error_nulls_and_non_finite_values(spark):
    rows = [
        (1, 0.3),
        (1, 1.0),
        (1, NAN),
        (2, 0.1 + 0.2),
        (2, 1.0),
        (2, None),
        (3, 1.0),
        (3, float("inf")),
        (5, 9.0),
    ]
    assert_result_equal(
        compute_feature_drift(
            spark.createDataFrame(rows, "p int, x double"), "p", ["x"]
        ),
        [(1, "x", 2, 2, 0), (2, "x", 2, 1, 0.5)],
    )
