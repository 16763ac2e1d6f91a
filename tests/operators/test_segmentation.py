import numpy as np
import pytest

from shoal.errors import DataError
from shoal.operators.geometry import (
    cluster_quality,
    explain_outliers,
    find_most_similar,
)
from shoal.operators.segmentation import FeatureSpace, segment, segment_groups
from shoal.session import MIN_TASK_ROWS
from tests.support.expected import cluster_by_group
from tests.support.tables import assert_result_equal, to_sorted_table, create_points_df

TWO_GROUPS = [0, 1, 2, 10, 11, 12, 50]


def make_feature_space(spark, points):
    df, feature_cols = create_points_df(spark, points)
    return FeatureSpace.of(df, "id", feature_cols)


@pytest.fixture(scope="module")
def two_groups(spark):
    return segment(make_feature_space(spark, np.column_stack([TWO_GROUPS, [4] * 7])), 3)


def test_eps_is_estimated_from_knee(two_groups):
    assert (two_groups.method, two_groups.eps) == (
        "knee",
        pytest.approx(2 / np.std(TWO_GROUPS)),
    )
    assert to_sorted_table(two_groups.labelled, "id")["cluster"].to_pylist() == [
        0,
        0,
        0,
        1,
        1,
        1,
        -1,
    ]


def test_missing_knee_falls_back_to_mean_or_raises_when_required(spark):
    space = make_feature_space(spark, [(0, 0), (0, 1), (1, 0), (1, 1)])
    result = segment(space, 2)
    assert (
        result.method,
        result.eps,
        result.facts["n_clusters"],
        result.facts["n_outliers"],
    ) == ("mean", 2, 1, 0)
    assert_result_equal(cluster_quality(result), [(0, 4, np.sqrt(2), None, None)])
    assert explain_outliers(result).isEmpty()
    with pytest.raises(DataError, match="no knee"):
        segment(space, 2, require_knee=True)


def test_raises_when_estimated_eps_is_zero(spark):
    with pytest.raises(DataError, match="is 0"):
        segment(make_feature_space(spark, [1, 1, 1, 1, 1, 9]), 2)


def test_segment_groups_handles_skewed_group_sizes(spark, spread_out):
    groups = (
        [None] * 150
        + ["large"] * 90
        + ["small"] * 6
        + ["too small"] * 2
        + ["all equal"] * 9
    )
    points = np.random.default_rng(0).lognormal(size=(len(groups), 2))
    points[-9:] = 1
    df, feature_cols = create_points_df(spark, points, g=groups)
    df = df.select("g", "id", *feature_cols)
    assert_result_equal(
        segment_groups(df, "id", feature_cols, ["g"], 3),
        cluster_by_group(df.toArrow(), "g", "id", 2, 3),
    )


def test_segment_groups_handles_many_groups_with_mixed_distributions(spark, settings):
    settings({MIN_TASK_ROWS: 500})
    rng = np.random.default_rng(0)
    samplers = [
        rng.normal,
        rng.uniform,
        rng.lognormal,
        lambda size: rng.normal(size=size).cumsum(axis=0),
    ]
    groups = [
        samplers[i % 4](size=(size, 3))
        for i, size in enumerate(rng.integers(3, 200, 120))
    ]
    df, feature_cols = create_points_df(
        spark,
        np.vstack(groups),
        g=np.arange(120).repeat([len(group) for group in groups]),
    )
    df = df.select("g", "id", *feature_cols)
    assert_result_equal(
        segment_groups(df, "id", feature_cols, ["g"], 4),
        cluster_by_group(df.toArrow(), "g", "id", 3, 4),
    )


def test_explain_outliers_breaks_nearest_core_ties_by_lowest_key(spark):
    rows = [
        ("d", -3.0),
        ("c", -2.0),
        ("stray", 0.0),
        ("b", 2.0),
        ("e", 3.0),
        ("a", -4.0),
        ("f", 4.0),
    ]
    space = FeatureSpace.of(
        spark.createDataFrame(rows, "name string, x double"), "name", ["x"]
    )
    stddev = space.scale.deviations[0]
    assert_result_equal(
        explain_outliers(segment(space, 2, eps=1 / stddev)),
        [("stray", 1, 2 / stddev, "x", -2 / stddev)],
    )


def test_singleton_cluster_has_zero_silhouette(spark):
    quality = to_sorted_table(
        cluster_quality(segment(make_feature_space(spark, [0, 1, 30]), 1, eps=0.5)),
        "cluster",
    )
    assert quality["silhouette"].to_pylist() == pytest.approx(
        [(899 / 900 + 840 / 841) / 2, 0]
    )


def test_find_most_similar_includes_duplicates_and_excludes_self_matches(spark):
    actual = find_most_similar(make_feature_space(spark, [1] * 8 + [5]), 2).collect()
    assert (
        len({(row.id, row.similar_id) for row in actual if row.id != row.similar_id})
        == len(actual)
        == 18
    )
