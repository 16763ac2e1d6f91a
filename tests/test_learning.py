import numpy as np

from shoal.learning.bayes import BayesModel
from shoal.learning.isolation import IsolationForest
from shoal.learning.kmeans import fit_kmeans
from shoal.learning.projection import fit_projection
from shoal.learning.rules import learn_rules
from shoal.operators.approximate import approximate_most_similar
from shoal.operators.segmentation import FeatureSpace
from shoal.operators.staging import materialize
from tests.support.tables import assert_result_equal, to_sorted_table, create_points_df


def test_kmeans_with_fewer_distinct_points_than_segments(spark):
    df, feature_cols = create_points_df(spark, [5] * 40 + [1, 1, 9])
    space = FeatureSpace.of(df, "id", feature_cols)
    actual = to_sorted_table(fit_kmeans(space, 8).assign(space.points.frame), "id")
    assert actual["segment"].to_pylist() == [0] * 40 + [1, 1, 2]
    np.testing.assert_allclose(actual["distance"], 0, atol=1e-12)


def test_projection_of_constant_features(spark):
    df, feature_cols = create_points_df(spark, [(1, 2)] * 3)
    space = FeatureSpace.of(df, "id", feature_cols)
    assert_result_equal(
        fit_projection(space)
        .apply(space.points.frame)
        .select("pc1", "pc2", "explained_share"),
        [(0, 0, None)] * 3,
    )


def test_rules_are_minimal_and_maximize_accuracy_within_max_rules(spark):
    df, feature_cols = create_points_df(
        spark, range(100), cluster=[7] * 50 + [3] * 10 + [4] * 40
    )
    expected_rules = [
        (1, None, 49.5, 7, 50, 50),
        (2, 49.5, 59.5, 3, 10, 10),
        (3, 59.5, None, 4, 40, 40),
    ]
    assert_result_equal(learn_rules(df, feature_cols), expected_rules)
    assert (
        sum(
            row.n_correct
            for row in learn_rules(df, feature_cols, max_rules=2).collect()
        )
        == 90
    )
    assert_result_equal(
        learn_rules(df.filter("cluster = 3"), feature_cols),
        [(1, None, None, 3, 10, 10)],
    )
    assert_result_equal(learn_rules(df.limit(0), feature_cols), [])


def test_rules_separate_clusters_differing_in_seventh_significant_digit(spark):
    labels = np.repeat(np.arange(32), np.arange(32) + 20)
    noise = np.random.default_rng(0).random((len(labels), 2))
    df, feature_cols = create_points_df(
        spark,
        noise * [1e-4, 1e6] + np.outer(1000 + labels / 1000, [1, 0]),
        cluster=labels,
    )
    assert_result_equal(
        learn_rules(df, feature_cols).select("cluster", "n_correct"),
        [(n, n + 20) for n in range(32)],
    )


def test_bayes_matches_brute_force_scoring(spark, spread_out):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 90, 900)
    features = {
        name: (labels // width + rng.integers(0, 3, 900))
        for name, width in (("a", 1), ("b", 30), ("c", 6))
    }
    df, _ = create_points_df(spark, labels, cluster=labels, **features)
    priors = np.bincount(labels[:700]) / 700
    scores = np.tile(np.log(priors), (900, 1))
    for values in features.values():
        counts = np.zeros((100, 90))
        np.add.at(counts, (values[:700], labels[:700]), 1)
        scores += np.log1p(counts / priors)[values]
    model = BayesModel.fit(df.filter("id < 700"), {name: name for name in features})
    predicted = to_sorted_table(model.predict(df), "id")["predicted_cluster"].to_numpy()
    np.testing.assert_allclose(
        scores[np.arange(900), predicted], scores.max(axis=1), atol=1e-5
    )


def test_bayes_falls_back_to_majority_class(spark):
    examples_df = spark.createDataFrame(
        [(1, 5)] * 6 + [(2, 9)] * 4, "maker long, cluster long"
    )
    test_df = spark.createDataFrame(
        [(0, 1), (1, 2), (2, 3), (3, None)], "id long, maker long"
    )
    for train_df, expected_labels in (
        (examples_df, [5, 9, 5, 5]),
        (examples_df.limit(0), [None] * 4),
    ):
        predictions_df = BayesModel.fit(train_df, {"maker": "maker"}).predict(test_df)
        assert (
            to_sorted_table(predictions_df, "id")["predicted_cluster"].to_pylist()
            == expected_labels
        )


def test_isolation_forest_detects_outliers_regardless_of_partitioning(spark):
    points = np.random.default_rng(0).normal(size=(2000, 2))
    points[:3] = [(9, 9), (-8, 7), (10, -10)]
    points_df, feature_cols = create_points_df(spark, points)
    scores, repartitioned_scores = (
        to_sorted_table(
            IsolationForest.fit(materialize(df), "id", feature_cols).score(df), "id"
        )["outlier_score"].to_numpy()
        for df in (points_df, points_df.repartition(5))
    )
    assert set(np.argsort(scores)[-3:]) == {0, 1, 2}
    np.testing.assert_array_equal(scores, repartitioned_scores)


def test_isolation_forest_trains_on_all_rows_with_fixed_model_size(spark):
    df, feature_cols = create_points_df(
        spark, np.random.default_rng(0).normal(size=(60_000, 2))
    )
    forest = IsolationForest.fit(materialize(df), "id", feature_cols, trees=10, depth=4)
    assert (
        forest.cuts.shape == (10, 16)
        and forest.sizes[:, 1].sum() == forest.sizes[:, 16:].sum() == 60_000
    )


def test_similarity_search_with_fewer_than_k_vectors(spark):
    vectors_df = spark.createDataFrame(
        [(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [3.0, 4.0])], "id long, v array<double>"
    )
    actual_df = approximate_most_similar(vectors_df, "id", "v", 5).drop("similar_id")
    assert_result_equal(
        actual_df, [(1, 1, 0), (1, 2, 5), (2, 1, 0), (2, 2, 5), (3, 1, 5), (3, 2, 5)]
    )
