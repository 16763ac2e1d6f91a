import numpy as np
import pytest

from shoal.llm import queries
from shoal.llm.binary_codes import hamming_weight
from shoal.llm.vector_search import HashIndex
from tests.llm.support import make_rng, stored, with_conflicting_columns
from tests.support.tables import assert_result_equal

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(ids, vectors, query_indices, k, candidate_filter=lambda query: True):
    rows = []
    for query in query_indices:
        scores = (vectors * vectors[query]).sum(axis=1)
        order = np.lexsort((ids, -scores))
        order = order[((ids != ids[query]) & candidate_filter(query))[order]][:k]
        rows += [
            (int(ids[query]), rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(order, start=1)
        ]
    return rows


def recall(actual, expected_rows):
    return len(
        {(row[0], row[2]) for row in actual}
        & {(row[0], row[2]) for row in expected_rows}
    ) / len(expected_rows)


def test_query_has_exact_scores_and_meets_recall_target(spark, folder):
    valid_vectors = {
        row["vec_id"]: vector
        for row in stored(folder, "embeddings").to_pylist()
        if np.isfinite(vector := np.array(row["embedding"] or [0], float)).all()
        and vector.any()
    }
    ids = np.array(list(valid_vectors))
    vectors = np.array(list(valid_vectors.values()))
    actual = queries.nearest_embeddings(spark, folder).collect()
    expected_rows = brute_force(ids, vectors, np.flatnonzero(ids % 20 == 0), 20)
    assert len(actual) == len(expected_rows) and recall(actual, expected_rows) >= 0.9
    assert all(
        row.score
        == pytest.approx(
            valid_vectors[row.query_id] @ valid_vectors[row.vec_id], abs=1e-14
        )
        for row in actual
    )


@pytest.mark.parametrize("radius", [2, 13, 27])
def test_probing_finds_exactly_the_codes_within_hamming_radius(
    spark, spread_out, radius
):
    rng = make_rng()
    vectors = rng.normal(size=(6, 40))[rng.integers(0, 6, 300)] + rng.normal(
        0, 0.6, (300, 40)
    )
    vectors[200:] = vectors[0] = 9 * vectors[0] / np.linalg.norm(vectors[0])
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = HashIndex.build(df, cell_bytes=40 * 8 * 40)
    index_codes, query_codes = (
        index.coder.encode(vectors, as_queries) for as_queries in (False, True)
    )
    within_radius = hamming_weight(query_codes[:, None] ^ index_codes) <= radius
    expected_rows = brute_force(
        np.arange(300), vectors, range(0, 300, 10), 300, within_radius.__getitem__
    )
    assert_result_equal(
        index.within(df.filter("vec_id % 10 = 0"), radius, 300), expected_rows
    )


def test_recall_holds_for_varying_norms_and_queries_outside_calibration_sample(spark):
    rng = make_rng()
    vectors = (rng.normal(size=(3000, 24)) + 0.3) * rng.lognormal(0, 0.5, (3000, 1))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    actual = (
        HashIndex.build(df, sample_rows=500)
        .search(df.filter("vec_id < 400"), 10, trial_queries=60)
        .collect()
    )
    assert recall(actual, brute_force(np.arange(3000), vectors, range(400), 10)) >= 0.9


def test_invalid_vectors_ties_and_too_few_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [-1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1.0, 1.0])],
            VECTOR_SCHEMA,
        )
    )
    index = HashIndex.build(df)
    query_df = df.filter("vec_id = 1 OR vec_id > 4")
    expected_rows = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert_result_equal(index.search(query_df, 20), expected_rows)
    assert_result_equal(index.search(query_df, 3, radius=0), expected_rows)
    assert_result_equal(index.search(df.limit(0), 2), [])
    assert_result_equal(HashIndex.build(df.limit(0)).search(df), [])
