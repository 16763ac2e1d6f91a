import numpy as np
import pytest

from shoal.llm import plain_sql, queries
from shoal.llm.curriculum import Curriculum, mix_documents, plan_mix
from tests.llm.support import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support.tables import assert_result_equal


def test_query_meets_targets_and_is_deterministic(spark, folder, expected, spread_out):
    actual = queries.curriculum_mix(spark, folder).toArrow()
    expected_targets = expected.sql(plain_sql.SOURCE_TARGETS_SQL)
    assert_result_equal(actual.select(expected_targets.column_names), expected_targets)
    missed_targets_sql = "SELECT 1 FROM found GROUP BY source, target HAVING abs(sum(taken) - target) > max(size) / 2"
    assert not len(
        expected.sql(
            f"{missed_targets_sql} OR bool_or(taken NOT IN (0, size, 2 * size))",
            found=actual,
        )
    )
    repartitioned_docs = queries.read_table(spark, folder, "documents").repartition(5)
    assert (
        plan_mix(repartitioned_docs, queries.CURRICULUM).toArrow().to_pylist()
        == actual.to_pylist()
    )


def test_source_proportions_follow_schedules(spark, spread_out):
    schedules = {"early": (3, 1, 0), "late": (0, 1, 3), None: (1, 2, 1)}
    rows = [
        (doc_id, "two words", None, list(schedules)[doc_id % 3])
        for doc_id in range(1800)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    curriculum = Curriculum([(0, 0, 0)], schedules, 1.5, 2)
    mixed_rows = mix_documents(docs, curriculum).collect()
    for source, weights in schedules.items():
        expected_counts = np.cumsum(
            np.interp((np.arange(2700) + 0.5) / 2700, [0, 0.5, 1], weights) / 4
        )
        actual_counts = np.cumsum([row.source == source for row in mixed_rows])
        assert np.abs(actual_counts[:2698] - expected_counts[:2698]).max() < 2

    occurrences = sorted(
        (position, row.doc_id)
        for row in plan_mix(docs, curriculum).collect()
        for position in row.positions
    )
    np.testing.assert_allclose(
        [position for position, _ in occurrences],
        2 * np.arange(len(occurrences)) + 1,
        atol=4,
    )
    assert sorted(doc_id for _, doc_id in occurrences) == sorted(
        row.doc_id for row in mixed_rows
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 1, "b": 20, "c": 100, "é": 100, None: 79}
    docs = spark.createDataFrame(
        [(0, "w " * size, None, source) for source, size in sizes.items()],
        DOCUMENT_SCHEMA,
    )
    expected_targets = [
        ("a", 2),
        ("b", 40),
        ("c", 416 / 3),
        ("é", 200),
        (None, 208 / 3),
    ]
    assert_result_equal(
        plan_mix(docs, queries.CURRICULUM).select("source", "target"), expected_targets
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    included_rows = [
        (1, "a b", None, None),
        (1, "a b", "de", None),
        (1, "c", None, None),
        (None, "w " * 90_000, "", ""),
    ]
    excluded_rows = [
        (2, None, None, None),
        (3, " ", None, "wordless"),
        (4, "never", None, "banned"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(included_rows + excluded_rows, DOCUMENT_SCHEMA)
    )
    curriculum = Curriculum(named_schedules={"banned": (0, 0)}, budget=9, max_epochs=2)
    assert_result_equal(
        mix_documents(docs, curriculum),
        with_conflicting_columns(
            spark.createDataFrame(included_rows * 2, DOCUMENT_SCHEMA)
        ),
    )
    expected_taken = [(1, 4), (1, 4), (1, 2), (None, 180_000), (2, 0), (3, 0), (4, 0)]
    assert_result_equal(
        plan_mix(docs, curriculum).select("doc_id", "taken"), expected_taken
    )
    assert_result_equal(mix_documents(docs.limit(0), curriculum), [])
    assert_result_equal(plan_mix(docs.limit(0), curriculum), [])


@pytest.mark.parametrize(
    "schedules", [[], [(1,)], [(1, 1), (1, 1, 1)], [(1, -1)], [(1, float("nan"))]]
)
def test_rejects_invalid_schedules(schedules):
    with pytest.raises(ValueError, match="eights"):
        Curriculum(schedules)
