import numpy as np
import pyarrow as pa

from shoal.llm import queries
from shoal.llm.ordinal import OrdinalModel, SparseMatrix
from shoal.llm.toxicity import ToxicityModel, count_terms
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_rng,
    random_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_result_equal

LABEL_SCHEMA = "doc_id long, grade int"


def test_regression_recovers_shared_weights_and_thresholds():
    rng = make_rng()
    features = rng.poisson(0.6, (20_000, 3)).astype(float)
    grades = np.searchsorted(
        [1, 2.5, 5], features @ [2, 1, 0] + rng.logistic(size=len(features))
    )
    rows, columns = np.nonzero(features)
    model = OrdinalModel.fit(
        SparseMatrix(len(features), rows, columns, features[rows, columns]), 3, grades
    )
    np.testing.assert_allclose(
        [*model.weights, *model.thresholds], [2, 1, 0, 1, 2.5, 5], atol=0.1
    )


def test_counts_words_and_stems_ignoring_case_and_punctuation():
    terms, counts = count_terms(pa.array(["Äpfel, äpfel-OK!", "", "?! ok"]))
    actual = set(
        zip(
            counts.rows,
            terms.take(counts.columns).to_pylist(),
            counts.values,
            strict=True,
        )
    )
    assert actual == {(0, "äpfel", 2), (0, "äpfe*", 2), (0, "ok", 1), (2, "ok", 1)}


def test_accuracy_on_held_out_labels(spark, folder, expected):
    docs = queries.read_table(spark, folder, "documents")
    predictions = queries.toxicity_model(docs.filter("doc_id % 4 > 0"), folder).rate(
        docs.filter("doc_id % 4 = 0")
    )
    positive_rate_sql = "SELECT avg(is_toxic::INT) FROM rated JOIN labels USING (doc_id) WHERE toxic >= 0 GROUP BY toxic"
    false_positive_rate, recall = expected.sql(
        f"{positive_rate_sql} ORDER BY toxic", rated=predictions.toArrow()
    )[0].to_pylist()
    assert false_positive_rate < 0.02 and recall > 0.6
    assert queries.toxicity_severity(spark, folder).count() == docs.count()


def test_severity_increases_with_insult_count_and_ignores_padding(spark):
    # "Zorblax" is an insult made up for this test.
    rng, insult_counts = make_rng(), [0, 1, 6, 40]
    grades = [0] * 120 + [1, 2, 3] * 20
    docs = make_documents(
        spark,
        [random_text(rng, 80) + " zorblax" * insult_counts[grade] for grade in grades],
    )
    labels = spark.createDataFrame(
        [*enumerate(grades), (None, 3), (0, None), (120, 0), (999, 2)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(
        with_conflicting_columns(docs.union(docs)),
        with_conflicting_columns(labels),
        max_examples=150,
    )

    texts = [
        None,
        "",
        *(" ZORBLAX!" * count for count in insult_counts),
        random_text(rng, 50_000) + " zorblax" * 6,
    ]
    predictions = model.rate(
        with_conflicting_columns(make_documents(spark, texts)).selectExpr(
            "*", "'old' AS grade"
        )
    ).orderBy("doc_id")
    rows = predictions.collect()
    assert [row.grade for row in rows] == [0, 0, 0, 1, 2, 3, 2]
    np.testing.assert_allclose(
        [row.expected_severity for row in rows], [0, 0, 0, 1, 2, 3, 2], atol=0.2
    )

    non_toxic_docs = with_conflicting_columns(
        spark.createDataFrame(
            [(None,) * 4, (1, "", "", ""), (1, "", "", "")], DOCUMENT_SCHEMA
        )
    )
    assert_result_equal(
        model.keep_harmless(
            non_toxic_docs.union(
                with_conflicting_columns(make_documents(spark, texts[3:]))
            )
        ),
        non_toxic_docs,
    )


def test_duplicate_toxic_texts_do_not_turn_benign_words_into_markers(spark):
    # "Zorblax" is an insult made up for this test.
    rng = make_rng()
    texts = [
        random_text(rng, 80) + " zorblax" * (doc_id >= 120) for doc_id in range(140)
    ]
    texts += [texts[-1]] * 100 + [f"{texts[-1]} {i}" for i in range(100)]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id >= 120)) for doc_id in range(len(texts))], LABEL_SCHEMA
    )
    assert set(
        ToxicityModel.fit(make_documents(spark, texts), labels).markers.to_pylist()
    ) == {"zorblax", "zorb*"}


def test_predicts_non_toxic_without_examples_of_both_classes(spark):
    docs = make_documents(spark, ["a", None])
    labels = spark.createDataFrame([(0, 1), (1, 0)], LABEL_SCHEMA)
    for train_labels in (labels.limit(0), labels.filter("grade = 1")):
        assert_result_equal(
            ToxicityModel.fit(docs, train_labels)
            .rate(docs)
            .select("grade", "is_toxic"),
            [(0, False)] * 2,
        )
    assert_result_equal(ToxicityModel.fit(docs, labels).keep_harmless(docs), docs)
    assert_result_equal(
        ToxicityModel.fit(docs.limit(0), labels).rate(docs.limit(0)), []
    )
