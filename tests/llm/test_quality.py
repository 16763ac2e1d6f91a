import re
from collections import Counter

import numpy as np
import pytest

from shoal.llm import plain_sql, queries
from shoal.llm.quality import (
    QualityRules,
    assess_quality,
    filter_by_quality,
    text_statistics,
)
from shoal.llm.robust_distance import chi_square_quantile, robust_distances
from shoal.operators.staging import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_rng,
    random_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_result_equal, to_sorted_table, create_points_df


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_has_exact_statistics_and_agrees_with_labels(spark, folder, expected):
    result = queries.quality_verdicts(spark, folder)
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    actual = result.toArrow()
    expected_table = expected.sql(plain_sql.BASE_QUALITY_SQL)
    assert_result_equal(actual.select(expected_table.column_names), expected_table)
    pass_rate_sql = "SELECT avg(kept::INT) FROM found JOIN labels USING (doc_id) WHERE NOT base_failed GROUP BY quality"
    low_quality_pass_rate, clean_pass_rate = expected.sql(
        f"{pass_rate_sql} HAVING quality IS NOT NULL ORDER BY quality", found=actual
    )[0].to_pylist()
    assert low_quality_pass_rate < 0.1 and clean_pass_rate > 0.99


def test_statistics_for_edge_case_and_long_texts(spark):
    rng = make_rng()
    texts = [
        None,
        "",
        " \n\t",
        "a " * 8,
        "a " * 9,
        "😀 <é>\xa0x\r\nx\nx\r\n\n\nx\vy",
        random_text(rng, 60_000) * 2,
    ]
    texts += [
        "".join(rng.choice(list("ab \n"), 400, p=[0.45, 0.02, 0.45, 0.08]))
        for _ in range(40)
    ]
    actual = text_statistics(make_documents(spark, texts), doc_id="doc_id")
    assert_result_equal(
        actual.select(actual.columns[:6]),
        [(doc_id, *brute_force(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_robust_distances_resist_outlier_masking(spark, spread_out):
    rng = make_rng()
    covariance = np.array([[900, 850, 0], [850, 900, 0], [0, 0, 400]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 3000)
    # A quarter of group 0 is a tight outlier cluster that no single axis reveals. Group 1 has no outliers.
    points = np.vstack(
        [inliers[:1500], rng.normal([45, -45, 0], 2, (500, 3)), inliers[1500:] + 500]
    )
    df, feature_columns = create_points_df(spark, points, kind=[0] * 2000 + [1] * 1500)
    actual = to_sorted_table(
        robust_distances(materialize(df), "kind", feature_columns), "id"
    )["distance"].to_numpy()
    assert (
        actual[1500:2000].min()
        > chi_square_quantile(1 - QualityRules.tail, 3) ** 0.5
        > 5
        > actual[:1500].max()
    )

    # Sort-based concentration steps (C-steps), started from the inliers, give the same distances up to the consistency factor.
    subset = points[:1500]
    for _ in range(20):
        centered = points[:2000] - subset.mean(axis=0)
        reference_distances = np.sqrt(
            np.einsum(
                "ij,jk,ik->i", centered, np.linalg.inv(np.cov(subset.T)), centered
            )
        )
        subset = points[np.argsort(reference_distances)[:1400]]
    np.testing.assert_allclose(
        actual[:2000],
        reference_distances * np.median(actual[:2000] / reference_distances),
        rtol=0.02,
        atol=0.02,
    )
    true_distances = np.sqrt(
        np.einsum(
            "ij,jk,ik->i", inliers[1500:], np.linalg.inv(covariance), inliers[1500:]
        )
    )
    assert np.abs(actual[2000:] - true_distances).mean() < 0.15


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_square_quantile(1 - 1e-8, 2) == pytest.approx(
        -2 * np.log(1e-8), abs=1e-4
    )


def test_outliers_are_detected_per_source(spark):
    rng = make_rng()
    uppercase_text = random_text(rng, 200).upper()
    valid_rows = [(i, random_text(rng, 200), None, None) for i in range(30)]
    valid_rows += [
        (100 + i, random_text(rng, 200).upper(), "en", "telegrams") for i in range(30)
    ]
    valid_rows += [
        (200 + i, random_text(rng, 200), "de", f"small{i}") for i in range(20)
    ]
    valid_rows += [
        valid_rows[0],
        (None, random_text(rng, 200), None, None),
        (1, uppercase_text, "en", "telegrams"),
        (2, uppercase_text, "xx", ""),
    ]
    rejected_rows = [
        (1, uppercase_text, None, None),
        (None, uppercase_text, "de", "alone"),
        (300, None, None, None),
        (301, "", "", ""),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(valid_rows + rejected_rows, DOCUMENT_SCHEMA)
    )
    assert_result_equal(
        filter_by_quality(docs),
        with_conflicting_columns(spark.createDataFrame(valid_rows, DOCUMENT_SCHEMA)),
    )


def test_duplicate_spam_does_not_skew_source_baseline(spark):
    rng = make_rng()
    # The spam is synthetic. Its exact or near duplicates make up a third or 90% of a source.
    spam = random_text(rng, 200).upper().replace(" ", "$$ ")
    clean_rows = [(i, random_text(rng, 200), "en", "abcd"[i % 4]) for i in range(240)]
    spam_rows = [(1000 + i, spam, "en", "a" if i < 30 else "b") for i in range(570)]
    for i, position in enumerate(rng.integers(0, len(spam), 570)):
        spam_rows.append(
            (
                2000 + i,
                f"{spam[:position]}{i}{spam[position:]}",
                "en",
                "c" if i < 30 else "d",
            )
        )
    assert_result_equal(
        filter_by_quality(
            spark.createDataFrame(clean_rows + spam_rows, DOCUMENT_SCHEMA)
        ),
        clean_rows,
    )


def test_identical_texts_and_empty_input(spark):
    docs = make_documents(spark, [random_text(make_rng(), 50)] * 20)
    assert_result_equal(
        assess_quality(docs).select("kept", "distance"), [(True, 0)] * 20
    )
    assert_result_equal(assess_quality(docs.limit(0)), [])
