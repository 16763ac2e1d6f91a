from collections import Counter
from math import comb

from shoal.plans import history, plain_sql
from shoal.sources.store import Store
from tests.support.tables import assert_result_equal


def test_single_year_rerun_rewrites_only_its_partition(
    spark, folder, expected, tmp_path
):
    assert_result_equal(
        history.segment_products_by_year(spark, folder, str(tmp_path)),
        expected.products_by_year,
    )
    assert_result_equal(
        history.segment_products_by_year(spark, folder, str(tmp_path), years=(2024,)),
        expected.products_by_year,
    )
    assert [path.name for path in tmp_path.glob("00000002-*/labels/order_year=*")] == [
        "order_year=2024"
    ]
    assert len(Store(spark, tmp_path).paths("labels")) == 2


def test_segment_migration(spark, folder, expected):
    expected_table = expected.sql(
        """WITH known AS (FROM years WHERE cluster IS NOT NULL),
        earlier AS (SELECT order_year AS from_year, product_id, cluster AS from_cluster FROM known),
        later AS (SELECT order_year - 1 AS from_year, product_id, cluster AS to_cluster FROM known)
        SELECT from_year, from_cluster, to_cluster, count(*) AS n_products
        FROM earlier FULL JOIN later USING (from_year, product_id)
        WHERE from_year IN (SELECT from_year FROM earlier INTERSECT SELECT from_year FROM later) GROUP BY ALL""",
        years=expected.products_by_year,
    )
    assert_result_equal(history.segment_migration(spark, folder), expected_table)


def test_segment_lineage(spark, folder, expected):
    members = (
        expected.products_by_year.to_pandas()
        .query("cluster >= 0")
        .groupby(["order_year", "cluster"])
    )
    members = members.product_id.agg(set)
    expected_rows = []
    for (year, cluster), product_ids in members.items():
        if year - 1 not in members.index.levels[0]:
            continue
        previous_cluster = (
            members[year - 1].map(product_ids.intersection).map(len).idxmax()
        )
        overlap_size = len(product_ids & members[year - 1, previous_cluster])
        union_size = len(product_ids | members[year - 1, previous_cluster])
        expected_rows.append(
            (
                year,
                cluster,
                len(product_ids),
                previous_cluster if overlap_size else None,
                overlap_size,
                overlap_size / union_size,
            )
        )
    assert_result_equal(
        history.segment_lineage(spark, folder).drop("event"), expected_rows
    )


def test_segment_stability(spark, folder, expected):
    def count_same_cluster_pairs(*labels):
        return sum(
            comb(size, 2) for size in Counter(zip(*labels, strict=True)).values()
        )

    yearly_labels = expected.products_by_year.to_pandas().dropna(subset="cluster")
    expected_rows = []
    for year, rows in yearly_labels.merge(
        expected.products.table.to_pandas(), on="product_id"
    ).groupby("order_year"):
        yearly_pairs = count_same_cluster_pairs(rows.cluster_x)
        overall_pairs = count_same_cluster_pairs(rows.cluster_y)
        chance_pairs = yearly_pairs * overall_pairs / comb(len(rows), 2)
        adjusted_rand_index = (
            count_same_cluster_pairs(rows.cluster_x, rows.cluster_y) - chance_pairs
        ) / ((yearly_pairs + overall_pairs) / 2 - chance_pairs)
        expected_rows.append(
            (
                year,
                len(rows),
                adjusted_rand_index,
                ((rows.cluster_x == -1) & (rows.cluster_y == -1)).sum(),
            )
        )
    assert_result_equal(history.segment_stability(spark, folder), expected_rows)


def test_feature_drift(spark, folder, expected):
    assert_result_equal(
        history.feature_drift(spark, folder), expected.sql(plain_sql.FEATURE_DRIFT_SQL)
    )
