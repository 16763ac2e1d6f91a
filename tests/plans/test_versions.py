import pytest

from shoal.plans import plain_sql, versions
from shoal.sources.store import Store
from tests.support.expected import ClusteringResult
from tests.support.tables import assert_result_equal

FEEDS = ("product_changes", "order_detail_changes")


def test_history_matches_full_recompute_of_each_snapshot(
    spark, folder, expected, tmp_path
):
    expected_rows, open_versions, since = [], {}, "-infinity"
    for run, until in enumerate(["-infinity", "2026-04-16", "infinity"]):
        feed_ctes = ", ".join(
            f"{feed} AS (FROM main.{feed} WHERE changed_at < '{until}')"
            for feed in FEEDS
        )
        snapshot_ctes = f"WITH {feed_ctes}, merged AS ({plain_sql.MERGED_CATALOG_SQL}), products AS (FROM merged)"
        features_sql = f"{snapshot_ctes} SELECT * EXCLUDE (product_name, touched) FROM ({plain_sql.REFRESHED_PRODUCT_FEATURES_SQL})"
        reference = ClusteringResult.of(expected.sql(features_sql), "product_id", 4, 5)
        changes_sql = " UNION ".join(
            f"SELECT product_id FROM {feed} WHERE changed_at >= '{since}'"
            for feed in FEEDS
        )
        changed_ids, since = (
            set(expected.sql(f"WITH {feed_ctes} {changes_sql}")[0].to_pylist()),
            until,
        )

        prev_versions, open_versions = open_versions, {}
        for product_id, *values, cluster in (
            row.values() for row in reference.table.to_pylist()
        ):
            is_unchanged = product_id not in changed_ids and prev_versions.get(
                product_id, [None]
            )[-1] == (cluster == -1)
            if not is_unchanged:
                expected_rows.append([product_id, run, None, *values, cluster == -1])
            open_versions[product_id] = (
                prev_versions.pop(product_id) if is_unchanged else expected_rows[-1]
            )
        for version in prev_versions.values():
            version[2] = run

    for _ in range(2):
        assert_result_equal(
            versions.product_outlier_history(spark, folder, str(tmp_path)),
            expected_rows,
        )
    assert Store(spark, tmp_path).version == 3
    with pytest.raises(ValueError, match="is 3, not 4"):
        versions.update_outlier_history(spark, folder, str(tmp_path), 4)
