from pathlib import Path

import numpy as np
import pytest

from shoal.errors import ConvergenceError
from shoal.operators.components import connected_components
from shoal.operators.joins import fits_broadcast, lookup_join
from shoal.operators.ordering import with_running_aggregates
from shoal.operators.staging import collect_stats, scratch_tables, materialize
from shoal.session import BROADCAST_BYTES, unique_folder_path
from tests.support.tables import assert_result_equal, to_sorted_table


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, spread_out, how):
    skewed_df = spark.range(900).selectExpr(
        "CASE WHEN id < 300 THEN 7 WHEN id < 500 THEN null ELSE id END AS key", "id"
    )
    lookup_df = spark.range(0, 700, 7).selectExpr("id AS key", "-id AS value")
    assert_result_equal(
        lookup_join(skewed_df, collect_stats(lookup_df), ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, spread_out, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 3000, 1, 30).selectExpr("if(id % 3 > 0, 7, id) AS key")
    joined_df = lookup_join(
        skewed_df, collect_stats(spark.range(3000).toDF("key")), ["key"]
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1000


def test_broadcast_limit_accounts_for_variable_width_columns(spark, settings):
    settings({BROADCAST_BYTES: 5000})
    table = materialize(
        spark.range(10).selectExpr(
            "id", "repeat('x', 1000) AS text", "array(id) AS list"
        )
    )
    assert fits_broadcast(table.select("id"))
    assert not fits_broadcast(table.select("id", "text")) and not fits_broadcast(
        table.select("id", "list")
    )


def test_running_sums_span_range_partitions(spark, spread_out):
    df = spark.range(400).selectExpr(
        "id", "if(id % 3 = 0, null, id % 7) AS g", "id % 5 AS v"
    )
    actual = to_sorted_table(
        with_running_aggregates(materialize(df), ["id"], {"total": "v"}, ["g"]), "id"
    ).to_pandas()
    assert (
        actual.total.tolist() == actual.groupby("g", dropna=False).v.cumsum().tolist()
    )


@pytest.fixture
def chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(250)]
        + [(-1, -n) for n in range(2, 120)]
        + [(900, 901), (901, 900), (950, 950)]
    )
    return materialize(spark.createDataFrame(edges, "a long, b long"))


def test_connected_components_across_multiple_tasks(spread_out, chain_star_and_pair):
    actual = to_sorted_table(
        connected_components(chain_star_and_pair).frame, "node"
    ).to_pandas()
    components = sorted(group.tolist() for _, group in actual.groupby("component").node)
    assert components == [list(range(-119, 0)), list(range(251)), [900, 901], [950]]
    assert np.isin(actual.component, actual.node).all()


def test_connected_components_raises_when_not_converged(
    spread_out, chain_star_and_pair
):
    with pytest.raises(ConvergenceError):
        connected_components(chain_star_and_pair, max_passes=0)


def test_scratch_tables_use_checkpoint_dir_and_delete_only_own_files(
    spark, settings, tmp_path
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    materialize(spark.range(1))
    settings({"spark.checkpoint.dir": tmp_path})
    (tmp_path / "other").mkdir()
    with scratch_tables(spark) as write_table:
        assert write_table(spark.range(5), total="sum(id)").totals == {"total": 10}
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["other"]
    assert Path(unique_folder_path(spark, "job")).parent == tmp_path
