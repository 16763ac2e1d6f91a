import shutil

import pytest
from pyspark.errors import SparkRuntimeException

from shoal.sources.store import Append, Replace, Store, Upsert
from tests.support.tables import assert_result_equal


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows, "id long, name string").coalesce(1)


def test_partitioned_round_trip_preserves_types_column_order_and_strings(
    spark, table, tmp_path
):
    df = table((-1, ""), (0, None), (None, ' Ünï\n"x", '))
    Store(spark, tmp_path).commit(
        {
            "t": Replace(df, partition_by="id"),
            "empty": Replace(table(), partition_by="id"),
        }
    )
    assert_result_equal(Store(spark, tmp_path).read("t"), df)
    assert_result_equal(Store(spark, tmp_path).read("empty"), table())


def test_failed_commit_rolls_back_and_leaves_no_orphan_files(spark, table, tmp_path):
    store = Store(spark, tmp_path)
    store.commit({"t": table((1, "old"))}, run="first")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(SparkRuntimeException, match="broken"):
        store.commit(
            {
                "t": table((1, "new")),
                "u": spark.range(1).selectExpr("int(raise_error('broken'))"),
            },
            run="second",
        )
    assert set(tmp_path.rglob("*")) == paths_before
    assert_result_equal(Store(spark, tmp_path).read("t"), [(1, "old")])
    assert store.details == {"run": "first"}


def test_cleanup_removes_only_own_superseded_directories(
    spark, table, tmp_path, tmp_path_factory
):
    other_dir = tmp_path_factory.mktemp("elsewhere")
    Store(spark, other_dir).commit({"t": table((1, "of another run"))})
    shutil.copytree(other_dir, tmp_path, dirs_exist_ok=True)
    for name in ("own and superseded", "current"):
        stale_store = Store(spark, tmp_path)
        Store(spark, tmp_path).commit({"t": table((1, name))})
    stale_store.discard_own_superseded()
    Store(spark, f"file://{tmp_path}/").discard_own_superseded()
    store = Store(spark, tmp_path)
    assert sorted(path.name[:8] for path in tmp_path.iterdir()) == [
        "00000001",
        "00000003",
        "_commits",
    ]
    assert store.superseded() == [str(path) for path in tmp_path.glob("00000001-*")]


def test_compaction_preserves_upserts_and_appends(spark, table, tmp_path):
    store, last_step = Store(spark, tmp_path), 8
    for step in range(last_step + 1):
        store.commit(
            {
                "latest": Upsert(
                    table((step // 4, str(step)), (None, str(step))), ["id"]
                ),
                "log": Append(table((1, ""))),
            }
        )
    assert_result_equal(
        store.read("latest"),
        [(0, "3"), (1, "7"), (2, str(last_step)), (None, str(last_step))],
    )
    assert store.read("log").count() == last_step + 1
    assert len(store.paths("latest")) == len(store.paths("log")) == 3


def test_replace_overwrites_only_specified_partitions(spark, table, tmp_path):
    store = Store(spark, tmp_path)
    store.commit({"t": Replace(table((1, "a"), (2, "b"), (3, "c"), (None, "d")), "id")})
    store.commit({"t": Replace(table((2, "again")), "id", values=[2, 3])})
    assert_result_equal(store.read("t"), [(1, "a"), (2, "again"), (None, "d")])


def test_concurrent_commit_is_rejected(spark, table, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit({"t": table((1, "first"))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"t": table((1, "second"))})
    assert_result_equal(Store(spark, tmp_path).read("t"), [(1, "first")])
