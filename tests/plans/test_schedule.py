import pytest

from shoal.errors import DataError, SchemaError
from shoal.plans.schedule import segment_all_flows
from shoal.sources.store import Store
from tests.support.tables import SAMPLE_TABLES, assert_result_equal, write_tables


def test_restart_skips_completed_flows_and_ignores_uncommitted_files(
    spark, folder, expected, tmp_path
):
    segment_all_flows(spark, folder, str(tmp_path), flows=("countries",))
    # Simulate a partially written file left by a killed run.
    uncommitted_dir = tmp_path / "suppliers" / "00000001-killed" / "labels"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("half written")

    expected_rows = [
        (flow, None if key is None else str(key), cluster, reference.eps)
        for flow in ("products", "suppliers", "countries")
        for reference in [getattr(expected, flow)]
        for key, cluster in zip(
            reference.entities.column(0).to_pylist(),
            reference.labels.tolist(),
            strict=True,
        )
    ]
    for _ in range(2):
        assert_result_equal(
            segment_all_flows(spark, folder, str(tmp_path)), expected_rows
        )
    assert [Store(spark, path).version for path in tmp_path.iterdir()] == [1, 1, 1]


def test_failed_flow_leaves_other_flows_published(spark, tmp_path):
    source = write_tables(tmp_path / "shop", **SAMPLE_TABLES)
    output = tmp_path / "output"
    with pytest.raises(DataError, match="At least 5 rows of product_id"):
        segment_all_flows(spark, source, str(output))
    assert [path.name for path in output.iterdir()] == ["suppliers"]
    with pytest.raises(FileExistsError, match="another source"):
        segment_all_flows(
            spark,
            write_tables(tmp_path / "other", **SAMPLE_TABLES),
            str(output),
            flows=("suppliers",),
        )


def test_all_schemas_are_validated_before_any_flow_runs(spark, tmp_path):
    source = write_tables(tmp_path, **SAMPLE_TABLES)
    (tmp_path / "customers.parquet").write_bytes(
        (tmp_path / "suppliers.parquet").read_bytes()
    )
    with pytest.raises(SchemaError, match="customers.country is missing"):
        segment_all_flows(spark, source, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()
