import pytest

from shoal.errors import DataError, SchemaError
from shoal.plans import statements
from shoal.sources.store import Store
from tests.support.expected import ClusteringResult
from tests.support.tables import SAMPLE_TABLES, assert_result_equal, write_tables


def test_segments_warehouse_customers(spark, folder, expected, tmp_path):
    reference = ClusteringResult.of(
        expected.sql(statements.WAREHOUSE_CUSTOMERS_SQL), "customer_id", 5, 5
    )
    assert_result_equal(
        statements.segment_warehouse_customers(spark, folder, str(tmp_path)),
        reference.table,
    )
    store = Store(spark, tmp_path)
    assert store.tables == ["labels", "outliers", "profile"]
    assert_result_equal(
        store.read("outliers"), reference.entities.filter(reference.labels == -1)
    )


def test_statement_supports_string_key_extra_columns_and_ctes(spark, tmp_path):
    statement = "WITH p AS (SELECT * FROM Products) SELECT product_name, product_id, unit_price FROM p -- all"
    source = write_tables(tmp_path, **SAMPLE_TABLES)
    actual = statements.segment_statement(
        spark, source, statement, "product_name", ["unit_price"], None, 0.2, 2
    )
    assert_result_equal(
        actual,
        [("Tea", 1, 10, 0), ("Jam", 2, 40, -1), ("Oil", 3, 6, 0), ("Salt", 4, 100, -1)],
    )


@pytest.mark.parametrize(
    ("key", "feature", "error", "message"),
    [
        ("product_id", "weight", SchemaError, "weight is missing"),
        ("product_id", "product_name", SchemaError, "product_name is string"),
        ("code", "unit_price", SchemaError, "code is missing"),
        ("supplier_id", "unit_price", DataError, "supplier_id = 1 is repeated"),
        ("product_id", "unit_price", DataError, "At least 5 rows"),
    ],
)
def test_invalid_statement_publishes_nothing(
    spark, tmp_path, key, feature, error, message
):
    source = write_tables(tmp_path, **SAMPLE_TABLES)
    output = tmp_path / "output"
    with pytest.raises(error, match=message):
        statements.segment_statement(
            spark, source, "SELECT * FROM products", key, [feature], str(output)
        )
    assert not output.exists()
