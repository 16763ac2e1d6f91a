from decimal import Decimal

import pytest

from shoal.errors import SchemaError
from shoal.plans.extracts import validate_sources
from shoal.plans.plain_sql import VALIDATION_REPORT_SQL
from shoal.sources.schemas import get_column_types, conform_to_schema
from shoal.sources.store import Store
from shoal.sources.tables import WarehouseTables
from tests.support.expected import ExpectedResults
from tests.support.tables import SAMPLE_TABLES, assert_result_equal, write_tables


def test_schema_error_reports_all_mismatches(spark):
    lines_df = spark.createDataFrame(
        [], "order_id string, product_id long, unit_price double"
    )
    with pytest.raises(
        SchemaError,
        match="order_id is string, expected bigint; order_details.quantity is missing",
    ):
        conform_to_schema(lines_df, "order_details", get_column_types("order_details"))


def test_warehouse_lines_cast_compatible_numeric_types(spark, tmp_path):
    rows = [
        (1, 2, 3, Decimal("7.50"), 3, "extra"),
        (1, None, 3, Decimal(5), 0, ""),
        (1, 2, None, None, 4, ""),
    ]
    schema = "L_ORDERKEY int, l_partkey long, l_suppkey short, l_extendedprice decimal(9,2), l_quantity int, x string"
    spark.createDataFrame(rows, schema).write.parquet(
        str(tmp_path / "lineitem.parquet")
    )
    lines_df = WarehouseTables(spark, tmp_path).read("order_details")
    assert [dtype for _, dtype in lines_df.dtypes] == ["bigint"] * 3 + ["double"] * 2
    assert_result_equal(
        lines_df, [(1, 2, 3, 2.5, 3), (1, None, 3, None, 0), (1, 2, None, None, 4)]
    )


def test_validation_counts_and_quarantines_invalid_rows(spark, tmp_path):
    # Synthetic invalid rows, including duplicate keys.
    invalid_rows = {
        "suppliers": [(1, "North"), (1, "North again")],
        "products": [(5, "Free", None, 0), (5, "Lost", 9, float("nan"))],
        "customers": [("a", ""), ("E", None)],
        "order_headers": [(15, None), (16, "nobody")],
        "order_details": [(99, 98, None, -1)] * 3 + [(10, 5, float("inf"), None)],
    }
    source = write_tables(
        tmp_path,
        **{table: rows + invalid_rows[table] for table, rows in SAMPLE_TABLES.items()}
    )
    assert_result_equal(
        validate_sources(spark, source, str(tmp_path / "output")),
        ExpectedResults(source).sql(VALIDATION_REPORT_SQL),
    )
    quarantined_row = (
        Store(spark, tmp_path / "output")
        .read("quarantine/order_details")
        .filter("order_id = 99")
        .first()
    )
    assert quarantined_row.copies == 3 and {
        tuple(check) for check in quarantined_row.failed_checks
    } == {
        ("*", "repeated", 2),
        ("order_id", "unknown", 3),
        ("product_id", "unknown", 3),
        ("unit_price", "null", 3),
        ("quantity", "out_of_range", 3),
    }
