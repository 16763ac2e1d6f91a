from shoal.plans import extracts, plain_sql
from tests.support.tables import assert_result_equal


def test_warehouse_order_lines(spark, folder, expected):
    assert_result_equal(
        extracts.warehouse_order_lines(spark, folder),
        expected.sql(plain_sql.WAREHOUSE_ORDER_LINES_SQL),
    )


def test_validation_report(spark, folder, expected):
    assert_result_equal(
        extracts.validate_sources(spark, folder),
        expected.sql(plain_sql.VALIDATION_REPORT_SQL),
    )


def test_mispriced_order_lines(spark, folder, expected):
    expected_table = expected.sql(plain_sql.MISPRICED_ORDER_LINES_SQL)
    assert len(expected_table) > 0
    assert_result_equal(extracts.mispriced_order_lines(spark, folder), expected_table)
