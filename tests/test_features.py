import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from shoal.errors import SchemaError
from shoal.plans.flows import (
    COUNTRIES,
    COUNTRIES_PER_ORDER,
    PRODUCTS,
    SUPPLIERS,
    SUPPLIERS_BY_SALES,
)
from shoal.plans.plain_sql import (
    COUNTRY_FEATURES_SQL,
    PRODUCT_FEATURES_SQL,
    SUPPLIER_FEATURES_SQL,
)
from shoal.session import BROADCAST_BYTES
from shoal.sources.tables import ParquetTables
from tests.support.expected import ExpectedResults
from tests.support.tables import SAMPLE_TABLES, assert_result_equal, write_tables

NAN, INF = float("nan"), float("inf")

# Synthetic dirty rows: orphaned and null foreign keys, invalid numbers, near-duplicate countries, 100 duplicate lines.
DIRTY_ROWS = {
    "suppliers": [(4, None), (5, "")],
    "products": [
        (5, None, None, 1),
        (6, "Tea", 99, None),
        (7, "", 4, None),
        (8, "Odd", 5, INF),
        (9, "Gift", 4, 0),
    ],
    "customers": [("E", None), ("F", ""), ("G", "x"), ("H", "X "), ("", "Y")],
    "order_headers": [
        (15, "E"),
        (16, "F"),
        (17, "G"),
        (18, None),
        (19, "nobody"),
        (20, ""),
        (21, "H"),
    ],
    "order_details": [
        (15, 5, None, None),
        (16, 6, NAN, 1),
        (17, 7, 2, -3),
        (18, 8, INF, 0),
        (19, 1, 0, None),
    ]
    + [(20, 404, 1, 1), (404, 2, 3, 3), (21, 8, -INF, 2), (20, 1, None, 5)]
    + [(10, 1, 8, 2)] * 100,
}


@pytest.mark.parametrize(
    ("flow", "rows"),
    [
        (
            PRODUCTS,
            [
                (1, "Tea", 10, 3, 4, 2),
                (2, "Jam", 40, 1, 1, 1),
                (3, "Oil", 5.5, 2, 15, 2),
                (4, "Salt", None, 0, None, 0),
            ],
        ),
        (
            SUPPLIERS,
            [
                (1, "North", 3, 13, 34, 3),
                (2, "South", 1, 30, 6, 2),
                (3, "Idle", 0, 0, 0, 0),
            ],
        ),
        (
            SUPPLIERS_BY_SALES,
            [(1, 3, 13, 17.5, 1), (2, 1, 30, 5.5, 2), (3, 0, 0, 0, 0)],
        ),
        (COUNTRIES, [("X", 3, 45.6, 4.6), ("Y", 1, 100, 20)]),
        (COUNTRIES_PER_ORDER, [("X", 3, 76, 5 / 3), ("Y", 1, 100, 1)]),
    ],
    ids=lambda value: getattr(value, "name", "rows"),
)
def test_features_match_hand_computed_values(spark, tmp_path, flow, rows):
    assert_result_equal(
        flow.entities(spark, write_tables(tmp_path, **SAMPLE_TABLES)), rows
    )


@pytest.mark.parametrize(
    ("flow", "statement"),
    [
        (PRODUCTS, PRODUCT_FEATURES_SQL),
        (SUPPLIERS, SUPPLIER_FEATURES_SQL),
        (COUNTRIES, COUNTRY_FEATURES_SQL),
    ],
    ids=lambda value: getattr(value, "name", "sql"),
)
def test_dirty_rows_and_hot_keys(spark, spread_out, tmp_path, flow, statement):
    data_dir = write_tables(
        tmp_path,
        **{table: rows + DIRTY_ROWS[table] for table, rows in SAMPLE_TABLES.items()},
    )
    assert_result_equal(
        flow.entities(spark, data_dir), ExpectedResults(data_dir).sql(statement)
    )


@pytest.mark.parametrize(
    "flow", [PRODUCTS, SUPPLIERS, COUNTRIES], ids=lambda flow: flow.name
)
def test_plans_avoid_python_udfs_and_prune_columns(spark, folder, capsys, flow):
    flow.entities(spark, folder).explain("formatted")
    plan = capsys.readouterr().out
    assert "partial_" in plan
    assert not [
        token
        for token in (
            "Python",
            "Arrow",
            "Cartesian",
            "NestedLoop",
            "Expand",
            "recorded_at",
        )
        if token in plan
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_product_features_scan_lines_twice_and_headers_once(
    spark, settings, tmp_path, broadcast_bytes
):
    settings({BROADCAST_BYTES: broadcast_bytes})
    source_dfs = PRODUCTS.read(
        ParquetTables(spark, write_tables(tmp_path, **SAMPLE_TABLES))
    )
    row_counters = []

    def attach_row_counter(df):
        row_counters.append(counter := spark.sparkContext.accumulator(0))
        return df.filter(
            udf(lambda: counter.add(1) is None, "boolean").asNondeterministic()()
        )

    PRODUCTS.build(*map(attach_row_counter, source_dfs)).collect()
    assert [
        counter.value / df.count()
        for counter, df in zip(row_counters, source_dfs, strict=True)
    ] == [1, 2, 1]


def test_neighbor_search_excludes_name_column(spark, tmp_path):
    result = PRODUCTS.run(
        spark, write_tables(tmp_path, **SAMPLE_TABLES), eps=9, min_samples=2
    )
    assert "product_name" not in result.points.columns
    assert_result_equal(
        result.labelled.select("product_id", "product_name"),
        [row[:2] for row in SAMPLE_TABLES["products"]],
    )


@pytest.mark.parametrize(
    "flow", [PRODUCTS, SUPPLIERS, COUNTRIES], ids=lambda flow: flow.name
)
def test_accepts_integer_customer_ids_and_minimal_schema(spark, tmp_path, flow):
    full_tables = ParquetTables(spark, write_tables(tmp_path, **SAMPLE_TABLES))
    minimal_dir = tmp_path / "lean"
    for name, df in zip(flow.tables, flow.read(full_tables), strict=True):
        integer_id_cols = {
            column: F.ascii(column) for column in df.columns if column == "customer_id"
        }
        df.withColumns(integer_id_cols).write.parquet(
            str(minimal_dir / f"{name}.parquet")
        )
    assert_result_equal(
        *(
            flow.run(spark, source, eps=2, min_samples=2).labelled
            for source in (minimal_dir, full_tables)
        )
    )


def test_rejects_mismatched_customer_id_types(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, order_headers=SAMPLE_TABLES["order_headers"], order_details=[]
    )
    spark.sql("SELECT 1 AS customer_id, 'X' AS country").write.parquet(
        f"{data_dir}/customers.parquet"
    )
    with pytest.raises(
        SchemaError, match="order_headers.customer_id is string, but bigint"
    ):
        COUNTRIES.entities(spark, data_dir)
