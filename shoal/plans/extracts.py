"""Source data extraction and validation jobs."""

from pyspark.sql import DataFrame, SparkSession

from shoal.functions.sql import double, is_finite
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import exact_quantiles
from shoal.operators.staging import materialize
from shoal.sources.schemas import ALL_COLUMNS, COLUMNS
from shoal.sources.store import Store
from shoal.sources.tables import Source, WarehouseTables, open_tables
from shoal.sources.validation import validate


def extract_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read and validate a source table with all its columns. Database tables are read in parallel ranges."""
    if table not in COLUMNS:
        raise ValueError(f"table must be one of {', '.join(COLUMNS)}, not {table}")
    return open_tables(spark, source).read(table, ALL_COLUMNS)


def warehouse_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a warehouse's `lineitem` files as validated order lines with a derived unit price."""
    return WarehouseTables(spark, folder).read("order_details")


def validate_sources(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count nulls, orphaned foreign keys, out-of-range values and duplicates in the five sales tables.

    Publishes the `report` and writes each table's invalid rows to `quarantine/<table>`.
    """
    report, invalid_rows = validate(open_tables(spark, source))
    store = Store.at(spark, output, "validation")
    store.commit(
        {
            "report": report,
            **{f"quarantine/{table}": df for table, df in invalid_rows.items()},
        }
    )
    return store.read("report")


def mispriced_order_lines(
    spark: SparkSession, source: Source, factor: float = 4.0
) -> DataFrame:
    """Return order lines priced more than `factor` times above or below the product's exact median sale price.

    These pricing errors pass range checks but can make a rarely sold product look like an outlier.
    Null, non-positive and non-finite prices are excluded; `validate_sources` reports those.
    """
    lines = (
        open_tables(spark, source)
        .read("order_details")
        .filter(f"unit_price > 0 AND {is_finite('unit_price')}")
    )
    medians = materialize(
        exact_quantiles(lines, ["product_id"], "unit_price", {"median_price": 0.5})
    )
    joined = lookup_join(lines, medians, ["product_id"])
    joined = joined.selectExpr(
        *lines.columns, "median_price", "unit_price / median_price AS price_ratio"
    )
    return joined.filter(
        f"price_ratio NOT BETWEEN {double(1 / factor)} AND {double(factor)}"
    )
