"""Segment the entities returned by an arbitrary SQL statement."""

from pyspark.sql import DataFrame, SparkSession

from shoal.operators import profiles
from shoal.operators.dbscan import validate_parameters
from shoal.operators.scaling import require_unique
from shoal.operators.segmentation import FeatureSpace, segment
from shoal.sources.store import Store
from shoal.sources.tables import Source, open_tables

WAREHOUSE_CUSTOMERS_SQL = """
SELECT CAST(o_custkey AS BIGINT) AS customer_id, count(DISTINCT l_orderkey) AS order_count,
       count(DISTINCT l_partkey) AS product_count, avg(CAST(l_extendedprice AS DOUBLE)) AS avg_amount,
       avg(CAST(l_quantity AS DOUBLE)) AS avg_quantity, avg(CAST(l_discount AS DOUBLE)) AS avg_discount
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL
GROUP BY o_custkey
"""
WAREHOUSE_CUSTOMER_FEATURES = (
    "order_count",
    "product_count",
    "avg_amount",
    "avg_quantity",
    "avg_discount",
)


def segment_statement(
    spark: SparkSession,
    source: Source,
    statement: str,
    key: str,
    features: tuple[str, ...],
    output: str | None = None,
    eps: float | None = None,
    min_samples: int = 5,
) -> DataFrame:
    """Segment the result of a custom SQL statement, which must return one row per integer or string `key`.

    The statement runs in Spark over a folder's `<table>.parquet` files, or is pushed down to a database source.
    Null and NaN features are treated as 0 for clustering. Returns the original rows with a `cluster` column added.
    Publishes `labels`, `profile` and `outliers` atomically.
    """
    validate_parameters(eps, min_samples)
    entities = open_tables(spark, source).query(statement, key)
    # The database may have changed the case of the column names.
    requested_names = {name.lower(): name for name in (key, *features)}
    entities = entities.toDF(
        *(requested_names.get(column.lower(), column) for column in entities.columns)
    )
    space = FeatureSpace.of(entities, key, features, fill=True)
    require_unique(space.points.frame, key)
    result = segment(space, min_samples, eps)

    store = Store.at(spark, output, "statement")
    reports = {
        "profile": profiles.cluster_profile(result.points, features),
        "outliers": profiles.select_outliers(result.labelled, entities.columns),
    }
    store.commit({"labels": result.labelled, **reports}, **result.facts)
    return store.read("labels")


def segment_warehouse_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Segment a warehouse's customers by their orders, products, amounts, quantities and discounts."""
    return segment_statement(
        spark,
        folder,
        WAREHOUSE_CUSTOMERS_SQL,
        "customer_id",
        WAREHOUSE_CUSTOMER_FEATURES,
        output,
    )
