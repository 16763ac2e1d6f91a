"""Year-over-year analysis of product segments and features."""

from pyspark.sql import DataFrame, SparkSession

from shoal.features.products import PRODUCT_FEATURES, yearly_product_features
from shoal.operators.comparison import (
    compute_cluster_agreement,
    compute_feature_drift,
    compute_cluster_lineage,
    count_cluster_transitions,
)
from shoal.operators.segmentation import segment_groups
from shoal.plans.flows import PRODUCTS
from shoal.session import run_concurrently
from shoal.sources.store import Replace, Store
from shoal.sources.tables import Source, Tables, open_tables


def segment_products_by_year(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    years: tuple[int, ...] | None = None,
) -> DataFrame:
    """Segment each year's products independently and publish the labels partitioned by year.

    If `years` is given, only those partitions are computed and overwritten. Returns the full published history.
    """
    store = Store.at(spark, output, "products_by_year")
    store.commit(
        {
            "labels": Replace(
                _yearly_labels(open_tables(spark, source), years), "order_year", years
            )
        }
    )
    return store.read("labels")


def segment_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Count product transitions between segments in consecutive years."""
    transitions = count_cluster_transitions(
        _yearly_labels(open_tables(spark, source)), "product_id", "order_year"
    )
    return transitions.withColumnsRenamed(
        {"from_period": "from_year", "size": "n_products"}
    )


def segment_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Match each year's product segments to the previous year's, since cluster IDs are not stable across years.

    Classifies each segment as a continuation, a merge, a split or a new segment.
    """
    lineage = compute_cluster_lineage(
        count_cluster_transitions(
            _yearly_labels(open_tables(spark, source)), "product_id", "order_year"
        )
    )
    return lineage.selectExpr(
        "from_period + 1 AS order_year",
        "to_cluster AS cluster",
        "size AS n_products",
        "from_cluster AS previous_cluster",
        "shared AS n_shared",
        "overlap",
        "event",
    )


def segment_stability(spark: SparkSession, source: Source) -> DataFrame:
    """Score the agreement between each year's product segments and those fitted on the full history."""
    tables = open_tables(spark, source)
    yearly, overall = run_concurrently(
        spark, lambda: _yearly_labels(tables), lambda: PRODUCTS.run(spark, tables)
    )
    label_pairs = yearly.join(overall.labels("overall_cluster").frame, "product_id")
    return compute_cluster_agreement(
        label_pairs, "order_year", "cluster", "overall_cluster"
    ).withColumnRenamed("size", "n_products")


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure year-over-year drift in each product feature's distribution, to help decide when to refit."""
    drift = compute_feature_drift(
        _yearly_features(open_tables(spark, source)), "order_year", PRODUCT_FEATURES
    )
    return drift.withColumnRenamed("from_period", "from_year")


def _yearly_features(tables: Tables, years: tuple[int, ...] | None = None) -> DataFrame:
    products = tables.read("products", only=["product_id"])
    headers = tables.read("order_headers", "order_date")
    return yearly_product_features(
        products, tables.read("order_details"), headers, years
    )


def _yearly_labels(tables: Tables, years: tuple[int, ...] | None = None) -> DataFrame:
    features = _yearly_features(tables, years)
    return segment_groups(
        features,
        "product_id",
        PRODUCT_FEATURES,
        ["order_year"],
        PRODUCTS.min_samples,
        fill=True,
    )
