"""Segment suppliers by performance and identify outliers and low contributors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoal.features.suppliers import SUPPLIER_FEATURES
from shoal.functions.sql import double, round_half_even
from shoal.operators import profiles
from shoal.operators.distributions import with_cumulative_share
from shoal.operators.hierarchy import variable_density_clusters
from shoal.operators.outlier_factor import local_outlier_factor
from shoal.operators.segmentation import FeatureSpace, Segmentation
from shoal.operators.spanning_tree import density_spanning_tree
from shoal.operators.staging import checkpoint
from shoal.plans.flows import SUPPLIERS, SUPPLIERS_BY_LINE, SUPPLIERS_BY_SALES
from shoal.sources.store import Replace, Store
from shoal.sources.tables import Source, WarehouseTables


def supplier_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each supplier's product count, units sold, list price and order count."""
    return SUPPLIERS.entities(spark, source)


def segment_suppliers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    eps: float | None = None,
    min_samples: int | None = None,
) -> DataFrame:
    """Cluster suppliers by their product sales; outliers are assigned cluster -1.

    Publishes `labels`, `report`, `stats`, `shares` and two chart datasets atomically.
    """
    result = SUPPLIERS.run(spark, source, eps, min_samples)
    build_chart_data = partial(profiles.cluster_points, result.points, "supplier_id")
    reports = {
        "report": _build_report(result),
        "stats": profiles.cluster_stats(result.points, SUPPLIER_FEATURES),
        "shares": profiles.cluster_shares(result.points),
        "sales_by_price": build_chart_data(["total_sales", "avg_price"]),
        "products_by_orders": build_chart_data(["product_count", "customer_count"]),
    }
    return SUPPLIERS.publish(result, output, reports).read("labels")


def segment_suppliers_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Segment the suppliers of a warehouse in which each order line references its supplier directly."""
    return SUPPLIERS_BY_LINE.run(spark, WarehouseTables(spark, folder)).labelled


def segment_suppliers_by_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Segment suppliers by actual sale prices and customer counts rather than list prices and order counts."""
    return SUPPLIERS_BY_SALES.run(spark, source).labelled


def publish_supplier_clusters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    eps: float | None = None,
) -> DataFrame:
    """Publish the labelled suppliers partitioned by cluster, replacing any previous result.

    Previous output from the same run is deleted, so a plain Parquet reader sees only the new rows. Output from
    other runs is hidden from `Store.read` and listed by `Store.superseded`, but never deleted.
    """
    store = Store.at(spark, output, "supplier_clusters")
    result = SUPPLIERS.run(spark, source, eps)
    store.commit(
        {"labels": Replace(result.labelled, partition_by="cluster")}, **result.facts
    )
    store.discard_own_superseded()
    return store.read("labels")


def supplier_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the suppliers, segments and outliers."""
    return profiles.cluster_summary(SUPPLIERS.run(spark, source).points)


def supplier_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, range and count of each feature per supplier segment."""
    return profiles.cluster_stats(
        SUPPLIERS.run(spark, source).points, SUPPLIER_FEATURES
    )


def supplier_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segment's share of all suppliers, in descending order."""
    return profiles.cluster_shares(SUPPLIERS.run(spark, source).points)


def supplier_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each supplier with its segment's size and feature means, ordered by segment."""
    result = SUPPLIERS.run(spark, source)
    store = Store.at(spark, output, "supplier_report")
    store.commit({"report": _build_report(result)}, **result.facts)
    return store.read("report")


def low_contribution_suppliers(
    spark: SparkSession, source: Source, share: float = 0.05
) -> DataFrame:
    """Flag the lowest-selling suppliers whose cumulative share of units sold is at most `share`."""
    sales = checkpoint(
        SUPPLIERS.entities(spark, source).select(
            "supplier_id", "company_name", "total_sales"
        )
    )
    shares = with_cumulative_share(sales, "total_sales").withColumnRenamed(
        "share", "sales_share"
    )
    return shares.selectExpr("*", f"cumulative_share <= {double(share)} AS is_low")


def supplier_outlier_factors(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Compute each supplier's local outlier factor (LOF) to detect outliers that a global radius can miss."""
    return local_outlier_factor(_build_feature_space(spark, source), k)


def supplier_spanning_tree(
    spark: SparkSession, source: Source, min_samples: int = 5
) -> DataFrame:
    """Build the supplier spanning tree, from which density clusters can be extracted for any radius."""
    edges = density_spanning_tree(_build_feature_space(spark, source), min_samples)
    return edges.withColumnsRenamed({"key_a": "supplier_a", "key_b": "supplier_b"})


def variable_density_segments(
    spark: SparkSession, source: Source, min_samples: int = 5, min_size: int = 5
) -> DataFrame:
    """Segment suppliers without a global radius, selecting the most stable clusters across density levels."""
    return variable_density_clusters(
        _build_feature_space(spark, source), min_samples, min_size
    )


def _build_feature_space(spark: SparkSession, source: Source) -> FeatureSpace:
    return SUPPLIERS.space(SUPPLIERS.entities(spark, source).drop("company_name"))


def _build_report(result: Segmentation) -> DataFrame:
    report = profiles.cluster_report(result.labelled, "supplier_id", SUPPLIER_FEATURES)
    return report.withColumn("avg_price", expr(round_half_even("avg_price", 2)))
