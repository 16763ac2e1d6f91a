"""Jobs that segment countries, customers and orders by ordering pattern and detect outliers."""

from pyspark.sql import DataFrame, SparkSession

from shoal.features.orders import (
    ORDER_FEATURES,
    PATTERN_FEATURES,
    PATTERN_FEATURE_EXPRS,
    PATTERN_TOTALS,
    monthly_country_features,
    get_order_countries,
    aggregate_pattern_totals,
)
from shoal.features.totals import sum_columns
from shoal.functions.sql import OUTLIER, is_finite, aliased_columns
from shoal.operators.influence import find_most_influential
from shoal.operators.profiles import (
    MAX_MEMBER_LIST_BYTES,
    cluster_members,
    cluster_points,
    chunked_cluster_members,
)
from shoal.operators.segmentation import segment_groups
from shoal.operators.staging import checkpoint
from shoal.plans.flows import COUNTRIES, COUNTRIES_PER_ORDER, CUSTOMERS, ORDERS
from shoal.sources.store import Summary
from shoal.sources.tables import Source, WarehouseTables, open_tables


def country_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each country's order count, mean line amount and mean line quantity."""
    return COUNTRIES.entities(spark, source)


def segment_countries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    eps: float | None = None,
    min_samples: int | None = None,
    list_bytes: int = MAX_MEMBER_LIST_BYTES,
) -> DataFrame:
    """Cluster countries by ordering pattern, assigning outliers to cluster -1.

    Atomically publishes `labels`, the `members` of each cluster and the chart data `points`.
    Member lists are split into chunks of about `list_bytes` bytes, numbered by `part`.
    """
    segmentation = COUNTRIES.run(spark, source, eps, min_samples)
    reports = {
        "members": chunked_cluster_members(
            segmentation.space.points, "country", list_bytes
        ),
        "points": cluster_points(segmentation.points, "country", PATTERN_FEATURES),
    }
    return COUNTRIES.publish(segmentation, output, reports).read("labels")


def segment_nations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the country segmentation on the `nation`, `customer`, `orders` and `lineitem` files of a warehouse."""
    return segment_countries(spark, WarehouseTables(spark, folder), output)


def explain_outlier_countries(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """Return each outlier country's most influential customers, and the segment it would join without each one."""
    tables = open_tables(spark, source)
    customer_totals = checkpoint(
        aggregate_pattern_totals(*COUNTRIES.read(tables), ["country", "customer_id"])
    )
    country_totals = customer_totals.groupBy("country").agg(
        *sum_columns(["total_orders", *PATTERN_TOTALS])
    )
    segmentation = COUNTRIES.fit(
        country_totals.selectExpr("country", *PATTERN_FEATURE_EXPRS)
    )
    return find_most_influential(
        segmentation, customer_totals, "customer_id", PATTERN_FEATURE_EXPRS, count
    )


def country_members(
    spark: SparkSession, source: Source, list_bytes: int = MAX_MEMBER_LIST_BYTES
) -> DataFrame:
    """List the countries in each segment and in the outlier group, as one string of at most `list_bytes` bytes each."""
    return cluster_members(COUNTRIES.run(spark, source).points, "country", list_bytes)


def segment_countries_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Segment countries by order-level amount and product count instead of line-level features."""
    return COUNTRIES_PER_ORDER.run(spark, source).labelled


def segment_countries_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Segment countries independently for each month. Rows with a null or non-finite feature get a null cluster."""
    tables = open_tables(spark, source)
    headers = tables.read("order_headers", "order_date")
    monthly_features = checkpoint(
        monthly_country_features(
            tables.read("customers"), headers, tables.read("order_details")
        )
    )
    is_valid = " AND ".join(map(is_finite, PATTERN_FEATURES))
    labelled = segment_groups(
        monthly_features.filter(is_valid),
        "country",
        PATTERN_FEATURES,
        ["order_month"],
        COUNTRIES.min_samples,
    )
    return labelled.drop("eps").unionByName(
        monthly_features.filter(f"NOT ({is_valid})"), allowMissingColumns=True
    )


def segment_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the country analysis at customer level to identify the buyers behind an anomalous pattern."""
    return CUSTOMERS.run(spark, source).labelled


def segment_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    eps: float | None = None,
    min_samples: int | None = None,
) -> DataFrame:
    """Cluster individual orders by amount, units and product count to detect outliers.

    Publishes `labels` with each order's country, and `by_country` with the outlier counts.
    """
    tables = open_tables(spark, source)
    order_countries = get_order_countries(
        tables.read("customers"), tables.read("order_headers")
    )
    segmentation = ORDERS.run(spark, tables, eps, min_samples)
    orders_with_country = segmentation.labelled.join(
        order_countries, "order_id", "left"
    )
    labels = orders_with_country.select(
        "order_id", "country", *ORDER_FEATURES, "cluster"
    )
    count_aggs = aliased_columns(
        n_orders="count(*)", n_outliers=f"count_if(cluster = {OUTLIER})"
    )
    by_country = Summary("labels", lambda df: df.groupBy("country").agg(*count_aggs))
    return ORDERS.publish(
        segmentation, output, {"labels": labels, "by_country": by_country}
    ).read("labels")
