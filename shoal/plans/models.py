"""Jobs that train models to complement the density-based segmentation."""

import logging
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoal.features.orders import ORDER_FEATURES
from shoal.features.products import PRODUCT_FEATURES
from shoal.functions.sql import OUTLIER
from shoal.learning.bayes import BayesModel
from shoal.learning.isolation import IsolationForest
from shoal.learning.kmeans import fit_kmeans
from shoal.learning.projection import fit_projection
from shoal.learning.rules import learn_rules
from shoal.operators.scaling import feature_value
from shoal.operators.staging import Sized, checkpoint, materialize
from shoal.operators.tiles import is_valid_point
from shoal.plans.flows import ORDERS, PRODUCTS
from shoal.sources.store import Store
from shoal.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# List prices are bucketed into bands about 8% wide.
CATALOG_FEATURES = {
    "price_band": "floor(asinh(nanvl(unit_price, null)) * 12)",
    "supplier": "supplier_id",
    "category": "category_id",
}


def kmeans_product_segments(
    spark: SparkSession, source: Source, output: str | None = None, k: int = 8
) -> DataFrame:
    """Cluster all products with k-means as a baseline. Publishes `segments`, `centres` and the scaling parameters."""
    space = PRODUCTS.space(PRODUCTS.entities(spark, source).drop("product_name"))
    centroids = fit_kmeans(space, k)
    centroid_table = pa.table(
        {"segment": range(len(centroids.points)), "center": centroids.points.tolist()}
    )
    segments = centroids.assign(space.points.frame).select(
        "product_id", "segment", "center", "distance"
    )
    store = Store.at(spark, output, "kmeans")
    store.commit(
        {"segments": segments, "centres": spark.createDataFrame(centroid_table)},
        scale=asdict(space.scale),
    )
    return store.read("segments")


def product_principal_components(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Project products onto the first two principal components. Publishes `scores` and `directions`."""
    space = PRODUCTS.space(PRODUCTS.entities(spark, source).drop("product_name"))
    projection = fit_projection(space)
    columns = {
        "component": [1, 2],
        "eigenvalue": projection.eigenvalues,
        "direction": list(projection.directions),
    }
    directions = spark.createDataFrame(pa.table(columns))
    scores = projection.apply(space.points.frame).select(
        "product_id", "pc1", "pc2", "explained_share"
    )
    store = Store.at(spark, output, "projection")
    store.commit(
        {"scores": scores, "directions": directions}, scale=asdict(space.scale)
    )
    return store.read("scores")


def segment_rules(
    spark: SparkSession, source: Source, max_rules: int = 32
) -> DataFrame:
    """Learn range rules that predict a product's segment from its unscaled features."""
    segmentation = PRODUCTS.run(spark, source)
    feature_exprs = [
        f"{feature_value(feature, fill=True)} AS {feature}"
        for feature in PRODUCT_FEATURES
    ]
    members = segmentation.points.filter(f"cluster != {OUTLIER}").selectExpr(
        "product_id", *feature_exprs, "cluster"
    )
    return learn_rules(members, PRODUCT_FEATURES, max_rules).withColumnRenamed(
        "size", "n_products"
    )


def predict_segment_from_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each product's segment using only its list price, supplier and category.

    Sold, clustered products are split by ID, with one in five held out as `test` and the rest used as `train`.
    Outliers and unsold products are only scored (role `score`). Publishes the model, its test accuracy and
    the `predictions`.
    """
    tables = open_tables(spark, source)
    store = Store.at(spark, output, "catalog_model")
    catalog = tables.read("products", "category_id").drop("product_name")
    role_expr = f"if(cluster = {OUTLIER} OR order_count = 0, 'score', if(product_id % 5 = 0, 'test', 'train')) AS role"
    labels = PRODUCTS.run(spark, tables).labelled.selectExpr(
        "product_id", role_expr, "cluster"
    )
    products = checkpoint(labels.join(catalog, "product_id"))
    BayesModel.fit(products.filter("role = 'train'"), CATALOG_FEATURES).save(store)

    model = BayesModel.load(store)
    predictions = materialize(
        model.predict(products).select(
            "product_id", "role", "cluster", "predicted_cluster"
        ),
        test_rows="count_if(role = 'test')",
        test_accuracy="avg(if(role = 'test', double(cluster = predicted_cluster), null))",
        commonest_label_accuracy=f"avg(if(role = 'test', double(cluster = {model.commonest_label}), null))",
    )
    store.commit({"predictions": predictions.frame}, **predictions.totals)
    log.info("Catalogue model at %s: %s", store.location, predictions.totals)
    return predictions.frame


def order_outlier_scores(
    spark: SparkSession, source: Source, trees: int = 100, depth: int = 10
) -> DataFrame:
    """Score orders with an isolation forest, an alternative outlier detector that needs no neighbour search.

    Trains on all orders except those with a non-finite amount or unit count, which get a null score.
    """
    is_valid = is_valid_point(ORDER_FEATURES)
    orders = materialize(ORDERS.entities(spark, source), usable=f"count_if({is_valid})")
    valid_orders = Sized(orders.frame.filter(is_valid), orders.totals["usable"])
    scored = IsolationForest.fit(
        valid_orders, "order_id", ORDER_FEATURES, trees, depth
    ).score(valid_orders.frame)
    return scored.unionByName(
        orders.frame.filter(f"NOT {is_valid}"), allowMissingColumns=True
    )
