"""Jobs that refresh stored results incrementally.

Each job performs an initial load from the extract if its output does not exist yet, then
applies subsequent changes. Jobs are idempotent: rerunning on the same input changes no rows.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoal.errors import DataError
from shoal.features.products import (
    PRODUCT_FEATURES,
    recompute_changed_totals,
    features_from_totals,
    features_with_new_product_flag,
    product_features,
)
from shoal.features.suppliers import SUPPLIER_FEATURES, supplier_features
from shoal.functions.sql import OUTLIER
from shoal.operators.changes import (
    apply_changes,
    to_tracked_table,
    get_latest_changes,
    get_active_rows,
    get_rows_to_upsert,
)
from shoal.operators.dbscan import extend_clusters
from shoal.operators.model import DensityModel
from shoal.operators.scaling import Scale, prepare_features
from shoal.operators.staging import checkpoint, materialize
from shoal.plans.flows import PRODUCTS, SUPPLIERS
from shoal.session import run_concurrently, unique_folder_path
from shoal.sources.schemas import LINE_KEY
from shoal.sources.store import Append, Store, Upsert
from shoal.sources.tables import Source, open_tables

NEW_SINCE = "2025-01-01"

_OUTLIER_STATUS = f"""CASE
    WHEN cluster = {OUTLIER} THEN if(old_cluster = {OUTLIER}, 'still_outlier', 'new_outlier')
    ELSE if(old_cluster = {OUTLIER}, 'former_outlier', 'clustered')
END AS status"""


def merge_product_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the product change feed into the stored `catalog` without a new extract.

    The feed may be cumulative or incremental.
    """
    tables = open_tables(spark, source)
    changes = tables.read("product_changes")
    store = Store.at(spark, output, "catalog")
    if not store.version:
        store.commit(
            {"catalog": to_tracked_table(tables.read("products", "category_id"))}
        )

    updates = materialize(
        get_rows_to_upsert(store.read("catalog"), changes, ["product_id"])
    )
    if updates.rows:
        store.commit({"catalog": Upsert(updates.frame, ["product_id"])})
    return get_active_rows(store.read("catalog"))


def refresh_product_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Recompute and upsert the stored `features` only for products whose order lines changed.

    Applied `corrections` are also stored, so the feed may be cumulative or incremental.
    """
    tables = open_tables(spark, source)
    products, lines, headers = PRODUCTS.read(tables)
    changes = tables.read("order_detail_changes")
    store = Store.at(spark, output, "product_features")
    if not store.version:
        features = product_features(products, lines, headers).selectExpr(
            "*", "false AS touched"
        )
        store.commit({"features": features, "corrections": changes.limit(0)})

    corrections, totals = recompute_changed_totals(
        lines, headers, store.read("corrections"), changes
    )
    features = features_from_totals(products.join(totals, "product_id")).selectExpr(
        "*", "true AS touched"
    )
    store.commit(
        {
            "features": Upsert(features, ["product_id"]),
            "corrections": Upsert(corrections, LINE_KEY),
        }
    )
    return store.read("features")


def refresh_supplier_segments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Re-segment suppliers after catalogue changes and report changes in outlier status.

    Each run is upserted into `labels` and appended to `history`, numbered from 1. Applied `changes` are
    also stored, so the feed may be incremental. The run is skipped if the fingerprints of the changes
    and all source tables match those of the previous run.
    """
    tables = open_tables(spark, source)
    store = Store.at(spark, output, "supplier_labels")
    suppliers, products, lines = SUPPLIERS.read(tables)
    feed = tables.read("product_changes").drop("product_name", "category_id")
    latest_changes = materialize(
        get_latest_changes(
            feed.unionByName(store.read("changes")) if store.version else feed,
            ["product_id"],
        )
    )
    inputs = (suppliers.select("supplier_id"), products, lines, latest_changes.frame)
    fingerprints = run_concurrently(
        spark, *(partial(_fingerprint, table) for table in inputs)
    )
    if store.details.get("fingerprints") == fingerprints:
        return store.read("labels")

    def compute_labels(catalog: DataFrame) -> DataFrame:
        return SUPPLIERS.fit(
            supplier_features(suppliers.select("supplier_id"), catalog, lines)
        ).labelled

    old_labels, new_labels = run_concurrently(
        spark,
        lambda: store.read("labels") if store.version else compute_labels(products),
        lambda: compute_labels(
            checkpoint(apply_changes(products, latest_changes, ["product_id"]))
        ),
    )
    if not store.version:
        _record_supplier_run(
            store, old_labels, old_labels, latest_changes.frame.limit(0), None
        )
    _record_supplier_run(
        store, new_labels, old_labels, latest_changes.frame, fingerprints
    )
    return store.read("labels")


def assign_new_products(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: str = NEW_SINCE,
) -> DataFrame:
    """Assign products first sold since the given date to clusters, using a model fitted on existing products.

    Publishes the `assignments` alongside the saved model, which later runs reuse without refitting.
    """
    features = _features_with_novelty(spark, source, since)
    new_products = prepare_features(
        features.filter("is_new"), "product_id", PRODUCT_FEATURES
    )
    location = output or unique_folder_path(spark, "product_model")
    if not Store(spark, location).version:
        DensityModel.of(PRODUCTS.fit(features.filter("NOT is_new"))).save(location)

    assignments = DensityModel.load(spark, location).assign(
        new_products, with_distance=True
    )
    store = Store(spark, location)
    store.commit(
        {"assignments": assignments.select("product_id", "cluster", "core_distance")}
    )
    return store.read("assignments")


def extend_product_clusters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: str = NEW_SINCE,
    eps: float = 0.05,
    min_samples: int = 5,
) -> DataFrame:
    """Add products first sold since the given date to a stored clustering. Clusters may grow, form or merge.

    The scaling parameters, `eps` and `min_samples` are fixed by the initial fit on existing products.
    """
    features = _features_with_novelty(spark, source, since)
    store = Store.at(spark, output, "product_clusters")
    if not store.version:
        baseline = PRODUCTS.fit(features.filter("NOT is_new"), eps, min_samples)
        if not baseline.space.points.rows:
            raise DataError(
                f"All products are new since {since}, so there is no clustering to extend"
            )
        points = baseline.points.drop("_id", *PRODUCT_FEATURES).selectExpr(
            "*", "false AS is_new", "cluster AS old_cluster"
        )
        store.commit(
            {"points": points},
            scale=asdict(baseline.space.scale),
            eps=eps,
            min_samples=min_samples,
        )

    scale = Scale(**store.details["scale"])
    stored = store.read("points")
    new_products = features.join(stored.select("product_id"), "product_id", "anti")
    new_points = materialize(
        scale.apply(new_products).selectExpr("*", "bigint(null) AS old_cluster")
    )
    if new_points.rows:
        dbscan_params = store.details["eps"], store.details["min_samples"]
        store.commit(
            {
                "points": extend_clusters(
                    stored,
                    new_points.frame,
                    "product_id",
                    scale.columns,
                    *dbscan_params,
                )
            }
        )
    return store.read("points").select("product_id", "is_new", "old_cluster", "cluster")


def _fingerprint(table: DataFrame) -> str:
    """Sum the row hashes into a checksum that ignores row order but is sensitive to duplicates and null positions."""
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in table.columns)
    return str(
        table.selectExpr(f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))").first()[0]
    )


def _record_supplier_run(
    store: Store,
    labels: DataFrame,
    earlier: DataFrame,
    changes: DataFrame,
    fingerprints: list[str] | None,
) -> None:
    joined = labels.join(
        earlier.selectExpr("supplier_id", "cluster AS old_cluster"),
        "supplier_id",
        "left",
    )
    current = joined.selectExpr(
        "supplier_id", *SUPPLIER_FEATURES, "old_cluster", "cluster", _OUTLIER_STATUS
    )
    history = labels.selectExpr(f"{store.version + 1} AS run", "*")
    tables = {
        "labels": Upsert(current, ["supplier_id"]),
        "history": Append(history),
        "changes": changes,
    }
    store.commit(tables, fingerprints=fingerprints)


def _features_with_novelty(
    spark: SparkSession, source: Source, since: str
) -> DataFrame:
    tables = open_tables(spark, source)
    lines = tables.read("order_details", "recorded_at")
    return checkpoint(
        features_with_new_product_flag(
            tables.read("products"), lines, tables.read("order_headers"), since
        )
    )
