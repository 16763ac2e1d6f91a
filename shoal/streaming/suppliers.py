"""Incrementally update supplier features as products are added, repriced, reassigned or deleted."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoal.features.suppliers import (
    features_from_offers,
    aggregate_product_sales,
    supplier_features,
)
from shoal.functions.sql import aliased_columns
from shoal.operators.changes import (
    to_tracked_table,
    get_active_rows,
    get_rows_to_upsert,
)
from shoal.operators.joins import lookup_join
from shoal.operators.staging import checkpoint, collect_stats, materialize
from shoal.sources.ranged import RangedTable, Ranges
from shoal.sources.store import Change, Store, Upsert
from shoal.streaming.runner import StreamOptions, QueryChain, read_file_stream, start


def start_supplier_features(
    suppliers: DataFrame,
    products: DataFrame,
    lines: DataFrame,
    changes_folder: str,
    output_path: str,
    options: StreamOptions = StreamOptions(),
) -> QueryChain:
    """Start a stream that maintains the `catalog` and `features` tables from the product change feed.

    Order lines are read only on the first run, and stored as totals and distinct orders range-partitioned by product.
    Each batch reads totals for the affected suppliers, and orders only for those that gain or lose a product.
    The catalog tracks each product's latest change, so the feed may contain out-of-order and duplicate events.
    """
    store = Store(products.sparkSession, output_path)
    if not store.version:
        ranges = Ranges.of(collect_stats(lines.select("product_id")), "product_id")
        tables = {
            "catalog": to_tracked_table(products),
            "features": supplier_features(suppliers, products, lines),
            "product_sales": ranges.stored(aggregate_product_sales(lines)),
            "product_orders": ranges.stored(
                lines.select("product_id", "order_id").distinct()
            ),
        }
        store.commit(tables, product_ranges=asdict(ranges))
    sales, orders = (
        RangedTable.open(store, name, "product_ranges")
        for name in ("product_sales", "product_orders")
    )

    def compute_changes(batch: DataFrame) -> dict[str, Change]:
        catalog = store.read("catalog")
        batch_product_ids = materialize(batch.select("product_id").distinct())
        existing_rows = checkpoint(
            lookup_join(catalog, batch_product_ids, ["product_id"], "semi")
        )
        updates = materialize(get_rows_to_upsert(existing_rows, batch, ["product_id"]))
        affected_suppliers = materialize(
            _affected_suppliers(
                existing_rows.join(updates.frame, "product_id", "semi"), updates.frame
            )
        )

        updated_catalog = lookup_join(
            catalog, updates.select("product_id"), ["product_id"], "anti"
        ).unionByName(updates.frame)
        prices = get_active_rows(updated_catalog).select(
            "product_id", "supplier_id", "unit_price"
        )
        offers = materialize(
            lookup_join(prices, affected_suppliers, ["supplier_id"], like=catalog)
        )
        offers_to_recount = offers.derive(
            offers.frame.filter("has_new_range").select("product_id", "supplier_id")
        )
        previous_features = lookup_join(
            store.read("features"), affected_suppliers, ["supplier_id"]
        ).selectExpr(
            "supplier_id",
            "company_name",
            "if(has_new_range, 0, customer_count) AS kept_count",
        )
        features = features_from_offers(
            previous_features,
            offers.frame.join(sales.near(offers.frame), "product_id", "left"),
            lookup_join(
                orders.near(offers_to_recount.frame), offers_to_recount, ["product_id"]
            ),
        )
        features = features.withColumn(
            "customer_count", expr("customer_count + kept_count")
        ).drop("kept_count")
        return {
            "catalog": Upsert(updates.frame, ["product_id"]),
            "features": Upsert(features, ["supplier_id"]),
        }

    change_feed = read_file_stream(
        store.spark, changes_folder, options, "product_changes"
    )
    return start(change_feed, store, "append", compute_changes, options)


def _affected_suppliers(replaced_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the old and new suppliers of changed products. `has_new_range` flags those that gain or lose a product."""
    offers = (
        get_active_rows(replaced_rows.unionByName(updates))
        .groupBy("supplier_id", "product_id")
        .count()
    )
    return (
        offers.filter("supplier_id IS NOT NULL")
        .groupBy("supplier_id")
        .agg(*aliased_columns(has_new_range="min(count) = 1"))
    )
