"""SCD Type 2 history of each product's features and outlier status, updated incrementally from the change feeds.

Run 0 segments the initial extract. Each later run applies one change batch to the stored state: the catalog,
the accumulated order line corrections, and the sales totals per product. A product gets a new version when it
appears in the batch or its outlier status changes. Superseded versions and those of deleted products are closed.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoal.features.products import (
    PRODUCT_FEATURES,
    recompute_changed_totals,
    features_from_totals,
    aggregate_product_totals,
)
from shoal.functions.sql import OUTLIER, timestamp_literal
from shoal.operators.changes import (
    to_tracked_table,
    get_active_rows,
    get_rows_to_upsert,
)
from shoal.operators.staging import checkpoint
from shoal.plans.flows import PRODUCTS
from shoal.sources.schemas import LINE_KEY
from shoal.sources.store import Store, Upsert
from shoal.sources.tables import Source, Tables, open_tables


def product_outlier_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoffs: tuple[str, ...] = ("2026-04-16",),
) -> DataFrame:
    """Backfill the product history, splitting the change feeds into batches at the `cutoffs` timestamps.

    Already committed runs are skipped. A version is valid from `from_run` (inclusive) to `to_run` (exclusive).
    """
    tables = open_tables(spark, source)
    store = Store.at(spark, output, "product_history")
    cutoff_filters = [
        "false",
        *(f"changed_at < {timestamp_literal(cutoff)}" for cutoff in sorted(cutoffs)),
        "true",
    ]
    for run, (previous_filter, current_filter) in enumerate(
        pairwise(cutoff_filters), start=1
    ):
        _apply_change_batch(
            store, tables, run, f"{current_filter} AND NOT {previous_filter}"
        )
    return store.read("history")


def update_outlier_history(
    spark: SparkSession, source: Source, output: str, run: int
) -> DataFrame:
    """Apply the batch currently in the source's two change feeds to the product history as run `run` (1-based).

    Each run is atomic and idempotent: repeating a completed run is a no-op.
    """
    store = Store(spark, output)
    _apply_change_batch(store, open_tables(spark, source), run, "true")
    return store.read("history")


def _apply_change_batch(
    store: Store, tables: Tables, run: int, batch_filter: str
) -> None:
    last_run = store.details.get("run", 0)
    if not 1 <= run <= last_run + 1:
        raise ValueError(
            f"The next run of the history at {store.location} is {last_run + 1}, not {run}"
        )
    if run <= last_run:
        return
    lines = tables.read("order_details")
    headers = tables.read("order_headers")
    product_feed = tables.read("product_changes").filter(batch_filter)
    line_feed = tables.read("order_detail_changes").filter(batch_filter)
    if not store.version:
        catalog = to_tracked_table(tables.read("products", only=["product_id"]))
        state = {
            "catalog": catalog,
            "totals": checkpoint(aggregate_product_totals(lines, headers)),
        }
        store.commit(
            {
                **state,
                "corrections": line_feed.limit(0),
                "history": _build_candidate_versions(**state, run=0),
            },
            run=0,
        )

    catalog_updates = checkpoint(
        get_rows_to_upsert(store.read("catalog"), product_feed, ["product_id"])
    )
    corrections, totals = recompute_changed_totals(
        lines, headers, store.read("corrections"), line_feed
    )
    updates = {"catalog": catalog_updates, "totals": totals}
    state = {
        name: store.read(name).join(df, "product_id", "anti").unionByName(df)
        for name, df in updates.items()
    }
    changed_ids = (
        product_feed.select("product_id")
        .union(line_feed.select("product_id"))
        .distinct()
    )
    changes = {name: Upsert(df, ["product_id"]) for name, df in updates.items()}
    changes["corrections"] = Upsert(corrections, LINE_KEY)
    changes["history"] = _build_scd2_upsert(
        store.read("history"),
        _build_candidate_versions(**state, run=run),
        changed_ids,
        run,
    )
    store.commit(changes, run=run)


def _build_candidate_versions(
    catalog: DataFrame, totals: DataFrame, run: int
) -> DataFrame:
    """Re-segment the catalog and return a candidate version, starting at `run`, for each active product."""
    features = features_from_totals(
        get_active_rows(catalog).select("product_id").join(totals, "product_id", "left")
    )
    validity_exprs = (f"{run} AS from_run", "int(null) AS to_run")
    is_outlier_expr = f"cluster = {OUTLIER} AS is_outlier"
    return PRODUCTS.fit(features).points.selectExpr(
        "product_id", *validity_exprs, *PRODUCT_FEATURES, is_outlier_expr
    )


def _build_scd2_upsert(
    history: DataFrame, candidates: DataFrame, changed_ids: DataFrame, run: int
) -> Upsert:
    """Build an upsert that closes outdated versions and inserts versions for new or changed products."""
    open_versions = history.filter("to_run IS NULL")
    same_status_versions = open_versions.join(
        candidates, ["product_id", "is_outlier"], "semi"
    )
    unchanged_ids = checkpoint(
        same_status_versions.select("product_id").join(
            changed_ids, "product_id", "anti"
        )
    )
    expired_versions, new_versions = (
        df.join(unchanged_ids, "product_id", "anti")
        for df in (open_versions, candidates)
    )
    return Upsert(
        new_versions.unionByName(expired_versions.withColumn("to_run", lit(run))),
        ["product_id", "from_run"],
    )
