"""Product features: sale price, sales frequency, quantity and number of customers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoal.features.totals import (
    MEAN_PRICE,
    MEAN_QUANTITY,
    PRICE_TOTALS,
    QUANTITY_TOTALS,
    sum_columns,
)
from shoal.functions.sql import (
    ORDER_YEAR,
    aliased_columns,
    quote_all,
    timestamp_literal,
)
from shoal.operators.changes import apply_changes, get_latest_changes
from shoal.operators.joins import (
    HotKeys,
    fits_broadcast,
    join_size,
    lookup_join,
    lookup_join_materialized,
    repartition_by_keys,
)
from shoal.operators.staging import checkpoint, materialize_if_small, materialize
from shoal.session import MAX_TASK_ROWS, SHUFFLE_TASK_ROWS, size_limit
from shoal.sources.schemas import LINE_KEY

PRODUCT_FEATURES = (
    "avg_price",
    "order_count",
    "avg_quantity_per_order",
    "unique_customers",
)
LINE_TOTALS = {**PRICE_TOTALS, **QUANTITY_TOTALS}
PRODUCT_TOTALS = (*LINE_TOTALS, "order_count", "unique_customers")

# HLL sketches with 2^13 registers take at most 8 kB and have a standard error of about 1.2%.
SKETCH_BITS = 13


@dataclass(frozen=True)
class Demand:
    """Order line statistics: the row count (`lines`) and the products over the per-task row limit (`best_sellers`)."""

    lines: int
    best_sellers: HotKeys

    @classmethod
    def of(cls, lines: DataFrame) -> "Demand":
        """Count the order lines and detect hot product keys from a sample."""
        return cls(
            lines.count(),
            HotKeys.find(
                lines, ["product_id"], size_limit(lines.sparkSession, MAX_TASK_ROWS)
            ),
        )


def join_order_headers(
    lines: DataFrame, headers: DataFrame, how: str = "left"
) -> DataFrame:
    """Join order lines to their order headers on `order_id`."""
    return lookup_join_materialized(lines, headers, ["order_id"], how)


def count_product_orders_and_customers(
    sales: DataFrame,
    by: Sequence[str] = (),
    latest: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
    demand: Demand | None = None,
) -> DataFrame:
    """Compute `order_count` and `unique_customers` per sold product from the output of `join_order_headers`.

    `by` lists extra header columns to group by, and `latest` lists header columns to take the maximum of.
    `totals` defines additional sums and counts over the lines. `demand` only affects partitioning, and is
    cheaper to compute from the lines before the join.

    A window sorts each product's lines by customer and order, and only the first occurrence of each is counted.
    Hot products are salted by order, and their customers are then deduplicated across salts.
    """
    totals = totals or {}
    demand = demand or Demand.of(sales)
    keys = [*by, "product_id"]
    hot_keys = demand.best_sellers
    salted, partition_keys = hot_keys.share_out(sales, ["order_id"], demand.lines)
    sort_cols = quote_all(["customer_id", "order_id", *latest])
    lag_expr = f"lag(struct({sort_cols})) OVER (PARTITION BY {quote_all([*partition_keys, *by])} ORDER BY {sort_cols}) AS _before"
    lagged = salted.selectExpr("*", lag_expr)
    count_aggs = aliased_columns(
        **totals,
        order_count=f"count_if(_before IS DISTINCT FROM struct({sort_cols}))",
        unique_customers="count_if(customer_id IS NOT NULL AND _before.customer_id IS DISTINCT FROM customer_id)",
    )
    max_aggs = aliased_columns(**{column: f"max({column})" for column in latest})
    if not hot_keys.salts:
        return lagged.groupBy(*keys).agg(*count_aggs, *max_aggs)

    sum_aggs = sum_columns([*totals, "order_count"])
    customer_keys = [*keys, "_buyer"]
    partials = lagged.groupBy(
        *keys, "_salt", *aliased_columns(_buyer="if(_salt = 0, null, customer_id)")
    ).agg(*count_aggs, *max_aggs)
    dedup_aggs = aliased_columns(unique_customers="max(unique_customers)")
    deduplicated = (
        repartition_by_keys(partials, customer_keys, demand.lines)
        .groupBy(*customer_keys)
        .agg(*sum_aggs, *dedup_aggs, *max_aggs)
    )
    return deduplicated.groupBy(*keys).agg(
        *sum_aggs, *sum_columns(["unique_customers"]), *max_aggs
    )


def aggregate_product_totals(
    lines: DataFrame, headers: DataFrame, earliest: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the `PRODUCT_TOTALS` and the minimum of each `earliest` column per sold product.

    The lines are scanned twice. The first scan sums prices and quantities, counts the lines, and samples
    them to detect hot products and orders. Only ids go through the large shuffles.
    """
    order_customers = materialize_if_small(headers.select("order_id", "customer_id"))
    min_aggs = aliased_columns(**{column: f"min({column})" for column in earliest})
    max_task_rows = size_limit(lines.sparkSession, MAX_TASK_ROWS)
    tagged_lines = lines.selectExpr(
        "*",
        f"if(rand(0) < {HotKeys.sample_share(max_task_rows)}, order_id, null) AS drawn",
    )
    aggregated = tagged_lines.groupBy("product_id", "drawn").agg(
        *aliased_columns(**LINE_TOTALS, lines="count(*)"), *min_aggs
    )
    partials = materialize(aggregated, lines="coalesce(sum(lines), 0)")
    line_totals = partials.frame.groupBy("product_id").agg(
        *sum_columns(LINE_TOTALS), *min_aggs
    )

    sample = partials.frame.filter("drawn IS NOT NULL").withColumnRenamed(
        "drawn", "order_id"
    )
    demand = Demand(
        partials.totals["lines"],
        HotKeys.in_sample(sample, ["product_id"], max_task_rows, "lines"),
    )
    hot_orders = (
        None
        if fits_broadcast(order_customers)
        else HotKeys.in_sample(sample, ["order_id"], max_task_rows, "lines")
    )
    size = join_size(demand.lines, order_customers.frame)
    sales = lookup_join(
        lines.select("order_id", "product_id"),
        order_customers,
        ["order_id"],
        "left",
        like=hot_orders,
        size=size,
    )
    return line_totals.join(
        count_product_orders_and_customers(sales, demand=demand), "product_id"
    )


def recompute_changed_totals(
    lines: DataFrame,
    headers: DataFrame,
    previous_changes: DataFrame,
    changes: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the latest change per order line and the recomputed totals for products affected by `changes`.

    `previous_changes` holds the changes in effect so far. A product with no remaining lines has null totals.
    """
    changed_products = materialize(changes.select("product_id").distinct())
    combined_changes = lookup_join(
        previous_changes, changed_products, ["product_id"], "semi"
    ).unionByName(changes)
    latest = materialize(
        get_latest_changes(combined_changes, LINE_KEY).select(changes.columns)
    )
    updated_lines = apply_changes(
        checkpoint(lookup_join(lines, changed_products, ["product_id"], "semi")),
        latest,
        LINE_KEY,
    )
    return latest.frame, checkpoint(
        changed_products.frame.join(
            aggregate_product_totals(updated_lines, headers), "product_id", "left"
        )
    )


def features_from_totals(totals: DataFrame) -> DataFrame:
    """Replace the `PRODUCT_TOTALS` columns, which are null for unsold products, with the `PRODUCT_FEATURES`."""
    return totals.selectExpr(
        f"* EXCEPT ({', '.join(PRODUCT_TOTALS)})",
        f"{MEAN_PRICE} AS avg_price",
        "coalesce(order_count, 0) AS order_count",
        f"{MEAN_QUANTITY} AS avg_quantity_per_order",
        "coalesce(unique_customers, 0) AS unique_customers",
    )


def product_features(
    products: DataFrame, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Append the `PRODUCT_FEATURES` to every product, including unsold ones.

    `avg_price` is the mean sale price and `avg_quantity_per_order` the mean quantity. Both are averaged
    per order line and are null if there are no values. `order_count` counts distinct orders, with or
    without a header, and `unique_customers` counts their distinct non-null customers.
    """
    return features_from_totals(
        products.join(aggregate_product_totals(lines, headers), "product_id", "left")
    )


def yearly_product_features(
    products: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Compute features per `order_year` for the products sold that year, excluding orders with a null date."""
    dated_headers = headers.selectExpr(
        "order_id", "customer_id", f"{ORDER_YEAR} AS order_year"
    )
    dated_headers = dated_headers.filter(
        dated_headers.order_year.isNotNull()
        if years is None
        else dated_headers.order_year.isin(list(years))
    )
    sales = join_order_headers(lines, dated_headers, "inner")
    keys = ["order_year", "product_id"]
    demand = Demand.of(lines)
    if demand.lines > size_limit(lines.sparkSession, SHUFFLE_TASK_ROWS):
        totals = count_product_orders_and_customers(
            sales, by=["order_year"], totals=LINE_TOTALS, demand=demand
        )
    else:
        # Small inputs need no repartitioning. Sum them in stored order, as floating-point rounding depends on it.
        distinct_counts = count_product_orders_and_customers(
            sales, by=["order_year"], demand=demand
        )
        totals = (
            sales.groupBy(keys)
            .agg(*aliased_columns(**LINE_TOTALS))
            .join(distinct_counts, keys)
        )
    matched_totals = totals.join(products.select("product_id"), "product_id", "semi")
    return features_from_totals(matched_totals).select(
        "order_year", "product_id", *PRODUCT_FEATURES
    )


def features_with_new_product_flag(
    products: DataFrame, lines: DataFrame, headers: DataFrame, since: str
) -> DataFrame:
    """Compute product features plus `is_new`, true if the product's first line was recorded at or after `since`."""
    totals = aggregate_product_totals(lines, headers, earliest=["recorded_at"])
    features = features_from_totals(
        products.select("product_id").join(totals, "product_id", "left")
    )
    is_new = f"(recorded_at >= {timestamp_literal(since)}) IS TRUE AS is_new"
    return features.selectExpr("product_id", *PRODUCT_FEATURES, is_new)


def monthly_summaries(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Build a bounded-size summary of totals and HLL sketches per product and `recorded_month`."""
    sales = join_order_headers(lines, headers.select("order_id", "customer_id"))
    # Hash the customer id because HLL sketches ignore empty strings.
    customer_hash = "if(customer_id IS NULL, null, xxhash64(customer_id))"
    sketches = aliased_columns(
        order_sketch=f"hll_sketch_agg(order_id, {SKETCH_BITS})",
        customer_sketch=f"hll_sketch_agg({customer_hash}, {SKETCH_BITS})",
    )
    month = aliased_columns(recorded_month="trunc(to_date(recorded_at), 'month')")
    return sales.groupBy("product_id", *month).agg(
        *aliased_columns(**LINE_TOTALS), *sketches
    )


def features_from_summaries(products: DataFrame, summaries: DataFrame) -> DataFrame:
    """Merge monthly summaries into `product_features`, with exact means and approximate distinct counts."""
    estimates = aliased_columns(
        order_count="hll_sketch_estimate(hll_union_agg(order_sketch))",
        unique_customers="hll_sketch_estimate(hll_union_agg(customer_sketch))",
    )
    totals = summaries.groupBy("product_id").agg(*sum_columns(LINE_TOTALS), *estimates)
    return features_from_totals(
        products.select("product_id", "product_name").join(totals, "product_id", "left")
    )


def compute_seasonal_profiles(
    products: DataFrame, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Compute a `profile` for each product with dated orders: its fraction of orders per month, January to December."""
    order_months = headers.filter("order_date IS NOT NULL").selectExpr(
        "order_id", "month(order_date) AS month"
    )
    orders = join_order_headers(
        lines.select("order_id", "product_id"), order_months, "inner"
    ).distinct()
    monthly_fractions = ", ".join(
        f"count_if(month = {month}) / count(*)" for month in range(1, 13)
    )
    profiles = orders.groupBy("product_id").agg(
        *aliased_columns(profile=f"array({monthly_fractions})")
    )
    return profiles.join(products.select("product_id"), "product_id", "semi")
