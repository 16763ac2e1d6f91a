"""Exact product co-occurrence statistics for orders of any size.

Bulk orders are split into size tiers, largest first. A tier's product classes depend only on orders in
that tier and above, so smaller orders never fragment the classes of a very large one. Each tier, and
finally the regular orders, contributes a delta to the counts from the larger tiers.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoal.functions.sql import aliased_columns
from shoal.operators.bulk_orders import (
    BULK_ORDER_LINES,
    group_into_classes,
    count_pairs,
    reduce_class_pairs,
    count_shared_orders,
    split_orders,
)
from shoal.operators.joins import lookup_join
from shoal.operators.staging import materialize

TIER_GROWTH = 4

# Partner count deltas for a pair that already co-occurs in `earlier` orders and gains `shared` more.
_NEW_PARTNER = "bigint(earlier = 0)"
_NEW_ONE_OFF = "(bigint(earlier + shared = 1) - bigint(earlier = 1))"


def partner_statistics(
    products: DataFrame, lines: DataFrame, bulk_size: int = BULK_ORDER_LINES
) -> DataFrame:
    """Summarize each product's partners: the other known products that appear in an order with it.

    `n_partners` counts all partners and `one_off_partners` counts those sharing exactly one order.
    `top_partner_id` is the most frequent partner, with ties broken by lowest ID. `bulk_size` affects only
    the counting strategy, never the result.
    """
    baskets, bulk_lines = split_orders(products, lines, bulk_size)
    deltas = [
        _count_basket_partners(baskets.frame),
        _correct_repeated_pair_counts(count_pairs(baskets, bulk_lines)),
    ]
    if bulk_lines is not None:
        tiered_lines = bulk_lines.selectExpr(
            "*", f"floor(log({TIER_GROWTH}, count / {bulk_size})) AS tier"
        )
        deltas += [
            _count_tier_partners(tiered_lines, tier)
            for tier in tiered_lines.selectExpr("collect_set(tier)").first()[0]
        ]

    totals = products.select("product_id").join(
        _aggregate_partner_counts(reduce(DataFrame.unionByName, deltas)),
        "product_id",
        "left",
    )
    return totals.selectExpr(
        "product_id",
        "coalesce(partners, 0) AS n_partners",
        "coalesce(one_offs, 0) AS one_off_partners",
        "try_divide(one_offs, partners) AS one_off_share",
        "partner AS top_partner_id",
        "coalesce(orders, 0) AS top_partner_orders",
    )


def _aggregate_partner_counts(deltas: DataFrame) -> DataFrame:
    # The first, larger aggregation uses only numeric buffers, so Spark can hash aggregate without sorting.
    sum_aggs = aliased_columns(partners="sum(partners)", one_offs="sum(one_offs)")
    by_frequency = deltas.groupBy("product_id", "orders").agg(
        *sum_aggs, *aliased_columns(partner="min(partner)")
    )
    top_partner_aggs = aliased_columns(
        partner="max_by(partner, orders)", orders="max(orders)"
    )
    return by_frequency.groupBy("product_id").agg(*sum_aggs, *top_partner_aggs)


def _count_basket_partners(baskets: DataFrame) -> DataFrame:
    """Compute count deltas for regular orders, assuming every other product in a basket is a new one-off partner."""
    return baskets.selectExpr("basket", "explode(basket) AS product_id").selectExpr(
        "product_id",
        "if(product_id = basket[0], basket[1], basket[0]) AS partner",
        "1L AS orders",
        "size(basket) - 1L AS partners",
        "size(basket) - 1L AS one_offs",
    )


def _correct_repeated_pair_counts(pairs: DataFrame) -> DataFrame:
    """Compute deltas that correct the overcount from `_count_basket_partners` for pairs sharing multiple orders."""
    repeated_pairs = pairs.withColumnsRenamed(
        {"orders": "shared", "bulk_orders": "earlier"}
    ).filter("earlier + shared > 1")
    return repeated_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (product_id, partner)",
        "earlier + shared AS orders",
        f"{_NEW_PARTNER} - shared AS partners",
        f"{_NEW_ONE_OFF} - shared AS one_offs",
    )


def _count_tier_partners(tiered_lines: DataFrame, tier: int) -> DataFrame:
    """Compute one tier's count deltas per product, covering partners in its own class and in other classes."""
    order_list_exprs = {
        name: f"sort_array(collect_list(if(tier {op} {tier}, order_id, null)))"
        for name, op in (("orders", "="), ("larger_orders", ">"))
    }
    members, classes = group_into_classes(
        tiered_lines.groupBy("product_id")
        .agg(*aliased_columns(**order_list_exprs))
        .filter("size(orders) > 0")
    )

    class_stats = classes.select(
        "class",
        "size",
        "second",
        "size(orders) AS shared",
        "size(larger_orders) AS earlier",
    )
    intra_class_df = lookup_join(members.frame, class_stats, ["class"]).filter(
        "size > 1"
    )
    intra_class_df = intra_class_df.selectExpr(
        "product_id",
        "if(product_id = class, second, class) AS partner",
        "bigint(earlier + shared) AS orders",
        f"(size - 1) * {_NEW_PARTNER} AS partners",
        f"(size - 1) * {_NEW_ONE_OFF} AS one_offs",
    )
    class_deltas = _aggregate_partner_counts(
        reduce_class_pairs(
            classes.frame,
            _count_tile_partners,
            ", ".join(f"{column} bigint" for column in intra_class_df.columns),
        )
    )
    inter_class_df = lookup_join(
        members.frame,
        materialize(class_deltas.withColumnRenamed("product_id", "class")),
        ["class"],
    )
    return intra_class_df.unionByName(inter_class_df.drop("class"))


def _count_tile_partners(
    left: pa.Table, right: pa.Table, a: np.ndarray, b: np.ndarray, shared: np.ndarray
) -> pa.Table:
    """Reduce class pairs to one row of count deltas per left class. The pairs must be sorted by `a`."""
    prior_shared = count_shared_orders(
        left["larger_orders"], right["larger_orders"], a, b
    )
    total_shared = prior_shared + shared
    sizes = right["size"].to_numpy()[b]
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    max_shared = np.maximum.reduceat(total_shared, starts)
    is_top = total_shared == np.repeat(max_shared, np.diff(starts, append=len(a)))
    top_partners = np.where(
        is_top, right["class"].to_numpy()[b], np.iinfo(np.int64).max
    )
    return pa.table(
        {
            "product_id": left["class"].to_numpy()[a[starts]],
            "partner": np.minimum.reduceat(top_partners, starts),
            "orders": max_shared.astype(np.int64),
            "partners": np.add.reduceat(sizes * (prior_shared == 0), starts),
            "one_offs": np.add.reduceat(
                sizes * ((total_shared == 1).view(np.int8) - (prior_shared == 1)),
                starts,
            ),
        }
    )
