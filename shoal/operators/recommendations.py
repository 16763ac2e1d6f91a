"""Recommend the most popular products in each customer's market that they have not purchased."""

from pyspark.sql import DataFrame

from shoal.functions.sql import aliased_columns
from shoal.operators.joins import (
    HotKeys,
    grouping_size,
    lookup_join,
    repartition_by_keys,
)
from shoal.operators.ordering import with_row_numbers, top_rows
from shoal.operators.staging import Sized, checkpoint, materialize

_WORD_BITS = 64


def recommend_popular_products(
    customers: DataFrame,
    purchases: DataFrame,
    count: int,
    hot_products: HotKeys | None = None,
    size: int = 0,
) -> DataFrame:
    """Return each customer's top `count` unpurchased products, by market `n_buyers` descending, then id ascending.

    `customers` has `customer_id` and an integer `market`; `purchases` has both plus `product_id`.
    To avoid joining customers to every product in their market, products are ranked per market and each
    customer's purchases are encoded as a sparse bitmap over the ranks. The first unset bits are the recommendations.
    `hot_products` and `size`, the hot keys and row count of `purchases`, only affect partitioning.
    """
    purchases = purchases.select("customer_id", "market", "product_id")
    if hot_products is not None:
        purchases, _ = hot_products.share_out(
            purchases, (), grouping_size(size, purchases)
        )
    distinct_purchases = materialize(purchases.distinct())
    buyer_counts = _count_buyers(distinct_purchases.frame).selectExpr(
        "*", "-n_buyers AS descending"
    )
    ranking = materialize(
        with_row_numbers(
            materialize(buyer_counts), ["descending", "product_id"], "place", ["market"]
        ).drop("descending")
    )

    # Candidate words are generated from existing ones, so give every customer an all-ones sentinel word at index -1.
    bitmaps = _candidate_bitmaps(
        distinct_purchases.select("customer_id", "market", "product_id"), ranking, count
    )
    bitmaps = bitmaps.union(customers.selectExpr("customer_id", "market", "-1L", "-1L"))
    # Most customers end up with about three words, each of which yields `count` candidates to sort.
    words = (
        repartition_by_keys(bitmaps, ["customer_id"], 3 * count * customers.count())
        .selectExpr("*", f"explode(sequence(0, {-(-count // _WORD_BITS)})) AS ahead")
        .groupBy(
            "customer_id",
            "market",
            *aliased_columns(first_place=f"(word + ahead) * {_WORD_BITS}"),
        )
        .agg(*aliased_columns(taken="bit_or(if(ahead = 0, bits, 0))"))
    )
    unset_bits_expr = f"slice(filter(sequence(0, {_WORD_BITS - 1}), bit -> getbit(taken, bit) = 0), 1, {count})"
    candidates = top_rows(
        words.filter("taken != -1"), ["customer_id"], "first_place", count
    ).selectExpr(
        "customer_id",
        "market",
        f"explode(transform({unset_bits_expr}, bit -> first_place + bit)) AS place",
    )
    recommendations = materialize(
        top_rows(candidates, ["customer_id"], "place", count),
        last="coalesce(max(place), 0)",
    )
    top_products = materialize(
        ranking.frame.filter(f"place <= {recommendations.totals['last']}")
    )
    return lookup_join(recommendations.frame, top_products, ["market", "place"]).select(
        "customer_id", "rank", "product_id", "n_buyers"
    )


def _count_buyers(purchases: DataFrame) -> DataFrame:
    """Compute `n_buyers` per market and product. Purchases must be distinct, except across a hot key's `_salt` values."""
    keys = ["market", "product_id"]
    if "_salt" not in purchases.columns:
        return purchases.groupBy(keys).agg(*aliased_columns(n_buyers="count(*)"))
    partial_counts = purchases.groupBy(
        *keys,
        *aliased_columns(
            is_dealt="_salt > 0", buyer="if(_salt > 0, customer_id, null)"
        ),
    ).count()
    return partial_counts.groupBy(keys).agg(
        *aliased_columns(n_buyers="coalesce(sum(if(is_dealt, 1, count)), 0)")
    )


def _candidate_bitmaps(purchases: Sized, ranking: Sized, count: int) -> DataFrame:
    """Build bitmaps of the purchases that can affect a customer's top `count` recommendations.

    A customer who bought at most 64 of their market's top `count + 64` products gets all recommendations from
    that set. Only the purchases of the remaining heavy buyers are joined to the rest of the ranking.
    """
    is_top_ranked = f"place < {count + _WORD_BITS}"
    top_bitmaps = checkpoint(
        _purchase_bitmaps(purchases, materialize(ranking.frame.filter(is_top_ranked)))
    )
    purchase_counts = top_bitmaps.groupBy("customer_id").agg(
        *aliased_columns(taken="sum(bit_count(bits))")
    )
    heavy_buyers = materialize(
        purchase_counts.filter(f"taken > {_WORD_BITS}").select("customer_id")
    )
    if not heavy_buyers.rows:
        return top_bitmaps
    heavy_buyer_purchases = materialize(
        lookup_join(
            purchases.frame,
            heavy_buyers,
            ["customer_id"],
            "semi",
            null_safe=True,
            size=purchases.rows,
        )
    )
    return top_bitmaps.union(
        _purchase_bitmaps(
            heavy_buyer_purchases,
            ranking.derive(ranking.frame.filter(f"NOT {is_top_ranked}")),
        )
    )


def _purchase_bitmaps(purchases: Sized, ranking: Sized) -> DataFrame:
    """Encode the ranks of each customer's purchased products as `bits`, with one row per 64-bit `word`."""
    ranked_purchases = lookup_join(
        purchases.frame,
        ranking,
        ["market", "product_id"],
        size=purchases.rows + ranking.rows,
    )
    words = ranked_purchases.groupBy(
        "customer_id", "market", *aliased_columns(word=f"place div {_WORD_BITS}")
    )
    return words.agg(
        *aliased_columns(bits=f"bit_or(shiftleft(1L, int(place % {_WORD_BITS})))")
    )
