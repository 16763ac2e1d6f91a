"""Exact counts of the orders shared by product pairs, for orders of any size.

A regular order adds a bounded number of partners per line, so its pairs are enumerated. A bulk order may
contain much of the catalog, so its pairs never are. Instead, products that appear in exactly the same bulk
orders form an equivalence class with a bitset of those orders. Each order's classes are compared in blocks
of bounded size, and each task reduces the resulting pairs directly to one row per class.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoal.functions.sql import aliased_columns
from shoal.operators.joins import HotKeys, lookup_join, repartition_by_keys
from shoal.operators.staging import Sized, checkpoint, collect_stats, materialize
from shoal.session import MAX_TASKS, SHUFFLE_TASK_ROWS, size_limit

BULK_ORDER_LINES = 1000
BLOCK_CLASSES = 768
TILES_PER_TASK = 256

# Writing this many pairs to a shuffle costs a task about as much as aggregating one row.
PAIRS_PER_ROW = 4

_TILE_KEYS = ["order_id", "left_block", "right_block"]


class ProductClasses(NamedTuple):
    """Equivalence classes of products.

    `members` maps each product to its `class`, identified by the lowest product ID in that class.
    `classes` holds each class's `size`, second-lowest product ID (`second`) and grouping columns.
    """

    members: Sized
    classes: Sized


# Takes the left and right blocks of classes, each pair's row index in each block, and its shared order count.
Reducer = Callable[[pa.Table, pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def split_orders(
    products: DataFrame, lines: DataFrame, bulk_size: int
) -> tuple[Sized, DataFrame | None]:
    """Split the order lines for `products` into regular-order baskets and deduplicated bulk-order lines.

    Each regular order with at least two of the products yields one sorted `basket`, and the total number of
    `pairs` is recorded. Bulk lines include their order's line `count`, and are None if there are no bulk orders.
    """
    known_products = collect_stats(products.select("product_id"))
    orders = _order_sizes(lines, bulk_size)
    num_lines = orders.totals["lines"]
    weight = orders.totals["weight"]
    known_lines = lookup_join(
        lines.select("order_id", "product_id"),
        known_products,
        ["product_id"],
        "semi",
        size=num_lines,
    )
    if not orders.totals["bulk_orders"]:
        return _build_baskets(known_lines, weight), None
    bulk_orders = orders.select("order_id", "count")
    regular_lines, bulk_lines = (
        lookup_join(
            known_lines, bulk_orders, ["order_id"], how, like=lines, size=num_lines
        )
        for how in ("anti", "inner")
    )
    return _build_baskets(regular_lines, weight), checkpoint(bulk_lines.distinct())


def _order_sizes(lines: DataFrame, bulk_size: int) -> Sized:
    """Count the lines in each bulk order. Regular orders are summed under a null ID, with their cost as `weight`."""
    orders = (
        lines.groupBy("order_id")
        .count()
        .groupBy(*aliased_columns(order_id=f"if(count > {bulk_size}, order_id, null)"))
    )
    pair_count_expr = f"(least(count, {bulk_size}) - 1) / 2 * count"
    return materialize(
        orders.agg(
            *aliased_columns(
                count="sum(count)",
                weight=f"ceil(sum(count + {pair_count_expr} / {PAIRS_PER_ROW}))",
            )
        ),
        lines="coalesce(sum(count), 0)",
        weight="coalesce(sum(if(order_id IS NULL, weight, 0)), 0)",
        bulk_orders="count(order_id)",
    )


def _build_baskets(lines: DataFrame, weight: int) -> Sized:
    """Materialize baskets in partitions small enough for one task to enumerate their pairs."""
    baskets = repartition_by_keys(lines, ["order_id"], weight).groupBy("order_id")
    baskets = baskets.agg(
        *aliased_columns(basket="sort_array(collect_set(product_id))")
    ).select("basket")
    pair_count_expr = "coalesce(sum(size(basket) * (size(basket) - 1L) div 2), 0)"
    return materialize(baskets.filter("size(basket) > 1"), pairs=pair_count_expr)


def count_pairs(baskets: Sized, bulk_lines: DataFrame | None) -> DataFrame:
    """Count the shared regular `orders` and `bulk_orders` of each product pair `a < b` that shares a regular order."""
    pairs = _count_basket_pairs(baskets)
    num_pairs = baskets.totals["pairs"]
    if bulk_lines is None:
        return pairs.selectExpr("*", "0 AS bulk_orders")
    joined_df = pairs = checkpoint(pairs)
    orders_by_product = materialize(
        bulk_lines.groupBy("product_id").agg(
            *aliased_columns(held="collect_list(order_id)")
        )
    )
    for side in "ab":
        side_orders = orders_by_product.select(
            f"product_id AS {side}", f"held AS held_{side}"
        )
        joined_df = lookup_join(
            joined_df,
            side_orders,
            [side],
            "left",
            like=pairs,
            size=num_pairs + orders_by_product.rows,
        )
    return joined_df.select(
        *pairs.columns,
        *aliased_columns(
            bulk_orders="nvl(array_size(array_intersect(held_a, held_b)), 0)"
        ),
    )


def _count_basket_pairs(baskets: Sized) -> DataFrame:
    """Count `orders` per product pair, scaling the number of tasks with the number of pairs.

    Few pairs repeat within a task, so map-side aggregation would buffer them all for little benefit.
    It is used only for hot pairs, which have more orders than one task should read.
    """
    spark = baskets.frame.sparkSession
    keys = ["a", "b"]
    count_aggs = aliased_columns(orders="count(*)")
    pairs = _explode_pairs(baskets.frame)
    size = baskets.totals["pairs"]
    rows_per_task = size_limit(spark, SHUFFLE_TASK_ROWS)
    if size <= rows_per_task:
        return pairs.groupBy(keys).agg(*count_aggs)
    # Use at least the session's shuffle partition count, so partitions are no larger than Spark's default.
    size = max(
        size, int(spark.conf.get("spark.sql.shuffle.partitions")) * rows_per_task
    )
    hot_keys = HotKeys.in_sample(
        _explode_pairs(
            baskets.frame.sample(HotKeys.sample_share(rows_per_task), seed=0)
        ),
        keys,
        rows_per_task,
    )
    if not hot_keys.salts:
        return repartition_by_keys(pairs, keys, size).groupBy(keys).agg(*count_aggs)
    regular_pairs, hot_pairs = (
        hot_keys.deal(pairs, keys).filter(condition).select(keys)
        for condition in ("_salt = 0", "_salt > 0")
    )
    return (
        repartition_by_keys(regular_pairs, keys, size)
        .groupBy(keys)
        .agg(*count_aggs)
        .union(hot_pairs.groupBy(keys).agg(*count_aggs))
    )


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    exploded_df = baskets.selectExpr("basket", "posexplode(basket) AS (place, a)")
    return exploded_df.selectExpr(
        "a", "explode(slice(basket, place + 2, size(basket))) AS b"
    )


def group_into_classes(products: DataFrame) -> ProductClasses:
    """Group products that match on every column except `product_id`, including their sorted `orders` list."""
    group_cols = [column for column in products.columns if column != "product_id"]
    # The grouping values can be large, so group by two independent 64-bit hashes of them instead.
    hash_exprs = {
        f"_print{seed}": f"xxhash64({seed}, string(struct({', '.join(group_cols)})))"
        for seed in range(2)
    }
    hashed_df = checkpoint(products.select("*", *aliased_columns(**hash_exprs)))
    class_ids = materialize(
        hashed_df.groupBy(*hash_exprs).agg(*aliased_columns(lowest="min(product_id)"))
    )
    members = materialize(
        lookup_join(
            hashed_df.drop(*group_cols), class_ids, list(hash_exprs)
        ).selectExpr("product_id", "lowest AS class")
    )
    sizes = members.frame.groupBy("class").agg(
        *aliased_columns(size="count(*)", second="min(nullif(product_id, class))")
    )
    return ProductClasses(
        members,
        materialize(
            sizes.join(
                hashed_df.selectExpr("product_id AS class", *group_cols), "class"
            )
        ),
    )


def reduce_class_pairs(classes: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
    """Apply `reducer` to all pairs of distinct classes with overlapping `orders`, once in each direction."""
    class_orders = classes.selectExpr("*", "explode(orders) AS order_id")
    orders = class_orders.groupBy("order_id").agg(
        *aliased_columns(
            blocks=f"if(count(*) > 1, ceil(count(*) / {BLOCK_CLASSES}), 0)"
        )
    )
    orders = materialize(
        orders.filter("blocks > 0"), tiles="coalesce(sum(blocks * blocks), 0)"
    )
    class_orders = lookup_join(class_orders, orders, ["order_id"])
    parallelism = classes.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(parallelism + orders.totals["tiles"] // TILES_PER_TASK, MAX_TASKS)

    def replicate_blocks(side: str, other_side: str) -> DataFrame:
        block_exprs = (
            f"pmod(xxhash64(class), blocks) AS {side}_block",
            f"explode(sequence(0, blocks - 1)) AS {other_side}_block",
        )
        return class_orders.selectExpr(
            "*", *block_exprs, f"{side == 'left'} AS is_left"
        ).drop("blocks", "second")

    def reduce_tile(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["is_left"])
        right = tile.filter(pc.invert(tile["is_left"]))
        common_orders = np.intersect1d(
            *(pc.list_flatten(block["orders"]) for block in (left, right))
        )
        # Deduplicate pairs across orders by counting each only in its lowest shared order ID.
        is_first = left["class"].to_numpy()[:, None] != right["class"].to_numpy()
        for left_bits, right_bits in _bitsets(
            left["orders"],
            right["orders"],
            common_orders[common_orders < tile["order_id"][0].as_py()],
        ):
            is_first &= (left_bits[:, None] & right_bits) == 0
        a, b = np.nonzero(is_first)
        return reducer(
            left,
            right,
            a,
            b,
            count_shared_orders(left["orders"], right["orders"], a, b),
        )

    tiles = (
        replicate_blocks("left", "right")
        .unionByName(replicate_blocks("right", "left"))
        .repartition(num_tasks, *_TILE_KEYS)
    )
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(reduce_tile, schema)


def count_shared_orders(
    left: pa.ChunkedArray, right: pa.ChunkedArray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the orders common to the lists `left[a]` and `right[b]` for each index pair."""
    shared = np.zeros(len(a), np.int32)
    for left_bits, right_bits in _bitsets(
        left, right, np.intersect1d(pc.list_flatten(left), pc.list_flatten(right))
    ):
        shared += np.bitwise_count(left_bits[a] & right_bits[b])
    return shared


def _bitsets(
    left: pa.ChunkedArray, right: pa.ChunkedArray, orders: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Return (left, right) membership bitsets for each chunk of 64 `orders`, with one 64-bit word per list."""

    def encode_bitsets(order_lists: pa.ChunkedArray) -> np.ndarray:
        positions = pc.index_in(
            pc.list_flatten(order_lists), pa.array(orders, pa.int64())
        )
        row_indices = pc.list_parent_indices(order_lists).filter(positions.is_valid())
        positions = positions.drop_null().to_numpy()
        bits = np.zeros((-(-len(orders) // 64), len(order_lists)), np.uint64)
        word_indices = (positions >> 6).astype(np.int64) * len(
            order_lists
        ) + row_indices.to_numpy()
        np.add.at(
            bits.ravel(),
            word_indices,
            np.uint64(1) << (positions & 63).astype(np.uint64),
        )
        return bits

    return zip(encode_bitsets(left), encode_bitsets(right), strict=True)
