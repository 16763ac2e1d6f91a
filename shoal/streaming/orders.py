"""Sessionize streaming order lines into bursts, and alert on outliers relative to historical orders.

Open bursts are stored in a published table with one row per order, hour bucket and product. As a result, a batch
never rereads earlier input files, a very large order is distributed across many tasks, and no line is dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from shoal.features.orders import ORDER_FEATURES, order_features
from shoal.functions.sql import LINE_AMOUNT, OUTLIER, aliased_columns, timestamp_literal
from shoal.operators.joins import lookup_join
from shoal.operators.model import DensityModel
from shoal.operators.staging import Sized, checkpoint, materialize
from shoal.plans.flows import ORDERS
from shoal.sources.schemas import get_schema
from shoal.sources.store import Append, Change, Replace, Store
from shoal.streaming.runner import (
    StreamOptions,
    QueryChain,
    empty_frame,
    read_file_stream,
    read_clock,
    start,
)

_SESSION_GAP = "INTERVAL 1 HOUR"
_BURST_SCHEMA = """order_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, last_hour bigint,
    amount double, units double, product_count bigint, is_outlier boolean"""
_ITEM_SCHEMA = """order_id bigint, hour bigint, product_id bigint,
    first_at timestamp_ntz, last_at timestamp_ntz, amount double, units double"""
_TIME_RANGE_AGGS = {"first_at": "min(first_at)", "last_at": "max(last_at)"}
_BURST_AGGS = {
    "last_hour": "max(hour)",
    "amount": "coalesce(sum(amount), 0)",
    "units": "coalesce(sum(units), 0)",
    "product_count": "count(DISTINCT product_id)",
}


def fit_order_model(historical_lines: DataFrame, output_path: str) -> None:
    """Cluster historical orders and save the model used by `start_order_alerts`."""
    spark = historical_lines.sparkSession
    fit_result = ORDERS.fit(order_features(historical_lines))
    DensityModel.of(fit_result).save(f"{output_path}/model")
    line_schema = get_schema("order_details", "recorded_at")
    schemas = {
        "bursts": _BURST_SCHEMA,
        "alerts": _BURST_SCHEMA,
        "open_items": _ITEM_SCHEMA,
        "late_lines": line_schema,
    }
    Store(spark, output_path).commit(
        {table: empty_frame(spark, schema) for table, schema in schemas.items()},
        **fit_result.facts,
    )


def start_order_alerts(
    spark: SparkSession,
    lines_folder: str,
    output_path: str,
    options: StreamOptions = StreamOptions(),
) -> QueryChain:
    """Start a stream that appends every closed burst to `bursts`, and also appends outliers to `alerts`.

    A burst is a session of an order's lines with no gap longer than one hour. It closes once event time
    passes its end by that gap plus the allowed lateness, and is an outlier if no core point of the model is
    within `eps`. A late line still forms its own burst, unless it belongs to one that has already been
    emitted, in which case it is written to `late_lines`.
    """
    store = Store(spark, output_path)
    model = DensityModel.load(spark, f"{output_path}/model")

    def compute_changes(batch: DataFrame) -> dict[str, Change]:
        lines = _flag_late_lines(batch, store.read("bursts"))
        items = _merge_open_items(store.read("open_items"), lines.filter("NOT is_late"))
        sessionized_items = lookup_join(
            items.frame,
            _burst_time_ranges(items.frame),
            ["order_id", "hour"],
            null_safe=True,
        )
        is_closed = f"ended_at + {_SESSION_GAP} + INTERVAL '{options.lateness}' < {timestamp_literal(items.totals['newest'])}"

        closed_items = sessionized_items.filter(f"order_id IS NOT NULL AND {is_closed}")
        bursts = closed_items.groupBy("order_id", "started_at", "ended_at").agg(
            *aliased_columns(**_BURST_AGGS)
        )
        labeled_bursts = model.assign(bursts).selectExpr(
            *bursts.columns, f"cluster = {OUTLIER} AS is_outlier"
        )
        return {
            "bursts": Append(labeled_bursts),
            "alerts": Append(labeled_bursts.filter("is_outlier")),
            "open_items": Replace(
                sessionized_items.filter(f"NOT {is_closed}").select(items.frame.columns)
            ),
            "late_lines": Append(lines.filter("is_late").select(batch.columns)),
        }

    # Clock heartbeats are lines with a null order ID. The latest line always stays open, preserving the max event time.
    line_stream = read_file_stream(
        spark, lines_folder, options, "order_details", "recorded_at"
    )
    line_stream = line_stream.unionByName(
        read_clock(spark, output_path), allowMissingColumns=True
    )
    return start(line_stream, store, "append", compute_changes, options)


def read_bursts(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the closed bursts, numbered from 1 within each order. An order has at most one burst per hour."""
    burst_number_expr = (
        "row_number() OVER (PARTITION BY order_id ORDER BY started_at) AS burst"
    )
    return (
        Store(spark, output_path)
        .read("bursts")
        .selectExpr("order_id", burst_number_expr, *ORDER_FEATURES, "is_outlier")
    )


def _epoch_hour_expr(timestamp_column: str) -> str:
    """Build a SQL expression converting a `timestamp_ntz` column to whole hours since the Unix epoch."""
    return f"(unix_date(to_date({timestamp_column})) * 24L + hour({timestamp_column}))"


def _flag_late_lines(lines: DataFrame, emitted_bursts: DataFrame) -> DataFrame:
    """Add the `hour` bucket and an `is_late` flag for lines within an hour of an emitted burst of the same order."""
    lines = lines.selectExpr("*", f"{_epoch_hour_expr('recorded_at')} AS hour")
    # Predicate pushdown skips older bursts using Parquet statistics. For an on-time batch, it skips every burst.
    recent_bursts = emitted_bursts.filter(
        f"last_hour >= {lines.selectExpr('min(hour) - 1').first()[0]}"
    )
    burst_hours = recent_bursts.selectExpr(
        "*",
        f"explode(sequence({_epoch_hour_expr('started_at')} - 1, last_hour + 1)) AS hour",
    )
    bursts_by_hour = materialize(
        burst_hours.groupBy("order_id", "hour").agg(
            *aliased_columns(bursts="collect_list(struct(started_at, ended_at))")
        )
    )
    if not bursts_by_hour.rows:
        return lines.selectExpr("*", "false AS is_late")
    is_late = f"exists(bursts, burst -> recorded_at BETWEEN burst.started_at - {_SESSION_GAP} AND burst.ended_at + {_SESSION_GAP})"
    joined = lookup_join(lines, bursts_by_hour, ["order_id", "hour"], "left")
    return checkpoint(
        joined.selectExpr(*lines.columns, f"{is_late} IS TRUE AS is_late")
    )


def _merge_open_items(open_items: DataFrame, lines: DataFrame) -> Sized:
    new_items = lines.selectExpr(
        "order_id",
        "hour",
        "product_id",
        "recorded_at",
        "recorded_at",
        LINE_AMOUNT,
        "quantity",
    )
    grouped_items = open_items.union(new_items).groupBy(
        "order_id", "hour", "product_id"
    )
    return materialize(
        grouped_items.agg(
            *aliased_columns(
                **_TIME_RANGE_AGGS, amount="sum(amount)", units="sum(units)"
            )
        ),
        newest="max(last_at)",
    )


def _burst_time_ranges(items: DataFrame) -> Sized:
    """Return the burst's `started_at` and `ended_at` per order and hour bucket. A session gap cannot fit in one bucket."""
    window_spec = "PARTITION BY order_id ORDER BY hour"
    hours = items.groupBy("order_id", "hour").agg(*aliased_columns(**_TIME_RANGE_AGGS))
    hours = hours.selectExpr(
        "*",
        f"if(first_at <= lag(last_at) OVER ({window_spec}) + {_SESSION_GAP}, null, first_at) AS start",
    )
    hours = hours.selectExpr("*", f"max(start) OVER ({window_spec}) AS started_at")
    ended_at = "max(last_at) OVER (PARTITION BY order_id, started_at) AS ended_at"
    return materialize(hours.selectExpr("order_id", "hour", "started_at", ended_at))
