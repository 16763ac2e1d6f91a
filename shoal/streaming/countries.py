"""Join the order header and order line streams to maintain monthly ordering patterns per country.

The streams are joined per micro-batch, with pending rows stored in published tables. A stateful
stream-stream join would buffer every line for the whole join window and put all lines of a very large
order in one task. Here only lines without a header are buffered, and skewed order keys are salted.
"""

from pyspark.sql import DataFrame, SparkSession

from shoal.features.orders import PATTERN_FEATURE_EXPRS, PATTERN_TOTALS
from shoal.features.totals import sum_columns
from shoal.functions.sql import ORDER_MONTH, aliased_columns, timestamp_literal
from shoal.operators.joins import lookup_join
from shoal.operators.staging import Sized, checkpoint, collect_stats
from shoal.sources.schemas import get_column_types
from shoal.sources.store import Append, Change, Replace, Store, Upsert
from shoal.streaming.runner import (
    StreamOptions,
    QueryChain,
    empty_frame,
    read_file_stream,
    read_clock,
    start,
)

JOIN_WINDOW_DAYS = 14

_LINE_COLUMNS = list(get_column_types("order_details", "recorded_at"))
_MONTH_KEY = ["order_month", "country"]
_MONTH_TOTALS = ["n_lines", "total_orders", *PATTERN_TOTALS]
_MONTH_SCHEMA = (
    "order_month date, country string, n_lines bigint, total_orders bigint, "
    "amount_sum double, amount_count bigint, quantity_sum double, quantity_count bigint"
)


def start_country_months(
    customers: DataFrame,
    headers_folder: str,
    lines_folder: str,
    output_path: str,
    options: StreamOptions = StreamOptions(),
) -> QueryChain:
    """Start a stream that maintains the totals read by `read_country_months`.

    A line is counted if its order header is recorded at most 14 days before or after it. It is written
    to `unmatched_lines` if the header falls outside that window, or if header event time advances past
    the window plus the allowed lateness without a match.
    """
    store = Store(customers.sparkSession, output_path)
    lines = read_file_stream(
        store.spark, lines_folder, options, "order_details", "recorded_at"
    )
    type_overrides = dict(customers.select("customer_id").dtypes)
    headers = read_file_stream(
        store.spark,
        headers_folder,
        options,
        "order_headers",
        "order_date",
        "recorded_at",
        **type_overrides,
    )
    # Clock heartbeats are headers with a null order ID. `header_day` lets readers skip old files.
    headers = headers.unionByName(
        read_clock(store.spark, output_path), allowMissingColumns=True
    ).selectExpr(
        "order_id",
        "customer_id",
        f"{ORDER_MONTH} AS order_month",
        "recorded_at AS header_time",
        "to_date(recorded_at) AS header_day",
    )
    if not store.version:
        schemas = {
            "months": _MONTH_SCHEMA,
            "headers": headers.schema,
            "counted_orders": "order_id bigint, header_day date",
            "waiting_lines": lines.schema,
            "unmatched_lines": lines.schema,
        }
        store.commit(
            {
                table: empty_frame(store.spark, schema)
                for table, schema in schemas.items()
            }
        )

    def compute_changes(batch: DataFrame) -> dict[str, Change]:
        new_lines = batch.filter("header_time IS NULL").select(_LINE_COLUMNS)
        new_headers = batch.filter("header_time IS NOT NULL").select(headers.columns)
        pending_lines = collect_stats(
            store.read("waiting_lines").union(new_lines), oldest="min(recorded_at)"
        )
        line_changes = (
            _match_lines_to_headers(
                store, pending_lines, new_headers, customers, options.lateness
            )
            if pending_lines.rows
            else {}
        )
        return {"headers": Append(new_headers), **line_changes}

    return start(
        lines.unionByName(headers, allowMissingColumns=True),
        store,
        "append",
        compute_changes,
        options,
    )


def read_country_months(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the country features and `n_lines` per `order_month`. Undated orders are grouped under a null month."""
    return (
        Store(spark, output_path)
        .read("months")
        .selectExpr(*_MONTH_KEY, "n_lines", *PATTERN_FEATURE_EXPRS)
    )


def _match_lines_to_headers(
    store: Store,
    lines: Sized,
    new_headers: DataFrame,
    customers: DataFrame,
    lateness: str,
) -> dict:
    """Classify pending lines as matched, permanently unmatched or still pending, and return the table changes."""
    join_window = f"INTERVAL {24 * JOIN_WINDOW_DAYS} HOURS"
    is_recent = f"header_day >= to_date({timestamp_literal(lines.totals['oldest'])} - {join_window})"
    headers = collect_stats(
        store.read("headers").filter(is_recent).union(new_headers),
        newest="max(header_time)",
    )
    joined = checkpoint(lookup_join(lines.frame, headers, ["order_id"], "left"))

    is_matched = f"abs(header_time - recorded_at) <= {join_window}"
    is_expired = "false"
    if headers.rows:
        is_expired = f"recorded_at + {join_window} + INTERVAL '{lateness}' < {timestamp_literal(headers.totals['newest'])}"
    is_unmatched = f"coalesce(NOT {is_matched}, {is_expired})"
    counted_orders = store.read("counted_orders").filter(is_recent)
    return {
        **_update_monthly_totals(
            store.read("months"), joined.filter(is_matched), counted_orders, customers
        ),
        "unmatched_lines": Append(joined.filter(is_unmatched).select(_LINE_COLUMNS)),
        "waiting_lines": Replace(
            joined.filter(f"header_time IS NULL AND NOT {is_unmatched}").select(
                _LINE_COLUMNS
            )
        ),
    }


def _update_monthly_totals(
    monthly_totals: DataFrame,
    matched_lines: DataFrame,
    counted_orders: DataFrame,
    customers: DataFrame,
) -> dict:
    """Add matched lines to the monthly totals. Each order is counted once, in the first batch that matches it."""
    orders = checkpoint(
        matched_lines.groupBy("order_id", "header_day", "customer_id", "order_month")
        .agg(*aliased_columns(n_lines="count(*)", **PATTERN_TOTALS))
        .join(
            counted_orders.selectExpr("order_id", "true AS is_counted"),
            "order_id",
            "left",
        )
        .selectExpr("*", "bigint(is_counted IS NULL) AS total_orders")
    )
    merged_totals = (
        orders.groupBy("customer_id", "order_month")
        .agg(*sum_columns(_MONTH_TOTALS))
        .join(customers, "customer_id")
        .selectExpr(*_MONTH_KEY, *_MONTH_TOTALS, "true AS is_touched")
        .unionByName(monthly_totals, allowMissingColumns=True)
        .groupBy(*_MONTH_KEY)
        .agg(
            *sum_columns(_MONTH_TOTALS),
            *aliased_columns(is_touched="bool_or(is_touched)"),
        )
    )
    return {
        "months": Upsert(
            merged_totals.filter("is_touched").drop("is_touched"), _MONTH_KEY
        ),
        "counted_orders": Append(
            orders.filter("is_counted IS NULL").select(counted_orders.columns)
        ),
    }
