"""Shared streaming utilities: file sources, event-time heartbeats and exactly-once batch commits."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoal.functions.sql import timestamp_literal
from shoal.operators.staging import scratch_tables
from shoal.session import default_settings
from shoal.sources.folders import Folder
from shoal.sources.schemas import get_schema
from shoal.sources.store import Change, Store

PROGRESS_DIR = "progress"
CLOCK_DIR = "clock"
POLL_SECONDS = 10

# Keep state on disk in RocksDB rather than on the heap, unless the Spark session is configured otherwise.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and lateness settings for a stream.

    Without a trigger `interval` such as "1 minute", the stream processes the available files and stops.
    `max_bytes` limits the micro-batch size. `lateness` is how far out of order `recorded_at` may be
    in streams that use event time.
    """

    interval: str | None = None
    max_bytes: int | None = None
    lateness: str = "1 day"

    @property
    def reader_options(self) -> dict[str, int]:
        """File source options that enforce `max_bytes`."""
        return {"maxBytesPerTrigger": self.max_bytes} if self.max_bytes else {}


@dataclass(frozen=True)
class QueryChain:
    """The running streaming queries of one job, each feeding the next."""

    queries: Sequence[StreamingQuery]

    def catch_up(self) -> None:
        """Block until all available input has been processed and published."""
        for query in self.queries:
            query.processAllAvailable()

    def finish(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. A restart resumes from their checkpoints."""
        for query in self.queries:
            query.stop()


def read_file_stream(
    spark: SparkSession,
    folder: str,
    options: StreamOptions,
    table: str,
    *extra_columns: str,
    **type_overrides: str,
) -> DataFrame:
    """Stream Parquet files from a directory, using the table's declared schema and any `type_overrides`."""
    reader = spark.readStream.schema(
        get_schema(table, *extra_columns, **type_overrides)
    )
    return reader.options(**options.reader_options).parquet(str(folder))


def read_clock(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the heartbeats written by `advance_clock` as a stream with a single `recorded_at` column."""
    return spark.readStream.schema("recorded_at timestamp_ntz").parquet(
        Folder(spark, output_path).ensure(CLOCK_DIR)
    )


def advance_clock(
    spark: SparkSession, output_path: str, event_time: str | datetime
) -> None:
    """Write a heartbeat that advances the stream writing to `output_path` to `event_time`.

    Event time (`recorded_at`) only advances with new rows. When the source is idle or has ended,
    a heartbeat lets the stream flush its pending rows.
    """
    heartbeat = spark.sql(f"SELECT {timestamp_literal(event_time)} AS recorded_at")
    heartbeat.write.mode("append").parquet(
        Folder(spark, output_path).path_of(CLOCK_DIR)
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame to publish before the first batch, so the table always exists for readers."""
    return spark.createDataFrame([], schema).limit(0)


def start(
    stream: DataFrame,
    store: Store,
    output_mode: str,
    compute_changes: Callable[[DataFrame], Mapping[str, Change]],
    options: StreamOptions,
) -> QueryChain:
    """Start a stream that commits `compute_changes(batch)` to the store for each micro-batch.

    Commits are idempotent: the batch ID is committed with the tables, so a batch that Spark replays
    after a failure is detected and skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables(store.spark) as stage:
            # Fully evaluate even a replayed batch, since evaluation is what advances the streaming state.
            staged_batch = stage(batch)
            if staged_batch.rows and batch_id > store.details.get("batch", -1):
                store.discard_own_superseded()
                store.commit(compute_changes(staged_batch.frame), batch=batch_id)

    return start_foreach_batch(
        stream, store, PROGRESS_DIR, output_mode, process_batch, options
    )


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    checkpoint_dir: str,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> QueryChain:
    """Start a stream that calls `process_batch(batch, batch_id)`, with `checkpoint_dir` under the store's location."""
    folder = Folder(store.spark, store.location)
    if "batch" in store.details and not folder.exists(checkpoint_dir):
        raise FileNotFoundError(
            f"{store.location} holds streamed rows, but the stream's saved progress is gone"
        )
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", folder.path_of(checkpoint_dir)
    )
    with default_settings(store.spark, STATE_DEFAULTS):
        return QueryChain(
            [writer.trigger(**trigger).foreachBatch(process_batch).start()]
        )


def run_stream_until(
    spark: SparkSession,
    output_path: str,
    event_time: str | None,
    start_stream: Callable[[StreamOptions], QueryChain],
    options: StreamOptions,
) -> None:
    """Run the stream created by `start_stream`, first advancing its clock to `event_time` if given."""
    if event_time:
        if options.max_bytes:
            # Drain the backlog first: a heartbeat enters the next batch and must not precede files queued for later ones.
            start_stream(replace(options, interval=None)).finish()
        advance_clock(spark, output_path, event_time)
    start_stream(options).finish()
