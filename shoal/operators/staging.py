"""Truncate lineage in a way that survives executor loss, collecting size statistics in the same pass."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StringType

from shoal.functions.sql import aliased_columns, quote
from shoal.session import BROADCAST_BYTES, shared_folder, size_limit
from shoal.sources.folders import Folder

UNKNOWN_ROWS = 1 << 62


@dataclass(frozen=True)
class Sized:
    """A DataFrame that is cheap to re-read, with upper bounds on its row count and total string bytes."""

    frame: DataFrame
    rows: int
    text_bytes: int = 0
    totals: Mapping[str, object] = field(default_factory=dict)

    def derive(self, frame: DataFrame) -> "Sized":
        """Wrap `frame` with the same size bounds. It must not have more rows or string bytes than this one."""
        return replace(self, frame=frame)

    def select(self, *expressions: str) -> "Sized":
        """Select SQL expressions, preserving the size bounds."""
        return self.derive(self.frame.selectExpr(*expressions))


# A function that writes a DataFrame to storage, such as `materialize`.
Stage = Callable[..., Sized]


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, **totals: str) -> Sized:
    """Checkpoint the DataFrame, computing its size and the named aggregates in the same pass."""
    return _observe_stats(frame, totals, checkpoint)


def collect_stats(frame: DataFrame, **totals: str) -> Sized:
    """Compute the size and the named aggregates of an already materialized DataFrame."""
    stats = frame.agg(*aliased_columns(**_size_aggs(frame), **totals)).first().asDict()
    return Sized(frame, stats.pop("rows"), stats.pop("text_bytes"), stats)


def materialize_if_small(frame: DataFrame) -> Sized:
    """Materialize a lookup table so its source is scanned only once, unless its files are too large to broadcast."""
    estimated_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        materialize(frame)
        if estimated_bytes <= size_limit(frame.sparkSession, BROADCAST_BYTES)
        else Sized(frame, UNKNOWN_ROWS)
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `materialize` that writes temporary Parquet tables, deleted when the context exits.

    Intended for iterative algorithms. A checkpoint inherits the optimizer's size estimate, which every
    join multiplies, so planning slows down with each iteration. A Parquet table starts from its actual size.
    """
    folder = Folder(spark, shared_folder(spark))
    table_ids = count()
    scratch_dir = folder.create("scratch")

    def write_table(frame: DataFrame) -> DataFrame:
        path = folder.path_of(f"{scratch_dir}/table-{next(table_ids)}")
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield lambda frame, **totals: _observe_stats(frame, totals, write_table)
    finally:
        folder.remove_if_own(scratch_dir)


def _size_aggs(frame: DataFrame) -> dict[str, str]:
    string_cols = [
        quote(column.name)
        for column in frame.schema
        if isinstance(column.dataType, StringType)
    ]
    length_exprs = [f"coalesce(sum(octet_length({name})), 0)" for name in string_cols]
    return {"rows": "count(*)", "text_bytes": " + ".join(length_exprs) or "0"}


def _observe_stats(
    frame: DataFrame,
    totals: Mapping[str, str],
    write_fn: Callable[[DataFrame], DataFrame],
) -> Sized:
    observation = Observation()
    materialized = write_fn(
        frame.observe(observation, *aliased_columns(**_size_aggs(frame), **totals))
    )
    stats = observation.get
    return Sized(materialized, stats.pop("rows"), stats.pop("text_bytes"), stats)
