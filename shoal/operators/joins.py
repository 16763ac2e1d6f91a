"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    FractionalType,
    IntegralType,
    StringType,
)

from shoal.functions.sql import double, aliased_columns, quote, quote_all
from shoal.operators.staging import Sized, materialize_if_small
from shoal.session import (
    BROADCAST_BYTES,
    MAX_TASK_ROWS,
    MAX_TASKS,
    SHUFFLE_TASK_ROWS,
    size_limit,
)

SAMPLED_ROWS_PER_TASK = 100

# These cap the hot key broadcast and the replication of each lookup row. Anything left unsplit
# accounts for less than 1/100,000 of the rows and is still joined correctly.
MAX_HOT_KEYS = 100_000
MAX_SALTS_PER_KEY = 100_000


def fits_broadcast(table: Sized) -> bool:
    """Return whether the table's size bounds guarantee that it fits in `spark.shoal.broadcastBytes`."""
    data_types = [field.dataType for field in table.frame.schema]
    if any(
        isinstance(data_type, BinaryType) or not isinstance(data_type, AtomicType)
        for data_type in data_types
    ):
        return False
    size_bytes = table.rows * 8 * (len(data_types) + 1)
    if any(isinstance(data_type, StringType) for data_type in data_types):
        size_bytes += table.text_bytes
    return size_bytes <= size_limit(table.frame.sparkSession, BROADCAST_BYTES)


def repartition_by_keys(frame: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by `keys` to join or aggregate `size` rows, targeting `spark.shoal.shuffleTaskRows` per task.

    By default Spark uses a fixed partition count and coalesces by compressed size, which can put many
    millions of narrow rows in one task. No map-side combine precedes this shuffle, so keys must not be skewed.
    """
    spark = frame.sparkSession
    num_partitions = math.ceil(size / size_limit(spark, SHUFFLE_TASK_ROWS))
    if num_partitions <= 1:
        return frame
    return frame.repartition(
        min(max(num_partitions, spark.sparkContext.defaultParallelism), MAX_TASKS),
        *map(quote, keys),
    )


def join_size(num_rows: int, table: DataFrame) -> int:
    """Return the `size` for joining `num_rows` rows to a materialized table, or 0 to leave small joins to Spark."""
    return (
        num_rows + table.count()
        if num_rows > size_limit(table.sparkSession, SHUFFLE_TASK_ROWS)
        else 0
    )


def grouping_size(num_rows: int, frame: DataFrame) -> int:
    """Return the `size` for aggregating `num_rows` rows, or 0 to leave small aggregations to Spark.

    After `repartition_by_keys`, partial and final aggregation run in the same task, so it holds each group twice.
    """
    return (
        2 * num_rows
        if num_rows > size_limit(frame.sparkSession, SHUFFLE_TASK_ROWS)
        else 0
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def lookup_join(
    frame: DataFrame,
    table: Sized,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    like: "DataFrame | HotKeys | None" = None,
    size: int = 0,
) -> DataFrame:
    """Join `frame`, whose join keys may be heavily skewed, to a lookup table with few rows per key.

    The table is broadcast if it is guaranteed to fit. Otherwise hot keys are salted. They are detected
    by sampling `frame`, unless `like` supplies precomputed `HotKeys` or a cheaper DataFrame with the
    same keys to sample. `how` is `inner`, `left`, `semi` or `anti`. If given, `size` is the combined
    row count of both sides and determines the number of partitions for a shuffle join.
    """
    join = join_null_safe if null_safe else _join_plain
    if fits_broadcast(table):
        return join(frame, broadcast(table.frame), keys, how)
    task_rows = size_limit(frame.sparkSession, MAX_TASK_ROWS)
    hot_keys = (
        like
        if isinstance(like, HotKeys)
        else HotKeys.find(frame if like is None else like, keys, task_rows)
    )
    if not hot_keys.salts:
        return join(
            repartition_by_keys(frame, keys, size),
            repartition_by_keys(table.frame, keys, size),
            keys,
            how,
        )
    salted_keys = [*keys, "_salt"]
    left, right = (
        repartition_by_keys(side, salted_keys, size)
        for side in (hot_keys.deal(frame), hot_keys.copy(table.frame))
    )
    return join(left, right, salted_keys, how).drop("_salt")


def lookup_join_materialized(
    frame: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` on two materialized tables, sizing tasks from their cheap-to-compute row counts."""
    sized = materialize_if_small(table)
    return lookup_join(
        frame,
        sized,
        keys,
        how,
        size=0 if fits_broadcast(sized) else join_size(frame.count(), sized.frame),
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, each assigned its own range of `_salt` values.

    All other keys get salt 0. Only key hashes are stored, so the size of a key does not matter.
    """

    keys: Sequence[str]
    runs: pa.Table

    @classmethod
    def find(cls, frame: DataFrame, keys: Sequence[str], task_rows: int) -> "HotKeys":
        """Detect hot keys by sampling, and allocate each one salt per `task_rows` rows."""
        sample = frame.select(*map(quote, keys)).sample(
            cls.sample_share(task_rows), seed=0
        )
        return cls.in_sample(sample, keys, task_rows)

    @staticmethod
    def sample_share(task_rows: int) -> float:
        """Return the sampling fraction needed to detect hot keys."""
        return min(1.0, SAMPLED_ROWS_PER_TASK / task_rows)

    @classmethod
    def in_sample(
        cls,
        sample: DataFrame,
        keys: Sequence[str],
        task_rows: int,
        weight_expr: str = "1",
    ) -> "HotKeys":
        """Detect hot keys like `find`, but in an existing sample with rows weighted by `weight_expr`."""
        num_salts_expr = f"least(ceil(sum(_copies) / {double(cls.sample_share(task_rows) * task_rows)}), {MAX_SALTS_PER_KEY})"
        sample = sample.select(
            *aliased_columns(_hot=_key_hash(sample, keys), _copies=weight_expr)
        )
        salt_counts = (
            sample.groupBy("_hot")
            .agg(*aliased_columns(_parts=num_salts_expr))
            .filter("_parts > 1")
        )
        top_keys = (
            salt_counts.orderBy("_parts", ascending=False).limit(MAX_HOT_KEYS).toArrow()
        )
        return cls(
            keys,
            top_keys.append_column("_last_salt", pc.cumulative_sum(top_keys["_parts"])),
        )

    @property
    def salts(self) -> int:
        """The highest salt in use; 0 if no key is hot."""
        return pc.sum(self.runs["_parts"], min_count=0).as_py()

    def deal(self, frame: DataFrame, colocate_by: Sequence[str] = ()) -> DataFrame:
        """Append `_salt`, distributing the rows of each hot key across its salts.

        Salts must be deterministic across task retries, so they come from a hash. By default it excludes
        fractional columns, whose values can depend on summation order. Rows with the same key and
        `colocate_by` values share a salt.
        """
        deterministic_columns = [
            quote(field.name)
            for field in frame.schema
            if isinstance(field.dataType, AtomicType)
            and not isinstance(field.dataType, FractionalType)
        ]
        row_hash = f"xxhash64({quote_all(colocate_by) or ', '.join(['spark_partition_id()', *deterministic_columns])})"
        return self._with_salt(
            frame, f"if(_hot IS NULL, 0L, _last_salt - pmod({row_hash}, _parts))"
        )

    def share_out(
        self, frame: DataFrame, colocate_by: Sequence[str], size: int
    ) -> tuple[DataFrame, list[str]]:
        """Repartition about `size` rows by key, salting hot keys; return the result and its partition keys."""
        partition_keys = [*self.keys, "_salt"] if self.salts else list(self.keys)
        return (
            repartition_by_keys(
                self.deal(frame, colocate_by) if self.salts else frame,
                partition_keys,
                size,
            ),
            partition_keys,
        )

    def copy(self, table: DataFrame) -> DataFrame:
        """Append `_salt`, replicating the rows of each hot key once per salt."""
        salts_expr = (
            "if(_hot IS NULL, array(0L), sequence(_last_salt - _parts + 1, _last_salt))"
        )
        return self._with_salt(table, f"explode({salts_expr})")

    def _with_salt(self, frame: DataFrame, salt_expr: str) -> DataFrame:
        key_hash = _key_hash(frame, self.keys)
        if len(self.runs) == 1:
            # In the common case of a single hot key, inline its salt range to avoid a join.
            [salt_range] = self.runs.to_pylist()
            range_exprs = {
                name: f"if({key_hash} = {salt_range['_hot']}L, {value}L, null)"
                for name, value in salt_range.items()
            }
            with_ranges = frame.select("*", *aliased_columns(**range_exprs))
        else:
            salt_ranges = broadcast(frame.sparkSession.createDataFrame(self.runs))
            with_ranges = frame.join(salt_ranges, expr(f"_hot = {key_hash}"), "left")
        return with_ranges.withColumn("_salt", expr(salt_expr)).drop(
            *self.runs.column_names
        )


def _key_hash(frame: DataFrame, keys: Sequence[str]) -> str:
    """Build the key hash expression, widening integers so equal keys hash the same on both sides of a join."""
    data_types = {field.name: field.dataType for field in frame.schema}
    key_exprs = [
        (
            f"bigint({quote(key)})"
            if isinstance(data_types[key], IntegralType)
            else quote(key)
        )
        for key in keys
    ]
    return f"xxhash64({', '.join(key_exprs)})"


def _join_plain(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)
