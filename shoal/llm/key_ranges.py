"""Range partitioning of binary keys with explicit boundaries, so that multiple tables or sorted runs can be co-partitioned."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from shoal.session import task_count

SAMPLED_KEYS_PER_RANGE = 100

# These limit the sample collected to the driver. They only affect partition balance, never ordering.
MAX_SAMPLED_KEYS = 1 << 20
MAX_BOUNDARY_BYTES = 512


@dataclass(frozen=True)
class KeyRanges:
    """Range boundaries in byte order. Range i covers keys from `cuts[i - 1]` (inclusive) to `cuts[i]` (exclusive)."""

    cuts: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str, num_rows: int) -> "KeyRanges":
        """Build roughly task-sized ranges by sampling the `key` expression from `df`, which has about `num_rows` rows."""
        num_ranges = task_count(df.sparkSession, num_rows)
        if num_ranges == 1:
            return cls(np.empty(0, object))
        fraction = (
            min(num_ranges * SAMPLED_KEYS_PER_RANGE, MAX_SAMPLED_KEYS, num_rows)
            / num_rows
        )
        sample = (
            df.sample(fraction, seed=0)
            .selectExpr(f"substring({key}, 1, {MAX_BOUNDARY_BYTES})")
            .toArrow()
        )
        keys = sample.column(0).sort().to_numpy()
        return cls(
            np.unique(keys[np.arange(1, num_ranges) * len(keys) // num_ranges])
            if len(keys)
            else keys
        )

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(self, key: str) -> Column:
        """Return a column with the index of the range containing the value of the binary expression `key`."""

        @arrow_udf("int")
        def key_range(keys: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(
                    self.cuts, keys.to_numpy(zero_copy_only=False), "right"
                ),
                pa.int32(),
            )

        return key_range(expr(key))
