"""Training data preparation for Spark ML estimators."""

from pyspark.sql import DataFrame

from shoal.functions.sql import quote
from shoal.operators.staging import Sized, checkpoint
from shoal.session import task_count


def repartition_deterministically(dataset: Sized, key: str) -> DataFrame:
    """Repartition by key and sort each partition. Seeded estimators are only reproducible on the same data layout."""
    num_partitions = task_count(dataset.frame.sparkSession, dataset.rows)
    return checkpoint(
        dataset.frame.repartition(num_partitions, quote(key)).sortWithinPartitions(
            quote(key)
        )
    )
