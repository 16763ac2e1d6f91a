"""Session defaults, the shared working directory, and the size limits used by the operators."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site adds milliseconds of overhead per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single segmentation generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds custom classes, and a per-session class loader slows compilation for every stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregation first zeroes a page (up to 64 MiB by default). 4 MiB pages still address 32 GiB per task.
    "spark.buffer.pageSize": "4m",
}

MIN_TASK_ROWS = "spark.shoal.minTaskRows"
MAX_TASK_ROWS = "spark.shoal.maxTaskRows"
SHUFFLE_TASK_ROWS = "spark.shoal.shuffleTaskRows"
BROADCAST_BYTES = "spark.shoal.broadcastBytes"
LIMIT_DEFAULTS = {
    MIN_TASK_ROWS: 4096,
    MAX_TASK_ROWS: 200_000,
    SHUFFLE_TASK_ROWS: 750_000,
    BROADCAST_BYTES: 32 << 20,
}

# Maximum tasks per stage. Beyond this limit, each task processes more rows instead.
MAX_TASKS = 1 << 18


def build_session(
    app_name: str = "shoal", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; the master comes from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the configured value of a `spark.shoal.*` limit, or its default."""
    return int(spark.conf.get(config_key, str(LIMIT_DEFAULTS[config_key])))


def task_rows(spark: SparkSession, row_count: int) -> int:
    """Return the rows per task needed to use all cores, clamped to the task size limits."""
    rows_per_core = math.ceil(row_count / spark.sparkContext.defaultParallelism)
    return min(
        max(rows_per_core, size_limit(spark, MIN_TASK_ROWS)),
        size_limit(spark, MAX_TASK_ROWS),
    )


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use for `row_count` rows."""
    return min(max(1, math.ceil(row_count / task_rows(spark, row_count))), MAX_TASKS)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, taken from `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shoal-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
