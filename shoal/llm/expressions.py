"""SQL expressions and projections shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from shoal.functions.sql import aliased_columns, quote

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def sanitize_text(column: str) -> str:
    """Build SQL that casts a column to valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return f"make_valid_utf8(coalesce(string({quote(column)}), ''))"


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default is sized for short rows.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def prepare_texts(docs: DataFrame, column: str, **passthrough: str) -> DataFrame:
    """Select the `passthrough` expressions and `column` as sanitized `text`, capping Arrow batches for Python workers."""
    limit_arrow_batch_bytes(docs.sparkSession)
    return docs.select(*aliased_columns(**passthrough, text=sanitize_text(column)))


def content_hash(*columns: str) -> str:
    """Build SQL for a 64-bit hash of the columns that also depends on which of them are null."""
    hash_inputs = [
        f"string({quote(column)}), {quote(column)} IS NULL" for column in columns
    ]
    return f"xxhash64({', '.join([*hash_inputs, str(len(columns))])})"


def window_hashes(words: str, window_size: int) -> str:
    """Build SQL that hashes each sliding window of `window_size` words in an array; a shorter array is one window."""
    starts = f"sequence(1, greatest(size({words}) - {window_size - 1}, 1))"
    return (
        f"transform({starts}, start -> xxhash64(slice({words}, start, {window_size})))"
    )


def let_expr(name: str, value: str, body: str) -> str:
    """Build SQL that binds `name` to `value` in `body`. The value is evaluated once, even if a lambda uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def wrap_rows_in_struct(rows: DataFrame, **keys: str) -> DataFrame:
    """Select the `keys` expressions and nest all input columns in a `_row` struct to avoid name collisions."""
    return rows.select(*aliased_columns(**keys), struct("*").alias("_row"))
