"""Synthetic corpora for the tests."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that could collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "_id",
    "_row",
    "row",
    "key",
    "size",
    "content",
    "_content",
    "_position",
    "score",
    "range",
    "a.b",
)


def random_text(rng, num_words, vocab_size=3000, alphabet="etaoinshrdlu"):
    """Generate sentences of synthetic words with a skewed frequency distribution, about 40 words per line."""
    ranks = (vocab_size ** rng.random(num_words)).astype(int)
    words = [
        "".join(alphabet[int(digit)] for digit in str(rank * 7 + 10)) for rank in ranks
    ]
    for i in range(0, num_words, 13):
        words[i] = words[i].capitalize()
        words[i - 1] += "."
    return "\n".join(
        " ".join(words[start : start + 39]) for start in range(0, num_words, 39)
    )


def make_documents(spark, texts):
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def stored(folder, table) -> pa.Table:
    return pq.read_table(f"{folder}/{table}.parquet")


def make_rng(seed=0):
    return np.random.default_rng(seed)
