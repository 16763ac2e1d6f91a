"""Corpus queries that run each operator with production settings on full tables in a folder of Parquet files."""

import os

from pyspark.sql import DataFrame, SparkSession

from shoal.llm.capture_index import build_capture_index
from shoal.llm.curriculum import Curriculum, plan_mix
from shoal.llm.jaccard import jaccard_join
from shoal.llm.language_model import LanguageModel
from shoal.llm.packing import pack_pieces
from shoal.llm.quality import assess_quality
from shoal.llm.tokens import token_pieces
from shoal.llm.toxicity import ToxicityModel
from shoal.llm.urls import apply_url_rules
from shoal.llm.vector_search import HashIndex
from shoal.llm.warc import read_archives, write_archives
from shoal.session import unique_folder_path
from shoal.sources.tables import ParquetTables

# Crawl allowlist and blocklist rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Source weights start equal and diverge during training, averaging 3, 1 and 2.
CURRICULUM = Curriculum(
    schedules=((2, 3, 4), (2, 0.75, 0.5), (2, 2.25, 1.5)), budget=1.5, max_epochs=2
)

# Toxicity labels are binary, so these minimum marker counts define repeated (grade 2) and sustained (grade 3) abuse.
SEVERITY_THRESHOLDS = (8, 24)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load a Parquet table from `folder`."""
    return ParquetTables(spark, folder).load(table)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its longest match in `URL_RULES`. Unmatched pages are allowed."""
    rules = spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, URL_RULES))} AS rules(host, path, verdict)"
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and flag documents that are short, repetitive or outliers for their language and source."""
    return assess_quality(read_table(spark, folder, "documents"))


def toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit a severity model (grades 0 to 3) on the `docs` that appear in the folder's `labels` table."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return ToxicityModel.fit(
        docs, labels, grade_column="toxic", escalate_at=SEVERITY_THRESHOLDS
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the severity of abusive language in each document, and flag the toxic ones."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity_model(docs, folder).rate(docs)
    return scored.select(
        "doc_id", "expected_severity", "grade", "toxic_probability", "is_toxic"
    )


def packing_manifest(
    docs: DataFrame, tokenizer_folder: str | None = None, stretch: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids.

    The tokenizer is loaded from `tokenizer_folder`, which defaults to the TOKENIZER_DIR environment variable.
    `stretch` is an optional grouping column; its groups are packed separately and in order.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    group_columns = [stretch] if stretch else []
    pieces = token_pieces(
        docs,
        tokenizer_path,
        max_tokens=SEQUENCE_TOKENS,
        keep=["doc_id", *group_columns],
    )
    pieces = pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return pack_pieces(pieces, SEQUENCE_TOKENS, stretch=stretch).drop(*group_columns)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible."""
    return packing_manifest(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model on 6/7 of the documents and score them all. `held_out` marks the validation split."""
    docs = read_table(spark, folder, "documents")
    docs = docs.selectExpr(
        "doc_id", "text", "crc32(string(doc_id)) % 7 <=> 2 AS held_out"
    )
    return LanguageModel.fit(docs.filter("NOT held_out")).score(
        docs, keep=["doc_id", "held_out"]
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product neighbors of each one whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return HashIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), neighbors=20
    )


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how often, and where in training, each document is sampled under `CURRICULUM`."""
    return plan_mix(read_table(spark, folder, "documents"), CURRICULUM)


def archived_captures(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and index the captures."""
    archive_path = output_path or unique_folder_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    return build_capture_index(read_archives(spark, archive_path)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "date",
        "position",
        "capture_number",
    )
