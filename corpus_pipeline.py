"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, regexp_extract

from shoal.llm.curriculum import mix_documents
from shoal.llm.jaccard import drop_near_duplicates
from shoal.llm.quality import filter_by_quality
from shoal.llm.queries import CURRICULUM, packing_manifest, read_table, toxicity_model
from shoal.session import unique_folder_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return toxicity_model(docs, sf_dir).keep_harmless(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, as well as outliers within each language and source."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id per group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the curriculum, and sort into training order."""
    return mix_documents(docs, CURRICULUM)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. An upsampled document is packed once per occurrence.

    Each part file written by the mixing stage is one training segment (`stretch`). Sequences follow the
    file order so that packing preserves the curriculum.
    """
    file_number = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "bigint"
    )
    return packing_manifest(docs.withColumn("stretch", file_number), stretch="stretch")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to shared storage and reading it back.

    Every stage except the last leaves all columns unchanged. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    staging_path = unique_folder_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{staging_path}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{staging_path}/{name}")
    return docs
