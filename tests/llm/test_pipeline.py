import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_rng,
    random_text,
    stored,
    with_conflicting_columns,
)


def test_each_stage_removes_its_target_documents(spark, tmp_path):
    # "Zorblax" is an insult made up for this test.
    rng = make_rng()
    clean = {i: random_text(rng, 150) for i in range(60)}
    toxic = {100 + i: f"{random_text(rng, 150)} zorblax zorblax" for i in range(12)}
    low_quality = {
        200: None,
        201: "",
        202: "buy now " * 90,
        203: random_text(rng, 150).replace(" ", "### "),
    }
    duplicates = {300: clean[0], 301: clean[1] + " the end"}
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2])
        for doc_id, text in {**clean, **toxic, **low_quality, **duplicates}.items()
    ]
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(40), *range(100, 110)]
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs, ids_by_stage = (
        with_conflicting_columns(
            spark.createDataFrame([*rows, rows[5]], DOCUMENT_SCHEMA)
        ),
        {},
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())

    assert ids_by_stage["toxicity"] == sorted([*clean, *low_quality, *duplicates, 5])
    assert ids_by_stage["quality_rules"] == sorted([*clean, *duplicates, 5])
    assert ids_by_stage["near_duplicates"] == sorted(clean)
    assert (
        ids_by_stage["mixing"]
        == ids_by_stage["packing"]
        == sorted([*clean, *range(0, 60, 2)])
    )


def test_packing_preserves_curriculum_order(spark, tmp_path, spread_out):
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "repeat('word ', 500) AS text", "string(id % 2) AS source"
    )
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    packed = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(str(tmp_path / "mixed")), ""
    )
    is_decaying_source = packed.orderBy("sequence_id").toPandas().doc_id % 2
    assert (
        is_decaying_source[:120].mean() > 0.5
        and is_decaying_source[-120:].mean() < 0.25
    )


def test_run_on_sample_corpus(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert 0.99 < packed.length.sum() / (2048 * packed.sequence_id.nunique()) <= 1


def test_run_on_empty_tables(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        pq.write_table(stored(folder, table)[:0], tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
