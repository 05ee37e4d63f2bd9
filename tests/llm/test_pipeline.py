"""The corpus pipeline on the test corpus with odd rows, copies and an extra column added."""

from __future__ import annotations

import corpus_pipeline
from marketlake.llm import exact


def test_stages_drop_what_they_should_and_keep_the_columns(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, tables).cache()
    kept = {r.doc_id for r in good.select("doc_id").collect()}
    assert all((i in kept) == bool(q) for i, q in labels.items() if q is not None)
    known = stages["language"](spark, good, tables).cache()
    assert known.where("text IS NULL").count() == 0 and known.count() == good.where("text IS NOT NULL").count()
    single = stages["exact copies"](spark, known, tables).cache()
    assert exact.group_copies(single).where("group_size > 1").count() == 0
    assert single.count() == exact.group_copies(known).where("kept").count()
    last = stages["near copies"](spark, single, tables)
    assert good.columns == known.columns == single.columns == last.columns == docs.columns
    assert stages["packing"](spark, last, tables).select("doc_id").distinct().count() == last.count()


def test_empty_corpus_passes_through(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0
