import os

import corpus_pipeline
from intake.llm import personal_data


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, kept = docs, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema.names == before.schema.names
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now == kept if name == "personal data" else now < kept
        kept = now
    found = personal_data.find_personal_data(docs).where("exists(personal_data, x -> x.kind in ('email', 'ip', 'card', 'phone'))")
    assert found.count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == kept
