from __future__ import annotations

import corpus_pipeline
from immostat.llm import near_duplicates
from immostat.llm.quality import is_good, train_quality


def test_each_stage_keeps_the_columns_of_documents(spark, data_root, tokenizer_dir):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), "stage_test")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] >= counts[3] > 0
    encoded = corpus_pipeline.encode_texts(spark, docs, data_dir)
    assert encoded.where("size(token_ids) > 0").count() == counts[-1]


def test_idle_python_processes_hold_no_words(spark, odd_docs):
    labels = spark.createDataFrame([(3, 1), (7, 0)], "doc_id long, quality int")
    odd_docs.select(is_good(odd_docs["text"], train_quality(odd_docs, labels))).collect()
    near_duplicates.near_duplicates(odd_docs).collect()

    def held(batches):
        from immostat.llm import near_duplicates, quality

        for batch in batches:
            yield batch.assign(id=len(quality._HASHES) + len(near_duplicates._HASHED))

    assert {r.id for r in spark.range(0, 64, 1, 16).mapInPandas(held, "id long").collect()} == {0}
