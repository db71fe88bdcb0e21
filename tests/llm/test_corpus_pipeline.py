import os

import corpus_pipeline


def test_every_kept_document_is_packed(spark, sf0001):
    docs = corpus_pipeline.jobs.read(spark, sf0001, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = corpus_pipeline.work_path(spark, "test")
        stage(spark, docs, sf0001).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        kept[name] = docs.count()
    assert 200 > kept["quality classifier"] > kept["n-gram Jaccard join"] >= kept["suffix-array dedup"] == kept["secret scans"] > 100
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.where("octet_length(token_ids) <> 4 * length or crc32(token_ids) <> ids_crc32").count() == 0


def test_odd_rows_pass(spark, data_folder):
    folder = os.path.join(data_folder, "odd")
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_empty_corpus_passes(spark, sf0001):
    docs = corpus_pipeline.jobs.read(spark, sf0001, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0
