"""The stages from raw documents to packed sequences, one after another and on odd rows."""

import corpus_pipeline
from geotally.llm.common import saved


def test_stages_keep_documents_whole_and_pack_all_that_is_left(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, saved(stage(spark, docs, folder), "stage")
        assert docs.columns == first.columns, name
        assert docs.exceptAll(docs.intersect(before)).count() == docs.count() - docs.distinct().count(), name  # only whole rows, perhaps repeated
        sizes.append(docs.count())
    assert first.count() > sizes[0] >= sizes[1] >= sizes[2] > 0.3 * first.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    used = packed.groupBy("sequence_id").agg({"length": "sum", "offset": "max"}).collect()
    assert all(0 < r["sum(length)"] <= 4096 for r in used)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_an_empty_table_passes_through(spark, tmp_path, data_root):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
