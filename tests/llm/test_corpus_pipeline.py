"""The pipeline on a small data folder: each stage hands on documents, and packing places them all."""

import corpus_pipeline
from tillroll.sources.tables import read_table


def test_stages_keep_the_documents_columns_and_pack_all_that_is_left(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, folder), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
