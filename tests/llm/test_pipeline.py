"""The corpus pipeline over tables the test writes."""

import corpus_pipeline


def test_stages_clean_and_pack(spark, docs_of, tmp_path):
    prose = [" ".join(f"w{k * i % 997}x{i}" for k in range(1, 120)) for i in range(1, 30)]
    docs = docs_of(*enumerate(prose), (50, prose[4]), (51, "short"), (52, None), (53, prose[0] + " a@b.example"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} - {53} == set(range(29))
