"""The stages in a row: every decision takes effect and clean documents pass."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_over_made_up_documents(spark, make_docs, tmp_path):
    item = prose(77, 35)
    clean = [prose(i, 60 + i) for i in range(12)]
    toxic = [prose(100 + i, 40) + " you idiot" for i in range(60)]
    more = [prose(200 + i, 40) + " thank you" for i in range(120)]
    texts = [*clean, clean[3], prose(40, 50) + " write to box@firm.example", prose(41, 50) + " " + item, None, None, *toxic, *more]
    docs = make_docs(texts)
    labels = [(i, 0, int(i < 77)) for i in range(17, len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, str(tmp_path))
        if number < 4:
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        left[name] = {r.doc_id for r in docs.collect()}
        if name == "personal data":
            assert "[EMAIL]" in docs.where("doc_id = 13").first().text
    everyone = set(range(len(texts)))
    assert left["toxicity"] == everyone - set(range(17, 77))
    assert left["near-duplicates"] == left["toxicity"] - {12, 16}
    assert left["benchmark leaks"] == left["near-duplicates"] - {14} == left["personal data"] == left["packing"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
