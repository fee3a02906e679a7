"""The pipeline from invented documents to packed sequences."""

import random

import corpus_pipeline
from corpus_rows import documents, frame, text
from stationwise.llm import stages


def test_stages_run_on_odd_documents(spark, scratch):
    rows = documents()
    docs = frame(spark, rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    passage = rows[59][1]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and {0, 1, 2} <= set(ids) and len(ids) < len(rows)
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(ids)


def test_one_of_many_copies_is_left(spark, scratch):
    rng = random.Random(4)
    page = [" ".join(text(rng, 30).split()) for _ in range(8)]
    rows = [(i, "\n".join(page[:7] + [page[7] + " end" * (i % 2)])) for i in range(12)]
    rows += [(20 + i, f"{' '.join(text(rng, 40).split())}\nRead more") for i in range(12)]
    lines = stages.drop_boilerplate(spark, frame(spark, rows), scratch)
    left = {r.doc_id: r.text for r in stages.drop_near_copies(spark, lines, scratch).collect()}
    assert left == {0: rows[0][1], 20: rows[12][1]} | {i: t.split("\n")[0] for i, t in rows[13:]}
