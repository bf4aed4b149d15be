"""The quality classifier on held-out documents and odd rows."""

from pyspark.sql import functions as F

from stockflow.llm.quality import add_scores, quality_scores, train


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = quality_scores(spark, folder)
    rows = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    good = [r.score for r in rows if r.quality == 1]
    poor = [r.score for r in rows if r.quality == 0]
    assert sum(a > b for a in good for b in poor) > 0.98 * len(good) * len(poor)
    assert sum(s >= 0.5 for s in good) > 0.98 * len(good)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_odd_rows(spark):
    # Made-up texts: plain words are good, shouted ones are not.
    texts = [(i, "plain words of text, and more of it." if i % 2 else "BUY!!! NOW!!! ###") for i in range(60)]
    docs = spark.createDataFrame([*texts, (None, None), (98, ""), (99, "BUY!!! " * 40_000), (99, "and more of it")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None), (98, 7), (5, 1)], "doc_id long, quality int")
    weights = train(docs, labels)
    scored = add_scores(docs.withColumn("score", F.lit("old")), weights).collect()
    assert len(scored) == 64 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id is not None and r.doc_id < 60)
    assert min(r.score for r in scored if r.doc_id == 99) < 0.5
    assert add_scores(docs, train(docs, labels.limit(0))).where("score = 0.5").count() == 64
    assert add_scores(docs.limit(0), weights).count() == 0
